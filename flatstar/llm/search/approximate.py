"""Approximate nearest neighbour search by inner product, with one HNSW graph per shard and merged results."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatstar.llm.common.arrays import offsets_of, positions_within
from flatstar.llm.search.blocks import (
    Block,
    Blocks,
    Hits,
    top_k_hits,
    pack_blocks,
    is_finite,
    search_blocks,
    unpack_block,
)
from flatstar.llm.search.graph import Graph
from flatstar.sources.scratch import materialize

INDEX_SCHEMA = "block int, ids array<long>, vectors array<double>, nodes array<int>, neighbours array<int>, links int"


@dataclass(frozen=True)
class GraphSettings:
    """HNSW build settings. Higher `links` (M) and `beam` (efConstruction) improve recall but cost more compute."""

    links: int = 16
    beam: int = 96
    shard_rows: int = 8192

    def __post_init__(self) -> None:
        if self.links < 2 or min(self.beam, self.shard_rows) < 1:
            raise ValueError(
                "a graph needs two links or more, and a positive beam and shard size"
            )


def build_index(
    vectors: DataFrame, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Build an index over `vec_id` and `embedding`. The result has one row per shard and can be saved as a table.

    Each shard stores its `ids`, their `vectors`, the graph node of each id in `nodes`, and the flattened `neighbours`
    of all layers. Identical vectors share a node, so a search can't get stuck in a cluster of duplicates.

    Rows with a null id or a null, empty, zero or non-finite vector are dropped. Ids are deduplicated, keeping the
    lexicographically greatest vector. Shorter vectors are zero-padded, and other columns are ignored.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            unique_vectors, inverse = np.unique(
                unpack_block(row)["vectors"], axis=0, return_inverse=True
            )
            permutation = np.random.default_rng(0).permutation(len(unique_vectors))
            graph = Graph.build(
                unique_vectors[permutation], settings.links, settings.beam
            )
            for name, values in (
                ("nodes", np.argsort(permutation)[inverse]),
                ("neighbours", graph.neighbours),
            ):
                row = row.append_column(
                    name, pa.array([values.astype(np.int32)], pa.list_(pa.int32()))
                )
            yield row.append_column("links", pa.array([settings.links], pa.int32()))

    return materialize(
        pack_blocks(
            _filter_valid_vectors(vectors), settings.shard_rows
        ).rows.mapInArrow(build_shards, INDEX_SCHEMA)
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int, beam: int = 160
) -> DataFrame:
    """Return each query's approximate top `k` by inner product: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Scores are exact, in double precision, and ties go to the smaller id. A query's own id is excluded. Queries are
    preprocessed as in `build_index`; an empty index returns no rows. A wider `beam` improves recall.
    """
    max_shard_id, links = index.agg(
        F.coalesce(F.max("block"), F.lit(0)), F.max("links")
    ).first()

    def search(shard: Block, query_block: Block) -> Hits:
        return _search_shard(shard, query_block, links, k, max(beam, k + 1))

    return search_blocks(
        Blocks(index, max_shard_id + 1),
        _filter_valid_vectors(queries),
        search,
        k,
        "double",
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_valid = is_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    return df.where(is_valid).select("vec_id", F.col("embedding").cast("array<double>"))


def _search_shard(shard: Block, queries: Block, links: int, k: int, beam: int) -> Hits:
    rows_by_node = np.argsort(shard["nodes"], kind="stable")
    id_counts = np.bincount(shard["nodes"])
    node_offsets = offsets_of(id_counts)[:-1]
    vectors = shard["vectors"][rows_by_node[node_offsets]]
    graph = Graph(vectors, links, shard["neighbours"])
    batch_hits = []
    for start in range(0, len(queries["ids"]), graph.wave(beam)):
        nodes = graph.search(queries["vectors"][start : start + graph.wave(beam)], beam)
        query_idx = start + np.nonzero(nodes >= 0)[0]
        node_idx = nodes[nodes >= 0]
        # cumsum adds strictly left to right, so identical vectors get identical scores in every shard.
        scores = (queries["vectors"][query_idx] * vectors[node_idx]).cumsum(axis=1)[
            :, -1
        ]
        # Only a node's k smallest ids can reach the top k; take one extra in case the query's own id is among them.
        hit_counts = np.minimum(id_counts[node_idx], k + 1)
        vec_ids = shard["ids"][
            rows_by_node[
                np.repeat(node_offsets[node_idx], hit_counts)
                + positions_within(hit_counts)
            ]
        ]
        query_idx = np.repeat(query_idx, hit_counts)
        scores = np.repeat(scores, hit_counts)
        not_self = vec_ids != queries["ids"][query_idx]
        batch_hits.append(
            top_k_hits(
                [Hits(query_idx[not_self], vec_ids[not_self], scores[not_self])], k
            )
        )
    return top_k_hits(batch_hits, k)
