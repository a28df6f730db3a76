"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration relabels every node with the minimum of itself and its neighbours under some ordering, until no
edges remain. Separate components are never merged. Iterations alternate between ordering by id, which collapses
stars and cliques immediately, and by a reseeded hash, which shrinks even long chains by a constant fraction.
The number of iterations is therefore logarithmic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatstar.operators.relational import TASK_ROWS
from flatstar.sources.scratch import materialize, materialize_with_metric

MIN_FILES = 4


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`node`, `other`) with the lowest node id in its `component`.

    Node ids are integers. Nodes that only have self-loops are excluded.
    """
    edges_df, edge_count = materialize_with_metric(
        _symmetrize_edges(edges_df), F.count("*")
    )
    num_files = MIN_FILES + edge_count // TASK_ROWS
    label_mappings = []
    while edge_count:
        label_mappings.append(
            materialize(
                _relabel_nodes(edges_df, len(label_mappings)).coalesce(num_files)
            )
        )
        for endpoint in ("node", "other"):
            edges_df = (
                edges_df.join(label_mappings[-1].toDF(endpoint, "name"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("name", endpoint)
            )
        edges_df, edge_count = materialize_with_metric(
            _symmetrize_edges(edges_df).coalesce(num_files), F.count("*")
        )

    labels_df = (
        label_mappings.pop() if label_mappings else edges_df.toDF("node", "name")
    )
    if not label_mappings:
        return labels_df.withColumnRenamed("name", "component")
    for mapping_df in reversed(label_mappings):
        relabelled_df = mapping_df.join(
            labels_df.toDF("name", "later_name"), "name", "left"
        )
        labels_df = materialize(
            relabelled_df.select(
                "node", F.coalesce("later_name", "name").alias("name")
            ).coalesce(num_files)
        )
    component_ids_df = labels_df.groupBy("name").agg(F.min("node").alias("component"))
    return labels_df.join(component_ids_df, "name").select("node", "component")


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    both_directions = F.array(F.struct("node", "other"), reversed_edge)
    return (
        edges_df.where(F.col("node") != F.col("other"))
        .select(F.inline(both_directions))
        .distinct()
    )


def _relabel_nodes(edges_df: DataFrame, iteration: int) -> DataFrame:
    candidate_labels = [
        F.struct(
            (
                F.xxhash64(F.lit(iteration), endpoint)
                if iteration % 2
                else F.col(endpoint)
            ).alias("place"),
            F.col(endpoint).alias("name"),
        )
        for endpoint in edges_df.columns
    ]
    return edges_df.groupBy("node").agg(
        F.min(F.least(*candidate_labels))["name"].alias("name")
    )
