"""Order-preserving packing of documents into training sequences, using dynamic programming.

The corpus is treated as one token stream ordered by `doc_id`. A sequence may end at a document boundary with no
penalty, at a sentence boundary with a small one, or inside an overlong sentence with a larger one. Cut points
minimise padding plus penalties. The stream is split into shards of consecutive documents, each solved exactly and
independently. Sharding adds at most one partially filled sequence to the several hundred in each shard.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatstar.llm.common.arrays import offsets_of, positions_within, run_starts
from flatstar.llm.common.frames import share
from flatstar.llm.common.words import map_batches, text_slices
from flatstar.llm.tokens.encoding import PieceEncoder

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
SENTENCE_END = r"[.!?…。！？][\"'”’»)\]]*\s*$|\n\s*$"
TASK_BYTES = 32 << 20
SAMPLES_PER_SHARD = 8
MAX_SHARDS = 100_000
SEQUENCES_PER_SHARD = 1 << 40


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. Penalties are measured in padding tokens."""

    end_id: int
    length: int = 4096
    sentence_penalty: int = 24
    forced_penalty: int = 128
    longest_sentence: int = (
        128  # in tokens; longer sentences may be cut at multiples of this
    )
    shard_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if min(self.length, self.longest_sentence, self.shard_bytes) < 1:
            raise ValueError("lengths and sizes must be positive")


def pack_sequences(
    documents: DataFrame, tokenizer_path: str, config: PackingConfig
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece with `ids` as little-endian uint32.

    Each document is encoded as the ids of its `text` followed by `end_id`, for a total of `doc_tokens`. A piece
    holds `length` ids beginning at `start`, and is placed at `offset` in `sequence_id`. Sequence ids increase with
    `doc_id` but are not contiguous. The output is independent of input partitioning, so it is deterministic across
    reruns and task retries.

    Null or empty text is encoded as just `end_id`, and long text spans as many sequences as needed. Rows with a
    duplicate `doc_id` are all packed, ordered by text, and null ids sort first. Other columns are ignored.
    Empty input returns no rows.
    """
    encoder = share(documents.sparkSession, PieceEncoder.load(tokenizer_path))
    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in groupby(
            _split_by_shard(batches), key=lambda batch: batch["shard"][0].as_py()
        ):
            first_sequence_id = shard * SEQUENCES_PER_SHARD
            for chunk in _chunk_by_bytes(shard_batches, 2 * config.shard_bytes):
                pieces = _pack_chunk(chunk, encoder.value, config, first_sequence_id)
                first_sequence_id = pieces["sequence_id"][-1].as_py() + 1
                yield pieces

    sharded = _assign_shards(texts, config.shard_bytes)
    return map_batches(
        sharded.sortWithinPartitions("doc_id", "text"), pack_partition, PIECES_SCHEMA
    )


def find_optimal_cuts(
    positions: list[int], penalties: list[int], max_length: int
) -> list[int]:
    """Return the minimum-cost cuts from the first to the last of the sorted `positions`, at most `max_length` apart.

    Total padding is `max_length` per sequence minus the token count, which is constant. The cost of cutting at a
    position is therefore its penalty, plus `max_length`, plus the minimum cost within the preceding `max_length`
    tokens. A monotonic deque tracks this sliding-window minimum.
    """
    predecessors = [0] * len(positions)
    window = deque([(0, positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while position - window[0][1] > max_length:
            window.popleft()
        cost, _, predecessors[index] = window[0]
        cost += max_length + penalties[index]
        while window[-1][0] >= cost:
            window.pop()
        window.append((cost, position, index))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _assign_shards(texts: DataFrame, shard_bytes: int) -> DataFrame:
    """Add a `shard` column for `doc_id` ranges of about `shard_bytes`, and assign shards to partitions round-robin.

    Unlike Spark's range partitioning, the range boundaries are deterministic across runs.
    """
    row_bytes = F.octet_length("text") + 1
    total_bytes = texts.agg(F.sum(row_bytes)).first()[0] or 0
    n_shards = min(math.ceil(total_bytes / shard_bytes), MAX_SHARDS)
    if n_shards <= 1:
        return texts.withColumn("shard", F.lit(0)).repartition(1)
    uniform = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
    sample = (
        texts.where(uniform < row_bytes * (n_shards * SAMPLES_PER_SHARD / total_bytes))
        .select("doc_id")
        .dropna()
        .distinct()
    )
    boundary_ids = np.sort(sample.toArrow()["doc_id"].to_numpy())[
        SAMPLES_PER_SHARD::SAMPLES_PER_SHARD
    ]

    def lookup_shard(ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                boundary_ids,
                ids.fill_null(np.iinfo(np.int64).min).to_numpy(),
                side="right",
            )
        )

    n_partitions = min(
        n_shards,
        max(
            texts.sparkSession.sparkContext.defaultParallelism,
            total_bytes // TASK_BYTES,
        ),
    )
    sharded = texts.withColumn(
        "shard", F.arrow_udf(lookup_shard, "bigint")("doc_id").cast("int")
    )
    return sharded.repartitionById(n_partitions, "shard")


def _split_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _split_by(batch, batch["shard"].to_numpy()).values()


def _chunk_by_bytes(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's rows in chunks of about `chunk_bytes`, so that an oversized shard does not exhaust memory."""

    def assign_chunk_ids() -> Iterator[tuple[int, pa.RecordBatch]]:
        bytes_seen = 0
        for batch in batches:
            offsets = bytes_seen + offsets_of(
                pc.binary_length(batch["text"]).to_numpy() + 16
            )
            bytes_seen = offsets[-1]
            yield from _split_by(batch, offsets[:-1] // chunk_bytes).items()

    for _, chunk in groupby(assign_chunk_ids(), key=lambda item: item[0]):
        yield pa.concat_batches([batch for _, batch in chunk])


def _split_by(
    batch: pa.RecordBatch, sorted_keys: np.ndarray
) -> dict[int, pa.RecordBatch]:
    bounds = [*np.flatnonzero(run_starts(sorted_keys)), len(batch)]
    return {sorted_keys[start]: batch[start:stop] for start, stop in pairwise(bounds)}


def _pack_chunk(
    chunk: pa.RecordBatch,
    encoder: PieceEncoder,
    config: PackingConfig,
    first_sequence_id: int,
) -> pa.RecordBatch:
    ids, doc_tokens, sentence_ends = _token_stream(
        chunk["text"], encoder, config.end_id
    )
    doc_starts = offsets_of(doc_tokens)
    positions, penalties = _cut_candidates(doc_starts, sentence_ends, config)
    cuts = np.array(
        find_optimal_cuts(positions.tolist(), penalties.tolist(), config.length)
    )
    bounds = np.union1d(doc_starts, cuts)
    starts = bounds[:-1]
    doc_indices = np.searchsorted(doc_starts, starts, side="right") - 1
    sequence_indices = np.searchsorted(cuts, starts, side="right") - 1
    buffers = [
        None,
        pa.py_buffer(4 * bounds),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "start": starts - doc_starts[doc_indices],
            "length": np.diff(bounds),
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - cuts[sequence_indices],
            "ids": pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
                pa.binary()
            ),
        }
    )


def _token_stream(
    texts: pa.Array, encoder: PieceEncoder, end_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated token ids, per-document token counts and offsets of sentence ends inside documents."""
    ids, doc_tokens, sentence_ends = [], [], []
    for _, text_slice in text_slices(texts):
        encoded = encoder.encode(text_slice)
        token_offsets = encoded.tokens_before()
        text_bounds = token_offsets[encoded.text_starts]
        is_sentence_end = pc.match_substring_regex(
            encoded.vocabulary, SENTENCE_END
        ).to_numpy(zero_copy_only=False)
        ends = token_offsets[1:][is_sentence_end[encoded.codes]]
        doc_indices = np.searchsorted(text_bounds, ends, side="right") - 1
        sentence_ends.append(
            (ends + doc_indices)[ends > text_bounds[doc_indices]] + sum(map(len, ids))
        )
        doc_tokens.append(np.diff(text_bounds) + 1)
        ids.append(np.insert(encoded.all_ids(), text_bounds[1:], end_id))
    return (
        np.concatenate(ids),
        np.concatenate(doc_tokens),
        np.concatenate(sentence_ends),
    )


def _cut_candidates(
    doc_starts: np.ndarray, sentence_ends: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted candidate cut positions, at most one sequence length apart, and their penalties."""
    sentence_ends = sentence_ends[run_starts(sentence_ends)]
    natural_cuts = np.sort(np.concatenate([doc_starts, sentence_ends]))
    step = min(config.longest_sentence, config.length)
    cuts_per_gap = (np.diff(natural_cuts) - 1) // step
    forced_cuts = (
        np.repeat(natural_cuts[:-1], cuts_per_gap)
        + (positions_within(cuts_per_gap) + 1) * step
    )
    cuts_by_type = (doc_starts, sentence_ends, forced_cuts)
    positions = np.concatenate(cuts_by_type)
    penalties = np.repeat(
        [0, config.sentence_penalty, config.forced_penalty],
        [len(cuts) for cuts in cuts_by_type],
    )
    order = np.argsort(positions, kind="stable")
    return positions[order], penalties[order]
