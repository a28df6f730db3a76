"""Vectorized tokenization of text batches, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.llm.common.arrays import offsets_of, slice_by_size

# Intermediate arrays use tens of bytes per byte of text, so tasks process each batch in slices of this size.
SLICE_BYTES = 2 << 20
# Each Arrow batch is held in both JVM and Python memory. Spark's default limit is eight times as large.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

# Single-character RE2 patterns for word separators other than the plain space.
WHITE_SPACE = r"[\t-\r\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
NON_LETTER = r"[^\pL\pM ]"


@dataclass(frozen=True)
class Words:
    """The lower-cased, dictionary-encoded words of a batch of texts, in order."""

    vocabulary: pa.Array  # distinct words
    codes: np.ndarray  # vocabulary index of each word
    owners: np.ndarray  # index of the text containing each word
    starts: np.ndarray  # offset of each word within its text, in code points
    lengths: np.ndarray  # length of each word, in code points
    counts: np.ndarray  # word count of each text

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        encoded = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )


def split_words(texts: pa.Array, separator: str) -> Words:
    """Tokenize non-null texts, splitting on spaces and on every character that matches `separator`."""
    tokens = pc.split_pattern(
        pc.replace_substring_regex(pc.utf8_lower(texts), separator, " "), " "
    )
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    lengths = pc.utf8_length(encoded.dictionary).to_numpy()[codes]
    char_offsets = offsets_of(lengths + 1)
    nonempty_idx = np.flatnonzero(lengths)
    text_idx = pc.list_parent_indices(tokens).to_numpy()[nonempty_idx]
    starts = (
        char_offsets[nonempty_idx] - char_offsets[tokens.offsets.to_numpy()][text_idx]
    )
    counts = np.bincount(text_idx, minlength=len(texts))
    return Words(
        encoded.dictionary,
        codes[nonempty_idx],
        text_idx,
        starts,
        lengths[nonempty_idx],
        counts,
    )


def text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield (row slice, texts) chunks of about `slice_bytes` without splitting a text. Nulls become empty strings."""
    # Workers are reused across jobs. Unlike Arrow's default allocator, the system one can release all freed memory.
    pa.set_memory_pool(pa.system_memory_pool())
    for row_slice in slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), slice_bytes
    ):
        yield row_slice, texts[row_slice].fill_null("")
    pa.system_memory_pool().release_unused()


def map_texts(
    text_col: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to `text_col` as an Arrow UDF, one slice of texts at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for _, chunk in text_slices(texts, slice_bytes)]
        )

    _limit_batches(SparkSession.active())
    return F.arrow_udf(apply_in_slices, return_type)(text_col)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a batch size limit suited to text, unless one is already configured."""
    _limit_batches(df.sparkSession)
    return df.mapInArrow(func, schema)


def _limit_batches(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
