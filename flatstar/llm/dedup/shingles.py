"""Convert texts to weighted sets of word shingles."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from flatstar.llm.common.arrays import mix64, offsets_of, positions_within, run_starts
from flatstar.llm.common.words import WHITE_SPACE, split_words


@dataclass(frozen=True)
class WeightedSets:
    """Non-empty sparse weighted sets, concatenated into flat arrays."""

    owners: np.ndarray  # set index of each element, in ascending order
    elements: np.ndarray  # unsigned 64-bit, distinct within a set
    weights: np.ndarray  # positive

    def totals(self) -> np.ndarray:
        return np.bincount(self.owners, self.weights)


def weighted_shingles(texts: pa.Array, shingle_words: int) -> WeightedSets:
    """Return each text's hashed shingles of `shingle_words` lower-cased words. Shorter or empty texts yield one.

    A shingle that occurs n times has weight 1 + ln n, so repetition counts but a repeated line can't dominate.
    """
    words = split_words(texts, WHITE_SPACE)
    offsets = offsets_of(np.maximum(words.counts, shingle_words))
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    padded_hashes[offsets[words.owners] + positions_within(words.counts)] = (
        words.vocabulary_hashes()[words.codes]
    )
    rolling_hashes = padded_hashes[: len(padded_hashes) - shingle_words + 1].copy()
    for shift in range(1, shingle_words):
        rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
        rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]

    shingle_counts = np.diff(offsets) - shingle_words + 1
    set_ids = np.repeat(np.arange(len(texts)), shingle_counts)
    shingles = mix64(
        rolling_hashes[offsets[set_ids] + positions_within(shingle_counts)]
    )
    for text_shingles in np.split(shingles, offsets_of(shingle_counts)[1:-1]):
        text_shingles.sort()
    first_idx = np.flatnonzero(run_starts(set_ids, shingles))
    return WeightedSets(
        set_ids[first_idx],
        shingles[first_idx],
        1 + np.log(np.diff(first_idx, append=len(shingles))),
    )
