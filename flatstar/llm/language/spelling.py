"""Orthographic word features: Unicode script and hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flatstar.llm.common.arrays import offsets_of

ORDERS = 4
BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS

# The main Unicode blocks of each script, as inclusive code point ranges. All other letters map to script id 0.
SCRIPTS = {
    "latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "gurmukhi": [(0x0A00, 0x0A7F)],
    "gujarati": [(0x0A80, 0x0AFF)],
    "tamil": [(0x0B80, 0x0BFF)],
    "telugu": [(0x0C00, 0x0C7F)],
    "kannada": [(0x0C80, 0x0CFF)],
    "malayalam": [(0x0D00, 0x0D7F)],
    "sinhala": [(0x0D80, 0x0DFF)],
    "thai": [(0x0E00, 0x0E7F)],
    "lao": [(0x0E80, 0x0EFF)],
    "tibetan": [(0x0F00, 0x0FFF)],
    "myanmar": [(0x1000, 0x109F)],
    "georgian": [(0x10A0, 0x10FF)],
    "ethiopic": [(0x1200, 0x139F)],
    "khmer": [(0x1780, 0x17FF)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
SCRIPT_COUNT = len(SCRIPTS) + 1
RANGE_FIRSTS, RANGE_LASTS, RANGE_SCRIPTS = np.array(
    sorted(
        [
            (0, 0, 0),
            *(
                (*bounds, idx)
                for idx, ranges in enumerate(SCRIPTS.values(), 1)
                for bounds in ranges
            ),
        ]
    )
).T


class EncodedWords:
    """A batch of words encoded as code points, with a space before and after each word."""

    def __init__(self, words: pa.Array):
        self._sizes = pc.utf8_length(words).to_numpy() + 1
        self._starts = offsets_of(self._sizes)[:-1]
        padded_text = " ".join(
            ["", *words.to_numpy(zero_copy_only=False), " " * ORDERS]
        )
        self._points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4")

    def scripts(self) -> np.ndarray:
        """Return each word's script id, based on its first letter."""
        first_letters = self._points[self._starts + 1]
        range_idx = np.searchsorted(RANGE_FIRSTS, first_letters, side="right") - 1
        return np.where(
            first_letters <= RANGE_LASTS[range_idx], RANGE_SCRIPTS[range_idx], 0
        )

    def gram_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Count the n-grams in each hash bucket, weighting each word by its entry in `word_counts`."""
        weights = np.repeat(word_counts, self._sizes).astype(np.float64)
        return sum(
            np.bincount(buckets, weights, BUCKETS + 1) for buckets in self._grams()
        )[:BUCKETS]

    def gram_sums(self, ngram_scores: np.ndarray) -> np.ndarray:
        """Sum each word's n-gram scores per row of `ngram_scores`. Rows have one entry per bucket and a trailing 0."""
        ngrams = list(self._grams())
        sums = [
            np.add.reduceat(sum(row[buckets] for buckets in ngrams), self._starts)
            for row in ngram_scores
        ]
        return np.stack(sums, axis=1)

    def _grams(self) -> Iterator[np.ndarray]:
        """Yield, per order, the bucket of the n-gram at each position, or `BUCKETS` if it crosses a word boundary."""
        length = int(self._sizes.sum())
        hashes = np.zeros(length, np.uint32)
        crosses_boundary = np.zeros(length, dtype=bool)
        for order in range(ORDERS):
            code_points = self._points[order : order + length]
            hashes = (hashes + code_points) * np.uint32(0x9E3779B1)
            yield np.where(
                crosses_boundary, BUCKETS, hashes >> (32 - BUCKET_BITS)
            ).astype(np.intp)
            if order:
                crosses_boundary |= code_points == ord(" ")
