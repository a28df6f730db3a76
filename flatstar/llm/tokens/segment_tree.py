"""A segment tree that updates a document's token count after edits without re-encoding the full text."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flatstar.llm.common.arrays import offsets_of
from flatstar.llm.tokens.encoding import SPLIT_CONTEXT, PieceEncoder, split_pieces

# Number of pieces in a new leaf. Edits can grow a leaf to twice this size before it is split.
LEAF_PIECES = 16
CHARACTERS, TOKENS = 0, 1


@dataclass(frozen=True, order=True)
class Edit:
    """A replacement of the code points from `start` (inclusive) to `end` (exclusive)."""

    start: int
    end: int
    replacement: str


class SegmentTree:
    """A segment tree of character and token counts, where each leaf covers consecutive whole pre-tokens.

    `sums` has one row for characters and one for tokens. Node 1 is the root, node n has children 2n and 2n + 1,
    and the leaves occupy the second half of each row. Leaves may be empty.
    """

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @classmethod
    def over(cls, leaves: np.ndarray) -> SegmentTree:
        """Build a tree from leaves given as a row of character counts and a row of token counts."""
        width = 1 << max(leaves.shape[1] - 1, 0).bit_length()
        sums = np.zeros((2, 2 * width), np.int32)
        sums[:, width : width + leaves.shape[1]] = leaves
        while width > 1:
            np.add(
                sums[:, width : 2 * width : 2],
                sums[:, width + 1 : 2 * width : 2],
                out=sums[:, width // 2 : width],
            )
            width //= 2
        return cls(sums)

    @property
    def tokens(self) -> int:
        return int(self.sums[TOKENS, 1])

    def apply(
        self, text: str, edits: Sequence[Edit], encoder: PieceEncoder
    ) -> tuple[str, int]:
        """Apply sorted, non-overlapping edits to the tree. Returns the new text and the re-encoded character count."""
        parts = []
        updates = []
        prev_end = 0
        chars_reencoded = 0
        for region in self._regions(edits, len(text)):
            rewritten = region.rewrite(text)
            parts += [text[prev_end : region.start], rewritten]
            updates.append(
                (
                    region.first,
                    region.last,
                    _leaves(rewritten, region.last - region.first + 1, encoder),
                )
            )
            prev_end = region.end
            chars_reencoded = chars_reencoded + len(rewritten)
        if all(leaves.shape[1] == last - first + 1 for first, last, leaves in updates):
            for update in updates:
                self._overwrite(*update)
        else:
            self._regrow(updates)
        return "".join([*parts, text[prev_end:]]), chars_reencoded

    def _regions(self, edits: Sequence[Edit], text_length: int) -> list[_Region]:
        """Return the leaf ranges affected by `edits`, with enough context that their outer split points stay valid."""
        regions: list[_Region] = []
        for edit in edits:
            first, start = self._leaf_at(max(edit.start - SPLIT_CONTEXT, 0))
            last, last_start = self._leaf_at(
                max(min(edit.end + SPLIT_CONTEXT, text_length) - 1, 0)
            )
            if not regions or first > regions[-1].last:
                regions.append(_Region(first, last, start, start, []))
            regions[-1].last, regions[-1].end = last, last_start + int(
                self.sums[CHARACTERS, last]
            )
            regions[-1].edits.append(edit)
        return regions

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing the character at `position`, and that leaf's starting character offset."""
        char_counts = self.sums[CHARACTERS]
        node = 1
        offset = 0
        while 2 * node < len(char_counts):
            node *= 2
            if position >= offset + char_counts[node]:
                offset = offset + int(char_counts[node])
                node = node + 1
        return node, offset

    def _overwrite(self, first: int, last: int, leaves: np.ndarray) -> None:
        self.sums[:, first : last + 1] = leaves
        while first > 1:
            first, last = first // 2, last // 2
            children = self.sums[:, 2 * first : 2 * last + 2]
            self.sums[:, first : last + 1] = children[:, ::2] + children[:, 1::2]

    def _regrow(self, updates: list[tuple[int, int, np.ndarray]]) -> None:
        """Rebuild the tree to fit more leaves, reusing the counts of unchanged leaves."""
        parts, next_leaf = [], self.sums.shape[1] // 2
        for first, last, leaves in updates:
            parts += [self.sums[:, next_leaf:first], leaves]
            next_leaf = last + 1
        leaves = np.hstack([*parts, self.sums[:, next_leaf:]])
        self.sums = SegmentTree.over(leaves[:, leaves[CHARACTERS] > 0]).sums


@dataclass
class _Region:
    """Leaf nodes `first` to `last` (inclusive), covering the characters from `start` to `end` (exclusive)."""

    first: int
    last: int
    start: int
    end: int
    edits: list[Edit]

    def rewrite(self, text: str) -> str:
        parts, prev_end = [], self.start
        for edit in self.edits:
            parts += [text[prev_end : edit.start], edit.replacement]
            prev_end = edit.end
        return "".join([*parts, text[prev_end : self.end]])


def _leaves(text: str, n_leaves: int, encoder: PieceEncoder) -> np.ndarray:
    """Encode `text` into `n_leaves` leaves, or more if they would exceed the maximum leaf size."""
    pieces, _ = split_pieces(pa.array([text]))
    if len(pieces) > 2 * LEAF_PIECES * n_leaves:
        n_leaves = len(pieces) // LEAF_PIECES
    bounds = np.arange(n_leaves + 1) * len(pieces) // n_leaves
    sizes = (pc.utf8_length(pieces), pc.list_value_length(encoder.encode_each(pieces)))
    return np.stack([np.diff(offsets_of(size.to_numpy())[bounds]) for size in sizes])
