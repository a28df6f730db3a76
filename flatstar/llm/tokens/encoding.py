"""Piecewise text encoding with a cache, so that each worker avoids re-tokenizing repeated pieces.

A BPE tokenizer first splits text into pre-tokens and never merges across them. This module splits only at
guaranteed pre-token boundaries, so concatenating the pieces' token ids gives exactly the ids of the full text.
"""

from __future__ import annotations

import os
import string
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from flatstar.llm.common.arrays import offsets_of, slice_by_size

# A split point depends on at most this many characters on either side.
SPLIT_CONTEXT = 2
CACHE_BYTES = 40 << 20
ENCODE_BYTES = 64 << 10
PROBE_TEXT = "It's 12 o'clock,  isn't it?\nYes: naïve Ωμέγα café... \n\n done.\nx"

# Bit flags for UTF-8 bytes. SOLID bytes cannot start whitespace; non-ASCII whitespace starts with C2, E1, E2 or E3.
LETTER, SYMBOL, GRAPHIC, SOLID = 1, 2, 4, 8
BYTE_KINDS = np.zeros(256, np.uint8)
BYTE_KINDS[list(string.ascii_letters.encode())] |= LETTER
BYTE_KINDS[list((string.punctuation + " \n").encode())] |= SYMBOL
BYTE_KINDS[0x21:0x7F] |= GRAPHIC | SOLID
BYTE_KINDS[[*range(0xC3, 0xE1), *range(0xE4, 0xF5)]] |= SOLID


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("name the tokenizer's folder, or set TOKENIZER_DIR")
    return str(Path(directory, name))


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts without copying them. Returns the pieces and the index of each text's first piece."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    bounds = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)[bounds[0] : bounds[-1]]
    flags = BYTE_KINDS[data]
    is_split = np.zeros(len(data) + 1, dtype=bool)
    is_split[:-2] = (data[:-1] == ord(" ")) & (flags[1:] & SOLID > 0)
    is_split[1:-1] |= (flags[:-1] & LETTER > 0) & (flags[1:] & SYMBOL > 0)
    is_split[2:-1] |= (
        (flags[:-2] & GRAPHIC > 0) & (data[1:-1] == ord("\n")) & (flags[2:] & SOLID > 0)
    )
    is_split[bounds - bounds[0]] = True
    split_offsets = np.flatnonzero(is_split) + bounds[0]
    pieces = pa.LargeStringArray.from_buffers(
        len(split_offsets) - 1, pa.py_buffer(split_offsets), data_buffer
    )
    return pieces, np.searchsorted(split_offsets, bounds)


@dataclass(frozen=True)
class EncodedTexts:
    """A batch of texts stored as dictionary-encoded sequences of pieces."""

    vocabulary: pa.Array  # distinct pieces
    ids: pa.ListArray  # token ids of each distinct piece
    codes: np.ndarray  # vocabulary index of each piece
    text_starts: (
        np.ndarray
    )  # index of each text's first piece, followed by the total piece count

    def all_ids(self) -> np.ndarray:
        """Return the concatenated token ids of all texts."""
        return self.ids.take(self.codes).flatten().to_numpy()

    def tokens_before(self) -> np.ndarray:
        """Return the token offset of each piece, followed by the total token count."""
        return offsets_of(pc.list_value_length(self.ids).to_numpy()[self.codes])

    def characters_before(self) -> np.ndarray:
        """Return the code point offset of each piece, followed by the total code point count."""
        return offsets_of(pc.utf8_length(self.vocabulary).to_numpy()[self.codes])


class PieceEncoder:
    """A tokenizer with a bounded cache of encoded pieces. Special token strings are encoded as ordinary text."""

    def __init__(self, definition: str):
        # A task has one core. Extra threads would each hold a cache and a heap for the lifetime of the worker.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._definition = definition
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._forget()

    def __reduce__(self) -> tuple:
        return type(self), (self._definition,)

    @classmethod
    def load(cls, path: str) -> PieceEncoder:
        """Load a `tokenizers` file. Raises ValueError if splitting the probe text into pieces changes its ids."""
        encoder = cls(Path(path).read_text(encoding="utf-8"))
        probe = pa.array([PROBE_TEXT])
        if (
            encoder.encode(probe).all_ids().tolist()
            != encoder.encode_each(probe)[0].as_py()
        ):
            raise ValueError(
                f"{path} doesn't split its input at spaces and punctuation"
            )
        return encoder

    def encode(self, texts: pa.Array) -> EncodedTexts:
        """Encode non-null texts using the piece cache."""
        pieces, text_starts = split_pieces(texts)
        encoded = pieces.dictionary_encode()
        return EncodedTexts(
            encoded.dictionary,
            self._recall(encoded.dictionary),
            encoded.indices.to_numpy(),
            text_starts,
        )

    def encode_each(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, bypassing the piece cache."""
        chunks = [self._ids[:0]]
        for row_slice in slice_by_size(
            pc.binary_length(texts).to_numpy(), ENCODE_BYTES
        ):
            strings = texts[row_slice].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        return pa.concat_arrays(chunks)

    def _recall(self, pieces: pa.Array) -> pa.ListArray:
        if self._pieces.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        # Building the hash table on the few requested pieces is cheaper than building it on the whole cache.
        request_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )
        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        self._ids = pa.concat_arrays([self._ids, self.encode_each(misses)])
        self._pieces = pa.concat_arrays([self._pieces, misses])
        # The allocator would otherwise retain the old cache buffers, which are too small to reuse.
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
