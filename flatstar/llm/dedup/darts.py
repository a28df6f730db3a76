"""DartMinHash signatures of weighted sets (Christiani, 2020).

Each element's hash seeds a Poisson process that generates points (darts) in a weight-by-rank plane. A dart hits a
set if it falls below the set's weight for that element, so two sets share hits in proportion to their weighted
Jaccard similarity. Each dart is hashed to one signature coordinate, which keeps its lowest-ranked hit.

The planes are divided into unit cells, and darts are generated only for the cells a set covers, up to the rank that
yields about k ln k hits. A signature of k coordinates therefore costs k ln k + total weight, not k times as much.
"""

from __future__ import annotations

import math

import numpy as np

from flatstar.llm.common.arrays import mix64, positions_within, slice_by_size
from flatstar.llm.dedup.shingles import WeightedSets

NO_DART = np.iinfo(np.uint64).max
CELL_BATCH_SIZE = 1 << 14
# Odd multipliers that decorrelate the seeds of weight strips, rank intervals (ticks) and darts.
STRIP_STEP, TICK_STEP, DART_STEP = map(
    np.uint64, (0xD1B54A32D192ED03, 0x9E3779B97F4A7C15, 0x8CB92BA72F3D8DD7)
)
# Lookup table from 16 bits of a cell's hash to its dart count, which is Poisson-distributed with mean 1.
DARTS_IN_CELL = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


def compute_signatures(sets: WeightedSets, length: int) -> np.ndarray:
    """Return a signature of `length` darts per set. Coordinates match with probability equal to the set similarity."""
    strip_counts = np.ceil(sets.weights).astype(np.int64)
    element_idx = np.repeat(np.arange(len(strip_counts)), strip_counts)
    strip_idx = positions_within(strip_counts)
    set_ids = sets.owners[element_idx]
    coverage = sets.weights[element_idx] - strip_idx
    seeds = sets.elements[element_idx] + strip_idx.astype(np.uint64) * STRIP_STEP

    stop = np.ceil(length * (math.log(length) + 1.5) / sets.totals()).astype(np.int64)
    start = np.zeros_like(stop)
    signatures = np.full((len(stop), length), NO_DART)
    while len(set_ids):
        for idx in slice_by_size((stop - start)[set_ids], CELL_BATCH_SIZE):
            _throw_darts(
                signatures,
                set_ids[idx],
                seeds[idx],
                coverage[idx],
                start[set_ids[idx]],
                stop[set_ids[idx]],
            )
        is_incomplete = (signatures == NO_DART).any(axis=1)[set_ids]
        set_ids = set_ids[is_incomplete]
        seeds = seeds[is_incomplete]
        coverage = coverage[is_incomplete]
        start, stop = stop, 2 * stop
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return a signed 64-bit LSH bucket key for each band of each signature. Different bands get different keys."""
    keys = np.arange(num_bands, dtype=np.uint64) * STRIP_STEP
    for band_row in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = mix64(keys + band_row)
    return keys.view(np.int64)


def _throw_darts(
    signatures: np.ndarray,
    set_ids: np.ndarray,
    seeds: np.ndarray,
    coverage: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
) -> None:
    """Generate darts for unit-weight strips over ranks [`start`, `stop`) and update `signatures` in place."""
    strip = np.repeat(np.arange(len(seeds)), stop - start)
    tick = (start[strip] + positions_within(stop - start)).astype(np.uint64)
    cell_hashes = mix64(seeds[strip] + tick * TICK_STEP)
    dart_counts = DARTS_IN_CELL[(cell_hashes >> 48).view(np.int64)]
    cell = np.repeat(np.arange(len(dart_counts)), dart_counts)
    darts = mix64(
        cell_hashes[cell] + positions_within(dart_counts).view(np.uint64) * DART_STEP
    )
    strip = strip[cell]
    # Dart hash layout: 32 bits for the rank within the tick, 16 for the weight and 16 for the signature coordinate.
    rank = tick[cell] << 32 | darts >> 32
    rank[(darts >> 16 & 0xFFFF).view(np.int64) >= (coverage * 0x10000)[strip]] = NO_DART
    length = signatures.shape[1]
    np.minimum.at(
        signatures.ravel(),
        set_ids[strip] * length + ((darts & 0xFFFF).view(np.int64) * length >> 16),
        rank,
    )
