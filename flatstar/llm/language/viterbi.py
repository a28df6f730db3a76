"""Batched Viterbi decoding with a constant penalty for switching labels."""

from __future__ import annotations

import numpy as np

from flatstar.llm.common.arrays import offsets_of


def best_paths(
    scores: np.ndarray, codes: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return a label for each item, maximising each sequence's total score minus `switch_penalty` per switch.

    Sequences of the given `lengths` are concatenated in `codes`, and `scores[code]` holds one score per label.
    They are decoded in lockstep, sorted longest first, so the active sequences always form a prefix.
    """
    order = np.argsort(-lengths, kind="stable")
    seq_offsets = offsets_of(lengths)[order]
    active_counts = np.searchsorted(
        -lengths[order], -np.arange(lengths.max(initial=0))
    ).tolist()
    step_offsets = offsets_of(np.array(active_counts, dtype=np.int64)).tolist()
    emission_scores = np.ascontiguousarray(scores.T)

    path_scores = np.zeros((len(emission_scores), len(lengths)), scores.dtype)
    is_best, is_switch = np.zeros((2, len(emission_scores), len(codes)), dtype=bool)
    for step, num_active in enumerate(active_counts):
        step_idx = slice(step_offsets[step], step_offsets[step + 1])
        active_scores = path_scores[:, :num_active]
        active_scores -= active_scores.max(axis=0)
        np.equal(active_scores, 0, out=is_best[:, step_idx])
        np.less(active_scores, -switch_penalty, out=is_switch[:, step_idx])
        np.maximum(active_scores, -switch_penalty, out=active_scores)
        active_scores += emission_scores.take(
            codes[seq_offsets[:num_active] + step], axis=1
        )

    backpointers = is_best.argmax(axis=0)
    labels = path_scores.argmax(axis=0)
    path = np.zeros(len(codes), np.intp)
    seq_idx = np.arange(len(lengths))
    for step, num_active in reversed(list(enumerate(active_counts))):
        step_idx = step_offsets[step] + seq_idx[:num_active]
        active_labels = labels[:num_active]
        path[seq_offsets[:num_active] + step] = active_labels
        np.copyto(
            active_labels,
            backpointers[step_idx],
            where=is_switch[active_labels, step_idx],
        )
    return path
