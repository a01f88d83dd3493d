"""Batched Viterbi decoding with a constant penalty for every label change."""

import numpy as np

_LANE_LENGTH = 128


def _forward_pass(scores: np.ndarray, is_start: np.ndarray, penalty: int) -> np.ndarray:
    """Return the score of the best path ending at each label and position, relative to the best at that position.

    Positions are split into fixed-length lanes that are vectorized together, so one long sequence is no slower than
    many short ones. A lane is recomputed whenever its initial state differs from the state carried over from the
    previous lane. Score deficits are capped at the penalty, so the initial state quickly stops affecting the result
    and the lanes converge in a few passes.
    """
    n_labels, n_positions = scores.shape
    padding = -n_positions % _LANE_LENGTH
    lanes = (
        np.pad(scores, ((0, 0), (0, padding)))
        .reshape(n_labels, -1, _LANE_LENGTH)
        .transpose(2, 0, 1)
    )
    floors = (
        np.where(np.pad(is_start, (0, padding)), 0, -penalty)
        .astype(scores.dtype)
        .reshape(-1, _LANE_LENGTH)
        .T
    )
    relative_scores = np.zeros(lanes.shape, scores.dtype)
    initial_states = np.zeros(lanes.shape[1:], scores.dtype)
    stale_lanes = np.arange(lanes.shape[2])
    while len(stale_lanes):
        state = initial_states[:, stale_lanes]
        steps = np.ascontiguousarray(lanes[:, :, stale_lanes])
        for step, floor in zip(steps, floors[:, stale_lanes]):
            step += np.maximum(state, floor)
            step -= step.max(axis=0)
            state = step
        relative_scores[:, :, stale_lanes] = steps
        incoming_states = np.maximum(relative_scores[-1, :, :-1], floors[0, 1:])
        stale_lanes = (
            np.flatnonzero((incoming_states != initial_states[:, 1:]).any(axis=0)) + 1
        )
        initial_states[:, 1:] = incoming_states
    return relative_scores.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_positions]


def viterbi_decode(
    scores: np.ndarray, bounds: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the labels that maximize each sequence's total score, subtracting `penalty` for every label change.

    `scores` is an integer matrix of shape (n_labels, n_positions), and `bounds` delimits the sequences.
    Returns the sorted span starts and their labels. Ties favor keeping the current label, then the lowest label index.
    """
    n_positions = scores.shape[1]
    if not n_positions:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    is_start = np.zeros(n_positions + 1, bool)
    is_start[bounds] = True
    relative_scores = _forward_pass(scores, is_start[:-1], penalty)
    candidate_starts = np.flatnonzero(
        np.roll(relative_scores < -penalty, 1, axis=1) | is_start[:-1]
    )
    span_labels = np.full(n_positions, -1)
    ends = np.flatnonzero(is_start)[1:]
    # Backtrack one span per iteration, jumping to where the best path last switched to the span's label.
    while len(ends):
        labels = relative_scores[:, ends - 1].argmax(axis=0)
        starts = (
            candidate_starts[
                np.searchsorted(candidate_starts, labels * n_positions + ends) - 1
            ]
            - labels * n_positions
        )
        span_labels[starts] = labels
        ends = starts[~is_start[starts]]
    starts = np.flatnonzero(span_labels >= 0)
    return starts, span_labels[starts]
