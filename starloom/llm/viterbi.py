"""Viterbi decoding with a constant penalty for switching states.

The sequences in a batch are concatenated and split into lanes that run in lockstep. Each lane
starts from an initial guess and is recomputed whenever the previous lane's final scores differ from
it. Scores quickly become independent of their initial values, so this converges in a few passes
(Maleki et al., 2014), and the result is exact.
"""

import numpy as np

LANE_STEPS = 128


def best_spans(
    scores: np.ndarray, is_sequence_start: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and state of each span on the Viterbi path, in order.

    ``scores`` is an integer matrix of shape ``(steps, states)``. ``is_sequence_start`` marks the
    first step of each sequence. Ties prefer staying in the same state, then the lowest state index.
    """
    num_steps = len(scores)
    deficits = _score_deficits(scores, is_sequence_start, penalty)
    is_span_start = is_sequence_start | (np.roll(deficits, 1, axis=1) < -penalty)
    span_starts = np.maximum.accumulate(
        is_span_start * np.arange(num_steps, dtype=np.int32), axis=1
    )
    states = np.full(num_steps, -1)
    ends = np.flatnonzero(np.roll(is_sequence_start, -1))
    while len(ends):
        best_states = deficits[:, ends].argmax(axis=0)
        starts = span_starts[best_states, ends]
        states[starts] = best_states
        ends = starts[~is_sequence_start[starts]] - 1
    starts = np.flatnonzero(states >= 0)
    return starts, states[starts]


def _score_deficits(
    scores: np.ndarray, is_sequence_start: np.ndarray, penalty: int
) -> np.ndarray:
    """Return the best path score for each state and step, minus the maximum at that step."""
    num_steps, num_states = scores.shape
    padding = -num_steps % LANE_STEPS
    lane_scores = (
        np.pad(scores, [(0, padding), (0, 0)])
        .reshape(-1, LANE_STEPS, num_states)
        .transpose(1, 2, 0)
    )
    continuation_mask = (
        np.pad(~is_sequence_start, (0, padding)).reshape(-1, LANE_STEPS).T
    )
    deficits = np.empty(lane_scores.shape, np.int32)
    initial_scores = np.zeros(lane_scores.shape[1:], np.int32)
    stale_lanes = np.arange(lane_scores.shape[2])
    while len(stale_lanes):
        lanes = lane_scores.take(stale_lanes, axis=2)
        prev_scores = initial_scores[:, stale_lanes]
        for step_scores, is_continuation in zip(
            lanes, continuation_mask[:, stale_lanes]
        ):
            step_scores += np.maximum(prev_scores, -penalty) * is_continuation
            step_scores -= step_scores.max(axis=0)
            prev_scores = step_scores
        deficits[:, :, stale_lanes] = lanes
        boundary_scores = (
            np.roll(np.maximum(deficits[-1], -penalty), 1, axis=1)
            * continuation_mask[0]
        )
        stale_lanes = np.flatnonzero((boundary_scores != initial_scores).any(axis=0))
        initial_scores = boundary_scores
    return deficits.transpose(1, 2, 0).reshape(num_states, -1)[:, :num_steps]
