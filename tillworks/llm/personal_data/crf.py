"""A linear-chain conditional random field (CRF) over begin, inside and outside (BIO) tags.

Tag 0 is outside; kind ``k`` has begin tag ``2k + 1`` and inside tag ``2k + 2``. Emission scores have
shape (positions, tags, sequences), and transitions are indexed as [previous tag, next tag].
"""

from __future__ import annotations

import numpy as np

OUTSIDE_TAG = 0

# Score for disallowed tags and transitions. It is finite so that sums and products with it do not produce NaN.
FORBIDDEN_SCORE = np.float32(-1e4)


def initial_transitions(num_kinds: int) -> np.ndarray:
    """Build transitions with one constraint: an inside tag must follow a begin or inside tag of the same kind."""
    transitions = np.zeros((2 * num_kinds + 1, 2 * num_kinds + 1), np.float32)
    for inside_tag in range(2, len(transitions), 2):
        transitions[:, inside_tag] = FORBIDDEN_SCORE
        transitions[inside_tag - 1 : inside_tag + 1, inside_tag] = 0
    return transitions


def loss_and_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of ``tags`` and its gradients with respect to emissions and transitions."""
    shifted = (emissions - emissions.max(axis=1, keepdims=True)).astype(np.float64)
    exp_emissions = np.exp(shifted)
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    scales = np.empty_like(exp_emissions[:, :1])
    for t in range(len(exp_emissions)):
        if t:
            forward[t] *= exp_transitions.T @ forward[t - 1]
        scales[t] = forward[t].sum(axis=0)
        forward[t] /= scales[t]
    exp_emissions /= scales
    for t in range(len(exp_emissions) - 1, 0, -1):
        backward[t - 1] = exp_transitions @ (exp_emissions[t] * backward[t])

    one_hot = (tags[:, None] == np.arange(len(transitions))[:, None]).astype(np.float64)
    observed_counts = np.tensordot(one_hot[:-1], one_hot[1:], ([0, 2], [0, 2]))
    expected_counts = exp_transitions * np.tensordot(
        forward[:-1], (exp_emissions * backward)[1:], ([0, 2], [0, 2])
    )
    loss = (
        np.log(scales).sum()
        - (shifted * one_hot).sum()
        - (transitions * observed_counts).sum()
    )
    return (
        loss,
        (forward * backward - one_hot).astype(emissions.dtype),
        (expected_counts - observed_counts).astype(emissions.dtype),
    )


def viterbi_decode(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the Viterbi path of each sequence, with shape (positions, sequences)."""
    tags = np.full(emissions[:, 0].shape, OUTSIDE_TAG, np.int16)
    # Score relative to the all-outside path so that scores do not drift with sequence length.
    transitions = transitions - transitions[OUTSIDE_TAG, OUTSIDE_TAG]
    candidates = np.flatnonzero(_may_contain_span(emissions, transitions))
    best_scores = emissions.take(candidates, axis=2)
    best_scores -= best_scores[:, :1]
    for t in range(1, len(best_scores)):
        best_scores[t] += (best_scores[t - 1][:, None] + transitions[:, :, None]).max(
            axis=0
        )
    tags[-1, candidates] = next_tags = best_scores[-1].argmax(axis=0)
    for t in range(len(best_scores) - 2, -1, -1):
        tags[t, candidates] = next_tags = (
            best_scores[t] + transitions[:, next_tags]
        ).argmax(axis=0)
    return tags


def _may_contain_span(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Check, for each sequence, whether any path could outscore the all-outside path.

    Uses an upper bound that is cheaper than full Viterbi decoding: every span start and end is scored with the best
    transition that could apply.
    """
    begin_tags = np.arange(1, len(transitions), 2)
    inside_tags = np.arange(2, len(transitions), 2)
    enter_score = transitions[OUTSIDE_TAG, begin_tags].max()
    switch_score = transitions[1:, begin_tags].max()
    exit_score = transitions[1:, OUTSIDE_TAG].max()
    continue_scores = np.maximum(
        transitions[begin_tags, inside_tags], transitions[inside_tags, inside_tags]
    )[:, None]
    initial_scores = emissions[0] - emissions[0, OUTSIDE_TAG]
    outside_bound = initial_scores[OUTSIDE_TAG]
    span_bounds = np.maximum(initial_scores[1::2], initial_scores[2::2])
    for scores in emissions[1:]:
        max_span_bound = span_bounds.max(axis=0)
        begin_bounds = (
            np.maximum(outside_bound + enter_score, max_span_bound + switch_score)
            + scores[1::2]
        )
        span_bounds = (
            np.maximum(begin_bounds, span_bounds + continue_scores + scores[2::2])
            - scores[OUTSIDE_TAG]
        )
        outside_bound = np.maximum(outside_bound, max_span_bound + exit_score)
    return np.maximum(outside_bound, span_bounds.max(axis=0)) > 0
