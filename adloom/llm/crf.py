"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) tagging."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)
N_TAGS = 3

# Scores are fixed-point integers at this scale, so a path's score does not depend on summation order.
_UNITS_PER_NAT = 4096
_FORBIDDEN_SCORE = -500 * _UNITS_PER_NAT
_DECODING_STEPS = 256
_TRAINING_STEPS = 48


@dataclass(frozen=True)
class Crf:
    """A CRF with ``weights[tag, feature]`` and ``transitions[tag, next tag]`` stored as 32-bit integers."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        n_features: int,
        n_iterations: int = 60,
        l2_penalty: float = 0.1,
    ) -> Crf:
        """Fit the model by maximising the L2-regularised log-likelihood of ``tags`` with RMSProp.

        ``features[template, token]`` holds each token's feature ids. The tokens are split into equal-length chains,
        which are processed as a single batch.
        """
        chains = np.resize(
            np.arange(len(tags)), (-(-len(tags) // _TRAINING_STEPS), _TRAINING_STEPS)
        ).T
        features, one_hot_tags = (
            features[:, chains].astype(np.intp),
            np.eye(N_TAGS)[tags[chains]],
        )
        observed_counts = np.einsum("sca,scb->ab", one_hot_tags[:-1], one_hot_tags[1:])
        params = np.zeros((n_features + N_TAGS, N_TAGS))
        weights = params[:n_features]
        transitions = params[n_features:]
        squared_grads = np.ones_like(params)
        for learning_rate in np.linspace(1.0, 0.0, n_iterations, endpoint=False):
            tag_probs, expected_counts = marginals(
                sum(weights.take(ids, axis=0) for ids in features), transitions
            )
            errors = np.ascontiguousarray(
                (one_hot_tags - tag_probs).reshape(-1, N_TAGS).T
            )
            weight_grads = [
                sum(np.bincount(ids.ravel(), error, n_features) for ids in features)
                for error in errors
            ]
            gradient = (
                np.vstack(
                    [np.transpose(weight_grads), observed_counts - expected_counts]
                )
                - l2_penalty * params
            )
            squared_grads = 0.8 * squared_grads + gradient**2
            params += learning_rate * gradient / np.sqrt(squared_grads + 1)
        return cls(
            *(
                np.rint(param * _UNITS_PER_NAT).astype(np.int32, order="C")
                for param in (weights.T, transitions)
            )
        )

    def tag(self, features: np.ndarray, allowed: np.ndarray) -> np.ndarray:
        """Predict the most likely tag sequence, constrained by the ``allowed[tag, token]`` mask."""
        scores = np.stack(
            [sum(weights.take(ids) for ids in features) for weights in self.weights]
        )
        return viterbi(np.where(allowed, scores, _FORBIDDEN_SCORE), self.transitions)


def marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on ``scores[step, chain, tag]``, returning tag marginals and expected transition counts."""
    emissions = np.exp(scores - scores[..., :1])
    exp_transitions = np.exp(transitions)
    ones = np.ones((N_TAGS, 1))
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    scales = np.empty((*emissions.shape[:2], 1))
    for step in range(len(emissions)):
        if step:
            forward[step] *= forward[step - 1] @ exp_transitions
        scales[step] = forward[step] @ ones
        forward[step] /= scales[step]
    pair_sums = np.zeros_like(exp_transitions)
    for step in range(len(emissions) - 1, 0, -1):
        weighted_backward = emissions[step] * backward[step] / scales[step]
        backward[step - 1] = weighted_backward @ exp_transitions.T
        pair_sums += forward[step - 1].T @ weighted_backward
    return forward * backward, pair_sums * exp_transitions


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, block_size: int = _DECODING_STEPS
) -> np.ndarray:
    """Decode the highest-scoring path through ``scores[tag, token]``, with ``OUTSIDE`` as the start and end state.

    The sequence is split into blocks that are decoded as one vectorised batch. Each block computes its best path for
    every pair of preceding and final tags, and a block-level Viterbi pass then selects one. The result is exact.
    """
    n_tokens = scores.shape[1]
    n_blocks = scores.shape[1] // block_size + 1
    padded = np.full((N_TAGS, n_blocks * block_size), _FORBIDDEN_SCORE, np.int32)
    padded[OUTSIDE] = 0
    padded[:, :n_tokens] = scores
    emissions = np.ascontiguousarray(
        padded.reshape(N_TAGS, n_blocks, block_size).transpose(2, 0, 1)
    )

    best = transitions[:, :, None] + emissions[0]
    backpointers = np.zeros((block_size, *best.shape), np.int8)
    for step in range(1, block_size):
        from_outside, from_begin, from_inside = (
            best[:, [tag]] + transitions[tag][:, None] for tag in range(N_TAGS)
        )
        best = np.maximum(np.maximum(from_outside, from_begin), from_inside)
        backpointers[step] = (best != from_outside) * (
            np.int8(BEGIN) + (best != from_begin)
        )
        best += emissions[step]

    boundary_tags = _decode_boundary_tags(best)
    block_indices = np.arange(n_blocks)
    path = np.empty((block_size, n_blocks), np.int8)
    tags = boundary_tags[1:]
    for step in reversed(range(block_size)):
        path[step] = tags
        tags = backpointers[step, boundary_tags[:-1], tags, block_indices]
    return path.T.ravel()[:n_tokens]


def _decode_boundary_tags(block_scores: np.ndarray) -> np.ndarray:
    """Decode the tag before each block and the final tag from ``block_scores[previous tag, last tag, block]``."""
    best_scores = np.where(np.arange(N_TAGS) == OUTSIDE, 0.0, -np.inf)
    backpointers = []
    for scores in block_scores.transpose(2, 0, 1).astype(float):
        candidate_scores = best_scores[:, None] + scores
        backpointers.append(candidate_scores.argmax(axis=0))
        best_scores = candidate_scores.max(axis=0)
    boundary_tags = [OUTSIDE]
    for prev_tags in reversed(backpointers):
        boundary_tags.append(prev_tags[boundary_tags[-1]])
    return np.array(boundary_tags[::-1])
