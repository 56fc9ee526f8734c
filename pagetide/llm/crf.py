"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) for BIO tags."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pagetide.llm.arrays import lengths_to_bounds, concat_ranges

OUTSIDE, BEGIN, INSIDE = range(3)

# Added to the transition scores to forbid the invalid OUTSIDE -> INSIDE transition.
_TRANSITION_MASK = np.array([[0, 0, -np.inf], [0, 0, 0], [0, 0, 0]])


@dataclass(frozen=True)
class CrfTagger:
    """A CRF with emission `weights` by (tag, feature) and tag-to-tag transition scores in `steps`.

    Input is an array of feature indices with one column per token, split into sequences by
    `bounds`. Each sequence is implicitly padded with an OUTSIDE token at both ends.
    """

    weights: np.ndarray
    steps: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        bounds: np.ndarray,
        n_features: int,
        n_epochs: int = 60,
        l2_penalty: float = 0.5,
    ) -> CrfTagger:
        """Maximise the L2-regularised log-likelihood of `tags` using Adam updates."""
        params = np.zeros(3 * n_features + 9)
        tagger = cls(params[9:].reshape(3, -1), params[:9].reshape(3, 3))
        moment1, moment2 = np.zeros((2, len(params)))
        for epoch in range(1, n_epochs + 1):
            transition_grad, weight_grad = tagger.gradient(features, tags, bounds)
            grad = (
                np.concatenate([transition_grad.ravel(), weight_grad.ravel()])
                - l2_penalty * params
            )
            moment1 += 0.2 * (grad - moment1)
            moment2 += 0.2 * (grad**2 - moment2)
            params += (
                0.3 * (1 - epoch / (n_epochs + 1)) * moment1 / (np.sqrt(moment2) + 0.1)
            )
        return tagger

    def gradient(
        self, features: np.ndarray, tags: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return log-likelihood gradients (observed minus expected counts) for `steps` and `weights`."""
        scores = self.scores(features)
        emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        transitions = np.exp(self.steps + _TRANSITION_MASK)
        starts = bounds[:-1][np.diff(bounds) > 0]
        ends = bounds[1:][np.diff(bounds) > 0]
        timesteps = _indices_by_timestep(starts, ends)[1:]

        prev_forward, forward = np.zeros((2, *scores.shape))
        prev_forward[starts, OUTSIDE] = 1
        forward[starts] = _normalise_rows(transitions[OUTSIDE] * emissions[starts])
        for idx in timesteps:
            prev_forward[idx] = forward[idx - 1]
            forward[idx] = _normalise_rows(
                prev_forward[idx] @ transitions * emissions[idx]
            )
        backward = emissions.copy()
        backward[ends - 1] *= transitions[:, OUTSIDE]
        for idx in reversed(timesteps):
            backward[idx - 1] *= _normalise_rows(backward[idx] @ transitions.T)

        incoming = prev_forward @ transitions
        backward /= (incoming * backward).sum(axis=1, keepdims=True)
        observed = np.eye(3)[tags]
        residuals = observed - incoming * backward
        prev_observed = np.roll(observed, 1, axis=0)
        prev_observed[starts] = prev_forward[starts]
        transition_grad = prev_observed.T @ observed - transitions * (
            prev_forward.T @ backward
        )
        transition_grad[:, OUTSIDE] += residuals[ends - 1].sum(axis=0)
        weight_grad = [
            np.bincount(
                features.ravel(), np.tile(column, len(features)), self.weights.shape[1]
            )
            for column in residuals.T
        ]
        return transition_grad, np.array(weight_grad)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return each token's emission score for each tag, relative to OUTSIDE."""
        scores = np.zeros((3, features.shape[1]))
        for tag in (BEGIN, INSIDE):
            relative_weights = self.weights[tag] - self.weights[OUTSIDE]
            for feature_ids in features:
                scores[tag] += relative_weights[feature_ids]
        return scores.T

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the most likely tags using Viterbi decoding.

        A token is OUTSIDE on every optimal path if any other tag costs more than the adjacent
        transitions could gain. This prunes nearly all tokens, so only the remaining runs are decoded.
        """
        scores = self.scores(features)
        transitions = self.steps + _TRANSITION_MASK
        # Retagging a token as OUTSIDE forces a following INSIDE token to become BEGIN.
        retag_cost = np.append(
            np.maximum(scores[1:, INSIDE] - scores[1:, BEGIN], 0), 0
        )[: len(scores)]
        entity_score = np.maximum(scores[:, BEGIN], scores[:, INSIDE])
        is_candidate = np.pad(
            entity_score + retag_cost + self._most_from_steps() >= 0, 1
        )
        edges = is_candidate[:-1] != is_candidate[1:]
        edges[bounds] = True
        starts = np.flatnonzero(edges & is_candidate[1:])
        ends = np.flatnonzero(edges & is_candidate[:-1])

        positions = concat_ranges(starts, ends - starts)
        run_bounds = lengths_to_bounds(ends - starts)
        best_scores = scores[positions]
        backpointers = np.zeros((len(positions), 3), np.int8)
        best_scores[run_bounds[:-1]] += transitions[OUTSIDE]
        timesteps = _indices_by_timestep(run_bounds[:-1], run_bounds[1:])[1:]
        for idx in timesteps:
            path_scores = best_scores[idx - 1, :, None] + transitions
            backpointers[idx] = path_scores.argmax(axis=1)
            best_scores[idx] += path_scores.max(axis=1)
        path = (best_scores + transitions[:, OUTSIDE]).argmax(axis=1)
        for idx in reversed(timesteps):
            path[idx - 1] = backpointers[idx, path[idx]]
        tags = np.zeros(len(scores), np.int8)
        tags[positions] = path
        return tags

    def _most_from_steps(self) -> float:
        """Return the maximum transition score a path can lose by retagging one token as OUTSIDE."""
        transitions = self.steps + _TRANSITION_MASK
        incoming_loss = (transitions[:, BEGIN:] - transitions[:, [OUTSIDE]]).max(axis=0)
        retag_loss = (transitions[INSIDE] - transitions[BEGIN]).max()
        replacement = transitions[OUTSIDE, [OUTSIDE, BEGIN, BEGIN]] - [0, 0, retag_loss]
        return float(
            (incoming_loss + (transitions[BEGIN:] - replacement).max(axis=1)).max()
        )


def _indices_by_timestep(starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Return, for each timestep, the token indices of all sequences long enough to reach it."""
    indices = []
    while len(starts):
        indices.append(starts)
        has_next = starts + 1 < ends
        starts = starts[has_next] + 1
        ends = ends[has_next]
    return indices


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
