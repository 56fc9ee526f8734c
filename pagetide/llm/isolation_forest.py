"""An isolation forest (Liu, Ting and Zhou, 2008), trained on inliers only.

Random splits isolate outliers at a shallower depth than inliers. A sample outside a node's training
range could have been isolated at that node had it been in the training set, so its path terminates
there with the corresponding probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees in arrays indexed by (tree, node). Node `n` has children `2n`, `2n + 1`."""

    feature: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    examples: np.ndarray
    resolution: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        resolution: np.ndarray,
        n_trees: int = 100,
        max_depth: int = 8,
    ) -> IsolationForest:
        """Fit each tree on up to `2 ** max_depth` of the `samples`. Requires at least two samples.

        `resolution` is a per-feature tolerance for insignificant differences. It prevents small
        deviations in a feature that is constant in the training data from scoring as anomalies.
        """
        rng = np.random.default_rng(0)
        shape = (n_trees, 2 << max_depth)
        sample_size = min(len(samples), 1 << max_depth)
        sample_idx = np.concatenate(
            [rng.permutation(len(samples))[:sample_size] for _ in range(n_trees)]
        )
        tree = np.repeat(np.arange(n_trees), sample_size)
        node = np.ones(n_trees * sample_size, int)
        feature = rng.integers(samples.shape[1], size=shape)
        fraction = rng.random(shape)
        low = np.full(shape, samples.max())
        high = np.full(shape, samples.min())
        sample_counts = np.zeros(shape, int)
        for _ in range(max_depth + 1):
            idx = (tree, node)
            values = samples[sample_idx, feature[idx]]
            np.add.at(sample_counts, idx, 1)
            np.minimum.at(low, idx, values)
            np.maximum.at(high, idx, values)
            threshold = low + fraction * (high - low)
            node = 2 * node + (values > threshold[idx])
        return cls(
            feature, threshold, low, np.maximum(low, high), sample_counts, resolution
        )

    def score(self, samples: np.ndarray) -> np.ndarray:
        """Return anomaly scores in [0, 1]: about 0.5 or less for inliers, higher for shorter paths."""
        n_trees, n_nodes = self.feature.shape
        tree = np.arange(n_trees)
        sample_idx = np.arange(len(samples))[:, None]
        node = np.ones((len(samples), n_trees), int)
        path_length = np.zeros(node.shape)
        reach_prob = np.ones(node.shape)
        for _ in range(n_nodes.bit_length() - 2):
            idx = (tree, node)
            feature = self.feature[idx]
            low = self.low[idx]
            high = self.high[idx]
            values = samples[sample_idx, feature]
            reach_prob *= self.examples[idx] > 1
            path_length += reach_prob
            distance = np.maximum(np.maximum(low - values, values - high), 0)
            reach_prob *= 1 - distance / (
                distance + high - low + self.resolution[feature]
            )
            node = 2 * node + (np.minimum(values, high) > self.cut[idx])
        path_length += reach_prob * _average_path_length(self.examples)[tree, node]
        return 2 ** (
            -path_length.mean(axis=1) / _average_path_length(self.examples[0, 1])
        )


def _average_path_length(n_samples: np.ndarray) -> np.ndarray:
    """Return the expected leaf depth of a tree built by random splits on `n_samples` samples."""
    harmonic = np.cumsum(1 / np.arange(1, np.max(n_samples) + 2))
    return 2 * (harmonic[np.maximum(n_samples, 1) - 1] - 1)
