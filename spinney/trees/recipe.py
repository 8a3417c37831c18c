"""Training configuration for a set of trees, in the form that is serialized and sent to tasks.

Every random choice is a hash of the tree's seed and a row id or node number. A task retried after
executor loss therefore makes the same choices, and partitioning never affects the model.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np

from spinney.arrays import mix64
from spinney.trees.binning import Binning
from spinney.trees.routing import node_dtype
from spinney.trees.spec import TreeSpec

_SAMPLE, _FEATURES, _THRESHOLDS = 1, 2, 3
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)])


class TrainingConfig:
    """Per-tree hyperparameters as arrays indexed by tree number, plus the options shared by all trees.

    ``totals`` maps each ``part`` (subset) of the training table to its row count and positive count.
    """

    def __init__(
        self,
        specs: Sequence[TreeSpec],
        binning: Binning,
        totals: Mapping[int, Sequence[int]],
        bootstrap: bool,
        features_per_node: int | None,
        surrogates: int,
        rows_per_tree: int | None = None,
    ):
        self.specs = specs
        self.binning = binning
        self.totals = totals
        self.bootstrap = bootstrap
        self.features_per_node = features_per_node
        self.rows_per_tree = rows_per_tree
        self.n_features = len(binning.features)
        self.width = min(features_per_node or self.n_features, self.n_features)
        self.random_ties = (
            features_per_node is not None and self.width == self.n_features
        )
        self.max_draws = math.ceil(self.n_features / self.width)
        self.surrogates = min(surrogates, self.n_features - 1)
        self.n_rows, self.positives = np.array(
            [totals.get(spec.part, (0, 0)) for spec in specs]
        ).T
        self.layout = node_dtype(
            binning, self.surrogates, "i4" if self.n_rows.max() < 2**30 else "i8"
        )
        root_errors = np.minimum(self.positives, self.n_rows - self.positives)
        self.part = np.array([spec.part for spec in specs])
        self.seed = mix64(np.array([spec.seed for spec in specs]))
        self.max_depth = np.array([spec.max_depth for spec in specs])
        self.min_leaf = np.array([spec.min_leaf for spec in specs], float)
        self.min_split = np.array(
            [max(spec.min_split, 2 * spec.min_leaf) for spec in specs]
        )
        self.min_gain = np.array([spec.min_gain for spec in specs]) * self.n_rows
        self.split_price = np.array([spec.complexity for spec in specs]) * root_errors
        self.entropy = np.array([spec.criterion != "gini" for spec in specs])
        self.random_cut = np.array([spec.splitter == "random" for spec in specs])
        self._poisson = np.searchsorted(
            _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
        ).astype(np.uint8)

    def weights(
        self, trees: np.ndarray, row_hashes: np.ndarray, parts: np.ndarray
    ) -> np.ndarray:
        """Return each row's sample count per tree, given its hashed id. Bootstrap counts are Poisson with mean 1."""
        included = (self.part[trees, None] == parts).view(np.uint8)
        if not self.bootstrap:
            return included
        random_bits = self._draw(_SAMPLE, trees, row_hashes)
        if self.rows_per_tree:
            included *= (random_bits & 2**48 - 1) / 2**48 * self.n_rows[
                trees, None
            ] < self.rows_per_tree
        return included * self._poisson.take((random_bits >> 48).view(np.intp))

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that are eligible for splitting.

        A node whose error count does not exceed the split penalty is excluded, since any subtree below it
        would be pruned.
        """
        tree = nodes["tree"]
        n_rows = nodes["n_rows"]
        positives = nodes["positives"]
        exceeds_penalty = (
            np.minimum(positives, n_rows - positives) > self.split_price[tree]
        )
        within_depth_limit = nodes["node"] >> self.max_depth[tree] == 0
        return within_depth_limit & exceeds_penalty & (n_rows >= self.min_split[tree])

    def all_features(self, nodes: np.ndarray) -> np.ndarray:
        return np.broadcast_to(
            np.arange(self.n_features), (len(nodes), self.n_features)
        )

    def candidates(self, nodes: np.ndarray, draw_counts: np.ndarray) -> np.ndarray:
        """Return each node's candidate features after ``draw_counts`` earlier feature subsets failed to split it."""
        features = self.all_features(nodes)
        if self.width == self.n_features:
            return features
        sort_keys = self._node_draw(
            _FEATURES, nodes, features
        ) >> 48 << 16 | features.astype(np.uint64)
        sorted_keys = np.sort(sort_keys.astype(np.uint32), axis=1)
        positions = (
            draw_counts[:, None] * self.width + np.arange(self.width)
        ) % self.n_features
        return (np.take_along_axis(sorted_keys, positions, axis=1) & 0xFFFF).astype(
            np.intp
        )

    def uniform(self, nodes: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return a deterministic uniform sample in [0, 1) for each node and candidate feature."""
        return (self._node_draw(_THRESHOLDS, nodes, features) >> 11) / 2.0**53

    def _node_draw(
        self, salt: int, nodes: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        return self._draw(
            salt,
            nodes["tree"],
            nodes["node"].astype(np.int64)[:, None] << 16 | features,
        )

    def _draw(self, salt: int, trees: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(self.seed[trees] + np.uint64(salt))[:, None] ^ keys.view(np.uint64)
        )
