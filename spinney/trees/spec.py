"""Hyperparameters of a single classification tree."""

from __future__ import annotations

from dataclasses import dataclass

CRITERIA = ("gini", "entropy", "log_loss")
SPLITTERS = ("best", "random")
# The root is node 1 and the children of k are 2k and 2k + 1, so node IDs fit in 31 bits.
MAX_DEPTH = 30


@dataclass(frozen=True)
class TreeSpec:
    """Stopping criteria and split selection settings for a tree.

    Attributes:
        max_depth: Nodes at this depth are leaves; the root has depth 0.
        min_split: Minimum number of rows required to split a node.
        min_leaf: Minimum number of rows required in each child of a split.
        min_gain: Minimum impurity decrease, weighted by the node's fraction of all rows.
        complexity: Cost-complexity penalty per split, as a fraction of the root's errors; 0 disables pruning.
        criterion: ``gini``, or ``entropy`` in bits; ``log_loss`` is an alias for entropy.
        splitter: ``best`` evaluates every threshold; ``random`` draws one uniformly per feature.
        seed: Random seed for bootstrap sampling, feature sampling and random thresholds.
        part: ID of the dataset to train on when the input table combines several datasets.
    """

    max_depth: int = MAX_DEPTH
    min_split: int = 2
    min_leaf: int = 1
    min_gain: float = 0.0
    complexity: float = 0.0
    criterion: str = "gini"
    splitter: str = "best"
    seed: int = 0
    part: int = 0

    def __post_init__(self) -> None:
        if self.criterion not in CRITERIA:
            raise ValueError(
                f"criterion must be one of {CRITERIA}, not {self.criterion!r}"
            )
        if self.splitter not in SPLITTERS:
            raise ValueError(
                f"splitter must be one of {SPLITTERS}, not {self.splitter!r}"
            )
        if not 0 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(f"max_depth must lie between 0 and {MAX_DEPTH}")
        if min(self.min_split, self.min_leaf) < 1:
            raise ValueError("min_split and min_leaf must be positive")
        if min(self.min_gain, self.complexity) < 0:
            raise ValueError("min_gain and complexity must not be negative")


# Conventional defaults for a CART classification tree.
DEFAULT_TREE_SPEC = TreeSpec(max_depth=30, min_split=20, min_leaf=7, complexity=0.01)
DEFAULT_SURROGATES = 5
