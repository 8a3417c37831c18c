"""Tree nodes as packed records, and the routing of a batch of binned rows through them.

A node record holds the index of its left child (0 at a leaf; the right child is at the next index) and a
list of rules: the primary split, then its surrogates. A rule sends a bin code left if it is at most ``cut``
or its bit is set in ``levels``; ``flip`` reverses the direction.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from spinney.arrays import mark_run_starts
from spinney.trees.binning import MISSING_CODE, Binning

NO_FEATURE = -1
# Maximum number of (row, tree) pairs that a task routes at a time.
MAX_PAIRS_PER_CHUNK = 2**16
# Nodes with at least this many rows are routed in bulk, which avoids a rule lookup per row.
LARGE_NODE_ROWS = 2**11


def node_dtype(binning: Binning, surrogates: int, count_type: str = "i4") -> np.dtype:
    rule_fields = [
        ("feature", "i2"),
        ("cut", binning.code_type),
        ("flip", "?"),
        ("gain", "f4"),
        ("levels", "u1", (binning.mask_bytes,)),
    ]
    return np.dtype(
        [
            ("tree", "i4"),
            ("node", "i4"),
            ("n_rows", count_type),
            ("positives", count_type),
            ("left", "i4"),
            ("missing_left", "?"),
            ("rules", rule_fields, (1 + surrogates,)),
        ]
    )


def create_leaves(
    dtype: np.dtype, trees: np.ndarray, node_numbers: np.ndarray | int
) -> np.ndarray:
    nodes = np.zeros(len(trees), dtype)
    nodes["tree"], nodes["node"] = trees, node_numbers
    nodes["rules"]["feature"] = NO_FEATURE
    return nodes


def create_children(parents: np.ndarray) -> np.ndarray:
    node_numbers = 2 * parents["node"][:, None] + np.arange(2)
    return create_leaves(parents.dtype, parents["tree"].repeat(2), node_numbers.ravel())


def has_split(nodes: np.ndarray) -> np.ndarray:
    return nodes["rules"]["feature"][:, 0] != NO_FEATURE


class RoutingResult(NamedTuple):
    """The outcome of routing rows down one level.

    ``left`` is true for rows that go left. ``lacking`` indexes the rows missing the primary split's feature,
    and ``by_majority`` those among them that took the default direction because no surrogate applied.
    """

    left: np.ndarray
    lacking: np.ndarray
    by_majority: np.ndarray


class Router:
    """Routes the rows of a bin code matrix. ``rows`` and ``node_idx`` are parallel arrays of row and node indices."""

    def __init__(self, nodes: np.ndarray, surrogates: bool = True):
        rules = nodes["rules"].T[: None if surrogates else 1]
        self.left = nodes["left"].astype(np.intp)
        self.missing_left = nodes["missing_left"].copy()
        self.feature = rules["feature"].copy()
        self.cut = rules["cut"].copy()
        self.flip = rules["flip"].copy()
        self.levels = rules["levels"].copy()

    def ask(
        self, rule_idx: int, codes: np.ndarray, rows: np.ndarray, node_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Evaluate rule ``rule_idx``, returning whether it sends each row left and whether it applies to that row."""
        feature = self.feature[rule_idx].take(node_idx)
        code = codes.take(feature * np.intp(codes.shape[1]) + rows)
        goes_left = code <= self.cut[rule_idx].take(node_idx)
        applies = code != MISSING_CODE
        if mask_bytes := self.levels.shape[2]:
            mask = self.levels[rule_idx].take(
                node_idx * mask_bytes + np.minimum(code >> 3, mask_bytes - 1)
            )
            goes_left |= (mask >> (code & 7)) & 1 > 0
        if rule_idx:
            goes_left ^= self.flip[rule_idx].take(node_idx)
            applies &= feature != NO_FEATURE
        return goes_left, applies

    def turn(
        self, codes: np.ndarray, rows: np.ndarray, node_idx: np.ndarray
    ) -> RoutingResult:
        """Choose each row's direction from the primary split, then each surrogate, then the missing-value default."""
        goes_left, applies = self.ask(0, codes, rows, node_idx)
        unresolved = missing = np.flatnonzero(~applies)
        for rule_idx in range(1, len(self.feature)):
            if unresolved.size:
                goes_left[unresolved], applies = self.ask(
                    rule_idx, codes, rows[unresolved], node_idx[unresolved]
                )
                unresolved = unresolved[~applies]
        goes_left[unresolved] = self.missing_left[node_idx[unresolved]]
        return RoutingResult(goes_left, missing, unresolved)

    def walk(
        self, codes: np.ndarray, rows: np.ndarray, node_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, RoutingResult]]:
        """Advance ``node_idx`` in place level by level, yielding the active pairs and their routing before each step."""
        active = np.flatnonzero(self.left.take(node_idx))
        current = node_idx.take(active)
        while active.size:
            routing = self.turn(codes, rows.take(active), current)
            yield active, routing
            node_idx[active] = current = self.left.take(current) + ~routing.left
            non_leaf = np.flatnonzero(self.left.take(current) > 0)
            active = active.take(non_leaf)
            current = current.take(non_leaf)

    def descend(
        self, codes: np.ndarray, rows: np.ndarray, start_nodes: np.ndarray
    ) -> np.ndarray:
        """Return the index of the leaf that each row reaches from its starting node."""
        node_idx = start_nodes.astype(np.intp)
        bounds = np.r_[np.flatnonzero(mark_run_starts(node_idx)), len(node_idx)]
        for run in np.flatnonzero(np.diff(bounds) >= LARGE_NODE_ROWS):
            start, end = bounds[run : run + 2]
            if self.left[node_idx[start]]:
                node_idx[start:end] = self._thin_out(
                    codes, rows[start:end], node_idx[start]
                )
        for _ in self.walk(codes, rows, node_idx):
            pass
        return node_idx

    def narrow_to(self, target_mask: np.ndarray) -> np.ndarray:
        """Turn each node with no target leaf below it into a leaf, and return a mask of the targets and their ancestors."""
        path_mask = target_mask.copy()
        splits = np.flatnonzero(self.left)
        while (
            parents := splits[
                (path_mask[self.left[splits]] | path_mask[self.left[splits] + 1])
                & ~path_mask[splits]
            ]
        ).size:
            path_mask[parents] = True
        self.left[~path_mask] = 0
        return path_mask

    def gather(
        self,
        codes: np.ndarray,
        rows: np.ndarray,
        start_node: int,
        path_mask: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route rows from one node, returning those that stay within ``path_mask``, grouped by leaf, and their leaves."""
        leaf_groups = []
        small_groups = [(start_node, rows[:0])]
        stack = [(start_node, rows)]
        while stack:
            node, node_rows = stack.pop()
            if not self.left[node]:
                leaf_groups.append((node_rows, np.full(len(node_rows), node)))
            elif len(node_rows) < LARGE_NODE_ROWS:
                small_groups.append((node, node_rows))
            else:
                goes_left = self._turn_together(codes, node_rows, node)
                child_masks = enumerate((goes_left, ~goes_left), self.left[node])
                stack += [
                    (child, node_rows.compress(mask))
                    for child, mask in child_masks
                    if path_mask[child]
                ]
        nodes, row_groups = zip(*small_groups)
        rows = np.concatenate(row_groups)
        node_idx = np.array(nodes, np.intp).repeat(list(map(len, row_groups)))
        for _ in self.walk(codes, rows, node_idx):
            pass
        order = np.argsort(node_idx, kind="stable")
        order = order[path_mask[node_idx[order]]]
        return tuple(
            map(np.concatenate, zip(*leaf_groups, (rows[order], node_idx[order])))
        )

    def _thin_out(
        self, codes: np.ndarray, rows: np.ndarray, start_node: int
    ) -> np.ndarray:
        """Route rows in bulk from one node, returning each row's first node that is a leaf or below ``LARGE_NODE_ROWS``."""
        node_by_row = np.empty(codes.shape[1], np.int32)
        stack = [(start_node, rows)]
        while stack:
            node, node_rows = stack.pop()
            if self.left[node] and len(node_rows) >= LARGE_NODE_ROWS:
                goes_left = self._turn_together(codes, node_rows, node)
                stack += [
                    (self.left[node], node_rows.compress(goes_left)),
                    (self.left[node] + 1, node_rows.compress(~goes_left)),
                ]
            else:
                node_by_row[node_rows] = node
        return node_by_row.take(rows)

    def _turn_together(
        self, codes: np.ndarray, rows: np.ndarray, node: int
    ) -> np.ndarray:
        """Return the same directions as ``turn``, specialized for rows that are all in one node."""
        goes_left = np.zeros(len(rows), bool)
        unresolved = np.ones(len(rows), bool)
        for rule_idx, feature in enumerate(self.feature[:, node]):
            if feature != NO_FEATURE and unresolved.any():
                code = codes[feature].take(rows)
                rule_left = code <= self.cut[rule_idx, node]
                resolved = unresolved & (code != MISSING_CODE)
                if (levels := self.levels[rule_idx, node]).any():
                    rule_left |= (
                        np.unpackbits(levels, bitorder="little").view(bool).take(code)
                    )
                goes_left |= resolved & (
                    ~rule_left if rule_idx and self.flip[rule_idx, node] else rule_left
                )
                unresolved ^= resolved
        return goes_left | unresolved if self.missing_left[node] else goes_left
