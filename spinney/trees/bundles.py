"""Compile stored trees to node records and evaluate them on batches of rows within a task."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from spinney.trees.binning import FIRST_LEVEL_CODE, MISSING_CODE, Binning
from spinney.trees.routing import (
    NO_FEATURE,
    MAX_PAIRS_PER_CHUNK,
    Router,
    create_leaves,
    node_dtype,
)


class TreeBundle:
    """A set of stored trees, with each feature binned at exactly the thresholds and levels their splits use.

    The ``measure_*`` methods take the codes, rows and roots yielded by ``pairs`` and return arrays with one value
    per (tree, row) pair.
    """

    def __init__(self, trees: list[dict], features: Sequence[str]):
        trees = sorted(trees, key=lambda tree: (tree["model"], tree["tree_id"]))
        nodes_by_key = {
            (tree_idx, node["node"]): node
            for tree_idx, tree in enumerate(trees)
            for node in tree["nodes"]
        }
        keys = sorted(nodes_by_key, key=lambda key: (key[1] > 1, key))
        index_by_key = {key: idx for idx, key in enumerate(keys)}
        rules = {
            (index_by_key[key], rule_idx): rule
            for key, node in nodes_by_key.items()
            if node["feature"] is not None
            for rule_idx, rule in enumerate([node, *(node["surrogates"] or [])])
        }
        self.models = [tree["model"] for tree in trees]
        self.tree_ids = np.array([tree["tree_id"] for tree in trees], np.int64)
        self.probability = np.array(
            [nodes_by_key[key]["probability"] for key in keys], float
        )
        self.binning = _binning_from_rules(rules.values(), features)

        dtype = node_dtype(
            self.binning, max((rule_idx for _, rule_idx in rules), default=0)
        )
        self.nodes = create_leaves(dtype, *np.array(keys, int).reshape(-1, 2).T)
        self.nodes["missing_left"] = [
            bool(nodes_by_key[key]["missing_left"]) for key in keys
        ]
        self.nodes["left"] = [
            (
                index_by_key[tree, 2 * node_id]
                if nodes_by_key[tree, node_id]["feature"]
                else 0
            )
            for tree, node_id in keys
        ]
        for slot, rule in rules.items():
            _encode_rule(rule, self.nodes["rules"][slot], self.binning)
        self.with_surrogates, self.plain = Router(self.nodes), Router(
            self.nodes, surrogates=False
        )

    def pairs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield each input chunk with its code matrix and the row and root indices of every (tree, row) pair."""
        for batch in batches if self.models else ():
            chunk_size = max(1, MAX_PAIRS_PER_CHUNK // len(self.models))
            for chunk in (
                batch.slice(start, chunk_size)
                for start in range(0, batch.num_rows, chunk_size)
            ):
                roots, rows = np.indices((len(self.models), chunk.num_rows)).reshape(
                    2, -1
                )
                yield chunk, self.binning.encode(chunk), rows, roots

    def sums_by_model(
        self, metrics: list[np.ndarray]
    ) -> Iterator[tuple[str, np.ndarray]]:
        """Yield each model with an (n_rows, n_metrics) matrix of the metrics summed over its trees."""
        by_tree, start = [values.reshape(len(self.models), -1) for values in metrics], 0
        for model, trees in itertools.groupby(self.models):
            end = start + len(list(trees))
            yield model, np.column_stack(
                [values[start:end].sum(axis=0) for values in by_tree]
            )
            start = end

    def measure_leaves(
        self,
        codes: np.ndarray,
        rows: np.ndarray,
        node_idx: np.ndarray,
        surrogates: bool,
    ) -> list[np.ndarray]:
        """Return the leaf probability and the number of splits decided by a surrogate and by ``missing_left``."""
        n_missing = np.zeros(len(node_idx))
        n_by_majority = np.zeros(len(node_idx))
        for active, decision in (
            self.with_surrogates if surrogates else self.plain
        ).walk(codes, rows, node_idx):
            n_missing[active[decision.lacking]] += 1
            n_by_majority[active[decision.by_majority]] += 1
        return [
            self.probability.take(node_idx),
            n_missing - n_by_majority,
            n_by_majority,
        ]

    def measure_depths(
        self, codes: np.ndarray, rows: np.ndarray, node_idx: np.ndarray, deepest: int
    ) -> list[np.ndarray]:
        """Return the probability of the node reached at each depth from 1 to ``deepest``."""
        path_probabilities = [
            self.probability.take(node_idx)
            for _ in self.plain.walk(codes, rows, node_idx)
        ]
        return (path_probabilities[1:] + [self.probability.take(node_idx)] * deepest)[
            :deepest
        ]

    def measure_blanks(
        self, codes: np.ndarray, rows: np.ndarray, roots: np.ndarray
    ) -> list[np.ndarray]:
        """Return the leaf probability, followed by the probability with each feature in turn masked as missing.

        Only the paths that used the masked feature are traversed again.
        """
        router = self.with_surrogates
        node_idx = roots.copy()
        feature_used = np.zeros((len(codes), len(rows)), bool)
        for active, decision in router.walk(codes, rows, node_idx):
            feature_used[router.feature[0].take(node_idx.take(active)), active] = (
                feature_used[:, active[decision.lacking]]
            ) = True
        probabilities = [self.probability.take(node_idx)]
        for feature, affected in enumerate(map(np.flatnonzero, feature_used)):
            masked_codes = codes.copy()
            scores = probabilities[0].copy()
            masked_codes[feature] = MISSING_CODE
            scores[affected] = self.probability.take(
                router.descend(masked_codes, rows[affected], roots[affected])
            )
            probabilities.append(scores)
        return probabilities

    def count_leaves(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(self.nodes), 2), np.int64)
        for chunk, codes, rows, roots in self.pairs(batches):
            leaves = self.plain.descend(codes, rows, roots)
            np.add.at(
                counts.ravel(), 2 * leaves + chunk["label"].to_numpy().take(rows), 1
            )
        reached = np.flatnonzero(counts.any(axis=1))
        yield self._keyed(
            reached, n_rows=counts[reached].sum(axis=1), positives=counts[reached, 1]
        )

    def count_sides(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        side_counts = np.zeros((len(self.nodes), 2, 2), np.int64)
        agree_counts = np.zeros(self.with_surrogates.feature.shape, np.int64)
        for chunk, codes, all_rows, node_idx in self.pairs(batches):
            for active, decision in self.plain.walk(codes, all_rows, node_idx):
                active = np.delete(active, decision.lacking)
                goes_left = np.delete(decision.left, decision.lacking)
                rows = all_rows.take(active)
                active_nodes = node_idx.take(active)
                np.add.at(
                    side_counts.ravel(),
                    4 * active_nodes
                    + 2 * goes_left
                    + chunk["label"].to_numpy().take(rows),
                    1,
                )
                for rule_idx in range(1, len(agree_counts)):
                    surrogate_left, applies = self.with_surrogates.ask(
                        rule_idx, codes, rows, active_nodes
                    )
                    np.add.at(
                        agree_counts[rule_idx],
                        active_nodes[applies & (surrogate_left == goes_left)],
                        1,
                    )
        rule_idx, split_nodes = np.nonzero(
            (self.with_surrogates.feature != NO_FEATURE) & side_counts.any(axis=(1, 2))
        )
        total_counts = side_counts[split_nodes].sum(axis=1)
        goes_left = side_counts[split_nodes, 1]
        yield self._keyed(
            split_nodes,
            place=rule_idx,
            agree=agree_counts[rule_idx, split_nodes],
            left_rows=goes_left.sum(axis=1),
            left_positives=goes_left[:, 1],
            n_rows=total_counts.sum(axis=1),
            positives=total_counts[:, 1],
        )

    def _keyed(self, node_idx: np.ndarray, **counts: np.ndarray) -> pa.RecordBatch:
        tree_id = self.tree_ids[self.nodes["tree"][node_idx]]
        node_id = self.nodes["node"][node_idx].astype(np.int64)
        return pa.record_batch({"tree_id": tree_id, "node": node_id, **counts})


def _binning_from_rules(rules: Iterator[dict], features: Sequence[str]) -> Binning:
    edges = defaultdict(set)
    levels = {name: set() for name in features}
    for rule in rules:
        if rule["feature"] not in levels:
            raise ValueError(
                f"a stored tree asks about the unknown feature {rule['feature']}"
            )
        if rule["threshold"] is None:
            levels[rule["feature"]].update(rule["left_levels"])
        else:
            edges[rule["feature"]].add(rule["threshold"])
    nominal_levels = {
        name: sorted(values - {None})
        for name, values in levels.items()
        if name not in edges
    }
    return Binning(
        features,
        {name: sorted(values) for name, values in edges.items()},
        nominal_levels,
    )


def _encode_rule(rule: dict, record: np.void, binning: Binning) -> None:
    name = rule["feature"]
    record["feature"], record["flip"] = binning.features.index(name), bool(
        rule.get("flip")
    )
    if name in binning.edges:
        record["cut"] = 1 + binning.edges[name].searchsorted(rule["threshold"])
    else:
        left_levels = set(rule["left_levels"])
        mask = np.packbits(
            [False] * FIRST_LEVEL_CODE
            + [level in left_levels for level in binning.levels[name]],
            bitorder="little",
        )
        record["levels"][: len(mask)] = mask
