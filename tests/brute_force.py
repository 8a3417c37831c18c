"""Brute-force reference implementations of the models, computed row by row from their definitions."""

import math
from collections import defaultdict
from fractions import Fraction

import numpy as np

NO_RULE = dict.fromkeys(["feature", "threshold", "left_levels", "gain"])


def missing(value):
    return value is None or value != value


def auc(labels, scores):
    labels = np.asarray(labels, bool)
    scores = np.asarray(scores, float)
    pos_scores = scores[labels]
    neg_scores = np.sort(scores[~labels])
    if not len(pos_scores) or not len(neg_scores):
        return None
    wins = np.searchsorted(neg_scores, pos_scores, "left") + np.searchsorted(
        neg_scores, pos_scores, "right"
    )
    return wins.sum() / (2 * len(pos_scores) * len(neg_scores))


def confusion_counts(labels, probabilities):
    pairs = [
        (int(label), int(probability > 0.5))
        for label, probability in zip(labels, probabilities)
    ]
    return {
        name: pairs.count(pair)
        for name, pair in {
            "tp": (1, 1),
            "fp": (0, 1),
            "tn": (0, 0),
            "fn": (1, 0),
        }.items()
    }


def impurity(n, n_pos, criterion="gini"):
    if n_pos in (0, n):
        return 0
    if criterion == "gini":
        return Fraction(2 * n_pos * (n - n_pos), n)
    return -n_pos * math.log2(n_pos / n) - (n - n_pos) * math.log2(1 - n_pos / n)


def goes_left(rule, row):
    value = row[rule["feature"]]
    if missing(value):
        return None
    is_left = (
        value < rule["threshold"]
        if rule["threshold"] is not None
        else value in rule["left_levels"]
    )
    return is_left != bool(rule.get("flip"))


def path(nodes, row, surrogates=True):
    """Return the node IDs on a row's decision path, given the nodes keyed by ID."""
    node_ids = [1]
    while (node := nodes[node_ids[-1]])["feature"] is not None:
        rules = [node, *(node.get("surrogates") or [] if surrogates else [])]
        directions = [
            is_left for rule in rules if (is_left := goes_left(rule, row)) is not None
        ]
        node_ids.append(
            2 * node_ids[-1]
            + (not (directions[0] if directions else node["missing_left"]))
        )
    return node_ids


def rows_by_node(nodes, rows, surrogates=True):
    node_rows = defaultdict(list)
    for row in rows:
        for node_id in path(nodes, row, surrogates):
            node_rows[node_id].append(row)
    return node_rows


def index_by_node_number(nodes):
    return {node["node"]: node for node in nodes}


def cuts(rows, feature, label, min_leaf, criterion):
    """Yield each valid split of one feature, in order, as (gain, threshold, left_levels)."""
    labels = defaultdict(list)
    for row in rows:
        if not missing(row[feature]):
            labels[row[feature]].append(int(row[label]))
    is_categorical = any(isinstance(value, str) for value in labels)
    values = sorted(
        labels,
        key=lambda value: (
            Fraction(sum(labels[value]), len(labels[value])) if is_categorical else 0,
            value,
        ),
    )
    n = sum(map(len, labels.values()))
    n_pos = sum(map(sum, labels.values()))
    left_n = 0
    left_pos = 0
    for index, value in enumerate(values[:-1], 1):
        left_n = left_n + len(labels[value])
        left_pos = left_pos + sum(labels[value])
        if min(left_n, n - left_n) >= min_leaf:
            child_impurity = impurity(left_n, left_pos, criterion) + impurity(
                n - left_n, n_pos - left_pos, criterion
            )
            rule = (
                (None, sorted(values[:index]))
                if is_categorical
                else ((value + values[index]) / 2, None)
            )
            yield impurity(n, n_pos, criterion) - child_impurity, *rule


def best_agreement(rows, directions, feature):
    """Return the number of rows that the best split on ``feature`` routes in the given direction."""
    counts = defaultdict(lambda: [0, 0])
    for row, is_left in zip(rows, directions):
        if not missing(row[feature]):
            counts[row[feature]][is_left] += 1
    if any(isinstance(value, str) for value in counts):
        return sum(map(max, counts.values()))
    total = sum(map(sum, counts.values()))
    agreement = sum(n_right for n_right, _ in counts.values())
    best = 0
    for value in sorted(counts)[:-1]:
        agreement += counts[value][1] - counts[value][0]
        best = max(best, agreement, total - agreement)
    return best


def grow_tree(rows, formula, spec, tolerance=0, number=1, total=None):
    """Grow an exact, unpruned tree on rows with no missing values and return its nodes keyed by ID."""
    total = total or len(rows)
    node = {"node": number, "depth": number.bit_length() - 1, "n_rows": len(rows)}
    node |= {"positives": sum(int(row[formula.label]) for row in rows)} | NO_RULE
    candidates = [
        (gain / total, feature, threshold, levels)
        for feature in formula.features
        if node["depth"] < spec.max_depth
        and len(rows) >= spec.min_split
        and errors(node)
        for gain, threshold, levels in cuts(
            rows, feature, formula.label, spec.min_leaf, spec.criterion
        )
    ]
    best_gain = max((split[0] for split in candidates), default=0)
    if best_gain <= 1e-14 or best_gain < spec.min_gain:
        return {number: node}
    gain, feature, threshold, levels = next(
        split for split in candidates if split[0] >= best_gain - tolerance
    )
    node |= {
        "gain": float(gain),
        "feature": feature,
        "threshold": threshold,
        "left_levels": levels,
    }
    left, right = (
        [row for row in rows if goes_left(node, row) == is_left]
        for is_left in (True, False)
    )
    left = grow_tree(left, formula, spec, tolerance, 2 * number, total)
    right = grow_tree(right, formula, spec, tolerance, 2 * number + 1, total)
    return {number: node} | left | right


def errors(node):
    return min(node["positives"], node["n_rows"] - node["positives"])


def size_and_errors(nodes):
    leaves = [node for node in nodes.values() if node["feature"] is None]
    return len(leaves) - 1, sum(map(errors, leaves))


def prune(nodes, complexity, number=1):
    leaf = {number: nodes[number] | NO_RULE}
    if nodes[number]["feature"] is None:
        return leaf
    subtree = (
        {number: nodes[number]}
        | prune(nodes, complexity, 2 * number)
        | prune(nodes, complexity, 2 * number + 1)
    )
    n_splits, n_errors = size_and_errors(subtree)
    cost = n_errors + n_splits * Fraction(str(complexity)) * errors(nodes[1])
    return subtree if cost < errors(nodes[number]) else leaf


def logistic(features, labels):
    """Fit an L2-regularized logistic regression and return the weights (intercept first) and the minimum loss."""
    x = np.c_[np.ones(len(features)), np.asarray(features, float)]
    y = np.asarray(labels, float)
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    weights = np.zeros(x.shape[1])
    for _ in range(150):
        probabilities = sigmoid(x @ weights)
        hessian = (x.T * probabilities * (1 - probabilities)) @ x + penalty
        weights -= (
            np.linalg.solve(hessian, x.T @ (probabilities - y) + penalty @ weights) / 3
        )
    return (
        weights,
        np.sum(np.logaddexp(0, x @ weights) - y * (x @ weights))
        + weights @ penalty @ weights / 2,
    )


def sigmoid(margin):
    return (1 + np.tanh(margin / 2)) / 2
