"""Label histograms per (node, feature, bin), and split selection from those histograms.

The same functions handle large nodes, whose counts are aggregated across partitions, and small nodes,
whose rows fit in one task. The fitted tree is therefore the same regardless of where a node is split.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from spinney.arrays import mark_run_starts, concat_ranges
from spinney.trees.binning import MISSING_CODE, OTHER_LEVEL_CODE
from spinney.trees.recipe import TrainingConfig

# Number of values processed at a time, so that temporary arrays fit in the CPU cache.
CHUNK = 2**15
# Rows are counted one node at a time when contiguous runs of the same node average at least this length.
_RUN_ROWS = 2**11


class SparseHistogram(NamedTuple):
    """Non-empty bins (cells) sorted by series and bin code, with row counts (``n``) and positive counts (``ones``).

    A series is one candidate feature of one node, indexed as ``candidate * len(nodes) + node``.
    """

    series: np.ndarray
    code: np.ndarray
    n: np.ndarray
    ones: np.ndarray


def pack_counts(weight: np.ndarray, outcome: np.ndarray) -> np.ndarray:
    """Pack two counts into one integer per row, so that a single sum aggregates both.

    The lower 32 bits hold the weight. The upper 32 bits hold the weight if ``outcome`` is true, and 0 otherwise.
    """
    return weight * (outcome * 2**32 + 1)


def unpack_counts(packed_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return packed_counts & (2**32 - 1), packed_counts >> 32


def count_cells(
    codes: np.ndarray,
    row_idx: np.ndarray,
    node_idx: np.ndarray,
    packed_counts: np.ndarray,
    features: np.ndarray,
    config: TrainingConfig,
) -> SparseHistogram:
    """Build histograms over each node's candidate ``features``. ``node_idx`` gives the node of each row in ``row_idx``."""
    (n_nodes, n_candidates), min_run_rows = features.shape, max(
        _RUN_ROWS, config.binning.n_codes
    )
    if n_nodes * min_run_rows <= len(row_idx) and len(
        run_starts := np.flatnonzero(mark_run_starts(node_idx))
    ) * min_run_rows <= len(row_idx):
        return to_sparse_histogram(
            _count_runs(
                codes,
                row_idx,
                node_idx,
                packed_counts,
                features,
                run_starts,
                config.binning.n_codes,
            )
        )
    code_bits = (config.binning.n_codes - 1).bit_length()
    step = min(n_candidates, max(1, CHUNK // len(row_idx)))
    series_offsets = (np.arange(step)[:, None] * n_nodes + node_idx) << code_bits
    packed_counts = np.tile(packed_counts, step)
    is_sequential = (features == np.arange(n_candidates)).all()
    feature_offsets = np.ascontiguousarray(features.T) * codes.shape[1]
    chunks = []
    for start in range(0, n_candidates, step):
        if is_sequential:
            chunk_codes = codes[start : start + step].take(row_idx, axis=1)
        else:
            chunk_codes = codes.take(
                feature_offsets[start : start + step].take(node_idx, axis=1) + row_idx
            )
        cell_ids = (series_offsets[: len(chunk_codes)] + chunk_codes).ravel()
        nonempty, sums = _sum_by_cell(
            cell_ids,
            packed_counts[: chunk_codes.size],
            len(chunk_codes) * n_nodes << code_bits,
        )
        chunks.append(
            (
                start * n_nodes + (nonempty >> code_bits),
                nonempty & 2**code_bits - 1,
                *unpack_counts(sums),
            )
        )
    return SparseHistogram(*map(np.concatenate, zip(*chunks)))


def _count_runs(
    codes: np.ndarray,
    row_idx: np.ndarray,
    node_idx: np.ndarray,
    packed_counts: np.ndarray,
    features: np.ndarray,
    run_starts: np.ndarray,
    n_codes: int,
) -> np.ndarray:
    """Sum packed counts into a dense (candidate, node, code) histogram.

    The rows in each run belong to the same node, so they share the same candidate features.
    """
    dense = np.zeros((features.shape[1], len(features), n_codes), np.int64)
    for node, run_rows, run_counts in zip(
        node_idx[run_starts],
        np.split(row_idx, run_starts[1:]),
        np.split(packed_counts, run_starts[1:]),
    ):
        for bin_counts, feature in zip(dense[:, node], features[node]):
            np.add.at(bin_counts, codes[feature].take(run_rows), run_counts)
    return dense


def _sum_by_cell(
    cell_ids: np.ndarray, packed_counts: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of the non-empty cells and their summed counts.

    When cells far outnumber rows, as with high-cardinality features, sort the ids to avoid allocating every cell.
    """
    unique_ids, cell_ids = (
        np.unique(cell_ids, return_inverse=True)
        if n_cells > 32 * len(cell_ids)
        else (None, cell_ids)
    )
    sums = np.zeros(n_cells if unique_ids is None else len(unique_ids), np.int64)
    np.add.at(sums, cell_ids, packed_counts)
    nonempty = np.flatnonzero(sums > 0)
    return nonempty if unique_ids is None else unique_ids.take(nonempty), sums.take(
        nonempty
    )


def to_dense_histogram(
    histogram: SparseHistogram,
    selected_nodes: np.ndarray,
    n_nodes: int,
    config: TrainingConfig,
) -> np.ndarray:
    """Return the selected nodes' packed counts by (feature, node, code). ``histogram`` must cover all features."""
    series = (np.arange(config.n_features)[:, None] * n_nodes + selected_nodes).ravel()
    starts, ends = (
        np.searchsorted(histogram.series, series, side) for side in ("left", "right")
    )
    cell_idx = concat_ranges(starts, ends - starts)
    dense = np.zeros((len(series), config.binning.n_codes), np.int64)
    flat_idx = (np.arange(len(series)) * config.binning.n_codes).repeat(
        ends - starts
    ) + histogram.code.take(cell_idx)
    dense.put(
        flat_idx, histogram.n.take(cell_idx) + (histogram.ones.take(cell_idx) << 32)
    )
    return dense.reshape(config.n_features, len(selected_nodes), config.binning.n_codes)


def to_sparse_histogram(dense: np.ndarray) -> SparseHistogram:
    nonempty = np.flatnonzero(dense > 0)
    series = nonempty // dense.shape[2]
    return SparseHistogram(
        series, nonempty - series * dense.shape[2], *unpack_counts(dense.take(nonempty))
    )


class _CumulativeCounts:
    """Cumulative counts within each series, in the order cut points are scanned. Missing values are not counted."""

    def __init__(
        self, histogram: SparseHistogram, features: np.ndarray, config: TrainingConfig
    ):
        self.feature = features.T.ravel()
        self.layout = config.layout["rules"].base
        self.nominal = config.binning.is_nominal[self.feature]
        self.series, self.code, n, ones = histogram
        self.first = np.flatnonzero(np.r_[True, self.series[1:] != self.series[:-1]])
        self.sizes = np.diff(self.first, append=len(n))
        missing_cells = self.first[self.code[self.first] == MISSING_CODE]
        if self.nominal.any():
            # Sorting levels by positive rate makes the best subset a prefix (Breiman et al., 1984).
            levels = np.flatnonzero(
                self.per_cell(self.nominal) & (self.code != MISSING_CODE)
            )
            positive_rate = np.where(
                self.code[levels] == OTHER_LEVEL_CODE, -1, ones[levels] / n[levels]
            )
            by_rate = levels[np.lexsort((-positive_rate, self.series[levels]))]
            self.code[levels], n[levels], ones[levels] = (
                self.code[by_rate],
                n[by_rate],
                ones[by_rate],
            )
        n[missing_cells] = ones[missing_cells] = 0
        (self.n, self.total_n), (self.ones, self.total_ones) = self._running(
            n
        ), self._running(ones)

    def _running(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        totals = np.add.reduceat(counts, self.first)
        counts[self.first[1:]] -= totals[:-1]
        return counts.cumsum().astype(float), self.per_cell(totals.astype(float))

    def per_cell(self, per_series: np.ndarray) -> np.ndarray:
        return per_series.take(self.series)

    def rules(self, cuts: np.ndarray) -> np.ndarray:
        """Build one rule per cut, sending the cells of its series up to and including the cut to the left child."""
        series = self.series[cuts]
        rules = np.zeros(len(cuts), self.layout)
        midpoint_codes = (
            self.code[cuts] + self.code.take(cuts + 1, mode="clip") - 1
        ) // 2
        rules["feature"] = self.feature[series]
        rules["cut"] = np.where(self.nominal[series], MISSING_CODE, midpoint_codes)
        if (nominal_idx := np.flatnonzero(self.nominal[series])).size:
            sizes = cuts[nominal_idx] + 1 - self.first[series[nominal_idx]]
            left_codes = self.code[
                np.arange(sizes.sum())
                + (cuts[nominal_idx] + 1 - sizes.cumsum()).repeat(sizes)
            ]
            bits = ((left_codes != MISSING_CODE) << (left_codes & 7)).astype("u1")
            np.bitwise_or.at(
                rules["levels"], (nominal_idx.repeat(sizes), left_codes >> 3), bits
            )
        return rules


def choose_splits(
    nodes: np.ndarray,
    features: np.ndarray,
    histogram: SparseHistogram,
    config: TrainingConfig,
) -> np.ndarray:
    """Set each node's best split in place, if one has enough gain. A feature's gain excludes rows where it is missing.

    Returns upper bounds on the row counts of each node's left and right children.
    """
    cumulative = _CumulativeCounts(histogram, features, config)
    tree = nodes["tree"]
    n_candidates = features.shape[1]
    node_idx = cumulative.per_cell(np.tile(np.arange(len(nodes)), n_candidates))
    n_left = cumulative.n
    n_right = cumulative.total_n - cumulative.n
    gain = gini_gain(
        cumulative.n, cumulative.ones, cumulative.total_n, cumulative.total_ones
    )
    if config.min_leaf.max() > 1:
        gain *= np.minimum(n_left, n_right) >= config.min_leaf[tree].take(node_idx)
    if config.random_cut[tree].any():
        is_sampled = _random_cuts(
            cumulative, config.uniform(nodes, features).T.ravel(), config
        )
        gain *= is_sampled | ~config.random_cut[tree].take(node_idx)
    if config.entropy[tree].any():
        uses_entropy = config.entropy[tree].take(node_idx)
        entropy_cuts = _entropy_contenders(
            cumulative, gain * uses_entropy, node_idx, nodes["n_rows"]
        )
        gain *= ~uses_entropy
        gain[entropy_cuts] = _entropy_gain(cumulative, entropy_cuts)
    if config.random_ties:
        gain *= cumulative.per_cell(
            tie_break_factors(nodes, features, config).T.ravel()
        )

    node, cut = _argmax_by_group(gain, node_idx, len(nodes))
    should_split = config.may_split(nodes)[node] & (
        gain[cut].astype("f4") >= config.min_gain[tree[node]]
    )
    node, cut = node[should_split], cut[should_split]
    nodes["rules"][node, 0] = cumulative.rules(cut)
    nodes["rules"]["gain"][node, 0], nodes["missing_left"][node] = (
        gain[cut],
        n_left[cut] >= n_right[cut],
    )
    max_child_rows = np.zeros((len(nodes), 2), np.int64)
    max_child_rows[node, 0], max_child_rows[node, 1] = nodes["n_rows"][node] - (
        n_right[cut],
        n_left[cut],
    )
    return max_child_rows


def choose_surrogates(
    nodes: np.ndarray, histogram: SparseHistogram, config: TrainingConfig
) -> None:
    """Add surrogate rules in place: rules on other features that predict the split better than the majority direction.

    ``histogram`` covers all features and counts the rows where the split feature is present; ``ones`` counts
    those that go left. A surrogate's gain is the split's gain times the fraction of majority-direction errors it avoids.
    """
    n, n_left = node_totals(histogram, len(nodes))
    n_majority = np.maximum(n_left, n - n_left)
    cumulative = _CumulativeCounts(histogram, config.all_features(nodes), config)
    node_idx = cumulative.series % len(nodes)
    is_nominal = cumulative.per_cell(cumulative.nominal)

    unflipped_agreement = (
        2 * cumulative.ones - cumulative.n + cumulative.total_n - cumulative.total_ones
    )
    agreement = np.maximum(
        unflipped_agreement, ~is_nominal * cumulative.total_n - unflipped_agreement
    )
    is_split_feature = cumulative.per_cell(cumulative.feature) == nodes["rules"][
        "feature"
    ][:, 0].take(node_idx)
    agreement *= (
        (agreement > n_majority.take(node_idx))
        & ~is_split_feature
        & ~(is_nominal & (cumulative.code == OTHER_LEVEL_CODE))
    )

    _, cut = _argmax_by_group(agreement, cumulative.series, len(cumulative.feature))
    cut = cut[np.lexsort((-agreement[cut], node_idx[cut]))]
    rank = 1 + np.arange(len(cut)) - np.searchsorted(node_idx[cut], node_idx[cut])
    cut = cut[rank <= config.surrogates]
    rank = rank[rank <= config.surrogates]
    node, rules = node_idx[cut], cumulative.rules(cut)
    rules["flip"] = agreement[cut] > unflipped_agreement[cut]
    rules["gain"] = (
        nodes["rules"]["gain"][node, 0]
        * (agreement[cut] - n_majority[node])
        / (n - n_majority)[node]
    )
    nodes["rules"][node, rank] = rules


def node_totals(
    histogram: SparseHistogram, n_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's row count and positive count, summed over the bins of its first candidate feature."""
    series, _, n, ones = (
        column[: np.searchsorted(histogram.series, n_nodes)] for column in histogram
    )
    return np.bincount(series, n, n_nodes), np.bincount(series, ones, n_nodes)


def gini_gain(
    n: np.ndarray, ones: np.ndarray, total_n: np.ndarray, total_ones: np.ndarray
) -> np.ndarray:
    """Compute Gini gain using the formula from ``functions.impurity``, which is exactly 0 for an uninformative cut."""
    gain = ones * total_n
    gain -= total_ones * n
    gain *= 2 * gain
    gain /= np.maximum(n * (total_n - n) * total_n, 1)
    return gain


def entropy_gain(
    n: np.ndarray, ones: np.ndarray, total_n: np.ndarray, total_ones: np.ndarray
) -> np.ndarray:
    return _entropy(total_n, total_ones) - (
        _entropy(n, ones) + _entropy(total_n - n, total_ones - ones)
    )


def tie_break_factors(
    nodes: np.ndarray, features: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Return random gain multipliers that break ties, so bagged trees do not all favour the first tied feature."""
    return 1 + 1e-12 * config.uniform(nodes, features)


def _random_cuts(
    cumulative: _CumulativeCounts, draws: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Mark the last cell in each series at or below a threshold drawn uniformly between the series' min and max."""
    centre = config.binning.centres[
        cumulative.per_cell(cumulative.feature), cumulative.code
    ]
    value = np.where(
        cumulative.per_cell(cumulative.nominal), np.arange(len(centre)), centre
    )
    min_value = value.take(
        cumulative.first + (cumulative.code[cumulative.first] == MISSING_CODE),
        mode="clip",
    )
    threshold = cumulative.per_cell(
        min_value + draws * (value[cumulative.first + cumulative.sizes - 1] - min_value)
    )
    return (value <= threshold) & (threshold < np.roll(value, -1))


def _entropy_contenders(
    cumulative: _CumulativeCounts,
    gini: np.ndarray,
    node_idx: np.ndarray,
    n_rows: np.ndarray,
) -> np.ndarray:
    """Return the cuts with positive Gini gain that could have the highest entropy gain in their node.

    Entropy gain in nats is bounded above by the cut's chi-squared statistic, which can be derived from its
    Gini gain without logarithms. A cut is discarded if its bound is below the entropy gain of the best Gini
    cut, minus a rounding tolerance.
    """
    node, best_cut = _argmax_by_group(gini, node_idx, len(n_rows))
    lower_bound = np.zeros(len(n_rows))
    lower_bound[node] = np.maximum(
        np.log(2) * _entropy_gain(cumulative, best_cut) - 1e-10 * n_rows[node], 0
    )
    n = np.maximum(cumulative.total_n[cumulative.first], 1)
    ones = cumulative.total_ones[cumulative.first]
    min_gain = lower_bound[node_idx[cumulative.first]]
    return np.flatnonzero(
        gini > (2 * ones * (n - ones) / n**2 * min_gain).repeat(cumulative.sizes)
    )


def _entropy_gain(cumulative: _CumulativeCounts, cuts: np.ndarray) -> np.ndarray:
    return entropy_gain(
        cumulative.n[cuts],
        cumulative.ones[cuts],
        cumulative.total_n[cuts],
        cumulative.total_ones[cuts],
    )


def _entropy(n: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the label entropy in bits, multiplied by the row count."""
    total_term, positive_term, negative_term = (
        count * np.log2(np.maximum(count, 1)) for count in (n, ones, n - ones)
    )
    return total_term - (positive_term + negative_term)


def _argmax_by_group(
    score: np.ndarray, group: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the groups that have a positive score, and the index of the first maximum in each."""
    max_score = np.full(n_groups, np.finfo(float).tiny)
    np.maximum.at(max_score, group, score)
    max_idx = np.flatnonzero(score == max_score.take(group))
    first_idx = np.full(n_groups, len(score))
    np.minimum.at(first_idx, group.take(max_idx), max_idx)
    groups = np.flatnonzero(first_idx < len(score))
    return groups, first_idx[groups]
