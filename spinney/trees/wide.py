"""Split search over many numeric features, using dense histograms indexed by (bin, node, feature).

A dense histogram is scanned for all its nodes and features at once, without tracking non-empty cells. The scan
only finds each node's best feature; ``choose_splits`` then derives the split from that feature's counts. Gains
are first bounded in single precision, then computed exactly for the remaining candidates, so no split changes.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np

from spinney.arrays import argsort_groups
from spinney.trees.binning import MISSING_CODE
from spinney.trees.histograms import (
    CHUNK,
    to_sparse_histogram,
    choose_splits,
    entropy_gain,
    gini_gain,
    tie_break_factors,
    unpack_counts,
)
from spinney.trees.recipe import TrainingConfig

LEAST_FEATURES = 16
# Number of histogram cells scanned per batch.
TABLE_CELLS = 2**18
# Upper bound on the single-precision error in sqrt(gain), per positive row in the node.
_ROUNDING = 4e-6


def is_wide(config: TrainingConfig) -> bool:
    return (
        config.width == config.n_features >= LEAST_FEATURES
        and not config.binning.is_nominal.any()
    )


def iter_dense_histograms(
    row_major_codes: np.ndarray,
    rows: np.ndarray,
    slot: np.ndarray,
    packed_counts: np.ndarray,
    config: TrainingConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of non-empty slots with their dense histograms; ``row_major_codes`` is indexed by (row, feature)."""
    (order, slots, bounds), n_codes, n_features = (
        argsort_groups(slot),
        config.binning.n_codes,
        config.n_features,
    )
    batch_size = max(1, TABLE_CELLS // (n_codes * n_features))
    features = np.arange(n_features, dtype=np.int32)
    node_offsets = (
        np.arange(len(slots), dtype=np.int32) % batch_size * n_features
    ).repeat(np.diff(bounds))
    rows = rows.take(order)
    packed_counts = packed_counts.take(order)
    for batch_start in range(0, len(slots), batch_size):
        batch_slots = slots[batch_start : batch_start + batch_size]
        hists = np.zeros(n_codes * len(batch_slots) * n_features, np.int64)
        row_end = bounds[batch_start + len(batch_slots)]
        for start, stop in itertools.pairwise(
            [*range(bounds[batch_start], row_end, max(1, CHUNK // n_features)), row_end]
        ):
            cell_idx = row_major_codes.take(rows[start:stop], axis=0).astype(np.int32)
            cell_idx *= len(batch_slots) * n_features
            cell_idx += node_offsets[start:stop, None] + features
            np.add.at(
                hists,
                cell_idx.astype(np.intp).ravel(),
                packed_counts[start:stop].repeat(n_features),
            )
        yield batch_slots, hists.reshape(n_codes, len(batch_slots), n_features)


def with_best_splits(
    nodes: np.ndarray, hists: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Write each node's best split into ``nodes``, if one reduces impurity, and return them."""
    gains = np.zeros(hists.shape[1:])
    strategies = 2 * config.random_cut[nodes["tree"]] + config.entropy[nodes["tree"]]
    for strategy in np.unique(strategies):
        (is_random, use_entropy), mask = divmod(strategy, 2), strategies == strategy
        cum_counts = _running(hists if mask.all() else hists.compress(mask, axis=1))
        cuts = (
            _draw_random_cuts(nodes[mask], cum_counts, config)
            if is_random
            else _find_candidate_cuts(nodes[mask], cum_counts, config)
        )
        best_gains = np.zeros(cum_counts[0].size)
        np.maximum.at(
            best_gains,
            cuts % len(best_gains),
            _compute_gains(nodes[mask], cum_counts, cuts, use_entropy, config),
        )
        gains[mask] = best_gains.reshape(-1, config.n_features)
    if config.random_ties:
        gains *= tie_break_factors(nodes, config.all_features(nodes), config)
    best_feature = gains.argmax(axis=1)
    counts = np.ascontiguousarray(hists[:, np.arange(len(nodes)), best_feature].T)
    choose_splits(
        nodes, best_feature[:, None], to_sparse_histogram(counts[None]), config
    )
    return nodes


def _running(hists: np.ndarray) -> np.ndarray:
    """Return the cumulative counts left of the cut after each bin, excluding missing values."""
    cum_counts = np.empty_like(hists, order="C")
    cum_counts[MISSING_CODE] = 0
    for prev_total, bin_counts, next_total in zip(
        cum_counts, hists[1:], cum_counts[1:]
    ):
        np.add(prev_total, bin_counts, out=next_total)
    return cum_counts


def _compute_gains(
    nodes: np.ndarray,
    cum_counts: np.ndarray,
    cuts: np.ndarray,
    use_entropy: bool,
    config: TrainingConfig,
) -> np.ndarray:
    """Compute exact gains at the flat indices ``cuts`` of ``cum_counts``; cuts that violate ``min_leaf`` get 0."""
    node_feature_idx = cuts % cum_counts[0].size
    left_n, left_pos, total_n, total_pos = np.array(
        [
            *unpack_counts(cum_counts.take(cuts)),
            *unpack_counts(cum_counts[-1].take(node_feature_idx)),
        ],
        float,
    )
    gain = gini_gain(left_n, left_pos, total_n, total_pos)
    gain *= np.minimum(left_n, total_n - left_n) >= config.min_leaf[nodes["tree"]].take(
        node_feature_idx // config.n_features
    )
    return (
        entropy_gain(left_n, left_pos, total_n, total_pos) * (gain > 0)
        if use_entropy
        else gain
    )


def _draw_random_cuts(
    nodes: np.ndarray, cum_counts: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Draw a uniform threshold within each node and feature's value range; return the flat index of the last bin at or below it."""
    left_n = cum_counts.astype(np.uint32)
    centres = config.binning.centres
    features = config.all_features(nodes)
    first_code, last_code = (
        (left_n[:-1] < bound).sum(axis=0, dtype=np.uint16) for bound in (1, left_n[-1])
    )
    low = centres[features, first_code]
    high = centres[features, last_code]
    threshold = low + config.uniform(nodes, features) * (high - low)
    code = np.zeros(features.shape, np.intp)
    for bit in reversed(range(config.binning.code_bits)):
        candidate_code = np.minimum(code + 2**bit, last_code)
        code = np.where(
            centres[features, candidate_code] <= threshold, candidate_code, code
        )
    return code.ravel() * code.size + np.arange(code.size)


def _find_candidate_cuts(
    nodes: np.ndarray, cum_counts: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Return the flat indices of cuts that could maximize their node's gain. All nodes must use the same criterion."""
    left_n = cum_counts.astype(np.uint32).astype("f4")
    left_pos = (cum_counts >> 32).astype(np.uint32).astype("f4")
    total_n, total_pos = unpack_counts(cum_counts[-1])
    pos_rate = total_pos / np.maximum(total_n, 1)
    min_leaf = config.min_leaf[nodes["tree"], None].astype("f4")
    right_n = (
        (cum_counts[-1] - cum_counts).astype(np.uint32).astype("f4")
        if total_n.max() > 2**24
        else left_n[-1] - left_n
    )
    gini = np.square(left_pos - pos_rate.astype("f4") * left_n, out=left_pos)
    gini *= np.minimum(left_n, right_n) >= min_leaf.repeat(config.n_features, axis=1)
    gini *= 2 * left_n[-1]
    gini /= np.maximum(np.multiply(left_n, right_n, out=right_n), 1, out=right_n)

    feature_gains = gini.max(axis=0)
    error_bound = _ROUNDING * total_pos.max(axis=1, keepdims=True)
    gain_cutoff = feature_gains.max(axis=1, keepdims=True)
    if config.entropy[nodes["tree"][0]]:
        # In nats, the entropy gain is bounded above by the chi-squared statistic, which is derived from the Gini gain.
        node_idx = np.arange(len(nodes))
        best_feature = feature_gains.argmax(axis=1)
        best_cuts = np.ravel_multi_index(
            (gini[:, node_idx, best_feature].argmax(axis=0), node_idx, best_feature),
            gini.shape,
        )
        entropy_lower_bound = np.maximum(
            np.log(2) * _compute_gains(nodes, cum_counts, best_cuts, True, config)
            - 1e-10 * nodes["n_rows"],
            0,
        )
        gain_cutoff = 2 * pos_rate * (1 - pos_rate) * entropy_lower_bound[:, None]
    gain_cutoff = np.where(
        (pos_rate > 0) & (pos_rate < 1),
        np.maximum(np.sqrt(gain_cutoff) - 2 * error_bound, 0) ** 2,
        np.inf,
    )
    gain_cutoff[~config.may_split(nodes)] = np.inf
    return np.flatnonzero(gini >= gain_cutoff.astype("f4"))
