"""Encode feature values as small integer bin codes, so that trees build histograms instead of sorting values."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinney.formula import ModelFormula
from spinney.operators.columns import melt, quoted, require_columns
from spinney.parallel import run_concurrently

MISSING_CODE = 0
# Shared by all categories unseen when the bins were fitted. No split rule lists this code, so they go right.
OTHER_LEVEL_CODE = 1
FIRST_LEVEL_CODE = 2
MAX_BINS = 255
MAX_LEVELS = 100_000
# Buckets for the initial numeric histogram: one for zero, and 16 per power of two on either side of it.
_LOG_SCALE_EDGES = np.r_[np.nextafter(0, 1), 2 ** np.arange(-40, 40, 1 / 16)]
_INITIAL_CUTS = np.r_[-_LOG_SCALE_EDGES[::-1], 0, _LOG_SCALE_EDGES]
# Number of rows transposed at a time, chosen so that each chunk stays in the CPU cache.
_TRANSPOSE_CHUNK_ROWS = 2**11
_RANGES_SCHEMA = "feature long, place long, low double, high double, n long"


class Binning:
    """Maps the values of each feature to integer bin codes.

    A numeric value's code is 1 plus the number of ``edges`` less than or equal to it, so ``code <= c`` means
    the value is below the c-th edge. ``centres`` holds a representative value for each feature and code.
    """

    def __init__(
        self,
        features: Sequence[str],
        edges: Mapping[str, Sequence[float]],
        levels: Mapping[str, Sequence[str]],
        centres: Mapping[str, Sequence[float]] | None = None,
    ):
        self.features = list(features)
        self.edges = {name: np.asarray(values, float) for name, values in edges.items()}
        self.levels = {name: list(values) for name, values in levels.items()}
        self.is_nominal = np.array([name in levels for name in features], bool)
        self.n_level_codes = max(
            (FIRST_LEVEL_CODE + len(values) for values in levels.values()), default=0
        )
        self.n_codes = max(
            [self.n_level_codes, *(len(values) + 2 for values in edges.values())]
        )
        self.code_type = np.min_scalar_type(max(self.n_codes - 1, 0))
        self.code_bits = max(self.n_codes - 1, 1).bit_length()
        self.row_bytes = len(features) * self.code_type.itemsize - max(
            8 - self.code_bits, 0
        ) * (len(features) // 8)
        self.mask_bytes = math.ceil(self.n_level_codes / 8)
        self.thresholds = self._by_code(self.edges)
        self.centres = self._by_code(centres or {})

    @property
    def arguments(self) -> dict:
        """Serializable constructor arguments that recreate this binning."""
        edges = {name: values.tolist() for name, values in self.edges.items()}
        centres = {
            name: self.centres[self.features.index(name), 1:].tolist() for name in edges
        }
        return {
            "features": self.features,
            "edges": edges,
            "levels": self.levels,
            "centres": centres,
        }

    def _by_code(self, values_by_feature: Mapping[str, Sequence[float]]) -> np.ndarray:
        table = np.full((len(self.features), self.n_codes), np.nan)
        for name, values in values_by_feature.items():
            table[self.features.index(name), 1 : 1 + len(values)] = values
        return table

    def inputs(self, rows: DataFrame) -> list[str]:
        """Return SQL expressions for the leading columns that ``encode`` expects in a batch."""
        require_columns(rows, self.features)
        return [
            f"{'string' if name in self.levels else 'double'}({quoted(name)}) AS _feature_{feature_idx}"
            for feature_idx, name in enumerate(self.features)
        ]

    def encode(self, batch: pa.RecordBatch) -> np.ndarray:
        """Encode a batch as a code matrix of shape (n_features, n_rows)."""
        codes = np.empty((len(self.features), batch.num_rows), self.code_type)
        for feature_idx, name in enumerate(self.features):
            column = batch.column(feature_idx)
            if name in self.levels:
                level_idx = pc.index_in(
                    column, value_set=pa.array(self.levels[name], column.type)
                )
                feature_codes = (
                    level_idx.fill_null(OTHER_LEVEL_CODE - FIRST_LEVEL_CODE).to_numpy()
                    + FIRST_LEVEL_CODE
                )
                is_missing = column.is_null().to_numpy(zero_copy_only=False)
            else:
                values = column.to_numpy(zero_copy_only=False)
                feature_codes = 1 + np.searchsorted(
                    self.edges[name], values, side="right"
                )
                is_missing = np.isnan(values)
            codes[feature_idx] = np.where(is_missing, MISSING_CODE, feature_codes)
        return codes

    def pack(self, codes: np.ndarray) -> np.ndarray:
        """Bit-pack each row into ``row_bytes`` bytes, storing trailing features in the unused bits of short codes."""
        packed = codes[: self.row_bytes // self.code_type.itemsize].copy()
        for src, src_bit, dst, dst_bit in self._moves():
            packed[dst] |= (codes[src] & 1 << src_bit) * (1 << dst_bit - src_bit)
        return np.ascontiguousarray(packed.T).view(np.uint8)

    def unpack(self, data: np.ndarray) -> np.ndarray:
        """Unpack a contiguous buffer of packed rows into a code matrix."""
        packed = data.reshape(-1, self.row_bytes).view(self.code_type)
        codes = np.zeros((len(self.features), len(packed)), self.code_type)
        for start in range(0, len(packed), _TRANSPOSE_CHUNK_ROWS):
            codes[: packed.shape[1], start : start + _TRANSPOSE_CHUNK_ROWS] = packed[
                start : start + _TRANSPOSE_CHUNK_ROWS
            ].T
        for src, src_bit, dst, dst_bit in self._moves():
            codes[src] |= (codes[dst] & 1 << dst_bit) // (1 << dst_bit - src_bit)
        codes &= 2**self.code_bits - 1
        return codes

    def _moves(self) -> Iterator[tuple[slice, int, slice, int]]:
        """Yield (source slice, source bit, destination slice, destination bit); a slice covers 1/8 of the features."""
        size, remainder = divmod(len(self.features), 8)
        for src_bit, dst_bit in itertools.product(
            range(self.code_bits), range(self.code_bits, 8)
        ):
            src_start = remainder + dst_bit * size
            dst_start = src_bit * size
            yield slice(src_start, src_start + size), src_bit, slice(
                dst_start, dst_start + size
            ), dst_bit


def fit_binning(
    rows: DataFrame,
    formula: ModelFormula,
    max_bins: int = MAX_BINS,
    max_levels: int = MAX_LEVELS,
) -> Binning:
    """Fit bins from counts over all rows. They depend on the value distribution, not on table size or partitioning.

    A feature with at most ``max_bins`` distinct values gets one bin per value. Otherwise bins are evenly spaced in
    the mean of row rank and value rank, which resolves both heavy ties and thin tails. Each category gets its own code.

    Args:
        max_levels: Maximum number of categories across all features. Exceeding it raises an error, because every
            task holds all categories in memory.
    """
    if not 2 <= max_bins <= MAX_BINS:
        raise ValueError(f"max_bins must lie between 2 and {MAX_BINS}")
    ranges, levels = run_concurrently(
        rows.sparkSession,
        lambda: _refine_ranges(rows, formula.numeric(rows), max_bins),
        lambda: _collect_levels(rows, formula.nominal(rows), max_levels),
    )
    edges, centres = {}, {}
    for name, feature_ranges in ranges.items():
        low, high = feature_ranges.merged_into(max_bins)
        edges[name] = np.maximum(
            high[:-1] / 2 + low[1:] / 2, np.nextafter(high[:-1], np.inf)
        )
        centres[name] = low / 2 + high / 2
    return Binning(formula.features, edges, levels, centres)


def _collect_levels(
    rows: DataFrame, features: Sequence[str], max_levels: int
) -> dict[str, list[str]]:
    distinct_levels = (
        melt(rows, features).dropna().distinct().take(max_levels + 1)
        if features
        else []
    )
    if len(distinct_levels) > max_levels:
        raise ValueError(
            f"over {max_levels} categories in {', '.join(features)}; raise max_levels or encode them"
        )
    levels = defaultdict(list)
    for name, level in sorted(distinct_levels):
        levels[name].append(level)
    return {name: levels[name] for name in features}


class _ValueRanges(NamedTuple):
    """Disjoint value ranges of a feature in ascending order, each with its minimum, maximum and row count."""

    low: np.ndarray
    high: np.ndarray
    n: np.ndarray

    def finer_cuts(self, max_bins: int) -> np.ndarray | None:
        """Return cut points that subdivide the coarse ranges, or None if there are none.

        A multi-value range is coarse if it holds a large fraction of the rows, or if there are still too few ranges.
        """
        row_fraction = self.n / max(self.n.sum(), 1)
        coarse = np.flatnonzero(
            (self.low < self.high)
            & ((row_fraction > 0.5 / max_bins) | (len(row_fraction) <= max_bins))
        )
        cuts = [self.low, self.high[coarse]]
        for idx in coarse:
            # Stepping evenly through the float bit patterns narrows a range 16x, however wide it is.
            low_bits, high_bits = (
                bounds.view(np.int64)[idx] for bounds in (self.low, self.high)
            )
            steps = np.linspace(
                0,
                high_bits - low_bits,
                max(16, int(8 * max_bins * row_fraction[idx])),
                endpoint=False,
            )
            cuts.append((low_bits + steps.astype(np.int64)).view(float))
        return np.unique(np.concatenate(cuts)) if len(coarse) else None

    def merged_into(self, max_bins: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.n) <= max_bins:
            return self.low, self.high
        row_rank = (self.n.cumsum() - self.n / 2) / self.n.sum()
        value_rank = np.arange(0.5, len(self.n)) / len(self.n)
        is_boundary = np.diff(np.floor(max_bins * (row_rank + value_rank) / 2)) > 0
        return self.low[np.r_[True, is_boundary]], self.high[np.r_[is_boundary, True]]


def _refine_ranges(
    rows: DataFrame, features: Sequence[str], max_bins: int
) -> dict[str, _ValueRanges]:
    """Build log-scale histograms, then refine those that are too coarse. Usually takes two or three passes."""
    ranges, cuts = {}, dict.fromkeys(features, _INITIAL_CUTS)
    while cuts:
        ranges |= _count_between_cuts(rows, cuts)
        cuts = {
            name: refined
            for name in cuts
            if (refined := ranges[name].finer_cuts(max_bins)) is not None
        }
    return ranges


def _count_between_cuts(
    rows: DataFrame, cuts: Mapping[str, np.ndarray]
) -> dict[str, _ValueRanges]:
    """Compute each bucket's minimum, maximum and count. Collects at most n_cuts + 1 rows (a few thousand) per feature."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histograms = [
            _ValueRanges(
                *(np.full(len(edges) + 1, initial) for initial in (np.inf, -np.inf, 0))
            )
            for edges in cuts.values()
        ]
        for batch in batches:
            for column, edges, (low, high, n) in zip(
                batch.columns, cuts.values(), histograms
            ):
                values = column.to_numpy(zero_copy_only=False)
                buckets = edges.searchsorted(
                    values := values[~np.isnan(values)], "right"
                )
                np.minimum.at(low, buckets, values)
                np.maximum.at(high, buckets, values)
                np.add.at(n, buckets, 1)
        for feature, histogram in enumerate(histograms):
            buckets = np.flatnonzero(histogram.n)
            bucket_stats = {
                name: values[buckets] for name, values in histogram._asdict().items()
            }
            yield pa.record_batch(
                {
                    "feature": np.full(len(buckets), feature),
                    "place": buckets,
                    **bucket_stats,
                }
            )

    numeric_df = rows.selectExpr(
        *(f"double({quoted(name)}) AS _{i}" for i, name in enumerate(cuts))
    )
    grouped = numeric_df.mapInArrow(count_partition, _RANGES_SCHEMA).groupBy(
        "feature", "place"
    )
    table = grouped.agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n")
    ).toArrow()
    by_feature = (
        table.filter(pc.field("feature") == feature).sort_by("place")
        for feature in range(len(cuts))
    )
    ranges = (
        _ValueRanges(*(stats[field].to_numpy() for field in _ValueRanges._fields))
        for stats in by_feature
    )
    return dict(zip(cuts, ranges))
