"""Deterministic, exact-size random samples that depend only on a seed and the set of ids.

A sample consists of the k ids with the lowest seeded hashes. Only the hash threshold has to be
computed; after that, sampling is a per-row comparison and the table is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from spinney.operators.columns import nan_to_null, quoted, require_columns

_BITS_PER_PASS = 10
# Number of hash streams reserved for each masked copy in inject_missing; each feature uses one.
_STREAMS_PER_COPY = 2**20


@dataclass
class _ThresholdSearch:
    """State of the search for the hash threshold that selects exactly ``size(number of ids)`` ids.

    The threshold is in the range of ``2 ** bits`` hash values starting at ``low``. That range contains
    ``inside`` ids, of which ``wanted`` remain to be sampled.
    """

    seed: int
    stream: int
    size: Callable[[int], int]
    wanted: int = -1
    inside: float = math.inf
    low: int = -(2**63)
    bits: int = 64

    @property
    def next_bits(self) -> int:
        return (
            0
            if self.inside <= 2**_BITS_PER_PASS
            else max(self.bits - _BITS_PER_PASS, 0)
        )

    @property
    def cut(self) -> str:
        return f"{self.low + 2**self.bits - 1}L" if self.wanted else "bigint(NULL)"

    def condition(self, id_column: str) -> str:
        return _is_sampled_sql(self.seed, self.stream, id_column, self.cut)

    def narrow(self, histogram: Mapping[int, int]) -> None:
        if self.bits == 0:
            raise ValueError("a draw of an exact size needs unique ids")
        self.bits = self.next_bits
        for bucket, count in sorted(histogram.items()):
            if self.wanted <= count:
                self.low, self.inside = bucket << self.bits, count
                return
            self.wanted -= count


def split_by_fraction(
    df: DataFrame,
    id_column: str,
    seed: int,
    train_fraction: float = 0.7,
    validation_of_rest: float = 0.5,
) -> DataFrame:
    """Add a ``split`` column. 'train' and 'validation' sizes are rounded down, and 'test' gets the remainder."""

    def train_size(n: int) -> int:
        return math.floor(n * _to_fraction(train_fraction))

    def train_val_size(n: int) -> int:
        return train_size(n) + math.floor(
            (n - train_size(n)) * _to_fraction(validation_of_rest)
        )

    searches = [
        _ThresholdSearch(seed, 0, train_size),
        _ThresholdSearch(seed, 0, train_val_size),
    ]
    _find_hash_thresholds(df, id_column, searches)
    in_train, in_train_val = (expr(search.condition(id_column)) for search in searches)
    return df.withColumn(
        "split",
        when(in_train, "train").when(in_train_val, "validation").otherwise("test"),
    )


def split_by_count(
    df: DataFrame,
    id_column: str,
    seeds: Mapping[str, int],
    default_split: str = "train",
    fraction: float = 0.1,
) -> DataFrame:
    """Add a ``split`` column, sampling ``fraction`` of all rows (rounded up, without replacement) per ``seeds`` key."""

    def sample_size(n_remaining: int) -> int:
        return min(
            n_remaining, math.ceil(max(n_rows, n_remaining) * _to_fraction(fraction))
        )

    remaining, n_rows, split_exprs = df, 0, []
    for name, seed in seeds.items():
        search = _ThresholdSearch(seed, 0, sample_size)
        n_rows = max(n_rows, _find_hash_thresholds(remaining, id_column, [search]))
        is_sampled = expr(search.condition(id_column))
        split_exprs.append(when(is_sampled, name))
        remaining = remaining.filter(~is_sampled)
    return df.withColumn("split", coalesce(*split_exprs, lit(default_split)))


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows assigned to any of the given splits."""
    return df.filter(col("split").isin(*splits))


def inject_missing(
    df: DataFrame,
    id_column: str,
    features: Sequence[str],
    percents: Sequence[int],
    seed: int,
) -> DataFrame:
    """Return one copy of the rows per ``missing_pct``, with exactly that percentage of each feature set to null.

    Sample sizes are rounded half to even. Samples are independent across features and copies, and
    may include values that are already missing. ``blanked`` lists the features masked in each row.
    """

    def sample_size(percent: int, n: int) -> int:
        return round(n * _to_fraction(percent / 100))

    require_columns(df, features)
    indices = range(len(features))
    searches = {
        p: [
            _ThresholdSearch(seed, p * _STREAMS_PER_COPY + i, partial(sample_size, p))
            for i in indices
        ]
        for p in percents
    }
    _find_hash_thresholds(df, id_column, sum(searches.values(), []))

    threshold_rows = (
        f"({percent}, array({', '.join(search.cut for search in searches[percent])}))"
        for percent in percents
    )
    mask_exprs = (
        _is_sampled_sql(
            seed, f"missing_pct * {_STREAMS_PER_COPY} + {i}", id_column, f"_cuts[{i}]"
        )
        for i in indices
    )
    masked_columns = {
        name: expr(f"if(_chosen[{i}], NULL, {quoted(name)})")
        for i, name in enumerate(features)
    }
    return (
        nan_to_null(df)
        .selectExpr(
            "*", f"inline(array({', '.join(threshold_rows)})) AS (missing_pct, _cuts)"
        )
        .withColumns(
            {
                "_chosen": expr(f"array({', '.join(mask_exprs)})"),
                "_names": lit(list(features)),
            }
        )
        .withColumns(
            {
                "blanked": expr("filter(_names, (name, place) -> _chosen[place])"),
                **masked_columns,
            }
        )
        .selectExpr(
            "missing_pct",
            quoted(id_column),
            "blanked",
            *map(quoted, df.drop(id_column).columns),
        )
    )


def _find_hash_thresholds(
    df: DataFrame, id_column: str, searches: list[_ThresholdSearch]
) -> int:
    """Narrow each search in place until its threshold is found, and return the number of ids.

    All searches share each pass over the ids. A pass builds a 1,024-bucket histogram of the hashes and keeps
    the bucket containing the threshold, so a trillion rows take four passes and only counts are collected.
    """
    n_ids = None
    while searches:
        ranges = (
            f"({i}, {s.seed}L, {s.stream}L, {s.low}L, {s.cut}, {s.next_bits})"
            for i, s in enumerate(searches)
        )
        counts = (
            df.selectExpr(f"{quoted(id_column)} AS id")
            .selectExpr(
                "*",
                f"inline(array({', '.join(ranges)})) AS (draw, seed, stream, low, high, bits)",
            )
            .selectExpr("*", f"{_sample_hash_sql('seed', 'stream', 'id')} AS ticket")
            .filter("ticket BETWEEN low AND high")
            .groupBy("draw", expr("shiftright(ticket, bits)"))
            .count()
        )
        histograms = [{} for _ in searches]
        for search_index, bucket, count in zip(*counts.toArrow().to_pydict().values()):
            histograms[search_index][bucket] = count
        if n_ids is None:
            n_ids = sum(histograms[0].values())
            for search in searches:
                search.wanted = search.size(n_ids)
        for search, histogram in zip(searches, histograms):
            search.narrow(histogram)
        searches = [
            search for search in searches if search.wanted not in (0, search.inside)
        ]
    return n_ids


def _sample_hash_sql(seed: int | str, stream: int | str, id_column: str) -> str:
    return f"xxhash64(bigint({seed}), bigint({stream}), {quoted(id_column)})"


def _is_sampled_sql(
    seed: int, stream: int | str, id_column: str, threshold: str
) -> str:
    return f"({_sample_hash_sql(seed, stream, id_column)} <= {threshold}) IS TRUE"


def _to_fraction(value: float) -> Fraction:
    if not 0 <= value <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {value}")
    return Fraction(str(value))
