"""Test that approximate jobs stay within their documented error bounds and are exact where specified."""

import math

import numpy as np
import pandas as pd
import pytest

from spinney.plans.firms import reports as firm_reports
from spinney.plans.loans.reports import loan_box_stats_approx
from spinney.plans.plays import reports as play_reports
from spinney.plans.plays.sql import DERIVED_CTE
from spinney.schemas import NAME_COLUMNS
from tests import brute_force
from tests.helpers import read_pandas_table, read_labelled_firms, run_sql


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_rank_within_tolerance(values: pd.Series, value, quantile):
    min_rank = (values < value).sum() + 1
    max_rank = (values <= value).sum()
    tolerance = 0.001 * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
    )


def test_quantile_bins(spark, data_dir):
    firms = read_pandas_table(data_dir, "firm_features")
    cuts = firm_reports.firm_quantile_bins(spark, data_dir).toPandas()
    assert len(cuts) == 64 * 31
    for feature, feature_cuts in cuts.sort_values("cut_no").groupby("feature"):
        values = firms[feature].dropna()
        assert feature_cuts.cut.is_monotonic_increasing
        for cut in feature_cuts.itertuples():
            assert (cut.n, cut.rows_up_to) == (len(values), (values <= cut.cut).sum())
            assert_rank_within_tolerance(values, cut.cut, cut.cut_no / 32)


def test_box_stats(spark, data_dir):
    loans = read_pandas_table(data_dir, "loans")
    box_stats = loan_box_stats_approx(spark, data_dir).collect()
    assert len(box_stats) == 8
    for stats in box_stats:
        values = loans[stats.column_name].dropna()
        fence_offset = 1.5 * (stats.q3 - stats.q1)
        for value, quantile in [
            (stats.q1, 0.25),
            (stats.median, 0.5),
            (stats.q3, 0.75),
        ]:
            assert_rank_within_tolerance(values, value, quantile)
        inliers = values[
            values.between(stats.q1 - fence_offset, stats.q3 + fence_offset)
        ]
        assert (stats.n, stats.n - stats.outliers) == (len(values), len(inliers))
        assert (stats.lower_whisker, stats.upper_whisker) == (
            inliers.min(),
            inliers.max(),
        )


def test_feature_auc(spark, data_dir):
    firms = read_labelled_firms(data_dir)
    actual = firm_reports.firm_feature_auc_approx(spark, data_dir).collect()
    assert len(actual) == 64
    for feature, positives, negatives, auc in actual:
        non_null_firms = firms.dropna(subset=feature)
        assert (positives, negatives) == (
            non_null_firms.bankrupt.sum(),
            np.sum(non_null_firms.bankrupt == 0),
        )
        assert auc == pytest.approx(
            brute_force.auc(non_null_firms.bankrupt, non_null_firms[feature]), abs=0.005
        )


def test_distinct_keys(spark, data_dir):
    period_expr = (
        "unnest(['all', coalesce(left(time::VARCHAR, 7), 'unknown')]) AS period"
    )
    count_exprs = "count(*) AS n, count(DISTINCT track_uri) AS k"
    sql = f"WITH {DERIVED_CTE} SELECT period, {count_exprs} FROM (SELECT *, {period_expr} FROM derived) GROUP BY 1"
    exact_counts = {row["period"]: row for row in run_sql(data_dir, sql).to_pylist()}
    actual = play_reports.play_distinct_keys_approx(spark, data_dir).collect()
    assert {row.period: row.n_plays for row in actual} == {
        period: row["n"] for period, row in exact_counts.items()
    }
    for row in actual:
        assert row.n_keys == pytest.approx(
            exact_counts[row.period]["k"], rel=0.05, abs=2
        )
        assert row.calls == math.ceil(row.n_keys / 50)


def test_frequent_names(spark, data_dir):
    plays = read_pandas_table(data_dir, "plays")
    expected = {}
    for kind, column in NAME_COLUMNS.items():
        shares = plays[column].value_counts() / len(plays)
        expected |= {
            (kind, name): share for name, share in shares[shares >= 0.002].items()
        }
    actual = play_reports.play_frequent_names_approx(spark, data_dir).collect()
    assert {(row.kind, row.name): row.share for row in actual} == pytest.approx(
        expected
    )
