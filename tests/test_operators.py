import itertools
import random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, col, desc, lit, spark_partition_id
from spinney.functions.timestamps import extract_calendar_parts, parse_timestamp
from spinney.operators import columns, joins, metrics, ordering, profiling, quantiles
from tests import brute_force
from tests.helpers import assert_same_rows, collect_records, get_executed_plan


def table(spark, values, data_type="string"):
    return columns.create_literal_table(
        spark, enumerate(values), f"id long, x {data_type}"
    )


def column(df, expression):
    return [row[0] for row in df.sort("id").select(expression).collect()]


def test_parse_timestamp_uses_utc_and_raises_only_in_strict_mode(spark):
    df = table(spark, ["2024-01-01T23:00:00Z", "x"])
    assert column(
        df, array(*extract_calendar_parts(parse_timestamp("x")).values())
    ) == [[23, 0, 1], [None] * 3]
    with pytest.raises(PySparkException, match="unreadable timestamp: x"):
        column(df, parse_timestamp("x", strict=True))


def test_join_salts_skewed_keys_when_lookup_is_too_large_to_broadcast(
    spark, monkeypatch, many_partitions
):
    fact_df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS key"
    )
    lookup_df = spark.range(400).selectExpr(
        "if(id = 0, 'hot', string(id)) AS key", "id AS value"
    )
    broadcast_df = joins.join_lookups(
        fact_df, "id", joins.LookupTable.measured(lookup_df, "key")
    )
    assert "BroadcastHashJoin" in get_executed_plan(broadcast_df)

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 200)
    salted_df = joins.join_lookups(
        fact_df, "id", joins.LookupTable.measured(lookup_df, "key")
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" in get_executed_plan(salted_df)
        assert_same_rows(collect_records(salted_df), collect_records(broadcast_df))
        assert (
            max(
                size
                for _, size in salted_df.groupBy(spark_partition_id()).count().collect()
            )
            < 30_000 / 5
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("largest_group", [None, 1_000])
def test_running_totals_match_brute_force(spark, many_partitions, largest_group):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", "b", None]), value, rng.randrange(5))
        for value in rng.sample(range(5_000), 1_000)
    ]
    expected = []
    for group in ("hot", "a", "b", None):
        group_rows = sorted(
            (row for row in rows if row[0] == group), key=lambda row: -row[1]
        )
        cumulative_sums = list(itertools.accumulate(row[2] for row in group_rows))
        expected += [
            (*row, running_total, cumulative_sums[-1])
            for row, running_total in zip(group_rows, cumulative_sums)
        ]
    rows = columns.create_literal_table(spark, rows, "g string, v int, n int")
    totals_df = ordering.with_running_totals(
        rows, ["g"], [desc("v")], ["n"], largest_group
    )
    assert set(totals_df.select("g", "v", "n", "n_so_far", "n_total").collect()) == set(
        expected
    )
    assert (
        totals_df.filter("g = 'hot'").select(ordering.SLICE_COLUMN).distinct().count()
        > 3
    ) == (largest_group is None)


def test_row_numbers_are_consecutive_and_avoid_single_partition(spark, many_partitions):
    numbered_df = ordering.with_row_number(spark.range(0, 3_000, 3), "n", ["id"])
    assert column(numbered_df, "n") == list(range(1, 1_001))
    assert "SinglePartition" not in get_executed_plan(numbered_df)


def test_top_k_applies_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("g", col("id") % 2)
    top_df = ordering.top_k(df, [desc("id")], 2, ["g"])
    assert sorted(top_df.collect()) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]
    assert "WindowGroupLimit" in get_executed_plan(top_df)
    assert "TakeOrderedAndProject" in get_executed_plan(
        ordering.head(df.repartition(4), "id")
    )


def test_classification_metrics(spark):
    confusion_df = columns.create_literal_table(
        spark,
        [(0, 0, 5069), (0, 1, 210), (1, 0, 409), (1, 1, 1063), (None, 1, 9)],
        "y int, predicted int, n int",
    )
    scored_df = confusion_df.selectExpr("*", "explode(sequence(1, n))")
    expected = (1063, 210, 5069, 409, 0.908310, 0.835035, 0.722147, 0.774499, 0.841183)
    assert tuple(
        metrics.classification_report(scored_df, "y").first()
    ) == pytest.approx(expected, abs=1e-6)
    assert sorted(metrics.confusion_matrix(scored_df, "y").collect()) == sorted(
        confusion_df.dropna().collect()
    )
    actual = metrics.classification_report(
        scored_df.filter("y = 0 AND predicted = 0"), "y"
    ).first()[4:]
    assert actual == (1.0, None, None, None, None)


def test_roc_auc_counts_ties_as_half_and_requires_both_classes(spark):
    scored_df = columns.create_literal_table(
        spark,
        [(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1), (None, 1), (0.9, None)],
        "probability double, y int",
    )
    assert metrics.roc_auc(scored_df, "y").collect() == [(2, 2, 0.875)]
    assert metrics.roc_auc(scored_df.filter("y = 1"), "y").collect() == [(2, 0, None)]
    assert metrics.roc_auc(scored_df.filter("y = 2"), "y").collect() == [(0, 0, None)]


def test_approximate_auc_is_within_error_bound_for_ties_extremes_and_small_classes(
    spark,
):
    rng = np.random.default_rng(1)
    labels = rng.random(40_000) < 0.2
    continuous_scores = rng.normal(labels * 0.8)
    cases = {
        "smooth": continuous_scores,
        "tied": np.maximum(continuous_scores.round(), 0),
        "extreme": np.exp(20 * continuous_scores),
        "constant": 0 * continuous_scores,
        "few": continuous_scores[:9],
    }
    rows = [
        (name, score, int(label))
        for name, scores in cases.items()
        for score, label in zip(scores, labels)
    ]
    scored_df = columns.create_literal_table(
        spark, rows, "name string, s double, y int"
    ).repartition(8)
    for name, positives, negatives, auc in metrics.approximate_roc_auc(
        scored_df, "y", "s", ["name"]
    ).collect():
        case_labels = labels[: len(cases[name])]
        assert (positives, negatives) == (case_labels.sum(), (~case_labels).sum())
        assert auc == pytest.approx(
            brute_force.auc(case_labels, cases[name]), abs=0.005
        )


def test_box_stats_use_tukey_hinges(spark):
    df = table(spark, [1, 2, 3, 4, 5, 100, None, float("nan")], "double").withColumn(
        "none", lit(None).cast("double")
    )
    expected = [("none", 0, *[None] * 5, 0), ("x", 6, 1, 2, 3.5, 5, 5, 1)]
    assert sorted(quantiles.box_stats(df, ["x", "none"]).collect()) == expected
    assert quantiles.outliers(df, ["x", "none"], "id").collect() == [
        (5, "x", 100, "high", 9.5)
    ]


def test_missing_value_detection_and_percentages(spark):
    assert profiling.has_missing(table(spark, [1, float("nan")], "double"))
    assert not profiling.has_missing(table(spark, [""]))
    counts_df = table(spark, [1, 3, 12], "int")
    assert column(counts_df.withColumn("p", profiling.percent_of_total("x")), "p") == [
        6.2,
        18.8,
        75.0,
    ]
    assert column(
        counts_df.withColumn("p", profiling.percent_of_max("x")), "p"
    ) == pytest.approx([100 / 12, 25, 100])


@pytest.mark.parametrize(
    ("select", "expected"),
    [(joins.subset_by_ids, [2, 2]), (joins.except_ids, [1, None])],
)
def test_id_sets_are_never_broadcast(spark, select, expected):
    selected_df = select(
        table(spark, [1, 2, 2, None], "long"),
        table(spark, [2, 2, 3, None], "long"),
        "x",
    )
    assert column(selected_df, "x") == expected
    assert "Broadcast" not in get_executed_plan(selected_df)
