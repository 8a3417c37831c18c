import itertools
import math

import pandas as pd
import pytest

from spinney.operators.sampling import inject_missing, split_by_count, split_by_fraction
from spinney.plans.loans.datasets import (
    loan_divide_by_ids,
    loan_inject_missing,
    loan_split_by_fraction,
    loan_stored_split_apply,
)
from spinney.schemas import LOAN_FORMULA
from tests.brute_force import missing
from tests.helpers import (
    collect_records,
    copy_tables,
    read_pandas_table,
    get_executed_plan,
    records,
)

SEEDS = {"test": 1234, "validation": 2345}


def sizes(df):
    counts = dict(df.groupBy("split").count().collect())
    return tuple(counts.get(name, 0) for name in ("train", "validation", "test"))


@pytest.mark.parametrize(
    "n, expected",
    [
        (0, (0, 0, 0)),
        (1, (0, 0, 1)),
        (10, (7, 1, 2)),
        (45_000, (31_500, 6_750, 6_750)),
        (3_000_001, (2_100_000, 450_000, 450_001)),
    ],
)
def test_split_by_fraction_returns_exact_sizes(spark, n, expected):
    assert sizes(split_by_fraction(spark.range(n), "id", 678)) == expected


@pytest.mark.parametrize(
    "n, expected",
    [
        (0, (0, 0, 0)),
        (1, (0, 0, 1)),
        (2, (0, 1, 1)),
        (30, (24, 3, 3)),
        (101, (79, 11, 11)),
    ],
)
def test_split_by_count_returns_exact_sizes(spark, n, expected):
    assert sizes(split_by_count(spark.range(n), "id", SEEDS)) == expected


def test_split_is_uniform_depends_only_on_seed_and_ids_and_avoids_shuffle(spark):
    ids_df = spark.range(10_000)
    split_df = split_by_fraction(ids_df, "id", 678)
    reordered_df = split_by_fraction(
        ids_df.orderBy(ids_df.id.desc()).repartition(3), "id", 678
    )
    assert (
        dict(split_df.collect())
        == dict(reordered_df.collect())
        != dict(split_by_fraction(ids_df, "id", 679).collect())
    )
    assert sizes(split_df.where("id < 5000")) == pytest.approx(
        (3500, 750, 750), abs=100
    )
    assert "Exchange" not in get_executed_plan(split_df)


def test_split_accepts_string_ids_and_rejects_duplicate_ids(spark):
    assert sizes(
        split_by_fraction(spark.range(20).selectExpr("concat('k', id) AS id"), "id", 1)
    ) == (14, 3, 3)
    with pytest.raises(ValueError, match="unique ids"):
        split_by_fraction(spark.range(20).selectExpr("1L AS id"), "id", 1)


def test_injected_null_counts_round_half_to_even(spark):
    injected_df = inject_missing(
        spark.range(6).selectExpr("id", "1 AS x", "1 AS y"),
        "id",
        ["x"],
        [0, 25, 75, 100],
        1,
    )
    null_counts_df = (
        injected_df.selectExpr("missing_pct", "int(x IS NULL OR y IS NULL) AS gone")
        .groupBy("missing_pct")
        .sum("gone")
    )
    assert dict(null_counts_df.collect()) == {0: 0, 25: 2, 75: 4, 100: 6}


def test_injected_nulls_are_exact_and_independent_and_copies_share_one_split(
    spark, odd_dir, tmp_path
):
    loans = {loan["loan_id"]: loan for loan in records(odd_dir, "loans")}
    n = len(loans)
    masked_ids = {
        key: set() for key in itertools.product((20, 50, 75), LOAN_FORMULA.features)
    }
    injected_rows = collect_records(loan_inject_missing(spark, odd_dir, tmp_path))
    assert len(injected_rows) == 3 * n
    for row in injected_rows:
        assert row["blanked"] == [
            name for name in LOAN_FORMULA.features if name in row["blanked"]
        ]
        for name, value in loans[row["loan_id"]].items():
            assert row[name] == (
                None if name in row["blanked"] or missing(value) else value
            )
        for name in row["blanked"]:
            masked_ids[row["missing_pct"], name].add(row["loan_id"])
    assert all(
        len(ids) == round(n * missing_pct / 100)
        for (missing_pct, _), ids in masked_ids.items()
    )
    assert all(
        abs(len(a & b) - len(a) * len(b) / n) <= 2 * math.sqrt(n)
        for a, b in itertools.combinations(masked_ids.values(), 2)
    )
    assert (
        spark.read.parquet(str(tmp_path / "copies"))
        .select("loan_id", "split")
        .distinct()
        .count()
        == n
    )


def test_loan_split_writes_ids_and_full_records(spark, odd_dir, tmp_path):
    assignments = loan_split_by_fraction(spark, odd_dir, tmp_path).toPandas()
    assert sorted(assignments.loan_id) == sorted(
        loan["loan_id"] for loan in records(odd_dir, "loans")
    )
    assert (assignments.split == "train").sum() == 7 * len(assignments) // 10
    for name, group in assignments.groupby("split"):
        loans = pd.read_parquet(tmp_path / f"loans/split={name}")
        assert (
            set(loans.loan_id)
            == set(pd.read_parquet(tmp_path / f"ids/split={name}").loan_id)
            == set(group.loan_id)
        )
        assert len(loans.columns) == 15


def test_stored_ids_reproduce_split_for_every_copy(spark, odd_dir, tmp_path):
    actual = (
        loan_stored_split_apply(spark, odd_dir, tmp_path)
        .toPandas()
        .set_index(["missing_pct", "loan_id"])
    )
    assignments = (
        loan_split_by_fraction(spark, odd_dir).toPandas().set_index("loan_id").split
    )
    tables = [
        read_pandas_table(odd_dir, "loans").assign(missing_pct=0),
        loan_inject_missing(spark, odd_dir).toPandas(),
    ]
    features = pd.concat(tables).set_index(["missing_pct", "loan_id"])[
        list(LOAN_FORMULA.features)
    ]
    assert (
        len(actual) == len(features)
        and actual.n_missing.to_dict() == features.isna().sum(axis=1).to_dict()
    )
    assert all(
        actual.split[missing_pct].to_dict() == assignments.to_dict()
        for missing_pct in (0, 20, 50, 75)
    )
    assert (
        len(pd.read_parquet(tmp_path / "divided/missing_pct=50/split=test"))
        == (assignments == "test").sum()
    )

    modified_dir = copy_tables(
        odd_dir,
        tmp_path / "in",
        loans=lambda rows: [rows[0] | {"loan_id": 10**17}, *rows[1:]],
    )
    reapplied_df = loan_divide_by_ids(
        spark, modified_dir, tmp_path / "ids", tmp_path / "later"
    ).where("missing_pct = 0")
    removed_id = read_pandas_table(odd_dir, "loans").loan_id[0]
    assert (
        dict(reapplied_df.select("loan_id", "split").collect())
        == assignments.drop(removed_id).to_dict()
    )
    reports = (
        pd.read_parquet(tmp_path / "later" / name)
        for name in ("rows_in_no_set", "ids_without_row")
    )
    assert [list(report.loan_id) for report in reports] == [[10**17], [removed_id]]
