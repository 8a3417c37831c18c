import math
from fractions import Fraction

import pytest
from pyspark.sql.functions import cbrt, rint

from spinney.formula import ModelFormula
from spinney.plans.firms import models as firm_models
from spinney.plans.loans.models import loan_default_tree, loan_tree_cross_validation
from spinney.schemas import FIRM_FORMULA, LOAN_FORMULA
from spinney.trees.cross_validation import cross_validate
from spinney.trees.exact import grow_exact_tree
from spinney.trees.spec import DEFAULT_TREE_SPEC, TreeSpec
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    collect_records,
    read_pandas_table,
    read_labelled_firms,
    parametrize_datasets,
)

TOY_FORMULA = ModelFormula("id", ("x", "twin", "kind"), "y")
TOY_SCHEMA = "id long, x double, twin double, kind string, y int"


def select_node_columns(nodes, columns):
    return [{name: node[name] for name in columns} for node in nodes.values()]


@parametrize_datasets(loan_default_tree)
def test_default_tree_matches_pruned_brute_force_tree(run):
    loans = read_pandas_table(run.data_dir, "loans").dropna().to_dict("records")
    expected = brute_force.prune(
        brute_force.grow_tree(loans, LOAN_FORMULA, TreeSpec(min_split=20, min_leaf=7)),
        0.01,
    )
    for node in expected.values():
        node["predicted"] = int(node["positives"] > node["n_rows"] / 2)
    assert_same_rows(
        run.result.to_pylist(), select_node_columns(expected, run.result.column_names)
    )


@pytest.mark.job(loan_tree_cross_validation, "tiny_dir")
def test_cross_validation_matches_growing_and_pruning_each_fold(run):
    loans = read_pandas_table(run.data_dir, "loans").dropna().to_dict("records")
    spec = TreeSpec(min_split=20, min_leaf=7)
    *fold_trees, full_tree = (
        brute_force.grow_tree(
            [loan for loan in loans if loan["loan_id"] % 10 != fold], LOAN_FORMULA, spec
        )
        for fold in range(11)
    )
    cp_table = run.result.sort_by("n_splits").to_pylist()
    root_errors = brute_force.errors(full_tree[1])
    assert (
        len(cp_table) > 2
        and cp_table[0]["n_splits"] == 0
        and cp_table[-1]["cp"] == 0.01
    )
    for prev_row, row, next_row in zip(
        [None, *cp_table], cp_table, [*cp_table[1:], None]
    ):
        cp = Fraction(row["cp"]).limit_denominator(10**6)
        assert brute_force.size_and_errors(brute_force.prune(full_tree, cp)) == (
            row["n_splits"],
            row["errors"],
        )
        if next_row:
            assert (
                brute_force.size_and_errors(
                    brute_force.prune(full_tree, cp * 0.999999)
                )[0]
                == next_row["n_splits"]
            )
        pruned_trees = [
            brute_force.prune(tree, math.sqrt(cp * prev_row["cp"]) if prev_row else 2)
            for tree in fold_trees
        ]
        trees = (pruned_trees[loan["loan_id"] % 10] for loan in loans)
        leaves = (
            tree[brute_force.path(tree, loan)[-1]] for tree, loan in zip(trees, loans)
        )
        predictions = (2 * leaf["positives"] > leaf["n_rows"] for leaf in leaves)
        cv_errors = sum(
            predicted != loan["loan_status"]
            for predicted, loan in zip(predictions, loans)
        )
        assert (row["cv_errors"], row["cv_rel_error"]) == (
            cv_errors,
            cv_errors / root_errors,
        )
    assert [row for row in cp_table if row["is_best"]] == [
        min(cp_table, key=lambda row: row["cv_errors"])
    ]


def test_cross_validation_handles_single_row_and_empty_input(spark):
    df = spark.createDataFrame([(-3, 1.0, 1.0, "a", 1)], TOY_SCHEMA)
    assert cross_validate(df, TOY_FORMULA, DEFAULT_TREE_SPEC).collect() == [
        (0, 0.01, 0, None, 1, None, True)
    ]
    assert cross_validate(df.limit(0), TOY_FORMULA, DEFAULT_TREE_SPEC).collect() == []


def test_driver_collect_limits_are_configurable(spark):
    df = spark.createDataFrame(
        [(k, float(k), 0.0, str(k % 5), k % 2) for k in range(20)], TOY_SCHEMA
    )
    for limit in ("max_open_nodes", "max_levels"):
        with pytest.raises(ValueError, match=f"raise {limit}"):
            grow_exact_tree(df, TOY_FORMULA, TreeSpec(), **{limit: 0})


@parametrize_datasets(firm_models.firm_entropy_tree)
def test_entropy_tree_matches_brute_force(run):
    spec = TreeSpec(
        criterion="entropy", max_depth=6, min_split=20, min_leaf=10, min_gain=0.001
    )
    expected = brute_force.grow_tree(
        read_labelled_firms(run.data_dir).dropna().to_dict("records"),
        FIRM_FORMULA,
        spec,
        1e-12,
    )
    assert_same_rows(
        run.result.to_pylist(), select_node_columns(expected, run.result.column_names)
    )


@pytest.mark.job(firm_models.firm_random_split_tree, "small_dir")
def test_random_split_tree_respects_limits_and_meets_auc_threshold(run):
    firms = read_labelled_firms(run.data_dir).dropna().to_dict("records")
    nodes = brute_force.index_by_node_number(run.result.to_pylist())
    rows_by_node = brute_force.rows_by_node(nodes, firms)
    assert rows_by_node.keys() == nodes.keys()
    for node_id, node in nodes.items():
        expected = (
            len(rows_by_node[node_id]),
            sum(row["bankrupt"] for row in rows_by_node[node_id]),
        )
        assert (node["n_rows"], node["positives"]) == expected
        assert node["n_rows"] >= (20 if node["feature"] else 10) and node["depth"] <= 10
    leaves = [nodes[brute_force.path(nodes, firm)[-1]] for firm in firms]
    auc = brute_force.auc(
        [firm["bankrupt"] for firm in firms],
        [leaf["positives"] / leaf["n_rows"] for leaf in leaves],
    )
    assert auc > 0.85


def test_random_thresholds_depend_on_seed_not_partitioning(spark):
    df = spark.range(300).selectExpr(
        "id", "double(id) AS x", "double(id % 17) AS twin", "int(id % 100 > 60) AS y"
    )
    formula = ModelFormula("id", ("x", "twin"), "y")

    def grow_tree(train_df, seed):
        return collect_records(
            grow_exact_tree(
                train_df, formula, TreeSpec(splitter="random", max_depth=2, seed=seed)
            ).sort("node")
        )

    assert grow_tree(df, 1) == grow_tree(df.repartition(3), 1) != grow_tree(df, 2)


def test_breaks_ties_by_first_feature_and_lowest_threshold(spark):
    df = spark.createDataFrame(
        [(i, float(i), float(i), "a", y) for i, y in enumerate([1, 0, 0, 1])],
        TOY_SCHEMA,
    )
    root = (
        grow_exact_tree(df, TOY_FORMULA, TreeSpec(max_depth=1))
        .where("node = 1")
        .first()
    )
    assert (root.feature, root.threshold) == ("x", 0.5)


def test_threshold_separates_adjacent_doubles(spark):
    df = spark.createDataFrame(
        [(1, 1.0, 0.0, "a", 0), (2, 1.0000000000000002, 0.0, "a", 1)], TOY_SCHEMA
    )
    assert (
        grow_exact_tree(df, TOY_FORMULA, TreeSpec()).where("node = 1").first().threshold
        > 1.0
    )


def test_returns_no_nodes_when_all_rows_have_missing_values(spark):
    df = spark.createDataFrame(
        [
            (1, float("nan"), 1.0, "a", 1),
            (2, 1.0, 1.0, None, 0),
            (3, 1.0, 1.0, "a", None),
        ],
        TOY_SCHEMA,
    )
    assert grow_exact_tree(df, TOY_FORMULA, TreeSpec()).count() == 0


@pytest.mark.parametrize(
    "spec",
    [TreeSpec(max_depth=3, min_leaf=3), TreeSpec(max_depth=2, criterion="entropy")],
)
def test_large_node_code_path_matches_brute_force(
    spark, odd_dir, many_partitions, monkeypatch, spec
):
    monkeypatch.setattr("spinney.operators.ordering.WINDOW_ROWS", 0)
    monkeypatch.setattr("spinney.trees.exact.SCREENED_VALUES", 0)
    monkeypatch.setattr(
        "spinney.trees.screening.magnitude_band", lambda value: rint(4 * cbrt(value))
    )
    expected = brute_force.grow_tree(
        read_pandas_table(odd_dir, "loans").dropna().to_dict("records"),
        LOAN_FORMULA,
        spec,
    )
    nodes_df = grow_exact_tree(
        spark.read.parquet(f"{odd_dir}/loans.parquet"), LOAN_FORMULA, spec
    )
    assert_same_rows(
        collect_records(nodes_df), select_node_columns(expected, nodes_df.columns)
    )
