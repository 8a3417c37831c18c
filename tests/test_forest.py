"""Test the binned tree engine against brute force on small synthetic data with missing values, ties and skew."""

import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from spinney.formula import ModelFormula
from spinney.trees.binning import fit_binning
from spinney.trees.fitting import fit_forest, fit_tree
from spinney.trees.growth import grow_forest
from spinney.trees.pruning import complexity_table
from spinney.trees.saved import SavedModels, pack_trees
from spinney.trees.spec import TreeSpec
from tests import brute_force
from tests.helpers import assert_same_rows, collect_records, get_executed_plan

FORMULA = ModelFormula(
    "id", ("a", "echo", "kind", "shade", "noise", "constant", "empty"), "y"
)
SCHEMA = "id long, a double, echo double, kind string, shade string, noise int, constant double, empty double, y int"
TREE_SPECS = [
    TreeSpec(),
    TreeSpec(criterion="entropy", min_leaf=5),
    TreeSpec(max_depth=3, min_split=60),
    TreeSpec(criterion="log_loss", min_gain=0.004),
]


def make_rows(n_rows, seed):
    rng, rows = random.Random(seed), []
    for index in range(n_rows):
        a = rng.randrange(60) / 4
        kind = rng.choice("abcdefghijk")
        row = {
            "a": a,
            "echo": float(round(rng.gauss(-a, 2))),
            "kind": kind,
            "shade": rng.choice([kind, kind, "z"]).upper(),
        }
        row = {
            name: None if rng.random() < 0.12 else value for name, value in row.items()
        }
        row |= {"noise": rng.randrange(9), "constant": 1.0, "empty": float("nan")}
        if index % 3 == 0 and rows:
            row = dict(rows[0])
        rows.append(
            row
            | {
                "id": 7 * index - 100,
                "y": int(rng.random() < 0.1 + 0.5 * (a > 9) + 0.3 * (kind in "bek")),
            }
        )
    return rows


ROWS = make_rows(900, 1)
HOLDOUT_ROWS = [
    row | {"kind": "unseen"} if row["id"] % 5 == 0 else row for row in make_rows(300, 2)
]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(
        [*ROWS, ROWS[1] | {"id": 10**15, "y": None}], SCHEMA
    ).checkpoint()


@pytest.fixture(scope="module")
def forest(table):
    return grow_forest(table, FORMULA, TREE_SPECS, surrogates=2, task_rows=400)


def collect_nodes_by_tree(forest):
    nodes = collect_records(forest.nodes())
    return {
        tree_id: brute_force.index_by_node_number(
            n for n in nodes if n["tree_id"] == tree_id
        )
        for tree_id in {n["tree_id"] for n in nodes}
    }


def test_each_node_uses_best_split_within_spec_limits(forest):
    for tree_id, nodes in collect_nodes_by_tree(forest).items():
        spec, rows_by_node = TREE_SPECS[tree_id], brute_force.rows_by_node(nodes, ROWS)
        assert rows_by_node.keys() == nodes.keys() and len(nodes) > 6
        for node_id, node in nodes.items():
            rows = rows_by_node[node_id]
            assert (node["n_rows"], node["positives"]) == (
                len(rows),
                sum(row["y"] for row in rows),
            )
            gains = [
                split[0]
                for name in FORMULA.features
                for split in brute_force.cuts(
                    rows, name, "y", spec.min_leaf, spec.criterion
                )
            ]
            best_gain = float(max(gains, default=0))
            can_split = node["depth"] < spec.max_depth and len(rows) >= spec.min_split
            assert (node["feature"] is not None) == (
                can_split
                and best_gain > 1e-9
                and best_gain >= spec.min_gain * len(ROWS)
            )
            if node["feature"]:
                child_labels = [
                    [
                        row["y"]
                        for row in rows
                        if brute_force.goes_left(node, row) is is_left
                    ]
                    for is_left in (True, False)
                ]
                parent_impurity, left_impurity, right_impurity = (
                    brute_force.impurity(len(y), sum(y), spec.criterion)
                    for y in (sum(child_labels, []), *child_labels)
                )
                assert (
                    float(parent_impurity - left_impurity - right_impurity)
                    == pytest.approx(best_gain)
                    == node["gain"]
                )
                assert node["missing_left"] == (
                    len(child_labels[0]) >= len(child_labels[1])
                )


def test_surrogates_are_best_splits_above_majority_baseline(forest):
    nodes, all_surrogates = collect_nodes_by_tree(forest)[1], []
    for node_id, rows in brute_force.rows_by_node(nodes, ROWS).items():
        if (node := nodes[node_id])["feature"]:
            rows = [row for row in rows if brute_force.goes_left(node, row) is not None]
            directions = [brute_force.goes_left(node, row) for row in rows]
            majority_count = max(sum(directions), len(directions) - sum(directions))
            candidate_agreements = [
                brute_force.best_agreement(rows, directions, name)
                for name in FORMULA.features
                if name != node["feature"]
            ]
            agreements = [
                sum(
                    brute_force.goes_left(rule, row) is direction
                    for row, direction in zip(rows, directions)
                )
                for rule in node["surrogates"]
            ]
            assert (
                agreements
                == sorted(
                    (count for count in candidate_agreements if count > majority_count),
                    reverse=True,
                )[:2]
            )
            expected_gains = [
                node["gain"] * (count - majority_count) / (len(rows) - majority_count)
                for count in agreements
            ]
            assert [rule["gain"] for rule in node["surrogates"]] == pytest.approx(
                expected_gains
            )
            all_surrogates += node["surrogates"]
    assert any(rule["flip"] for rule in all_surrogates) and any(
        rule["left_levels"] for rule in all_surrogates
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"broadcast_bytes": 0, "shard_rows": 40}],
    ids=["broadcast", "shuffled"],
)
def test_predictions_match_node_table_traversal(spark, forest, options, monkeypatch):
    monkeypatch.setattr("spinney.trees.scoring.BUNDLE_BYTES", 9_000)
    holdout_df = spark.createDataFrame(HOLDOUT_ROWS, SCHEMA)
    trees = collect_nodes_by_tree(forest)
    forest = replace(forest, **options)
    expected = [
        {
            "id": row["id"],
            "tree_id": tree_id,
            "node": leaf,
            "probability": nodes[leaf]["probability"],
            "label": bool(row["y"]),
        }
        for row in HOLDOUT_ROWS
        for tree_id, nodes in trees.items()
        for leaf in brute_force.path(nodes, row)[-1:]
    ]
    assert_same_rows(
        collect_records(forest.leaves(holdout_df, list(expected[0]))), expected
    )
    mean_probabilities = (
        pd.DataFrame(expected).groupby("id").probability.mean().to_dict()
    )
    scored_df = forest.predict_proba(holdout_df, keep=["kind"])
    assert {row.id: row.probability for row in scored_df.collect()} == pytest.approx(
        mean_probabilities, abs=1e-9
    )
    assert {row.id: row.kind for row in scored_df.collect()} == {
        row["id"]: row["kind"] for row in HOLDOUT_ROWS
    }
    assert ("Exchange" in get_executed_plan(scored_df)) == bool(options)

    for tree in (
        forest.tree(0, max_depth=6, min_split=25),
        forest.tree(0).pruned(0.006),
    ):
        nodes = collect_nodes_by_tree(tree)[0]
        actual = {
            row.id: (row.kind, row.leaf)
            for row in tree.predict_leaf(holdout_df, keep=["kind"]).collect()
        }
        assert actual == {
            row["id"]: (row["kind"], brute_force.path(nodes, row)[-1])
            for row in HOLDOUT_ROWS
        }
    assert forest.predict_proba(holdout_df.where("id IS NULL")).count() == 0


def test_exported_trees_match_fitted_forest_scores(table, forest):
    saved_models = SavedModels(
        pack_trees(forest.nodes().selectExpr("*", "'all' AS model")).checkpoint(),
        FORMULA,
    )
    scores_df = saved_models.scores(table, surrogates=True).select("id", "probability")
    assert_same_rows(
        collect_records(scores_df),
        collect_records(forest.predict_proba(table).drop("n_trees")),
    )


def test_truncating_deep_tree_matches_refitting_with_tighter_limits(table, forest):
    refit = fit_tree(table, FORMULA, TreeSpec(max_depth=5, min_split=30), surrogates=2)
    assert_same_rows(
        collect_records(forest.tree(0, max_depth=5, min_split=30).nodes()),
        collect_records(refit.nodes()),
    )


def test_complexity_early_stopping_matches_pruning_full_tree(table, forest):
    pruned = collect_nodes_by_tree(
        fit_tree(table, FORMULA, TreeSpec(complexity=0.006), surrogates=2)
    )[0]
    expected = brute_force.prune(collect_nodes_by_tree(forest)[0], 0.006)
    assert {k: node["feature"] for k, node in pruned.items()} == {
        k: node["feature"] for k, node in expected.items()
    }


def test_leaves_with_same_class_keep_distinct_probabilities(spark):
    df = spark.range(200).selectExpr(
        "id", "int(id >= 100) AS x", "int(id < 5 OR id >= 160) AS y"
    )
    scores_df = fit_tree(df, ModelFormula("id", ("x",), "y"), TreeSpec()).predict_leaf(
        df
    )
    assert {row.probability for row in scores_df.collect()} == {0.05, 0.4}


def test_tree_with_empty_sample_predicts_base_rate(spark):
    df = spark.createDataFrame([ROWS[0] | {"y": 1}], SCHEMA)
    assert fit_forest(df, FORMULA, seed=1, n_trees=20).predict_proba(df).collect() == [
        (ROWS[0]["id"], 20, 1.0)
    ]


def test_bins_are_balanced_for_narrow_wide_and_tied_features(spark):
    feature_exprs = {
        "narrow": "1e9D + id / 1000",
        "wide": "exp(id / 1000) - 50",
        "few": "id % 24",
    }
    df = spark.range(20_000).selectExpr(
        "id", *(f"{expr} AS {name}" for name, expr in feature_exprs.items())
    )
    formula = ModelFormula("id", tuple(feature_exprs), "id")
    binning = fit_binning(df, formula, 32)
    values = df.toPandas()
    assert list(binning.edges["few"]) == [hour + 0.5 for hour in range(23)]
    for name in ("narrow", "wide"):
        bin_sizes = np.bincount(np.searchsorted(binning.edges[name], values[name]))
        assert len(bin_sizes) == 32 and bin_sizes.max() <= 2 * 20_000 / 32
    assert (
        fit_binning(df.repartition(3), formula, 32).arguments["edges"]
        == binning.arguments["edges"]
    )


def test_bin_edges_are_independent_of_row_count_and_separate_low_cardinality_values(
    spark,
):
    values = [-1e300, -1e-300, 0.0, 1000.0, np.nextafter(1000, 2000), 1001.0, 1e300]
    low_cardinality_expr = f"array({', '.join(f'{value}D' for value in values)})[int(least(id % 100000, 6))] AS few"

    def fit_edges(n_rows):
        df = spark.range(n_rows).selectExpr(
            "id", low_cardinality_expr, "sqrt(id % 100000) AS many"
        )
        return fit_binning(df, ModelFormula("id", ("few", "many"), "id")).arguments[
            "edges"
        ]

    large_input_edges = fit_edges(4_100_000)
    assert np.searchsorted(large_input_edges["few"], values, "right").tolist() == list(
        range(7)
    )
    assert large_input_edges == fit_edges(100_000)


@pytest.mark.parametrize(
    "options", [{}, {"broadcast_bytes": 0}], ids=["broadcast", "shuffled"]
)
def test_tree_fits_high_cardinality_categorical_exactly(spark, options):
    label_expr = "int((xxhash64(id % 1000) > 0) = (id % 7 > 1)) AS y"
    df = spark.range(14_000).selectExpr(
        "id", "string(id % 1000) AS kind", "id % 7 AS day", label_expr
    )
    tree = replace(
        fit_tree(df, formula := ModelFormula("id", ("kind", "day"), "y"), TreeSpec()),
        **options,
    )
    assert tree.predict_leaf(df, keep=["y"]).where("probability = y").count() == 14_000
    assert tree.nodes().count() == 7
    with pytest.raises(ValueError, match="over 999 categories"):
        fit_binning(df, formula, max_levels=999)


def test_rows_per_tree_sets_mean_sample_size_and_samples_vary(table):
    roots = (
        fit_forest(table, FORMULA, seed=1, n_trees=40, rows_per_tree=100)
        .nodes()
        .where("node = 1")
        .toPandas()
    )
    assert (
        roots.n_rows.mean() == pytest.approx(100, abs=8) and roots.n_rows.nunique() > 10
    )


def test_complexity_table_reaches_zero_cp_for_tree_with_many_errors(spark):
    rng, nodes = random.Random(3), {}

    def build_subtree(node_id):
        if (
            node_id < 8
            or node_id < 2**24
            and (node_id & node_id + 1 == 0 or rng.random() < 0.42)
        ):
            left = build_subtree(2 * node_id)
            right = build_subtree(2 * node_id + 1)
            counts = {
                name: left[name] + right[name] for name in ("n_rows", "positives")
            } | {"feature": "x"}
        else:
            n_rows = rng.choice([3, 10, 100_000])
            counts = {
                "n_rows": n_rows,
                "positives": rng.randrange(n_rows + 1),
                "feature": None,
            }
        return nodes.setdefault(node_id, {"tree_id": 0, "node": node_id, **counts})

    root_errors = brute_force.errors(build_subtree(1))
    table = spark.createDataFrame(
        nodes.values(), "tree_id long, node long, n_rows long, positives long"
    )
    steps = sorted(complexity_table(table).collect())
    assert root_errors > 100_000 and steps[-1].cp == 0 < steps[-2].cp < 1e-5
    for step, next_step in zip(steps, [*steps[1:], steps[-1]]):
        assert brute_force.size_and_errors(
            brute_force.prune(nodes, step.cp * 1.000001)
        ) == (step.n_splits, step.errors)
        assert (
            brute_force.size_and_errors(brute_force.prune(nodes, step.cp * 0.999999))[0]
            == next_step.n_splits
        )
    assert sorted(complexity_table(table, layer_depth=4).collect()) == steps


def test_coarse_binning_preserves_all_categories(table):
    binning = fit_binning(table, FORMULA, max_bins=4)
    assert [len(binning.edges[name]) for name in ("a", "constant", "empty")] == [
        3,
        0,
        0,
    ]
    assert len(binning.levels["kind"]) == 11
    nodes = collect_nodes_by_tree(fit_tree(table, FORMULA, TreeSpec(), bins=binning))[0]
    row_counts = {
        k: len(rows) for k, rows in brute_force.rows_by_node(nodes, ROWS).items()
    }
    assert row_counts == {k: n["n_rows"] for k, n in nodes.items()}


@pytest.mark.parametrize(
    "settings",
    [
        {"max_depth": 31},
        {"criterion": "mse"},
        {"splitter": "any"},
        {"min_leaf": 0},
        {"min_gain": -1},
    ],
)
def test_tree_spec_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        TreeSpec(**settings)
