import pytest
from pyspark.sql.functions import col, expr, lit

from spinney.plans.saved import scoring
from spinney.schemas import LOAN_FORMULA, SAVED_TREES
from spinney.sources.tables import read_table
from spinney.trees.pruning import complexity_table
from spinney.trees.saved import SavedModels
from tests import brute_force
from tests.helpers import assert_same_rows, collect_records, records


@pytest.fixture(scope="module")
def counted_trees(odd_dir):
    """Return each saved tree's nodes, keyed by node number, with row and positive counts from the labelled loans."""
    loans = [
        loan for loan in records(odd_dir, "loans") if loan["loan_status"] is not None
    ]
    trees = {}
    for tree in records(odd_dir, "saved_trees"):
        nodes = trees[tree["tree_id"], tree["model"]] = (
            brute_force.index_by_node_number(tree["nodes"])
        )
        loans_by_node = brute_force.rows_by_node(nodes, loans, surrogates=False)
        for node_id, node in nodes.items():
            node |= {
                "n_rows": len(loans_by_node[node_id]),
                "positives": sum(
                    loan["loan_status"] for loan in loans_by_node[node_id]
                ),
            }
    return trees


def test_pruned_scores_match_brute_force_and_pruned_trees_are_saved(
    spark, odd_dir, counted_trees, tmp_path
):
    pruned = {
        key: brute_force.prune(nodes, 0.00258133)
        for key, nodes in counted_trees.items()
    }
    expected = []
    for model in {model for _, model in pruned}:
        trees = [nodes for (_, name), nodes in pruned.items() if name == model]
        model_info = {
            "model": model,
            "model_leaves": sum((len(nodes) + 1) // 2 for nodes in trees),
        }
        for loan in records(odd_dir, "loans"):
            score = sum(
                nodes[brute_force.path(nodes, loan, False)[-1]]["probability"]
                for nodes in trees
            ) / len(trees)
            expected.append(
                {
                    "loan_id": loan["loan_id"],
                    "probability": score,
                    "predicted": int(score > 0.5),
                    **model_info,
                }
            )
    assert_same_rows(
        collect_records(scoring.saved_model_pruned_scores(spark, odd_dir, tmp_path)),
        expected,
    )

    saved_df = spark.read.parquet(str(tmp_path / "pruned_trees"))
    assert saved_df.schema.simpleString() == SAVED_TREES.simpleString()
    for tree in collect_records(saved_df):
        assert {node["node"] for node in tree["nodes"]} == set(
            pruned[tree["tree_id"], tree["model"]]
        )
        assert all(
            (node["feature"] is None) == (node["surrogates"] is None)
            for node in tree["nodes"]
        )


def test_each_cp_is_minimum_value_that_yields_its_subtree(
    spark, odd_dir, counted_trees
):
    cp_table = collect_records(
        scoring.saved_tree_complexity_table(spark, odd_dir).sort("n_splits")
    )
    for (tree_id, _), nodes in counted_trees.items():
        steps = [step for step in cp_table if step["tree_id"] == tree_id]
        assert (steps[0]["n_splits"], steps[0]["rel_error"], steps[-1]["cp"]) == (
            0,
            1,
            0,
        )
        for step, next_step in zip(steps, [*steps[1:], None]):
            reference = brute_force.size_and_errors(
                brute_force.prune(nodes, step["cp"] + 1e-12)
            )
            assert reference == (step["n_splits"], step["errors"])
            if next_step:
                reference = brute_force.size_and_errors(
                    brute_force.prune(nodes, step["cp"] - 1e-12)
                )[0]
                assert reference == next_step["n_splits"]


def test_minimum_cp_only_truncates_complexity_table(spark, small_dir):
    nodes_df = scoring.read_models(spark, small_dir).node_counts(
        read_table(spark, small_dir, "loans")
    )
    nodes_df = nodes_df.filter("model = 'deep'").checkpoint()
    all_steps = collect_records(complexity_table(nodes_df).sort("n_splits"))
    steps_above_min = [step for step in all_steps if step["cp"] > 0.002]
    assert_same_rows(
        collect_records(complexity_table(nodes_df, 0.002)),
        [*steps_above_min, all_steps[len(steps_above_min)] | {"cp": 0.002}],
    )

    single_class_steps = complexity_table(
        nodes_df.withColumn("positives", lit(0))
    ).collect()
    assert [tuple(step)[1:] for step in single_class_steps] == [(0, 0.0, 0, None)]


def test_scores_are_unchanged_when_model_spans_multiple_broadcasts(spark, odd_dir):
    trees_df = read_table(spark, odd_dir, "saved_trees")
    loans_df = read_table(spark, odd_dir, "loans")
    default_models = SavedModels(trees_df, LOAN_FORMULA)
    bundled_models = SavedModels(trees_df, LOAN_FORMULA, bundle_nodes=1000)
    max_tree_nodes = trees_df.selectExpr("max(size(nodes))").first()[0]
    multi_broadcast_models = SavedModels(
        trees_df, LOAN_FORMULA, bundle_nodes=1000, broadcast_nodes=max_tree_nodes
    )
    assert_same_rows(
        collect_records(multi_broadcast_models.scores(loans_df)),
        collect_records(default_models.scores(loans_df)),
    )
    with pytest.raises(ValueError, match="raise broadcast_nodes"):
        SavedModels(trees_df, LOAN_FORMULA, broadcast_nodes=max_tree_nodes - 1)
    for operation in (
        lambda m: m.scores(loans_df, ["loan_status"], True),
        lambda m: m.scores_by_depth(loans_df, 3),
        lambda m: m.split_counts(loans_df),
    ):
        assert_same_rows(
            collect_records(operation(bundled_models)),
            collect_records(operation(default_models)),
        )


def test_scoring_supports_hundreds_of_thresholds_and_categorical_levels(spark):
    def make_stump(tree_id, **split_rule):
        leaves = [{"node": 2, "probability": 1.0}, {"node": 3, "probability": 0.0}]
        return (
            tree_id,
            "wide",
            [
                {
                    "node": 1,
                    "probability": 0.5,
                    "missing_left": False,
                    "surrogates": [],
                    **split_rule,
                },
                *leaves,
            ],
        )

    trees = [
        make_stump(k, feature="person_age", threshold=float(k)) for k in range(1, 400)
    ]
    trees.append(
        make_stump(
            0, feature="loan_intent", left_levels=[str(k) for k in range(0, 1000, 2)]
        )
    )
    null_features = {name: lit(None).cast("string") for name in LOAN_FORMULA.features}
    loans_df = (
        spark.range(400)
        .toDF("loan_id")
        .withColumns(
            null_features
            | {"person_age": col("loan_id"), "loan_intent": expr("string(loan_id)")}
        )
    )
    scores_df = SavedModels(
        spark.createDataFrame(trees, SAVED_TREES), LOAN_FORMULA
    ).scores(loans_df)
    actual = {row.loan_id: row.probability for row in scores_df.collect()}
    assert actual == {k: (399 - k + (k % 2 == 0)) / 400 for k in range(400)}


def test_csv_predictions_are_partitioned_by_model(spark, tiny_dir, tmp_path):
    scoring.saved_model_scores(spark, tiny_dir, tmp_path)
    for model in ("shallow", "deep", "forest"):
        files = [
            path.read_text().splitlines()
            for path in (tmp_path / "predictions" / f"model={model}").glob("*.csv")
        ]
        assert {lines[0] for lines in files} == {"ID,TARGET"}
        assert sum(len(lines) - 1 for lines in files) == len(records(tiny_dir, "loans"))
