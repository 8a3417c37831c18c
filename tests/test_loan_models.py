import pandas as pd
import pytest

from spinney.plans.loans import models, tuning
from spinney.plans.loans.study import loan_missingness_curve, loan_tree_study
from tests import brute_force
from tests.helpers import (
    collect_records,
    copy_tables,
    read_pandas_table,
    parametrize_datasets,
    records,
)

HYPERPARAMETER_COLUMNS = ["max_depth", "min_split", "min_bucket"]
CONFUSION_COLUMNS = ["tp", "fp", "tn", "fn"]


@pytest.fixture(scope="module")
def trials(spark, small_dir):
    return tuning.loan_grid_search(spark, small_dir).toPandas().sort_values("trial_id")


@pytest.fixture(scope="module")
def tuned(spark, small_dir):
    return (
        tuning.loan_tuned_tree_scores(spark, small_dir)
        .toPandas()
        .set_index("loan_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def curve(spark, small_dir):
    return (
        loan_missingness_curve(spark, small_dir)
        .toPandas()
        .set_index(["missing_pct", "refit_on"])
        .sort_index()
    )


def compute_confusion_counts(scored, split):
    rows = scored[scored.split == split]
    return brute_force.confusion_counts(rows.loan_status, rows.probability)


def assert_leaf_probabilities_match_training_rate(scored, min_leaf_size):
    labels_by_leaf = scored[scored.split == "train"].groupby("leaf").loan_status
    assert list(scored.probability) == pytest.approx(
        list(scored.leaf.map(labels_by_leaf.mean()))
    )
    assert (
        labels_by_leaf.size().min() >= min_leaf_size
        and (scored.predicted == (scored.probability > 0.5)).all()
    )


def assert_node_counts_match_split_rules(nodes, loans):
    loans_by_node = brute_force.rows_by_node(nodes, loans)
    counts = {
        node_id: (len(rows), sum(row["loan_status"] for row in rows))
        for node_id, rows in loans_by_node.items()
    }
    assert counts == {
        node_id: (node["n_rows"], node["positives"]) for node_id, node in nodes.items()
    }


@pytest.mark.job(models.loan_baseline_tree_scores, "small_dir")
def test_baseline_tree(run):
    scored = run.result.to_pandas()
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    assert (
        len(scored) == read_pandas_table(run.data_dir, "loans").loan_status.count()
        and len(train) == 7 * len(scored) // 10
    )
    assert_leaf_probabilities_match_training_rate(scored, 7)
    max_errors = (1 - 0.01 * (scored.leaf.nunique() - 1)) * train.loan_status.sum()
    assert (train.predicted != train.loan_status).sum() <= max_errors
    assert brute_force.auc(test.loan_status, test.probability) > 0.85
    assert pd.read_parquet(run.output / "test_metrics")[CONFUSION_COLUMNS].iloc[
        0
    ].to_dict() == compute_confusion_counts(scored, "test")
    assert len(pd.read_parquet(run.output / "nodes")) == 2 * scored.leaf.nunique() - 1


@parametrize_datasets(models.loan_missing_value_tree)
def test_missing_value_tree_routes_every_labelled_loan(run):
    nodes = brute_force.index_by_node_number(run.result.to_pylist())
    assert_node_counts_match_split_rules(
        nodes,
        [
            loan
            for loan in records(run.data_dir, "loans")
            if loan["loan_status"] is not None
        ],
    )
    assert (
        brute_force.prune(nodes, 0.01).keys() == nodes.keys() and nodes[1]["surrogates"]
    )


@parametrize_datasets(models.loan_logistic_scores)
def test_logistic_scores_match_brute_force(run):
    loans = (
        read_pandas_table(run.data_dir, "loans")
        .dropna()
        .set_index("loan_id")
        .sort_index()
    )
    scored = run.result.to_pandas().set_index("loan_id").sort_index()
    features = pd.get_dummies(loans.drop(columns="loan_status")).astype(float)
    train_mask = scored.split == "train"
    weights, _ = brute_force.logistic(
        features[train_mask], loans.loan_status[train_mask]
    )
    expected = list(brute_force.sigmoid(weights[0] + features @ weights[1:]))
    assert list(scored.probability) == pytest.approx(expected, abs=1e-6)
    test = scored[scored.split == "test"]
    expected = brute_force.auc(test.loan_status, test.probability)
    assert pd.read_parquet(run.output / "test_metrics").roc_auc.item() == pytest.approx(
        expected
    )


def test_grid_search(trials):
    assert list(trials.trial_id) == list(range(1, 8_751))
    assert (trials.tp + trials.fn).nunique() == trials.validation_rows.nunique() == 1
    redundant_trials = trials[trials.min_split <= 2 * trials.min_bucket]
    assert (
        redundant_trials.groupby(["max_depth", "min_bucket"])[
            CONFUSION_COLUMNS
        ].nunique()
        == 1
    ).all(axis=None)
    assert list(trials.index[trials.is_best]) == [trials.auc.idxmax()]
    assert trials.auc.max() > max(0.73, trials.auc[trials.max_depth == 1].max())


@pytest.mark.job(tuning.loan_auc_by_parameter, "small_dir")
def test_auc_by_parameter_aggregates_grid_search_trials(run, trials):
    actual = run.result.to_pandas().values.tolist()
    assert len(actual) == 70
    for parameter, setting, *summary in actual:
        expected = list(
            trials.auc[trials[parameter] == setting].agg(["size", "min", "mean", "max"])
        )
        assert summary == pytest.approx(expected)


def test_tuned_tree_matches_best_trial(trials, tuned):
    best_trial = trials[trials.is_best].iloc[0]
    assert tuned[HYPERPARAMETER_COLUMNS].drop_duplicates().values.tolist() == [
        list(best_trial[HYPERPARAMETER_COLUMNS])
    ]
    assert (
        compute_confusion_counts(tuned, "validation")
        == best_trial[CONFUSION_COLUMNS].to_dict()
    )
    assert_leaf_probabilities_match_training_rate(tuned, best_trial.min_bucket)


def test_scores_are_independent_of_test_labels_and_row_order(
    spark, small_dir, tuned, tmp_path
):
    test_ids = set(tuned.index[tuned.split == "test"])

    def flip_test_labels_and_reverse(loans):
        return [
            (
                loan | {"loan_status": 1 - loan["loan_status"]}
                if loan["loan_id"] in test_ids
                else loan
            )
            for loan in loans[::-1]
        ]

    rescored_df = tuning.loan_tuned_tree_scores(
        spark, copy_tables(small_dir, tmp_path, loans=flip_test_labels_and_reverse)
    )
    assert (
        dict(rescored_df.select("loan_id", "probability").collect())
        == tuned.probability.to_dict()
    )


def test_missing_values_reduce_auc(curve, tuned):
    assert (
        len(curve) == 8
        and (curve.tp + curve.fn).nunique() == curve.test_rows.nunique() == 1
    )
    assert (curve.groupby("missing_pct")[HYPERPARAMETER_COLUMNS].nunique() == 1).all(
        axis=None
    )
    assert (
        curve.loc[0, CONFUSION_COLUMNS].to_dict("records")
        == [compute_confusion_counts(tuned, "test")] * 2
    )
    assert curve.auc[0, "clean"] > max(0.7, curve.auc.loc[[50, 75]].max())


@pytest.mark.job(loan_tree_study, "small_dir")
def test_study_matches_standalone_jobs_and_writes_reports(run, spark, curve):
    study = run.result.to_pandas().set_index("model")
    for model, missing_pct in {
        "tuned": 0,
        "missing_20": 20,
        "missing_50": 50,
        "missing_75": 75,
    }.items():
        assert (
            study.loc[model, curve.columns].to_dict()
            == curve.loc[missing_pct, "clean"].to_dict()
        )
    assert list(study.loc["base", HYPERPARAMETER_COLUMNS]) == [30, 20, 7]
    assert list(study.loc["pruned", HYPERPARAMETER_COLUMNS]) == list(
        study.loc["tuned", HYPERPARAMETER_COLUMNS]
    )
    assert min(study.auc["base"], study.auc["tuned"]) > max(
        0.7, study.auc["missing_75"]
    )

    outputs = {
        path.name: collect_records(spark.read.parquet(str(path)))
        for path in run.output.iterdir()
    }
    assert (
        all(outputs.values())
        and len(outputs) == 13
        and len(outputs["trials"]) == 4 * 8_750
    )
    pruned = brute_force.prune(
        brute_force.index_by_node_number(outputs["tuned_nodes"]), 0.00258133
    )
    assert (
        pruned.keys()
        == brute_force.index_by_node_number(outputs["pruned_nodes"]).keys()
    )
    assert all(
        len(outputs[f"{model}_nodes"]) == 2 * study.leaves[model] - 1
        for model in ("base", "tuned", "pruned")
    )


@pytest.mark.job(tuning.loan_importance_comparison, "small_dir")
def test_importance_comparison_includes_surrogate_gain(run):
    comparison = run.result.to_pandas().set_index("feature")
    for model in ("default", "tuned"):
        assert sorted(comparison[f"{model}_place"]) == list(range(1, 14))
        assert comparison[f"{model}_share"].sum() == pytest.approx(1)
        assert (
            comparison[f"{model}_importance"].idxmax()
            == "previous_loan_defaults_on_file"
        )
        assert comparison[f"{model}_surrogate_gain"]["credit_score"] > 0


@pytest.mark.job(tuning.loan_tuned_tree_complexity, "small_dir")
def test_complexity_table_errors_decrease_from_root_to_tuned_tree(run, tuned):
    cp_table = run.result.sort_by("n_splits").to_pandas()
    train_counts = compute_confusion_counts(tuned, "train")
    assert list(cp_table.errors.iloc[[0, -1]]) == [
        train_counts["tp"] + train_counts["fn"],
        train_counts["fp"] + train_counts["fn"],
    ]
    assert (cp_table[["cp", "errors"]].diff()[1:] < 0).all(
        axis=None
    ) and cp_table.cp.iloc[-1] == 0


@pytest.mark.job(tuning.loan_model_comparison, "small_dir")
def test_model_comparison_uses_same_test_set_for_all_models(run, spark):
    comparison = run.result.to_pandas().set_index("model")
    assert (
        len(comparison) == 3
        and (comparison.tp + comparison.fn).nunique() == 1
        and (comparison.roc_auc > 0.8).all()
    )
    logistic_scores = models.loan_logistic_scores(spark, run.data_dir).toPandas()
    assert comparison.loc[
        "logistic", CONFUSION_COLUMNS
    ].to_dict() == compute_confusion_counts(logistic_scores, "test")
