"""Test that each trial derived from a shared deep tree matches a tree fitted directly with its hyperparameters."""

import itertools
import random
from dataclasses import fields

import pytest

from spinney.operators.joins import union_with_source
from spinney.trees.grid_search import (
    ParamGrid,
    auc_by_parameter,
    grid_search,
    build_param_grid,
)
from spinney.trees.growth import grow_forest
from spinney.trees.spec import DEFAULT_SURROGATES, TreeSpec
from tests import brute_force
from tests.helpers import collect_records
from tests.test_forest import FORMULA, HOLDOUT_ROWS, ROWS, SCHEMA, collect_nodes_by_tree


@pytest.fixture(scope="module")
def train(spark):
    return spark.createDataFrame(ROWS, SCHEMA).checkpoint()


@pytest.fixture(scope="module")
def validation(spark):
    return spark.createDataFrame(HOLDOUT_ROWS, SCHEMA).checkpoint()


def scores(nodes, rows):
    return [row["y"] for row in rows], [
        nodes[brute_force.path(nodes, row)[-1]]["probability"] for row in rows
    ]


def test_param_grid_lists_every_combination_with_min_bucket_varying_fastest(spark):
    combinations = itertools.product(range(1, 26), range(1, 36), range(1, 11))
    expected = [(trial_id, *params) for trial_id, params in enumerate(combinations, 1)]
    assert sorted(build_param_grid(spark, ParamGrid()).collect()) == expected


def test_grid_search_trials_match_direct_fit_for_every_part(train, validation):
    train_df = union_with_source({0: train, 7: validation}, "copy")
    validation_df = union_with_source({0: validation, 7: train}, "copy")
    search = grid_search(
        train_df, validation_df, FORMULA, ParamGrid(7, 8, 2), "copy", [0, 7]
    )
    trials = collect_records(search.trials.sort("part", "trial_id"))
    specs = [
        TreeSpec(t["max_depth"], t["min_split"], t["min_bucket"], part=t["part"])
        for t in trials
    ]
    refitted_trees = collect_nodes_by_tree(
        grow_forest(
            train_df, FORMULA, specs, surrogates=DEFAULT_SURROGATES, part_column="copy"
        )
    )

    assert len(trials) == 2 * 7 * 8 * 2
    for tree_id, trial in enumerate(trials):
        counts = brute_force.confusion_counts(
            *scores(refitted_trees[tree_id], ROWS if trial["part"] else HOLDOUT_ROWS)
        )
        tp, fp, tn, fn = counts.values()
        assert {name: trial[name] for name in counts} == counts
        assert trial["auc"] == pytest.approx((tp / (tp + fn) + tn / (tn + fp)) / 2)
    for part in (0, 7):
        assert search.winners[part].asDict() == max(
            (t for t in trials if t["part"] == part), key=lambda t: t["auc"]
        )

    auc_summary = (
        auc_by_parameter(search.trials)
        .filter("parameter = 'min_split' AND setting = 8")
        .first()
    )
    aucs = [trial["auc"] for trial in trials if trial["min_split"] == 8]
    assert auc_summary[2:] == pytest.approx(
        (len(aucs), min(aucs), sum(aucs) / len(aucs), max(aucs))
    )


def test_selects_first_trial_when_validation_has_single_class(train, validation):
    best_trial = grid_search(
        train, validation.filter("y = 0"), FORMULA, ParamGrid(2, 2, 2)
    ).winners[0]
    assert (best_trial.trial_id, best_trial.auc) == (1, None)
