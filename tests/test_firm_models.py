import math

import pandas as pd
import pytest

from spinney.plans.firms import models
from tests import brute_force


def compute_reference_auc(scored, *splits):
    rows = scored[scored.split.isin(splits)]
    return brute_force.auc(rows.bankrupt, rows.probability)


@pytest.mark.job(models.firm_tree_search, "large_dir")
def test_hyperparameter_search_respects_bounds_and_improves_auc(run):
    trials = run.result.to_pandas().sort_values("trial_id")
    assert list(trials.trial_id) == list(range(1, 501))
    assert (trials.criterion.nunique(), trials.splitter.nunique()) == (3, 2)
    for name, bounds in {
        "max_depth": (3, 30),
        "min_split": (2, 20),
        "min_leaf": (1, 20),
        "min_gain": (0, 0.1),
    }.items():
        assert trials[name].between(*bounds).all()
    assert (trials.leaves <= 2.0**trials.max_depth).all() and (
        trials.auc[trials.leaves == 1] == 0.5
    ).all()
    assert (
        trials.auc.max() > 0.78
        and trials.auc.tail(100).mean() > trials.auc.head(20).mean()
    )
    assert (
        pd.read_parquet(run.output / "best_settings").min_gain.item()
        == trials.min_gain[trials.is_best].item()
    )


@pytest.mark.job(models.firm_tuned_tree_scores, "large_dir")
def test_tuned_tree_is_refitted_on_all_non_test_splits(run):
    scored = run.result.to_pandas()
    labels_by_leaf = scored[scored.split != "test"].groupby("leaf").bankrupt
    assert list(scored.probability) == pytest.approx(
        list(scored.leaf.map(labels_by_leaf.mean()))
    )
    assert (
        labels_by_leaf.size().min() >= scored.min_leaf[0]
        and compute_reference_auc(scored, "test") > 0.7
    )
