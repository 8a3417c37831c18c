"""Test that physical plans scale to large tables and that large-table code paths return the same rows."""

import re

import pytest

from spinney.jobs import get_registered_jobs
from spinney.plans.loans.datasets import split_labelled_loans
from spinney.plans.loans.models import fit_default_tree, score_with_tree
from spinney.plans.plays import sql
from spinney.plans.plays.reports import play_timestamp_validation
from spinney.schemas import TABLE_SCHEMAS
from spinney.storage import (
    SHARED_FOLDER_CONFIG_KEY,
    unique_folder_path,
    get_shared_folder,
)
from tests.helpers import copy_tables, get_executed_plan

JOBS = get_registered_jobs()


@pytest.mark.parametrize(
    "name, columns",
    [
        ("play_calendar_profile", {"ts", "target"}),
        ("play_platform_features", {"platform", "target"}),
        ("track_distinct_keys", {"track_uri"}),
        ("loan_default_share", {"previous_loan_defaults_on_file"}),
    ],
)
def test_reports_prune_columns_and_avoid_python_udfs_and_cross_joins(
    spark, tiny_dir, name, columns
):
    plan = get_executed_plan(JOBS[name](spark, tiny_dir))
    assert (
        set(
            re.findall(
                r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
            )
        )
        == columns
    )
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", plan)


def test_small_tree_scores_rows_without_shuffle(spark, tiny_dir):
    loans_df = split_labelled_loans(spark, tiny_dir)
    assert "Exchange" not in get_executed_plan(
        score_with_tree(fit_default_tree(loans_df), loans_df)
    )


@pytest.mark.parametrize(
    "name, n_rows",
    [
        ("label_balance", 3),
        ("loan_box_stats", 4),
        ("loan_missing_report", 15),
        ("loan_best_splits", 13),
        ("loan_grid_search", 8_750),
        ("play_column_profile", 10),
        ("play_distinct_keys_approx", 1),
        ("firm_feature_auc", 64),
        ("saved_model_depth_curve", 75),
        ("stream_track_upsert", 0),
    ],
)
def test_report_row_counts_with_empty_input_tables(
    spark, tiny_dir, tmp_path, name, n_rows
):
    empty_dir = copy_tables(
        tiny_dir,
        tmp_path,
        **{table: lambda rows: [] for table in TABLE_SCHEMAS if table != "saved_trees"},
    )
    assert len(JOBS[name](spark, empty_dir).collect()) == n_rows


def test_strict_mode_fails_only_on_unparseable_timestamps(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="unreadable timestamp"):
        play_timestamp_validation(spark, odd_dir, strict=True)

    def set_valid_timestamps(rows):
        return [row | {"ts": "2024-02-29T00:00:00Z"} for row in rows]

    clean_dir = copy_tables(
        odd_dir,
        tmp_path,
        plays=set_valid_timestamps,
        plays_to_score=set_valid_timestamps,
    )
    assert play_timestamp_validation(spark, clean_dir, strict=True).isEmpty()


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    assert unique_folder_path(spark, "a") != unique_folder_path(spark, "a")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(type(spark.conf), "get", lambda *args: "hdfs:///shared/")
    assert get_shared_folder(spark) == "hdfs:///shared"
    monkeypatch.setattr(type(spark.conf), "get", lambda *args: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_CONFIG_KEY):
        get_shared_folder(spark)


def test_cluster_rejects_local_folder_inaccessible_to_executors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(type(spark.conf), "get", lambda *args: None)
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: f"file:{tmp_path}"
    )
    assert get_shared_folder(spark) == f"file:{tmp_path}"
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: f"file:{tmp_path}/elsewhere"
    )
    with pytest.raises(RuntimeError, match="executors do not see"):
        get_shared_folder(spark)
