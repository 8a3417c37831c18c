"""Test report jobs on small inputs against hand-computed expected results."""

from datetime import datetime

import pandas as pd
import pytest

from spinney.jobs import get_registered_jobs
from tests.helpers import copy_tables

JOBS = get_registered_jobs()


def response(response_id, month, requested, body, http_status=200):
    fetched_at = datetime(2024, month, 1)
    return dict(
        response_id=response_id,
        fetched_at=fetched_at,
        requested=requested,
        body=body,
        http_status=http_status,
    )


# The malformed JSON bodies (truncated or with trailing data) are synthetic.
RESPONSES = [
    *[response(1, 2, ["a", "b"], '{"tracks": [{"uri": "a", "popularity": 7}, null]}')]
    * 2,
    response(
        2, 1, ["a"], '{"tracks": [{"uri": "a", "duration_ms": 5, "popularity": 1}]}'
    ),
    response(3, 1, ["c", "c"], '{"tracks": [{"uri": "c"}]}', http_status=500),
    response(4, 1, ["c"], None, http_status=None),
    response(5, 1, ["c"], '{"tracks": [{"uri": "c"}'),
    response(6, 1, [], '{"tracks":[]},0]'),
    response(7, 2, ["b"], "{}"),
]
PLAYS = [
    {"id": 1, "track_uri": "a", "ts": "2024-02-29T23:00:00Z", "target": True},
    {"id": 2, "track_uri": "a", "ts": "2024-02-29T23:59:59Z", "target": False},
    {"id": 3, "track_uri": "b", "ts": "2023-02-29T00:00:00Z", "target": True},
    {"id": 4, "track_uri": "c", "ts": None, "target": True},
    {"id": 5, "track_uri": None, "ts": "2024-01-01T00:00:00Z", "target": False},
]
LOANS = [
    {"loan_id": 1, "person_age": 20.0, "loan_status": 1},
    {"loan_id": 2, "person_age": 30.0, "loan_status": 0},
    {"loan_id": 3, "person_age": 40.0, "loan_status": None},
    {"loan_id": 4, "person_age": float("nan"), "loan_status": 0},
]
FIRMS = [
    {"firm_id": 1, "f00": None, "f01": 2.0, "f02": 1.0},
    {"firm_id": 2, "f00": 2.0, "f01": 0.0, "f02": None},
]
VARIABLES = [
    {
        "variable_name": name,
        "variable_role": "feature",
        "declared_type": "binary",
        "allows_missing": name != "f00",
    }
    for name in ("f00", "f01", "f02", "absent")
]


@pytest.fixture(scope="module")
def data_dir(tiny_dir, tmp_path_factory):
    tables = {
        "track_responses": RESPONSES,
        "plays": PLAYS,
        "plays_to_score": [{"id": 6, "track_uri": "A"}, {"id": 7, "track_uri": "a"}],
        "loans": LOANS,
        "firm_features": FIRMS,
        "firm_variables": VARIABLES,
    }
    transforms = {
        name: lambda rows, overrides=overrides: [rows[0] | row for row in overrides]
        for name, overrides in tables.items()
    }
    return copy_tables(tiny_dir, tmp_path_factory.mktemp("worked"), **transforms)


EXPECTED_ROWS_BY_JOB = {
    "play_lookup_coverage": {
        ("plays", "answered", 2, 1, 0.4),
        ("plays", "unanswered", 2, 2, 0.4),
        ("plays", "no_key", 1, 0, 0.2),
        ("plays_to_score", "answered", 1, 1, 0.5),
        ("plays_to_score", "never_requested", 1, 1, 0.5),
    },
    "track_lookup_failures": {
        ("2024-01", "ok", 1, 1, 1, 0),
        ("2024-01", "http_error", 1, 2, 0, 0),
        ("2024-01", "no_reply", 1, 1, 0, 0),
        ("2024-01", "unreadable", 2, 1, 0, 0),
        ("2024-02", "ok", 1, 2, 1, 1),
        ("2024-02", "no_list", 1, 1, 0, 0),
    },
    "track_distinct_keys": {
        ("a", 2, 1, False),
        ("b", 1, 0, False),
        ("c", 1, 0, False),
        ("A", 0, 1, True),
    },
    "track_dimension_upsert": {("a", None, 7, 1)},
    "stream_track_upsert": {("a", None, 7, 1, 2)},
    "stream_play_label_balance": {
        ("2024-02-29", 2, 1, 0.5),
        ("unknown", 2, 2, 1.0),
        ("2024-01-01", 1, 0, 0.0),
    },
}


@pytest.mark.parametrize("name", EXPECTED_ROWS_BY_JOB)
def test_report_matches_expected_rows(spark, data_dir, name):
    assert sorted(map(tuple, JOBS[name](spark, data_dir).collect())) == sorted(
        EXPECTED_ROWS_BY_JOB[name]
    )


def test_variable_report_flags_schema_violations(spark, data_dir):
    actual = {
        row.variable_name: row[3:]
        for row in JOBS["firm_variable_report"](spark, data_dir).collect()
    }
    assert [actual[name] for name in ("f00", "f01", "f02", "absent", "firm_id")] == [
        (2, 1, "unexpected_missing"),
        (2, 0, "not_binary"),
        (2, 1, "ok"),
        (None, None, "not_delivered"),
        (2, 0, "not_declared"),
    ]


def test_numeric_summary_ignores_nan(spark, data_dir):
    [age_stats] = [
        row
        for row in JOBS["loan_numeric_summary"](spark, data_dir).collect()
        if row[0] == "person_age"
    ]
    assert age_stats[-3:] == (30, 100, 10)


def test_upsert_merges_only_new_responses(spark, tiny_dir, tmp_path):
    def run_upsert(responses):
        data_dir = copy_tables(
            tiny_dir, tmp_path / "in", track_responses=lambda rows: responses
        )
        existing_paths = set(tmp_path.glob("out/tracks/*"))
        tracks = JOBS["track_dimension_upsert"](
            spark, data_dir, tmp_path / "out"
        ).collect()
        new_paths = set(tmp_path.glob("out/tracks/*")) - existing_paths
        return sorted(map(tuple, tracks)), [
            uri for path in new_paths for uri in pd.read_parquet(path).uri
        ]

    assert run_upsert(RESPONSES) == ([("a", None, 7, 1)], ["a"])
    assert run_upsert(RESPONSES) == ([("a", None, 7, 1)], [])
    late_response = response(0, 1, ["z"], '{"tracks": [{"uri": "z"}]}')
    assert run_upsert([*RESPONSES, late_response]) == (
        [("a", None, 7, 1), ("z", None, None, 0)],
        ["z"],
    )
