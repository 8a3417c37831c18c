"""Test that every job with a reference SQL query returns the same rows and column types as that query."""

import importlib
import importlib.util

import pytest

from spinney.jobs import get_registered_jobs
from tests.helpers import assert_same_rows, run_sql

JOBS = get_registered_jobs()


def get_reference_sql(name):
    job_module = JOBS[name].__module__
    modules = [
        module
        for module in (job_module, f"{job_module.rpartition('.')[0]}.sql")
        if importlib.util.find_spec(module)
    ]
    return getattr(importlib.import_module(modules[-1]), f"{name.upper()}_SQL", None)


def get_column_types(table):
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


CASES = [
    pytest.param(statement, marks=pytest.mark.job(job, dataset), id=f"{name}-{dataset}")
    for name, job in JOBS.items()
    if (statement := get_reference_sql(name))
    for dataset in ("small_dir", "odd_dir")
]


@pytest.mark.parametrize("statement", CASES)
def test_job_matches_reference_sql(run, statement):
    expected = run_sql(run.data_dir, statement)
    assert get_column_types(run.result) == get_column_types(expected)
    assert run.result.num_rows > 0
    assert_same_rows(run.result.to_pylist(), expected.to_pylist())
