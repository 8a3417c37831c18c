"""Helpers for reading test tables without Spark, writing modified copies, and comparing results."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spinney.schemas import TABLE_SCHEMAS


def parametrize_datasets(job):
    """Parametrize a test over the small and edge-case datasets, passing the job's result as ``run``."""
    cases = [
        pytest.param(dataset, marks=pytest.mark.job(job, dataset))
        for dataset in ("small_dir", "odd_dir")
    ]
    return pytest.mark.parametrize("run", cases, indirect=True)


def read_pandas_table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def records(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_labelled_firms(data_dir):
    return (
        read_pandas_table(data_dir, "firm_features")
        .merge(read_pandas_table(data_dir, "firm_targets"))
        .dropna(subset="bankrupt")
    )


def copy_tables(data_dir, folder, **transforms):
    """Copy the input tables to ``folder``, applying each transform to the records of the table it is keyed by."""
    Path(folder).mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        if name in transforms:
            table = pa.Table.from_pylist(
                transforms[name](table.to_pylist()), table.schema
            )
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def run_sql(data_dir, sql, tables=TABLE_SCHEMAS):
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual, expected):
    """Assert that two lists of records are equal, ignoring row order and floating-point rounding error."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _sort_key(record):
    values = [record[name] for name in sorted(record)]
    exact_values = [
        repr(value) for value in values if not isinstance(value, float | list)
    ]
    return exact_values, [value for value in values if isinstance(value, float)]


def _values_match(found, wanted):
    if isinstance(found, dict) and isinstance(wanted, dict):
        return found.keys() == wanted.keys() and all(
            _values_match(found[name], wanted[name]) for name in found
        )
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def collect_records(df):
    return df.toArrow().to_pylist()


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
