"""Class balance report for the three training datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spinney.jobs import job
from spinney.operators import profiling
from spinney.operators.joins import union_with_source
from spinney.sources.tables import read_table

LABEL_COLUMNS = {"plays": "target", "loans": "loan_status", "firm_targets": "bankrupt"}

LABEL_BALANCE_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS source, count(y) AS n_labelled, count(*) - count(y) AS n_unlabelled,
           count(*) FILTER (y = 1) AS positives, avg(y) AS positive_rate, var_samp(y) AS variance,
           stddev_samp(y) AS stddev
    FROM (SELECT {label}::INT AS y FROM {table})
    """ for table, label in LABEL_COLUMNS.items())


@job
def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class balance of the plays, loans and firms datasets."""
    tables = {name: read_table(spark, data_dir, name) for name in LABEL_COLUMNS}
    return union_with_source(
        {
            name: profiling.label_balance(tables[name], label)
            for name, label in LABEL_COLUMNS.items()
        },
        "source",
    )
