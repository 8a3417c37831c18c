"""Loan data loading, the shared train/validation/test split, and random missing-value injection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from spinney.jobs import job
from spinney.operators.columns import ensure_min_partitions
from spinney.operators.joins import (
    except_ids,
    union_with_source,
    subset_by_ids,
    union_by_name,
)
from spinney.operators.sampling import inject_missing, filter_splits, split_by_fraction
from spinney.schemas import LOAN_FORMULA, LOANS
from spinney.sources.output import OutputWriter
from spinney.sources.tables import read_table
from spinney.storage import checkpoint, is_complete

SEED = 678
SPLITS = ("train", "validation", "test")
MISSING_PERCENTS = (20, 50, 75)


def read_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loans").select(*LOANS.names)


def with_split(loans: DataFrame) -> DataFrame:
    return split_by_fraction(loans, LOAN_FORMULA.id, SEED)


def split_labelled_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled loans with the ``split`` column shared by all tree models."""
    return with_split(read_loans(spark, data_dir).dropna(subset=LOAN_FORMULA.label))


def split_complete_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loans that have no missing values, with a separately computed ``split`` column."""
    return with_split(read_loans(spark, data_dir).dropna())


def inject_missing_features(
    loans: DataFrame, percents: Sequence[int] = MISSING_PERCENTS
) -> DataFrame:
    return inject_missing(loans, LOAN_FORMULA.id, LOAN_FORMULA.features, percents, SEED)


@job
def loan_split_by_fraction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Randomly split all loans into exactly 70% training, 15% validation and 15% test rows.

    Writes the full rows as ``loans`` and the split assignments as ``ids``, both partitioned by ``split``. No shuffle
    is needed because the split is derived from the loan ID. ``loan_divide_by_ids`` applies the stored assignments in
    a later job.
    """
    output = OutputWriter(spark, output_dir, "loan_split_by_fraction")
    loans = output.table(
        "loans", with_split(read_loans(spark, data_dir)), partition_by=["split"]
    )
    _write_ids(loans, output)
    return loans.select("loan_id", "loan_status", "split")


def _write_ids(loans: DataFrame, output: OutputWriter) -> str:
    output.table("ids", loans.select("loan_id", "split"), partition_by=["split"])
    return output.path("ids")


@job
def loan_divide_by_ids(
    spark: SparkSession, data_dir: str, ids_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the split assignments stored by an earlier job to the loans and their three masked copies.

    Writes the full rows as ``divided``, partitioned by ``missing_pct`` and ``split``, and the unmatched IDs as
    ``rows_in_no_set`` and ``ids_without_row``. Returns each row's split and missing feature count.
    """
    if not is_complete(spark, ids_dir):
        raise FileNotFoundError(f"no id sets were stored to their end in {ids_dir}")
    loans = read_loans(spark, data_dir)
    ids = spark.read.schema("loan_id bigint, split string").parquet(str(ids_dir))
    partitioned = loans.repartition("loan_id")
    unassigned = except_ids(partitioned, ids, "loan_id")
    assigned = union_with_source(
        {
            split: subset_by_ids(partitioned, filter_splits(ids, split), "loan_id")
            for split in SPLITS
        },
        "split",
    )
    # Include unassigned loans when sampling values to mask, so the copies match those from ``loan_inject_missing``.
    copies = inject_missing_features(
        checkpoint(union_by_name([assigned, unassigned])), (0, *MISSING_PERCENTS)
    )

    output = OutputWriter(spark, output_dir, "loan_divide_by_ids")
    output.tables(
        rows_in_no_set=unassigned.select("loan_id"),
        ids_without_row=except_ids(ids, loans, "loan_id"),
    )
    written = output.table(
        "divided",
        copies.filter("split IS NOT NULL"),
        partition_by=["missing_pct", "split"],
    )
    n_missing = sum(isnull(name).cast("int") for name in LOAN_FORMULA.features)
    return written.select(
        "missing_pct", "loan_id", "split", "loan_status", n_missing.alias("n_missing")
    )


@job
def loan_stored_split_apply(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the loan split assignments as ``ids``, then apply them with ``loan_divide_by_ids``."""
    output = OutputWriter(spark, output_dir, "loan_stored_split_apply")
    ids_dir = _write_ids(with_split(read_loans(spark, data_dir)), output)
    return loan_divide_by_ids(spark, data_dir, ids_dir, output.folder)


@job
def loan_inject_missing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create three copies of the loans with exactly 20%, 50% and 75% of each feature randomly set to null.

    Writes them as ``copies``, with the same ``split`` assignment in every copy.
    """
    copies = inject_missing_features(
        ensure_min_partitions(with_split(read_loans(spark, data_dir)))
    )
    return (
        OutputWriter(spark, output_dir, "loan_inject_missing")
        .table("copies", copies)
        .drop("split")
    )
