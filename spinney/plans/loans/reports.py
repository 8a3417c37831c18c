"""Data profiling reports for the loan table, intended for review before model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from spinney.functions.text import percent_label
from spinney.jobs import job
from spinney.operators import profiling, quantiles
from spinney.plans.loans.datasets import read_loans
from spinney.schemas import LOAN_FORMULA

MAIN_NUMERIC_COLUMNS = ("person_age", "person_income", "loan_amnt", "credit_score")


@job
def loan_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's role and missing value count, and whether the table has any missing values."""
    loans = read_loans(spark, data_dir)
    column_name = col("column_name")
    role = (
        when(column_name == LOAN_FORMULA.id, "id")
        .when(column_name == LOAN_FORMULA.label, "label")
        .when(col("column_type") == "string", "nominal")
        .otherwise("numeric")
    )
    any_missing = lit(profiling.has_missing(loans)).alias("table_has_missing")
    return profiling.describe_columns(loans).select(
        column_name, role.alias("column_role"), "n_rows", "n_missing", any_missing
    )


@job
def loan_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, sample variance and standard deviation of age, income, loan amount and credit score."""
    summary = profiling.numeric_summary(
        read_loans(spark, data_dir), MAIN_NUMERIC_COLUMNS
    )
    return summary.select("column_name", "n", "mean", "variance", "stddev")


@job
def loan_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for age, income, loan amount and credit score."""
    return quantiles.box_stats(read_loans(spark, data_dir), MAIN_NUMERIC_COLUMNS)


@job
def loan_box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for all numeric features using approximate quartiles."""
    loans = read_loans(spark, data_dir)
    stats = quantiles.approximate_box_stats(loans, LOAN_FORMULA.numeric(loans))
    return stats.withColumnsRenamed({"lower_hinge": "q1", "upper_hinge": "q3"})


@job
def loan_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outliers beyond the box plot fences, such as impossible ages, with their loan IDs."""
    return quantiles.outliers(
        read_loans(spark, data_dir), MAIN_NUMERIC_COLUMNS, LOAN_FORMULA.id
    )


@job
def loan_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the levels of the five categorical features and count the loans in each level."""
    loans = read_loans(spark, data_dir)
    return profiling.category_counts(
        loans, LOAN_FORMULA.nominal(loans), LOAN_FORMULA.label
    )


@job
def loan_default_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of applicants with and without a previous default, with formatted percentage labels."""
    defaulted = col("previous_loan_defaults_on_file") == "Yes"
    counts = profiling.count_by_condition(
        read_loans(spark, data_dir), defaulted, "has defaulted", "Never defaulted"
    )
    shares = counts.withColumn("percent", profiling.percent_of_total("n_rows"))
    return shares.withColumn("label", percent_label(col("percent")))
