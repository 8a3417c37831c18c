"""Single-pass profiling of many columns. Both null and NaN count as missing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    col,
    concat,
    count_if,
    explode,
    expr,
    isnull,
    rint,
    sqrt,
    stddev_samp,
    try_divide,
    var_samp,
    xxhash64,
)
from pyspark.sql.types import NumericType

from spinney.operators.columns import (
    fill_missing_groups,
    create_literal_table,
    melt,
    melt_numeric,
    nan_to_null,
    quoted,
)
from spinney.operators.ordering import with_running_totals


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, ``n_rows``, ``n_missing``, and whether all non-missing values are 0 or 1."""
    flag_exprs = []
    for field in df.schema:
        name = quoted(field.name)
        if isinstance(field.dataType, NumericType):
            is_non_binary = f"{name} NOT IN (0, 1)"
        else:
            is_non_binary = f"string({name}) NOT IN ('0', '1', 'false', 'true')"
        flag_exprs.append(
            f"CASE WHEN {name} IS NULL THEN NULL ELSE {is_non_binary} END"
        )
    flags = nan_to_null(df).selectExpr(
        f"posexplode(array({', '.join(flag_exprs)})) AS (position, other)"
    )
    counts = flags.groupBy("position").agg(
        F.count("*").alias("n_rows"),
        count_if(isnull("other")).alias("n_missing"),
        (~bool_or("other")).alias("is_binary"),
    )
    schema_rows = [
        (position, field.name, field.dataType.simpleString())
        for position, field in enumerate(df.schema)
    ]
    schema_df = create_literal_table(
        df.sparkSession,
        schema_rows,
        "position int, column_name string, column_type string",
    )
    return schema_df.join(counts, "position", "left").fillna(
        {"n_rows": 0, "n_missing": 0, "is_binary": True}
    )


def has_missing(df: DataFrame) -> bool:
    """Return whether any value is missing, stopping the scan at the first match."""
    return (
        not nan_to_null(df)
        .filter(" OR ".join(f"{quoted(name)} IS NULL" for name in df.columns))
        .isEmpty()
    )


def numeric_summary(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, min, max, mean, and sample variance and standard deviation per column and group."""
    summary = (
        melt_numeric(df, columns, by)
        .groupBy("column_name", *by)
        .agg(
            F.count("value").alias("n"),
            count_if(isnull("value")).alias("n_missing"),
            F.min("value").alias("minimum"),
            F.max("value").alias("maximum"),
            avg("value").alias("mean"),
            var_samp("value").alias("variance"),
        )
        .withColumn("stddev", sqrt("variance"))
    )
    return (
        summary
        if by
        else fill_missing_groups(summary, {"column_name": columns}, ["n", "n_missing"])
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` per ``column_name`` and ``value``, including nulls."""
    return (
        melt(df, columns)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n_rows"))
    )


def category_counts(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Return the level number, row count, percentage of all rows and positive rate per column and category.

    Levels are numbered from 1 in code-point order, and null is level 0.
    """
    counts = (
        melt(df, columns, [label])
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n_rows"), avg(label).alias("positive_rate"))
        .withColumn("levels", expr("int(value IS NOT NULL)"))
    )
    return with_running_totals(
        counts, ["column_name"], ["value"], ["levels", "n_rows"]
    ).selectExpr(
        "column_name",
        "int(levels_so_far) AS level_no",
        "value AS category",
        "n_rows",
        "100D * n_rows / n_rows_total AS percent",
        "positive_rate",
    )


def text_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count, exact distinct count and mode (smallest value on ties) of each string column."""
    profile = (
        value_counts(df, columns)
        .groupBy("column_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            expr("sum(if(value IS NULL, n_rows, 0)) AS n_null"),
            F.count("value").alias("n_distinct"),
            expr("min_by(value, struct(value IS NULL, -n_rows, value)) AS top_value"),
            expr("max(if(value IS NULL, 0, n_rows)) AS top_rows"),
        )
    )
    profile = fill_missing_groups(
        profile,
        {"column_name": columns},
        ["n_rows", "n_null", "n_distinct", "top_rows"],
    )
    return profile.withColumn("is_constant", col("n_distinct") <= 1)


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find non-null values that occur in at least ``min_support`` of the rows, without shuffling the long tail.

    A frequent-items sketch over the value hashes yields at most 2 / ``min_support`` candidates per column,
    and only those are counted.
    """
    hashes = df.select(
        *(xxhash64(quoted(name)).alias(f"digest_{i}") for i, name in enumerate(columns))
    )
    sketch = hashes.freqItems(hashes.columns, min_support / 2)
    candidates = sketch.select(explode(concat(*sketch.columns)).alias("digest"))
    melted = melt(df, columns).dropna().withColumn("digest", xxhash64("value"))
    frequencies = (
        melted.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("column_name", "value")
        .agg((F.count("*") / max(df.count(), 1)).alias("share"))
    )
    return frequencies.filter(col("share") >= min_support)


def count_by_condition(
    df: DataFrame, condition: Column, match_category: str, other_category: str
) -> DataFrame:
    """Count the rows that match a condition and the rest, always returning two rows of ``category`` and ``n_rows``."""
    counts = df.agg(
        count_if(condition).alias(match_category),
        (F.count("*") - count_if(condition)).alias(other_category),
    )
    return counts.unpivot([], None, "category", "n_rows")


def label_balance(df: DataFrame, label: str) -> DataFrame:
    """Summarize the label in one row: counts, positive rate, and sample variance and standard deviation."""
    value = col(label).cast("int")
    return df.agg(
        F.count(value).alias("n_labelled"),
        count_if(value.isNull()).alias("n_unlabelled"),
        count_if(value == 1).alias("positives"),
        avg(value).alias("positive_rate"),
        var_samp(value).alias("variance"),
        stddev_samp(value).alias("stddev"),
    )


def percent_of_total(count: str, by: Sequence[str] = (), decimals: int = 1) -> Column:
    """Return a count as a percentage of its group total, rounded half to even. Intended for small summary tables."""
    scale = 10**decimals
    return (
        rint(
            try_divide(
                col(count) * (100 * scale), F.sum(count).over(Window.partitionBy(*by))
            )
        )
        / scale
    )


def percent_of_max(column: str, by: Sequence[str] = ()) -> Column:
    """Return a value as a percentage of its group maximum. Intended for small summary tables."""
    return 100 * try_divide(column, F.max(column).over(Window.partitionBy(*by)))
