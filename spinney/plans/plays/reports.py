"""Data profiling and validation reports for the listening history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hour,
    isnotnull,
    lit,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from spinney.functions.text import leading_token
from spinney.functions.timestamps import (
    extract_calendar_parts,
    calendar_period,
    epoch_second,
    epoch_to_local_time,
    parse_wall_clock_time,
)
from spinney.jobs import job
from spinney.operators.columns import fill_missing
from spinney.operators.joins import union_with_source
from spinney.operators.ordering import head, top_k
from spinney.operators.profiling import (
    find_frequent_values,
    percent_of_max,
    text_profile,
    value_counts,
)
from spinney.plans.plays import inputs
from spinney.plans.plays.inputs import LABELLED, read_all_plays, read_plays
from spinney.schemas import NAME_COLUMNS, PLAYS
from spinney.sources.lookup import KEYS_PER_CALL
from spinney.sources.tables import read_table

TOP_N_NAMES = 10
FREQUENT_SHARE_THRESHOLD = 0.002
# A HyperLogLog sketch with 2 ** 14 registers has a standard error under 1%.
DISTINCT_SKETCH_BITS = 14


def select_name_columns(plays: DataFrame) -> DataFrame:
    """Select the three name columns, aliased as ``track``, ``artist`` and ``album``."""
    return plays.select(
        *(col(column).alias(kind) for kind, column in NAME_COLUMNS.items())
    )


def count_labels(plays: DataFrame, *keys: str) -> DataFrame:
    counts = plays.groupBy(*keys).agg(
        count("*").alias("n_plays"), count_if("target").alias("positives")
    )
    return counts.withColumn("positive_rate", col("positives") / col("n_plays"))


@job
def play_timestamp_validation(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """List plays with an invalid timestamp and the reason; in strict mode, raise ``ValueError`` if any exist."""
    invalid_plays = inputs.find_invalid_timestamps(read_all_plays(spark, data_dir))
    if strict and (play := invalid_plays.first()):
        raise ValueError(
            f"play {play.id} of {play.source} has an unreadable timestamp ({play.reason}): {play.ts!r}"
        )
    return invalid_plays


@job
def play_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five cleaned rows of each play table."""
    first_rows = union_with_source(
        {
            name: head(plays, "id")
            for name, plays in read_plays(spark, data_dir).items()
        },
        "source",
    )
    categorical_cols = ["conn_country", "reason_start"]
    cleaned = fill_missing(
        inputs.with_numeric_flags(inputs.with_calendar_features(first_rows)),
        categorical_cols,
    )
    return cleaned.select(
        "source",
        "id",
        "row_no",
        "hour",
        "weekday",
        "month",
        *categorical_cols,
        "shuffle",
        "target",
    )


@job
def play_calendar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute play counts and positive rate by UTC month, weekday and hour, grouping invalid timestamps under -1."""
    calendar_cols = ["month", "weekday", "hour"]
    return count_labels(
        inputs.with_calendar_features(read_table(spark, data_dir, LABELLED)).fillna(
            -1, calendar_cols
        ),
        *calendar_cols,
    )


@job
def play_platform_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by operating system and phone flag, both derived from the free-text ``platform`` column."""
    platform_counts = count_labels(read_table(spark, data_dir, LABELLED), "platform")
    platform_counts = platform_counts.withColumns(
        {"os": leading_token("platform"), "is_iphone": inputs.is_iphone()}
    )
    return (
        fill_missing(platform_counts, ["os"])
        .groupBy("os", "is_iphone")
        .agg(
            F.sum("n_plays").alias("n_plays"),
            count("platform").alias("n_platforms"),
            (F.sum("positives") / F.sum("n_plays")).alias("positive_rate"),
        )
    )


@job
def play_top_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played tracks, artists and albums, with counts scaled to a maximum of 100 per kind."""
    names = select_name_columns(read_table(spark, data_dir, LABELLED))
    counts = value_counts(names, names.columns).dropna().toDF("kind", "name", "n_plays")
    return top_k(counts, [desc("n_plays"), "name"], TOP_N_NAMES, ["kind"]).select(
        "kind",
        "place",
        "name",
        "n_plays",
        try_divide("n_plays", lit(names.count())).alias("share"),
        percent_of_max("n_plays", ["kind"]).alias("scaled"),
    )


@job
def play_frequent_names_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tracks, artists and albums with at least 0.2% of plays, using a frequent-items sketch."""
    names = select_name_columns(read_table(spark, data_dir, LABELLED))
    return find_frequent_values(names, names.columns, FREQUENT_SHARE_THRESHOLD).toDF(
        "kind", "name", "share"
    )


@job
def play_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string columns to identify those that are constant, mostly null or too high-cardinality to encode."""
    string_cols = [field.name for field in PLAYS if field.dataType == StringType()]
    return text_profile(read_table(spark, data_dir, LABELLED), string_cols)


@job
def play_distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct track keys and required lookup calls, per month and overall."""
    # Hash the keys first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(
        when(isnotnull("track_uri"), xxhash64("track_uri")), DISTINCT_SKETCH_BITS
    )
    plays = read_all_plays(spark, data_dir).withColumn(
        "period", calendar_period("ts", "month")
    )
    monthly = plays.groupBy("period").agg(
        count("*").alias("n_plays"), sketch.alias("sketch")
    )
    overall = monthly.selectExpr(
        "'all'", "coalesce(sum(n_plays), 0)", "hll_union_agg(sketch)"
    )
    estimates = monthly.union(overall).selectExpr(
        "period", "n_plays", "hll_sketch_estimate(sketch) AS n_keys"
    )
    return estimates.withColumn("calls", ceil(col("n_keys") / KEYS_PER_CALL))


@job
def play_zoned_timestamps(
    spark: SparkSession, data_dir: str, zone: str = "Europe/Madrid"
) -> DataFrame:
    """Parse play timestamps in common ISO 8601 formats and extract the hour, weekday and month in ``zone``.

    Unsupported formats yield nulls. An unknown time zone raises an error before any plays are read.
    """
    spark.range(1).select(epoch_to_local_time(lit(0), zone)).first()
    timestamps = read_all_plays(spark, data_dir).select(
        "source",
        "id",
        epoch_second("ts").alias("epoch_second"),
        hour(parse_wall_clock_time("ts")).alias("written_hour"),
    )
    return timestamps.withColumns(
        extract_calendar_parts(epoch_to_local_time(col("epoch_second"), zone))
    )
