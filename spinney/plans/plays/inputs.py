"""Readers for the two play tables, and row-level feature transformations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from spinney.functions.text import contains_flag, leading_token
from spinney.functions.timestamps import (
    extract_calendar_parts,
    parse_timestamp,
    timestamp_error_reason,
)
from spinney.operators.columns import bool_to_int, drop_columns, fill_missing
from spinney.operators.joins import LookupTable, union_with_source
from spinney.sources.tables import read_table

LABELLED, TO_SCORE = "plays", "plays_to_score"
# Substrings of the platform column that identify a play from a phone. Matching is case-sensitive.
PHONE_PLATFORM_KEYWORDS = ("ios", "iOS")
CODE_COLUMNS = {
    "platform": "platform_code",
    "conn_country": "country_code",
    "reason_start": "reason_code",
}


def read_plays(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in (LABELLED, TO_SCORE)}


def read_all_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of both play tables, with the table name in ``source``."""
    return union_with_source(read_plays(spark, data_dir), "source")


def is_iphone() -> Column:
    return contains_flag("platform", PHONE_PLATFORM_KEYWORDS)


def with_calendar_features(plays: DataFrame, weekday_col: str = "weekday") -> DataFrame:
    """Replace ``ts`` with its UTC hour, weekday and month, which are null if it cannot be parsed."""
    parsed = plays.withColumn("ts", parse_timestamp("ts"))
    return drop_columns(
        parsed.withColumns(extract_calendar_parts(parsed["ts"], weekday_col)), ["ts"]
    )


def with_numeric_flags(plays: DataFrame) -> DataFrame:
    return bool_to_int(
        plays, [name for name in ("shuffle", "target") if name in plays.columns]
    )


def with_normalized_categories(plays: DataFrame) -> DataFrame:
    """Normalize ``platform`` to its operating system and fill missing values in the columns to be label-encoded."""
    return fill_missing(
        plays.withColumn("platform", leading_token("platform")), list(CODE_COLUMNS)
    )


def build_track_lookup(tracks: DataFrame) -> LookupTable:
    return LookupTable.measured(
        tracks.withColumnRenamed("uri", "track_uri"), "track_uri"
    )


def find_invalid_timestamps(plays: DataFrame) -> DataFrame:
    return plays.select(
        "source", "id", "ts", timestamp_error_reason("ts").alias("reason")
    ).filter("reason IS NOT NULL")
