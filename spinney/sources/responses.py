"""Parse the lookup service's JSON response log into typed track records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, from_json, isnull, when
from pyspark.sql.types import ArrayType, StringType, StructType

from spinney.operators.joins import latest_per_key
from spinney.schemas import TRACKS

# Deduplication order: the latest response takes precedence, then the last record within that response.
RECENCY_COLUMNS = ["fetched_at", "response_id", "element_no"]
_BODY_SCHEMA = (
    StructType().add("tracks", ArrayType(TRACKS)).add("_unreadable", StringType())
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unreadable",
}


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with ``outcome`` and ``tracks`` columns. ``tracks`` is null unless the outcome is 'ok'."""
    # Spark stops parsing after the first JSON value, so wrap the body in an array to detect trailing content.
    is_single_json_value = expr(
        "json_array_length(concat('[', body, ']')) <=> 1 AND json_array_length(concat('[', body, ',0]')) <=> 2"
    )
    outcome = (
        when(isnull("http_status"), "no_reply")
        .when(col("http_status") != 200, "http_error")
        .when(
            expr("_reply IS NULL OR _reply._unreadable IS NOT NULL")
            | ~is_single_json_value,
            "unreadable",
        )
        .when(isnull("_reply.tracks"), "no_list")
        .otherwise("ok")
    )
    return (
        responses.withColumn(
            "_reply", from_json("body", _BODY_SCHEMA, _STRICT_JSON_OPTIONS)
        )
        .withColumn("outcome", outcome)
        .withColumn("tracks", expr("if(outcome = 'ok', _reply.tracks, NULL)"))
        .drop("_reply", "body")
    )


def flatten_records(parsed_df: DataFrame) -> DataFrame:
    """Explode ``tracks`` into one row per non-null element. Duplicate responses are not removed."""
    exploded_df = parsed_df.selectExpr(
        "response_id", "fetched_at", "posexplode_outer(tracks) AS (position, record)"
    )
    return exploded_df.filter("record IS NOT NULL").selectExpr(
        "response_id", "fetched_at", "position + 1 AS element_no", "record.*"
    )


def extract_keyed_records(responses: DataFrame) -> DataFrame:
    """Extract the track records with a non-null ``uri`` from a response log."""
    return flatten_records(parse_responses(responses)).filter("uri IS NOT NULL")


def newest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each track. Its null fields are not filled from older records."""
    return latest_per_key(records, ["uri"], RECENCY_COLUMNS)
