"""Jobs that extract track keys, look up their attributes and process the response log."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, isnull, lit, when

from spinney.jobs import job
from spinney.operators.columns import drop_null_keys
from spinney.operators.joins import select_distinct_keys
from spinney.plans.plays.inputs import LABELLED, TO_SCORE, read_all_plays
from spinney.schemas import TRACKS
from spinney.sources.lookup import (
    KEY,
    Fetch,
    batched_lookup,
    resumable_lookup,
    table_fetch,
)
from spinney.sources.merge_table import MergeTable
from spinney.sources.output import OutputWriter
from spinney.sources.responses import (
    flatten_records,
    extract_keyed_records,
    newest_records,
    parse_responses,
)
from spinney.sources.seen_ids import SeenIdStore
from spinney.sources.tables import read_table
from spinney.storage import checkpoint

# The service rejects the entire request if any key lacks this prefix.
KEY_PREFIX = "music:track:"
_ATTRIBUTE_COLUMNS = TRACKS.names[1:]


@job
def track_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct track keys with play counts per table, flagging keys that appear only in the scoring table."""
    key_counts = (
        drop_null_keys(read_all_plays(spark, data_dir), KEY)
        .groupBy(KEY)
        .agg(
            count_if(col("source") == LABELLED).alias("labelled_plays"),
            count_if(col("source") == TO_SCORE).alias("scoring_plays"),
        )
    )
    return key_counts.withColumn("scoring_only", col("labelled_plays") == 0)


@job
def track_batched_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fetch: Fetch | None = None,
) -> DataFrame:
    """Fetch attributes for each play table's track keys in batches of 50, skipping failed calls.

    By default, the service is simulated from the ``tracks`` table. Writes ``lookup_calls`` and ``failed_calls``.
    """
    fetch = fetch or table_fetch(
        read_table(spark, data_dir, "tracks"), lambda key: key.startswith(KEY_PREFIX)
    )
    writer = OutputWriter(spark, output_dir, "track_batched_lookup")
    results = batched_lookup(
        read_all_plays(spark, data_dir), fetch, writer, by=["source"]
    )
    return results.select("source", KEY, "batch_no", "status", *_ATTRIBUTE_COLUMNS)


@job
def track_lookup_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fetch: Fetch | None = None,
) -> DataFrame:
    """Resolve played track keys from the response log and fetch only the cache misses.

    Completed calls are appended to ``finished_calls``, so a rerun with the same output directory skips them.
    """
    cached_tracks = newest_records(
        extract_keyed_records(read_table(spark, data_dir, "track_responses"))
    )
    cached_tracks = cached_tracks.select(
        col("uri").alias(KEY), lit("log").alias("origin"), *_ATTRIBUTE_COLUMNS
    )
    keys = checkpoint(
        select_distinct_keys(read_all_plays(spark, data_dir), KEY).join(
            cached_tracks, KEY, "left"
        )
    )
    results = resumable_lookup(
        keys.filter("origin IS NULL").select(KEY),
        fetch or table_fetch(read_table(spark, data_dir, "tracks")),
        OutputWriter(spark, output_dir, "track_lookup_resume").path("finished_calls"),
    )
    fetched_tracks = results.selectExpr(
        KEY, "if(status = 'found', 'fetched', status) AS origin", *_ATTRIBUTE_COLUMNS
    )
    return keys.filter("origin IS NOT NULL").unionByName(fetched_tracks)


@job
def track_responses_flatten(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten logged responses to one typed row per track, writing failed and malformed ones to ``failed_responses``."""
    responses = (
        read_table(spark, data_dir, "track_responses")
        .drop("requested")
        .dropDuplicates(["response_id"])
    )
    parsed = checkpoint(parse_responses(responses))
    failed = parsed.filter("outcome NOT IN ('ok', 'no_list')").drop("tracks")
    OutputWriter(spark, output_dir, "track_responses_flatten").table(
        "failed_responses", failed
    )
    return flatten_records(parsed).drop("fetched_at")


@job
def track_dimension_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_deliveries: int = 2,
) -> DataFrame:
    """Upsert the response log into the ``tracks`` table in sequential batches, keeping the latest record per track.

    A rerun with the same output directory merges only responses not yet recorded in ``response_ids``.
    """
    response_log = read_table(spark, data_dir, "track_responses")
    writer = OutputWriter(spark, output_dir, "track_dimension_upsert")
    tracks = MergeTable(spark, writer.path("tracks"), newest_records)
    seen_ids = SeenIdStore(spark, writer.path("response_ids"), "response_id")
    new_responses = checkpoint(seen_ids.new_rows(response_log.drop("requested")))
    if not (new_responses.isEmpty() and tracks.exists()):
        for batch_id, batch in _split_into_batches(new_responses, n_deliveries).items():
            tracks.merge(batch_id, extract_keyed_records(batch))
        seen_ids.add(new_responses)
    return tracks.read().select(*TRACKS.names, "response_id")


def _split_into_batches(
    responses: DataFrame, n_deliveries: int
) -> dict[str, DataFrame]:
    """Split responses into batches in arrival order, keyed by batch IDs that repeat only for the same responses."""
    min_id, max_id, checksum = responses.selectExpr(
        "min(response_id)", "max(response_id)", "sum(hash(response_id))"
    ).first()
    min_id, end_id = (0, 0) if min_id is None else (min_id, max_id + 1)
    bounds = [
        min_id + (end_id - min_id) * i // n_deliveries for i in range(n_deliveries + 1)
    ]
    return {
        f"{low}_{high}_{checksum}": responses.filter(
            col("response_id").between(low, high - 1)
        )
        for low, high in itertools.pairwise(bounds)
    }


@job
def track_lookup_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate logged calls by month and outcome, with counts of keys requested and tracks returned."""
    calls = parse_responses(read_table(spark, data_dir, "track_responses")).selectExpr(
        "response_id",
        "left(string(date(fetched_at)), 7) AS month",
        "outcome",
        "size(requested) AS asked",
        "coalesce(array_size(tracks), 0) AS listed",
        "coalesce(array_size(array_compact(tracks)), 0) AS returned",
    )
    return (
        calls.distinct()
        .groupBy("month", "outcome")
        .agg(
            count("*").alias("calls"),
            F.sum("asked").alias("keys_requested"),
            F.sum("returned").alias("tracks_returned"),
            expr("sum(listed - returned) AS tracks_unavailable"),
        )
    )


@job
def play_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many plays can be enriched from the response log, and why the rest would have null attributes."""
    response_log = read_table(spark, data_dir, "track_responses")
    requested_keys = response_log.selectExpr(
        f"explode(requested) AS {KEY}", "false AS answered"
    )
    logged_keys = requested_keys.unionByName(
        extract_keyed_records(response_log).selectExpr(
            f"uri AS {KEY}", "true AS answered"
        )
    )
    key_status = logged_keys.groupBy(KEY).agg(bool_or("answered").alias("answered"))
    coverage = (
        when(isnull(KEY), "no_key")
        .when(col("answered"), "answered")
        .when(~col("answered"), "unanswered")
        .otherwise("never_requested")
    )
    return (
        read_all_plays(spark, data_dir)
        .groupBy("source", KEY)
        .count()
        .join(key_status, KEY, "left")
        .groupBy("source", coverage.alias("coverage"))
        .agg(F.sum("count").alias("n_plays"), count(KEY).alias("n_keys"))
        .withColumn(
            "share",
            col("n_plays") / F.sum("n_plays").over(Window.partitionBy("source")),
        )
    )
