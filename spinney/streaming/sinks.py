"""Streaming sinks. Each function processes all available input and returns the updated table.

All merges are order-independent, so no watermarks are needed and late data is never dropped. All state
is persisted in the sink tables, so the queries keep no state on executors.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit, struct

from spinney.functions.probabilities import predict_class
from spinney.functions.timestamps import calendar_period
from spinney.operators.columns import melt
from spinney.operators.joins import latest_per_key
from spinney.operators.metrics import confusion_matrix, format_predictions
from spinney.plans.deliveries.ingest import PLAY_LAYOUT
from spinney.plans.plays.features import ForestFeatures
from spinney.plans.plays.models import PlayLogisticModel
from spinney.plans.plays.reports import count_labels, select_name_columns
from spinney.schemas import NAME_COLUMNS, PLAYS, TRACKS
from spinney.sources.csv_lines import accepted, parse_lines, rejected
from spinney.sources.merge_table import MergeTable
from spinney.sources.output import OutputWriter
from spinney.sources.responses import RECENCY_COLUMNS, extract_keyed_records
from spinney.sources.seen_ids import SeenIdStore
from spinney.storage import checkpoint
from spinney.streaming.replay import drain
from spinney.trees.saved import SavedModels


def ingest_plays(lines: DataFrame, output: OutputWriter) -> DataFrame:
    """Upsert the latest valid CSV record per ID into ``plays`` and write rejected lines to ``quarantine``."""
    plays_table = MergeTable(
        output.spark,
        output.path("plays"),
        partial(latest_per_key, keys=["id"], order=["record_id"]),
    )

    def write_batch(parsed_df: DataFrame, batch_id: int) -> None:
        parsed_df.persist()
        try:
            output.table(f"quarantine/batch={batch_id}", rejected(parsed_df))
            plays_table.merge(
                batch_id, accepted(parsed_df).select(*PLAYS.names, "record_id")
            )
        finally:
            parsed_df.unpersist()

    drain(parse_lines(lines, PLAY_LAYOUT), output, write_batch)
    return plays_table.read()


def upsert_tracks(responses: DataFrame, output: OutputWriter) -> DataFrame:
    """Upsert the latest record for each track into ``tracks``, deduplicating responses by ``response_id``."""

    def combine(records: DataFrame) -> DataFrame:
        latest_record = F.max(struct(*RECENCY_COLUMNS, *TRACKS.names[1:])).alias(
            "newest"
        )
        per_track_df = records.groupBy("uri").agg(
            latest_record, F.sum("n_responses").alias("n_responses")
        )
        return per_track_df.select("uri", "newest.*", "n_responses")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_responses = checkpoint(seen_ids.new_rows(batch_df))
        records = latest_per_key(
            extract_keyed_records(new_responses), ["response_id", "uri"], ["element_no"]
        )
        tracks_table.merge(batch_id, records.withColumn("n_responses", lit(1)))
        seen_ids.add(new_responses)

    tracks_table = MergeTable(output.spark, output.path("tracks"), combine)
    seen_ids = SeenIdStore(output.spark, output.path("response_ids"), "response_id")
    drain(responses.drop("requested"), output, write_batch)
    return tracks_table.read().select(*TRACKS.names, "response_id", "n_responses")


def count_names(plays: DataFrame, output: OutputWriter) -> DataFrame:
    """Accumulate play counts per track, artist and album name in ``name_counts``."""
    counts_table = MergeTable(
        output.spark, output.path("name_counts"), partial(_add_up, count="n_plays")
    )
    names_df = (
        melt(select_name_columns(plays), list(NAME_COLUMNS))
        .toDF("kind", "name")
        .withColumn("n_plays", lit(1))
    )
    drain(names_df, output, lambda rows, batch_id: counts_table.merge(batch_id, rows))

    counts_df = counts_table.read()
    totals_df = counts_df.groupBy("kind").agg(F.sum("n_plays").alias("all_plays"))
    joined_df = counts_df.filter("name IS NOT NULL").join(broadcast(totals_df), "kind")
    return joined_df.selectExpr(
        "kind", "name", "n_plays", "n_plays / all_plays AS share"
    )


def count_labels_by_day(plays: DataFrame, output: OutputWriter) -> DataFrame:
    """Accumulate play and positive label counts by event date in ``days``, including late-arriving plays."""

    def combine(counts_df: DataFrame) -> DataFrame:
        totals_df = counts_df.groupBy("day").agg(
            *(F.sum(name).alias(name) for name in ("n_plays", "positives"))
        )
        return totals_df.withColumn("positive_rate", col("positives") / col("n_plays"))

    daily_table = MergeTable(output.spark, output.path("days"), combine)
    labels_df = plays.select(calendar_period("ts", "day").alias("day"), "target")
    drain(
        labels_df,
        output,
        lambda rows, batch_id: daily_table.merge(batch_id, count_labels(rows, "day")),
    )
    return daily_table.read()


def count_predictions(
    loans: DataFrame, models: SavedModels, output: OutputWriter
) -> DataFrame:
    """Score labelled rows and accumulate each model's confusion matrix in ``confusion_matrix``."""
    label = models.formula.label
    counts_table = MergeTable(
        output.spark, output.path("confusion_matrix"), partial(_add_up, count="n_rows")
    )

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        scored_df = models.scores(rows, [label]).withColumn(
            "predicted", predict_class()
        )
        counts_table.merge(batch_id, confusion_matrix(scored_df, label, by=["model"]))

    drain(loans.filter(isnotnull(label)), output, write_batch)
    return counts_table.read()


def append_features(
    plays: DataFrame, features: ForestFeatures, output: OutputWriter
) -> DataFrame:
    """Append each micro-batch's random forest features to the ``features`` table."""
    drain(
        plays,
        output,
        lambda rows, batch_id: output.table(
            f"features/batch={batch_id}", features.table(rows)
        ),
    )
    return output.spark.read.parquet(output.path("features")).drop("batch")


def append_scores(
    plays: DataFrame, model: PlayLogisticModel, output: OutputWriter
) -> DataFrame:
    """Score each micro-batch and append its ``ID`` and ``TARGET`` columns to the ``predictions`` CSV folder."""

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        output.csv(
            f"predictions/batch={batch_id}", format_predictions(model.score(rows), "id")
        )

    drain(plays, output, write_batch)
    return output.spark.read.csv(
        output.path("predictions"), "ID bigint, TARGET double", header=True
    ).drop("batch")


def _add_up(rows: DataFrame, count: str) -> DataFrame:
    return rows.groupBy(*rows.drop(count).columns).agg(F.sum(count).alias(count))
