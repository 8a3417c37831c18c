"""Run the streaming jobs as backfills over stored tables.

Rerunning with the same output folder resumes from the checkpoint and processes only new input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spinney.jobs import job
from spinney.plans.plays.features import ForestFeatures
from spinney.plans.plays.models import PlayLogisticModel
from spinney.plans.saved.scoring import read_models
from spinney.sources.output import OutputWriter
from spinney.sources.tables import read_table
from spinney.streaming import sinks
from spinney.streaming.replay import stream_table


@job
def stream_play_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest CSV lines of labelled plays, keeping the latest version of each play."""
    output = OutputWriter(spark, output_dir, "stream_play_csv_ingest")
    return sinks.ingest_plays(stream_table(data_dir, "play_csv", output), output)


@job
def stream_track_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert lookup responses into a track table, handling late and duplicate responses."""
    output = OutputWriter(spark, output_dir, "stream_track_upsert")
    return sinks.upsert_tracks(
        stream_table(data_dir, "track_responses", output), output
    )


@job
def stream_play_frequencies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the play counts used for frequency encoding."""
    output = OutputWriter(spark, output_dir, "stream_play_frequencies")
    return sinks.count_names(stream_table(data_dir, "plays", output), output)


@job
def stream_play_label_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track daily play volume and positive rate, including late-arriving plays, to monitor label drift."""
    output = OutputWriter(spark, output_dir, "stream_play_label_balance")
    return sinks.count_labels_by_day(stream_table(data_dir, "plays", output), output)


@job
def stream_loan_confusion_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming labelled loans with the saved models and update each model's confusion matrix."""
    output = OutputWriter(spark, output_dir, "stream_loan_confusion_matrix")
    return sinks.count_predictions(
        stream_table(data_dir, "loans", output), read_models(spark, data_dir), output
    )


@job
def stream_play_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute random forest features for incoming plays to score, using static track and play history tables."""
    output = OutputWriter(spark, output_dir, "stream_play_features")
    features = ForestFeatures.fit(
        read_table(spark, data_dir, "plays"), read_table(spark, data_dir, "tracks")
    )
    return sinks.append_features(
        stream_table(data_dir, "plays_to_score", output), features, output
    )


@job
def stream_play_logistic_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming plays with a logistic regression model that is fitted and saved on the first run only."""
    output = OutputWriter(spark, output_dir, "stream_play_logistic_scores")
    if not PlayLogisticModel.is_saved(spark, output.folder):
        PlayLogisticModel.fit(read_table(spark, data_dir, "plays")).save(output)
    model = PlayLogisticModel.load(spark, output.folder)
    return sinks.append_scores(
        stream_table(data_dir, "plays_to_score", output), model, output
    )
