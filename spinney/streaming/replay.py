"""Replay input tables as streams and process all available data."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spinney.schemas import TABLE_SCHEMAS
from spinney.sources.output import OutputWriter
from spinney.sources.tables import enforce_schema, read_table
from spinney.storage import get_folder_size, is_complete, is_folder

MIN_BATCHES = 3
BATCH_BYTES = 64 * 2**30
# By default, Spark ignores new files whose timestamp is more than a week older than the latest file seen.
_MAX_FILE_AGE = "36500d"


def read_stream(
    spark: SparkSession, folder: str, table_name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files under ``folder``, enforcing the declared schema for ``table_name``.

    Each micro-batch is capped at the smaller of ``batch_bytes`` and a third of the folder size, but always
    includes at least one file.
    """
    declared_schema = TABLE_SCHEMAS[table_name]
    total_bytes = get_folder_size(spark, folder)
    source_schema = (
        spark.read.parquet(folder).schema if total_bytes else declared_schema
    )
    max_bytes = max(1, min(batch_bytes, total_bytes // MIN_BATCHES))
    stream = (
        spark.readStream.schema(source_schema)
        .options(maxBytesPerTrigger=max_bytes, maxFileAge=_MAX_FILE_AGE)
        .parquet(folder)
    )
    return enforce_schema(stream, declared_schema).select(*declared_schema.names)


def stream_table(
    data_dir: str, table_name: str, output: OutputWriter, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a table incrementally, so each run processes only the rows added since the previous run.

    A Parquet folder is read in place. Spark cannot tail a single file or split it into micro-batches, so new
    rows from a single file or from CSV input are first staged in the job's ``landing`` folder.
    """
    spark = output.spark
    folder = f"{str(data_dir).rstrip('/')}/{table_name}.parquet"
    landing_path = output.path("landing")
    if is_folder(spark, landing_path) or not is_folder(spark, folder):
        _land_new_rows(
            read_table(spark, data_dir, table_name).select(
                *TABLE_SCHEMAS[table_name].names
            ),
            output,
        )
        folder = landing_path
    return read_stream(spark, folder, table_name, batch_bytes)


def _land_new_rows(df: DataFrame, output: OutputWriter) -> None:
    partition_paths = (output.path(f"landing/delivery={i}") for i in itertools.count())
    staged_paths = list(
        itertools.takewhile(partial(is_complete, output.spark), partition_paths)
    )
    n_new = df.count()
    if staged_paths:
        staged_df = output.spark.read.schema(df.schema).parquet(*staged_paths)
        df = df.exceptAll(staged_df)
        n_new = n_new - staged_df.count()
        if df.count() != n_new:
            raise ValueError(
                "rows that were streamed earlier have changed or gone; start again in a new output folder"
            )
    if n_new or not staged_paths:
        output.table(
            f"landing/delivery={len(staged_paths)}",
            df,
            maxRecordsPerFile=math.ceil(n_new / MIN_BATCHES),
        )


def drain(
    stream: DataFrame, output: OutputWriter, store: Callable[[DataFrame, int], object]
) -> None:
    """Call ``store`` on each available micro-batch, then stop. Later calls resume from the checkpoint.

    Spark replays an interrupted micro-batch with the same batch ID, so ``store`` must be idempotent
    per batch ID to guarantee exactly-once processing.
    """
    writer = stream.writeStream.option("checkpointLocation", output.path("progress"))
    writer.foreachBatch(store).trigger(availableNow=True).start().awaitTermination()
