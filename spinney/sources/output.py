"""Write a job's tables, reports and CSV files to its output folder."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spinney.parallel import run_concurrently
from spinney.sources.csv_files import write_csv
from spinney.storage import exists, unique_folder_path, list_folder, move_folder

LOG = logging.getLogger("spinney")
ARCHIVE_FOLDER = "_earlier"
_SPARK_FILE_PREFIXES = ("part-", "_", ".")


class OutputWriter:
    """Write each output to its own subfolder. A rerun replaces only the subfolders it writes.

    Files are never deleted: replaced output is archived to ``_earlier/<name>/<time>``, so it survives a failed rerun.
    ``folder`` defaults to a unique path under the cluster's shared folder.
    """

    def __init__(self, spark: SparkSession, folder: str | None, job_name: str):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else unique_folder_path(spark, job_name)
        )
        LOG.info("%s writes to %s", job_name, self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        **options: int | str,
    ) -> DataFrame:
        """Write a Parquet table and read it back, so downstream steps do not recompute it."""
        path = self._vacated(name, partition_by)
        df.write.options(**options).parquet(
            path, partitionBy=list(partition_by) or None
        )
        return self.spark.read.schema(df.schema).parquet(path)

    def tables(self, **named: DataFrame) -> dict[str, DataFrame]:
        """Write multiple Parquet tables concurrently."""
        writes = (partial(self.table, name, df) for name, df in named.items())
        return dict(zip(named, run_concurrently(self.spark, *writes)))

    def csv(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        path = self._vacated(name, partition_by)
        write_csv(df, path, partition_by)
        return path

    def _vacated(self, name: str, partition_by: Sequence[str] = ()) -> str:
        """Archive any existing Spark output for ``name`` and return its path. Raise if it contains other files."""
        allowed_prefixes = (
            *_SPARK_FILE_PREFIXES,
            *(f"{column}=" for column in partition_by),
        )
        if unexpected_files := [
            entry
            for entry in list_folder(self.spark, self.path(name))
            if not entry.startswith(allowed_prefixes)
        ]:
            raise FileExistsError(
                f"{self.path(name)} holds {unexpected_files[0]}, which is no output of this job"
            )
        if exists(self.spark, self.path(name)):
            archive_path = self.path(
                f"{ARCHIVE_FOLDER}/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
            )
            move_folder(self.spark, self.path(name), archive_path)
            LOG.info("the earlier %s is kept in %s", name, archive_path)
        return self.path(name)
