"""Checkpointing and file system helpers for intermediate results that must survive executor loss."""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from functools import cache
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    If none is set, a local session falls back to a temporary directory that is deleted on exit. On a cluster,
    a ``file:`` path is rejected unless the executors can access it, for example through a shared mount.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="spinney-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    if not sc.master.startswith("local"):
        _validate_shared_folder(spark, sc.getCheckpointDir())
    return folder.rstrip("/")


@cache
def _validate_shared_folder(spark: SparkSession, own_folder: str) -> None:
    scheme, _, path, *_ = urlsplit(own_folder)

    def check_path_exists(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"seen": [os.path.isdir(path)]})

    probe_df = spark.range(spark.sparkContext.defaultParallelism)
    if (
        scheme == "file"
        and probe_df.mapInArrow(check_path_exists, "seen boolean")
        .filter("NOT seen")
        .count()
    ):
        raise RuntimeError(
            f"executors do not see {path}; set {SHARED_FOLDER_CONFIG_KEY} to a folder that they share"
        )


def unique_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame, release_shuffles: bool = False) -> DataFrame:
    """Materialize ``df`` in the shared folder and truncate its lineage.

    ``release_shuffles`` cleans up upstream shuffle files immediately instead of waiting for garbage collection.
    """
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if release_shuffles:
        df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a folder on any Hadoop file system, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    return (
        sorted(entry.getPath().getName() for entry in fs.listStatus(path))
        if fs.exists(path)
        else []
    )


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isDirectory()


def get_folder_size(spark: SparkSession, folder: str) -> int:
    fs, path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def move_folder(spark: SparkSession, folder: str, destination: str) -> None:
    """Move a folder within the same file system. The destination must not already exist."""
    (fs, source), (_, target) = _resolve_hadoop_path(
        spark, folder
    ), _resolve_hadoop_path(spark, destination)
    if fs.exists(target) or not (
        fs.mkdirs(target.getParent()) and fs.rename(source, target)
    ):
        raise OSError(f"cannot move {folder} to {destination}")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Qualify a path with Spark's default scheme and host, so that tasks resolve it to the same location."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a committed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
