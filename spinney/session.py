"""SparkSession builder and default configuration for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings only affect performance and resource usage, not results.
SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let Python workers reuse memory from short-lived arrays instead of returning it to the OS (see mallopt(3)).
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(32 * 2**20),
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(64 * 2**20),
}


def build_session(
    app_name: str = "spinney",
    master: str | None = None,
    extra_config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SPARK_CONFIG, **(extra_config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
