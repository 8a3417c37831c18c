"""A merge-on-read Parquet table that applies each batch exactly once and stays readable during writes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spinney.storage import is_complete, list_folder

_SNAPSHOT, _CHANGES = "snapshot", "changes"


class MergeTable:
    """Upsert batches by writing each one to a new version subfolder, ``<sequence>-<kind>-<batch_id>``.

    A merge normally writes a change set with only the batch's keys, so its cost scales with the batch rather
    than the table. Reads apply the change sets to the latest snapshot. Once ``max_changes`` change sets have
    accumulated, the next merge compacts them into a new snapshot. A version is visible only after its write
    commits, and is never rewritten or deleted. Concurrent writers are not supported.

    Args:
        combine: Reduces rows to one per key. Must be associative and commutative.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        combine: Callable[[DataFrame], DataFrame],
        max_changes: int = 16,
    ):
        self.spark = spark
        self.folder = folder
        self.combine = combine
        self.max_changes = max_changes

    def merge(self, batch_id: int | str, df: DataFrame) -> bool:
        """Upsert ``df`` unless ``batch_id`` is already committed. Return whether the batch was written."""
        versions = self._versions()
        if any(
            version.split("-", 2)[2] == str(batch_id) and self._is_complete(version)
            for version in versions
        ):
            return False
        active_versions = self._current(versions)
        kind = _CHANGES
        if (
            sum(_has_kind(_CHANGES, version) for version in active_versions)
            >= self.max_changes
        ):
            df = df.unionByName(self._read(active_versions)) if active_versions else df
            kind = _SNAPSHOT
        sequence = int(versions[-1].split("-")[0]) + 1 if versions else 0
        self.combine(df).write.parquet(
            f"{self.folder}/{sequence:012}-{kind}-{batch_id}"
        )
        return True

    def exists(self) -> bool:
        return bool(self._current(self._versions()))

    def read(self) -> DataFrame:
        active_versions = self._current(self._versions())
        if not active_versions:
            raise FileNotFoundError(f"nothing has been merged into {self.folder}")
        return (
            self._read(active_versions)
            if _has_kind(_SNAPSHOT, active_versions[0])
            else self.combine(self._read(active_versions))
        )

    def _versions(self) -> list[str]:
        return [
            name for name in list_folder(self.spark, self.folder) if name[0].isdigit()
        ]

    def _current(self, versions: list[str]) -> list[str]:
        """Return the committed versions back to and including the latest snapshot, newest first."""
        active_versions = []
        for version in filter(self._is_complete, reversed(versions)):
            active_versions.append(version)
            if _has_kind(_SNAPSHOT, version):
                break
        return active_versions

    def _is_complete(self, version: str) -> bool:
        return is_complete(self.spark, f"{self.folder}/{version}")

    def _read(self, versions: list[str]) -> DataFrame:
        return self.spark.read.parquet(
            *(f"{self.folder}/{version}" for version in versions)
        )


def _has_kind(kind: str, version: str) -> bool:
    return version.split("-")[1] == kind
