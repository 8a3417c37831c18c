"""A persistent set of processed IDs, used to deduplicate rows across batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spinney.operators.joins import except_ids
from spinney.storage import exists


class SeenIdStore:
    """An append-only Parquet store of IDs. Add IDs only after their rows are written; re-adding an ID is safe."""

    def __init__(self, spark: SparkSession, folder: str, id_column: str):
        self.spark = spark
        self.folder = folder
        self.id_column = id_column

    def new_rows(self, df: DataFrame) -> DataFrame:
        """Return one row per unseen ID. Only stored IDs within the ID range of ``df`` are read."""
        deduplicated_df = df.dropDuplicates([self.id_column])
        if not exists(self.spark, self.folder):
            return deduplicated_df
        min_id, max_id = df.select(F.min(self.id_column), F.max(self.id_column)).first()
        seen_df = df.sparkSession.read.schema(df.select(self.id_column).schema).parquet(
            self.folder
        )
        return except_ids(
            deduplicated_df,
            seen_df.filter(col(self.id_column).between(min_id, max_id)),
            self.id_column,
        )

    def add(self, df: DataFrame) -> None:
        df.select(self.id_column).sortWithinPartitions(self.id_column).write.mode(
            "append"
        ).parquet(self.folder)
