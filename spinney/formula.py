"""Specification of a model's id, feature and label columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from spinney.operators.columns import require_columns


@dataclass(frozen=True)
class ModelFormula:
    """Column names for the unique integer id, the features and the 0/1 label.

    String features are treated as nominal (unordered categorical) and all others as numeric. Feature order
    breaks ties between equally good splits. The id seeds random sampling and is never used as a feature.
    """

    id: str
    features: tuple[str, ...]
    label: str

    def nominal(self, df: DataFrame) -> list[str]:
        require_columns(df, self.features)
        return [
            name
            for name in self.features
            if isinstance(df.schema[name].dataType, StringType)
        ]

    def numeric(self, df: DataFrame) -> list[str]:
        nominal_features = set(self.nominal(df))
        return [name for name in self.features if name not in nominal_features]
