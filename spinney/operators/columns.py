"""Projections and filters that raise on unknown column names instead of ignoring them."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, FloatType, StructType

MISSING_TOKEN = "missing"


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in SQL expressions."""
    return "`" + name.replace("`", "``") + "`"


def deduplicate_column_names(
    columns: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Make column names unique, suffixing case-insensitive collisions with ``_2``, ``_3`` and so on."""
    seen = {name.casefold() for name in taken}
    unique_names = []
    for base_name in columns:
        candidates = itertools.chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in itertools.count(2))
        )
        unique_names.append(
            next(name for name in candidates if name.casefold() not in seen)
        )
        seen.add(unique_names[-1].casefold())
    return unique_names


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    existing = set(df.columns)
    if missing := [name for name in columns if name not in existing]:
        raise ValueError(f"absent columns: {', '.join(missing)}")


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    require_columns(df, columns)
    return df.drop(*columns)


def select_features(
    df: DataFrame, features: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Select the feature columns, followed by extra columns such as the id and the label."""
    require_columns(df, [*features, *extra_columns])
    return df.selectExpr(*map(quoted, [*features, *extra_columns]))


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose lookup key is null."""
    return df.where(col(quoted(key)).isNotNull())


def fill_missing(
    df: DataFrame, columns: Sequence[str], fill_value: str = MISSING_TOKEN
) -> DataFrame:
    require_columns(df, columns)
    return df.fillna(fill_value, [quoted(name) for name in columns])


def bool_to_int(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    require_columns(df, columns)
    return df.withColumns({name: expr(f"int({quoted(name)})") for name in columns})


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all float and double columns."""
    return df.selectExpr(
        *(
            (
                f"if(isnan({name}), NULL, {name}) AS {name}"
                if isinstance(dtype, DoubleType | FloatType)
                else name
            )
            for name, dtype in (
                (quoted(field.name), field.dataType) for field in df.schema
            )
        )
    )


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of the given columns."""
    require_columns(df, columns)
    return df.dropna(subset=[quoted(name) for name in columns])


def melt(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to long format: ``id_columns``, ``column_name`` and ``value``."""
    return select_features(df, columns, *id_columns).unpivot(
        list(id_columns), None, "column_name", "value"
    )


def melt_numeric(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot like ``melt``, casting values to double and replacing NaN with null."""
    return melt(df, columns, id_columns).withColumn(
        "value", expr("nanvl(double(value), double(NULL))")
    )


def create_literal_table(
    spark: SparkSession, records: Iterable[Sequence | Mapping], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of settings or model parameters as a local relation, so no task has to build it."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        record if isinstance(record, Mapping) else dict(zip(struct.names, record))
        for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def fill_missing_groups(
    summary: DataFrame, keys: Mapping[str, Iterable], zero_columns: Sequence[str] = ()
) -> DataFrame:
    """Reindex a summary to every combination of a small set of key values, filling nulls in ``zero_columns`` with 0."""
    schema = StructType([summary.schema[name] for name in keys])
    all_groups = create_literal_table(
        summary.sparkSession, itertools.product(*keys.values()), schema
    )
    return all_groups.join(summary, list(keys), "left").fillna(0, list(zero_columns))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to at least the default parallelism, so expensive per-row work uses every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
