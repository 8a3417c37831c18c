"""Read input tables and validate them against their declared schemas before processing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    timestamp_add,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DataType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from spinney.formula import ModelFormula
from spinney.functions.labels import validated_label_sql
from spinney.operators.columns import nan_to_null, require_columns
from spinney.operators.joins import outer_join_on_id
from spinney.schemas import CSV_LINES, LOANS, TABLE_SCHEMAS
from spinney.sources.csv_files import (
    LOAN_NULL_TOKENS,
    NULL_TOKENS,
    read_csv,
    read_lines,
)
from spinney.sources.output import OutputWriter
from spinney.storage import exists

LABELLED = "labelled"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``, falling back to ``<name>.csv``.

    Either path may be a single file or a folder. For a raw-line table (``CSV_LINES``), ``<name>.csv`` contains
    the original input files. ``schema`` defaults to the declared schema for ``name``.
    """
    schema = schema or TABLE_SCHEMAS[name]
    base_path = f"{str(data_dir).rstrip('/')}/{name}"
    if exists(spark, f"{base_path}.parquet") or not exists(spark, f"{base_path}.csv"):
        return enforce_schema(spark.read.parquet(f"{base_path}.parquet"), schema)
    if schema == CSV_LINES:
        return read_lines(spark, f"{base_path}.csv")
    if schema == LOANS:
        return _stage_as_parquet(
            read_csv(spark, f"{base_path}.csv", schema, LOAN_NULL_TOKENS, add_ids=True)
        )
    return _stage_as_parquet(
        read_csv(
            spark, f"{base_path}.csv", TABLE_SCHEMAS.get(name, schema), NULL_TOKENS
        )
    )


def read_untyped_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table like ``read_table``, but without a declared schema. CSV column types are inferred."""
    base_path = f"{str(data_dir).rstrip('/')}/{name}"
    if exists(spark, f"{base_path}.parquet") or not exists(spark, f"{base_path}.csv"):
        return spark.read.parquet(f"{base_path}.parquet")
    return _stage_as_parquet(
        read_csv(spark, f"{base_path}.csv", null_tokens=NULL_TOKENS)
    )


def _stage_as_parquet(df: DataFrame) -> DataFrame:
    """Stage parsed CSV as Parquet in the shared folder, since jobs scan their input multiple times."""
    return OutputWriter(df.sparkSession, None, "parsed").table("rows", df)


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast numeric and timestamp columns to their declared types. Raise on missing columns or incompatible types."""
    require_columns(df, schema.names)
    casts = {}
    for field in schema:
        actual = df.schema[field.name].dataType
        expected = field.dataType
        if _type_family(actual) != _type_family(expected):
            raise TypeError(
                f"column {field.name} is {actual.simpleString()}, not {expected.simpleString()}"
            )
        if isinstance(actual, TimestampType) and actual != expected:
            epoch = expr("TIMESTAMP_NTZ'1970-01-01'")
            casts[field.name] = timestamp_add(
                "MICROSECOND", unix_micros(field.name), epoch
            )
        elif type(actual) is not type(expected):
            casts[field.name] = col(field.name).cast(expected)
    return df.withColumns(casts) if casts else df


def _type_family(data_type: DataType) -> type:
    if isinstance(data_type, NumericType):
        return NumericType
    return TimestampType if isinstance(data_type, TimestampNTZType) else type(data_type)


def join_features_and_labels(
    features: DataFrame, targets: DataFrame, formula: ModelFormula
) -> DataFrame:
    """Full outer join features and labels on the ID column, adding a ``status`` column.

    The status is 'labelled', 'null_label', 'no_target' or 'no_features'. String features raise immediately.
    Labels are validated lazily: a value other than 0, 1 or null raises when its row is evaluated.
    """
    if nominal_features := formula.nominal(features):
        raise TypeError(f"features must be numeric: {', '.join(nominal_features)}")
    label = col(formula.label)
    validated_label = expr(validated_label_sql(formula.label)).cast(
        targets.schema[formula.label].dataType
    )
    joined_df = outer_join_on_id(
        nan_to_null(features).withColumn("_has_features", lit(True)),
        targets.select(
            formula.id,
            validated_label.alias(formula.label),
            lit(True).alias("_has_target"),
        ),
        formula.id,
    )
    status = (
        when(isnull("_has_features"), "no_features")
        .when(isnull("_has_target"), "no_target")
        .when(label.isNull(), "null_label")
        .otherwise(LABELLED)
    )
    return joined_df.withColumn("status", status).drop("_has_features", "_has_target")
