"""Read and write CSV files with a header and RFC 4180 quoting, for lossless exchange with other tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    when,
)
from pyspark.sql.types import StructType

from spinney.operators.columns import quoted
from spinney.operators.ordering import with_row_number
from spinney.sources.csv_types import narrowest_type
from spinney.storage import checkpoint

# Strings treated as null in input files, in addition to the empty field.
NULL_TOKENS = ("NA", "N/A", "NaN", "None", "null")
LOAN_NULL_TOKENS = ("NA",)
# Unlike Spark's defaults, quotes are escaped by doubling and backslashes are literal.
QUOTE_OPTIONS = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}
_BLANK_FIRST_HEADER = "_c0"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    null_tokens: Sequence[str] = (),
    multi_line: bool | None = None,
    add_ids: bool = False,
) -> DataFrame:
    """Read a CSV file or folder, matching ``schema`` fields to the header by case-insensitive name.

    The first schema field is the ID column, and a blank first header maps to it. Missing columns,
    headers that differ between files, and values that cannot be cast are errors. Without a schema,
    the ID column is named ``id`` and types are inferred from all non-null values.

    Args:
        null_tokens: Strings to treat as null, in addition to the empty field.
        multi_line: Whether quoted fields may contain line breaks, which makes files non-splittable (one task
            per file). By default this is enabled only if a scan finds a line with an unbalanced quote.
        add_ids: If the files have no ID column, generate sequential IDs from 1 in file order.
    """
    if multi_line is None:
        quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
        multi_line = not spark.read.text(path).filter(quote_count % 2 == 1).isEmpty()
    options = {
        **QUOTE_OPTIONS,
        "header": True,
        "multiLine": multi_line,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    df, id_column = spark.read.csv(path, **options), schema.names[0] if schema else "id"
    if df.columns[:1] == [_BLANK_FIRST_HEADER]:
        raw_schema = df.toDF("", *df.columns[1:]).schema
        df = spark.read.csv(path, raw_schema, **options).toDF(
            id_column, *df.columns[1:]
        )

    values = {
        name.lower(): nullify_tokens(col(quoted(name)), null_tokens)
        for name in df.columns
    }
    needs_ids = add_ids and id_column.lower() not in values
    if schema is None:
        types = df.select(*(narrowest_type(value) for value in values.values())).first()
        fields = [
            f"{quoted(name)} {data_type}" for name, data_type in zip(df.columns, types)
        ]
        schema = StructType.fromDDL(", ".join(["id bigint"] * needs_ids + fields))
    if needs_ids:
        df, values[id_column.lower()] = _number_in_file_order(df, id_column), col(
            quoted(id_column)
        )
    if missing_columns := [name for name in schema.names if name.lower() not in values]:
        raise ValueError(f"absent columns in {path}: {', '.join(missing_columns)}")

    columns = []
    for field in schema:
        text = values[field.name.lower()]
        error = raise_error(
            format_string(
                f"%s is no {field.dataType.simpleString()}: %s", lit(field.name), text
            )
        )
        columns.append(
            when(
                text.isNotNull(), coalesce(text.try_cast(field.dataType), error)
            ).alias(field.name)
        )
    return df.select(*columns)


def nullify_tokens(text: Column, null_tokens: Sequence[str]) -> Column:
    return when(~text.isin("", *null_tokens), text)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines from input files as ``record_id``, ``file_name``, ``line_no`` and ``line``."""
    lines = _number_in_file_order(spark.read.text(path), "record_id").withColumnRenamed(
        "_file", "file_name"
    )
    numbered_df = with_row_number(lines, "line_no", ["record_id"], ["file_name"])
    return numbered_df.selectExpr(
        "record_id", "file_name", "int(line_no)", "value AS line"
    )


def _number_in_file_order(scan_df: DataFrame, output_column: str) -> DataFrame:
    sort_keys = {
        "_file": col("_metadata.file_path"),
        "_block": col("_metadata.file_block_start"),
        "_position": monotonically_increasing_id(),
    }
    return with_row_number(
        checkpoint(scan_df.withColumns(sort_keys)), output_column, list(sort_keys)
    )


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    single_file: bool = False,
) -> None:
    """Write UTF-8 CSV to a new folder, with a header and no index. Nulls and empty strings become empty fields."""
    writer = (df.repartition(1) if single_file else df).write.partitionBy(*partition_by)
    writer.options(**QUOTE_OPTIONS).csv(
        path,
        header=True,
        emptyValue="",
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
