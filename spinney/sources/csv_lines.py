"""Parse raw CSV lines into typed rows. Lines are parsed independently, so a malformed line cannot corrupt others."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    expr,
    from_csv,
    get,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from spinney.operators.columns import deduplicate_column_names, quoted
from spinney.operators.ordering import with_row_number
from spinney.sources.csv_files import QUOTE_OPTIONS, nullify_tokens
from spinney.sources.csv_types import narrowest_type
from spinney.storage import checkpoint

HEADER_LINE_NO = 1
# Matches one RFC 4180 field. Spark's parser tolerates stray and unclosed quotes, so lines are validated first.
_FIELD_PATTERN = r'(?>"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


@dataclass(frozen=True)
class FieldRule:
    """Validation rule that rejects a line with ``reason`` unless ``fields`` match ``pattern`` and can be cast."""

    reason: str
    fields: Sequence[str]
    pattern: str
    allows_null: bool = False


@dataclass(frozen=True)
class CsvLayout:
    """The schema (in field order), null tokens and validation rules (in evaluation order) of a CSV file."""

    schema: StructType
    null_tokens: Sequence[str]
    rules: Sequence[FieldRule]


def parse_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse non-header lines into typed columns. Rejected rows get a ``reason`` and retain the raw ``line``."""
    raw_cols = {name: f"_text_{i}" for i, name in enumerate(layout.schema.names)}
    patterns = {name: rule.pattern for rule in layout.rules for name in rule.fields}

    def build_cast_sql(field: StructField) -> str:
        source = raw_cols[field.name]
        validated = (
            f"if({source} RLIKE r'{patterns[field.name]}', {source}, NULL)"
            if field.name in patterns
            else source
        )
        return f"try_cast({validated} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"

    def build_violation_sql(rule: FieldRule, field: StructField) -> str:
        name = quoted(field.name)
        expects_value = (
            f"{raw_cols[field.name]} IS NOT NULL" if rule.allows_null else "true"
        )
        overflowed = (
            f"abs({name}) = double('Infinity')"
            if field.dataType == DoubleType()
            else "false"
        )
        return f"{name} IS NULL AND {expects_value} OR {overflowed}"

    reason = when(isnull("_record"), "malformed")
    for rule in layout.rules:
        reason = reason.when(
            expr(
                " OR ".join(
                    build_violation_sql(rule, layout.schema[name])
                    for name in rule.fields
                )
            ),
            rule.reason,
        )

    # Prepend an empty field, since the parser would otherwise strip a leading byte order mark.
    raw_schema = ", ".join(
        f"{name} string" for name in ["_padding", *raw_cols.values()]
    )
    record = when(
        _is_valid_record(len(raw_cols)),
        from_csv(concat(lit(","), "line"), raw_schema, QUOTE_OPTIONS),
    )
    nullify_exprs = (
        f"if(array_contains(_nulls, _record.{name}), NULL, _record.{name}) AS {name}"
        for name in raw_cols.values()
    )
    return (
        lines.filter(col("line_no") != HEADER_LINE_NO)
        .withColumns({"_record": record, "_nulls": lit(["", *layout.null_tokens])})
        .selectExpr("*", *nullify_exprs)
        .selectExpr("*", *map(build_cast_sql, layout.schema))
        .withColumn("reason", reason)
        .withColumn("line", expr("if(reason IS NULL, NULL, line)"))
        .drop("_record", "_nulls", *raw_cols.values())
    )


def accepted(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NULL").drop("reason", "line")


def rejected(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NOT NULL").select(
        "record_id", "file_name", "line_no", "reason", "line"
    )


def infer_types(
    lines: DataFrame, file_keys: Sequence[str], null_tokens: Sequence[str]
) -> DataFrame:
    """Return the narrowest type and the non-null and null counts for each header field of each file.

    Fields are aggregated by file and field count before joining to the header, so a large file is
    distributed across all tasks. Malformed lines and lines whose field count differs from the header's are ignored.
    """
    fields_df = (
        lines.filter(_is_valid_record())
        .select(*file_keys, "line_no", _split_record().alias("fields"))
        .selectExpr("*", "size(fields) AS width")
        .selectExpr("* EXCEPT (fields)", "posexplode_outer(fields) AS (position, text)")
    )
    join_keys = [*file_keys, "width", "position"]
    text = col("text")
    is_header = col("line_no") == HEADER_LINE_NO
    value = nullify_tokens(text, null_tokens)
    counts = [count(value).alias("n_values"), count_if(value.isNull()).alias("n_null")]
    stats_df = (
        fields_df.filter(~is_header)
        .groupBy(*join_keys)
        .agg(narrowest_type(value, "empty").alias("inferred_type"), *counts)
    )
    default_stats = {"inferred_type": "empty", "n_values": 0, "n_null": 0}
    return (
        fields_df.filter(is_header)
        .distinct()
        .join(stats_df, join_keys, "left")
        .fillna(default_stats)
        .selectExpr(
            *file_keys,
            "position + 1 AS field_no",
            "if(text = '', 'id', text) AS column_name",
            *default_stats,
        )
    )


@dataclass(frozen=True)
class InferredTable:
    """A CSV table loaded with an inferred schema.

    ``rows`` has ``record_id``, ``row_no`` and one column per ``header`` field. Duplicate column names are numbered.
    """

    header: list[str]
    rows: DataFrame
    rejected: DataFrame


def load_inferred(lines: DataFrame, null_tokens: Sequence[str]) -> InferredTable:
    """Load all files into one table, taking column names from the earliest header and inferring types from the data.

    Invalid lines are rejected as 'malformed' or 'wrong_width'. Header lines and repeats of the earliest header
    are skipped. The remaining rows are numbered in file name and line order.
    """
    is_header = col("line_no") == HEADER_LINE_NO
    header_row = (
        lines.filter(is_header)
        .orderBy("record_id")
        .select("line", _split_record())
        .first()
    )
    header_line, header = header_row or (None, [])
    fields = when(
        _is_valid_record(),
        transform(_split_record(), lambda text: nullify_tokens(text, null_tokens)),
    )
    reason = when(isnull("fields"), "malformed").when(
        size("fields") != len(header), "wrong_width"
    )
    validated_df = lines.withColumn("fields", fields).withColumn("reason", reason)
    is_data = ~is_header & ~col("line").eqNullSafe(header_line)
    parsed_df = checkpoint(
        validated_df.withColumns(
            {"is_data": is_data, "line": expr("if(reason IS NULL, NULL, line)")}
        )
    )

    valid_df = accepted(parsed_df).filter("is_data")
    values = [get("fields", i) for i in range(len(header))]
    header = [name or "id" for name in header]
    types = valid_df.select(*map(narrowest_type, values)).first() if header else []
    names = deduplicate_column_names(header, taken=["record_id", "row_no"])
    typed_cols = (
        value.cast(data_type).alias(name)
        for value, data_type, name in zip(values, types, names)
    )
    df = with_row_number(
        valid_df, "row_no", ["file_name", "line_no", "record_id"]
    ).select("record_id", "row_no", *typed_cols)
    return InferredTable(header, df, rejected(parsed_df))


def _is_valid_record(num_fields: int | None = None) -> Column:
    quantifier = "*+" if num_fields is None else f"{{{num_fields - 1}}}"
    return col("line").rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){quantifier}\z")


def _split_record() -> Column:
    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    return transform(
        regexp_extract_all(concat("line", lit(",")), lit(f"({_FIELD_PATTERN}),")),
        unquote,
    )
