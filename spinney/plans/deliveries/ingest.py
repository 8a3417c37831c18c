"""Ingest raw CSV lines into typed tables, quarantining and auditing invalid lines."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, isnull, lit, min_by
from pyspark.sql.types import DoubleType

from spinney.jobs import job
from spinney.operators.columns import quoted
from spinney.operators.joins import union_with_source
from spinney.operators.ordering import with_row_number
from spinney.parallel import run_concurrently
from spinney.schemas import LOANS, PLAYS
from spinney.sources import csv_lines
from spinney.sources.csv_files import LOAN_NULL_TOKENS, NULL_TOKENS
from spinney.sources.csv_lines import (
    CsvLayout,
    FieldRule,
    accepted,
    parse_lines,
    rejected,
)
from spinney.sources.csv_types import BOOLEAN_PATTERN, DECIMAL_PATTERN, DIGITS_PATTERN
from spinney.sources.output import OutputWriter
from spinney.sources.tables import read_table
from spinney.storage import checkpoint

SOURCES = ("play_csv", "loan_csv")
_ARRAYS_BY_TYPE = {
    "booleans": "boolean",
    "integers": "bigint",
    "doubles": "double",
    "texts": "string",
}
PLAY_LAYOUT = CsvLayout(
    PLAYS,
    NULL_TOKENS,
    [
        FieldRule("bad_id", ["id"], DIGITS_PATTERN),
        FieldRule("bad_flag", ["shuffle", "target"], BOOLEAN_PATTERN),
    ],
)
_LOAN_NUMERIC_COLUMNS = [
    field.name for field in LOANS if field.dataType == DoubleType()
]
LOAN_LAYOUT = CsvLayout(
    LOANS[1:],
    LOAN_NULL_TOKENS,
    [
        FieldRule(
            "bad_number", _LOAN_NUMERIC_COLUMNS, DECIMAL_PATTERN, allows_null=True
        ),
        FieldRule("bad_label", ["loan_status"], r"\A[01]\z", allows_null=True),
    ],
)


@job
def play_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw CSV lines of labelled plays into a typed table, without deduplicating ids.

    Writes ``plays``, and ``quarantine`` with each rejected line and its rejection reason.
    """
    parsed = checkpoint(
        parse_lines(read_table(spark, data_dir, "play_csv"), PLAY_LAYOUT)
    )
    writer = OutputWriter(spark, output_dir, "play_csv_ingest")
    return writer.tables(
        plays=accepted(parsed).select("record_id", *PLAYS.names),
        quarantine=rejected(parsed),
    )["plays"]


@job
def loan_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw CSV lines of loan applications, which have no id, and assign row numbers in file order.

    Writes ``loans``, and ``quarantine`` with each rejected line and its rejection reason.
    """
    parsed = checkpoint(
        parse_lines(read_table(spark, data_dir, "loan_csv"), LOAN_LAYOUT)
    )
    numbered = with_row_number(
        accepted(parsed), "row_no", ["file_name", "line_no", "record_id"]
    )
    loans = numbered.select("record_id", "row_no", *LOAN_LAYOUT.schema.names)
    return OutputWriter(spark, output_dir, "loan_csv_ingest").tables(
        loans=loans, quarantine=rejected(parsed)
    )["loans"]


@job
def play_csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each play file's lines by validation outcome, and its accepted lines that duplicate an earlier id."""
    lines = read_table(spark, data_dir, "play_csv")
    parsed = checkpoint(
        parse_lines(lines, PLAY_LAYOUT).select("file_name", "record_id", "id", "reason")
    )
    reasons = ["malformed", *(rule.reason for rule in PLAY_LAYOUT.rules)]
    outcome_counts = parsed.groupBy("file_name").agg(
        count("*").alias("data_lines"),
        *(count_if(col("reason") == reason).alias(reason) for reason in reasons),
        count_if(isnull("reason")).alias("accepted"),
    )
    first_seen = (
        accepted(parsed)
        .groupBy("id")
        .agg(min_by("file_name", "record_id").alias("file_name"))
    )
    return (
        lines.select("file_name")
        .distinct()
        .join(outcome_counts, "file_name", "left")
        .join(
            first_seen.groupBy("file_name").agg(count("*").alias("new")),
            "file_name",
            "left",
        )
        .fillna(0)
        .selectExpr("* EXCEPT (new)", "accepted - new AS repeated")
    )


@job
def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all of its lines, to detect schema drift between files."""
    lines = union_with_source(
        {name: read_table(spark, data_dir, name) for name in SOURCES}, "source"
    )
    return csv_lines.infer_types(lines, ["source", "file_name"], NULL_TOKENS)


@job
def csv_inferred_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Load each source's CSV files into one typed table, inferring column names and types from the data.

    Writes ``play_csv`` and ``loan_csv``, each with a ``_quarantine`` table. Returns the rows of both tables in
    a common schema, with values packed into one array column per data type.
    """
    writer = OutputWriter(spark, output_dir, "csv_inferred_load")

    def load_source(source: str) -> DataFrame:
        inferred = csv_lines.load_inferred(
            read_table(spark, data_dir, source), null_tokens
        )
        df = writer.tables(
            **{source: inferred.rows, f"{source}_quarantine": inferred.rejected}
        )[source]
        dtypes = dict(df.dtypes[2:])
        array_columns = (
            array(*(quoted(column) for column in dtypes if dtypes[column] == dtype))
            .cast(f"array<{dtype}>")
            .alias(name)
            for name, dtype in _ARRAYS_BY_TYPE.items()
        )
        return df.select(
            "record_id",
            "row_no",
            lit(inferred.header).cast("array<string>").alias("column_names"),
            lit(list(dtypes.values())).cast("array<string>").alias("column_types"),
            *array_columns,
        )

    return union_with_source(
        dict(
            zip(
                SOURCES,
                run_concurrently(
                    spark, *(partial(load_source, source) for source in SOURCES)
                ),
            )
        ),
        "source",
    )
