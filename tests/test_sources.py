import csv
import random
import re
from datetime import UTC, datetime

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, StructType

from spinney.formula import ModelFormula
from spinney.operators.columns import create_literal_table
from spinney.plans.deliveries import ingest
from spinney.plans.loans.reports import loan_numeric_summary
from spinney.schemas import CSV_LINES
from spinney.sources.csv_files import NULL_TOKENS, read_csv, read_lines, write_csv
from spinney.sources.csv_lines import CsvLayout, parse_lines
from spinney.sources.merge_table import MergeTable
from spinney.sources.output import OutputWriter
from spinney.sources.tables import enforce_schema, join_features_and_labels
from tests.helpers import (
    assert_same_rows,
    collect_records,
    copy_tables,
    read_pandas_table,
    records,
)


def make_csv_edge_case_rows(n):
    """Generate rows of random strings built from the characters most likely to break a CSV parser."""
    rng = random.Random(1)
    tokens = [
        "a",
        '"',
        ",",
        " ",
        "\\",
        "#",
        "\t",
        "é",
        "\0",
        "\ufeff",
        "'",
        "\u2028",
        "NA",
        "\r",
        "\n",
        "\r\n",
    ]
    return [
        (row_id, *("".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(3)))
        for row_id in range(n)
    ]


def test_write_csv_round_trips_through_spark_and_csv_module(spark, tmp_path):
    rows = make_csv_edge_case_rows(5_000)
    df = create_literal_table(spark, rows, "id long, a string, b string, c string")
    write_csv(df, str(tmp_path / "out"))
    actual = sorted(read_csv(spark, str(tmp_path / "out"), df.schema).collect())
    assert actual == [
        (row_id, *(value or None for value in values)) for row_id, *values in rows
    ]

    parsed_rows = []
    for path in (tmp_path / "out").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *data_rows = csv.reader(file, strict=True)
        assert header == df.columns
        parsed_rows += [(int(row_id), *values) for row_id, *values in data_rows]
    assert sorted(parsed_rows) == rows


def test_parse_lines_preserves_fields_of_well_formed_lines(spark):
    rng, lines, expected = random.Random(2), [], []
    for row_id, *values in make_csv_edge_case_rows(5_000):
        values = [value.replace("\r", "").replace("\n", "") for value in values]
        quoted = [
            (
                '"' + value.replace('"', '""') + '"'
                if set(value) & set('",') or rng.random() < 0.3
                else value
            )
            for value in values
        ]
        lines.append((row_id + 2, ",".join(quoted)))
        expected.append((row_id + 2, *(value or None for value in values), None))
    layout = CsvLayout(
        StructType([StructField(name, StringType()) for name in "abc"]), [], []
    )
    actual = sorted(
        parse_lines(
            create_literal_table(spark, lines, "line_no int, line string"), layout
        )
        .drop("line")
        .collect()
    )
    assert actual == expected


def test_read_csv_accepts_blank_id_header_and_ignores_header_case(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b',name,TARGET\r\n4,"x, ""y""",True\r\n5,NA,false\r\n'
    )
    schema = StructType.fromDDL("id long, target boolean, name string")
    assert read_csv(spark, str(tmp_path), schema, NULL_TOKENS).collect() == [
        (4, True, 'x, "y"'),
        (5, False, None),
    ]
    assert read_csv(spark, str(tmp_path)).dtypes == [
        ("id", "bigint"),
        ("name", "string"),
        ("TARGET", "boolean"),
    ]
    with pytest.raises(ValueError, match="absent columns.*age"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("id long, age int"))
    with pytest.raises(PySparkException, match="name is no int"):
        read_csv(
            spark, str(tmp_path), StructType.fromDDL("id long, name int")
        ).collect()


@pytest.mark.parametrize("first", ["id", ""])
def test_read_csv_rejects_mismatched_headers(spark, tmp_path, first):
    (tmp_path / "a.csv").write_text(f"{first},x,y\n1,2,3\n")
    (tmp_path / "b.csv").write_text(f"{first},y,x\n4,5,6\n")
    with pytest.raises(Exception, match="header"):
        read_csv(
            spark, str(tmp_path), StructType.fromDDL("id long, x int, y int")
        ).collect()


def test_null_tokens_and_ids_apply_before_schema_inference(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y.z,w\n2.5,NA,NA\nNA,9223372036854775808,\n")
    df = read_csv(spark, str(tmp_path), null_tokens=["NA"], add_ids=True)
    assert df.dtypes == [
        ("id", "bigint"),
        ("x", "double"),
        ("y.z", "double"),
        ("w", "string"),
    ]
    assert sorted(df.collect()) == [(1, 2.5, None, None), (2, None, 2.0**63, None)]


def test_read_csv_splits_file_into_partitions_unless_multiline(spark, tmp_path):
    session = spark.newSession()
    content = "id,x\n" + "".join(f'{row_id},"a, ""b"""\n' for row_id in range(3_000))
    session.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    for extra_row, n_rows, is_split in [
        ("", 3_000, True),
        ('3000,"two\nlines"\n', 3_001, False),
    ]:
        (tmp_path / "a.csv").write_text(content + extra_row)
        df = read_csv(session, str(tmp_path), StructType.fromDDL("id long, x string"))
        assert (len(df.collect()), df.rdd.getNumPartitions() > 5) == (n_rows, is_split)


def test_csv_inferred_load_infers_schema_and_quarantines_malformed_lines(
    spark, tiny_dir, tmp_path
):
    # The malformed lines are synthetic test data.
    files = {
        "b": [
            ",X,x,row_no,note",
            '1,TRUE,1e3,"NA","a,""b"""',
            ",X,x,row_no,note",
            '2,"open',
            "3,short",
        ],
        "a": ["other,names,do,not,count", "+4,false,2,, 7", "+4,false,2,, 7"],
    }
    lines = [
        (name, line_no, line)
        for name, content in files.items()
        for line_no, line in enumerate(content, 1)
    ]
    line_records = [
        dict(zip(CSV_LINES.names, (record_id, *line)))
        for record_id, line in enumerate(lines)
    ]
    data_dir = copy_tables(
        tiny_dir,
        tmp_path / "in",
        play_csv=lambda rows: line_records,
        loan_csv=lambda rows: [],
    )
    expected_schema = ["id", "X", "x", "row_no", "note"], [
        "bigint",
        "boolean",
        "double",
        "string",
        "string",
    ]
    for _ in range(2):
        assert sorted(
            ingest.csv_inferred_load(spark, data_dir, tmp_path).collect()
        ) == [
            (
                "play_csv",
                1,
                3,
                *expected_schema,
                [True],
                [1],
                [1000.0],
                [None, 'a,"b"'],
            ),
            ("play_csv", 6, 1, *expected_schema, [False], [4], [2.0], [None, " 7"]),
            ("play_csv", 7, 2, *expected_schema, [False], [4], [2.0], [None, " 7"]),
        ]
    assert spark.read.parquet(f"{tmp_path}/play_csv").columns[2:] == [
        "id",
        "X",
        "x_2",
        "row_no_2",
        "note",
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/play_csv_quarantine").select(
        "record_id", "reason"
    )
    assert sorted(quarantine_df.collect()) == [(3, "malformed"), (4, "wrong_width")]


def test_csv_inferred_load_of_plays_matches_csv_module(spark, small_dir):
    lines = sorted(
        records(small_dir, "play_csv"),
        key=lambda line: (line["file_name"], line["line_no"]),
    )
    header = min(
        (line["record_id"], line["line"]) for line in lines if line["line_no"] == 1
    )[1]
    field = r'(?:"(?:[^"]|"")*"|[^",]*)'
    expected = [
        (
            line["record_id"],
            [
                None if text in ("", *NULL_TOKENS) else text
                for text in next(csv.reader([line["line"]]))
            ],
        )
        for line in lines
        if line["line_no"] > 1
        and line["line"] != header
        and re.fullmatch(f"{field}(?:,{field}){{12}}", line["line"])
    ]
    actual = (
        ingest.csv_inferred_load(spark, small_dir)
        .where("source = 'play_csv'")
        .sort("row_no")
        .collect()
    )
    assert actual[-1].column_types == ["string"] * 12 + ["boolean"] and actual[
        -1
    ].row_no == len(expected)
    assert [(row.record_id, row.texts, *row.booleans) for row in actual] == [
        (record_id, texts, label and label.lower() == "true")
        for record_id, (*texts, label) in expected
    ]


def test_generated_ids_follow_file_order(spark, tmp_path):
    (tmp_path / "b.csv").write_text(
        "x\n" + "".join(f"{value}\n" for value in range(3, 3_000))
    )
    (tmp_path / "a.csv").write_text("x\n1\n2\n")
    with pytest.raises(ValueError, match="absent columns.*id"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("id long, x long"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        df = read_csv(
            spark,
            str(tmp_path),
            StructType.fromDDL("id long, x long"),
            multi_line=False,
            add_ids=True,
        )
        lines_df = (
            read_lines(spark, str(tmp_path))
            .sort("record_id")
            .select("record_id", "line_no", "line")
        )
        assert sorted(df.collect()) == [(value, value) for value in range(1, 3_000)]
        expected = [
            (1, 1, "x"),
            (2, 2, "1"),
            (3, 3, "2"),
            (4, 1, "x"),
            *((value + 2, value - 1, str(value)) for value in range(3, 3_000)),
        ]
        assert lines_df.collect() == expected
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    "job, source",
    [(ingest.play_csv_ingest, "play_csv"), (ingest.loan_csv_ingest, "loan_csv")],
)
def test_ingest_is_idempotent_and_accepts_or_quarantines_each_line_once(
    spark, odd_dir, tmp_path, job, source
):
    first_run = collect_records(job(spark, odd_dir, tmp_path).sort("record_id"))
    assert collect_records(job(spark, odd_dir, tmp_path).sort("record_id")) == first_run
    lines_pdf = read_pandas_table(odd_dir, source)
    quarantine_pdf = pd.read_parquet(tmp_path / "quarantine")
    actual_ids = sorted(
        [*quarantine_pdf.record_id, *(row["record_id"] for row in first_run)]
    )
    assert actual_ids == sorted(lines_pdf.record_id[lines_pdf.line_no > 1])
    assert quarantine_pdf.reason.nunique() == 3


def test_jobs_fall_back_to_raw_csv_when_table_is_missing(spark, tiny_dir, tmp_path):
    (tmp_path / "loan_csv.csv").mkdir()
    for file_name, lines_pdf in (
        read_pandas_table(tiny_dir, "loan_csv")
        .sort_values("line_no")
        .groupby("file_name")
    ):
        (tmp_path / "loan_csv.csv" / file_name).write_text(
            "\n".join(lines_pdf.line) + "\n", encoding="utf-8"
        )
    csv_df, table_df = (
        ingest.loan_csv_ingest(spark, data_dir) for data_dir in (tmp_path, tiny_dir)
    )
    assert_same_rows(
        collect_records(csv_df.drop("record_id")),
        collect_records(table_df.drop("record_id")),
    )

    loans_pdf = (
        read_pandas_table(tiny_dir, "loans")
        .drop(columns="loan_id")
        .astype({"loan_status": "Int64"})
    )
    loans_pdf.to_csv(tmp_path / "loans.csv", index=False, na_rep="NA")
    assert_same_rows(
        *(
            collect_records(loan_numeric_summary(spark, data_dir))
            for data_dir in (tmp_path, tiny_dir)
        )
    )


def test_enforce_schema_casts_compatible_types_and_rejects_others(spark):
    df = spark.createDataFrame(
        [(1, "a", datetime(2024, 1, 31, 23, tzinfo=UTC))],
        "n int, s string, t timestamp",
    )
    actual = enforce_schema(
        df, StructType.fromDDL("n double, t timestamp_ntz")
    ).collect()
    assert actual == [(1.0, "a", datetime(2024, 1, 31, 23))]
    with pytest.raises(TypeError, match="column s is string"):
        enforce_schema(df, StructType.fromDDL("s double"))


def test_join_features_and_labels_requires_numeric_features_and_binary_labels(spark):
    features_df = spark.range(3).selectExpr("id", "1.0D AS x", "'a' AS s")
    labels_df = spark.range(3).selectExpr("id", "int(id) AS y")
    with pytest.raises(TypeError, match="numeric"):
        join_features_and_labels(
            features_df, labels_df, ModelFormula("id", ("s",), "y")
        )
    with pytest.raises(PySparkException, match="must be 0 or 1, not 2"):
        join_features_and_labels(
            features_df, labels_df, ModelFormula("id", ("x",), "y")
        ).collect()


def test_output_writer_does_not_overwrite_directory_with_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "mine.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        OutputWriter(spark, tmp_path, "test").table("notes", spark.range(1))
    assert (tmp_path / "notes" / "mine.txt").read_text() == "keep"


def test_rerun_overwrites_output_and_archives_previous_version_even_on_failure(
    spark, tmp_path
):
    writer = OutputWriter(spark, tmp_path, "test")
    assert [writer.table("daily/ids", spark.range(n)).count() for n in (1, 2)] == [1, 2]
    with pytest.raises(Exception, match="stopped"):
        writer.table(
            "daily/ids",
            spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) AS id"),
        )
    assert [
        len(pd.read_parquet(path))
        for path in sorted(tmp_path.glob("_earlier/daily/ids/*"))
    ] == [1, 2]
    assert writer.table("daily/ids", spark.range(3)).count() == 3


@pytest.mark.parametrize("max_changes", [0, 2, 16])
def test_merge_table_applies_each_batch_once_and_recovers_from_failed_merge(
    spark, tmp_path, max_changes
):
    counts = MergeTable(
        spark,
        str(tmp_path),
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        max_changes,
    )
    for batch_id in (1, 2, 3, 2, 4, 1):
        counts.merge(batch_id, spark.range(batch_id).withColumn("n", lit(1)))
    with pytest.raises(Exception, match="stopped"):
        counts.merge(
            "late-one",
            spark.range(9).selectExpr(
                "id", "if(id = 8, raise_error('stopped'), 1) AS n"
            ),
        )
    assert dict(counts.read().collect()) == {0: 4, 1: 3, 2: 2, 3: 1}
    assert counts.merge("late-one", spark.range(3, 5).withColumn("n", lit(10)))
    assert dict(counts.read().collect()) == {0: 4, 1: 3, 2: 2, 3: 11, 4: 10}
