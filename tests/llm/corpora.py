"""Small synthetic corpora and reference implementations shared by the operator tests."""

import random
import re

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
# Column names that the operators use internally, added to test inputs to catch name collisions.
CLASHING_COLUMNS = (
    "id",
    "doc",
    "version",
    "starts",
    "bucket",
    "kept",
    "node",
    "component",
    "count",
    "rows",
    "a",
    "b",
    "group",
    "matches",
    "spans",
    "score",
    "scores",
    "ids",
    "docs",
    "n_tokens",
    "n_words",
    "content",
    "original",
    "odd.name",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two\twords",
    "no\xa0break\x1cor\x85next",
    "é😀 \x00 É",
    "x" * 300,
]


def prose(n_words, seed, vocabulary=50_000):
    rng = random.Random(seed)
    return [_number_to_word(rng.randrange(vocabulary)) for _ in range(n_words)]


def _number_to_word(number):
    return "".join("taeinoshrl"[int(digit)] for digit in str(number))


def text(n_words, seed, vocabulary=50_000):
    return " ".join(prose(n_words, seed, vocabulary))


def documents(spark, rows, partitions=3):
    """Build a repartitioned DataFrame from (doc_id, text) rows, with ``CLASHING_COLUMNS`` appended."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return with_clashing_columns(spark, table, partitions)


def with_clashing_columns(spark, table, partitions=3):
    for name in CLASHING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(partitions)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def split_lowercase_words(text):
    return split_words((text or "").encode().lower().decode())


def shingles(words, width=5):
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def sorted_tuples(rows):
    return sorted((tuple(row) for row in rows), key=repr)
