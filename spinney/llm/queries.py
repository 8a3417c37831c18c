"""Queries that run each corpus operator on a full table and return a compact result to store or compare.

The data directory contains ``documents.parquet`` (doc_id, text), ``pages.parquet`` (page_id, url, html) and
``benchmark.parquet`` (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    length,
    lit,
    sha2,
    size,
    transform,
)

from spinney.llm.decontamination import find_contamination
from spinney.llm.html_extraction import extract_main_text
from spinney.llm.language_model import fit_language_model
from spinney.llm.near_dedup import find_near_duplicates
from spinney.llm.pii import find_pii
from spinney.llm.repetition import compute_repetition_metrics
from spinney.llm.segmentation import encode_pieces
from spinney.llm.substring_dedup import remove_repeated_passages
from spinney.llm.token_counts import length_histogram, quantiles_at_length
from spinney.llm.warc_reader import read_warc
from spinney.llm.warc_writer import write_warc
from spinney.storage import unique_folder_path

REPORTED_PII_KINDS = ("email", "ip", "card", "phone")
REPORTED_QUANTILES = (0, 0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 0.999, 1)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word passages that occurred earlier and return a digest of each document's remaining text."""
    deduplicated = remove_repeated_passages(read_corpus_table(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", length("text").cast("long"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trigram model, holding out one seventh of the documents, and score all documents."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = expr("crc32(string(doc_id)) % 7 <=> 2")
    model = fit_language_model(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in shared storage, read them back and return the record metadata."""
    archive_dir = unique_folder_path(spark, "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_warc(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's repetition metrics and flag whether to keep it."""
    return compute_repetition_metrics(read_corpus_table(spark, data_dir)).drop(
        "passages"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "bigint(size(matches)) AS n_items",
        "coalesce(array_max(matches.containment), 0) AS containment",
        "array_join(matches.item_id, ',', 'null') AS items",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep from each group."""
    return find_near_duplicates(read_corpus_table(spark, data_dir))


def token_length_histogram(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Count documents by token length, with totals, quantiles and the amount retained at each length limit."""
    histogram = length_histogram(
        read_corpus_table(spark, data_dir), ranks_path=ranks_path
    )
    return histogram.withColumn(
        "quantiles", array_join(quantiles_at_length(REPORTED_QUANTILES), ",")
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest for the four most common kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_pii(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in REPORTED_PII_KINDS
        ),
        sha2(format_spans(filter_spans(*REPORTED_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compute the four best segmentations of each document and decode the best one back to text."""
    return encode_pieces(read_corpus_table(spark, data_dir), model_path)
