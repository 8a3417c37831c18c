"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate, mask PII, encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``docs`` requires the
columns ``doc_id`` and ``text``. Every stage except the last preserves its input columns, whatever their names, and
returns an empty result for empty input. Null and duplicate handling depends on each stage's underlying operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from spinney.llm.decontamination import drop_contaminated
from spinney.llm.near_dedup import drop_near_duplicates
from spinney.llm.pii import mask_pii
from spinney.llm.queries import read_corpus_table
from spinney.llm.repetition import drop_repetitive
from spinney.llm.segmentation import encode_pieces
from spinney.storage import unique_folder_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive or too short, including null and empty ones. Ids are ignored."""
    return drop_repetitive(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, and one copy of duplicate rows.

    Documents with no words or a null id are never grouped, so they are retained.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table. Null and empty texts never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in every row and, if the ``n_chars`` column exists, recompute it for non-null texts."""
    masked_df = mask_pii(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute each row's best segmentations, verified by decoding. Null or empty text yields no pieces."""
    return encode_pieces(docs)


PIPELINE_STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", decontaminate),
    ("pii", mask),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet for the next.

    Results go to new subdirectories of ``output_dir``, which defaults to a new directory in shared cluster storage.
    """
    base_dir = output_dir or unique_folder_path(spark, "corpus-pipeline")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
