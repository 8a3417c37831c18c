"""Exact corpus token statistics, computed from a histogram of document lengths in tokens.

The corpus is tokenized once and aggregated to one row per length. Suffix sums over those rows then give totals,
quantiles and the effect of any context limit without rescanning the texts.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from decimal import Decimal

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
)

from spinney.llm.files import read_vocabulary
from spinney.llm.texts import map_texts
from spinney.operators.ordering import with_running_totals

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken's regex engine overflows its stack on about a million consecutive whitespace characters, which a text
# over this limit may contain.
_MAX_REGEX_CHARS = 500_000


def count_tokens(
    spark: SparkSession,
    text_column: str = "text",
    ranks_path: str | None = None,
    pattern: str = SPLIT_PATTERN,
) -> Column:
    """Count the tokens in each full text using a tiktoken rank file. Null or empty texts have 0 tokens.

    Special token names are treated as ordinary text.
    """
    broadcast_vocab = spark.sparkContext.broadcast(
        read_vocabulary(ranks_path, DEFAULT_RANKS_FILE)
    )

    def count_chunk_tokens(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lines = map(bytes.split, broadcast_vocab.value.strip().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoder = tiktoken.Encoding(
            "texts", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

        def count_text_tokens(text: str) -> int:
            if len(text) <= _MAX_REGEX_CHARS:
                return len(encoder.encode_ordinary(text))
            piece_encoder = tiktoken.Encoding(
                "pieces", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
            )
            return sum(
                len(piece_encoder.encode_ordinary(piece[0]))
                for piece in regex.finditer(pattern, text)
            )

        for texts in chunks:
            yield pa.array(map(count_text_tokens, texts.to_pylist()), pa.int64())

    return map_texts(text_column, count_chunk_tokens, "long")


def length_histogram(
    docs: DataFrame,
    text_column: str = "text",
    ranks_path: str | None = None,
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Return one row per distinct document length ``n_tokens``, with its count ``n_docs`` and cumulative totals.

    ``docs_at_least`` and ``tokens_at_least`` are suffix sums over this length and all longer ones, while
    ``total_docs`` and ``total_tokens`` cover the whole corpus. ``previous_length`` is the next shorter length, if
    any, and ``share_at_most`` is the fraction of documents of at most this length. With a context limit of
    ``n_tokens``, ``truncated_docs`` documents are truncated and ``truncated_total`` tokens remain.

    Only the text column is read. Every row is counted, including duplicates, and a null or empty text has length 0.
    """
    counts = (
        docs.select(
            count_tokens(docs.sparkSession, text_column, ranks_path, pattern).alias(
                "n_tokens"
            )
        )
        .groupBy("n_tokens")
        .agg(count("*").alias("docs"), F.sum("n_tokens").alias("tokens"))
    )
    return with_running_totals(
        counts, [], ["n_tokens"], ["docs", "tokens"], lagged=["n_tokens"]
    ).selectExpr(
        "n_tokens",
        "docs AS n_docs",
        "docs_total - docs_so_far + docs AS docs_at_least",
        "tokens_total - tokens_so_far + tokens AS tokens_at_least",
        "docs_total AS total_docs",
        "tokens_total AS total_tokens",
        "n_tokens_before AS previous_length",
        "docs_so_far / docs_total AS share_at_most",
        "docs_total - docs_so_far AS truncated_docs",
        "tokens_so_far + n_tokens * (docs_total - docs_so_far) AS truncated_total",
    )


def quantiles_at_length(quantiles: Sequence[float]) -> Column:
    """Return an array column of the requested quantiles whose value equals the histogram row's length.

    Quantile q is the smallest length whose cumulative fraction of documents is at least q, in exact arithmetic.
    """
    if not all(0 <= quantile <= 1 for quantile in quantiles):
        raise ValueError("quantiles lie between 0 and 1")
    fractions = array(
        *(lit(round(Decimal(str(quantile)), 15)) for quantile in quantiles)
    )
    n_shorter_docs = col("total_docs") - col("docs_at_least")

    def is_in_bin(fraction: Column) -> Column:
        return greatest(ceil(fraction * col("total_docs")), lit(1)).between(
            n_shorter_docs + 1, n_shorter_docs + col("n_docs")
        )

    return F.filter(fractions.cast("array<decimal(16, 15)>"), is_in_bin).cast(
        "array<double>"
    )


def length_quantiles(histogram: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return one row per ``quantile`` with its document length ``n_tokens``."""
    return histogram.select(
        explode(quantiles_at_length(quantiles)).alias("quantile"), "n_tokens"
    )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return the number of truncated documents, lost tokens and remaining tokens for each ``context_limit``."""
    if any(limit < 0 for limit in limits):
        raise ValueError("a context limit cannot be negative")

    def is_in_bin(limit: Column) -> Column:
        within_upper_bound = (limit <= col("n_tokens")) | (col("truncated_docs") == 0)
        return within_upper_bound & (limit > coalesce("previous_length", lit(-1)))

    context_limit = explode(F.filter(lit(list(limits)).cast("array<long>"), is_in_bin))
    return histogram.withColumn("context_limit", context_limit).selectExpr(
        "context_limit",
        "if(context_limit < n_tokens, docs_at_least, truncated_docs) AS truncated_docs",
        "tokens_at_least - least(context_limit, n_tokens) * docs_at_least AS lost_tokens",
        "total_tokens - lost_tokens AS truncated_total",
    )
