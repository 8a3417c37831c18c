"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) for scoring texts by perplexity.

    P(w | h) = (c(h w) - D(c(h w))) / c(h) + (the discounted fraction of c(h)) * P(w | h without its first word)

Each order has three discounts D, for counts of 1, 2 and 3 or more. The recursion ends in a uniform distribution over
the vocabulary plus one unknown word.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import cache, lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from spinney.arrays import (
    flatten_to_numpy,
    argsort_groups,
    build_list_array,
    pack_by_key,
    lengths_to_offsets,
    reduce_segments,
    build_struct_array,
)
from spinney.llm.files import is_local_path, new_file, open_file
from spinney.llm.ngram_counts import count_ngrams
from spinney.llm.ngram_tables import ShardLayout, Shard, NgramTable, extract_ngrams
from spinney.llm.texts import column, map_texts, sanitize_text
from spinney.operators.joins import union_by_name
from spinney.storage import checkpoint, unique_folder_path, list_folder, qualify_path

# Fallback for an order whose counts are too sparse or irregular to estimate discounts from.
DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
# Bytes of input text per shard, and the minimum size at which another part justifies an extra scan.
SHARD_BYTES, PART_BYTES = 4 * 2**20, 128 * 2**20
# Maximum model size that each worker memory-maps in full.
MAX_MMAP_BYTES = 16 * 2**30
_CHUNK_BYTES = 4 * 2**20
_METADATA_FILE = "model.json"
_SCORES_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)
_LOOKUP_REQUEST_SCHEMA = "shard int, group long, table long, keys array<long>"
_LOOKUP_RESPONSE_SCHEMA = "shard int, group long, table long, statistics array<long>"
_TOTAL_COLUMNS = (
    "width",
    "bytes",
    "types",
    "count",
    "occurrences",
    "n1",
    "n2",
    "n3",
    "n4",
)

# Takes (table, shard ids, keys) and returns the table's statistics for each key.
StatisticsFetcher = Callable[[NgramTable, np.ndarray, np.ndarray], np.ndarray]


def fit_language_model(
    docs: DataFrame,
    folder: str | None = None,
    order: int = 3,
    text_column: str = "text",
    max_parts: int = 6,
    part_bytes: int = PART_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> LanguageModel:
    """Fit a model by counting all n-grams, and write it to a new or empty folder accessible to every executor.

    Duplicate rows are all counted. A null or empty text counts as a single end-of-text token. A model fitted on no
    rows assigns probability 1 to every token.

    Args:
        folder: Output folder. Defaults to a new folder under the cluster's shared folder.
        max_parts: Maximum number of parts to split a large corpus into for counting. Each part costs one scan and
            needs only its share of the shuffle space. Does not affect the counts.
    """
    if order < 2:
        raise ValueError("Kneser-Ney smoothing needs an order of 2 or more")
    spark = docs.sparkSession
    texts = docs.select(sanitize_text(text_column).alias("text"))
    folder = qualify_path(spark, folder or unique_folder_path(spark, "language-model"))
    if list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    corpus_bytes = _estimate_corpus_bytes(texts)
    n_parts = min(max_parts, math.ceil(corpus_bytes / part_bytes))
    n_shards = max(
        math.ceil(corpus_bytes / n_parts / shard_bytes),
        spark.sparkContext.defaultParallelism,
    )
    layout = ShardLayout(folder, order, n_parts, n_shards)
    count_ngrams(texts, layout)

    totals = _collect_totals_by_order(spark, layout)
    discounts = [estimate_discounts(row.n1, row.n2, row.n3, row.n4) for row in totals]
    unigrams = totals[0]
    model = LanguageModel(
        layout,
        discounts,
        word_statistics=(
            unigrams["count"],
            unigrams.n1,
            unigrams.n2,
            unigrams.types - unigrams.n1 - unigrams.n2,
        ),
        vocabulary_size=unigrams.types,
        train_tokens=unigrams.occurrences,
        stored_bytes=sum(row.bytes for row in totals),
    )
    with new_file(f"{folder}/{_METADATA_FILE}") as file:
        file.write(json.dumps(asdict(model)).encode())
    return model


def estimate_discounts(*count_of_counts: int) -> tuple[float, ...]:
    """Estimate the discounts for one order from the number of its n-grams with counts 1 to 4."""
    if not all(count_of_counts):
        return DEFAULT_DISCOUNTS
    base = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    discounts = tuple(
        k - (k + 1) * base * count_of_counts[k] / count_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else DEFAULT_DISCOUNTS


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model's metadata, stored apart from its tables. ``word_statistics`` describes the empty context."""

    layout: ShardLayout
    discounts: list[tuple[float, ...]]
    word_statistics: tuple[int, ...]
    vocabulary_size: int
    train_tokens: int
    stored_bytes: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        folder = qualify_path(spark, folder)
        with open_file(f"{folder}/{_METADATA_FILE}") as file:
            metadata = json.loads(file.read())
        return cls(
            **metadata
            | {"layout": ShardLayout(*metadata["layout"])._replace(folder=folder)}
        )

    def score(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        mapped_bytes: int = MAX_MMAP_BYTES,
        max_parts: int = 8,
        part_bytes: int = PART_BYTES,
    ) -> DataFrame:
        """Return each row's id, the log10 probability ``score`` of its full text, and its ``perplexity``.

        ``n_tokens`` counts the words plus the end-of-text token, so it is 1 for a null or empty text. ``n_known``
        counts the tokens seen in training, and ``base_score`` is a baseline score from an add-one unigram model.
        Null ids, duplicate ids and duplicate rows are preserved.

        A local model of up to ``mapped_bytes`` is memory-mapped by each worker, which avoids a shuffle. For a larger
        model, or one in remote storage, lookups are shuffled by shard and each task opens one shard at a time. The
        texts are then scored in up to ``max_parts`` parts, each releasing its shuffle files before the next starts.
        """
        texts = docs.select(
            column(id_column).alias("id"), sanitize_text(text_column).alias("text")
        )
        if self.stored_bytes <= mapped_bytes and is_local_path(self.layout.folder):
            scored = texts.withColumn(
                "scores",
                map_texts("text", self._score_mapped, _SCORES_SCHEMA, _CHUNK_BYTES),
            )
        else:
            scored = self._score_in_parts(texts, max_parts, part_bytes)
        return scored.select(col("id").alias(id_column), "scores.*")

    def _scores(self, fetch: StatisticsFetcher, texts: pa.Array) -> pa.Array:
        ngrams, offsets = extract_ngrams(texts, self.layout.order)

        def get_stats(table: NgramTable) -> np.ndarray:
            return fetch(table, *self.layout.address(table, ngrams))

        unigram_stats = get_stats(NgramTable(1, False))
        uniform_prob = 1 / (self.vocabulary_size + 1)
        probs = _interpolate(
            unigram_stats[:, 0],
            np.array([self.word_statistics]),
            self.discounts[0],
            uniform_prob,
        )
        for width, discounts in enumerate(self.discounts[1:], start=2):
            ngram_stats = get_stats(NgramTable(width, False))
            context_stats = get_stats(NgramTable(width - 1, True))
            probs = _interpolate(ngram_stats[:, 0], context_stats, discounts, probs)

        add_one_probs = (unigram_stats[:, -1] + 1) / (
            self.train_tokens + self.vocabulary_size + 1
        )
        n_tokens = np.diff(offsets)
        score = reduce_segments(np.add, np.log10(probs), offsets)
        return build_struct_array(
            n_tokens=n_tokens,
            n_known=reduce_segments(np.add, unigram_stats[:, -1] > 0, offsets),
            base_score=reduce_segments(np.add, np.log10(add_one_probs), offsets),
            score=score,
            perplexity=10 ** (-score / n_tokens),
        )

    def _score_mapped(self, chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        open_shard = cache(Shard.open)

        def fetch(
            table: NgramTable, shards: np.ndarray, keys: np.ndarray
        ) -> np.ndarray:
            # Unigrams repeat often, so deduplicate them before the lookup.
            codes = (
                pa.array(keys).dictionary_encode().indices.to_numpy()
                if table.width == 1
                else np.arange(len(keys))
            )
            lookup_indices = np.empty(codes.max() + 1, np.intp)
            lookup_indices[codes] = np.arange(len(keys))
            order, unique_shards, offsets = argsort_groups(shards.take(lookup_indices))
            keys_by_shard = np.split(
                keys.take(lookup_indices.take(order)), offsets[1:-1]
            )
            results = [
                open_shard(self.layout.location(table, shard)).look_up(shard_keys)
                for shard, shard_keys in zip(unique_shards, keys_by_shard)
            ]
            inverse_order = np.empty_like(order)
            inverse_order[order] = np.arange(len(order))
            return np.concatenate(results).take(inverse_order.take(codes), axis=0)

        return map(partial(self._scores, fetch), chunks)

    def _score_in_parts(
        self, texts: DataFrame, max_parts: int, part_bytes: int
    ) -> DataFrame:
        corpus_bytes = _estimate_corpus_bytes(texts)
        n_parts = min(max_parts, math.ceil(corpus_bytes / part_bytes))
        n_groups = n_parts * math.ceil(corpus_bytes / n_parts / _CHUNK_BYTES)
        grouped = texts.withColumn("group", pmod(xxhash64("id", "text"), lit(n_groups)))
        parts = (
            grouped.filter(col("group") % n_parts == part) for part in range(n_parts)
        )
        return union_by_name(
            [
                checkpoint(self._score_at_shards(part), release_shuffles=True)
                for part in parts
            ]
        )

    def _score_at_shards(self, grouped: DataFrame) -> DataFrame:
        """Score each group of texts by shuffling lookup requests for its distinct keys to the shards.

        Responses omit the keys, since each group can recompute the order in which it requested them.
        """
        layout = self.layout

        def build_requests(rows: pa.Table) -> pa.Table:
            ngrams = extract_ngrams(rows["text"].combine_chunks(), layout.order)[0]
            requests = []
            for table_index, table in enumerate(layout.tables):
                shards, keys, _ = _deduplicate_lookup_keys(
                    *layout.address(table, ngrams)
                )
                requests.append(
                    pack_by_key(
                        "shard",
                        shards,
                        {"group": rows["group"][0], "table": table_index},
                        keys=keys,
                    )
                )
            return pa.Table.from_batches(requests)

        def serve_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            open_shard = lru_cache(maxsize=1)(Shard.open)
            for requests in batches:
                results = []
                for table_index, shard, keys in zip(
                    requests["table"].tolist(),
                    requests["shard"].tolist(),
                    requests["keys"],
                ):
                    location = layout.location(layout.tables[table_index], shard)
                    results.append(
                        open_shard(location)
                        .look_up(keys.values.to_numpy().view(np.uint64))
                        .ravel()
                    )
                offsets = lengths_to_offsets([len(values) for values in results])
                statistics = build_list_array(offsets, np.concatenate(results))
                yield requests.drop_columns("keys").append_column(
                    "statistics", statistics
                )

        def score_group(rows: pa.Table, responses: pa.Table) -> pa.Table:
            def fetch(
                table: NgramTable, shards: np.ndarray, keys: np.ndarray
            ) -> np.ndarray:
                results = responses.filter(
                    pc.field("table") == layout.tables.index(table)
                ).sort_by("shard")
                shards, _, inverse = _deduplicate_lookup_keys(shards, keys)
                positions = np.empty(len(shards), np.intp)
                positions[argsort_groups(shards)[0]] = np.arange(len(shards))
                return (
                    flatten_to_numpy(results["statistics"])
                    .reshape(len(shards), -1)
                    .take(positions[inverse], axis=0)
                )

            return pa.table(
                {
                    "id": rows["id"],
                    "scores": self._scores(fetch, rows["text"].combine_chunks()),
                }
            )

        requests = (
            grouped.select("group", "text")
            .groupBy("group")
            .applyInArrow(build_requests, _LOOKUP_REQUEST_SCHEMA)
        )
        requests_by_shard = requests.repartition("table", "shard").sortWithinPartitions(
            "table", "shard"
        )
        responses = requests_by_shard.mapInArrow(
            serve_requests, _LOOKUP_RESPONSE_SCHEMA
        )
        schema = f"id {grouped.schema['id'].dataType.simpleString()}, scores struct<{_SCORES_SCHEMA}>"
        return (
            grouped.groupBy("group")
            .cogroup(responses.groupBy("group"))
            .applyInArrow(score_group, schema)
        )


def _deduplicate_lookup_keys(
    shards: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shard of each unique key, the sorted unique keys, and each input key's index among them."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    key_shards = np.zeros(len(unique_keys), shards.dtype)
    np.maximum.at(key_shards, inverse, shards)
    return key_shards, unique_keys, inverse


def _interpolate(
    counts: np.ndarray,
    context_stats: np.ndarray,
    discounts: tuple[float, ...],
    lower_order_probs: np.ndarray | float,
) -> np.ndarray:
    """Apply one step of the Kneser-Ney recursion. Unseen contexts back off entirely to the lower order."""
    total = context_stats[:, 0]
    backoff_mass = sum(
        context_stats[:, k] * discount for k, discount in enumerate(discounts, start=1)
    )
    discounted_counts = counts - np.array([0, *discounts]).take(counts, mode="clip")
    return np.where(
        total > 0,
        (discounted_counts + backoff_mass * lower_order_probs) / np.maximum(total, 1),
        lower_order_probs,
    )


def _estimate_corpus_bytes(texts: DataFrame) -> int:
    return texts.select(F.sum(octet_length("text") + 2)).first()[0] or 1


def _collect_totals_by_order(spark: SparkSession, layout: ShardLayout) -> list:
    """Return one row of ``_TOTAL_COLUMNS`` per n-gram order, summed over its stored shards."""

    def summarize_shard(table: NgramTable, shard_id: int) -> dict:
        shard = Shard.open(layout.location(table, shard_id))
        totals = [table.width, sum(values.nbytes for values in shard)]
        if not table.is_context:
            code_freqs = np.bincount(shard.codes, minlength=len(shard.statistics))
            counts = shard.statistics[:, 0]
            totals += [
                code_freqs.sum(),
                code_freqs @ counts,
                code_freqs @ shard.statistics[:, -1],
            ]
            totals += [code_freqs[counts == k].sum() for k in (1, 2, 3, 4)]
        return dict(zip(_TOTAL_COLUMNS, totals))

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].tolist()
        ):
            rows = [
                summarize_shard(table, shard_id)
                for table in layout.tables
                if shard_id < layout.shard_count(table)
            ]
            yield pa.RecordBatch.from_pylist(
                rows, pa.schema(dict.fromkeys(_TOTAL_COLUMNS, pa.int64()))
            )

    schema = ", ".join(f"{name} long" for name in _TOTAL_COLUMNS)
    shard_totals = spark.range(layout.parts * layout.shards).mapInArrow(
        summarize_partition, schema
    )
    return sorted(
        shard_totals.groupBy("width")
        .agg(*(F.sum(name).alias(name) for name in _TOTAL_COLUMNS[1:]))
        .collect()
    )
