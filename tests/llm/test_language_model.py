import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from spinney.arrays import mix64
from spinney.llm.language_model import (
    DEFAULT_DISCOUNTS,
    LanguageModel,
    estimate_discounts,
    fit_language_model,
)
from spinney.llm.ngram_tables import Shard
from spinney.llm.queries import language_model_scores
from tests.helpers import assert_same_rows, collect_records, get_executed_plan, records
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, split_lowercase_words, text

START, END = " start", " end"


class ReferenceModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for content in texts for ngram in self.ngrams(content))
        }
        self.words = Counter(ngram[-1] for ngram in self.counts[order].elements())
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.total = defaultdict(int)
        self.freed = defaultdict(float)
        self.kept = {}
        for counts in self.counts.values():
            count_of_counts = Counter(counts.values())
            discounts = estimate_discounts(*(count_of_counts[k] for k in (1, 2, 3, 4)))
            for ngram, count in counts.items():
                self.total[ngram[:-1]] += count
                self.freed[ngram[:-1]] += discounts[min(count, 3) - 1]
                self.kept[ngram] = count - discounts[min(count, 3) - 1]
        self.add_one_total = self.words.total() + len(self.words) + 1

    def ngrams(self, content):
        tokens = [START] * (self.order - 1) + split_lowercase_words(content) + [END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        backoff_prob = self.probability(ngram[1:])
        total = self.total.get(ngram[:-1])
        return (
            (self.kept.get(ngram, 0) + self.freed[ngram[:-1]] * backoff_prob) / total
            if total
            else backoff_prob
        )

    def scores(self, doc_id, content):
        ngrams = self.ngrams(content)
        score = math.fsum(math.log10(self.probability(ngram)) for ngram in ngrams)
        return {
            "doc_id": doc_id,
            "n_tokens": len(ngrams),
            "n_known": sum(ngram[-1] in self.words for ngram in ngrams),
            "base_score": math.fsum(
                math.log10((self.words[ngram[-1]] + 1) / self.add_one_total)
                for ngram in ngrams
            ),
            "score": score,
            "perplexity": 10 ** (-score / len(ngrams)),
        }


def test_discounts_match_hand_computed_values():
    assert estimate_discounts(8, 4, 2, 1) == pytest.approx((0.5, 1.25, 2.0))
    assert (
        estimate_discounts(8, 0, 2, 1)
        == estimate_discounts(100, 1, 50, 1)
        == DEFAULT_DISCOUNTS
    )


def test_reference_probabilities_sum_to_one_in_every_context():
    model = ReferenceModel([text(300, seed, vocabulary=12) for seed in range(3)], 3)
    for context in [(START, START), ("t", "a"), ("unseen", "a"), ("unseen", "unseen")]:
        assert sum(
            model.probability((*context, word)) for word in [*model.words, "unseen"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("size", [0, 1, 9, 50_000])
def test_shard_lookup_returns_stored_values_and_zeros_for_missing_keys(tmp_path, size):
    keys = np.sort(mix64(np.arange(size)))
    statistics = np.arange(1, 2 * size + 1).reshape(size, 2) % 1_001
    Shard.write(f"{tmp_path}/shard", keys, statistics)
    shard = Shard.open(f"{tmp_path}/shard")
    assert np.array_equal(shard.look_up(keys), statistics)
    assert not shard.look_up(mix64(np.arange(size, size + 50_000))).any()


@pytest.mark.parametrize(("order", "parts"), [(2, 1), (3, 2), (5, 1)])
def test_both_scoring_strategies_match_reference_model(spark, tmp_path, order, parts):
    train_texts = [
        *(text(400, seed, vocabulary=5 + seed**2) for seed in range(20)),
        *EDGE_CASE_TEXTS,
        *["Of THE " * 50] * 9,
    ]
    rows = [
        *enumerate(train_texts),
        (None, "t a unseen e"),
        (3, train_texts[3]),
        (3, text(60_000, 99, vocabulary=600)),
    ]
    train_df = documents(spark, enumerate(train_texts))
    fit_language_model(
        train_df,
        f"{tmp_path}/model",
        order,
        max_parts=parts,
        part_bytes=1,
        shard_bytes=2_500,
    )

    model = LanguageModel.load(spark, f"{tmp_path}/model")
    reference = ReferenceModel(train_texts, order)
    assert (model.layout.parts, model.train_tokens) == (parts, reference.words.total())
    expected = [reference.scores(*row) for row in rows]
    assert_same_rows(collect_records(model.score(documents(spark, rows))), expected)
    sharded_scores_df = model.score(
        documents(spark, rows), mapped_bytes=0, max_parts=parts, part_bytes=1
    )
    assert_same_rows(collect_records(sharded_scores_df), expected)
    assert "Exchange" not in get_executed_plan(
        model.score(spark.createDataFrame(rows[:2], "doc_id long, text string"))
    )
    with pytest.raises(FileExistsError):
        fit_language_model(train_df, f"{tmp_path}/model")


def test_handles_empty_input(spark):
    model = fit_language_model(documents(spark, []))
    assert (
        model.score(documents(spark, [])).count()
        == model.score(documents(spark, []), mapped_bytes=0).count()
        == 0
    )
    assert tuple(model.score(documents(spark, [(1, "a b")])).first()) == (
        1,
        3,
        0,
        0.0,
        0.0,
        1.0,
    )


def test_query_scores_all_documents_and_beats_unigram_baseline_on_holdout(
    spark, tiny_dir
):
    docs = {doc["doc_id"]: doc["text"] for doc in records(tiny_dir, "documents")}
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in docs}
    reference = ReferenceModel(
        [docs[doc_id] for doc_id in docs if not held_out[doc_id]], 3
    )
    actual = collect_records(language_model_scores(spark, tiny_dir))
    train_tokens = reference.words.total()
    expected = [
        reference.scores(*doc)
        | {"held_out": held_out[doc[0]], "train_tokens": train_tokens}
        for doc in docs.items()
    ]
    assert_same_rows(actual, expected)
    assert (
        sum(row["score"] - row["base_score"] for row in actual if row["held_out"]) > 0
    )
