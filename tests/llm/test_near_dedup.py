import random
from itertools import combinations

import pytest

from spinney.llm import near_dedup
from spinney.llm.components import connected_components
from spinney.llm.minhash import SimilarityConfig
from spinney.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from spinney.llm.queries import near_duplicate_groups
from spinney.llm.sql import NEAR_DUPLICATE_GROUPS_SQL
from spinney.storage import checkpoint
from tests.helpers import assert_same_rows, collect_records, run_sql
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    sorted_tuples,
    prose,
    shingles,
    text,
)


def reference_components(vertices, edges):
    components = {vertex: {vertex} for vertex in vertices}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {vertex: min(component) for vertex, component in components.items()}


def brute_force_near_dedup(rows):
    sets = {
        doc_id: shingles(split_lowercase_words(content)) for doc_id, content in rows
    }
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]) > 0
    ]
    return sorted_tuples(
        (doc_id, len(sets[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in reference_components(sets, edges).items()
    )


def test_threshold_pairs_chains_and_edge_cases_match_brute_force(spark):
    at_threshold = [text(n, seed) for seed in range(100) for n in (44, 34)]
    below_threshold = [text(n, seed) for seed in range(100, 130) for n in (45, 34)]
    chain = [
        " ".join(prose(900, "chain")[start : start + 100])
        for start in range(0, 800, 10)
    ]
    long_texts = [
        text(20_000, "long"),
        text(19_000, "long").upper(),
        f"{text(9_000, 'long')} {text(11_000, 'other')}",
    ]
    texts = [
        *at_threshold,
        *below_threshold,
        *chain,
        *long_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two WORDS",
        "words two",
        "é😀 \x00 é",
    ]
    rows = list(
        zip(random.Random(1).sample(range(-(2**62), 2**62, 2**40), len(texts)), texts)
    )
    assert sorted_tuples(
        find_near_duplicates(documents(spark, rows)).collect()
    ) == brute_force_near_dedup(rows)


@pytest.mark.parametrize(
    "task_members", [8, 1_000], ids=["by shuffles", "inside tasks"]
)
def test_oversized_nodes_are_split_and_compared_in_blocks(
    spark, monkeypatch, task_members
):
    monkeypatch.setattr(near_dedup, "_PIVOT_INTERVAL", 2)
    overlapping_texts = [
        f"{text(60, 'passage')} {text(4 + seed % 30, seed)}" for seed in range(150)
    ]
    rows = list(
        enumerate(
            [
                *overlapping_texts,
                *(
                    f"{content} {text(20, content)}"
                    for content in overlapping_texts[::3]
                ),
            ]
        )
    )
    config = SimilarityConfig(
        leaf_size=8, max_depth=3, task_members=task_members, block_shingles=300
    )
    actual_df = find_near_duplicates(documents(spark, rows), config)
    assert sorted_tuples(actual_df.collect()) == brute_force_near_dedup(rows)


@pytest.fixture
def texts_compared(monkeypatch):
    """Record the number of texts that each step submits for comparison."""
    counts = []

    def checkpoint_spy(df, **options):
        checkpointed_df = checkpoint(df, **options)
        counts.extend(
            [checkpointed_df.count()]
            if checkpointed_df.columns == ["set", "id"]
            else []
        )
        return checkpointed_df

    monkeypatch.setattr(near_dedup, "checkpoint", checkpoint_spy)
    return counts


def test_large_duplicate_cluster_needs_one_comparison_per_text(spark, texts_compared):
    original = text(150, "original")
    rows = list(
        enumerate(
            [f"{original} {number}" for number in range(3_000)] + [original] * 3_000
        )
    )
    assert {
        row.component_id
        for row in find_near_duplicates(documents(spark, rows)).collect()
    } == {0}
    assert 0 < sum(texts_compared) <= 2 * 3_001


def test_large_cluster_just_below_threshold_avoids_all_pairs_comparison(
    spark, texts_compared
):
    similar_texts = [
        f"{text(104, 'shared')} {text(20, number)}" for number in range(800)
    ]
    rows = list(enumerate([*similar_texts, f"{similar_texts[7]} {text(30, 'more')}"]))
    dropped = find_near_duplicates(documents(spark, rows)).filter("NOT kept").collect()
    assert [(row.doc_id, row.component_id) for row in dropped] == [(800, 7)]
    assert sum(texts_compared) < 40 * len(rows)


def test_tree_count_increases_with_recall_and_depth():
    assert (
        SimilarityConfig(recall=0.9).trees()
        < SimilarityConfig().trees()
        < SimilarityConfig(max_depth=16).trees()
    )
    assert SimilarityConfig(percent=100).trees() == 1


def test_keeps_one_row_per_group_with_duplicate_rows_and_edge_case_ids(spark):
    first, second, third = (text(40, seed) for seed in range(3))
    expected = [
        (1, first),
        (3, second),
        (3, third),
        (None, first),
        (5, None),
        (6, None),
    ]
    rows = [
        *expected,
        (1, first),
        (2, first),
        (2, first),
        (4, f"{third} more"),
        (None, first),
    ]
    assert sorted_tuples(
        drop_near_duplicates(documents(spark, rows)).collect()
    ) == sorted_tuples(row + CLASHING_COLUMNS for row in expected)


def test_heavily_duplicated_rows_are_deduplicated_before_join(spark, monkeypatch):
    input_counts = []
    original_join = near_dedup._ChosenPathJoin

    def join_spy(texts_df, sketches_df, config):
        input_counts.extend([texts_df.count(), sketches_df.count()])
        return original_join(texts_df, sketches_df, config)

    monkeypatch.setattr(near_dedup, "_ChosenPathJoin", join_spy)
    rows = [(1, text(100, 1)), (2, text(95, 1)), (3, text(100, 3))]
    assert sorted_tuples(
        find_near_duplicates(documents(spark, rows * 500)).collect()
    ) == sorted_tuples(brute_force_near_dedup(rows) * 500)
    assert input_counts == [3, 3]


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("task_links", [10, 10_000])
def test_connected_components_match_reference_with_and_without_contraction(
    spark, task_links
):
    rng = random.Random(2)
    chain = [(n, n + 1) for n in range(120)]
    star = [(1_000, -n) for n in range(1, 200)]
    edges = [
        *chain,
        *star,
        *(tuple(rng.sample(range(2_000, 2_200), 2)) for _ in range(90)),
        (7, 8),
        (5_000, 5_000),
    ]
    actual_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), task_links
    )
    assert sorted_tuples(actual_df.collect()) == sorted_tuples(
        reference_components(
            {vertex for edge in edges for vertex in edge}, edges
        ).items()
    )


def test_groups_match_reference_sql(spark, small_dir):
    expected = run_sql(small_dir, NEAR_DUPLICATE_GROUPS_SQL, ["documents"]).to_pylist()
    assert_same_rows(collect_records(near_duplicate_groups(spark, small_dir)), expected)
