import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spinney.llm.texts import iter_chunk_slices, sanitize_text
from spinney.llm.words import ShingleSets, TokenizedTexts, intersection_size
from tests.llm.corpora import shingles, split_words

FRAGMENT_STRATEGY = st.sampled_from(
    ["a", "b", "\x00", "é", "abcdefgh", "x" * 63, " ", "  ", "\n", "\x0b", "\xa0"]
)
TEXTS_STRATEGY = st.lists(
    st.lists(FRAGMENT_STRATEGY, max_size=30).map("".join), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_word_hashes_are_consistent_and_collision_free(texts):
    tokenized = TokenizedTexts.of(pa.array(["cut off", *texts])[1:])
    expected = [split_words(text) for text in texts]
    all_words = sum(expected, [])
    hashes = tokenized.hashes().tolist()
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))
    assert tokenized.joined(np.arange(len(all_words))).to_pylist() == list(
        map(" ".join, expected)
    )


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_shingle_set_sizes_and_intersections_match_python_sets(texts, width):
    shingle_sets = ShingleSets.of(pa.array(texts), width)
    expected = [shingles(split_words(text), width) for text in texts]
    assert shingle_sets.sizes.tolist() == list(map(len, expected))
    assert [
        intersection_size(shingle_sets.row(0), shingle_sets.row(row))
        for row in range(len(texts))
    ] == [len(expected[0] & other) for other in expected]


def test_chunks_contain_each_text_exactly_once_without_splitting():
    texts = pa.array(["x" * size for size in (0, 3, 500, 0, 40, 40, 40, 1)])
    chunks = [
        texts[chunk_slice].to_pylist() for chunk_slice in iter_chunk_slices(texts, 100)
    ]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(sum(map(len, chunk[1:])) <= 100 for chunk in chunks)


def test_sanitize_text_replaces_invalid_utf8(spark):
    assert (
        spark.sql("SELECT string(X'61ff62') AS text")
        .select(sanitize_text("text"))
        .first()[0]
        == "a�b"
    )
