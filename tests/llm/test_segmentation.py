import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from spinney.llm.files import read_vocabulary
from spinney.llm.pieces import SCORE_UNIT, PieceVocabulary
from spinney.llm.queries import piece_encodings
from spinney.llm.segmentation import (
    DEFAULT_MODEL,
    decode_pieces,
    encode_pieces,
    segment,
    explode_segmentations,
)
from tests.helpers import collect_records, get_executed_plan, records
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, sorted_tuples, text


@pytest.fixture(scope="module")
def pieces():
    return PieceVocabulary(read_vocabulary(None, DEFAULT_MODEL))


def all_segmentations(model, suffix):
    """Enumerate all segmentations of a text by recursively looking up each prefix in the model's vocabulary."""
    if not suffix:
        return [[]]
    prefixes = [
        (end, [model.piece_to_id(suffix[:end])]) for end in range(1, len(suffix) + 1)
    ]
    if prefixes[0][1] == [model.unk_id()]:
        prefixes[0] = 1, [
            model.piece_to_id(f"<0x{byte:02X}>") for byte in suffix[0].encode()
        ]
    known_prefixes = [(end, ids) for end, ids in prefixes if ids != [model.unk_id()]]
    return [
        ids + tail_ids
        for end, ids in known_prefixes
        for tail_ids in all_segmentations(model, suffix[end:])
    ]


def expand_encoding(encoding):
    paths = [(encoding["score"], encoding["ids"])]
    for alternative in encoding["alternatives"]:
        ids = list(encoding["ids"])
        for edit in reversed(alternative["edits"]):
            ids[edit["start"] : edit["end"]] = edit["ids"]
        paths.append((alternative["score"], ids))
    return paths


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("theaa  .é\n𝔸1", min_size=1, max_size=11), min_size=1, max_size=4),
    st.integers(1, 12),
)
def test_n_best_paths_match_brute_force(pieces, texts, n_best):
    for content, encoding in zip(
        texts, segment(pa.array(texts), pieces, n_best).to_pylist()
    ):
        segmentations = all_segmentations(pieces.model, pieces.model.normalize(content))
        all_paths, actual = [
            (pieces.scores[ids].sum() * SCORE_UNIT, ids) for ids in segmentations
        ], expand_encoding(encoding)
        assert [score for score, _ in actual] == sorted(
            (score for score, _ in all_paths), reverse=True
        )[:n_best]
        assert all(path in all_paths for path in actual) and len(
            {tuple(ids) for _, ids in actual}
        ) == len(actual)
        assert segment(pa.array([content]), pieces, n_best).to_pylist() == [encoding]


@settings(deadline=None)
@given(st.lists(st.text(), min_size=1, max_size=5))
def test_arbitrary_text_round_trips(pieces, texts):
    encoded = segment(pa.array(texts), pieces, 3)
    assert pieces.decode(encoded.field("ids")).to_pylist() == [
        content.encode() for content in texts
    ]


def test_unigram_n_best_paths_match_sentencepiece(pieces):
    model = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    model.ParseFromString(read_vocabulary(None, DEFAULT_MODEL))
    model.trainer_spec.model_type, model.normalizer_spec.remove_extra_whitespaces = (
        model.trainer_spec.UNIGRAM,
        True,
    )
    for piece, score in zip(model.pieces, pieces.scores):
        piece.score = score * SCORE_UNIT
    processor = SentencePieceProcessor(model_proto=model.SerializeToString())
    texts = ["  The   unbelievable lattice, wörtlich 😀\n", text(12, 1)]
    for content, encoding in zip(
        texts,
        segment(
            pa.array(texts), PieceVocabulary(model.SerializeToString()), 8
        ).to_pylist(),
    ):
        assert [
            ids for _, ids in expand_encoding(encoding)
        ] == processor.nbest_encode_as_ids(content, 8)


def test_edge_case_segmentations_decode_to_original_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> ▁ <0x41> </s>",
        "  spaced  ",
        text(100_000, 1),
        "a" * 20_000,
    ]
    rows = [*enumerate(texts), (None, "there"), (3, "one")]
    decoded_df = decode_pieces(
        explode_segmentations(encode_pieces(documents(spark, rows), n_best=2))
    )
    expected = [
        (doc_id, rank, content or "")
        for doc_id, content in rows
        for rank in range(2 if content else 1)
    ]
    assert sorted_tuples(
        decoded_df.select("doc_id", "rank", "text").collect()
    ) == sorted_tuples(expected)


def test_decodes_null_special_and_invalid_ids(spark, pieces):
    id_lists = [
        None,
        [],
        [1, *pieces.model.encode("a text"), 2],
        [None],
        [10**6],
        [pieces.model.piece_to_id("<0xFF>")],
    ]
    encoded_df = spark.createDataFrame(
        [(ids, 0) for ids in id_lists], "ids array<int>, text int"
    )
    assert [row.text for row in decode_pieces(encoded_df).collect()] == [
        "",
        "",
        "a text",
        " ⁇ ",
        " ⁇ ",
        "�",
    ]


def test_empty_input_returns_no_rows(spark):
    assert decode_pieces(encode_pieces(documents(spark, []))).collect() == []


def test_piece_encodings_query_round_trips_through_sentencepiece(
    spark, small_dir, pieces
):
    encoded = collect_records(piece_encodings(spark, small_dir))
    decoded = {
        row["doc_id"]: pieces.model.decode(row["ids"])
        for row in encoded
        if row["round_trip"]
    }
    assert decoded == {
        doc["doc_id"]: doc["text"] for doc in records(small_dir, "documents")
    }
    assert "Exchange" not in get_executed_plan(
        piece_encodings(spark, small_dir).select("n_pieces")
    )
