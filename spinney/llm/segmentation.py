"""N-best SentencePiece encoding and decoding of full texts, each in a single map stage.

A text's lattice is split into short segments at boundaries that no piece crosses, and identical segments within a
chunk share one lattice. The best path concatenates the best path of each segment. The next n - 1 paths can differ
from it only in the n - 1 segments with the smallest score margins, so A* searches only those segments and is still
exact for the full text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, make_valid_utf8, posexplode

from spinney.arrays import (
    get_binary_buffers,
    build_binary_array,
    build_list_array,
    get_list_lengths,
    reduce_segments,
    build_struct_array,
)
from spinney.llm.files import read_vocabulary
from spinney.llm.lattice import UNREACHABLE_SCORE, BackwardAStarSearch, Lattice
from spinney.llm.pieces import SCORE_UNIT, PieceVocabulary
from spinney.llm.texts import column, map_texts, slice_by_size
from spinney.parallel import share

DEFAULT_MODEL = "piece_bpe_32k.model"
_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ALTERNATIVE_TYPE = pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
_ENCODING_SCHEMA = """
    n_pieces long, ids array<int>, score double, round_trip boolean,
    alternatives array<struct<score: double, edits: array<struct<start: int, end: int, ids: array<int>>>>>
"""


def encode_pieces(
    docs: DataFrame,
    model_path: str | None = None,
    n_best: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and the n-best segmentations of its full text.

    ``ids``, ``n_pieces`` and ``score`` (a natural log probability) describe the best segmentation. ``alternatives``
    holds up to ``n_best - 1`` more, best first, with ties broken deterministically. Each has a score and a list of
    edits to ``ids``, where an edit replaces the pieces in ``[start, end)``. ``round_trip`` indicates whether ``ids``
    decode to the original text; it can be false only if the model normalizes text or lacks byte fallback pieces.

    A null or empty text has no pieces, a score of 0 and no alternatives. Rows are encoded independently, so null ids,
    duplicate ids and duplicate rows are preserved. Control piece names in a text are treated as ordinary text.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    broadcast_vocab = _broadcast_vocabulary(docs.sparkSession, model_path)

    def encode(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (segment(texts, broadcast_vocab.value, n_best) for texts in chunks)

    encoding = map_texts(text_column, encode, _ENCODING_SCHEMA)
    encoded = docs.select(column(id_column).alias("id"), encoding.alias("encoding"))
    return encoded.select(col("id").alias(id_column), "encoding.*")


def explode_segmentations(encoded: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Explode ``encode_pieces`` output to one row per segmentation: id, 0-based ``rank``, ``score``, full ``ids``."""
    apply_edits_sql = """aggregate(
        reverse(other.edits), ids,
        (so_far, edit) -> concat(slice(so_far, 1, edit.start), edit.ids, slice(so_far, edit.end + 1, size(so_far)))
    )"""
    segmentations = expr(
        f"array((score, ids)) || transform(alternatives, other -> (other.score AS score, {apply_edits_sql} AS ids))"
    )
    ranked = encoded.select(
        column(id_column), posexplode(segmentations).alias("rank", "segmentation")
    )
    return ranked.select(column(id_column), "rank", "segmentation.*")


def decode_pieces(
    encoded: DataFrame,
    model_path: str | None = None,
    ids_column: str = "ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode each row's piece ids into ``text_column``, replacing any existing column of that name.

    A null or empty list decodes to an empty string. Control pieces are dropped, null or out-of-vocabulary ids are
    treated as the unknown piece, and byte pieces that are not valid UTF-8 become U+FFFD.
    """
    broadcast_vocab = _broadcast_vocabulary(encoded.sparkSession, model_path)

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for chunk_slice in slice_by_size(get_list_lengths(id_lists)):
                yield broadcast_vocab.value.decode(id_lists[chunk_slice]).cast(
                    pa.binary()
                )

    return encoded.withColumn(
        text_column, make_valid_utf8(decode(column(ids_column)).cast("string"))
    )


def _broadcast_vocabulary(spark: SparkSession, model_path: str | None) -> Broadcast:
    return share(spark, PieceVocabulary(read_vocabulary(model_path, DEFAULT_MODEL)))


def segment(texts: pa.Array, vocab: PieceVocabulary, n_best: int) -> pa.Array:
    data, offsets = get_binary_buffers(vocab.normalize(texts))
    boundaries = vocab.cuts(data, offsets)
    segments = build_binary_array(data, boundaries).dictionary_encode()
    text_offsets = boundaries.searchsorted(offsets)
    lattice = Lattice(segments.dictionary, vocab)
    segment_ids = segments.indices.to_numpy()

    paths = lattice.best_paths().take(segments.indices)
    ids = build_list_array(paths.offsets.to_numpy()[text_offsets], paths.values)
    scores = reduce_segments(np.add, lattice.best_scores[segment_ids], text_offsets)
    alternatives = _iter_alternative_paths(
        lattice, segment_ids, paths, text_offsets, n_best - 1
    )
    scored_alternatives = [
        [
            ((best_score - score_gap) * SCORE_UNIT, edits)
            for score_gap, edits in text_alternatives
        ]
        for best_score, text_alternatives in zip(scores.tolist(), alternatives)
    ]
    return build_struct_array(
        n_pieces=get_list_lengths(ids).astype(np.int64),
        ids=ids,
        score=scores * SCORE_UNIT,
        round_trip=pc.equal(vocab.decode(ids), texts.cast(pa.large_binary())),
        alternatives=pa.array(scored_alternatives, pa.list_(_ALTERNATIVE_TYPE)),
    )


def _iter_alternative_paths(
    lattice: Lattice,
    segment_ids: np.ndarray,
    paths: pa.ListArray,
    text_offsets: np.ndarray,
    k: int,
) -> Iterator[list[tuple[int, list]]]:
    """Yield up to ``k`` next-best paths per text, as (score gap, edits) pairs relative to the best path."""
    margins = lattice.margins[segment_ids]
    piece_offsets = paths.offsets.to_numpy()
    ids = paths.values.to_numpy()
    candidates = [
        start + _select_smallest_margins(margins[start:end], k)
        for start, end in pairwise(text_offsets.tolist())
    ]
    search = BackwardAStarSearch(lattice, segment_ids[np.concatenate(candidates)])

    def iter_alternatives(
        positions: np.ndarray, base_offset: int
    ) -> Iterator[tuple[int, list]]:
        best_score = int(lattice.best_scores[segment_ids[positions]].sum())
        spans = list(
            zip(
                piece_offsets[positions].tolist(), piece_offsets[positions + 1].tolist()
            )
        )
        for score, path in search.paths(segment_ids[positions].tolist()):
            edits = [
                (lo - base_offset, hi - base_offset, new_ids)
                for (lo, hi), new_ids in zip(spans, path)
                if new_ids != ids[lo:hi].tolist()
            ]
            if edits:
                yield best_score - score, edits

    for positions, base_offset in zip(candidates, piece_offsets[text_offsets].tolist()):
        yield (
            list(islice(iter_alternatives(positions, base_offset), k))
            if len(positions)
            else []
        )


def _select_smallest_margins(margins: np.ndarray, k: int) -> np.ndarray:
    """Return sorted indices of the ``k`` smallest margins of segments with a second path; lower indices win ties."""
    threshold = -UNREACHABLE_SCORE // 2
    if 0 < k < len(margins):
        threshold = min(threshold, np.partition(margins, k - 1)[k - 1])
    indices = np.flatnonzero(margins <= threshold)
    return np.sort(indices[np.argsort(margins[indices], kind="stable")[:k]])
