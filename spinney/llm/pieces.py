"""SentencePiece vocabulary: piece matching, scoring, and decoding of IDs back to text."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from spinney.arrays import (
    get_binary_buffers,
    build_binary_array,
    get_list_lengths,
    lengths_to_offsets,
    concat_ranges,
)

SPACE_MARK = "▁"
# Fixed-point unit for scores, in nats. Integer scores sum exactly, so ties do not depend on summation order.
SCORE_UNIT = 2**-20
# Unknown characters score this much below the lowest-scoring piece, as in SentencePiece.
UNKNOWN_PENALTY = 10
# Covers the Basic Multilingual Plane and runs of spaces. A normalizer that preserves this text is treated as lossless.
_NORMALIZATION_TEST_TEXT = (
    "  é  "
    + "".join(chr(code) for code in range(1, 0xFFFE) if not 0xD800 <= code <= 0xDFFF)
    + " "
)


class PieceVocabulary:
    """A model's vocabulary as UTF-8 bytes, with space markers replaced by plain spaces.

    Unigram model scores are log probabilities. BPE models only rank their pieces, so log probabilities are derived
    from the ranks using Zipf's law. The best path is then a valid encoding, but may differ from the one that BPE
    merges produce.
    """

    def __init__(self, model: bytes):
        self.model = model = SentencePieceProcessor(model_proto=model)
        ids = range(model.get_piece_size())
        self.prefix = model.normalize("a").removesuffix("a").replace(SPACE_MARK, " ")
        self.is_lossless = model.normalize(_NORMALIZATION_TEST_TEXT) == (
            self.prefix + _NORMALIZATION_TEST_TEXT
        ).replace(" ", SPACE_MARK)
        surfaces = [self._surface(piece_id) for piece_id in ids]
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.byte_ids = np.array(
            sorted(filter(model.is_byte, ids), key=surfaces.__getitem__), np.int32
        )

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(is_special(piece_id) for is_special in special_checks)
        ]
        scores = np.array([model.get_score(piece_id) for piece_id in normal_ids])
        if (scores == scores.round()).all():
            weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(weights / weights.sum())
        self.scores = np.full(
            len(ids), round((scores.min() - UNKNOWN_PENALTY) / SCORE_UNIT)
        )
        self.scores[normal_ids] = np.rint(scores / SCORE_UNIT)

        # Store the trie as an edge list. Edge k is a (node, byte) pair leading to node k + 1; node 0 is the root.
        edges = {}
        terminal_nodes = []
        self.is_joined = np.zeros((256, 256), bool)
        for piece_id in normal_ids:
            node, surface = 0, list(surfaces[piece_id])
            for byte in surface:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            terminal_nodes.append(node)
            self.is_joined[surface[:-1], surface[1:]] = True
        self.is_joined[:, 0x80:0xC0] = True
        self.steps = pd.Index(list(edges))
        self.piece_at = np.full(len(edges) + 1, -1, np.int32)
        self.piece_at[terminal_nodes] = normal_ids

    def _surface(self, piece_id: int) -> bytes:
        if self.model.is_control(piece_id) or self.model.is_unknown(piece_id):
            return self.model.decode([piece_id]).encode()
        piece = self.model.id_to_piece(piece_id)
        return (
            bytes.fromhex(piece[3:5])
            if self.model.is_byte(piece_id)
            else piece.replace(SPACE_MARK, " ").encode()
        )

    def normalize(self, texts: pa.Array) -> pa.Array:
        if not self.is_lossless:
            return pa.array(
                [
                    self.model.normalize(text).replace(SPACE_MARK, " ")
                    for text in texts.to_pylist()
                ]
            )
        return pc.if_else(
            pc.equal(texts, ""),
            texts,
            pc.binary_replace_slice(texts, 0, 0, self.prefix),
        )

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the split points common to all segmentations: text boundaries and byte pairs that no piece spans."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.is_joined.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and ID of every piece in ``data`` that ends at or before ``limits[start]``.

        A character that is not itself a piece falls back to byte pieces if available, or else to the unknown piece.
        """
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        unmatched_lengths = np.zeros(len(data), np.int64)
        unmatched_lengths[char_starts] = np.diff(char_starts, append=len(data))
        piece_matches = []
        starts = char_starts
        nodes = np.zeros(len(char_starts), np.int64)
        length = 1
        while len(starts):
            nodes = self.steps.get_indexer(nodes << 8 | data[starts + length - 1]) + 1
            terminal = np.flatnonzero(self.piece_at[nodes] >= 0)
            piece_matches.append(
                (
                    match_starts := starts[terminal],
                    match_starts + length,
                    self.piece_at[nodes[terminal]],
                )
            )
            unmatched_lengths[
                match_starts[unmatched_lengths[match_starts] == length]
            ] = 0
            active = np.flatnonzero((nodes > 0) & (starts + length < limits[starts]))
            starts = starts[active]
            nodes = nodes[active]
            length = length + 1

        starts = np.flatnonzero(unmatched_lengths)
        if len(self.byte_ids):
            starts = concat_ranges(starts, unmatched_lengths[starts])
            fallback = starts, starts + 1, self.byte_ids[data[starts]]
        else:
            fallback = (
                starts,
                starts + unmatched_lengths[starts],
                np.full(len(starts), self.model.unk_id(), np.int32),
            )
        return tuple(map(np.concatenate, zip(fallback, *piece_matches)))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of piece IDs to bytes."""
        flat_ids = pc.list_flatten(ids).fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)),
            flat_ids,
            self.model.unk_id(),
        )
        data, offsets = get_binary_buffers(self.surfaces.take(valid_ids))
        list_offsets = lengths_to_offsets(get_list_lengths(ids))
        decoded = build_binary_array(data, offsets[list_offsets])
        is_prefixed = pc.and_(
            pc.starts_with(decoded, self.prefix),
            np.r_[valid_ids, 0][list_offsets[:-1]] != self.model.unk_id(),
        )
        return pc.if_else(
            is_prefixed,
            pc.binary_replace_slice(decoded, 0, len(self.prefix), ""),
            decoded,
        )
