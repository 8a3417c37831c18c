"""Subword lattices for batches of text segments, with a forward Viterbi pass and backward A* for n-best paths."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa

from spinney.arrays import (
    get_binary_buffers,
    argsort_groups,
    build_list_array,
    offsets_to_parent_indices,
)
from spinney.llm.pieces import PieceVocabulary

UNREACHABLE_SCORE = -(2**62)


class Lattice:
    """A graph with a node per position in each segment and an edge per piece that matches between two positions.

    ``forward`` holds the score of the best path to each node from the start of its segment. ``margins`` holds the
    score gap between the best and second-best paths of each segment.
    """

    def __init__(self, segments: pa.Array, vocabulary: PieceVocabulary):
        data, offsets = get_binary_buffers(segments)
        byte_segments = offsets_to_parent_indices(offsets)
        node_offsets = offsets + np.arange(len(offsets))
        starts, ends, ids = vocabulary.matches(data, offsets[byte_segments + 1])
        # Sort edges by end position within their segment, so each Viterbi step is vectorized across all segments.
        edge_segments = byte_segments[starts]
        order, _, step_offsets = argsort_groups(ends - offsets[edge_segments])
        self.stretch = edge_segments[order]
        self.ids = ids[order]
        self.source, self.target = (
            starts[order] + self.stretch,
            ends[order] + self.stretch,
        )
        self.scores = vocabulary.scores[self.ids]
        self.firsts = node_offsets[:-1]
        self.lasts = node_offsets[1:] - 1

        self.forward, second_best = np.full((2, node_offsets[-1]), UNREACHABLE_SCORE)
        self.forward[self.firsts], self.best_edge = 0, np.full(node_offsets[-1], -1)
        for start, end in pairwise(step_offsets.tolist()):
            source = self.source[start:end]
            target = self.target[start:end]
            scores = self.scores[start:end]
            edges = np.arange(start, end)
            path_scores = self.forward[source] + scores
            np.maximum.at(self.forward, target, path_scores)
            np.maximum.at(
                self.best_edge,
                target,
                np.where(path_scores == self.forward[target], edges, -1),
            )
            is_best = self.best_edge[target] == edges
            np.maximum.at(
                second_best,
                target,
                np.where(is_best, second_best[source] + scores, path_scores),
            )
        self.best_scores = self.forward[self.lasts]
        self.margins = self.best_scores - second_best[self.lasts]

    def best_paths(self) -> pa.ListArray:
        """Return the piece ids on each segment's best path, breaking ties in favor of the longer last piece."""
        visited = np.zeros(len(self.forward), bool)
        nodes = self.lasts
        while len(nodes := nodes[self.best_edge[nodes] >= 0]):
            visited[nodes] = True
            nodes = self.source[self.best_edge[nodes]]
        nodes = np.flatnonzero(visited)
        return build_list_array(
            np.r_[0, nodes.searchsorted(self.lasts, "right")],
            self.ids[self.best_edge[nodes]],
        )


class BackwardAStarSearch:
    """A* search over selected segments of a lattice, from end to start.

    The priority of a partial path is its own score plus the forward score of the node it has reached. This
    heuristic is exact, so complete paths are dequeued in best-first order (Nagata, 1994).
    """

    def __init__(self, lattice: Lattice, segment_ids: np.ndarray):
        self.lattice = lattice
        self.arriving = defaultdict(list)
        edges = np.flatnonzero(np.isin(lattice.stretch, segment_ids, kind="table"))
        source = lattice.source[edges]
        fields = (
            lattice.target[edges],
            source,
            lattice.ids[edges],
            lattice.scores[edges],
            lattice.forward[source],
        )
        for target, *edge in zip(*(values.tolist() for values in fields)):
            self.arriving[target].append(edge)

    def paths(self, segment_ids: list[int]) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield (score, piece ids per segment) for each path through the concatenated segments, best first."""
        end_nodes = self.lattice.lasts[segment_ids].tolist()
        prefix_scores = [0, *accumulate(self.lattice.best_scores[segment_ids].tolist())]
        # Break priority ties in LIFO order, so that tied paths are completed one at a time.
        tiebreaker = count(0, -1)
        queue = [
            (
                -prefix_scores[-1],
                next(tiebreaker),
                len(segment_ids) - 1,
                end_nodes[-1],
                0,
                None,
            )
        ]
        while queue:
            _, _, segment_index, node, suffix_score, path = heapq.heappop(queue)
            if node not in self.arriving:
                if segment_index == 0:
                    yield suffix_score, _group_ids_by_segment(path, len(segment_ids))
                    continue
                segment_index, node = segment_index - 1, end_nodes[segment_index - 1]
            for source, piece_id, score, forward_score in self.arriving[node]:
                priority = (
                    prefix_scores[segment_index] + forward_score + score + suffix_score
                )
                heapq.heappush(
                    queue,
                    (
                        -priority,
                        next(tiebreaker),
                        segment_index,
                        source,
                        suffix_score + score,
                        (segment_index, piece_id, path),
                    ),
                )


def _group_ids_by_segment(path: tuple | None, n_segments: int) -> list[list[int]]:
    ids = [[] for _ in range(n_segments)]
    while path:
        segment_index, piece_id, path = path
        ids[segment_index].append(piece_id)
    return ids
