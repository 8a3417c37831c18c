"""Similarity join configuration and executor-side steps: sketching, branching, candidate search and verification."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from spinney.arrays import (
    get_binary_buffers,
    build_list_array,
    mix64,
    generate_hash_multipliers,
    mark_run_starts,
    offsets_to_parent_indices,
    concat_ranges,
)
from spinney.llm.components import find_component_roots
from spinney.llm.texts import split_batches, slice_by_size
from spinney.llm.words import ShingleSets, intersection_size

# Number of MinHash values per sketch. Only the low byte of each is stored.
SKETCH_BYTES = 256
SKETCH_SCHEMA = (
    "id long, n_shingles long, fingerprint binary, roots array<long>, sketch binary"
)
MEMBER_SCHEMA = "id long, component long, node long"
SUSPECTS = "ids array<long>"
LINKS = "a long, b long"
# Fraction of the false-negative budget allocated to the sketch filter; the rest goes to the trees.
_FILTER_MISS_RATE = 0.01
# Batch sizes for reading members and comparing sketch pairs, and the buffer size for candidate pairs.
_MEMBERS_AT_ONCE = 2**11
_PAIRS_AT_ONCE = 2**14
_PAIRS_HELD = 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings. Two texts match if their shingle sets have a Jaccard similarity >= ``percent``.

    Attributes:
        recall: Probability of finding a pair exactly at the threshold, even in nodes that branch to ``max_depth``.
            Determines the number of trees. Recall is higher for more similar pairs and for pairs in shallow nodes.
        leaf_size: A node is split while more than this many documents lie outside its largest known component.
        max_depth: Nodes at this depth are compared exhaustively regardless of size.
        task_members: A node with at most this many documents outside its largest known component is finished
            within tasks.
        block_shingles: Shingles per block of texts, excluding the block's last text. A task compares at most two
            blocks at a time.
    """

    percent: int = 75
    shingle_words: int = 5
    recall: float = 0.9999
    leaf_size: int = 1024
    max_depth: int = 8
    task_members: int = 2**14
    block_shingles: int = 2**19
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and 0 < self.recall < 1):
            raise ValueError(
                "percent must be from 1 to 100, and recall between 0 and 1"
            )
        if (
            min(
                self.shingle_words,
                self.leaf_size,
                self.max_depth,
                self.task_members,
                self.block_shingles,
            )
            < 1
        ):
            raise ValueError("all sizes must be positive")

    @property
    def branching(self) -> float:
        """The mean number of hashes a node samples, chosen so that a matching pair shares one child on average."""
        return 100 / self.percent

    def least_agreement(self) -> int:
        """Return the minimum number of equal sketch bytes for a candidate pair. Nearly all true matches reach it."""
        return int(
            np.cumsum(self._agreement_chances()).searchsorted(
                _FILTER_MISS_RATE * (1 - self.recall)
            )
        )

    def trees(self) -> int:
        """Return the fewest trees that reach the target recall, modeling shared nodes as a branching process."""
        min_agreement, (extra_hash_prob, n_hashes) = self.least_agreement(), math.modf(
            self.branching
        )
        agreement = np.arange(min_agreement, SKETCH_BYTES + 1) / SKETCH_BYTES
        probs = self._agreement_chances()[min_agreement:]
        survival = np.ones(len(agreement))
        for _ in range(self.max_depth - 1):
            survival = 1 - (1 - agreement * survival) ** n_hashes * (
                1 - extra_hash_prob * agreement * survival
            )
        miss_probs = 1 - self.percent / 100 * survival
        miss_budget = (1 - _FILTER_MISS_RATE) * (1 - self.recall)
        return next(
            n_trees
            for n_trees in count(1)
            if probs @ miss_probs ** int(n_trees * self.branching) <= miss_budget
        )

    def _agreement_chances(self) -> np.ndarray:
        p, n = self.percent / 100, SKETCH_BYTES
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    def shingles(self, texts: pa.Array) -> ShingleSets:
        return ShingleSets.of(pc.ascii_lower(texts), self.shingle_words)


def sketch_texts(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the shingle count, fingerprint, root hashes and MinHash sketch of each text.

    ``roots`` holds the MinHash values sampled by the roots of all trees. These keep all 64 bits to avoid collisions,
    since every document is bucketed at that level.
    """
    root_multipliers = generate_hash_multipliers(
        int(similarity.trees() * similarity.branching), 2 * similarity.seed + 1
    )
    sketch_multipliers = generate_hash_multipliers(
        SKETCH_BYTES, 2 * similarity.seed + 2
    ).astype(np.uint32)
    for batch in split_batches(batches):
        shingle_sets, row_offsets = similarity.shingles(batch["text"]), np.arange(
            len(batch) + 1
        )
        sketches = (
            _compute_minhashes(shingle_sets, sketch_multipliers)
            .astype(np.uint8)
            .ravel()
        )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_shingles": shingle_sets.sizes,
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingle_sets.row(row))
                    for row in range(len(batch))
                ],
                "roots": build_list_array(
                    row_offsets * len(root_multipliers),
                    (
                        _compute_minhashes(shingle_sets, root_multipliers)
                        ^ root_multipliers
                    ).ravel(),
                ),
                "sketch": build_list_array(row_offsets * SKETCH_BYTES, sketches),
            }
        )


def _compute_minhashes(
    shingle_sets: ShingleSets, multipliers: np.ndarray
) -> np.ndarray:
    values = shingle_sets.values.astype(multipliers.dtype)
    non_empty = np.flatnonzero(shingle_sets.sizes)
    minhashes = np.zeros((len(shingle_sets.sizes), len(multipliers)), values.dtype)
    permuted = np.empty_like(values)
    for i, multiplier in enumerate(multipliers):
        minhashes[non_empty, i] = np.minimum.reduceat(
            np.multiply(values, multiplier, permuted), shingle_sets.offsets[non_empty]
        )
    return minhashes


def branch(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each member to the children of its current ``node``, based on its sketch."""
    for members in batches:
        rows, child_nodes = _assign_child_nodes(
            similarity,
            _get_sketch_matrix(members),
            np.arange(len(members)),
            members["node"].to_numpy(),
        )
        yield members.select(["id", "component"]).take(rows).append_column(
            "node", pa.array(child_nodes)
        )


def _assign_child_nodes(
    similarity: SimilarityConfig,
    sketches: np.ndarray,
    rows: np.ndarray,
    nodes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample sketch positions by node id, and assign each member to one child per position, keyed by its value."""
    node_hashes = mix64(nodes)
    child_rows = []
    child_nodes = []
    for i in range(math.ceil(similarity.branching)):
        selected = np.flatnonzero(i + node_hashes / 2**64 < similarity.branching)
        branch_hashes = mix64(node_hashes[selected] + i)
        child_rows.append(rows[selected])
        child_nodes.append(
            mix64(
                branch_hashes + sketches[rows[selected], branch_hashes % SKETCH_BYTES]
            ).view(np.int64)
        )
    return np.concatenate(child_rows), np.concatenate(child_nodes)


def _get_sketch_matrix(members: pa.RecordBatch) -> np.ndarray:
    return get_binary_buffers(members["sketch"])[0].reshape(-1, SKETCH_BYTES)


def find_suspects(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand the subtree of each ``tile`` and compare the members of each leaf. Input must be sorted by ``tile``.

    Yields candidate sets of ``ids`` covering every pair in a leaf that passes the component, size and sketch filters.
    """
    chunks = (
        batch[i : i + _MEMBERS_AT_ONCE]
        for batch in batches
        for i in range(0, len(batch), _MEMBERS_AT_ONCE)
    )
    min_agreement = similarity.least_agreement()
    for members in _align_batches_to_key(chunks, "tile"):
        ids = members["id"].to_numpy()
        sizes = members["n_shingles"].to_numpy()
        sketches = _get_sketch_matrix(members)
        for rows, partner_starts, partner_counts in _iter_tree_levels(
            similarity, members, sketches
        ):
            candidates, n_buffered = [], 0
            for span in slice_by_size(partner_counts, _PAIRS_AT_ONCE):
                left = np.arange(span.start, span.stop).repeat(partner_counts[span])
                pairs = np.array(
                    [left, concat_ranges(partner_starts[span], partner_counts[span])],
                    np.int32,
                )
                size_a, size_b = sizes.take(rows.take(pairs))
                pairs = pairs.compress(
                    100 * np.minimum(size_a, size_b)
                    >= similarity.percent * np.maximum(size_a, size_b),
                    axis=1,
                )
                is_equal = np.equal(*sketches.take(rows.take(pairs), axis=0))
                candidates.append(
                    pairs.compress(
                        np.bitwise_count(is_equal.view(np.uint64)).sum(axis=1)
                        >= min_agreement,
                        axis=1,
                    )
                )
                if (
                    n_buffered := n_buffered + candidates[-1].shape[1]
                ) > _PAIRS_HELD or span.stop == len(rows):
                    yield _build_candidate_sets(
                        similarity, ids[rows], sizes[rows], np.hstack(candidates)
                    )
                    candidates, n_buffered = [], 0


def _iter_tree_levels(
    similarity: SimilarityConfig, members: pa.RecordBatch, sketches: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each level's member rows, sorted by node and component, with the start index and count of their partners.

    A member's partners are the later members of other components in the same node. Only members of leaves have any.
    """
    components, depths, nodes = (
        members[name].to_numpy() for name in ("component", "depth", "tile")
    )
    rows = np.arange(len(members))
    while len(rows):
        order = np.lexsort((components[rows], nodes))
        rows, nodes = rows[order], nodes[order]
        is_node_start = mark_run_starts(nodes)
        partner_starts = _get_run_ends(mark_run_starts(nodes, components[rows]))
        node_starts = np.flatnonzero(is_node_start)
        node_sizes = np.diff(node_starts, append=len(rows))
        n_outside_largest = node_sizes - np.maximum.reduceat(
            partner_starts - np.arange(len(rows)), node_starts
        )
        should_split = (n_outside_largest > similarity.leaf_size).repeat(node_sizes) & (
            depths[rows] < similarity.max_depth
        )
        yield rows, partner_starts, np.where(
            should_split, 0, _get_run_ends(is_node_start) - partner_starts
        )
        rows, nodes = _assign_child_nodes(
            similarity, sketches, rows[should_split], nodes[should_split]
        )
        depths = depths + 1


def _build_candidate_sets(
    similarity: SimilarityConfig, ids: np.ndarray, sizes: np.ndarray, pairs: np.ndarray
) -> pa.RecordBatch:
    """Group candidate pairs into connected clusters and return them as sets of ids.

    A large cluster is split into blocks, with an additional set for every two blocks connected by a candidate pair.
    """
    cluster = find_component_roots(len(ids), *pairs)
    order = np.lexsort((ids, cluster))
    block = np.empty(len(ids), np.int64)
    weights = np.maximum(
        sizes[order], similarity.block_shingles // similarity.leaf_size
    )
    global_offsets = weights.cumsum() - weights
    local_offsets = global_offsets - np.maximum.accumulate(
        global_offsets * mark_run_starts(cluster[order])
    )
    local_offsets[
        np.bincount(cluster[order], weights)[cluster[order]]
        <= 2 * similarity.block_shingles
    ] = 0
    block[order] = mark_run_starts(
        cluster[order], local_offsets // similarity.block_shingles
    ).cumsum()

    # Within a block, it is enough to know which members appear in any pair.
    paired_rows = np.flatnonzero(np.bincount(cluster)[cluster] > 1)
    pairs = np.hstack(
        [[paired_rows, paired_rows], pairs[:, block[pairs[0]] != block[pairs[1]]]]
    )
    set_ids = np.tile(
        block[pairs].min(axis=0) * (len(ids) + 1) + block[pairs].max(axis=0), 2
    )
    candidates = pa.table({"set": set_ids, "id": ids[pairs].ravel()}).group_by(
        ["set", "id"], use_threads=False
    )
    candidates = candidates.aggregate([]).sort_by(
        [("set", "ascending"), ("id", "ascending")]
    )
    offsets = np.r_[
        np.flatnonzero(mark_run_starts(candidates["set"].to_numpy())), len(candidates)
    ]
    return pa.record_batch(
        {"ids": build_list_array(offsets, candidates["id"].to_numpy())}
    )


def _get_run_ends(is_run_start: np.ndarray) -> np.ndarray:
    return np.r_[np.flatnonzero(is_run_start), len(is_run_start)][
        np.cumsum(is_run_start)
    ]


def confirm_links(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify each candidate ``set`` by exact Jaccard similarity of the full texts. Input must be sorted by ``set``.

    Rather than every matching pair, emits one edge from each document to the first document in its component.
    """
    for batch in _align_batches_to_key(split_batches(batches), "set"):
        ids = batch["id"].to_numpy()
        shingle_sets = similarity.shingles(batch["text"])
        roots = []
        for start, end in pairwise(
            [*np.flatnonzero(mark_run_starts(batch["set"].to_numpy())), len(batch)]
        ):
            intersections = _compute_intersection_sizes(
                shingle_sets.values, shingle_sets.offsets[start : end + 1]
            )
            unions = (
                intersections.diagonal()
                + intersections.diagonal()[:, None]
                - intersections
            )
            is_match = (100 * intersections >= similarity.percent * unions) & (
                intersections > 0
            )
            roots.append(
                start + find_component_roots(end - start, *np.nonzero(is_match))
            )
        root_ids = ids[np.concatenate(roots)]
        yield pa.record_batch(
            {"a": root_ids[root_ids != ids], "b": ids[root_ids != ids]}
        )


def _compute_intersection_sizes(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the matrix of exact pairwise intersection sizes.

    Shingles that occur in exactly the same sets are collapsed into one weighted column of the incidence matrix.
    """
    sizes = np.diff(offsets)
    if len(sizes) == 2:
        intersections = np.full(
            (2, 2),
            intersection_size(
                values[offsets[0] : offsets[1]], values[offsets[1] : offsets[2]]
            ),
        )
    else:
        order = np.argsort(values := values[offsets[0] : offsets[-1]])
        set_indices = offsets_to_parent_indices(offsets)[order]
        starts = np.flatnonzero(mark_run_starts(values[order]))
        counts = np.diff(starts, append=len(order))
        signatures = np.add.reduceat(mix64(set_indices), starts)
        _, unique_indices, weights = np.unique(
            signatures[counts > 1], return_index=True, return_counts=True
        )
        starts = starts[counts > 1][unique_indices]
        counts = counts[counts > 1][unique_indices]
        intersections = np.zeros((len(sizes),) * 2)
        for span in slice_by_size(np.full(len(unique_indices), len(sizes))):
            incidence = np.zeros((len(sizes), len(unique_indices[span])))
            incidence[
                set_indices[concat_ranges(starts[span], counts[span])],
                np.repeat(np.arange(incidence.shape[1]), counts[span]),
            ] = 1
            intersections += (incidence * weights[span]) @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections


def _align_batches_to_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that rows with the same key are never split across batches."""
    pending = []
    for batch in filter(len, batches):
        last_key_start = batch[key].index(batch[key][-1]).as_py()
        if last_key_start or pending and pending[0][key][0] != batch[key][0]:
            yield pa.concat_batches([*pending, batch[:last_key_start]])
            pending = []
        pending.append(batch[last_key_start:])
    if pending:
        yield pa.concat_batches(pending)
