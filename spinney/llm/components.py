"""Connected components of an edge list, by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from spinney.storage import checkpoint

# Once a count shows at most this many edges (4 MB), the remaining graph is solved in a single task.
MAX_EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each vertex ``id`` of the edges ``(a, b)``, with the smallest reachable id as its ``component``.

    Each iteration draws a new random vertex order, labels every vertex with the first among itself and its
    neighbours, and merges vertices that share a label. This shrinks even a path graph by a constant factor.
    Neighbours are reduced by partial aggregation, so vertices may have arbitrarily high degree.
    """
    edges = checkpoint(edges.select("a", "b"))
    mappings = []
    for step in count():
        if edges.count() <= max_edges_per_task:
            break
        adjacency = edges.select(
            inline(expr("array((a AS id, b AS other), (b AS id, a AS other))"))
        )
        min_vertex = least(
            *(
                struct(xxhash64(endpoint, lit(step)), col(endpoint).alias("name"))
                for endpoint in ("id", "other")
            )
        )
        mapping = checkpoint(
            adjacency.groupBy("id").agg(F.min(min_vertex)["name"].alias("name"))
        )
        for endpoint in ("a", "b"):
            edges = (
                edges.join(mapping.toDF(endpoint, "name"), endpoint)
                .withColumn(endpoint, col("name"))
                .drop("name")
            )
        edges = checkpoint(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        mappings.append(mapping)

    labels = checkpoint(
        edges.coalesce(1).mapInArrow(
            _compute_local_components, "id long, component long"
        )
    )
    if not mappings:
        return labels
    for mapping in reversed(mappings):
        labelled = mapping.join(labels.toDF("name", "component"), "name", "left")
        labels = checkpoint(
            labelled.select("id", coalesce("component", "name").alias("component"))
        )
    min_ids = checkpoint(labels.groupBy("component").agg(F.min("id").alias("smallest")))
    return checkpoint(
        labels.join(min_ids, "component").selectExpr("id", "smallest AS component")
    )


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.empty((2, 0), np.int64),
        *(np.array([batch["a"], batch["b"]]) for batch in batches),
    ]
    ids, endpoints = np.unique(np.hstack(endpoints), return_inverse=True)
    yield pa.record_batch(
        {"id": ids, "component": ids[find_component_roots(len(ids), *endpoints)]}
    )


def find_component_roots(
    n_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest vertex in each vertex's component, using vectorized union-find with path compression."""
    root = np.arange(n_vertices)
    while (crossing_edges := np.flatnonzero(root[src] != root[dst])).size:
        src = root[src[crossing_edges]]
        dst = root[dst[crossing_edges]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
    return root
