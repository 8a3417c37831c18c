"""Near-duplicate detection using a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples a few MinHash functions and buckets its documents into children by their hash values.
Similar documents keep colliding in some child, while dissimilar ones separate quickly. Small nodes are compared
exhaustively, first by sketch and then on the full shingle sets. Pairs never leave the task that compares them, so
the row count grows only linearly with the size of a cluster of similar documents. All trees are built together,
with one shuffle per level while a node is too large for a task, and within that task afterwards.

Duplicates would never separate, so they are merged up front. Identical shingle sets enter the trees only once. Each
document is also compared with the pivot it collides with in the most nodes, which merges a cluster of near
duplicates with one comparison per member. Documents already in the same component are not compared again.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from spinney.llm.components import connected_components
from spinney.llm.minhash import (
    LINKS,
    MEMBER_SCHEMA,
    SKETCH_SCHEMA,
    SUSPECTS,
    SimilarityConfig,
    branch,
    confirm_links,
    find_suspects,
    sketch_texts,
)
from spinney.llm.texts import column, sanitize_text
from spinney.operators.columns import create_literal_table
from spinney.operators.joins import can_broadcast, union_by_name
from spinney.storage import checkpoint

# Pivot comparisons run at the first level, then at this interval of levels for nodes that are still oversized.
_PIVOT_INTERVAL = 5


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept`` flag.

    Shingles are built from the full text after ASCII lowercasing. A text shorter than the shingle size forms a
    single shingle. A null or empty text has no shingles and matches nothing. Ids must be integers. Rows that share
    an id are treated as one document, with the matches of all their texts. A row with a null id cannot be matched,
    so it is kept and has a null component.
    """
    texts = docs.select(
        column(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    sketched = checkpoint(
        texts.mapInArrow(partial(sketch_texts, similarity), SKETCH_SCHEMA)
    )
    eligible = sketched.filter("n_shingles > 0 AND id IS NOT NULL")
    if not eligible.groupBy("id").count().filter("count > 1").isEmpty():
        # Deduplicate so that duplicate rows do not fan out in the joins on id.
        texts = texts.distinct()
        eligible = eligible.dropDuplicates(["id", "fingerprint"])
    id_ranges = eligible.groupBy("fingerprint").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    with_first_id = eligible.join(
        checkpoint(id_ranges.filter("first < last")), "fingerprint", "left"
    )
    with_first_id = checkpoint(
        with_first_id.withColumn("first", coalesce("first", "id")),
        release_shuffles=True,
    )

    edges = _ChosenPathJoin(
        texts, with_first_id.filter("id = first"), similarity
    ).links()
    labels = connected_components(
        edges.unionByName(
            with_first_id.filter("id > first").selectExpr("first AS a", "id AS b")
        )
    )
    component = coalesce("component", "id")
    return sketched.join(labels, "id", "left").select(
        col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns, deduplicated by id and text."""
    labeled = find_near_duplicates(
        docs.select(column(id_column), column(text_column)).toDF("doc_id", "text"),
        similarity,
    )
    by_id = labeled.groupBy("doc_id").agg(
        bool_and("kept").alias("kept"), count("*").alias("rows")
    )
    flagged_ids = checkpoint(by_id.filter("NOT kept OR rows > 1"))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = _broadcast_if_small(ids.select("doc_id")).alias("ids")
        return docs.alias("docs").join(
            ids, column(id_column, "docs").eqNullSafe(col("ids.doc_id")), how
        )

    unique_docs = filter_by_ids(flagged_ids, "left_anti")
    repeated_ids = flagged_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(repeated_ids, "left_semi").dropDuplicates(
            [id_column, text_column]
        )
    )


def _broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Broadcast the ids if they are small enough, to avoid shuffling the texts they are joined with."""
    return broadcast(ids) if can_broadcast(ids) else ids


class _ChosenPathJoin:
    """Find enough edges to recover the connected components of the similarity graph.

    A member is a row with a document's ``id``, its currently known ``component``, and a tree ``node``.
    Inputs to joins on node are checkpointed first, so that Spark can split skewed partitions.
    """

    def __init__(
        self, texts: DataFrame, sketched: DataFrame, similarity: SimilarityConfig
    ):
        self.texts = texts
        self.sketched = sketched
        self.similarity = similarity
        self.sketches = sketched.select("id", "n_shingles", "sketch")
        self.confirmed = create_literal_table(texts.sparkSession, [], LINKS)

    def links(self) -> DataFrame:
        similarity, task_inputs = self.similarity, []
        members = self.sketched.selectExpr(
            "id", "id AS component", "explode(roots) AS node"
        )
        for depth in range(1, similarity.max_depth + 1):
            members = (
                self._merged_with_pivots(members, depth)
                if depth % _PIVOT_INTERVAL == 1
                else members
            )
            with_sizes = _with_node_sizes(checkpoint(members)).withColumn(
                "depth", lit(depth)
            )
            should_split = (col("outsiders") > similarity.task_members) & (
                col("depth") < similarity.max_depth
            )
            task_inputs.append(with_sizes.filter(~should_split))
            if (oversized := with_sizes.filter(should_split)).isEmpty():
                break
            members = oversized.join(self.sketches, "id").mapInArrow(
                partial(branch, similarity), MEMBER_SCHEMA
            )
        self._confirm(self._suspects(self._tiles(union_by_name(task_inputs))))
        return self.confirmed

    def _merged_with_pivots(self, members: DataFrame, depth: int) -> DataFrame:
        """Compare each document with one pivot. Return the members of non-singleton nodes with updated components."""
        pivot_aggs = (
            min_by(name, xxhash64("id", lit(depth))).alias(f"pivot_{name}")
            for name in ("id", "component")
        )
        nodes = (
            members.groupBy("node")
            .agg(*pivot_aggs, count("*").alias("size"))
            .filter("size > 1")
        )
        with_pivots = checkpoint(
            members.join(checkpoint(nodes, release_shuffles=True), "node"),
            release_shuffles=True,
        )

        collisions = (
            with_pivots.filter("component != pivot_component")
            .repartition("id")
            .groupBy("id", "pivot_id")
            .count()
        )
        # At the first level, a matching pair collides about once per tree. At deeper levels, all members are similar.
        candidates = collisions.filter(
            col("count") >= (self.similarity.trees() // 2 if depth == 1 else 1)
        )
        best_pivots = candidates.groupBy("id").agg(
            F.max(struct("count", "pivot_id"))["pivot_id"].alias("a")
        )
        self._confirm(
            best_pivots.selectExpr("sort_array(array(a, id)) AS ids").distinct()
        )
        labeled = with_pivots.select("id", "node").join(
            connected_components(self.confirmed), "id", "left"
        )
        return labeled.withColumn("component", coalesce("component", "id"))

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Split large nodes into blocks of bounded size and assign each member to its tiles (pairs of blocks).

        Members outside the node's largest component get separate "outer" blocks, and every block is paired with each
        outer block.
        """
        block_size = self.similarity.task_members
        is_outer = col("component") != col("largest")
        n_outer = ceil(col("outsiders") / block_size)
        n_inner = ceil(col("insiders") / block_size)
        block = when(is_outer, pmod(xxhash64("id"), n_outer)).otherwise(
            n_outer + pmod(xxhash64("id"), n_inner)
        )
        partner_blocks = sequence(
            lit(0), when(is_outer, n_outer + n_inner).otherwise(n_outer) - 1
        )
        tiles = transform(
            partner_blocks,
            lambda other: xxhash64("node", least(block, other), greatest(block, other)),
        )
        is_small = col("outsiders") + col("insiders") <= 2 * block_size
        tile = explode(when(is_small, array("node")).otherwise(tiles))
        return members.select("id", "component", "depth", tile.alias("tile"))

    def _suspects(self, tiles: DataFrame) -> DataFrame:
        members = (
            tiles.join(self.sketches, "id")
            .repartition("tile")
            .sortWithinPartitions("tile")
        )
        return members.mapInArrow(
            partial(find_suspects, self.similarity), SUSPECTS
        ).distinct()

    def _confirm(self, candidates: DataFrame) -> None:
        """Verify each candidate set of ``ids`` on the full shingle sets and append the edges to ``confirmed``."""
        members = candidates.select(
            xxhash64("ids").alias("set"), explode("ids").alias("id")
        )
        members = checkpoint(members, release_shuffles=True)
        if members.isEmpty():
            return
        candidate_texts = self.texts.join(
            _broadcast_if_small(checkpoint(members.select("id").distinct())),
            "id",
            "left_semi",
        )
        texts = (
            members.join(candidate_texts, "id")
            .repartition("set")
            .sortWithinPartitions("set", "id")
        )
        edges = texts.mapInArrow(
            partial(confirm_links, self.similarity), LINKS
        ).distinct()
        self.confirmed = self.confirmed.union(checkpoint(edges, release_shuffles=True))


def _with_node_sizes(members: DataFrame) -> DataFrame:
    """Add each node's ``largest`` component and the member counts in and outside it. Drop single-component nodes."""
    by_component = members.groupBy("node", "component").count()
    nodes = by_component.groupBy("node").agg(
        max_by("component", "count").alias("largest"),
        F.max("count").alias("insiders"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    return checkpoint(members.join(checkpoint(nodes.filter("outsiders > 0")), "node"))
