"""The storage format for tree models (one row per tree), and batch scoring with stored trees.

A stored tree consists of ``tree_id``, ``model`` and an array of ``nodes``. Trees with the same ``model`` form
an ensemble, whose prediction is the mean of the probabilities stored at the nodes where a row ends up.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit
from pyspark.sql.types import StructType

from spinney.formula import ModelFormula
from spinney.operators.columns import quoted
from spinney.operators.joins import union_by_name
from spinney.parallel import share
from spinney.storage import checkpoint
from spinney.trees.binning import Binning
from spinney.trees.bundles import TreeBundle
from spinney.trees.node_tables import NODE_KEY, depth, roll_up_counts

# Trees are broadcast in bundles of about this many nodes, and each bundle takes one pass over the rows.
BUNDLE_NODES = 250_000
# Maximum number of nodes broadcast at once. Above this, bundles are loaded, applied and destroyed one at a time.
BROADCAST_NODES = 1_000_000
NO_MASKED_FEATURE = "none"
_SPLIT_COUNT_COLUMNS = ["agree", "left_rows", "left_positives", "n_rows", "positives"]


def pack_trees(nodes: DataFrame) -> DataFrame:
    """Convert a node table with a ``model`` column to the storage format of one row per tree."""
    surrogates_expr = "transform(surrogates, rule -> struct(rule.feature, rule.threshold, rule.left_levels, rule.flip))"
    node_expr = f"struct(node, probability, feature, threshold, left_levels, missing_left, {surrogates_expr} AS surrogates)"
    return nodes.groupBy("tree_id", "model").agg(
        expr(f"collect_list({node_expr}) AS nodes")
    )


def unpack_trees(trees: DataFrame) -> DataFrame:
    return trees.selectExpr("tree_id", "model", "inline(nodes)").withColumn(
        "depth", depth()
    )


class SavedModels:
    """Scores rows map-side with broadcast trees, without shuffling the input.

    A numeric value below ``threshold`` or a category in ``left_levels`` goes left, and any other value goes
    right. A missing value follows ``missing_left``, unless surrogates are enabled and one of them applies.
    """

    def __init__(
        self,
        trees: DataFrame,
        formula: ModelFormula,
        bundle_nodes: int = BUNDLE_NODES,
        broadcast_nodes: int = BROADCAST_NODES,
    ):
        self.trees, self.formula = trees, formula
        tree_sizes = sorted(
            trees.selectExpr("model", "tree_id", "size(nodes)").collect()
        )
        self.tree_counts = Counter(model for model, _, _ in tree_sizes)
        self.names = list(self.tree_counts)

        tree_ids_by_bundle = defaultdict(list, {0: []})
        n_nodes = 0
        for _, tree_id, size in tree_sizes:
            if size > broadcast_nodes:
                raise ValueError(
                    f"tree {tree_id} has {size} nodes; raise broadcast_nodes or keep it with save_forest"
                )
            tree_ids_by_bundle[n_nodes // bundle_nodes].append(tree_id)
            n_nodes += size
        self._members = list(tree_ids_by_bundle.values())
        self._bundles = (
            list(map(self._share, self._members)) if n_nodes <= broadcast_nodes else []
        )

    def scores(
        self, df: DataFrame, keep: Sequence[str] = (), surrogates: bool = False
    ) -> DataFrame:
        """Return ``probability`` per row and ``model``, with counts of the steps decided by a surrogate or the default."""
        return self._sum_over_trees(
            df, keep, partial(TreeBundle.measure_leaves, surrogates=surrogates)
        ).selectExpr(
            "* EXCEPT (sums, n_trees)",
            "sums[0] / n_trees AS probability",
            "bigint(sums[1]) AS surrogate_steps",
            "bigint(sums[2]) AS majority_steps",
        )

    def scores_by_depth(
        self, df: DataFrame, deepest: int, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return ``probability`` per row and ``model`` with trees truncated at each ``max_depth`` from 1 to ``deepest``."""
        sums_df = self._sum_over_trees(
            df, keep, partial(TreeBundle.measure_depths, deepest=deepest)
        )
        return _average_probabilities(sums_df).selectExpr(
            "* EXCEPT (place)", "place + 1 AS max_depth"
        )

    def scores_without_each_feature(
        self, df: DataFrame, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return ``probability`` per row and ``model`` with each feature masked in turn and surrogates used instead.

        ``blanked`` names the masked feature, or is 'none'. ``full_probability`` repeats the unmasked score on every row.
        """
        sums_df = self._sum_over_trees(df, keep, TreeBundle.measure_blanks)
        scores_df = _average_probabilities(
            sums_df.selectExpr("*", "sums[0] / n_trees AS full_probability")
        )
        masked_feature = get(lit([NO_MASKED_FEATURE, *self.formula.features]), "place")
        return scores_df.withColumn("blanked", masked_feature).drop("place")

    def node_counts(self, df: DataFrame) -> DataFrame:
        """Return the node table with ``n_rows`` and ``positives`` counted over the labelled rows that reach each node."""
        count_cols = ["n_rows", "positives"]
        counts_df = roll_up_counts(self._count(df, TreeBundle.count_leaves, count_cols))
        return (
            unpack_trees(self.trees)
            .join(counts_df, NODE_KEY, "left")
            .fillna(0, count_cols)
        )

    def split_counts(self, df: DataFrame) -> DataFrame:
        """Return counts per split and rule, over the labelled rows where the rule's feature is not missing.

        ``place`` is the rule index (0 is the primary split). ``left_rows``, ``left_positives``, ``n_rows`` and
        ``positives`` describe the split, and ``agree`` counts the rows that the rule sends in the same direction.
        """
        partial_counts = self._count(
            df, TreeBundle.count_sides, ["place", *_SPLIT_COUNT_COLUMNS]
        )
        return partial_counts.groupBy(*NODE_KEY, "place").agg(
            *(F.sum(name).alias(name) for name in _SPLIT_COUNT_COLUMNS)
        )

    def _count(
        self, df: DataFrame, count: Callable, output_cols: Sequence[str]
    ) -> DataFrame:
        label = quoted(self.formula.label)
        schema = ", ".join(f"{name} bigint" for name in [*NODE_KEY, *output_cols])
        return self._each_bundle(
            df.filter(f"{label} IS NOT NULL"), [f"int({label}) AS label"], count, schema
        )

    def _sum_over_trees(
        self, df: DataFrame, keep: Sequence[str], measure_fn: Callable
    ) -> DataFrame:
        """Sum ``measure_fn`` over each model's trees, returning the id, ``keep``, ``n_trees`` and ``sums`` per row and model."""
        passthrough_cols = [self.formula.id, *keep]
        tree_counts = self.tree_counts
        result_fields = StructType.fromDDL(
            "model string, n_trees bigint, sums array<double>"
        )
        schema = StructType(
            [*(df.schema[name] for name in passthrough_cols), *result_fields]
        )

        def compute_sums(
            bundle: TreeBundle, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for chunk, *pairs in bundle.pairs(batches):
                for model, sums in bundle.sums_by_model(measure_fn(bundle, *pairs)):
                    sums_array = pa.FixedSizeListArray.from_arrays(
                        sums.ravel(), sums.shape[1]
                    ).cast(pa.list_(pa.float64()))
                    result_arrays = [
                        pa.repeat(model, len(sums)),
                        pa.repeat(tree_counts[model], len(sums)),
                        sums_array,
                    ]
                    yield pa.record_batch(
                        [*chunk.select(passthrough_cols).columns, *result_arrays],
                        schema.names,
                    )

        sums_df = self._each_bundle(
            df, list(map(quoted, passthrough_cols)), compute_sums, schema
        )
        if len(self._members) == 1:
            return sums_df
        merge_expr = (
            "(so_far, more) -> zip_with(so_far, more, (x, y) -> coalesce(x, 0) + y)"
        )
        deterministic_sum = expr(
            f"aggregate(array_sort(collect_list(sums)), array(0D), {merge_expr}) AS sums"
        )
        return sums_df.groupBy(*passthrough_cols, "model", "n_trees").agg(
            deterministic_sum
        )

    def _each_bundle(
        self,
        df: DataFrame,
        passthrough_exprs: list[str],
        map_fn: Callable,
        schema: StructType | str,
    ) -> DataFrame:
        def apply_bundle(binning: Binning, bundle: Broadcast) -> DataFrame:
            input_df = df.selectExpr(*binning.inputs(df), *passthrough_exprs)
            return input_df.mapInArrow(
                lambda batches: map_fn(bundle.value, batches), schema
            )

        if self._bundles:
            return union_by_name(apply_bundle(*bundle) for bundle in self._bundles)
        results = []
        for binning, bundle in map(self._share, self._members):
            results.append(checkpoint(apply_bundle(binning, bundle)))
            bundle.destroy()
        return union_by_name(results)

    def _share(self, tree_ids: list[int]) -> tuple[Binning, Broadcast]:
        tree_records = (
            self.trees.filter(col("tree_id").isin(tree_ids)).toArrow().to_pylist()
        )
        bundle = TreeBundle(tree_records, self.formula.features)
        return bundle.binning, share(self.trees.sparkSession, bundle)


def _average_probabilities(sums_df: DataFrame) -> DataFrame:
    exploded_df = sums_df.selectExpr(
        "* EXCEPT (sums)", "posexplode(sums) AS (place, total)"
    )
    return exploded_df.selectExpr(
        "* EXCEPT (total, n_trees)", "total / n_trees AS probability"
    )
