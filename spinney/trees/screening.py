"""Prune split candidates to avoid most of the exact search's shuffle, following CLOUDS (Alsabti, Ranka and Singh, 1998).

Values are first counted in coarse bands, which can be aggregated almost entirely map-side.
Gain is convex in the counts left of a cut, so the gain inside a band is bounded by four corner points:
none of the band on the left, only its negatives, only its positives, or all of it. A band whose bound is
below the node's best gain at a band boundary stays a single entry. The selected cut is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, when

from spinney.functions.impurity import split_gain
from spinney.functions.numbers import magnitude_band
from spinney.operators.joins import can_broadcast
from spinney.storage import checkpoint
from spinney.trees.spec import TreeSpec
from spinney.trees.splits import count_values, enumerate_cuts

_BAND_KEY = ["node", "feature_no", "band"]


def count_candidate_values(
    values_df: DataFrame, spec: TreeSpec, tolerance: float, max_node_size: int
) -> DataFrame:
    """Run ``count_values`` per node, collapsing bands that cannot come within ``tolerance`` of the node's best gain."""
    values_df = values_df.withColumn("band", magnitude_band("value"))
    agg_exprs = [
        "min(value) AS value",
        "max(value) AS highest",
        "count(*) AS n",
        "count_if(outcome) AS ones",
    ]
    bands_df = values_df.groupBy(*_BAND_KEY, "level").agg(*map(expr, agg_exprs))
    bands_df = checkpoint(
        enumerate_cuts(
            bands_df.selectExpr("*", "coalesce(value, ones / n) AS position"),
            ["node"],
            max_node_size,
        )
    )

    gain = split_gain(spec.criterion)
    meets_min_leaf = f"least(left_rows, n_rows - left_rows) >= {spec.min_leaf}"
    gain_cutoffs_df = bands_df.groupBy("node").agg(
        (F.max(when(expr(meets_min_leaf), gain).otherwise(0)) - tolerance).alias("bar")
    )
    corners_expr = (
        "stack(4, 0L, 0L, n - ones, 0L, ones, ones, n, ones) AS (more_rows, more_ones)"
    )
    corner_counts = {
        "left_rows": expr("left_rows + more_rows"),
        "left_positives": expr("left_positives + more_ones"),
    }
    candidate_bands_df = checkpoint(
        bands_df.filter("value < highest")
        .selectExpr("*", corners_expr)
        .withColumns(corner_counts)
        .join(broadcast(gain_cutoffs_df), "node")
        .filter(gain >= col("bar"))
        .select(*_BAND_KEY)
        .distinct()
    )
    if not can_broadcast(candidate_bands_df):
        return count_values(values_df, ["node"])
    value_counts_df = count_values(
        values_df.join(broadcast(candidate_bands_df), _BAND_KEY, "left_semi"), ["node"]
    )
    return value_counts_df.unionByName(
        bands_df.join(broadcast(candidate_bands_df), _BAND_KEY, "left_anti").select(
            *value_counts_df.columns
        )
    )
