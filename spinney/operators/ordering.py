"""Running totals, row numbers and top-k queries that avoid sorting a whole group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import first, lag, lit, row_number, spark_partition_id

from spinney.storage import checkpoint

SLICE_COLUMN = "slice_no"
# Groups known to have at most this many rows use a regular window function.
WINDOW_ROWS = 500_000


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    sum_columns: Sequence[str],
    largest_group: int | None = None,
    lagged: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total ``<name>_so_far`` and a group total ``<name>_total`` for each of ``sum_columns``.

    Rows are range-partitioned evenly. Each partition gets its offset from a carry row that sorts
    first, so a window never spans more than one partition of one group. The result keeps the
    partition id in ``SLICE_COLUMN``, which later windows can partition by without another shuffle.

    Args:
        order: Sort key. Must be unique within a group; aggregate ties first.
        largest_group: Guaranteed upper bound on the rows per group, if known.
        lagged: Columns that increase with ``order``; the previous row's value is added as ``<name>_before``.
    """
    if by and largest_group is not None and largest_group <= WINDOW_ROWS:
        return _add_cumulative_columns(
            df.withColumn(SLICE_COLUMN, lit(0)),
            Window.partitionBy(*by).orderBy(*order),
            sum_columns,
            lagged,
        )

    # Range boundaries are sampled, so checkpoint to keep the partitions stable across both reads.
    marker_columns = {SLICE_COLUMN: spark_partition_id(), "_is_row": lit(True)}
    partitioned = checkpoint(
        df.repartitionByRange(*by, *order).withColumns(marker_columns)
    )
    partition_window = Window.partitionBy(*by, SLICE_COLUMN).orderBy("_is_row", *order)
    if partitioned.rdd.getNumPartitions() <= 1:
        return _add_cumulative_columns(
            partitioned, partition_window, sum_columns, lagged
        ).drop("_is_row")

    subtotals = partitioned.groupBy("_is_row", *by, SLICE_COLUMN).agg(
        *(F.sum(name).alias(name) for name in sum_columns),
        *(F.max(name).alias(name) for name in lagged),
    )
    carry_rows = _add_cumulative_columns(
        subtotals,
        Window.partitionBy("_is_row", *by).orderBy(SLICE_COLUMN),
        sum_columns,
        lagged,
    ).selectExpr(
        *by,
        SLICE_COLUMN,
        "false AS _is_row",
        *(f"{name}_so_far - {name} AS {name}" for name in sum_columns),
        *(f"{name}_total" for name in sum_columns),
        *(f"{name}_before AS {name}" for name in lagged),
    )
    with_carry_rows = partitioned.unionByName(carry_rows, allowMissingColumns=True)
    return (
        _add_cumulative_columns(
            with_carry_rows, partition_window, sum_columns, lagged, carried=True
        )
        .filter("_is_row")
        .drop("_is_row")
    )


def _add_cumulative_columns(
    df: DataFrame,
    window: WindowSpec,
    sum_columns: Sequence[str],
    lagged: Sequence[str],
    carried: bool = False,
) -> DataFrame:
    running_frame, full_frame = (
        window.rowsBetween(Window.unboundedPreceding, end)
        for end in (0, Window.unboundedFollowing)
    )
    new_columns = {f"{name}_before": lag(name).over(window) for name in lagged}
    for name in sum_columns:
        total = F.sum(name)
        new_columns[f"{name}_so_far"] = total.over(running_frame)
        new_columns[f"{name}_total"] = (
            first(f"{name}_total").over(running_frame)
            if carried
            else total.over(full_frame)
        )
    return df.withColumns(new_columns)


def with_row_number(
    df: DataFrame,
    output_column: str,
    order: Sequence[str | Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers, starting at 1 within each group."""
    numbered = with_running_totals(df.withColumn("_one", lit(1)), by, order, ["_one"])
    return numbered.withColumnRenamed("_one_so_far", output_column).drop(
        "_one", "_one_total", SLICE_COLUMN
    )


def top_k(
    df: DataFrame, order: Sequence[str | Column], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows per group, ranked in ``place``. Each task emits only its local top ``k``."""
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    if not by:
        return df.orderBy(*order).limit(k).withColumn("place", rank)
    return df.withColumn("place", rank).filter(f"place <= {k}")


def head(df: DataFrame, id_column: str, n: int = 5) -> DataFrame:
    """Return the ``n`` rows with the lowest ids, numbered in ``row_no``."""
    return top_k(df, [id_column], n).withColumnRenamed("place", "row_no")
