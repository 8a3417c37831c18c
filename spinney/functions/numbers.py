"""Bucketing of numeric values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def magnitude_band(column: str) -> Column:
    """Return a bucket index that is non-decreasing in the value. Near 1, a bucket spans about 1.5% of the value.

    The buckets need no pass over the data, and their cardinality is low enough for map-side partial
    aggregation to do almost all the work before a shuffle.
    """
    return expr(f"signum({column}) * rint(512 * sqrt(sqrt(sqrt(abs({column})))))")
