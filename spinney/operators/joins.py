"""Joins and set operations on ids and lookup keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from spinney.operators.columns import quoted, drop_null_keys

BROADCAST_BYTES = 32 * 2**20
ROWS_PER_SALT = 500_000
# Maximum number of keys to salt. Any other key has under 1/HOT_KEYS of the rows and is joined unsalted.
HOT_KEYS = 10_000


def can_broadcast(table: DataFrame) -> bool:
    """Check if a table fits the broadcast limit by scanning it; Spark's estimate is compressed file size or a guess."""
    row_overhead = 16 * len(table.columns)
    size_bytes = table.selectExpr(
        f"sum(octet_length(string(struct(*))) + {row_overhead})"
    ).first()[0]
    return (size_bytes or 0) < BROADCAST_BYTES


class LookupTable(NamedTuple):
    """A table that is unique on ``key``, with a flag for whether it is small enough to broadcast."""

    table: DataFrame
    key: str
    is_small: bool

    @classmethod
    def measured(cls, table: DataFrame, key: str) -> LookupTable:
        return cls(table, key, can_broadcast(table))


def join_lookups(facts: DataFrame, id_column: str, *lookups: LookupTable) -> DataFrame:
    """Left join lookup tables to a fact table whose join keys may be heavily skewed.

    No fact row is dropped or duplicated; unmatched or null keys produce nulls. Small tables are broadcast.
    Large tables use a salted join: each hot key, including null, gets a number of salts proportional to
    its row count, and its lookup row is replicated once per salt.
    """
    enriched = facts
    for table, key, is_small in lookups:
        output_columns = enriched.columns + [
            name for name in table.columns if name != key
        ]
        if is_small:
            enriched = enriched.join(broadcast(table), key, "left")
        else:
            enriched = _salted_join(enriched, table, key, id_column, facts)
        enriched = enriched.selectExpr(*map(quoted, output_columns))
    return enriched


def _salted_join(
    facts: DataFrame, table: DataFrame, key: str, id_column: str, base_facts: DataFrame
) -> DataFrame:
    """Left join with hot keys salted. Keys are counted in ``base_facts`` to avoid recomputing earlier joins."""
    key_hash = xxhash64(col(quoted(key)).cast(facts.schema[key].dataType))
    hot_keys = broadcast(
        base_facts.groupBy(key_hash.alias("_digest"))
        .agg(ceil(count("*") / ROWS_PER_SALT).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"), "_digest")
        .limit(HOT_KEYS)
    )
    n_salts = coalesce("_salts", lit(1))
    facts, table = (
        df.withColumn("_digest", key_hash).join(hot_keys, "_digest", "left")
        for df in (facts, table)
    )
    replicated = table.withColumn("_salt", explode(sequence(lit(0), n_salts - 1))).drop(
        "_digest", "_salts"
    )
    return facts.withColumn("_salt", pmod(xxhash64(id_column), n_salts)).join(
        replicated, [key, "_salt"], "left"
    )


def latest_per_key(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Deduplicate to the last row per key by ``order``, using partial aggregation before the shuffle."""
    value_columns = [name for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*order)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*rows.columns)


def outer_join_on_id(rows: DataFrame, other: DataFrame, id_column: str) -> DataFrame:
    """Full outer join two DataFrames on the id column."""
    return rows.join(other, id_column, "full")


def shuffled(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join when both sides grow with the data, so neither is broadcast through the driver.

    Spark would choose a broadcast based on source file size, which can be a tiny fraction of the in-memory size.
    """
    return table.hint("merge")


def subset_by_ids(rows: DataFrame, ids: DataFrame, id_column: str) -> DataFrame:
    return rows.join(shuffled(ids.select(id_column)), id_column, "left_semi")


def except_ids(rows: DataFrame, ids: DataFrame, id_column: str) -> DataFrame:
    return rows.join(shuffled(ids.select(id_column)), id_column, "left_anti")


def select_distinct_keys(rows: DataFrame, key: str) -> DataFrame:
    return drop_null_keys(rows, key).select(key).distinct()


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_source(tables: Mapping[str | int, DataFrame], name: str) -> DataFrame:
    """Union tables, tagging each row with its source table's key in a leading column called ``name``."""
    return union_by_name(
        table.select(lit(key).alias(name), "*") for key, table in tables.items()
    )
