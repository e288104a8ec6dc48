"""Keyed writes expressed as joins: replace-on-key, update-one-column, insert-ignore.

Parquet has no MERGE or PRIMARY KEY, so each write computes the whole new
table as a DataFrame.  Keys compare NULL-safely.  All joins are equi-joins on
the key, so Spark hash-partitions both sides on it (or broadcasts a side
that adaptive execution measures as small).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aurum.functions.columns import null_safe_equal
from aurum.operators.survivorship import keep_best


def _anti(target: DataFrame, new: DataFrame, keys: Sequence[str], distinct: bool = False) -> DataFrame:
    """Rows of ``target`` whose key does not occur in ``new`` (NULL equal to NULL).

    With ``distinct``, repeated keys of ``new`` are collapsed first (partially,
    on each map partition), so a key stored many times does not swamp one task.
    """
    new_keys = new.select(*keys)
    if distinct:
        new_keys = new_keys.distinct()
    new_keys = new_keys.alias("_n")
    t = target.alias("_t")
    return t.join(new_keys, null_safe_equal("_t", "_n", keys), "left_anti").select(
        *[F.col(f"_t.{c}").alias(c) for c in target.columns])


def upsert(target: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert new keys and replace whole rows on matching keys; never delete.

    ``new`` must hold one row per key.  Every non-key column takes the new
    value, NULL included.
    """
    return _anti(target, new, keys).unionByName(new.select(*target.columns))


def upsert_columns(target: DataFrame, new: DataFrame, keys: Sequence[str],
                   update: Sequence[str]) -> DataFrame:
    """Insert new keys; on a match update only ``update`` columns; never delete.

    A presence flag picks each column's side, because ``coalesce`` would wrongly
    keep the old value when the new one is NULL.
    """
    t = target.withColumn("_in_t", F.lit(True)).alias("_t")
    n = new.withColumn("_in_n", F.lit(True)).alias("_n")
    joined = t.join(n, null_safe_equal("_t", "_n", keys), "full_outer")
    in_new = F.col("_n._in_n").isNotNull()
    in_old = F.col("_t._in_t").isNotNull()
    cols: list[Column] = []
    for c in target.columns:
        if c in keys:
            cols.append(F.when(in_new, F.col(f"_n.{c}")).otherwise(F.col(f"_t.{c}")).alias(c))
        elif c in update:
            cols.append(F.when(in_new, F.col(f"_n.{c}")).otherwise(F.col(f"_t.{c}")).alias(c))
        else:
            new_value = F.col(f"_n.{c}") if c in new.columns else F.lit(None)
            cols.append(F.when(in_old, F.col(f"_t.{c}")).otherwise(new_value)
                        .cast(target.schema[c].dataType).alias(c))
    return joined.select(*cols)


def insert_ignore(target: DataFrame, new: DataFrame, keys: Sequence[str] | None,
                  order: Sequence[Column] = ()) -> DataFrame:
    """Keep every target row unchanged and add one row per new key the target lacks.

    ``order`` picks the representative among new rows sharing a key.  With
    ``keys=None`` nothing can conflict, so this is a plain bag append.
    """
    if keys is None:
        return target.unionByName(new.select(*target.columns))
    one_per_key = keep_best(new, keys, list(order) or [F.lit(1)])
    return target.unionByName(_anti(one_per_key, target, keys, distinct=True).select(*target.columns))


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that have a NULL part or occur in more than one row, with counts."""
    any_null = None
    for k in keys:
        c = F.col(k).isNull()
        any_null = c if any_null is None else any_null | c
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(any_null | (F.col("n_rows") > 1)))
