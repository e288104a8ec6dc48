"""Quality checks on the price fact, fused into one scan.

Check 1 counts keys stored more than once, check 2 rows missing instrument
id, trade date or close, check 3 rows with any of open, high, low, close at or
below zero (a NULL alone never counts).  The report keeps one message per
check with a non-zero count, in that fixed order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aurum.schemas import PRICE_KEY

CHECKS = (
    (1, "duplicate_keys", "Duplicate keys in core_fact_prices_eod: "),
    (2, "null_fields", "Nulls in key fields: "),
    (3, "non_positive", "Non-positive OHLC rows: "),
)

REQUIRED = ("instrument_id", "trade_date", "close")
POSITIVE = ("open", "high", "low", "close")


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def null_field_flag(required: Sequence[str] = REQUIRED) -> Column:
    return _any([F.col(c).isNull() for c in required])


def non_positive_flag(positive: Sequence[str] = POSITIVE) -> Column:
    # NULL <= 0 is NULL; coalesce so that a NULL value alone never trips the check.
    return F.coalesce(_any([F.col(c) <= 0 for c in positive]), F.lit(False))


def check_counts(prices: DataFrame, keys: Sequence[str] = PRICE_KEY) -> DataFrame:
    """One row (duplicate_keys, null_fields, non_positive) from a single scan.

    Rows are partially aggregated per key before the shuffle, then the per-key
    counts fold into three totals.  Empty input gives zeros, never NULLs.
    """
    per_key = prices.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(null_field_flag()).alias("nulls"),
        F.count_if(non_positive_flag()).alias("nonpos"),
    )
    return per_key.agg(
        F.count_if(F.col("n") > 1).cast("long").alias("duplicate_keys"),
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("long").alias("null_fields"),
        F.coalesce(F.sum("nonpos"), F.lit(0)).cast("long").alias("non_positive"),
    )


def report(counts: DataFrame) -> DataFrame:
    """Unpivot the three counts into messages, keeping only failing checks."""
    rows = [
        F.struct(F.lit(no).alias("check_no"), F.lit(name).alias("check_name"),
                 F.col(name).alias("violations"), F.lit(prefix).alias("prefix"))
        for no, name, prefix in CHECKS
    ]
    return (counts.select(F.explode(F.array(*rows)).alias("c"))
            .select(F.col("c.check_no").cast("int").alias("check_no"),
                    F.col("c.check_name").alias("check_name"),
                    F.col("c.violations").cast("long").alias("violations"),
                    F.concat(F.col("c.prefix"), F.col("c.violations").cast("string")).alias("message"))
            .where(F.col("violations") > 0))


def duplicate_key_count(prices: DataFrame, keys: Sequence[str] = PRICE_KEY) -> DataFrame:
    return (prices.groupBy(*keys).count()
            .agg(F.count_if(F.col("count") > 1).cast("long").alias("violations")))


def null_field_count(prices: DataFrame) -> DataFrame:
    return prices.agg(F.count_if(null_field_flag()).cast("long").alias("violations"))


def non_positive_count(prices: DataFrame) -> DataFrame:
    return prices.agg(F.count_if(non_positive_flag()).cast("long").alias("violations"))


def violation_rows(prices: DataFrame) -> DataFrame:
    """Quarantine view: rows tripping check 2 or 3, with one flag per check."""
    return (prices.withColumn("null_field", null_field_flag())
            .withColumn("non_positive", non_positive_flag())
            .where(F.col("null_field") | F.col("non_positive")))


def by_instrument(prices: DataFrame) -> DataFrame:
    """The checks broken down per instrument (NULL id forms its own row)."""
    per_key = prices.groupBy("instrument_id", "trade_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(null_field_flag()).alias("nulls"),
        F.count_if(non_positive_flag()).alias("nonpos"),
    )
    return per_key.groupBy("instrument_id").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.count_if(F.col("n") > 1).cast("long").alias("dup_keys"),
        F.sum("nulls").cast("long").alias("null_fields"),
        F.sum("nonpos").cast("long").alias("non_positive"),
    )
