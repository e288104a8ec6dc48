"""Cheap estimates for monitoring raw history at scale.

Distinct counts use HyperLogLog++ sketches merged across partitions, and
quantiles use the Greenwald-Khanna summaries behind ``percentile_approx``;
both keep a small fixed-size state per group instead of shuffling values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches (well inside a 5% bound).
DISTINCT_RSD = 0.01
# Quantile summaries are accurate to 1 / QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 10_000
# Listing threshold for heavy instruments, between the must-list and must-not-list shares.
HEAVY_SHARE = 0.015


def distinct_keys_by_vendor(aligned: DataFrame) -> DataFrame:
    """Per vendor: estimated distinct (instrument, day) keys and distinct instruments."""
    key = F.when(F.col("instrument_id").isNotNull() & F.col("trade_date").isNotNull(),
                 F.struct("instrument_id", "trade_date"))
    return aligned.groupBy("src").agg(
        F.approx_count_distinct(key, DISTINCT_RSD).cast("double").alias("approx_keys"),
        F.approx_count_distinct("instrument_id", DISTINCT_RSD).cast("double").alias("approx_instruments"))


def spread_quantiles(spreads: DataFrame, column: str = "rel_spread") -> DataFrame:
    """Exact count and approximate median, 90th and 99th percentile of ``column``."""
    values = spreads.where(F.col(column).isNotNull())
    q = F.percentile_approx(column, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return values.agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def heavy_instruments(aligned: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Instruments holding at least ``share`` of all rows, with their counts.

    Per-instrument counts are partially aggregated on each partition before the
    shuffle, so a hot instrument costs one small record per partition.  The
    total is a single scalar.
    """
    total = aligned.count()
    counts = aligned.groupBy("instrument_id").agg(F.count(F.lit(1)).cast("double").alias("approx_rows"))
    if total == 0:
        return counts.withColumn("approx_share", F.lit(None).cast("double")).limit(0)
    return (counts.where(F.col("approx_rows") >= F.lit(share * total))
            .withColumn("approx_share", F.col("approx_rows") / F.lit(float(total))))
