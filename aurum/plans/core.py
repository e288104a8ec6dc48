"""Golden-copy queries over a folder of tables.

Each function takes ``(spark, root)``, where ``root`` holds the Parquet
tables, and returns a lazy DataFrame.  ``KEY_VIOLATIONS_SQL`` states
one result in plain SQL over views named like the tables, for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum import DEFAULT_PRIORITY
from aurum.functions.columns import load_date, priority_label
from aurum.operators import actions as act
from aurum.operators import merge
from aurum.operators import survivorship as sv
from aurum.plans.inputs import aligned_prices, golden, ranked_prices
from aurum.schemas import ACTION_KEY, DIM_KEY, PRICE_KEY
from aurum.session import new_run_dir
from aurum.sources.golden_store import GoldenStore
from aurum.sources.tables import read_table

KEY_VIOLATIONS_SQL = """
SELECT 'core_fact_prices_eod' AS table_name, instrument_id, trade_date, count(*) AS n_rows
FROM core_fact_prices_eod GROUP BY instrument_id, trade_date
HAVING count(*) > 1 OR instrument_id IS NULL OR trade_date IS NULL
UNION ALL
SELECT 'core_dim_instrument' AS table_name, instrument_id, CAST(NULL AS DATE) AS trade_date, count(*) AS n_rows
FROM core_dim_instrument GROUP BY instrument_id
HAVING count(*) > 1 OR instrument_id IS NULL
"""

GOLDEN_AS_OF_CUTOFF = dt.date(2026, 11, 1)
INCREMENTAL_CUTOFF = dt.date(2026, 12, 1)


# ---------------------------------------------------------------------- queries
def union_vendor_prices(spark: SparkSession, root: str) -> DataFrame:
    """Three raw vendor price tables aligned to one shape and tagged with their vendor."""
    return aligned_prices(spark, root)


def rank_sources(spark: SparkSession, root: str) -> DataFrame:
    """Aligned raw price rows with the survivorship priority rank attached."""
    return ranked_prices(spark, root)


def golden_prices(spark: SparkSession, root: str) -> DataFrame:
    """The golden end-of-day price per instrument and day, whole from the best vendor."""
    return golden(spark, root)


def upsert_prices(spark: SparkSession, root: str) -> DataFrame:
    """The previous price fact with golden rows replacing or adding keys; nothing deleted."""
    target = read_table(spark, root, "core_fact_prices_eod")
    return sv.golden_upsert(ranked_prices(spark, root), target)


def instrument_dimension(raw_prices: list[DataFrame], priority=DEFAULT_PRIORITY) -> DataFrame:
    ids = raw_prices[0].select("instrument_id")
    for df in raw_prices[1:]:
        ids = ids.union(df.select("instrument_id"))
    return ids.distinct().select("instrument_id", priority_label(priority).alias("source_primary"),
                                 F.lit(None).cast("string").alias("currency"))


def _raw_price_tables(spark: SparkSession, root: str) -> list[DataFrame]:
    return [read_table(spark, root, t) for t in ("raw_yf_prices", "raw_stooq_prices", "raw_av_adjusted")]


def instrument_dim(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ids of the three raw price tables, with the priority label and no currency."""
    return instrument_dimension(_raw_price_tables(spark, root))


def upsert_instruments(spark: SparkSession, root: str) -> DataFrame:
    """The previous dimension merged with the derived one; only the label is updated."""
    target = read_table(spark, root, "core_dim_instrument")
    return merge.upsert_columns(target, instrument_dim(spark, root), DIM_KEY, ("source_primary",))


def corporate_actions(spark: SparkSession, root: str) -> DataFrame:
    """Raw Yahoo action rows classified into DIV and SPLIT events, real ones only."""
    return act.corporate_actions(read_table(spark, root, "raw_yf_actions"))


def insert_actions(spark: SparkSession, root: str) -> DataFrame:
    """Previous actions plus one row per newly seen (instrument, date, type)."""
    target = read_table(spark, root, "core_fact_corporate_actions")
    order = [F.col(c).desc_nulls_last() for c in act.ACTION_ORDER]
    return merge.insert_ignore(target, corporate_actions(spark, root), ACTION_KEY, order)


def append_actions(spark: SparkSession, root: str) -> DataFrame:
    """The literal unkeyed insert: previous actions plus every classified action."""
    target = read_table(spark, root, "core_fact_corporate_actions")
    return merge.insert_ignore(target, corporate_actions(spark, root), None)


def key_violations_of(prices: DataFrame, dim: DataFrame) -> DataFrame:
    p = merge.key_violations(prices, PRICE_KEY).select(
        F.lit("core_fact_prices_eod").alias("table_name"), "instrument_id", "trade_date",
        F.col("n_rows").cast("long").alias("n_rows"))
    d = merge.key_violations(dim, DIM_KEY).select(
        F.lit("core_dim_instrument").alias("table_name"), "instrument_id",
        F.lit(None).cast("date").alias("trade_date"), F.col("n_rows").cast("long").alias("n_rows"))
    return p.unionByName(d)


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """NULL or repeated primary keys in the price fact and the dimension."""
    return key_violations_of(read_table(spark, root, "core_fact_prices_eod"),
                             read_table(spark, root, "core_dim_instrument"))


def compact_raw_prices(spark: SparkSession, root: str) -> DataFrame:
    """Raw price history compacted to one row per vendor, instrument and day."""
    return sv.compact_vendor_rows(aligned_prices(spark, root))


def latest_golden_close(spark: SparkSession, root: str) -> DataFrame:
    """The most recent golden row of each instrument, with its vendor."""
    g = golden(spark, root).where(F.col("instrument_id").isNotNull() & F.col("trade_date").isNotNull())
    best = sv.keep_best(g, ("instrument_id",), [F.col("trade_date").desc()])
    return best.select("instrument_id", "trade_date", "close", "adj_close", "source_primary")


def source_win_counts(spark: SparkSession, root: str) -> DataFrame:
    """Golden days supplied per instrument and vendor, with first/last day and share."""
    from pyspark.sql import Window
    wins = golden(spark, root).groupBy("instrument_id", "source_primary").agg(
        F.count(F.lit(1)).alias("days"), F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"))
    total = F.sum("days").over(Window.partitionBy("instrument_id"))
    return wins.withColumn("share", F.col("days").cast("double") / total)


def change_report(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each price key as insert, keep, update or same between two facts."""
    o = old.withColumn("_in", F.lit(True)).alias("o")
    n = new.withColumn("_in", F.lit(True)).alias("n")
    joined = o.join(n, (F.col("o.instrument_id") == F.col("n.instrument_id"))
                    & (F.col("o.trade_date") == F.col("n.trade_date")), "full_outer")
    same = None
    for c in ("open", "high", "low", "close", "adj_close", "volume", "source_primary"):
        eq = F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
        same = eq if same is None else same & eq
    change = (F.when(F.col("o._in").isNull(), F.lit("insert"))
              .when(F.col("n._in").isNull(), F.lit("keep"))
              .when(same, F.lit("same")).otherwise(F.lit("update")))
    return joined.select(
        F.coalesce(F.col("n.instrument_id"), F.col("o.instrument_id")).alias("instrument_id"),
        F.coalesce(F.col("n.trade_date"), F.col("o.trade_date")).alias("trade_date"),
        change.alias("change"),
        F.col("o.source_primary").alias("old_source"), F.col("n.source_primary").alias("new_source"),
        F.col("o.close").alias("old_close"), F.col("n.close").alias("new_close"))


def rebuild_changes(ranked: DataFrame, old: DataFrame) -> DataFrame:
    """What rebuilding from ``ranked`` raw rows changes in the price fact ``old``, in one shuffle.

    Raw rows and old rows are unioned and folded per key: the greatest of the
    raw rows' survivorship structs is the new golden row (the same order as
    the top-1 window), and the old row rides along.  This replaces a window
    shuffle plus a full outer join with a single aggregation on the key.
    """
    values = ("open", "high", "low", "close", "adj_close", "volume")
    cand = F.struct((-F.col("pri")).alias("neg_pri"), "load_id", *values, F.col("src").alias("source_primary"))
    prev = old.select(*PRICE_KEY, F.struct(*values, "source_primary").alias("prev"))
    raw = ranked.select(*PRICE_KEY, cand.alias("cand"))
    raw = raw.withColumn("prev", F.lit(None).cast(prev.schema["prev"].dataType))
    prev = prev.select(*PRICE_KEY, F.lit(None).cast(raw.schema["cand"].dataType).alias("cand"), "prev")
    folded = raw.unionByName(prev).groupBy(*PRICE_KEY).agg(F.max("cand").alias("n"), F.max("prev").alias("o"))
    same = None
    for c in values + ("source_primary",):
        eq = F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
        same = eq if same is None else same & eq
    change = (F.when(F.col("o").isNull(), F.lit("insert")).when(F.col("n").isNull(), F.lit("keep"))
              .when(same, F.lit("same")).otherwise(F.lit("update")))
    return folded.select(*PRICE_KEY, change.alias("change"),
                         F.col("o.source_primary").alias("old_source"), F.col("n.source_primary").alias("new_source"),
                         F.col("o.close").alias("old_close"), F.col("n.close").alias("new_close"))


def golden_change_report(spark: SparkSession, root: str) -> DataFrame:
    """What a rebuild changes in the price fact, key by key."""
    return rebuild_changes(ranked_prices(spark, root), read_table(spark, root, "core_fact_prices_eod"))


def golden_as_of(ranked: DataFrame, cutoff: dt.date) -> DataFrame:
    """Golden prices over rows whose load date is before ``cutoff`` (NULL loads excluded)."""
    kept = ranked.where(load_date(F.col("load_id")) < F.lit(cutoff))
    return sv.golden_prices(kept)


def golden_prices_as_of_load(spark: SparkSession, root: str,
                             cutoff: dt.date = GOLDEN_AS_OF_CUTOFF) -> DataFrame:
    """Golden prices as they stood after the loads before ``cutoff``."""
    return golden_as_of(ranked_prices(spark, root), cutoff)


def incremental_golden_prices(spark: SparkSession, root: str, cutoff: dt.date = INCREMENTAL_CUTOFF) -> DataFrame:
    """Golden prices of the loads before ``cutoff``, stored, then brought up to date with the later loads alone."""
    ranked = ranked_prices(spark, root)
    early = F.coalesce(load_date(F.col("load_id")) < F.lit(cutoff), F.lit(False))
    store = GoldenStore(spark, new_run_dir(spark, "golden"))
    store.merge(ranked.where(early))
    store.merge(ranked.where(~early))
    return store.prices()
