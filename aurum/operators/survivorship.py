"""Whole-row survivorship: one row per key, taken from the best-ranked vendor.

The vendor tables are aligned and bag-unioned, each row gets its vendor's
priority rank, and a top-1-per-key window keeps the winner.  Spark plans the
``row_number() == 1`` filter as a partial ``WindowGroupLimit`` before the
shuffle on the key and a final one after it, so only candidate winners cross
the network.  Values are never combined across vendors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aurum import DEFAULT_PRIORITY
from aurum.functions.columns import desc_nulls_last, priority_rank
from aurum.schemas import PRICE_KEY, PRICE_VALUES

ALIGNED_COLUMNS = ("instrument_id", "trade_date", "open", "high", "low", "close", "adj_close",
                   "volume", "src", "load_id")
GOLDEN_COLUMNS = ("instrument_id", "trade_date", "open", "high", "low", "close", "adj_close",
                  "volume", "source_primary")

# Within one vendor: the newest load wins, then the value columns, greatest first.
RECENCY_ORDER = ("load_id",) + PRICE_VALUES


def keep_best(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each ``keys`` group under ``order`` (NULL keys group together)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def align_vendor(df: DataFrame, vendor: str) -> DataFrame:
    """Project one raw vendor table to the aligned shape, tagging it with ``vendor``.

    The stored ``source`` column is ignored: the tag comes from the table read.
    Tables without ``adj_close`` (stooq) get a NULL one.
    """
    adj = F.col("adj_close") if "adj_close" in df.columns else F.lit(None).cast("double")
    return df.select(
        "instrument_id", "trade_date", "open", "high", "low", "close",
        adj.alias("adj_close"), "volume", F.lit(vendor).alias("src"), "load_id",
    )


def union_vendor_prices(av: DataFrame, stooq: DataFrame, yahoo: DataFrame) -> DataFrame:
    """Bag union of the three aligned raw price tables."""
    return (align_vendor(av, "alphavantage")
            .unionByName(align_vendor(stooq, "stooq"))
            .unionByName(align_vendor(yahoo, "yahoo")))


def rank_sources(aligned: DataFrame, priority: Sequence[str] = DEFAULT_PRIORITY) -> DataFrame:
    return aligned.withColumn("pri", priority_rank(F.col("src"), priority))


def golden_order() -> list[Column]:
    return [F.col("pri").asc()] + desc_nulls_last(RECENCY_ORDER)


def golden_prices(ranked: DataFrame) -> DataFrame:
    """One row per (instrument_id, trade_date): the best-ranked vendor's whole row."""
    best = keep_best(ranked, PRICE_KEY, golden_order())
    return best.select(*PRICE_KEY, *PRICE_VALUES, F.col("src").alias("source_primary"))


def winners(ranked: DataFrame) -> DataFrame:
    """The key and ``won``: the best raw row with what it won by, so that winners of different loads can be compared.

    The greatest ``won`` is the row that :func:`golden_order` puts first.
    """
    won = F.struct((-F.col("pri")).alias("neg_pri"), *RECENCY_ORDER, F.col("src").alias("source_primary"))
    return ranked.groupBy(*PRICE_KEY).agg(F.max(won).alias("won"))


def winning_prices(stored: DataFrame) -> DataFrame:
    """The golden prices that :func:`winners` stand for."""
    return stored.select(*PRICE_KEY, *[f"won.{c}" for c in (*PRICE_VALUES, "source_primary")])


def compact_vendor_rows(aligned: DataFrame) -> DataFrame:
    """One row per (src, instrument_id, trade_date): the newest load, then greatest values.

    Golden prices over the compacted rows equal golden prices over all rows,
    since within one vendor survivorship uses the very same order.
    """
    best = keep_best(aligned, ("src",) + PRICE_KEY, desc_nulls_last(RECENCY_ORDER))
    return best.select("src", *PRICE_KEY, *PRICE_VALUES, "load_id")


# Rank given to rows of a previous fact: after every vendor, listed or not.
PREVIOUS_FACT_RANK = 100


def golden_upsert(ranked: DataFrame, previous: DataFrame) -> DataFrame:
    """Golden prices merged into a previous price fact, in one top-1 window.

    Rows of the previous fact join the candidates ranked after every vendor,
    so a key with any raw row takes its golden row (all seven values, NULLs
    included) and a key without raw rows keeps its previous row unchanged.
    That is replace-on-key, insert and never delete, with a single shuffle on
    the key instead of a survivorship shuffle plus an anti join.
    """
    old = previous.select(*PRICE_KEY, *PRICE_VALUES, F.col("source_primary").alias("src"),
                          F.lit(None).cast("long").alias("load_id"),
                          F.lit(PREVIOUS_FACT_RANK).alias("pri"))
    candidates = ranked.select(*old.columns).unionByName(old)
    return golden_prices(candidates)
