"""Instrument master: symbol map, request plan and symbol resolution.

The master holds one canonical ``instrument_id`` and an optional symbol per
vendor.  Unpivoted, it becomes ``(instrument_id, source, vendor_symbol)``.
Symbols are compared exactly: case-sensitive, no trimming.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VENDORS = ("yahoo", "stooq", "alphavantage")

# Request URL patterns per vendor feed; the symbol goes between prefix and suffix.
# No credential is ever placed in a column.
STOOQ_URL = ("https://stooq.com/q/d/l/?s=", "&i=d")
ALPHAVANTAGE_URL = ("https://www.alphavantage.co/query?function=TIME_SERIES_DAILY_ADJUSTED&symbol=",
                    "&outputsize=full")


def symbol_map(master: DataFrame, vendors: Sequence[str] = VENDORS) -> DataFrame:
    """One row per distinct (instrument_id, source, vendor_symbol); NULL or empty symbols skipped."""
    long = master.unpivot("instrument_id", list(vendors), "source", "vendor_symbol")
    return (long.where(F.col("vendor_symbol") != "")
            .select("instrument_id", "source", "vendor_symbol").distinct())


def lookback_start(as_of: dt.date, years: int) -> dt.date:
    """Fixed 365-day years plus ten days before ``as_of``; no leap-day adjustment."""
    return as_of - dt.timedelta(days=365 * years + 10)


def request_plan(symbols: DataFrame, as_of: dt.date, years: int) -> DataFrame:
    """One planned request per mapped instrument and feed; Yahoo gets prices and actions."""
    feeds = symbols.sparkSession.createDataFrame(
        [("stooq", "daily_csv"), ("alphavantage", "daily_adjusted"),
         ("yahoo", "prices"), ("yahoo", "actions")], "source STRING, feed STRING")
    # The feed table has four fixed rows, so broadcasting it is always safe.
    planned = symbols.join(F.broadcast(feeds), "source")
    url = (F.when(F.col("source") == "stooq",
                  F.concat(F.lit(STOOQ_URL[0]), F.col("vendor_symbol"), F.lit(STOOQ_URL[1])))
           .when(F.col("source") == "alphavantage",
                 F.concat(F.lit(ALPHAVANTAGE_URL[0]), F.col("vendor_symbol"),
                          F.lit(ALPHAVANTAGE_URL[1]))))
    windowed = (F.col("source") == "yahoo") & (F.col("feed") == "prices")
    return planned.select(
        "instrument_id", "source", "feed", "vendor_symbol", url.alias("url"),
        F.when(windowed, F.lit(lookback_start(as_of, years))).alias("start_date"),
        F.when(windowed, F.lit(as_of)).alias("end_date"))


def resolve(rows: DataFrame, symbols: DataFrame) -> DataFrame:
    """Pair rows carrying (source, vendor_symbol) with every instrument id mapped to them.

    Unmapped symbols drop out; a symbol listed under two ids yields both.
    """
    return rows.join(symbols.select("source", "vendor_symbol", "instrument_id"),
                     ["source", "vendor_symbol"], "inner")


def mapping_conflicts(symbols: DataFrame) -> DataFrame:
    """Vendor symbols that the master maps to two or more distinct instrument ids."""
    return (symbols.groupBy("source", "vendor_symbol")
            .agg(F.count_distinct(F.col("instrument_id")).alias("_n_named"),
                 F.max(F.col("instrument_id").isNull().cast("int")).alias("_has_null"),
                 F.array_sort(F.collect_set("instrument_id")).alias("instrument_ids"))
            .select("source", "vendor_symbol",
                    (F.col("_n_named") + F.col("_has_null")).cast("long").alias("n_ids"),
                    "instrument_ids")
            .where(F.col("n_ids") > 1))


def issuer_listings(master: DataFrame, tickers: DataFrame) -> DataFrame:
    """Link instruments to issuers by their Yahoo symbol; an instrument without an issuer keeps one row of NULLs.

    An issuer number shorter than ten characters lacks its leading zeros.
    """
    cik = F.when(F.length("cik") < 10, F.lpad("cik", 10, "0")).otherwise(F.col("cik"))
    known = tickers.where("cik <> ''").select("symbol", cik.alias("cik"), "title")
    linked = (master.where("yahoo <> ''").select("instrument_id", F.col("yahoo").alias("symbol"))
              .join(known.select("symbol", "cik"), "symbol").select("instrument_id", "cik").distinct())
    issuers = (linked.groupBy("cik").agg(F.count("instrument_id").alias("n_instruments"))
               .join(known.groupBy("cik").agg(F.max("title").alias("title")), "cik"))
    return (master.where("instrument_id is not null").select("instrument_id").distinct()
            .join(linked, "instrument_id", "left").join(issuers, "cik", "left")
            .select("instrument_id", "cik", "title", "n_instruments"))
