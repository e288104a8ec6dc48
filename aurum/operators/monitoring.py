"""Monitoring reports over the raw and core tables: loads, backfills, coverage,
reconciliation between vendors, and table bloat.

All are aggregations and equi-joins.  Where a report needs a per-key
representative row (the newest load per vendor and day) it reuses the
survivorship window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aurum.functions.columns import real_dividend, real_split
from aurum.operators.survivorship import RECENCY_ORDER, keep_best
from aurum.schemas import PRICE_KEY

VENDOR_TABLES = (("alphavantage", "raw_av_adjusted"), ("stooq", "raw_stooq_prices"),
                 ("yahoo", "raw_yf_prices"))


def load_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct instruments and date range per (table_name, load_id)."""
    parts = []
    for name, df in tables.items():
        date_col = "action_date" if "action_date" in df.columns else "trade_date"
        parts.append(df.select(F.lit(name).alias("table_name"), "load_id", "instrument_id",
                               F.col(date_col).alias("d")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("table_name", "load_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("instrument_id").alias("n_instruments"),
        F.min("d").alias("min_date"), F.max("d").alias("max_date"))


def late_arrivals(aligned: DataFrame) -> DataFrame:
    """Backfilled raw rows: new to their vendor and instrument, yet older than loaded history.

    A row of load L is late when no earlier load of the same vendor and
    instrument holds its trade date, while the earlier loads reach past it.
    """
    rows = aligned.where(F.col("instrument_id").isNotNull() & F.col("trade_date").isNotNull()
                         & F.col("load_id").isNotNull())
    per_date_load = rows.groupBy("src", "instrument_id", "trade_date", "load_id").agg(
        F.count(F.lit(1)).alias("n"))
    first_seen = F.min("load_id").over(Window.partitionBy("src", "instrument_id", "trade_date"))
    fresh = (per_date_load.withColumn("_first", first_seen)
             .where(F.col("load_id") == F.col("_first")).drop("_first"))

    per_load = rows.groupBy("src", "instrument_id", "load_id").agg(F.max("trade_date").alias("load_max"))
    earlier = (Window.partitionBy("src", "instrument_id").orderBy("load_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    reach = per_load.select("src", "instrument_id", "load_id",
                            F.max("load_max").over(earlier).alias("earlier_max"))

    late = (fresh.join(reach, ["src", "instrument_id", "load_id"])
            .where(F.col("trade_date") < F.col("earlier_max")))
    return late.groupBy("src", "instrument_id", "load_id").agg(
        F.sum("n").cast("long").alias("n_late_rows"),
        F.min("trade_date").alias("min_date"), F.max("trade_date").alias("max_date"))


def action_value_conflicts(raw_actions: DataFrame) -> DataFrame:
    """Action dates whose (dividend, split) pair changed between loads."""
    return (raw_actions.groupBy("instrument_id", "action_date")
            .agg(F.count_distinct(F.struct("dividend", "split_coeff")).alias("n_versions"),
                 F.min("dividend").alias("min_dividend"), F.max("dividend").alias("max_dividend"),
                 F.min("split_coeff").alias("min_split"), F.max("split_coeff").alias("max_split"),
                 F.count_distinct("load_id").alias("n_loads"))
            .where(F.col("n_versions") > 1))


def _is_real(div: str, split: str):
    return real_dividend(F.col(div)) | real_split(F.col(split))


def action_vendor_reconciliation(av_raw: DataFrame, yf_actions: DataFrame) -> DataFrame:
    """Dividends and splits seen inside Alpha Vantage prices against Yahoo's action history."""
    av_best = keep_best(av_raw, PRICE_KEY, [F.col(c).desc_nulls_last() for c in RECENCY_ORDER])
    av = av_best.select("instrument_id", F.col("trade_date").alias("action_date"),
                        F.col("dividend").alias("av_dividend"), F.col("split_coeff").alias("av_split"))
    yf_best = keep_best(yf_actions, ("instrument_id", "action_date"),
                        [F.col(c).desc_nulls_last() for c in ("load_id", "dividend", "split_coeff")])
    yf = yf_best.select("instrument_id", "action_date", F.col("dividend").alias("yahoo_dividend"),
                        F.col("split_coeff").alias("yahoo_split"))
    both_keys = F.col("instrument_id").isNotNull() & F.col("action_date").isNotNull()
    # Keys where at least one side holds a real event; then both sides' values are copied.
    keys = (av.where(both_keys & _is_real("av_dividend", "av_split")).select("instrument_id", "action_date")
            .unionByName(yf.where(both_keys & _is_real("yahoo_dividend", "yahoo_split"))
                         .select("instrument_id", "action_date"))
            .distinct())
    joined = (keys.join(av, ["instrument_id", "action_date"], "left")
              .join(yf, ["instrument_id", "action_date"], "left"))
    av_real = F.coalesce(_is_real("av_dividend", "av_split"), F.lit(False))
    yf_real = F.coalesce(_is_real("yahoo_dividend", "yahoo_split"), F.lit(False))
    div_eq = (F.round(F.coalesce(F.col("av_dividend"), F.lit(0.0)), 6)
              == F.round(F.coalesce(F.col("yahoo_dividend"), F.lit(0.0)), 6))

    def split_norm(c):
        return F.round(F.when(F.col(c).isNull() | (F.col(c) == 0), F.lit(1.0)).otherwise(F.col(c)), 6)

    split_eq = split_norm("av_split") == split_norm("yahoo_split")
    status = (F.when(av_real & ~yf_real, F.lit("av_only"))
              .when(yf_real & ~av_real, F.lit("yahoo_only"))
              .when(div_eq & split_eq, F.lit("match")).otherwise(F.lit("differ")))
    return joined.select("instrument_id", "action_date", "av_dividend", "av_split",
                         "yahoo_dividend", "yahoo_split", status.alias("status"))


def vendor_close_spread(aligned: DataFrame) -> DataFrame:
    """Per instrument and day quoted by two or more vendors, their closes and spread.

    The per-vendor representative is a top-1 window, reduced on each map
    partition before its shuffle, so even a key holding a large share of the
    rows sends few of them; the per-day fold then shuffles at most three rows
    per key.
    """
    keyed = aligned.where(F.col("instrument_id").isNotNull() & F.col("trade_date").isNotNull())
    best = keep_best(keyed, PRICE_KEY + ("src",), [F.col(c).desc_nulls_last() for c in RECENCY_ORDER])

    def close_of(vendor):
        return F.max(F.when(F.col("src") == vendor, F.col("close")))

    per_day = best.groupBy(*PRICE_KEY).agg(
        close_of("alphavantage").alias("av_close"), close_of("stooq").alias("stooq_close"),
        close_of("yahoo").alias("yahoo_close"),
        F.count("close").cast("int").alias("n_vendors"),
        F.min("close").alias("min_close"), F.max("close").alias("max_close"))
    spread = F.when(F.col("min_close") > 0,
                    (F.col("max_close") - F.col("min_close")) / F.col("min_close"))
    return per_day.where(F.col("n_vendors") >= 2).withColumn("rel_spread", spread)


def raw_reload_bloat(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table and instrument: rows, distinct dates, distinct rows, repeats and loads.

    Each table is first reduced to its distinct whole rows with their copy
    counts (partially aggregated on the map side); the reduced rows of all
    tables are then unioned and folded per (table, instrument) in one
    aggregation.
    """
    parts = None
    for name, df in tables.items():
        date_col = "action_date" if "action_date" in df.columns else "trade_date"
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        part = distinct_rows.select(F.lit(name).alias("table_name"), "instrument_id",
                                    F.col(date_col).alias("d"), "load_id", "_copies")
        parts = part if parts is None else parts.unionByName(part)
    per_inst = parts.groupBy("table_name", "instrument_id").agg(
        F.sum("_copies").cast("long").alias("n_rows"),
        (F.count_distinct("d") + F.max(F.col("d").isNull().cast("int"))).cast("long").alias("n_keys"),
        F.count(F.lit(1)).cast("long").alias("n_distinct_rows"),
        F.count_distinct("load_id").cast("long").alias("n_loads"))
    return per_inst.select("table_name", "instrument_id", "n_rows", "n_keys", "n_distinct_rows",
                           (F.col("n_rows") - F.col("n_distinct_rows")).alias("exact_repeats"), "n_loads")


def feed_coverage(symbols: DataFrame, vendor_tables: dict[str, DataFrame]) -> DataFrame:
    """For each symbol-map row, whether and over which days its vendor table holds rows."""
    stats = None
    for vendor, df in vendor_tables.items():
        s = (df.groupBy("instrument_id", "vendor_symbol")
             .agg(F.count(F.lit(1)).alias("raw_rows"), F.min("trade_date").alias("first_date"),
                  F.max("trade_date").alias("last_date"))
             .withColumn("source", F.lit(vendor)))
        stats = s if stats is None else stats.unionByName(s)
    joined = symbols.join(stats, ["instrument_id", "source", "vendor_symbol"], "left")
    return joined.select("instrument_id", "source", "vendor_symbol",
                         F.coalesce(F.col("raw_rows"), F.lit(0)).cast("long").alias("raw_rows"),
                         "first_date", "last_date")


def golden_gaps(golden_keys: DataFrame) -> DataFrame:
    """Business days (Monday to Friday) with no golden row inside each instrument's span.

    ``golden_keys`` holds the (instrument_id, trade_date) keys of the golden
    table, once each.  Each instrument's calendar is generated inside its own
    row from its first to its last golden day, exploded, and anti-joined with
    the keys; nothing is collected to the driver and no pair of rows is
    enumerated.
    """
    keyed = golden_keys.where(F.col("instrument_id").isNotNull() & F.col("trade_date").isNotNull())
    spans = keyed.groupBy("instrument_id").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).alias("golden_days"))
    calendar = (spans.select("instrument_id", F.explode(F.sequence("first_date", "last_date")).alias("trade_date"))
                .where(F.dayofweek("trade_date").between(2, 6)))
    missing = (calendar.join(keyed.select("instrument_id", "trade_date"), ["instrument_id", "trade_date"],
                             "left_anti")
               .groupBy("instrument_id").agg(F.count(F.lit(1)).alias("missing_days"),
                                             F.min("trade_date").alias("first_missing"),
                                             F.max("trade_date").alias("last_missing")))
    return (spans.join(missing, "instrument_id", "left")
            .select("instrument_id", "first_date", "last_date", F.col("golden_days").cast("long"),
                    F.coalesce(F.col("missing_days"), F.lit(0)).cast("long").alias("missing_days"),
                    "first_missing", "last_missing"))


def vendor_latency(landed: DataFrame) -> DataFrame:
    """Delivery delay per vendor and load: hours from the load's stamp to each response's arrival.

    The stamp is the load_id's first twelve digits (yyyyMMddHHmm, UTC).
    """
    digits = F.col("load_id").cast("string")

    def part(start, length):
        return F.substring(digits, start, length).try_cast("int")

    # Read in UTC explicitly, whatever the session time zone.
    stamp = F.try_make_timestamp(part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), F.lit(0),
                                 F.lit("UTC"))
    hours = (F.unix_timestamp("received_at") - F.unix_timestamp(stamp)) / 3600.0
    return (landed.select("source", "load_id", hours.alias("hours"))
            .groupBy("source", "load_id").agg(
                F.count(F.lit(1)).alias("responses"), F.min("hours").alias("min_hours"),
                F.max("hours").alias("max_hours"), F.avg("hours").alias("avg_hours"),
                F.count_if(F.col("hours") > 1).alias("over_one_hour")))
