"""Instrument-master and monitoring queries over a folder of tables.

Each function takes ``(spark, root)`` and returns a lazy DataFrame; the
``*_SQL`` constants restate the results in plain SQL for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.operators import actions as act
from aurum.operators import approx
from aurum.operators import instruments as inst
from aurum.operators import monitoring as mon
from aurum.plans.inputs import aligned_prices
from aurum.schemas import RAW_TABLES
from aurum.sources.tables import read_table

#: Every raw price row, with its vendor as src.
ALL_PRICES_SQL = " UNION ALL BY NAME ".join(
    f"SELECT *, source AS src FROM {table}" for table in ("raw_yf_prices", "raw_stooq_prices", "raw_av_adjusted"))

REQUEST_AS_OF = dt.date(2027, 1, 1)
LOOKBACK_AS_OF = dt.date(2026, 12, 31)
LOOKBACK_YEARS = 2

# ------------------------------------------------------------------------ SQL
SYMBOL_MAP_SQL = """
SELECT DISTINCT instrument_id, source, vendor_symbol FROM (
  SELECT instrument_id, 'yahoo' AS source, yahoo AS vendor_symbol FROM instrument_master
  UNION ALL SELECT instrument_id, 'stooq', stooq FROM instrument_master
  UNION ALL SELECT instrument_id, 'alphavantage', alphavantage FROM instrument_master) u
WHERE vendor_symbol IS NOT NULL AND vendor_symbol <> ''
"""

REQUEST_PLAN_SQL = f"""
SELECT s.instrument_id, s.source, f.feed, s.vendor_symbol,
       CASE s.source WHEN 'stooq' THEN 'https://stooq.com/q/d/l/?s=' || s.vendor_symbol || '&i=d'
                     WHEN 'alphavantage' THEN 'https://www.alphavantage.co/query?function=TIME_SERIES_DAILY_ADJUSTED&symbol='
                                              || s.vendor_symbol || '&outputsize=full' END AS url,
       CASE WHEN f.feed = 'prices' THEN DATE '2027-01-01' - INTERVAL 740 DAY END::DATE AS start_date,
       CASE WHEN f.feed = 'prices' THEN DATE '2027-01-01' END AS end_date
FROM ({SYMBOL_MAP_SQL}) s
JOIN (VALUES ('stooq', 'daily_csv'), ('alphavantage', 'daily_adjusted'), ('yahoo', 'prices'),
             ('yahoo', 'actions')) f(source, feed) ON f.source = s.source
"""

SYMBOL_MAPPING_CONFLICTS_SQL = f"""
SELECT source, vendor_symbol, CAST(count(DISTINCT instrument_id) + max(CASE WHEN instrument_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_ids,
       list_sort(list(DISTINCT instrument_id) FILTER (WHERE instrument_id IS NOT NULL)) AS instrument_ids
FROM ({SYMBOL_MAP_SQL}) s GROUP BY source, vendor_symbol
HAVING count(DISTINCT instrument_id) + max(CASE WHEN instrument_id IS NULL THEN 1 ELSE 0 END) > 1
"""

LOOKBACK_WINDOW_SQL = """
SELECT * FROM raw_yf_prices WHERE trade_date >= DATE '2024-12-21' AND trade_date < DATE '2026-12-31'
"""

LOAD_COUNTS_SQL = """
SELECT table_name, load_id, count(*) AS n_rows, count(DISTINCT instrument_id) AS n_instruments,
       min(d) AS min_date, max(d) AS max_date
FROM (SELECT 'raw_yf_prices' AS table_name, load_id, instrument_id, trade_date AS d FROM raw_yf_prices
      UNION ALL SELECT 'raw_stooq_prices', load_id, instrument_id, trade_date FROM raw_stooq_prices
      UNION ALL SELECT 'raw_av_adjusted', load_id, instrument_id, trade_date FROM raw_av_adjusted
      UNION ALL SELECT 'raw_yf_actions', load_id, instrument_id, action_date FROM raw_yf_actions) u
GROUP BY table_name, load_id
"""

LATE_ARRIVALS_SQL = f"""
WITH r AS (SELECT * FROM ({ALL_PRICES_SQL}) u
           WHERE instrument_id IS NOT NULL AND trade_date IS NOT NULL AND load_id IS NOT NULL),
first_seen AS (SELECT src, instrument_id, trade_date, min(load_id) AS first_load FROM r GROUP BY ALL),
per_load AS (SELECT src, instrument_id, load_id, max(trade_date) AS load_max FROM r GROUP BY ALL),
reach AS (SELECT src, instrument_id, load_id,
                 max(load_max) OVER (PARTITION BY src, instrument_id ORDER BY load_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_max
          FROM per_load)
SELECT r.src, r.instrument_id, r.load_id, count(*) AS n_late_rows, min(r.trade_date) AS min_date,
       max(r.trade_date) AS max_date
FROM r JOIN first_seen f USING (src, instrument_id, trade_date)
       JOIN reach USING (src, instrument_id, load_id)
WHERE r.load_id = f.first_load AND r.trade_date < reach.earlier_max
GROUP BY r.src, r.instrument_id, r.load_id
"""

ACTION_VALUE_CONFLICTS_SQL = """
SELECT instrument_id, action_date, count(DISTINCT (dividend, split_coeff)) AS n_versions,
       min(dividend) AS min_dividend, max(dividend) AS max_dividend,
       min(split_coeff) AS min_split, max(split_coeff) AS max_split,
       count(DISTINCT load_id) AS n_loads
FROM raw_yf_actions GROUP BY instrument_id, action_date
HAVING count(DISTINCT (dividend, split_coeff)) > 1
"""

ACTION_VENDOR_RECONCILIATION_SQL = """
WITH av AS (
  SELECT instrument_id, trade_date AS action_date, dividend AS av_dividend, split_coeff AS av_split FROM (
    SELECT *, row_number() OVER (PARTITION BY instrument_id, trade_date
      ORDER BY load_id DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
               close DESC NULLS LAST, adj_close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM raw_av_adjusted) w WHERE rn = 1),
yf AS (
  SELECT instrument_id, action_date, dividend AS yahoo_dividend, split_coeff AS yahoo_split FROM (
    SELECT *, row_number() OVER (PARTITION BY instrument_id, action_date
      ORDER BY load_id DESC NULLS LAST, dividend DESC NULLS LAST, split_coeff DESC NULLS LAST) AS rn
    FROM raw_yf_actions) w WHERE rn = 1),
j AS (
  SELECT coalesce(av.instrument_id, yf.instrument_id) AS instrument_id,
         coalesce(av.action_date, yf.action_date) AS action_date,
         av_dividend, av_split, yahoo_dividend, yahoo_split,
         coalesce((av_dividend IS NOT NULL AND av_dividend <> 0) OR (av_split IS NOT NULL AND av_split NOT IN (0, 1)), FALSE) AS av_real,
         coalesce((yahoo_dividend IS NOT NULL AND yahoo_dividend <> 0) OR (yahoo_split IS NOT NULL AND yahoo_split NOT IN (0, 1)), FALSE) AS yf_real
  FROM av FULL OUTER JOIN yf ON av.instrument_id = yf.instrument_id AND av.action_date = yf.action_date)
SELECT instrument_id, action_date, av_dividend, av_split, yahoo_dividend, yahoo_split,
       CASE WHEN av_real AND NOT yf_real THEN 'av_only'
            WHEN yf_real AND NOT av_real THEN 'yahoo_only'
            WHEN round(coalesce(av_dividend, 0), 6) = round(coalesce(yahoo_dividend, 0), 6)
             AND round(CASE WHEN av_split IS NULL OR av_split = 0 THEN 1 ELSE av_split END, 6)
               = round(CASE WHEN yahoo_split IS NULL OR yahoo_split = 0 THEN 1 ELSE yahoo_split END, 6)
            THEN 'match' ELSE 'differ' END AS status
FROM j WHERE (av_real OR yf_real) AND instrument_id IS NOT NULL AND action_date IS NOT NULL
"""

DEDUPE_CORE_ACTIONS_SQL = """
SELECT instrument_id, action_date, action_type, cash_amount, split_coeff, count(*) AS copies
FROM core_fact_corporate_actions GROUP BY ALL
"""

VENDOR_CLOSE_SPREAD_SQL = f"""
WITH c AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY src, instrument_id, trade_date
      ORDER BY load_id DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
               close DESC NULLS LAST, adj_close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM ({ALL_PRICES_SQL}) u WHERE instrument_id IS NOT NULL AND trade_date IS NOT NULL) w
  WHERE rn = 1),
d AS (
  SELECT instrument_id, trade_date,
         max(close) FILTER (WHERE src = 'alphavantage') AS av_close,
         max(close) FILTER (WHERE src = 'stooq') AS stooq_close,
         max(close) FILTER (WHERE src = 'yahoo') AS yahoo_close,
         CAST(count(close) AS INTEGER) AS n_vendors, min(close) AS min_close, max(close) AS max_close
  FROM c GROUP BY instrument_id, trade_date)
SELECT *, CASE WHEN min_close > 0 THEN (max_close - min_close) / min_close END AS rel_spread
FROM d WHERE n_vendors >= 2
"""


def _bloat_sql(table: str, date_col: str) -> str:
    return f"""
SELECT '{table}' AS table_name, instrument_id, CAST(sum(c) AS BIGINT) AS n_rows,
       count(DISTINCT {date_col}) + max(CASE WHEN {date_col} IS NULL THEN 1 ELSE 0 END) AS n_keys,
       count(*) AS n_distinct_rows, CAST(sum(c) AS BIGINT) - count(*) AS exact_repeats,
       count(DISTINCT load_id) AS n_loads
FROM (SELECT *, count(*) AS c FROM {table} GROUP BY ALL) d GROUP BY instrument_id
"""


RAW_RELOAD_BLOAT_SQL = "\nUNION ALL\n".join(
    _bloat_sql(t, "action_date" if t == "raw_yf_actions" else "trade_date") for t in RAW_TABLES)

FEED_COVERAGE_SQL = f"""
WITH st AS (
  SELECT 'yahoo' AS source, instrument_id, vendor_symbol, count(*) AS n, min(trade_date) AS f, max(trade_date) AS l
  FROM raw_yf_prices GROUP BY ALL
  UNION ALL SELECT 'stooq', instrument_id, vendor_symbol, count(*), min(trade_date), max(trade_date)
  FROM raw_stooq_prices GROUP BY ALL
  UNION ALL SELECT 'alphavantage', instrument_id, vendor_symbol, count(*), min(trade_date), max(trade_date)
  FROM raw_av_adjusted GROUP BY ALL)
SELECT s.instrument_id, s.source, s.vendor_symbol, CAST(coalesce(st.n, 0) AS BIGINT) AS raw_rows,
       st.f AS first_date, st.l AS last_date
FROM ({SYMBOL_MAP_SQL}) s LEFT JOIN st
  ON st.source = s.source AND st.instrument_id = s.instrument_id AND st.vendor_symbol = s.vendor_symbol
"""


# -------------------------------------------------------------------- queries
def _master(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "instrument_master")


def symbol_map(spark: SparkSession, root: str) -> DataFrame:
    """The instrument master unpivoted to (instrument_id, source, vendor_symbol)."""
    return inst.symbol_map(_master(spark, root))


def request_plan(spark: SparkSession, root: str, as_of: dt.date = REQUEST_AS_OF,
                 years: int = LOOKBACK_YEARS) -> DataFrame:
    """One planned vendor request per mapped instrument and feed."""
    return inst.request_plan(symbol_map(spark, root), as_of, years)


def symbol_mapping_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Vendor symbols mapped to more than one canonical instrument."""
    return inst.mapping_conflicts(symbol_map(spark, root))


def lookback_window(spark: SparkSession, root: str, as_of: dt.date = LOOKBACK_AS_OF,
                    years: int = LOOKBACK_YEARS) -> DataFrame:
    """Yahoo raw prices inside [as_of - (365 * years + 10) days, as_of)."""
    start = inst.lookback_start(as_of, years)
    return read_table(spark, root, "raw_yf_prices").where(
        (F.col("trade_date") >= F.lit(start)) & (F.col("trade_date") < F.lit(as_of)))


def _raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in RAW_TABLES}


def load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, instruments and date range per raw table and load."""
    return mon.load_counts(_raw_tables(spark, root))


def _raw_price_ids(spark: SparkSession, root: str) -> DataFrame:
    ids = None
    for t in ("raw_yf_prices", "raw_stooq_prices", "raw_av_adjusted"):
        part = read_table(spark, root, t).select("instrument_id")
        ids = part if ids is None else ids.union(part)
    return ids.where(F.col("instrument_id").isNotNull()).distinct()


def _flag_present(df: DataFrame, ids: DataFrame, flag: str) -> DataFrame:
    marked = ids.where(F.col("instrument_id").isNotNull()).distinct().withColumn(flag, F.lit(True))
    return (df.join(marked, "instrument_id", "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def stale_dim_instruments(spark: SparkSession, root: str) -> DataFrame:
    """Dimension ids that no raw price table mentions any more."""
    dim = read_table(spark, root, "core_dim_instrument").where(F.col("instrument_id").isNotNull())
    stale = dim.join(_raw_price_ids(spark, root), "instrument_id", "left_anti")
    stale = _flag_present(stale, _master(spark, root).select("instrument_id"), "in_master")
    stale = _flag_present(stale, read_table(spark, root, "core_fact_prices_eod").select("instrument_id"),
                          "in_core_prices")
    return stale.select("instrument_id", "source_primary", "currency", "in_master", "in_core_prices")


def actions_outside_dim(spark: SparkSession, root: str) -> DataFrame:
    """Instruments with corporate actions but no price rows."""
    a = read_table(spark, root, "raw_yf_actions").where(F.col("instrument_id").isNotNull())
    outside = a.join(_raw_price_ids(spark, root), "instrument_id", "left_anti")
    return outside.groupBy("instrument_id").agg(
        F.count(F.lit(1)).alias("n_action_rows"),
        F.count_if(act.is_real_action(F.col("dividend"), F.col("split_coeff"))).alias("n_real_actions"))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Backfilled raw rows per vendor, instrument and load."""
    return mon.late_arrivals(aligned_prices(spark, root))


def action_value_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Raw Yahoo action dates whose values changed between loads."""
    return mon.action_value_conflicts(read_table(spark, root, "raw_yf_actions"))


def action_vendor_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Alpha Vantage dividends and splits against Yahoo's action history."""
    return mon.action_vendor_reconciliation(read_table(spark, root, "raw_av_adjusted"),
                                            read_table(spark, root, "raw_yf_actions"))


def dedupe_core_actions(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct stored corporate-action row once, with its number of copies."""
    t = read_table(spark, root, "core_fact_corporate_actions")
    return t.groupBy(*t.columns).agg(F.count(F.lit(1)).alias("copies"))


def vendor_close_spread(spark: SparkSession, root: str) -> DataFrame:
    """Closes of two or more vendors per instrument and day, with their relative spread."""
    return mon.vendor_close_spread(aligned_prices(spark, root))


def raw_reload_bloat(spark: SparkSession, root: str) -> DataFrame:
    """How much re-appended history and exact repeats inflate each raw table."""
    return mon.raw_reload_bloat(_raw_tables(spark, root))


def feed_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Whether each mapped instrument and vendor has raw rows, and over which days."""
    tables = {"yahoo": read_table(spark, root, "raw_yf_prices"),
              "stooq": read_table(spark, root, "raw_stooq_prices"),
              "alphavantage": read_table(spark, root, "raw_av_adjusted")}
    return mon.feed_coverage(symbol_map(spark, root), tables)



def approx_distinct_keys_by_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct instrument-days and instruments per vendor table."""
    return approx.distinct_keys_by_vendor(aligned_prices(spark, root))


def approx_close_spread_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and tail of the cross-vendor close spread."""
    return approx.spread_quantiles(vendor_close_spread(spark, root))


def approx_heavy_instruments(spark: SparkSession, root: str) -> DataFrame:
    """Instruments that dominate the raw price history."""
    return approx.heavy_instruments(aligned_prices(spark, root))


GOLDEN_GAPS_SQL = """
WITH g AS (SELECT * FROM ({golden}) x WHERE instrument_id IS NOT NULL AND trade_date IS NOT NULL),
spans AS (SELECT instrument_id, min(trade_date) AS first_date, max(trade_date) AS last_date,
                 count(*) AS golden_days FROM g GROUP BY instrument_id),
cal AS (SELECT instrument_id, CAST(d AS DATE) AS trade_date
        FROM spans, generate_series(CAST(first_date AS TIMESTAMP), CAST(last_date AS TIMESTAMP), INTERVAL 1 DAY) t(d)
        WHERE isodow(d) BETWEEN 1 AND 5),
miss AS (SELECT c.instrument_id, count(*) AS missing_days, min(c.trade_date) AS first_missing,
                max(c.trade_date) AS last_missing
         FROM cal c ANTI JOIN g ON g.instrument_id = c.instrument_id AND g.trade_date = c.trade_date
         GROUP BY c.instrument_id)
SELECT s.instrument_id, s.first_date, s.last_date, s.golden_days, coalesce(m.missing_days, 0) AS missing_days,
       m.first_missing, m.last_missing
FROM spans s LEFT JOIN miss m USING (instrument_id)
""".replace("{golden}", f"SELECT DISTINCT instrument_id, trade_date FROM ({ALL_PRICES_SQL}) u")

VENDOR_LATENCY_SQL = """
SELECT source, load_id, count(*) AS responses, min(h) AS min_hours, max(h) AS max_hours, avg(h) AS avg_hours,
       count(*) FILTER (WHERE h > 1) AS over_one_hour
FROM (SELECT source, load_id,
             (epoch(received_at) - epoch(strptime(substr(CAST(load_id AS VARCHAR), 1, 12), '%Y%m%d%H%M')
                                         AT TIME ZONE 'UTC')) / 3600.0 AS h
      FROM landed_responses) t
GROUP BY source, load_id
"""


def golden_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Business days missing from each instrument's golden history.

    The golden keys are exactly the distinct raw keys, so they come from a
    partially aggregated distinct over the raw rows; no survivorship window
    is needed for this report.
    """
    keys = aligned_prices(spark, root).select("instrument_id", "trade_date").distinct()
    return mon.golden_gaps(keys)


def vendor_latency(spark: SparkSession, root: str) -> DataFrame:
    """Hours from each load's stamp to its vendor responses' arrival, per vendor and load."""
    return mon.vendor_latency(read_table(spark, root, "landed_responses"))
