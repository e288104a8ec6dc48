"""End-to-end jobs: ingest landed responses into the raw tables, build and
publish a golden-copy snapshot, check it, and rerun either after a stop.

The jobs write under a work folder inside the cluster's shared checkpoint
folder (``spark.checkpoint.dir``); the folder of given tables is only read.
Each job returns a small report DataFrame; all data work happens in Spark
plans, the driver only sees counts.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum import DEFAULT_PRIORITY
from aurum.functions.columns import load_date
from aurum.operators import actions as act
from aurum.operators import instruments as inst
from aurum.operators import merge
from aurum.operators import quality as q
from aurum.operators import survivorship as sv
from aurum.plans.core import instrument_dimension, key_violations_of
from aurum.plans.ingest import FEED_OF, INGEST_FEEDS, facts_of, failed_fetches, in_window, is_feed, parsed_responses, rejected_responses
from aurum.plans.monitoring import LOOKBACK_AS_OF, LOOKBACK_YEARS
from aurum.schemas import ACTION_KEY, DIM_KEY, PRICE_KEY, PRICE_VALUES, RAW_TABLES
from aurum.session import new_run_dir
from aurum.sources.frames import read_frames
from aurum.sources.golden_store import GoldenStore
from aurum.sources.tables import read_table
from aurum.sources.warehouse import RawStore, SnapshotCatalog

LOG = logging.getLogger(__name__)

#: Months whose first days end the loads of the snapshots that :func:`expire_snapshots` publishes.
EXPIRY_CUTOFFS = (dt.date(2026, 11, 1), dt.date(2026, 12, 1), dt.date(2027, 1, 1))

CORE_BUILD_ORDER = ("core_fact_prices_eod", "core_dim_instrument", "core_fact_corporate_actions")


class KeyViolationError(RuntimeError):
    """The new price fact or dimension has NULL or repeated keys; nothing was published."""


# ------------------------------------------------------------------- ingest
def ingest_landed(store: RawStore, landed: DataFrame, master: DataFrame,
                  feeds: Sequence[str] | None = None) -> list[tuple[str, str, int]]:
    """Append every feed's rows to its raw table; a failing feed is logged and does not stop the others.

    Returns ``(feed, status, rows)`` per feed: 'inserted', 'no data' or 'failed'.  Rejected responses are written to
    ``store.rejected`` and the instruments left without data, open retries among them, to ``store.failures``; a feed
    that failed as a whole is listed there once per load, with its error.  With ``feeds``, only these are ingested, and
    the other feeds' reports stay.
    """
    report, parsed, errors = [], [], []
    loads = landed.select("load_id").distinct()
    ran = [feed for feed in INGEST_FEEDS if feeds is None or feed[0] in feeds]
    for feed, table, rows_of in ran:
        try:
            responses = parsed_responses(landed, feed)
            n = store.append(table, rows_of(responses, master), loads)
            parsed.append(responses)
            report.append((feed, "inserted" if n > 0 else "no data", n))
        except Exception as failure:
            LOG.exception("feed %s failed", feed)
            report.append((feed, "failed", 0))
            errors.append((feed, str(failure)[:1000]))
    mine = reduce(Column.__or__, [is_feed(feed) for feed, _, _ in ran])
    read = reduce(Column.__or__, [is_feed(feed) for feed, _, _ in ran if feed not in dict(errors)], F.lit(False))
    rejected, failures = store.rejected.read().where(~mine), store.failures.read().where(~mine)
    if parsed:
        facts, responses = facts_of(parsed), landed.where(read)
        rejected = rejected.unionByName(rejected_responses(responses, facts))
        failures = failures.unionByName(failed_fetches(responses, master, facts))
    for feed, error in errors:
        source, name = FEED_OF[feed]
        failures = failures.unionByName(loads.select(
            "load_id", F.lit(source).alias("source"), F.lit(name or feed).alias("feed"), F.lit("failed").alias("cause"),
            F.lit(error).alias("detail")), allowMissingColumns=True)
    for table, rows in ((store.rejected, rejected), (store.failures, failures)):
        table.replace(rows.join(loads, "load_id", "left_semi"), loads)
    return report


def _store(spark: SparkSession, root: str, name: str) -> RawStore:
    return RawStore(spark, new_run_dir(spark, name), base_root=root)


def ingest_all_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole ingest over the landed responses; one report row per feed."""
    store = _store(spark, root, "ingest")
    landed, master = read_table(spark, root, "landed_responses"), read_table(spark, root, "instrument_master")
    report = ingest_landed(store, landed, master)
    return spark.createDataFrame(report, "feed STRING, status STRING, rows BIGINT")


def _ingest_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """The rows that one feed has appended to its raw table; its reports lie in the same store."""
    store = _store(spark, root, f"ingest-{feed}")
    ingest_landed(store, read_table(spark, root, "landed_responses"), read_table(spark, root, "instrument_master"), [feed])
    return store.appended({name: table for name, table, _ in INGEST_FEEDS}[feed])


def ingest_yahoo_prices(spark: SparkSession, root: str) -> DataFrame:
    """Append the landed Yahoo prices to raw_yf_prices; the appended rows."""
    return _ingest_feed(spark, root, "yahoo_prices")


def ingest_stooq_csv(spark: SparkSession, root: str) -> DataFrame:
    """Append the landed Stooq prices to raw_stooq_prices; the appended rows."""
    return _ingest_feed(spark, root, "stooq")


def ingest_av_json(spark: SparkSession, root: str) -> DataFrame:
    """Append the landed Alpha Vantage prices to raw_av_adjusted; the appended rows."""
    return _ingest_feed(spark, root, "alphavantage")


def ingest_yahoo_actions(spark: SparkSession, root: str) -> DataFrame:
    """Append the landed Yahoo dividends and splits to raw_yf_actions; the appended rows."""
    return _ingest_feed(spark, root, "yahoo_actions")


def ingest_frames(store: RawStore, path: str, master: DataFrame) -> DataFrame:
    """Append the typed Yahoo frames under ``path`` to raw_yf_prices and raw_yf_actions; the appended rows.

    Frames without a readable row are listed in ``store.rejected``.  The loads of the frames are replaced whole.
    """
    frames, unread = read_frames(store.spark, path)
    ids = inst.symbol_map(master).where("source = 'yahoo'").select("vendor_symbol", "instrument_id").distinct()
    rows = frames.join(ids, "vendor_symbol").withColumn("source", F.lit("yahoo")).withColumn("currency", F.lit(None).cast("string"))
    prices = in_window(rows.where("feed = 'prices'").withColumnRenamed("local_date", "trade_date"))
    actions = rows.where("feed = 'actions'").withColumnRenamed("local_date", "action_date")
    loads = frames.select("load_id").unionByName(unread.select("load_id")).distinct()
    store.append("raw_yf_prices", prices, loads)
    store.append("raw_yf_actions", actions, loads)
    store.rejected.replace(unread.select(F.xxhash64("file").alias("response_id"), F.lit("yahoo").alias("source"), "feed", "vendor_symbol",
                                         "load_id", "reason"), loads)
    prices, actions = store.appended("raw_yf_prices"), store.appended("raw_yf_actions")
    prices = prices.withColumn("feed", F.lit("prices")).withColumnRenamed("trade_date", "local_date")
    actions = actions.withColumn("feed", F.lit("actions")).withColumnRenamed("action_date", "local_date")
    return prices.unionByName(actions, allowMissingColumns=True).select(
        "feed", "instrument_id", "vendor_symbol", "local_date", *PRICE_VALUES, "dividend", "split_coeff", "load_id")


def ingest_failures(spark: SparkSession, root: str) -> DataFrame:
    """The instruments for which an ingest got no data from a vendor, and why, to mend or request them again."""
    store = _store(spark, root, "ingest-failures")
    ingest_landed(store, read_table(spark, root, "landed_responses"), read_table(spark, root, "instrument_master"))
    return store.failures.read()


def raw_append(spark: SparkSession, root: str) -> DataFrame:
    """Append one ingest batch to the raw tables; rows before, appended and after per table."""
    store = _store(spark, root, "append")
    landed, master = read_table(spark, root, "landed_responses"), read_table(spark, root, "instrument_master")
    before = {t: read_table(spark, root, t).count() for t in RAW_TABLES}
    appended = {t: 0 for t in RAW_TABLES}
    for feed, table, rows_of in INGEST_FEEDS:
        appended[table] = store.append(table, rows_of(landed, master), landed.select("load_id"))
    rows = [(t, before[t], appended[t], before[t] + appended[t]) for t in RAW_TABLES]
    return spark.createDataFrame(rows, "table_name STRING, rows_before BIGINT, rows_appended BIGINT, "
                                       "rows_after BIGINT")


def withdraw(store: RawStore, golden: GoldenStore, table: str, loads: DataFrame) -> None:
    """Take ``loads`` (load_id) out of one raw table and restore the golden prices to what they are without them.

    Earlier states of the raw table and versions of the golden prices stay readable.
    """
    store.table(table).withdraw(loads)
    golden.reload(ranked_raw(store), loads)


def ranked_raw(store: RawStore) -> DataFrame:
    """All raw price rows of ``store`` with their vendors' ranks."""
    return sv.rank_sources(sv.union_vendor_prices(*[store.read(t) for t in ("raw_av_adjusted", "raw_stooq_prices", "raw_yf_prices")]))


def withdraw_load(spark: SparkSession, root: str) -> DataFrame:
    """The golden prices after the largest Alpha Vantage delivery was found faulty and withdrawn."""
    store = _store(spark, root, "withdraw")
    golden = GoldenStore(spark, new_run_dir(spark, "golden"))
    golden.merge(ranked_raw(store))
    sizes = store.read("raw_av_adjusted").groupBy("load_id").count()
    withdraw(store, golden, "raw_av_adjusted", sizes.orderBy(F.desc("count"), F.desc("load_id")).limit(1).select("load_id"))
    return golden.prices()


def load_rows(store: RawStore, load_ids: DataFrame) -> DataFrame:
    """(table_name, load_id, n_rows) of the given loads across the four raw tables."""
    ids = load_ids.select("load_id").distinct()
    out = None
    for t in RAW_TABLES:
        part = (store.read(t).join(ids, "load_id", "left_semi").groupBy("load_id").count()
                .select(F.lit(t).alias("table_name"), "load_id", F.col("count").alias("n_rows")))
        out = part if out is None else out.unionByName(part)
    return out


def ingest_restart(spark: SparkSession, root: str) -> DataFrame:
    """An ingest stopped after part of its appends, then rerun: each new load lands once."""
    store = _store(spark, root, "ingest-restart")
    landed, master = read_table(spark, root, "landed_responses"), read_table(spark, root, "instrument_master")
    # The stopped run: the first feed complete, and the second feed for only
    # its earliest load, before the process went away.
    first_feed, _, _ = INGEST_FEEDS[0]
    ingest_landed(store, landed, master, feeds=[first_feed])
    _, table, rows_of = INGEST_FEEDS[1]
    earliest = landed.agg(F.min("load_id").alias("load_id"))
    store.append(table, rows_of(landed.join(earliest, "load_id", "left_semi"), master), earliest)
    # The rerun over the same landed responses.
    ingest_landed(store, landed, master)
    return load_rows(store, landed)


# -------------------------------------------------------------------- build
@dataclass
class CoreInputs:
    raw: dict[str, DataFrame]
    prices: DataFrame
    dim: DataFrame
    actions: DataFrame


def new_core_tables(inputs: CoreInputs, priority: Sequence[str] = DEFAULT_PRIORITY) -> dict[str, DataFrame]:
    """The three new core tables as plans over raw history and the previous snapshot."""
    raw = inputs.raw
    aligned = sv.union_vendor_prices(raw["raw_av_adjusted"], raw["raw_stooq_prices"], raw["raw_yf_prices"])
    prices = sv.golden_upsert(sv.rank_sources(aligned, priority), inputs.prices)
    derived = instrument_dimension([raw["raw_yf_prices"], raw["raw_stooq_prices"], raw["raw_av_adjusted"]],
                                   priority)
    dim = merge.upsert_columns(inputs.dim, derived, DIM_KEY, ("source_primary",))
    order = [F.col(c).desc_nulls_last() for c in act.ACTION_ORDER]
    actions = merge.insert_ignore(inputs.actions, act.corporate_actions(raw["raw_yf_actions"]), ACTION_KEY, order)
    return {"core_fact_prices_eod": prices, "core_dim_instrument": dim, "core_fact_corporate_actions": actions}


def build_snapshot(catalog: SnapshotCatalog, tables: dict[str, DataFrame],
                   stop_after: int | None = None) -> dict[str, int]:
    """Write the tables into a new snapshot, check keys, then mark it complete.

    Keys are checked on the written price fact and dimension (cheap re-reads),
    so the new tables are computed once.  ``stop_after`` ends the run after
    that many table writes without marking, as a stopped process would.
    """
    spark = catalog.spark
    snap = catalog.new_snapshot()
    counts = {}
    for i, name in enumerate(CORE_BUILD_ORDER):
        if stop_after is not None and i >= stop_after:
            return counts
        counts[name] = catalog.write_table(snap, name, tables[name])
    prices = spark.read.parquet(f"{snap}/core_fact_prices_eod")
    dim = spark.read.parquet(f"{snap}/core_dim_instrument")
    if not key_violations_of(prices, dim).isEmpty():
        raise KeyViolationError(f"key violations in {snap}; snapshot left unpublished")
    catalog.mark_complete(snap)
    return counts


def _catalog_and_inputs(spark: SparkSession, root: str, name: str):
    catalog = SnapshotCatalog(spark, new_run_dir(spark, name), base_root=root)
    raw = {t: read_table(spark, root, t) for t in RAW_TABLES}
    inputs = CoreInputs(raw, catalog.read("core_fact_prices_eod"), catalog.read("core_dim_instrument"),
                        catalog.read("core_fact_corporate_actions"))
    return catalog, inputs


def _counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(n, counts[n]) for n in CORE_BUILD_ORDER], "table_name STRING, n_rows BIGINT")


def build_core(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish a new golden-copy snapshot; rows per published table."""
    catalog, inputs = _catalog_and_inputs(spark, root, "core")
    return _counts_frame(spark, build_snapshot(catalog, new_core_tables(inputs)))


def published_price_window(spark: SparkSession, root: str, as_of: dt.date = LOOKBACK_AS_OF, years: int = LOOKBACK_YEARS) -> DataFrame:
    """The newly published golden prices of the last ``years`` before ``as_of``, read without the files of earlier years."""
    catalog, inputs = _catalog_and_inputs(spark, root, "core-window")
    build_snapshot(catalog, new_core_tables(inputs))
    return catalog.prices_between(inst.lookback_start(as_of, years), as_of - dt.timedelta(days=1))


def build_and_check(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish, then report the quality checks on the published price fact.

    The checks are advisory: their findings never undo the build. If they cannot run, the build stays published too,
    and a row numbered 0 says why.
    """
    catalog, inputs = _catalog_and_inputs(spark, root, "core-checked")
    build_snapshot(catalog, new_core_tables(inputs))
    return quality_findings(catalog.read("core_fact_prices_eod"))


def quality_findings(prices: DataFrame) -> DataFrame:
    """The quality report on ``prices``; a row numbered 0 tells why when the checks cannot run."""
    try:
        rows = q.report(q.check_counts(prices)).collect()
    except Exception as failure:
        rows = [(0, "checks_failed", None, f"The checks could not run: {failure}"[:1000])]
    return prices.sparkSession.createDataFrame(rows, "check_no INT, check_name STRING, violations BIGINT, message STRING")


def refresh(spark: SparkSession, root: str, warehouse: str) -> SnapshotCatalog:
    """The daily run: ingest the landed responses under ``root``, then build, publish and check the core tables.

    Raw loads, golden prices and core snapshots are kept in the shared folder ``warehouse``, on top of the tables under
    ``root``; the next run starts from what this one left and ranks only the days that its loads touch.  The quality report is written beside the snapshot.
    """
    store = RawStore(spark, f"{warehouse}/raw", base_root=root)
    catalog = SnapshotCatalog(spark, f"{warehouse}/core", base_root=root)
    landed = read_table(spark, root, "landed_responses")
    ingest_landed(store, landed, read_table(spark, root, "instrument_master"))
    golden = GoldenStore(spark, f"{warehouse}/golden")
    if golden.versions.current() is None:
        golden.merge(ranked_raw(store))
    else:
        golden.reload(ranked_raw(store), landed.select("load_id"))
    inputs = CoreInputs({t: store.read(t) for t in RAW_TABLES}, *(catalog.read(t) for t in CORE_BUILD_ORDER))
    prices = merge.upsert(inputs.prices, golden.prices(), PRICE_KEY)
    build_snapshot(catalog, new_core_tables(inputs) | {"core_fact_prices_eod": prices})
    quality_findings(catalog.read("core_fact_prices_eod")).write.parquet(f"{catalog.current()}/quality_report")
    return catalog


def refresh_golden_copy(spark: SparkSession, root: str) -> DataFrame:
    """The price fact that one daily run publishes."""
    return refresh(spark, root, new_run_dir(spark, "refresh")).read("core_fact_prices_eod")


def build_core_restart(spark: SparkSession, root: str) -> DataFrame:
    """A build stopped after its first table, then rerun on the same inputs."""
    catalog, inputs = _catalog_and_inputs(spark, root, "core-restart")
    build_snapshot(catalog, new_core_tables(inputs), stop_after=1)
    if catalog.current() is not None:
        raise RuntimeError("a stopped build must not publish a snapshot")
    # The rerun reads the same previous snapshot, since the stopped attempt published none.
    return _counts_frame(spark, build_snapshot(catalog, new_core_tables(inputs)))


def build_as_of(catalog: SnapshotCatalog, raw: dict[str, DataFrame], cutoff: dt.date, stop_after: int | None = None) -> None:
    """Build the core tables from the loads before ``cutoff`` on top of the current snapshot."""
    early = {name: rows.where(load_date(F.col("load_id")) < F.lit(cutoff)) for name, rows in raw.items()}
    inputs = CoreInputs(early, *(catalog.read(t) for t in CORE_BUILD_ORDER))
    build_snapshot(catalog, new_core_tables(inputs), stop_after)


def expire_snapshots(spark: SparkSession, root: str, cutoffs: Sequence[dt.date] = EXPIRY_CUTOFFS, keep: int = 2) -> DataFrame:
    """Publish a snapshot for each cutoff, stop one more build, then keep only the newest; rows per table that is left."""
    catalog = SnapshotCatalog(spark, new_run_dir(spark, "expiring"), base_root=root)
    raw, published = {t: read_table(spark, root, t) for t in RAW_TABLES}, {}
    for cutoff in cutoffs:
        build_as_of(catalog, raw, cutoff)
        published[catalog.current()] = cutoff
    build_as_of(catalog, raw, cutoffs[-1], stop_after=1)
    catalog.expire(keep)
    left = [(published[s], name, catalog.read(name, s).count()) for s in catalog.newest(len(cutoffs)) for name in CORE_BUILD_ORDER]
    return spark.createDataFrame(left, "cutoff DATE, table_name STRING, n_rows BIGINT")


# --------------------------------------------------------------- compaction
COMPACT_SCHEMA = ("src STRING, instrument_id STRING, trade_date DATE, open DOUBLE, high DOUBLE, low DOUBLE, "
                  "close DOUBLE, adj_close DOUBLE, volume BIGINT, load_id BIGINT")


def write_compacted(spark: SparkSession, aligned: DataFrame, version_root: str) -> DataFrame:
    """Write one row per (vendor, instrument, day) as a new version; the old tables stay as they are."""
    # Written straight from the key-partitioned window output: no further
    # shuffle, and a hot instrument stays spread over its many days.
    (sv.compact_vendor_rows(aligned)
     .write.mode("errorifexists").partitionBy("src").parquet(version_root))
    return spark.read.schema(COMPACT_SCHEMA).parquet(version_root).select(
        "src", "instrument_id", "trade_date", "open", "high", "low", "close", "adj_close", "volume", "load_id")


def compact_raw_prices(spark: SparkSession, root: str) -> DataFrame:
    """Compact the raw price history into a new version and read it back."""
    from aurum.plans.inputs import aligned_prices

    return write_compacted(spark, aligned_prices(spark, root), new_run_dir(spark, "compacted-raw"))
