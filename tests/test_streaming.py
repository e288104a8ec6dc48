"""Streaming jobs end equal to their batch counterparts, whatever the batch
division, arrival order, or a restart from the checkpoint in between."""

from __future__ import annotations

import datetime as dt
import tempfile

from compare import assert_same_bag, data_dir, spark_rows
from pyspark.sql import functions as F

from aurum.operators import quality as q
from aurum.operators.instruments import symbol_map
from aurum.plans import core, monitoring, pipeline
from aurum.plans.ingest import INGEST_FEEDS
from aurum.schemas import LANDED_RESPONSES, RAW_TABLES
from aurum.sources.tables import read_table
from aurum.sources.warehouse import RawStore
from aurum.streaming import jobs

ROOT = "sf0.01"


def _split(spark, root, names, parts, seed, dest=None):
    """Copy tables into ``parts`` files each, rows shuffled, under a fresh folder."""
    dest = dest or tempfile.mkdtemp(prefix="aurum-stream-src-")
    for name in names:
        (read_table(spark, root, name).orderBy(F.rand(seed)).repartition(parts)
         .write.mode("append").parquet(f"{dest}/{name}"))
    return dest


def test_golden_stream_equals_batch_survivorship(spark):
    root = data_dir(ROOT)
    src = _split(spark, root, RAW_TABLES, 4, seed=7)
    work = tempfile.mkdtemp(prefix="aurum-stream-work-")
    log = jobs.maintain_golden(spark, {n: f"{src}/{n}" for n in RAW_TABLES}, work, files_per_batch=1)
    assert_same_bag(spark_rows(jobs.golden_from_log(log)), spark_rows(core.golden_prices(spark, root)), "golden")


def test_golden_stream_restarts_without_loss_or_repeats(spark):
    root = data_dir(ROOT)
    src = tempfile.mkdtemp(prefix="aurum-stream-src-")
    work = tempfile.mkdtemp(prefix="aurum-stream-work-")
    tables = {n: read_table(spark, root, n).withColumn("_half", (F.rand(3) < 0.5)) for n in RAW_TABLES}
    for n, df in tables.items():
        df.where("_half").drop("_half").repartition(2).write.parquet(f"{src}/{n}")
    paths = {n: f"{src}/{n}" for n in RAW_TABLES}
    jobs.maintain_golden(spark, paths, work, files_per_batch=1)
    # The process stops here; later the rest of the rows arrive and it restarts.
    for n, df in tables.items():
        df.where("NOT _half").drop("_half").repartition(2).write.mode("append").parquet(f"{src}/{n}")
    log = jobs.maintain_golden(spark, paths, work, files_per_batch=1)
    assert_same_bag(spark_rows(jobs.golden_from_log(log)), spark_rows(core.golden_prices(spark, root)), "restart")


def test_stream_load_counts_and_actions(spark, monkeypatch):
    root = data_dir(ROOT)
    src = _split(spark, root, RAW_TABLES, 3, seed=11)
    monkeypatch.setattr(jobs, "stream_path", lambda r, n: f"{r}/{n}")
    counts = jobs.stream_load_counts(spark, src, files_per_batch=1)
    assert_same_bag(spark_rows(counts), spark_rows(monitoring.load_counts(spark, root)), "load counts")
    actions = jobs.stream_corporate_actions(spark, src, files_per_batch=1)
    empty_target = read_table(spark, root, "core_fact_corporate_actions").limit(0)
    from aurum.operators import actions as act
    from aurum.operators import merge
    order = [F.col(c).desc_nulls_last() for c in act.ACTION_ORDER]
    expected = merge.insert_ignore(empty_target, core.corporate_actions(spark, root),
                                   ("instrument_id", "action_date", "action_type"), order)
    assert_same_bag(spark_rows(actions), spark_rows(expected), "actions")


def test_stream_dq_report_matches_batch(spark):
    root = data_dir(ROOT)
    expected = q.report(q.check_counts(core.golden_prices(spark, root)))
    assert_same_bag(spark_rows(jobs.stream_dq_report(spark, root)), spark_rows(expected), "dq")


def test_stream_ingest_equals_batch_ingest(spark):
    root = data_dir(ROOT)
    src = tempfile.mkdtemp(prefix="aurum-stream-src-")
    # One response per file, in shuffled order: copies of a fetch and retries
    # arrive in different micro-batches.
    landed = read_table(spark, root, "landed_responses")
    n = landed.count()
    landed.orderBy(F.rand(5)).repartition(n).write.parquet(f"{src}/landed_responses")
    work = tempfile.mkdtemp(prefix="aurum-stream-work-")
    store = jobs.ingest_landed_stream(spark, f"{src}/landed_responses",
                                      read_table(spark, root, "instrument_master"), work, files_per_batch=3)
    master = read_table(spark, root, "instrument_master")
    for _, table, rows_of in INGEST_FEEDS:
        assert_same_bag(spark_rows(store.appended(table).select(*rows_of(landed, master).columns)),
                        spark_rows(rows_of(landed, master)), table)


def test_later_copies_replace_rows_and_rejections(spark):
    # Made-up responses: in load 1 a later copy of a good fetch is bad, in load 2 a later copy mends a bad one.
    master = read_table(spark, data_dir(ROOT), "instrument_master")
    symbol = symbol_map(master).where("source = 'yahoo'").first()["vendor_symbol"]
    bodies = {good: f"Date,Dividends,Stock Splits\n2024-01-02 00:00:00-05:00,{good},0.0\n" for good in ("0.5", "5d")}
    src, work = tempfile.mkdtemp(prefix="aurum-copies-src-"), tempfile.mkdtemp(prefix="aurum-copies-")
    arrivals = [[(1, 202401031200000, "0.5"), (2, 202401041200000, "5d")], [(3, 202401031200000, "5d"), (4, 202401041200000, "0.5")]]
    for minute, arrived in enumerate(arrivals):
        rows = [(i, load, "yahoo", "actions", symbol, 1, 200, dt.datetime(2024, 1, 5, 12, minute), bodies[b]) for i, load, b in arrived]
        spark.createDataFrame(rows, LANDED_RESPONSES).coalesce(1).write.mode("append").parquet(f"{src}/landed_responses")
        store = jobs.ingest_landed_stream(spark, f"{src}/landed_responses", master, work)
        bad, good = (2, 1) if minute == 0 else (1, 2)
        loads = {1: 202401031200000, 2: 202401041200000}
        assert {r["load_id"] for r in store.appended("raw_yf_actions").collect()} == {loads[good]}
        assert {r["load_id"] for r in store.rejected.read().collect()} == {loads[bad]}
    batch = RawStore(spark, tempfile.mkdtemp(prefix="aurum-copies-batch-"))
    pipeline.ingest_landed(batch, spark.read.parquet(f"{src}/landed_responses"), master)
    assert_same_bag(spark_rows(store.appended("raw_yf_actions")), spark_rows(batch.appended("raw_yf_actions")))
    assert_same_bag(spark_rows(store.rejected.read()), spark_rows(batch.rejected.read()))


def test_keyed_log_compaction_keeps_the_latest_rows(spark):
    # Made-up keyed updates: key k gets value 10 * batch + k in every batch that touches it.
    work = tempfile.mkdtemp(prefix="aurum-log-")
    log = jobs.KeyedLog(spark, f"{work}/log", ("k",), compact_every=3)
    expected = {}
    for batch_id in range(8):
        keys = [k for k in range(6) if (k + batch_id) % 2 == 0]
        rows = [(k, 10 * batch_id + k) for k in keys]
        expected.update(dict(rows))
        log.write(spark.createDataFrame(rows, "k INT, v INT"), batch_id)
    # Replaying batches after a restart changes nothing, compaction batches included.
    for batch_id in (5, 7):
        rows = [(k, 10 * batch_id + k) for k in range(6) if (k + batch_id) % 2 == 0]
        log.write(spark.createDataFrame(rows, "k INT, v INT"), batch_id)
    got = {r["k"]: r["v"] for r in log.current("k INT, v INT").collect()}
    assert got == expected


def test_stream_ingest_restarts_without_loss_or_repeats(spark):
    root = data_dir(ROOT)
    src = tempfile.mkdtemp(prefix="aurum-stream-src-")
    work = tempfile.mkdtemp(prefix="aurum-stream-work-")
    landed = read_table(spark, root, "landed_responses").withColumn("_first", F.rand(9) < 0.5)
    master = read_table(spark, root, "instrument_master")
    landed.where("_first").drop("_first").repartition(2).write.parquet(f"{src}/landed_responses")
    jobs.ingest_landed_stream(spark, f"{src}/landed_responses", master, work, files_per_batch=1)
    # The stream stops; the other responses land later and it restarts from its checkpoint.
    landed.where("NOT _first").drop("_first").repartition(2).write.mode("append").parquet(
        f"{src}/landed_responses")
    store = jobs.ingest_landed_stream(spark, f"{src}/landed_responses", master, work, files_per_batch=1)
    everything = landed.drop("_first")
    for _, table, rows_of in INGEST_FEEDS:
        assert_same_bag(spark_rows(store.appended(table).select(*rows_of(everything, master).columns)),
                        spark_rows(rows_of(everything, master)), table)


def test_incremental_quality_totals_over_many_batches(spark):
    root = data_dir(ROOT)
    src = _split(spark, root, RAW_TABLES, 4, seed=13)
    work = tempfile.mkdtemp(prefix="aurum-stream-work-")
    totals = f"{work}/totals"

    def step(log, batch, batch_id):
        jobs.quality_totals_step(log, batch, batch_id, totals)

    log = jobs.maintain_golden(spark, {n: f"{src}/{n}" for n in RAW_TABLES}, work, files_per_batch=1,
                               on_batch=step)
    assert spark.read.parquet(totals).select("batch_id").distinct().count() > 3
    got = jobs.quality_report_from_totals(spark, totals, jobs.golden_from_log(log))
    expected = q.report(q.check_counts(core.golden_prices(spark, root)))
    assert_same_bag(spark_rows(got), spark_rows(expected), "incremental dq")
