"""Writing jobs: append-only ingest, snapshot builds, and reruns after a stop."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from compare import assert_same_bag, data_dir, spark_rows
from feeds_by_hand import ingest as ingest_by_hand
from feeds_by_hand import load
from pyspark.sql import functions as F

from aurum.plans import core, pipeline
from aurum.schemas import RAW_TABLES
from aurum.sources.tables import read_table
from aurum.sources.warehouse import RawStore, SnapshotCatalog

ROOT = "sf0.01"


def _scratch(prefix):
    return tempfile.mkdtemp(prefix=f"aurum-{prefix}-")


def test_ingest_appends_exactly_the_feed_rows(spark):
    root = data_dir(ROOT)
    landed, master = read_table(spark, root, "landed_responses"), read_table(spark, root, "instrument_master")
    store = RawStore(spark, _scratch("ingest"), base_root=root)
    report = pipeline.ingest_landed(store, landed, master)
    expected = ingest_by_hand(*load(root))
    by_feed = {feed: (status, n) for feed, status, n in report}
    for feed, table, _ in pipeline.INGEST_FEEDS:
        assert by_feed[feed] == ("inserted", len(expected[table]))
        # Law: the table afterwards is its old rows plus the feed's rows, as a bag.
        old = spark_rows(read_table(spark, root, table))
        new_rows = [tuple(r) for r in expected[table]]
        after = [r[:-1] + (r[-1],) for r in spark_rows(store.read(table))]
        assert_same_bag(after, old + new_rows, table)


def test_empty_batch_writes_no_files(spark):
    root = data_dir(ROOT)
    path = _scratch("empty")
    store = RawStore(spark, path)
    empty = read_table(spark, root, "raw_yf_actions").limit(0)
    assert store.append("raw_yf_actions", empty) == 0
    assert not os.path.exists(os.path.join(path, "raw_yf_actions"))


def test_empty_feeds_write_no_files_until_a_load_is_emptied(spark):
    root, path = data_dir(ROOT), _scratch("no-rows")
    landed, master = read_table(spark, root, "landed_responses"), read_table(spark, root, "instrument_master")
    store = RawStore(spark, path)
    report = pipeline.ingest_landed(store, landed.where("source = 'stooq'"), master)
    assert {feed for feed, status, _ in report if status == "no data"} == {"yahoo_prices", "alphavantage", "yahoo_actions"}
    assert not any(os.path.exists(f"{path}/{t}") for t in RAW_TABLES if t != "raw_stooq_prices")
    assert not store.appended("raw_stooq_prices").isEmpty()
    pipeline.ingest_landed(store, landed.where("source = 'stooq'").withColumn("status_code", F.lit(500)), master, ["stooq"])
    assert store.appended("raw_stooq_prices").isEmpty() and not store.failures.read().isEmpty()


def test_expired_snapshots_go_and_kept_ones_still_read(spark):
    root = data_dir("sf0.001")
    catalog = SnapshotCatalog(spark, _scratch("expire"), base_root=root)
    raw = {t: read_table(spark, root, t) for t in RAW_TABLES}
    for _ in range(3):
        pipeline.build_as_of(catalog, raw, dt.date(2026, 12, 1))
    kept = catalog.newest(2)
    before = [spark_rows(catalog.read(t, s)) for s in kept for t in pipeline.CORE_BUILD_ORDER]
    pipeline.build_as_of(catalog, raw, dt.date(2027, 1, 1), stop_after=1)
    assert len(catalog.expire(2)) == 2 and catalog.expire(2) == []
    assert {os.path.join(catalog.root, name) for name in os.listdir(catalog.root)} == set(kept) == set(catalog.newest(9))
    assert [spark_rows(catalog.read(t, s)) for s in kept for t in pipeline.CORE_BUILD_ORDER] == before
    assert SnapshotCatalog(spark, catalog.root).expire(0) == []  # never what another run has made


def test_rerun_after_partial_ingest_lands_each_load_once(spark):
    root = data_dir(ROOT)
    out = spark_rows(pipeline.ingest_restart(spark, root))
    expected = ingest_by_hand(*load(root))
    counts = {}
    for table in RAW_TABLES:
        for row in expected[table]:
            counts[(table, row[-1])] = counts.get((table, row[-1]), 0) + 1
    assert {(t, lid): n for t, lid, n in out} == counts


def test_build_publishes_the_merged_tables(spark):
    root = data_dir(ROOT)
    catalog, inputs = pipeline._catalog_and_inputs(spark, root, "test-build")
    counts = pipeline.build_snapshot(catalog, pipeline.new_core_tables(inputs))
    assert catalog.current() is not None
    assert_same_bag(spark_rows(catalog.read("core_fact_prices_eod")), spark_rows(core.upsert_prices(spark, root)),
                    "prices")
    assert_same_bag(spark_rows(catalog.read("core_dim_instrument")),
                    spark_rows(core.upsert_instruments(spark, root)), "dim")
    assert_same_bag(spark_rows(catalog.read("core_fact_corporate_actions")),
                    spark_rows(core.insert_actions(spark, root)), "actions")
    assert counts["core_fact_prices_eod"] == catalog.read("core_fact_prices_eod").count()
    # Law: building again on the same inputs publishes the same tables.
    first = spark_rows(catalog.read("core_fact_prices_eod"))
    pipeline.build_snapshot(catalog, pipeline.new_core_tables(inputs))
    assert_same_bag(spark_rows(catalog.read("core_fact_prices_eod")), first, "rebuild")


def test_stopped_build_keeps_previous_snapshot(spark):
    root = data_dir(ROOT)
    out = spark_rows(pipeline.build_core_restart(spark, root))
    assert_same_bag(out, spark_rows(pipeline.build_core(spark, root)), "restart counts")


def test_null_key_fails_build_and_publishes_nothing(spark):
    root = data_dir(ROOT)
    catalog = SnapshotCatalog(spark, _scratch("nullkey"), base_root=root)
    raw = {t: read_table(spark, root, t) for t in RAW_TABLES}
    from pyspark.sql import functions as F
    # A made-up raw row with a NULL trade date, to trip the key check.
    bad = raw["raw_yf_prices"].limit(1).withColumn("trade_date", F.lit(None).cast("date"))
    raw["raw_yf_prices"] = raw["raw_yf_prices"].unionByName(bad)
    inputs = pipeline.CoreInputs(raw, catalog.read("core_fact_prices_eod"), catalog.read("core_dim_instrument"),
                                 catalog.read("core_fact_corporate_actions"))
    with pytest.raises(pipeline.KeyViolationError):
        pipeline.build_snapshot(catalog, pipeline.new_core_tables(inputs))
    assert catalog.current() is None
    assert catalog.read("core_fact_prices_eod").count() == read_table(spark, root, "core_fact_prices_eod").count()


def test_quality_report_on_published_fact(spark):
    root = data_dir(ROOT)
    report = spark_rows(pipeline.build_and_check(spark, root))
    from aurum.operators import quality as q
    expected = spark_rows(q.report(q.check_counts(core.upsert_prices(spark, root))))
    assert_same_bag(report, expected, "report")


def test_compaction_writes_a_version_that_keeps_golden_prices(spark):
    from aurum.operators import survivorship as sv

    root = data_dir(ROOT)
    compacted = pipeline.compact_raw_prices(spark, root)
    keys = ["src", "instrument_id", "trade_date"]
    assert compacted.count() == core.union_vendor_prices(spark, root).select(*keys).distinct().count()
    # Law: golden prices over the compacted rows equal golden prices over all rows.
    golden = sv.golden_prices(sv.rank_sources(compacted))
    assert_same_bag(spark_rows(golden), spark_rows(core.golden_prices(spark, root)), "golden")
    assert read_table(spark, root, "raw_yf_prices").count() > 0
