"""Golden history, calendar, issuers and the daily run: hand-made rows (all made up for the tests) and laws."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from compare import assert_same_bag, data_dir, spark_rows
from pyspark.sql import functions as F

from aurum.operators import calendar, history, instruments
from aurum.operators import survivorship as sv
from aurum.plans import ingest, pipeline
from aurum.plans.inputs import ranked_prices
from aurum.schemas import CORE_FACT_PRICES_EOD, EXCHANGE_CALENDAR, INSTRUMENT_MASTER, RAW_SEC_TICKER_CIK, RAW_TABLES, RAW_YF_ACTIONS
from aurum.sources.tables import read_table
from aurum.sources.warehouse import RawStore

ROOT = "sf0.001"


def day(n):
    return dt.date(2024, 1, n)


def _golden(spark, rows):
    # (instrument, day of January, close, vendor)
    return spark.createDataFrame([(i, day(n), c, c, c, c, None, 1, s) for i, n, c, s in rows], CORE_FACT_PRICES_EOD)


def test_holidays_are_the_unlisted_weekdays_of_each_exchange(spark):
    listed = [("US", day(4)), ("US", day(4)), ("US", day(6)), ("US", day(9)), ("TSE", day(5)), (None, day(8))]
    got = spark_rows(calendar.exchange_holidays(spark.createDataFrame(listed, EXCHANGE_CALENDAR)))
    assert_same_bag(got, [("US", day(4), False), ("US", day(5), True), ("US", day(8), True), ("US", day(9), False),
                          ("TSE", day(5), False), (None, day(8), False)], "holidays")


def test_issuers_join_on_padded_numbers(spark):
    master = [("A", "A", None, None), ("A", "A", None, None), ("B", "B", "b.us", None), ("C", "", None, None), ("D", "d", None, None)]
    tickers = [("A", "320", None), ("B", "0000000320", "Acme"), ("B", "0000000007", None), ("D", "9", "Other"), ("C", None, "None")]
    got = instruments.issuer_listings(spark.createDataFrame(master, INSTRUMENT_MASTER), spark.createDataFrame(tickers, RAW_SEC_TICKER_CIK))
    assert_same_bag(spark_rows(got), [("A", "0000000320", "Acme", 2), ("B", "0000000320", "Acme", 2), ("B", "0000000007", None, 1),
                                      ("C", None, None, None), ("D", None, None, None)], "issuers")


def test_anomalies_flag_days_off_ranges_and_spikes(spark):
    rows = [("A", 2, 10.0, "yahoo"), ("A", 3, 500.0, "yahoo"), ("A", 4, 0.0, "yahoo"), ("A", 5, 11.0, "yahoo"),
            ("B", 2, 1.0, "yahoo"), ("B", 3, 100.0, "yahoo"), ("B", 5, 100.0, "yahoo"), ("B.T", 3, 5.0, "yahoo")]
    golden = _golden(spark, rows).withColumn("high", F.expr("if(instrument_id = 'B' and trade_date = date'2024-01-05', 99, high)"))
    listed = spark.createDataFrame([("US", day(2)), ("US", day(3)), ("US", day(5))], EXCHANGE_CALENDAR)
    got = history.price_anomalies(golden, listed).select("instrument_id", "trade_date", "closed_day", "broken_range", "spike")
    assert_same_bag(spark_rows(got), [("A", day(3), False, False, True), ("A", day(4), True, False, False),
                                      ("B", day(5), False, True, False)], "anomalies")


def test_total_returns_reinvest_dividends_and_undo_later_splits(spark):
    golden = _golden(spark, [("A", 2, 100.0, "alphavantage"), ("A", 3, 52.0, "alphavantage"), ("A", 8, 50.0, "yahoo")])
    actions = [(2, 9.0, 0.0, 1), (3, 3.0, 2.0, 1), (3, 1.0, 2.0, 2), (3, 1.0, 2.0, 2), (5, 2.0, None, 1), (6, 1.0, -1.0, 1), (9, 7.0, 4.0, 1)]
    raw = spark.createDataFrame([("yahoo", "A", "A", day(n), d, s, load) for n, d, s, load in actions], RAW_YF_ACTIONS)
    got = sorted(spark_rows(history.total_returns(golden, raw)))
    shares = [100 / 8, 52 / 4, 50.0]
    second = (shares[1] + 1) / shares[0]
    third = second * (shares[2] + 3) / shares[1]
    want = [(shares[0], 0.0, 1.0, 1.0), (shares[1], 1.0, second, second), (shares[2], 3.0, third, third)]
    assert [r[1] for r in got] == [day(2), day(3), day(8)]
    assert [r[2:] for r in got] == [pytest.approx(w) for w in want]


def test_versions_give_the_golden_prices_after_any_load(spark):
    ranked = ranked_prices(spark, data_dir(ROOT))
    versions = history.golden_versions(ranked).persist()
    loads = sorted(r[0] for r in ranked.select("load_id").distinct().collect())
    for load in (loads[0], loads[len(loads) // 2], loads[-1]):
        held = versions.where((F.col("from_load") <= load) & (F.col("to_load").isNull() | (F.col("to_load") > load)))
        assert_same_bag(spark_rows(held.drop("from_load", "to_load")), spark_rows(sv.golden_prices(ranked.where(F.col("load_id") <= load))), str(load))
    same = F.lit(True)
    for c in (*sv.PRICE_VALUES, "source_primary"):
        same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    next_one = F.expr("a.instrument_id = b.instrument_id and a.trade_date = b.trade_date and a.to_load = b.from_load")
    assert versions.alias("a").join(versions.alias("b"), next_one).where(same).isEmpty()


def test_daily_run_builds_from_what_it_ingested_and_can_run_again(spark):
    root, warehouse = data_dir(ROOT), tempfile.mkdtemp(prefix="aurum-refresh-")
    landed, master = read_table(spark, root, "landed_responses"), read_table(spark, root, "instrument_master")
    catalog = pipeline.refresh(spark, root, warehouse)
    first = {t: spark_rows(catalog.read(t)) for t in pipeline.CORE_BUILD_ORDER}
    rows = {table: rows_of(landed, master) for _, table, rows_of in ingest.INGEST_FEEDS}
    raw = {t: read_table(spark, root, t).select(rows[t].columns).unionByName(rows[t]) for t in RAW_TABLES}
    ranked = sv.rank_sources(sv.union_vendor_prices(raw["raw_av_adjusted"], raw["raw_stooq_prices"], raw["raw_yf_prices"]))
    want = sv.golden_upsert(ranked, read_table(spark, root, "core_fact_prices_eod"))
    assert_same_bag(first["core_fact_prices_eod"], spark_rows(want), "prices")
    again = pipeline.refresh(spark, root, warehouse)
    for table, before in first.items():
        assert_same_bag(spark_rows(again.read(table)), before, table)


def test_failures_are_the_groups_without_an_accepted_response(spark):
    root = data_dir("sf0.01")
    landed = read_table(spark, root, "landed_responses")
    key = ["load_id", "source", "feed", "vendor_symbol", "instrument_id"]
    paired = landed.join(ingest.resolve_symbols(spark, root).select("response_id", "instrument_id"), "response_id")
    outcomes = ingest.payload_outcomes(spark, root).select("response_id", "outcome").collect()
    fate = dict(map(tuple, outcomes))
    groups = {}
    for r in paired.select("response_id", *key).collect():
        groups.setdefault(tuple(r[1:]), set()).add(fate[r[0]])
    want = [(*k, next((c for c in ("rejected", "retry") if c in v), "skipped")) for k, v in groups.items() if "accepted" not in v]
    got = pipeline.ingest_failures(spark, root)
    assert want and got.where("detail is null or detail = ''").isEmpty()
    assert_same_bag(spark_rows(got.select(*key, "cause")), want, "failures")


def test_a_failing_feed_is_listed_with_its_error(spark, monkeypatch):
    def broken(landed, master):
        raise ValueError("no such feed")

    root = data_dir(ROOT)
    landed = read_table(spark, root, "landed_responses")
    monkeypatch.setattr(pipeline, "INGEST_FEEDS", (("stooq", "raw_stooq_prices", broken),))
    store = RawStore(spark, tempfile.mkdtemp(prefix="aurum-failing-"))
    pipeline.ingest_landed(store, landed, read_table(spark, root, "instrument_master"))
    failed = store.failures.read().where("cause = 'failed'")
    assert {r["detail"] for r in failed.collect()} == {"no such feed"}
    assert failed.count() == landed.select("load_id").distinct().count()
