"""Monitoring and quality reports over a few made-up rows, with the results written out."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_same_bag, spark_rows

from aurum import schemas
from aurum.plans import monitoring, quality
from aurum.sources.warehouse import SnapshotCatalog

D2, D3, D4, D5 = (dt.date(2024, 1, day) for day in (2, 3, 4, 5))
LOAD = 202401050900000


def _price(source, instrument, day, close, load, dividend=0.0, split=1.0):
    return {"source": source, "instrument_id": instrument, "vendor_symbol": instrument, "trade_date": day, "close": close,
            "dividend": dividend, "split_coeff": split, "load_id": load}


def _action(instrument, day, dividend, load):
    return {"source": "yahoo", "instrument_id": instrument, "vendor_symbol": instrument, "action_date": day, "dividend": dividend,
            "split_coeff": 0.0, "load_id": load}


def _arrival(hour, minute):
    return {"source": "stooq", "load_id": LOAD, "received_at": dt.datetime(2024, 1, 5, hour, minute, tzinfo=dt.timezone.utc)}


TABLES = {
    "instrument_master": [{"instrument_id": "A", "yahoo": "A", "stooq": "A"}, {"instrument_id": "OLD", "yahoo": "OLD"}],
    "landed_responses": [_arrival(9, 30), _arrival(11, 0)],
    "raw_yf_prices": [_price("yahoo", "A", D2, 10.0, 1), _price("yahoo", "A", D5, 12.0, 1), _price("yahoo", "A", D5, 12.0, 1),
                      _price("yahoo", "A", D4, 11.0, 2), _price("yahoo", "A", D2, 10.5, 2)],
    "raw_stooq_prices": [_price("stooq", "A", D2, 11.0, 1)],
    "raw_av_adjusted": [_price("alphavantage", "A", D5, None, 1, dividend=0.5), _price("alphavantage", "B", D3, 5.0, 3, split=2.0)],
    "raw_yf_actions": [_action("A", D5, 0.5, 1), _action("A", D5, 0.6, 2), _action("C", D3, 0.0, 1), _action("C", D4, 0.1, 1)],
    "core_dim_instrument": [{"instrument_id": "A"}, {"instrument_id": "OLD", "source_primary": "x", "currency": "USD"}, {"instrument_id": None}],
    "core_fact_prices_eod": [{"instrument_id": "A", "trade_date": D2, "close": 10.0}, {"instrument_id": "A", "trade_date": D2, "close": 10.0},
                             {"instrument_id": "A", "trade_date": D3}, {"instrument_id": "B", "trade_date": D2, "open": 0.0, "close": 1.0},
                             {"instrument_id": None, "trade_date": D2, "low": -1.0, "close": 1.0}],
}

EXPECTED = {
    monitoring.load_counts: [
        ("raw_yf_prices", 1, 3, 1, D2, D5), ("raw_yf_prices", 2, 2, 1, D2, D4), ("raw_stooq_prices", 1, 1, 1, D2, D2),
        ("raw_av_adjusted", 1, 1, 1, D5, D5), ("raw_av_adjusted", 3, 1, 1, D3, D3), ("raw_yf_actions", 1, 3, 2, D3, D5),
        ("raw_yf_actions", 2, 1, 1, D5, D5)],
    monitoring.late_arrivals: [("yahoo", "A", 2, 1, D4, D4)],
    monitoring.action_value_conflicts: [("A", D5, 2, 0.5, 0.6, 0.0, 0.0, 2)],
    monitoring.action_vendor_reconciliation: [("A", D5, 0.5, 1.0, 0.6, 0.0, "differ"), ("B", D3, 0.0, 2.0, None, None, "av_only"),
                                              ("C", D4, None, None, 0.1, 0.0, "yahoo_only")],
    monitoring.vendor_close_spread: [("A", D2, None, 11.0, 10.5, 2, 10.5, 11.0, 0.5 / 10.5)],
    monitoring.raw_reload_bloat: [
        ("raw_yf_prices", "A", 5, 3, 4, 1, 2), ("raw_stooq_prices", "A", 1, 1, 1, 0, 1), ("raw_av_adjusted", "A", 1, 1, 1, 0, 1),
        ("raw_av_adjusted", "B", 1, 1, 1, 0, 1), ("raw_yf_actions", "A", 2, 1, 2, 0, 2), ("raw_yf_actions", "C", 2, 2, 2, 0, 1)],
    monitoring.feed_coverage: [("A", "yahoo", "A", 5, D2, D5), ("A", "stooq", "A", 1, D2, D2), ("OLD", "yahoo", "OLD", 0, None, None)],
    monitoring.golden_gaps: [("A", D2, D5, 3, 1, D3, D3), ("B", D3, D3, 1, 0, None, None)],
    monitoring.vendor_latency: [("stooq", LOAD, 2, 0.5, 2.0, 1.25, 1)],
    monitoring.stale_dim_instruments: [("OLD", "x", "USD", True, False)],
    monitoring.actions_outside_dim: [("C", 2, 1)],
    quality.dq_duplicate_keys: [(1,)],
    quality.dq_null_fields: [(2,)],
    quality.dq_non_positive: [(2,)],
    quality.dq_by_instrument: [("A", 3, 1, 1, 0), ("B", 1, 0, 0, 1), (None, 1, 0, 1, 1)],
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("reports"))
    for name, rows in TABLES.items():
        schema = schemas.TABLES[name]
        spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in rows], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("query", EXPECTED, ids=lambda q: q.__name__)
def test_report(spark, root, query):
    assert_same_bag(spark_rows(query(spark, root)), EXPECTED[query], query.__name__)


def test_violation_rows(spark, root):
    found = quality.dq_violation_rows(spark, root).select("instrument_id", "trade_date", "null_field", "non_positive")
    assert_same_bag(spark_rows(found), [("A", D3, True, False), ("B", D2, False, True), (None, D2, True, True)])


def test_a_snapshot_reads_only_the_years_asked_for(spark, tmp_path):
    catalog, name = SnapshotCatalog(spark, str(tmp_path)), "core_fact_prices_eod"
    days = [dt.date(year, month, 15) for year in (2021, 2022, 2023, 2024) for month in (3, 9)]
    prices = spark.createDataFrame([(i, day, *[1.0] * 5, 1, "yahoo") for day in days for i in "BA"], schemas.CORE_FACT_PRICES_EOD)
    for rows in (prices, prices.limit(0)):
        snapshot = catalog.new_snapshot()
        assert catalog.write_table(snapshot, name, rows) == rows.count()
        catalog.mark_complete(snapshot)
        found = catalog.prices_between(dt.date(2022, 5, 1), dt.date(2023, 9, 15))
        assert_same_bag(spark_rows(found), [r for r in spark_rows(rows) if days[3] <= r[1] <= days[5]])
        assert_same_bag(spark_rows(catalog.read(name)), spark_rows(rows))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "trade_year" in plan.split("PartitionFilters: [")[1].split("]")[0] or rows is not prices
