"""The golden-copy queries over a few made-up rows, with the results written out."""

from __future__ import annotations

import datetime as dt

import pytest

from aurum import schemas
from aurum.plans import core

D1, D2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def _price(source, instrument, day, close, load):
    return {"source": source, "instrument_id": instrument, "vendor_symbol": instrument, "trade_date": day, "close": close,
            "dividend": 0.0, "split_coeff": 1.0, "load_id": load}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    rows = {
        "raw_yf_prices": [_price("yahoo", "A", D1, 1.0, 9), _price("yahoo", "A", D2, 2.0, 9), _price("yahoo", "B", D1, None, 1), _price("yahoo", "B", D1, None, 1)],
        "raw_stooq_prices": [_price("stooq", "A", D1, 1.1, 1), _price("stooq", "A", D1, 1.2, 2)],
        "raw_av_adjusted": [_price("alphavantage", "C", D2, 3.0, 1)],
        "raw_yf_actions": [{"source": "yahoo", "instrument_id": "A", "vendor_symbol": "A", "action_date": D1, "dividend": d, "split_coeff": s, "load_id": load}
                           for d, s, load in ((0.0, 0.0, 1), (0.5, 0.0, 1), (0.5, 0.0, 2), (0.0, 2.0, 1), (None, 1.0, 1))],
        "core_fact_prices_eod": [{"instrument_id": "A", "trade_date": D1, "close": 0.9, "source_primary": "yahoo"},
                                 {"instrument_id": "OLD", "trade_date": D1, "close": 7.0, "source_primary": "yahoo"}],
        "core_dim_instrument": [{"instrument_id": "A", "source_primary": None, "currency": "usd"}, {"instrument_id": "OLD", "source_primary": "x", "currency": None}],
        "core_fact_corporate_actions": [{"instrument_id": "A", "action_date": D1, "action_type": "DIV", "cash_amount": 0.4, "split_coeff": None}] * 2,
    }
    for name, found in rows.items():
        schema = schemas.TABLES[name]
        spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in found], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


GOLDEN = [("A", D1, 1.2, "stooq"), ("A", D2, 2.0, "yahoo"), ("B", D1, None, "yahoo"), ("C", D2, 3.0, "alphavantage")]
PRICE = ("instrument_id", "trade_date", "close", "source_primary")


def test_prices(spark, root):
    assert core.union_vendor_prices(spark, root).count() == 7
    assert _rows(core.golden_prices(spark, root), *PRICE) == GOLDEN
    assert _rows(core.upsert_prices(spark, root), *PRICE) == [*GOLDEN, ("OLD", D1, 7.0, "yahoo")]
    assert _rows(core.latest_golden_close(spark, root), *PRICE) == GOLDEN[1:]
    assert _rows(core.source_win_counts(spark, root), "instrument_id", "source_primary", "days", "share") == [
        ("A", "stooq", 1, 0.5), ("A", "yahoo", 1, 0.5), ("B", "yahoo", 1, 1.0), ("C", "alphavantage", 1, 1.0)]
    assert _rows(core.golden_change_report(spark, root), "instrument_id", "trade_date", "change") == [
        ("A", D1, "update"), ("A", D2, "insert"), ("B", D1, "insert"), ("C", D2, "insert"), ("OLD", D1, "keep")]


def test_instruments(spark, root):
    label = "alphavantage>stooq>yahoo"
    assert _rows(core.instrument_dim(spark, root), "instrument_id", "source_primary", "currency") == [(i, label, None) for i in "ABC"]
    assert _rows(core.upsert_instruments(spark, root), "instrument_id", "source_primary", "currency") == [
        ("A", label, "usd"), ("B", label, None), ("C", label, None), ("OLD", "x", None)]


def test_actions(spark, root):
    action = ("action_type", "cash_amount", "split_coeff")
    assert _rows(core.corporate_actions(spark, root), *action) == [("DIV", 0.5, None), ("DIV", 0.5, None), ("SPLIT", None, 2.0)]
    assert _rows(core.insert_actions(spark, root), *action) == [("DIV", 0.4, None), ("DIV", 0.4, None), ("SPLIT", None, 2.0)]
    assert core.append_actions(spark, root).count() == 5


@pytest.mark.parametrize("text, number", [("10", 10.0), (" 1.5e2 ", 150.0), (".5", 0.5), ("10d", None), ("10F", None), ("0x1p3", None), ("1O.5", None)])
def test_plain_numbers(spark, text, number):
    from pyspark.sql import functions as F

    from aurum.functions.columns import plain_number

    assert spark.range(1).select(plain_number(F.lit(text))).first()[0] == number
