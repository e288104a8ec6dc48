"""Small hand-built cases for each rule, including the odd ones: NULLs,
repeats, ties, bad tokens and dirty headers.  All rows are made up for the
tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aurum.operators import actions as act
from aurum.operators import instruments as inst
from aurum.operators import merge
from aurum.operators import quality as q
from aurum.operators import survivorship as sv
from aurum.plans.core import change_report
from aurum.sources.golden_store import GoldenStore
from aurum.plans.ingest import av_rows, stooq_rows, yahoo_actions_rows, yahoo_prices_rows
from aurum.schemas import (
    CORE_DIM_INSTRUMENT, CORE_FACT_PRICES_EOD, INSTRUMENT_MASTER, LANDED_RESPONSES, RAW_AV_ADJUSTED,
    RAW_STOOQ_PRICES, RAW_YF_ACTIONS, RAW_YF_PRICES,
)
from aurum.sources import alphavantage as av
from aurum.sources import stooq
from aurum.sources import yahoo

D1 = dt.date(2024, 1, 2)
D2 = dt.date(2024, 1, 3)


def _raw(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def _yf(spark, rows):
    # (close, adj_close, load_id)
    return _raw(spark, RAW_YF_PRICES, [("yahoo", "AAA", "AAA", D1, 1.0, 2.0, 0.5, c, a, 10, None, l)
                                       for c, a, l in rows])


def _stooq(spark, rows):
    return _raw(spark, RAW_STOOQ_PRICES, [("stooq", "AAA", "aaa.us", D1, 1.0, 2.0, 0.5, c, 10, l)
                                          for c, l in rows])


def _av(spark, rows):
    return _raw(spark, RAW_AV_ADJUSTED, [("alphavantage", "AAA", "AAA", D1, 1.0, 2.0, 0.5, c, a, 10, 0.0, 1.0, l)
                                         for c, a, l in rows])


def _golden(spark, avr, st, yf):
    g = sv.golden_prices(sv.rank_sources(sv.union_vendor_prices(_av(spark, avr), _stooq(spark, st),
                                                                _yf(spark, yf))))
    return [(r["source_primary"], r["close"], r["adj_close"]) for r in g.collect()]


@pytest.mark.parametrize("avr,st,yf,expected", [
    ([(10.0, 9.0, 1)], [(11.0, 1)], [(12.0, 8.0, 1)], ("alphavantage", 10.0, 9.0)),
    ([], [(11.0, 1)], [(12.0, 8.0, 1)], ("stooq", 11.0, None)),
    ([], [], [(12.0, 8.0, 1)], ("yahoo", 12.0, 8.0)),
    ([(None, None, 1)], [], [(12.0, 8.0, 1)], ("alphavantage", None, None)),
    ([], [], [(12.0, 8.0, 1), (11.0, 7.0, 2)], ("yahoo", 11.0, 7.0)),
    ([], [(11.0, 1)], [(12.0, 8.0, 2)], ("stooq", 11.0, None)),
    # Same load twice: the greater values win, NULLs last.
    ([], [], [(None, 8.0, 3), (12.0, 8.0, 3)], ("yahoo", 12.0, 8.0)),
])
def test_survivorship_cases(spark, avr, st, yf, expected):
    assert _golden(spark, avr, st, yf) == [expected]


def test_priority_rank_is_exact(spark):
    df = spark.createDataFrame([("alphavantage",), ("stooq",), ("yahoo",), ("Yahoo",), (None,)], "src STRING")
    ranks = [r["pri"] for r in sv.rank_sources(df).collect()]
    assert ranks == [1, 2, 3, 9, 9]


def test_upsert_replaces_whole_rows_and_keeps_others(spark):
    target = spark.createDataFrame([("AAA", D1, 1.0, 1.0, 1.0, 12.0, 8.0, 5, "yahoo"),
                                    ("ZZZ", D1, 1.0, 1.0, 1.0, 3.0, 3.0, 5, "yahoo")], CORE_FACT_PRICES_EOD)
    new = spark.createDataFrame([("AAA", D1, 1.0, 1.0, 1.0, 11.0, None, 5, "stooq")], CORE_FACT_PRICES_EOD)
    out = {r["instrument_id"]: r for r in merge.upsert(target, new, ("instrument_id", "trade_date")).collect()}
    assert (out["AAA"]["close"], out["AAA"]["adj_close"], out["AAA"]["source_primary"]) == (11.0, None, "stooq")
    assert out["ZZZ"]["close"] == 3.0
    again = merge.upsert(merge.upsert(target, new, ("instrument_id", "trade_date")), new,
                         ("instrument_id", "trade_date"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.values()))


def test_partial_upsert_keeps_currency(spark):
    target = spark.createDataFrame([("AAA", "old", "USD"), ("OLD", "x", "jpy")], CORE_DIM_INSTRUMENT)
    new = spark.createDataFrame([("AAA", "alphavantage>stooq>yahoo", None), ("NEW", "alphavantage>stooq>yahoo",
                                                                             None)], CORE_DIM_INSTRUMENT)
    out = {r[0]: tuple(r) for r in merge.upsert_columns(target, new, ("instrument_id",),
                                                        ("source_primary",)).collect()}
    assert out == {"AAA": ("AAA", "alphavantage>stooq>yahoo", "USD"), "OLD": ("OLD", "x", "jpy"),
                   "NEW": ("NEW", "alphavantage>stooq>yahoo", None)}


@pytest.mark.parametrize("dividend,split,expected", [
    (0.25, 0.0, ("DIV", 0.25, None)), (0.25, 1.0, ("DIV", 0.25, None)), (0.25, None, ("DIV", 0.25, None)),
    (-0.1, 0.0, ("DIV", -0.1, None)), (0.0, 4.0, ("SPLIT", None, 4.0)), (None, 0.5, ("SPLIT", None, 0.5)),
    (0.25, 2.0, ("SPLIT", 0.25, 2.0)), (0.0, 0.0, None), (0.0, 1.0, None), (None, None, None),
])
def test_action_classification(spark, dividend, split, expected):
    raw = _raw(spark, RAW_YF_ACTIONS, [("yahoo", "AAA", "AAA", D1, dividend, split, 1)])
    rows = [(r["action_type"], r["cash_amount"], r["split_coeff"]) for r in act.corporate_actions(raw).collect()]
    assert rows == ([] if expected is None else [expected])


def test_insert_ignore_once_per_key_and_append_literal(spark):
    raw = _raw(spark, RAW_YF_ACTIONS, [("yahoo", "AAA", "AAA", D1, 0.25, 0.0, 1),
                                       ("yahoo", "AAA", "AAA", D1, 0.30, 0.0, 2)])
    new = act.corporate_actions(raw)
    empty = spark.createDataFrame([], "instrument_id STRING, action_date DATE, action_type STRING, "
                                      "cash_amount DOUBLE, split_coeff DOUBLE")
    order = [F.col(c).desc_nulls_last() for c in act.ACTION_ORDER]
    keys = ("instrument_id", "action_date", "action_type")
    once = merge.insert_ignore(empty, new, keys, order)
    assert [r["cash_amount"] for r in once.collect()] == [0.30]
    twice = merge.insert_ignore(once, new, keys, order)
    assert twice.count() == 1
    # Two literal cycles over one action: 1 + 2 = 3 stored rows.
    one = act.corporate_actions(_raw(spark, RAW_YF_ACTIONS, [("yahoo", "AAA", "AAA", D1, 0.25, 0.0, 1)]))
    first = merge.insert_ignore(empty, one, None)
    second = merge.insert_ignore(first, one.unionByName(one), None)
    assert second.count() == 3


def test_quality_report_example(spark):
    rows = [("AAA", D1, 10.0, 12.0, 9.0, 11.0)] * 3 + [
        ("AAA", D2, 0.0, 12.0, -1.0, 11.0), ("BBB", D1, None, 8.0, 9.0, 11.0),
        ("BBB", D2, -1.0, 12.0, 9.0, None), (None, dt.date(2024, 1, 4), 10.0, 12.0, 9.0, None)]
    df = spark.createDataFrame([r + (None, None, "yahoo") for r in rows], CORE_FACT_PRICES_EOD)
    messages = [r["message"] for r in q.report(q.check_counts(df)).orderBy("check_no").collect()]
    assert messages == ["Duplicate keys in core_fact_prices_eod: 1", "Nulls in key fields: 2",
                        "Non-positive OHLC rows: 2"]
    assert q.report(q.check_counts(df.limit(0))).count() == 0


def _landed(spark, rows):
    at = dt.datetime(2024, 1, 5, 12, 0)
    full = [(i + 1, 202401050000000, src, feed, sym, attempt, status, at, body)
            for i, (src, feed, sym, attempt, status, body) in enumerate(rows)]
    return spark.createDataFrame(full, LANDED_RESPONSES)


def _stooq_result(spark, body, status=200):
    landed = _landed(spark, [("stooq", "daily_csv", "aaa.us", 1, status, body)])
    parsed = stooq.parse(stooq.gate(landed)).collect()[0]
    rows = [(r["trade_date"], r["close"], r["volume"]) for r in (parsed["items"] or [])]
    return parsed["outcome"], parsed["reject_reason"], rows


@pytest.mark.parametrize("body,status,expected", [
    ("Date,Open,High,Low,Close,Volume\r\n2024-01-02,10,12,9,11,500\r\n", 200, ("pass", None, [(D1, 11.0, 500)])),
    ("Date,Open,High,Low,Close,Volume,OpenInt\n2024-01-02,10,12,9,11,500,0\n", 200,
     ("pass", None, [(D1, 11.0, 500)])),
    ("Date,Open,High,Low,Close,Volume\n2024-01-02,10,12,9,,500\n", 200, ("pass", None, [(D1, None, 500)])),
    ("Date,Open,High,Low,Close,Volume\n2024-01-02,10,12,9,N/A,1234.5\n", 200,
     ("pass", None, [(D1, None, 1234)])),
    ("Date,Open,High,Low,Close,Volume\n2024-01-02,10,12,9,1O.5,500\n", 200, ("pass", "unparsable number", None)),
    ("Date,Open,High,Low,Close,Volume\n2024-02-30,10,12,9,11,500\n", 200, ("pass", "invalid date", None)),
    ("Date,Open,High,Low,Close,Volume\n", 200, ("skip", None, [])),
    ("No data", 200, ("skip", None, [])),
    ("Date,Open,High,Low,Close\n2024-01-02,10,12,9,11\n", 200, ("skip", None, [])),
    ("Date,Open,High,Low,Close,Volume\n2024-01-02,10,12,9,11,500\n", 500, ("skip", None, [])),
])
def test_stooq_cases(spark, body, status, expected):
    outcome, reason, rows = _stooq_result(spark, body, status)
    assert outcome == expected[0]
    assert reason == expected[1]
    if expected[2] is not None and reason is None and outcome == "pass":
        assert rows == expected[2]


def _av_series(spark, bodies):
    landed = _landed(spark, [("alphavantage", "daily_adjusted", "AAA", i + 1, 200, b) for i, b in enumerate(bodies)])
    return av.series_rows(landed).collect()


def test_av_defaults_and_repeats(spark):
    body = ('{"Time Series (Daily)": {"2024-01-02": {"4. close": "11", "6. volume": "12.7"}, '
            '"2024-01-03": {}, "2024-01-02": {"4. close": "13"}}}')
    r = _av_series(spark, [body])[0]
    assert r["reject_reason"] is None
    items = sorted([tuple(x)[:9] for x in r["items"]])
    assert items[0] == (D1, None, None, None, 13.0, None, 0, 0.0, 1.0)
    assert items[1] == (D2, None, None, None, None, None, 0, 0.0, 1.0)
    vol = _av_series(spark, ['{"Time Series (Daily)": {"2024-01-02": {"6. volume": "12.7"}}}'])[0]
    assert vol["items"][0]["volume"] == 12


@pytest.mark.parametrize("body", [
    '{"Time Series (Daily)": {"2024-01-02": {"1. open": "abc"}, "2024-01-03": {"1. open": "1"}}}',
    '{"Time Series (Daily)": {"2024-01-02": {"1. open": null}}}',
    '{"Time Series (Daily)": {"2024-13-02": {"1. open": "1"}}}',
    '{"Time Series (Daily)": {"2024-01-02": "bad"}}',
])
def test_av_rejects_whole_response(spark, body):
    assert _av_series(spark, [body])[0]["reject_reason"] is not None


def test_av_triage_and_retry(spark):
    bodies = ['{"Error Message": "x"}', '{"Note": "x"}', '<html>', '{"Information": "y"}',
              '{"Time Series (Daily)": {}, "Time Series (Digital Currency Daily)": {"2024-01-02": {"4. close": "3"}}}',
              '{"Meta Data": {}}']
    t = [r["triage"] for r in av.triage(_landed(spark, [("alphavantage", "daily_adjusted", "S", 1, 200, b)
                                                        for b in bodies])).orderBy("response_id").collect()]
    assert t == ["error", "throttled", "not_json", "throttled", "series", "no_series"]
    meta = spark.createDataFrame([
        (1, 1, "A", 1, "throttled", False), (2, 1, "A", 2, "series", True),
        (3, 1, "B", 1, "throttled", False),
        (4, 1, "C", 1, "throttled", False), (5, 1, "C", 2, "throttled", False), (6, 1, "C", 3, "series", True),
        (7, 1, "D", 1, "error", False),
        (8, 1, "E", 2, "series", True),
        (9, 1, "F", 1, "throttled", False), (10, 1, "F", 2, "error", True),
    ], "response_id BIGINT, load_id BIGINT, vendor_symbol STRING, attempt INT, triage STRING, has_series BOOLEAN")
    out = {r["vendor_symbol"]: (r["outcome"], r["response_id"]) for r in av.retry_selection(meta).collect()}
    assert out == {"A": ("used", 2), "B": ("retry", None), "C": ("skip", None), "D": ("skip", None),
                   "E": ("skip", None), "F": ("used", 10)}


@pytest.mark.parametrize("header,expected_adj", [
    ("Date,Open,High,Low,Close,Adj Close,Volume", 8.0),
    ("date,OPEN,HIGH,LOW,CLOSE,ADJ CLOSE,VOLUME", 8.0),
    ("index,open,high,low,close,AdjClose,volume", 8.0),
    ("Datetime,Open,High,Low,Close,ADJCLOSE,Volume", None),
])
def test_yahoo_header_variants(spark, header, expected_adj):
    body = f"{header}\n2024-01-02 00:00:00,1,2,0.5,9,8,1000.5\n"
    r = yahoo.conform(_landed(spark, [("yahoo", "prices", "AAA", 1, 200, body)])).collect()[0]
    assert r["reject_reason"] is None
    item = r["items"][0]
    assert (item["trade_date"], item["close"], item["adj_close"], item["volume"]) == (D1, 9.0, expected_adj, 1000)


def test_yahoo_nan_and_duplicate_targets(spark):
    nan_body = "Date,Open,High,Low,Close,Volume\n2024-01-02,1,2,0.5,nan,\n"
    r = yahoo.conform(_landed(spark, [("yahoo", "prices", "AAA", 1, 200, nan_body)])).collect()[0]
    assert (r["items"][0]["close"], r["items"][0]["volume"]) == (None, None)
    dup = "Date,Open,open,High,Low,Close\n2024-01-02,1,1,2,0.5,9\n"
    r = yahoo.conform(_landed(spark, [("yahoo", "prices", "AAA", 1, 200, dup)])).collect()[0]
    assert r["reject_reason"] is not None


def test_actions_keep_local_date(spark):
    body = "Date,Dividends,Stock Splits\n2024-03-28 00:00:00+09:00,0.5,0.0\n"
    master = spark.createDataFrame([("7203.T", "7203.T", None, None)], INSTRUMENT_MASTER)
    rows = yahoo_actions_rows(_landed(spark, [("yahoo", "actions", "7203.T", 1, 200, body)]), master).collect()
    assert [(r["action_date"], r["dividend"], r["split_coeff"]) for r in rows] == [(dt.date(2024, 3, 28), 0.5, 0.0)]
    no_splits = "Date,Dividends\n2024-03-28,0.5\n"
    assert yahoo_actions_rows(_landed(spark, [("yahoo", "actions", "7203.T", 1, 200, no_splits)]),
                              master).count() == 0


def test_symbol_map_and_resolution(spark):
    master = spark.createDataFrame([
        ("0005.HK", "0005.HK", None, None), ("ABC", "ABC", "abc.us", ""), ("ABC.OLD", "ABC", None, None),
        ("ABC", "ABC", "abc.us", ""), ("XYZ", "XYZ", "XYZ.US", "XYZ")], INSTRUMENT_MASTER)
    smap = inst.symbol_map(master)
    assert smap.where("instrument_id = '0005.HK'").count() == 1
    assert smap.where("source = 'alphavantage' AND instrument_id = 'ABC'").count() == 0
    landed = _landed(spark, [("yahoo", "prices", "ABC", 1, 200, ""), ("stooq", "daily_csv", "xyz.us", 1, 200, "")])
    pairs = sorted((r["response_id"], r["instrument_id"]) for r in
                   inst.resolve(landed.select("response_id", "source", "vendor_symbol"), smap).collect())
    assert pairs == [(1, "ABC"), (1, "ABC.OLD")]
    conflicts = inst.mapping_conflicts(smap).collect()
    assert [(r["vendor_symbol"], r["n_ids"], r["instrument_ids"]) for r in conflicts] == [("ABC", 2, ["ABC", "ABC.OLD"])]


def test_lookback_is_fixed_days():
    assert inst.lookback_start(dt.date(2024, 12, 31), 2) == dt.date(2022, 12, 22)


def test_ingest_windows_and_resolution(spark):
    master = spark.createDataFrame([("AAA", "AAA", "aaa.us", "AAA")], INSTRUMENT_MASTER)
    body = "Date,Open,High,Low,Close,Volume\n2021-01-04,1,2,0.5,9,10\n2023-12-29,1,2,0.5,9,10\n2024-01-05,1,2,0.5,9,10\n"
    landed = _landed(spark, [("yahoo", "prices", "AAA", 1, 200, body), ("yahoo", "prices", "aaa", 1, 200, body)])
    rows = yahoo_prices_rows(landed, master).collect()
    assert [r["trade_date"] for r in rows] == [dt.date(2023, 12, 29)]
    st = stooq_rows(_landed(spark, [("stooq", "daily_csv", "aaa.us", 1, 200, body)]), master).collect()
    assert len(st) == 3
    avb = '{"Time Series (Daily)": {"2024-01-02": {"4. close": "1"}}}'
    assert av_rows(_landed(spark, [("alphavantage", "daily_adjusted", "AAA", 1, 200, avb)]), master).count() == 1


def test_refresh_merges_like_a_full_rerank(spark, tmp_path):
    old = _raw(spark, RAW_YF_PRICES, [("yahoo", "AAA", "AAA", D1, 1.0, 2.0, 0.5, 12.0, 8.0, 10, None, 202611010000000)])
    late = _raw(spark, RAW_YF_PRICES, [("yahoo", "AAA", "AAA", D1, 1.0, 2.0, 0.5, 11.0, 7.0, 10, None,
                                        202612020000000)])
    prev_av = _raw(spark, RAW_AV_ADJUSTED, [("alphavantage", "AAA", "AAA", D2, 1.0, 2.0, 0.5, 5.0, 5.0, 10, 0.0, 1.0,
                                             202611010000000)])
    late_yf_d2 = _raw(spark, RAW_YF_PRICES, [("yahoo", "AAA", "AAA", D2, 1.0, 2.0, 0.5, 6.0, 6.0, 10, None,
                                              202612020000000)])
    empty_st = spark.createDataFrame([], RAW_STOOQ_PRICES)
    store = GoldenStore(spark, str(tmp_path))
    store.merge(sv.rank_sources(sv.union_vendor_prices(prev_av, empty_st, old)))
    previous = store.prices()
    new = sv.rank_sources(sv.union_vendor_prices(spark.createDataFrame([], RAW_AV_ADJUSTED), empty_st,
                                                 late.unionByName(late_yf_d2)))
    store.merge(new)
    out = {r["trade_date"]: (r["source_primary"], r["close"]) for r in store.prices().collect()}
    assert out == {D1: ("yahoo", 11.0), D2: ("alphavantage", 5.0)}
    report = {r["change"] for r in change_report(previous, store.prices()).collect()}
    assert report == {"update", "same"}


def test_landed_files_parse_like_landed_rows(spark, tmp_path):
    from aurum.sources.landed import read_landed_files

    folder = tmp_path / "stooq"
    folder.mkdir()
    # Made-up vendor files, one per symbol.
    (folder / "aaa.us.csv").write_text("Date,Open,High,Low,Close,Volume\r\n2024-01-02,10,12,9,11,500\r\n")
    (folder / "bbb.us.csv").write_text("No data")
    landed = read_landed_files(spark, str(folder), "stooq", "daily_csv", 202401050000000)
    master = spark.createDataFrame([("AAA", None, "aaa.us", None), ("BBB", None, "bbb.us", None)],
                                   INSTRUMENT_MASTER)
    rows = stooq_rows(landed, master).collect()
    assert [(r["instrument_id"], r["trade_date"], r["close"], r["volume"]) for r in rows] == [("AAA", D1, 11.0, 500)]


def test_exchange_date_reads_the_local_day(spark):
    from aurum.functions.columns import exchange_date

    df = spark.createDataFrame([(dt.datetime(2024, 3, 27, 15, 0),)], "ts TIMESTAMP")
    assert df.select(exchange_date(F.col("ts"), "Asia/Tokyo")).collect()[0][0] == dt.date(2024, 3, 28)


def test_command_line_prints_a_report(spark, capsys):
    import os

    from aurum.__main__ import main

    main(["report", os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "dq_report"])
    out = capsys.readouterr().out
    assert "check_name" in out and "null_fields" in out
