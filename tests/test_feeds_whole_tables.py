"""Feed jobs over whole landed-response tables against the row-by-row Python
restatement in feeds_by_hand."""

from __future__ import annotations

import pytest
from compare import assert_same_bag, data_dir, spark_rows
from feeds_by_hand import (
    av_rows, av_selection, conform, ingest, load, local_dates_rows, payload_outcomes, rejected_ids,
    representatives, stooq_gate, symbol_map, triage,
)

from aurum.sources import yahoo
from aurum.plans import ingest as ing
from aurum.plans import pipeline

SCALES = ["sf0.01", "odd", "sf0.1"]


@pytest.fixture(scope="module", params=SCALES)
def tables(request):
    root = data_dir(request.param)
    landed, master = load(root)
    return root, landed, master, ingest(landed, master)


def test_stooq_gate(spark, tables):
    root, landed, _, _ = tables
    expected = [(r["response_id"], *stooq_gate(r)) for r in landed if r["source"] == "stooq"]
    assert_same_bag(spark_rows(ing.stooq_response_gate(spark, root)), expected, "gate")


def test_av_triage(spark, tables):
    root, landed, _, _ = tables
    expected = [(r["response_id"], triage(r["body"])[0]) for r in landed if r["source"] == "alphavantage"]
    assert_same_bag(spark_rows(ing.av_response_triage(spark, root)), expected, "triage")


def test_av_retry_selection(spark, tables):
    root, landed, _, _ = tables
    expected = [(lid, sym, outcome, rid) for (lid, sym), (outcome, rid) in av_selection(landed).items()]
    assert_same_bag(spark_rows(ing.av_retry_selection(spark, root)), expected, "selection")


def test_av_series_rows(spark, tables):
    root, landed, _, _ = tables
    by_id = {r["response_id"]: r for r in landed}
    expected = []
    for (lid, sym), (outcome, rid) in av_selection(landed).items():
        if outcome == "used":
            rows, _ = av_rows(by_id[rid]["body"])
            expected += [(rid, lid, sym, *row) for row in rows or []]
    assert_same_bag(spark_rows(ing.av_series_rows(spark, root)), expected, "series")


def test_conform_ohlcv(spark, tables):
    root, landed, _, _ = tables
    expected = []
    for r in landed:
        if r["source"] == "yahoo" and r["feed"] == "prices":
            rows, _ = conform(r["body"])
            expected += [(r["response_id"], row[0], r["vendor_symbol"], *row[1:]) for row in rows or []]
    assert_same_bag(spark_rows(ing.conform_ohlcv(spark, root)), expected, "conform")


def test_local_dates(spark, tables):
    root, landed, _, _ = tables
    assert_same_bag(spark_rows(ing.local_dates(spark, root)), local_dates_rows(landed), "local dates")


@pytest.mark.parametrize("name,table", [
    ("ingest_yahoo_prices", "raw_yf_prices"), ("ingest_stooq_csv", "raw_stooq_prices"),
    ("ingest_av_json", "raw_av_adjusted"), ("ingest_yahoo_actions", "raw_yf_actions"),
])
def test_ingest_feed(spark, tables, name, table):
    root, _, _, expected = tables
    assert_same_bag(spark_rows(getattr(pipeline, name)(spark, root)), expected[table], name)


def test_rejected_payloads(spark, tables):
    root, landed, _, _ = tables
    got = {r[0] for r in spark_rows(ing.rejected_payloads(spark, root))}
    assert got == rejected_ids(landed)


def test_resolution(spark, tables):
    root, landed, master, _ = tables
    smap = symbol_map(master)
    pairs = {(r["response_id"], i) for r in landed for i, s, v in smap
             if s == r["source"] and v == r["vendor_symbol"]}
    assert_same_bag(spark_rows(ing.resolve_symbols(spark, root)), pairs, "resolve")
    resolved = {p[0] for p in pairs}
    unresolved = [(r["response_id"], r["source"], r["feed"], r["vendor_symbol"], r["load_id"])
                  for r in landed if r["response_id"] not in resolved]
    assert_same_bag(spark_rows(ing.unresolved_payloads(spark, root)), unresolved, "unresolved")


def test_payload_outcomes_cover_every_response(spark, tables):
    root, landed, _, _ = tables
    out = {r[0]: r[4] for r in spark_rows(ing.payload_outcomes(spark, root))}
    assert set(out) == {r["response_id"] for r in landed}
    reps = {}
    for src_feed in {(r["source"], r["feed"]) for r in landed}:
        reps.update(representatives([r for r in landed if (r["source"], r["feed"]) == src_feed]))
    standing = {r["response_id"] for r in reps.values()}
    for rid, outcome in out.items():
        assert (outcome == "duplicate") == (rid not in standing)
    for rid in rejected_ids(landed) & standing:
        assert out[rid] in ("rejected", "unresolved", "superseded"), (rid, out[rid])


def test_payload_outcomes_by_rule(spark, tables):
    root, landed, master, _ = tables
    assert_same_bag(spark_rows(ing.payload_outcomes(spark, root)), payload_outcomes(landed, master), "outcomes")


def test_frame_folders_keep_symbols_as_text(spark, tmp_path):
    # Made-up price frames of two symbols that consist of digits.
    for symbol in ("0005", "7203"):
        folder = tmp_path / f"vendor_symbol={symbol}"
        folder.mkdir()
        (folder / "frame.csv").write_text("Date,Close\n2024-01-02,5.0\n")
    rows = yahoo.conform_frame_files(spark, str(tmp_path)).collect()
    assert sorted((r["vendor_symbol"], r["close"]) for r in rows) == [("0005", 5.0), ("7203", 5.0)]
