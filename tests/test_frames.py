"""Typed frames with made-up values: headers, missing values, exchange dates, and frames that cannot be read."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from aurum.plans import pipeline
from aurum.schemas import INSTRUMENT_MASTER
from aurum.session import new_run_dir
from aurum.sources.warehouse import RawStore

LOAD = 202701050600000
DAY = dt.date(2027, 1, 4)


def write(path, layout, feed, symbol, columns):
    folder = path / layout / f"feed={feed}" / f"load_id={LOAD}" / f"vendor_symbol={symbol}"
    os.makedirs(folder)
    if columns is None:
        (folder / "frame.parquet").write_bytes(b"PAR1 cut short")
    else:
        pq.write_table(pa.table(columns), folder / "frame.parquet")


def test_frames_of_all_kinds(spark, tmp_path):
    tokyo_midnight = pa.array([dt.datetime(2027, 1, 3, 15, tzinfo=dt.timezone.utc)], pa.timestamp("us", "UTC"))
    write(tmp_path, "a", "prices", "0005", {"Date": [DAY], "Adj Close": [float("nan")], "Close": pa.array([5.5], pa.float32()), "Volume": [7]})
    write(tmp_path, "a", "prices", "BROKEN", None)
    write(tmp_path, "b", "prices", "7203.T", {"CLOSE": [1.0], "index": tokyo_midnight, "volume": [2.5]})
    write(tmp_path, "c", "prices", "TWICE", {"Date": [DAY], "Adj Close": [1.0], "AdjClose": [2.0]})
    write(tmp_path, "e", "prices", "CASE", {"Date": [DAY], "close": [1.0], "Close": [2.0]})
    write(tmp_path, "f", "prices", "ALONE", None)
    write(tmp_path, "d", "actions", "7203.T", {"Date": pa.array([dt.datetime(2027, 1, 4)], pa.timestamp("us")), "Dividends": [0.5], "Stock Splits": [0.0]})
    write(tmp_path, "d", "actions", "UNKNOWN", {"Date": pa.array([dt.datetime(2027, 1, 4)], pa.timestamp("us")), "Dividends": [0.5], "Stock Splits": [0.0]})
    master = spark.createDataFrame([(s, s, None, None) for s in ("0005", "7203.T", "TWICE", "BROKEN")], INSTRUMENT_MASTER)
    store = RawStore(spark, new_run_dir(spark, "frames"))
    rows = sorted(map(tuple, pipeline.ingest_frames(store, str(tmp_path), master).collect()))
    none = [None] * 3
    assert rows == [("actions", "7203.T", "7203.T", DAY, *none, None, None, None, 0.5, 0.0, LOAD),
                    ("prices", "0005", "0005", DAY, *none, 5.5, None, 7, None, None, LOAD),
                    ("prices", "7203.T", "7203.T", DAY, *none, 1.0, None, 2, None, None, LOAD)]
    rejected = {r["vendor_symbol"]: r["reason"] for r in store.rejected.read().collect()}
    assert rejected["BROKEN"] == "no readable row" and rejected["TWICE"].startswith("two columns")
    assert set(rejected) == {"BROKEN", "TWICE", "CASE", "ALONE"}
