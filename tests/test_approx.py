"""Sketch-based monitors against exact counts computed in DuckDB."""

from __future__ import annotations

import math

import pytest
from compare import data_dir, duck, spark_rows

from aurum.plans import monitoring

KEYS_BY_VENDOR = " UNION ALL ".join(f"SELECT '{src}' AS src, instrument_id, trade_date FROM {table}" for src, table in (
    ("yahoo", "raw_yf_prices"), ("stooq", "raw_stooq_prices"), ("alphavantage", "raw_av_adjusted")))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_keys_within_bounds(spark, scale):
    root = data_dir(scale)
    exact = dict((r[0], (r[1], r[2])) for r in duck(root).execute(f"""
        SELECT src, count(DISTINCT (instrument_id, trade_date)) FILTER (WHERE instrument_id IS NOT NULL
                                                                         AND trade_date IS NOT NULL),
               count(DISTINCT instrument_id)
        FROM ({KEYS_BY_VENDOR}) u GROUP BY src""").fetchall())
    got = {r[0]: (r[1], r[2]) for r in spark_rows(monitoring.approx_distinct_keys_by_vendor(spark, root))}
    assert set(got) == set(exact)
    for src, (keys, ids) in exact.items():
        for est, true in zip(got[src], (keys, ids)):
            assert est >= 0
            assert abs(est - true) <= max(0.05 * true, 2 if true < 40 else 0)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_spread_quantiles_by_rank(spark, scale):
    root = data_dir(scale)
    values = sorted(r[0] for r in duck(root).execute(
        f"SELECT rel_spread FROM ({monitoring.VENDOR_CLOSE_SPREAD_SQL}) s WHERE rel_spread IS NOT NULL").fetchall())
    row = spark_rows(monitoring.approx_close_spread_quantiles(spark, root))[0]
    n = len(values)
    assert row[0] == n
    for pct, est in zip((50, 90, 99), row[1:]):
        target = math.ceil(pct / 100 * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == est]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_heavy_instruments(spark, scale):
    root = data_dir(scale)
    counts = duck(root).execute(f"SELECT instrument_id, count(*) FROM ({KEYS_BY_VENDOR}) u GROUP BY 1").fetchall()
    total = sum(c for _, c in counts)
    got = {r[0]: r[1] for r in spark_rows(monitoring.approx_heavy_instruments(spark, root))}
    for iid, c in counts:
        if c >= 0.02 * total:
            assert iid in got
        if c < 0.01 * total:
            assert iid not in got
        if iid in got:
            assert abs(got[iid] - c) <= 0.005 * total
