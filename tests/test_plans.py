"""Physical-plan checks: the shapes the queries are designed to get."""

from __future__ import annotations

import re

import pytest
from compare import data_dir

from aurum.plans import core, ingest, monitoring, pipeline, quality

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_survivorship_limits_before_the_shuffle(spark):
    plan = _plan(core.golden_prices(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_price_merge_is_one_shuffle(spark):
    plan = _plan(core.upsert_prices(spark, data_dir("sf0.01")))
    assert plan.count("Exchange hashpartitioning") == 1


def test_quality_report_scans_once(spark):
    plan = _plan(quality.dq_report(spark, data_dir("sf0.01")))
    assert plan.count("FileScan") == 1


def test_filters_reach_the_scan(spark):
    plan = _plan(monitoring.lookback_window(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(trade_date), GreaterThanOrEqual(trade_date" in plan


def test_bodies_are_not_read_for_metadata_decisions(spark):
    df = ingest.av_retry_selection(spark, data_dir("sf0.01"))
    scans = [line for line in _plan(df).splitlines() if "FileScan" in line]
    assert sum("body" in line for line in scans) == 1


@pytest.mark.parametrize("query", [
    core.golden_prices, core.upsert_prices, core.insert_actions, core.incremental_golden_prices,
    quality.dq_report, monitoring.late_arrivals, monitoring.vendor_close_spread,
    pipeline.ingest_stooq_csv, pipeline.ingest_av_json, pipeline.ingest_yahoo_prices, pipeline.ingest_yahoo_actions,
    ingest.conform_ohlcv,
])
def test_no_python_evaluation(spark, query):
    assert not PYTHON_NODES.search(_plan(query(spark, data_dir("sf0.01"))))
