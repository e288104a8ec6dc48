"""Queries against their SQL restatements, on two table sets: the regular
small scale and the one with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from compare import assert_same_bag, data_dir, duck, duck_rows, spark_rows

from aurum.plans import core, monitoring

PAIRS = [
    (core.key_violations, core.KEY_VIOLATIONS_SQL),
    (monitoring.symbol_map, monitoring.SYMBOL_MAP_SQL),
    (monitoring.request_plan, monitoring.REQUEST_PLAN_SQL),
    (monitoring.symbol_mapping_conflicts, monitoring.SYMBOL_MAPPING_CONFLICTS_SQL),
    (monitoring.lookback_window, monitoring.LOOKBACK_WINDOW_SQL),
    (monitoring.load_counts, monitoring.LOAD_COUNTS_SQL),
    (monitoring.late_arrivals, monitoring.LATE_ARRIVALS_SQL),
    (monitoring.action_value_conflicts, monitoring.ACTION_VALUE_CONFLICTS_SQL),
    (monitoring.action_vendor_reconciliation, monitoring.ACTION_VENDOR_RECONCILIATION_SQL),
    (monitoring.dedupe_core_actions, monitoring.DEDUPE_CORE_ACTIONS_SQL),
    (monitoring.vendor_close_spread, monitoring.VENDOR_CLOSE_SPREAD_SQL),
    (monitoring.raw_reload_bloat, monitoring.RAW_RELOAD_BLOAT_SQL),
    (monitoring.feed_coverage, monitoring.FEED_COVERAGE_SQL),
    (monitoring.golden_gaps, monitoring.GOLDEN_GAPS_SQL),
    (monitoring.vendor_latency, monitoring.VENDOR_LATENCY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_sql(spark, scale, query, sql):
    root = data_dir(scale)
    assert_same_bag(spark_rows(query(spark, root)), duck_rows(duck(root), sql), query.__name__)
