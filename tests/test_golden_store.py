"""The stored golden result: merges, withdrawn and replaced loads, and the plan of a merge."""

from __future__ import annotations

import re

import pytest
from compare import assert_same_bag, data_dir, spark_rows
from pyspark.sql import functions as F

from aurum.operators import survivorship as sv
from aurum.plans import pipeline
from aurum.plans.inputs import golden, ranked_prices
from aurum.session import new_run_dir
from aurum.sources.golden_store import GoldenStore
from aurum.sources.tables import read_table
from aurum.sources.warehouse import RawStore


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_loads_merge_in_any_order(spark, scale):
    root = data_dir(scale)
    ranked, store = ranked_prices(spark, root), GoldenStore(spark, new_run_dir(spark, "golden-test"), buckets=5)
    share = F.coalesce(F.pmod(F.xxhash64("load_id"), F.lit(3)), F.lit(0))
    for part in (2, 0, 0, 1):  # one part twice, and later loads before earlier ones
        store.merge(ranked.where(share == part))
    assert_same_bag(spark_rows(store.prices()), spark_rows(golden(spark, root)), scale)


def test_a_merge_shuffles_only_new_rows(spark):
    ranked, store = ranked_prices(spark, data_dir("sf0.001")), GoldenStore(spark, new_run_dir(spark, "golden-test"), buckets=3)
    store.merge(ranked)
    plan = store.merged(ranked, store.winners())._jdf.queryExecution().executedPlan().toString()
    stored = plan[plan.index("golden_winners") - 400:plan.index("golden_winners")]
    assert len(re.findall("Exchange", plan)) == 1 and "Exchange" not in stored and "Bucketed: true" in plan


def test_withdrawing_and_restoring_a_load(spark):
    root = data_dir("sf0.01")
    raw = {t: read_table(spark, root, t) for t in ("raw_av_adjusted", "raw_stooq_prices", "raw_yf_prices")}
    load = raw["raw_av_adjusted"].groupBy("load_id").count().orderBy(F.desc("count"), F.desc("load_id")).first()["load_id"]
    left = raw["raw_av_adjusted"].where(F.col("load_id") != load)
    want = spark_rows(sv.golden_prices(sv.rank_sources(sv.union_vendor_prices(left, raw["raw_stooq_prices"], raw["raw_yf_prices"]))))
    assert_same_bag(spark_rows(pipeline.withdraw_load(spark, root)), want, "withdrawn")

    store, prices = RawStore(spark, new_run_dir(spark, "raw-test"), base_root=root), GoldenStore(spark, new_run_dir(spark, "golden-test"))
    prices.merge(pipeline.ranked_raw(store))
    before, loads = prices.prices(), spark.createDataFrame([(load,)], "load_id BIGINT")
    for _ in range(2):
        pipeline.withdraw(store, prices, "raw_av_adjusted", loads)
        assert_same_bag(spark_rows(prices.prices()), want, "withdrawn again")
    assert_same_bag(spark_rows(store.read("raw_av_adjusted")), spark_rows(left), "raw rows")
    assert_same_bag(spark_rows(store.read("raw_av_adjusted", state=0)), spark_rows(raw["raw_av_adjusted"]), "earlier state")
    all_prices = spark_rows(golden(spark, root))
    assert_same_bag(spark_rows(before), all_prices, "earlier prices")
    store.append("raw_av_adjusted", raw["raw_av_adjusted"].where(F.col("load_id") == load))
    prices.reload(pipeline.ranked_raw(store), loads)
    assert_same_bag(spark_rows(prices.prices()), all_prices, "restored")
