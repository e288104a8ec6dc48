"""Laws of survivorship and the merges, checked on whole tables."""

from __future__ import annotations

import pytest
from compare import assert_same_bag, data_dir, spark_rows
from pyspark.sql import functions as F

from aurum.operators import merge
from aurum.operators import survivorship as sv
from aurum.plans import core
from aurum.sources.tables import read_table

SCALES = ["sf0.01", "odd"]


def _tables(spark, root, shuffle_seed=None, parts=None):
    out = []
    for name in ("raw_av_adjusted", "raw_stooq_prices", "raw_yf_prices"):
        df = read_table(spark, root, name)
        if shuffle_seed is not None:
            df = df.orderBy(F.rand(shuffle_seed)).repartition(parts)
        out.append(df)
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_order_and_partitioning_do_not_matter(spark, scale):
    root = data_dir(scale)
    base = spark_rows(sv.golden_prices(sv.rank_sources(sv.union_vendor_prices(*_tables(spark, root)))))
    for seed, parts in ((1, 3), (2, 17)):
        shuffled = sv.golden_prices(sv.rank_sources(sv.union_vendor_prices(*_tables(spark, root, seed, parts))))
        assert_same_bag(spark_rows(shuffled), base, f"seed {seed}")


@pytest.mark.parametrize("scale", SCALES)
def test_golden_rows_come_from_raw_and_cover_its_keys(spark, scale):
    root = data_dir(scale)
    golden = core.golden_prices(spark, root)
    aligned = core.union_vendor_prices(spark, root).withColumnRenamed("src", "source_primary").drop("load_id")
    cols = golden.columns
    # Every golden row equals some raw row (NULL-safe on every column).
    orphans = golden.alias("g").join(aligned.select(*cols).distinct().alias("a"),
                                     [F.col(f"g.{c}").eqNullSafe(F.col(f"a.{c}")) for c in cols], "left_anti")
    assert orphans.count() == 0
    raw_keys = aligned.select("instrument_id", "trade_date").distinct()
    assert_same_bag(spark_rows(golden.select("instrument_id", "trade_date")), spark_rows(raw_keys), "keys")


@pytest.mark.parametrize("scale", SCALES)
def test_merges_are_idempotent(spark, scale):
    root = data_dir(scale)
    once = core.upsert_prices(spark, root)
    twice = sv.golden_upsert(core.rank_sources(spark, root), once)
    assert_same_bag(spark_rows(twice), spark_rows(once), "prices")
    dim_once = core.upsert_instruments(spark, root)
    dim_twice = merge.upsert_columns(dim_once, core.instrument_dim(spark, root), ("instrument_id",),
                                     ("source_primary",))
    assert_same_bag(spark_rows(dim_twice), spark_rows(dim_once), "dim")
    actions_once = core.insert_actions(spark, root)
    order = [F.col(c).desc_nulls_last() for c in ("load_id", "cash_amount", "split_coeff")]
    actions_twice = merge.insert_ignore(actions_once, core.corporate_actions(spark, root),
                                        ("instrument_id", "action_date", "action_type"), order)
    assert_same_bag(spark_rows(actions_twice), spark_rows(actions_once), "actions")
