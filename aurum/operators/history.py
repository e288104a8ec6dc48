"""Operators over the golden price history: its versions, its oddities and the returns it gives.

Windows here run over one instrument's golden rows, one per trading day, so a partition is bounded by the calendar
however often a day was loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aurum.functions.columns import desc_nulls_last
from aurum.operators.calendar import exchange_of, exchange_spans
from aurum.operators.survivorship import keep_best
from aurum.schemas import PRICE_KEY, PRICE_VALUES

#: A close this many times both its neighbours, or this many times below both, is a spike.
SPIKE_FACTOR = 10


def golden_versions(ranked: DataFrame) -> DataFrame:
    """Every version of each golden price with the loads between which it held.

    After any load the golden row is the greatest (vendor priority, load, values) seen so far, so a running maximum in
    load order gives all states in one shuffle on the key.  Rows without a load belong to no point in time and are left
    out.
    """
    candidate = F.struct((-F.col("pri")).alias("neg_pri"), "load_id", *PRICE_VALUES, F.col("src").alias("source_primary"))
    per_load = (ranked.where("load_id is not null").repartition(*PRICE_KEY)
                .groupBy(*PRICE_KEY, "load_id").agg(F.max(candidate).alias("best")))
    by_load = Window.partitionBy(*PRICE_KEY).orderBy("load_id")
    best = F.max("best").over(by_load.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    states = per_load.withColumn("best", best).select(
        *PRICE_KEY, "load_id", F.struct(*[f"best.{c}" for c in (*PRICE_VALUES, "source_primary")]).alias("state"))
    starts = states.withColumn("before", F.lag("state").over(by_load)).where(~F.col("state").eqNullSafe(F.col("before")))
    return starts.select(*PRICE_KEY, "state.*", F.col("load_id").alias("from_load"),
                         F.lead("load_id").over(by_load).alias("to_load"))


def spike(golden: DataFrame) -> DataFrame:
    """``golden`` with a flag ``spike``: a close far above, or far below, both the nearest positive closes around it."""
    usable = "if(close > 0 and trade_date is not null, close, null)"
    days = "over (partition by instrument_id order by trade_date)"
    near = golden.withColumn("_before", F.expr(f"lag({usable}) ignore nulls {days}")).withColumn(
        "_after", F.expr(f"lead({usable}) ignore nulls {days}"))
    close, low, high = F.col("close"), F.least("_before", "_after"), F.greatest("_before", "_after")
    both = F.col("_before").isNotNull() & F.col("_after").isNotNull() & F.col("trade_date").isNotNull()
    odd = both & (close > 0) & ((close > SPIKE_FACTOR * high) | (low > SPIKE_FACTOR * close))
    return near.withColumn("spike", F.coalesce(odd, F.lit(False))).drop("_before", "_after")


def _holds(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def price_anomalies(golden: DataFrame, calendar: DataFrame) -> DataFrame:
    """Golden rows on days their exchange did not trade, with an impossible range, or with a one-day spike."""
    listed = calendar.select("exchange", "trade_date").distinct().withColumn("_listed", F.lit(True))
    rows = (spike(golden).withColumn("exchange", exchange_of(F.col("instrument_id")))
            .join(F.broadcast(exchange_spans(calendar)), "exchange", "left")
            .join(listed, ["exchange", "trade_date"], "left"))
    outside = [F.col(c) < F.col("low") for c in ("open", "close")] + [F.col(c) > F.col("high") for c in ("open", "close")]
    broken = _holds(F.col("high") < F.col("low"))
    for condition in outside:
        broken = broken | _holds(condition)
    closed = F.col("_listed").isNull() & _holds(F.col("trade_date").between(F.col("first_day"), F.col("last_day")))
    return rows.select(*golden.columns, closed.alias("closed_day"), broken.alias("broken_range"), "spike").where(
        "closed_day or broken_range or spike")


def total_returns(golden: DataFrame, raw_actions: DataFrame) -> DataFrame:
    """Growth of one unit invested in each instrument, with dividends reinvested and splits removed.

    Prices and actions are laid on one timeline per instrument.  Read from the latest day back, each action meets the
    day it pays on (the first priced day from its date on) and each price the product of the splits after it.  Spikes,
    closes that are not positive and rows without a date are left out.
    """
    latest = keep_best(raw_actions.where("action_date is not null"), ("instrument_id", "action_date"),
                       desc_nulls_last(("load_id", "dividend", "split_coeff")))
    actions = latest.select("instrument_id", F.col("action_date").alias("day"), F.lit(False).alias("priced"),
                            F.lit(None).cast("double").alias("close"), F.lit(None).cast("string").alias("source_primary"),
                            F.expr("if(dividend > 0, dividend, null)").alias("dividend"),
                            F.expr("if(split_coeff > 0, split_coeff, null)").alias("split"))
    none = F.lit(None).cast("double")
    prices = spike(golden).where("close > 0 and not spike and trade_date is not null").select(
        "instrument_id", F.col("trade_date").alias("day"), F.lit(True).alias("priced"), "close", "source_primary",
        none.alias("dividend"), none.alias("split"))
    back = (Window.partitionBy("instrument_id").orderBy(F.desc("day"), F.desc("priced"))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    timeline = (prices.unionByName(actions)
                .withColumn("trade_date", F.last(F.when(F.col("priced"), F.col("day")), ignorenulls=True).over(back))
                .withColumn("later_splits", F.coalesce(F.product("split").over(back), F.lit(1.0))))
    share_close = F.when(F.col("source_primary") == "alphavantage", F.col("close") / F.col("later_splits")).otherwise(F.col("close"))
    daily = (timeline.where("trade_date is not null").groupBy("instrument_id", "trade_date")
             .agg(F.max(F.when(F.col("priced"), share_close)).alias("share_close"),
                  F.coalesce(F.sum("dividend"), F.lit(0.0)).alias("dividend")))
    days = Window.partitionBy("instrument_id").orderBy("trade_date")
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.col("_before")
    return (daily.withColumn("_before", F.lag("share_close").over(days))
            .withColumn("dividend", F.when(before.isNull(), F.lit(0.0)).otherwise(F.col("dividend")))
            .withColumn("_growth", F.when(before.isNull(), F.lit(1.0)).otherwise((F.col("share_close") + F.col("dividend")) / before))
            .withColumn("total_return", F.product("_growth").over(so_far))
            .withColumn("peak", F.max("total_return").over(so_far))
            .select("instrument_id", "trade_date", "share_close", "dividend", "total_return", "peak"))
