"""Trading calendars: which days an exchange traded, and which weekdays it did not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exchange_of(instrument_id: Column) -> Column:
    """The exchange an instrument trades on, told by the suffix of its id."""
    return (F.when(instrument_id.endswith(".T"), F.lit("TSE")).when(instrument_id.endswith(".HK"), F.lit("HKEX"))
            .otherwise(F.lit("US")))


def exchange_spans(calendar: DataFrame) -> DataFrame:
    """First and last listed day of each exchange."""
    return calendar.groupBy("exchange").agg(F.min("trade_date").alias("first_day"), F.max("trade_date").alias("last_day"))


def exchange_holidays(calendar: DataFrame) -> DataFrame:
    """Every weekday between an exchange's first and last listed day, marked as a holiday unless it is listed."""
    every_day = exchange_spans(calendar).select(
        "exchange", F.explode(F.sequence("first_day", "last_day")).alias("trade_date"), F.lit(True).alias("is_holiday"))
    listed = calendar.select("exchange", "trade_date", F.lit(False).alias("is_holiday"))
    return (every_day.unionByName(listed).where(F.weekday("trade_date") < 5)
            .groupBy("exchange", "trade_date").agg(F.min("is_holiday").alias("is_holiday")))
