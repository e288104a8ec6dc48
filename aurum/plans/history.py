"""Queries over the golden price history, the trading calendar and the issuers behind the instruments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aurum.operators import calendar, history, instruments
from aurum.plans.inputs import golden, ranked_prices
from aurum.sources.tables import read_table


def exchange_holidays(spark: SparkSession, root: str) -> DataFrame:
    """The weekdays of each exchange's calendar, holidays marked."""
    return calendar.exchange_holidays(read_table(spark, root, "exchange_calendar"))


def golden_price_versions(spark: SparkSession, root: str) -> DataFrame:
    """What each golden price was after every load, for back-tests and audits."""
    return history.golden_versions(ranked_prices(spark, root))


def price_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Golden prices that cannot be right: bars on days off, impossible ranges and one-day spikes."""
    return history.price_anomalies(golden(spark, root), read_table(spark, root, "exchange_calendar"))


def total_return_history(spark: SparkSession, root: str) -> DataFrame:
    """The growth of one unit invested in each instrument over its golden history."""
    return history.total_returns(golden(spark, root), read_table(spark, root, "raw_yf_actions"))


def issuer_listings(spark: SparkSession, root: str) -> DataFrame:
    """Every instrument with its issuer, to see all listings of one company together."""
    return instruments.issuer_listings(read_table(spark, root, "instrument_master"),
                                       read_table(spark, root, "raw_sec_ticker_cik"))
