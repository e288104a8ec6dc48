"""Quality-check queries on the published price fact.

Each function takes ``(spark, root)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aurum.operators import quality as q
from aurum.sources.tables import read_table


def _prices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "core_fact_prices_eod")


def dq_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Check 1: price-fact keys stored more than once."""
    return q.duplicate_key_count(_prices(spark, root))


def dq_null_fields(spark: SparkSession, root: str) -> DataFrame:
    """Check 2: price-fact rows missing instrument id, trade date or close."""
    return q.null_field_count(_prices(spark, root))


def dq_non_positive(spark: SparkSession, root: str) -> DataFrame:
    """Check 3: price-fact rows with any of open, high, low, close at or below zero."""
    return q.non_positive_count(_prices(spark, root))


def dq_report(spark: SparkSession, root: str) -> DataFrame:
    """One message per failing check, in fixed order; no rows means all passed."""
    return q.report(q.check_counts(_prices(spark, root)))


def dq_violation_rows(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine view of rows tripping the null-field or non-positive check."""
    return q.violation_rows(_prices(spark, root))


def dq_by_instrument(spark: SparkSession, root: str) -> DataFrame:
    """The three checks broken down per instrument."""
    return q.by_instrument(_prices(spark, root))
