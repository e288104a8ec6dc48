"""Shared plan fragments over a folder of tables: the aligned vendor rows,
their ranks and the golden prices built from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aurum import DEFAULT_PRIORITY
from aurum.operators import survivorship as sv
from aurum.sources.tables import read_table


def aligned_prices(spark: SparkSession, root: str) -> DataFrame:
    return sv.union_vendor_prices(read_table(spark, root, "raw_av_adjusted"),
                                  read_table(spark, root, "raw_stooq_prices"),
                                  read_table(spark, root, "raw_yf_prices"))


def ranked_prices(spark: SparkSession, root: str,
                  priority: Sequence[str] = DEFAULT_PRIORITY) -> DataFrame:
    return sv.rank_sources(aligned_prices(spark, root), priority)


def golden(spark: SparkSession, root: str,
           priority: Sequence[str] = DEFAULT_PRIORITY) -> DataFrame:
    return sv.golden_prices(ranked_prices(spark, root, priority))
