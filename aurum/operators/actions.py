"""Corporate actions: classify raw dividend/split rows into DIV and SPLIT events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.functions.columns import real_dividend, real_split

ACTION_COLUMNS = ("instrument_id", "action_date", "action_type", "cash_amount", "split_coeff")
# Among new rows sharing a key, the newest load wins, then the larger amounts.
ACTION_ORDER = ("load_id", "cash_amount", "split_coeff")


def corporate_actions(raw_actions: DataFrame) -> DataFrame:
    """Keep rows with a real split or a real dividend and classify them.

    A real split (coefficient not NULL, 0 or 1) makes a SPLIT row, else a real
    dividend (not NULL or 0) makes a DIV row.  ``cash_amount`` is the dividend
    with 0 as NULL on either type, so a same-day split and dividend is one
    SPLIT row that also carries cash.  Reverse splits and negative values count.
    """
    split = real_split(F.col("split_coeff"))
    div = real_dividend(F.col("dividend"))
    return (raw_actions.where(split | div)
            .select("instrument_id", "action_date",
                    F.when(split, F.lit("SPLIT")).otherwise(F.lit("DIV")).alias("action_type"),
                    F.nullif(F.col("dividend"), F.lit(0.0)).alias("cash_amount"),
                    F.when(split, F.col("split_coeff")).alias("split_coeff"),
                    "load_id"))


def is_real_action(dividend, split_coeff):
    return real_split(split_coeff) | real_dividend(dividend)
