"""Stooq daily CSV responses: response gate and header-bound parsing.

A response passes the gate when its status is 200, the body contains the
exact header text and at least one non-empty line follows the first.  Fields
bind by header name, so extra or reordered columns are harmless.  Missing
tokens become NULL; any other non-numeric field or an invalid date rejects
the whole response.  All of it runs inside one row with higher-order array
functions: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.functions.columns import not_finite, number_or_nan, round_half_even_long, strict_date
from aurum.sources.landed import header_index, pick_fields, with_csv_lines

GATE_HEADER = "Date,Open,High,Low,Close,Volume"
# Output column and the CSV header that feeds it.
COLUMNS = (("trade_date", "Date"), ("open", "Open"), ("high", "High"), ("low", "Low"),
           ("close", "Close"), ("volume", "Volume"))
PRICE_OUT = ("trade_date", "open", "high", "low", "close", "volume")


def gate(responses: DataFrame) -> DataFrame:
    """Add ``outcome`` ('pass' or 'skip') and ``reason`` (first failing test, NULL on pass).

    Keeps the ``_header`` and ``_data`` line columns for :func:`parse`.
    """
    df = with_csv_lines(responses)
    status_ok = F.coalesce(F.col("status_code") == 200, F.lit(False))
    header_ok = F.coalesce(F.col("body").contains(GATE_HEADER), F.lit(False))
    has_rows = F.size(F.col("_data")) > 0
    reason = (F.when(~status_ok, F.lit("status")).when(~header_ok, F.lit("header"))
              .when(~has_rows, F.lit("no_rows")))
    return (df.withColumn("reason", reason)
            .withColumn("outcome", F.when(F.col("reason").isNull(), F.lit("pass")).otherwise(F.lit("skip"))))


NUMBERS = ("open", "high", "low", "close", "volume")


def _read(t):
    return F.struct(strict_date(t["trade_date"]).alias("trade_date"), *[number_or_nan(t[c]).alias(c) for c in NUMBERS])


def _checked(t):
    bad = F.lit(False)
    for c in NUMBERS:
        bad = bad | not_finite(t[c])
    return F.struct(*[t[c].alias(c) for c in PRICE_OUT[:-1]], round_half_even_long(t["volume"]).alias("volume"),
                    bad.alias("_bad_value"), t["trade_date"].isNull().alias("_bad_date"))


def parse(gated: DataFrame) -> DataFrame:
    """Add ``items`` (typed rows of a passing response) and ``reject_reason``.

    Expects the columns added by :func:`gate`; skipped responses get no items.
    """
    df = pick_fields(gated, [(out, header_index(name)) for out, name in COLUMNS],
                     where=F.col("outcome") == "pass")
    df = df.withColumn("items", F.when(F.col("outcome") == "pass", F.transform(F.transform("_texts", _read), _checked)))
    reason = (F.when(F.exists(F.col("items"), lambda r: r["_bad_date"]), F.lit("invalid date"))
              .when(F.exists(F.col("items"), lambda r: r["_bad_value"]), F.lit("unparsable number")))
    return df.withColumn("reject_reason", reason).drop("_texts")
