"""Column expressions shared by the operators.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from aurum import DEFAULT_PRIORITY

UNLISTED_RANK = 9

# Text tokens that vendor CSV files use for a missing value.
NULL_TOKENS = ("", "N/A", "NA", "null", "NULL", "NaN", "nan", "None")


def priority_rank(src: Column, priority: Sequence[str] = DEFAULT_PRIORITY) -> Column:
    """1-based position of ``src`` in ``priority``; unlisted or NULL vendors rank 9."""
    expr = None
    for pos, vendor in enumerate(priority, start=1):
        cond = src == F.lit(vendor)
        expr = F.when(cond, F.lit(pos)) if expr is None else expr.when(cond, F.lit(pos))
    if expr is None:
        return F.lit(UNLISTED_RANK)
    return expr.otherwise(F.lit(UNLISTED_RANK)).cast("int")


def priority_label(priority: Sequence[str] = DEFAULT_PRIORITY) -> Column:
    """The policy label stored in the dimension, e.g. ``alphavantage>stooq>yahoo``."""
    return F.lit(">".join(priority))


def desc_nulls_last(names: Sequence[str]) -> list[Column]:
    return [F.col(n).desc_nulls_last() for n in names]


def load_date(load_id: Column) -> Column:
    """Calendar date of a load: the first eight digits of ``load_id`` as yyyyMMdd."""
    return F.try_to_date(F.substring(load_id.cast("string"), 1, 8), "yyyyMMdd")


def text_date(text: Column) -> Column:
    """The calendar date written at the start of ``text`` (yyyy-MM-dd), never shifted
    by any time or UTC offset that follows; NULL when not a valid date."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"),
                  F.try_to_date(head, "yyyy-MM-dd"))


def strict_date(text: Column) -> Column:
    """``text`` read as exactly yyyy-MM-dd (a real calendar day), else NULL."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def exchange_date(instant: Column, zone: str | Column) -> Column:
    """Calendar date of an instant on the exchange's clock (e.g. ``Asia/Tokyo``).

    A Tokyo close stamped ``2024-03-28 00:00:00+09:00`` is 27 March in UTC; read
    on the exchange's clock it is 28 March, the trading day it belongs to.  The
    session's time zone plays no part.
    """
    seconds = F.unix_seconds(F.from_utc_timestamp(instant, zone))
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def is_null_token(field: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    return field.isNull() | F.trim(field).isin(*tokens)


def plain_number(field: Column) -> Column:
    """A decimal number as DOUBLE, NULL for any other text: a plain cast also reads hex and suffixes such as ``10d``."""
    text = F.trim(field)
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))


def number_or_nan(field: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """A text field as DOUBLE: NULL for missing-value tokens, NaN for any other text that is not a number.

    Reading the field and judging it are two steps, so that the pattern of a number runs once.
    """
    return F.when(~is_null_token(field, tokens), F.coalesce(plain_number(field), F.lit(float("nan"))))


def not_finite(number: Column) -> Column:
    """True for NaN and infinite numbers, false for NULL."""
    return F.coalesce(F.isnan(number) | (F.abs(number) == F.lit(float("inf"))), F.lit(False))


def round_half_even_long(c: Column) -> Column:
    """Round a DOUBLE to the nearest integer, halves to even, as BIGINT."""
    return F.bround(c, 0).try_cast("long")


def real_split(split_coeff: Column) -> Column:
    """A split that changes the share count: not NULL, not 0 and not 1."""
    return split_coeff.isNotNull() & (split_coeff != 0) & (split_coeff != 1)


def real_dividend(dividend: Column) -> Column:
    return dividend.isNotNull() & (dividend != 0)


def null_safe_equal(left: str, right: str, keys: Sequence[str]) -> Column:
    """Join condition between aliased sides ``left`` and ``right`` on ``keys``,
    treating NULL as equal to NULL."""
    cond = None
    for k in keys:
        c = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = c if cond is None else cond & c
    return cond
