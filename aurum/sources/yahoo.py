"""Yahoo responses landed as CSV dumps of a price frame or an actions frame.

Price frames come with varying header spelling, order and completeness.  The
date column is the first of ``trade_date``, ``Date``, ``date``, ``index``
present, else the first column.  Other names map to the standard OHLCV
columns by exact match, else by lower-cased match; absent targets are NULL.
Action frames carry ``Date,Dividends,Stock Splits`` with dates stamped with
the exchange's UTC offset, which is never applied: the written calendar day
is the local trading day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.functions.columns import not_finite, number_or_nan, round_half_even_long, text_date
from aurum.sources.landed import header_index, pick_fields, with_csv_lines

# Header aliases and the standard column each maps to.  A name maps by exact
# match first, else by its lower-cased form.
ALIASES = {
    "Open": "open", "open": "open",
    "High": "high", "high": "high",
    "Low": "low", "low": "low",
    "Close": "close", "close": "close",
    "Adj Close": "adj_close", "AdjClose": "adj_close", "adj close": "adj_close", "adj_close": "adj_close",
    "Volume": "volume", "volume": "volume",
}
TARGETS = ("open", "high", "low", "close", "adj_close", "volume")
DATE_NAMES = ("trade_date", "Date", "date", "index")
# Tokens a price frame dump uses for a missing value.
FRAME_NULL_TOKENS = ("", "nan", "NaN")



def _alias_map():
    return F.create_map(*[F.lit(x) for kv in ALIASES.items() for x in kv])


def _equals(value: str):
    return lambda x: x == F.lit(value)


def _read_price(t):
    return F.struct(text_date(t["trade_date"]).alias("trade_date"), *[number_or_nan(t[c], FRAME_NULL_TOKENS).alias(c) for c in TARGETS])


def _checked_price(t, i):
    bad = t["trade_date"].isNull()
    for c in TARGETS:
        bad = bad | not_finite(t[c])
    return F.struct((i + 1).alias("line_no"), *[t[c].alias(c) for c in ("trade_date", *TARGETS[:-1])],
                    round_half_even_long(t["volume"]).alias("volume"), bad.alias("_bad"))


def conform(responses: DataFrame) -> DataFrame:
    """Add ``items`` (conformed OHLCV rows with line numbers) and ``reject_reason``.

    A response with an unparsable value or date, or two header names mapping
    to one target, is rejected whole.
    """
    df = with_csv_lines(responses)
    # Position of the date column: first present of DATE_NAMES, else column 1.
    date_pos = F.coalesce(*[F.when(header_index(n) > 0, header_index(n)) for n in DATE_NAMES],
                          F.lit(1))
    df = df.withColumn("_date_pos", date_pos)
    amap = _alias_map()
    # Target of every header column (NULL for the date column and unmapped names).
    targets = F.transform(
        F.col("_header"),
        lambda name, i: F.when(i + 1 != F.col("_date_pos"),
                               F.coalesce(F.try_element_at(amap, name),
                                          F.try_element_at(amap, F.lower(name)))))
    df = df.withColumn("_targets", targets)
    dup = F.lit(False)
    for t in TARGETS:
        dup = dup | (F.size(F.filter(F.col("_targets"), _equals(t))) > 1)
    df = df.withColumn("_dup", dup)
    positions = [("trade_date", F.col("_date_pos"))] + [
        (t, F.array_position(F.col("_targets"), F.lit(t)).cast("int")) for t in TARGETS]
    df = pick_fields(df, positions)
    df = df.withColumn("items", F.transform(F.transform("_texts", _read_price), _checked_price))
    reason = (F.when(F.col("_dup"), F.lit("two columns map to one target"))
              .when(F.exists(F.col("items"), lambda r: r["_bad"]), F.lit("unparsable value or date")))
    return (df.withColumn("reject_reason", reason)
            .drop("_texts", "_targets", "_date_pos", "_dup"))


def action_lines(responses: DataFrame) -> DataFrame:
    """One row per data line of action responses: ``line_no``, ``date_text`` and the
    local ``action_date`` written in it (NULL when not a valid date)."""
    df = with_csv_lines(responses)
    lines = F.posexplode(F.col("_data")).alias("pos", "line")
    out = df.select("response_id", lines)
    date_text = F.split(F.col("line"), ",").getItem(0)
    return out.select("response_id", (F.col("pos") + 1).cast("int").alias("line_no"),
                      date_text.alias("date_text"), text_date(date_text).alias("action_date"))


def _read_action(t):
    return F.struct(text_date(t["date_text"]).alias("action_date"), *[number_or_nan(t[c], FRAME_NULL_TOKENS).alias(c) for c in ("dividend", "split_coeff")])


def _checked_action(t, i):
    bad = not_finite(t["dividend"]) | not_finite(t["split_coeff"]) | t["action_date"].isNull()
    return F.struct((i + 1).alias("line_no"), *[t[c].alias(c) for c in ("action_date", "dividend", "split_coeff")], bad.alias("_bad"))


def parse_actions(responses: DataFrame) -> DataFrame:
    """Add ``has_columns`` (both value columns named), ``items`` and ``reject_reason``."""
    df = with_csv_lines(responses)
    div_pos, split_pos = header_index("Dividends"), header_index("Stock Splits")
    df = df.withColumn("has_columns", (div_pos > 0) & (split_pos > 0))
    df = pick_fields(df, [("date_text", F.lit(1)), ("dividend", div_pos), ("split_coeff", split_pos)], where=F.col("has_columns"))
    df = df.withColumn("items", F.when(F.col("has_columns"), F.transform(F.transform("_texts", _read_action), _checked_action)))
    reason = F.when(F.exists(F.col("items"), lambda r: r["_bad"]), F.lit("unparsable value or date"))
    return df.withColumn("reject_reason", reason).drop("_texts")


# A two-level header cell as pandas writes it, e.g. "('Adj Close', 'AAPL')", quoted
# because of its comma; the first level is the field name.
TUPLE_HEADER_CELL = r"\"?\('((?:[^'\\]|\\.)*)', '(?:[^'\\]|\\.)*'\)\"?"


def flatten_header(body):
    """Replace two-level header cells in the first line of ``body`` by their first level."""
    parts = F.split(F.coalesce(body, F.lit("")), r"\r?\n", 2)
    header = F.regexp_replace(F.element_at(parts, 1), TUPLE_HEADER_CELL, "$1")
    rest = F.when(F.size(parts) > 1, F.element_at(parts, 2))
    return F.concat_ws("\n", header, rest)


def read_frame_files(spark, path: str):
    """Per-instrument price frames landed as CSV files, one response row per file.

    The vendor symbol comes from a ``vendor_symbol=`` folder when the files are
    laid out that way, else from the file name without its extension.
    """
    files = spark.read.text(path, wholetext=True)
    if "vendor_symbol" in files.columns:
        # Declared as text, since a symbol such as 0005 would be read as a number.
        files = spark.read.schema("value STRING, vendor_symbol STRING").text(path, wholetext=True)
    files = files.select(
        "*", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name"))
    symbol = (F.col("vendor_symbol") if "vendor_symbol" in files.columns
              else F.regexp_extract(F.col("file_name"), r"^(.*?)(\.[^.]*)?$", 1))
    return files.select(F.xxhash64("file_path").alias("response_id"), "file_path",
                        symbol.cast("string").alias("vendor_symbol"), flatten_header(F.col("value")).alias("body"))


def conform_frame_files(spark, path: str):
    """Conformed OHLCV rows of every accepted frame file under ``path``."""
    parsed = conform(read_frame_files(spark, path))
    from aurum.sources.landed import accepted_items

    rows = accepted_items(parsed, ["file_path", "vendor_symbol"], F.col("reject_reason").isNull())
    return rows.select("file_path", "vendor_symbol", F.col("r.line_no").alias("line_no"),
                       *[F.col(f"r.{c}").alias(c) for c in ("trade_date",) + TARGETS])
