"""Alpha Vantage JSON responses: triage, retry selection and series rows.

Triage looks only at top-level key presence: not a JSON object, an error
message, a throttling note, a non-empty daily (or digital-currency) series,
or none.  Per load and symbol, a throttled first attempt is replaced by the
second; there is no third try.  The effective response's series becomes one
typed row per date key, the last occurrence winning for a repeated key.
Absent fields take defaults; a JSON null, a non-numeric value or an invalid
date key rejects the whole response.

Each body is parsed once, into a VARIANT; triage, messages and rows all read that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aurum.functions.columns import not_finite, plain_number, strict_date

DAILY = "Time Series (Daily)"
DIGITAL = "Time Series (Digital Currency Daily)"
MESSAGES = ("Error Message", "Note", "Information")

# Output column, JSON field name, and the value used when the field is absent.
FIELDS = (
    ("open", "1. open", None),
    ("high", "2. high", None),
    ("low", "3. low", None),
    ("close", "4. close", None),
    ("adj_close", "5. adjusted close", None),
    ("volume", "6. volume", 0.0),
    ("dividend", "7. dividend amount", 0.0),
    ("split_coeff", "8. split coefficient", 1.0),
)


SERIES_COLUMNS = ("trade_date",) + tuple(out for out, _, _ in FIELDS)


def with_fields(responses: DataFrame) -> DataFrame:
    """Add ``_fields``, the top-level fields of each body; NULL if it is not a JSON object."""
    if "_fields" in responses.columns:
        return responses
    # For the whole session: the last of repeated keys counts, where Spark would otherwise refuse the body.
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return responses.withColumn("_fields", _entries(F.try_parse_json("body"), "variant"))


def _entries(value: Column, of: str) -> Column:
    """The fields of a JSON object as a map, NULL for any other value; a field that is not ``of`` the type is NULL."""
    return F.try_variant_get(value, "$", f"map<string,{of}>")


def _field(name: str) -> Column:
    return F.try_element_at("_fields", F.lit(name))


def _filled(name: str) -> Column:
    return F.coalesce(F.size(_entries(_field(name), "variant")) > 0, F.lit(False))


def message() -> Column:
    """The text sent in place of a series, NULL if there is none; for the result of :func:`with_fields`."""
    return F.coalesce(*[F.try_variant_get(_field(name), "$", "string") for name in MESSAGES])


def triage(responses: DataFrame) -> DataFrame:
    """Add ``triage`` and ``has_series`` (a non-empty daily or digital-currency series)."""
    def has(name):
        return F.map_contains_key("_fields", F.lit(name))

    df = with_fields(responses).withColumn("has_series", _filled(DAILY) | _filled(DIGITAL))
    return df.withColumn("triage", F.when(F.col("_fields").isNull(), F.lit("not_json"))
                         .when(has("Error Message"), F.lit("error"))
                         .when(has("Note") | has("Information"), F.lit("throttled"))
                         .when(F.col("has_series"), F.lit("series"))
                         .otherwise(F.lit("no_series")))


def retry_selection(triaged: DataFrame) -> DataFrame:
    """Effective response per (load_id, vendor_symbol) from representative attempts.

    ``triaged`` holds one row per fetch (copies already reduced) with
    ``attempt``, ``triage`` and ``has_series``.  Output: ``outcome`` in
    ('used', 'skip', 'retry') and the effective ``response_id`` when used.
    """
    def attempt(n):
        return F.max(F.when(F.col("attempt") == n,
                            F.struct("response_id", "triage", "has_series")))

    g = triaged.groupBy("load_id", "vendor_symbol").agg(attempt(1).alias("a1"), attempt(2).alias("a2"))
    a1_throttled = F.col("a1.triage") == "throttled"
    a2_usable = (F.col("a2.triage") == "series") | F.col("a2.has_series")
    outcome = (F.when(F.col("a1").isNull(), F.lit("skip"))
               .when(a1_throttled & F.col("a2").isNull(), F.lit("retry"))
               .when(a1_throttled, F.when(a2_usable, F.lit("used")).otherwise(F.lit("skip")))
               .when(F.col("a1.triage") == "series", F.lit("used"))
               .otherwise(F.lit("skip")))
    effective = F.when(a1_throttled, F.col("a2.response_id")).otherwise(F.col("a1.response_id"))
    return g.select("load_id", "vendor_symbol", outcome.alias("outcome"),
                    F.when(outcome == "used", effective).cast("long").alias("response_id"))


def _read_day(entry):
    """A day's fields as numbers: the default for an absent one, NaN for one that is no number."""
    day = entry["value"]
    numbers = [F.when(F.map_contains_key(day, F.lit(name)), F.coalesce(plain_number(day[name]), F.lit(float("nan"))))
               .otherwise(F.lit(default).cast("double")).alias(out) for out, name, default in FIELDS]
    return F.struct(strict_date(entry["key"]).alias("trade_date"), day.isNull().alias("_no_object"), *numbers)


def _checked_day(day):
    bad = day["_no_object"] | day["volume"].isNotNull() & day["volume"].try_cast("long").isNull()
    for out, _, _ in FIELDS:
        bad = bad | not_finite(day[out])
    values = [(day[out].try_cast("long") if out == "volume" else day[out]).alias(out) for out, _, _ in FIELDS]
    return F.struct(day["trade_date"].alias("trade_date"), *values, bad.alias("_bad_value"), day["trade_date"].isNull().alias("_bad_date"))


def series_rows(responses: DataFrame) -> DataFrame:
    """Add ``items`` (one typed row per date key) and ``reject_reason``."""
    series = F.when(_filled(DAILY), _field(DAILY)).otherwise(_field(DIGITAL))
    df = with_fields(responses).withColumn("_days", F.map_entries(_entries(series, "map<string,string>")))
    df = df.withColumn("items", F.transform(F.transform("_days", _read_day), _checked_day))
    reason = (F.when(F.col("items").isNull(), F.lit("no readable series"))
              .when(F.exists(F.col("items"), lambda r: r["_bad_date"]), F.lit("invalid date key"))
              .when(F.exists(F.col("items"), lambda r: r["_bad_value"]), F.lit("null or non-numeric value")))
    return df.withColumn("reject_reason", reason).drop("_days")
