"""Ingest queries: landed vendor responses to raw-table rows.

Every feed follows the same plan: reduce copies of a fetch to the one that
stands for it (metadata only), resolve its vendor symbol to instrument ids
(metadata only), attach the bodies of the standing responses and parse each
body once, inside its row.  The parsed responses are stored; raw rows, retry
choices and reports all come from them.  Rejected responses never yield rows;
they are listed by :func:`rejected_payloads`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aurum import schemas
from aurum.functions.columns import load_date
from aurum.operators import instruments as inst
from aurum.sources import alphavantage as av
from aurum.sources import stooq, yahoo
from aurum.sources.landed import FETCH_KEY, accepted_items, bodies_for, join_small, metadata, with_representative
from aurum.sources.tables import read_table, stored

YAHOO_WINDOW_DAYS = 365 * 2 + 10

# --------------------------------------------------------------- parsed responses
# What a parsed response says besides its rows; each feed fills the columns that its parser knows.
FACTS = {"stooq_gate": "string", "has_data": "boolean", "has_columns": "boolean", "triage": "string", "has_series": "boolean",
         "reject_reason": "string", "note": "string"}
FACT_COLUMNS = ("response_id", "load_id", "source", "feed", "vendor_symbol", "attempt", "status_code", *FACTS)

#: The responses of each feed: the vendor and, where a vendor has several, its own name of the feed.
FEED_OF = {"yahoo_prices": ("yahoo", "prices"), "stooq": ("stooq", "daily_csv"), "alphavantage": ("alphavantage", None),
           "yahoo_actions": ("yahoo", "actions")}


def is_feed(name: str) -> Column:
    source, feed = FEED_OF[name]
    return F.col("source") == source if feed is None else (F.col("source") == source) & (F.col("feed") == feed)


def _parse(name: str, df: DataFrame) -> DataFrame:
    """``df`` with items and the facts of feed ``name``."""
    if name == "stooq":
        df = stooq.gate(df).withColumnRenamed("reason", "note")
        return stooq.parse(df).withColumn("has_data", F.size("_data") > 0).withColumnRenamed("outcome", "stooq_gate")
    if name == "alphavantage":
        return av.series_rows(av.triage(df)).withColumn("note", av.message())
    parsed = yahoo.conform(df) if name == "yahoo_prices" else yahoo.parse_actions(df)
    return parsed.withColumn("has_data", F.size("_data") > 0)


def parsed_responses(landed: DataFrame, name: str) -> DataFrame:
    """The standing responses of one feed with ``items`` and facts in place of their bodies.

    Stored, so that each body is parsed once whatever is read from it.  Parsed responses are returned as they are.
    """
    if "items" in landed.columns:
        return landed
    mine = landed.where(is_feed(name))
    standing = with_representative(metadata(mine)).where("is_rep").select("response_id")
    parsed = _parse(name, bodies_for(mine, standing))
    facts = [F.col(c) if c in parsed.columns else F.lit(None).cast(t).alias(c) for c, t in FACTS.items()]
    return stored(parsed.select(*FACT_COLUMNS[:-len(FACTS)], *facts, "items"), f"parsed-{name}")


def facts_of(parsed: Sequence[DataFrame]) -> DataFrame:
    """One row per parsed response of the given feeds, without its items."""
    return reduce(DataFrame.unionByName, [p.select(*FACT_COLUMNS) for p in parsed])


def response_facts(landed: DataFrame) -> DataFrame:
    """What every standing response of the four feeds is."""
    return facts_of([parsed_responses(landed, name) for name in FEED_OF])


# ----------------------------------------------------------------- building blocks
def resolved_ids(meta: DataFrame, master: DataFrame) -> DataFrame:
    """(response_id, instrument_ids) for responses whose symbol the master maps."""
    pairs = inst.resolve(meta.select("response_id", "source", "vendor_symbol"), inst.symbol_map(master))
    return pairs.groupBy("response_id").agg(F.array_sort(F.collect_set("instrument_id")).alias("instrument_ids"))


def resolve_pairs(landed: DataFrame, master: DataFrame) -> DataFrame:
    """One row per distinct (response_id, instrument_id) whose master symbol matches exactly."""
    pairs = inst.resolve(metadata(landed).select("response_id", "source", "vendor_symbol"),
                         inst.symbol_map(master))
    return pairs.select("response_id", "instrument_id").distinct()


def _emit(parsed: DataFrame, master: DataFrame, schema: StructType, accept: Column | None = None) -> DataFrame:
    """The accepted rows of parsed responses in the shape of a raw table, once for each instrument id of their symbol."""
    ok = F.col("reject_reason").isNull() if accept is None else F.col("reject_reason").isNull() & accept
    decided = join_small(parsed, resolved_ids(parsed, master), "response_id", bound=parsed)
    rows = accepted_items(decided, ["source", "load_id", "vendor_symbol", "instrument_ids"], ok)
    rows = rows.select("source", "load_id", "vendor_symbol", F.explode("instrument_ids").alias("instrument_id"), "r.*")
    return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


# --------------------------------------------------------------------- per feed
# Each takes landed responses, or those of its feed as :func:`parsed_responses` gives them.
def yahoo_prices_rows(landed: DataFrame, master: DataFrame, window_days: int = YAHOO_WINDOW_DAYS) -> DataFrame:
    """raw_yf_prices rows from landed Yahoo price frames."""
    rows = _emit(parsed_responses(landed, "yahoo_prices"), master, schemas.RAW_YF_PRICES, F.col("status_code") == 200)
    return in_window(rows, window_days)


def in_window(rows: DataFrame, window_days: int = YAHOO_WINDOW_DAYS) -> DataFrame:
    """The rows that a price request made on the day of their load asks for."""
    day = load_date(F.col("load_id"))
    return rows.where((F.col("trade_date") >= F.date_sub(day, window_days)) & (F.col("trade_date") < day))


def stooq_rows(landed: DataFrame, master: DataFrame) -> DataFrame:
    """raw_stooq_prices rows from landed Stooq CSV responses."""
    return _emit(parsed_responses(landed, "stooq"), master, schemas.RAW_STOOQ_PRICES, F.col("stooq_gate") == "pass")


def av_used(parsed: DataFrame) -> DataFrame:
    """The effective ('used') ones among parsed Alpha Vantage responses."""
    used = av.retry_selection(parsed).where("outcome = 'used'").select("response_id")
    return join_small(parsed, used, "response_id", "left_semi", bound=parsed)


def av_rows(landed: DataFrame, master: DataFrame) -> DataFrame:
    """raw_av_adjusted rows from the effective Alpha Vantage responses."""
    return _emit(av_used(parsed_responses(landed, "alphavantage")), master, schemas.RAW_AV_ADJUSTED)


def yahoo_actions_rows(landed: DataFrame, master: DataFrame) -> DataFrame:
    """raw_yf_actions rows from landed Yahoo action frames."""
    return _emit(parsed_responses(landed, "yahoo_actions"), master, schemas.RAW_YF_ACTIONS, (F.col("status_code") == 200) & F.col("has_columns"))


# --------------------------------------------------------------------- reports
def _judged() -> Column:
    """Whether a response got as far as its values: others are skipped, not rejected."""
    return (F.when(F.col("source") == "yahoo", F.col("status_code") == 200)
            .when(F.col("source") == "stooq", F.col("stooq_gate") == "pass").otherwise(F.lit(True)))


def rejections_from(meta: DataFrame, facts: DataFrame) -> DataFrame:
    """(response_id, reason) for every copy of a fetch whose standing copy is rejected."""
    av_facts = facts.where(F.col("source") == "alphavantage")
    used = (av.retry_selection(av_facts).where(F.col("outcome") == "used")
            .select("response_id", F.lit(True).alias("_used")))
    standing = (facts.join(used, "response_id", "left")
                .where(F.col("reject_reason").isNotNull() & _judged()
                       & ((F.col("source") != "alphavantage") | F.col("_used").isNotNull()))
                .select(F.col("response_id").alias("rep_id"), F.col("reject_reason").alias("reason")))
    return meta.select("response_id", "rep_id").join(standing, "rep_id").select("response_id", "reason")


def rejections(landed: DataFrame) -> DataFrame:
    """(response_id, reason) for every copy of a fetch whose standing copy is rejected."""
    return rejections_from(with_representative(metadata(landed)), response_facts(landed))


def rejected_responses(landed: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Every rejected response with its feed, symbol, load and the reason."""
    found = rejections(landed) if facts is None else rejections_from(with_representative(metadata(landed)), facts)
    return (metadata(landed).join(found, "response_id")
            .select("response_id", "source", "feed", "vendor_symbol", "load_id", "reason"))


# ------------------------------------------------------------------- queries
def _inputs(spark: SparkSession, root: str):
    return read_table(spark, root, "landed_responses"), read_table(spark, root, "instrument_master")


def resolve_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Each landed response paired with every instrument id its vendor symbol maps to."""
    landed, master = _inputs(spark, root)
    return resolve_pairs(landed, master)


def unresolved_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Landed responses whose vendor symbol the master does not map."""
    landed, master = _inputs(spark, root)
    meta = metadata(landed)
    return (meta.join(resolve_pairs(landed, master).select("response_id"), "response_id", "left_anti")
            .select("response_id", "source", "feed", "vendor_symbol", "load_id"))


def stooq_response_gate(spark: SparkSession, root: str) -> DataFrame:
    """Pass or skip for every landed Stooq response, with the first failing test."""
    landed, _ = _inputs(spark, root)
    return stooq.gate(landed.where(F.col("source") == "stooq")).select("response_id", "outcome", "reason")


def av_response_triage(spark: SparkSession, root: str) -> DataFrame:
    """Triage of every landed Alpha Vantage body."""
    landed, _ = _inputs(spark, root)
    return av.triage(landed.where(F.col("source") == "alphavantage")).select("response_id", "triage")


def av_retry_selection(spark: SparkSession, root: str) -> DataFrame:
    """Effective Alpha Vantage response per load and symbol."""
    landed, _ = _inputs(spark, root)
    mine = landed.where(is_feed("alphavantage"))
    standing = with_representative(metadata(mine)).where("is_rep").select("response_id")
    return av.retry_selection(av.triage(bodies_for(mine, standing)))


def av_series_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of each effective Alpha Vantage series, before symbol resolution."""
    landed, _ = _inputs(spark, root)
    parsed = av_used(parsed_responses(landed, "alphavantage"))
    return (accepted_items(parsed, ["response_id", "load_id", "vendor_symbol"], F.col("reject_reason").isNull())
            .select("response_id", "load_id", "vendor_symbol",
                    *[F.col(f"r.{c}").alias(c) for c in av.SERIES_COLUMNS]))


def conform_ohlcv(spark: SparkSession, root: str) -> DataFrame:
    """Every landed Yahoo price frame conformed to the standard OHLCV columns."""
    landed, _ = _inputs(spark, root)
    parsed = yahoo.conform(landed.where((F.col("source") == "yahoo") & (F.col("feed") == "prices")))
    return (accepted_items(parsed, ["response_id", "vendor_symbol"], F.col("reject_reason").isNull())
            .select("response_id", F.col("r.line_no").alias("line_no"), "vendor_symbol",
                    *[F.col(f"r.{c}").alias(c) for c in ("trade_date",) + yahoo.TARGETS]))


def local_dates(spark: SparkSession, root: str) -> DataFrame:
    """Exchange-local calendar dates of landed Yahoo action lines."""
    landed, _ = _inputs(spark, root)
    return yahoo.action_lines(landed.where((F.col("source") == "yahoo") & (F.col("feed") == "actions")))


def rejected_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Landed responses kept out whole because of an unparsable number or date."""
    landed, _ = _inputs(spark, root)
    return rejected_responses(landed)


def payload_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """The fate of every landed response, first matching rule wins."""
    landed, master = _inputs(spark, root)
    return outcomes(landed, master, response_facts(landed)).select("response_id", "source", "feed", "load_id", "outcome")


def outcomes(landed: DataFrame, master: DataFrame, facts: DataFrame) -> DataFrame:
    """``outcome`` of every landed response, with what its body says went wrong in ``detail``."""
    meta = with_representative(metadata(landed), FETCH_KEY)
    resolved = resolve_pairs(landed, master).select("response_id").distinct().withColumn("_resolved", F.lit(True))
    groups = av.retry_selection(facts.where(F.col("source") == "alphavantage")).select(
        "load_id", "vendor_symbol", F.col("outcome").alias("_group"), F.col("response_id").alias("_effective"))
    flags = facts.select("response_id", "stooq_gate", "has_data", "has_columns", "note")
    rejected = rejections_from(meta, facts).select("response_id", F.col("reason").alias("_rejected"))

    is_av = F.col("source") == "alphavantage"
    groups = groups.withColumn("source", F.lit("alphavantage"))
    df = (meta.join(resolved, "response_id", "left")
          .join(groups, ["source", "load_id", "vendor_symbol"], "left")
          .join(flags, "response_id", "left")
          .join(rejected, "response_id", "left"))
    yahoo_skip = ((F.col("source") == "yahoo")
                  & (F.coalesce(F.col("status_code") != 200, F.lit(True))
                     | ~F.coalesce(F.col("has_data"), F.lit(False))
                     | ((F.col("feed") == "actions") & ~F.coalesce(F.col("has_columns"), F.lit(False)))))
    outcome = (F.when(~F.col("is_rep"), F.lit("duplicate"))
               .when(F.col("_resolved").isNull(), F.lit("unresolved"))
               .when(is_av & ((F.col("_effective") != F.col("response_id"))
                              | ((F.col("_group") == "retry") & ~F.col("attempt").eqNullSafe(1))), F.lit("superseded"))
               .when(is_av & (F.col("_group") == "retry"), F.lit("retry"))
               .when(~F.col("source").isin("yahoo", "stooq", "alphavantage"), F.lit("skipped"))
               .when((F.col("source") == "stooq")
                     & (F.coalesce(F.col("stooq_gate"), F.lit("skip")) != "pass"), F.lit("skipped"))
               .when(yahoo_skip, F.lit("skipped"))
               .when(is_av & (F.col("_group") == "skip"), F.lit("skipped"))
               .when(F.col("_rejected").isNotNull(), F.lit("rejected"))
               .otherwise(F.lit("accepted")))
    return df.select("response_id", "source", "feed", "vendor_symbol", "load_id", "status_code", outcome.alias("outcome"),
                     F.concat_ws("; ", "_rejected", "note").alias("detail"))


def failed_fetches(landed: DataFrame, master: DataFrame, facts: DataFrame) -> DataFrame:
    """Instruments for which a vendor fetch brought no data, with the cause; works on metadata and ``facts`` only."""
    found = outcomes(landed, master, facts).join(resolve_pairs(landed, master).select("response_id", "instrument_id"), "response_id")

    def any_is(outcome):
        return F.max(F.col("outcome") == outcome)

    said = F.array_join(F.array_sort(F.collect_set(F.when(F.col("detail") != "", F.col("detail")))), "; ")
    status = F.concat(F.lit("no usable data, status "), F.coalesce(F.max("status_code").cast("string"), F.lit("unknown")))
    return (found.groupBy("load_id", "source", "feed", "vendor_symbol", "instrument_id")
            .agg(any_is("accepted").alias("_accepted"),
                 F.when(any_is("rejected"), "rejected").when(any_is("retry"), "retry").otherwise("skipped").alias("cause"),
                 F.when(said != "", said).otherwise(status).alias("detail"))
            .where("not _accepted").drop("_accepted"))


INGEST_FEEDS = (
    ("yahoo_prices", "raw_yf_prices", yahoo_prices_rows),
    ("stooq", "raw_stooq_prices", stooq_rows),
    ("alphavantage", "raw_av_adjusted", av_rows),
    ("yahoo_actions", "raw_yf_actions", yahoo_actions_rows),
)
