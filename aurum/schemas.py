"""Declared schemas of every table the pipeline reads or writes.

Raw tables follow what the feed loaders write (canonical id plus vendor
symbol) and carry ``load_id``, the stamp of the ingest that appended them:
``yyyyMMddHHmm * 1000 + n``, larger meaning later.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)

_TYPES = {
    "STRING": StringType(), "DATE": DateType(), "DOUBLE": DoubleType(), "BIGINT": LongType(),
    "INT": IntegerType(), "TIMESTAMP": TimestampType(), "BOOLEAN": BooleanType(),
}


def _ddl(text: str) -> StructType:
    """``"name TYPE, ..."`` with flat column types, as a nullable StructType."""
    fields = []
    for part in text.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


INSTRUMENT_MASTER = _ddl("instrument_id STRING, yahoo STRING, stooq STRING, alphavantage STRING")

LANDED_RESPONSES = _ddl(
    "response_id BIGINT, load_id BIGINT, source STRING, feed STRING, vendor_symbol STRING, "
    "attempt INT, status_code INT, received_at TIMESTAMP, body STRING"
)

REJECTED_RESPONSES = _ddl(
    "response_id BIGINT, source STRING, feed STRING, vendor_symbol STRING, load_id BIGINT, reason STRING"
)

INGEST_FAILURES = _ddl(
    "load_id BIGINT, source STRING, feed STRING, vendor_symbol STRING, instrument_id STRING, cause STRING, detail STRING"
)

RAW_YF_PRICES = _ddl(
    "source STRING, instrument_id STRING, vendor_symbol STRING, trade_date DATE, open DOUBLE, "
    "high DOUBLE, low DOUBLE, close DOUBLE, adj_close DOUBLE, volume BIGINT, currency STRING, "
    "load_id BIGINT"
)

RAW_STOOQ_PRICES = _ddl(
    "source STRING, instrument_id STRING, vendor_symbol STRING, trade_date DATE, open DOUBLE, "
    "high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, load_id BIGINT"
)

RAW_AV_ADJUSTED = _ddl(
    "source STRING, instrument_id STRING, vendor_symbol STRING, trade_date DATE, open DOUBLE, "
    "high DOUBLE, low DOUBLE, close DOUBLE, adj_close DOUBLE, volume BIGINT, dividend DOUBLE, "
    "split_coeff DOUBLE, load_id BIGINT"
)

RAW_YF_ACTIONS = _ddl(
    "source STRING, instrument_id STRING, vendor_symbol STRING, action_date DATE, "
    "dividend DOUBLE, split_coeff DOUBLE, load_id BIGINT"
)

RAW_SEC_TICKER_CIK = _ddl("symbol STRING, cik STRING, title STRING")

EXCHANGE_CALENDAR = _ddl("exchange STRING, trade_date DATE")

CORE_DIM_INSTRUMENT = _ddl("instrument_id STRING, source_primary STRING, currency STRING")

CORE_FACT_PRICES_EOD = _ddl(
    "instrument_id STRING, trade_date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "adj_close DOUBLE, volume BIGINT, source_primary STRING"
)

CORE_FACT_CORPORATE_ACTIONS = _ddl(
    "instrument_id STRING, action_date DATE, action_type STRING, cash_amount DOUBLE, "
    "split_coeff DOUBLE"
)

TABLES: dict[str, StructType] = {
    "instrument_master": INSTRUMENT_MASTER,
    "landed_responses": LANDED_RESPONSES,
    "raw_yf_prices": RAW_YF_PRICES,
    "raw_stooq_prices": RAW_STOOQ_PRICES,
    "raw_av_adjusted": RAW_AV_ADJUSTED,
    "raw_yf_actions": RAW_YF_ACTIONS,
    "raw_sec_ticker_cik": RAW_SEC_TICKER_CIK,
    "exchange_calendar": EXCHANGE_CALENDAR,
    "core_dim_instrument": CORE_DIM_INSTRUMENT,
    "core_fact_prices_eod": CORE_FACT_PRICES_EOD,
    "core_fact_corporate_actions": CORE_FACT_CORPORATE_ACTIONS,
}

# Which raw table each vendor's price rows live in, and the reverse.
PRICE_TABLE_OF_VENDOR = {
    "alphavantage": "raw_av_adjusted",
    "stooq": "raw_stooq_prices",
    "yahoo": "raw_yf_prices",
}

RAW_TABLES = ("raw_yf_prices", "raw_stooq_prices", "raw_av_adjusted", "raw_yf_actions")
CORE_TABLES = ("core_fact_prices_eod", "core_dim_instrument", "core_fact_corporate_actions")

PRICE_KEY = ("instrument_id", "trade_date")
DIM_KEY = ("instrument_id",)
ACTION_KEY = ("instrument_id", "action_date", "action_type")
PRICE_VALUES = ("open", "high", "low", "close", "adj_close", "volume")
