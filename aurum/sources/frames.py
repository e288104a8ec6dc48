"""Yahoo price and action histories landed as typed Parquet frames, as the vendor's client returns them.

Frames lie in one folder for each layout (column names, their order and types), and below it by feed, load and symbol:
``<path>/<layout>/feed=prices/load_id=202701041200000/vendor_symbol=7203.T/...``.  A layout is read in one scan.  Its columns
map to the standard ones by the same rules as the headers of text frames.  Dates are dates, timestamps without zone, or
instants, which are read on the exchange's clock.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, TimestampType

from aurum.functions.columns import exchange_date, round_half_even_long
from aurum.sources.yahoo import ALIASES, DATE_NAMES, TARGETS

FOLDERS = "feed STRING, load_id BIGINT, vendor_symbol STRING"
ACTION_COLUMNS = {"Dividends": "dividend", "Stock Splits": "split_coeff"}
ROWS = ("feed STRING, load_id BIGINT, vendor_symbol STRING, local_date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
        "adj_close DOUBLE, volume BIGINT, dividend DOUBLE, split_coeff DOUBLE, file STRING")

#: Time zones of the exchanges by the ending of the vendor's symbol; all others trade in New York.
ZONES = {".T": "Asia/Tokyo", ".HK": "Asia/Hong_Kong"}


def exchange_zone(symbol: Column) -> Column:
    return reduce(lambda zone, end: F.when(symbol.endswith(end), F.lit(ZONES[end])).otherwise(zone), ZONES, F.lit("America/New_York"))


def _local_date(name: str, of: DataType) -> Column:
    column = F.col(f"`{name}`")
    return exchange_date(column, exchange_zone(F.col("vendor_symbol"))) if isinstance(of, TimestampType) else column.cast("date")


def _target(name: str) -> str | None:
    return ACTION_COLUMNS.get(name) or ALIASES.get(name) or ALIASES.get(name.lower())


def conform_layout(frames: DataFrame, columns: StructType) -> DataFrame:
    """The frames of one layout in the shape of ``ROWS``; ``columns`` are their own columns, in order.

    The date is the first of the usual names, else the first column.  Raises ValueError if two columns map to one target.
    """
    date = next((n for n in DATE_NAMES if n in columns.names), columns.names[0])
    named = [(_target(n), n) for n in columns.names if n != date and _target(n)]
    sources = dict(named)
    if len(sources) < len(named):
        raise ValueError(f"two columns map to one target: {columns.names}")

    def number(target: str) -> Column:
        if target not in sources:
            return F.lit(None).cast("double")
        value = F.col(f"`{sources[target]}`").cast("double")
        return F.when(~F.isnan(value), value)

    values = [(round_half_even_long(number(t)) if t == "volume" else number(t)).alias(t) for t in (*TARGETS, *ACTION_COLUMNS.values())]
    return frames.select("feed", "load_id", "vendor_symbol", _local_date(date, columns[date].dataType).alias("local_date"), *values,
                         F.col("_metadata.file_path").alias("file"))


def _read_layout(spark: SparkSession, folder: str) -> tuple[DataFrame, StructType]:
    reader = spark.read.option("ignoreCorruptFiles", "true").option("basePath", folder)
    folders = StructType.fromDDL(FOLDERS)  # declared, since a symbol such as 0005 is text
    columns = StructType([f for f in reader.parquet(folder).schema if f.name not in folders.names])
    return reader.schema(StructType([*columns, *folders])).parquet(folder), columns


def read_frames(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The rows of all frames under ``path``, and the frames without a readable row: file, feed, load_id, vendor_symbol, reason.

    A damaged frame costs only its own rows.
    """
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(path)
              .select(F.col("_metadata.file_path").alias("file")))
    part = F.regexp_extract("file", "^(.*?)/feed=([^/]*)/load_id=([^/]*)/vendor_symbol=([^/]*)/", 1)
    rows, wrong = spark.createDataFrame([], ROWS), {}
    for (folder,) in listed.select(part).distinct().collect():  # a folder for each layout
        try:
            rows = rows.unionByName(conform_layout(*_read_layout(spark, folder)))
        except (ValueError, AnalysisException) as error:  # costs the frames of this layout only
            wrong[folder] = str(error)[:300]
    names = [F.url_decode(F.regexp_extract("file", f"/{name}=([^/]*)/", 1)).alias(name) for name in ("feed", "load_id", "vendor_symbol")]
    reason = reduce(lambda found, f: F.when(F.col("file").startswith(f + "/"), F.lit(wrong[f])).otherwise(found), wrong, F.lit("no readable row"))
    unread = listed.join(rows.select("file").distinct(), "file", "left_anti")
    return rows, unread.select("file", *names, reason.alias("reason")).withColumn("load_id", F.col("load_id").cast("long"))
