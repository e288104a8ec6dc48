"""Helpers shared by the corpus operators: scratch tables, Arrow maps and word counting."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.session import new_run_dir

#: A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return,
#: which is also how ``bytes.split()`` divides a text.
WORD = r"[^\x20\x09-\x0D]+"

#: Tables of at most so many narrow rows may be broadcast; each caller counts first and joins by shuffle beyond it.
BROADCAST_ROWS = 1_000_000
#: Keys that are broadcast only to look them up share rows of about so many, at some 5 bytes a key instead of some 60.
KEYS_A_ROW = 64

#: Spark then deletes the shuffle files of a query when it ends, not when the driver happens to collect its garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared scratch folder and read again.

    What reads it starts from the files, so a lost executor costs no recomputation of what lies before, and the shuffle
    files behind it are deleted as soon as it is written.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df``, marked for broadcast if it has few rows. Count only what is stored, or pass the count."""
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= BROADCAST_ROWS else df


def among(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame | None:
    """The ``rows`` whose ``column`` is one of the stored ``keys`` (different hashes of 64 bits), and hardly any others.

    The keys are broadcast, with 32 bits of each beside its bin, so a row passes by chance once in millions. None if they are too many.
    """
    bins = keys.count() // KEYS_A_ROW + 1
    if bins > BROADCAST_ROWS:
        return None
    name, tail = keys.columns[0], "cast(shiftright({}, 32) as int)"
    packed = keys.groupBy(F.expr(f"pmod({name}, {bins}L)").alias("_bin")).agg(F.collect_list(F.expr(tail.format(name))).alias("_tails"))
    found = rows.join(F.broadcast(packed), F.expr(f"pmod({column}, {bins}L) = _bin and array_contains(_tails, {tail.format(column)})"))
    return found.select(rows.columns)


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, rows: int | None = None) -> DataFrame:
    """Apply ``fn`` to each Arrow batch, or to parts of at most ``rows`` rows; batches without rows are skipped."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows or batch.num_rows or 1):
                yield fn(batch.slice(at, rows))

    return df.mapInArrow(run, schema)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes; null counts as empty."""
    return [b or b"" for b in column.cast(pa.binary()).to_pylist()]


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
