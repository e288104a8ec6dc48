"""Landed vendor responses: one row per response as fetched, body included.

Bodies can be large (a full price history), so every decision that only
needs metadata (which copy of a fetch stands for it, which instruments a
symbol resolves to, which Alpha Vantage attempt is effective) is made on a
body-free projection first.  Bodies are then joined to those small decisions
by ``response_id``: broadcast when the decision table is proven small by a
row count, otherwise a regular shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

META_COLUMNS = ("response_id", "load_id", "source", "feed", "vendor_symbol", "attempt",
                "status_code", "received_at")
FETCH_KEY = ("load_id", "source", "feed", "vendor_symbol", "attempt")

# Largest decision table that is broadcast: rows of an id and a few small
# columns, so this bound keeps the broadcast to some tens of megabytes.
BROADCAST_ROW_LIMIT = 250_000


def metadata(landed: DataFrame) -> DataFrame:
    return landed.select(*META_COLUMNS)


def with_representative(meta: DataFrame, key: Sequence[str] = FETCH_KEY) -> DataFrame:
    """Mark the copy that stands for each fetch: latest received_at, then greatest response_id.

    Adds ``rep_id`` (the standing copy's response_id) and ``is_rep``.  The
    choice is an aggregate reduced on every map partition, so a fetch with a
    huge number of copies sends one record per partition; the join back
    carries one row per fetch on its build side.
    """
    best = F.max(F.struct(F.col("received_at"), F.col("response_id"))).alias("_best")
    reps = (meta.groupBy(*key).agg(best)
            .select(*[F.col(k).alias(f"_k_{k}") for k in key], F.col("_best.response_id").alias("rep_id")))
    cond = None
    for k in key:
        c = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        cond = c if cond is None else cond & c
    return (meta.join(reps, cond, "left").drop(*[f"_k_{k}" for k in key])
            .withColumn("is_rep", F.col("rep_id") == F.col("response_id")))


def join_small(big: DataFrame, small: DataFrame, on: str | Sequence[str], how: str = "inner",
               limit: int = BROADCAST_ROW_LIMIT, bound: DataFrame | None = None) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it has at most
    ``limit`` rows.

    ``bound`` is a frame known to have at least as many rows as ``small``; its
    count is tried first because it can be far cheaper (a column-less Parquet
    count reads only file footers).  Otherwise ``small`` itself is counted.
    """
    if (bound is not None and bound.count() <= limit) or small.count() <= limit:
        small = F.broadcast(small)
    return big.join(small, on, how)


def bodies_for(landed: DataFrame, decided: DataFrame, how: str = "inner") -> DataFrame:
    """Bodies of the responses listed in ``decided`` (keyed by response_id), with its columns."""
    extra = [c for c in decided.columns if c != "response_id"]
    keep = [c for c in landed.columns if c not in extra]
    # Decisions hold at most one row per landed response, so the landed row
    # count bounds their size.
    return join_small(landed.select(*keep), decided, "response_id", how, bound=landed)


def with_csv_lines(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_header`` (first line split on commas) and ``_data`` (the non-empty lines
    after it, in order) for a CSV body with LF or CRLF line ends.

    A frame that already carries them is returned as is, so several parsers
    applied in turn split each body once.
    """
    if "_header" in df.columns and "_data" in df.columns:
        return df
    lines = F.split(F.coalesce(F.col(body), F.lit("")), r"\r?\n")
    return (df.withColumn("_lines", lines)
            .withColumn("_header", F.split(F.element_at(F.col("_lines"), 1), ","))
            .withColumn("_data", F.filter(
                F.slice(F.col("_lines"), F.lit(2), F.greatest(F.size(F.col("_lines")) - 1, F.lit(0))),
                lambda line: line != ""))
            .drop("_lines"))


def header_index(name: str):
    """1-based position of ``name`` in ``_header`` (0 when absent)."""
    return F.array_position(F.col("_header"), F.lit(name)).cast("int")


def pick_fields(df: DataFrame, columns, where=None) -> DataFrame:
    """Add ``_texts``: per data line, a struct of the raw text fields at the given
    1-based header positions (NULL when a position is 0 or past the line's end).

    The positions are materialised once per response before the per-line work.
    With ``where``, lines are only split for rows meeting it.
    """
    for name, pos in columns:
        df = df.withColumn(f"_pos_{name}", pos)
    split_lines = F.transform(F.col("_data"), lambda line: F.split(line, ","))
    texts = F.transform(split_lines, lambda fields: F.struct(
        *[F.get(fields, F.col(f"_pos_{name}") - 1).alias(name) for name, _ in columns]))
    if where is not None:
        texts = F.when(where, texts)
    return df.withColumn("_texts", texts).drop(*[f"_pos_{name}" for name, _ in columns])


def accepted_items(df: DataFrame, keep, accept, items: str = "items", alias: str = "r") -> DataFrame:
    """Explode ``items`` of the responses for which ``accept`` holds.

    The condition is applied inside the generator and only the generated
    element is filtered.  A filter on the parse-derived columns themselves
    would be pushed below the projection that computes them and inline the
    whole per-line parse into the scan, once per reference.
    """
    return (df.select(*keep, F.explode_outer(F.when(accept, F.col(items))).alias(alias))
            .where(F.col(alias).isNotNull()))


def rejected_reasons(df: DataFrame, accept_gate=None) -> DataFrame:
    """(response_id, reason) of the responses whose ``reject_reason`` is set (and that
    pass ``accept_gate``), filtered on generator output for the same reason."""
    cond = F.col("reject_reason").isNotNull()
    if accept_gate is not None:
        cond = cond & accept_gate
    return (df.select("response_id", F.explode_outer(F.when(cond, F.array("reject_reason"))).alias("reason"))
            .where(F.col("reason").isNotNull()))


def read_landed_files(spark, path: str, source: str, feed: str, load_id: int,
                      status_code: int = 200) -> DataFrame:
    """Vendor responses landed as one file each (e.g. ``aapl.us.csv``) as landed rows.

    Every file becomes one response: the whole text is the body, the file name
    without its extension is the vendor symbol, the file's modification time is
    when it was received, and its path hashes to a stable ``response_id``.
    """
    files = spark.read.text(path, wholetext=True)
    name = F.col("_metadata.file_name")
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("response_id"),
        F.lit(load_id).cast("long").alias("load_id"), F.lit(source).alias("source"), F.lit(feed).alias("feed"),
        F.regexp_extract(name, r"^(.*?)(\.[^.]*)?$", 1).alias("vendor_symbol"),
        F.lit(1).alias("attempt"), F.lit(status_code).alias("status_code"),
        F.col("_metadata.file_modification_time").alias("received_at"), F.col("value").alias("body"))
