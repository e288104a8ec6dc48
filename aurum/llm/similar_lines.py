"""Removal of lines that equal or nearly equal an earlier line, with DataFrame functions only.

Lines within ``EDITS`` edits of each other share at least one of ``EDITS + 1`` segments, shifted by no more than the
edits before it. Each line is filed under its own segments and under those substrings that could be a segment of an
equally long or shorter line. Lines that meet under a key are compared by banded edit distance, in blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm import common
from aurum.llm.common import WORD, among, read_corpus, small, stored

EDITS = 2
#: Shorter lines go only if they equal an earlier one: two edits can turn them into something else.
MIN_CHARS = 20
#: Lines under one key are compared in blocks of so many.
BLOCK = 128

PLACE = ("doc_id", "n", "text_key")


def segment_keys(line: Column) -> Column:
    """Hashes of the line's own segments and of the substrings that may match one of a shorter line."""
    length, keys = F.length(line), []
    for shorter in range(EDITS + 1):
        size = length - shorter
        for i in range(EDITS + 1):
            start, end = (F.floor(size * part / (EDITS + 1)).cast("int") for part in (i, i + 1))
            # A segment can be moved by the edits before it, and the edits after it must make up for the rest.
            for shift in range(max(-i, shorter - (EDITS - i)), min(i, shorter + EDITS - i) + 1):
                keys.append(F.xxhash64(size, F.lit(i), F.substring(line, start + shift + 1, end - start)))
    return F.array_distinct(F.array(*keys))


def text_lines(docs: DataFrame) -> DataFrame:
    """A row per line: its place in the corpus, its hashes h1 and h2, and the line. Short blank lines only divide a text and are left out."""
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.split(F.col("text").cast("string"), "\n").alias("lines"))
    lines = texts.select("doc_id", "text_key", F.posexplode("lines").alias("n", "line")).where((F.length("line") >= MIN_CHARS) | F.col("line").rlike(WORD))
    return lines.withColumn("h1", F.xxhash64("line")).withColumn("h2", F.xxhash64(F.lit(1), "line"))


def lines_under_keys(lines: DataFrame, shared: DataFrame) -> DataFrame:
    """The different lines filed under a key in ``shared``: h1, h2, their first place, the line and those keys.

    Only such lines are shuffled with their text, once for each key; a key that is not shared may slip in.
    """
    filed = lines.withColumn("key", F.explode(segment_keys(F.col("line"))))
    first = [F.min(F.struct(*PLACE)).alias("place"), F.first("line").alias("line")]
    hits = among(filed, "key", shared)
    if hits is not None:
        return hits.groupBy("h1", "h2").agg(*first, F.collect_set("key").alias("keys"))
    keys = filed.select("h1", "h2", "key").join(shared, "key").groupBy("h1", "h2").agg(F.collect_set("key").alias("keys"))
    return lines.groupBy("h1", "h2").agg(*first).join(keys, ["h1", "h2"])


def lines_with_earlier_relatives(lines: DataFrame) -> DataFrame:
    """(h1, h2) of the different lines from ``MIN_CHARS`` on that are within ``EDITS`` edits of another one with an earlier first place."""
    lines = lines.where(F.length("line") >= MIN_CHARS)
    filed = lines.select("h1", F.explode(segment_keys(F.col("line"))).alias("key"))
    shared = stored(filed.groupBy("key").agg(F.min("h1").alias("low"), F.max("h1").alias("high")).where("low != high").select("key"), "line-keys")
    candidates = stored(lines_under_keys(lines, shared), "line-candidates").withColumn("key", F.explode("keys")).drop("keys")
    sizes = small(stored(candidates.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "line-keys"))
    dealt = (candidates.join(sizes, "key").withColumn("blocks", F.expr(f"cast(ceil(size / {BLOCK}) as int)")).withColumn("block", F.expr("cast(pmod(h2, blocks) as int)"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).withColumn("one", F.least("block", "other")).withColumn("two", F.greatest("block", "other")))
    cells = dealt.groupBy("key", "one", "two").agg(F.collect_list(F.struct("h1", "h2", "place", "line", "block")).alias("found"))
    late = F.expr(f"""filter(found, x -> exists(found, y -> y.place < x.place and (one = two or x.block != y.block)
                      and levenshtein(x.line, y.line, {EDITS}) >= 0))""")
    return cells.select(F.explode(late).alias("x")).select("x.h1", "x.h2").distinct()


def similar_lines(docs: DataFrame) -> DataFrame:
    """The lines to remove of each document: doc_id, text_key and their numbers from 0.

    A line goes if an equal line occurs earlier, or one within ``EDITS`` edits where both have ``MIN_CHARS`` characters:
    in a document with a smaller doc_id (null first), or before it in the same one. Short blank lines stay.
    """
    lines = text_lines(docs)
    occurrences = lines.select(*PLACE, "h1", "h2")
    place = F.struct(*PLACE)
    repeated = occurrences.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").drop("last")
    near = lines_with_earlier_relatives(lines).withColumn("first", F.lit(None).cast(repeated.schema["first"].dataType))
    marks = stored(repeated.unionByName(near), "line-marks")
    if marks.count() > common.BROADCAST_ROWS:
        occurrences = among(occurrences, "h1", marks.select("h1")) or occurrences
    found = occurrences.join(small(marks), ["h1", "h2"]).where(F.col("first").isNull() | (place != F.col("first")))
    return stored(found.groupBy("doc_id", "text_key").agg(F.collect_set("n").alias("removed")), "line-cuts")


def without_similar_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns, less the similar lines in text, plus _n_lines and _n_removed.

    Null texts stay null, and a text whose lines all go becomes empty. Rows repeated whole count as one document and
    get equal results. An empty table gives an empty result.
    """
    cuts = similar_lines(docs).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "removed")
    # Sixteen line numbers take about as much memory as a row.
    cuts = small(cuts, cuts.agg(F.count(F.lit(1)) + F.coalesce(F.sum(F.size("removed")), F.lit(0)) / 16).first()[0])
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("_doc"), F.xxhash64("text").alias("_text"))
    both = rows.join(cuts, F.expr("_doc <=> _id and _text = _key"), "left").withColumn("lines", F.split("row.text", "\n"))
    left = F.expr("array_join(transform(array_except(sequence(0, size(lines) - 1), removed), i -> lines[i]), '\n')")
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(left)
    return both.select(F.col("row").withField("text", text).alias("row"), F.greatest(F.size("lines"), F.lit(0)).cast("long").alias("_n_lines"),
                       F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("_n_removed")).select("row.*", "_n_lines", "_n_removed")


def documents_without_similar_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that nearly equal an earlier line of the corpus."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    return without_similar_lines(docs).toDF("doc_id", "kept_text", "n_lines", "n_removed")
