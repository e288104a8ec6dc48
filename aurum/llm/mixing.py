"""Mixing sources to target weights, to the exact word.

Rows get random but repeatable keys. A source's mix is the front part of its rows in key order, as many words as its
budget allows, after as many whole passes as fit. Word counts are summed by ranges of keys, so only the one range per
source in which the budget ends has to be sorted.
"""

from __future__ import annotations

import re
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from aurum.llm.common import WORD, read_corpus, small, stored, word_count

WEIGHTS = (3.0, 1.0, 2.0)
SHARE, MOST_PASSES = 1.5, 2.0
KEY_RANGE_BITS = 12


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_PASSES) -> DataFrame:
    """Budget of each source, from rows of (source, source_size).

    Sources in code-point order, null last, take the weights in turn and divide ``share`` of all words by them. None
    gets more than ``most`` times its size; what is over goes to the others by weight. That is the one level at which
    the capped and the weighted shares add up to the total: with sources ordered by cap over weight, the largest of
    the levels that follow from capping the first 0, 1, 2, ... of them.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.expr("row_number() over (order by source nulls last) - 1") % len(weights) + 1).cast("int"))
    shares = (sizes.withColumn("w", weight).withColumn("cap", most * F.col("source_size"))
              .withColumn("total", share * F.expr("sum(source_size) over ()"))
              .withColumn("capped", F.expr("coalesce(sum(cap) over (order by cap / w, source rows between unbounded preceding and 1 preceding), 0)"))
              .withColumn("rest", F.expr("sum(w) over (order by cap / w, source rows between current row and unbounded following)"))
              .withColumn("level", F.expr("max((total - capped) / rest) over ()")))
    return shares.select("source", "source_size", F.least("cap", F.col("level") * F.col("w")).alias("target"))


def mix_plan(docs: DataFrame, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The rows' sizes and keys, and for each source where its budget ends.

    The second table has, by source: source_size, target, passes (whole ones), cut_key, cut_words. Rows with a smaller
    key are taken once more; a row with this key gives cut_words more.
    """
    key = F.xxhash64(F.lit(seed), "doc_id")
    rows = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("key")), "mix-sizes")
    rows = rows.withColumn("range", F.shiftright("key", 64 - KEY_RANGE_BITS))
    ranges = stored(rows.groupBy("source", "range").agg(F.sum("size").alias("words")), "mix-ranges")
    targets = stored(source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size"))), "mix-targets")
    # Whole passes follow from the rounded target: a budget rounded up to the full source is a pass, not a cut.
    targets = targets.withColumn("budget", F.round("target").cast("long"))
    whole = F.when(F.col("source_size") > 0, F.expr("budget div source_size")).otherwise(0).cast("long")
    targets = targets.withColumn("passes", whole).withColumn("budget", F.col("budget") - F.col("passes") * F.col("source_size"))
    t, r = small(targets.withColumnRenamed("source", "_source")), F.expr("source <=> _source")
    ends = (ranges.withColumn("until", F.expr("sum(words) over (partition by source order by range)")).join(t, r)
            .where("until - words <= budget and budget < until").select("source", "range", (F.col("budget") - F.col("until") + F.col("words")).alias("left")))
    ends = small(stored(ends, "mix-ends").select(F.col("source").alias("_source"), F.col("range").alias("_range"), "left"))
    last = (rows.join(ends, F.expr("source <=> _source and range = _range"))
            .groupBy("source", "key", "left").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n"))
            .withColumn("until", F.expr("sum(words) over (partition by source order by key)"))
            .where("until - words <= left and left < until")
            .select(F.col("source").alias("_cut_source"), F.col("key").alias("cut_key"), F.expr("(left - until + words) div n").alias("cut_words")))
    cuts = targets.join(last, F.expr("source <=> _cut_source"), "left").drop("_cut_source", "budget")
    return rows.drop("range"), stored(cuts, "mix-cuts")


@F.arrow_udf(StringType())
def first_words(texts: pa.Array, counts: pa.Array) -> pa.Array:
    """Each text up to the end of its word of that number."""
    found = []
    for text, n in zip(texts.cast(pa.binary()).to_pylist(), counts.to_pylist()):
        ends = (m.end() for m in re.finditer(WORD.encode(), text or b""))
        end = next(islice(ends, n - 1, None), None) if text is not None else None
        found.append(text if end is None else text[:end])
    return pa.array(found, pa.binary()).cast(pa.string())


def with_cuts(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """``rows`` (source, key) plus the plan of their source and ``extra``: words taken beyond the whole passes, null for all."""
    extra = F.when(F.col("key") < F.col("cut_key"), F.lit(None)).when(F.col("key") == F.col("cut_key"), F.col("cut_words")).otherwise(0)
    joined = rows.join(small(cuts.withColumnRenamed("source", "_source")), F.expr("source <=> _source")).drop("_source")
    return joined.withColumn("extra", extra.cast("long"))


def mix_sizes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Words that the mix takes of every row of ``docs`` (doc_id, text, source; other columns are ignored).

    Null texts have size 0. Null sources form a source of their own. Rows with the same doc_id are taken alike, so a
    budget that ends among them is met to within their number. An empty table gives an empty result.
    """
    rows, cuts = mix_plan(docs, seed)
    taken = F.col("passes") * F.col("size") + F.least(F.coalesce("extra", "size"), F.col("size"))
    return with_cuts(rows, cuts).select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def mix_texts(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: rows of ``docs`` with all their columns, repeated or left out as the budgets want.

    The one text per source in which the budget ends is cut after its last word that fits.
    """
    _, cuts = mix_plan(docs, seed)
    row = F.struct(*docs.columns)
    rows = with_cuts(docs.select("source", F.xxhash64(F.lit(seed), "doc_id").alias("key"), row.alias("row")), cuts)
    cut = first_words(F.when(F.col("extra") > 0, F.col("row.text").cast("string")), "extra")
    copies = F.col("passes").cast("int") + F.when(F.col("extra").isNull(), 1).otherwise(0)
    last = F.when(F.col("extra") > 0, F.array(F.col("row").withField("text", cut)))
    every = F.concat(F.array_repeat("row", copies), F.coalesce(last, F.slice(F.array("row"), 1, 0)))
    return rows.select(F.explode(every).alias("row")).select("row.*")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the training mix takes, with the size and target of its source."""
    return mix_sizes(read_corpus(spark, root, "documents"))
