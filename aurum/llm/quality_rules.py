"""Quality rules whose cutoffs follow the corpus instead of being fixed.

Every text gets a few facts (word lengths, symbols, repeated lines and words). Fixed base rules reject texts that
are too short or mostly repetition. The other cutoffs are read, for each language and source, from mergeable
quantile sketches: a text is rejected when a fact lies far outside the middle half of its own group.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from aurum.llm.common import read_corpus, small, stored, utf8

SPACE, SYMBOLS = b" \t\n\x0b\x0c\r", b"#*$%&|<>"
FACTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50

#: What is compared within a group, as a ratio of two facts, and the least spread taken for its middle half, so that
#: a group whose texts are nearly all alike does not reject a text for one odd word.
MEASURES = {
    "word_length": ("word_chars", "n_words", 0.5),
    "symbol_share": ("n_symbols", "word_chars", 0.01),
    "dup_line_share": ("n_dup_lines", "n_lines", 0.15),
    "repeat_share": ("n_repeat_words", "n_words", 0.12),
}
#: A text is rejected beyond so many spreads above the third quartile, or below the first.
FENCE = 4.0
#: A group with fewer judged texts borrows the cutoffs of its language, and a rare language those of the corpus.
MIN_GROUP = 100
SKETCH_K = 400


def text_facts(text: bytes) -> tuple[int, ...]:
    """``FACTS`` of one text.

    word_chars: code points in words. n_symbols: characters of ``SYMBOLS``. n_dup_lines: lines holding a word that
    equal an earlier line. n_lines: lines holding a word. n_repeat_words: words inside a three-word window that occurs twice or more in the text.
    """
    words = text.split()
    if not words:
        return (0,) * len(FACTS)
    solid = text.translate(None, SPACE)
    chars = len(solid) if solid.isascii() else len(solid.decode("utf-8", "replace"))
    symbols = len(solid) - len(solid.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        first: dict = {}
        hit = bytearray(len(words))
        for i, window in enumerate(windows):
            j = first.setdefault(window, i)
            if j != i:
                hit[j:j + 3] = hit[i:i + 3] = b"\1\1\1"
        repeated = sum(hit)
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated, len(lines)


@F.arrow_udf(StructType([StructField(name, LongType()) for name in FACTS]))
def facts_of(texts: pa.Array) -> pa.Array:
    columns = zip(*map(text_facts, utf8(texts)))
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns] or [pa.array([], pa.int64())] * len(FACTS), FACTS)


def base_failed() -> Column:
    return F.expr(f"facts.n_words < {MIN_WORDS} or 100 * facts.n_repeat_words > {MAX_REPEAT_PERCENT} * facts.n_words")


def measure(name: str) -> Column:
    part, whole, _ = MEASURES[name]
    return F.try_divide(F.col(f"facts.{part}").cast("double"), F.col(f"facts.{whole}"))


def cutoffs(judged: DataFrame) -> DataFrame:
    """Lowest and highest accepted value of each measure, a row for each language and source.

    ``judged`` has lang, source and facts. Quantile sketches are built per group before the shuffle, then merged
    upwards for the groups that are too small to judge by themselves.
    """
    usable = judged.where(~base_failed())
    groups = stored(usable.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(measure(m), SKETCH_K).alias(m) for m in MEASURES)), "quality-sketches")
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES)]
    by_lang = groups.groupBy("lang").agg(F.struct(*merged).alias("of_lang"))
    overall = groups.agg(F.struct(*merged).alias("of_all"))
    every = judged.select("lang", "source").distinct().alias("e")
    joined = (every.join(groups.alias("g"), F.expr("e.lang <=> g.lang and e.source <=> g.source"), "left")
              .join(by_lang.alias("l"), F.expr("e.lang <=> l.lang"), "left").join(F.broadcast(overall)))
    fences = []
    for m, (_, _, least) in MEASURES.items():
        sketch = F.expr(f"case when g.n >= {MIN_GROUP} then g.{m} when of_lang.n >= {MIN_GROUP} then of_lang.{m} else of_all.{m} end")
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        reach = FENCE * F.greatest(high - low, F.lit(least))
        fences += [(low - reach).alias(f"{m}_low"), (high + reach).alias(f"{m}_high")]
    return joined.select("e.lang", "e.source", F.struct(*fences).alias("fences"))


def judge(docs: DataFrame, limits: DataFrame) -> DataFrame:
    """``docs`` (with lang, source, facts) plus base_failed and kept."""
    inside = [F.coalesce(measure(m).between(F.col(f"fences.{m}_low"), F.col(f"fences.{m}_high")), F.lit(True)) for m in MEASURES]
    limits = limits.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "fences")
    joined = docs.join(small(limits), F.expr("lang <=> _lang and source <=> _source"), "left").withColumn("base_failed", base_failed())
    verdict = ~F.col("base_failed")
    for ok in inside:
        verdict = verdict & ok
    return joined.withColumn("kept", verdict).drop("_lang", "_source", "fences")


def text_quality(docs: DataFrame) -> DataFrame:
    """Facts and verdict of every row of ``docs`` (doc_id, text, lang, source; other columns are ignored).

    A null text counts as empty and fails. Null languages and sources form groups of their own. Repeated rows are
    judged alike. An empty table gives an empty result.
    """
    facts = stored(docs.select("doc_id", "lang", "source", facts_of("text").alias("facts")), "quality-facts")
    return judge(facts, stored(cutoffs(facts), "quality-cutoffs")).select("doc_id", "facts.*", "base_failed", "kept")


def keep_good_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns."""
    facts = stored(docs.select("lang", "source", facts_of("text").alias("facts")), "quality-facts")
    limits = stored(cutoffs(facts), "quality-cutoffs")
    rows = docs.select("text", "lang", "source", F.struct(*docs.columns).alias("row")).withColumn("facts", facts_of("text"))
    return judge(rows, limits).where("kept").select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text facts and the quality verdict of every document."""
    return text_quality(read_corpus(spark, root, "documents")).drop("n_lines")
