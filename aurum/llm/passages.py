"""Removal of repeated passages by line and sentence digests.

Each text is divided into lines and these into sentences. Short sentences form units together with their neighbours,
so they go with a passage that recurs, while a common short sentence alone stays. Units are compared without case and
spacing. The first occurrence of a unit in the corpus, by doc_id and place, stays whole, also where it overlaps another
unit that has occurred before; the rest of every later one is cut out, and its place in the original text is kept. So
whatever is cut from a text can still be read, in one piece, in an earlier place.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from aurum.llm.common import map_batches, read_corpus, small, stored

SENTENCE = re.compile(r"[^\n.!?]*(?:[.!?]+|\n|$)")
#: Shorter runs of sentences repeat by chance, in texts that have nothing else in common.
MIN_WORDS = 16
TEXTS_AT_ONCE = 2000


def units(text: str, min_words: int = MIN_WORDS) -> list[tuple[int, int, bytes]]:
    """Start, end and digest of each unit: the shortest runs of sentences that are long enough.

    A run starts or ends with every sentence, across lines too, so the runs within a line or a longer passage cover
    all its sentences. A long sentence is a run by itself.
    """
    sentences, at = [], 0
    for line in text.split("\n"):
        parts = [(at + m.start(), at + m.end(), words) for m in SENTENCE.finditer(line) if (words := m[0].lower().split())]
        if parts:  # space at the end of a line belongs to its last sentence
            parts[-1] = (parts[-1][0], at + len(line), parts[-1][2])
        sentences += parts
        at += len(line) + 1
    # The white space before a sentence goes with it, so what is kept on both sides of a cut stays apart.
    sentences = [(sentences[i - 1][1] if i else 0, stop, words) for i, (_, stop, words) in enumerate(sentences)]
    runs = set()
    for i in range(len(sentences)):
        for step, stop in ((1, len(sentences)), (-1, -1)):
            n = 0
            for j in range(i, stop, step):
                n += len(sentences[j][2])
                if n >= min_words:
                    runs.add((min(i, j), max(i, j)))
                    break
    found = [(sentences[i][0], sentences[j][1], [w for s in sentences[i:j + 1] for w in s[2]]) for i, j in sorted(runs)]
    return [(a, b, xxhash.xxh128_digest(" ".join(words).encode("utf-8", "replace"))) for a, b, words in found]


def keyed_texts(docs: DataFrame) -> DataFrame:
    """doc_id, text_key and text. The key tells different texts with one doc_id apart, and is 0 where there is only one."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    key = F.xxhash64("text")
    several = texts.groupBy("doc_id").agg(F.min(key).alias("low"), F.max(key).alias("high")).where("low != high")
    several = small(stored(several.select(F.col("doc_id").alias("_id"), F.lit(True).alias("several")), "shared-ids"))
    return texts.join(several, F.expr("doc_id <=> _id"), "left").select("doc_id", F.when(F.col("several"), key).otherwise(0).alias("text_key"), "text")


def text_units(texts: DataFrame, min_words: int) -> DataFrame:
    """A row per unit of ``texts`` (doc_id, text_key, text): doc_id, text_key, start, stop, the digest, again and salt.

    A unit that occurs earlier among the texts handled with it can't be the first in the corpus. It gets a salt of its
    own, so that the occurrences of a common unit are dealt over many tasks; only one in each lot has salt 0. That one
    has ``again`` set if others were in its lot.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, spans, digests = array("q"), array("q"), bytearray()
        for row, text in enumerate(batch.column(2).to_pylist()):
            for a, b, digest in units(text or "", min_words):
                rows.append(row)
                spans.extend((a, b))
                digests += digest
        taken = batch.select(["doc_id", "text_key"]).take(pa.array(rows, pa.int64()))
        start, stop = np.array(spans, dtype=np.int32).reshape(-1, 2).T
        d1, d2 = np.frombuffer(bytes(digests), dtype="<i8").reshape(-1, 2).T
        doc = taken.column(0)
        place = (stop, taken.column(1).to_numpy(), start, doc.fill_null(0).to_numpy(), doc.is_valid().to_numpy(zero_copy_only=False))
        order = np.lexsort((*place, d2, d1))
        equal = (d1[order[1:]] == d1[order[:-1]]) & (d2[order[1:]] == d2[order[:-1]])
        salt, again = np.zeros(len(order), np.int32), np.zeros(len(order), bool)
        salt[order[1:][equal]] = order[1:][equal] + 1
        again[order[:-1][equal]] = True
        return pa.RecordBatch.from_arrays([*taken.columns, *map(pa.array, (start, stop, d1, d2, again, salt))],
                                          ["doc_id", "text_key", "start", "stop", "d1", "d2", "again", "salt"])

    return map_batches(texts, run, "doc_id long, text_key long, start int, stop int, d1 long, d2 long, again boolean, salt int", TEXTS_AT_ONCE)


def repeated(found: DataFrame) -> DataFrame:
    """The units in ``found`` that occur more than once, with ``is_first`` for the first occurrence of each."""
    order = Window.partitionBy("d1", "d2", "salt").orderBy("doc_id", "start", "text_key", "stop")
    seen = found.select("*", F.rank().over(order).alias("nth"), F.lead("start").over(order).isNotNull().alias("more"))
    return seen.where("salt > 0 or again or more or nth > 1").select("doc_id", "text_key", "start", "stop", F.expr("salt = 0 and nth = 1").alias("is_first"))


def merged(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """``spans`` in order, joined where they touch."""
    out: list[list[int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], stop)
        else:
            out.append([start, stop])
    return out


def spans_to_cut(units: list[dict]) -> list[list[int]]:
    """What later occurrences cover and no first one does."""
    later, first = (merged((u["start"], u["stop"]) for u in units if u["is_first"] == own) for own in (False, True))
    out, i = [], 0
    for start, stop in later:
        while i < len(first) and first[i][1] <= start:
            i += 1
        j = i
        while j < len(first) and first[j][0] < stop:
            if start < first[j][0]:
                out.append([start, first[j][0]])
            start = first[j][1]
            j += 1
        if start < stop:
            out.append([start, stop])
    return out


SPANS = ArrayType(StructType().add("start", IntegerType()).add("stop", IntegerType()))


@F.arrow_udf(StructType().add("removed", SPANS).add("kept_text", StringType()))
def cut_texts(texts: pa.Array, units: pa.Array) -> pa.Array:
    removed, kept = [], []
    for text, own in zip(texts.to_pylist(), units.to_pylist()):
        cuts = spans_to_cut(own) if text and own else []
        if cuts:
            ends = [0, *(at for cut in cuts for at in cut), len(text)]
            text = "".join(text[a:b] for a, b in zip(ends[::2], ends[1::2]))
        removed.append([{"start": a, "stop": b} for a, b in cuts])
        kept.append(text)
    spans = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
    return pa.StructArray.from_arrays([pa.array(removed, spans), pa.array(kept, pa.string())], ["removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` (doc_id, text; other columns are ignored) without passages that occur earlier.

    Returns doc_id, n_chars, n_removed, n_spans, removed (the cut spans, in code points of the original text, joined
    where they touch) and kept_text. Earlier means a smaller doc_id, null first, or an earlier place in the text. With
    ``min_words`` 1, every single sentence that recurs is cut. Rows repeated whole lie in the same place and get equal
    results. Null texts stay null. An empty table gives an empty result.
    """
    texts = keyed_texts(docs)
    units = repeated(text_units(texts, min_words)).groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.collect_set(F.struct("start", "stop", "is_first")).alias("units"))
    both = texts.join(units.where("exists(units, u -> not u.is_first)"), F.expr("doc_id <=> _id and text_key = _key"), "left")
    both = both.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"), cut_texts("text", "units").alias("cut"))
    return both.select("doc_id", "n_chars", F.expr("aggregate(cut.removed, 0L, (n, s) -> n + s.stop - s.start)").alias("n_removed"),
                       F.size("cut.removed").cast("long").alias("n_spans"), "cut.removed", "cut.kept_text")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines, sentences and runs of short sentences that occur earlier in the corpus."""
    return remove_repeated_passages(read_corpus(spark, root, "documents"))
