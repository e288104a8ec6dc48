"""Drawing the documents that look most like a target collection.

Words and word pairs are hashed into buckets. A bucket's gain is the logarithm of how much more often the target texts
use it than the corpus does, and a document's weight is the mean gain of its features. Weights plus Gumbel noise rank
the documents, so that taking the best ranks draws without replacement in proportion to the exponent of the weights.

Gains are added up in bits. The counts of a document are held as planes: bit b of plane j is bit j of the count of
bucket b. Gains are cut into planes likewise, in two's complement. Each pair of planes then gives its part of the sum
by one AND and a count of bits, times a power of two, and the sum is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm.common import map_batches, read_corpus, stored, utf8

BUCKETS = 10_000
MIN_WORDS, PERCENT, SEED = 20, 25, 7
#: Texts whose bucket counts a worker holds at once, 80 KB each.
TEXTS_AT_ONCE = 64

#: Digits, lower-case letters and all bytes beyond ASCII make words; capitals become small, the rest space.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def text_features(text: bytes) -> tuple[int, list[int]]:
    """The number of words, and the hash of every word and of every two neighbours joined by a space."""
    words = text.translate(LETTERS).split()
    single = list(map(crc32, words))
    return len(words), single + list(map(crc32, words[1:], map(crc32, repeat(b" "), single)))


def bucket_counts(features: list[list[int]]) -> np.ndarray:
    """How often each text has each bucket, a row for each text."""
    sizes = [len(f) for f in features]
    at = np.fromiter((h for f in features for h in f), np.int64, sum(sizes)) % BUCKETS
    at += np.repeat(np.arange(len(sizes)) * BUCKETS, sizes)
    return np.bincount(at, minlength=len(sizes) * BUCKETS).reshape(-1, BUCKETS)


def corpus_counts(docs: DataFrame) -> np.ndarray:
    """How often all texts of ``docs`` have each bucket. Each task adds up its own texts, so it sends one row a bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in utf8(batch.column(0)):
                total += np.bincount(np.array(text_features(text)[1], np.int64) % BUCKETS, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    parts = docs.select(F.col("text").cast("string")).mapInArrow(run, "bucket long, n long")
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most one row a bucket
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over its share in the corpus, one added to each count."""
    in_corpus, in_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * in_corpus / ((s + 1.0) * in_target))) for s, t in zip(corpus.tolist(), target.tolist())])


def bit_planes(numbers: np.ndarray, planes: int) -> list[np.ndarray]:
    """The lowest ``planes`` bits of the numbers along the last axis, each packed into 64-bit words."""
    pad = [(0, 0)] * (numbers.ndim - 1) + [(0, -numbers.shape[-1] % 64)]
    return [np.packbits(np.pad((numbers >> j & 1).astype(np.uint8, copy=False), pad), axis=-1).view(np.uint64) for j in range(planes)]


class GainPlanes:
    """Sums of gains by AND, bit counts and powers of two."""

    def __init__(self, gains: np.ndarray):
        self.top = int(np.abs(gains).max()).bit_length()  # the plane of the sign counts negatively
        self.planes = bit_planes(gains, self.top + 1)

    def sums(self, counts: np.ndarray) -> np.ndarray:
        total, most = np.zeros(len(counts), np.int64), int(counts.max(initial=0))
        for j, held in enumerate(bit_planes(counts.astype(np.min_scalar_type(most)), most.bit_length())):
            for k, gain in enumerate(self.planes):
                part = np.bitwise_count(held & gain).sum(axis=1, dtype=np.int64) << (j + k)
                total += -part if k == self.top else part
        return total


def likeness(docs: DataFrame, target: DataFrame) -> DataFrame:
    """doc_id, n_words, n_features and weight of every row of ``docs`` (doc_id, text; other columns are ignored).

    ``target`` holds the texts to be like, in its column text. Null texts, and texts without words, weigh 0. Repeated
    rows count as often as they occur. Without target texts, frequent features weigh less than rare ones. An empty
    table gives an empty result.
    """
    gains = docs.sparkSession.sparkContext.broadcast(GainPlanes(bucket_gains(corpus_counts(docs), corpus_counts(target))))

    def weigh(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, features = zip(*map(text_features, utf8(batch.column(1))))
        n = np.array([len(f) for f in features])
        weight = gains.value.sums(bucket_counts(features)) // np.maximum(n, 1)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(words), pa.array(n), pa.array(weight)], ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(rows, weigh, "doc_id long, n_words long, n_features long, weight long", TEXTS_AT_ONCE)


def draw(weighed: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """``weighed`` plus score and rank: 1 for the best, null for what is not drawn.

    ``percent`` of the rows with ``min_words`` words or more are drawn. The noise follows from seed and doc_id, so
    reruns agree; equal scores go by doc_id, and rows without one are never drawn. Scores are whole numbers of a
    narrow range: their counts tell where each score's ranks begin, and only rows of one score are sorted together.
    """
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    gumbel = F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296.0)))
    rows = stored(weighed.withColumn("score", F.col("weight") + gumbel), "document-scores")
    able = F.coalesce((F.col("n_words") >= min_words) & F.col("score").isNotNull(), F.lit(False))
    counts = rows.where(able).groupBy("score").agg(F.count(F.lit(1)).alias("_n")).collect()  # tens of thousands of scores at most
    wanted, before, starts = sum(r["_n"] for r in counts) * percent // 100, 0, []
    for score, n in sorted(map(tuple, counts), reverse=True):
        if before < wanted:
            starts.append((score, before))
        before += n
    starts = F.broadcast(rows.sparkSession.createDataFrame(starts, "score long, _before long"))
    joined = rows.withColumn("_able", able).join(starts, "score", "left")
    inside = F.col("_able") & F.col("_before").isNotNull()
    place = F.col("_before") + F.expr("row_number() over (partition by score order by doc_id)")
    ranked = joined.where(inside).withColumn("rank", place.cast("long")).withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    every = ranked.unionByName(joined.where(~inside).withColumn("rank", F.lit(None).cast("long")))
    return every.select(*weighed.columns, "score", "rank")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` that are drawn for their likeness to ``target``, with all their columns."""
    drawn = draw(likeness(docs, target), percent, min_words, seed).where("rank is not null").select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi").select(docs.columns)


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Weight, score and rank of every document in a draw of those most like the benchmark texts."""
    return draw(likeness(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))).drop("n_words")
