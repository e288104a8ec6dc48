"""A quality classifier: logistic regression on hashed word n-grams.

It is trained with follow-the-regularised-leader updates, which keep most weights at zero, on a bounded sample of
labelled texts. A text's score is one sparse dot product with the weights.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm.common import map_batches, read_corpus, utf8

#: Runs of letters, of digits, or of the same mark.
TOKEN = re.compile(rb"[a-z\x80-\xff]+|[0-9]+|([^\sa-z0-9\x80-\xff])\1*")
BUCKETS = 1 << 20
#: Labelled texts that the model is fitted on, those with the smallest hashes, and how often it sees them.
SAMPLE_TEXTS, PASSES = 4000, 4
STEP, STEADY, L1, L2 = 0.5, 1.0, 0.02, 0.1
#: N-gram shares of a text are scaled by this.
SCALE = 20.0


def text_features(text: bytes) -> np.ndarray:
    """Bucket of each word and word pair of a text, repeats included.

    Words are compared without case; a word wholly in capitals, a repeated word and a very short text add a feature
    of their own.
    """
    words = np.fromiter(map(zlib.crc32, (m[0] for m in TOKEN.finditer(text.lower()))), dtype=np.uint32).astype(np.uint64)
    capitals = np.full(len(re.findall(rb"\b[A-Z]{2,}\b", text)), 1, dtype=np.uint64)
    repeats = np.full(int((words[1:] == words[:-1]).sum()), 2, dtype=np.uint64)
    pairs = (words[1:] * np.uint64(0x9E3779B97F4A7C15) ^ words[:-1] * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(20)
    size = np.full(max(1, len(words) // 8), 3 + min(12, len(words).bit_length()), dtype=np.uint64)
    return (np.concatenate([words, pairs, capitals, repeats, size]) % np.uint64(BUCKETS)).astype(np.int32)


def fit(texts: list[np.ndarray], labels: list[int]) -> np.ndarray:
    """Weights by bucket, the last one being the constant, from features and labels (0 or 1)."""
    z, n, w = (np.zeros(BUCKETS + 1) for _ in range(3))
    data = []
    for features in texts:
        where, counts = np.unique(features, return_counts=True)
        data.append((np.append(where, BUCKETS), np.append(counts * (SCALE / len(features)), 1.0)))
    positive = max(1, sum(labels))
    weight = {1: len(labels) / (2 * positive), 0: len(labels) / (2 * max(1, len(labels) - positive))}
    for _ in range(PASSES):
        for (where, x), label in zip(data, labels):
            off = 1 / (1 + np.exp(-np.clip(w[where] @ x, -30, 30))) - label
            gradient = weight[label] * off * x
            more = n[where] + gradient ** 2
            z[where] += gradient - (np.sqrt(more) - np.sqrt(n[where])) / STEP * w[where]
            n[where] = more
            past = z[where]
            w[where] = np.where(np.abs(past) <= L1, 0.0, (np.sign(past) * L1 - past) / ((STEADY + np.sqrt(more)) / STEP + L2))
    return w.astype(np.float32)


def score(text: bytes, weights: np.ndarray) -> float:
    features = text_features(text)
    total = float(weights[features].sum(dtype=np.float64)) * SCALE / len(features) + float(weights[BUCKETS])
    return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_TEXTS) -> np.ndarray:
    """Fit on at most ``sample`` rows of ``labels`` (doc_id, quality) that have a text in ``docs``."""
    rows = labels.select("doc_id", F.col("quality").cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    chosen = F.broadcast(rows.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([text_features(t).tobytes() for t in utf8(batch.column(2))], pa.binary())], ["doc_id", "label", "features"])

    found = map_batches(docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "label", "text"), run, "doc_id long, label int, features binary").collect()
    found.sort(key=lambda r: (zlib.crc32(str(r["doc_id"]).encode()), r["label"], bytes(r["features"])))
    return fit([np.frombuffer(r["features"], dtype=np.int32) for r in found], [r["label"] for r in found])


def score_texts(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from a score of 0.5) for every row of ``docs``; only the text counts.

    A null text counts as empty and has a score too. Repeated rows get equal scores. An empty table gives an empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = np.array([score(text, model.value) for text in utf8(batch.column(1))])
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run, "doc_id long, score double, predicted int")


def held_out(doc_id: Column) -> Column:
    """A third of the labels, kept away from training to measure the model."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document by a classifier trained on two thirds of the labels."""
    docs, labels = (read_corpus(spark, root, name) for name in ("documents", "labels"))
    weights = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_texts(docs, weights).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
