"""The draw of documents like a target against a plain count, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np

from aurum.llm import resampling

SCHEMA = "doc_id long, text string, score string, rank string"
TEXTS = ["The quick brown fox " * 8, "market prices rose again today " * 9, "Größe 7 und Übung, mehr Übung! " * 7, "of " * 70000, "short text", None, "", " \n",
         "a\x00b\x7fc " * 12] + [f"prices of lot {i} rose by {i % 7} today and fell again by {i % 3} tomorrow at noon in all markets of the north" for i in range(60)]
TARGET = ["Prices rose today.", "prices fell", None, ""]


def features(text: str | None) -> tuple[int, list[int]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def expected(rows, target):
    found = {i: features(t) for i, t in rows}
    corpus, wanted = Counter(b for _, f in found.values() for b in f), Counter(b for t in target for b in features(t)[1])
    s, t = corpus.total() + 10000, wanted.total() + 10000
    result = {}
    for i, (n, f) in found.items():
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in f) // max(len(f), 1)
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        result[i] = [i, n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((r for r in result.values() if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(able[:25 * len(able) // 100], 1):
        row[5] = rank
    return result


def test_draw_equals_a_plain_count(spark):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], SCHEMA).repartition(3)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    found = resampling.draw(resampling.likeness(docs, target)).collect()
    assert {r["doc_id"]: list(r) for r in found} == expected(rows, TARGET)
    drawn = {r["doc_id"] for r in found if r["rank"]}
    kept = resampling.resample(docs, target)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == drawn


def test_repeated_rows_and_rows_without_id(spark):
    row = (1, "one two three four five " * 5, "", "")
    docs = spark.createDataFrame([row] * 8 + [(None, *row[1:])], SCHEMA)
    found = resampling.draw(resampling.likeness(docs, spark.createDataFrame([], "text string"))).collect()
    assert sorted((r["rank"] for r in found if r["rank"])) == [1, 2]
    assert [r["score"] for r in found if r["doc_id"] is None] == [None]


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resampling.draw(resampling.likeness(none, none)).collect() == []


def test_bit_planes_add_up_exactly():
    r = np.random.default_rng(4)
    counts, gains = r.integers(0, 1 << 20, (5, 10000)), r.integers(-30000, 30000, 10000)
    assert resampling.GainPlanes(gains).sums(counts).tolist() == (counts @ gains).tolist()
    assert resampling.GainPlanes(np.zeros(10000, np.int64)).sums(counts).tolist() == [0] * 5
