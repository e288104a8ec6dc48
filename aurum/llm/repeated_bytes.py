"""Removal of byte strings that occur earlier in the corpus, for strings of ``LENGTH`` bytes.

Each string has an anchor: its 48 bytes with the smallest hash, so equal strings have equal anchors. Neighbouring
strings with one anchor form a segment. Only segments whose anchor occurs again can hold a repeated string. Of these,
a segment that equals an earlier one goes whole; where segments around one anchor differ, their strings are compared
one by one in one task. Around a very common anchor, segments are first divided into blocks that share more bytes than the
anchor, until few different ones share them. What is sent between machines follows the number of anchors and of
differences, not of bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aurum.llm.common import map_batches, read_corpus, small, stored, utf8
from aurum.llm.passages import keyed_texts
from aurum.llm.shingles import scrambled

LENGTH, ANCHOR = 100, 48
#: Texts are looked at in pieces of about so many bytes.
CHUNK = 1 << 17
#: So many texts are worked on at once, which keeps a worker's memory low.
TEXTS = 1000
#: Strings compared in one task, and different segments around an anchor beyond which they are divided into blocks.
TASK_STRINGS, COMMON = 500_000, 1000
#: Strings in a block, from the first division to the last.
WIDTHS = (13, 4, 1)
#: Words that cover a string.
WHOLE = [*range(0, LENGTH - 8, 8), LENGTH - 8]

ODD = np.random.default_rng(77).integers(1, 1 << 62, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def hashed(words: np.ndarray, at: np.ndarray | slice, offsets: list[int]) -> np.ndarray:
    """Hash of the 8-byte words at ``offsets`` from each place."""
    if isinstance(at, slice):
        return scrambled(sum(words[o:at.stop + o] * ODD[i] for i, o in enumerate(offsets)))
    return scrambled(sum(words[at + o] * ODD[i] for i, o in enumerate(offsets)))


def eights(data: bytes) -> np.ndarray:
    """A scrambled number for the 8 bytes from each place on."""
    padded = data + bytes(LENGTH + 8)
    return scrambled(np.array(np.ndarray(len(data) + LENGTH, dtype="<u8", buffer=padded, strides=(1,))) * ODD[-1])


def segments(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Segments of the texts, in pieces: row of the text, first string's start, number of strings, place of the anchor in
    the first string, anchor hash, and digest. The first and the last string cover a segment, so they make its digest."""
    pieces = [(row, at) for row, text in enumerate(texts) for at in range(0, len(text) - LENGTH + 1, CHUNK)][::-1]
    while pieces:
        group, total = [], 0
        while pieces and total < CHUNK:
            row, at = pieces.pop()
            group.append((row, at, texts[row][at:at + CHUNK + LENGTH - 1]))
            total += len(group[-1][2])
        data = b"".join(g[2] for g in group)
        words = eights(data)
        hashes = hashed(words, slice(0, len(data)), [*range(0, ANCHOR, 8)])
        # The place in the low bits makes the leftmost of equal hashes the smallest.
        low = (hashes & ~np.uint64((1 << 21) - 1)) | np.arange(len(data), dtype=np.uint64)
        span = 1
        while 2 * span <= LENGTH - ANCHOR + 1:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        rest = LENGTH - ANCHOR + 1 - span
        low = np.minimum(low[:len(low) - rest], low[rest:])
        anchor = (low & np.uint64((1 << 21) - 1)).astype(np.int64)
        sizes = np.array([len(g[2]) for g in group])
        ends = np.cumsum(sizes)
        begins = ends - sizes
        strings = np.concatenate([np.arange(b, e - LENGTH + 1) for b, e in zip(begins, ends)])
        own = anchor[strings]
        first = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (strings[1:] != strings[:-1] + 1)]))
        start, count = strings[first], np.diff(np.append(first, len(strings)))
        piece = np.searchsorted(ends, start, side="right")
        rows, offsets = (np.array([g[i] for g in group])[piece] for i in (0, 1))
        digest = scrambled(hashed(words, start, WHOLE) * ODD[-2] + hashed(words, start + count - 1, WHOLE) + count.astype(np.uint64))
        yield rows, start - begins[piece] + offsets, count, own[first] - start, hashes[own[first]].view(np.int64), digest.view(np.int64)


SPAN = "doc long, text_key long, start int, stop int"
SEGMENT_SPAN = ["doc", "text_key", "start", f"start + strings + {LENGTH - 1} as stop"]
SEGMENT = "anchor long, digest long, doc long, text_key long, start int, strings int, place int"


def repeated_segments(texts: DataFrame) -> DataFrame:
    """The segments whose anchor occurs again, with ``again`` set where the same text had an equal one before.

    An anchor that occurs earlier among the texts handled with it gets a salt of its own, so that the segments around a
    common anchor are dealt over many tasks; ``known`` marks the one without salt if there are others in its lot. The
    small numbers travel as digits of one, since all segments are shuffled here.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        row, start, count, place, anchor, digest = map(np.concatenate, zip((np.empty(0, np.int64),) * 6, *segments(utf8(batch.column(2)))))
        again, known, salt = np.zeros(len(row), bool), np.zeros(len(row), bool), np.zeros(len(row), np.int32)
        order = np.lexsort((start, row, digest, anchor))
        same = anchor[order[1:]] == anchor[order[:-1]]
        known[order[:-1][same]] = True
        salt[order[1:][same]] = order[1:][same] + 1
        again[order[1:]] = same & (digest[order[1:]] == digest[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
        row = pa.array(row)
        digits = count * 10000 + place * 100 + again * 10 + known
        return pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(digest), batch.column(0).take(row), batch.column(1).take(row), *(pa.array(c.astype(np.int32)) for c in (start, digits, salt))],
                                          ["anchor", "digest", "doc", "text_key", "start", "digits", "salt"])

    rows = map_batches(texts, run, "anchor long, digest long, doc long, text_key long, start int, digits int, salt int", TEXTS)
    others = F.count(F.lit(1)).over(Window.partitionBy("anchor", "salt")) > 1
    found = rows.withColumn("others", others).where("others or digits % 10 = 1 or salt > 0")
    return stored(found.selectExpr("anchor", "digest", "doc", "text_key", "start", "int(digits div 10000) as strings", "int(digits div 100 % 100) as place", "digits div 10 % 10 = 1 as again"), "repeated-segments")


def strings_of(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Anchor, digest, document, text and start of every string of the segments in ``batch``."""
    anchor, doc, key, start, count = (batch.column(c).to_numpy() for c in ("anchor", "doc", "text_key", "start", "strings"))
    data = batch.column("bytes").to_pylist()
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    places = np.repeat(np.cumsum([0, *map(len, data)])[:-1], count) + within
    digests = hashed(eights(b"".join(data)), places, WHOLE).view(np.int64)
    return np.repeat(anchor, count), digests, np.repeat(doc, count), np.repeat(key, count), np.repeat(start, count) + within


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of the strings that occur earlier around the same anchor. All segments around an anchor are in one task."""
    found = [strings_of(batch) for batch in batches if batch.num_rows]
    if found:
        anchor, digest, doc, key, start = map(np.concatenate, zip(*found))
        order = np.lexsort((start, key, doc, digest, anchor))
        after, before = order[1:], order[:-1]
        same = np.append(False, (anchor[after] == anchor[before]) & (digest[after] == digest[before]))
        own = same & np.append(False, (doc[after] == doc[before]) & (key[after] == key[before]))
        first, first_own = (order[np.maximum.accumulate(np.where(joined, 0, np.arange(len(order))))] for joined in (same, own))
        later = np.sort(order[(doc[order] > doc[first]) | (start[order] > start[first_own])])
        doc, key, start = doc[later], key[later], start[later]
        new = np.flatnonzero(np.append(True, (start[1:] != start[:-1] + 1) | (doc[1:] != doc[:-1]) | (key[1:] != key[:-1]))) if len(later) else later
        last = np.append(new[1:], len(later)) - 1 if len(later) else later
        yield pa.RecordBatch.from_arrays([pa.array(doc[new]), pa.array(key[new]), pa.array(start[new].astype(np.int32)), pa.array((start[last] + LENGTH).astype(np.int32))], ["doc", "text_key", "start", "stop"])


def blocks(segments: DataFrame, width: int) -> DataFrame:
    """``segments`` divided into blocks of at most ``width`` strings, by the place of the anchor in the string.

    All strings of a block share the bytes around the anchor that each of them must hold. Their hash takes the anchor's
    place, so equal strings still have equal anchors.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for row in batch.to_pylist():
            data, high = row["bytes"], row["place"]
            low = high - row["strings"] + 1
            for least in range(low // width * width, high + 1, width):
                most = min(least + width - 1, LENGTH - ANCHOR)
                a, b = max(low, least), min(high, most)
                shared = data[high - least:high + LENGTH - most]
                own = data[high - b:high - a + LENGTH]
                out.append({"anchor": xxhash.xxh3_64_intdigest(shared, seed=least) - (1 << 63), "digest": xxhash.xxh3_64_intdigest(own) - (1 << 63), "doc": row["doc"],
                            "text_key": row["text_key"], "start": row["start"] + high - b, "strings": b - a + 1, "place": b, "bytes": own})
        return pa.RecordBatch.from_pylist(out, batch.schema)

    return map_batches(segments, run, f"{SEGMENT}, bytes binary")


def without_equals(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spans of the segments that equal an earlier one, and the other segments."""
    own = Window.partitionBy("anchor", "digest", "doc", "text_key").orderBy("start")
    first = stored(segments.groupBy("anchor", "digest").agg(F.min("doc").alias("first")), "first-blocks")
    judged = segments.withColumn("nth", F.rank().over(own)).join(small(first), ["anchor", "digest"])
    judged = stored(judged.withColumn("later", F.expr("nth > 1 or doc > first")).drop("nth", "first"), "judged-blocks")
    return judged.where("later").selectExpr(*SEGMENT_SPAN), judged.where("not later").drop("later")


def mixed_anchors(heads: DataFrame) -> DataFrame:
    """The anchors with different segments around them, and whether these are more than one task should compare."""
    sizes = heads.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return stored(sizes.select("anchor", (F.col("n") > COMMON).alias("common")), "mixed-anchors")


def later_strings(heads: DataFrame, texts: DataFrame) -> DataFrame:
    """Spans of the strings in ``heads`` (different segments around one anchor) that occur earlier in another of them."""
    total = heads.agg(F.sum("strings")).first()[0] or 0
    fields = ["anchor", "digest", "start", "strings", "place", "common"]
    lists = heads.groupBy(F.col("doc").alias("_doc"), F.col("text_key").alias("_key")).agg(F.collect_set(F.struct(*fields)).alias("own"))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, own = utf8(batch.column(2)), batch.column(3)
        owner = pc.list_parent_indices(own)
        anchor, digest, start, count, place, common = own.flatten().flatten()
        parts = [data[r][s:s + n + LENGTH - 1] for r, s, n in zip(owner.to_pylist(), start.to_pylist(), count.to_pylist())]
        return pa.RecordBatch.from_arrays([anchor, digest, batch.column(0).take(owner), batch.column(1).take(owner), start, count, place, pa.array(parts, pa.binary()), common],
                                          ["anchor", "digest", "doc", "text_key", "start", "strings", "place", "bytes", "common"])

    chosen = texts.join(lists, F.expr("doc = _doc and text_key = _key")).select("doc", "text_key", "text", "own")
    parts = stored(map_batches(chosen, cut, f"{SEGMENT}, bytes binary, common boolean", TEXTS), "segment-bytes")
    compared, spans = parts.where("not common").drop("common"), []
    rest = parts.where("common").drop("common")
    for width in WIDTHS:
        if rest.isEmpty():
            break
        equal, others = without_equals(stored(blocks(rest, width), "blocks"))
        spans.append(equal)
        others = stored(others.join(small(mixed_anchors(others)), "anchor"), "mixed-blocks").select(*parts.columns)
        compared, rest = compared.unionByName(others.where("not common").drop("common")), others.where("common").drop("common")
    tasks = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // TASK_STRINGS + 1)
    found = compared.repartition(tasks, "anchor").mapInArrow(compare, SPAN)
    for equal in spans:
        found = found.unionByName(equal)
    return found


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Runs of repeated bytes of each text that has any: doc, text_key and spans, an array of (start, stop)."""
    size = F.octet_length("text")
    copies = texts.select("doc", "text_key", size.alias("stop"), F.xxhash64("text").alias("hash"), F.xxhash64(F.lit(1), "text").alias("more")).where(f"stop >= {LENGTH}")
    first = copies.groupBy("hash", "more", "stop").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last").drop("last")
    copies = stored(copies.join(small(stored(first, "equal-texts")), ["hash", "more", "stop"]).where("doc > first").select("doc", "text_key", F.lit(0).alias("start"), "stop").distinct(), "text-copies")
    texts = texts.join(small(copies.select("doc", "text_key")), ["doc", "text_key"], "left_anti").select("doc", "text_key", "text")

    found = repeated_segments(texts)
    first = stored(found.groupBy("anchor", "digest").agg(F.min("doc").alias("first")), "segment-digests")
    judged = stored(found.join(first, ["anchor", "digest"]).withColumn("later", F.expr("again or doc > first")).drop("again", "first"), "judged-segments")
    whole = judged.where("later").selectExpr(*SEGMENT_SPAN)
    heads = judged.where("not later").drop("later")
    heads = stored(heads.join(small(mixed_anchors(heads)), "anchor"), "segment-heads")
    spans = whole.unionByName(later_strings(heads, texts)).unionByName(copies).groupBy("doc", "text_key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))

    def merge(batch: pa.RecordBatch) -> pa.RecordBatch:
        merged = []
        for spans in batch.column(2).to_pylist():
            runs: list[dict] = []
            for s in sorted(spans, key=lambda s: s["start"]):
                if runs and s["start"] <= runs[-1]["stop"]:
                    runs[-1]["stop"] = max(runs[-1]["stop"], s["stop"])
                else:
                    runs.append(s)
            merged.append(runs)
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(merged, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))], ["doc", "text_key", "spans"])

    return stored(map_batches(spans, merge, "doc long, text_key long, spans array<struct<start:int, stop:int>>"), "repeated-spans")


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text; other columns are ignored) without the bytes covered by strings that start earlier.

    Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256, spans and kept (the remaining bytes). Earlier means a
    smaller doc_id, null first, or an earlier start in the same text. Null texts count as empty. Rows repeated whole
    count as one document and get equal results; different texts with one doc_id both keep what they share. An empty
    table gives an empty result.
    """
    texts = keyed_texts(docs).withColumn("doc", F.coalesce("doc_id", F.lit(-1 << 63)))
    spans = repeated_spans(texts.select("doc", "text_key", "text"))
    total = spans.agg(F.sum(F.size("spans"))).first()[0] or 0
    rows = texts.join(small(spans, total), ["doc", "text_key"], "left")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for text, spans in zip(utf8(batch.column(1)), batch.column(2).to_pylist()):
            spans, at, parts = spans or [], 0, []
            for s in spans:
                parts.append(text[at:s["start"]])
                at = s["stop"]
            kept = b"".join(parts) + text[at:]
            out.append((len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept))
        types = [pa.int64()] * 3 + [pa.string(), pa.binary()]
        return pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*out), types)), batch.column(2)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept", "spans"])

    return map_batches(rows.select(F.col("doc_id").cast("long"), "text", "spans"), run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary, spans array<struct<start:int, stop:int>>", TEXTS)


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is left without byte strings that occur earlier in the corpus."""
    return remove_repeated_bytes(read_corpus(spark, root, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
