"""Packing tokenised documents into sequences that cost about the same to train on.

The cost of a piece of text grows with its length and, through attention, with the square of it. Pieces go in order of
falling length, each to the cheapest sequence that has room for it. As many sequences are open from the start as the
tokens fill, so none is padded; a piece for which no room is left in one place is cut, and its rest takes its turn
among the shorter ones. Tokens that do not fill a last sequence go to sequences with a power of two of them.

The plan is made over the number of pieces of each length, for sequences that are alike together, so its size follows
the sequence length and not the corpus. A piece finds its places by its length and its rank in that length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm.common import map_batches, read_corpus, small, stored, utf8

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
#: Tokens whose linear cost equals the quadratic one: about six times the width of a model of 1,024.
LINEAR_TOKENS = 6144
#: How byte-level tokenizers of this kind split a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Long white space but for its last character before a word, which ``SPLIT`` leaves to that word. ``SPLIT`` itself
#: would step back through all of it, for which the encoder has no room.
LONG_SPACE = re.compile(f"([{SPACE}]{{5000,}}(?=[{SPACE}][^{SPACE}]|\\Z))")
TEXTS_AT_ONCE = 500


class BytePairs:
    """The ids of a text by a byte-level tokenizer file whose ids follow the order of its merges."""

    def __init__(self, path: str):
        import tiktoken

        ranks, special = token_table(path)
        self.encoding = tiktoken.Encoding("text", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.space = tiktoken.Encoding("space", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def of_text(self, text: str) -> np.ndarray:
        parts = LONG_SPACE.split(text)  # every second part is long white space
        return np.concatenate([(self.space if i % 2 else self.encoding).encode_to_numpy(part, allowed_special="all") for i, part in enumerate(parts)])


def token_table(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The ids of the byte strings and of the special tokens in a tokenizer file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    # Byte alphabet: printable Latin-1 characters stand for themselves, other bytes for 256 and up in order.
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE]
    other = [b for b in range(256) if b not in plain]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return {bytes(map(letters.get, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}, special


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    return BytePairs(path)


def tokenised(docs: DataFrame, tokenizer_path: str, size: int) -> DataFrame:
    """A row for every ``size`` tokens of a document and for what is left: doc_id, start, length, doc_tokens and ids.

    _part and _nth number the rows of each length: _nth counts them within the part, which one task wrote.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = byte_pairs(tokenizer_path), [0] * (size + 1)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part, rows, numbers, ids = batch.slice(at, TEXTS_AT_ONCE), [], [], []
                for row, text in enumerate(utf8(part.column(1))):
                    found = np.append(encoder.of_text(text.decode("utf-8", "replace")), END_OF_TEXT).astype("<u4")
                    for start in range(0, len(found), size):
                        piece = found[start:start + size]
                        rows.append(row)
                        numbers.append((start, len(piece), len(found), seen[len(piece)]))
                        seen[len(piece)] += 1
                        ids.append(piece.tobytes())
                taken = part.take(pa.array(rows))
                columns = [taken.column(0), taken.column(2), *map(pa.array, np.array(numbers).T), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "_part", "start", "length", "doc_tokens", "_nth", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.spark_partition_id().alias("_part"))
    return rows.mapInArrow(run, "doc_id long, _part int, start long, length long, doc_tokens long, _nth long, ids binary")


def balanced_plan(counts: dict[int, int], size: int, linear: int = LINEAR_TOKENS) -> np.ndarray:
    """Places for ``counts`` pieces of each length, in runs of pieces that go to neighbouring sequences.

    A row is: length, first rank, first sequence, place in the sequence, tokens put there, and the rank that the rest
    of the first piece has among the pieces of the rest's length.
    """
    counts, tokens = defaultdict(int, counts), sum(n * length for length, n in counts.items())
    # Sequences that are alike: cost so far, first one, how many, free tokens, taken tokens.
    waiting: dict[int, list] = defaultdict(list)  # by free tokens, for pieces no longer than that
    full, rest = divmod(tokens, size)
    waiting[size].append((0, 0, full, 0))
    for bit in range(size.bit_length()):
        if rest >> bit & 1:
            waiting[1 << bit].append((0, full, 1, 0))
            full += 1
    plan, ready = [], []
    for length in range(size, 0, -1):
        for cost, first, n, taken in waiting.pop(length, ()):
            heappush(ready, (cost, first, n, length, taken))
        rank, left = 0, counts[length]
        while left:
            while ready and ready[0][3] < length:
                cost, first, n, free, taken = heappop(ready)
                waiting[free].append((cost, first, n, taken))
            if ready:
                cost, first, n, free, taken = heappop(ready)
            else:  # no sequence has room for the whole piece: fill the ones with the most
                free = max(f for f, groups in waiting.items() if groups)
                waiting[free].sort(reverse=True)
                cost, first, n, taken = waiting[free].pop()
            put, used = min(free, length), min(n, left)
            if not used:
                continue
            plan.append((length, rank, first, taken, put, counts[length - put]))
            if put < length:
                counts[length - put] += used
            rank, left = rank + used, left - used
            if used < n:
                heappush(ready, (cost, first + used, n - used, free, taken))
            if put < free:
                heappush(ready, (cost + put * (linear + put), first, used, free - put, taken + put))
    return np.array(plan, dtype=np.int64).reshape(-1, 6)


def places(plan: np.ndarray, length: np.ndarray, rank: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Where pieces go: their numbers, tokens before the part, tokens in it, sequence and place; once more for each cut."""
    which, before = np.arange(len(length)), np.zeros(len(length), np.int64)
    runs = plan[:, 0] << 48 | plan[:, 1]  # in order of length and rank
    while len(which):
        found = plan[np.searchsorted(runs, length << 48 | rank, side="right") - 1]
        nth, put = rank - found[:, 1], found[:, 4]
        yield which, before, put, found[:, 2] + nth, found[:, 3]
        cut = put < length
        which, before, length, rank = which[cut], (before + put)[cut], (length - put)[cut], (found[:, 5] + nth)[cut]


def pack_balanced(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, linear: int = LINEAR_TOKENS) -> DataFrame:
    """Pack ``docs`` (doc_id, text; other columns are ignored) into sequences of at most ``size`` tokens.

    A row per piece: doc_id, start (tokens of the document before it), length, ids_crc32, doc_tokens, sequence_id,
    offset (its place in the sequence) and ids. A document is its ids and a closing end-of-text id, so a null or empty
    text is that one id. Repeated rows are packed as often as they occur. An empty table gives an empty result.
    """
    # Written once: ranks stay the same from here on, also after a lost executor.
    pieces = stored(tokenised(docs, tokenizer_path, size), "balanced-pieces")
    counts = stored(pieces.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n")), "balanced-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}  # at most ``size`` rows
    plan = balanced_plan(histogram, size, linear)
    plan = docs.sparkSession.sparkContext.broadcast(plan[np.lexsort((plan[:, 1], plan[:, 0]))])
    before = counts.withColumn("_before", F.expr("sum(_n) over (partition by length order by _part) - _n")).drop("_n")

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = places(plan.value, batch.column("length").to_numpy(), batch.column("_rank").to_numpy())
        which, start, length, sequence, offset = (np.concatenate(c) for c in zip(*parts))
        held = batch.column("ids").to_pylist()
        ids = [held[i][4 * a:4 * (a + n)] for i, a, n in zip(which.tolist(), start.tolist(), length.tolist())]
        taken = batch.select(["doc_id", "start", "doc_tokens"]).take(pa.array(which))
        ends = pa.array(np.concatenate([[0], np.cumsum(length)]).astype(np.int32))
        columns = {"doc_id": taken.column(0), "start": pa.array(taken.column(1).to_numpy() + start), "length": pa.array(length),
                   "ids_crc32": pa.array(map(zlib.crc32, ids), pa.int64()), "doc_tokens": taken.column(2), "sequence_id": pa.array(sequence),
                   "offset": pa.array(offset), "ids": pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), "<i4")))}
        return pa.RecordBatch.from_pydict(columns)

    ranked = pieces.join(small(before), ["length", "_part"]).withColumn("_rank", F.col("_nth") + F.col("_before"))
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"
    return map_batches(ranked.select("doc_id", "start", "doc_tokens", "length", "_rank", "ids"), place, schema, 4 * TEXTS_AT_ONCE)


def balanced_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of about equal cost."""
    return pack_balanced(read_corpus(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)).drop("ids")
