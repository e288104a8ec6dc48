"""Best-fit packing of tokenised documents into sequences of a fixed length.

Documents are tokenised and cut into pieces of at most one sequence. How many pieces there are of each length is all
that best-fit packing needs to know: the plan is made over these counts, so its size depends on the sequence length
and not on the corpus. Every piece then takes the planned slot that has its length and its rank among the pieces of
that length.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from functools import cache, lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm.balanced_packing import token_table
from aurum.llm.common import map_batches, read_corpus, stored, utf8

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
TOKENIZER_FILE = "word_bpe_49k.json"
#: Texts whose ids a worker holds at once.
TEXTS_AT_ONCE = 500
#: How the tokenizer divides lower-cased text, for characters up to U+00FF; white space goes.
LETTERS, NUMBERS = "a-z\u00aa\u00b5\u00ba\u00df-\u00f6\u00f8-\u00ff", "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
PARTS = re.compile(f"'(?:s|t|re|ve|m|ll|d)|[{LETTERS}]+|[{NUMBERS}]|[^{LETTERS}{NUMBERS}\t-\r \x85\xa0]+")
END_OF_WORD, MARK = b"</w>", "\0"
WHITE = re.compile("[\t-\r ]+")
#: Longer words go to the tokenizer itself, since the encoder's work grows with the square of a word's length.
LONG_WORD = 2000


class WordIds:
    """The ids of a text by a tokenizer file that lowers the case, drops white space and marks the ends of words.

    The encoder knows no ends of words, so they are written as a character of their own, which every last byte of a
    word takes up first. Words with that character, with characters above U+00FF or with the start of a special token
    go to the tokenizer itself; its ids for a text are those of the words between white space in a row.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        ranks, _ = token_table(path)
        ranks = {token[:-4] + MARK.encode() if token.endswith(END_OF_WORD) else token: i for token, i in ranks.items()}
        self.encoding = tiktoken.Encoding("words", pat_str=f"[^{MARK}]+{MARK}", mergeable_ranks=ranks, special_tokens={})
        tokenizer = cache(lambda: Tokenizer.from_file(path))  # loaded with the first odd word
        self.of_odd_word = lru_cache(maxsize=20_000)(lambda word: np.array(tokenizer().encode(word, add_special_tokens=False).ids, np.uint32))

    def of_text(self, text: str) -> np.ndarray:
        if is_plain(text):
            return self.of_plain_text(text)
        ids = [np.array([], np.uint32)]
        for plain, words in groupby(WHITE.split(text), is_plain):
            ids += [self.of_plain_text(" ".join(words))] if plain else map(self.of_odd_word, words)
        return np.concatenate(ids)

    def of_plain_text(self, text: str) -> np.ndarray:
        parts = PARTS.findall(text.lower())
        if len(text) > LONG_WORD and max(map(len, parts), default=0) > LONG_WORD:
            runs = groupby(parts, lambda part: len(part) > LONG_WORD)
            return np.concatenate([ids for long, run in runs for ids in (map(self.of_odd_word, run) if long else [self._encode([*run])])])
        return self._encode(parts)

    def _encode(self, parts: list[str]) -> np.ndarray:
        return self.encoding.encode_to_numpy(MARK.join(parts) + MARK) if parts else np.array([], np.uint32)


def is_plain(text: str) -> bool:
    if MARK in text or "<|" in text:
        return False
    try:
        return text.isascii() or bool(text.encode("latin-1"))
    except UnicodeEncodeError:
        return False


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """A row per piece: doc_id, piece, start, length, ids_crc32 and, if asked for, the ids themselves."""

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder, rows, numbers, ids = word_ids(tokenizer_path), array("q"), array("q"), []
        for row, text in enumerate(utf8(batch.column(1))):
            tokens = np.append(encoder.of_text(text.decode("utf-8", "replace")), END_OF_TEXT).astype("<u4")
            for piece, at in enumerate(range(0, len(tokens), size)):
                part = tokens[at:at + size]
                rows.append(row)
                numbers.extend((piece, at, len(part), zlib.crc32(part)))
                if with_ids:
                    ids.append(part.view("<i4"))
        table = np.frombuffer(numbers, dtype=np.int64).reshape(-1, 4)
        columns = [batch.column(0).take(pa.array(rows)), pa.array(table[:, 0], pa.int32()), *(pa.array(table[:, i]) for i in (1, 2, 3))]
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        if with_ids:
            ends = np.concatenate([[0], np.cumsum(table[:, 2])]).astype(np.int32)
            columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))))
            names.append("ids")
        return pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), cut, schema, TEXTS_AT_ONCE)


def best_fit_plan(counts: dict[int, int], size: int) -> np.ndarray:
    """Slots for ``counts`` pieces of each length, longest first, each in the fullest sequence that has room.

    A row is a run of equal slots: length, first rank, pieces per sequence, first sequence, place of the first piece.
    Sequences with equal contents stay together as runs, so the work follows the number of lengths, not of pieces.
    """
    room: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]  # by free tokens: runs of (first sequence, how many)
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]

        def fill(first: int, n: int, free: int) -> None:
            """Fill a run of n sequences with pieces of this length, as far as they go."""
            nonlocal rank, left
            each = free // length
            for sequences, pieces in ((min(n, left // each), each), (1, left % each)):
                if not sequences or not pieces or not n:
                    continue
                plan.append((length, rank, pieces, first, size - free))
                rank, left = rank + sequences * pieces, left - sequences * pieces
                room[free - pieces * length].append((first, sequences))
                first, n = first + sequences, n - sequences
                if n and left >= each:
                    raise AssertionError("a run was left with room")
            if n:
                room[free].append((first, n))

        for free in range(length, size):
            if not left:
                break
            runs, room[free] = room[free], []
            for at, (first, n) in enumerate(runs):
                if not left:
                    room[free].extend(runs[at:])
                    break
                fill(first, n, free)
        if left:
            n = -(-left // (size // length))
            fill(opened, n, size)
            opened += n
    return np.array(plan, dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (with a length of 1 to ``size`` each) plus sequence_id and offset."""
    spark = pieces.sparkSession
    # Written once: the numbers that tell the rows apart stay the same from here on, also after a lost executor.
    pieces = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "token-pieces")
    keys = pieces.select("_row", "length", F.shiftright("_row", 33).alias("_part"))
    counts = stored(keys.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n")), "piece-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}  # at most ``size`` rows
    plan = spark.sparkContext.broadcast(best_fit_plan(histogram, size))
    before = counts.withColumn("_before", F.expr("sum(_n) over (partition by length order by _part) - _n")).drop("_n")
    ranked = keys.withColumn("_rank", F.expr("row_number() over (partition by length, _part order by _row) - 1"))
    ranked = ranked.join(before, ["length", "_part"]).select("_row", "length", (F.col("_rank") + F.col("_before")).alias("_rank"))

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        runs = plan.value
        length, rank = (batch.column(i).to_numpy() for i in (1, 2))
        order = np.lexsort((runs[:, 1], runs[:, 0]))
        runs = runs[order]
        starts = np.searchsorted(runs[:, 0], length)
        at = np.empty(len(length), dtype=np.int64)
        for value in np.unique(length):
            own = length == value
            lo = starts[own][0]
            hi = np.searchsorted(runs[:, 0], value, side="right")
            at[own] = lo + np.searchsorted(runs[lo:hi, 1], rank[own], side="right") - 1
        run, nth = runs[at], rank - runs[at, 1]
        places = (run[:, 3] + nth // run[:, 2], run[:, 4] + nth % run[:, 2] * length)
        return pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, places)], ["_row", "sequence_id", "offset"])

    return pieces.join(map_batches(ranked, place, "_row long, sequence_id long, offset long"), "_row").drop("_row")


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """Pack ``docs`` (doc_id, text; other columns are ignored) into sequences of at most ``size`` tokens.

    A document is its ids and a closing end-of-text id, so a null or empty text is that one id. Only longer documents
    are cut. Repeated rows are packed as often as they occur. An empty table gives an empty result.
    """
    return pack(token_pieces(docs, tokenizer_path, size, with_ids), size)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return pack_documents(read_corpus(spark, root, "documents"), default_tokenizer(), with_ids=False)
