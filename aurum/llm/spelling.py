"""Grouping the spelling variants of a corpus: words that differ by one character, led by the most frequent one.

Two words one edit apart share either their front half or their back half. So a search matches one half exactly and
then goes on over the other, allowing one error. It runs on an index of all beginnings of the words, sorted by their
last characters first: the words that go on from a beginning are an interval of ranks, and adding a character maps the
interval to another by counting. The same search over reversed words, which is the index in the other direction, finds
the errors in the front half.

Spark deals the words out by their halves, so that words with a common half meet in one block with an index of its own.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.llm.common import map_batches, stored

RUN = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT, MIN_RATIO = 6, 5, 5
#: Words in a block, about; each is held with a few dozen bytes a character.
BLOCK_WORDS = 50_000
TEXTS_AT_ONCE = 1000
CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """word and n for the runs of letters in the texts of ``docs``, in lower case as far as A to Z go."""
    run = re.compile(RUN)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = Counter(w for text in batch.column(0).to_pylist() for w in run.findall((text or "").translate(CAPITALS)) if len(w) >= min_length)
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    parts = map_batches(docs.select(F.col("text").cast("string")), count, "word string, n long", TEXTS_AT_ONCE)
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class WordIndex:
    """All beginnings of some distinct words, sorted by their characters from last to first.

    Words are taken in order of length, and equal beginnings are sorted by word. So the rows of a beginning form an
    interval, and if the beginning is itself a word, its row is the first. Rows 0 to the number of words are the empty
    beginnings. ``nexts`` holds the character after each beginning together with its row, sorted: how many entries lie
    before (c, row) tells the row to which row leads with c.
    """

    def __init__(self, words: list[str]):
        self.words = sorted(words, key=len)
        self.lengths = np.array([len(w) for w in self.words])
        self.starts = np.cumsum(self.lengths) - self.lengths
        flat = np.frombuffer("".join(self.words).encode("utf-32-le"), dtype="<u4")
        self.alphabet, self.letters = np.unique(flat, return_inverse=True)
        n, size = len(self.words), len(flat)
        word = np.repeat(np.arange(n), self.lengths)
        nth = np.arange(size) - self.starts[word]
        # Ranks by the last 1, 2, 4, ... characters of each beginning; 0 stands for what lies before the word.
        rank, known = self.letters + 1, 1
        while known < self.lengths[-1]:
            earlier = np.where(nth >= known, rank[np.maximum(np.arange(size) - known, 0)], 0)
            _, rank = np.unique(rank * (size + 1) + earlier, return_inverse=True)
            rank, known = rank + 1, known * 2
        order = np.argsort(rank, kind="stable")
        row = np.empty(size, np.int64)
        row[order] = np.arange(n, n + size)
        self.rows = n + size
        before = np.where(nth > 0, row[np.maximum(np.arange(size) - 1, 0)], word)
        self.nexts = np.sort(self.letters * self.rows + before)
        #: The word that a row is the whole of, or -1.
        self.whole = np.full(self.rows, -1)
        self.whole[row[self.starts + self.lengths - 1]] = np.arange(n)

    def extend(self, letter, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the beginnings that are one ``letter`` longer."""
        return tuple(len(self.words) + np.searchsorted(self.nexts, letter * self.rows + end) for end in (low, high))

    def one_error(self, asked: np.ndarray) -> np.ndarray:
        """Pairs of word numbers (asked, found) one edit apart whose first half, that of the asked word, is the same."""
        length, start = self.lengths[asked], self.starts[asked]
        low, high = np.zeros(len(asked), np.int64), np.full(len(asked), len(self.words))
        exact = np.arange(len(asked))  # searches without an error so far, all at the same character
        wrong = [np.empty(0, np.int64)] * 3  # those with one: search and interval
        found = []
        for at in range(int(length.max(initial=-1)) + 1):
            branch = exact[at >= length[exact] // 2]
            own = np.where(at < length[branch], self.letters[np.minimum(start[branch] + at, len(self.letters) - 1)], -1)
            added, changed = [wrong], []
            for letter in range(len(self.alphabet)):
                a, b = self.extend(letter, low[branch], high[branch])
                some = a < b
                added.append([branch[some], a[some], b[some]])
                some &= (own != letter) & (own >= 0)
                changed.append([branch[some], a[some], b[some]])
            wrong = [np.concatenate(c) for c in zip(*added)]
            done = length[wrong[0]] == at
            found.append(np.stack([wrong[0][done], self.whole[wrong[1][done]]]))
            q, a, b = (c[~done] for c in wrong)
            a, b = self.extend(self.letters[start[q] + at], a, b)
            left = branch[own >= 0]
            changed += [[q[a < b], a[a < b], b[a < b]], [left, low[left], high[left]]]
            wrong = [np.concatenate(c) for c in zip(*changed)]
            exact = exact[length[exact] > at]
            low[exact], high[exact] = self.extend(self.letters[start[exact] + at], low[exact], high[exact])
        query, hit = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
        return np.unique(np.stack([asked[query], hit])[:, hit >= 0], axis=1)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs word, near and near_n of words that one inserted, deleted or replaced character apart, in both directions.

    ``words`` has distinct words of two characters or more, and n.
    """
    blocks = max(1, 4 * words.count() // BLOCK_WORDS)
    # A word is asked for under its own half, and found under the halves of words one character shorter or longer too.
    sides = words.select("n", F.explode(F.array(F.struct(F.lit(False).alias("back"), F.col("word").alias("text")),
                                                F.struct(F.lit(True).alias("back"), F.reverse("word").alias("text")))).alias("side")).select("n", "side.*")
    size = F.length("text")
    halves = F.array_distinct(F.array(*(F.floor((size + d) / 2).cast("int") for d in (0, -1, 1))))
    dealt = sides.select("*", F.explode(halves).alias("half")).withColumn("asked", F.col("half") == F.floor(size / 2))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(F.expr("left(text, half)"), "half", "back"), F.lit(blocks))).drop("half")

    def search(table: pa.Table) -> pa.Table:
        parts = []
        for back in (False, True):
            own = table.filter(pc.equal(table["back"], back))
            counts = dict(zip(own["text"].to_pylist(), own["n"].to_pylist()))
            if not counts:
                continue
            index = WordIndex(list(counts))
            asked = set(own.filter(own["asked"])["text"].to_pylist())
            pairs = index.one_error(np.flatnonzero([w in asked for w in index.words])).tolist()
            turn = -1 if back else 1
            parts += [(index.words[a][::turn], index.words[b][::turn], counts[index.words[b]]) for a, b in zip(*pairs)]
        columns = zip(*parts) if parts else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], ["word", "near", "near_n"])

    return dealt.groupBy("block").applyInArrow(search, "word string, near string, near_n long").distinct()


def last_forms(links: DataFrame) -> DataFrame:
    """word and root for rows (word, form): where following the forms ends.

    Each round doubles how far a word looks. Forms are several times as frequent as their words, so few rounds do.
    """
    roots, left = stored(links.select("word", F.col("form").alias("root")), "word-roots"), 1
    while left:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        jumped = roots.join(further, "root", "left").select("word", F.coalesce("_further", "root").alias("root"), F.col("_further").isNotNull().alias("_moved"))
        jumped = stored(jumped, "word-roots")
        roots, left = jumped.drop("_moved"), jumped.where("_moved").count()
    return roots


def spelling_variants(words: DataFrame, min_ratio: int = MIN_RATIO) -> DataFrame:
    """``words`` (distinct word of two characters or more, n) plus form, root, n_near and form_n.

    n_near counts the words one edit away. form is the most frequent of them, the first in code-point order among equal
    ones, if it is at least ``min_ratio`` times as frequent as the word; else it is null. root is where the forms end,
    the word itself if it has none. An empty table gives an empty result.
    """
    words = stored(words, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    joined = words.join(near, "word", "left").withColumn("form_n", -F.col("best.n"))
    wins = F.col("form_n") >= min_ratio * F.col("n")
    formed = stored(joined.select("word", F.when(wins, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                  F.when(wins, F.col("form_n")).alias("form_n")), "word-forms")
    roots = last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
