"""Spelling variants against a comparison of all pairs of words, on small made-up words."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from aurum.llm import spelling


def one_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if a == b or len(b) > len(a) + 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def some_words(letters: str, n: int, seed: int) -> list[str]:
    r = random.Random(seed)
    return sorted({"".join(r.choice(letters) for _ in range(r.randint(2, 9))) for _ in range(n)})


@pytest.mark.parametrize("letters", ["ab", "abcdé", "aß÷z"])
def test_index_finds_all_words_one_apart(letters):
    words, found = some_words(letters, 150, 1), set()
    for turn in (1, -1):
        index = spelling.WordIndex([w[::turn] for w in words])
        found |= {(index.words[a][::turn], index.words[b][::turn]) for a, b in zip(*index.one_error(np.arange(len(words))).tolist())}
    assert found == {(a, b) for a in words for b in words if one_apart(a, b)}


def test_variants_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 50)  # many blocks also for few words
    r = random.Random(2)
    counts = {w: int(5 * 3 ** r.uniform(0, 6)) for w in some_words("abc", 250, 3)}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {r["word"]: tuple(r) for r in found.collect()} == {w: (w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert max(Counter(root(w) for w in counts).values()) > 2
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_words_of_odd_texts(spark):
    texts = [None, "", "Straße STRASSE straße", "été-ÉTÉ", "letters1letters", "x" * 100000, "Straße"]
    rows = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    found = {r["word"]: r["n"] for r in spelling.word_counts(rows, 6, 1).collect()}
    assert found == {"straße": 3, "strasse": 1, "letters": 2, "x" * 100000: 1}
