"""Balanced packing: exact round trips of token ids, full sequences, and costs."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from aurum.llm import balanced_packing as packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
SCHEMA = "doc_id long, text string, length string, ids int"


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(TOKENIZER)


def test_ids_equal_the_tokenizers(tokenizer):
    r = random.Random(2)
    letters = [*"ab1 \n\t é　'’.<|>sS🙂\x1c\x85н́½²", "<|endoftext|>", "  ", "'ll"]
    pairs = packing.byte_pairs(TOKENIZER)
    texts = ["".join(r.choice(letters) for _ in range(r.randint(0, 30))) for _ in range(3000)]
    texts += [a + " \n" * 4000 + b for a in ("", "a", " a") for b in ("", "b", "\x1cb")]
    for text in texts:
        assert pairs.of_text(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text[:50]
    assert len(pairs.of_text(" " * 1_000_000 + "x" * 1_000_000)) > 1_000_000


def test_every_id_is_packed_once(spark, tokenizer):
    r = random.Random(3)
    texts = ["".join(r.choice("lorem ipsum dolor sit. ") for _ in range(r.randint(1, 400))) for _ in range(80)]
    texts += [texts[0], None, "", " \n", "word " * 30000]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    docs = docs.unionByName(docs.where("doc_id = 5"))  # a row repeated whole
    rows = packing.pack_balanced(docs, TOKENIZER, size=64).collect()
    by_doc, by_sequence = {}, {}
    for row in rows:
        assert len(row["ids"]) == row["length"] and zlib.crc32(np.array(row["ids"], "<u4").tobytes()) == row["ids_crc32"]
        by_doc.setdefault(row["doc_id"], []).append(row)
        by_sequence.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for i, text in enumerate(texts):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = sorted(by_doc[i], key=lambda p: p["start"])
        assert {p["doc_tokens"] for p in pieces} == {len(want)}
        if i != 5:
            assert [t for p in pieces for t in p["ids"]] == want
        else:
            assert sum(p["length"] for p in pieces) == 2 * len(want)
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end == 64 or end & (end - 1) == 0
    assert packing.pack_balanced(docs.limit(0), TOKENIZER).collect() == []


def one_by_one(lengths: list[int], size: int, linear: int) -> list[int]:
    """Costs of the sequences when each piece in turn goes to the cheapest sequence with room; all pieces must fit."""
    cost, free = [0] * (sum(lengths) // size), [size] * (sum(lengths) // size)
    for length in sorted(lengths, reverse=True):
        at = min((i for i, f in enumerate(free) if f >= length), key=lambda i: cost[i])
        cost[at] += length * (linear + length)
        free[at] -= length
    return sorted(cost)


def test_plan_balances_as_one_by_one():
    lengths = [60, 4] * 9 + [40, 24] * 5 + [33, 31] * 7 + [64] * 3
    plan = packing.balanced_plan({n: lengths.count(n) for n in set(lengths)}, 64, 10)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    length = np.array(sorted(lengths))
    rank = np.array([i - length.tolist().index(n) for i, n in enumerate(length.tolist())])
    cost: dict[int, int] = {}
    for _, _, put, sequence, _ in packing.places(plan, length, rank):
        for n, s in zip(put.tolist(), sequence.tolist()):
            cost[s] = cost.get(s, 0) + n * (10 + n)
    assert sorted(cost.values()) == one_by_one(lengths, 64, 10)
