"""The corpus operators against brute-force versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
import re
import time
import tracemalloc
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from aurum.llm import common, credentials, mixing, near_documents, near_vectors, packing, passages, quality_model, quality_rules, repeated_bytes, similar_lines
from aurum.llm.automata import Automaton
from aurum.llm.components import connected

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, size int, label string"
WORDS = [a + b for a in "ba ke mi no ru sta tre vlo".split() for b in "dan fir gol hum jet kip lor".split()]


def prose(random_, n: int) -> str:
    return " ".join(random_.choice(WORDS) + random_.choice(["", "", "", ",", ".\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: prose, equal and edited copies, and rows with null, empty, blank, accented or long texts."""
    r = random.Random(5)
    texts = [prose(r, r.randint(3, 160)) for _ in range(40)]
    texts += [texts[3], texts[3], texts[7] + " " + texts[8]]
    for i in range(12):
        words = texts[i + 10].split(" ")
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    texts += [None, "", " \n\t ", "éàü " * 60, "x" * 5000, "of " * 300, prose(r, 9000)]
    return [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", "clash", 1, "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df):
    return {r[0]: r for r in df.collect()}


def roots(links: set[tuple[int, int]], ids) -> dict[int, int]:
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for operator in (quality_rules.text_quality, mixing.mix_sizes, mixing.mix_texts, similar_lines.without_similar_lines, credentials.find_secrets,
                     repeated_bytes.remove_repeated_bytes, near_documents.near_documents, passages.remove_repeated_passages):
        assert operator(none).collect() == [], operator
    assert packing.pack_documents(none, packing.default_tokenizer()).collect() == []
    assert near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


def test_components(spark):
    r = random.Random(1)
    links = {(r.randrange(200), r.randrange(200)) for _ in range(150)}
    found = {x["node"]: x["component"] for x in connected(spark.createDataFrame(sorted(links), "a long, b long")).collect()}
    linked = {x for a, b in links if a != b for x in (a, b)}
    want = roots({p for p in links if p[0] != p[1]}, range(200))
    assert found == {x: want[x] for x in linked}


def test_near_vectors(spark):
    r = np.random.default_rng(3)
    base = r.normal(size=(30, 16))
    vectors = [(i, (base[i % 30] + r.normal(size=16) * 0.12 * (i // 30)).tolist(), i % 2) for i in range(120)]
    vectors += [(200, vectors[0][1], 0), (201, None, 0), (202, [0.0] * 16, 0), (203, [float("nan")] * 16, 0), (204, [None] * 16, 0), (205, vectors[0][1], None), (206, [], 1)]
    found = by_id(near_vectors.near_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")))
    good = {i: (np.array(v) / np.linalg.norm(v), l) for i, v, l in vectors if i <= 200}
    links = {(a, b) for a in good for b in good if a < b and good[a][1] == good[b][1] and good[a][0] @ good[b][0] >= 0.93}
    want = roots(links, [v[0] for v in vectors])
    for i in want:
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (sum(i in p for p in links), want[i], want[i] == i)


@pytest.mark.parametrize("codewords", [6, 11, 19, 32])
def test_near_vectors_share_a_filter_at_every_codebook_size(codewords):
    r, n = np.random.default_rng(codewords), 200
    one, two = np.linalg.qr(r.normal(size=(n, 64, 2)))[0].transpose(2, 0, 1)
    near = near_vectors.MIN_COSINE * one + np.sqrt(1 - near_vectors.MIN_COSINE ** 2) * two
    books = near_vectors.codebook(64, codewords)
    met = [not set(a.tolist()).isdisjoint(b.tolist()) for i in range(0, n, 10)
           for a, b in zip(near_vectors.decode(one[i:i + 10], books), near_vectors.decode(near[i:i + 10], books))]
    assert np.mean(met) >= 0.995


@pytest.mark.parametrize("dim,codewords", [(3, 6), (5, 7), (64, 11), (64, 19)])
def test_best_filters_against_all_products(dim, codewords):
    units = np.random.default_rng(dim).normal(size=(40, dim))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    books, total, at = near_vectors.codebook(dim, codewords), np.zeros((40, 1)), 0
    for book in books:
        total = (total[:, :, None] + (units[:, at:at + book.shape[1]] @ book.T)[:, None, :]).reshape(40, -1)
        at += book.shape[1]
    for products, found in zip(total, near_vectors.decode(units, books)):
        assert len(found) >= min(len(products), near_vectors.FILTERS_PER_CODEWORD * len(books[0]))
        assert sorted(products[found]) == pytest.approx(sorted(products)[-len(found):]) and (np.diff(found) > 0).all()


def test_memory_for_the_filters_of_a_large_table():
    units = np.random.default_rng(2).normal(size=(256, 64))
    books = near_vectors.codebook(64, 32)
    tracemalloc.start()
    near_vectors.decode(units / np.linalg.norm(units, axis=1, keepdims=True), books)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6


def test_near_documents(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    links = {(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    want, found = roots(links, sets), by_id(near_documents.near_documents(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(sets[i]), want[i]) for i in sets}


def check_repeated_bytes(docs, texts):
    """Compare with a plain search for strings seen before; ``texts`` are (doc_id, text) by doc_id."""
    found, seen = by_id(repeated_bytes.remove_repeated_bytes(docs)), set()
    for i, text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        kept = bytes(c for c, g in zip(data, gone) if not g)
        assert (found[i]["n_removed"], found[i]["kept_sha256"]) == (sum(gone), hashlib.sha256(kept).hexdigest()), i


def test_repeated_bytes(docs, rows, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "COMMON", 3)
    check_repeated_bytes(docs, [r[:2] for r in rows])


def test_repeated_bytes_around_a_common_passage(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "COMMON", 3)
    r = random.Random(8)
    passage = prose(r, 40)
    # Parts of one passage between few different neighbours, so that many strings reach over its ends by some bytes.
    texts = [(i, " ".join(r.choice("abc") * r.randint(1, 60) + passage[r.randint(0, 40):r.randint(90, 200)] + r.choice("xyz") * r.randint(1, 60) for _ in range(i % 3 + 1))) for i in range(150)]
    docs = spark.createDataFrame(texts + texts[::5], "doc_id long, text string")  # rows repeated whole count once
    check_repeated_bytes(docs.repartition(3), texts)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_lines(spark):
    r, lines = random.Random(8), []
    for _ in range(25):
        line = " ".join(r.choice(WORDS) for _ in range(r.randint(3, 7)))
        lines.append(line)
        for _ in range(3):
            copy = list(line)
            for _ in range(r.randint(0, 3)):
                at = r.randrange(len(copy))
                copy[at:at + r.randint(0, 1)] = r.choice(["", "q", "ü"])
            lines.append("".join(copy))
    r.shuffle(lines)
    texts = ["\n".join(lines[i:i + 5]) for i in range(0, 100, 5)]
    found = by_id(similar_lines.without_similar_lines(spark.createDataFrame([*enumerate(texts), (99, None)], "doc_id long, text string")))
    before: list[str] = []
    for i, text in enumerate(texts):
        kept = []
        for line in text.split("\n"):
            if line not in before and all(min(len(line), len(other)) < similar_lines.MIN_CHARS or edits(line, other) > similar_lines.EDITS for other in before):
                kept.append(line)
            before.append(line)
        assert found[i]["text"] == "\n".join(kept), i
    assert found[99]["text"] is None


@pytest.mark.parametrize("broadcast_rows", [0, 3])
def test_similar_lines_with_more_keys_than_can_be_broadcast(spark, monkeypatch, broadcast_rows):
    r = random.Random(9)
    lines = [" ".join(r.choice(WORDS) for _ in range(r.randint(4, 9))) for _ in range(60)]
    docs = spark.createDataFrame([(i, "\n".join(r.choice(lines) + r.choice(["", "x", "yz"]) for _ in range(6))) for i in range(40)], "doc_id long, text string")
    want = by_id(similar_lines.without_similar_lines(docs))
    monkeypatch.setattr(common, "BROADCAST_ROWS", broadcast_rows)
    assert by_id(similar_lines.without_similar_lines(docs)) == want


def test_lines_are_not_shuffled_for_every_key(spark, monkeypatch, capsys):
    texts = [(i, f"This line differs from the others only by its number {i}.") for i in range(50)]
    lines = similar_lines.text_lines(spark.createDataFrame(texts, "doc_id long, text string"))
    shared = lines.select(F.explode(similar_lines.segment_keys(F.col("line"))).alias("key")).distinct()
    monkeypatch.setattr(common, "BROADCAST_ROWS", shared.count() // 20)
    found = similar_lines.lines_under_keys(lines, shared)
    assert found.count() == 50
    found.explain()
    assert "SortMergeJoin" not in (plan := capsys.readouterr().out) and "BroadcastHashJoin" in plan


def test_stored_tables_leave_no_shuffle_files(spark):
    folders = [Path(d.getPath()) for d in spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]
    files = lambda: {p for d in folders for p in d.rglob("shuffle_*.data")}
    before = files()
    table, until = common.stored(spark.range(1000).repartition(3, "id"), "numbers"), time.time() + 20
    while files() - before and time.time() < until:
        time.sleep(0.1)
    assert not files() - before
    assert table.count() == 1000


def test_short_lines_go_only_if_equal(spark):
    rows = [(1, "Les.\n\nA line of more than twenty characters.\nYes"), (2, "Les.\n\nLes\nA line of more than twenty characters."), (3, "Yes\nLes.")]
    found = by_id(similar_lines.without_similar_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [(found[i]["text"], found[i]["_n_removed"]) for i in (1, 2, 3)] == [(rows[0][1], 0), ("\nLes", 2), ("", 2)]


def test_passages_are_cut_where_they_recur(spark):
    shared = "One long sentence that both of these documents hold in full."
    rows = [(1, f"Start here. {shared} End."), (2, f"Other start. {shared.upper()} Other end."), (3, None), (4, "")]
    found = by_id(passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), min_words=8))
    assert [found[i]["kept_text"] for i in (1, 2, 3, 4)] == [rows[0][1], "Other start. Other end.", None, ""]
    cut = found[2]["removed"][0]
    assert rows[1][1][cut["start"]:cut["stop"]].strip() == shared.upper()


def test_short_sentences_go_with_their_passage(spark):
    passage = "Not so. The first long sentence of this passage has more than eight words. He nodded.\nYes.\nThen the second long sentence of the passage follows here. The end."
    rows = [(1, f"Some words come first. {passage} Last words."), (2, f"Others start. {passage} Others end."), (3, "Yes.\nHe nodded. Bye."), (4, "Go on now. " * 9)]
    found = by_id(passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), min_words=8))
    assert [found[i]["kept_text"] for i in (1, 2, 3, 4)] == [rows[0][1], "Others start. Others end.", rows[2][1], "Go on now. Go on now. Go on now."]


def test_first_occurrences_stay_whole(spark):
    one, two, three = "The first one here.", " Now comes the second.", " Then follows the third."
    rows = [(1, one + two), (2, one + two + three), (3, two + three), (3, two + three)]
    found = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), min_words=8).collect()
    assert sorted((r["doc_id"], r["kept_text"]) for r in found) == [(1, one + two), (2, two + three), (3, ""), (3, "")]


@pytest.mark.parametrize("min_words,texts_at_once", [(1, 2000), (5, 7), (9, 1)])
def test_passages_against_brute_force(spark, monkeypatch, min_words, texts_at_once):
    monkeypatch.setattr(passages, "TEXTS_AT_ONCE", texts_at_once)
    r = random.Random(min_words)
    pool = [" ".join(r.choice(WORDS) for _ in range(r.randint(1, 7))) + "." for _ in range(40)]
    texts = [[r.choice(pool) for _ in range(r.randint(0, 12))] for _ in range(80)]
    for i in range(0, 80, 4):
        texts[i] += texts[(i * 7 + 1) % 80][2:]
    size, places = (lambda run: sum(len(s.split()) for s in run)), {}
    for d, text in enumerate(texts):
        for i in range(len(text)):
            for j in range(i + 1, len(text) + 1):
                if size(text[i:j]) >= min_words > min(size(text[i + 1:j]), size(text[i:j - 1])):
                    places.setdefault(tuple(text[i:j]), []).append((d, i, j))
    later = {(d, k) for own in places.values() for d, i, j in own[1:] for k in range(i, j)}
    first = {(d, k) for own in places.values() if len(own) > 1 for d, i, j in own[:1] for k in range(i, j)}
    rows = [(d, "".join(f"\n{s}" if (d + k) % 5 == 0 else f" {s}" for k, s in enumerate(text))) for d, text in enumerate(texts)]
    found = by_id(passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), min_words))
    for d, text in enumerate(texts):
        assert found[d]["kept_text"].split() == " ".join(s for k, s in enumerate(text) if (d, k) not in later - first).split(), d
    assert any(r["n_removed"] for r in found.values())


def test_word_ids_equal_the_tokenizer():
    from tokenizers import Tokenizer

    r, path = random.Random(6), packing.default_tokenizer()
    own, tokenizer = packing.word_ids(path), Tokenizer.from_file(path)
    parts = [*"aZ09 '.,-_\t\n\x1c\x85\xa0éÉßµª²¼×ÀŸΣςİı中😀\u0301\u3000\0<|>", "'s", "'LL", "<|endoftext|>", "the", "Über", "</w>"]
    texts = ["".join(r.choice(parts) for _ in range(r.randint(0, 25))) for _ in range(3000)]
    for text in [*texts, "a b" + "x" * 50_000 + "! c", "-=" * 20_000]:
        assert own.of_text(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text[:100]


def test_mix_meets_every_target(docs, rows):
    found = mixing.mix_sizes(docs).collect()
    total = sum(r["size"] for r in found)
    sources = {i: r[3] for i, r in enumerate(rows)}
    weights, taken = dict(zip(["s0", "s1", "s2", None], (3, 1, 2, 3))), dict.fromkeys(weights_keys := ["s0", "s1", "s2", None], 0)
    sizes, targets = dict.fromkeys(weights_keys, 0), {}
    for r in found:
        source = sources[r["doc_id"]]
        sizes[source] += r["size"]
        taken[source] += r["taken"]
        targets[source] = r["target"]
        assert r["size"] == len((rows[r["doc_id"]][1] or "").encode().split()) and r["taken"] <= 2 * r["size"]
    want, free, left = {}, set(weights), 1.5 * total
    while free:
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 2 * sizes[s]}
        want |= {s: 2.0 * sizes[s] for s in over} if over else share
        left -= sum(2 * sizes[s] for s in over)
        free = free - over if over else set()
    assert targets == pytest.approx(want)
    assert all(abs(taken[s] - targets[s]) <= 1 for s in targets)
    mixed = mixing.mix_texts(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r["text"] or "").encode().split()) for r in mixed.collect()) == sum(taken.values())


def test_mix_takes_a_source_whole_if_its_target_rounds_to_that(spark):
    rows = [(i, "word " * n, source) for i, (source, n) in enumerate([("a", 12), ("a", 8), ("b", 15), ("b", 5), ("c", 26)])]
    found = by_id(mixing.mix_sizes(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert found[2]["target"] == pytest.approx(59 / 3)
    assert [found[i]["taken"] for i in (2, 3)] == [15, 5]


def test_packing_round_trip(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    pieces = packing.pack_documents(docs, packing.default_tokenizer()).collect()
    for i, text, *_ in rows:
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["piece"])
        assert [x for p in own for x in p["ids"]] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    ends: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(ends.values()) <= 2048 and len(ends) <= sum(p["length"] for p in pieces) // 2048 + 2


def test_secrets(spark):
    # All credentials here are made up for the test.
    texts = ['é password=abc123 x', 'API_KEY: "Zz9_k-3" token=abc', "AKIA" + "Q" * 16 + " " + "deadbeef" * 3, None, "plain words only"]
    found = by_id(credentials.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i]["spans"] for i in range(5)] == ["assign:2:17", "assign:0:17", "access:0:20,hex:21:45", "", ""]
    assert found[3]["base_sha256"] == hashlib.sha256(b"").hexdigest()


def test_a_learned_format_gives_secrets_away(spark):
    # All credentials here are made up for the test. No keyword stands before the last two, of which one has letters only.
    r = random.Random(9)
    key = lambda letters, n: "".join(r.choice(letters) for _ in range(n))
    rows = [(i, f"{prose(r, 40)} {'secret' if i % 2 else 'token'}: zq_{key('GHJKLMNP', 12) if i % 2 else key('0123456789', 6)} {prose(r, 40)}") for i in range(200)]
    rows += [(900, f"é here zq_{key('GHJKLMNP', 12)} lies"), (901, "it is zq_204060"), (902, prose(r, 300)), (902, None)]
    found = credentials.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((x["doc_id"], x["spans"]) for x in found if x["doc_id"] >= 900) == [(900, "format:7:22"), (901, "format:6:15"), (902, ""), (902, "")]
    assert all(x["n_assign"] == 1 and x["spans"].count(":") == 2 for x in found if x["doc_id"] < 200)


def test_known_secrets_against_plain_patterns():
    # All credentials here are made up for the test.
    r = random.Random(12)
    parts = ["password", "Token", "api_key", "APIKEY", "=", ": ", '"', " ", "é", "abc12", "x-9", "AKIA", "QWERTY0123456789", "deadbeef", "0123456789abcdef", "\n"]
    patterns = {"assign": r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                "access": "(AKIA[A-Z0-9]+)", "hex": "([0-9a-f]+)"}
    least, none = {"assign": 6, "access": 20, "hex": 24}, credentials.Formats({})
    for _ in range(3000):
        text = "".join(r.choice(parts) for _ in range(r.randint(0, 20)))
        want = [(kind, *m.span()) for kind, p in patterns.items() for m in re.finditer(p, text) if len(m[1]) >= least[kind]]
        assert credentials.secrets_of(text.encode(), none) == sorted(want, key=lambda s: (s[1], list(patterns).index(s[0]))), text


def test_a_long_text_full_of_secrets_takes_linear_time():
    text = ("é token=abc123 " + "0a" * 15 + " ") * 25_000
    start = time.process_time()
    assert len(credentials.secrets_of(text.encode(), credentials.Formats({"assign": ["abc123"], "other": ["plain"]}))) == 50_000
    assert time.process_time() - start < 5


def test_automaton_learns_a_format():
    r = random.Random(2)
    made_up = ["key-" + "".join(r.choice("0123456789") for _ in range(12)) for _ in range(300)]
    learned = Automaton(made_up)
    assert len(learned.steps) < 60
    assert learned.bits("key-999888777666") > learned.bits("kez.99988877766a") + 10


def test_quality_keeps_prose(docs, rows):
    found = by_id(quality_rules.text_quality(docs))
    assert not any(found[i]["kept"] for i, r in enumerate(rows) if r[1] in (None, "", " \n\t ", "of " * 300))
    assert all(found[i]["kept"] for i in range(40) if found[i]["n_words"] >= 50)
    assert quality_rules.keep_good_texts(docs).count() == sum(r["kept"] for r in found.values())


def test_classifier_on_unseen_texts(spark):
    r = random.Random(4)
    rows = [(i, prose(r, 80) if i % 2 else " ".join(w + "%%%" for w in prose(r, 80).split()), i % 2) for i in range(300)]
    docs = spark.createDataFrame([*rows, (999, None, 0)], "doc_id long, text string, quality int")
    weights = quality_model.train(docs, docs.where("doc_id < 200"))
    scores = by_id(quality_model.score_texts(docs, weights))
    assert np.mean([scores[i]["predicted"] == label for i, _, label in rows[200:]]) > 0.95
    assert 0 <= scores[999]["score"] <= 1
