"""Finding secrets in texts: known patterns, and strings that look like the secrets these patterns found.

The values that the patterns find serve as labelled examples. From them, and from all other strings, automata are
inferred; every other string is a secret too if a credential format explains it much better than the
formats of ordinary strings do.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from heapq import nsmallest

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm.automata import KINDS as CHARACTER_KINDS
from aurum.llm.automata import Automaton
from aurum.llm.common import map_batches, read_corpus, stored, utf8

KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
HEX = re.compile(rb"[0-9a-f]{24,}")
MIN_VALUE = 6
#: Whatever could be the value of a credential.
CANDIDATE = re.compile(rb"[A-Za-z0-9+/_.=-]{%d,}" % MIN_VALUE)
KINDS = ("assign", "access", "hex", "format")

#: At most so many distinct examples of each kind train an automaton, none longer than so many characters.
EXAMPLES, EXAMPLE_CHARS = 4000, 256
#: A format must be likelier than any ordinary one by so many bits, since few strings are secrets, and by so many more
#: for each character.
PRIOR_BITS, MARGIN_BITS = 10.0, 0.5
#: Verdicts that a worker remembers, by the kinds of characters in a string.
REMEMBERED = 100_000
#: Strings with equal kinds of characters have equal likelihoods.
SHAPES = bytes(ord(chr(b).translate(CHARACTER_KINDS)) for b in range(256))
TEXTS_AT_ONCE = 1000


def known_secrets(text: bytes) -> list[tuple[str, int, int, bytes]]:
    """The secrets that a pattern finds, as (kind, start, end, value) in bytes of ``text``."""
    found, low = [], text.lower()
    if any(k in low for k in KEYWORDS):
        found += [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    if b"AKIA" in text:
        found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]


def without_known(text: bytes, known: list[tuple]) -> bytes:
    """``text`` with spaces in place of the known secrets."""
    if not known:
        return text
    left = bytearray(text)
    for _, start, stop, _ in known:
        left[start:stop] = b" " * (stop - start)
    return bytes(left)


def examples(docs: DataFrame) -> DataFrame:
    """Distinct values of each kind, and other strings as kind "other", by the smallest hashes: kind, value, hash.

    Every task keeps the ``EXAMPLES`` smallest of each kind, so those of the whole corpus are among the result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[str, set[bytes]] = {kind: set() for kind in (*KINDS[:3], "other")}
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                for text in utf8(batch.column(0).slice(at, TEXTS_AT_ONCE)):
                    known = known_secrets(text)
                    for kind, _, _, value in known:
                        kept[kind].add(value)
                    kept["other"].update(CANDIDATE.findall(without_known(text, known)))
                for kind, values in kept.items():
                    kept[kind] = set(nsmallest(EXAMPLES, (v for v in values if len(v) <= EXAMPLE_CHARS), key=xxhash.xxh64_intdigest))
        rows = [(kind, value.decode(), xxhash.xxh64_intdigest(value) >> 1) for kind, values in kept.items() for value in values]
        if rows:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows))], ["kind", "value", "hash"])

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "kind string, value string, hash long")


class Formats:
    """Automata of the known credential formats and of ordinary strings, which judge a string by its likelihood."""

    def __init__(self, found: dict[str, list[str]]):
        automata = {kind: Automaton(values) for kind, values in found.items() if values}
        self.ordinary = automata.pop("other", None)
        self.secret = list(automata.values())
        self.verdicts: dict[bytes, bool] = {}

    def is_secret(self, value: bytes) -> bool:
        if not self.ordinary or not self.secret:
            return False
        shape = value.translate(SHAPES)
        if shape not in self.verdicts:
            if len(self.verdicts) >= REMEMBERED:
                self.verdicts.clear()
            text = value.decode()
            gain = max(a.bits(text) for a in self.secret) - self.ordinary.bits(text)
            self.verdicts[shape] = gain > PRIOR_BITS + MARGIN_BITS * len(text)
        return self.verdicts[shape]


def credential_formats(docs: DataFrame) -> Formats:
    drawn = stored(examples(docs), "secret-examples")
    return Formats({kind: [r["value"] for r in drawn.where(F.col("kind") == kind).distinct().orderBy("hash", "value").limit(EXAMPLES).collect()]
                    for kind in (*KINDS[:3], "other")})


def secrets_of(text: bytes, formats: Formats) -> list[tuple[str, int, int]]:
    """All secrets of a text in order, as (kind, start, end) in code points."""
    known = known_secrets(text)
    rest = without_known(text, known)
    likely = {value for value in set(CANDIDATE.findall(rest)) if formats.is_secret(value)}
    found = [s[:3] for s in known]
    if likely:
        found += [("format", *m.span()) for m in CANDIDATE.finditer(rest) if m[0] in likely]
    found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    if found and not text.isascii():
        points, last, n = {}, 0, 0
        for at in sorted({at for _, *span in found for at in span}):
            n += len(text[last:at].decode())
            points[at], last = n, at
        found = [(kind, points[start], points[stop]) for kind, start, stop in found]
    return found


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every row of ``docs`` (doc_id, text; other columns are ignored).

    Adds counts of the known kinds, the SHA-256 of their spans, and all spans with those of kind "format" that only
    their likelihood gave away. A null text counts as empty. Repeated rows give equal results, an empty table none.
    """
    formats = docs.sparkSession.sparkContext.broadcast(credential_formats(docs))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text in utf8(batch.column(1)):
            found = secrets_of(text, formats.value)
            kinds, spans = [s[0] for s in found], ["%s:%d:%d" % s for s in found]
            base = ",".join(span for kind, span in zip(kinds, spans) if kind != "format")
            rows.append((*(kinds.count(k) for k in KINDS[:3]), hashlib.sha256(base.encode()).hexdigest(), ",".join(spans)))
        types = [pa.int64()] * 3 + [pa.string()] * 2
        return pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                                          ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(texts, run, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string", TEXTS_AT_ONCE)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials found in every document, by pattern and by likeness to known formats."""
    return find_secrets(read_corpus(spark, root, "documents"))
