"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction put together from one codeword for each part of the space. Every vector is decoded to all
filters that it exceeds a threshold on, and to its few best ones. Vectors that share a filter are compared exactly.
"""

from __future__ import annotations

from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from aurum.llm.common import map_batches, read_corpus, small, stored
from aurum.llm.components import connected, forest

MIN_COSINE = 0.93
#: The space is cut into so many parts. A vector exceeds the threshold of about so many filters.
PARTS, USUAL_FILTERS = 4, 24
#: A vector gets at least so many filters for each codeword of a part. The more filters there are, the fewer of its best
#: ones a vector shares with a near one, so a fixed number would lose more links the larger the table is.
FILTERS_PER_CODEWORD = 4
#: Vectors of one label that share a filter are compared in blocks of so many.
BLOCK = 512


@lru_cache
def codebook(dim: int, codewords: int) -> list[np.ndarray]:
    """For each part of the space, orthogonal random codewords (as far as there are dimensions) of equal length."""
    random, books = np.random.default_rng(dim), []
    for part in np.array_split(np.arange(dim), min(PARTS, dim)):
        rows = [np.linalg.qr(random.normal(size=(len(part), len(part))))[0] for _ in range(-(-codewords // len(part)))]
        books.append(np.concatenate(rows)[:codewords] * np.sqrt(len(part) / dim))
    return books


def decode(units: np.ndarray, books: list[np.ndarray]) -> list[np.ndarray]:
    """The filters of each unit vector, sorted: those above the threshold, and at least ``FILTERS_PER_CODEWORD`` for each codeword.

    A filter's product with a vector is that of its first parts plus that of its last parts. With both sorted, the best
    filters lie among few sums, so memory does not grow with the number of filters.
    """
    halves, at = [], 0
    for some in (books[:-(-len(books) // 2)], books[-(-len(books) // 2):]):
        total = np.zeros((len(units), 1))
        for book in some:
            part = units[:, at:at + book.shape[1]] @ book.T
            total = (total[:, :, None] + part[:, None, :]).reshape(len(units), -1)
            at += book.shape[1]
        halves.append(total)
    orders = [np.argsort(-half, axis=1) for half in halves]
    one, two = (np.take_along_axis(half, order, axis=1) for half, order in zip(halves, orders))
    filters = one.shape[1] * two.shape[1]
    least = min(FILTERS_PER_CODEWORD * len(books[0]), filters)
    # The sum of places i and j (from 1) has i * j - 1 others that are no smaller.
    i, j = np.nonzero(np.outer(np.arange(1, min(least, one.shape[1]) + 1), np.arange(1, min(least, two.shape[1]) + 1)) <= least)
    enough = np.partition(one[:, i] + two[:, j], -least, axis=1)[:, -least]
    # Products of a unit vector with random directions are nearly normal, so the threshold follows from the number of filters.
    usual = NormalDist().inv_cdf(1 - min(0.5, USUAL_FILTERS / filters)) / np.sqrt(units.shape[1])
    found = []
    for a, b, first, last, low in zip(one, two, *orders, np.minimum(usual, enough)):
        i, j = np.nonzero(a[a + b[0] >= low][:, None] + b[a[0] + b >= low] >= low)
        found.append(np.sort(first[i] * two.shape[1] + last[j]).astype(np.int32))
    return found


def distinct_vectors(vectors: DataFrame, kind: type) -> DataFrame:
    """A row per usable vector: vec_id, label, the components as bytes of the number type ``kind``, and a digest of them."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, labels, data, digests = [], [], [], []
        for vec_id, vector, label in zip(*(c.to_pylist() for c in batch.columns)):
            if vector and None not in vector:
                x = np.array(vector, dtype=np.float64)
                if np.isfinite(x).all() and x.any():
                    ids.append(vec_id)
                    labels.append(label)
                    data.append(x.astype(kind).tobytes())
                    digests.append(xxhash.xxh3_128_digest(data[-1]))
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(labels, pa.string()), pa.array(data, pa.binary()), pa.array(digests, pa.binary())], ["vec_id", "label", "vector", "digest"])

    usable = vectors.where("vec_id is not null and label is not null").select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.col("label").cast("string"))
    return stored(map_batches(usable, run, "vec_id long, label string, vector binary, digest binary"), "vectors")


def compare(table: pa.Table, kind: type) -> pa.Table:
    """Links between the vectors of one cell: for each vector its number of linked vectors and a vector it reaches.

    A pair counts where the two share their first filter, so it counts once; ``earlier`` has those before the cell's. Rows of different blocks are compared
    across the blocks only; each block is compared with itself in a cell of its own.
    """
    ids, copies, blocks = (table[c].to_numpy() for c in ("id", "copies", "block"))
    vectors = np.frombuffer(b"".join(table["vector"].to_pylist()), dtype=kind).reshape(len(ids), -1).astype(np.float64)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    one, two = table["one"][0].as_py(), table["two"][0].as_py()
    a, b = np.flatnonzero(blocks == one), np.flatnonzero(blocks == two)
    near = units[a] @ units[b].T >= MIN_COSINE
    if one == two:
        near = np.triu(near, 1)
    i, j = np.nonzero(near)
    i, j = a[i], b[j]
    earlier = [set(np.frombuffer(x, dtype=np.int32).tolist()) for x in table["earlier"].to_pylist()]
    new = np.fromiter((earlier[x].isdisjoint(earlier[y]) for x, y in zip(i, j)), dtype=bool, count=len(i))
    i, j = i[new], j[new]
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    roots = forest(zip(ids[i].tolist(), ids[j].tolist()))
    some = links > 0
    return pa.table({"id": ids[some], "links": links[some].astype(np.int64), "reaches": pa.array([roots[x] for x in ids[some].tolist()], pa.int64())})


def near_vectors(vectors: DataFrame) -> DataFrame:
    """Links of every row of ``vectors`` (vec_id, embedding, label; other columns are ignored) with the same label.

    Returns vec_id, n_links, component_id and kept. Vectors that are null, empty or zero, or hold null or non-finite
    components, and those without a label, link with nothing. Vectors of different length do not link. Equal vectors are compared once. An
    empty table gives an empty result. A row without vec_id links with nothing and is its own, unnamed component.
    """
    kind = np.float32 if vectors.schema["embedding"].dataType == ArrayType(FloatType()) else np.float64
    usable = distinct_vectors(vectors, kind)
    classes = stored(usable.groupBy("label", "digest").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")), "vector-classes")
    n = max(1, classes.count())
    codewords = int(min(32, max(6, np.ceil((n / 2000) ** (1 / PARTS) * 4))))  # more filters for more vectors: they stay about equally full

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        data = batch.column(2).to_pylist()
        filters: list[np.ndarray] = [np.empty(0, np.int32)] * len(data)
        for size in set(map(len, data)):
            own = [i for i, x in enumerate(data) if len(x) == size]
            x = np.frombuffer(b"".join(data[i] for i in own), dtype=kind).reshape(len(own), -1).astype(np.float64)
            for i, found in zip(own, decode(x / np.linalg.norm(x, axis=1, keepdims=True), codebook(x.shape[1], codewords))):
                filters[i] = found
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(filters, pa.list_(pa.int32())), pa.array([f.tobytes() for f in filters], pa.binary())],
                                          ["id", "copies", "vector", "label", "places", "filters"])

    # One row per vector leaves Python; Spark repeats it for each of its filters.
    caps = stored(map_batches(classes.select("id", "copies", "vector", "label"), run, "id long, copies long, vector binary, label string, places array<int>, filters binary", 256), "vector-filters")
    caps = caps.withColumn("size", F.octet_length("vector"))
    key = ["label", "size", "filter"]
    full = stored(caps.select("label", "size", F.explode("places").alias("filter")).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(f"n > {BLOCK}"), "full-filters")
    places = caps.select("id", "copies", "vector", "label", "size", "filters", F.posexplode("places").alias("before", "filter"))
    blocks = places.join(small(full), key, "left").withColumn("blocks", F.expr(f"coalesce(cast(ceil(n / {BLOCK}) as int), 1)")).withColumn("block", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))
    blocks = blocks.withColumn("earlier", F.expr("substring(filters, 1, 4 * before)")).drop("filters", "before", "n")
    cells = blocks.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).withColumn("one", F.least("block", "other")).withColumn("two", F.greatest("block", "other")).drop("other", "blocks")
    found = stored(cells.groupBy(*key, "one", "two").applyInArrow(lambda table: compare(table, kind), "id long, links long, reaches long"), "vector-links")
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected(found.select(F.col("id").alias("a"), F.col("reaches").alias("b")))
    results = (classes.select("label", "digest", "id", "copies").join(totals, "id", "left").join(components, F.expr("id = node"), "left")
               .select("label", "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    each = usable.select(F.col("vec_id").alias("_id"), "label", "digest").join(results, ["label", "digest"]).groupBy("_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    rows = vectors.select(F.col("vec_id").cast("long")).join(each, F.expr("vec_id = _id"), "left")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every embedding with those of the same label."""
    return near_vectors(read_corpus(spark, root, "embeddings"))
