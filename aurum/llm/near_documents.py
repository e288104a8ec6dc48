"""Near-duplicate documents by MinHash with tensored banding.

Only a few collections of MinHash values are computed for a text; every pair of collections forms the key of one
table. Texts that meet in a table are candidates. A table's candidates are first compared with their smallest member
alone. Only texts that this leaves in different components are compared with each other, in blocks. All comparisons
are made on the full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm.common import map_batches, read_corpus, small, stored, utf8
from aurum.llm.components import connected, forest
from aurum.llm.shingles import shingle_set, table_keys

#: Texts are linked from this share of common shingles, in percent.
MIN_SIMILARITY = 75
#: Texts compared at once, and shingles that one step of the comparison looks at.
BLOCK, WIDTH = 384, 4096


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, the digest of the shingle set, and its table keys (none for an empty set)."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingle_set(text) for text in utf8(batch.column(1))]
        keys = [table_keys(s) if len(s) else np.empty(0, np.int64) for s in sets]
        ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys)))], ["doc_id", "n_shingles", "digest", "keys"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run, "doc_id long, n_shingles long, digest binary, keys array<long>")


def overlaps(asked: list[np.ndarray], sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of each set in ``asked`` with each in ``sets``."""
    common = np.zeros((len(asked), len(sets)), dtype=np.float32)
    words, at = np.unique(np.concatenate(asked), return_inverse=True)
    row = np.repeat(np.arange(len(asked)), list(map(len, asked)))
    everything, column = np.concatenate(sets), np.repeat(np.arange(len(sets)), list(map(len, sets)))
    found = np.minimum(np.searchsorted(words, everything), len(words) - 1)
    hit = words[found] == everything
    found, column = found[hit], column[hit]
    for low in range(0, len(words), WIDTH):
        a, b = np.zeros((len(asked), WIDTH), np.float32), np.zeros((len(sets), WIDTH), np.float32)
        own, other = (at >= low) & (at < low + WIDTH), (found >= low) & (found < low + WIDTH)
        a[row[own], at[own] - low] = 1
        b[column[other], found[other] - low] = 1
        common += a @ b.T
    return common.astype(np.int64)


def compare(table: pa.Table) -> pa.Table:
    """Links of the asking texts of a cell with all its texts."""
    ids, asks = table["doc_id"].to_numpy(), np.asarray(table["asks"].to_pylist(), dtype=bool)
    sets = [np.frombuffer(s, dtype=np.uint64) for s in table["shingles"].to_pylist()]
    sizes = np.array(list(map(len, sets)))
    asking = np.flatnonzero(asks)
    if not len(asking):
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    common = overlaps([sets[i] for i in asking], sets)
    i, j = np.nonzero(100 * common >= MIN_SIMILARITY * (sizes[asking][:, None] + sizes[None, :] - common))
    roots = forest(zip(ids[asking[i]].tolist(), ids[j].tolist()))
    found = [(x, r) for x, r in roots.items() if x != r]
    return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([r for _, r in found], pa.int64())})


def links_in_cells(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Links within cells. ``members`` has doc_id and its cells: (center, one, two, asks)."""
    lists = small(members.groupBy("doc_id").agg(F.collect_list(F.struct("center", "one", "two", "asks")).alias("cells")).withColumnRenamed("doc_id", "_id"), members.count())

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        cells = batch.column(2)
        owner = pc.list_parent_indices(cells)
        sets = pa.array([shingle_set(text).tobytes() for text in utf8(batch.column(1))], pa.binary())
        return pa.RecordBatch.from_arrays([batch.column(0).take(owner), sets.take(owner), *cells.flatten().flatten()], ["doc_id", "shingles", "center", "one", "two", "asks"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(lists, F.expr("doc_id = _id")).select("doc_id", "text", "cells")
    rows = map_batches(texts, run, "doc_id long, shingles binary, center long, one int, two int, asks boolean")
    return stored(rows.groupBy("center", "one", "two").applyInArrow(compare, "a long, b long"), "document-links")


def stars(classes: DataFrame) -> DataFrame:
    """(center, doc_id): every text with the smallest text that it meets, for each table in which it meets one."""
    keys = classes.select("doc_id", F.explode("keys").alias("key"))
    shared = stored(keys.groupBy("key").agg(F.min("doc_id").alias("center"), F.max("doc_id").alias("last")).where("center != last").drop("last"), "shared-keys")
    return stored(keys.join(small(shared), "key").where("doc_id != center").select("center", "doc_id").distinct(), "document-stars")


def near_documents(docs: DataFrame) -> DataFrame:
    """Size of the shingle set and component of every row of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and kept. Texts with equal sets
    are compared once. Null, empty and blank texts link with nothing, and so do rows without doc_id. An empty table gives
    an empty result. Rows with one doc_id belong together.
    """
    signed = stored(signatures(docs), "document-signatures")
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    classes = stored(usable.groupBy("digest").agg(F.min("doc_id").alias("doc_id")), "shingle-sets")  # stored, so that the joins can split a frequent set
    heads = stored(usable.join(classes, ["digest", "doc_id"]).select("doc_id", "keys"), "document-classes")
    star = stars(heads)

    # First every text with its centers: a cell has one asking text.
    count = star.groupBy("center").agg(F.count(F.lit(1)).alias("n"))
    chunk = F.expr(f"cast(pmod(xxhash64(doc_id), ceil(n / {BLOCK})) as int)")
    dealt = star.join(small(count), "center")
    members = dealt.select("doc_id", "center", chunk.alias("one"), F.lit(0).alias("two"), F.lit(False).alias("asks"))
    asking = count.select(F.col("center").alias("doc_id"), "center", F.explode(F.expr(f"sequence(0, cast(ceil(n / {BLOCK}) as int) - 1)")).alias("one"), F.lit(0).alias("two"), F.lit(True).alias("asks"))
    links = links_in_cells(docs, stored(members.unionByName(asking), "document-cells"))

    # Then, around each center, the texts outside its main component with all others.
    parts = connected(links.unionByName(usable.join(classes.withColumnRenamed("doc_id", "a"), "digest").where("a != doc_id").select("a", F.col("doc_id").alias("b"))))
    parts = stored(parts, "document-components")
    rest = links_in_cells(docs, unsettled(star, parts))
    if rest.isEmpty():
        final = parts
    else:
        final = connected(rest.unionByName(parts.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    rows = signed.select("doc_id", "n_shingles").join(final, F.expr("doc_id = node"), "left")
    component = F.coalesce("component", "doc_id")
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def unsettled(star: DataFrame, parts: DataFrame) -> DataFrame:
    """Cells for the pairs around each center that are in different components and have not met around a smaller one.

    A text's home is its smallest center. Texts of one home meet there. Elsewhere it is enough to ask for those whose
    home is not the commonest; at home, for those outside the commonest component.
    """
    around = star.unionByName(star.select("center", F.col("center").alias("doc_id")).distinct())
    homes = around.groupBy("doc_id").agg(F.min("center").alias("home"))
    known = around.join(homes, "doc_id").join(parts, F.expr("doc_id = node"), "left").select("center", "doc_id", "home", F.coalesce("component", "doc_id").alias("part"))
    known = stored(known, "document-stars")
    most = known.groupBy("center").agg(F.count(F.lit(1)).alias("n"), F.mode("home", True).alias("main_home"), F.mode("part", True).alias("main_part"), F.min("part").alias("low"), F.max("part").alias("high"))
    most = small(stored(most.where("low != high").drop("low", "high"), "document-centers"))
    asks = F.expr("if(main_home != center, home != main_home, part != main_part)")
    open_ = known.join(most, "center").withColumn("asks", asks)
    block = F.expr(f"cast(pmod(xxhash64(doc_id), ceil(n / {BLOCK})) as int)")
    open_ = stored(open_.select("center", "doc_id", "asks", block.alias("block"), F.expr(f"cast(ceil(n / {BLOCK}) as int)").alias("blocks")), "document-cells")
    # A cell holds the asking texts of block one and all texts of block two.
    asked = open_.where("asks").select("center", F.col("block").alias("one")).distinct()
    others = open_.join(small(asked), "center").select("doc_id", "center", "one", F.col("block").alias("two"), (F.col("asks") & (F.col("one") == F.col("block"))).alias("asks"))
    askers = open_.where("asks and blocks > 1").withColumn("two", F.explode(F.expr("filter(sequence(0, blocks - 1), b -> b != block)"))).select("doc_id", "center", F.col("block").alias("one"), "two", "asks")
    return stored(others.unionByName(askers), "document-cells")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-equal texts that each document belongs to."""
    return near_documents(read_corpus(spark, root, "documents"))
