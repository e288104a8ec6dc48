"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and is written to the shared scratch folder before the
next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm.common import WORD, read_corpus, small, stored
from aurum.llm.mixing import mix_texts
from aurum.llm.near_documents import near_documents
from aurum.llm.packing import default_tokenizer, pack_documents
from aurum.llm.quality_rules import keep_good_texts
from aurum.llm.similar_lines import without_similar_lines


TEXTS_AT_ONCE = 1000


def bound_batches(spark: SparkSession) -> None:
    """Give Python workers at most ``TEXTS_AT_ONCE`` rows in one batch from here on, which bounds their memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail the quality rules."""
    bound_batches(spark)
    return keep_good_texts(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that occur earlier, and drop the documents that have no words left after that."""
    left = without_similar_lines(docs)
    return left.where(F.expr("_n_removed = 0") | F.col("text").rlike(WORD)).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-equal texts, the one with the smallest doc_id."""
    bound_batches(spark)
    copies = stored(near_documents(docs).where("not kept").select("doc_id").distinct(), "document-copies")
    return docs.join(small(copies), "doc_id", "left_anti").select(docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share of words."""
    return mix_texts(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    bound_batches(spark)
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed training sequences of all documents under ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
