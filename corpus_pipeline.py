"""From raw documents to token ids for training a language model.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns the documents for the next one.

Any column may hold nulls: a null text counts as empty, and documents without an
id are told apart by their texts.  Repeated rows are treated alike until the
near-duplicate stage, which keeps one of them.  Further columns pass through
whatever their names are, up to the last stage.  An empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import bpe, lines, mixing, simhash, toxicity, words
from ledgerlens.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that resemble labelled toxic ones."""
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))
    scored = toxicity.score_texts(with_body(docs).select("doc_id", "_body", "text"), toxicity.labelled_documents(docs, labels))
    return pick(docs, scored.where("predicted = 1"), "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that others have; those of which only blank lines are left go."""
    cleaned = lines.without_repeated_lines(docs)
    return (
        cleaned.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
        .withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
        .select(docs.columns)
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    grouped = simhash.near_duplicates(with_body(docs).select("doc_id", "_body", "text"))
    # Groups in which no document has an id are told apart by their fingerprints.
    unnamed = F.when(F.col("doc_id").isNull(), F.col("fingerprint"))
    first = grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("doc_id", unnamed).agg(F.min("_body").alias("_body"))
    kept = pick(docs, first, "left_semi")
    return with_body(kept).dropDuplicates(["doc_id", "_body"]).drop("_body")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    sizes = stored(docs.select("doc_id", "source", words.word_count("text").alias("size")), "mix_sizes")
    taken = mixing.with_copies(docs, mixing.mix(sizes).select("doc_id", "source", F.col("copies").alias("_times")))
    return taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_times")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents, and whether they decode to the same text."""
    encoded = bpe.encode_texts(docs)
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


def with_body(docs: DataFrame) -> DataFrame:
    """``docs`` with a hash of the text, which tells rows with the same ``doc_id`` apart."""
    return docs.withColumn("_body", F.xxhash64("text"))


def pick(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` that are, or are not, among ``rows``."""
    wanted = rows.select(F.col("doc_id").alias("_id"), F.col("_body").alias("_hash"))
    left = with_body(docs)
    return left.join(wanted, left["doc_id"].eqNullSafe(wanted["_id"]) & (left["_body"] == wanted["_hash"]), how).drop("_body")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
