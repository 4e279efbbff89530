"""Mixing sources to target weights by balanced sampling with the cube method.

A source whose target is 1.3 times its size is taken once in full, and each of
its documents once more with probability 0.3.  The cube method draws those
documents so that their number and their total of words both come out at the
expected values: fractional probabilities move through the null space of the
two constraints until all but two of a block are 0 or 1.  Blocks run in
parallel; what they leave open is pooled and moved again, until a source has a
single block whose last two documents are settled by the best of four choices.
"""

from __future__ import annotations

import os
import random
from collections.abc import Sequence
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.words import word_count
from ledgerlens.session import stored

# Documents whose probabilities one task moves together.
BLOCK_DOCUMENTS = 4096
SETTLED = 1e-9


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Target words of each source, one row per ``source`` with its ``source_size``.

    Sources in code point order, null last, get ``weights`` in turn and divide
    ``share`` times all words by weight.  A target stops at ``most`` times its
    source's size and the excess goes to the others by weight.

    That division is ``min(most * size, level * weight)`` for one common level.
    With sources sorted by ``most * size / weight``, those that stop come first,
    so running sums find the level without repeating the division.  The windows
    see one row per source, never documents.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.isnull("source"), "source")
    by_room = Window.orderBy(F.col("room") / F.col("weight"), "turn")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("turn") % len(weights) + 1).cast("int"))
    ranked = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("turn", F.row_number().over(by_name) - 1)
        .withColumn("weight", turn)
        .withColumn("room", F.col("source_size") * F.lit(float(most)))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("stopped", F.sum("room").over(by_room) - F.col("room"))
        .withColumn("open_weight", F.sum("weight").over(everything) - F.sum("weight").over(by_room) + F.col("weight"))
        .withColumn("level", (F.col("budget") - F.col("stopped")) / F.col("open_weight"))
    )
    # The first source in this order that has room for its share sets the level.
    sets_level = F.col("level") * F.col("weight") <= F.col("room")
    level = F.min(F.when(sets_level, F.struct(F.col("room") / F.col("weight"), "turn", "level"))).over(everything)["level"]
    return ranked.withColumn("common", level).select(
        "source",
        "source_size",
        F.least("room", F.coalesce(F.col("common") * F.col("weight"), "room")).alias("target"),
    )


def fly(chances: list[float], sizes: list[float], draw: random.Random) -> list[int]:
    """Move ``chances`` in place until at most two are neither 0 nor 1; their places are returned.

    Each step takes three open documents and a direction that changes neither
    their expected number nor their expected words, and goes along it to one of
    the two ends of the allowed range, drawn so that every expectation stays.
    """
    open_: list[int] = []
    for place, chance in enumerate(chances):
        if not SETTLED < chance < 1 - SETTLED:
            continue
        open_.append(place)
        while len(open_) == 3:
            a, b, c = open_
            step = (sizes[b] - sizes[c], sizes[c] - sizes[a], sizes[a] - sizes[b])
            if not any(step):
                step = (1.0, -1.0, 0.0)
            ahead = min((1 - chances[i] if s > 0 else chances[i]) / abs(s) for i, s in zip(open_, step) if s)
            back = min((chances[i] if s > 0 else 1 - chances[i]) / abs(s) for i, s in zip(open_, step) if s)
            way = ahead if draw.random() * (ahead + back) < back else -back
            for i, s in zip(open_, step):
                moved = chances[i] + way * s
                chances[i] = 0.0 if moved < SETTLED else 1.0 if moved > 1 - SETTLED else moved
            open_ = [i for i in open_ if 0 < chances[i] < 1]
    return open_


def land(chances: list[float], sizes: list[float], open_: list[int]) -> None:
    """Settle the last open documents so that the words stay nearest to their expectation."""
    expected = sum(chances[i] * sizes[i] for i in open_)
    best = min(product((0.0, 1.0), repeat=len(open_)), key=lambda x: abs(sum(v * sizes[i] for v, i in zip(x, open_)) - expected))
    for i, value in zip(open_, best):
        chances[i] = value


def mix(docs: DataFrame, seed: int = 42, **targets) -> DataFrame:
    """How often the mix takes each document: one row per ``doc_id`` and ``source``.

    ``docs`` has ``doc_id``, ``source`` and ``size``.  The result adds the
    source's ``source_size`` and ``target`` and ``copies``, the number of times
    that the document is taken.  ``targets`` are passed to :func:`source_targets`.
    The draw depends on ``seed`` and the documents alone, so reruns agree.

    Rows that share ``doc_id`` and ``source`` are taken together.  A null size
    counts as 0; nulls in ``source`` form a source of their own.
    """
    sizes = docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    goals = stored(source_targets(sizes, **targets), "mix_targets")
    units = sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    wanted = goals.withColumn("ratio", ratio).withColumnRenamed("source", "_source")
    moving = (
        units.join(wanted, units["source"].eqNullSafe(wanted["_source"]))
        .drop("_source")
        .withColumn("full", F.floor("ratio").cast("int"))
        .withColumn("chance", F.col("ratio") - F.floor("ratio"))
        .drop("ratio")
    )
    moving = stored(moving, "mix_units")
    settled = None
    while True:
        moved = stored(_move(moving, seed), "mix_moves")
        done = moved.where(~_is_open())
        settled = done if settled is None else settled.unionByName(done)
        moving = moved.where(_is_open())
        if moving.isEmpty():
            break
    return settled.withColumn("copies", F.col("full") + F.round("chance").cast("int")).drop("full", "chance", "size")


def _is_open() -> Column:
    return (F.col("chance") > SETTLED) & (F.col("chance") < 1 - SETTLED)


def _move(units: DataFrame, seed: int) -> DataFrame:
    """One flight of every block of every source."""
    counts = units.groupBy("source").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("blocks"))
    counts = counts.withColumnRenamed("source", "_source")
    schema = units.schema

    def move(block: pd.DataFrame) -> pd.DataFrame:
        # A fixed order and a seed from the block's own documents make reruns agree.
        block = block.sort_values(["order", "doc_id", "size"], ignore_index=True)
        draw = random.Random(int(block["order"].iloc[0]) ^ seed)
        chances, sizes = block["chance"].tolist(), block["size"].astype(float).tolist()
        left = fly(chances, sizes, draw)
        if block["blocks"].iloc[0] == 1:
            land(chances, sizes, left)
        return block.assign(chance=chances)[schema.names]

    order = F.xxhash64("doc_id", F.lit(seed))
    return (
        units.join(counts, units["source"].eqNullSafe(counts["_source"]))
        .drop("_source")
        .withColumn("order", order)
        .withColumn("block", F.pmod(F.xxhash64("order"), "blocks"))
        .groupBy("source", "block")
        .applyInPandas(move, schema)
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, beside its source's size and target."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    sizes = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "mix_sizes")
    return with_copies(sizes, mix(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def with_copies(docs: DataFrame, taken: DataFrame) -> DataFrame:
    """Rows of ``docs`` beside the decision for their ``doc_id`` and ``source``."""
    taken = taken.withColumnsRenamed({"doc_id": "_doc_id", "source": "_source"})
    same = docs["doc_id"].eqNullSafe(taken["_doc_id"]) & docs["source"].eqNullSafe(taken["_source"])
    return docs.join(taken, same).drop("_doc_id", "_source")
