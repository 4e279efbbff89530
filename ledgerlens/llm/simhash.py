"""Near-duplicate texts by SimHash fingerprints and vantage-point trees.

Texts are near-duplicates if their 64-bit fingerprints differ in few bits.
Such pairs are found by splitting the fingerprints at their Hamming distance
from vantage points.  By the triangle inequality, two fingerprints within
``reach`` bits have distances from any vantage point that differ by no more
than ``reach``, so a branch needs only its own fingerprints and those just
beyond its boundary to hold every pair.

Distances of whole fingerprints lie close together and would leave most of
them near each boundary.  The trees therefore work on slices of the 64 bits:
if two fingerprints differ in at most 4 bits, then one of 3 slices differs in
at most 1, and a boundary of 1 bit is thin.  Pairs are verified on all bits.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerlens.llm.components import connected_components
from ledgerlens.session import stored

BITS = 64
SEED = 42
# Fingerprints that are compared directly; larger sets are split again.
SHARD_SIZE = 4096
# Pairs of fingerprints that are compared in one step, which bounds its memory.
COMPARED_AT_ONCE = 1 << 18
# The upper tree is drawn from one fingerprint in so many, and from no more than this.
SAMPLE_EVERY = 16
SAMPLE_MOST = 65_536


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of ``text`` as a signed 64-bit integer; 0 without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        starts = [0, *accumulate(len(word) + 1 for word in words)]
        hashes = [
            xxhash.xxh64_intdigest(joined[start : end - 1], SEED) for start, end in zip(starts, starts[shingle_words:])
        ]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes), bitorder="little").view("<i8")[0])


def slices(max_bits: int) -> tuple[list[int], int]:
    """Bit masks of which one differs in at most ``reach`` bits if all 64 differ in ``max_bits``."""
    parts = max_bits // 2 + 1
    edges = [BITS * i // parts for i in range(parts + 1)]
    return [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])], max_bits // parts


def distances(points: np.ndarray, vantage: int, mask: int) -> np.ndarray:
    return np.bitwise_count((points ^ np.uint64(vantage)) & np.uint64(mask))


def boundary(points: np.ndarray, mask: int, reach: int) -> tuple[int, int] | None:
    """The vantage point and distance that split ``points`` most evenly, or None if none does."""
    best, split = 0.9 * len(points), None
    for vantage in points[:: max(1, len(points) // 8)][:8].tolist():
        counts = np.bincount(distances(points, vantage, mask), minlength=BITS + 1)
        near = counts.cumsum()
        larger = np.maximum(near[np.minimum(np.arange(BITS + 1) + reach, BITS)], len(points) - near)
        if larger.min() < best:
            best, split = larger.min(), (vantage, int(larger.argmin()))
    return split


def grow(points: np.ndarray, mask: int, reach: int, most: float):
    """A tree over ``points``: None for a leaf, else (vantage, distance, near branch, far branch)."""
    if len(points) <= most or (split := boundary(points, mask, reach)) is None:
        return None
    away = distances(points, split[0], mask)
    return (*split, grow(points[away <= split[1] + reach], mask, reach, most), grow(points[away > split[1]], mask, reach, most))


def leaves(tree, points: np.ndarray, mask: int, reach: int, name: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """The points of each leaf; two points within ``reach`` bits meet in one of them."""
    if tree is None:
        yield name, points
        return
    vantage, cut, near, far = tree
    away = distances(points, vantage, mask)
    yield from leaves(near, points[away <= cut + reach], mask, reach, 2 * name)
    yield from leaves(far, points[away > cut], mask, reach, 2 * name + 1)


def accompanied(points: np.ndarray, max_bits: int) -> np.ndarray:
    """The points that have another one within ``max_bits`` bits."""
    found = np.zeros(len(points), bool)
    rows = max(1, COMPARED_AT_ONCE // max(1, len(points)))
    for start in range(0, len(points), rows):
        # Points already found are left out, so a large set of near points costs little.
        some = start + np.flatnonzero(~found[start : start + rows])
        near = np.bitwise_count(points[some, None] ^ points) <= max_bits
        near[np.arange(len(some)), some] = False
        found |= near.any(axis=0)
        found[some] |= near.any(axis=1)
    return points[found]


def groups(points: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Sets of two or more points that links of at most ``max_bits`` bits connect."""
    # Most points have no other near them.
    points = accompanied(points, max_bits)
    while len(points):
        group, waiting, points = [], [points[:1]], points[1:]
        while waiting:
            found = waiting.pop()
            group.append(found)
            for point in found:
                near = np.bitwise_count(points ^ point) <= max_bits
                if near.any():
                    waiting.append(points[near])
                    points = points[~near]
        if len(group) > 1:
            yield np.concatenate(group)


def near_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all fingerprints within ``max_bits`` bits, as columns ``a`` and ``b``.

    ``prints`` has distinct longs in ``fingerprint``.  Each set that a shard
    finds connected gives one link per member, not one per pair.
    """
    masks, reach = slices(max_bits)
    n = prints.count()
    every = max(SAMPLE_EVERY, n / SAMPLE_MOST)
    drawn = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 32)) < int((1 << 32) / every))
    sample = np.array([row[0] for row in drawn.collect()], np.int64).view(np.uint64)
    trees = [grow(np.sort(sample), mask, reach, SHARD_SIZE / every) for mask in masks]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
            for number, (mask, tree) in enumerate(zip(masks, trees)):
                # One frame for all leaves, as each frame sent to Spark has a cost of its own.
                names, parts = zip(*leaves(tree, points, mask, reach))
                leaf = np.repeat(np.array([str(name) for name in names], object), [len(part) for part in parts])
                yield pd.DataFrame({"slice": number, "leaf": leaf, "fingerprint": np.concatenate(parts).view(np.int64)})

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        points, mask = np.sort(shard["fingerprint"].to_numpy(np.int64)).view(np.uint64), masks[shard["slice"].iloc[0]]
        tree = grow(points, mask, reach, SHARD_SIZE)
        found = [
            pd.DataFrame({"a": group.view(np.int64)[1:], "b": group.view(np.int64)[0]})
            for _, part in leaves(tree, points, mask, reach)
            for group in groups(part, max_bits)
        ]
        return pd.concat(found) if found else pd.DataFrame({"a": [], "b": []}, dtype="int64")

    dealt = prints.select("fingerprint").mapInPandas(deal, "slice int, leaf string, fingerprint long")
    return dealt.groupBy("slice", "leaf").applyInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with ``fingerprint`` and ``component_id`` in place of ``text``.

    Words are runs of characters other than ASCII white space, in lower case
    for A-Z only; a fingerprint bit is set if more than half of the shingles'
    hashes have it.  Rows whose fingerprints differ in at most ``max_bits``
    bits are linked, and ``component_id`` is the smallest ``doc_id`` that links
    reach, the row's own included.

    Null and wordless texts have fingerprint 0 and are linked like others.
    Texts shorter than a shingle are one shingle.  Repeated rows are linked.
    A null ``doc_id`` counts only where no other is reached.  Columns already
    named like a result are replaced.
    """
    others = [c for c in docs.columns if c.lower() not in ("text", "fingerprint", "component_id")]

    @F.pandas_udf(LongType())
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    prints = stored(docs.select(*others, hashed(F.coalesce("text", F.lit(""))).alias("fingerprint")), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "fingerprints")
    roots = connected_components(near_fingerprints(distinct, max_bits))
    rooted = stored(
        distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
            "fingerprint", "doc_id", F.coalesce("root", "fingerprint").alias("root")
        ),
        "fingerprints",
    )
    smallest = stored(rooted.groupBy("root").agg(F.min("doc_id").alias("component_id")), "fingerprints")
    named = stored(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprints")
    return prints.join(named, "fingerprint").select(
        *others, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return near_duplicates(docs.select("doc_id", "text"))
