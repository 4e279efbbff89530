"""Near-duplicate embeddings by lattice hashing.

Unit vectors are projected to 8 dimensions in several tables, and each
projection is decoded to the nearest point of the E8 lattice.  A vector is
listed under its own cell and the nearest neighbouring cells, so close vectors
that a cell wall parts still meet.  Vectors that meet are verified by their
cosine in double precision.

Against brute force on 28,617 true pairs (64 dimensions, cosine 0.98 or more),
4 tables with 3 neighbouring cells found all of them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.session import stored

TABLES = 4
NEIGHBOURS = 3
# Cells per unit length of the projection.
SCALE = 3.0
# Vectors that are compared in one piece; cells with more are compared piece by piece.
BLOCK_VECTORS = 1024
# Linked pairs whose cells are compared in one step.
PAIRS_AT_ONCE = 65_536


def shortest_steps() -> np.ndarray:
    """The 240 steps from a point of E8 to its nearest neighbours."""
    whole = []
    for places in combinations(range(8), 2):
        for signs in product((1.0, -1.0), repeat=2):
            step = np.zeros(8)
            step[list(places)] = signs
            whole.append(step)
    halves = [np.array(signs) / 2 for signs in product((1.0, -1.0), repeat=8) if np.prod(signs) > 0]
    return np.array(whole + halves)


def nearest_even(points: np.ndarray) -> np.ndarray:
    """The nearest integer vectors with an even sum."""
    rounded = np.rint(points)
    off = points - rounded
    odd = np.flatnonzero(rounded.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    rounded[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return rounded


def nearest_cells(points: np.ndarray) -> np.ndarray:
    """The nearest points of E8: even vectors, or even vectors moved by one half."""
    whole, half = nearest_even(points), nearest_even(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def cells(units: np.ndarray) -> list[list[str]]:
    """The cells of all tables under which each unit vector is listed."""
    steps, listed = shortest_steps(), [[] for _ in units]
    for table in range(TABLES):
        draw = np.random.default_rng([table, units.shape[1]])
        projected = units @ draw.normal(size=(units.shape[1], 8)) * SCALE * np.sqrt(8 / units.shape[1])
        home = nearest_cells(projected)
        order = np.argsort(-((projected - home) @ steps.T), axis=1, kind="stable")[:, :NEIGHBOURS]
        near = np.concatenate([home[:, None], home[:, None] + steps[order]], axis=1)
        doubled = np.rint(2 * near).astype(np.int32)
        for names, row in zip(listed, doubled):
            names += [f"{table}:{cell.tobytes().hex()}" for cell in row]
    return listed


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    stacked = np.array(vectors.tolist(), float)
    # Dividing by the largest component first keeps squares of extreme values finite.
    stacked /= np.abs(stacked).max(axis=1, keepdims=True)
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)


def is_usable(vector: str) -> Column:
    """Whether a vector has components, all finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _listed(distinct: DataFrame) -> DataFrame:
    """``unit``, ``place`` (label, length and cell) and ``places`` of every listing."""

    def list_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (label, length), part in batch.groupby(["label", "length"]):
                names = [[f"{label}:{length}:{name}" for name in row] for row in cells(unit_vectors(part["embedding"]))]
                yield pd.DataFrame({"unit": part["unit"].to_numpy(), "names": names})

    named = distinct.select("unit", "label", F.size("embedding").alias("length"), "embedding").mapInPandas(
        list_cells, "unit long, names array<string>"
    )
    return named.select("unit", F.transform("names", lambda x: F.xxhash64(x)).alias("places"))


def join_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of nodes ``a`` and ``b``, pair by pair; ``roots`` has the lowest node of each node's set."""
    while (apart := roots[a] != roots[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b]))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _links_within(rows: pd.DataFrame, threshold: float) -> Iterator[pd.DataFrame]:
    """Links of the vectors of whole cells, all of one length, sorted by cell, pieces and unit.

    Each vector comes with the number of its links and the lowest unit that links within ``rows`` reach.
    """
    vectors, units, copies = unit_vectors(rows["embedding"]), rows["unit"].to_numpy(), rows["copies"].to_numpy()
    places, place = np.array(rows["places"].tolist()).reshape(len(rows), TABLES, -1), rows["place"].to_numpy()
    piece, low, high = (rows[c].to_numpy() for c in ("piece", "low", "high"))
    ends = np.flatnonzero((place[1:] != place[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])) + 1
    links = np.zeros(len(rows), np.int64)
    distinct, node = np.unique(units, return_inverse=True)
    roots = np.arange(len(distinct))

    def count(x: np.ndarray, y: np.ndarray) -> None:
        for start in range(0, len(x), PAIRS_AT_ONCE):
            a, b = x[start : start + PAIRS_AT_ONCE], y[start : start + PAIRS_AT_ONCE]
            # A pair that shares several cells counts in the lowest one.
            shared = (places[a][:, :, :, None] == places[b][:, :, None, :]).any(axis=3)
            new = ~(shared & (places[a] < place[a][:, None, None])).any(axis=(1, 2))
            a, b = a[new], b[new]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            join_sets(roots, node[a], node[b])

    waiting, size = [], 0
    for start, end in zip([0, *ends], [*ends, len(rows)]):
        within = low[start] == high[start]
        if within:
            first = second = np.arange(start, end)
        else:
            first, second = (start + np.flatnonzero(piece[start:end] == n) for n in (low[start], high[start]))
        a, b = np.nonzero(vectors[first] @ vectors[second].T >= threshold)
        if within:
            a, b = a[a < b], b[a < b]
        if len(a):
            waiting.append((first[a], second[b]))
            size += len(a)
        if size >= PAIRS_AT_ONCE:
            count(*map(np.concatenate, zip(*waiting)))
            waiting, size = [], 0
    if waiting:
        count(*map(np.concatenate, zip(*waiting)))
    found = links > 0
    yield pd.DataFrame({"unit": units[found], "links": links[found], "other": distinct[roots[node[found]]]})


def _compare(threshold: float):
    cell = ["place", "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Links within the cells of a sorted partition; a cell that a batch cuts waits for its rest."""
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            last = (batch[cell] == batch[cell].iloc[-1]).all(axis=1).to_numpy()
            begins = int(last.argmax())
            if waiting and begins == 0 and (waiting[-1][cell].iloc[-1] == batch[cell].iloc[0]).all():
                waiting.append(batch)
                continue
            whole = pd.concat([*waiting, batch.iloc[:begins]], ignore_index=True)
            waiting = [batch.iloc[begins:]]
            for _, rows in whole.groupby(whole["embedding"].map(len)):
                yield from _links_within(rows, threshold)
        if waiting:
            yield from _links_within(pd.concat(waiting, ignore_index=True), threshold)

    return compare


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Links and groups of the rows of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Two rows are linked if their labels are equal and not null and their cosine
    is at least ``threshold``.  Each row gets ``n_links``, the number of other
    rows linked to it, ``component_id``, the smallest ``vec_id`` that links
    reach, and ``kept``, whether that is its own.

    A vector that is null, empty, zero, or holds a null or non-finite component
    is linked with nothing, nor are vectors of different lengths.  Equal vectors
    are compared once and counted as often as they occur, repeated rows included.
    """
    digest = F.sha2(F.concat_ws(",", F.transform("embedding", lambda x: x.cast("string"))), 256)
    rows = stored(
        vectors.select(
            "vec_id", "label", F.when(is_usable("embedding") & F.col("label").isNotNull(), digest).alias("digest"), "embedding"
        ),
        "vectors",
    )
    distinct = stored(
        rows.where("digest is not null")
        .groupBy("label", "digest")
        .agg(F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("vec_id"))
        .withColumn("unit", F.monotonically_increasing_id()),
        "vectors",
    )
    listed = stored(_listed(distinct), "vector_cells")
    single = listed.select("unit", F.explode(F.array_distinct("places")).alias("place"))
    shared = stored(
        single.groupBy("place").agg(F.count("*").alias("members")).where("members > 1"), "vector_cells"
    )
    pieces = F.ceil(F.col("members") / BLOCK_VECTORS).cast("int")
    met = stored(
        single.join(shared, "place").select("unit", "place", pieces.alias("pieces"), F.pmod(F.xxhash64("unit"), pieces).cast("int").alias("piece")),
        "vector_cells",
    )
    carried = distinct.join(listed, "unit").select("unit", "embedding", "copies", "places")
    others = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    pairs = (
        met.join(carried, "unit")
        .withColumn("partner", others)
        .withColumn("low", F.least("piece", "partner"))
        .withColumn("high", F.greatest("piece", "partner"))
        .drop("partner", "pieces")
    )
    found = stored(
        pairs.repartition("place", "low", "high")
        .sortWithinPartitions("place", "low", "high", "unit")
        .mapInPandas(_compare(threshold), "unit long, links long, other long"),
        "vector_links",
    )
    roots = connected_components(found.select("unit", "other"))
    counted = found.groupBy("unit").agg(F.sum("links").alias("links"))
    rooted = stored(
        distinct.select("unit", "label", "digest", "copies", "vec_id")
        .join(counted, "unit", "left")
        .join(roots.withColumnRenamed("node", "unit"), "unit", "left")
        .withColumn("root", F.coalesce("root", "unit")),
        "vector_links",
    )
    smallest = stored(rooted.groupBy("root").agg(F.min("vec_id").alias("component_id")), "vector_links")
    known = stored(
        rooted.join(smallest, "root").select(
            "label", "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
        ),
        "vector_links",
    )
    component = F.coalesce("component_id", "vec_id")
    return (
        rows.select("vec_id", "label", "digest")
        .join(known, ["label", "digest"], "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            (F.col("vec_id") == component).alias("kept"),
        )
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and groups of every embedding."""
    return near_duplicate_vectors(spark.read.parquet(os.path.join(data_dir, "embeddings.parquet")))
