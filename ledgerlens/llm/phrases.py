"""Phrases whose words occur together more often than apart, by Toivonen's algorithm.

A sample of the documents proposes phrases that are likely frequent.  A pass
over all documents then counts exactly every phrase whose two shorter parts are
proposed: that is the proposed phrases and their negative border, the phrases
just beyond them.  If one beyond them turns out to be frequent, longer phrases
may have been missed, so it joins the proposals and another pass counts what
that adds, until nothing new is frequent.  The result does not depend on the sample.

Tasks know the proposals as a bit table of fixed size.  Phrases that share a bit
by chance are counted as well, which costs time but changes nothing.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerlens.operators.distributed import number_within
from ledgerlens.session import stored

MAX_WORDS = 4
MIN_COUNT = 30
# Share of the documents in the sample, and how far below its expected count there a phrase is still proposed.
SAMPLE_SHARE = 0.1
SAMPLE_SLACK = 0.6
# A longer phrase with this share of a phrase's occurrences makes the shorter one redundant.
ABSORBED_PERCENT = 80
PER_LANGUAGE = 2000

TABLE_BITS = 1 << 26
# Tasks put the table together in parts of this size.
PART_BITS = 1 << 20
# Bytes of text whose phrases are counted together.
CHUNK_BYTES = 1_000_000
# A byte that UTF-8 does not use stands between pieces of text.
BREAK = b"\xff"
LOWERED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + BREAK * 10)
COUNTED = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int32()), ("n", pa.int64())])


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Language and lower-case text in portions that end between two pieces."""
    waiting: dict[str, list[bytes]] = defaultdict(list)
    size: dict[str, int] = defaultdict(int)
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            pieces = text.as_buffer().to_pybytes().translate(LOWERED)
            waiting[lang].append(pieces)
            size[lang] += len(pieces)
            if size[lang] >= CHUNK_BYTES:
                whole, at = BREAK.join(waiting.pop(lang)), 0
                while at < len(whole):
                    end = whole.find(BREAK, at + CHUNK_BYTES)
                    end = len(whole) if end < 0 else end
                    yield lang, whole[at:end]
                    at = end
                size[lang] = 0
    for lang, texts in waiting.items():
        yield lang, BREAK.join(texts)


def longer_hash(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word each, from those of the phrases and of the words."""
    mixed = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words
    return mixed ^ (mixed >> np.uint64(32))


def start_hash(lang: str) -> np.uint64:
    return np.uint64(xxhash.xxh64_intdigest(lang, 1))


def is_marked(table: np.ndarray | None, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set in ``table``; without a table all are."""
    if table is None:
        return np.ones(len(hashes), bool)
    places = hashes % np.uint64(TABLE_BITS)
    return (table[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1)).astype(bool)


def numbered_words(text: bytes) -> tuple[np.ndarray, pa.BinaryArray]:
    """The words of ``text`` in order as numbers, and the distinct words; number 0 is a break."""
    spaced = pa.array([BREAK + b" " + text.replace(BREAK, b" " + BREAK + b" ")], pa.large_binary())
    tokens = pc.split_pattern(spaced, b" ").flatten()
    coded = tokens.filter(pc.greater(pc.binary_length(tokens), 0)).dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary


def count_chunk(lang: str, text: bytes, longest: int, proposed: np.ndarray | None, before: np.ndarray | None, first: bool):
    """Phrases of up to ``longest`` words, their sizes and counts, as ``count_phrases`` selects them."""
    ids, words = numbered_words(text)
    word_hashes = np.fromiter((xxhash.xxh64_intdigest(word) for word in words.to_pylist()), np.uint64, len(words))
    found: list[tuple[pa.Array, int, np.ndarray]] = []
    if first:
        times = np.bincount(ids, minlength=len(words))
        found += [(pa.array([b""], words.type), 0, times[1:].sum(keepdims=True)), (words[1:], 1, times[1:])]
    # Places at which a phrase of the present size starts, and its hash there.
    starts = ids > 0
    hashes = longer_hash(np.full(len(ids), start_hash(lang)), word_hashes[ids])
    for size in range(2, longest + 1):
        wanted = is_marked(proposed, hashes) & starts
        wanted = wanted[:-1] & wanted[1:]
        if not first:
            # Only phrases that are wanted now can be known already.
            at = np.flatnonzero(wanted)
            wanted[at] = ~(is_marked(before, hashes[at]) & is_marked(before, hashes[at + 1]))
        at = np.flatnonzero(wanted)
        if len(at):
            # Two phrases are equal if their beginnings and their last words are.
            keys = ids[at]
            for more in range(1, size):
                if more > 1:
                    keys = np.unique(keys, return_inverse=True)[1]
                keys = keys * len(words) + ids[at + more]
            _, example, times = np.unique(keys, return_index=True, return_counts=True)
            parts = [words.take(pa.array(ids[at[example] + i])) for i in range(size)]
            found.append((pc.binary_join_element_wise(*parts, pa.scalar(b" ", words.type)), size, times))
        starts = starts[:-1] & (ids[size - 1 :] > 0)
        hashes = longer_hash(hashes[:-1], word_hashes[ids[size - 1 :]])
    return found


def count_phrases(docs: DataFrame, longest: int, proposed: np.ndarray | None, before: np.ndarray | None, first: bool) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and exact ``n`` of phrases whose two shorter parts are both ``proposed``.

    The first pass also counts all single words, and all words together as the
    empty phrase.  Later ones leave out what ``before``, the proposals of the
    pass before them, has had counted.
    """
    context = docs.sparkSession.sparkContext
    tables = context.broadcast((proposed, before))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in chunks(batches):
            for phrases, size, times in count_chunk(lang, text, longest, *tables.value, first):
                alike = [np.full(len(phrases), size, np.int32), times]
                columns = [pa.repeat(lang, len(phrases)), phrases.cast(pa.string()), *map(pa.array, alike)]
                yield pa.record_batch(columns, schema=COUNTED)
            # A worker that keeps what it no longer needs leaves less room for the others.
            pa.default_memory_pool().release_unused()

    return docs.mapInArrow(count, "lang string, phrase string, size int, n long").groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


@F.pandas_udf(LongType())
def table_place(langs: pd.Series, phrases: pd.Series) -> pd.Series:
    """The bit of each phrase in a table of proposals."""
    places = []
    for lang, phrase in zip(langs, phrases):
        code = np.array([start_hash(lang)])
        for word in phrase.encode().split(b" "):
            code = longer_hash(code, np.array([xxhash.xxh64_intdigest(word)], np.uint64))
        places.append(int(code[0] % np.uint64(TABLE_BITS)))
    return pd.Series(places, dtype="int64")


def pack(batch: pd.DataFrame) -> pd.DataFrame:
    """One part of the bit table as bytes, from the places of its bits."""
    bits = np.zeros(PART_BITS, np.uint8)
    bits[batch["place"].to_numpy() % PART_BITS] = 1
    return pd.DataFrame({"part": [batch["place"].iloc[0] // PART_BITS], "bits": [np.packbits(bits, bitorder="little").tobytes()]})


def mark(table: np.ndarray, phrases: DataFrame) -> np.ndarray:
    """``table`` with the bits of ``phrases`` set; the driver receives no more than the table's size."""
    places = phrases.select(table_place("lang", "phrase").alias("place")).distinct()
    parts = places.groupBy(F.expr(f"place div {PART_BITS}")).applyInPandas(pack, "part long, bits binary")
    marked = table.copy()
    for part, bits in parts.toLocalIterator():
        marked[part * PART_BITS // 64 :][: PART_BITS // 64] |= np.frombuffer(bits, np.uint64)
    return marked


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = MAX_WORDS, share: float = SAMPLE_SHARE) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``min_count`` times in a language, with exact ``n``.

    The empty phrase of a language has the number of all its words.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    lowered = max(2, int(share * min_count * SAMPLE_SLACK))
    sampled = count_phrases(texts.sample(share, seed=1), longest - 1, None, None, True)
    before = np.zeros(TABLE_BITS // 64, np.uint64)
    proposed = mark(before, sampled.where((F.col("size") > 0) & (F.col("n") >= lowered)))
    frequent = None
    while True:
        counted = stored(
            count_phrases(texts, longest, proposed, before, frequent is None).where((F.col("n") >= min_count) | (F.col("size") == 0)),
            "phrases",
        )
        frequent = counted if frequent is None else frequent.unionByName(counted)
        grown = mark(proposed, counted.where(F.col("size").between(1, longest - 1)))
        if (grown == proposed).all():
            return frequent
        before, proposed = proposed, grown


def weakest_cuts(frequent: DataFrame) -> DataFrame:
    """Phrases of two or more words with the cut at which their parts cling together least.

    With ``a`` occurrences of the phrase, ``l`` of the part before the cut and
    ``r`` of the part after it, a cut scores 2,000,000 a / (l + r), rounded down.
    The lowest score counts, and of equal ones the first cut.  Every part of a
    frequent phrase is frequent, so all counts are at hand.
    """
    words = F.split("phrase", " ")
    cuts = frequent.where("size > 1").select(
        "lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")
    )

    def part(start: Column, length: Column) -> Column:
        return F.concat_ws(" ", F.slice(words, start, length))

    cuts = cuts.select("*", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    score = F.expr("cast(2000000 as decimal(7, 0)) * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    return cuts.groupBy("lang", "phrase", "size", "a").agg(weakest).select("lang", "phrase", "size", "a", "weakest.*").drop("cut")


def absorbed(frequent: DataFrame, percent: int = ABSORBED_PERCENT) -> DataFrame:
    """``lang`` and ``phrase`` of phrases that mostly occur inside one longer phrase."""
    words = F.split("phrase", " ")
    sizes = F.sequence(F.lit(2), F.col("size") - 1)
    parts = F.flatten(
        F.transform(
            sizes,
            lambda length: F.transform(
                F.sequence(F.lit(1), F.col("size") - length + 1), lambda start: F.concat_ws(" ", F.slice(words, start, length))
            ),
        )
    )
    inside = frequent.where("size > 2").select("lang", F.explode(F.array_distinct(parts)).alias("phrase"), F.col("n").alias("longer"))
    most = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    return most.join(frequent, ["lang", "phrase"]).where(F.col("longer") * 100 >= F.col("n") * percent).select("lang", "phrase")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, best: int = PER_LANGUAGE) -> DataFrame:
    """The ``best`` phrases of two to four words of every language, with rank, counts and score.

    ``docs`` has ``lang`` and ``text``.  Texts are lower-cased (A to Z) and cut at
    punctuation and line ends; a phrase lies within one piece.  Phrases with fewer
    than ``min_count`` occurrences and those that mostly occur inside a longer one
    are left out.  Ties are broken by count and then by the phrase itself.

    A null language counts as ``und``; null and empty texts have no words;
    repeated rows count each time; an empty table gives an empty result.
    """
    frequent = stored(frequent_phrases(docs, min_count), "phrases")
    scored = weakest_cuts(frequent).join(absorbed(frequent), ["lang", "phrase"], "left_anti")
    totals = frequent.where("size = 0").select("lang", "n")
    # Numbering by range keeps a language with most of the phrases out of a single task.
    ranked = number_within(scored, ["lang"], [F.desc("score"), F.desc("a"), "phrase"], "rank").where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of all documents by language."""
    return collocations(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
