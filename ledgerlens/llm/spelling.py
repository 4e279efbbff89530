"""Spelling variants: rare words grouped under the frequent word they are one edit away from.

Two words one edit apart have their first or their second half in common, so
words are dealt to tasks by their halves.  Within such a group, a trie arranges
them by how many letters of each group of letters they have.  A depth-first
search of the trie may meet one letter too many and one too few; what it meets
is verified on the words themselves.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import stored

WORD = re.compile(r"[a-zÀ-ÿ]+")
MIN_CHARS = 5
MIN_COUNT = 3
# One run in this many loses a character, so that frequent words have variants to be found.
DROP_EVERY = 97

# Letters are counted in this many groups, each in a byte of one integer.
GROUPS = 20
UNITS = [1 << (8 * group) for group in range(GROUPS)]
# Differences of two such integers with at most one letter too many and one too few.
WITHIN_BUDGET = frozenset([0, *UNITS, *(-unit for unit in UNITS), *(a - b for a in UNITS for b in UNITS)])
# A trie node with no more words than this is not divided further.
LEAF_WORDS = 20
# Words with the same half that one task compares; larger groups are divided by their other letters.
CROWD = 50_000
HALF = ["shorter", "side", "half"]


def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each word is in a batch of documents, after the dropped characters."""
    for batch in batches:
        total: Counter = Counter()
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            # Lower-casing bytes changes A to Z only.
            for run, n in Counter(WORD.findall(text.encode().lower().decode())).items():
                draw = zlib.crc32(f"{doc_id}:{run}".encode())
                if draw % DROP_EVERY == 0:
                    at = draw % len(run)
                    run = run[:at] + run[at + 1 :]
                total[run] += n
        yield pd.DataFrame({"word": list(total), "n": list(total.values())}, columns=["word", "n"])


def vocabulary(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` of the words of ``docs`` that are long and frequent enough.

    A word is a run of Latin letters, with A to Z in lower case.  A checksum of
    ``doc_id`` and word decides which lose a character.  Null texts have no
    words, repeated rows count each time, and other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"), "text").where("text is not null")
    counted = texts.mapInPandas(count_words, "word string, n long").where(F.length("word") >= min_chars)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Entry:
    """A word with its letter counts and its characters as integers."""

    __slots__ = ("word", "n", "size", "letters", "code")

    def __init__(self, word: str, n: int):
        self.word, self.n, self.size = word, n, len(word)
        self.letters = sum([UNITS[ord(c) % GROUPS] for c in word])
        self.code = int.from_bytes(word.encode("utf-32-le"), "little")


def one_edit_apart(a: Entry, b: Entry) -> bool:
    """Whether one character inserted, deleted or replaced makes ``a`` into ``b``."""
    if a.size > b.size:
        a, b = b, a
    different = a.code ^ b.code
    if not different or b.size - a.size > 1:
        return False
    # The lowest bit that differs lies in the first character that does; each has 32 bits.
    at = ((different & -different).bit_length() - 1) // 32 * 32
    return different >> at + 32 == 0 if a.size == b.size else a.code >> at == b.code >> at + 32


def grow(entries: list[Entry], group: int = 0) -> list | dict:
    """A trie over the counts of one letter group after another; its leaves are lists."""
    if len(entries) <= LEAF_WORDS or group == GROUPS:
        return entries
    branches = defaultdict(list)
    for entry in entries:
        branches[entry.letters >> 8 * group & 255].append(entry)
    return {count: grow(members, group + 1) for count, members in branches.items()}


def members(node: list | dict) -> list[Entry]:
    return node if isinstance(node, list) else [entry for branch in node.values() for entry in members(branch)]


def meet(a: list | dict, b: list | dict, surplus: int = 1, deficit: int = 1) -> Iterator[tuple[list, list]]:
    """Leaves of two tries whose counts differ by at most the budget."""
    if isinstance(a, list) or isinstance(b, list):
        yield members(a), members(b)
        return
    for count, branch in a.items():
        if count in b:
            yield from meet(branch, b[count], surplus, deficit)
        if surplus and count - 1 in b:
            yield from meet(branch, b[count - 1], 0, deficit)
        if deficit and count + 1 in b:
            yield from meet(branch, b[count + 1], surplus, 0)


def search_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Near words within each group; rows of one group follow each other."""
    rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
    found: list[tuple] = []
    for (shorter, *_), group in groupby(rows, key=lambda row: row[:4]):
        entries = [Entry(word, n) for *_, word, n in group]
        short = [entry for entry in entries if entry.size == shorter]
        if not short or len(entries) == 1:
            continue
        tree = grow(short)
        # Two longer words meet in the group for their own length.
        for others in (tree, grow([entry for entry in entries if entry.size > shorter])):
            for left, right in meet(tree, others):
                near = [(a, b) for a in left for b in right if a.letters - b.letters in WITHIN_BUDGET]
                for a, b in near:
                    if one_edit_apart(a, b):
                        found += [(a.word, b.word, b.n), (b.word, a.word, a.n)]
        if len(found) > 100_000:
            yield pd.DataFrame(found, columns=["word", "near", "near_n"])
            found = []
    yield pd.DataFrame(found, columns=["word", "near", "near_n"])


def halves(word: Column) -> Column:
    """Length of the shorter word of a pair, side and text of the half that both words have."""
    keys = []
    for shorter in (F.length(word), F.length(word) - 1):
        first = F.floor(shorter / 2).cast("int")
        for side, half in ((0, F.substring(word, F.lit(1), first)), (1, F.right(word, shorter - first))):
            keys.append(F.struct(shorter.alias("shorter"), F.lit(side).alias("side"), half.alias("half")))
    return F.array(*keys)


def letter_cells() -> Column:
    """The sorted letters beside a half: all of them, and with each one left out.

    Words one edit apart that share a half also share one of these.
    """
    beside = F.length("word") - F.length("half")
    rest = F.when(F.col("side") == 0, F.right("word", beside)).otherwise(F.left("word", beside))
    letters = F.array_sort(F.split(rest, ""))
    without = F.transform(letters, lambda _, at: F.concat_ws("", F.filter(letters, lambda _, i: i != at)))
    return F.array_distinct(F.concat(F.array(F.concat_ws("", letters)), without))


def near_words(words: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all words of ``words`` one edit apart, in both directions.

    ``words`` has distinct ``word`` and its ``n``.  Groups of more than ``crowd``
    words with one half are divided by the letters beside it, which loses no pair.
    """
    dealt = words.select(F.explode(halves(F.col("word"))).alias("key"), "word", "n").select("key.*", "word", "n")
    crowded = stored(dealt.groupBy(*HALF).count().where(F.col("count") > crowd).drop("count"), "crowded_halves")
    whole = dealt.withColumn("cell", F.lit(""))
    if not crowded.isEmpty():
        divided = dealt.join(crowded, HALF, "left_semi").withColumn("cell", F.explode(letter_cells()))
        whole = whole.join(crowded, HALF, "left_anti").unionByName(divided)
    key = [*HALF, "cell"]
    grouped = whole.select(*key, "word", "n").repartition(*key).sortWithinPartitions(*key)
    return grouped.mapInPandas(search_groups, "word string, near string, near_n long").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that starts at the word.

    Every pass doubles the part of the chain that has been followed.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(onward, "root", "left").select("word", "root", "next"), "roots")
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return roots


def variants(words: DataFrame) -> DataFrame:
    """Every word of ``words`` with the form it is a variant of.

    ``form`` is the most frequent word one edit away, the first in code point
    order if several are, provided that it is at least twice as frequent; else
    null.  ``root`` is where following the forms ends, and the word itself if it
    has none.  ``n_near`` counts the words one edit away, and ``form_n`` is the
    form's ``n``.  An empty table gives an empty result.
    """
    words = stored(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    nearest = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.order") >= 2 * F.col("n")
    formed = stored(
        words.join(nearest, "word", "left").select(
            "word",
            "n",
            F.when(frequent, F.col("best.form")).alias("form"),
            F.when(frequent, -F.col("best.order")).alias("form_n"),
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        ),
        "forms",
    )
    roots = last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of all documents with the more frequent words that they are spelled like."""
    return variants(vocabulary(spark.read.parquet(os.path.join(data_dir, "documents.parquet"))))
