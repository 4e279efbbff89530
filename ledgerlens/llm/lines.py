"""Removal of lines that repeat, exactly or nearly, across documents.

Nearly equal lines are found by a segment-partition edit join.  A line is cut
into one segment more than the allowed edits, so a line within that many edits
contains at least one of the segments unchanged, and near its old place.  Each
line lists its segments by length and number, and looks up the substrings of
its own that could be a segment of a line as long or shorter.  Lines that meet
are verified by a bit-parallel edit distance that follows only the diagonals
within the allowed edits.  Everything is a column expression.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import stored

MAX_EDITS = 2
# Shorter lines are compared exactly only; two edits could turn one into an unrelated other.
MIN_CHARS = 40
# Documents that a shorter line must be in before it counts as repeated.
SHORT_DOCS = 10
# Letters whose counts tell most lines apart before their texts are compared.
COUNTED = " etanoirshdlwc"
LAST = (1 << 63) - 1


def _start(length: Column, number: int, edits: int) -> Column:
    """Where segment ``number`` of a line of ``length`` characters starts, from 0."""
    return F.floor(length * number / (edits + 1)).cast("int")


def _slot(line: Column, length: Column, number: int, start: Column, edits: int) -> Column:
    """The index key of a substring as segment ``number`` of a line of ``length``."""
    size = _start(length, number + 1, edits) - _start(length, number, edits)
    return F.xxhash64(length, F.lit(number), F.substring(line, start + 1, size))


def segments(line: Column, edits: int) -> Column:
    """Index keys of a line's own segments."""
    length = F.length(line)
    return F.array(*[_slot(line, length, n, _start(length, n, edits), edits) for n in range(edits + 1)])


def lookups(line: Column, edits: int) -> Column:
    """Index keys of the segments that a line at most ``edits`` shorter may share with ``line``,
    without the line's own :func:`segments`.

    If segment n is the first one unchanged, at most n edits lie before it and
    at most ``edits - n`` after it, which leaves few places for it.
    """
    keys = []
    for shorter in range(edits + 1):
        length = F.length(line) - shorter
        for n in range(edits + 1):
            for shift in range(max(-n, shorter - (edits - n)), min(n, shorter + edits - n) + 1):
                if shorter or shift:
                    keys.append(_slot(line, length, n, _start(length, n, edits) + shift, edits))
    return F.array(*keys)


def letter_counts(line: Column) -> Column:
    """A line's length, and its bytes before and after taking out each of the ``COUNTED`` letters in turn.

    All are modulo 16, in four bits each.  The text gets shorter with each letter, and so does the work.
    """

    def add(sizes: Column, size: Column) -> Column:
        return F.shiftleft(sizes, 4).bitwiseOR(size.bitwiseAND(F.lit(15)).cast("long"))

    sizes = F.aggregate(
        F.array(*map(F.lit, COUNTED)),
        F.struct(line.alias("rest"), F.lit(0).cast("long").alias("sizes")),
        lambda state, letter: F.struct(
            F.replace(state["rest"], letter, F.lit("")).alias("rest"),
            add(state["sizes"], F.octet_length(state["rest"])).alias("sizes"),
        ),
        lambda state: add(state["sizes"], F.octet_length(state["rest"])),
    )
    return add(sizes, F.length(line))


def may_be_within(a: Column, b: Column, edits: int) -> Column:
    """Whether the counts of two lines allow ``edits`` edits; each edit changes two counts by one at most."""

    def counts(packed: Column) -> list[Column]:
        length, *sizes = (F.shiftright(packed, 4 * n).bitwiseAND(F.lit(15).cast("long")) for n in range(len(COUNTED) + 2))
        return [length] + [before - after for after, before in zip(sizes, sizes[1:])]

    total = F.lit(0)
    for count_a, count_b in zip(counts(a), counts(b)):
        more = F.pmod(count_a - count_b, F.lit(16))
        total = total + F.least(more, 16 - more)
    return total <= 2 * edits


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether the edit distance of two strings is at most ``edits``.

    Bit k of state d says whether the first j + k - ``edits`` characters of
    ``a`` can become the first j of ``b`` by at most d edits.  A character of ``b``
    moves all diagonals of a state at once.
    """
    width = 2 * edits + 1

    def closed(states: list[Column]) -> Column:
        """Adds what one more edit reaches by skipping a character of ``a``."""
        for d in range(1, edits + 1):
            skipped = states[d - 1].bitwiseOR(F.shiftleft(states[d - 1], 1))
            states[d] = states[d].bitwiseOR(skipped).bitwiseAND(F.lit((1 << width) - 1))
        return F.struct(*[state.cast("int").alias(f"d{d}") for d, state in enumerate(states)])

    def equal_next(first: Column, letter: Column, at: Column) -> Column:
        """Bit k: whether the next characters on diagonal k are equal."""
        equal = F.lit(0)
        for k in range(width):
            equal = equal.bitwiseOR(F.when(F.get(first, at + (k - edits)) == letter, 1 << k).otherwise(0))
        return equal

    def advance(state: Column, equal: Column) -> Column:
        moved = [state["d0"].bitwiseAND(equal)]
        for d in range(1, edits + 1):
            less = state[f"d{d - 1}"]
            moved.append(state[f"d{d}"].bitwiseAND(equal).bitwiseOR(less).bitwiseOR(F.shiftright(less, 1)))
        return closed(moved)

    end = F.length(a) - F.length(b) + edits
    # A lambda's argument is computed once, unlike a column that is used repeatedly.
    reached = F.transform(
        F.array(F.split(a, "")),
        lambda first: F.aggregate(
            F.transform(F.split(b, ""), lambda letter, at: equal_next(first, letter, at)),
            closed([F.lit(1 << edits)] + [F.lit(0)] * edits),
            advance,
            lambda state: F.getbit(state[f"d{edits}"], F.greatest(F.lit(0), F.least(F.lit(2 * edits), end))) == 1,
        ),
    )
    # Splitting an empty string gives one empty character.
    return F.when(F.length(b) == 0, F.length(a) <= edits).when(end.between(0, 2 * edits), reached[0]).otherwise(False)


def near_lines(lines: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """``id`` of every line that is within ``edits`` of a line of an earlier document.

    ``lines`` has distinct ``line``, a unique long ``id``, ``first``, the first
    document of the line, and ``letters``, its :func:`letter_counts`.
    """
    line = F.col("line")
    listed = lines.select(F.explode(segments(line, edits)).alias("key"), F.col("id").alias("a"), F.col("letters").alias("letters_a"))
    looked = lines.select(F.explode(lookups(line, edits)).alias("key"), F.col("id").alias("b"), F.col("letters").alias("letters_b"))
    alike = listed.withColumnsRenamed({"a": "b", "letters_a": "letters_b"})
    # Lines of one length meet in both orders, and one of the two is enough.
    same_length = F.col("letters_a").bitwiseXOR(F.col("letters_b")).bitwiseAND(F.lit(15)) == 0
    once = ~same_length | (F.col("a") < F.col("b"))
    possible = once & may_be_within(F.col("letters_a"), F.col("letters_b"), edits)
    met = [listed.join(other, "key").where(possible).select("a", "b") for other in (alike, looked)]
    pairs = stored(met[0].unionByName(met[1]).distinct(), "line_pairs")
    # Both texts of a pair come from one pass over the lines.
    members = pairs.select(F.explode(F.array("a", "b")).alias("id"), "a", "b")
    side = F.struct("id", "first", "line")
    sides = members.join(lines, "id").groupBy("a", "b").agg(F.min(side).alias("x"), F.max(side).alias("y"))
    near = sides.where(F.col("x.first") != F.col("y.first")).where(within_edits(F.col("x.line"), F.col("y.line"), edits))
    return near.select(F.when(F.col("x.first") > F.col("y.first"), F.col("x.id")).otherwise(F.col("y.id")).alias("id")).distinct()


def recurring_short_lines(short_lines: DataFrame, n_docs: int) -> DataFrame:
    """``line`` and ``first`` document of the short lines that are in more documents than chance explains.

    Written text carries about one bit a character, so a given line of n
    characters turns up by itself in one of 2^n documents.  That spares the
    likes of "Yes." and "}", but not "All rights reserved.".
    """
    counted = short_lines.groupBy("line").agg(F.min("doc").alias("first"), F.count_distinct("doc").alias("documents"))
    by_chance = n_docs / F.pow(F.lit(2.0), F.length("line"))
    return counted.where(F.col("documents") >= F.greatest(F.lit(float(SHORT_DOCS)), by_chance)).select("line", "first")


def without_repeated_lines(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and their number in ``removed_lines``.

    A line of at least ``min_chars`` characters stays in the document with the
    smallest ``doc_id`` that has it, at its first place there.  All its other
    occurrences go, and so does a line within ``edits`` edits of a line in a
    document with a smaller ``doc_id``.  Nearly equal lines within one document,
    such as rows of a table, stay.  Shorter lines go in the same way if they are
    equal and :func:`recurring_short_lines` has them; blank ones stay.

    Null and empty texts are returned as they are.  Rows with one ``doc_id``
    count as one document, and those without as the last.  A column
    ``removed_lines`` is replaced; all others are kept.
    """
    order = F.coalesce("doc_id", F.lit(LAST))
    body = F.xxhash64("text")
    split = F.split("text", "\n")
    long_lines = docs.select(order.alias("doc"), body.alias("body"), F.posexplode(split).alias("place", "line")).where(
        F.length("line") >= min_chars
    )
    lines = stored(
        long_lines.groupBy("line")
        .agg(F.min("doc").alias("first"), F.count("*").alias("times"))
        .withColumns({"id": F.monotonically_increasing_id(), "letters": letter_counts(F.col("line"))}),
        "lines",
    )
    short = F.filter(split, lambda line: (F.length(line) < min_chars) & line.rlike(r"\S"))
    recurring = stored(
        recurring_short_lines(docs.select(order.alias("doc"), F.explode(F.array_distinct(short)).alias("line")), docs.count()),
        "repeated_lines",
    )
    digest = F.unhex(F.md5("line"))
    near = near_lines(lines, edits).withColumn("near", F.lit(True))
    repeated = stored(
        lines.join(near, "id", "left")
        .where("near or times > 1")
        .select(digest.alias("digest"), "first", F.coalesce("near", F.lit(False)).alias("near")),
        "repeated_lines",
    )
    # Ordered by line and place, an occurrence in the line's first document goes if it follows another.
    long_found = long_lines.select("doc", "body", "place", digest.alias("digest")).join(repeated, "digest")
    short_found = (
        docs.select(order.alias("doc"), body.alias("body"), F.posexplode(split).alias("place", "line"))
        .where(F.length("line") < min_chars)
        .join(recurring, "line")
        .select("doc", "body", "place", digest.alias("digest"), "first", F.lit(False).alias("near"))
    )
    found = (
        long_found.unionByName(short_found)
        .groupBy("doc", "body")
        .agg(F.array_sort(F.collect_set(F.struct("digest", "place", (F.col("near") | (F.col("first") != F.col("doc"))).alias("goes")))).alias("found"))
    )
    going = F.filter(
        "found", lambda x, at: x["goes"] | F.coalesce(F.get("found", at - 1)["digest"] == x["digest"], F.lit(False))
    )
    removed = stored(
        found.select("doc", "body", F.transform(going, lambda x: x["place"]).alias("_removed")).where(F.size("_removed") > 0),
        "removed_lines",
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("_removed"))
    cleaned = F.transform(F.array(split), lambda whole: F.concat_ws("\n", F.transform(kept, lambda at: F.get(whole, at))))[0]
    others = [c for c in docs.columns if c.lower() != "removed_lines"]
    keyed = docs.select(*others, order.alias("_doc"), body.alias("_body"))
    matched = keyed.join(removed.withColumnsRenamed({"doc": "_doc", "body": "_body"}), ["_doc", "_body"], "left")
    return matched.select(
        *[F.when(F.col("_removed").isNull(), F.col(c)).otherwise(cleaned).alias(c) if c == "text" else c for c in others],
        F.coalesce(F.size("_removed"), F.lit(0)).cast("long").alias("removed_lines"),
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text after line dedup and the number of lines taken out."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return without_repeated_lines(docs.select("doc_id", "text"))
