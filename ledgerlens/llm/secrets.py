"""Secrets in texts: known forms, and strings of unusually high entropy.

Everything is a column expression.  Known forms are regular expressions.
Besides them, long strings of one character class are searched with a sliding
window: the Shannon entropy of the window follows from its character counts,
which change by one character in and one out at each step.  A string with a
window above its class's threshold is reported, unless the allow-list knows it
as harmless.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGNMENT = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
MIN_ASSIGNED = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_DIGITS = r"[0-9a-f]{24,}"

WINDOW = 24
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}"
# Character classes, narrowest first, with the bits per character above which a window is suspicious.
CLASSES = ((r"^[0-9]+$", 3.2), (r"^[0-9a-fA-F]+$", 3.0), (r"^[A-Z0-9]+$", 3.7), (r"^", 3.9))
# Harmless strings: words with separators, UUIDs, digests of packages, alphabets.
ALLOWED = (
    r"^(?=[/_=-]*[A-Za-z])[A-Za-z/_=-]+$",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^sha(1|256|384|512)[-=]",
    r"(?i)(abcdefghij|0123456789|example)",
)


def _weight(count: Column) -> Column:
    return count * F.log2(F.greatest(count, F.lit(1)))


def highest_entropy(string: Column) -> Column:
    """The highest entropy, in bits per character, of a window of ``string``, which is ASCII.

    With n of the window's W characters equal to c, the entropy is
    log2(W) - sum(n log2 n) / W.  The sum changes only by the terms of the
    character that enters and the one that leaves.  The counts are the characters
    of a string, at the place of the character counted and one above the count,
    so a step replaces one of them and takes the same time in strings of any length.
    """
    start = F.struct(F.lit("\x01" * 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(1e9).alias("least"))

    def count(state: Column, move: Column) -> Column:
        held = F.ascii(F.substring(state["counts"], move["code"] + 1, F.lit(1))) - 1
        now = held + move["step"]
        total = state["total"] + _weight(now) - _weight(held)
        counts = F.overlay(state["counts"], F.char(now + 1), move["code"] + 1, F.lit(1))
        least = F.when(move["full"], F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(counts.alias("counts"), total.alias("total"), least.alias("least"))

    def moves(codes: Column) -> Column:
        def move(code: Column, step: int, full: Column) -> Column:
            return F.struct(code.alias("code"), F.lit(step).alias("step"), full.alias("full"))

        leaving = F.transform(codes, lambda _, at: F.get(codes, at - WINDOW))
        pairs = F.zip_with(leaving, codes, lambda old, new: F.struct(old.alias("old"), new.alias("new")))
        steps = F.transform(
            pairs, lambda pair, at: F.array(move(pair["old"], -1, F.lit(False)), move(pair["new"], 1, at >= WINDOW - 1))
        )
        return F.filter(F.flatten(steps), lambda x: x["code"].isNotNull())

    # A lambda's argument is computed once, unlike a column that is used repeatedly.
    codes = F.array(F.transform(F.split(string, ""), lambda c: F.ascii(c)))
    least = F.transform(codes, lambda whole: F.aggregate(moves(whole), start, count, lambda state: state["least"]))[0]
    return math.log2(WINDOW) - least / WINDOW


def is_suspicious(string: Column) -> Column:
    """Whether a candidate has a window of high entropy and is not on the allow-list."""
    threshold = F.coalesce(*[F.when(string.rlike(pattern), F.lit(bits)) for pattern, bits in CLASSES])
    harmless = F.lit(False)
    for pattern in ALLOWED:
        harmless = harmless | string.rlike(pattern)
    # Only what the allow-list leaves is searched.
    return F.when(harmless, False).otherwise(highest_entropy(string) >= threshold)


def _spans(order: int, kind: str, text: Column, pattern: str, keep) -> Column:
    """Start, end and kind of the matches of ``pattern`` for which ``keep`` holds, in code points."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(
        F.split(text, pattern, -1), matches, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match"))
    )
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")

    def place(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("place"), end.alias("end"), F.lit(kind).alias("kind"))
        found = F.when(F.coalesce(keep(piece["match"]), F.lit(False)), F.array(span)).otherwise(none)
        return F.struct(end.alias("at"), F.concat(state["found"], found).alias("found"))

    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(text.rlike(pattern), F.aggregate(pieces, start, place, lambda state: state["found"])).otherwise(none)


def _written(spans: str) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``known`` and ``secrets`` to every row: arrays of start, place, end and kind.

    ``known`` has the spans of assigned passwords and tokens (``assign``), cloud
    access keys (``access``) and long hexadecimal strings (``hex``); the matches
    of one kind do not overlap.  ``secrets`` adds strings of high entropy
    (``entropy``) that no known span touches.  Both are sorted by start and then
    by kind in this order.  Positions count code points, ends are exclusive.

    A null or empty text has no spans.  Repeated rows are each searched.  Columns
    named ``known`` or ``secrets`` are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    known = docs.withColumns(
        {
            "_assign": _spans(
                0, "assign", whole, ASSIGNMENT, lambda m: F.length(F.regexp_extract(m, ASSIGNMENT, 2)) >= MIN_ASSIGNED
            ),
            "_access": _spans(1, "access", whole, ACCESS_KEY, lambda m: m.isNotNull()),
            "_hex": _spans(2, "hex", whole, HEX_DIGITS, lambda m: m.isNotNull()),
            "_entropy": _spans(3, "entropy", whole, CANDIDATE, is_suspicious),
        }
    ).withColumn("known", F.array_sort(F.concat("_assign", "_access", "_hex")))
    apart = F.filter(
        "_entropy", lambda x: ~F.exists("known", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))
    )
    return known.withColumn("secrets", F.array_sort(F.concat("known", apart))).drop("_assign", "_access", "_hex", "_entropy")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and places of the secrets in every document."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(docs).select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(_written("known"), 256).alias("base_sha256"),
        _written("secrets").alias("spans"),
    )
