"""Phrases, spelling variants and personal data against plain versions.

All texts, names, addresses and numbers are made up for these tests.
"""

import random
import re
import zlib
from collections import Counter
from fractions import Fraction
from itertools import product

import pytest

from ledgerlens.llm import phrases, pii, spelling

DOCS = "doc_id long, lang string, text string"


def plain_collocations(rows, min_count):
    """The contents of ``phrases.collocations`` computed from all phrases."""
    counts = Counter()
    for _, lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und", ()] += len(words)
            counts.update((lang or "und", tuple(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    frequent = {(lang, phrase): n for (lang, phrase), n in counts.items() if n >= min_count and len(phrase) > 1}
    found = {}
    for (lang, phrase), a in frequent.items():
        parts = [(lang, phrase[i:j]) for i in range(len(phrase)) for j in range(i + 1, len(phrase) + 1)]
        cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
        scored = [(int(Fraction(2_000_000 * a, l + r)), k, l, r) for k, (l, r) in enumerate(cuts)]
        found[lang, " ".join(phrase)] = (*min(scored), a, counts[lang, ()])
        for part in parts:
            if len(part[1]) < len(phrase) and 100 * a >= 80 * counts[part]:
                found.setdefault("absorbed", set()).add((part[0], " ".join(part[1])))
    absorbed = found.pop("absorbed", set())
    return {key: (a, l, r, n, score) for key, (score, _, l, r, a, n) in found.items() if key not in absorbed}


@pytest.mark.parametrize("share", [0.05, 0.5])
def test_phrases_equal_plain_counts_whatever_the_sample(spark, share, monkeypatch):
    draw = random.Random(11)
    sentence = "In the long run, Of Course it is".split(" ")
    rows = []
    for i in range(400):
        words = [draw.choice("a b c d é the of".split()) for _ in range(draw.randint(0, 30))]
        words[3:3] = sentence if i % 7 == 0 else [draw.choice([".", "x\ty", "z\x0bz", "rare%d" % i])]
        rows.append((i, draw.choice(["en", "fr", None]), " ".join(words)))
    rows += [(900, "en", None), (901, "de", ""), (902, "de", " . ")] + rows[:20]
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 300)
    monkeypatch.setattr(phrases.frequent_phrases, "__defaults__", (30, 4, share))
    found = phrases.collocations(spark.createDataFrame(rows, DOCS).repartition(5), min_count=12).collect()
    wanted = plain_collocations(rows, 12)
    assert {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in found} == wanted
    for lang in ("en", "fr", "und"):
        ranked = [r.phrase for r in sorted(found, key=lambda r: r["rank"]) if r.lang == lang]
        order = sorted((p for x, p in wanted if x == lang), key=lambda p: (-wanted[lang, p][4], -wanted[lang, p][0], p.encode()))
        assert ranked == order


def test_only_the_best_phrases_of_a_language_are_returned(spark):
    rows = [(i, "en", "good morning. good night. see you") for i in range(5)]
    found = phrases.collocations(spark.createDataFrame(rows, DOCS), min_count=5, best=2).collect()
    assert sorted((r["rank"], r.phrase) for r in found) == [(1, "see you"), (2, "good morning")]


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("crowd", [50_000, 3])
def test_near_words_equal_all_pairs(spark, crowd):
    draw = random.Random(12)
    words = {"".join(draw.choice("abcé") for _ in range(draw.randint(1, 8))) for _ in range(500)} | {"a" * 300, "a" * 301}
    rows = [(word, draw.randint(1, 99)) for word in sorted(words)]
    found = spelling.near_words(spark.createDataFrame(rows, "word string, n long"), crowd).collect()
    assert sorted((r.word, r.near, r.near_n) for r in found) == sorted((a, b, n) for (a, _), (b, n) in product(rows, rows) if is_near(a, b))


def test_variants_follow_their_forms_to_the_root(spark):
    rows = [("colour", 100), ("color", 40), ("colors", 20), ("colorz", 20), ("dolors", 10), ("other", 5)]
    found = {r.word: (r.form, r.root, r.n_near, r.form_n) for r in spelling.variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert found == {
        "colour": (None, "colour", 1, None),
        "color": ("colour", "colour", 3, 100),
        "colors": ("color", "colour", 3, 40),
        "colorz": ("color", "colour", 2, 40),
        "dolors": ("colors", "colour", 1, 20),
        "other": (None, "other", 0, None),
    }


def test_vocabulary_drops_a_character_where_the_checksum_says(spark):
    rows = [(i, "en", "Straßen ÉCOLE école façade façade") for i in range(300)] + [(None, "en", "façade"), (1, "en", None)]
    wanted = Counter()
    for i, _, text in rows:
        for run in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            wanted[run if h % 97 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    found = dict(map(tuple, spelling.vocabulary(spark.createDataFrame(rows, DOCS)).collect()))
    assert found == {word: n for word, n in wanted.items() if n >= 3 and len(word) >= 5}


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub(r"\D", "", m)) <= 19 and pii.passes_luhn(m)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15),
}


def test_known_personal_data_equals_plain_patterns():
    draw = random.Random(13)
    parts = ["a", "b.c", "@", ".", "-", " ", "+", "4", "0", "17", "255", "1.2.3.4", "4111111111111111", "+1 (212) 555", "é", "_", "x@y.z"]
    for _ in range(30_000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(1, 14)))
        wanted = [
            (m.start(), place, m.end(), kind)
            for place, (kind, (pattern, keep)) in enumerate(PLAIN.items())
            for m in re.finditer(pattern, text)
            if keep(m[0])
        ]
        found = [(s["start"], s["end"], s["kind"]) for s in pii.personal_spans(text) if s["known"]]
        assert found == [(start, end, kind) for start, _, end, kind in sorted(wanted)], text


def test_checksums_and_nearby_words_confirm_other_spans():
    def found(text):
        return [(s["kind"], text[s["start"] : s["end"]], s["known"]) for s in pii.personal_spans(text)]

    assert found("IBAN DE89 3704 0044 0532 0130 00 OK") == [("iban", "DE89 3704 0044 0532 0130 00", False)]
    assert found("IBAN DE89 3704 0044 0532 0130 01 OK") == []
    assert found("4111111111111111 5500-0000-0000-0004 7") == [
        ("card", "4111111111111111", False), ("card", "5500-0000-0000-0004", False)
    ]
    assert found("my SSN is 123-45-6789") == [("social_security", "123-45-6789", False)] and found("part 123-45-6789") == []
    assert found("Tel. 030 123 4567") == [("national_phone", "030 123 4567", False)] and found("030 123 4567 pieces") == []
    near, far = (pii.personal_spans(text)[0]["score"] for text in ("server 10.0.0.1", "version 10.0.0.1"))
    assert near > far


@pytest.mark.parametrize("unit", ["a", "1", "1.", "1 ", "+1", "+1(", "a@", "a.b-", "AB12 ", "@a.b", "12-"])
def test_long_strings_take_no_longer_than_others(unit):
    pii.personal_spans(unit * (1_000_000 // len(unit)))


def test_personal_data_of_odd_rows(spark):
    rows = [(1, "en", None), (2, "en", ""), (3, "en", "𝄞 a@b.example"), (3, "en", "𝄞 a@b.example")]
    docs = spark.createDataFrame(rows, DOCS).withColumnRenamed("lang", "personal_data")
    found = pii.find_personal_data(docs).collect()
    assert sorted((r.doc_id, [(s.start, s.end) for s in r.personal_data]) for r in found) == [(1, []), (2, []), (3, [(2, 13)]), (3, [(2, 13)])]


@pytest.mark.parametrize(
    "job", [phrases.collocations, pii.find_personal_data, lambda docs: spelling.variants(spelling.vocabulary(docs))]
)
def test_empty_tables_stay_empty(spark, job):
    assert job(spark.createDataFrame([], DOCS)).collect() == []
