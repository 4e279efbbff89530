"""Personal data in texts.

Regular expressions propose spans, checksums confirm those that have one (Luhn
for payment cards, modulo 97 for bank accounts), and words nearby raise or lower
the score.  Every pattern takes time in proportion to the text, whatever it holds.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Kinds that are reported wherever their pattern and checks hold, in the order of equal starts.
KNOWN = ("email", "ip", "card", "phone")

# An address is found from its "@" on; LOCAL are the characters that may stand before it.
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGITS = re.compile(r"[0-9]++(?:[\x20-][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}")
NATIONAL_PHONE = re.compile(r"(?<![0-9+(-])\(?[0-9]{2,5}\)?[ ./-][0-9]{2,4}(?:[ ./-][0-9]{2,4}){1,3}(?![0-9])")
SOCIAL_SECURITY = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

# Lengths of international bank account numbers by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "CH": 21,
    "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FO": 18,
    "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23,
    "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27,
    "MD": 24, "ME": 22, "MK": 19, "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25,
    "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "TN": 24, "TR": 26, "UA": 29,
}

# Score of a span before its surroundings count, and the words nearby that speak for it.
PRIOR = {"email": 0.8, "ip": 0.5, "card": 0.7, "phone": 0.6, "iban": 0.8, "national_phone": 0.3, "social_security": 0.3}
SPEAKS_FOR = {
    "email": r"e-?mail|contact|write|kontakt|courriel|correo",
    "ip": r"ip|address|host|server|client|login|adresse",
    "card": r"card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": r"phone|tel|mobile|cell|call|fax|telefon|téléphone|teléfono|handy",
    "iban": r"iban|account|bank|konto|compte|cuenta|transfer",
    "national_phone": r"phone|telephone|tel|mobile|cell|call|fax|telefon|téléphone|teléfono|handy",
    "social_security": r"ssn|social security",
}
SPEAKS_FOR = {kind: re.compile(rf"(?<!\w)(?:{words})(?!\w)", re.IGNORECASE) for kind, words in SPEAKS_FOR.items()}
SPEAKS_AGAINST = re.compile(r"(?<!\w)(?:version|release|example|isbn|order|invoice|test|sample)(?!\w)", re.IGNORECASE)
NEARBY_CHARS = 40
NEARBY_WEIGHT = 0.3
# Spans of other kinds need this score.
MIN_SCORE = 0.5


def passes_luhn(number: str) -> bool:
    """Whether the digits of ``number`` have a valid Luhn check digit."""
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Whether an international bank account number, written without spaces, has valid check digits."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for domain in DOMAIN.finditer(text):
        before = text[free : domain.start()]
        local = len(before) - len(before.rstrip(LOCAL))
        if local:
            yield domain.start() - local, domain.end()
        free = domain.end() if local else domain.start() + 1


def is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def is_phone(text: str) -> bool:
    return 10 <= sum(map(str.isdigit, text)) <= 15


def is_card(text: str) -> bool:
    # A card number has at most one separator a digit, so longer strings need no count.
    return 14 <= len(text) <= 37 and 14 <= sum(map(str.isdigit, text)) <= 19 and passes_luhn(text)


def cards_within(digits: re.Match) -> Iterator[tuple[int, int]]:
    """Card numbers among several numbers that only spaces or hyphens part."""
    groups = [(m.start() + digits.start(), m.end() + digits.start()) for m in re.finditer("[0-9]+", digits[0])]
    at = 0
    while at < len(groups):
        taken = 1
        # Cards are printed in one piece, in fours, or as 4, 6 and 5 digits.
        for sizes in ((None,), (4, 4, 4, 4), (4, 6, 5)):
            parts = groups[at : at + len(sizes)]
            if len(parts) == len(sizes) and all(size in (None, end - start) for size, (start, end) in zip(sizes, parts)):
                start, end = parts[0][0], parts[-1][1]
                if is_card(digits.string[start:end]):
                    yield start, end
                    taken = len(sizes)
                    break
        at += taken


def ibans(text: str) -> Iterator[tuple[int, int]]:
    for match in IBAN.finditer(text):
        places = [i for i in range(match.start(), match.end()) if text[i] != " "]
        size = IBAN_LENGTHS.get(match[0][:2], 99)
        if len(places) >= size and not text[places[size - 1] + 1 : places[size - 1] + 2].isalnum():
            if passes_mod_97("".join(text[i] for i in places[:size])):
                yield match.start(), places[size - 1] + 1


def score(text: str, kind: str, start: int, end: int) -> float:
    """How likely a span is personal data, from its kind and the words around it."""
    nearby = f"{text[max(0, start - NEARBY_CHARS) : start]}\n{text[end : end + NEARBY_CHARS]}"
    weight = bool(SPEAKS_FOR[kind].search(nearby)) - bool(SPEAKS_AGAINST.search(nearby))
    return round(min(1.0, max(0.0, PRIOR[kind] + NEARBY_WEIGHT * weight)), 2)


def personal_spans(text: str) -> list[dict]:
    """Spans of personal data in ``text`` by start; ``known`` are those of the ``KNOWN`` kinds."""
    known = [(start, 0, end, "email") for start, end in emails(text)]
    known += [(m.start(), 1, m.end(), "ip") for m in IP.finditer(text) if is_ip(m[0])]
    proposed = []
    for digits in DIGITS.finditer(text):
        if is_card(digits[0]):
            known.append((digits.start(), 2, digits.end(), "card"))
        elif len(digits[0]) > 14:
            proposed += [(start, 2, end, "card") for start, end in cards_within(digits)]
    known += [(m.start(), 3, m.end(), "phone") for m in PHONE.finditer(text) if is_phone(m[0])]
    proposed += [(start, 4, end, "iban") for start, end in ibans(text)]
    proposed += [(m.start(), 5, m.end(), "social_security") for m in SOCIAL_SECURITY.finditer(text)]
    proposed += [(m.start(), 6, m.end(), "national_phone") for m in NATIONAL_PHONE.finditer(text)]

    found = [(span, score(text, span[3], span[0], span[2]), True) for span in known]
    taken = bytearray(len(text) if proposed else 0)
    for start, _, end, _ in known if proposed else ():
        taken[start:end] = b"1" * (end - start)
    for span in sorted(proposed):
        start, _, end, kind = span
        if not any(taken[start:end]) and (value := score(text, kind, start, end)) >= MIN_SCORE:
            found.append((span, value, False))
            taken[start:end] = b"1" * (end - start)
    return [
        {"start": start, "end": end, "kind": kind, "score": value, "known": is_known}
        for (start, _, end, kind), value, is_known in sorted(found)
    ]


SPAN = StructType().add("start", "integer").add("end", "integer").add("kind", "string").add("score", "double").add("known", "boolean")


@F.pandas_udf(ArrayType(SPAN))
def _personal_spans(texts: pd.Series) -> pd.Series:
    return texts.map(personal_spans)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``personal_data`` to every row: an array of start, end, kind, score and known.

    E-mail and network addresses, payment cards and international phone numbers
    are ``known`` kinds and always reported; the matches of one kind do not
    overlap.  Bank accounts, cards among other numbers, national phone and social
    security numbers are added if their score is at least ``MIN_SCORE`` and they
    touch no other span.  Positions count code points, ends are exclusive.

    A null or empty text has no spans.  Repeated rows are each searched.  A
    column ``personal_data`` is replaced; all others are kept.
    """
    return docs.withColumn("personal_data", _personal_spans(F.coalesce(F.col(text), F.lit(""))))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and places of the personal data in every document."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", "personal_data", F.filter("personal_data", lambda x: x["known"]).alias("known"))

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(spans: str) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))

    return found.select(
        "doc_id", *map(count, KNOWN), F.sha2(written("known"), 256).alias("base_sha256"), written("personal_data").alias("spans")
    )
