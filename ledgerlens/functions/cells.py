"""Column expressions for cleaning and reading spreadsheet cells.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() removes it: ASCII tab to carriage
# return, the file/group/record/unit separators, space, NEL, no-break space,
# Ogham space, the en quad to hair space block, line and paragraph separators,
# narrow no-break space, medium mathematical space and the ideographic space.
WHITESPACE_CLASS = (
    r"[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
_EDGE_SPACE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
# The same characters listed one by one, for trimming without a regex.
WHITESPACE_CHARS = (
    "".join(chr(c) for c in range(0x09, 0x0E))
    + "".join(chr(c) for c in range(0x1C, 0x21))
    + "\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Full-width digits U+FF10..U+FF19 and their ASCII counterparts.
FULLWIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"

# Python float() syntax: digits with single underscores between them, an
# optional fraction and exponent, or the words inf, infinity and nan.
_DIGITS = r"[0-9](?:_?[0-9])*"
LENIENT_NUMBER = (
    rf"^[+-]?(?:(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
    r"|(?i:inf|infinity|nan))$"
)

# A plain signed decimal number, as the warehouse accepts it.
DECIMAL_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"
# The same with at most two fraction digits.
MONEY_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]{0,2})?|\.[0-9]{1,2})$"

# Accepted business date layouts: yyyy-M-d, yyyy/M/d and yyyy年M月d日.
DATE_LAYOUT = r"^([0-9]{4})(?:-([0-9]{1,2})-([0-9]{1,2})|/([0-9]{1,2})/([0-9]{1,2})|年([0-9]{1,2})月([0-9]{1,2})日)$"

# Own and counterparty account numbers: 8 to 32 ASCII digits.
ACCOUNT_PATTERN = r"^[0-9]{8,32}\z"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (like ``str.strip``).

    A character-set trim, not a regex, so it stays cheap on every cell."""
    return F.btrim(col_(c), F.lit(WHITESPACE_CHARS))


def clean_text(c: Column | str) -> Column:
    """Stripped text, with an empty result turned into null."""
    return F.nullif(strip_unicode(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True when the cell is null or holds only white space."""
    return clean_text(c).isNull()


def normalize_currency(c: Column | str) -> Column:
    """Upper-cased, stripped currency; a null cell reads as ``NAN``."""
    return F.coalesce(strip_unicode(F.upper(col_(c))), F.lit("NAN"))


def lenient_amount(c: Column | str) -> Column:
    """The cell as a double the way the admission precheck reads it.

    Surrounding white space is ignored, full-width digits count as digits and
    single underscores may separate digits.  Anything that is not a number,
    null and NaN all read as 0.0; infinities stay infinite.
    """
    text = F.translate(strip_unicode(col_(c)), FULLWIDTH_DIGITS, ASCII_DIGITS)
    value = F.when(
        text.rlike(LENIENT_NUMBER),
        F.regexp_replace(text, "_", "").try_cast("double"),
    )
    return F.coalesce(F.nanvl(value, F.lit(0.0)), F.lit(0.0))


def finite_or_zero(x: Column) -> Column:
    """A double with NaN and infinities replaced by 0.0."""
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(0.0)).otherwise(x)


def decimal_amount(c: Column | str) -> Column:
    """decimal(20,2) of a plain signed number (extra fraction digits round)."""
    text = strip_unicode(col_(c))
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("decimal(20,2)"))


def money_amount(c: Column | str) -> Column:
    """decimal(20,2) of a signed number with at most two fraction digits."""
    text = strip_unicode(col_(c))
    return F.when(text.rlike(MONEY_NUMBER), text.try_cast("decimal(20,2)"))


def parse_biz_date(c: Column | str) -> Column:
    """The business date of a cell in an accepted layout, else null.

    Month and day take one or two digits, the year four; impossible calendar
    dates such as 2023-02-30 are null.
    """
    text = strip_unicode(col_(c))
    dashed = F.translate(text, "/年月日", "--- ")
    parts = F.split(F.rtrim(dashed), "-")
    iso = F.concat_ws(
        "-", parts.getItem(0), F.lpad(parts.getItem(1), 2, "0"), F.lpad(parts.getItem(2), 2, "0")
    )
    return F.when(text.rlike(DATE_LAYOUT), F.try_to_date(iso, "yyyy-MM-dd"))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(col_(c), "month")


def month_no(c: Column | str) -> Column:
    """Months since year 0: year * 12 + month, for calendar arithmetic."""
    d = col_(c)
    return F.year(d) * 12 + F.month(d)


def mask_account(c: Column | str, keep: int = 4) -> Column:
    """Show the last ``keep`` characters and hide the rest with ``*``."""
    x = col_(c)
    n = F.char_length(x)
    return F.when(
        n > keep, F.concat(F.repeat(F.lit("*"), n - keep), F.substring(x, -keep, keep))
    ).otherwise(F.repeat(F.lit("*"), n))


def txn_key(*cols: Column | str) -> Column:
    """SHA-256 business key of the given columns; nulls are kept distinct."""
    return F.sha2(F.to_json(F.array(*(col_(c).cast("string") for c in cols))), 256)


def lineage_id(*cols: Column | str) -> Column:
    """A 64-bit surrogate id of lineage columns.  Hashes may collide, so it is
    a handle for display and joins go on the lineage itself."""
    return F.xxhash64(*(col_(c) for c in cols))
