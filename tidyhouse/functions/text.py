"""Text normalization expressions for delivered values.

Every landing column arrives as text. Before anything is parsed, a value that is exactly one of the
missing-value tokens becomes null, and only then is surrounding whitespace removed. All of this is
built from Spark's own string functions, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that mean "no value" when a feed is read: the empty field and the usual spellings of
# not-available / null / not-a-number written by spreadsheet and dataframe tools.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Characters treated as whitespace when stripping: the Unicode White_Space characters plus the
# information separators U+001C..U+001F, which Python's str.strip also removes.
WHITESPACE_CLASS = (
    r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
WHITESPACE = "".join(map(chr, (*range(0x09, 0x0e), *range(0x1c, 0x21), 0x85, 0xa0, 0x1680, *range(0x2000, 0x200b), 0x2028, 0x2029, 0x202f, 0x205f,
                               0x3000)))
_ONLY_WHITESPACE = rf"^{WHITESPACE_CLASS}+$"


def as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def null_if_missing(col: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Null when the whole value equals a missing-value token (compared before stripping)."""
    c = as_column(col)
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def strip(col: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; a blank value becomes the empty string.

    Trimming looks at the ends only, where a regular expression would try every character of every value.
    """
    return F.btrim(as_column(col), F.lit(WHITESPACE))


def clean_text(col: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Missing tokens to null, then strip. Case is kept."""
    return strip(null_if_missing(col, tokens))


def clean_upper(col: Column | str) -> Column:
    return F.upper(clean_text(col))


def clean_lower(col: Column | str) -> Column:
    return F.lower(clean_text(col))


def is_blank(col: Column | str) -> Column:
    """True for a non-empty value made only of whitespace."""
    return as_column(col).rlike(_ONLY_WHITESPACE)


def is_padded(col: Column | str) -> Column:
    """True for a value with leading or trailing whitespace that is not blank."""
    c = as_column(col)
    return c.rlike(rf"^{WHITESPACE_CLASS}|{WHITESPACE_CLASS}$") & ~is_blank(c)
