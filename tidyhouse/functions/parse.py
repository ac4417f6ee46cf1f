"""Typed parsing of cleaned text: ids, instants, amounts and flags.

Each parser takes text that already went through ``text.clean_text`` and returns null for anything
it does not accept, instead of failing the batch. Grammar guards (``rlike``) run before Spark's own
casts, because a bare cast accepts forms that are not wanted here (``1d`` as a double, ``2026`` or
``12:30:00`` as a timestamp).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyhouse.functions.text import as_column

# Plain decimal or exponent notation, with an optional sign.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Calendar date, optionally followed by a time (T or space, HH:MM, optional seconds and fraction)
# and an optional UTC offset (Z or +-HH:MM).
INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)
# A time to the minute followed by an offset: the one accepted form Spark's cast refuses.
_MINUTES_WITH_OFFSET = r"^.{10}[T ][0-9]{2}:[0-9]{2}(Z|[+-])"

TRUE_SPELLINGS = ("true", "1")
FALSE_SPELLINGS = ("false", "0")


def parse_id(col: Column | str) -> Column:
    """Whole number that fits 64 bits, written as a decimal or in exponent form; else null.

    The value goes through a wide decimal so that ``1.001e3`` gives 1001 without the digit loss
    of a double. Only forms that the decimal holds exactly get there: digits with nothing but zeros
    after the point, or an exponent that leaves no more fraction digits than the decimal has. Most ids
    are plain digits and need none of this.
    """
    c = as_column(col)
    fraction = F.length(F.regexp_extract(c, r"\.([0-9]*?)0*[eE]", 1))
    exponent = F.regexp_extract(c, r"[eE]([+-]?[0-9]+)$", 1).try_cast("int")
    kept = F.when(c.rlike(r"^[+-]?([0-9]+(\.0*)?|\.0+)$"), True).when(c.rlike(r"[eE]"), fraction - exponent <= 18)
    exact = F.when(c.rlike(NUMBER_PATTERN) & kept, c.try_cast("decimal(38,18)"))
    return F.when(c.rlike(r"^[0-9]{1,18}$"), c.try_cast("bigint")).when(exact == F.floor(exact), exact.try_cast("bigint"))


def parse_instant(col: Column | str) -> Column:
    """ISO-8601 date or date-time to a UTC instant; a value with no offset is taken as UTC.

    After the grammar guard, Spark's cast does the work (one regular expression and one cast per
    value); a minute-precision time with an offset first gets explicit seconds. Values without an
    offset are read in the session time zone, which every job pins to UTC. Impossible dates such
    as 2026-02-30 give null.
    """
    c = as_column(col)
    seconds_added = F.when(c.rlike(_MINUTES_WITH_OFFSET), F.regexp_replace(c, r"^(.{16})", "$1:00")).otherwise(c)
    return F.when(c.rlike(INSTANT_PATTERN), seconds_added.try_cast("timestamp"))


def parse_amount(col: Column | str) -> Column:
    """Plain decimal or exponent notation as a finite double; NaN, infinity and junk give null."""
    c = as_column(col)
    value = F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_flag(col: Column | str) -> Column:
    """``true``/``1`` and ``false``/``0`` in any letter case; anything else is null."""
    c = F.lower(as_column(col))
    return F.when(c.isin(*TRUE_SPELLINGS), F.lit(True)).when(c.isin(*FALSE_SPELLINGS), F.lit(False))


def utc_day(col: Column | str) -> Column:
    """UTC calendar day of an instant (the session time zone is pinned to UTC by the jobs)."""
    return F.to_date(as_column(col))
