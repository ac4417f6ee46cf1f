"""Column expressions on small hand-built values, including odd ones."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidyhouse.functions.money import to_eur
from tidyhouse.functions.parse import parse_amount, parse_flag, parse_id, parse_instant
from tidyhouse.functions.text import clean_lower, clean_text, clean_upper, is_blank, is_padded


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_missing_tokens_are_null_before_stripping(spark):
    out = one_column(spark, ["NA", " NA ", "", "null", "#N/A N/A", "-nan", "x", None], clean_text)
    assert out == [None, "NA", None, None, None, None, "x", None]


def test_strip_removes_unicode_whitespace_and_keeps_blank_as_empty(spark):
    out = one_column(spark, ["  abc\t　", "  ", " a b ", "\x1cz\x1f"], clean_text)
    assert out == ["abc", "", "a b", "z"]


def test_strip_looks_at_the_ends_only(spark):
    cleaned = spark.createDataFrame([("\u2003a\u2003b\r\n",)], "v string").select(clean_text("v"))
    assert cleaned.first()[0] == "a\u2003b"
    assert "regexp" not in cleaned._jdf.queryExecution().optimizedPlan().toString()


def test_case_mapping(spark):
    assert one_column(spark, [" pl ", "éire", "NA"], clean_upper) == ["PL", "ÉIRE", None]
    assert one_column(spark, [" A.B@X.COM "], clean_lower) == ["a.b@x.com"]


def test_ids_accept_whole_numbers_in_any_notation(spark):
    values = ["1001", "1001.0", "1.001e3", "20.001e3", "+7", "-3", "1001.5", "1,001", "abc", "1e19",
              "9223372036854775807", "", None, "1d"]
    out = one_column(spark, values, lambda c: parse_id(clean_text(c)))
    assert out == [1001, 1001, 1001, 20001, 7, -3, None, None, None, None, 9223372036854775807, None, None, None]


def test_instants_are_utc_and_strict(spark):
    values = ["2026-07-01T10:00:00+02:00", "2026-07-01 10:00:00", "2026-07-01T10:00:00Z", "2026-07-01",
              "2026-07-01T10:00", "2026-07-01T10:00:00.123456+00:00", "2026-02-30T10:00:00", "31/07/2026 10:00",
              "2026", "12:30:00", "not_a_timestamp"]
    out = one_column(spark, values, lambda c: parse_instant(clean_text(c)))
    assert out[:6] == [dt.datetime(2026, 7, 1, 8), dt.datetime(2026, 7, 1, 10), dt.datetime(2026, 7, 1, 10),
                       dt.datetime(2026, 7, 1), dt.datetime(2026, 7, 1, 10), dt.datetime(2026, 7, 1, 10, 0, 0, 123456)]
    assert out[6:] == [None] * 5


def test_amounts_refuse_non_finite_and_locale_forms(spark):
    values = ["12.50", "1e2", "-1.00", "0", "NaN", "inf", "1d", "12,50", "1e400", None]
    out = one_column(spark, values, lambda c: parse_amount(clean_text(c)))
    assert out == [12.5, 100.0, -1.0, 0.0, None, None, None, None, None, None]


def test_flags(spark):
    out = one_column(spark, ["True", "false", "1", "0", "TRUE", "yes", "", None], lambda c: parse_flag(clean_text(c)))
    assert out == [True, False, True, False, True, None, None, None]


def test_blank_and_padded(spark):
    df = spark.createDataFrame([("  ",), (" a",), ("a",), ("",)], "v string")
    rows = df.select(is_blank("v"), is_padded("v")).collect()
    assert [tuple(r) for r in rows] == [(True, False), (False, True), (False, False), (False, False)]


def test_eur_rounding_uses_the_double_product(spark):
    df = spark.createDataFrame([(1.50, "PLN"), (0.01, "PLN"), (12.345, "EUR"), (2.675, "EUR"), (10.0, "USD")],
                               "amount double, currency string")
    out = [r[0] for r in df.select(to_eur("amount", "currency")).collect()]
    # 1.50 * 0.23 is 0.34499999999999997 as a double, so it rounds down; 12.345 * 100 is exactly
    # 1234.5 and goes to the even cent.
    assert out == [Decimal("0.34"), Decimal("0.00"), Decimal("12.34"), Decimal("2.68"), None]
