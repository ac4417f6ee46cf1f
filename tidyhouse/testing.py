"""Helpers to compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

from pyspark.sql import DataFrame

TABLES = ("raw_customers", "raw_orders", "raw_events", "feed_files", "wh_customer", "wh_order", "wh_event",
          "wh_daily_sales")


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return str(value.normalize()) if value == value.to_integral() else str(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def _decimal_text(value):
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f")
    return value


def compare(df: DataFrame, sql: str, base_dir: str, ordered: bool = False) -> list[str]:
    """Differences between the Spark result and the DuckDB statement (empty when equal)."""
    cols, expected = duckdb_rows(sql, base_dir)
    actual = df.collect()
    problems = []
    if cols != df.columns:
        problems.append(f"columns differ: spark {df.columns} vs sql {cols}")
    def norm(rows):
        return [tuple(_decimal_text(normalize(v)) for v in r) for r in rows]

    a, e = norm(actual), norm(expected)
    if ordered:
        if a != e:
            problems.append("row order or content differs")
    ca, ce = Counter(a), Counter(e)
    if ca != ce:
        extra, missing = ca - ce, ce - ca
        problems.append(f"{sum(extra.values())} rows only in spark, e.g. {list(extra)[:3]}; "
                        f"{sum(missing.values())} only in sql, e.g. {list(missing)[:3]}")
    return problems
