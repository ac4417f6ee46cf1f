"""Catching up on many days at once gives what one load after the other gives. All rows are made up for these tests."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from tidyhouse.operators import merge as M
from tidyhouse.plans import warehouse
from tidyhouse.sources.schemas import DIM_CUSTOMER, FCT_EVENT, FCT_ORDER, FEED_FILES, LANDING_SCHEMAS, MART_DAILY_SALES

UTC = dt.timezone.utc
FIRST = dt.date(2026, 7, 1)


def made_up_base(spark, base: str, days: int) -> str:
    """Feeds of ``days`` days that correct, repeat and move earlier rows, on a small warehouse with a stale mart."""
    pick, at = random.Random(4), lambda day, hour=0: dt.datetime(2026, 7, day, hour, tzinfo=UTC)
    text = lambda t: t.strftime("%Y-%m-%dT%H:%M:%SZ")
    files, customers, orders, events = [], [], [], []
    for n in range(days):
        for k, (feed, lines) in enumerate((("customers", customers), ("orders", orders), ("events", events))):
            file_id = 10 * n + k
            files.append((file_id, feed, f"{feed}-{n}", FIRST + dt.timedelta(n), at(n + 2), 1))
            for line_no in range(1, 4 if k == 0 else 13):
                customer, stamp = str(pick.choice([*range(1, 8), ""])), text(at(pick.randint(1, 5), pick.randint(0, 23)))
                lines.append((file_id, line_no, *{
                    "customers": (customer, stamp, pick.choice(["PL", "DE", None]), "a@x", "true"),
                    "orders": (str(pick.randint(1, 15)), customer, stamp, text(at(pick.randint(1, 6), pick.randint(0, 3))),
                               pick.choice(["paid", "paid", "refunded", "odd"]), str(pick.randint(1, 50)), "0.5", pick.choice(["EUR", "PLN"])),
                    "events": (f"e{pick.randint(1, 20)}", customer, stamp, pick.choice(["purchase", "view_product", "odd"]), "3", "web")}[feed]))
            lines.append(lines[-1])  # a retry copy
    orders_stored = [(i, c, at(2), u, "paid", *map(Decimal, (10, 0, 10)), at(1)) for i, c, u in ((1, 1, None), (2, 2, at(3)), (90, 99, at(3)), (3, None, at(1)))]
    mart = [(dt.date(2026, 7, d), 9, 9, Decimal(9), Decimal(9), Decimal(1), Decimal(0), at(1)) for d in (2, 20)]
    tables = {"feed_files": (files, FEED_FILES), "wh_customer": ([(i, at(1), None, None, True, at(1)) for i in (1, 50)], DIM_CUSTOMER),
              "wh_order": (orders_stored, FCT_ORDER), "wh_event": ([(e, 1, at(1), "purchase", 1, None, at(1)) for e in ("e1", "old")], FCT_EVENT),
              "wh_daily_sales": (mart, MART_DAILY_SALES)}
    tables |= {f"raw_{feed}": (rows, LANDING_SCHEMAS[feed]) for feed, rows in (("customers", customers), ("orders", orders), ("events", events))}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    return base


def in_order(df, columns=None):
    return sorted(map(tuple, df.select(*(columns or df.columns)).collect()), key=repr)


def test_a_repeated_key_in_one_of_the_batches_is_refused(spark):
    source = lambda *rows: spark.createDataFrame(rows, "customer_id long, held_from date")
    M.require_unique_key(source((1, FIRST), (1, FIRST + dt.timedelta(1))), "customer_id", M.FROM)
    for bad in ((1, FIRST), (None, FIRST)):
        with pytest.raises(M.SourceKeyError):
            M.require_unique_key(source((1, FIRST), bad), "customer_id", M.FROM)
