"""Buyers, medians, sessions and lines on small made-up rows, compared with a plain count of everything."""

import datetime as dt
import random
import statistics
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidyhouse.plans import buyers
from tidyhouse.plans.activity import peak_sessions
from tidyhouse.plans.identity import identity_groups, one_edit_apart
from tidyhouse.plans.reference_sql import BUYERS_ANY_PERIOD_SQL
from tidyhouse.sources.schemas import FCT_ORDER
from tidyhouse.testing import duckdb_rows

UTC = dt.timezone.utc
DAY = dt.timedelta(days=1)
START = dt.datetime(2026, 7, 1, 12, tzinfo=UTC)


def orders_of(spark, rows):
    """Orders of (customer, day number or None, status)."""
    at = lambda day: None if day is None else START + day * DAY
    return spark.createDataFrame([(i, c, at(d), at(d), s, *[Decimal(1)] * 3, START) for i, (c, d, s) in enumerate(rows)], FCT_ORDER)


@pytest.fixture(scope="module")
def bought():
    chance = random.Random(9)
    rows = [(chance.choice([1, 1, 2, 3, 4, None]), chance.choice([*range(0, 9), 40, 41, 99, None]), chance.choice(["paid", "paid", "refunded"])) for _ in range(80)]
    return [*rows, *((c, 60, "paid") for c in range(100, 3100))]


@pytest.mark.parametrize("days", [1, 3, 28])
def test_active_buyers_equal_a_recount_of_every_day(spark, bought, days):
    real = [(c, d) for c, d, s in bought if s == "paid" and None not in (c, d)]
    recount = {d: len({c for c, at in real if d - days < at <= d}) for d in range(max(d for _, d in real) + 1)}
    found = {(r.dt - START.date()).days: r.active_buyers for r in buyers.active_buyers(orders_of(spark, bought), days).collect()}
    assert found == {d: n for d, n in recount.items() if n}


def test_sketches_answer_any_range(spark, bought):
    day = lambda n: (START + n * DAY).date()
    ranges = [(day(0), day(99)), (day(60), day(60)), (day(0), day(8)), (day(50), day(55)), (day(0), day(8))]
    found = buyers.buyers_of(buyers.daily_buyer_sketches(orders_of(spark, bought)), ranges).collect()
    assert len(found) == 4
    for r in found:
        exact = len({c for c, d, s in bought if s == "paid" and None not in (c, d) and r.start_date <= day(d) <= r.end_date})
        assert abs(r.approx_buyers - exact) <= 0.05 * exact


def test_estimates_of_calendar_periods_are_close(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    exact = {(start, end): n for start, end, n in duckdb_rows(BUYERS_ANY_PERIOD_SQL, base)[1]}
    found = {(r.start_date, r.end_date): r.approx_buyers for r in buyers.approx_buyers_any_period_job(spark, base).collect()}
    assert found.keys() == exact.keys() and all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def test_medians_of_groups_of_any_size(spark):
    chance = random.Random(10)
    groups = {"one": [7], "two": [5, 8], None: [3, 3, 4], "": [-5, 0, 10**13, -10**13], "many": [chance.randint(-10**6, 10**6) for _ in range(5000)],
              "alike": [2] * 999 + [1]}
    values = spark.createDataFrame([(k, v, n) for k, vs in groups.items() for v, n in Counter(vs).items()], "k string, value long, copies long")
    found = {r.k: (r.n, r.twice / 2) for r in buyers.exact_medians(values, ["k"]).collect()}
    assert found == {k: (len(vs), statistics.median(vs)) for k, vs in groups.items()}


def test_peaks_equal_a_look_at_every_minute(spark):
    chance = random.Random(11)
    minute = dt.timedelta(minutes=1)
    starts = [chance.choice([0, 59, 60, 61, 119, 120, 600, chance.randint(0, 900)]) for _ in range(60)]
    spans = [(s, s + chance.choice([0, 0, 1, 30, 60, 300])) for s in starts] + [(2000, 2400)]
    hour = START.replace(minute=0)
    expected = {}
    for m in range(2500):
        active = sum(a <= m <= b for a, b in spans)
        if active and active > expected.get(m // 60, (0,))[0]:
            expected[m // 60] = (active, m)
    sessions = spark.createDataFrame([(hour + a * minute, hour + b * minute) for a, b in spans], "session_start timestamp, session_end timestamp")
    found = {r.hour_start: (r.peak_sessions, r.peak_at) for r in peak_sessions(sessions).collect()}
    naive = lambda m: (hour + m * minute).replace(tzinfo=None)
    assert {k.replace(tzinfo=None): (n, at.replace(tzinfo=None)) for k, (n, at) in found.items()} == {
        naive(60 * h): (n, naive(m)) for h, (n, m) in expected.items()}


def test_similar_texts_equal_a_comparison_of_all_pairs(spark):
    chance = random.Random(12)
    texts = {"".join(chance.choices("abé", k=chance.randint(1, 5))) for _ in range(150)} | {"x" * 400, "x" * 401, "x" * 200 + "y" + "x" * 199, "ab@c", "ba@c", "😀", "😀a"}

    def one_edit(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    found = one_edit_apart(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert sorted(map(tuple, found)) == sorted((a, b) for a in texts for b in texts if a < b and one_edit(a, b))


def test_no_process_holds_all_hashes_of_the_texts(spark, tmp_path, capsys):
    spark.createDataFrame([("a@b",), ("a@c",)], "text string").write.parquet(f"{tmp_path}/texts")  # small on disk, as repetitive addresses are
    pairs = one_edit_apart(spark.read.schema("text string").parquet(f"{tmp_path}/texts"))
    assert pairs.count() == 1
    pairs.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_totals_count_a_customer_once_in_every_subtotal(spark):
    orders = orders_of(spark, [(1, 0, "paid"), (1, 40, "paid"), (1, 0, "refunded"), (2, 0, "paid"), (3, 0, "paid")]).withColumn("currency", F.lit("EUR"))
    countries = spark.createDataFrame([(1, "PL"), (2, None)], "customer_id long, country string")
    found = buyers.order_totals(orders, countries).collect()
    total = [r for r in found if r.all_months and r.all_countries and r.all_currencies and r.all_statuses]
    assert [(r.orders, r.customers, int(r.net_amount_eur)) for r in total] == [(5, 3, 5)]
    by_country = {r.country: (r.orders, r.customers) for r in found if r.all_months and not r.all_countries and r.all_currencies and r.all_statuses}
    assert by_country == {"PL": (3, 1), None: (2, 2)}
    assert buyers.order_totals(orders.limit(0), countries).count() == 0


def test_groups_hold_everyone_a_chain_of_addresses_connects(spark, tmp_path):
    chance = random.Random(14)
    held = [(i, f"chain{i // 2}") for i in range(60)] + [(i, f"chain{(i + 1) // 2}") for i in range(60)]  # one long chain
    held += [(100 + i, "shared") for i in range(50)] + [(chance.randint(200, 260), f"x{chance.randint(0, 45)}") for _ in range(70)]
    held += [(300, "alone"), (301, None), (302, ""), (303, ""), (None, "shared")]
    real = [(c, e) for c, e in held if c is not None and e]
    group = {c: c for c, _ in real}
    for _ in range(200):
        for e in {e for _, e in real}:
            least = min(group[c] for c, at in real if at == e)
            group.update({c: least for c, at in real if at == e})
    sizes = Counter(group.values())
    found = identity_groups(spark.createDataFrame(held, "customer_id long, email string"), f"{tmp_path}/groups").collect()
    assert {tuple(r) for r in found} == {(c, g, sizes[g]) for c, g in group.items() if sizes[g] > 1} and len(found) == len({r.customer_id for r in found})
