"""Reports on small hand-made rows with known answers."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidyhouse.plans import feeds
from tidyhouse.plans.activity import revenue_by_source, unanswered_checkouts
from tidyhouse.plans.sales import buyer_retention
from tidyhouse.plans.warehouse import mart_fact_differences, quality_checks
from tidyhouse.operators.metrics import daily_sales_metrics
from tidyhouse.sources.schemas import FCT_ORDER, LANDING_SCHEMAS

UTC = dt.timezone.utc


def at(day, hour=0, month=7):
    return dt.datetime(2026, month, day, hour, tzinfo=UTC)


def paid(spark, *orders):
    """Paid orders of (order, customer, created, net)."""
    return spark.createDataFrame([(o, c, t, t, "paid", *[None if n is None else Decimal(n)] * 3, t) for o, c, t, n in orders], FCT_ORDER)


def test_purchases_answer_checkouts_up_to_a_day_before_them(spark):
    rows = [("a", 1, at(1, 10), "checkout_started"), ("b", 1, at(2, 10), "purchase"), ("c", 1, at(1, 9), "checkout_started"),
            ("d", 1, at(2, 10), "checkout_started"), ("e", 1, at(2, 11), "checkout_started"), ("f", 2, at(1, 10), "checkout_started")]
    events = spark.createDataFrame(rows, "event_id string, customer_id long, event_ts timestamp, event_type string").withColumn("source", F.lit("web"))
    assert {r.event_id for r in unanswered_checkouts(events).collect()} == {"c", "e", "f"}


def test_retention_counts_buyers_once_a_month(spark):
    orders = paid(spark, (1, 1, at(1), 10), (2, 1, at(2), 5), (3, 2, at(3), None), (4, 1, at(1, month=9), 1), (5, None, at(1), 9), (6, 3, None, 9))
    got = buyer_retention(orders).orderBy("months_since").collect()
    assert [(r.months_since, r.cohort_size, r.buyers, float(r.retention), float(r.net_revenue_eur)) for r in got] == [
        (0, 2, 2, 1.0, 15.0), (2, 2, 1, 0.5, 1.0)]


def test_an_order_is_credited_to_its_latest_purchase_event(spark):
    orders = paid(spark, (1, 1, at(1), 10), (2, 1, at(1), 5), (3, 2, at(1), 1))
    events = spark.createDataFrame([
        ("b", 1, at(2), "purchase", 1, "web"), ("a", 1, at(2), "purchase", 1, "ios"), ("c", 1, at(1), "purchase", 1, "ads"),
        ("d", 9, at(2), "purchase", 3, "web")], "event_id string, customer_id long, event_ts timestamp, event_type string, order_id long, source string")
    got = {r.source: (r.paid_orders, float(r.net_revenue_eur)) for r in revenue_by_source(orders, events).collect()}
    assert got == {"ios": (1, 10.0), None: (2, 6.0)}


def test_mart_days_that_differ_from_the_orders(spark):
    orders = paid(spark, (1, 1, at(1), 10), (2, 1, at(2), 5), (3, 1, at(3), 5), (4, 1, None, 5))
    mart = daily_sales_metrics(paid(spark, (1, 1, at(1), 10), (2, 1, at(2), 6), (5, 1, at(4), 5)), None)
    got = {r.dt.day: (r.in_mart, r.in_facts) for r in mart_fact_differences(mart, orders).collect()}
    assert got == {2: (True, True), 3: (False, True), 4: (True, False)}


def test_profile_and_reject_rate_of_a_small_delivery(spark, tmp_path):
    save = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    good = (1, 1, "7", "2026-07-01", "PL", " a@b ", "true")
    save("raw_customers", [good, good, (1, 2, "x", "2026-07-01", "NA", " ", None)], LANDING_SCHEMAS["customers"])
    save("raw_orders", [], LANDING_SCHEMAS["orders"])
    save("raw_events", [], LANDING_SCHEMAS["events"])
    save("feed_files", [(1, "customers", "c.csv", dt.date(2026, 7, 1), at(2), 2)],
         "file_id long, feed string, file_name string, extract_date date, delivered_at timestamp, declared_rows long")
    rate, = feeds.reject_rate_by_extract_job(spark, str(tmp_path)).collect()
    assert (rate.feed, rate.landed_lines, rate.rejected_rows, float(rate.reject_rate)) == ("customers", 2, 1, 0.5)
    profile = {r.column_name: r for r in feeds.column_profile_job(spark, str(tmp_path)).where("feed = 'customers'").collect()}
    email, country = profile["email"], profile["country"]
    assert (email.lines, email.nulls, email.blank, email.padded, email.distinct_values, email.max_chars) == (2, 0, 1, 1, 2, 5)
    assert (country.missing_tokens, profile["is_active"].nulls) == (1, 1)


def test_quality_checks_count_each_offending_row(spark):
    schema = "customer_id long, order_id long, event_id string"
    rows = spark.createDataFrame([(1, 1, "a"), (1, 2, "a"), (1, None, None), (2, 3, "b"), (None, 4, "c"), (None, 5, "d")], schema)
    orders = paid(spark, (1, 1, at(1), 10), (1, 9, at(2), 5), (None, 1, at(2), 5), (None, None, at(2), 5))
    mart = daily_sales_metrics(paid(spark, (1, 1, at(1), 10), (2, 1, at(3), 5)), None)
    found = {(r.table_name, r.check_name): r.violations for r in quality_checks(rows, orders, rows, mart.unionAll(mart.filter("day(dt) = 1"))).collect()}
    assert found == {("dim_customer", "key_unique"): 3, ("dim_customer", "key_not_null"): 2, ("fct_order", "key_unique"): 2, ("fct_order", "key_not_null"): 2,
                     ("fct_event", "key_unique"): 2, ("fct_event", "key_not_null"): 1, ("mart_daily_sales", "key_unique"): 2,
                     ("mart_daily_sales", "required_not_null"): 0, ("fct_order", "customer_exists"): 1, ("mart_daily_sales", "matches_facts"): 2}
