"""Behaviour reports over the clean event feed: funnels, sources, sessions and customer activity.

Events are skewed: one house account produces about a tenth of them. Every per-customer report
therefore aggregates with map-side partial aggregation before any exchange, and sessionization
splits each customer's timeline into hourly buckets so no single task holds a whole customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyhouse.functions.parse import utc_day
from tidyhouse.operators import merge as M
from tidyhouse.operators.metrics import PAID
from tidyhouse.operators.rules import passed
from tidyhouse.plans import cleaning as C
from tidyhouse.plans.sales import DISTINCT_RSD
from tidyhouse.plans.warehouse import merged_customers, merged_events, merged_orders
from tidyhouse.session import new_run_dir, use_utc
from tidyhouse.sources.sinks import write_table
from tidyhouse.sources.tables import read_landing

EVENT_TYPE_COUNTS = (("view_product", "views"), ("add_to_cart", "cart_adds"),
                     ("checkout_started", "checkouts"), ("purchase", "purchases"))
FUNNEL_STEPS = (("view_product", "viewers"), ("add_to_cart", "cart_adders"),
                ("checkout_started", "checkout_starters"), ("purchase", "purchasers"))

# Share of all clean events above which a customer is reported as a heavy hitter. It lies between
# the share that must be reported (1%) and the share that must not (0.5%).
HEAVY_HITTER_SHARE = 0.0075


def clean_events(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return C.clean_events(read_landing(spark, base_dir, "events"))


def event_funnel_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: events, and distinct customers reaching each funnel step (steps independent).

    Customers are first reduced to one row per (day, customer) with step flags, so the distinct
    counts need no row expansion and the house account collapses before the second exchange.
    """
    ev = clean_events(spark, base_dir).withColumn("dt", utc_day("event_ts"))
    per_customer = ev.groupBy("dt", "customer_id").agg(
        F.count(F.lit(1)).alias("__events"),
        *[F.max(F.col("event_type") == t).alias(f"__{name}") for t, name in FUNNEL_STEPS])
    return per_customer.groupBy("dt").agg(
        F.sum("__events").cast("bigint").alias("events"),
        *[F.count_if(F.col(f"__{name}")).alias(name) for _, name in FUNNEL_STEPS])


def event_counts_by_source_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean events per day, normalized source and event type."""
    ev = clean_events(spark, base_dir).withColumn("dt", utc_day("event_ts"))
    return ev.groupBy("dt", "source", "event_type").agg(F.count(F.lit(1)).alias("events"))


def customer_event_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: event counts by type, first and last event, and active days."""
    ev = clean_events(spark, base_dir)
    per_day = ev.groupBy("customer_id", utc_day("event_ts").alias("dt")).agg(
        F.count(F.lit(1)).alias("__events"),
        *[F.count_if(F.col("event_type") == t).alias(f"__{name}") for t, name in EVENT_TYPE_COUNTS],
        F.min("event_ts").alias("__first"), F.max("event_ts").alias("__last"))
    return per_day.groupBy("customer_id").agg(
        F.sum("__events").cast("bigint").alias("events"),
        *[F.sum(f"__{name}").cast("bigint").alias(name) for _, name in EVENT_TYPE_COUNTS],
        F.min("__first").alias("first_event_ts"), F.max("__last").alias("last_event_ts"),
        F.count(F.lit(1)).cast("int").alias("active_days"))


def sessionize(events: DataFrame, gap_seconds: int = 30 * 60, bucket: str = "hour") -> DataFrame:
    """Split each customer's events into sessions separated by more than ``gap_seconds``.

    Sessions are first built within each hour of a customer, so no task holds more than that many of
    the busiest customer's events. The few sessions of each hour are then joined to their neighbours
    where the gap between them allows it. Events at the same instant always share a session.
    """
    far = gap_seconds * 1_000_000
    ev = events.select("customer_id", "event_type", "event_ts", F.date_trunc(bucket, "event_ts").alias("__bucket"))
    ts = F.unix_micros("event_ts")
    in_bucket = Window.partitionBy("customer_id", "__bucket").orderBy("event_ts")
    # The range frame counts all events of an instant at once, in whatever order the sort left them.
    part = F.sum("__start").over(in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    parts = (ev.withColumn("__start", F.when(ts - F.lag(ts).over(in_bucket) > far, 1).otherwise(0))
             .withColumn("__part", part).groupBy("customer_id", "__bucket", "__part")
             .agg(F.min("event_ts").alias("__first"), F.max("event_ts").alias("__last"), F.count(F.lit(1)).alias("__events"),
                  F.count_if(F.col("event_type") == "purchase").alias("__purchases")))
    of_customer = Window.partitionBy("customer_id").orderBy("__first")
    gap = F.unix_micros("__first") - F.unix_micros(F.lag("__last").over(of_customer))
    return (parts.withColumn("__start", F.when(gap > far, 1).otherwise(0))
            .withColumn("__session", F.sum("__start").over(of_customer)).groupBy("customer_id", "__session")
            .agg(F.min("__first").alias("session_start"), F.max("__last").alias("session_end"),
                 F.sum("__events").alias("events"), F.sum("__purchases").alias("purchases")).drop("__session"))


def sessionize_events_job(spark: SparkSession, base_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each customer's clean events, split at gaps longer than ``gap_minutes``."""
    return sessionize(clean_events(spark, base_dir), gap_minutes * 60)


def peak_sessions(sessions: DataFrame) -> DataFrame:
    """The greatest number of sessions active at one instant of each hour, and the first such instant.

    A sweep over time: a session counts from its start on and no longer right after its end. Each hour is swept
    on its own, from the number of sessions carried into it, so long sessions are not copied to their hours.
    """
    after = F.timestamp_micros(F.unix_micros("session_end") + 1)
    steps = F.array(F.struct(F.col("session_start").alias("at"), F.lit(1).alias("change")), F.struct(after.alias("at"), F.lit(-1).alias("change")))
    instants = write_table(sessions.select(F.explode(steps).alias("s")).groupBy("s.at").agg(F.sum("s.change").alias("change")),
                           f"{new_run_dir(sessions.sparkSession, 'peak_sessions')}/instants")
    hour = F.date_trunc("hour", "at").alias("hour_start")
    calendar = Window.orderBy("hour_start")  # one row an hour from here on
    an_hour = F.expr("INTERVAL 1 HOUR")
    hours = (instants.groupBy(hour).agg(F.sum("change").alias("change"))
             .select("hour_start", F.sum("change").over(calendar).alias("left"), F.lead("hour_start").over(calendar).alias("next")))
    # What is active at the end of an hour is carried into the hours up to the next one where something changes.
    carried = (hours.filter("left > 0").select(F.explode(F.sequence(F.col("hour_start") + an_hour, "next", an_hour)).alias("at"), F.col("left").alias("change")))
    swept = (instants.select(hour, "at", "change").unionByName(carried.select(F.col("at").alias("hour_start"), "at", "change"))
             .groupBy("hour_start", "at").agg(F.sum("change").alias("change"))
             .withColumn("active", F.sum("change").over(Window.partitionBy("hour_start").orderBy("at"))))
    first_peak = F.max(F.struct("active", (-F.unix_micros("at")).alias("earlier")))
    return (swept.groupBy("hour_start").agg(first_peak.alias("peak")).filter("peak.active > 0")
            .select("hour_start", F.col("peak.active").alias("peak_sessions"), F.timestamp_micros(-F.col("peak.earlier")).alias("peak_at")))


def peak_sessions_hourly_job(spark: SparkSession, base_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Peak number of simultaneous customer sessions per hour."""
    return peak_sessions(sessionize_events_job(spark, base_dir, gap_minutes))


def purchase_order_match_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clean purchase event checked against the loaded order fact."""
    purchases = clean_events(spark, base_dir).filter(F.col("event_type") == "purchase")
    orders = M.drop_change(merged_orders(spark, base_dir)).select(
        "order_id", F.col("customer_id").alias("__order_customer"), F.col("status").alias("order_status"),
        F.lit(True).alias("__found"))
    joined = purchases.join(orders, "order_id", "left")
    match = (F.when(F.col("order_id").isNull(), F.lit("no_order_id"))
             .when(F.col("__found").isNull(), F.lit("order_missing"))
             .when(F.col("__order_customer").isNull() | (F.col("__order_customer") != F.col("customer_id")),
                   F.lit("customer_mismatch"))
             .otherwise(F.lit("matched")))
    return joined.select("event_id", "order_id", "customer_id", match.alias("match"), "order_status")


def revenue_by_source_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid revenue per month and traffic source, each order credited to its purchase event."""
    return revenue_by_source(M.drop_change(merged_orders(spark, base_dir)), M.drop_change(merged_events(spark, base_dir)))


def revenue_by_source(orders: DataFrame, events: DataFrame) -> DataFrame:
    """An order's latest purchase event by its own customer names its source; ties go to the smallest event id."""
    keys = ["order_id", "customer_id"]
    paid = orders.filter((F.col("status") == PAID) & F.col("created_at").isNotNull()).select(
        *keys, F.trunc(utc_day("created_at"), "month").alias("month"), "net_amount_eur")
    latest = Window.partitionBy(*keys).orderBy(F.col("event_ts").desc_nulls_last(), "event_id")
    purchases = (events.filter((F.col("event_type") == "purchase") & F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
                 .withColumn("__rank", F.row_number().over(latest)).filter(F.col("__rank") == 1).select(*keys, "source"))
    return paid.join(purchases, keys, "left").groupBy("month", "source").agg(
        F.count(F.lit(1)).alias("paid_orders"),
        F.coalesce(F.sum("net_amount_eur"), F.lit(0)).cast("decimal(18,2)").alias("net_revenue_eur"))


def unanswered_checkouts(events: DataFrame, window_hours: int = 24) -> DataFrame:
    """Checkouts that no purchase of the same customer followed within ``window_hours``.

    Time is cut into slots as long as the window. A purchase in reach lies in the checkout's own slot,
    where the last one tells, or in the next slot, where the first one does. So each customer's purchases
    shrink to two instants a slot, and the busiest customer is spread over all slots.
    """
    if window_hours < 1:
        raise ValueError("window_hours must be at least 1")
    width = window_hours * 3_600_000_000
    timed = events.withColumn("__at", F.unix_micros("event_ts")).withColumn("__slot", F.floor(F.col("__at") / width))
    in_slot = timed.filter(F.col("event_type") == "purchase").groupBy("customer_id", "__slot").agg(
        F.min("__at").alias("first"), F.max("__at").alias("last"))
    none = F.lit(None).cast("bigint")
    own = F.struct("__slot", F.col("last").alias("own_last"), none.alias("next_first"))
    before = F.struct((F.col("__slot") - 1).alias("__slot"), none.alias("own_last"), F.col("first").alias("next_first"))
    answers = (in_slot.select("customer_id", F.explode(F.array(own, before)).alias("a")).select("customer_id", "a.*")
               .groupBy("customer_id", "__slot").agg(F.max("own_last").alias("own_last"), F.max("next_first").alias("next_first")))
    answered = (F.col("own_last") >= F.col("__at")) | (F.col("next_first") <= F.col("__at") + width)
    return (timed.filter(F.col("event_type") == "checkout_started").join(answers, ["customer_id", "__slot"], "left")
            .filter(~F.coalesce(answered, F.lit(False))).select("event_id", "customer_id", "event_ts", "source"))


def abandoned_checkouts_job(spark: SparkSession, base_dir: str, window_hours: int = 24) -> DataFrame:
    """Checkouts without a purchase after them, with the customer's address, as input for reminders.

    The feed is cleaned once: its checkouts and purchases are written and read twice.
    """
    wanted = clean_events(spark, base_dir).filter(F.col("event_type").isin("checkout_started", "purchase"))
    steps = write_table(wanted, f"{new_run_dir(spark, 'abandoned_checkouts')}/steps")
    emails = M.drop_change(merged_customers(spark, base_dir)).select("customer_id", "email")
    return unanswered_checkouts(steps, window_hours).join(emails, "customer_id", "left").select(
        "event_id", "customer_id", "event_ts", "source", "email")


def event_orphan_customers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers of clean events missing from the loaded customer dimension."""
    per_customer = clean_events(spark, base_dir).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("events"), F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"))
    customers = M.drop_change(merged_customers(spark, base_dir)).select("customer_id")
    return per_customer.join(customers, "customer_id", "left_anti")


def event_id_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event ids with several valid lines of different content (after the exact-copy step)."""
    use_utc(spark)
    valid = C.tag_events(read_landing(spark, base_dir, "events")).filter(passed())
    content = F.struct("customer_id", "event_ts", "event_type", "order_id", "source")
    return (valid.groupBy("event_id")
            .agg(F.count(F.lit(1)).alias("valid_lines"), F.count_distinct(content).alias("distinct_contents"))
            .filter(F.col("distinct_contents") >= 2))


def approx_daily_active_customers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct customers with a clean event per day, from a HyperLogLog sketch."""
    ev = clean_events(spark, base_dir).withColumn("dt", utc_day("event_ts"))
    return ev.groupBy("dt").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("approx_active_customers"))


def approx_top_event_customers_job(spark: SparkSession, base_dir: str,
                                   share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Customers producing at least ``share`` of all clean events, with their event counts.

    Counting per customer is one partially aggregated exchange, so the counts are exact; the total
    is a scalar subquery, not a driver round trip.
    """
    ev = clean_events(spark, base_dir)
    counts = ev.groupBy("customer_id").agg(F.count(F.lit(1)).alias("__n"))
    total = ev.agg(F.count(F.lit(1))).scalar()
    return (counts.filter(F.col("__n") >= F.lit(share) * total)
            .select("customer_id", F.col("__n").cast("double").alias("approx_events")))
