"""Who buys, and for how much, over any period and along any dimension.

These reports count customers once across days, months or countries, so their figures cannot be added up from
finer ones. Each reduces orders to one row per customer and day, or per distinct value, before anything else.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyhouse.functions.parse import utc_day
from tidyhouse.operators import merge as M
from tidyhouse.operators.metrics import PAID
from tidyhouse.plans.warehouse import Batch, merged_customers, merged_orders
from tidyhouse.session import new_run_dir
from tidyhouse.sources.sinks import write_table

#: Buckets of a sketch as a power of two. The standard error is 1.04 / sqrt(2**14), below 1%.
SKETCH_BITS = 14
#: Bits of an amount in cents that one round of a search for a median decides.
ROUND_BITS = 12


def _paid(orders: DataFrame) -> DataFrame:
    return orders.filter((F.col("status") == PAID) & F.col("created_at").isNotNull())


# ----------------------------------------------------------------------------------------------
# buyers of any date range

def daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """One small summary (dt, buyers) per day with a paid order. Summaries of several days merge without counting twice."""
    return (_paid(orders).filter(F.col("customer_id").isNotNull()).groupBy(utc_day("created_at").alias("dt"))
            .agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("buyers")))


def buyers_of(sketches: DataFrame, ranges: Iterable[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Estimated distinct buyers of each date range (both ends included), from the daily summaries alone.

    Without ``ranges``: every calendar week, month, quarter and year that has a summary. The summaries are
    one row a day, so ranges are compared with all of them.
    """
    estimate = F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("buyers")), F.lit(0)).cast("double").alias("approx_buyers")
    if ranges is not None:
        wanted = sketches.sparkSession.createDataFrame(sorted(set(ranges)), "start_date date, end_date date")
        found = wanted.join(sketches, F.col("dt").between(F.col("start_date"), F.col("end_date")), "left")
    else:
        def period(unit: str, length: str) -> Column:
            start = F.trunc("dt", unit)
            return F.struct(start.alias("start_date"), (start + F.expr(f"INTERVAL {length}") - F.expr("INTERVAL 1 DAY")).cast("date").alias("end_date"))
        periods = F.array(period("week", "7 DAY"), period("month", "1 MONTH"), period("quarter", "3 MONTH"), period("year", "1 YEAR"))
        found = sketches.select(F.explode(periods).alias("p"), "buyers").select("p.*", "buyers")
    return found.groupBy("start_date", "end_date").agg(estimate)


def approx_buyers_any_period_job(spark: SparkSession, base_dir: str, ranges: Iterable[tuple[dt.date, dt.date]] | None = None,
                                 out_dir: str | None = None) -> DataFrame:
    """Write the table of daily buyer summaries and answer date ranges from it."""
    sketches = daily_buyer_sketches(M.drop_change(merged_orders(spark, base_dir)))
    return buyers_of(write_table(sketches, f"{out_dir or new_run_dir(spark, 'approx_buyers_any_period')}/daily_buyers"), ranges)


# ----------------------------------------------------------------------------------------------
# active buyers of a sliding window

def active_buyers(orders: DataFrame, days: int = 28) -> DataFrame:
    """For each day, the customers who bought on it or the ``days`` - 1 days before it.

    A customer becomes active on a day with no other purchase in the window before it, and stops being so
    ``days`` after a purchase that none follows in time. Adding up these two kinds of events gives each day's
    number, so no purchase is copied to all windows that hold it.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    bought = _paid(orders).filter(F.col("customer_id").isNotNull()).select("customer_id", utc_day("created_at").alias("dt")).distinct()
    own = Window.partitionBy("customer_id").orderBy("dt")
    alone = lambda gap: F.coalesce(gap >= days, F.lit(True))
    enters = F.when(alone(F.date_diff("dt", F.lag("dt").over(own))), F.struct("dt", F.lit(1).alias("change")))
    leaves = F.when(alone(F.date_diff(F.lead("dt").over(own), "dt")), F.struct(F.date_add("dt", days).alias("dt"), F.lit(-1).alias("change")))
    changes = bought.select("dt", F.array_compact(F.array(enters, leaves)).alias("changes"))
    last = bought.agg(F.max("dt")).scalar()
    calendar = Window.orderBy("dt")  # one row a day from here on
    daily = changes.select(F.explode("changes").alias("c")).groupBy("c.dt").agg(F.sum("c.change").alias("change"))
    spans = daily.select("dt", F.sum("change").over(calendar).alias("active_buyers"), F.lead("dt").over(calendar).alias("next"))
    until = F.least(F.date_sub("next", 1), last)
    return (spans.filter((F.col("active_buyers") > 0) & (F.col("dt") <= last))
            .select(F.explode(F.sequence("dt", until)).alias("dt"), "active_buyers"))


def buyers_last_28_days_job(spark: SparkSession, base_dir: str, days: int = 28) -> DataFrame:
    """How many customers bought within the last ``days`` days, for every day."""
    return active_buyers(M.drop_change(merged_orders(spark, base_dir)), days)


# ----------------------------------------------------------------------------------------------
# totals along all dimensions

CUBE = {"month": "all_months", "country": "all_countries", "currency": "all_currencies", "status": "all_statuses"}


def order_totals(orders: DataFrame, countries: DataFrame) -> DataFrame:
    """Orders, distinct customers and net amount for each subset of month, country, currency and status.

    ``countries`` has one row per customer. A dimension that a row sums over is null and flagged. Orders are
    summed per customer first, which leaves few rows to repeat for the 16 subsets, whoever orders most.
    """
    per_customer = (orders.groupBy("customer_id", F.trunc(utc_day("created_at"), "month").alias("month"), "currency", "status")
                    .agg(F.count(F.lit(1)).alias("orders"), F.sum("net_amount_eur").alias("net"))
                    .join(countries.select("customer_id", "country"), "customer_id", "left"))
    return (per_customer.cube(*CUBE).agg(
        *((F.grouping(dimension) == 1).alias(flag) for dimension, flag in CUBE.items()),
        F.sum("orders").alias("orders"), F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.sum("net"), F.lit(0)).cast("decimal(18,2)").alias("net_amount_eur")).filter("orders > 0"))


def order_totals_cube_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order totals by month, country, currency and status with every subtotal."""
    batch = Batch(spark, base_dir)
    return order_totals(batch.clean_orders(), batch.clean_customers())


# ----------------------------------------------------------------------------------------------
# exact medians

def exact_medians(values: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, n and twice the median of the whole numbers in ``value``, exactly, for groups of any size.

    ``values`` also has ``copies`` of each value. The two middle ranks are found from histograms: each round counts
    the values of a bin in finer bins and follows the one that holds the rank, so a task never sees a group.
    Values must lie within 4 * ROUND_BITS bits and a sign.
    """
    size = values.groupBy(*keys).agg(F.sum("copies").alias("n"))
    ranks = F.array(F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1)
    wanted = size.select(*[F.col(k).alias(f"__{k}") for k in keys], "n", F.posexplode(ranks).alias("middle", "rank"), F.lit(None).cast("long").alias("bin"))
    same_group = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
    group = [f"__{k}" for k in keys]
    for shift in range(3 * ROUND_BITS, -1, -ROUND_BITS):
        inside = F.col("bin").isNull() | (F.shiftright("value", shift + ROUND_BITS) == F.col("bin"))
        bins = (values.join(wanted, [*same_group, inside]).groupBy(*group, "n", "middle", "rank", F.shiftright("value", shift).alias("bin"))
                .agg(F.sum("copies").alias("copies")))
        up_to = F.sum("copies").over(Window.partitionBy(*group, "middle").orderBy("bin"))  # at most 2**ROUND_BITS bins
        wanted = (bins.withColumn("up_to", up_to).filter((F.col("up_to") >= F.col("rank")) & (F.col("up_to") - F.col("copies") < F.col("rank")))
                  .select(*group, "n", "middle", (F.col("rank") - F.col("up_to") + F.col("copies")).alias("rank"), "bin"))
    return wanted.groupBy(*group, "n").agg(F.sum("bin").alias("twice")).select(*[F.col(f"__{k}").alias(k) for k in keys], "n", "twice")


def median_order_value_by_country_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median value of paid orders per month and buyer's country.

    Equal amounts are counted once per group, and these counts are written, since every round reads them.
    """
    countries = M.drop_change(merged_customers(spark, base_dir)).select("customer_id", "country")
    cents = (F.col("net_amount_eur") * 100).cast("long")
    paid = (_paid(M.drop_change(merged_orders(spark, base_dir))).filter(F.col("net_amount_eur").isNotNull())
            .groupBy("customer_id", F.trunc(utc_day("created_at"), "month").alias("month"), cents.alias("value")).agg(F.count(F.lit(1)).alias("copies")))
    values = write_table(paid.join(countries, "customer_id", "left").groupBy("month", "country", "value").agg(F.sum("copies").alias("copies")),
                         f"{new_run_dir(spark, 'median_order_value_by_country')}/values")
    return exact_medians(values, ["month", "country"]).select(
        "month", "country", F.col("n").alias("paid_orders"), (F.col("twice").cast("decimal(20,0)") / 200).cast("decimal(15,3)").alias("median_net_eur"))
