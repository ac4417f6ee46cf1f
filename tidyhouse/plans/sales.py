"""Sales and order reports: the daily mart, its variants, and audits of the order and customer loads.

Reports over "the loaded warehouse" use the merged tables of the batch (stored state plus this
batch under the load rules) computed lazily, so Catalyst prunes each plan to the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyhouse.functions.parse import utc_day
from tidyhouse.operators import merge as M
from tidyhouse.operators.metrics import PAID, daily_sales_metrics, sales_metrics
from tidyhouse.plans import cleaning as C
from tidyhouse.plans.warehouse import (DEFAULT_RUN_TS, ORDER_KEY, Batch, merged_customers, merged_orders,
                                       order_fact_rows)
from tidyhouse.sources.tables import read_landing, read_warehouse

# Relative standard deviation of the HyperLogLog++ sketches behind approximate distinct counts:
# 1% standard error keeps every estimate well inside a 5% error budget.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def _clean_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return Batch(spark, base_dir).clean_orders()


def _loaded_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.drop_change(merged_orders(spark, base_dir))


def _loaded_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.drop_change(merged_customers(spark, base_dir))


def _paid(df: DataFrame) -> DataFrame:
    return df.filter(F.col("status") == PAID)


def daily_sales_job(spark: SparkSession, base_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Daily sales metrics per UTC creation day from the dirty customer and order feeds."""
    return daily_sales_metrics(_clean_orders(spark, base_dir), run_ts)


def approx_unique_buyers_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct paying customers per day from a HyperLogLog sketch (one row per sales day)."""
    orders = _clean_orders(spark, base_dir).withColumn("dt", utc_day("created_at"))
    buyer = F.when(F.col("status") == PAID, F.col("customer_id"))
    return orders.groupBy("dt").agg(
        F.approx_count_distinct(buyer, DISTINCT_RSD).cast("double").alias("approx_unique_buyers"))


def approx_order_value_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and 90th percentile of paid net order value per day from a quantile sketch."""
    paid = _paid(_clean_orders(spark, base_dir)).withColumn("dt", utc_day("created_at"))
    q = F.percentile_approx(F.col("net_amount_eur").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY)
    return (paid.groupBy("dt").agg(F.count(F.lit(1)).alias("paid_orders"), q.alias("__q"))
            .select("dt", "paid_orders", F.col("__q")[0].alias("p50_net_eur"), F.col("__q")[1].alias("p90_net_eur")))


def currency_conversion_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean orders and money totals per original currency, before and after conversion."""
    return _clean_orders(spark, base_dir).groupBy("currency").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").alias("amount_total"),
        F.sum("amount_eur").cast("decimal(18,2)").alias("amount_eur_total"),
        F.sum("discount_eur").cast("decimal(18,2)").alias("discount_eur_total"),
        F.sum("net_amount_eur").cast("decimal(18,2)").alias("net_eur_total"))


def stale_order_updates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each incoming order already stored: applied, or why the guarded merge ignored it."""
    b = Batch(spark, base_dir)
    offered = M.offer_versions(b.stored("wh_order"), order_fact_rows(b.clean_orders()), ORDER_KEY, "updated_at")
    return offered.filter(F.col("__stored")).select(
        ORDER_KEY, F.col("__stored_version").alias("stored_updated_at"),
        F.col("updated_at").alias("batch_updated_at"), F.col("_outcome").alias("outcome"))


def customer_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attributes the customer load overwrites, for customers already in the dimension."""
    b = Batch(spark, base_dir)
    attrs = ["signup_ts", "country", "email", "is_active"]
    stored = b.stored("wh_customer").select("customer_id", *[F.col(a).alias(f"__old_{a}") for a in attrs])
    both = b.clean_customers().join(stored, "customer_id", "inner")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(a).eqNullSafe(F.col(f"__old_{a}")), F.lit(a)) for a in attrs]))
    return (both.select("customer_id", changed.alias("changed_columns"))
            .withColumn("change_count", F.size("changed_columns"))
            .filter(F.col("change_count") > 0))


def customer_email_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Email addresses held by two or more customers of the loaded dimension."""
    customers = _loaded_customers(spark, base_dir).filter(F.col("email").isNotNull() & (F.col("email") != ""))
    return (customers.groupBy("email")
            .agg(F.count_distinct("customer_id").alias("customers"),
                 F.array_sort(F.collect_set("customer_id")).alias("customer_ids"))
            .filter(F.col("customers") >= 2))


def daily_sales_by_country_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid sales per day and buyer country, over the loaded order fact and customer dimension.

    Orders are summed per day and customer first, so the busiest customer joins once a day.
    """
    paid = (_paid(_loaded_orders(spark, base_dir)).filter(F.col("created_at").isNotNull())
            .groupBy("customer_id", utc_day("created_at").alias("dt"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("net_amount_eur").alias("net")))
    countries = _loaded_customers(spark, base_dir).select("customer_id", "country")
    return (paid.join(countries, "customer_id", "left").groupBy("dt", "country")
            .agg(F.sum("orders").alias("paid_orders"), F.count("customer_id").alias("unique_buyers"),
                 F.sum("net").cast("decimal(16,2)").alias("net_revenue_eur")))


def monthly_sales_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales metrics over the loaded order fact; buyers counted once per month."""
    orders = (_loaded_orders(spark, base_dir).filter(F.col("created_at").isNotNull())
              .withColumn("month", F.trunc(utc_day("created_at"), "month")))
    m = sales_metrics(orders, ["month"], total_type="decimal(18,2)")
    return m.select("month", F.col("__orders").alias("orders"), "paid_orders", "unique_buyers", "gross_revenue_eur",
                    "net_revenue_eur", "refund_rate")


def monthly_sales_by_country_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid sales per month and buyer country; buyers are counted once per month.

    Orders are summed per month and customer before the join, as in the daily report.
    """
    paid = (_paid(_loaded_orders(spark, base_dir)).filter(F.col("created_at").isNotNull())
            .groupBy("customer_id", F.trunc(utc_day("created_at"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("net_amount_eur").alias("net")))
    countries = _loaded_customers(spark, base_dir).select("customer_id", "country")
    return (paid.join(countries, "customer_id", "left").groupBy("month", "country")
            .agg(F.sum("orders").alias("paid_orders"), F.count("customer_id").alias("unique_buyers"),
                 F.coalesce(F.sum("net"), F.lit(0)).cast("decimal(18,2)").alias("net_revenue_eur")))


def customer_reactivation_job(spark: SparkSession, base_dir: str, idle_days: int = 30) -> DataFrame:
    """Customers who bought again ``idle_days`` or more days after their previous paid order."""
    return reactivations(_paid(_loaded_orders(spark, base_dir)), idle_days)


def reactivations(paid_orders: DataFrame, idle_days: int = 30) -> DataFrame:
    """Only a day's first order can follow such a gap, and only a day's last order can precede it, so
    each customer is reduced to one row per day before the days are put in order."""
    if idle_days < 1:
        raise ValueError("idle_days must be at least 1")
    days = (paid_orders.filter(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
            .groupBy("customer_id", utc_day("created_at").alias("dt"))
            .agg(F.min("created_at").alias("reactivated_at"), F.max("created_at").alias("__last")))
    previous = F.lag("__last").over(Window.partitionBy("customer_id").orderBy("dt"))
    gap = F.unix_micros("reactivated_at") - F.unix_micros("previous_paid_at")
    return (days.withColumn("previous_paid_at", previous).filter(gap >= idle_days * 86_400_000_000)
            .select("dt", "customer_id", "previous_paid_at", "reactivated_at"))


def buyer_retention_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the customers who first bought in a month, how many buy again in later months, and for how much."""
    return buyer_retention(_paid(_loaded_orders(spark, base_dir)))


def buyer_retention(paid_orders: DataFrame) -> DataFrame:
    """Orders are summed per customer and month first, so the busiest customer has one row a month."""
    months = (paid_orders.filter(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
              .groupBy("customer_id", F.trunc(utc_day("created_at"), "month").alias("month"))
              .agg(F.coalesce(F.sum("net_amount_eur"), F.lit(0)).alias("net")))
    number = lambda month: F.year(month) * 12 + F.month(month)
    cohorts = (months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
               .groupBy("cohort_month", (number("month") - number("cohort_month")).alias("months_since"))
               .agg(F.count(F.lit(1)).alias("buyers"), F.sum("net").cast("decimal(18,2)").alias("net_revenue_eur")))
    size = F.first("buyers").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    share = F.col("buyers").cast("decimal(20,0)") / F.col("cohort_size").cast("decimal(20,0)")
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "buyers", F.round(share, 4).cast("decimal(10,4)").alias("retention"),
        "net_revenue_eur")


def customer_order_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order counts, paid revenue and first/last order time per customer of the dimension.

    Orders are aggregated per customer before the join, so a customer with many orders (the house
    account) is reduced by partial aggregation instead of joining row by row.
    """
    per_customer = _loaded_orders(spark, base_dir).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("status") == PAID).alias("paid_orders"),
        F.sum(F.when(F.col("status") == PAID, F.col("net_amount_eur"))).alias("__net"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"))
    customers = _loaded_customers(spark, base_dir).select("customer_id")
    return customers.join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("paid_orders", F.lit(0)).cast("bigint").alias("paid_orders"),
        F.coalesce("__net", F.lit(0)).cast("decimal(18,2)").alias("net_revenue_eur"),
        "first_order_at", "last_order_at")


def new_buyers_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-time versus returning paying customers per day over the loaded order fact.

    Each customer's days are gathered in one pass; their number is bounded by the calendar. Orders
    without a customer give their day a row but no buyer.
    """
    days = (_paid(_loaded_orders(spark, base_dir)).filter(F.col("created_at").isNotNull())
            .groupBy("customer_id").agg(F.collect_set(utc_day("created_at")).alias("days")))
    buyers = days.select("customer_id", F.array_min("days").alias("__first"), F.explode("days").alias("dt"))
    known = F.col("customer_id").isNotNull()
    return buyers.groupBy("dt").agg(
        F.count_if(known & (F.col("dt") == F.col("__first"))).alias("first_time_buyers"),
        F.count_if(known & (F.col("dt") > F.col("__first"))).alias("returning_buyers"))


def orphan_orders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded orders whose customer is missing from the loaded customer dimension."""
    orders = _loaded_orders(spark, base_dir).filter(F.col("customer_id").isNotNull())
    customers = _loaded_customers(spark, base_dir).select("customer_id")
    return orders.join(customers, "customer_id", "left_anti").select("order_id", "customer_id", "created_at", "status")


MART_COMPARED = ("paid_orders", "unique_buyers", "gross_revenue_eur", "net_revenue_eur", "avg_order_value_eur",
                 "refund_rate")


def mart_fact_mismatch_days_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days where the stored daily mart disagrees with metrics recomputed from the stored facts."""
    from tidyhouse.plans.warehouse import mart_fact_differences
    diff = mart_fact_differences(read_warehouse(spark, base_dir, "wh_daily_sales"),
                                 read_warehouse(spark, base_dir, "wh_order"), MART_COMPARED)
    return diff.select("dt", "in_mart", "in_facts", "mart_paid_orders", "fact_paid_orders",
                       "mart_net_revenue_eur", "fact_net_revenue_eur")


def order_status_transitions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status changes between consecutive versions of each order in the change feed."""
    staged = C.stage_orders(read_landing(spark, base_dir, "orders")).filter(
        F.col("order_id").isNotNull() & F.col("updated_at").isNotNull() & F.col("status").isin(*C.ORDER_STATUSES))
    w = Window.partitionBy("order_id").orderBy("updated_at", "file_id", "line_no")
    pairs = staged.select("order_id", F.lag("status").over(w).alias("from_status"), F.col("status").alias("to_status"))
    changes = pairs.filter(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("to_status")))
    return changes.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders"))


def order_version_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose newest versions tie on update time but differ in content."""
    staged = C.stage_orders(read_landing(spark, base_dir, "orders")).filter(
        F.col("order_id").isNotNull() & F.col("updated_at").isNotNull())
    newest = staged.withColumn("__max", F.max("updated_at").over(Window.partitionBy("order_id"))) \
        .filter(F.col("updated_at") == F.col("__max"))
    content = F.struct("customer_id", "created_at", "status", "amount", "discount", "currency")
    return (newest.groupBy("order_id", "updated_at")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct(content).alias("distinct_versions"))
            .filter(F.col("distinct_versions") >= 2))
