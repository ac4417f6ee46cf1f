"""Sales metrics over orders, grouped by any set of columns (a day, a month, a day and country).

One ``groupBy().agg()`` with partial and final aggregation; the distinct buyer count adds Spark's
usual second aggregation level. Money is summed in decimal and rounded half up, so results are
cent-exact whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOTAL = "decimal(16,2)"
RATE = "decimal(10,4)"

PAID, REFUNDED = "paid", "refunded"


def _is(status: str) -> Column:
    return F.col("status") == F.lit(status)


def with_ratios(totals: DataFrame, total_type: str = TOTAL) -> DataFrame:
    """Add the average order value and the refund rate to the totals of each group."""
    return (
        totals.withColumn("avg_order_value_eur",
                          F.round(F.try_divide(F.col("net_revenue_eur"), F.col("paid_orders").cast("decimal(20,0)")), 2)
                          .cast(total_type))
        .withColumn("refund_rate",
                    F.round(F.col("__refunded").cast("decimal(20,0)") / F.col("__orders").cast("decimal(20,0)"), 4)
                    .cast(RATE))
    )


def sales_metrics(orders: DataFrame, group_cols: Sequence[Column | str], run_ts=None,
                  total_type: str = TOTAL) -> DataFrame:
    """paid_orders, unique_buyers, gross/net revenue, average net order value and refund rate.

    Paid means status ``paid``; the refund rate is refunded orders over all orders of the group,
    rounded half up to 4 decimals; the average is net revenue over paid orders rounded half up to
    cents and null when nothing is paid. ``updated_at`` is ``run_ts`` (null when not given).
    ``__orders`` (all orders of the group) and ``__refunded`` are kept for callers that need them.
    """
    paid = _is(PAID)
    out = orders.groupBy(*group_cols).agg(
        F.count_if(paid).alias("paid_orders"),
        F.count_distinct(F.when(paid, F.col("customer_id"))).alias("unique_buyers"),
        F.coalesce(F.sum(F.when(paid, F.col("amount_eur"))), F.lit(0)).cast(total_type).alias("gross_revenue_eur"),
        F.coalesce(F.sum(F.when(paid, F.col("net_amount_eur"))), F.lit(0)).cast(total_type).alias("net_revenue_eur"),
        F.count_if(_is(REFUNDED)).alias("__refunded"),
        F.count(F.lit(1)).alias("__orders"),
    )
    return with_ratios(out, total_type).withColumn("updated_at", F.lit(run_ts).cast("timestamp"))


DAILY_COLUMNS = ("dt", "paid_orders", "unique_buyers", "gross_revenue_eur", "net_revenue_eur",
                 "avg_order_value_eur", "refund_rate", "updated_at")


def daily_sales_metrics(orders: DataFrame, run_ts) -> DataFrame:
    """The daily sales mart rows for orders: one row per UTC creation day. Orders without a creation
    time belong to no day."""
    dated = orders.filter(F.col("created_at").isNotNull()).withColumn("dt", F.to_date("created_at"))
    return sales_metrics(dated, ["dt"], run_ts).select(*DAILY_COLUMNS)
