"""Declared schemas: landing tables (all text, as delivered) and warehouse tables (typed)."""

from __future__ import annotations

from pyspark.sql import types as T

POSITION = [T.StructField("file_id", T.LongType()), T.StructField("line_no", T.IntegerType())]


def _text(*names: str) -> T.StructType:
    return T.StructType(POSITION + [T.StructField(n, T.StringType()) for n in names])


# Data columns of each feed, in delivered order.
FEED_COLUMNS = {
    "customers": ("customer_id", "signup_ts", "country", "email", "is_active"),
    "orders": ("order_id", "customer_id", "created_at", "updated_at", "status", "amount", "discount",
               "currency"),
    "events": ("event_id", "customer_id", "event_ts", "event_type", "order_id", "source"),
}

LANDING_TABLES = {"customers": "raw_customers", "orders": "raw_orders", "events": "raw_events"}

LANDING_SCHEMAS = {feed: _text(*cols) for feed, cols in FEED_COLUMNS.items()}

FEED_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("extract_date", T.DateType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("declared_rows", T.LongType()),
])

MONEY = T.DecimalType(14, 2)
TOTAL = T.DecimalType(16, 2)
RATE = T.DecimalType(10, 4)

DIM_CUSTOMER = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("signup_ts", T.TimestampType()),
    T.StructField("country", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("loaded_at", T.TimestampType()),
])

FCT_ORDER = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("amount_eur", MONEY),
    T.StructField("discount_eur", MONEY),
    T.StructField("net_amount_eur", MONEY),
    T.StructField("loaded_at", T.TimestampType()),
])

FCT_EVENT = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

MART_DAILY_SALES = T.StructType([
    T.StructField("dt", T.DateType()),
    T.StructField("paid_orders", T.LongType()),
    T.StructField("unique_buyers", T.LongType()),
    T.StructField("gross_revenue_eur", TOTAL),
    T.StructField("net_revenue_eur", TOTAL),
    T.StructField("avg_order_value_eur", TOTAL),
    T.StructField("refund_rate", RATE),
    T.StructField("updated_at", T.TimestampType()),
])

# Stored warehouse tables and the landing table names they are kept under.
WAREHOUSE_SCHEMAS = {
    "wh_customer": DIM_CUSTOMER,
    "wh_order": FCT_ORDER,
    "wh_event": FCT_EVENT,
    "wh_daily_sales": MART_DAILY_SALES,
}
