"""Staging and cleaning of the three landing feeds.

Each feed goes through the same steps, in the order its semantics require:

* customers: normalize, validate every line, then keep the last valid line per customer;
* orders: normalize, keep each order's newest version, then validate it (parents are this batch's
  clean customers) and convert money to EUR;
* events: drop exact copies of delivered text (keeping the first), normalize, validate, then keep
  the last valid line per event id.

Rejected rows keep their landing position internally so quarantine reports can name the file they
came from; the public reject tables drop it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyhouse.functions.money import RATES_TO_EUR, with_eur_columns
from tidyhouse.functions.parse import parse_amount, parse_flag, parse_id, parse_instant
from tidyhouse.functions.text import clean_text, null_if_missing
from tidyhouse.operators.dedup import distinct_lines, keep_first, keep_last, keep_newest_version
from tidyhouse.operators.rules import REASON, failed, missing_or_outside, passed, tag_rejects
from tidyhouse.sources.schemas import FEED_COLUMNS
from tidyhouse.sources.tables import spread

POSITION = ["file_id", "line_no"]


def _cleaned(raw: DataFrame, columns) -> DataFrame:
    """Missing tokens nulled and whitespace stripped, once per column, in its own projection.

    Parsers refer to a cleaned value several times (grammar guard, parts, cast); computing it in a
    projection below them lets Catalyst keep one evaluation instead of inlining it into each use.
    Other columns (such as routing keys) pass through.
    """
    keep = [c for c in raw.columns if c not in columns]
    return raw.select(*keep, *[clean_text(c).alias(c) for c in columns])

CUSTOMER_COLUMNS = ["customer_id", "signup_ts", "country", "email", "is_active"]
ORDER_COLUMNS = ["order_id", "customer_id", "created_at", "updated_at", "status", "amount", "discount",
                 "currency"]
ORDER_EUR_COLUMNS = ["amount_eur", "discount_eur", "net_amount_eur"]
EVENT_COLUMNS = ["event_id", "customer_id", "event_ts", "event_type", "order_id", "source"]

# Accepted values of the validated categorical columns.
ORDER_STATUSES = ("paid", "shipped", "cancelled", "refunded")
ORDER_CURRENCIES = ("EUR", "PLN")
EVENT_TYPES = ("view_product", "add_to_cart", "checkout_started", "purchase")


# ----------------------------------------------------------------------------------------------
# customers

def customer_values(raw: DataFrame) -> DataFrame:
    """Typed, normalized customer lines with their landing position (no deduplication)."""
    return _cleaned(raw, FEED_COLUMNS["customers"]).select(
        *POSITION,
        parse_id("customer_id").alias("customer_id"),
        parse_instant("signup_ts").alias("signup_ts"),
        F.upper("country").alias("country"),
        F.lower("email").alias("email"),
        parse_flag("is_active").alias("is_active"),
    )


def stage_customers(raw: DataFrame) -> DataFrame:
    return customer_values(distinct_lines(raw))


def customer_rules() -> list:
    return [
        ("invalid_customer_id", F.col("customer_id").isNull()),
        ("invalid_signup_ts", F.col("signup_ts").isNull()),
    ]


def tag_customers(raw: DataFrame) -> DataFrame:
    return tag_rejects(customer_values(raw), customer_rules())


def clean_customers(raw: DataFrame) -> DataFrame:
    """Last valid line per customer. Retry copies tie on position and are identical, so no
    separate retry pass is needed: the keep-last window is the only shuffle."""
    valid = tag_customers(raw).filter(passed())
    return keep_last(valid, ["customer_id"]).select(*CUSTOMER_COLUMNS)


def customer_reject_lines(raw: DataFrame) -> DataFrame:
    """Invalid customer lines, retry copies once, with position and reason."""
    return distinct_lines(tag_customers(raw).filter(failed()))


def customer_rejects(raw: DataFrame) -> DataFrame:
    return customer_reject_lines(raw).select(*CUSTOMER_COLUMNS, REASON)


def parent_customer_ids(raw_customers: DataFrame) -> DataFrame:
    """Distinct ids that have at least one valid line: the customer ids of the clean table."""
    return tag_customers(raw_customers).filter(passed()).select("customer_id").distinct()


# ----------------------------------------------------------------------------------------------
# orders

def order_values(raw: DataFrame) -> DataFrame:
    """Typed, normalized order lines with their landing position (no deduplication)."""
    return _cleaned(raw, FEED_COLUMNS["orders"]).select(
        *POSITION,
        parse_id("order_id").alias("order_id"),
        parse_id("customer_id").alias("customer_id"),
        parse_instant("created_at").alias("created_at"),
        parse_instant("updated_at").alias("updated_at"),
        F.lower("status").alias("status"),
        parse_amount("amount").alias("amount"),
        parse_amount("discount").alias("discount"),
        F.upper("currency").alias("currency"),
    )


def stage_orders(raw: DataFrame) -> DataFrame:
    return order_values(distinct_lines(raw))


def compact_order_versions(raw: DataFrame) -> DataFrame:
    """Newest delivered version per order id (null ids form one group), unvalidated."""
    return keep_newest_version(order_values(spread(raw)), "order_id", "updated_at")


def order_rules(has_parent: F.Column) -> list:
    amount, discount = F.col("amount"), F.col("discount")
    return [
        ("invalid_order_id", F.col("order_id").isNull()),
        ("invalid_customer_id", F.col("customer_id").isNull()),
        ("orphan_customer_id", ~has_parent),
        ("invalid_created_at", F.col("created_at").isNull()),
        ("invalid_updated_at", F.col("updated_at").isNull()),
        ("invalid_status", missing_or_outside("status", ORDER_STATUSES)),
        ("invalid_amount", amount.isNull() | F.isnan(amount) | (amount <= 0)),
        ("invalid_discount", discount.isNull() | F.isnan(discount) | (discount < 0) | (discount > amount)),
        ("invalid_currency", missing_or_outside("currency", ORDER_CURRENCIES)),
    ]


def with_parent_flag(orders: DataFrame, parent_ids: DataFrame) -> DataFrame:
    """Add ``__has_parent``: the order's customer id is one of ``parent_ids`` (unique ids).

    A left join with a marker keeps every order so the orphan rule keeps its priority among the
    rules. Adaptive execution broadcasts the id side when it is small and splits a hot customer's
    partition when it is not.
    """
    parents = parent_ids.select(F.col("customer_id").alias("__parent_id"), F.lit(True).alias("__has_parent"))
    joined = orders.join(parents, orders["customer_id"] == parents["__parent_id"], "left")
    return joined.withColumn("__has_parent", F.coalesce(F.col("__has_parent"), F.lit(False))).drop("__parent_id")


def tag_orders(raw_orders: DataFrame, parent_ids: DataFrame) -> DataFrame:
    """Newest version per order, tagged with its first failing rule; keeps its position."""
    newest = with_parent_flag(compact_order_versions(raw_orders), parent_ids)
    return tag_rejects(newest, order_rules(F.col("__has_parent"))).drop("__has_parent")


def clean_orders(raw_orders: DataFrame, raw_customers: DataFrame, rates=RATES_TO_EUR) -> DataFrame:
    tagged = tag_orders(raw_orders, parent_customer_ids(raw_customers))
    return with_eur_columns(tagged.filter(passed()), rates).select(*ORDER_COLUMNS, *ORDER_EUR_COLUMNS)


def order_reject_lines(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    return tag_orders(raw_orders, parent_customer_ids(raw_customers)).filter(failed())


def order_rejects(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    return order_reject_lines(raw_orders, raw_customers).select(*ORDER_COLUMNS, REASON)


# ----------------------------------------------------------------------------------------------
# events

def event_values(raw: DataFrame) -> DataFrame:
    """Typed, normalized event lines with position and ``order_id_given`` (no deduplication)."""
    extra = [c for c in raw.columns if c.startswith("__")]
    given = raw.withColumn("__order_id_given", null_if_missing("order_id").isNotNull())
    return _cleaned(given, FEED_COLUMNS["events"]).select(
        *POSITION,
        F.col("event_id"),
        parse_id("customer_id").alias("customer_id"),
        parse_instant("event_ts").alias("event_ts"),
        F.lower("event_type").alias("event_type"),
        parse_id("order_id").alias("order_id"),
        F.col("__order_id_given").alias("order_id_given"),
        F.lower("source").alias("source"),
        *extra,
    )


def stage_events(raw: DataFrame) -> DataFrame:
    return event_values(distinct_lines(raw))


def event_rules() -> list:
    return [
        ("invalid_event_id", F.col("event_id").isNull() | (F.col("event_id") == "")),
        ("invalid_customer_id", F.col("customer_id").isNull()),
        ("invalid_event_ts", F.col("event_ts").isNull()),
        ("invalid_event_type", missing_or_outside("event_type", EVENT_TYPES)),
        ("invalid_order_id", F.col("order_id_given") & F.col("order_id").isNull()),
    ]

ROUTE = "__route"


def first_exact_copies(raw: DataFrame, *batch: str) -> DataFrame:
    """Keep the first line, in file order, of each set of lines with identical delivered text.

    Columns named as ``batch`` tell batches apart that are cleaned each by itself.

    Lines are routed by their stripped event id, or by a hash of their text when the id is blank,
    so that one exchange serves both this step and the later keep-last per id, and lines without
    an id do not pile up in one task. Exact copies share their id text, hence their route; retry
    copies are exact copies, so they are removed here too.
    """
    text = list(FEED_COLUMNS["events"])
    eid = clean_text("event_id")
    route = (F.when(eid.isNotNull() & (eid != ""), F.concat(F.lit("k:"), eid))
             .otherwise(F.concat(F.lit("h:"), F.xxhash64(*text).cast("string"))))
    routed = spread(raw.withColumn(ROUTE, route), ROUTE)
    # One key for the whole text: rules on single columns stay above this step, instead of parsing all lines in the scan.
    return keep_first(routed, [*batch, ROUTE, F.struct(*text)])


def tag_events(raw: DataFrame, *batch: str) -> DataFrame:
    """Event lines left after the exact-copy step, tagged; keeps position and route."""
    return tag_rejects(event_values(first_exact_copies(raw, *batch)), event_rules())


def clean_events_from_tagged(tagged: DataFrame) -> DataFrame:
    return keep_last(tagged.filter(passed()), [ROUTE]).select(*EVENT_COLUMNS)


def clean_events(raw: DataFrame) -> DataFrame:
    return clean_events_from_tagged(tag_events(raw))


def event_reject_lines(raw: DataFrame) -> DataFrame:
    return tag_events(raw).filter(failed())


def event_rejects(raw: DataFrame) -> DataFrame:
    return event_reject_lines(raw).select(*EVENT_COLUMNS, REASON)
