"""The customer and order loads as streams, the live sales mart, and quarantines of streamed lines.

Landing lines arrive as a file stream and pass the same rules as in the batch jobs. The order fact needs each order only
once the stream has caught up, so its micro-batches just log their judged lines. Customers, rejected lines and, for the live
mart, orders and the buyers of a day are states that Spark keeps by key in its own aggregates, so no line costs a call into
Python: a micro-batch touches only its own keys and logs what it changes. The checkpoint covers source and states, so a stopped
job started again with the same ``state_dir`` goes on where it stopped.

Every state remembers which line it came from, so results don't depend on where micro-batches begin.
"""

from __future__ import annotations

import functools
import os
import uuid
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyhouse.functions.money import with_eur_columns
from tidyhouse.functions.parse import utc_day
from tidyhouse.operators.dedup import distinct_lines, keep_first, keep_last
from tidyhouse.operators.metrics import PAID, REFUNDED, TOTAL, with_ratios
from tidyhouse.operators.rules import REASON, failed, passed, tag_rejects
from tidyhouse.plans import cleaning as C
from tidyhouse.plans.warehouse import FACT_ORDER_COLUMNS, MART_COLUMNS
from tidyhouse.session import new_run_dir, use_utc
from tidyhouse.sources.schemas import DIM_CUSTOMER, FCT_ORDER, LANDING_SCHEMAS, LANDING_TABLES
from tidyhouse.sources.sinks import write_table
from tidyhouse.sources.tables import read_feed_files, read_landing, read_warehouse, spread, table_path
from tidyhouse.streaming.state import BatchLog, changed, follow_keys


def stream_source_path(path: str) -> str:
    """A path a file stream can watch: a folder as is; a single file as a glob matching only it."""
    if os.path.isfile(path) or (path.endswith(".parquet") and "://" in path and not path.endswith("/")):
        return path[:-1] + f"[{path[-1]}]"
    return path


def landing_stream(spark: SparkSession, path: str, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LANDING_SCHEMAS[feed])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(path))


def read_landing_stream(spark: SparkSession, path: str, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return spread(landing_stream(spark, path, feed, max_files_per_trigger))


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def overwritten(stored: DataFrame, newest: DataFrame, key: str) -> DataFrame:
    """``stored`` with the rows of ``newest`` in place of its own. A key keeps its ``loaded_at``; a new one gets ``since``."""
    incoming = newest.join(stored.select(key, "loaded_at"), key, "left").withColumn("loaded_at", F.coalesce("loaded_at", "since"))
    return stored.join(newest, key, "left_anti").select(*stored.columns).unionByName(incoming.select(*stored.columns))


def _state_keys(id_column: str) -> list[Column]:
    """Valid lines meet by id, while every invalid line has a state of its own, with its copies."""
    return [F.when(passed(), F.col(id_column)).alias("valid_id"), *(F.when(failed(), F.col(c)).alias(f"invalid_{c}") for c in ("file_id", "line_no"))]


# ----------------------------------------------------------------------------------------------
# customers

CUSTOMER_LINE = ("file_id long, line_no int, customer_id long, signup_ts timestamp, country string, email string, is_active boolean, "
                 "reject_reason string, since timestamp, change long")


def _quarantine(log: BatchLog, rejects: DataFrame, batch_id: int) -> None:
    """Write this batch's rejected lines, skipping retry copies already quarantined earlier."""
    log.write(log.unseen(distinct_lines(rejects), ["file_id", "line_no"], batch_id), batch_id)


def stream_customer_upserts_job(spark: SparkSession, base_dir: str, source_path: str | None = None,
                                state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the customer dimension merged as customer lines stream in; returns the final table."""
    use_utc(spark)
    state_dir = state_dir or new_run_dir(spark, "stream_customer_upserts")
    source_path = source_path or table_path(base_dir, LANDING_TABLES["customers"])
    tagged = C.tag_customers(read_landing_stream(spark, source_path, "customers", max_files_per_trigger))
    line = F.struct("file_id", "line_no", "customer_id", "signup_ts", "country", "email", "is_active", REASON)
    last = (tagged.withColumn("seen", F.current_timestamp()).groupBy(*_state_keys("customer_id"))
            .agg(F.max(line).alias("last"), F.min("seen").alias("since")))
    log = follow_keys(last, lambda touched: touched.select("last.*", "since"), BatchLog(spark, f"{state_dir}/log", CUSTOMER_LINE),
                      f"{state_dir}/_checkpoint", "change")
    run = uuid.uuid4().hex
    write_table(distinct_lines(log.filter(failed())).drop("since", "change"), f"{state_dir}/quarantine/{run}")
    dim = overwritten(read_warehouse(spark, base_dir, "wh_customer"), keep_last(log.filter(passed()), ["customer_id"]), "customer_id")
    return write_table(dim.select(*DIM_CUSTOMER.names), f"{state_dir}/dim_customer/{run}")


# ----------------------------------------------------------------------------------------------
# orders

ORDER_REJECTS = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("order_id", T.LongType()), T.StructField("customer_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()), T.StructField("updated_at", T.TimestampType()),
    T.StructField("status", T.StringType()), T.StructField("amount", T.DoubleType()),
    T.StructField("discount", T.DoubleType()), T.StructField("currency", T.StringType()),
    T.StructField(REASON, T.StringType()),
])


def _stream_parents(spark: SparkSession, base_dir: str, state_dir: str) -> Callable[[], DataFrame]:
    """Ids of valid customers, written when the first micro-batch of a start asks for them, so that no later one reads
    their feed again. By then the order files of this start are listed, so customers that landed before them count."""
    @functools.cache
    def parents() -> DataFrame:
        path = f"{state_dir}/parents/{uuid.uuid4().hex}"
        valid = C.parent_customer_ids(read_landing(spark, base_dir, "customers"))
        valid.write.parquet(path)
        return spark.read.schema(valid.schema).parquet(path)
    return parents


def _tagged_order_lines(batch: DataFrame, parents: DataFrame) -> DataFrame:
    """Each line, judged alone; retry copies stay."""
    lines = C.with_parent_flag(C.order_values(batch), parents)
    return tag_rejects(lines, C.order_rules(F.col("__has_parent"))).drop("__has_parent")


#: Instants are microseconds since 1970, money in EUR is cents. ``change`` is the micro-batch; ``holds`` is false for what an order no longer is.
ORDER_VALUES = ("order_id", "customer_id", "created", "updated", "status", "amount_cents", "discount_cents", "net_cents")
ORDER_CHANGE = ("order_id long, change long, holds boolean, customer_id long, created long, updated long, status string, amount_cents long, "
                "discount_cents long, net_cents long, loaded long, file_id long, line_no int, amount double, discount double, currency string, "
                "reject_reason string")
DAY = "floor(created / 86400000000)"
#: What a micro-batch adds to a day.
DAY_CHANGE = "day long, revision long, orders long, refunded long, paid long, buyers long, gross long, net long, since long"
TOTALS = ("orders", "refunded", "paid", "buyers", "gross", "net")
LATEST = 2**63 - 1


def _in_cents(orders: DataFrame) -> DataFrame:
    return orders.withColumns({f"{name}_cents": (F.col(f"{column}_eur") * 100).cast("bigint")
                               for name, column in (("amount", "amount"), ("discount", "discount"), ("net", "net_amount"))}
                              | {"created": F.unix_micros("created_at"), "updated": F.unix_micros("updated_at")})


def _in_eur(cents: str, money: str) -> Column:
    return (F.col(cents).cast("decimal(18,0)") * F.lit(Decimal("0.01"))).cast(money)


def order_versions(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """The versions seen of each order, for streams of judged lines and of stored orders.

    The greatest struct holds: the greatest version and, among lines with the same one, the first in file order. A
    stored order goes before lines of its version, and one without a version is never replaced.
    """
    now = F.unix_micros(F.current_timestamp())
    lines = lines.withColumns({"version": F.when(passed(), F.col("updated")), "loaded": now, "before": -F.col("file_id")})
    stored = stored.withColumns({"version": F.coalesce("updated", F.lit(LATEST)), "loaded": F.unix_micros("loaded_at"), "before": F.lit(LATEST)})
    both = lines.unionByName(stored.drop("loaded_at"), allowMissingColumns=True).withColumn("seen", now)
    quarantined = (F.when(failed(), F.col(c)).alias(c) for c in ("amount", "discount", "currency"))
    version = F.struct("version", "before", (-F.col("line_no")).alias("before_in_file"), F.struct(*ORDER_VALUES).alias("order"), "file_id", "line_no",
                       *quarantined, REASON, "loaded", "seen")
    return both.groupBy(*_state_keys("order_id")).agg(F.collect_set(version).alias("versions")).withColumn("now", now)


def order_changes(touched: DataFrame) -> DataFrame:
    """What orders no longer are and what they are now, for orders that a micro-batch touched."""
    earlier = F.filter("versions", lambda v: v["seen"] != F.col("now"))
    return changed(touched.select(F.array_max("versions").alias("is"), F.array_max(earlier).alias("was")), "order")


def followed_orders(spark: SparkSession, base_dir: str, source_path: str | None, state_dir: str, max_files_per_trigger: int | None,
                    then: Callable[[BatchLog], object] | None = None) -> DataFrame:
    """ORDER_CHANGE rows of the stored orders and the order feed so far. ``then`` gets the log after each micro-batch.

    Customers count if they landed before the start; an order that came with a later one is quarantined as an orphan.
    """
    use_utc(spark)
    lines = read_landing_stream(spark, source_path or table_path(base_dir, LANDING_TABLES["orders"]), "orders", max_files_per_trigger)
    tagged = _in_cents(with_eur_columns(_tagged_order_lines(lines, _stream_parents(spark, base_dir, state_dir)())))
    stored = _in_cents(spark.readStream.schema(FCT_ORDER).parquet(stream_source_path(table_path(base_dir, "wh_order"))))
    versions = order_versions(tagged.select(*ORDER_VALUES, "file_id", "line_no", "amount", "discount", "currency", REASON),
                              stored.select(*ORDER_VALUES, "loaded_at"))
    log = BatchLog(spark, f"{state_dir}/log", ORDER_CHANGE)
    return follow_keys(versions, order_changes, log, f"{state_dir}/_checkpoint", "change", then and (lambda: then(log)))


#: A landed order line, judged when its micro-batch came.
ORDER_LINE = ("file_id long, line_no int, order_id long, customer_id long, created_at timestamp, updated_at timestamp, status string, "
              "amount double, discount double, currency string, reject_reason string, seen timestamp")
REJECTED = f"{ORDER_LINE}, change long"


def logged_orders(spark: SparkSession, base_dir: str, source_path: str | None, state_dir: str, max_files_per_trigger: int | None) -> BatchLog:
    """The order lines so far, judged, as a log that each micro-batch appends to and none reads."""
    log, parents = BatchLog(spark, f"{state_dir}/lines", ORDER_LINE), _stream_parents(spark, base_dir, state_dir)
    lines = read_landing_stream(spark, source_path or table_path(base_dir, LANDING_TABLES["orders"]), "orders", max_files_per_trigger)
    run_until_caught_up(lines, lambda batch, batch_id: log.write(
        _tagged_order_lines(batch, parents()).withColumn("seen", F.current_timestamp()), batch_id), f"{state_dir}/_checkpoint_lines")
    return log


def newest_orders(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order's greatest version; among equal ones the stored one, then the first valid line in file order.

    A stored order without a version is never replaced.
    """
    valid = with_eur_columns(lines.filter(passed())).withColumnRenamed("seen", "loaded_at")
    versions = stored.select(*FACT_ORDER_COLUMNS).unionByName(valid.select(*FACT_ORDER_COLUMNS, "file_id", "line_no"), allowMissingColumns=True)
    older = -F.coalesce(F.unix_micros("updated_at"), F.lit(LATEST))
    return keep_first(versions.withColumn("older", older), ["order_id"], ("older", "file_id", "line_no")).select(*FACT_ORDER_COLUMNS)


def stream_order_cdc_merge_job(spark: SparkSession, base_dir: str, source_path: str | None = None,
                               state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply the order change feed line by line to the order fact, strictly newer versions only.

    Each micro-batch logs its own lines. Only rejected lines have a state, which tells a retry copy from a new line. Once the
    stream has caught up, the newest versions are merged with the stored orders, and the quarantine is written beside them.
    """
    use_utc(spark)
    state_dir, run = state_dir or new_run_dir(spark, "stream_order_cdc_merge"), uuid.uuid4().hex
    lines = logged_orders(spark, base_dir, source_path, state_dir, max_files_per_trigger)
    rejects = lines.stream().filter(failed()).groupBy("file_id", "line_no").agg(F.min(F.struct("seen", *ORDER_REJECTS.names[2:])).alias("line"))
    told = follow_keys(rejects, lambda touched: touched.select("file_id", "line_no", "line.*"), BatchLog(spark, f"{state_dir}/rejects", REJECTED),
                       f"{state_dir}/_checkpoint", "change")
    write_table(distinct_lines(told).select(*ORDER_REJECTS.names), f"{state_dir}/quarantine/{run}")
    return write_table(newest_orders(read_warehouse(spark, base_dir, "wh_order"), lines.all()), f"{state_dir}/fct_order/{run}")


def orders_of_buyers(changes: DataFrame) -> DataFrame:
    """What was told about the orders of each day and customer."""
    now = F.unix_micros(F.current_timestamp())
    dated = changes.filter(passed()).withColumns({"day": F.expr(DAY), "seen": now}).filter("day is not null")
    order = F.struct("order_id", "change", F.when(F.col("holds"), 1).otherwise(-1).cast("bigint").alias("n"), "status", "amount_cents", "net_cents",
                     "seen")
    return dated.groupBy("day", "customer_id").agg(F.collect_set(order).alias("orders")).withColumn("now", now)


def day_changes(touched: DataFrame) -> DataFrame:
    """What a micro-batch adds to the totals of its days. A customer is a buyer of the day while a paid order is there."""
    def total(orders: Column, value: Callable[[Column], Column]) -> Column:
        return F.aggregate(orders, F.lit(0).cast("bigint"), lambda so_far, o: so_far + o["n"] * F.coalesce(value(o).cast("bigint"), F.lit(0)))
    paid = lambda o: o["status"] == PAID
    new, old = F.filter("orders", lambda o: o["seen"] == F.col("now")), F.filter("orders", lambda o: o["seen"] != F.col("now"))
    buys = lambda orders: (total(orders, paid) > 0).cast("bigint")
    added = {"orders": total(new, lambda o: F.lit(1)), "refunded": total(new, lambda o: o["status"] == REFUNDED), "paid": total(new, paid),
             "buyers": F.when(F.col("customer_id").isNull(), 0).otherwise(buys(F.col("orders")) - buys(old)),
             "gross": total(new, lambda o: F.when(paid(o), o["amount_cents"])), "net": total(new, lambda o: F.when(paid(o), o["net_cents"]))}
    return touched.select("day", "now", *(v.alias(k) for k, v in added.items())).groupBy("day").agg(
        *(F.sum(name).alias(name) for name in TOTALS), F.max("now").alias("since"))


def stream_daily_sales_live_job(spark: SparkSession, base_dir: str, source_path: str | None = None,
                                state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the daily sales mart current while the order change feed streams in.

    A changed order leaves its old day and joins its new one. Every micro-batch logs what it adds to the days
    that it touches, and the mart is the sum; a day without orders left has no row.
    """
    state_dir = state_dir or new_run_dir(spark, "stream_daily_sales_live")
    days = BatchLog(spark, f"{state_dir}/days", DAY_CHANGE)
    followed_orders(spark, base_dir, source_path, state_dir, max_files_per_trigger, lambda orders: follow_keys(
        orders_of_buyers(orders.stream()), day_changes, days, f"{state_dir}/_checkpoint_days", "revision"))
    newest = days.all().groupBy("day").agg(*(F.sum(name).alias(name) for name in TOTALS), F.max("since").alias("since")).filter("orders > 0")
    mart = with_ratios(newest.select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("dt"), F.col("paid").alias("paid_orders"), F.col("buyers").alias("unique_buyers"),
        _in_eur("gross", TOTAL).alias("gross_revenue_eur"), _in_eur("net", TOTAL).alias("net_revenue_eur"), F.col("refunded").alias("__refunded"),
        F.col("orders").alias("__orders"), F.timestamp_micros("since").alias("updated_at")))
    return write_table(mart.select(*MART_COLUMNS), f"{state_dir}/mart_daily_sales/{uuid.uuid4().hex}")


QUARANTINE_REPORT = T.StructType([T.StructField(REASON, T.StringType()), T.StructField("quarantined_lines", T.LongType())])


def stream_order_quarantine_report_job(spark: SparkSession, base_dir: str, source_path: str | None = None,
                                       state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Count streamed order lines that fail a rule, by reason: a report table per micro-batch, and their total.

    The quarantine is the only state; a retry copy of a line quarantined earlier is not counted again.
    """
    use_utc(spark)
    state_dir = state_dir or new_run_dir(spark, "stream_order_quarantine_report")
    source_path = source_path or table_path(base_dir, LANDING_TABLES["orders"])
    parents = _stream_parents(spark, base_dir, state_dir)
    rejects = BatchLog(spark, f"{state_dir}/quarantine", ORDER_REJECTS)
    report = BatchLog(spark, f"{state_dir}/report", QUARANTINE_REPORT)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _quarantine(rejects, _tagged_order_lines(batch, parents()).filter(failed()).select(*ORDER_REJECTS.names), batch_id)
        report.write(rejects.of(batch_id).groupBy(REASON).agg(F.count(F.lit(1)).alias("quarantined_lines")), batch_id)

    run_until_caught_up(read_landing_stream(spark, source_path, "orders", max_files_per_trigger), handle,
                        f"{state_dir}/_checkpoint")
    return report.all().groupBy(REASON).agg(F.sum("quarantined_lines").alias("quarantined_lines"))


# ----------------------------------------------------------------------------------------------
# late events

LATE = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("line_no", T.IntegerType()),
                     T.StructField("event_id", T.StringType()), T.StructField("event_ts", T.TimestampType()),
                     T.StructField("extract_date", T.DateType()), T.StructField("lateness_days", T.IntegerType())])


def stream_late_event_quarantine_job(spark: SparkSession, base_dir: str, allowed_days: int = 2,
                                     source_path: str | None = None, state_dir: str | None = None,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Quarantine event lines that arrive more than ``allowed_days`` after they happened.

    Judged line by line; the quarantine itself is the only state (retry copies of a line already
    quarantined are skipped), so state grows with late lines, not with the feed.
    """
    use_utc(spark)
    state_dir = state_dir or new_run_dir(spark, "stream_late_event_quarantine")
    source_path = source_path or table_path(base_dir, LANDING_TABLES["events"])
    files = read_feed_files(spark, base_dir).filter(F.col("feed") == "events").select("file_id", "extract_date")
    late = BatchLog(spark, f"{state_dir}/late_events", LATE)

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = C.event_values(distinct_lines(batch)).join(files, "file_id", "inner")
        judged = lines.withColumn("lateness_days", F.date_diff("extract_date", utc_day("event_ts")).cast("int"))
        found = judged.filter(F.col("lateness_days") > allowed_days).select(*LATE.names)
        late.write(late.unseen(found, ["file_id", "line_no"], batch_id), batch_id)

    run_until_caught_up(read_landing_stream(spark, source_path, "events", max_files_per_trigger), handle,
                        f"{state_dir}/_checkpoint")
    return late.all()

