"""The event feed as a stream: the event fact, hourly counts, checkout outcomes and sessions, all kept current.

The feed corrects itself: copies arrive late, and a later line of an event replaces the earlier one.

* The event fact and the hourly counts need each event only once the stream has caught up. Their micro-batches
  judge their own lines and append them to a log, from which the events are taken.
* Checkout outcomes and sessions are chains of streams with keyed states. The first, per event, turns lines into changes:
  what an event no longer is, and what it is now. The next ones read these changes after every micro-batch, so they never
  drop a late event and need no watermark. States are Spark's own aggregates, so no event costs a call into Python.

Results are logs that each micro-batch appends to; the newest row of a key holds. Spark's checkpoints cover states and
sources, so a job stopped at any point goes on with the same ``state_dir``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyhouse.operators.dedup import keep_first, keep_last
from tidyhouse.operators.rules import REASON, failed, passed, tag_rejects
from tidyhouse.plans import cleaning as C
from tidyhouse.session import new_run_dir, use_utc
from tidyhouse.sources.schemas import FEED_COLUMNS, LANDING_TABLES
from tidyhouse.sources.sinks import write_table
from tidyhouse.sources.tables import read_warehouse, spread, table_path
from tidyhouse.streaming.jobs import landing_stream, overwritten, run_until_caught_up
from tidyhouse.streaming.state import BatchLog, changed, follow_keys

CHECKOUT, PURCHASE = "checkout_started", "purchase"

#: Instants are microseconds since 1970. ``change`` is the micro-batch; ``holds`` is false for what an event no longer is.
CHANGE = ("event_id string, change long, holds boolean, customer_id long, at long, event_type string, order_id long, source string, "
          "since long, file_id long, line_no int, reject_reason string")
OUTCOME = "event_id string, change long, holds boolean, revision long, customer_id long, at long, purchased_at long"
PART = "customer_id long, day long, revision long, parts array<struct<first: long, last: long, events: long, purchases: long>>"
SESSION = "customer_id long, revision long, first long, last long, events long, purchases long"

VALUES = ("event_id", "customer_id", "at", "event_type", "order_id", "source")

#: A landed line, the first of its copies in its micro-batch. ``content`` is the digest of its delivered text.
LINE = ("file_id long, line_no int, event_id string, customer_id long, event_ts timestamp, event_type string, order_id long, source string, "
        "reject_reason string, content binary, seen timestamp")


def _content() -> Column:
    return F.sha2(F.to_json(F.struct(*FEED_COLUMNS["events"])), 256)  # null and empty text stay distinct


def logged_lines(lines: DataFrame, state_dir: str) -> DataFrame:
    """The first copy of every line of an event stream so far, judged, from a log that each micro-batch appends to.

    The log is all that is kept between micro-batches, and no micro-batch reads it. An exact copy of a line of another
    micro-batch is dropped here.
    """
    log = BatchLog(lines.sparkSession, f"{state_dir}/lines", LINE)

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = C.first_exact_copies(batch).withColumn("__content", F.unhex(_content()))
        judged = tag_rejects(C.event_values(first), C.event_rules())
        log.write(judged.withColumnRenamed("__content", "content").withColumn("seen", F.current_timestamp()), batch_id)
    run_until_caught_up(lines, handle, f"{state_dir}/_checkpoint_lines")
    # One exchange serves this step and the choice of each event's last line; lines without an id are spread by their text.
    event = F.when(F.col("event_id") != "", F.col("event_id").cast("binary")).otherwise(F.col("content"))
    return keep_first(spread(log.all().withColumn("event", event), "event"), ["event", "content"])


def logged_events(lines: DataFrame) -> DataFrame:
    """The last valid line of each event; ``since`` is when the event was first seen."""
    since = F.min("seen").over(Window.partitionBy("event"))
    return keep_last(lines.filter(passed()).withColumn("since", since), ["event"])


def event_versions(lines: DataFrame) -> DataFrame:
    """The lines seen of each event, for a stream of landed event lines. Each distinct invalid line has a key of its own."""
    tagged = tag_rejects(C.event_values(spread(lines).withColumn("__content", _content())), C.event_rules())
    key = F.when(passed(), F.concat(F.lit("id "), "event_id")).otherwise(F.col("__content"))
    seen = tagged.withColumns({"key": key, "at": F.unix_micros("event_ts"), "seen": F.unix_micros(F.current_timestamp())})
    line = F.struct(F.col("__content").alias("content"), "file_id", "line_no", "seen", REASON, F.struct(*VALUES).alias("event"))
    return seen.groupBy("key").agg(F.collect_set(line).alias("lines")).withColumn("now", F.unix_micros(F.current_timestamp()))


def _newest(lines: str) -> Column:
    """Of sorted lines of an event, the one whose first copy comes last in file order."""
    first = F.filter(lines, lambda line, i: (i == 0) | (F.get(lines, i - 1)["content"] != line["content"]))
    return F.array_max(F.transform(first, lambda line: F.struct(line["file_id"], line["line_no"], line[REASON], line["event"])))


def event_changes(versions: DataFrame) -> DataFrame:
    """What events no longer are and what they are now, for events that a micro-batch touched. Copies change nothing,
    and an invalid line is told once, with its reason."""
    known = versions.select("now", F.sort_array("lines").alias("lines"), F.array_min(F.transform("lines", lambda line: line["seen"])).alias("since"))
    known = known.withColumn("earlier", F.filter("lines", lambda line: line["seen"] != F.col("now")))
    told = known.select("since", _newest("lines").alias("is"), _newest("earlier").alias("was"))
    return changed(told, "event")


def followed_events(lines: DataFrame, state_dir: str, then: Callable[[BatchLog], object] | None = None) -> DataFrame:
    """CHANGE rows of all lines so far. ``then`` gets the log after each micro-batch."""
    log = BatchLog(lines.sparkSession, f"{state_dir}/log", CHANGE)
    return follow_keys(event_versions(lines), event_changes, log, f"{state_dir}/_checkpoint", "change", then and (lambda: then(log)))


def _events_now(touched: DataFrame, keys: list[str]) -> DataFrame:
    """The newest of what was told about each event under a key; ``holds`` is false for one that has left it."""
    return keep_last(touched.select(*keys, F.explode("events").alias("e")).select(*keys, "e.*"), [*keys, "event_id"], ("change", "holds"))


def checkouts_and_purchases(changes: DataFrame, window: int) -> DataFrame:
    """Both by customer and stretch of time as long as the window (microseconds). A purchase also answers the stretch before its own."""
    slot = F.floor(F.col("at") / window)
    slots = F.when(F.col("event_type") == PURCHASE, F.array(slot - 1, slot)).otherwise(F.array(slot))
    return (changes.filter(passed() & F.col("event_type").isin(CHECKOUT, PURCHASE)).withColumn("slot", F.explode(slots)).groupBy("customer_id", "slot")
            .agg(F.collect_set(F.struct("event_id", "change", "holds", "at", "event_type")).alias("events")))


def checkout_outcomes(touched: DataFrame, window: int) -> DataFrame:
    """Each checkout of the touched stretches with the first purchase from then on within the window."""
    backwards = Window.partitionBy("customer_id", "slot").orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    purchase = F.min(F.when(F.col("holds") & (F.col("event_type") == PURCHASE), F.col("at"))).over(backwards)
    return (_events_now(touched, ["customer_id", "slot"]).withColumn("next", purchase).filter(F.col("event_type") == CHECKOUT)
            .withColumn("purchased_at", F.when(F.col("next") <= F.col("at") + window, F.col("next"))))


def days_of_customers(changes: DataFrame) -> DataFrame:
    event = F.struct("event_id", "change", "holds", "at", (F.col("event_type") == PURCHASE).alias("purchase"))
    return (changes.filter(passed()).groupBy("customer_id", F.floor(F.col("at") / 86_400_000_000).alias("day"))
            .agg(F.collect_set(event).alias("events")))


def _numbered(rows: DataFrame, keys: list[str], first: str, last: str, gap: int) -> DataFrame:
    """``part`` counts up, in time order, where more than ``gap`` lies between a row and the one before it."""
    in_order = Window.partitionBy(*keys).orderBy(first)
    return (rows.withColumn("starts", F.when(F.col(first) - F.lag(last).over(in_order) > gap, 1).otherwise(0))
            .withColumn("part", F.sum("starts").over(in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow))))


def session_parts(touched: DataFrame, gap: int) -> DataFrame:
    """The sessions of each touched day by itself; none for a day that all events have left."""
    keys = ["customer_id", "day"]
    # What has left the day stands apart from what is there, so that an emptied day is told too.
    parts = (_numbered(_events_now(touched, keys), [*keys, "holds"], "at", "at", gap).groupBy(*keys, "holds", "part")
             .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("events"), F.count_if("purchase").alias("purchases")))
    return parts.groupBy(*keys).agg(F.collect_list(F.when(F.col("holds"), F.struct("first", "last", "events", "purchases"))).alias("parts"))


def parts_of_customers(parts: DataFrame) -> DataFrame:
    return parts.groupBy("customer_id").agg(F.collect_set(F.struct("day", "revision", "parts")).alias("days"))


def customer_sessions(touched: DataFrame, gap: int) -> DataFrame:
    """All sessions of the touched customers: parts of their days, which are few even for the busiest one, joined where
    the gap allows it. A customer without sessions left has a row of nulls."""
    days = keep_last(touched.select("customer_id", F.explode("days").alias("d")).select("customer_id", "d.*"), ["customer_id", "day"], ("revision",))
    parts = days.select("customer_id", F.explode_outer("parts").alias("p")).select("customer_id", "p.*")
    sessions = _numbered(parts, ["customer_id"], "first", "last", gap).groupBy("customer_id", "part").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"), F.sum("purchases").alias("purchases"))
    return sessions.drop("part")


def _landed_events(spark: SparkSession, base_dir: str, source_path: str | None, max_files_per_trigger: int | None) -> DataFrame:
    use_utc(spark)
    return landing_stream(spark, source_path or table_path(base_dir, LANDING_TABLES["events"]), "events", max_files_per_trigger)


def stream_events_to_fct_event_job(spark: SparkSession, base_dir: str, source_path: str | None = None,
                                   state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the event feed as a stream into the event fact, where a later valid line of an event wins.

    Each micro-batch logs its own lines. Once the stream has caught up, the log's events are merged into the stored
    fact, and the quarantine is written beside it.
    """
    state_dir, run = state_dir or new_run_dir(spark, "stream_events_to_fct_event"), uuid.uuid4().hex
    lines = logged_lines(_landed_events(spark, base_dir, source_path, max_files_per_trigger), state_dir)
    write_table(lines.filter(failed()).select("file_id", "line_no", *C.EVENT_COLUMNS, REASON), f"{state_dir}/quarantine/{run}")
    events = write_table(logged_events(lines).select(*C.EVENT_COLUMNS, "since"), f"{state_dir}/events/{run}")
    return write_table(overwritten(read_warehouse(spark, base_dir, "wh_event"), events, "event_id"), f"{state_dir}/fct_event/{run}")


def stream_hourly_event_counts_job(spark: SparkSession, base_dir: str, source_path: str | None = None,
                                   state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly clean event counts per type over the event stream, late events in their own hour.

    A replaced event counts in the hour of its last line only, whichever micro-batches its lines came with.
    """
    lines = _landed_events(spark, base_dir, source_path, max_files_per_trigger)
    events = logged_events(logged_lines(lines, state_dir or new_run_dir(spark, "stream_hourly_event_counts")))
    return events.groupBy(F.date_trunc("hour", "event_ts").alias("window_start"), "event_type").agg(F.count(F.lit(1)).alias("events")).select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "event_type", "events")


def stream_checkout_outcomes_job(spark: SparkSession, base_dir: str, window_hours: int = 24, source_path: str | None = None,
                                 state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each checkout with the customer's first purchase within ``window_hours``; null means abandoned.

    Every micro-batch reports the checkouts and answers that it brings, and corrects what late or changed
    events overturn.
    """
    lines = _landed_events(spark, base_dir, source_path, max_files_per_trigger)
    state_dir, window = state_dir or new_run_dir(spark, "stream_checkout_outcomes"), window_hours * 3_600_000_000
    outcomes = BatchLog(spark, f"{state_dir}/outcomes", OUTCOME)
    followed_events(lines, state_dir, lambda events: follow_keys(
        checkouts_and_purchases(events.stream(), window), lambda touched: checkout_outcomes(touched, window), outcomes,
        f"{state_dir}/_checkpoint_outcomes", "revision"))
    return keep_last(outcomes.all(), ["event_id"], ("change", "holds", "revision")).filter("holds").select(
        "event_id", "customer_id", F.timestamp_micros("at").alias("event_ts"), F.timestamp_micros("purchased_at").alias("purchased_at"))


def stream_customer_sessions_job(spark: SparkSession, base_dir: str, gap_minutes: int = 30, source_path: str | None = None,
                                 state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sessions of each customer, split at gaps longer than ``gap_minutes``.

    Every micro-batch writes the sessions that it starts, lengthens, joins, splits or removes.
    """
    lines = _landed_events(spark, base_dir, source_path, max_files_per_trigger)
    state_dir, gap = state_dir or new_run_dir(spark, "stream_customer_sessions"), gap_minutes * 60_000_000
    parts, sessions = BatchLog(spark, f"{state_dir}/parts", PART), BatchLog(spark, f"{state_dir}/sessions", SESSION)
    join_parts = lambda: follow_keys(parts_of_customers(parts.stream()), lambda touched: customer_sessions(touched, gap), sessions,
                                     f"{state_dir}/_checkpoint_sessions", "revision")
    followed_events(lines, state_dir, lambda events: follow_keys(
        days_of_customers(events.stream()), lambda touched: session_parts(touched, gap), parts, f"{state_dir}/_checkpoint_parts", "revision", join_parts))
    newest = F.max("revision").over(Window.partitionBy("customer_id"))
    return sessions.all().withColumn("newest", newest).filter("revision = newest and first is not null").select(
        "customer_id", F.timestamp_micros("first").alias("session_start"), F.timestamp_micros("last").alias("session_end"), "events", "purchases")
