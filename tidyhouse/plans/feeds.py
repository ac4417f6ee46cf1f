"""Jobs over the landing feeds: staging, cleaning with quarantine, and feed-level reports.

Job functions take ``(spark, base_dir)``, where ``base_dir`` holds the landing tables, the manifest
and the stored warehouse tables, and return a DataFrame. Jobs whose output is a table of record
write it (and its quarantine) to a fresh folder of the run and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyhouse.functions.parse import utc_day
from tidyhouse.functions.money import with_eur_columns
from tidyhouse.functions.text import MISSING_TOKENS, is_blank, is_padded
from tidyhouse.operators.dedup import distinct_lines
from tidyhouse.operators.rules import REASON, failed, passed
from tidyhouse.plans import cleaning as C
from tidyhouse.session import new_run_dir, use_utc
from tidyhouse.sources.schemas import FEED_COLUMNS
from tidyhouse.sources.sinks import write_sorted, write_table
from tidyhouse.sources.tables import read_feed_files, read_landing, spread

FEEDS = ("customers", "orders", "events")


def _landing(spark: SparkSession, base_dir: str, feed: str) -> DataFrame:
    use_utc(spark)
    return read_landing(spark, base_dir, feed)


# ----------------------------------------------------------------------------------------------
# staging

def stage_customers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered customer line (retry copies once), typed and normalized."""
    return C.stage_customers(_landing(spark, base_dir, "customers"))


def stage_orders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered order line (retry copies once), typed and normalized."""
    return C.stage_orders(_landing(spark, base_dir, "orders"))


def stage_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered event line (retry copies once), typed and normalized."""
    return C.stage_events(_landing(spark, base_dir, "events"))


def compact_order_versions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest delivered version of each order, before validation."""
    return C.compact_order_versions(_landing(spark, base_dir, "orders"))


# ----------------------------------------------------------------------------------------------
# cleaning with quarantine

def write_clean_and_rejects(clean: DataFrame, rejects: DataFrame, out_dir: str,
                            name: str) -> DataFrame:
    """Write the clean table and its quarantine side by side; return the written clean table."""
    written = write_table(clean, f"{out_dir}/{name}")
    write_table(rejects, f"{out_dir}/{name}_rejects")
    return written


def clean_customers_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean customer table, written with its quarantine."""
    raw = _landing(spark, base_dir, "customers")
    out_dir = out_dir or new_run_dir(spark, "clean_customers")
    return write_clean_and_rejects(C.clean_customers(raw), C.customer_rejects(raw), out_dir, "clean_customers")


def clean_customers_rejects_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined customer lines with the first rule each fails."""
    return C.customer_rejects(_landing(spark, base_dir, "customers"))


def clean_orders_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean order table (newest valid version, EUR amounts), written with its quarantine.

    The tagged newest versions are written once, so the clean and reject writes share one pass of
    deduplication and parent checks and a lost executor costs no recomputation.
    """
    raw_orders = _landing(spark, base_dir, "orders")
    raw_customers = read_landing(spark, base_dir, "customers")
    out_dir = out_dir or new_run_dir(spark, "clean_orders")
    tagged = write_table(C.tag_orders(raw_orders, C.parent_customer_ids(raw_customers)), f"{out_dir}/tagged_orders")
    clean = with_eur_columns(tagged.filter(passed())).select(*C.ORDER_COLUMNS, *C.ORDER_EUR_COLUMNS)
    rejects = tagged.filter(failed()).select(*C.ORDER_COLUMNS, REASON)
    return write_clean_and_rejects(clean, rejects, out_dir, "clean_orders")


def clean_orders_rejects_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose newest version fails validation, with the first failing rule."""
    return C.order_rejects(_landing(spark, base_dir, "orders"), read_landing(spark, base_dir, "customers"))


def clean_events_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean event table, written with its quarantine from one written tagging pass."""
    raw = _landing(spark, base_dir, "events")
    out_dir = out_dir or new_run_dir(spark, "clean_events")
    tagged = write_table(C.tag_events(raw), f"{out_dir}/tagged_events")
    clean = C.clean_events_from_tagged(tagged)
    rejects = tagged.filter(failed()).select(*C.EVENT_COLUMNS, REASON)
    return write_clean_and_rejects(clean, rejects, out_dir, "clean_events")


def clean_events_rejects_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid event lines left after dropping exact copies, with the first failing rule."""
    return C.event_rejects(_landing(spark, base_dir, "events"))


def sorted_order_export_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean orders written and returned in ascending order id."""
    raw_orders = _landing(spark, base_dir, "orders")
    raw_customers = read_landing(spark, base_dir, "customers")
    out_dir = out_dir or new_run_dir(spark, "sorted_order_export")
    return write_sorted(C.clean_orders(raw_orders, raw_customers), f"{out_dir}/orders", ["order_id"])


# ----------------------------------------------------------------------------------------------
# cleaning outcome reports

def reject_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rejected rows of the three feeds with the landing line they are attributed to:
    the rejected line (customers), the kept version (orders), the first exact copy (events)."""
    use_utc(spark)
    raw_c = read_landing(spark, base_dir, "customers")
    raw_o = read_landing(spark, base_dir, "orders")
    raw_e = read_landing(spark, base_dir, "events")
    cols = ["file_id", "line_no", REASON]
    return (
        C.customer_reject_lines(raw_c).select(F.lit("customers").alias("feed"), *cols)
        .unionByName(C.order_reject_lines(raw_o, raw_c).select(F.lit("orders").alias("feed"), *cols))
        .unionByName(C.event_reject_lines(raw_e).select(F.lit("events").alias("feed"), *cols))
    )


def _counts(df: DataFrame, feed: str, **counts) -> DataFrame:
    """One row with some of a feed's counts, all from one pass over ``df``."""
    return df.agg(*(c.alias(name) for name, c in counts.items())).select(F.lit(feed).alias("feed"), *counts)


def cleaning_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed, clean, rejected and dropped rows per feed.

    Each feed is tagged once. Cleaning keeps one valid row per key, so distinct keys of valid rows are
    the clean rows, and no feed has to be cleaned to be counted.
    """
    use_utc(spark)
    raw = {f: read_landing(spark, base_dir, f) for f in FEEDS}
    line = F.struct("file_id", "line_no")
    parts = [_counts(raw[f], f, raw_rows=F.count(F.lit(1)), landed_lines=F.count_distinct(line)) for f in FEEDS]
    parts.append(_counts(C.tag_customers(raw["customers"]), "customers", clean_rows=F.count_distinct(F.when(passed(), F.col("customer_id"))),
                         rejected_rows=F.count_distinct(F.when(failed(), line))))
    parts.append(_counts(C.tag_orders(raw["orders"], C.parent_customer_ids(raw["customers"])), "orders",
                         clean_rows=F.count_if(passed()), rejected_rows=F.count_if(failed())))
    parts.append(_counts(C.tag_events(raw["events"]), "events", clean_rows=F.count_distinct(F.when(passed(), F.col("event_id"))),
                         rejected_rows=F.count_if(failed())))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    names = ["raw_rows", "landed_lines", "clean_rows", "rejected_rows"]
    return stacked.groupBy("feed").agg(*(F.sum(n).alias(n) for n in names)).withColumn(
        "dropped_duplicates", F.col("landed_lines") - F.col("clean_rows") - F.col("rejected_rows"))


def reject_reason_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each reject reason occurs per feed, most frequent first."""
    return (reject_lines(spark, base_dir).groupBy("feed", REASON)
            .agg(F.count(F.lit(1)).alias("rejected_rows"))
            .orderBy(F.desc("rejected_rows"), "feed", REASON))


def rejects_by_file_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected rows per delivered file and reason."""
    return (reject_lines(spark, base_dir).groupBy("file_id", REASON)
            .agg(F.first("feed").alias("feed"), F.count(F.lit(1)).alias("rejected_rows"))
            .select("file_id", REASON, "feed", "rejected_rows"))


def landed_lines_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file of any feed: landing rows and distinct lines (partial aggregation per file)."""
    parts = []
    for feed in FEEDS:
        per_line = (read_landing(spark, base_dir, feed).groupBy("file_id", "line_no")
                    .agg(F.count(F.lit(1)).alias("copies")))
        parts.append(per_line.groupBy("file_id").agg(
            F.lit(feed).alias("feed"),
            F.count(F.lit(1)).alias("distinct_lines"),
            F.sum("copies").alias("landed_rows"),
            F.max("copies").alias("max_copies")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reject_rate_by_extract_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of landed lines rejected, per feed and extract day of the manifest."""
    use_utc(spark)
    files = read_feed_files(spark, base_dir).select("file_id", "feed", "extract_date")
    landed = landed_lines_by_file(spark, base_dir).select("file_id", "feed", "distinct_lines")
    rejected = reject_lines(spark, base_dir).groupBy("file_id", "feed").agg(F.count(F.lit(1)).alias("rejected"))
    per_file = (files.join(landed, ["file_id", "feed"], "inner")
                .join(rejected, ["file_id", "feed"], "left"))
    out = per_file.groupBy("feed", "extract_date").agg(
        F.sum("distinct_lines").cast("bigint").alias("landed_lines"),
        F.coalesce(F.sum("rejected"), F.lit(0)).cast("bigint").alias("rejected_rows"))
    return out.withColumn(
        "reject_rate",
        F.round(F.col("rejected_rows").cast("decimal(20,0)") / F.col("landed_lines").cast("decimal(20,0)"), 4)
        .cast("decimal(10,4)"))


# ----------------------------------------------------------------------------------------------
# delivery reports

def reconcile_control_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared versus landed lines per manifest file, with retry copies and a status."""
    use_utc(spark)
    files = read_feed_files(spark, base_dir)
    landed = landed_lines_by_file(spark, base_dir)
    joined = files.join(landed.withColumnRenamed("feed", "landed_feed"),
                        (files["file_id"] == landed["file_id"]) & (files["feed"] == F.col("landed_feed")), "left")
    landed_lines = F.coalesce(F.col("distinct_lines"), F.lit(0)).cast("bigint")
    return joined.select(
        files["file_id"], files["feed"], "extract_date", "declared_rows",
        landed_lines.alias("landed_lines"),
        (F.coalesce(F.col("landed_rows"), F.lit(0)) - landed_lines).cast("bigint").alias("retry_copies"),
        F.when(F.col("declared_rows").isNull(), F.lit("missing_declaration"))
        .when(landed_lines == F.col("declared_rows"), F.lit("match"))
        .when(landed_lines < F.col("declared_rows"), F.lit("short"))
        .otherwise(F.lit("excess")).alias("status"),
    )


def landing_retry_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files whose lines landed more than once."""
    use_utc(spark)
    per_file = landed_lines_by_file(spark, base_dir)
    return per_file.filter(F.col("max_copies") > 1).select(
        "file_id", "feed", F.col("distinct_lines").cast("bigint"), F.col("landed_rows").cast("bigint"),
        (F.col("landed_rows") - F.col("distinct_lines")).cast("bigint").alias("extra_rows"),
        F.col("max_copies").cast("bigint"))


def feed_volume_by_extract_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files, declared and landed lines and last delivery per feed and extract day."""
    use_utc(spark)
    files = read_feed_files(spark, base_dir)
    landed = landed_lines_by_file(spark, base_dir).select("file_id", F.col("feed").alias("__feed"), "distinct_lines")
    joined = files.join(landed, (files["file_id"] == landed["file_id"]) & (files["feed"] == F.col("__feed")), "left")
    return joined.groupBy("feed", "extract_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("declared_rows"), F.lit(0)).cast("bigint").alias("declared_rows"),
        F.count_if(F.col("declared_rows").isNull()).alias("undeclared_files"),
        F.coalesce(F.sum("distinct_lines"), F.lit(0)).cast("bigint").alias("landed_lines"),
        F.max("delivered_at").alias("last_delivered_at"))


def column_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls, missing tokens, blanks, padding, distinct values and length per landing column.

    The columns of a feed are unpivoted into (column_name, value) with ``stack`` and profiled by
    one grouping, so the work is one pass per feed whatever the number of columns. Lines are spread by their
    place first, so that no task sorts or groups more of them than its share, however large the files are.
    """
    use_utc(spark)
    parts = []
    for feed in FEEDS:
        cols = FEED_COLUMNS[feed]
        lines = distinct_lines(spread(read_landing(spark, base_dir, feed), "file_id", "line_no"))
        pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
        long = lines.select(F.expr(f"stack({len(cols)}, {pairs}) as (column_name, value)"))
        v = F.col("value")
        parts.append(long.groupBy("column_name").agg(
            F.lit(feed).alias("feed"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if(v.isNull()).alias("nulls"),
            F.count_if(v.isin(*MISSING_TOKENS)).alias("missing_tokens"),
            F.count_if(is_blank(v)).alias("blank"),
            F.count_if(is_padded(v)).alias("padded"),
            F.count_distinct(v).alias("distinct_values"),
            F.max(F.char_length(v)).cast("int").alias("max_chars")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("feed", "column_name", "lines", "nulls", "missing_tokens", "blank", "padded",
                      "distinct_values", "max_chars")


def event_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event landing lines (retry copies once) of manifest files, with extract day and lateness."""
    use_utc(spark)
    files = read_feed_files(spark, base_dir).filter(F.col("feed") == "events").select("file_id", "extract_date")
    lines = C.stage_events(read_landing(spark, base_dir, "events")).join(files, "file_id", "inner")
    return lines.withColumn("lateness_days", F.date_diff(F.col("extract_date"), utc_day("event_ts")))


def event_lateness_by_extract_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per event extract day by delay between event day and extract day."""
    lat = F.col("lateness_days")
    return event_lateness(spark, base_dir).groupBy("extract_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(lat.isNull()).alias("unparsed"),
        F.count_if(lat < 0).alias("ahead"),
        F.count_if(lat.between(0, 1)).alias("on_time"),
        F.count_if(lat.between(2, 7)).alias("late_2_7"),
        F.count_if(lat >= 8).alias("late_8_plus"),
        F.max(lat).cast("int").alias("max_lateness_days"))


def late_event_lines(spark: SparkSession, base_dir: str, allowed_days: int = 2) -> DataFrame:
    """Event lines that arrived more than ``allowed_days`` after they happened."""
    return (event_lateness(spark, base_dir).filter(F.col("lateness_days") > allowed_days)
            .select("file_id", "line_no", "event_id", "event_ts", "extract_date",
                    F.col("lateness_days").cast("int")))

