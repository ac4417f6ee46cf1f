"""Loading the warehouse: keyed merges, the daily mart, partitioned publishing and quality checks.

The stored warehouse (``wh_customer``, ``wh_order``, ``wh_event``, ``wh_daily_sales``) is the state
before the batch. Loads return the merged table; jobs write it to a fresh folder of the run, since
Parquet cannot be rewritten in place while it is read.

A run's load time ``run_ts`` is a parameter. Its default is the midnight after the last extract day,
so reruns over the same inputs give identical rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyhouse.functions.money import with_eur_columns
from tidyhouse.functions.parse import utc_day
from tidyhouse.operators import merge as M
from tidyhouse.operators.metrics import daily_sales_metrics
from tidyhouse.operators.rules import REASON, failed, passed, tag_rejects
from tidyhouse.plans import cleaning as C
from tidyhouse.session import new_run_dir, use_utc
from tidyhouse.sources.schemas import DIM_CUSTOMER, FCT_EVENT, FCT_ORDER, MART_DAILY_SALES
from tidyhouse.sources.sinks import write_table
from tidyhouse.sources.tables import read_feed_files, read_landing, read_warehouse

DEFAULT_RUN_TS = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)

CUSTOMER_KEY, ORDER_KEY, EVENT_KEY = "customer_id", "order_id", "event_id"
FACT_ORDER_COLUMNS = [f.name for f in FCT_ORDER.fields]
DIM_CUSTOMER_COLUMNS = [f.name for f in DIM_CUSTOMER.fields]
FACT_EVENT_COLUMNS = [f.name for f in FCT_EVENT.fields]
MART_COLUMNS = [f.name for f in MART_DAILY_SALES.fields]


def order_fact_rows(clean_orders: DataFrame) -> DataFrame:
    """Clean orders reduced to the order fact's columns (without the load time)."""
    return clean_orders.select(*[c for c in FACT_ORDER_COLUMNS if c != "loaded_at"])


# ----------------------------------------------------------------------------------------------
# merges over the stored warehouse (lazy; each result is tagged with ``_change``)

class Batch:
    """The inputs of one load: landing lines of the batch and the warehouse state before it."""

    def __init__(self, spark: SparkSession, base_dir: str, state: dict[str, DataFrame] | None = None,
                 file_ids: DataFrame | None = None):
        use_utc(spark)
        self.spark, self.base_dir = spark, base_dir
        self._state = state or {}
        self._file_ids = file_ids

    def landing(self, feed: str) -> DataFrame:
        raw = read_landing(self.spark, self.base_dir, feed)
        if self._file_ids is None:
            return raw
        # The range of the wanted files reaches the scan, which then skips all other row groups.
        first, last = self._file_ids.agg(F.min("file_id"), F.max("file_id")).first()
        return raw.filter(F.col("file_id").between(first, last)).join(self._file_ids, "file_id", "left_semi")

    def stored(self, name: str) -> DataFrame:
        stored = self._state.get(name)
        return stored if stored is not None else read_warehouse(self.spark, self.base_dir, name)

    def clean_customers(self) -> DataFrame:
        return C.clean_customers(self.landing("customers"))

    def clean_orders(self, parent_ids: DataFrame | None = None) -> DataFrame:
        raw_c = self.landing("customers")
        parents = parent_ids if parent_ids is not None else C.parent_customer_ids(raw_c)
        tagged = C.tag_orders(self.landing("orders"), parents)
        return with_eur_columns(tagged.filter(passed())).select(*C.ORDER_COLUMNS, *C.ORDER_EUR_COLUMNS)

    def clean_events(self) -> DataFrame:
        return C.clean_events(self.landing("events"))


def merge_customers(target: DataFrame, clean_customers: DataFrame, run_ts) -> DataFrame:
    return M.upsert_overwrite(target, clean_customers, CUSTOMER_KEY, run_ts)


def merge_orders(target: DataFrame, clean_orders: DataFrame, run_ts) -> DataFrame:
    return M.upsert_if_newer(target, order_fact_rows(clean_orders), ORDER_KEY, "updated_at", run_ts)


def merge_events(target: DataFrame, clean_events: DataFrame, run_ts) -> DataFrame:
    return M.upsert_overwrite(target, clean_events, EVENT_KEY, run_ts)


def _merged(spark: SparkSession, target: DataFrame, source: DataFrame, merge: Callable, run_ts, name: str) -> DataFrame:
    """The merge of a cleaned feed, which is written first: a merge reads its source several times, and cleaning costs far more."""
    return merge(target, write_table(source, f"{new_run_dir(spark, 'merged')}/{name}_source"), run_ts)


def merged_customers(spark: SparkSession, base_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    b = Batch(spark, base_dir)
    return _merged(spark, b.stored("wh_customer"), b.clean_customers(), merge_customers, run_ts, "dim_customer")


def merged_orders(spark: SparkSession, base_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    b = Batch(spark, base_dir)
    return _merged(spark, b.stored("wh_order"), order_fact_rows(b.clean_orders()), merge_orders, run_ts, "fct_order")


def merged_events(spark: SparkSession, base_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    b = Batch(spark, base_dir)
    return _merged(spark, b.stored("wh_event"), b.clean_events(), merge_events, run_ts, "fct_event")


# ----------------------------------------------------------------------------------------------
# load jobs: stage the source, refuse bad keys, write the merged table

def _load(source: DataFrame, key: str, target: DataFrame, merge: Callable, run_ts, out_dir: str,
          name: str, observation: Observation | None = None) -> DataFrame:
    """Write the batch source, check its key, merge and write the merged table.

    The source is written first (it is also the batch's table of record), so the key check and
    the merge read files instead of recomputing the cleaning plan. A bad key raises before the
    merged table is written.
    """
    staged = write_table(source, f"{out_dir}/{name}_source")
    M.require_unique_key(staged, key)
    merged = merge(target, staged, run_ts)
    if observation is not None:
        merged = merged.observe(
            observation,
            F.count_if(F.col(M.CHANGE) == M.INSERTED).alias("inserted"),
            F.count_if(F.col(M.CHANGE) == M.UPDATED).alias("updated"),
            F.count_if(F.col(M.CHANGE) == M.UNCHANGED).alias("unchanged"),
            F.count(F.lit(1)).alias("rows_after"),
        )
    return write_table(M.drop_change(merged), f"{out_dir}/{name}")


def load_customers_job(spark: SparkSession, base_dir: str, run_ts=DEFAULT_RUN_TS,
                       out_dir: str | None = None) -> DataFrame:
    """Merge the batch's clean customers into the customer dimension (overwrite rule)."""
    b = Batch(spark, base_dir)
    out_dir = out_dir or new_run_dir(spark, "load_customers")
    return _load(b.clean_customers(), CUSTOMER_KEY, b.stored("wh_customer"), merge_customers, run_ts,
                 out_dir, "dim_customer")


def load_orders_job(spark: SparkSession, base_dir: str, run_ts=DEFAULT_RUN_TS,
                    out_dir: str | None = None) -> DataFrame:
    """Merge the batch's clean orders into the order fact (strictly newer versions only)."""
    b = Batch(spark, base_dir)
    out_dir = out_dir or new_run_dir(spark, "load_orders")
    return _load(order_fact_rows(b.clean_orders()), ORDER_KEY, b.stored("wh_order"), merge_orders, run_ts,
                 out_dir, "fct_order")


def load_events_job(spark: SparkSession, base_dir: str, run_ts=DEFAULT_RUN_TS,
                    out_dir: str | None = None) -> DataFrame:
    """Merge the batch's clean events into the event fact (incoming row wins)."""
    b = Batch(spark, base_dir)
    out_dir = out_dir or new_run_dir(spark, "load_events")
    return _load(b.clean_events(), EVENT_KEY, b.stored("wh_event"), merge_events, run_ts, out_dir, "fct_event")


def retry_orphan_orders_job(spark: SparkSession, base_dir: str, run_ts=DEFAULT_RUN_TS, out_dir: str | None = None) -> DataFrame:
    """Check orders of unknown customers again once the customer dimension is loaded, and merge those that pass.

    Writes the merged order fact and the quarantine that is left, where other orders keep their place and
    those that fail again get their new reason. Returns what became of each order.
    """
    b = Batch(spark, base_dir)
    out_dir = out_dir or new_run_dir(spark, "retry_orphan_orders")
    tagged = C.tag_orders(b.landing("orders"), C.parent_customer_ids(b.landing("customers")))
    rejects = write_table(tagged.filter(failed()).select(*C.ORDER_COLUMNS, REASON), f"{out_dir}/quarantine_before")
    orphan = F.col(REASON) == "orphan_customer_id"
    known = M.drop_change(merge_customers(b.stored("wh_customer"), b.clean_customers(), run_ts)).select(CUSTOMER_KEY)
    again = write_table(tag_rejects(C.with_parent_flag(rejects.filter(orphan).drop(REASON), known), C.order_rules(F.col("__has_parent")))
                        .drop("__has_parent"), f"{out_dir}/checked_again")
    loaded = load_orders_job(spark, base_dir, run_ts, f"{out_dir}/loaded")
    passing = order_fact_rows(with_eur_columns(again.filter(passed())))
    write_table(M.drop_change(merge_orders(loaded, passing, run_ts)), f"{out_dir}/fct_order")
    write_table(rejects.filter(~orphan).unionByName(again.filter(failed())), f"{out_dir}/quarantine")
    offered = M.offer_versions(loaded, passing, ORDER_KEY, "updated_at").select(ORDER_KEY, F.col("_outcome").alias("merged"))
    outcome = (F.when(failed(), "rejected").when(F.col("merged") == "inserted", "inserted").when(F.col("merged") == "applied", "replaced")
               .otherwise("unchanged"))
    return again.join(offered, ORDER_KEY, "left").select(ORDER_KEY, "customer_id", outcome.alias("outcome"), REASON)


def clean_and_load_job(spark: SparkSession, base_dir: str, run_ts=DEFAULT_RUN_TS,
                       out_dir: str | None = None) -> DataFrame:
    """Raw customers and orders through cleaning into the warehouse, with merge counts.

    The customer dimension is written (committed) before the order load starts, so a failed order
    load leaves it in place. Counts are collected while each table is written.
    """
    b = Batch(spark, base_dir)
    out_dir = out_dir or new_run_dir(spark, "clean_and_load")
    obs_c, obs_o = Observation("dim_customer"), Observation("fct_order")
    _load(b.clean_customers(), CUSTOMER_KEY, b.stored("wh_customer"), merge_customers, run_ts, out_dir,
          "dim_customer", obs_c)
    _load(order_fact_rows(b.clean_orders()), ORDER_KEY, b.stored("wh_order"), merge_orders, run_ts, out_dir,
          "fct_order", obs_o)
    rows = [(name, *(int(o.get[m]) for m in ("inserted", "updated", "unchanged", "rows_after")))
            for name, o in (("dim_customer", obs_c), ("fct_order", obs_o))]
    return spark.createDataFrame(
        rows, "target string, inserted bigint, updated bigint, unchanged bigint, rows_after bigint")


# ----------------------------------------------------------------------------------------------
# daily mart

def touched_days(merged_orders: DataFrame, previous_orders: DataFrame) -> DataFrame:
    """Creation days of inserted or replaced orders, now and before the load."""
    changed = merged_orders.filter(F.col(M.CHANGE).isin(M.INSERTED, M.UPDATED))
    new_days = changed.select(utc_day("created_at").alias("dt"))
    old_days = (previous_orders.join(changed.select(ORDER_KEY), ORDER_KEY, "left_semi")
                .select(utc_day("created_at").alias("dt")))
    return new_days.unionByName(old_days).filter(F.col("dt").isNotNull()).distinct()


def replace_days(mart: DataFrame, orders: DataFrame, days: DataFrame, run_ts) -> DataFrame:
    """Mart rows outside ``days`` unchanged, plus rebuilt rows for ``days`` that still have orders."""
    in_days = orders.withColumn("dt", utc_day("created_at")).join(days, "dt", "left_semi")
    rebuilt = daily_sales_metrics(in_days.drop("dt"), run_ts)
    return mart.join(days, "dt", "left_anti").select(*MART_COLUMNS).unionByName(rebuilt.select(*MART_COLUMNS))


def refresh_mart(mart: DataFrame, merged_orders: DataFrame, previous_orders: DataFrame, run_ts) -> DataFrame:
    days = touched_days(merged_orders, previous_orders)
    return replace_days(mart, M.drop_change(merged_orders), days, run_ts)


def refresh_daily_mart_job(spark: SparkSession, base_dir: str, run_ts=DEFAULT_RUN_TS,
                           out_dir: str | None = None) -> DataFrame:
    """Recompute only the days touched by the order load and replace them in the mart."""
    b = Batch(spark, base_dir)
    out_dir = out_dir or new_run_dir(spark, "refresh_daily_mart")
    previous = b.stored("wh_order")
    source = write_table(order_fact_rows(b.clean_orders()), f"{out_dir}/fct_order_source")
    M.require_unique_key(source, ORDER_KEY)
    merged = merge_orders(previous, source, run_ts)
    # Written once: the touched days and the rebuilt rows both read the merge.
    merged = write_table(merged, f"{out_dir}/fct_order_merged")
    refreshed = refresh_mart(b.stored("wh_daily_sales"), merged, previous, run_ts)
    return write_table(refreshed, f"{out_dir}/mart_daily_sales")


def backfill_daily_mart_job(spark: SparkSession, base_dir: str, start_date: str = "2026-06-01",
                            end_date: str = "2026-09-30", run_ts=DEFAULT_RUN_TS,
                            out_dir: str | None = None) -> DataFrame:
    """Rebuild the mart's days in [start_date, end_date] from the loaded order fact."""
    b = Batch(spark, base_dir)
    out_dir = out_dir or new_run_dir(spark, "backfill_daily_mart")
    merged = M.drop_change(merged_orders(spark, base_dir, run_ts))
    start, end = F.to_date(F.lit(start_date)), F.to_date(F.lit(end_date))
    in_range = merged.filter(utc_day("created_at").between(start, end))
    rebuilt = daily_sales_metrics(in_range, run_ts).select(*MART_COLUMNS)
    kept = b.stored("wh_daily_sales").filter(~F.col("dt").between(start, end)).select(*MART_COLUMNS)
    return write_table(kept.unionByName(rebuilt), f"{out_dir}/mart_daily_sales")


# ----------------------------------------------------------------------------------------------
# publishing the order fact by month

def _delete_folder(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


#: Folder name that Spark gives the partition of null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.trunc(utc_day("created_at"), "month"))


def publish_changed_months(merged: DataFrame, previous: DataFrame, publish_dir: str) -> list[dt.date | None]:
    """Rewrite the month partitions the merge changed; return the months left without orders.

    Changed months are those of inserted or replaced orders and those the replaced orders moved
    away from. Dynamic partition overwrite replaces exactly the partitions written.
    """
    changed = merged.filter(F.col(M.CHANGE).isin(M.INSERTED, M.UPDATED))
    months = (with_month(changed).select("month")
              .unionByName(with_month(previous.join(changed.select(ORDER_KEY), ORDER_KEY, "left_semi")).select("month"))
              .distinct())
    # Orders without a creation time form a month of their own.
    facts, months = with_month(M.drop_change(merged)), months.withColumnRenamed("month", "changed")
    rows = facts.join(months, facts["month"].eqNullSafe(months["changed"]), "left_semi")
    (rows.select(*FACT_ORDER_COLUMNS, "month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(publish_dir))
    left = rows.select("month").distinct()
    emptied = months.join(left, months["changed"].eqNullSafe(left["month"]), "left_anti")
    return [r["changed"] for r in emptied.collect()]


def publish_order_fact_partitions_job(spark: SparkSession, base_dir: str, run_ts=DEFAULT_RUN_TS,
                                      out_dir: str | None = None) -> DataFrame:
    """Publish the merged order fact partitioned by creation month, rewriting changed months only.

    The run first publishes the stored fact into its own folder, then applies the batch, so the
    partitions it removes for emptied months are ones it wrote itself.
    """
    b = Batch(spark, base_dir)
    out_dir = out_dir or new_run_dir(spark, "publish_order_fact_partitions")
    publish_dir = f"{out_dir}/fct_order_by_month"
    previous = b.stored("wh_order")
    with_month(previous).select(*FACT_ORDER_COLUMNS, "month").write.partitionBy("month").parquet(publish_dir)
    source = write_table(order_fact_rows(b.clean_orders()), f"{out_dir}/fct_order_source")
    M.require_unique_key(source, ORDER_KEY)
    merged = write_table(merge_orders(previous, source, run_ts), f"{out_dir}/fct_order_merged")
    for month in publish_changed_months(merged, previous, publish_dir):
        _delete_folder(spark, f"{publish_dir}/month={month.isoformat() if month else NULL_PARTITION}")
    schema = T.StructType(FCT_ORDER.fields + [T.StructField("month", T.DateType())])
    return spark.read.schema(schema).parquet(publish_dir)


# ----------------------------------------------------------------------------------------------
# quality checks

def _check(table: str, check: str, violations: DataFrame) -> DataFrame:
    """One check row from a one-row frame with a ``violations`` column."""
    return violations.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                             F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"))


def _key_checks(table: str, df: DataFrame, key: str) -> DataFrame:
    """Rows whose key occurs more than once, and rows without a key, from one pass over the keys."""
    counts = df.groupBy(key).count()
    null, n = F.col(key).isNull(), F.col("count")
    return counts.agg(F.sum(F.when(~null & (n > 1), n)).alias("repeated"), F.sum(F.when(null, n)).alias("missing")).select(
        F.lit(table).alias("table_name"),
        F.stack(F.lit(2), F.lit("key_unique"), F.coalesce("repeated", F.lit(0)), F.lit("key_not_null"), F.coalesce("missing", F.lit(0)))
        .alias("check_name", "violations"))


def _count_where(df: DataFrame, cond) -> DataFrame:
    return df.agg(F.count_if(cond).alias("violations"))


def mart_fact_differences(mart: DataFrame, orders: DataFrame,
                          compare: Sequence[str] = ("paid_orders", "gross_revenue_eur", "net_revenue_eur")) -> DataFrame:
    """Days in the mart or in the facts where the two disagree (missing on one side, or any of
    ``compare`` differs, null equal to null)."""
    facts = daily_sales_metrics(orders, None).drop("updated_at")
    m = mart.select("dt", *[F.col(c).alias(f"mart_{c}") for c in compare], F.lit(True).alias("in_mart"))
    f = facts.select("dt", *[F.col(c).alias(f"fact_{c}") for c in compare], F.lit(True).alias("in_facts"))
    joined = m.join(f, "dt", "full_outer").withColumns({
        "in_mart": F.coalesce(F.col("in_mart"), F.lit(False)),
        "in_facts": F.coalesce(F.col("in_facts"), F.lit(False)),
    })
    differs = ~F.col("in_mart") | ~F.col("in_facts")
    for c in compare:
        differs = differs | ~F.col(f"mart_{c}").eqNullSafe(F.col(f"fact_{c}"))
    return joined.filter(differs)


def quality_checks(customers: DataFrame, orders: DataFrame, events: DataFrame, mart: DataFrame) -> DataFrame:
    """Ten (table, check) rows with violation counts over the loaded warehouse."""
    checks = [
        _key_checks("dim_customer", customers, CUSTOMER_KEY),
        _key_checks("fct_order", orders, ORDER_KEY),
        _key_checks("fct_event", events, EVENT_KEY),
        _key_checks("mart_daily_sales", mart, "dt").filter("check_name = 'key_unique'"),
        _check("mart_daily_sales", "required_not_null", _count_where(
            mart, F.col("dt").isNull() | F.col("paid_orders").isNull() | F.col("unique_buyers").isNull()
            | F.col("gross_revenue_eur").isNull() | F.col("net_revenue_eur").isNull())),
        _check("fct_order", "customer_exists", orders.filter(F.col("customer_id").isNotNull())
               .join(customers.select(CUSTOMER_KEY), CUSTOMER_KEY, "left_anti")
               .agg(F.count(F.lit(1)).alias("violations"))),
        _check("mart_daily_sales", "matches_facts",
               mart_fact_differences(mart, orders).agg(F.count(F.lit(1)).alias("violations"))),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.withColumn("passed", F.col("violations") == 0)


class WarehouseRun:
    """Loads a batch into the warehouse state, writing every table, then checks the result.

    Steps run in order (customers, orders, events, mart, checks), each written to its own folder
    of ``out_dir``. ``parents`` chooses the valid parents of orders: the batch's clean customers
    (``"batch"``), or the customer dimension after the batch's customer load (``"dimension"``),
    which daily incremental runs need because a day's orders may belong to customers sent earlier.
    """

    def __init__(self, batch: Batch, out_dir: str, run_ts=DEFAULT_RUN_TS, parents: str = "batch"):
        self.b, self.out_dir, self.run_ts, self.parents = batch, out_dir, run_ts, parents
        self.tables: dict[str, DataFrame] = {}
        self.counts: list[tuple] = []

    def _run(self, source, key, target, merge, name):
        obs = Observation(name)
        written = _load(source, key, target, merge, self.run_ts, self.out_dir, name, obs)
        self.counts.append((name, *(int(obs.get[m]) for m in ("inserted", "updated", "unchanged", "rows_after"))))
        self.tables[name] = written
        return written

    def run(self) -> "WarehouseRun":
        b = self.b
        customers = self._run(b.clean_customers(), CUSTOMER_KEY, b.stored("wh_customer"), merge_customers,
                              "dim_customer")
        parent_ids = customers.select(CUSTOMER_KEY) if self.parents == "dimension" else None
        previous_orders = b.stored("wh_order")
        source = write_table(order_fact_rows(b.clean_orders(parent_ids)), f"{self.out_dir}/fct_order_source")
        M.require_unique_key(source, ORDER_KEY)
        merged = merge_orders(previous_orders, source, self.run_ts)
        obs = Observation("fct_order")
        observed = merged.observe(
            obs, F.count_if(F.col(M.CHANGE) == M.INSERTED).alias("inserted"),
            F.count_if(F.col(M.CHANGE) == M.UPDATED).alias("updated"),
            F.count_if(F.col(M.CHANGE) == M.UNCHANGED).alias("unchanged"), F.count(F.lit(1)).alias("rows_after"))
        merged = write_table(observed, f"{self.out_dir}/fct_order")  # with its changes, which the mart follows
        orders = M.drop_change(merged)
        self.counts.append(("fct_order", *(int(obs.get[m]) for m in ("inserted", "updated", "unchanged", "rows_after"))))
        self.tables["fct_order"] = orders
        self._run(b.clean_events(), EVENT_KEY, b.stored("wh_event"), merge_events, "fct_event")
        days = write_table(touched_days(merged, previous_orders), f"{self.out_dir}/touched_days")
        mart = write_table(replace_days(b.stored("wh_daily_sales"), orders, days, self.run_ts),
                           f"{self.out_dir}/mart_daily_sales")
        self.tables["mart_daily_sales"] = mart
        self.tables["quality_checks"] = write_table(
            quality_checks(customers, orders, self.tables["fct_event"], mart), f"{self.out_dir}/quality_checks")
        return self

    def report(self, spark: SparkSession, extract_date: dt.date | None) -> DataFrame:
        """Long-format run report: merge counts and check violations."""
        loads = spark.createDataFrame(
            [(t, m, v) for t, *vals in self.counts
             for m, v in zip(("inserted", "updated", "unchanged", "rows_after"), vals)],
            "target string, metric string, value bigint").withColumn("step", F.lit("load"))
        checks = self.tables["quality_checks"].select(
            F.col("table_name").alias("target"), F.col("check_name").alias("metric"),
            F.col("violations").alias("value"), F.lit("quality_check").alias("step"))
        return (loads.unionByName(checks)
                .withColumn("extract_date", F.lit(extract_date).cast("date"))
                .select("extract_date", "step", "target", "metric", "value"))


def quality_checks_job(spark: SparkSession, base_dir: str, run_ts=DEFAULT_RUN_TS,
                       out_dir: str | None = None) -> DataFrame:
    """Load customers, orders and events, refresh the mart, then check the loaded warehouse."""
    out_dir = out_dir or new_run_dir(spark, "quality_checks")
    return WarehouseRun(Batch(spark, base_dir), out_dir, run_ts).run().tables["quality_checks"]


# ----------------------------------------------------------------------------------------------
# scheduled runs

def _done(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def new_attempt(day_dir: str) -> str:
    return f"{day_dir}/attempt={dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}"


def finished_attempts(spark: SparkSession, folder: str) -> list[str]:
    """The attempts that completed, in order. What other attempts left behind is never read."""
    if not _done(spark, f"{folder}/finished"):
        return []
    return [r[0] for r in spark.read.schema("value string").text(f"{folder}/finished").distinct().orderBy("value").collect()]


def _finish(spark: SparkSession, day_dir: str, attempt: str) -> None:
    spark.createDataFrame([(attempt,)], "value string").write.mode("append").text(f"{day_dir}/finished")


def extract_dates(spark: SparkSession, base_dir: str) -> list[dt.date]:
    """Distinct extract days of the manifest (one per calendar day, a small list)."""
    days = read_feed_files(spark, base_dir).select("extract_date").distinct().orderBy("extract_date")
    return [r["extract_date"] for r in days.collect()]


def day_files(spark: SparkSession, base_dir: str, extract_date: dt.date) -> DataFrame:
    return (read_feed_files(spark, base_dir).filter(F.col("extract_date") == F.lit(extract_date))
            .select("file_id"))


def daily_run(spark: SparkSession, base_dir: str, extract_date: dt.date, state: dict[str, DataFrame],
              out_dir: str) -> WarehouseRun:
    """Load one extract day's files on top of ``state``; the day's tables land in ``out_dir``."""
    run_ts = dt.datetime.combine(extract_date + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    batch = Batch(spark, base_dir, state=state, file_ids=day_files(spark, base_dir, extract_date))
    return WarehouseRun(batch, out_dir, run_ts, parents="dimension").run()


def daily_dag_run_job(spark: SparkSession, base_dir: str, extract_date: dt.date | None = None,
                      state_dir: str | None = None) -> DataFrame:
    """One scheduled run: load that extract day's customer, order and event files into the stored
    warehouse, refresh the mart and check the result.

    Restartable: a finished run is named in the day's ``finished`` folder and is not redone; an
    unfinished one is redone from the start into a fresh attempt folder, wherever it stopped.
    Default day: the first extract day.
    """
    use_utc(spark)
    extract_date = extract_date or extract_dates(spark, base_dir)[0]
    state_dir = state_dir or new_run_dir(spark, "daily_dag_run")
    day_dir = f"{state_dir}/extract_date={extract_date.isoformat()}"
    if attempts := finished_attempts(spark, day_dir):
        return spark.read.parquet(f"{attempts[0]}/report")
    attempt = new_attempt(day_dir)
    run = daily_run(spark, base_dir, extract_date, {}, attempt)
    report = write_table(run.report(spark, extract_date), f"{attempt}/report")
    _finish(spark, day_dir, attempt)
    return report
