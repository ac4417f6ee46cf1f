"""Streams over a landing table split into one file per delivered file: the final tables equal the
batch loads whatever the micro-batch boundaries, and a restart continues without loss or repeats."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tidyhouse.plans import warehouse
from tidyhouse.sources.schemas import FCT_ORDER
from tidyhouse.streaming import activity, jobs


def split_by_file(src: str, out_dir: str, first_n=None) -> list[str]:
    """Write one Parquet file per file_id, in file order, with increasing modification times."""
    table = pq.read_table(src)
    ids = sorted(set(table.column("file_id").to_pylist()))
    os.makedirs(out_dir, exist_ok=True)
    paths = []
    for i, fid in enumerate(ids if first_n is None else ids[:first_n]):
        part = table.filter(pc.equal(table.column("file_id"), fid))
        path = f"{out_dir}/part-{i:05d}.parquet"
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
        paths.append(path)
    return paths


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.001"


def test_customer_stream_equals_batch_load(spark, base):
    src = tempfile.mkdtemp(prefix="stream-src-")
    split_by_file(f"{base}/raw_customers.parquet", src)
    got = jobs.stream_customer_upserts_job(spark, base, source_path=src, max_files_per_trigger=1)
    want = warehouse.load_customers_job(spark, base)
    cols = ["customer_id", "signup_ts", "country", "email", "is_active"]
    assert rows(got, cols) == rows(want, cols)


def test_event_stream_survives_a_restart(spark, base):
    src = tempfile.mkdtemp(prefix="stream-src-")
    state = tempfile.mkdtemp(prefix="stream-state-")
    ids = split_by_file(f"{base}/raw_events.parquet", src, first_n=1)
    activity.stream_events_to_fct_event_job(spark, base, source_path=src, state_dir=state, max_files_per_trigger=1)
    split_by_file(f"{base}/raw_events.parquet", src)  # the remaining files arrive; the first is rewritten unchanged
    assert ids
    got = activity.stream_events_to_fct_event_job(spark, base, source_path=src, state_dir=state, max_files_per_trigger=1)
    want = warehouse.load_events_job(spark, base)
    cols = ["event_id", "customer_id", "event_ts", "event_type", "order_id", "source"]
    assert rows(got, cols) == rows(want, cols)


def test_late_event_quarantine_matches_batch(spark, base):
    from tidyhouse.plans.feeds import late_event_lines
    src = tempfile.mkdtemp(prefix="stream-src-")
    split_by_file(f"{base}/raw_events.parquet", src)
    got = jobs.stream_late_event_quarantine_job(spark, base, source_path=src, max_files_per_trigger=1)
    cols = ["file_id", "line_no", "event_id", "event_ts", "extract_date", "lateness_days"]
    assert rows(got, cols) == rows(late_event_lines(spark, base), cols)


def test_hourly_counts_add_up_to_daily_events(spark, base):
    from pyspark.sql import functions as F

    from tidyhouse.plans.activity import event_funnel_daily_job
    src = tempfile.mkdtemp(prefix="stream-src-")
    split_by_file(f"{base}/raw_events.parquet", src)
    hourly = activity.stream_hourly_event_counts_job(spark, base, source_path=src, max_files_per_trigger=1)
    per_day = rows(hourly.groupBy(F.to_date("window_start").alias("dt")).agg(F.sum("events").alias("events")),
                   ["dt", "events"])
    assert per_day == rows(event_funnel_daily_job(spark, base), ["dt", "events"])


def test_order_stream_keeps_first_line_of_greatest_valid_version(spark, base):
    src = tempfile.mkdtemp(prefix="stream-src-")
    split_by_file(f"{base}/raw_orders.parquet", src)
    got = jobs.stream_order_cdc_merge_job(spark, base, source_path=src, max_files_per_trigger=1)
    one_batch = jobs.stream_order_cdc_merge_job(spark, base)
    cols = ["order_id", "customer_id", "created_at", "updated_at", "status", "amount_eur", "net_amount_eur"]
    assert rows(got, cols) == rows(one_batch, cols)
    mart = jobs.stream_daily_sales_live_job(spark, base, source_path=src, max_files_per_trigger=1)
    from tidyhouse.operators.metrics import daily_sales_metrics
    mcols = ["dt", "paid_orders", "unique_buyers", "gross_revenue_eur", "net_revenue_eur", "avg_order_value_eur",
             "refund_rate"]
    assert rows(mart, mcols) == rows(daily_sales_metrics(got, None), mcols)


def test_order_stream_takes_versions_in_file_order_when_files_arrive_out_of_order(spark, tmp_path):
    schemas, ts = jobs.LANDING_SCHEMAS, "2026-07-0{}T10:00:00Z"
    base, src = f"{tmp_path}/base", tmp_path / "orders"
    save = lambda rows, schema, path: spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    save([(1, 1, "7", ts.format(1), "PL", None, "true")], schemas["customers"], f"{base}/raw_customers.parquet")
    save([], FCT_ORDER, f"{base}/wh_order.parquet")
    line = lambda file, updated, amount: (file, 1, "1", "7", ts.format(1), ts.format(updated), "paid", amount, "0", "EUR")
    src.mkdir()
    # File 12 arrives first. File 11 holds the same version, and file 13 an older one.
    for i, row in enumerate([line(12, 3, "20"), line(11, 3, "10"), line(13, 2, "30")]):
        save([row], schemas["orders"], f"{tmp_path}/one{i}")
        part = next((tmp_path / f"one{i}").glob("*.parquet"))
        (src / f"part-{i}.parquet").write_bytes(part.read_bytes())
        os.utime(src / f"part-{i}.parquet", (1_700_000_000 + i * 10,) * 2)
    got = jobs.stream_order_cdc_merge_job(spark, base, source_path=str(src), max_files_per_trigger=1).collect()
    assert [(r.order_id, int(r.amount_eur), r.updated_at.day) for r in got] == [(1, 10, 3)]


@pytest.mark.parametrize("job, first, resumed", [
    (jobs.stream_order_cdc_merge_job, {1}, {1, 2}),
    (jobs.stream_daily_sales_live_job, {1}, {2}),
    (jobs.stream_order_quarantine_report_job, set(), set()),
])
def test_a_resumed_order_stream_knows_customers_that_came_since(spark, tmp_path, job, first, resumed):
    schemas, ts = jobs.LANDING_SCHEMAS, "2026-07-01T10:00:00Z"
    save = lambda rows, schema, name: spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
    save([], FCT_ORDER, "wh_order")
    column = {jobs.stream_order_cdc_merge_job: "order_id", jobs.stream_daily_sales_live_job: "paid_orders"}.get(job, "quarantined_lines")
    for n, expected in ((1, first), (2, resumed)):  # a customer and its order arrive before each start
        save([(n, 1, str(n), ts, "PL", None, "true")], schemas["customers"], "raw_customers")
        save([(n, 1, str(n), str(n), ts, ts, "paid", "20", "0", "EUR")], schemas["orders"], "raw_orders")
        assert {r[column] for r in job(spark, str(tmp_path), source_path=f"{tmp_path}/raw_orders.parquet", state_dir=f"{tmp_path}/state").collect()} == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_keyed_streams_equal_one_merge_of_all_lines(spark, data_dir, folder):
    from pyspark.sql import functions as F

    from tidyhouse.functions.money import with_eur_columns
    from tidyhouse.operators.dedup import keep_first
    from tidyhouse.operators.merge import upsert_if_newer
    from tidyhouse.operators.metrics import DAILY_COLUMNS, daily_sales_metrics
    from tidyhouse.operators.rules import passed
    from tidyhouse.plans import cleaning
    from tidyhouse.plans.warehouse import FACT_ORDER_COLUMNS
    from tidyhouse.sources.tables import read_landing, read_warehouse
    base = f"{data_dir}/{folder}"
    lines = cleaning.with_parent_flag(cleaning.order_values(read_landing(spark, base, "orders")),
                                      cleaning.parent_customer_ids(read_landing(spark, base, "customers")))
    valid = jobs.tag_rejects(lines, cleaning.order_rules(F.col("__has_parent"))).filter(passed())
    best = keep_first(valid.withColumn("older", -F.unix_micros("updated_at")), ["order_id"], position=("older", "file_id", "line_no"))
    stored = read_warehouse(spark, base, "wh_order").select(*FACT_ORDER_COLUMNS)
    merged = upsert_if_newer(stored, with_eur_columns(best).select(*[c for c in FACT_ORDER_COLUMNS if c != "loaded_at"]), "order_id", "updated_at", None)
    fixed = lambda df, cols: sorted((tuple(r[c] for c in cols if c not in ("loaded_at", "updated_at")) for r in df.collect()), key=repr)
    assert fixed(jobs.stream_order_cdc_merge_job(spark, base), FACT_ORDER_COLUMNS) == fixed(merged, FACT_ORDER_COLUMNS)
    assert fixed(jobs.stream_daily_sales_live_job(spark, base), DAILY_COLUMNS) == fixed(daily_sales_metrics(merged, None), DAILY_COLUMNS)
    columns = ["customer_id", "signup_ts", "country", "email", "is_active"]
    assert (fixed(jobs.stream_customer_upserts_job(spark, base), columns) == fixed(warehouse.load_customers_job(spark, base), columns))


@pytest.mark.parametrize("job, checkpoints", [(jobs.stream_order_cdc_merge_job, ["_checkpoint"]),
                                              (jobs.stream_daily_sales_live_job, ["_checkpoint", "_checkpoint_days"])])
def test_order_states_are_aggregates_of_spark(spark, base, tmp_path, job, checkpoints):
    job(spark, base, state_dir=f"{tmp_path}/state")
    for name in checkpoints:
        kept = spark.read.format("state-metadata").load(f"{tmp_path}/state/{name}")
        assert {r.operatorName for r in kept.collect()} == {"stateStoreSave"}


def test_only_rejected_order_lines_have_a_state(spark, tmp_path):
    schemas, ts, base, state = jobs.LANDING_SCHEMAS, "2026-07-0{}T10:00:00Z", str(tmp_path), f"{tmp_path}/state"
    save = lambda rows, schema, name: spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{base}/{name}.parquet")
    at = lambda day: dt.datetime(2026, 7, day, 10, tzinfo=dt.timezone.utc)
    # Made-up orders: 1 has a newer line, 2 an equal one, and 3 is stored without a version.
    save([(i, 7, at(1), updated, "shipped", *map(Decimal, (5, 0, 5)), at(1)) for i, updated in ((1, at(2)), (2, at(3)), (3, None))], FCT_ORDER, "wh_order")
    save([(1, 1, "7", ts.format(1), "PL", None, "true")], schemas["customers"], "raw_customers")
    (tmp_path / "raw_orders.parquet").mkdir()
    run = lambda: {r.order_id: (int(r.amount_eur), r.status) for r in jobs.stream_order_cdc_merge_job(
        spark, base, source_path=f"{base}/raw_orders.parquet", state_dir=state).collect()}
    assert run() == {i: (5, "shipped") for i in (1, 2, 3)}  # no file has landed yet
    line = lambda file, n, order, updated, status="paid": (file, n, str(order), "7", ts.format(1), ts.format(updated), status, f"{10 * file + n}", "0", "EUR")
    first = [line(1, n, order, 3) for n, order in enumerate((1, 2, 3, 4))] + [line(1, 8, 5, 3, "odd")]
    for lines in (first, [*first, line(2, 1, 4, 4), line(2, 2, 1, 2), line(2, 3, 6, 2, "odd")]):  # the second start brings retry copies
        save(lines, schemas["orders"], "raw_orders")
        last = run()
    assert last == {1: (10, "paid"), 2: (5, "shipped"), 3: (5, "shipped"), 4: (21, "paid")}
    quarantine = max((tmp_path / "state/quarantine").iterdir(), key=os.path.getmtime)
    rejected = [(1, 8, "invalid_status"), (2, 3, "invalid_status")]
    assert rows(spark.read.parquet(str(quarantine)), ["file_id", "line_no", "reject_reason"]) == rejected
    assert spark.read.format("statestore").load(f"{state}/_checkpoint").count() == len(rejected)
