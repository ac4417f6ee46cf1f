"""Runs that stop half-way, orders without a creation time, sessions with tied events, exact ids, CSV landing."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidyhouse.functions.parse import parse_id
from tidyhouse.operators import merge as M
from tidyhouse.plans import warehouse as W
from tidyhouse.plans.activity import sessionize
from tidyhouse.session import new_run_dir, shared_dir
from tidyhouse.sources.csv_files import append_new_files, read_csv_extracts
from tidyhouse.sources.schemas import DIM_CUSTOMER, FCT_EVENT, FCT_ORDER, MART_DAILY_SALES

UTC = dt.timezone.utc


def order(order_id, created, status="paid", updated=dt.datetime(2026, 1, 1, tzinfo=UTC), customer=1):
    return (order_id, customer, created, updated, status, 10, 0, 10, updated)


def orders_of(spark, *rows):
    money = lambda r: (*r[:5], *(None if x is None else Decimal(x) for x in r[5:8]), r[8])
    return spark.createDataFrame([money(r) for r in rows], FCT_ORDER)


def test_publishing_moves_orders_out_of_the_null_month_and_leaves_other_months_alone(spark, tmp_path):
    may, june = dt.datetime(2026, 5, 3, tzinfo=UTC), dt.datetime(2026, 6, 3, tzinfo=UTC)
    previous = orders_of(spark, order(1, None), order(2, may), order(3, june))
    path = f"{tmp_path}/published"
    W.with_month(previous).write.partitionBy("month").parquet(path)
    untouched = {p.name for p in (tmp_path / "published/month=2026-05-01").iterdir()}
    newer = dt.datetime(2026, 7, 1, tzinfo=UTC)
    source = orders_of(spark, order(1, june, updated=newer), order(4, june, updated=newer)).drop("loaded_at")
    merged = M.upsert_if_newer(previous, source, "order_id", "updated_at", newer)
    assert W.publish_changed_months(merged, previous, path) == [None]
    assert {p.name for p in (tmp_path / "published/month=2026-05-01").iterdir()} == untouched
    assert sorted(r.order_id for r in spark.read.parquet(f"{path}/month=2026-06-01").collect()) == [1, 3, 4]


def test_publishing_the_odd_tables_returns_the_loaded_orders(spark, data_dir):
    base = f"{data_dir}/odd"
    published, loaded = W.publish_order_fact_partitions_job(spark, base).drop("month"), W.load_orders_job(spark, base)
    assert published.count() == loaded.count() and published.exceptAll(loaded).isEmpty()


def test_quality_checks_find_a_seeded_fault_each_and_accept_dateless_orders(spark):
    day = dt.datetime(2026, 5, 3, tzinfo=UTC)
    customer = spark.createDataFrame([(1, day, "PL", None, True, day)], DIM_CUSTOMER)
    event = spark.createDataFrame([("e", 1, day, "purchase", 1, None, day)], FCT_EVENT)
    good = orders_of(spark, order(1, day), order(2, None))
    mart = W.daily_sales_metrics(good, day).select(MART_DAILY_SALES.names)

    def failed(customers=customer, orders=good, events=event, days=mart):
        return {(r.table_name, r.check_name) for r in W.quality_checks(customers, orders, events, days).collect() if not r.passed}
    assert failed() == set()
    null_key = lambda df, key: df.unionByName(df.withColumn(key, F.lit(None).cast(df.schema[key].dataType)))
    assert ("dim_customer", "key_unique") in failed(customers=customer.unionAll(customer))
    assert ("dim_customer", "key_not_null") in failed(customers=null_key(customer, "customer_id"))
    assert ("fct_order", "key_unique") in failed(orders=good.unionAll(good))
    assert ("fct_order", "key_not_null") in failed(orders=null_key(good, "order_id"))
    assert ("fct_event", "key_unique") in failed(events=event.unionAll(event))
    assert ("fct_event", "key_not_null") in failed(events=null_key(event, "event_id"))
    assert ("mart_daily_sales", "key_unique") in failed(days=mart.unionAll(mart))
    assert ("mart_daily_sales", "required_not_null") in failed(days=null_key(mart, "paid_orders"))
    assert ("fct_order", "customer_exists") in failed(orders=orders_of(spark, order(1, day, customer=9)))
    assert ("mart_daily_sales", "matches_facts") in failed(orders=orders_of(spark, order(1, day, status="refunded")))


@pytest.mark.parametrize("stop_at", ["fct_event_source", "report", "finish"])
def test_an_interrupted_daily_run_starts_again(spark, data_dir, monkeypatch, stop_at):
    base, folder = f"{data_dir}/odd", new_run_dir(spark, "interrupted")
    write, finish = W.write_table, W._finish

    def broken(df, path, *rest):
        written = write(df, path, *rest)
        if path.endswith(stop_at):
            raise RuntimeError("stopped")
        return written

    def unfinished(*_):
        raise RuntimeError("stopped")
    monkeypatch.setattr(W, "write_table", broken)
    monkeypatch.setattr(W, "_finish", unfinished)
    with pytest.raises(RuntimeError, match="stopped"):
        W.daily_dag_run_job(spark, base, state_dir=folder)
    monkeypatch.setattr(W, "write_table", write)
    monkeypatch.setattr(W, "_finish", finish)
    again = W.daily_dag_run_job(spark, base, state_dir=folder).collect()
    assert sorted(again) == sorted(W.daily_dag_run_job(spark, base, state_dir=folder).collect()) and again


def test_tied_events_share_a_session_and_sessions_cross_hours(spark):
    at = lambda minute: dt.datetime(2026, 5, 3, 10, tzinfo=UTC) + dt.timedelta(minutes=minute)
    minutes = [0, 0, 0, 30, 59, 61, 61, 92, 92, 200]
    events = spark.createDataFrame([(1, at(m), "purchase" if m == 61 else "view_product") for m in minutes], "customer_id long, event_ts timestamp, event_type string")
    found = sorted((r.session_start, r.session_end, r.events, r.purchases) for r in sessionize(events).select(
        (F.unix_seconds("session_start") / 60 - at(0).timestamp() / 60).cast("int").alias("session_start"),
        (F.unix_seconds("session_end") / 60 - at(0).timestamp() / 60).cast("int").alias("session_end"), "events", "purchases").collect())
    assert found == [(0, 61, 7, 2), (92, 92, 2, 0), (200, 200, 1, 0)]


def test_ids_are_parsed_exactly(spark):
    cases = {"0.9999999999999999999": None, "1e-19": None, "1001.0000000000000000001": None, "1001.000": 1001, "20.001e3": 20001, "20010e-1": 2001,
             "9223372036854775807": 2**63 - 1, "9223372036854775808": None, "1001.5": None, "1e99999999999": None, "+7": 7}
    df = spark.createDataFrame([(k,) for k in cases], "t string").select("t", parse_id("t").alias("id"))
    assert {r.t: r.id for r in df.collect()} == cases


def test_csv_files_land_once_in_file_order(spark, tmp_path):
    # Made-up extract with quotes, line breaks and missing tokens.
    for name, text in (("7", 'customer_id,email,country\n 1.0 ,"a ""b"",\r\nc\\",NA\n2,,de\n'), ("8", "customer_id,email,country\n3,x,PL\n")):
        (tmp_path / f"in/file_id={name}").mkdir(parents=True)
        (tmp_path / f"in/file_id={name}/part.csv").write_bytes(text.encode())
    lines = read_csv_extracts(spark, f"{tmp_path}/in", "customers")
    append_new_files(lines.where("file_id = 7"), f"{tmp_path}/landed")
    append_new_files(lines, f"{tmp_path}/landed")
    table = append_new_files(lines, f"{tmp_path}/landed")
    assert sorted((r.file_id, r.line_no, r.customer_id, r.email, r.country, r.signup_ts) for r in table.collect()) == [
        (7, 1, " 1.0 ", 'a "b",\r\nc\\', None, None), (7, 2, "2", None, "de", None), (8, 1, "3", "x", "PL", None)]


def test_landed_csv_files_are_not_opened_again(spark, tmp_path):
    def deliver(file_id, text):
        (tmp_path / f"in/file_id={file_id}").mkdir(parents=True, exist_ok=True)
        (tmp_path / f"in/file_id={file_id}/part.csv").write_text(text)
        return append_new_files(read_csv_extracts(spark, f"{tmp_path}/in", "customers", most_columns=5), f"{tmp_path}/landed")
    deliver(1, "customer_id,country\n1,PL\n")
    deliver(2, "customer_id,country\n2,DE\n")
    (tmp_path / "in/file_id=1/part.csv").write_text("a,b,c,d,e,f\n")  # made up: reading this header would fail
    assert sorted((r.file_id, r.customer_id) for r in deliver(3, "customer_id\n3\n").collect()) == [(1, "1"), (2, "2"), (3, "3")]


def test_csv_files_may_order_their_columns_differently(spark, tmp_path):
    # Made-up extracts; the third has a column of its own, the fourth only a header.
    for name, text in (("1", "customer_id,email,country\n1,a@x,PL\n"), ("2", "country,customer_id,email\nDE,2,b@x\nFR,3,\n"),
                       ("3", "note,email,customer_id,is_active,signup_ts\nhi,c@x,4,true,2026-01-01\n"), ("4", "email,customer_id\n")):
        (tmp_path / f"file_id={name}").mkdir()
        (tmp_path / f"file_id={name}/part.csv").write_text(text)
    lines = read_csv_extracts(spark, str(tmp_path), "customers")
    assert sorted((r.file_id, r.line_no, r.customer_id, r.email, r.country, r.is_active) for r in lines.collect()) == [
        (1, 1, "1", "a@x", "PL", None), (2, 1, "2", "b@x", "DE", None), (2, 2, "3", None, "FR", None), (3, 1, "4", "c@x", None, "true")]
    with pytest.raises(Exception, match="Too many columns"):
        read_csv_extracts(spark, str(tmp_path), "customers", most_columns=5).collect()


def test_a_cluster_without_a_shared_folder_is_refused():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()

        class conf:
            get = staticmethod(lambda key, default=None: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(Session())
