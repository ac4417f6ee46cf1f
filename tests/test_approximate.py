"""Sketch-based queries against brute-force exact counts from the same clean tables."""

import math

from pyspark.sql import functions as F

from tidyhouse.plans import activity, sales
from tidyhouse.plans.warehouse import Batch


def test_unique_buyers_within_five_percent(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    approx = {r["dt"]: r["approx_unique_buyers"] for r in sales.approx_unique_buyers_daily_job(spark, base).collect()}
    exact = {r["dt"]: r["unique_buyers"] for r in sales.daily_sales_job(spark, base).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert (approx[day] == 0) if n == 0 else abs(approx[day] - n) <= 0.05 * n


def test_daily_active_customers_within_five_percent(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    approx = {r["dt"]: r["approx_active_customers"] for r in activity.approx_daily_active_customers_job(spark, base).collect()}
    ev = activity.clean_events(spark, base)
    exact = {r["dt"]: r["n"] for r in ev.groupBy(F.to_date("event_ts").alias("dt"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - n) <= 0.05 * n for d, n in exact.items())


def test_order_value_quantiles_by_rank(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = {r["dt"]: r for r in sales.approx_order_value_quantiles_job(spark, base).collect()}
    paid = Batch(spark, base).clean_orders().filter("status = 'paid'")
    values = {}
    for r in paid.select(F.to_date("created_at").alias("dt"), F.col("net_amount_eur").cast("double").alias("v")).collect():
        values.setdefault(r["dt"], []).append(r["v"])
    assert got.keys() == values.keys()
    for day, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[day]["paid_orders"] == n
        for q, col in ((0.5, "p50_net_eur"), (0.9, "p90_net_eur")):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[day][col]]
            close_rank = any(abs(rk - exact_rank) <= 0.01 * n for rk in ranks)
            close_value = abs(got[day][col] - vs[exact_rank - 1]) <= 0.05 * abs(vs[exact_rank - 1])
            assert close_rank or close_value


def test_heavy_hitters(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = {r["customer_id"]: r["approx_events"] for r in activity.approx_top_event_customers_job(spark, base).collect()}
    counts = {r["customer_id"]: r["count"] for r in activity.clean_events(spark, base).groupBy("customer_id").count().collect()}
    total = sum(counts.values())
    for cid, n in counts.items():
        if n >= 0.01 * total:
            assert cid in got and abs(got[cid] - n) <= 0.01 * n
        if n < 0.005 * total:
            assert cid not in got
    assert 1000 in got
