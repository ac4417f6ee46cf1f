"""Plan properties: no Python UDFs, filters and column pruning reach the scans, hot keys are cut
down before the exchange."""

import re

import pytest

from tidyhouse.plans import activity, feeds, sales, warehouse
from tidyhouse.sources.schemas import LANDING_SCHEMAS, LANDING_TABLES, WAREHOUSE_SCHEMAS


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [feeds.clean_orders_rejects_job, feeds.clean_events_rejects_job, sales.daily_sales_job,
                                 activity.sessionize_events_job, activity.event_funnel_daily_job,
                                 sales.customer_order_summary_job])
def test_no_python_in_plans(spark, data_dir, job):
    plan = physical_plan(job(spark, f"{data_dir}/sf0.001"))
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_order_dedup_limits_before_the_exchange(spark, data_dir):
    from tidyhouse.plans.cleaning import compact_order_versions
    from tidyhouse.sources.tables import read_landing
    df = compact_order_versions(read_landing(spark, f"{data_dir}/sf0.001", "orders"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = physical_plan(sales.orphan_orders_job(spark, f"{data_dir}/sf0.001"))
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    stored_orders = [s for s in scans if "order_id:bigint" in s]
    assert stored_orders and all("amount_eur" not in s and "loaded_at" not in s for s in stored_orders)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("empty"))
    for name, schema in [*((LANDING_TABLES[feed], schema) for feed, schema in LANDING_SCHEMAS.items()), *WAREHOUSE_SCHEMAS.items()]:
        spark.createDataFrame([], schema).write.parquet(f"{base}/{name}.parquet")
    return base


@pytest.mark.parametrize("merged", [warehouse.merged_customers, warehouse.merged_orders, warehouse.merged_events])
def test_a_merge_does_not_clean_its_feed_again_for_each_use(spark, empty_tables, merged):
    assert "/raw_" not in merged(spark, empty_tables)._jdf.queryExecution().toString()


def test_profiled_lines_are_spread_before_they_are_sorted(spark, empty_tables):
    plan = physical_plan(feeds.column_profile_job(spark, empty_tables))
    assert len(re.findall(r"Exchange hashpartitioning\(file_id#\d+L?, line_no#\d+, \d+\), REPARTITION_BY_NUM", plan.split("Initial Plan")[0])) == 3
