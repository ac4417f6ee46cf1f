"""Keyed merge rules on hand-built tables: insert, overwrite, newer, equal, older, replay."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidyhouse.plans import feeds, warehouse
from tidyhouse.operators.merge import (CHANGE, SourceKeyError, drop_change, require_unique_key, upsert_if_newer,
                                       upsert_overwrite)

RUN = dt.datetime(2026, 10, 1)
T0 = dt.datetime(2026, 1, 1)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_overwrite_takes_every_source_value_and_keeps_stored_load_time(spark):
    target = spark.createDataFrame([(1, "a", T0), (2, "b", T0)], "id long, v string, loaded_at timestamp")
    source = spark.createDataFrame([(2, None), (3, "c")], "id long, v string")
    merged = upsert_overwrite(target, source, "id", RUN)
    assert rows(merged, "id", "v", "loaded_at", CHANGE) == [
        (1, "a", T0, "unchanged"), (2, None, T0, "updated"), (3, "c", RUN, "inserted")]
    again = upsert_overwrite(drop_change(merged), source, "id", RUN)
    assert rows(drop_change(again), "id", "v", "loaded_at") == rows(drop_change(merged), "id", "v", "loaded_at")


def test_newer_only_rule(spark):
    target = spark.createDataFrame(
        [(1, T0, "old"), (2, T0, "old"), (3, T0, "old"), (4, None, "old"), (5, T0, "keep")],
        "id long, updated_at timestamp, v string").withColumn("loaded_at", F.lit(T0))
    later, earlier = dt.datetime(2026, 2, 1), dt.datetime(2025, 12, 1)
    source = spark.createDataFrame([(1, later, "new"), (2, T0, "new"), (3, earlier, "new"), (4, later, "new"),
                                    (6, later, "new")], "id long, updated_at timestamp, v string")
    merged = upsert_if_newer(target, source, "id", "updated_at", RUN)
    assert rows(merged, "id", "v", CHANGE) == [
        (1, "new", "updated"), (2, "old", "unchanged"), (3, "old", "unchanged"), (4, "old", "unchanged"),
        (5, "keep", "unchanged"), (6, "new", "inserted")]
    replay = upsert_if_newer(drop_change(merged), source, "id", "updated_at", RUN)
    assert rows(replay, "id", "v") == rows(merged, "id", "v")
    assert all(c == "unchanged" for *_, c in rows(replay, "id", CHANGE))


@pytest.mark.parametrize("keys", [[1, 1], [1, None]])
def test_bad_source_keys_are_refused(spark, keys):
    source = spark.createDataFrame([(k,) for k in keys], "id long")
    with pytest.raises(SourceKeyError):
        require_unique_key(source, "id")


def test_orphans_that_pass_a_second_check_leave_the_quarantine(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.01"
    found = {r.order_id: r for r in warehouse.retry_orphan_orders_job(spark, base, out_dir=str(tmp_path)).collect()}
    inserted = sum(r.outcome == "inserted" for r in found.values())
    read = lambda name: spark.read.parquet(f"{tmp_path}/{name}")
    assert read("fct_order").count() == read("loaded/fct_order").count() + inserted
    rejects = feeds.clean_orders_rejects_job(spark, base)
    left = rejects.count() - sum(r.reject_reason is None for r in found.values())
    assert read("quarantine").count() == left and set(read("quarantine").columns) == set(rejects.columns)
