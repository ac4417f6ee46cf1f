"""Streams of customer behaviour give the batch reports, whatever the micro-batches, restarts and corrections."""

import os
import random

from pyspark.sql import functions as F

from tidyhouse.plans.activity import clean_events, sessionize_events_job
from tidyhouse.plans.feeds import clean_events_rejects_job
from tidyhouse.sources.schemas import FCT_EVENT, LANDING_SCHEMAS
from tidyhouse.streaming.activity import (stream_checkout_outcomes_job, stream_customer_sessions_job, stream_events_to_fct_event_job,
                                          stream_hourly_event_counts_job)

COLUMNS = ["customer_id", "session_start", "session_end", "events", "purchases"]


def land(spark, rows, folder, batch):
    """One more file in the landing folder, newer than those before it."""
    part = f"{folder}-{batch}"
    spark.createDataFrame(rows, LANDING_SCHEMAS["events"]).coalesce(1).write.parquet(part)
    os.makedirs(folder, exist_ok=True)
    name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
    os.rename(f"{part}/{name}", f"{folder}/part-{batch:03}.parquet")
    os.utime(f"{folder}/part-{batch:03}.parquet", (1_700_000_000 + batch * 10,) * 2)


def made_up_feed(seed, lines=240):
    """Few events of few customers, so that lines often repeat, replace each other and arrive late."""
    chance = random.Random(seed)
    rows = []
    for n in range(lines):
        if rows and chance.random() < 0.15:
            rows.append((n // 40, n, *chance.choice(rows)[2:]))  # an exact copy
            continue
        ts = f"2026-07-0{chance.randint(1, 4)}T{chance.choice([0, 9, 10, 11, 23]):02}:{chance.randint(0, 59):02}:00Z"
        kind = chance.choice(["view_product", "checkout_started", "checkout_started", "purchase", "error"])
        rows.append((n // 40, n, f"e{chance.randint(0, 90)}", str(chance.randint(1, 4)), ts, kind, None, "web"))
    return rows


def test_streams_follow_a_feed_that_corrects_itself(spark, tmp_path):
    rows = made_up_feed(8)
    landing = f"{tmp_path}/landing"
    for batch in range(6):
        land(spark, [r for r in rows if r[0] == batch], landing, batch)
        if batch not in (1, 5):
            continue  # two starts: the second one goes on after two files
        outcomes = stream_checkout_outcomes_job(spark, "", source_path=landing, state_dir=f"{tmp_path}/outcomes", max_files_per_trigger=1)
        sessions = stream_customer_sessions_job(spark, "", source_path=landing, state_dir=f"{tmp_path}/sessions", max_files_per_trigger=2)
        seen = f"{tmp_path}/seen{batch}"
        spark.read.schema(LANDING_SCHEMAS["events"]).parquet(landing).write.parquet(f"{seen}/raw_events.parquet")
        assert sorted(sessions.select(COLUMNS).collect()) == sorted(sessionize_events_job(spark, seen).select(COLUMNS).collect())
        events = clean_events(spark, seen).select("event_id", "customer_id", "event_ts", "event_type").collect()
        expected = []
        for event_id, customer, at, kind in events:
            if kind == "checkout_started":
                later = [t for _, c, t, k in events if c == customer and k == "purchase" and 0 <= (t - at).total_seconds() <= 86_400]
                expected.append((event_id, customer, at, min(later, default=None)))
        assert sorted(map(tuple, outcomes.collect()), key=lambda r: r[0]) == sorted(expected)


def test_event_fact_and_hourly_counts_follow_a_feed_without_a_state_per_event(spark, tmp_path):
    rows = made_up_feed(5) + [(5, 900 + n, None, "1", None, "error", None, "web") for n in (1, 1, 2)]
    landing, base, state = f"{tmp_path}/landing", f"{tmp_path}/base", tmp_path / "state"
    spark.createDataFrame([], FCT_EVENT).write.parquet(f"{base}/wh_event.parquet")
    for batch in range(6):
        land(spark, [r for r in rows if r[0] == batch], landing, batch)
        if batch in (1, 5):  # two starts
            fact = stream_events_to_fct_event_job(spark, base, source_path=landing, state_dir=f"{state}/fact", max_files_per_trigger=1)
            hourly = stream_hourly_event_counts_job(spark, base, source_path=landing, state_dir=f"{state}/hourly", max_files_per_trigger=2)
    spark.read.schema(LANDING_SCHEMAS["events"]).parquet(landing).write.parquet(f"{base}/raw_events.parquet")
    in_order = lambda df: sorted(map(tuple, df.collect()), key=repr)
    clean = clean_events(spark, base)
    assert in_order(fact.drop("loaded_at")) == in_order(clean)
    assert in_order(hourly.drop("window_end")) == in_order(clean.groupBy(F.date_trunc("hour", "event_ts"), "event_type").count())
    last = max((state / "fact/quarantine").iterdir(), key=os.path.getmtime)
    assert in_order(spark.read.parquet(str(last)).drop("file_id", "line_no")) == in_order(clean_events_rejects_job(spark, base))
    assert not list(state.glob("*/*/state"))
