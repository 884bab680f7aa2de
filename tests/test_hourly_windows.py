"""Hourly windows of the change-log stream: each hour once, when it closes, through restarts; and streams without files."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from layerhouse.streaming import arrivals


def land(spark, folder, first_id, times, op="I"):
    """One made-up message per time, worth its arrival id."""
    rows = [(first_id + i, t, op, "SN1", "P1", 1, 20260101, 20260102, 20260103, first_id + i, 1, first_id + i) for i, t in enumerate(times)]
    spark.createDataFrame(rows, arrivals.ARRIVALS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_every_hour_comes_once_when_it_closes(spark, scratch_dir):
    source, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "stream")
    day = dt.datetime(2026, 3, 29)  # clocks change in many time zones
    land(spark, source, 1, [day + dt.timedelta(minutes=m) for m in (0, 59, 60, 130, 150)])
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        first = arrivals.hourly_windows(spark, source, root).collect()
        assert [(r.window_start, r.messages, r.amount) for r in first] == [(day, 2, 3)]
        land(spark, source, 6, [day + dt.timedelta(minutes=155)])
        land(spark, source, 7, [day + dt.timedelta(hours=5)], op="D")
        second = arrivals.hourly_windows(spark, source, root).collect()
        hours = [(day, "I", 2, 3), (day + dt.timedelta(hours=1), "I", 1, 3), (day + dt.timedelta(hours=2), "I", 3, 15)]
        assert Counter(map(tuple, second)) == Counter(hours)
        arrivals.close_stream(spark, root)
        for _ in range(2):
            last = arrivals.hourly_windows(spark, source, root).collect()
            assert Counter(map(tuple, last)) == Counter([*hours, (day + dt.timedelta(hours=5), "D", 1, 7)])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("job", [
    arrivals.stream_hourly_revenue, arrivals.stream_late_arrivals, arrivals.stream_dedupe_arrivals,
    arrivals.stream_sales_arrivals, arrivals.stream_customer_totals])
def test_a_stream_without_messages_gives_no_rows(spark, scratch_dir, job):
    assert job(spark, scratch_dir).collect() == []
