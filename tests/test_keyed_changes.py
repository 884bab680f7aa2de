"""The keyed change sink of the streaming jobs: newest row per key, replays and compaction."""

from __future__ import annotations

import os

from comparing import assert_same_rows, rows_of_spark
from layerhouse.streaming.arrivals import KeyedChanges
from layerhouse.warehouse import Warehouse

SCHEMA = "k STRING, v BIGINT"


def test_newest_row_per_key_across_batches_and_bases(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    table = KeyedChanges(wh, "totals", ["k"], compact_every=2)
    assert table.read() is None
    batches = [
        [("a", 1), ("b", 1), (None, 1)],
        [("a", 2)],
        [("c", 3), (None, 3)],
        [("b", 4)],
        [("a", 5)],
    ]
    for epoch, rows in enumerate(batches):
        table.upsert(spark.createDataFrame(rows, SCHEMA), epoch)
    # A replayed batch is already published and changes nothing.
    table.upsert(spark.createDataFrame([("a", 99)], SCHEMA), 4)
    want = [("a", 5), ("b", 4), ("c", 3), (None, 3)]
    assert_same_rows(rows_of_spark(table.read()), want, "keyed changes")
    # Two bases were published (after batches 1 and 3); reads start from the newest.
    assert len([n for n in table._published() if n.endswith("-base")]) == 2
    assert len(table._since_base()) == 2


def _messages(spark, rows):
    from layerhouse.streaming.arrivals import ARRIVALS_SCHEMA
    return spark.createDataFrame(rows, ARRIVALS_SCHEMA)


def test_streams_restart_from_checkpoint_without_loss_or_duplicates(spark, scratch_dir):
    import datetime as dt

    from layerhouse.streaming.arrivals import stream_customer_totals, stream_sales_arrivals

    at = dt.datetime(2026, 1, 1, 8, 0)
    # Made-up change-log messages: a new line, its restatement, a cancel and a NULL customer.
    first = [(1, at, "I", "SN1", "P1", 7, 20251230, 20260102, 20260105, 10, 1, 10),
             (2, at, "I", "SN1", "P2", 7, 20251230, 20260102, 20260105, 5, 1, 5)]
    second = [(3, at + dt.timedelta(hours=2), "U", "SN1", "P1", 7, 20251230, 20260102, 20260105, 30, 3, 10),
              (4, at + dt.timedelta(hours=3), "D", "SN1", "P2", 7, None, None, None, None, None, None),
              (5, at + dt.timedelta(hours=4), "I", "SN2", "P1", None, 20260101, 20260103, 20260108, 8, 2, 4)]
    landing, root_t, root_l = (os.path.join(scratch_dir, n) for n in ("landing", "totals", "lines"))
    _messages(spark, first).coalesce(1).write.parquet(f"{landing}/part1")
    stream_customer_totals(spark, f"{landing}/*", root=root_t)
    stream_sales_arrivals(spark, f"{landing}/*", root=root_l)
    _messages(spark, second).coalesce(1).write.parquet(f"{landing}/part2")
    totals = stream_customer_totals(spark, f"{landing}/*", root=root_t)
    lines = stream_sales_arrivals(spark, f"{landing}/*", root=root_l)
    assert_same_rows(rows_of_spark(totals), [(7, 4, 2, 15), (None, 1, 1, 8)], "totals")
    assert sorted((r.sls_ord_num, r.sls_prd_key, r.arrival_id, r.sls_sales) for r in lines.collect()) == [
        ("SN1", "P1", 3, 30), ("SN2", "P1", 5, 8)]
