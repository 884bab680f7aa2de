"""Order status from a change log, against message-by-message replay, however the stream is cut. All orders are made up."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from layerhouse.streaming import arrivals, orders

DAY = dt.datetime(2026, 3, 1)


def replayed(lines, messages):
    """Status of every order and all cancellations, one message at a time."""
    held, cancelled, events = {}, {}, []
    for order, product, amount in lines:
        held.setdefault(order, []).append((product, amount))
    for arrival_id, at, op, order, product, amount in messages:
        before = held.setdefault(order, [])
        after = [x for x in before if x[0] != product] + ([] if op == "D" else [(product, amount)])
        if before and not after:
            cancelled[order] = at
            events.append((order, arrival_id, at))
        held[order] = after
    status = {(o, len(x), sum(a or 0 for _, a in x), "open" if x else "cancelled", None if x else cancelled.get(o)) for o, x in held.items()}
    return status, events


@pytest.mark.parametrize(("cuts", "group"), [([300], 2_000_000), ([40, 41, 170, 300], 2_000_000), ([150, 300], 20)])
def test_status_and_cancellations_for_any_batches(spark, scratch_dir, cuts, group):
    draw = random.Random(8)
    lines = [(f"SN{draw.randrange(8)}", f"P{draw.randrange(3)}", draw.choice([5, 7, None])) for _ in range(12)]
    lines += [lines[0], (None, "P1", 4), ("SN99", None, 3), ("SN98", "P1", 2)]
    # Half of all messages belong to one order.
    messages = [
        (i, DAY + dt.timedelta(minutes=i), draw.choice("IUDDD"), draw.choice(["SN0", f"SN{draw.randrange(12)}"]), f"P{draw.randrange(3)}", i + 1)
        for i in range(299)] + [(299, DAY + dt.timedelta(days=1), "D", "SN99", "P1", 1)]
    start = spark.createDataFrame(lines, "sls_ord_num string, sls_prd_key string, sls_sales int")
    source, root, done = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "stream"), 0
    for cut in cuts:  # the job stops after every cut and starts again
        rows = [(i, at, op, order, product, 1, 20260101, 20260102, 20260103, n, 1, n) for i, at, op, order, product, n in messages[done:cut]]
        spark.createDataFrame(rows, arrivals.ARRIVALS_SCHEMA).repartition(3).write.mode("append").parquet(source)
        found, done = orders.order_status(start, source, root, max_group_rows=group).collect(), cut
        status, events = replayed(lines, messages[:cut])
        assert {tuple(r) for r in found} == status and len(found) == len(status)
        assert sorted(map(tuple, orders.cancellations(spark, root).collect())) == sorted(events)


def test_orders_without_messages_stay_open(spark, scratch_dir):
    start = spark.createDataFrame([("SN1", "P1", None)], "sls_ord_num string, sls_prd_key string, sls_sales int")
    assert [tuple(r) for r in orders.order_status(start, scratch_dir).collect()] == [("SN1", 1, 0, "open", None)]
    assert orders.order_status(start.limit(0), scratch_dir).collect() == []
