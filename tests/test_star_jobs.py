"""Pairs in large groups, forecasts against a direct least-squares fit, and the change log carried through to gold."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
from collections import Counter

import numpy as np
from layerhouse.plans import loads
from layerhouse.plans import gold as G
from layerhouse.plans.forecast import seasonal_forecast
from layerhouse.plans.reports import pairs_in_groups


def test_pairs_match_all_pairs_whatever_the_block_size(spark):
    draw = random.Random(4)
    rows = [(f"o{g}" if g else None, draw.choice([None, *range(25)])) for g in range(40) for _ in range(draw.choice([1, 3, 9, 40]))]
    sets = {}
    for g, item in rows:
        sets.setdefault(g, set()).update({item} - {None})
    want = Counter(p for s in sets.values() for p in itertools.combinations(sorted(s), 2))
    items = spark.createDataFrame(rows, "g string, item long")
    for block in (1000, 4):
        found = pairs_in_groups(items, "g", "item", least=3, block_items=block).collect()
        assert {(r.a, r.b): r.groups for r in found} == {p: n for p, n in want.items() if n >= 3}


def test_forecasts_equal_a_direct_fit(spark):
    draw, rows, want = random.Random(6), [], {}
    for category, months in (("Bikes", 40), (None, 24), ("New", 23)):
        dates = [dt.date(2025 - i // 12, 12 - i % 12, 1) for i in range(months)]
        revenue = {d: draw.randint(0, 9000) for d in dates if d == dates[-1] or draw.random() < 0.8}
        rows += [(category, d, v) for d, v in revenue.items()]
        design = np.array([[float(d.month == m) for m in range(1, 13)] + [12 * d.year + d.month - 24300] for d in dates])
        fit = np.linalg.lstsq(design, np.array([revenue.get(d, 0.0) for d in dates]), rcond=None)[0]
        if months >= 24:
            want |= {(category, dt.date(2026, m, 1)): (fit[m - 1] + fit[12] * (12 * 2026 + m - 24300), months) for m in range(1, 13)}
    found = seasonal_forecast(spark.createDataFrame(rows, "category string, month date, revenue long"), 2026).collect()
    assert {(r.category, r.month): r.history_months for r in found} == {k: n for k, (_, n) in want.items()}
    assert all(abs(r.forecast - want[r.category, r.month][0]) < 1e-5 for r in found)
