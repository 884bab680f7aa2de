"""Column and table rules on small hand-built rows, including NULLs, copies and ties."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from layerhouse.functions import (
    decode,
    derive_price,
    int_to_date,
    null_if_not_past,
    remove_separator,
    repair_amount,
    standardize,
    strip_prefix,
)
from layerhouse.functions.cleanse import category_id, key_tail
from layerhouse.operators.graph import min_label_components
from layerhouse.operators.joins import left_lookup
from layerhouse.operators.keys import numbered, rank_values
from layerhouse.operators.latest import keep_latest
from layerhouse.operators.ordering import Order, desc_nulls_first
from layerhouse.plans.silver import COUNTRY, ERP_GENDER, MARITAL_STATUS

# (sales, quantity, price) -> (sales out, price out)
REPAIRS = [
    ((100, 2, 50), (100, 50)),
    ((None, 2, 50), (100, 50)),
    ((0, 2, 50), (100, 50)),
    ((-100, 2, 50), (100, 50)),
    ((90, 2, 50), (100, 50)),
    ((100, 3, None), (100, 33)),
    ((100, 2, -50), (100, 50)),
    ((90, 2, -50), (100, 45)),
    ((50, 5, 0), (0, 10)),
    ((None, 2, -50), (100, None)),
    ((-100, 2, None), (None, 50)),
    ((None, 2, None), (None, None)),
    ((100, 0, None), (100, None)),
    ((100, 0, 50), (0, 50)),
    ((100, None, 50), (100, 50)),
    ((100, -3, None), (100, -33)),
    ((100, -2, 50), (-100, 50)),
]


def test_amount_and_price_repairs_read_raw_values(spark):
    df = spark.createDataFrame([r[0] for r in REPAIRS], "s INT, q INT, p INT")
    out = df.select(repair_amount("s", "q", "p").alias("s2"), derive_price("s", "q", "p").alias("p2")).collect()
    assert [tuple(r) for r in out] == [r[1] for r in REPAIRS]


def test_amount_overflow_fails(spark):
    df = spark.createDataFrame([(1, 100000, 100000)], "s INT, q INT, p INT")
    with pytest.raises(Exception):
        df.select(repair_amount("s", "q", "p")).collect()


def test_decode_and_standardize(spark):
    df = spark.createDataFrame([(" m ",), ("",), (None,), ("M\t",), ("s",)], "c STRING")
    assert [r[0] for r in df.select(decode("c", MARITAL_STATUS)).collect()] == [
        "Married", "n/a", "n/a", "n/a", "Single"]
    g = spark.createDataFrame([(" male ",), ("FEMALE ",), ("Male\t",), ("?",)], "c STRING")
    assert [r[0] for r in g.select(decode("c", ERP_GENDER)).collect()] == ["Male", "Female", "n/a", "n/a"]
    c = spark.createDataFrame([(" DE ",), ("USA",), ("de",), (" France ",), (" ",), (None,)], "c STRING")
    assert [r[0] for r in c.select(standardize("c", COUNTRY)).collect()] == [
        "Germany", "United States", "de", "France", "n/a", "n/a"]


def test_key_split_prefix_separator(spark):
    df = spark.createDataFrame([("AB-CD",), ("AB",), (None,), ("CY-RD-KX-01",)], "k STRING")
    got = [tuple(r) for r in df.select(category_id("k"), key_tail("k")).collect()]
    assert got == [("AB_CD", ""), ("AB", ""), (None, None), ("CY_RD", "KX-01")]
    ids = spark.createDataFrame([("NASAW1",), ("nasAW1",), ("NASNAS1",), ("NAS",)], "c STRING")
    assert [r[0] for r in ids.select(strip_prefix("c", "NAS")).collect()] == ["AW1", "nasAW1", "NAS1", ""]
    assert spark.createDataFrame([("A-B-C",)], "c STRING").select(remove_separator("c")).first()[0] == "ABC"


def test_int_dates_and_birth_dates(spark):
    df = spark.createDataFrame([(20240229,), (0,), (5489,), (202401011,), (None,)], "d INT")
    assert [r[0] for r in df.select(int_to_date("d")).collect()] == [dt.date(2024, 2, 29), None, None, None, None]
    bad = spark.createDataFrame([(20230230,)], "d INT")
    assert bad.select(int_to_date("d", strict=False)).first()[0] is None
    with pytest.raises(Exception):
        bad.select(int_to_date("d")).collect()
    as_of = dt.date(2025, 1, 1)
    b = spark.createDataFrame([(dt.date(2024, 12, 31),), (as_of,), (dt.date(1800, 1, 1),)], "b DATE")
    assert [r[0] for r in b.select(null_if_not_past("b", as_of)).collect()] == [
        dt.date(2024, 12, 31), None, dt.date(1800, 1, 1)]


def test_keep_latest_prefers_undated_and_breaks_ties(spark):
    rows = [
        (1, "K1", "b", dt.date(2024, 1, 1)),
        (1, "K1", "a", dt.date(2024, 1, 1)),
        (1, "K1", "z", dt.date(2023, 1, 1)),
        (2, "K2", "x", None),
        (2, "K2", "y", dt.date(2024, 5, 1)),
        (3, "K3", "c", None),
        (3, "K3", "c", None),
        (None, "K4", "n", dt.date(2024, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "id BIGINT, k STRING, n STRING, d DATE")
    got = sorted(tuple(r) for r in keep_latest(df, ["id"], [desc_nulls_first("d")]).collect())
    assert got == [(1, "K1", "a", dt.date(2024, 1, 1)), (2, "K2", "x", None), (3, "K3", "c", None)]


def _plain_numbers(df, order_cols):
    w = Window.orderBy(*[F.col(c).asc_nulls_last() for c in order_cols])
    return sorted(tuple(r) for r in df.select(F.row_number().over(w).cast("long").alias("k"), *df.columns).collect())


def test_surrogate_keys_match_a_global_window_across_buckets(spark):
    # Copies, NULLs and a hot leading value, numbered with many small buckets.
    rows = [(i % 7 if i % 5 else None, f"n{i % 13}", i % 3) for i in range(400)] + [(1, "hot", 0)] * 50
    df = spark.createDataFrame(rows, "a INT, b STRING, c INT")
    got, total = numbered(df, [Order("a")], "k", rows_per_bucket=20, copies_per_chunk=7)
    assert total == len(rows)
    got_rows = sorted(tuple(r) for r in got.collect())
    assert [r[0] for r in got_rows] == list(range(1, len(rows) + 1))
    assert got_rows == _plain_numbers(df, ["a", "b", "c"])


def test_rank_values_equals_sql_rank(spark):
    df = spark.createDataFrame([(v,) for v in [5, 3, 3, 9, 1, 3, 9]], "m INT")
    ranks, _ = rank_values(df, [Order("m", descending=True)], "r", rows_per_bucket=2)
    assert dict(ranks.collect()) == {9: 1, 5: 3, 3: 4, 1: 7}


@pytest.mark.parametrize("hot_key_rows,adaptive", [(1_000_000, None), (3, False), (3, True)])
def test_left_lookup_keeps_rows_and_multiplies_matches(spark, hot_key_rows, adaptive):
    base = spark.createDataFrame([(1,), (1,), (1,), (1,), (1,), (2,), (3,), (None,)], "k INT")
    look = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "z")], "lk INT, v STRING")
    out = left_lookup(base, look, "k", "lk", ["v"], hot_key_rows=hot_key_rows, adaptive_skew=adaptive)
    got = sorted(out.collect(), key=lambda r: (r.k is None, r.k or 0, r.v or ""))
    want = [(1, "a")] * 5 + [(1, "b")] * 5 + [(2, "c"), (3, None), (None, None)]
    assert [tuple(r) for r in got] == want


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for node, link in edges:
        a, b = find(("n", node)), find(("l", link))
        if a != b:
            parent[a] = b
    groups = {}
    for node, _ in edges:
        groups.setdefault(find(("n", node)), set()).add(node)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    # A chain 1-a-2-b-3, a star on key c, and an isolated pair.
    edges = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (5, "c"), (6, "c"), (7, "d"), (7, "d")]
    df = spark.createDataFrame(edges, "node INT, link STRING")
    got = dict(min_label_components(df, "node", "link").collect())
    assert got == _union_find(edges)


def test_long_chain_converges_in_few_rounds(spark):
    # A chain of 300 ids in scrambled order, each linked to the next by its own key,
    # plus a second chain; label propagation alone would need one round per link.
    order = [(i * 137) % 300 for i in range(300)]
    edges = []
    for a, b in zip(order, order[1:]):
        edges += [(a, f"k{a}-{b}"), (b, f"k{a}-{b}")]
    edges += [(1000 + i, f"m{i // 2}") for i in range(40)] + [(1000 + i, f"m{(i + 1) // 2}") for i in range(40)]
    df = spark.createDataFrame(edges, "node INT, link STRING")
    got = dict(min_label_components(df, "node", "link", max_rounds=30).collect())
    assert got == _union_find(edges)


def test_numbering_and_components_of_empty_input(spark):
    empty = spark.createDataFrame([], "a INT, b STRING")
    assert numbered(empty, ["a"], "key")[0].count() == 0
    assert min_label_components(empty, "a", "b").count() == 0
