"""Published loads: a failure keeps both layers, one table can change alone, views follow, long fields load."""

from __future__ import annotations

import os
from collections import Counter
from types import SimpleNamespace

import pytest

from comparing import data_dir
from layerhouse.plans import builds, loads, names
from layerhouse.plans import gold as G
from layerhouse.plans.reports import load_gold
from layerhouse.streaming.arrivals import Snapshots
from layerhouse.warehouse import LoadFailed, Warehouse, run_folder

FOLDER = "sf0.001"


def test_a_failure_in_gold_keeps_the_previous_silver(spark, scratch_dir, monkeypatch):
    root = os.path.join(scratch_dir, "wh")
    loads.load_silver(spark, data_dir(FOLDER), root=root)
    wh = Warehouse(spark, root)
    before = wh.current_load(loads.SILVER)

    def broken(*_, **__):
        raise ValueError("broken on purpose")

    monkeypatch.setattr(loads.G, "dim_products", broken)
    with pytest.raises(LoadFailed):
        loads.refresh_warehouse(spark, data_dir(FOLDER), root=root)
    assert wh.current_load(loads.SILVER) == before and wh.current_load(loads.GOLD) is None


def test_writing_one_silver_table_keeps_the_others(spark, scratch_dir):
    root = os.path.join(scratch_dir, "wh")
    loads.load_silver(spark, data_dir(FOLDER), root=root)
    wh = Warehouse(spark, root)
    locations = wh.read(loads.SILVER, "erp_loc_a101").count()
    for _ in range(2):
        rows = builds.silver_categories(spark, data_dir(FOLDER), root=root).count()
    assert rows == 32
    assert wh.read(loads.SILVER, "erp_loc_a101").count() == locations


def test_names_follow_every_load_and_last(spark, scratch_dir):
    """Fifteen names: empty at first, filled by loads, the same in another session and after loads by another writer."""
    root = os.path.join(scratch_dir, "wh")
    wh = Warehouse(spark, root)
    names.set_up_warehouse(spark, wh, "t_")
    empty = names.describe_columns(spark, "t_").collect()
    assert len({(r.layer, r.table_name) for r in empty}) == 15 and {(r.row_count, r.filled) for r in empty} == {(0, 0)}
    assert [r.data_type for r in empty if r.table_name == "fact_sales"] == ["STRING", "BIGINT", "BIGINT", "DATE", "DATE", "DATE", "INT", "INT", "INT"]
    bronze = loads.read_bronze(spark, data_dir(FOLDER)).by_name()
    loads.write_silver(Warehouse(spark, root), bronze, loads.DEFAULT_AS_OF, loads.DEFAULT_LOAD_TS)
    other = spark.newSession()
    want = Counter(map(tuple, G.fact_sales(load_gold(spark, data_dir(FOLDER))).collect()))
    assert Counter(map(tuple, other.sql("SELECT * FROM t_gold.fact_sales").collect())) == want
    bronze["crm_prd_sales_details"] = bronze["crm_prd_sales_details"].where("sls_cust_id is null")
    loads.write_silver(wh, bronze, loads.DEFAULT_AS_OF, loads.DEFAULT_LOAD_TS)
    assert 0 < other.table("t_gold.fact_sales").count() < len(want) / 50
    assert other.table("t_silver.crm_prd_sales_details").count() == bronze["crm_prd_sales_details"].count()


def test_layers_switch_together(spark, scratch_dir, monkeypatch):
    """A stop before the one manifest is written leaves all layers as they were."""
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    one, two = spark.range(1), spark.range(2)
    wh.publish(wh.load("silver", {"t": one}, publish=False), wh.load("gold", {"t": one}, publish=False))
    staged = wh.load("silver", {"t": two}, publish=False), wh.load("gold", {"t": two}, publish=False)
    with monkeypatch.context() as stop:
        stop.setattr(wh.fs, "write_text_atomic", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            wh.publish(*staged)
    assert [wh.read(layer, "t").count() for layer in ("silver", "gold")] == [1, 1]
    wh.publish(*staged)
    assert [wh.read(layer, "t").count() for layer in ("silver", "gold")] == [2, 2]


def test_purging_frees_all_but_what_is_read(spark, scratch_dir):
    root = os.path.join(scratch_dir, "wh")
    foreign = Warehouse(spark, root).load("silver", {"t": spark.range(1), "u": spark.range(7)}).load_id
    wh = Warehouse(spark, root)
    old, read = (wh.load("silver", {"t": spark.range(n)}, keep_others=True).load_id for n in (2, 3))
    with pytest.raises(LoadFailed):
        wh.load("silver", {"t": spark.range(4), "u": spark.range(3).selectExpr("assert_true(id < 2)")})
    last = wh.load("silver", {"t": spark.range(5)}, keep_others=True).load_id
    found = {(table, load_id): status for _, table, load_id, status in wh.purge(["silver"], in_use=[read])}
    assert found.pop(("u", foreign)) == "current"
    assert {found.pop(("t", i)) for i in (foreign,)} == {"other writer"}
    assert [found.pop(("t", i)) for i in (old, read, last)] == ["removed", "in use", "current"]
    assert set(found.values()) == {"removed"}
    assert [wh.read("silver", t).count() for t in ("t", "u")] == [5, 7]
    assert wh.read("silver", "t", read).count() == 3
    assert "removed" not in {status for *_, status in wh.purge(["silver"], in_use=[read])}


def test_only_the_last_loaded_delivery_stays(spark):
    found = loads.purge_superseded_loads(spark, data_dir(FOLDER)).collect()
    stay = {r.delivery for r in found if r.rows_after}
    assert len(found) % 6 == 0 and len(found) > 6 and len(stay) == 1
    assert all(r.rows_after == (r.rows_before if r.delivery in stay else 0) for r in found)


def test_an_export_counts_rows_by_month_and_may_be_empty(spark, scratch_dir):
    small = os.path.join(scratch_dir, "small")
    for table, df in loads.read_bronze(spark, data_dir(FOLDER)).by_name().items():
        df.limit(0).write.parquet(f"{small}/{table}.parquet")
    assert loads.export_fact_partitioned(spark, small).collect() == []
    assert sum(r.rows for r in loads.export_fact_partitioned(spark, data_dir(FOLDER)).collect()) > 1000


def test_a_replayed_stream_batch_ignores_its_own_snapshot(spark, scratch_dir):
    states = Snapshots(Warehouse(spark, os.path.join(scratch_dir, "wh")), "last_seen")
    assert states.before(0) is None
    for epoch in range(3):
        states.publish(epoch, spark.range(epoch + 1))
    assert states.before(0) is None
    assert states.before(2).count() == 2


def test_jobs_write_to_the_shared_folder_that_a_cluster_has():
    def session(warehouse, checkpoints, master="spark://host:7077"):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: checkpoints)
        return SimpleNamespace(conf={"spark.sql.warehouse.dir": warehouse}, sparkContext=context)

    default = "file:/home/user/spark-warehouse"
    assert run_folder(session(default, "file:/shared/kept"), "silver").startswith("file:/shared/kept/layerhouse-silver-")
    assert run_folder(session("/shared/tables", "/shared/kept"), "silver").startswith("/shared/tables/")
    assert run_folder(session(default, "/shared/kept", "local[4]"), "silver").startswith(default)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        run_folder(session(default, None), "silver")
