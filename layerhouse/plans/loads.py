"""Layer jobs: bronze loads of extract deliveries, the silver and gold refresh, views and export.

Every job writes through :class:`~layerhouse.warehouse.Warehouse`, so each
layer load is staged and published all-or-nothing, and audited. Jobs take a
warehouse root; when none is given they use a new folder under the session's
warehouse directory, so repeated runs never collide.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerhouse.operators.joins import left_lookup
from layerhouse.operators.staging import computed_once
from layerhouse.plans import gold as G
from layerhouse.plans.names import BRONZE, GOLD, SILVER, create_gold_views, describe_columns, set_up_warehouse
from layerhouse.plans.silver import DEFAULT_AS_OF, DEFAULT_LOAD_TS, Silver, build_silver
from layerhouse.sources.csv_feed import csv_records
from layerhouse.sources.extract import delivery_status, parse_lines, typed_rows
from layerhouse.sources.tables import BRONZE_TABLES, FEED_FILES, Bronze, read_bronze, read_table
from layerhouse.warehouse import FileSystem, LoadFailed, LoadResult, Warehouse, new_load_id, run_folder

EXTRACT_LINES = "extract_lines"
FILE_OF_TABLE = {t: f for f, t in FEED_FILES.items()}


def _warehouse(spark: SparkSession, root: str | None, purpose: str) -> Warehouse:
    return Warehouse(spark, root or run_folder(spark, purpose))


@dataclass(frozen=True)
class Delivery:
    name: str
    delivered_at: dt.datetime
    loadable: bool


def deliveries(parsed: DataFrame) -> list[Delivery]:
    """Deliveries in load order (delivered_at, then name), with whether they validate.

    One row per delivery comes back to the driver: delivery metadata, not data.
    """
    rows = delivery_status(parsed).orderBy("delivered_at", "delivery").collect()
    return [Delivery(r["delivery"], r["delivered_at"], bool(r["loadable"])) for r in rows]


def load_delivery(wh: Warehouse, lines: DataFrame, delivery: str, publish: bool = True, complete: bool = False) -> LoadResult:
    """Load one delivery into the six bronze tables, all-or-nothing.

    Every table is parsed strictly: a bad line fails the write of its table,
    the staged load is never published and :class:`LoadFailed` is raised.
    With ``complete``, a file that the delivery lacks fails it too; otherwise
    its table is empty. Without ``publish`` the load stays staged.
    """
    own = lines.where(F.col("delivery") == delivery)
    parsed = parse_lines(own)

    def typed(table: str) -> DataFrame:
        if complete and own.where(F.col("file") == FILE_OF_TABLE[table]).isEmpty():
            raise LookupError(f"{delivery} has no {FILE_OF_TABLE[table]}")
        return typed_rows(parsed, table, strict=True)

    return wh.load(BRONZE, {t: (lambda t=t: typed(t)) for t in BRONZE_TABLES}, info={"delivery": delivery}, publish=publish)


LOAD_REPORT_SCHEMA = T.StructType([
    T.StructField("delivery", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def run_bronze_load(wh: Warehouse, lines: DataFrame) -> list[tuple]:
    """Load every delivery in order; failed deliveries leave the tables as they were."""
    report = []
    for d in deliveries(parse_lines(lines)):
        try:
            rows = load_delivery(wh, lines, d.name).rows
            status = "loaded"
        except LoadFailed:
            rows, status = {}, "failed"
        for table in BRONZE_TABLES:
            report.append((d.name, FILE_OF_TABLE[table], table, status, int(rows.get(table, 0))))
    return report


def load_bronze(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load each extract delivery of ``folder`` into bronze; one report row per delivery and file."""
    wh = _warehouse(spark, root, "bronze")
    report = run_bronze_load(wh, read_table(spark, folder, EXTRACT_LINES))
    return spark.createDataFrame(report, LOAD_REPORT_SCHEMA)


def bronze_quarantine(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Validate every extract line: load good lines (tagged with their delivery), quarantine bad ones.

    One staged load writes the six tagged bronze tables and the quarantine
    table together; no line lands in both. Returns the quarantine table.
    """
    wh = _warehouse(spark, root, "quarantine")
    parsed = parse_lines(read_table(spark, folder, EXTRACT_LINES))
    good = parsed.where(F.col("reason").isNull())
    tables = {t: (lambda t=t: typed_rows(good, t, strict=False, keep=("delivery",))) for t in BRONZE_TABLES}
    tables["quarantine"] = lambda: parsed.where(F.col("reason").isNotNull()).select(
        "delivery", "file", "line_no", "reason", "line"
    )
    wh.load("bronze_tagged", tables)
    return wh.read("bronze_tagged", "quarantine")


FAILED_LOAD_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("same_as_first", T.BooleanType()),
])


def failed_load_keeps_data(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the first clean delivery, attempt the next bad one, and compare what bronze holds.

    Every row should show the first delivery's line count and ``True``: the
    failed attempt staged tables but never published them.
    """
    wh = _warehouse(spark, root, "failed-load")
    lines = read_table(spark, folder, EXTRACT_LINES)
    order = deliveries(parse_lines(lines))
    first = next((d for d in order if d.loadable), None)
    second = None
    if first is not None:
        later = order[order.index(first) + 1:]
        second = next((d for d in later if not d.loadable), None)
    if first is None or second is None:
        return spark.createDataFrame([], FAILED_LOAD_SCHEMA)
    load_delivery(wh, lines, first.name)
    try:
        load_delivery(wh, lines, second.name)
        raise AssertionError(f"delivery {second.name} has bad lines but loaded")
    except LoadFailed:
        pass
    expected = parse_lines(lines.where(F.col("delivery") == first.name))
    out = []
    for table in BRONZE_TABLES:
        held = wh.read(BRONZE, table)
        want = typed_rows(expected, table, strict=True)
        same = held.exceptAll(want).limit(1).count() == 0 and want.exceptAll(held).limit(1).count() == 0
        out.append((table, held.count(), same))
    return spark.createDataFrame(out, FAILED_LOAD_SCHEMA)


def write_silver(
    wh: Warehouse, bronze_tables: dict[str, DataFrame], as_of: dt.date, load_ts: dt.datetime, publish: bool = True
) -> LoadResult:
    """Build and publish the six silver tables of one load (one load stamp for all)."""
    silver = build_silver(Bronze.from_tables(bronze_tables), as_of, load_ts).by_name()
    info = {"as_of": as_of.isoformat(), "load_ts": load_ts.isoformat(sep=" ")}
    result = wh.load(SILVER, {t: silver[t] for t in BRONZE_TABLES}, info=info, publish=False)
    if publish:
        publish_silver(wh, result)
    return result


def publish_silver(wh: Warehouse, silver: LoadResult) -> None:
    """Publish a staged silver load; gold tables that the warehouse has are rebuilt from it and switch with it."""
    stale = wh.tables(GOLD)
    wh.publish(silver, *([write_gold(wh, silver.load_id, publish=False, tables=stale)] if stale else []))


LOAD_SILVER_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_in", T.LongType()),
    T.StructField("rows_out", T.LongType()),
])


def load_silver(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    load_ts: dt.datetime = DEFAULT_LOAD_TS,
) -> DataFrame:
    """Refresh all six silver tables from the bronze tables of ``folder`` in one published load."""
    wh = _warehouse(spark, root, "silver")
    bronze = read_bronze(spark, folder).by_name()
    rows_in = {t: df.count() for t, df in bronze.items()}
    rows_out = write_silver(wh, bronze, as_of, load_ts).rows
    return spark.createDataFrame([(t, rows_in[t], rows_out[t]) for t in BRONZE_TABLES], LOAD_SILVER_SCHEMA)


def published_silver(wh: Warehouse, load_id: str | None = None) -> Silver:
    """The silver tables of the newest (or a given) published silver load."""
    load_id = load_id or wh.current_load(SILVER)
    return Silver.from_tables({t: wh.read(SILVER, t, load_id) for t in BRONZE_TABLES})


GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")


def write_gold(
    wh: Warehouse, silver_load: str | None = None, publish: bool = True, tables: Iterable[str] = GOLD_TABLES
) -> LoadResult:
    """Materialize both dimensions and (if among ``tables``) the fact from one silver load.

    The fact is built from the dimensions just staged in the same gold load
    (counting a staged Parquet table reads only file footers), so all
    surrogate keys come from one numbering of one silver load.
    """
    silver_load = silver_load or wh.current_load(SILVER)
    silver = published_silver(wh, silver_load)
    load_id = new_load_id()

    def staged(name: str) -> G.Dimension:
        df = wh.read(GOLD, name, load_id)
        return G.Dimension(df, df.count())

    makers = {
        "dim_customers": lambda: G.dim_customers(silver).df.select(*G.DIM_CUSTOMER_COLUMNS),
        "dim_products": lambda: G.dim_products(silver).df.select(*G.DIM_PRODUCT_COLUMNS),
        "fact_sales": lambda: G.fact_sales(G.Gold(staged("dim_customers"), staged("dim_products"), silver)),
    }
    return wh.load(GOLD, {t: makers[t] for t in GOLD_TABLES if t in tables}, load_id=load_id, info={"silver_load": silver_load}, publish=publish)


REFRESH_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def refresh_warehouse(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    load_ts: dt.datetime = DEFAULT_LOAD_TS,
) -> DataFrame:
    """Bronze tables -> silver -> materialized gold star from that same silver load.

    Both layers are staged first and published together at the end, so a
    failure at any step leaves the previous warehouse as it was.
    """
    wh = _warehouse(spark, root, "refresh")
    silver = write_silver(wh, read_bronze(spark, folder).by_name(), as_of, load_ts, publish=False)
    gold = write_gold(wh, silver.load_id, publish=False)
    wh.publish(silver, gold)
    rows = [(SILVER, t, silver.rows[t]) for t in BRONZE_TABLES]
    rows += [(GOLD, t, gold.rows[t]) for t in ("dim_customers", "dim_products", "fact_sales")]
    return spark.createDataFrame(rows, REFRESH_SCHEMA)


def refresh_from_bronze(wh: Warehouse, bronze: LoadResult, as_of: dt.date, load_ts: dt.datetime) -> LoadResult:
    """Build silver and gold from a staged bronze load and publish all three layers in one step; returns the gold load."""
    silver = write_silver(wh, {t: wh.read(BRONZE, t, bronze.load_id) for t in BRONZE_TABLES}, as_of, load_ts, publish=False)
    gold = write_gold(wh, silver.load_id, publish=False)
    wh.publish(bronze, silver, gold)
    return gold


DELIVERY_HISTORY_SCHEMA = "delivery string, status string, customers long, products long, sales_lines long, revenue long"


def delivery_refresh_history(
    spark: SparkSession, folder: str, root: str | None = None, as_of: dt.date = DEFAULT_AS_OF, load_ts: dt.datetime = DEFAULT_LOAD_TS
) -> DataFrame:
    """Refresh the whole warehouse with each extract delivery in turn; one row per delivery with what gold holds afterwards.

    A delivery that misses a file, has a bad line or cannot be cleansed
    fails: its error goes to the load audit, the warehouse stays as the
    delivery before left it, and the next one is tried.
    """
    wh = _warehouse(spark, root, "deliveries")
    lines = read_table(spark, folder, EXTRACT_LINES)
    report, held = [], (0, 0, 0, 0)
    for d in deliveries(parse_lines(lines)):
        try:
            gold = refresh_from_bronze(wh, load_delivery(wh, lines, d.name, publish=False, complete=True), as_of, load_ts)
            revenue = wh.read(GOLD, "fact_sales", gold.load_id).agg(F.sum(F.col("sales_amount").cast("long"))).first()[0]
            held, status = (*(gold.rows[t] for t in GOLD_TABLES), revenue or 0), "loaded"
        except LoadFailed:
            status = "failed"
        report.append((d.name, status, *held))
    return spark.createDataFrame(report, DELIVERY_HISTORY_SCHEMA)


def load_csv_folder(
    spark: SparkSession, folder: str, root: str, as_of: dt.date = DEFAULT_AS_OF, load_ts: dt.datetime = DEFAULT_LOAD_TS
) -> Warehouse:
    """Load the six CSV extracts of ``folder`` through bronze and silver into gold, and publish all layers in one step.

    Each extract is a file, or a folder of files, named as in ``FEED_FILES``
    and starting with a header line; quoted fields may hold line breaks. A
    missing extract, a bad line or any later failure raises
    :class:`LoadFailed` and leaves the previous warehouse as it was.
    """
    wh = Warehouse(spark, root)
    files = FileSystem(spark, folder)
    missing = [file for file in FEED_FILES if not files.exists(f"{folder}/{file}")]
    if missing:
        raise LoadFailed(f"missing in {folder}: {', '.join(missing)}")

    def typed(file: str, table: str) -> DataFrame:
        lines = csv_records(spark, f"{folder}/{file}").select(F.lit(folder).alias("delivery"), F.lit(file).alias("file"), "line_no", "line")
        # Checked and then loaded: put the records together once for both.
        return typed_rows(parse_lines(computed_once(lines, purpose="records")), table)

    bronze = wh.load(BRONZE, {t: (lambda f=f, t=t: typed(f, t)) for f, t in FEED_FILES.items()}, publish=False)
    refresh_from_bronze(wh, bronze, as_of, load_ts)
    return wh


SALE_CUSTOMER = ["customer_id", "customer_number", "first_name", "last_name", "country", "gender", "birthdate"]
SALE_PRODUCT = ["product_id", "product_number", "product_name", "category", "subcategory", "cost"]


def sales_with_details(wh: Warehouse) -> DataFrame:
    """The published fact with the customer and product that each row's keys point to."""
    load_id = wh.current_load(GOLD)
    fact, customers, products = (wh.read(GOLD, t, load_id) for t in ("fact_sales", "dim_customers", "dim_products"))
    sales = left_lookup(fact, customers.withColumnRenamed("customer_key", "key"), "customer_key", "key", SALE_CUSTOMER)
    sales = left_lookup(sales, products.withColumnRenamed("product_key", "key"), "product_key", "key", SALE_PRODUCT)
    return sales.drop("customer_key", "product_key")


def gold_views_sql(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load silver and its dimensions, name the gold views in the current schema and read the fact through SQL."""
    wh = _warehouse(spark, root, "views")
    silver = write_silver(wh, read_bronze(spark, folder).by_name(), DEFAULT_AS_OF, DEFAULT_LOAD_TS, publish=False)
    wh.publish(silver, write_gold(wh, silver.load_id, publish=False, tables=GOLD_TABLES[:2]))
    create_gold_views(spark, wh, spark.catalog.currentDatabase())
    return spark.sql("SELECT * FROM fact_sales")


def warehouse_data_dictionary(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Set up named, empty layers, load all of them from the bronze tables of ``folder`` and describe every column."""
    wh = _warehouse(spark, root, "named")
    set_up_warehouse(spark, wh)
    wh.load(BRONZE, read_bronze(spark, folder).by_name())
    write_silver(wh, {t: wh.read(BRONZE, t) for t in BRONZE_TABLES}, DEFAULT_AS_OF, DEFAULT_LOAD_TS)
    return describe_columns(spark)


PURGE_SCHEMA = "delivery STRING, table_name STRING, rows_before BIGINT, rows_after BIGINT"


def purge_superseded_loads(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load every delivery into bronze, then free the storage of all but the last loaded one.

    Returns the rows of every loaded delivery's tables that could be read before and after.
    """
    wh = _warehouse(spark, root, "purge")
    versions = {}
    for delivery, _, table, status, rows in run_bronze_load(wh, read_table(spark, folder, EXTRACT_LINES)):
        if status == "loaded":
            versions[delivery, table] = rows
    wh.purge([BRONZE])
    last = wh.commit_info(BRONZE, wh.current_load(BRONZE))["delivery"] if versions else None
    left = {table: wh.read(BRONZE, table).count() for table in BRONZE_TABLES} if versions else {}
    report = [(d, t, rows, left[t] if d == last else 0) for (d, t), rows in versions.items()]
    return spark.createDataFrame(report, PURGE_SCHEMA)


PARTITION_SCHEMA = T.StructType([
    T.StructField("order_year", T.IntegerType()),
    T.StructField("order_month", T.IntegerType()),
    T.StructField("rows", T.LongType()),
])


def export_partitioned(fact: DataFrame, path: str) -> None:
    """Write the fact as Parquet partitioned by order year and month, replacing the folder.

    The rebalance hint lets adaptive execution split a month holding a large
    share of the rows over several writers and merge small months.
    """
    out = fact.withColumn("order_year", F.year("order_date")).withColumn("order_month", F.month("order_date"))
    out.hint("rebalance", "order_year", "order_month").write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy(
        "order_year", "order_month"
    ).parquet(path)


def export_fact_partitioned(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Export the sales fact partitioned by order year and month; rows per written partition."""
    from layerhouse.plans.reports import load_gold

    path = path or run_folder(spark, "export") + "/fact_sales"
    fact = G.fact_sales(load_gold(spark, folder))
    export_partitioned(fact, path)
    parts = [T.StructField(c, T.IntegerType()) for c in ("order_year", "order_month")]
    back = spark.read.schema(T.StructType([*fact.schema.fields, *parts])).parquet(path)
    return back.groupBy(
        F.col("order_year").cast("int").alias("order_year"), F.col("order_month").cast("int").alias("order_month")
    ).agg(F.count(F.lit(1)).alias("rows"))


def full_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load silver twice into one warehouse and return silver sales: a rerun replaces, never appends."""
    wh = _warehouse(spark, root, "refresh-twice")
    for _ in range(2):
        write_silver(wh, read_bronze(spark, folder).by_name(), DEFAULT_AS_OF, DEFAULT_LOAD_TS)
    return wh.read(SILVER, "crm_prd_sales_details")


STAMP_SCHEMA = "table_name STRING, rows BIGINT, stamps BIGINT, dwh_loaded_at TIMESTAMP_NTZ"


def load_stamp(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Per published silver table: rows, distinct load stamps (one per load) and the stamp."""
    wh = _warehouse(spark, root, "stamp")
    write_silver(wh, read_bronze(spark, folder).by_name(), DEFAULT_AS_OF, DEFAULT_LOAD_TS)
    parts = [
        wh.read(SILVER, t).agg(
            F.count(F.lit(1)).alias("rows"), F.countDistinct("dwh_loaded_at").alias("stamps"),
            F.max("dwh_loaded_at").alias("dwh_loaded_at"),
        ).select(F.lit(t).alias("table_name"), "rows", "stamps", "dwh_loaded_at")
        for t in BRONZE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_audit(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Refresh the warehouse and return its audit rows: one per table and one per layer load."""
    wh = _warehouse(spark, root, "audit")
    refresh_warehouse(spark, folder, wh.root)
    return wh.audit_log().select("layer", "table_name", "scope", "status", "rows", "seconds", "error")
