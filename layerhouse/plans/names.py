"""SQL names for a warehouse: schemas, typed tables and the gold views, which last as long as the session's catalog.

Every name is a view over all versions of its table that picks the one the
newest manifest names, each time it is read. So a name never has to be moved:
a load made by any session shows at once, and tables published together change
together. With a persistent metastore the names outlast the application;
without one, :func:`create_names` gives a new application the same names over
the same data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.plans import gold as G
from layerhouse.plans.silver import build_silver
from layerhouse.sources.tables import BRONZE_SCHEMAS, BRONZE_TABLES, Bronze
from layerhouse.warehouse import Warehouse

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"

FACT_SALES_VIEW = """
SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
       s.sls_order_dt AS order_date, s.sls_ship_dt AS ship_date, s.sls_due_dt AS due_date,
       s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
FROM {sales} s
LEFT JOIN {products} p ON s.sls_prd_key = p.product_number
LEFT JOIN {customers} c ON s.sls_cust_id = c.customer_id
"""


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def empty_layers(spark: SparkSession) -> dict[str, dict[str, DataFrame]]:
    """Empty tables of all layers with the column types that loads give them."""
    def empty(df: DataFrame) -> DataFrame:
        return spark.createDataFrame([], df.schema)

    bronze = {t: spark.createDataFrame([], BRONZE_SCHEMAS[t]) for t in BRONZE_TABLES}
    silver = build_silver(Bronze.from_tables(bronze))
    star = G.unnumbered(silver)
    return {
        BRONZE: bronze,
        SILVER: {t: empty(df) for t, df in silver.by_name().items()},
        GOLD: {
            "dim_customers": empty(star.dim_customers.df.select(*G.DIM_CUSTOMER_COLUMNS)),
            "dim_products": empty(star.dim_products.df.select(*G.DIM_PRODUCT_COLUMNS)),
        },
    }


def published_rows(wh: Warehouse, layer: str, table: str, columns: list[str]) -> str:
    """SQL that reads the published version of a table, found anew by every query."""
    key = quoted(f"{layer}.{table}")
    return (f"SELECT {', '.join(map(quoted, columns))} FROM parquet.{quoted(f'{wh.root}/{layer}/{table}')} WHERE load = "
            f"(SELECT max_by(tables.{key}, id) FROM json.{quoted(f'{wh.root}/_manifests')})")


def create_gold_views(spark: SparkSession, wh: Warehouse, schema: str) -> None:
    """Create or replace dim_customers, dim_products and fact_sales in ``schema``.

    The fact view reads the two dimension views and the published silver sales.
    """
    names = {t: f"{quoted(schema)}.{t}" for t in ("dim_customers", "dim_products", "fact_sales")}
    for table, columns in (("dim_customers", G.DIM_CUSTOMER_COLUMNS), ("dim_products", G.DIM_PRODUCT_COLUMNS)):
        spark.sql(f"CREATE OR REPLACE VIEW {names[table]} AS {published_rows(wh, GOLD, table, columns)}")
    sales = published_rows(wh, SILVER, "crm_prd_sales_details", ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt",
                           "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_quantity", "sls_price"])
    spark.sql(f"CREATE OR REPLACE VIEW {names['fact_sales']} AS " + FACT_SALES_VIEW.format(
        sales=f"({sales})", products=names["dim_products"], customers=names["dim_customers"]))


def create_names(spark: SparkSession, wh: Warehouse, prefix: str = "") -> None:
    """Create or replace the schemas bronze, silver and gold (after ``prefix``) and all fifteen names in them."""
    layers = empty_layers(spark)
    for layer in layers:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(prefix + layer)}")
    for layer in (BRONZE, SILVER):
        for table, df in layers[layer].items():
            spark.sql(f"CREATE OR REPLACE VIEW {quoted(prefix + layer)}.{table} AS {published_rows(wh, layer, table, df.columns)}")
    create_gold_views(spark, wh, prefix + GOLD)


def set_up_warehouse(spark: SparkSession, wh: Warehouse, prefix: str = "") -> None:
    """Publish empty typed tables in all layers, in place of any earlier ones, and name them."""
    wh.publish(*[wh.load(layer, tables, publish=False) for layer, tables in empty_layers(spark).items()])
    create_names(spark, wh, prefix)


def describe_columns(spark: SparkSession, prefix: str = "") -> DataFrame:
    """One row per column of every named table and view: its type, the relation's rows and how many fill the column.

    Each relation is read once; its counts come back as one row.
    """
    out = None
    for layer, tables in ((BRONZE, BRONZE_TABLES), (SILVER, BRONZE_TABLES), (GOLD, ("dim_customers", "dim_products", "fact_sales"))):
        for table in tables:
            df = spark.table(f"{quoted(prefix + layer)}.{table}")
            counts = df.agg(F.count(F.lit(1)).alias("row_count"), *[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(df.columns)])
            columns = F.array(*[
                F.struct(F.lit(f.name.lower()).alias("column_name"), F.lit(i + 1).alias("position"),
                         F.lit(f.dataType.simpleString().upper()).alias("data_type"), F.col("row_count"), F.col(f"c{i}").alias("filled"))
                for i, f in enumerate(df.schema.fields)])
            rows = counts.select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), F.inline(columns))
            out = rows if out is None else out.unionByName(rows)
    return out
