"""Silver and gold tables as jobs over a folder of bronze tables.

Each function reads the bronze tables it needs (``<folder>/<table>.parquet``).
The silver jobs write their table as a published load, which replaces its
contents, and return it read back; under a warehouse ``root`` the other
silver tables stay as they are. The gold jobs return lazy DataFrames, which
:mod:`layerhouse.plans.loads` materializes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerhouse.plans import gold as G
from layerhouse.plans import silver as S
from layerhouse.plans.loads import SILVER, publish_silver
from layerhouse.plans.reports import load_gold
from layerhouse.sources.tables import (
    CRM_CUST_INFO, CRM_PRD_INFO, CRM_SALES, ERP_CUST_AZ12, ERP_LOC_A101, ERP_PX_CAT_G1V2, read_bronze, read_typed,
)
from layerhouse.warehouse import Warehouse, run_folder


def _written(spark: SparkSession, folder: str, table: str, rule, root: str | None) -> DataFrame:
    wh = Warehouse(spark, root or run_folder(spark, table))
    publish_silver(wh, wh.load(SILVER, {table: rule(read_typed(spark, folder, table))}, keep_others=True, publish=False))
    return wh.read(SILVER, table)


def silver_customers(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Newest row per CRM customer id, names trimmed, codes decoded."""
    return _written(spark, folder, CRM_CUST_INFO, S.silver_customers, root)


def silver_products(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """CRM product versions with category id, product number and validity end."""
    return _written(spark, folder, CRM_PRD_INFO, S.silver_products, root)


def silver_sales(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """CRM order lines with parsed dates and repaired amount and price."""
    return _written(spark, folder, CRM_SALES, S.silver_sales, root)


def silver_demographics(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """ERP demographics with CRM-matching ids, plausible birth dates and decoded gender."""
    return _written(spark, folder, ERP_CUST_AZ12, S.silver_demographics, root)


def silver_locations(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """ERP locations with CRM-matching ids and standard country names."""
    return _written(spark, folder, ERP_LOC_A101, S.silver_locations, root)


def silver_categories(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """ERP categories, unchanged, with the load stamp."""
    return _written(spark, folder, ERP_PX_CAT_G1V2, S.silver_categories, root)


def _silver(spark: SparkSession, folder: str) -> S.Silver:
    return S.build_silver(read_bronze(spark, folder))


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension with gap-free surrogate keys."""
    return G.dim_customers(_silver(spark, folder)).df.select(*G.DIM_CUSTOMER_COLUMNS)


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension (open versions) with gap-free surrogate keys."""
    return G.dim_products(_silver(spark, folder)).df.select(*G.DIM_PRODUCT_COLUMNS)


def dim_products_history(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension over every version, with validity end and current flag."""
    return G.dim_products_history(_silver(spark, folder)).df


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact with both surrogate keys."""
    return G.fact_sales(load_gold(spark, folder))
