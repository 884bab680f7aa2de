"""Each cleansing and modelling rule as a job over whole bronze or silver tables.

These jobs show what one rule does to real data, in isolation: for column
rules, every raw value with the rule's result and its row count (the mapping
a data team reviews); for table rules, the table the rule produces.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse import functions as R
from layerhouse.operators import joins, keys, latest, versions
from layerhouse.operators.ordering import desc_nulls_first
from layerhouse.plans import silver as S
from layerhouse.plans.gold import dim_products
from layerhouse.sources.tables import read_bronze


def _mapping(df: DataFrame, table: str, column: str, rule: Column) -> DataFrame:
    return df.groupBy(F.col(column).alias("raw_value"), rule.alias("result")).agg(
        F.count(F.lit(1)).alias("rows")
    ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "raw_value", "result", "rows")


def keep_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Newest bronze row per customer id (an undated row counts as newest), raw values."""
    return latest.keep_latest(read_bronze(spark, folder).cust_info, ["cst_id"], [desc_nulls_first("cst_create_date")])


def trim_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze customers with both name columns trimmed of spaces."""
    return R.trim_columns(read_bronze(spark, folder).cust_info, ["cst_firstname", "cst_lastname"])


def decode_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw code of the four decoded columns with its label and row count."""
    b = read_bronze(spark, folder)
    parts = [
        _mapping(b.cust_info, "crm_cust_info", "cst_marital_status", R.decode("cst_marital_status", S.MARITAL_STATUS)),
        _mapping(b.cust_info, "crm_cust_info", "cst_gndr", R.decode("cst_gndr", S.CRM_GENDER)),
        _mapping(b.prd_info, "crm_prd_info", "prd_line", R.decode("prd_line", S.PRODUCT_LINE)),
        _mapping(b.cust_az12, "erp_cust_az12", "gen", R.decode("gen", S.ERP_GENDER)),
    ]
    return reduce(DataFrame.unionByName, parts)


def standardize_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw country value with its standardized name and row count."""
    loc = read_bronze(spark, folder).loc_a101
    return _mapping(loc, "erp_loc_a101", "cntry", R.standardize("cntry", S.COUNTRY))


def split_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each bronze product row's key split into category id and product number."""
    p = read_bronze(spark, folder).prd_info
    return p.select("prd_id", F.col("prd_key").alias("raw_key"), R.category_id("prd_key").alias("cat_id"),
                    R.key_tail("prd_key").alias("prd_key"))


def fill_default(spark: SparkSession, folder: str) -> DataFrame:
    """Each bronze product row's cost with NULL replaced by 0."""
    p = read_bronze(spark, folder).prd_info
    return p.select("prd_id", F.col("prd_cost").alias("raw_cost"), R.fill_default("prd_cost", 0).alias("prd_cost"))


def validity_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Each bronze product version with the end date derived from the next version's start."""
    p = read_bronze(spark, folder).prd_info
    return versions.validity_ranges(
        p, ["prd_key"], "prd_start_dt", "prd_end_dt", ["prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]
    )


def int_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each bronze sales line's three integer dates next to the parsed dates."""
    s = read_bronze(spark, folder).sales
    cols = []
    for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"):
        cols += [F.col(c).alias(f"raw_{c}"), R.int_to_date(c).alias(c)]
    return s.select("sls_ord_num", *cols)


def repair_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Each bronze sales line's raw amount, quantity and price with the repaired amount."""
    s = read_bronze(spark, folder).sales
    return s.select("sls_ord_num", "sls_sales", "sls_quantity", "sls_price",
                    R.repair_amount("sls_sales", "sls_quantity", "sls_price").alias("repaired_sales"))


def derive_price(spark: SparkSession, folder: str) -> DataFrame:
    """Each bronze sales line's raw amount, quantity and price with the derived price."""
    s = read_bronze(spark, folder).sales
    return s.select("sls_ord_num", "sls_sales", "sls_quantity", "sls_price",
                    R.derive_price("sls_sales", "sls_quantity", "sls_price").alias("derived_price"))


def strip_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw ERP demographic id with the id after removing the prefix, and row counts."""
    d = read_bronze(spark, folder).cust_az12
    return _mapping(d, "erp_cust_az12", "cid", R.strip_prefix("cid", S.ERP_ID_PREFIX))


def null_if_not_past(spark: SparkSession, folder: str) -> DataFrame:
    """Each ERP birth date with the guarded date (NULL on or after the reporting date)."""
    d = read_bronze(spark, folder).cust_az12
    return d.select("cid", F.col("bdate").alias("raw_bdate"),
                    R.null_if_not_past("bdate", S.DEFAULT_AS_OF).alias("bdate"))


def remove_separator(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw ERP location id with the id without dashes, and row counts."""
    loc = read_bronze(spark, folder).loc_a101
    return _mapping(loc, "erp_loc_a101", "cid", R.remove_separator("cid", "-"))


def first_known(spark: SparkSession, folder: str) -> DataFrame:
    """Silver customers with CRM gender, every matching ERP gender and the resolved gender."""
    silver = S.build_silver(read_bronze(spark, folder))
    demo = silver.demographics.select(F.col("cid").alias("__cid"), F.col("gen").alias("erp_gender"))
    c = joins.enrich(silver.customers.select("cst_id", "cst_key", "cst_gndr"), demo, ("cst_key", "__cid"),
                     ["erp_gender"])
    return c.select("cst_id", F.col("cst_gndr").alias("crm_gender"), "erp_gender",
                    R.first_known("cst_gndr", "erp_gender").alias("gender"))


def current_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Open-ended silver product versions (no end date), future starts included."""
    return versions.current_versions(S.build_silver(read_bronze(spark, folder)).products, "prd_end_dt")


def surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Silver customers numbered 1..n by customer id, then every other column."""
    c = S.build_silver(read_bronze(spark, folder)).customers.drop(S.LOADED_AT)
    return keys.surrogate_key(c, ["cst_id"], "customer_key")


def enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Silver customers with ERP birth date and gender and location country; every customer kept."""
    silver = S.build_silver(read_bronze(spark, folder))
    demo = silver.demographics.select(F.col("cid").alias("demo_cid"), "bdate", "gen")
    loc = silver.locations.select(F.col("cid").alias("loc_cid"), "cntry")
    c = joins.enrich(silver.customers.drop(S.LOADED_AT), demo, ("cst_key", "demo_cid"), ["bdate", "gen"])
    return joins.enrich(c, loc, ("cst_key", "loc_cid"), ["cntry"])


def lookup_key(spark: SparkSession, folder: str) -> DataFrame:
    """Silver sales lines with the product dimension's surrogate key (NULL for orphans)."""
    silver = S.build_silver(read_bronze(spark, folder))
    dim = dim_products(silver)
    sales = silver.sales.select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_sales")
    return joins.lookup_key(sales, dim.df, ("sls_prd_key", "product_number"), "product_key")
