"""Bronze to silver: the cleansing pipeline of the six source tables.

Each builder is a pure function from a bronze DataFrame to the silver one.
Only the customer table shuffles (newest row per id) and only the product
table sorts within a key (validity ranges); the other four are single
projections with no shuffle.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerhouse.functions import (
    category_id,
    decode,
    derive_price,
    fill_default,
    int_to_date,
    key_tail,
    null_if_not_past,
    remove_separator,
    repair_amount,
    space_trim,
    standardize,
    strip_prefix,
)
from layerhouse.operators.latest import keep_latest
from layerhouse.operators.ordering import desc_nulls_first
from layerhouse.operators.versions import validity_ranges
from layerhouse.sources.tables import BRONZE_TABLES, Bronze

# Reporting date and load stamp of the bundled extracts.
DEFAULT_AS_OF = dt.date(2026, 1, 1)
DEFAULT_LOAD_TS = dt.datetime(2026, 1, 1, 0, 0, 0)

LOADED_AT = "dwh_loaded_at"

# Code -> label mappings of the source systems (labels are visible output;
# 'Toruing' is the product-line label as the source system spells it).
MARITAL_STATUS = {"S": "Single", "M": "Married"}
CRM_GENDER = {"F": "Female", "M": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Toruing"}
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
COUNTRY = {"DE": "Germany", "US": "United States", "USA": "United States"}
ERP_ID_PREFIX = "NAS"


def load_stamp(load_ts: dt.datetime) -> Column:
    """One TIMESTAMP_NTZ literal shared by every row of a load."""
    return F.lit(load_ts.isoformat(sep=" ")).cast("timestamp_ntz")


def silver_customers(bronze: DataFrame, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Newest row per customer id, names trimmed and status codes decoded.

    Rows without an id are dropped. An undated row counts as newest; ties go
    to the row smallest by the remaining raw columns, so copies give one row.
    """
    latest = keep_latest(bronze, ["cst_id"], [desc_nulls_first("cst_create_date")])
    return cleanse_customer_columns(latest).withColumn(LOADED_AT, load_stamp(load_ts))


def cleanse_customer_columns(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The silver customer column rules without the deduplication (``keep`` columns ride along)."""
    return df.select(
        *keep,
        "cst_id",
        "cst_key",
        space_trim("cst_firstname").alias("cst_firstname"),
        space_trim("cst_lastname").alias("cst_lastname"),
        decode("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        decode("cst_gndr", CRM_GENDER).alias("cst_gndr"),
        "cst_create_date",
    )


def silver_products(bronze: DataFrame, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Split the key, default the cost, decode the line and derive end dates.

    End dates come from the next version of the same *raw* key (a product that
    changes category prefix therefore keeps two open versions), ordered by
    start date (NULLs last), then id, then the other columns.
    """
    ranged = validity_ranges(
        bronze, ["prd_key"], "prd_start_dt", "prd_end_dt", ["prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]
    )
    return ranged.select(
        "prd_id",
        category_id("prd_key").alias("cat_id"),
        key_tail("prd_key").alias("prd_key"),
        "prd_nm",
        fill_default("prd_cost", 0).alias("prd_cost"),
        decode("prd_line", PRODUCT_LINE).alias("prd_line"),
        "prd_start_dt",
        "prd_end_dt",
        load_stamp(load_ts).alias(LOADED_AT),
    )


SALES_VALUE_COLUMNS = [
    "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
    "sls_due_dt", "sls_sales", "sls_quantity", "sls_price",
]


def cleanse_sales_columns(strict: bool = True) -> list[Column]:
    """The nine silver sales columns as expressions over the raw columns.

    Dates parse from ``yyyymmdd``; amount and price are repaired from the raw
    values only, never from each other's result.
    """
    return [
        F.col("sls_ord_num"),
        F.col("sls_prd_key"),
        F.col("sls_cust_id"),
        int_to_date("sls_order_dt", strict).alias("sls_order_dt"),
        int_to_date("sls_ship_dt", strict).alias("sls_ship_dt"),
        int_to_date("sls_due_dt", strict).alias("sls_due_dt"),
        repair_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        F.col("sls_quantity"),
        derive_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    ]


def silver_sales(bronze: DataFrame, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Parse integer dates and repair amount and price; one row per input row."""
    return bronze.select(*cleanse_sales_columns(), load_stamp(load_ts).alias(LOADED_AT))


def silver_demographics(
    bronze: DataFrame, as_of: dt.date = DEFAULT_AS_OF, load_ts: dt.datetime = DEFAULT_LOAD_TS
) -> DataFrame:
    """Strip the ERP id prefix, null birth dates on or after ``as_of``, decode gender."""
    return bronze.select(
        strip_prefix("cid", ERP_ID_PREFIX).alias("cid"),
        null_if_not_past("bdate", as_of).alias("bdate"),
        decode("gen", ERP_GENDER).alias("gen"),
        load_stamp(load_ts).alias(LOADED_AT),
    )


def silver_locations(bronze: DataFrame, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Remove dashes from ids so they match CRM keys; standardize country names."""
    return bronze.select(
        remove_separator("cid", "-").alias("cid"),
        standardize("cntry", COUNTRY).alias("cntry"),
        load_stamp(load_ts).alias(LOADED_AT),
    )


def silver_categories(bronze: DataFrame, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Copy the categories unchanged, with the load stamp."""
    return bronze.select("id", "cat", "subcat", "maintenance", load_stamp(load_ts).alias(LOADED_AT))


@dataclass(frozen=True)
class Silver:
    """The six silver tables of one load (all stamped with the same load time)."""

    customers: DataFrame
    products: DataFrame
    sales: DataFrame
    demographics: DataFrame
    locations: DataFrame
    categories: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Silver tables keep the bronze table names."""
        return dict(zip(BRONZE_TABLES, (self.customers, self.products, self.sales,
                                        self.demographics, self.locations, self.categories)))

    @staticmethod
    def from_tables(tables: dict[str, DataFrame]) -> "Silver":
        return Silver(*[tables[n] for n in BRONZE_TABLES])


def build_silver(
    bronze: Bronze, as_of: dt.date = DEFAULT_AS_OF, load_ts: dt.datetime = DEFAULT_LOAD_TS
) -> Silver:
    """All six silver tables as lazy DataFrames from one bronze load."""
    return Silver(
        customers=silver_customers(bronze.cust_info, load_ts),
        products=silver_products(bronze.prd_info, load_ts),
        sales=silver_sales(bronze.sales, load_ts),
        demographics=silver_demographics(bronze.cust_az12, as_of, load_ts),
        locations=silver_locations(bronze.loc_a101, load_ts),
        categories=silver_categories(bronze.px_cat, load_ts),
    )
