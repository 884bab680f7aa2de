"""Silver to gold: the customer and product dimensions and the sales fact.

Surrogate keys are positions in a sort order, so they mean something only
within one silver load: the fact and both dimensions must be built from the
same :class:`~layerhouse.plans.silver.Silver`.

Reports use :func:`build_star`, which carries the dimension attributes a
report needs through the same lookup that assigns the surrogate key. That is
equivalent to joining the fact back to the dimensions on the surrogate key
(each fact row came from exactly one dimension row) but saves a second
shuffle of the fact.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.functions import first_known
from layerhouse.operators.joins import enrich, left_lookup
from layerhouse.operators.keys import numbered
from layerhouse.operators.ordering import Order
from layerhouse.operators.versions import current_versions
from layerhouse.plans.silver import Silver

DIM_CUSTOMER_COLUMNS = [
    "customer_key", "customer_id", "customer_number", "first_name", "last_name", "country",
    "marital_status", "gender", "birthdate", "create_date",
]
DIM_PRODUCT_COLUMNS = [
    "product_key", "product_id", "product_number", "product_name", "category_id", "category",
    "subcategory", "maintenance", "cost", "product_line", "start_date",
]
FACT_COLUMNS = [
    "order_number", "product_key", "customer_key", "order_date", "ship_date", "due_date",
    "sales_amount", "quantity", "price",
]


@dataclass(frozen=True)
class Dimension:
    """A dimension and its row count, if known from numbering."""

    df: DataFrame
    rows: int | None


def customer_rows(silver: Silver) -> DataFrame:
    """Customers with ERP birth date, gender and country; repeated ERP ids multiply rows."""
    demo = silver.demographics.select(F.col("cid").alias("demo_cid"), "bdate", "gen")
    loc = silver.locations.select(F.col("cid").alias("loc_cid"), "cntry")
    c = silver.customers
    c = enrich(c, demo, ("cst_key", "demo_cid"), ["bdate", "gen"])
    c = enrich(c, loc, ("cst_key", "loc_cid"), ["cntry"])
    return c.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        first_known("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(silver: Silver, **key_options) -> Dimension:
    """The customer dimension, keyed 1..n by customer id, then every other column."""
    df, rows = numbered(customer_rows(silver), ["customer_id"], "customer_key", **key_options)
    return Dimension(df, rows)


def product_rows(silver: Silver, current_only: bool = True) -> DataFrame:
    """Product versions (open ones only by default) with their category attributes."""
    p = silver.products
    if current_only:
        p = current_versions(p, "prd_end_dt")
    cat = silver.categories.select(F.col("id").alias("cat_key"), "cat", "subcat", "maintenance")
    p = enrich(p, cat, ("cat_id", "cat_key"), ["cat", "subcat", "maintenance"])
    cols = [
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    ]
    if not current_only:
        cols += [F.col("prd_end_dt").alias("end_date"), F.col("prd_end_dt").isNull().alias("is_current")]
    return p.select(*cols)


PRODUCT_KEY_ORDER = [Order("start_date"), Order("product_number"), Order("product_id")]


def dim_products(silver: Silver, **key_options) -> Dimension:
    """The product dimension over open versions, keyed by start date, number, id, then the rest."""
    df, rows = numbered(product_rows(silver), PRODUCT_KEY_ORDER, "product_key", **key_options)
    return Dimension(df, rows)


def dim_products_history(silver: Silver, **key_options) -> Dimension:
    """The product dimension over every version, with end date and a current flag."""
    df, rows = numbered(
        product_rows(silver, current_only=False), PRODUCT_KEY_ORDER, "product_key", **key_options
    )
    return Dimension(df, rows)


def unnumbered(silver: Silver) -> Gold:
    """Both dimensions with a key of 1 in every row, for reports that need only their attributes.

    Joins keep and multiply rows as with the numbered dimensions, and nothing is sorted or written.
    """
    one = F.lit(1).cast("long")
    return Gold(
        Dimension(customer_rows(silver).withColumn("customer_key", one), None),
        Dimension(product_rows(silver).withColumn("product_key", one), None),
        silver,
    )


@dataclass(frozen=True)
class Gold:
    dim_customers: Dimension
    dim_products: Dimension
    silver: Silver


def build_gold(silver: Silver, **key_options) -> Gold:
    """Both dimensions of one silver load, numbered concurrently (their jobs are independent)."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        customers = pool.submit(dim_customers, silver, **key_options)
        products = pool.submit(dim_products, silver, **key_options)
        return Gold(customers.result(), products.result(), silver)


def build_star(
    gold: Gold,
    customer_attrs: tuple[str, ...] = (),
    product_attrs: tuple[str, ...] = (),
    extra_sales_cols: tuple[str, ...] = (),
    **join_options,
) -> DataFrame:
    """Fact rows with both surrogate keys plus the requested dimension attributes.

    Each silver sales line is looked up in the product dimension by product
    number and in the customer dimension by customer id; every match yields a
    row, unmatched lines keep NULL keys and attributes.
    """
    s = gold.silver.sales.select(
        F.col("sls_ord_num").alias("order_number"),
        "sls_prd_key",
        "sls_cust_id",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("ship_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *extra_sales_cols,
    )
    dp, dc = gold.dim_products, gold.dim_customers
    s = left_lookup(
        s, dp.df, "sls_prd_key", "product_number", ["product_key", *product_attrs],
        **join_options,
    )
    s = left_lookup(
        s, dc.df, "sls_cust_id", "customer_id", ["customer_key", *customer_attrs],
        **join_options,
    )
    return s.select(*FACT_COLUMNS, *product_attrs, *customer_attrs, *extra_sales_cols)


def fact_sales(gold: Gold, **join_options) -> DataFrame:
    """The sales fact: one row per cleansed line and match, business keys swapped for surrogate keys."""
    return build_star(gold, **join_options).select(*FACT_COLUMNS)
