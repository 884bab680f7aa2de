"""Data-quality checks over bronze and silver.

These jobs explain what the cleansing and modelling rules do to the data:
conflicting or shared keys, lines that lose their dimension, rows changed by
repairs, broken version histories, unmatched ERP ids, row reconciliation
between layers and a column profile. All are aggregations or lookups over
whole tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerhouse.operators.graph import min_label_components
from layerhouse.operators.joins import flag_matches, left_lookup
from layerhouse.plans.gold import build_star
from layerhouse.plans.reports import load_gold
from layerhouse.plans.silver import SALES_VALUE_COLUMNS, build_silver, cleanse_sales_columns
from layerhouse.sources.tables import BRONZE_TABLES, CRM_CUST_INFO, read_bronze, read_typed


def _silver(spark: SparkSession, folder: str):
    return build_silver(read_bronze(spark, folder))


def gender_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose known CRM gender disagrees with a known ERP gender."""
    silver = _silver(spark, folder)
    demo = silver.demographics.select(F.col("cid").alias("__cid"), F.col("gen"))
    pairs = silver.customers.select("cst_id", "cst_key", "cst_gndr").join(
        demo, F.col("cst_key") == F.col("__cid"), "inner"
    )
    conflict = (F.col("cst_gndr") != "n/a") & (F.col("gen") != "n/a") & (F.col("cst_gndr") != F.col("gen"))
    return (
        pairs.where(conflict)
        .select("cst_id", F.col("cst_gndr").alias("crm_gender"), F.col("gen").alias("erp_gender"))
        .dropDuplicates()
    )


def customer_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """CRM ids carrying several customer keys, and keys shared by several ids."""
    raw = read_typed(spark, folder, CRM_CUST_INFO).where(
        F.col("cst_id").isNotNull() & F.col("cst_key").isNotNull()
    ).select("cst_id", "cst_key").dropDuplicates()
    by_id = raw.groupBy("cst_id").agg(F.count(F.lit(1)).alias("others")).where(F.col("others") > 1)
    by_key = raw.groupBy("cst_key").agg(F.count(F.lit(1)).alias("others")).where(F.col("others") > 1)
    return by_id.select(F.lit("id").alias("side"), F.col("cst_id").cast("string").alias("value"), "others").unionByName(
        by_key.select(F.lit("key").alias("side"), F.col("cst_key").alias("value"), "others")
    )


def customer_key_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of CRM ids linked (directly or through chains) by shared keys."""
    raw = read_typed(spark, folder, CRM_CUST_INFO).select("cst_id", "cst_key")
    ids = raw.where(F.col("cst_id").isNotNull()).select("cst_id").distinct()
    comp = min_label_components(raw, "cst_id", "cst_key")
    labelled = left_lookup(ids, comp.withColumnRenamed("cst_id", "__id"), "cst_id", "__id", ["component"])
    labelled = labelled.select("cst_id", F.coalesce("component", "cst_id").alias("cluster_id"))
    edges = raw.where(F.col("cst_id").isNotNull() & F.col("cst_key").isNotNull()).dropDuplicates()
    keys = left_lookup(edges, labelled.withColumnRenamed("cst_id", "__id"), "cst_id", "__id", ["cluster_id"])
    key_counts = keys.groupBy("cluster_id").agg(F.countDistinct("cst_key").alias("keys_in_cluster"))
    id_counts = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("ids_in_cluster"))
    sizes = id_counts.join(key_counts, "cluster_id", "left")
    out = left_lookup(
        labelled, sizes.withColumnRenamed("cluster_id", "__c"), "cluster_id", "__c",
        ["ids_in_cluster", "keys_in_cluster"],
    )
    return out.select(
        "cst_id", "cluster_id", "ids_in_cluster",
        F.coalesce("keys_in_cluster", F.lit(0).cast("long")).alias("keys_in_cluster"),
    )


def orphan_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed sales lines whose product or customer is missing from the gold dimensions."""
    gold = load_gold(spark, folder, keyed=False)
    s = gold.silver.sales.select("sls_ord_num", "sls_prd_key", "sls_cust_id")
    s = flag_matches(s, gold.dim_products.df, "sls_prd_key", "product_number", "__p")
    s = flag_matches(s, gold.dim_customers.df, "sls_cust_id", "customer_id", "__c")
    reason = (
        F.when(~F.col("__p") & ~F.col("__c"), "both").when(~F.col("__p"), "product").when(~F.col("__c"), "customer")
    )
    return s.select("sls_ord_num", "sls_prd_key", "sls_cust_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def duplicate_erp_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Customers matched by more than one ERP demographic or location row."""
    silver = _silver(spark, folder)
    demo = silver.demographics.groupBy(F.col("cid").alias("__d")).agg(F.count(F.lit(1)).alias("demographic_rows"))
    loc = silver.locations.groupBy(F.col("cid").alias("__l")).agg(F.count(F.lit(1)).alias("location_rows"))
    c = silver.customers.select("cst_id", "cst_key")
    c = left_lookup(c, demo, "cst_key", "__d", ["demographic_rows"])
    c = left_lookup(c, loc, "cst_key", "__l", ["location_rows"])
    d = F.coalesce("demographic_rows", F.lit(0).cast("long"))
    lo = F.coalesce("location_rows", F.lit(0).cast("long"))
    return c.select(
        "cst_id", "cst_key", d.alias("demographic_rows"), lo.alias("location_rows"),
        (F.greatest(d, F.lit(1)) * F.greatest(lo, F.lit(1))).cast("long").alias("dim_rows"),
    ).where((F.col("demographic_rows") > 1) | (F.col("location_rows") > 1))


def sales_repair_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many sales lines each cleansing rule changed or nulled, per column (ten fixed rows)."""
    raw = read_bronze(spark, folder).sales
    cleaned = dict(zip(SALES_VALUE_COLUMNS, cleanse_sales_columns()))
    checks: list[tuple[str, str, Column]] = []
    for col in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"):
        checks.append((col, "null_input", F.col(col).isNull()))
        checks.append((col, "invalid_to_null", F.col(col).isNotNull() & F.col(f"__{col}").isNull()))
    for col in ("sls_sales", "sls_price"):
        checks.append((col, "changed", ~F.col(col).eqNullSafe(F.col(f"__{col}"))))
        checks.append((col, "null_output", F.col(f"__{col}").isNull()))
    wide = raw.select("*", *[cleaned[c].alias(f"__{c}") for c in
                             ("sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_price")])
    counts = wide.agg(*[F.count(F.when(cond, 1)).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)])
    stacked = ", ".join(f"'{c}', '{issue}', c{i}" for i, (c, issue, _) in enumerate(checks))
    return counts.selectExpr(f"stack({len(checks)}, {stacked}) AS (column_name, issue, rows)")


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per order year, why gold revenue differs from the extract's amounts: repairs, repeated products and repeated customers.

    ``gold_revenue`` is read from the fact itself, so a year in which the
    parts do not add up to it shows a fault. ``copied_revenue`` is the amount
    of lines that are exact copies of another; it is part of the others.
    """
    gold = load_gold(spark, folder, keyed=False)
    raw = read_bronze(spark, folder).sales

    def long(c: Column) -> Column:
        return F.coalesce(c.cast("long"), F.lit(0).cast("long"))

    lines = raw.groupBy(*SALES_VALUE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    cleaned = dict(zip(SALES_VALUE_COLUMNS, cleanse_sales_columns()))
    lines = lines.select(
        F.year(cleaned["sls_order_dt"]).alias("year"), "sls_prd_key", "sls_cust_id", "copies",
        long(F.col("sls_sales")).alias("raw"), long(cleaned["sls_sales"]).alias("amount"))
    for dim, key, own, n in ((gold.dim_products.df, "sls_prd_key", "product_number", "products"), (gold.dim_customers.df, "sls_cust_id", "customer_id", "customers")):
        lines = left_lookup(lines, dim.groupBy(own).agg(F.count(F.lit(1)).alias(n)), key, own, [n]).fillna(1, [n])
    copies, amount, products = F.col("copies"), F.col("amount"), F.col("products")
    parts = {
        "raw_revenue": copies * F.col("raw"),
        "repaired": copies * (amount - F.col("raw")),
        "product_repeats": copies * amount * (products - 1),
        "customer_repeats": copies * amount * products * (F.col("customers") - 1),
        "gold_revenue": F.lit(0).cast("long"),
        "copied_revenue": amount * (copies - 1),
    }
    fact = build_star(gold).select(F.year("order_date").alias("year"), *(
        (long(F.col("sales_amount")) if name == "gold_revenue" else F.lit(0).cast("long")).alias(name) for name in parts))
    return lines.select("year", *(value.alias(name) for name, value in parts.items())).union(fact).groupBy("year").agg(
        *(F.sum(name).alias(name) for name in parts))


def product_version_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Products with several open versions, missing start dates or end dates before start."""
    p = _silver(spark, folder).products.where(F.col("prd_key").isNotNull())
    out = p.groupBy("prd_key").agg(
        F.count(F.lit(1)).alias("versions"),
        F.countDistinct("cat_id").alias("prefixes"),
        F.count(F.when(F.col("prd_end_dt").isNull(), 1)).alias("open_versions"),
        F.count(F.when(F.col("prd_start_dt").isNull(), 1)).alias("null_starts"),
        F.count(F.when(F.col("prd_end_dt") < F.col("prd_start_dt"), 1)).alias("inverted"),
    )
    return out.where((F.col("open_versions") > 1) | (F.col("null_starts") > 0) | (F.col("inverted") > 0))


def unmatched_erp_ids(spark: SparkSession, folder: str) -> DataFrame:
    """ERP demographic and location ids that match no CRM customer key after cleansing."""
    silver = _silver(spark, folder)
    keys = silver.customers.select("cst_key")
    parts = []
    for source, df in (("demographics", silver.demographics), ("locations", silver.locations)):
        flagged = flag_matches(df.select("cid"), keys, "cid", "cst_key", "__m")
        parts.append(
            flagged.where(~F.col("__m")).groupBy("cid").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(source).alias("source"), "cid", "rows")
        )
    return parts[0].unionByName(parts[1])


def layer_row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze versus silver row counts per table, with every dropped row explained."""
    bronze = read_bronze(spark, folder).by_name()
    silver = build_silver(read_bronze(spark, folder)).by_name()
    rows = []
    for name in BRONZE_TABLES:
        b = bronze[name]
        null_key = F.count(F.when(F.col("cst_id").isNull(), 1)) if name == CRM_CUST_INFO else F.lit(0).cast("long")
        silver_rows = silver[name].agg(F.count(F.lit(1))).scalar()
        stats = b.agg(
            F.count(F.lit(1)).alias("bronze_rows"),
            null_key.alias("dropped_null_key"),
            F.count_distinct(F.struct(*b.columns)).alias("distinct_bronze_rows"),
        )
        rows.append(
            stats.select(
                F.lit(name).alias("table_name"), "bronze_rows", silver_rows.alias("silver_rows"),
                "dropped_null_key",
                (F.col("bronze_rows") - silver_rows - F.col("dropped_null_key")).alias("dropped_older"),
                "distinct_bronze_rows",
            )
        )
    return reduce(DataFrame.unionByName, rows)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, exact distinct values, blanks and string lengths of every bronze column.

    Columns are unpivoted into (column, value) pairs and counted per value
    first: that aggregate combines on the map side, so a value repeated in a
    third of the rows adds one partial row per map task, and every column's
    exact distinct count comes from one more aggregation instead of one
    distinct aggregate per column.
    """
    bronze = read_bronze(spark, folder).by_name()
    parts = []
    for name in BRONZE_TABLES:
        df = bronze[name]
        fields = df.schema.fields
        pairs = F.explode(F.array(*[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(isinstance(f.dataType, T.StringType)).alias("is_string"),
                F.col(f.name).cast("string").alias("value"),
            )
            for f in fields
        ])).alias("p")
        per_value = df.select(pairs).select("p.*").groupBy("column_name", "is_string", "value").agg(
            F.count(F.lit(1)).alias("n")
        )
        total = df.agg(F.count(F.lit(1))).scalar()
        prof = per_value.groupBy("column_name", "is_string").agg(
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
            F.count("value").alias("distinct_values"),
            F.sum(F.when(F.trim(F.col("value")) == "", F.col("n")).otherwise(0)).alias("blanks"),
            F.min(F.length("value")).alias("min_length"),
            F.max(F.length("value")).alias("max_length"),
        )
        listed = df.sparkSession.createDataFrame(
            [(f.name, isinstance(f.dataType, T.StringType)) for f in fields], "column_name string, is_string boolean")
        prof = listed.join(prof.drop("is_string"), "column_name", "left").fillna(0, ["nulls", "distinct_values", "blanks"])
        s = F.col("is_string")
        parts.append(prof.select(
            F.lit(name).alias("table_name"), "column_name", total.alias("rows"),
            F.col("nulls").cast("long").alias("nulls"),
            F.col("distinct_values").cast("long").alias("distinct_values"),
            F.when(s, F.col("blanks").cast("long")).alias("blanks"),
            F.when(s, F.col("min_length")).cast("int").alias("min_length"),
            F.when(s, F.col("max_length")).cast("int").alias("max_length"),
        ))
    return reduce(DataFrame.unionByName, parts)
