"""Reports over the gold star.

Every report reads the six bronze tables of a folder, builds silver and gold
from one load (reporting date ``as_of``) and aggregates the star. Aggregates
are plain ``groupBy`` so partial aggregation runs on the map side; a hot
customer or product adds at most one partial row per map task to a shuffle.
"""

from __future__ import annotations

import datetime as dt
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerhouse.operators.joins import left_lookup
from layerhouse.operators.keys import rank_values
from layerhouse.operators.ordering import Order
from layerhouse.operators.staging import computed_once
from layerhouse.plans.gold import FACT_COLUMNS, Gold, build_gold, build_star, unnumbered
from layerhouse.plans.silver import DEFAULT_AS_OF, DEFAULT_LOAD_TS, build_silver, cleanse_sales_columns
from layerhouse.sources.tables import BRONZE_SCHEMAS, CRM_SALES, read_bronze, read_table


def load_gold(
    spark: SparkSession,
    folder: str,
    as_of: dt.date = DEFAULT_AS_OF,
    load_ts: dt.datetime = DEFAULT_LOAD_TS,
    keyed: bool = True,
) -> Gold:
    """Silver and gold (as lazy DataFrames) from the bronze tables in ``folder``.

    Without ``keyed``, the dimensions are not numbered; see :func:`~layerhouse.plans.gold.unnumbered`.
    """
    silver = build_silver(read_bronze(spark, folder), as_of, load_ts)
    return build_gold(silver) if keyed else unnumbered(silver)


def star(
    spark: SparkSession,
    folder: str,
    customer_attrs: tuple[str, ...] = (),
    product_attrs: tuple[str, ...] = (),
    as_of: dt.date = DEFAULT_AS_OF,
    keyed: bool = True,
) -> DataFrame:
    """Fact rows with the requested customer and product attributes; pass ``keyed=False`` if no surrogate key is read."""
    return build_star(load_gold(spark, folder, as_of, keyed=keyed), customer_attrs, product_attrs)


def revenue_sum(c: str = "sales_amount") -> Column:
    """Sum of non-NULL values as BIGINT; NULL when there is none."""
    return F.sum(F.col(c).cast("long"))


def revenue_or_zero(c: str = "sales_amount") -> Column:
    """Sum of non-NULL values as BIGINT; 0 when there is none."""
    return F.coalesce(F.sum(F.col(c).cast("long")), F.lit(0).cast("long"))


def month_start(c: str) -> Column:
    return F.trunc(F.col(c), "month")


def revenue_by_country_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, lines and units by customer country and product category.

    NULL country (no location, no customer match) and NULL category (no
    category, no product match) are groups of their own; multiplied fact rows
    count each time.
    """
    s = star(spark, folder, customer_attrs=("country",), product_attrs=("category",), keyed=False)
    return s.groupBy("country", "category").agg(
        revenue_sum().alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        revenue_sum("quantity").alias("quantity"),
    )


def category_share_of_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per (category, subcategory) and its share of all revenue."""
    s = star(spark, folder, product_attrs=("category", "subcategory"), keyed=False)
    # One row per subcategory, read twice (rows and total): written once so the fact is read once.
    per = computed_once(s.groupBy("category", "subcategory").agg(revenue_or_zero().alias("revenue")))
    total = per.agg(F.sum("revenue")).scalar()
    return per.select(
        "category", "subcategory", "revenue",
        F.when(total == 0, F.lit(None)).otherwise(F.col("revenue") / total).cast("double").alias("share"),
    )


def customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension rows and distinct customers per country (NULL: no location row)."""
    dim = load_gold(spark, folder, keyed=False).dim_customers.df
    return dim.groupBy("country").agg(
        F.count(F.lit(1)).alias("customer_rows"), F.countDistinct("customer_id").alias("customers")
    )


#: Sales lines whose orders and buyers one task counts.
LINES_PER_TASK = 250_000


def monthly_sales_by_product_line(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, units, orders and buyers per product line.

    Every fact row is dealt to tasks twice, by its order (with the amounts)
    and by its customer. The number of tasks follows the number of sales
    lines, so the ids that one task must remember do not grow with the fact.
    """
    s = star(spark, folder, product_attrs=("product_line",)).where(F.col("order_date").isNotNull())
    order = F.struct("order_number", F.lit(None).cast("long").alias("customer_key"), "sales_amount", "quantity")
    none = F.lit(None).cast("int")
    buyer = F.struct(F.lit(None).cast("string").alias("order_number"), "customer_key", none.alias("sales_amount"), none.alias("quantity"))
    ids = s.select(month_start("order_date").alias("month"), "product_line", F.inline(F.array(order, buyer)))
    keys = ["month", "product_line", "order_number", "customer_key"]
    lines = read_table(spark, folder, CRM_SALES).count()
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(lines / LINES_PER_TASK))
    per_id = ids.repartition(tasks, *keys).groupBy(*keys).agg(revenue_sum().alias("revenue"), revenue_sum("quantity").alias("quantity"))
    return per_id.groupBy("month", "product_line").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("quantity").alias("quantity"),
        F.count("order_number").alias("orders"),
        F.count("customer_key").alias("customers"),
    )


def yearly_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly revenue per category and its share of that year's revenue."""
    s = star(spark, folder, product_attrs=("category",), keyed=False).where(F.col("order_date").isNotNull())
    per = s.groupBy(F.year("order_date").alias("year"), "category").agg(revenue_sum().alias("revenue"))
    # One row per (year, category): the per-year window is bounded by the category count.
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    return per.select(
        "year", "category", "revenue",
        F.when(F.col("revenue").isNull() | year_total.isNull() | (year_total == 0), F.lit(None))
        .otherwise(F.col("revenue") / year_total).cast("double").alias("share"),
    )


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Detail rows per (country, category), subtotals per country and a grand total."""
    s = star(spark, folder, customer_attrs=("country",), product_attrs=("category",), keyed=False)
    r = s.rollup("country", "category").agg(
        revenue_sum().alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.grouping_id().alias("__gid"),
    )
    level = F.when(F.col("__gid") == 0, "detail").when(F.col("__gid") == 1, "country").otherwise("total")
    return r.select(level.alias("level"), "country", "category", "revenue", "lines")


def top_products_by_category(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    """The ``top`` products by revenue within each category (ties by product key)."""
    s = star(spark, folder, product_attrs=("category", "product_name")).where(F.col("product_key").isNotNull())
    per = s.groupBy("product_key", "category", "product_name").agg(revenue_sum().alias("revenue"))
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc_nulls_last(), F.col("product_key").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("category", "rank", "product_key", "product_name", "revenue")


def top_customers_by_revenue(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The ``top`` customers by revenue (ties by customer key), with identity and order count."""
    s = star(spark, folder, customer_attrs=("customer_id", "first_name", "last_name", "country"))
    per = (
        s.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key", "customer_id", "first_name", "last_name", "country")
        .agg(revenue_sum().alias("revenue"), F.countDistinct("order_number").alias("orders"))
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("customer_key").asc()]
    # A distributed top-k (each partition keeps its best ``top``) leaves ``top`` rows to rank.
    best = per.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        "rank", "customer_key", "customer_id", "first_name", "last_name", "country", "revenue", "orders"
    )


def customer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, lines, revenue and first/last order date per customer, buyers or not."""
    gold = load_gold(spark, folder)
    fact = build_star(gold)
    per = (
        fact.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.countDistinct("order_number").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            revenue_or_zero().alias("revenue"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    dim = gold.dim_customers.df.select("customer_key", "customer_id")
    joined = dim.join(per, "customer_key", "left")
    return joined.select(
        "customer_key", "customer_id",
        F.coalesce("orders", F.lit(0).cast("long")).alias("orders"),
        F.coalesce("lines", F.lit(0).cast("long")).alias("lines"),
        F.coalesce("revenue", F.lit(0).cast("long")).alias("revenue"),
        "first_order_date", "last_order_date",
    )


AGE_BANDS = [(25, "under 25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]
OLDEST_BAND = "65 and over"


def completed_years(born: Column, as_of: dt.date) -> Column:
    """Whole years from ``born`` to ``as_of`` (a birthday on ``as_of`` counts)."""
    ref = F.lit(as_of)
    not_yet = (F.month(ref) < F.month(born)) | (
        (F.month(ref) == F.month(born)) & (F.dayofmonth(ref) < F.dayofmonth(born))
    )
    return F.year(ref) - F.year(born) - F.when(not_yet, 1).otherwise(0)


def age_band(born: Column, as_of: dt.date) -> Column:
    age = completed_years(born, as_of)
    out = None
    for upper, label in AGE_BANDS:
        out = F.when(age < upper, label) if out is None else out.when(age < upper, label)
    return out.otherwise(OLDEST_BAND)


def sales_by_age_band(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Revenue, lines and buyers by customer age band at ``as_of``."""
    s = star(spark, folder, customer_attrs=("birthdate",), as_of=as_of)
    band = F.when(F.col("birthdate").isNull() | F.col("customer_key").isNull(), "unknown").otherwise(
        age_band(F.col("birthdate"), as_of)
    )
    return s.groupBy(band.alias("age_band")).agg(
        revenue_sum().alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("customer_key").alias("customers"),
    )


def sales_by_gender_marital(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, lines and buyers by customer gender and marital status."""
    s = star(spark, folder, customer_attrs=("gender", "marital_status"))
    return s.groupBy("gender", "marital_status").agg(
        revenue_sum().alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("customer_key").alias("customers"),
    )


def order_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean days to ship and to due date, and lines shipped after their due date."""
    s = star(spark, folder, keyed=False).where(F.col("order_date").isNotNull())
    late = F.col("ship_date") > F.col("due_date")
    return s.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(F.datediff("ship_date", "order_date")).alias("avg_ship_days"),
        F.avg(F.datediff("due_date", "order_date")).alias("avg_due_days"),
        F.count(F.when(late, 1)).alias("late_lines"),
    )


def order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order: lines, units, revenue, order date and customer."""
    s = star(spark, folder)
    return s.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("lines"),
        revenue_sum("quantity").alias("quantity"),
        revenue_sum().alias("revenue"),
        F.min("order_date").alias("order_date"),
        F.min("customer_key").alias("customer_key"),
    )


def running_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue and its running total from the first month of sales."""
    s = star(spark, folder, keyed=False).where(F.col("order_date").isNotNull())
    per = s.groupBy(month_start("order_date").alias("month")).agg(revenue_or_zero().alias("revenue"))
    # One row per calendar month: the ordered window is bounded by the months of history.
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.select("month", "revenue", F.sum("revenue").over(w).cast("long").alias("running_revenue"))


def product_yoy_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly revenue per product against the previous year and the product's average year."""
    s = star(spark, folder, product_attrs=("product_name",)).where(
        F.col("product_key").isNotNull() & F.col("order_date").isNotNull()
    )
    per = s.groupBy("product_key", F.year("order_date").alias("year"), "product_name").agg(
        revenue_or_zero().alias("revenue")
    )
    # Windows per product run over its years only.
    by_product = Window.partitionBy("product_key")
    by_year = by_product.orderBy("year")
    prev_year = F.lag("year").over(by_year)
    prev_rev = F.when(prev_year == F.col("year") - 1, F.lag("revenue").over(by_year))
    return per.select(
        "product_key", "year", "product_name", "revenue",
        F.avg("revenue").over(by_product).alias("avg_revenue"),
        prev_rev.alias("prev_revenue"),
    ).withColumn("change", F.col("revenue") - F.col("prev_revenue"))


def _buyer_months(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder).where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    return s.select("customer_key", month_start("order_date").alias("month")).distinct()


def new_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose first purchase falls in each month."""
    firsts = _buyer_months(spark, folder).groupBy("customer_key").agg(F.min("month").alias("month"))
    return firsts.groupBy("month").agg(F.count(F.lit(1)).alias("new_customers"))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Active customers of each first-purchase cohort in each later month."""
    bm = _buyer_months(spark, folder)
    cohort = F.min("month").over(Window.partitionBy("customer_key"))
    bm = bm.withColumn("cohort_month", cohort)
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    grid = bm.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    # Every cohort member is active in its cohort month, so month 0 holds the cohort size.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return grid.withColumn("cohort_size", size)


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, the share of buying customers with two or more orders."""
    s = star(spark, folder).where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    per = s.groupBy(F.year("order_date").alias("year"), "customer_key").agg(
        F.countDistinct("order_number").alias("n")
    )
    out = per.groupBy("year").agg(
        F.count(F.lit(1)).alias("customers"), F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_customers")
    )
    return out.withColumn("rate", (F.col("repeat_customers") / F.col("customers")).cast("double"))


def product_margin_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, cost of goods (quantity x current cost) and margin per category."""
    s = star(spark, folder, product_attrs=("category", "cost"), keyed=False)
    cogs = F.col("quantity").cast("long") * F.col("cost").cast("long")
    out = s.groupBy("category").agg(
        revenue_or_zero().alias("revenue"),
        F.coalesce(F.sum(cogs), F.lit(0).cast("long")).alias("cost_total"),
    )
    return out.withColumn("margin", F.col("revenue") - F.col("cost_total"))


def late_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact line shipped after its due date, with the days late."""
    s = star(spark, folder).where(F.col("ship_date") > F.col("due_date"))
    return s.select(
        "order_number", "product_key", "customer_key", "order_date", "ship_date", "due_date",
        F.datediff("ship_date", "due_date").alias("days_late"),
    )


def days_between_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct order dates per customer with the mean and longest gap between them."""
    s = star(spark, folder).where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    dates = s.select("customer_key", "order_date").distinct()
    # Distinct dates per customer are bounded by the calendar, so the per-customer window stays small.
    gap = F.datediff(F.col("order_date"), F.lag("order_date").over(Window.partitionBy("customer_key").orderBy("order_date")))
    per = dates.withColumn("gap", gap).groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("order_dates"),
        F.min("order_date").alias("first"),
        F.max("order_date").alias("last"),
        F.max("gap").alias("max_gap_days"),
    )
    return per.select(
        "customer_key", "order_dates",
        F.when(F.col("order_dates") >= 2, F.datediff("last", "first") / (F.col("order_dates") - 1))
        .cast("double").alias("avg_gap_days"),
        F.col("max_gap_days").cast("int").alias("max_gap_days"),
    )




def score_by_rank(df: DataFrame, metric: str, ranks: DataFrame, name: str, scored: int, buckets: int = 5) -> DataFrame:
    """Add ``name`` = 1 + floor(buckets * (w - 1) / scored), with ``w`` looked up by ``metric`` in ``ranks``."""
    joined = left_lookup(df, ranks, metric, metric, ["__w"])
    score = (F.lit(1) + F.floor(F.lit(buckets) * (F.col("__w") - 1) / F.lit(scored))).cast("int")
    return joined.withColumn(name, score).drop("__w")


def worst_first_ranks(df: DataFrame, metric: str, worst_first: Order) -> DataFrame:
    """Per distinct ``metric`` value, ``__w`` = 1 + rows strictly worse (SQL ``rank()`` worst first).

    Computed without a single-partition window
    (:func:`~layerhouse.operators.keys.rank_values`).
    """
    return rank_values(df.select(metric), [worst_first], "__w")[0]


def customer_rfm_scores(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per buying customer, each scored 1 to 5 by rank."""
    s = star(spark, folder, as_of=as_of).where(F.col("customer_key").isNotNull())
    per = (
        s.groupBy("customer_key")
        .agg(
            F.max("order_date").alias("last_order"),
            F.countDistinct("order_number").alias("frequency"),
            revenue_or_zero().alias("monetary"),
        )
        .where(F.col("last_order").isNotNull())
        .select(
            "customer_key",
            F.datediff(F.lit(as_of), F.col("last_order")).alias("recency_days"),
            "frequency",
            "monetary",
        )
    )
    # One row per customer, read by the count, three rankings and their lookups: computed once.
    per = computed_once(per)
    scored = per.count()
    if scored == 0:
        return per.select(*per.columns, *[F.lit(None).cast("int").alias(c) for c in ("r_score", "f_score", "m_score")])
    metrics = {
        "r_score": ("recency_days", Order("recency_days", descending=True)),
        "f_score": ("frequency", Order("frequency")),
        "m_score": ("monetary", Order("monetary")),
    }
    # The three rankings are independent jobs: run them concurrently.
    with ThreadPoolExecutor(max_workers=len(metrics)) as pool:
        ranks = {n: pool.submit(worst_first_ranks, per, m, o) for n, (m, o) in metrics.items()}
        ranks = {n: f.result() for n, f in ranks.items()}
    out = per
    for name, (metric, _) in metrics.items():
        out = score_by_rank(out, metric, ranks[name], name, scored)
    return out.select("customer_key", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def approx_customers_by_month(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Lines per month (exact) and distinct buyers per month from a HyperLogLog++ sketch."""
    s = star(spark, folder).where(F.col("order_date").isNotNull())
    return s.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_key", rsd).cast("double").alias("est_customers"),
    )


def approx_amount_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of line amounts per category from a quantile sketch.

    ``percentile_approx`` keeps a mergeable sketch per group on the map side;
    its rank error is at most ``1 / accuracy`` of the group's count.
    """
    s = star(spark, folder, product_attrs=("category",), keyed=False).where(F.col("sales_amount").isNotNull())
    q = s.groupBy("category").agg(
        F.count(F.lit(1)).alias("amounts"),
        F.percentile_approx("sales_amount", [0.5, 0.9, 0.99], accuracy).alias("__q"),
    )
    return q.select(
        "category", "amounts",
        F.col("__q")[0].cast("int").alias("p50"),
        F.col("__q")[1].cast("int").alias("p90"),
        F.col("__q")[2].cast("int").alias("p99"),
    )


def approx_top_products(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of the fact lines that have a product.

    Line counts per product are combined on the map side and written once;
    the total is a scalar subquery over them, so the fact is read once and
    no row passes through the driver.
    """
    s = star(spark, folder).where(F.col("product_key").isNotNull())
    # One row per product, read twice (rows and total): written once so the fact is read once.
    per = computed_once(s.groupBy("product_key").agg(F.count(F.lit(1)).alias("n")))
    total = per.agg(F.sum("n")).scalar()
    return per.where(F.col("n") >= F.lit(min_share) * total).select(
        "product_key", F.col("n").cast("double").alias("est_lines")
    )


def stratified_sales_sample(
    spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A repeatable Bernoulli sample of fact lines, drawn independently within every country.

    Each sales line gets a draw hashed from its file, its row in that file and
    the seed, so the draw does not depend on how files are split; a fact row
    keeps the line's draw mixed with its two surrogate keys, so every fact row,
    copies and multiplied rows included, is kept or dropped on its own.
    """
    gold = load_gold(spark, folder)
    line = F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(seed)).alias("__u")
    sales = read_table(spark, folder, CRM_SALES).select("*", line).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in BRONZE_SCHEMAS[CRM_SALES].fields], "__u")
    gold = replace(gold, silver=replace(gold.silver, sales=sales.select(*cleanse_sales_columns(), "__u")))
    s = build_star(gold, customer_attrs=("country",), extra_sales_cols=("__u",))
    mixed = F.xxhash64(F.col("__u"), F.col("product_key"), F.col("customer_key"), F.lit(seed))
    draw = F.pmod(mixed, F.lit(1 << 30)) / F.lit(float(1 << 30))
    return s.where(draw < fraction).select("country", *FACT_COLUMNS)


def pairs_in_groups(items: DataFrame, group: str, item: str, least: int = 2, block_items: int = 1000) -> DataFrame:
    """Pairs of different ``item`` values that share at least ``least`` groups: a, b (a < b) and groups.

    Items in fewer groups than that are left out first. A group of more than
    ``block_items`` items is dealt into blocks of about that size and paired
    block by block, so no task builds all pairs of a large group. NULL is a
    group of its own; NULL items pair with nothing.
    """
    found = items.where(F.col(item).isNotNull()).select(F.struct(group).alias("g"), F.col(item).alias("item")).distinct()
    found = computed_once(found, purpose="items")
    shared = found.groupBy("item").count().where(F.col("count") >= least).select("item")
    found = found.join(shared, "item", "left_semi")
    large = found.groupBy("g").count().where(F.col("count") > block_items).select("g", F.ceil(F.col("count") / block_items).alias("n"))
    blocks = found.join(large, "g", "left").groupBy(
        "g", F.coalesce(F.pmod(F.xxhash64("item"), F.col("n")), F.lit(0)).alias("block"), F.col("n").isNotNull().alias("cut")
    ).agg(F.collect_list("item").alias("items"))
    within = blocks.select("items", F.explode("items").alias("a")).select("a", F.explode("items").alias("b"))
    one, two = (blocks.where("cut").select("g", F.col("block").alias(f"block{i}"), F.col("items").alias(f"items{i}")) for i in (1, 2))
    across = one.join(two, "g").where("block1 < block2").repartition("g", "block1", "block2").select(
        "items2", F.explode("items1").alias("a")).select("a", F.explode("items2").alias("b"))
    across = across.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    pairs = within.where("a < b").unionByName(across)
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("groups")).where(F.col("groups") >= least)


def product_pairs_in_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that at least two orders contain together, with how many do."""
    pairs = pairs_in_groups(star(spark, folder), "order_number", "product_key")
    return pairs.select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), F.col("groups").alias("orders"))


def _uncovered(spans: DataFrame, *keys: str) -> DataFrame:
    """Cut spans [start, stop) of each key to what no earlier one covers: (keys, start, since, stop), with the rest from ``since`` on.

    ``spans`` has one row per key and start, so a window holds at most one row per calendar day.
    """
    before = Window.partitionBy(*keys).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    return spans.withColumn("since", F.greatest("start", F.max("stop").over(before))).where("stop > since").select(*keys, "start", "since", "stop")


def open_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: orders and lines placed but not yet shipped, their amount, and how many days the oldest has waited.

    A line waits from its order date to the day before its ship date; lines
    without either date never wait. Lines are not expanded into days: each
    adds a change on two days, and running totals over the calendar give the rest.
    """
    sales = build_silver(read_bronze(spark, folder)).sales
    waits = computed_once(
        sales.where("sls_ship_dt > sls_order_dt").groupBy(
            F.col("sls_ord_num").alias("number"), F.col("sls_order_dt").alias("start"), F.col("sls_ship_dt").alias("stop")
        ).agg(F.count(F.lit(1)).alias("lines"), revenue_or_zero("sls_sales").alias("amount")), purpose="waits")
    none = F.lit(0).cast("long")

    def changes(spans: DataFrame, start: str, orders: Column, lines: Column, amount: Column) -> DataFrame:
        both = [F.struct(F.col(day).alias("day"), (orders * sign).alias("orders"), (lines * sign).alias("lines"), (amount * sign).alias("amount"))
                for day, sign in ((start, 1), ("stop", -1))]
        return spans.select(F.explode(F.array(*both)).alias("c")).select("c.*", F.lit(None).cast("date").alias("oldest"))

    by_order = waits.where("number is not null").groupBy("number", "start").agg(F.max("stop").alias("stop"))
    by_day = waits.groupBy("start").agg(F.max("stop").alias("stop"))
    days = _uncovered(by_day).select(
        F.explode(F.sequence("since", F.date_sub("stop", 1))).alias("day"), none.alias("orders"), none.alias("lines"), none.alias("amount"),
        F.col("start").alias("oldest"))
    calendar = changes(_uncovered(by_order, "number"), "since", F.lit(1).cast("long"), none, none).union(
        changes(waits, "start", none, F.col("lines"), F.col("amount"))).union(days).groupBy("day").agg(
        *(F.sum(c).alias(c) for c in ("orders", "lines", "amount")), F.max("oldest").alias("oldest"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.select("day", *(F.sum(c).over(so_far).alias(c) for c in ("orders", "lines", "amount")), "oldest").where(
        "oldest is not null").select("day", "orders", "lines", "amount", F.datediff("day", "oldest").alias("oldest_days"))
