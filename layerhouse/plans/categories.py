"""Suggested categories for products that match no ERP category.

A naive Bayes model over the words of the product's name, the magnitude of
its cost and its product line. Its counts are plain aggregates. A product's
own versions are subtracted from them before it is scored, so suggestions for
products with a known category show how far the others can be trusted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.plans.gold import dim_products
from layerhouse.plans.silver import build_silver
from layerhouse.sources.tables import read_bronze

SMOOTHING = 0.1


def suggested_categories(products: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """The likeliest category of each product (product_key, category, suggested_category).

    ``products`` has product_key (unique), product_number, category,
    product_name, cost, product_line and start_date. Only categories of other
    product numbers are suggested, NULL if there are none; NULL numbers count
    as one number. Ties go to the category that sorts first. Every product
    is scored against every category, of which an assortment has few.
    """
    words = F.filter(F.split(F.lower(F.coalesce("product_name", F.lit(""))), r"[^\p{L}]+"), lambda w: w != "")
    traits = F.concat(
        F.transform(words, lambda w: F.concat(F.lit("word "), w)),
        F.array(F.lit("any"), F.concat(F.lit("cost "), F.coalesce(F.floor(F.log2(F.greatest("cost", F.lit(0)) + 1)).cast("string"), F.lit("?"))),
                F.concat(F.lit("line "), F.coalesce("product_line", F.lit("?")))))
    number = F.coalesce(F.concat(F.lit("="), "product_number"), F.lit("")).alias("number")
    seen = products.select("product_key", number, "category", F.explode(F.array_distinct(traits)).alias("trait"))
    own = seen.where("category is not null").groupBy("number", "trait", "category").agg(F.count(F.lit(1)).alias("own"))
    totals = own.groupBy("trait", "category").agg(F.sum("own").alias("n"))
    others = seen.drop("category").join(totals, "trait").join(own, ["number", "trait", "category"], "left").withColumn(
        "n", F.col("n") - F.coalesce("own", F.lit(0)))
    # Whole millionths, so that the order of summation cannot change a suggestion.
    weight = F.round(F.log(F.col("n") / smoothing + 1) * 1e6).cast("long")
    scored = others.groupBy("product_key", "category").agg(
        F.max(F.when(F.col("trait") == "any", F.col("n"))).alias("rows"), F.sum(F.when(F.col("trait") != "any", weight)).alias("evidence")
    ).where("rows > 0").join(seen.groupBy("product_key").agg((F.count(F.lit(1)) - 1).alias("traits")), "product_key")
    score = F.coalesce("evidence", F.lit(0)) + F.round(
        1e6 * (F.log("rows") - F.col("traits") * F.log(F.col("rows") + 2 * smoothing))).cast("long")
    best = scored.groupBy("product_key").agg(F.min(F.struct((-score).alias("loss"), "category")).alias("best"))
    return products.select("product_key", "category").join(
        best.select("product_key", F.col("best.category").alias("suggested_category")), "product_key", "left")


def suggest_product_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a category for every product of the dimension, known ones included."""
    return suggested_categories(dim_products(build_silver(read_bronze(spark, folder))).df)
