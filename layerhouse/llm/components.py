"""Connected components of undirected links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from layerhouse.operators.staging import staging_folder


def linked_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns a, b) with the smallest node it can reach.

    Returns (node, component). Each round hangs every node's neighbours on
    the node's smallest neighbour: first the larger neighbours, then the
    smaller ones, until only stars are left. Neighbourhoods are reduced to a
    minimum before the shuffle and never gathered, so a node may hold any
    share of the links. Every round is written out, so a lost executor
    repeats one round at most.
    """
    spark = links.sparkSession
    folder = staging_folder(spark, "links")
    edges, seen = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), None
    for turn in range(10**6):
        if turn:
            both = edges.union(edges.select("b", "a"))
            least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
            edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
            least = edges.groupBy("a").agg(F.min("b").alias("least"))
            edges = edges.join(least, "a").select(
                F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")
            ).select("e.*").where("a != b").distinct()
        state = Observation()
        mark = F.xxhash64("a", "b")
        edges.observe(state, F.count(F.lit(1)).alias("n"), F.sum(mark.cast("decimal(38,0)")).alias("sum")).write.parquet(f"{folder}/{turn}")
        edges = spark.read.schema("a long, b long").parquet(f"{folder}/{turn}")
        if (state.get["n"], state.get["sum"]) == seen:
            break
        seen = (state.get["n"], state.get["sum"])
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
