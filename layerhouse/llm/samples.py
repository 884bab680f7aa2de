"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """One document in three is never trained on: those whose CRC-32 of the id as text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(text, label, draw) of at most ``rows`` labelled documents that are not held out.

    Documents are drawn by a hash of their id, so the sample is the same at
    every run; ``draw`` is that hash. Labels other than 0 and 1 are left out.
    Only the drawn ids, at most ``rows`` of them, are sent to the tasks.
    """
    drawn = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))
    ).groupBy("doc_id").agg(F.max("label").alias("label")).withColumn("draw", F.xxhash64("doc_id")).orderBy("draw").limit(rows)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("text is not null").join(
        F.broadcast(drawn), "doc_id").select("text", "label", "draw")


def fitted_by_shard(sample: DataFrame, shards: int, fit: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], column: str) -> list[bytes]:
    """Run ``fit`` over (text, label) of each of ``shards`` parts of a sample and return their results.

    ``fit`` yields one row with a binary ``column`` of a fixed size, so the
    driver gets at most ``shards`` of them, however the sample is partitioned.
    """
    def run(shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(fit(iter(shard.select(["text", "label"]).to_batches())))

    parts = sample.withColumn("shard", F.pmod(F.shiftright("draw", 1), F.lit(shards)))
    return [r[0] for r in parts.groupBy("shard").applyInArrow(run, f"{column} binary").collect()]
