"""Order status while the change log streams in, with a report of every cancellation.

The state is one row per order line key: how many lines it has now, their
amount, and the message that took its last line away. An order's status is an
aggregate over its keys, so no task holds a whole order. Within a micro-batch,
a key comes to life or dies only where a message differs from the one before
it. Counting an order's births and deaths in arrival order tells which death
left it without lines, however the stream is cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.operators.neighbors import PREVIOUS, with_neighbors
from layerhouse.operators.ordering import Order
from layerhouse.operators.staging import computed_once
from layerhouse.sources.tables import schema_of
from layerhouse.streaming.arrivals import LINE_KEY, KeyedChanges, _batches, _run, cleansed_amount, read_arrivals
from layerhouse.warehouse import Warehouse, run_folder

CANCELLATIONS = "cancellations"
_REMOVED = "struct<arrival_id: bigint, received_at: timestamp_ntz>"


def _key_changes(batch: DataFrame, lines: DataFrame, max_group_rows: int) -> DataFrame:
    """Messages in order with ``had`` (their key had lines before) and, on a key's first message, its ``removed`` so far."""
    messages = batch.where("sls_ord_num is not null and sls_prd_key is not null").select(
        *LINE_KEY, "arrival_id", "received_at", "op", cleansed_amount().cast("long").alias("value"))
    ordered = with_neighbors(messages, LINE_KEY, [Order("arrival_id")], {"before": ("op", PREVIOUS)}, max_group_rows=max_group_rows)
    known = lines.select(*LINE_KEY, F.col("line_count").alias("__lines"), "removed")
    first = ordered.where("before is null").join(known, LINE_KEY, "left").withColumn("had", F.coalesce(F.col("__lines") > 0, F.lit(False)))
    later = ordered.where("before is not null").withColumns({"had": F.col("before") != "D", "removed": F.lit(None).cast(_REMOVED)})
    return first.drop("__lines", "before").unionByName(later.drop("before"))


def _emptied(changes: DataFrame, lines: DataFrame, max_group_rows: int) -> DataFrame:
    """The removals that left an order without any line."""
    moves = changes.where(F.col("had") == (F.col("op") == "D")).select("sls_ord_num", "arrival_id", "received_at", "op")
    key, order = ["sls_ord_num"], [Order("arrival_id")]
    placed = with_neighbors(moves, key, order, {}, position="moves", max_group_rows=max_group_rows)
    removals = with_neighbors(placed.where("op = 'D'"), key, order, {}, position="removals", max_group_rows=max_group_rows)
    alive = lines.where("line_count > 0").join(moves.select(*key).distinct(), key, "left_semi").groupBy(*key).agg(F.count(F.lit(1)).alias("alive"))
    return removals.join(alive, key, "left").where(
        F.coalesce("alive", F.lit(0)) + F.col("moves") - 2 * F.col("removals") == 0).select("sls_ord_num", "arrival_id", F.col("received_at").alias("cancelled_at"))


def order_status(
    start: DataFrame, source_dir: str, root: str | None = None, files_per_batch: int | None = None, max_group_rows: int = 2_000_000,
) -> DataFrame:
    """Follow the change log and return every order: sls_ord_num, line_count, amount, status, cancelled_at.

    ``start`` holds the order lines before the first message (sls_ord_num,
    sls_prd_key, sls_sales). 'I' and 'U' put one line in place of all lines of
    their key, 'D' removes them; files land in the order of ``arrival_id``.
    Lines with a NULL in their key match no message, and messages without a
    whole key have no effect. An order without lines is 'cancelled', since the
    removal of its last line (NULL if it never had one); a new line opens it
    again. Each micro-batch writes the cancellations in it as it ends
    (:func:`cancellations`). A later call with the same ``root`` goes on after
    the last finished batch; a repeated batch changes nothing.
    """
    spark = start.sparkSession
    wh = Warehouse(spark, root or run_folder(spark, "stream-orders"))
    table = KeyedChanges(wh, "order_lines", LINE_KEY)
    table.upsert(start.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("line_count"), F.coalesce(F.sum(F.col("sls_sales").cast("long")), F.lit(0)).alias("amount"),
        F.lit(None).cast(_REMOVED).alias("removed")), 0)

    def follow(batch: DataFrame, epoch: int) -> None:
        if table.has(epoch + 1):
            return
        lines = table.read()
        changes = computed_once(_key_changes(batch, lines, max_group_rows), purpose="order-lines")
        _emptied(changes, lines, max_group_rows).write.mode("overwrite").parquet(f"{wh.root}/{CANCELLATIONS}/batch={epoch}")
        removal = F.when(F.col("had") & (F.col("op") == "D"), F.struct("arrival_id", "received_at"))
        last = changes.groupBy(*LINE_KEY).agg(
            F.max(F.struct("arrival_id", "op", "value")).alias("m"), F.coalesce(F.max(removal), F.max("removed")).alias("removed"))
        gone = F.col("m.op") == "D"
        table.upsert(last.select(
            *LINE_KEY, F.when(gone, 0).otherwise(1).cast("long").alias("line_count"),
            F.when(gone, 0).otherwise(F.coalesce("m.value", F.lit(0))).cast("long").alias("amount"), F.when(gone, F.col("removed")).alias("removed")), epoch + 1)

    _run(read_arrivals(spark, source_dir, files_per_batch).writeStream.foreachBatch(follow), f"{wh.root}/_checkpoint")
    orders = table.read().groupBy("sls_ord_num").agg(
        F.sum("line_count").alias("line_count"), F.sum("amount").alias("amount"), F.max("removed").alias("removed"))
    empty = F.col("line_count") == 0
    return orders.select(
        "sls_ord_num", "line_count", "amount", F.when(empty, "cancelled").otherwise("open").alias("status"),
        F.when(empty, F.col("removed.received_at")).alias("cancelled_at"))


def cancellations(spark: SparkSession, root: str) -> DataFrame:
    """Every cancellation reported so far under ``root``: sls_ord_num, arrival_id and cancelled_at of the removal."""
    return _batches(Warehouse(spark, root), CANCELLATIONS, schema_of("sls_ord_num STRING, arrival_id BIGINT, cancelled_at TIMESTAMP"))
