"""Structured Streaming jobs over the order-line change log.

The source is a landing folder of Parquet files with the change-log schema
(new files are picked up as they arrive). Every job is checkpointed, and
every ``foreachBatch`` write is keyed by the micro-batch id: a batch replayed
after a restart finds its output already published (or overwrites its own
folder) instead of adding to it, so a stop at any point loses or duplicates
nothing.

Keyed results (current lines, running totals) keep their
state in the streaming state store; the sink appends only the keys each
batch changed and readers merge them (:class:`KeyedChanges`). On a cluster,
a RocksDB state store provider keeps large keyed state off the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerhouse.functions import int_to_date, repair_amount
from layerhouse.operators.latest import keep_latest
from layerhouse.operators.neighbors import PREVIOUS, with_neighbors
from layerhouse.operators.ordering import Order
from layerhouse.plans.silver import cleanse_sales_columns
from layerhouse.sources.tables import schema_of
from layerhouse.warehouse import Warehouse, run_folder

ARRIVALS_SCHEMA = T.StructType([
    T.StructField("arrival_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("op", T.StringType()),
    T.StructField("sls_ord_num", T.StringType()),
    T.StructField("sls_prd_key", T.StringType()),
    T.StructField("sls_cust_id", T.LongType()),
    T.StructField("sls_order_dt", T.IntegerType()),
    T.StructField("sls_ship_dt", T.IntegerType()),
    T.StructField("sls_due_dt", T.IntegerType()),
    T.StructField("sls_sales", T.IntegerType()),
    T.StructField("sls_quantity", T.IntegerType()),
    T.StructField("sls_price", T.IntegerType()),
])
VALUE_COLUMNS = [f.name for f in ARRIVALS_SCHEMA.fields[3:]]
LINE_KEY = ["sls_ord_num", "sls_prd_key"]
STATE = "state"


def read_arrivals(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The change log as a stream of files landing in ``source_dir``."""
    reader = spark.readStream.schema(ARRIVALS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def cleansed_amount() -> Column:
    """The silver repair of the line amount, from the message's raw values."""
    return repair_amount("sls_sales", "sls_quantity", "sls_price")


def _run(writer, checkpoint: str) -> None:
    """Process everything available, then stop (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _batches(wh: Warehouse, name: str, schema: T.StructType) -> DataFrame:
    """What all micro-batches wrote under ``name``, each into a folder of its own; no rows before the first."""
    wh.fs.make_folder(f"{wh.root}/{name}")
    return wh.spark.read.schema(schema).parquet(f"{wh.root}/{name}").select(schema.names)


class Snapshots:
    """A keyed result table kept as one published snapshot per micro-batch."""

    def __init__(self, wh: Warehouse, name: str):
        self.wh, self.name = wh, name

    def before(self, epoch: int) -> DataFrame | None:
        """The newest snapshot of an earlier micro-batch; a replayed batch never sees its own."""
        names = self.wh.fs.list_names(f"{self.wh.root}/{STATE}/_commits")
        earlier = [n[:-5] for n in names if n.endswith(f"-{self.name}.json") and n < f"{epoch:012d}"]
        return self.wh.read(STATE, self.name, max(earlier)) if earlier else None

    def publish(self, epoch: int, df: DataFrame) -> None:
        load_id = f"{epoch:012d}-{self.name}"
        names = self.wh.fs.list_names(f"{self.wh.root}/{STATE}/_commits")
        if f"{load_id}.json" not in names:
            self.wh.load(STATE, {self.name: df}, load_id=load_id, publish=False)



BATCH = "__batch"


class KeyedChanges:
    """A keyed result table kept as the rows each micro-batch changed, merged on read.

    Keyed state lives in the streaming query's state store; the sink only
    receives the keys a batch updated. Each batch publishes those rows,
    tagged with its batch id, as a load of its own (a replayed batch finds
    its load published and skips it), so a batch costs its own changes, not
    a rewrite of the table. Readers take the newest row per key, an
    aggregate that combines on the map side. Every ``compact_every`` batches
    the merged table is published as a base, and reads start from the
    newest base, so the number of change sets read stays bounded.
    """

    def __init__(self, wh: Warehouse, name: str, keys: list[str], compact_every: int = 50):
        self.wh, self.name, self.keys, self.compact_every = wh, name, keys, compact_every

    def _published(self) -> list[str]:
        names = self.wh.fs.list_names(f"{self.wh.root}/{STATE}/_commits")
        ours = (f"-{self.name}.json", f"-{self.name}-base.json")
        return sorted(n[:-5] for n in names if n.endswith(ours))

    def has(self, epoch: int) -> bool:
        """Whether micro-batch ``epoch`` is published already."""
        return f"{epoch:012d}-{self.name}" in self._published()

    def _since_base(self) -> list[str]:
        loads = self._published()
        bases = [i for i, n in enumerate(loads) if n.endswith("-base")]
        return loads[bases[-1]:] if bases else loads

    def upsert(self, changed: DataFrame, epoch: int) -> None:
        """Publish the rows micro-batch ``epoch`` changed (the ``foreachBatch`` signature)."""
        load_id = f"{epoch:012d}-{self.name}"
        if self.has(epoch):
            return
        tagged = changed.withColumn(BATCH, F.lit(epoch).cast("long"))
        self.wh.load(STATE, {self.name: tagged}, load_id=load_id, publish=False)
        if (epoch + 1) % self.compact_every == 0:
            self.wh.load(STATE, {self.name: self._merged()}, load_id=f"{load_id}-base", publish=False)

    def _merged(self) -> DataFrame | None:
        loads = self._since_base()
        if not loads:
            return None
        df = self.wh.spark.read.parquet(*[self.wh.table_path(STATE, i, self.name) for i in loads])
        cols = [c for c in df.columns if c not in self.keys]
        newest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(BATCH)).alias("__row")
        return df.groupBy(*self.keys).agg(newest).select(*self.keys, *[F.col(f"__row.{c}").alias(c) for c in cols])

    def read(self) -> DataFrame | None:
        """The current table: newest row per key (NULL keys form their own key), or None before any batch."""
        merged = self._merged()
        return None if merged is None else merged.drop(BATCH)


def stream_sales_arrivals(spark: SparkSession, source_dir: str, root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Keep a keyed table of current order lines: last message per line key wins, 'D' removes it.

    The newest message per line key is a streaming aggregate (``max`` of a
    struct led by the arrival id) kept in the state store, combined on the
    map side before its shuffle. Deletions stay in it as tombstones, so a
    late, older message can never bring a cancelled line back; readers see
    only 'I' and 'U' rows.
    """
    wh = Warehouse(spark, root or run_folder(spark, "stream-lines"))
    table = KeyedChanges(wh, "sales_lines", LINE_KEY)
    values = VALUE_COLUMNS[2:]
    newest = (
        read_arrivals(spark, source_dir, files_per_batch)
        .select("arrival_id", "received_at", "op", *cleanse_sales_columns())
        .groupBy(*LINE_KEY)
        .agg(F.max(F.struct("arrival_id", "received_at", "op", *values)).alias("m"))
        .select(*LINE_KEY, *[F.col(f"m.{c}").alias(c) for c in ["arrival_id", "received_at", "op", *values]])
    )
    _run(newest.writeStream.outputMode("update").foreachBatch(table.upsert), f"{wh.root}/_checkpoint")
    final = table.read()
    if final is None:
        return spark.createDataFrame([], newest.select(*LINE_KEY, "arrival_id", "received_at", *values).schema)
    return final.where(F.col("op") != "D").select(*LINE_KEY, "arrival_id", "received_at", *values)


def stream_customer_totals(spark: SparkSession, source_dir: str, root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Running per-customer message counts and new-line amounts (stateful aggregation, update mode).

    The streaming aggregate combines partial counts on the map side before
    the state-store shuffle, so one customer holding a large share of the
    messages does not pile up in one task.
    """
    wh = Warehouse(spark, root or run_folder(spark, "stream-totals"))
    table = KeyedChanges(wh, "customer_totals", ["sls_cust_id"])
    is_insert = F.col("op") == "I"
    totals = read_arrivals(spark, source_dir, files_per_batch).groupBy("sls_cust_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(is_insert, 1)).alias("inserts"),
        F.sum(F.when(is_insert, cleansed_amount()).cast("long")).alias("insert_amount"),
    )

    _run(totals.writeStream.outputMode("update").foreachBatch(table.upsert), f"{wh.root}/_checkpoint")
    final = table.read()
    return spark.createDataFrame([], totals.schema) if final is None else final


END_OF_STREAM = "TIMESTAMP_NTZ '9999-01-01 00:00:00'"
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def hourly_windows(spark: SparkSession, source_dir: str, root: str, files_per_batch: int | None = None, lateness: str = "1 hour") -> DataFrame:
    """Emit messages and cleansed amounts per hour of receipt and op, each hour once, when it closes.

    An hour closes when a message comes that was received ``lateness`` after
    its end; :func:`close_stream` closes those still open. Every call goes on
    from the checkpoint under ``root`` and returns all hours closed so far.
    """
    wh = Warehouse(spark, root)
    wh.fs.make_folder(f"{wh.root}/end")
    # Watermarks need instants: wall-clock times are taken as if in UTC, whatever the session's time zone.
    signals = spark.readStream.schema("received_at timestamp_ntz").parquet(f"{wh.root}/end")
    windows = (
        read_arrivals(spark, source_dir, files_per_batch)
        .select("received_at", "op", cleansed_amount().cast("long").alias("amount"))
        .unionByName(signals, allowMissingColumns=True)
        .withColumn("event_time", F.concat(F.col("received_at").cast("string"), F.lit("Z")).cast("timestamp"))
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"), "op")
        .agg(F.count(F.lit(1)).alias("messages"), F.sum("amount").alias("amount"))
        .select(F.expr(f"{EPOCH} + make_dt_interval(0, 0, 0, unix_seconds(window.start))").alias("window_start"), "op", "messages", "amount")
    )

    def emit(closed: DataFrame, epoch: int) -> None:
        closed.write.mode("overwrite").parquet(f"{wh.root}/hours/batch={epoch}")

    _run(windows.writeStream.outputMode("append").foreachBatch(emit), f"{wh.root}/_checkpoint")
    return _batches(wh, "hours", windows.schema)


def close_stream(spark: SparkSession, root: str) -> None:
    """Tell the hourly windows under ``root`` that no message follows: the next run closes all hours still open.

    The signal is a message of its own source, received after all others. Its
    own hour never closes, so it is never counted.
    """
    spark.sql(f"SELECT {END_OF_STREAM} AS received_at").write.mode("append").parquet(f"{root.rstrip('/')}/end")


def stream_hourly_revenue(
    spark: SparkSession, source_dir: str, root: str | None = None, files_per_batch: int | None = None,
    lateness: str = "1 hour",
) -> DataFrame:
    """All hours of a change log that has ended: windows as they close, then the remaining ones."""
    root = root or run_folder(spark, "stream-hourly")
    hourly_windows(spark, source_dir, root, files_per_batch, lateness)
    close_stream(spark, root)
    return hourly_windows(spark, source_dir, root, files_per_batch, lateness)


def stream_late_arrivals(spark: SparkSession, source_dir: str, root: str | None = None, files_per_batch: int | None = None, max_days: int = 14) -> DataFrame:
    """Route messages for orders placed more than ``max_days`` before receipt to a late-data table."""
    wh = Warehouse(spark, root or run_folder(spark, "stream-late"))
    order_date = int_to_date("sls_order_dt", strict=False)
    days_late = F.datediff(F.to_date("received_at"), order_date)

    def route(batch: DataFrame, epoch: int) -> None:
        tagged = batch.withColumn("order_date", order_date).withColumn("days_late", days_late)
        late = F.col("order_date").isNotNull() & (F.col("days_late") > max_days)
        tagged.where(late).select(
            "arrival_id", "op", "sls_ord_num", "sls_prd_key", "order_date", "received_at",
            F.col("days_late").cast("int").alias("days_late"),
        ).write.mode("overwrite").parquet(f"{wh.root}/late/batch={epoch}")
        tagged.where(~late | F.col("order_date").isNull()).drop("order_date", "days_late").write.mode(
            "overwrite"
        ).parquet(f"{wh.root}/main/batch={epoch}")

    _run(read_arrivals(spark, source_dir, files_per_batch).writeStream.foreachBatch(route), f"{wh.root}/_checkpoint")
    return _batches(wh, "late", schema_of(
        "arrival_id BIGINT, op STRING, sls_ord_num STRING, sls_prd_key STRING, order_date DATE, received_at TIMESTAMP, days_late INT"))


def stream_dedupe_arrivals(
    spark: SparkSession, source_dir: str, root: str | None = None, files_per_batch: int | None = None,
    horizon_hours: int = 24,
) -> DataFrame:
    """Drop messages that repeat an earlier message (same op and values) within ``horizon_hours``.

    A message repeats when some message with a smaller arrival id has the
    same op and nine values (NULLs equal) and was received at most the
    horizon earlier; dropped messages still count as earlier messages. Within
    a micro-batch the previous message of each value group comes from
    :func:`~layerhouse.operators.neighbors.with_neighbors` (a group of many
    identical messages is split across tasks); across batches from a state
    table of the last receipt time per group, pruned to groups seen within
    the horizon of the newest message.
    """
    wh = Warehouse(spark, root or run_folder(spark, "stream-dedupe"))
    snaps = Snapshots(wh, "last_seen")
    group = ["op", *VALUE_COLUMNS]
    horizon = F.expr(f"INTERVAL {horizon_hours} HOURS")

    def dedupe(batch: DataFrame, epoch: int) -> None:
        # Receipt time of the group's message with the next smaller arrival id in this batch;
        # a very large group of identical messages is split across tasks.
        ordered = with_neighbors(batch, group, [Order("arrival_id")], {
            "__prev": ("received_at", PREVIOUS), "__prev_id": ("arrival_id", PREVIOUS)})
        state = snaps.before(epoch)
        if state is not None:
            # Only each group's first message of the batch looks back into the state.
            seen = state.select(*[F.col(c).alias(f"__s_{c}") for c in group], F.col("last_seen"))
            cond = None
            for c in group:
                e = F.col(c).eqNullSafe(F.col(f"__s_{c}"))
                cond = e if cond is None else cond & e
            first = ordered.where(F.col("__prev_id").isNull()).join(seen, cond, "left").select(
                *[c for c in ordered.columns if c != "__prev"], F.col("last_seen").alias("__prev"))
            ordered = ordered.where(F.col("__prev_id").isNotNull()).unionByName(first)
        prev = F.col("__prev")
        repeat = prev.isNotNull() & (prev >= F.col("received_at") - horizon)
        ordered.where(~repeat).select(*[f.name for f in ARRIVALS_SCHEMA.fields]).write.mode("overwrite").parquet(
            f"{wh.root}/kept/batch={epoch}"
        )
        latest = batch.groupBy(*group).agg(F.max("received_at").alias("last_seen"))
        merged = latest if state is None else state.unionByName(latest).groupBy(*group).agg(
            F.max("last_seen").alias("last_seen")
        )
        newest = batch.agg(F.max("received_at")).scalar()
        snaps.publish(epoch, merged.where(F.col("last_seen") >= newest - horizon))

    _run(read_arrivals(spark, source_dir, files_per_batch).writeStream.foreachBatch(dedupe), f"{wh.root}/_checkpoint")
    return _batches(wh, "kept", ARRIVALS_SCHEMA)
