"""Gap-free surrogate keys computed without a single-partition window.

``ROW_NUMBER() OVER (ORDER BY ...)`` with no partition sends the whole table
to one task. Instead:

1. Exact copies are folded into one row with a copy count (a map-side
   combinable aggregate), so a large group of identical rows cannot skew the
   numbering and every remaining row has a distinct sort key.
2. The distinct rows are cut into buckets by range: cut points are taken from
   a bounded sample of sort keys (the collected sample holds about
   ``SAMPLE_PER_BUCKET * buckets`` keys, never the data) and fixed as
   literals, so the bucket of a row is a pure function of its key and every
   re-read of the input gives the same buckets. Because cut points are taken
   on the full composite key, a single hot leading value is split too.
3. Rows are numbered inside each bucket with a running sum of copy counts
   (one balanced shuffle on the bucket), and each bucket's offset is the
   running total of the bucket sizes before it: at most ``max_buckets``
   numbers, applied as a literal array.
4. Rows that stood for several copies are expanded again, in chunks of at
   most ``copies_per_chunk`` spread over tasks, so no task expands a hot group
   on its own.

The input is read several times (count, sample, numbering), so it must be
deterministic; any plan over tables is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerhouse.operators.ordering import complete_order, sort_struct, window_order
from layerhouse.operators.staging import computed_once

COPIES = "__copies"
BUCKET = "__bucket"
RUNNING = "__running"
SAMPLE_PER_BUCKET = 40


def _bucket_expr(key: Column, cuts: list[Column], lo: int, hi: int) -> Column:
    """Binary search: the number of cut points <= key, as nested CASE."""
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi + 1) // 2
    return F.when(key < cuts[mid - 1], _bucket_expr(key, cuts, lo, mid - 1)).otherwise(
        _bucket_expr(key, cuts, mid, hi)
    )


def _sql_literal(value, dtype: T.DataType) -> str:
    """``value`` as a SQL literal of type ``dtype``."""
    if value is None:
        return f"CAST(NULL AS {dtype.simpleString()})"
    if isinstance(dtype, T.BooleanType):
        return "true" if value else "false"
    if isinstance(dtype, T.StringType):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(dtype, T.DateType):
        return f"DATE '{value.isoformat()}'"
    if isinstance(dtype, T.TimestampNTZType):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    return f"CAST({value} AS {dtype.simpleString()})"


def _literal_struct(row, schema: T.StructType) -> Column:
    """A sampled sort key as one struct literal (one expression, however many fields)."""
    fields = ", ".join(f"'{f.name}', {_sql_literal(row[f.name], f.dataType)}" for f in schema.fields)
    return F.expr(f"named_struct({fields})")


def range_bucket(df: DataFrame, key: Column, buckets: int, rows: int, seed: int = 7) -> Column:
    """The range bucket (0-based) of ``key`` among ``buckets`` ranges of about equal row counts.

    Cut points come from a bounded sample of ``key`` values of ``df``
    (about ``SAMPLE_PER_BUCKET * buckets`` of its ``rows`` rows; only the
    sample reaches the driver) and are fixed as literals, so the bucket is a
    pure function of the key. Equal cut points are merged, so every bucket
    after the first holds at least the sampled row its range starts with.
    """
    if buckets <= 1 or rows <= 0:
        return F.lit(0)
    fraction = min(1.0, SAMPLE_PER_BUCKET * buckets / rows)
    keyed = df.select(key.alias("k"))
    sample = keyed.sample(False, fraction, seed).orderBy("k").collect()
    schema = keyed.schema["k"].dataType
    picked = []
    for i in range(1, buckets):
        if not sample:
            break
        row = sample[min(len(sample) - 1, i * len(sample) // buckets)]["k"]
        if not picked or row != picked[-1]:
            picked.append(row)
    cuts = [_literal_struct(r, schema) for r in picked]
    return _bucket_expr(key, cuts, 0, len(cuts)) if cuts else F.lit(0)


def first_positions(
    df: DataFrame,
    order_by,
    rows_per_bucket: int = 1_000_000,
    max_buckets: int = 1024,
    min_buckets: int | None = None,
    seed: int = 7,
) -> tuple[DataFrame, int]:
    """Fold copies and give each distinct row its first 1-based position in ``order_by`` order.

    Returns one row per distinct input row with ``__copies`` (its number of
    copies) and ``__first`` (1 + the number of input rows strictly before it),
    plus the total row count. ``__first`` of a value equals SQL ``rank()``.

    Three small jobs run first: the write of the folded rows (which also
    counts them), a bounded sample of sort keys for the cut points, and the
    row count per bucket (at most ``max_buckets``
    numbers, applied as literal offsets). The numbering itself is one
    shuffle on the bucket.
    """
    cols = df.columns
    orders = complete_order(df, order_by)
    # Read by two small jobs and the numbering itself, so written once; the write counts it.
    folded, stats = computed_once(
        df.groupBy(*cols).agg(F.count(F.lit(1)).alias(COPIES)),
        [F.count(F.lit(1)).alias("n"), F.sum(COPIES).alias("rows")],
        purpose="numbering",
    )
    key = sort_struct(folded, orders)
    distinct_rows, total_rows = int(stats["n"] or 0), int(stats["rows"] or 0)
    floor = min_buckets if min_buckets is not None else df.sparkSession.sparkContext.defaultParallelism
    buckets = max(1, min(max_buckets, distinct_rows, max(floor, math.ceil(distinct_rows / rows_per_bucket))))

    with_bucket = folded.withColumn(BUCKET, range_bucket(folded, key, buckets, distinct_rows, seed))

    # Rows per bucket: at most max_buckets numbers, turned into literal offsets.
    sizes = dict(with_bucket.groupBy(BUCKET).agg(F.sum(COPIES)).collect())
    offsets, running_total = [], 0
    for b in range(max(sizes, default=0) + 1):
        offsets.append(running_total)
        running_total += int(sizes.get(b, 0))
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col(BUCKET) + 1)

    within = Window.partitionBy(BUCKET).orderBy(*window_order(orders)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    placed = with_bucket.withColumn(RUNNING, F.sum(COPIES).over(within)).select(
        *cols,
        F.col(COPIES),
        (offset + F.col(RUNNING) - F.col(COPIES) + 1).cast("long").alias("__first"),
    )
    return placed, total_rows


def numbered(
    df: DataFrame,
    order_by,
    name: str = "key",
    copies_per_chunk: int = 1_000_000,
    **options,
) -> tuple[DataFrame, int]:
    """Number rows 1..n in ``order_by`` order (then every other column, ascending, NULLs last).

    Returns the numbered DataFrame (``name`` BIGINT first) and its row count.
    Runs two small jobs up front: a count and, when there is more than one
    bucket, a bounded sample of sort keys.
    """
    cols = df.columns
    placed, total_rows = first_positions(df, order_by, **options)
    singles = placed.where(F.col(COPIES) == 1).select(F.col("__first").alias(name), *cols)
    chunk = F.lit(copies_per_chunk).cast("long")
    multi = (
        placed.where(F.col(COPIES) > 1)
        .withColumn(
            "__chunk",
            F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col(COPIES) / chunk).cast("long") - 1)),
        )
        .repartition("__first", "__chunk")
        .withColumn("__start", F.col("__first") + F.col("__chunk") * chunk)
        .withColumn("__len", F.least(chunk, F.col(COPIES) - F.col("__chunk") * chunk))
        .select(
            F.explode(F.sequence(F.col("__start"), F.col("__start") + F.col("__len") - 1)).alias(name),
            *cols,
        )
    )
    return singles.unionByName(multi), total_rows


def surrogate_key(df: DataFrame, order_by, name: str = "key", **kwargs) -> DataFrame:
    """Add gap-free BIGINT keys from 1 in ``order_by`` order as the first column."""
    return numbered(df, order_by, name, **kwargs)[0]


def rank_values(df: DataFrame, order_by, name: str = "rank", **options) -> tuple[DataFrame, int]:
    """SQL ``rank()`` over the whole of ``df`` in ``order_by`` order, one row per distinct row.

    ``df`` should hold only the ranking columns. Returns (distinct rows with
    ``name``, total row count); join it back on the ranking columns.
    """
    placed, total = first_positions(df, order_by, **options)
    return placed.select(*df.columns, F.col("__first").alias(name)), total
