"""Previous and next values within a key, without sorting a whole key in one task.

A window ``lag``/``lead`` partitioned by a key sorts every row of that key in
one task, so a key holding a large share of the rows (a hot customer, or many
copies of one row) lands on a single executor. Here:

1. The largest key group is measured first (a count per key, combined on the
   map side). Up to ``max_group_rows`` rows the plain window runs: one
   shuffle on the key.
2. Beyond that bound, rows are cut into ranges of the composite (key, order)
   sort key, with cut points from a bounded sample fixed as literals. A key
   then spans a run of consecutive ranges, every one of which holds some of
   its rows, and the window runs per (range, key): no task sorts more than
   about one range.
3. The first row of each (range, key) takes its previous value from the last
   row of the same key in the range before, and the last row takes its next
   value from the first row in the range after. That is one row per
   (range, key) on each side, joined on (range, key) NULL-safely.

Positions within a key (``row_number``) follow the same way: the position
inside a (range, key) plus the key's row count in earlier ranges, a running
sum over at most one count per range and key.

Ties in the order are broken by every other column (ascending, NULLs last),
so both paths give the same rows; rows that tie on every column are copies,
whose neighbours are interchangeable. The input is read more than once (the
group count, the sample and the result), so it must be deterministic; any
plan over stored tables is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerhouse.operators.keys import range_bucket
from layerhouse.operators.ordering import Order, complete_order, sort_struct, window_order

PREVIOUS = "previous"
NEXT = "next"
_B, _RN, _LAST, _POS = "__nb_bucket", "__nb_first", "__nb_last", "__nb_pos"


def largest_group(df: DataFrame, keys: list[str]) -> tuple[int, int]:
    """(rows of the largest key group, total rows) in one map-side combined job."""
    stats = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).agg(
        F.max("n").alias("top"), F.sum("n").alias("rows")
    ).first()
    return int(stats["top"] or 0), int(stats["rows"] or 0)


def with_neighbors(
    df: DataFrame,
    keys: list[str],
    order_by,
    columns: dict[str, tuple[str, str]],
    position: str | None = None,
    max_group_rows: int = 2_000_000,
    rows_per_bucket: int = 1_000_000,
    max_buckets: int = 1024,
    seed: int = 11,
) -> DataFrame:
    """Add, per output name, the previous or next value of a column within ``keys``.

    ``columns`` maps an output name to ``(source column, "previous" | "next")``;
    rows are ordered by ``order_by`` and then by every other column. The
    first row of a key has no previous value and the last no next value
    (NULL), as with ``lag``/``lead``. With ``position``, a column of that
    name holds the row's 1-based position within its key (``row_number``).
    """
    orders = complete_order(df, order_by)
    top, rows = largest_group(df, keys)
    if top <= max_group_rows:
        w = Window.partitionBy(*keys).orderBy(*window_order(orders))
        return df.select("*", *[
            (F.lag if side == PREVIOUS else F.lead)(F.col(src)).over(w).alias(name)
            for name, (src, side) in columns.items()
        ], *([F.row_number().over(w).cast("long").alias(position)] if position else []))

    full_key = sort_struct(df, [Order(k) for k in keys] + [o for o in orders if o.column not in keys])
    floor = df.sparkSession.sparkContext.defaultParallelism
    buckets = max(1, min(max_buckets, max(floor, math.ceil(rows / rows_per_bucket))))
    part = [_B, *keys]
    w = Window.partitionBy(*part).orderBy(*window_order(orders))
    x = df.withColumn(_B, range_bucket(df, full_key, buckets, rows, seed)).select(
        "*",
        *[(F.lag if side == PREVIOUS else F.lead)(F.col(src)).over(w).alias(name)
          for name, (src, side) in columns.items()],
        F.row_number().over(w).cast("long").alias(_POS),
        F.lead(F.lit(1)).over(w).isNull().alias(_LAST),
    ).withColumn(_RN, F.col(_POS) == 1)
    prev_src = sorted({src for src, side in columns.values() if side == PREVIOUS})
    next_src = sorted({src for src, side in columns.values() if side == NEXT})
    # Right sides get fresh names so the self-join condition stays unambiguous.
    right_part = [f"__nb_r{i}" for i in range(len(part))]
    on = None
    for c, r in zip(part, right_part):
        e = F.col(c).eqNullSafe(F.col(r))
        on = e if on is None else on & e
    edge = x.where(F.col(_RN) | F.col(_LAST))
    if prev_src:
        # Last row of each (range, key), moved on to the next range.
        ends = x.where(F.col(_LAST)).select(
            (F.col(_B) + 1).alias(right_part[0]),
            *[F.col(k).alias(r) for k, r in zip(keys, right_part[1:])],
            *[F.col(s).alias(f"__nb_p_{s}") for s in prev_src],
        )
        edge = edge.join(ends, on, "left").drop(*right_part)
    if next_src:
        # First row of each (range, key), moved back to the range before.
        starts = x.where(F.col(_RN)).select(
            (F.col(_B) - 1).alias(right_part[0]),
            *[F.col(k).alias(r) for k, r in zip(keys, right_part[1:])],
            *[F.col(s).alias(f"__nb_n_{s}") for s in next_src],
        )
        edge = edge.join(starts, on, "left").drop(*right_part)
    fixed = edge.select(*df.columns, _B, _POS, *[
        F.when(F.col(_RN if side == PREVIOUS else _LAST),
               F.col(f"__nb_{'p' if side == PREVIOUS else 'n'}_{src}")).otherwise(F.col(name)).alias(name)
        for name, (src, side) in columns.items()
    ]).select(*df.columns, *columns, _B, _POS)
    inner = x.where(~(F.col(_RN) | F.col(_LAST))).select(*df.columns, *columns, _B, _POS)
    out = inner.unionByName(fixed)
    if not position:
        return out.drop(_B, _POS)
    # Rows of the same key in earlier ranges: at most one count per range and key.
    counts = x.groupBy(_B, *keys).agg(F.count(F.lit(1)).alias("__nb_n"))
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(c).alias(r) for c, r in zip(part, right_part)],
        F.coalesce(F.sum("__nb_n").over(before), F.lit(0)).alias("__nb_off"),
    )
    placed = out.join(offsets, on, "left").drop(*right_part)
    return placed.withColumn(position, F.col(_POS) + F.col("__nb_off")).drop(_B, _POS, "__nb_off")
