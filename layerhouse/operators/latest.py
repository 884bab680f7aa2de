"""Keep the newest row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.operators.ordering import complete_order, sort_struct


def keep_latest(df: DataFrame, keys: list[str], order_by) -> DataFrame:
    """Drop rows with a NULL key and keep the first row per key in ``order_by``.

    ``order_by`` lists the ranking columns (for instance the create date
    descending with NULLs first, so an undated row counts as newest); the
    remaining columns are appended ascending with NULLs last, so ties resolve
    the same way on every run and exact copies collapse to one row.

    Implemented as ``min(struct(rank, row))`` per key: the aggregate combines
    on the map side before the shuffle, so a key holding a large share of the
    rows still sends at most one row per map task across the network.
    """
    orders = complete_order(df.select(*[c for c in df.columns if c not in keys]), order_by)
    rank = sort_struct(df, orders)
    row = F.struct(*[F.col(c) for c in df.columns])
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    best = (
        df.where(not_null)
        .groupBy(*keys)
        .agg(F.min(F.struct(rank.alias("rank"), row.alias("row"))).alias("best"))
    )
    return best.select(*[F.col("best.row")[c].alias(c) for c in df.columns])
