"""Versioned entities: validity ranges and current versions (type-2 history)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.operators.neighbors import NEXT, with_neighbors
from layerhouse.operators.ordering import Order, as_orders


def validity_ranges(
    df: DataFrame, keys: list[str], start: str, end: str, tie_break: list[str | Order], **options
) -> DataFrame:
    """Replace ``end`` with the day before the next version's start per key (last stays open).

    Versions are ordered by ``start`` ascending with NULLs last, then by
    ``tie_break`` and the remaining columns. A NULL next start gives NULL,
    and versions sharing a start get a range that ends before it starts,
    exactly as the rule reads. The next start comes from
    :func:`~layerhouse.operators.neighbors.with_neighbors`, so a key with a
    very large number of versions or copies is split across tasks.
    """
    nxt = "__next_start"
    ranged = with_neighbors(df, keys, [Order(start)] + as_orders(tie_break), {nxt: (start, NEXT)}, **options)
    return ranged.withColumn(end, F.date_sub(F.col(nxt), 1)).drop(nxt)


def current_versions(df: DataFrame, end: str) -> DataFrame:
    """Keep open-ended versions (NULL end), even those that start in the future."""
    return df.where(F.col(end).isNull())
