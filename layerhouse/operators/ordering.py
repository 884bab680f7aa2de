"""Sort specifications that survive being packed into a struct.

Spark orders structs field by field, so a struct whose ascending order equals
a requested multi-column order (with explicit NULL placement and descending
columns) lets ``min``/``max`` aggregates and range comparisons stand in for
sorts and windows. Each column becomes two fields: a NULL flag and the value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Order:
    """One sort column: ascending by default, NULLs last by default."""

    column: str
    descending: bool = False
    nulls_first: bool = False


def asc(column: str) -> Order:
    return Order(column)


def desc_nulls_first(column: str) -> Order:
    return Order(column, descending=True, nulls_first=True)


def as_orders(spec) -> list[Order]:
    """Normalise a list of column names and :class:`Order` objects."""
    return [s if isinstance(s, Order) else Order(s) for s in spec]


def complete_order(df: DataFrame, leading) -> list[Order]:
    """The leading orders followed by every other column of ``df``, ascending, NULLs last.

    Appending the remaining columns turns an order with ties into a total
    order over distinct rows, so results do not depend on partitioning.
    """
    orders = as_orders(leading)
    named = {o.column for o in orders}
    return orders + [Order(c) for c in df.columns if c not in named]


def _ascending_value(df: DataFrame, order: Order) -> Column:
    c = F.col(order.column)
    if not order.descending:
        return c
    dtype = df.schema[order.column].dataType
    if isinstance(dtype, T.DateType):
        return -F.unix_date(c)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return -F.unix_micros(c.cast("timestamp"))
    if isinstance(dtype, T.NumericType):
        return -(c.cast("decimal(38,0)") if isinstance(dtype, T.LongType) else c)
    raise TypeError(f"descending order on {dtype.simpleString()} is not supported")


def sort_struct(df: DataFrame, orders, prefix: str = "o") -> Column:
    """A struct whose ascending order is the requested order."""
    fields: list[Column] = []
    for i, order in enumerate(as_orders(orders)):
        c = F.col(order.column)
        flag = c.isNotNull() if order.nulls_first else c.isNull()
        fields.append(flag.alias(f"{prefix}{i}n"))
        fields.append(_ascending_value(df, order).alias(f"{prefix}{i}v"))
    return F.struct(*fields)


def window_order(orders) -> list[Column]:
    """The same order as window ``orderBy`` columns."""
    out = []
    for o in as_orders(orders):
        c = F.col(o.column)
        if o.descending:
            out.append(c.desc_nulls_first() if o.nulls_first else c.desc_nulls_last())
        else:
            out.append(c.asc_nulls_first() if o.nulls_first else c.asc_nulls_last())
    return out
