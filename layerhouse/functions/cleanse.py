"""Column-level cleansing rules.

Every rule takes and returns a :class:`~pyspark.sql.Column` built only from
Spark built-ins, so it stays inside whole-stage code generation and can be
reused on any table. Constants (mappings, prefixes, dates) are arguments.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "n/a"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_trim(c: Column | str) -> Column:
    """Remove ASCII spaces (only) from both ends; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def trim_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Trim spaces from both ends of the named string columns; NULL stays NULL."""
    return df.withColumns({c: space_trim(c) for c in cols})


def decode(c: Column | str, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Map a code to its label after trimming spaces and upper-casing.

    ``mapping`` keys are upper-case codes; several codes may share a label.
    Anything unmapped, NULL included, gives ``default``.
    """
    norm = F.upper(space_trim(c))
    labels: dict[str, list[str]] = {}
    for code, label in mapping.items():
        labels.setdefault(label, []).append(code)
    out = None
    for label, codes in labels.items():
        cond = norm == F.lit(codes[0]) if len(codes) == 1 else norm.isin(codes)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default))


def standardize(c: Column | str, aliases: Mapping[str, str], blank: str = UNKNOWN) -> Column:
    """Trim spaces and map known aliases case-sensitively.

    Blank or NULL gives ``blank``; any other value passes through trimmed.
    """
    raw = _col(c)
    trimmed = space_trim(raw)
    labels: dict[str, list[str]] = {}
    for alias, label in aliases.items():
        labels.setdefault(label, []).append(alias)
    out = None
    for label, names in labels.items():
        cond = trimmed == F.lit(names[0]) if len(names) == 1 else trimmed.isin(names)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    blank_cond = (trimmed == F.lit("")) | raw.isNull()
    out = F.when(blank_cond, F.lit(blank)) if out is None else out.when(blank_cond, F.lit(blank))
    return out.otherwise(trimmed)


def category_id(key: Column | str, width: int = 5) -> Column:
    """Characters 1..width of a composite key with every '-' turned into '_'."""
    return F.replace(F.substring(_col(key), 1, width), F.lit("-"), F.lit("_"))


def key_tail(key: Column | str, start: int = 7) -> Column:
    """The key from character ``start`` on: '' when shorter, NULL stays NULL."""
    return F.substr(_col(key), F.lit(start))


def fill_default(c: Column | str, value) -> Column:
    """Replace NULL with ``value``; every other value (negatives too) stays."""
    return F.coalesce(_col(c), F.lit(value))


def int_to_date(c: Column | str, strict: bool = True) -> Column:
    """Turn a ``yyyymmdd`` integer into a DATE.

    NULL when the value is NULL, 0, or its decimal text (sign included) is not
    eight characters long, i.e. outside 10000000..99999999 and
    -9999999..-1000000. Otherwise the digits are split arithmetically; a value
    that is no calendar date fails the job when ``strict`` (ANSI
    ``make_date``) and gives NULL otherwise.
    """
    raw = _col(c)
    eight = raw.between(10_000_000, 99_999_999) | raw.between(-9_999_999, -1_000_000)
    y, m, d = F.floor(raw / 10_000), F.floor(raw / 100) % 100, raw % 100
    if strict:
        parsed = F.make_date(y.cast("int"), m.cast("int"), d.cast("int"))
    else:
        parsed = F.try_to_date(raw.cast("string"), "yyyyMMdd")
    return F.when(eight, parsed).otherwise(F.lit(None).cast("date"))


def repair_amount(amount: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Recompute the amount as quantity * |price| when it is missing, not positive or inconsistent.

    Reads raw values only. A NULL product leaves a positive amount as it is
    (the comparison is unknown). A product beyond 32 bits fails the job in
    every session.
    """
    a, q, p = _col(amount), _col(quantity), _col(price)
    product = q.cast("long") * F.abs(p.cast("long"))
    expected = F.when(product.isNull() | product.between(-(2**31), 2**31 - 1), product.cast("int")).otherwise(
        F.raise_error(F.lit("quantity * price is out of range")))
    bad = a.isNull() | (a <= 0) | (a != product)
    return F.when(bad, expected).otherwise(a)


def derive_price(amount: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Derive the price as |amount| div quantity when it is missing or not positive.

    Division truncates toward zero; a zero or NULL quantity gives NULL.
    Reads raw values only.
    """
    a, q, p = _col(amount), _col(quantity), _col(price)
    derived = _int_div(F.abs(a), F.nullif(q, F.lit(0)))
    return F.when(p.isNull() | (p <= 0), derived).otherwise(p)


def _int_div(numerator: Column, denominator: Column) -> Column:
    """32-bit integer division truncating toward zero, NULL-propagating."""
    return F.call_function("div", numerator, denominator).cast("int")


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix``, case-sensitively and without trimming."""
    raw = _col(c)
    return F.when(raw.startswith(prefix), F.substr(raw, F.lit(len(prefix) + 1))).otherwise(raw)


def null_if_not_past(c: Column | str, as_of: dt.date | Column) -> Column:
    """Keep a date strictly before ``as_of``; on or after it gives NULL."""
    ref = F.lit(as_of) if isinstance(as_of, dt.date) else as_of
    raw = _col(c)
    return F.when(raw < ref, raw)


def remove_separator(c: Column | str, sep: str = "-") -> Column:
    """Remove every occurrence of ``sep``; NULL stays NULL."""
    return F.replace(_col(c), F.lit(sep), F.lit(""))


def first_known(primary: Column | str, fallback: Column | str, unknown: str = UNKNOWN) -> Column:
    """``primary`` unless it is ``unknown`` or NULL, then ``fallback``, then ``unknown``."""
    p = _col(primary)
    return F.when(p != F.lit(unknown), p).otherwise(F.coalesce(_col(fallback), F.lit(unknown)))
