"""Comparison helpers: test folders, DuckDB views over them and over the warehouse built from them, row comparison."""

from __future__ import annotations

import functools
import math
import os
import tempfile
from collections import Counter


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str):
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    import duckdb

    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


SILVER_VIEWS = ("silver_customers", "silver_products", "silver_sales", "silver_demographics", "silver_locations", "silver_categories")


@functools.cache
def _warehouse_files(spark, name: str) -> str:
    """Silver and gold tables of a test folder, written once as Parquet."""
    from layerhouse.plans.gold import fact_sales
    from layerhouse.plans.reports import load_gold

    out = tempfile.mkdtemp(prefix="layerhouse-star-")
    gold = load_gold(spark, data_dir(name))
    tables = dict(zip(SILVER_VIEWS, gold.silver.by_name().values()))
    tables |= {"dim_customers": gold.dim_customers.df, "dim_products": gold.dim_products.df, "fact_sales": fact_sales(gold)}
    for table, df in tables.items():
        df.drop("dwh_loaded_at").write.parquet(os.path.join(out, table))
    return out


def duck_warehouse(spark, name: str):
    """A DuckDB connection over the bronze tables of a test folder and the silver and gold tables built from them."""
    con, out = duck(data_dir(name)), _warehouse_files(spark, name)
    for table in os.listdir(out):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(out, table)}/*.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got: list[tuple], want: list[tuple], label: str = ""):
    cg, cw = Counter(got), Counter(want)
    if cg != cw:
        missing = list((cw - cg).elements())[:5]
        extra = list((cg - cw).elements())[:5]
        raise AssertionError(
            f"{label}: {len(got)} rows vs {len(want)} expected\n missing: {missing}\n extra: {extra}"
        )
