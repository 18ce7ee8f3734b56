"""Helpers that compare a Spark result with a DuckDB result as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW = ["shop_orders", "shop_order_items", "shop_payments", "shop_reviews", "shop_customers",
       "shop_sellers", "shop_geolocation", "shop_products", "shop_category_translation"]


def duck(source_dir: str, sql: str):
    con = duckdb.connect()
    for name in RAW:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def key(row):
    return tuple((x is None, "" if x is None else (str(type(x)), x)) for x in row)


def bag(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=key)


def assert_same_bag(spark_df, duck_cols, duck_rows):
    spark_rows = spark_df.collect()
    assert spark_df.columns == duck_cols, (spark_df.columns, duck_cols)
    a, b = bag(spark_rows), bag(duck_rows)
    if a != b:
        sa, sb = set(a), set(b)
        only_spark = [r for r in a if r not in sb][:5]
        only_duck = [r for r in b if r not in sa][:5]
        raise AssertionError(f"{len(a)} spark rows vs {len(b)} duckdb rows; "
                             f"only spark: {only_spark}; only duckdb: {only_duck}")
