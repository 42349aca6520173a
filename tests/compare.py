"""Helpers to compare a Spark result with check SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

RAW_TABLES = ("visits", "leads", "vk_ads", "ya_ads", "lead_changes")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        for name in RAW_TABLES:
            con.execute(f"create view {name} as select * from read_parquet('{folder}/{name}.parquet')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.quantize(decimal.Decimal("0.01")) if value == value.to_integral_value() or \
            value.as_tuple().exponent >= -2 else value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def as_bag(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def bag_difference(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = as_bag(spark_rows), as_bag(sql_rows)
    only_spark = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    if not only_spark and not only_sql:
        return ""
    return f"only in Spark: {only_spark}\nonly in SQL: {only_sql}"
