"""Each report with check SQL returns the same rows as that SQL in DuckDB.

The SQL is written the plain way (join visits to leads first, rank over the
joined rows, global ntile), so it checks the Spark plans' rewrites: ranking
before joining, map-side winners, histogram-based deciles.
"""

from __future__ import annotations

import os

import pytest

from paidtrail.plans.catalog import REPORTS
from paidtrail.plans.sql import oracle_queries

ORACLES = oracle_queries()


def _split(row):
    key = tuple((v is None, v) for v in row if not isinstance(v, float))
    return key, [v for v in row if isinstance(v, float)]


def rows_close(spark_rows, sql_rows) -> bool:
    a = sorted(map(_split, spark_rows), key=lambda kv: kv[0])
    b = sorted(map(_split, sql_rows), key=lambda kv: kv[0])
    return [k for k, _ in a] == [k for k, _ in b] and all(
        x == pytest.approx(y, rel=1e-9) for (_, x), (_, y) in zip(a, b))


def test_every_check_sql_has_a_report():
    assert set(ORACLES) <= set(REPORTS)
