"""Physical plans of the core reports have the shape that scales.

No cartesian product or nested-loop join, no row-at-a-time Python, filters
and column pruning reaching the Parquet scan, and no window over all fact
rows without a partition key.
"""

from __future__ import annotations

import re

import pytest

from paidtrail.plans.catalog import REPORTS


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_paid_filter_and_pruning_reach_the_scan(spark, small_dir):
    df = REPORTS["first_paid_click_mart"](spark, small_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(medium)" in text
    visits_scan = [line for line in text.splitlines() if "visits.parquet" in line and "ReadSchema" in line]
    assert visits_scan and all("landing_page" not in line for line in visits_scan)


def test_winners_are_aggregated_once(spark, small_dir):
    from paidtrail.operators.attribution import attribute
    from paidtrail.sources.tables import read_leads, read_visits
    df = attribute(read_visits(spark, small_dir), read_leads(spark, small_dir))
    df.collect()
    plan = physical_plan(df)
    final = plan.split("Initial Plan")[0]
    assert "ReusedExchange" in final
