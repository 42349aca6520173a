"""A visitor with a large share of all visits is spread over tasks, and visits are read once for all credit models."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from paidtrail.operators.asof import latest_clicks
from paidtrail.operators.skew import spread_join
from paidtrail.plans.acquisition import click_prices, lead_acquisition_cost, paid_clicks
from paidtrail.plans.budget import ad_spend_payback, daily_response
from paidtrail.plans.leads import conversion_paths, last_paid_click_per_lead
from paidtrail.plans.sales import sales_with_click_ids
from paidtrail.sources import schemas


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up clicks of one visitor every ten minutes, and of ten others; every visitor buys once."""
    at = "timestamp_ntz '2024-03-01 00:00:00' + make_dt_interval(0, 0, {}, 0)"
    visits = spark.range(400).selectExpr(
        "if(id < 300, 'busy', concat('v', id % 10)) as visitor_id", at.format("cast(id * 10 as int)") + " as visit_date",
        "'https://example.com/?click_ref=c' || id as landing_page", "if(id % 3 = 0, 'vk', 'yandex') as source",
        "'cpc' as medium", "'c' as campaign", "cast(null as string) as content")
    leads = spark.range(11).selectExpr(
        "cast(id as string) as lead_id", "if(id = 10, 'busy', concat('v', id)) as visitor_id", "100L as amount",
        at.format("3500") + " as created_at", "'Успешная продажа' as closing_reason", "142L as status_id", "'group' as learning_format")
    changes = leads.selectExpr("lead_id", "created_at as changed_at", "status_id")
    ads = {name: spark.createDataFrame([(1, 1, "c", "vk", "cpc", "c", None, datetime(2024, 3, 1), 50)], schemas.AD_SPEND)
           for name in schemas.AD_FEEDS}
    return visits, leads, changes, ads


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_spread_join_returns_the_rows_of_a_join_and_spreads_one_key(spark, tables, how):
    visits = tables[0].select("visitor_id", "visit_date")
    few = spark.createDataFrame([("busy",), ("v1",)], "visitor_id string")
    if how != "left_semi":
        few = few.withColumn("found", F.lit(True))
    got = spread_join(visits, few.hint("merge"), "visitor_id", "visit_date", how)
    assert sorted(map(str, got.collect())) == sorted(map(str, visits.join(few, "visitor_id", how).collect()))
    held = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = spread_join(visits, few.hint("merge"), "visitor_id", "visit_date", how).filter("visitor_id = 'busy'")
        assert tasks.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", held)


@pytest.mark.parametrize("report", ["budget", "payback"])
def test_spend_reports_find_the_clicks_of_buyers_spread_over_tasks(tables, report):
    """Other joins of these reports are salted too, so only those that pick the buyers' clicks count here."""
    visits, leads, changes, ads = tables
    lead_mart = last_paid_click_per_lead(visits, leads)
    df = daily_response(lead_mart, ads) if report == "budget" else ad_spend_payback(lead_mart, changes, ads)
    picks = [line for line in plan(df).splitlines() if "Join LeftSemi" in line and "visitor_id" in line]
    assert picks and all("_paidtrail_salt" in line for line in picks)


@pytest.mark.parametrize("report", ["budget", "payback"])
def test_spend_reports_do_not_broadcast_the_repeated_buyers(tables, report):
    """A task would hold every buyer eight times, although Spark takes their table for a small one."""
    visits, leads, changes, ads = tables
    lead_mart = last_paid_click_per_lead(visits, leads)
    df = daily_response(lead_mart, ads) if report == "budget" else ad_spend_payback(lead_mart, changes, ads)
    steps = df._jdf.queryExecution().executedPlan().toString().splitlines()
    picks = [line for line in steps if "LeftSemi" in line and "_paidtrail_salt" in line]
    assert picks and all("SortMergeJoin" in line for line in picks)
