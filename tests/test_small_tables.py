"""The core reports on hand-made tables, against answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from paidtrail.operators.attribution import attribute
from paidtrail.operators.spend import consolidate_spend
from paidtrail.plans import dashboard, marts
from tests.fixtures import small_tables


@pytest.fixture(scope="module")
def tables(spark):
    return small_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top10_visitor_sample(tables):
    visits, leads, _ = tables
    got = [(r.visitor_id, r.lead_id, r.amount)
           for r in marts.top_k_by_amount(marts.last_paid_click_mart(visits, leads), 10).collect()]
    assert got == [("v1", "L1", 1000), ("v4", "L4", 50), ("v2", None, None), ("v3", None, None),
                   ("v7", None, None)]


def test_campaign_daily_mart(tables):
    visits, leads, ads = tables
    got = rows(marts.campaign_daily_mart(visits, leads, ads))
    assert got == [
        (dt.date(2023, 6, 2), "yandex", "cpc", "a", 201, 3, 2, 1, 1050),
        (dt.date(2023, 6, 8), "vk", "cpc", "b", 40, 1, 0, 0, None),
        (dt.date(2023, 7, 1), "tg", "social", None, None, 1, 0, 0, None),
    ]


def test_traffic_reports(tables):
    visits, _, _ = tables
    assert rows(dashboard.visitors_total(visits)) == [(7,)]
    assert rows(dashboard.visits_by_source(visits)) == [("other", 10)]
    assert rows(dashboard.visitors_by_day(visits)) == [
        ("01-06-2023", 2), ("01-07-2023", 1), ("02-06-2023", 3), ("03-06-2023", 1),
        ("04-06-2023", 1), ("07-06-2023", 1), ("08-06-2023", 1)]
    assert rows(dashboard.visitors_by_week_of_month(visits)) == [("1", 7), ("2", 1)]
    assert rows(dashboard.visitors_by_weekday(visits)) == [
        (0, 1, "7.Sunday"), (3, 1, "3.Wednesday"), (4, 2, "4.Thursday"), (5, 3, "5.Friday"),
        (6, 2, "6.Saturday")]
    assert rows(dashboard.campaign_activity_by_day(visits)) == [
        (dt.date(2023, 6, 1), 2, 1), (dt.date(2023, 6, 2), 3, 1), (dt.date(2023, 6, 8), 1, 1)]


def test_lead_reports(tables):
    visits, leads, _ = tables
    assert rows(dashboard.leads_total(leads)) == [(6,)]
    assert rows(dashboard.leads_by_day(leads)) == [
        (dt.date(2023, 6, 2), 2), (dt.date(2023, 6, 4), 1), (dt.date(2023, 6, 5), 2), (dt.date(2023, 6, 6), 1)]
    assert rows(dashboard.sales_funnel(visits, leads)) == [
        ("visitors", 7), ("leads", 6), ("purchased_leads", 5)]


def test_cost_reports(tables):
    visits, leads, ads = tables
    rollup = dashboard.day_grain_rollup(visits, leads, ads)
    lower = dashboard.day_grain_rollup(visits, leads, ads, purchase_reason="успешно реализовано")
    assert sorted(rows(dashboard.unit_economics_by_source(rollup))) == [
        ("vk", D("40.00"), D("0.00"), D("0.00"), D("0.00")),
        ("yandex", D("67.00"), D("67.00"), D("100.50"), D("571.64"))]
    assert sorted(rows(dashboard.unit_economics_by_campaign(lower))) == [
        ("vk", "cpc", "b", D("40.00"), D("0.00"), D("0.00"), D("0.00")),
        ("yandex", "cpc", "a", D("67.00"), D("67.00"), D("201.00"), D("571.64"))]
    assert rows(dashboard.conversion_rates(rollup)) == [(D("60.00"), D("66.67"))]
    assert rows(dashboard.ad_spend_daily(ads)) == [
        (dt.date(2023, 6, 1), "vk", "cpc", "a", 60), (dt.date(2023, 6, 2), "yandex", "cpc", "a", 201),
        (dt.date(2023, 6, 3), "yandex", "cpc", "a", 500), (dt.date(2023, 6, 8), "vk", "cpc", "b", 40)]


def test_days_to_close_needs_nine_pairs(tables):
    visits, leads, _ = tables
    assert rows(dashboard.days_to_close_p90(visits, leads)) == [(None,)]


def test_day_grain_accepts_lead_from_earlier_same_day(tables):
    visits, leads, _ = tables
    by_ts = {r.visitor_id: r.lead_id for r in attribute(visits, leads, grain="timestamp").collect()}
    by_day = {r.visitor_id: r.lead_id for r in attribute(visits, leads, grain="day").collect()}
    assert by_ts["v2"] is None and by_day["v2"] == "L2"
    # a later click takes the visitor away from the earlier click's lead
    assert by_ts["v3"] is None and by_day["v3"] is None
    # NULL medium is not paid; organic-only visitors are absent
    assert "v6" not in by_ts and "v5" not in by_ts


def test_spend_sums_intraday_corrections(tables):
    _, _, ads = tables
    got = {(r.campaign_date, r.utm_source): r.daily_spent for r in consolidate_spend(ads).collect()}
    assert got[(dt.date(2023, 6, 2), "yandex")] == 201
