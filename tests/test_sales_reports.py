"""Reports on sales work, lead costs and audiences, on made-up tables with answers worked out by hand."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from paidtrail.plans import acquisition, audience, sales
from paidtrail.sources import schemas
from tests.fixtures import DONE, feed_df, leads_df, ts, visits_df
from tests.test_lead_reports import changes_df, rows

DAY = "2024-03-0{} {}".format


def test_statuses_carry_over_days_without_changes(spark):
    changes = changes_df(spark, [
        ("1", DAY(1, "10:00"), 5), ("1", DAY(1, "11:00"), 7), ("1", DAY(4, "09:00"), 142),   # 5 is held within a day only
        ("2", DAY(4, "09:00"), 9), ("2", DAY(4, "09:00"), 7), ("2", DAY(4, "09:00"), 7),     # one instant: the smaller counts
        ("3", DAY(2, "09:00"), 9), ("3", DAY(2, "10:00"), 7), ("3", DAY(5, "10:00"), 7)])
    got = [(str(d)[-1], *rest) for d, *rest in rows(sales.leads_in_status_by_day(changes))]
    assert got == [("1", 7, 1, 1, 0), ("2", 7, 2, 1, 0), ("3", 7, 2, 0, 0), ("4", 142, 1, 1, 0), ("4", 7, 2, 1, 1),
                   ("5", 142, 1, 0, 0), ("5", 7, 2, 0, 0)]


def test_open_leads_are_judged_by_closed_ones(spark):
    changes = changes_df(spark, [
        ("won", DAY(1, "10:00"), 5), ("won", DAY(2, "10:00"), 142), ("lost", DAY(1, "10:00"), 5), ("lost", DAY(2, "10:00"), 143),
        ("again", DAY(1, "10:00"), 142), ("again", DAY(2, "10:00"), 5), ("open", DAY(1, "10:00"), 5), ("new", DAY(1, "10:00"), 1)])
    leads = leads_df(spark, [("v", "won", 900, DAY(1, "10:00"), None, 1), ("v", "won", 900, DAY(1, "10:00"), None, 1)])
    assert rows(sales.open_pipeline_forecast(leads, changes)) == [(1, 1, 0, 0, None, None), (5, 2, 2, 1, 0.5, 900.0)]


def test_sales_are_exported_per_network(spark, scratch_dir):
    visit = [("a", DAY(1, "10:00"), "/p?x=1&click_ref=r2#top", "vk", "cpc"), ("a", DAY(1, "10:00"), "/p?click_ref=r1&y", "vk", "cpc"),
             ("a", DAY(2, "10:00"), "/p?click_ref=", "ya", "cpc"), ("b", DAY(1, "10:00"), "/?click_ref=q", None, "cpc")]
    visits = spark.createDataFrame([(v, ts(at), page, s, m, None, None) for v, at, page, s, m in visit], schemas.VISITS)
    leads = leads_df(spark, [("a", "1", 10, DAY(1, "12:00"), DONE, 1), ("a", "2", 10, DAY(1, "13:00"), None, 142),
                             ("a", "3", 10, DAY(3, "13:00"), None, 142), ("b", "4", None, DAY(3, "13:00"), None, 142),
                             ("b", "5", 7, DAY(3, "13:00"), None, 143)] * 2)
    got = sales.sales_with_click_ids(visits, leads, changes_df(spark, [("1", DAY(5, "10:00"), 142), ("1", DAY(6, "10:00"), 142)]))
    assert rows(got) == [("(none)", "q", "4", None, 0), ("Vkontakte", "r1", "1", ts(DAY(6, "10:00")), 10),
                         ("Vkontakte", "r1", "2", None, 10), ("Yandex", None, "3", None, 10)]
    for _ in range(2):
        sales.export_sales(got.filter("click_ref IS NOT NULL"), scratch_dir + "/sales")
        files = [folder for folder, _, names in os.walk(scratch_dir + "/sales") for n in names if n.endswith(".csv")]
        assert sorted(f.rsplit("=")[-1] for f in files) == ["(none)", "Vkontakte"]


def test_lead_costs_add_up_to_all_spend(spark):
    clicks = visits_df(spark, [
        ("a", DAY(1, "10:00"), "vk", "cpc", "x"), ("a", DAY(1, "10:00"), "vk", "cpc", "x"),   # a repeated row is one click
        ("a", DAY(1, "10:30"), "vk", "cpc", "x"), ("a", DAY(2, "08:00"), "vk", "cpc", "x"), ("a", DAY(5, "08:00"), "vk", "cpc", "x"),
        ("b", DAY(1, "23:00"), "vk", "cpc", "x"), ("b", DAY(1, "23:00"), "ya", "cpc", None), ("b", None, "vk", "cpc", "x")])
    leads = leads_df(spark, [("a", "2", 1, DAY(1, "10:30"), None, 1), ("a", "1", 1, DAY(1, "10:30"), None, 1),
                             ("a", "3", None, DAY(4, "00:00"), None, 142), ("c", "4", 5, DAY(4, "00:00"), None, 142),
                             ("b", "5", 5, DAY(1, "22:59"), None, 142)] * 2)
    ads = {"vk_ads": feed_df(spark, [(DAY(1, "00:00"), "vk", "cpc", "x", 50), (DAY(1, "13:00"), "vk", "cpc", "x", 10),
                                     (DAY(2, "00:00"), "vk", "cpc", "x", -8), (DAY(3, "00:00"), "vk", "cpc", "x", 11)]),
           "ya_ads": feed_df(spark, [(DAY(1, "00:00"), "vk", "cpc", "x", 30), (DAY(1, "00:00"), "ya", "cpc", "n", None)])}
    paid = acquisition.paid_clicks(clicks)
    prices = acquisition.click_prices(paid, ads)
    costs = acquisition.lead_acquisition_cost(paid, leads, prices)
    assert rows(costs, "lead_id", "clicks", "ad_cost") == [("1", 2, 60.0), ("2", 0, 0.0), ("3", 1, -8.0), ("4", 0, 0.0), ("5", 0, 0.0)]
    assert rows(acquisition.spend_by_use(prices, costs)) == [(93, 52.0, 30.0, 11)]


def test_campaigns_share_visitors(spark):
    at = DAY(1, "10:00")
    visits = visits_df(spark, [("a", at, "vk", "cpc", "x"), ("a", None, "ya", "cpc", "x"), ("a", at, "ya", "cpc", "x"), ("a", at, "ya", "cpm", "x"),
                               ("b", at, "vk", "cpc", "x"), ("b", at, "ya", "cpc", "x"), ("c", at, "vk", "cpc", "x"), ("c", at, None, "cpc", "x"),
                               ("d", at, "tg", "cpc", "y"), ("d", at, "vk", "organic", "x")])
    assert rows(audience.campaign_audience_overlap(visits)) == [
        ("vk", "cpc", "x", "ya", "cpc", "x", 3, 2, 2, 1.0), ("vk", "cpc", "x", "ya", "cpm", "x", 3, 1, 1, 1.0),
        ("ya", "cpc", "x", "ya", "cpm", "x", 2, 1, 1, 1.0)]


def test_recent_visitors_are_not_counted_as_lost(spark):
    visits = visits_df(spark, [(v, DAY(d, "10:00"), s, "cpc", None) for v, d, s in
                               [("a", 1, "vk"), ("b", 1, "vk"), ("c", 5, "vk"), ("d", 6, "vk"), ("e", 1, None)]])
    leads = leads_df(spark, [("a", "1", 1, DAY(3, "00:00"), None, 1), ("c", "2", 1, DAY(5, "11:00"), None, 1), ("e", "3", 1, DAY(8, "11:00"), None, 1)])
    got = rows(audience.lead_probability_curve(visits, leads).orderBy("utm_source", "days"))
    assert [r[:4] for r in got] == [("vk", 0, 1, 4), ("vk", 2, 1, 3), (None, 7, 1, 1)]
    assert [r[4] for r in got] == pytest.approx([0.25, 0.5, 1.0])


@pytest.mark.parametrize("amounts_per_part", [10_000, 3])
def test_revenue_interval_covers_redrawn_means(spark, monkeypatch, amounts_per_part):
    monkeypatch.setattr(audience, "AMOUNTS_PER_PART", amounts_per_part)
    amounts = {"vk": [0] * 60 + [None] * 20 + [10 * i for i in range(12)] + [5000], None: [7] * 5, "one": [-3]}
    mart = spark.createDataFrame([(s, a) for s, many in amounts.items() for a in many], "utm_source string, amount bigint")
    got = {r.utm_source: r for r in audience.revenue_per_visitor_interval(mart).collect()}
    assert Counter({s: r.visitors for s, r in got.items()}) == Counter({s: len(a) for s, a in amounts.items()})
    assert tuple(got[None])[2:] == (7.0, 7.0, 7.0) and tuple(got["one"])[2:] == (-3.0, -3.0, -3.0)
    vk = np.array([a or 0 for a in amounts["vk"]])
    means = np.random.default_rng(1).choice(vk, (200_000, len(vk))).mean(axis=1)
    assert got["vk"].revenue_per_visitor == pytest.approx(vk.mean())
    for end, rank in ((got["vk"].low, 0.025), (got["vk"].high, 0.975)):
        assert (means < end - 1e-9).mean() <= rank + 0.01 and (means <= end + 1e-9).mean() >= rank - 0.01


def test_empty_tables(spark):
    visits, leads, changes = visits_df(spark, []), leads_df(spark, []), changes_df(spark, [])
    results = [sales.leads_in_status_by_day(changes), sales.open_pipeline_forecast(leads, changes),
               sales.sales_with_click_ids(visits, leads, changes), audience.campaign_audience_overlap(visits),
               audience.lead_probability_curve(visits, leads),
               audience.revenue_per_visitor_interval(spark.createDataFrame([], "utm_source string, amount bigint"))]
    assert [df.collect() for df in results] == [[]] * len(results)
