"""Reports on what ad spend brings back, on made-up tables with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from paidtrail.plans import budget
from paidtrail.plans.incremental import campaign_mart_restatement
from paidtrail.plans.leads import last_paid_click_per_lead
from paidtrail.plans.marts import last_paid_click_mart
from tests.fixtures import DONE, feed_df, leads_df, visits_df
from tests.test_lead_reports import changes_df, rows


def ads(spark, vk, ya=()):
    return {"vk_ads": feed_df(spark, vk), "ya_ads": feed_df(spark, ya)}


def test_payback_is_the_first_lag_that_covers_the_spend(spark):
    visits = visits_df(spark, [(v, "2024-03-06 10:00", "vk", "cpc", "a") for v in "abcd"])  # a Wednesday
    leads = leads_df(spark, [(v, v, amount, "2024-03-07 10:00", None, 1) for v, amount in (("a", 60), ("b", 40), ("c", None), ("d", 999))])
    changes = changes_df(spark, [("a", "2024-03-09 00:00", 142), ("b", "2024-03-12 09:00", 142), ("c", "2024-03-30 00:00", 142),
                                 ("d", "2024-03-08 00:00", 142), ("d", "2024-03-09 00:00", 143)])  # d was lost in the end
    spend = ads(spark, [("2024-03-04 00:00", "vk", "cpc", "a", 70), ("2024-03-10 12:00", "vk", "cpc", "b", 30),
                        ("2024-03-11 00:00", "vk", "cpc", "a", 5), ("2024-03-04 00:00", "refund", "cpc", "a", -5)])
    got = rows(budget.ad_spend_payback(last_paid_click_per_lead(visits, leads), changes, spend))
    assert got == [(dt.date(2024, 3, 11), "vk", 5, 0, 0, None), (dt.date(2024, 3, 4), "vk", 100, 3, 100, 6)]


def response_days(spark, leads_for):
    """Eighty days of a source, with a spend that goes up and down."""
    day = dt.date(2024, 3, 1)
    rows = [("s", 50.0, day + dt.timedelta(i), i % 11 * 10, 1, leads_for(i % 11 * 10), i % 5 == 0) for i in range(80)]
    return spark.createDataFrame(rows, "utm_source string, usual double, day date, spend bigint, active int, leads bigint, held_out boolean")


def test_response_follows_the_data(spark):
    expected, quality = budget.budget_response_by_source(response_days(spark, lambda spend: 2 + spend // 10))
    got = rows(expected, "budget_percent", "daily_budget", "expected_leads")
    assert [(p, b) for p, b, _ in got] == [(0, 0.0), (100, 50.0), (150, 75.0), (200, 100.0), (50, 25.0)]
    assert all(leads == pytest.approx(2 + b / 10) for _, b, leads in got)
    assert quality.first()["response"] == "linear" and quality.first()["mean_error"] == pytest.approx(0, abs=1e-9)


@pytest.mark.parametrize("leads_for", [lambda s: int(10 * s ** 0.5), lambda s: 100 - s, lambda s: 0, lambda s: max(0, s - 60)])
def test_response_never_falls(spark, leads_for):
    expected, _ = budget.budget_response_by_source(response_days(spark, leads_for))
    values = [r.expected_leads for r in expected.orderBy("budget_percent").collect()]
    assert len(values) == 5 and values == sorted(values) and values[0] >= 0


def test_response_days_cover_the_calendar(spark):
    visits = visits_df(spark, [("a", "2024-03-04 10:00", "vk", "cpc", "a"), ("b", "2024-03-04 10:00", "tg", "cpc", "a")])
    leads = leads_df(spark, [("a", "1", 1, "2024-03-20 10:00", None, 1), ("b", "2", 1, "2024-03-20 10:00", None, 1)])
    spend = ads(spark, [("2024-03-01 00:00", "vk", "cpc", "a", 10), ("2024-03-03 00:00", "vk", "cpc", "a", 20)],
                [("2024-03-03 00:00", "vk", "cpc", "a", 30), ("2024-03-03 00:00", "free", "cpc", "a", 0)])
    got = rows(budget.daily_response(last_paid_click_per_lead(visits, leads), spend), "utm_source", "usual", "day", "spend", "leads")
    assert got == [("vk", 30.0, dt.date(2024, 3, d), s, n) for d, s, n in ((1, 10, 0), (2, 0, 0), (3, 50, 0), (4, 0, 1))]


def test_correlation_fills_gaps_in_the_calendar(spark):
    visits = visits_df(spark, [("a", "2024-03-01 10:00", "g", "organic", None), ("a", "2024-03-02 10:00", "g", "organic", None),
                               ("b", "2024-03-02 11:00", "g", "organic", None), ("b", "2024-03-02 11:00", "g", "organic", None),
                               ("c", "2024-03-04 10:00", "vk", "cpc", None), ("c", None, "g", "organic", None)])
    spend = ads(spark, [("2024-03-01 00:00", "vk", "cpc", "a", 10), ("2024-03-01 00:00", "vk", "cpc", "a", 10),
                        ("2024-03-09 00:00", "vk", "cpc", "a", 99)])
    got = {r.lag_days: (r.day_pairs, r.correlation) for r in budget.spend_organic_correlation(visits, spend).collect()}
    # Spend 20, 0, 0, 0 and organic visitors 1, 2, 0, 0 on the four days.
    assert set(got) == set(range(15)) and got[4] == (0, None) and got[3] == (1, None)
    assert got[0] == (4, pytest.approx(0.174077655955698)) and got[1] == (3, pytest.approx(1.0)) and got[2] == (2, None)
    empty = budget.spend_organic_correlation(visits_df(spark, []), spend).collect()
    assert len(empty) == 15 and {(r.day_pairs, r.correlation) for r in empty} == {(0, None)}


def test_mismatched_keys_name_the_one_they_should_have(spark):
    visits = visits_df(spark, [("a", None, "VK ", "cpc", "Pro"), ("a", None, "VK ", "cpc", "Pro"), ("b", None, "vk", "cpc", "pro"),
                               ("c", None, "vk", "cpc", "other"), ("d", None, "vk", "cpc", None), ("e", None, "vk\t", "cpc", "pro")])
    spend = ads(spark, [("2024-03-01 00:00", "vk", "cpc", "pro", 1)], [("2024-03-01 00:00", "Vk", "cpc", "pro", 1)])
    assert rows(budget.utm_key_mismatches(visits, spend)) == [("VK ", "cpc", "Pro", "Vk", "cpc", "pro", 2, 1)]


def test_restatement_shows_moved_visitors(spark):
    old = visits_df(spark, [("a", "2024-03-01 10:00", "vk", "cpc", "x"), ("b", "2024-03-01 11:00", "vk", "cpc", "x"),
                            ("c", "2024-03-01 11:00", "ya", "cpc", "x")])
    new = visits_df(spark, [("a", "2024-03-02 10:00", "tg", "cpc", None)])
    sale = leads_df(spark, [("a", "1", 100, "2024-03-01 12:00", DONE, 1)])
    late = leads_df(spark, [("b", "2", None, "2024-03-02 12:00", None, 5)])
    before = last_paid_click_mart(old, sale)
    after = last_paid_click_mart(old.union(new), sale.union(late))
    assert rows(campaign_mart_restatement(before, after)) == [
        (dt.date(2024, 3, 1), "vk", "cpc", "x", -1, 0, -1, -100), (dt.date(2024, 3, 2), "tg", "cpc", None, 1, 0, 0, 0)]
    assert rows(campaign_mart_restatement(after, after)) == []
