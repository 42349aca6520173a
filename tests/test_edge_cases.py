"""Edge cases of the attribution rules, rounding, folding and lag quantiles.

All tables here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from paidtrail.functions.columns import capitalize_first, rounded_ratio, week_of_month
from paidtrail.operators.attribution import attribute, winning_visits
from paidtrail.operators.lags import lag_deciles, lag_histogram, lag_quantile
from paidtrail.plans import dashboard, marts
from paidtrail.sources import schemas
from tests.fixtures import feed_df, leads_df, visits_df

WON = "Успешная продажа"


def test_tied_instant_goes_to_smallest_source(spark):
    visits = visits_df(spark, [("a", "2024-03-01 10:00", "yandex", "cpc", "x"),
                               ("a", "2024-03-01 10:00", "vk", "cpc", "x"),
                               ("a", "2024-03-01 10:00", None, "cpc", "x")])
    assert winning_visits(visits).first().source == "vk"


def test_null_visit_date_wins_and_gets_no_lead(spark):
    visits = visits_df(spark, [("a", "2024-03-01 10:00", "vk", "cpc", "x"),
                               ("a", None, "yandex", "cpc", "y")])
    leads = leads_df(spark, [("a", "1", 10, "2024-03-02 10:00", WON, 142)])
    row = attribute(visits, leads).first()
    assert row.visit_date is None and row.utm_source == "yandex" and row.lead_id is None


def test_repeated_rows_change_nothing(spark):
    base = [("a", "2024-03-01 10:00", "vk", "cpc", "x"), ("b", "2024-03-02 10:00", "ya", "cpm", "y")]
    leads = [("a", "1", 10, "2024-03-02 10:00", WON, 142), ("b", "2", 5, "2024-03-03 10:00", None, 143)]
    once = attribute(visits_df(spark, base), leads_df(spark, leads))
    twice = attribute(visits_df(spark, base * 3), leads_df(spark, leads * 2))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_key_in_both_feeds(spark):
    visits = visits_df(spark, [("a", "2024-03-01 10:00", "vk", "cpc", "x")])
    leads = leads_df(spark, [("a", "1", 10, "2024-03-02 10:00", WON, 142)])
    equal = {"vk_ads": feed_df(spark, [("2024-03-01 00:00", "vk", "cpc", "x", 7)]),
             "ya_ads": feed_df(spark, [("2024-03-01 00:00", "vk", "cpc", "x", 7)])}
    rows = marts.campaign_daily_mart(visits, leads, equal).collect()
    assert [(r.total_cost, r.visitors_count, r.revenue) for r in rows] == [(7, 2, 20)]
    differ = {"vk_ads": feed_df(spark, [("2024-03-01 00:00", "vk", "cpc", "x", 7)]),
              "ya_ads": feed_df(spark, [("2024-03-01 00:00", "vk", "cpc", "x", 8)])}
    rows = marts.campaign_daily_mart(visits, leads, differ).collect()
    assert sorted((r.total_cost, r.visitors_count) for r in rows) == [(7, 1), (8, 1)]


def test_conversion_without_leads_and_roi_of_zero_revenue(spark):
    visits = visits_df(spark, [("a", "2024-03-01 10:00", "vk", "cpc", "x")])
    no_leads = leads_df(spark, [("zz", "1", 0, "2024-03-02 10:00", None, 143)])
    ads = {"vk_ads": feed_df(spark, [("2024-03-01 00:00", "vk", "cpc", "x", 50)]),
           "ya_ads": feed_df(spark, [("2024-03-05 00:00", "yandex", "cpc", "x", 1)])}
    rollup = dashboard.day_grain_rollup(visits, no_leads, ads)
    assert [tuple(r) for r in dashboard.conversion_rates(rollup).collect()] == [(D("0.00"), None)]
    zero_amount = leads_df(spark, [("a", "1", 0, "2024-03-02 10:00", WON, 143)])
    rollup = dashboard.day_grain_rollup(visits, zero_amount, ads)
    roi = dashboard.unit_economics_by_source(rollup).first().roi
    assert roi == D("-100.00")


def test_long_tail_threshold(spark):
    rows = [("v", "2024-03-01 10:00", "bing", "organic", None)] * 999 + \
           [("w", "2024-03-01 10:00", "duck", "organic", None)] * 1000
    got = [tuple(r) for r in dashboard.visits_by_source(visits_df(spark, rows)).collect()]
    assert got == [("Duck", 1000), ("other", 999)]


def test_source_label_rules(spark):
    df = spark.createDataFrame([(s,) for s in ["partner-network", "bing", "Yandex-Direct", "tg", " vk",
                                               "facebook.com", None, ""]], "source string")
    labels = [r[0] for r in df.select(dashboard.source_label("source")).collect()]
    assert labels == ["Twitter", "Bing", "Yandex", "Telegram", "Vkontakte", "Facebook", None, ""]


def test_exact_rounding(spark):
    df = spark.createDataFrame([(201, 200), (-201, 200), (2300, 160), (49999, 9999801), (5, 0), (1, 3)],
                               "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio("n", "d")).collect()]
    assert got == [D("1.01"), D("-1.01"), D("14.38"), D("0.00"), None, D("0.33")]
    pct = df.select(rounded_ratio("n", "d", scale_by=100)).first()[0]
    assert pct == D("100.50")


def test_capitalize_keeps_the_rest(spark):
    df = spark.createDataFrame([("vKontakte",), ("a",), (None,)], "s string")
    assert [r[0] for r in df.select(capitalize_first("s")).collect()] == ["VKontakte", "A", None]


def test_week_of_month_blocks(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, d, 1),) for d in (1, 7, 8, 28, 29, 31)],
                               "t timestamp_ntz")
    assert [r[0] for r in df.select(week_of_month("t")).collect()] == ["1", "1", "2", "4", "5", "5"]


def _lag_tables(spark, lags):
    visits = visits_df(spark, [(f"p{i}", dt.datetime(2024, 3, 1, 12), "x", "organic", None)
                               for i in range(len(lags))])
    leads = leads_df(spark, [(f"p{i}", f"L{i}", 1, dt.datetime(2024, 3, 1, 12) + dt.timedelta(days=lag), WON, 142)
                             for i, lag in enumerate(lags)])
    return visits, leads


@pytest.mark.parametrize("n, expected", [(8, None), (9, 9), (10, 9), (15, 14)])
def test_p90_of_lags(spark, n, expected):
    visits, leads = _lag_tables(spark, list(range(1, n + 1)))
    assert lag_quantile(lag_histogram(visits, leads)).first()[0] == expected


def test_deciles_match_ntile(spark):
    lags = [0, 0, 0, 1, 1, 2, 3, 3, 3, 3, 5, 8, 8, 13, 21, 21, 21, 40, 41, 60, 61, 62, 90]
    visits, leads = _lag_tables(spark, lags)
    got = [tuple(r) for r in lag_deciles(lag_histogram(visits, leads)).collect()]
    n = len(lags)
    q, m = divmod(n, 10)
    expected, start = [], 0
    for b in range(1, 11):
        size = q + (1 if b <= m else 0)
        part = sorted(lags)[start:start + size]
        start += size
        if part:
            expected.append((b, len(part), min(part), max(part)))
    assert got == expected


def test_empty_tables(spark):
    visits = spark.createDataFrame([], schemas.VISITS)
    leads = spark.createDataFrame([], schemas.LEADS)
    ads = {"vk_ads": spark.createDataFrame([], schemas.AD_SPEND), "ya_ads": spark.createDataFrame([], schemas.AD_SPEND)}
    assert dashboard.visitors_total(visits).first()[0] == 0
    assert dashboard.leads_total(leads).first()[0] == 0
    assert [tuple(r) for r in dashboard.conversion_rates(dashboard.day_grain_rollup(visits, leads, ads)).collect()] \
        == [(None, None)]
    assert [tuple(r) for r in dashboard.days_to_close_p90(visits, leads).collect()] == [(None,)]
    assert sorted(tuple(r) for r in dashboard.sales_funnel(visits, leads).collect()) == \
        [("leads", 0), ("purchased_leads", 0), ("visitors", 0)]
    assert marts.campaign_daily_mart(visits, leads, ads).count() == 0


def test_filtering_reported_sources_after_ranking(spark):
    # the last paid click is telegram, so vk gets nothing even though it was clicked first
    visits = visits_df(spark, [("a", "2024-03-01 10:00", "vk", "cpc", "x"),
                               ("a", "2024-03-02 10:00", "telegram", "cpc", "x")])
    leads = leads_df(spark, [("a", "1", 10, "2024-03-03 10:00", WON, 142)])
    ads = {"vk_ads": feed_df(spark, [("2024-03-01 00:00", "vk", "cpc", "x", 50)]),
           "ya_ads": feed_df(spark, [("2024-03-01 00:00", "yandex", "cpc", "x", 5)])}
    rollup = dashboard.day_grain_rollup(visits, leads, ads)
    assert dashboard.unit_economics_by_source(rollup).count() == 0
    assert rollup.filter(F.col("utm_source") == "telegram").first().leads_count == 1


def test_roi_reading_for_groups_without_revenue(spark):
    from paidtrail.operators.rollup import unit_economics
    rollup = spark.createDataFrame(
        [(dt.date(2024, 3, 1), "vk", "cpc", "x", 40, 1, 0, 0, None)],
        "visit_date date, utm_source string, utm_medium string, utm_campaign string, total_cost long, "
        "visitors_count long, leads_count long, purchases_count long, revenue long")
    assert unit_economics(rollup, ["utm_source"]).first().roi == D("0.00")
    assert unit_economics(rollup, ["utm_source"], missing_revenue_as_zero=True).first().roi == D("-100.00")


def test_spend_anomalies_follow_each_ads_own_recent_days(spark):
    from paidtrail.plans.audits import spend_anomalies_by_ad

    def feed(rows):
        # (ad_id, day of March 2024, daily_spent); the spend rows are made up.
        return spark.createDataFrame(
            [(ad, 1, "made-up campaign", "src", "cpc", "c", "ad", dt.datetime(2024, 3, d, 9), spent)
             for ad, d, spent in rows], schemas.AD_SPEND)

    vk = feed([(1, 1, 100), (1, 2, 100), (1, 3, 100), (1, 4, 100), (1, 5, 300), (1, 6, 100),
               (1, 20, 5000),                                    # nothing in the week before
               (2, 1, 50), (2, 2, 50), (2, 3, 50), (2, 4, 50), (2, 4, -50),  # refund the same day
               (3, 1, 10), (3, 2, 10), (3, 3, 10), (3, 4, None), (3, 5, 10),
               (4, 1, 100), (4, 2, 100), (4, 3, 100), (4, 4, 120)])  # too small a change
    ya = feed([(1, 2, 300), (1, 3, 300), (1, 4, 300), (1, 5, 300)])     # same ad id, other feed
    got = [tuple(r) for r in spend_anomalies_by_ad({"vk_ads": vk, "ya_ads": ya}).collect()]
    assert got == [("vk_ads", 1, dt.date(2024, 3, 5), 300, 1, 4, 100.0, 0.0, 200.0),
                   ("vk_ads", 2, dt.date(2024, 3, 4), 0, 2, 3, 50.0, 0.0, -50.0)]
