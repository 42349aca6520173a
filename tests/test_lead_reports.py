"""Lead-level reports on made-up tables, with answers worked out by hand."""

from __future__ import annotations

import pytest

from paidtrail.operators import asof
from paidtrail.plans import leads as reports
from paidtrail.sources import schemas
from tests.fixtures import DONE, leads_df, ts, visits_df


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def changes_df(spark, changes):
    return spark.createDataFrame([(lead, ts(at), status) for lead, at, status in changes], schemas.LEAD_CHANGES)


@pytest.fixture(scope="module")
def clicks(spark):
    return visits_df(spark, [
        ("a", "2024-03-01 10:00", "vk", "cpc", "x"),
        ("a", "2024-03-01 10:30", "ya", "cpc", "x"),
        ("a", "2024-03-01 10:30", "ya", "cpc", None),     # same instant: x before NULL
        ("a", "2024-03-01 10:30", "ya", "cpc", "x"),      # repeated row
        ("a", "2024-03-01 10:45", "google", "organic", None),
        ("a", "2024-03-05 09:00", "tg", "social", "y"),   # after L1 and L2
        ("b", "2024-03-02 08:00", None, "cpc", "z"),
        ("b", None, "vk", "cpc", "z"),                    # wins the visitor mart, never a lead's click
        ("c", "2024-03-02 08:00", "google", "organic", None),
    ])


@pytest.fixture(scope="module")
def sales(spark):
    once = [
        ("a", "L0", 5, "2024-03-01 10:20", None, 1),      # between two clicks of one hour
        ("a", "L1", 10, "2024-03-01 10:30", DONE, 1),     # at the click's very instant
        ("a", "L2", None, "2024-03-03 12:00", None, 142),  # days later
        ("a", "L3", 7, "2024-03-05 09:00", None, 143),
        ("a", "L9", 1, "2024-03-01 09:59", None, 1),      # before every click, in the same hour as none
        ("b", "L4", 20, "2024-04-01 00:00", None, 142),
        ("c", "L5", 30, "2024-04-01 00:00", None, 142),   # organic visits only
        (None, "L6", 40, "2024-04-01 00:00", None, 142),
    ]
    return leads_df(spark, once + once[:3])


def test_each_lead_keeps_its_own_click(clicks, sales):
    got = rows(reports.last_paid_click_per_lead(clicks, sales),
               "lead_id", "visit_date", "utm_source", "utm_medium", "utm_campaign", "in_visitor_mart")
    assert got == [
        ("L0", ts("2024-03-01 10:00"), "vk", "cpc", "x", False),
        ("L1", ts("2024-03-01 10:30"), "ya", "cpc", "x", False),
        ("L2", ts("2024-03-01 10:30"), "ya", "cpc", "x", False),
        ("L3", ts("2024-03-05 09:00"), "tg", "social", "y", True),
        ("L4", ts("2024-03-02 08:00"), None, "cpc", "z", False),
        ("L5", None, None, None, None, False),
        ("L6", None, None, None, None, False),
        ("L9", None, None, None, None, False),
    ]


def test_click_operator_leaves_out_leads_without_one(clicks, sales):
    assert rows(asof.latest_clicks(clicks, sales.distinct()), "lead_id") == [("L0",), ("L1",), ("L2",), ("L3",), ("L4",)]


def test_paths_merge_equal_neighbours(spark, clicks, sales):
    assert set(rows(reports.conversion_paths(clicks, sales))) == {
        ("(none)", 1, 1, 20), ("Vkontakte", 1, 0, 5), ("Vkontakte > Yandex", 2, 2, 10), ("Vkontakte > Yandex > Telegram", 1, 0, 7)}
    back = visits_df(spark, [("a", f"2024-03-0{1 + i // 20} {i % 20:02}:00", source, "cpc", None)
                             for i, source in enumerate(["vk"] * 25 + ["ya"] * 3 + ["VK "] + ["tg"] * 9)])
    one = leads_df(spark, [("a", "L", 3, "2024-05-01 00:00", None, 1)])
    assert rows(reports.conversion_paths(back, one)) == [("Vkontakte > Yandex > Vkontakte > Telegram", 1, 0, 3)]


def test_landing_pages_count_later_leads_only(spark):
    visit = [("a", "2024-03-01 10:00", "/p?x=1"), ("a", "2024-03-03 10:00", "/p"), ("a", "2024-03-05 10:00", "/late"),
             ("b", "2024-03-01 10:00", "/p"), ("b", None, "/undated"), ("c", "2024-03-01 10:00", None)]
    visits = spark.createDataFrame([(v, d and ts(d), page, None, None, None, None) for v, d, page in visit], schemas.VISITS)
    leads = leads_df(spark, [("a", "1", 1, "2024-03-02 00:00", None, 142), ("a", "2", 1, "2024-03-04 00:00", None, 1),
                             ("b", "3", 1, "2024-02-01 00:00", None, 142)])
    assert rows(reports.landing_page_conversion(visits, leads)) == [
        ("/late", 1, 1, 0, 0), ("/p", 3, 2, 1, 1), ("/undated", 1, 1, 0, 0), (None, 1, 1, 0, 0)]


def test_history_has_no_gaps(spark):
    changes = changes_df(spark, [
        ("1", "2024-03-02 00:00", 5), ("1", "2024-03-01 00:00", 5),                   # late row, same status
        ("1", "2024-03-03 00:00", 143), ("1", "2024-03-03 00:00", 142),               # one instant: the smaller counts
        ("1", "2024-03-04 00:00", 5), ("1", "2024-03-04 00:00", 5), ("2", "2024-03-04 00:00", 7)])
    assert rows(reports.lead_status_history(changes)) == [
        ("1", 142, ts("2024-03-03 00:00"), ts("2024-03-04 00:00")),
        ("1", 5, ts("2024-03-01 00:00"), ts("2024-03-03 00:00")),
        ("1", 5, ts("2024-03-04 00:00"), None),
        ("2", 7, ts("2024-03-04 00:00"), None)]


def test_time_to_close_uses_the_last_closing(spark):
    leads = leads_df(spark, [("v", str(i), 1, "2024-03-10 23:00", None, 1) for i in range(12)] * 2)
    won = [(str(i), f"2024-03-{10 + i} 01:00", 142) for i in range(10)]
    reopened = [("10", "2024-03-11 00:00", 142), ("10", "2024-03-12 00:00", 5)]
    lost = [("11", "2024-03-11 00:00", 142), ("11", "2024-03-09 00:00", 5), ("11", "2024-03-20 00:00", 143)]
    unknown = [("99", "2024-03-20 00:00", 143)]
    got = rows(reports.lead_time_to_close(leads, changes_df(spark, won + reopened + lost + unknown)))
    assert got == [("group", "lost", 1, 10.0, 10, 10), ("group", "won", 10, 4.5, 4, 8)]


@pytest.mark.parametrize("job", [reports.last_paid_click_per_lead, reports.conversion_paths, reports.landing_page_conversion])
def test_empty_tables(spark, job):
    assert job(visits_df(spark, []), leads_df(spark, [])).collect() == []


def test_a_written_table_outlives_the_next_write(spark):
    from paidtrail.sources.store import write_table
    first = write_table(spark.range(3), "rewritten")
    second = write_table(spark.range(5), "rewritten")
    assert (first.count(), second.count()) == (3, 5)
