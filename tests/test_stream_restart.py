"""Streaming reports go on with added files, and start afresh where an earlier file changed."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException

from paidtrail.plans.marts import last_paid_click_mart
from paidtrail.session import checkpoint_dir
from paidtrail.sources.store import publish_version
from paidtrail.sources.tables import read_leads, read_visits
from paidtrail.streaming import reports
from paidtrail.streaming.reports import apply_mart_batch
from paidtrail.streaming.runner import STATE_LAYOUT, stream_key
from tests.fixtures import LEADS, VISITS, WON, leads_df, visits_df


def visitors(spark, folder):
    return [r.visitor_count for r in reports.run_stream_visitors_by_day(spark, folder).collect()]


def batches(spark, report, key):
    """Micro-batches committed under a key."""
    root = f"{checkpoint_dir(spark)}/paidtrail-streams-{STATE_LAYOUT}/{report}".removeprefix("file:")
    own, = [d for d in os.listdir(root) if d.startswith(key)]
    return len([f for f in os.listdir(f"{root}/{own}/commits") if f.isdigit()])


def test_only_added_files_are_read(spark, scratch_dir):
    first, more = [("a", "2024-03-01 10:00", "vk", "cpc", "x"), ("b", "2024-03-02 10:00", "vk", "cpc", "x")], [
        ("a", "2024-03-01 12:00", "vk", "cpc", "x"), ("c", "2024-03-01 09:00", "ya", "cpc", "x")]
    path = f"{scratch_dir}/visits.parquet"
    visits_df(spark, first).coalesce(1).write.parquet(path)
    assert visitors(spark, scratch_dir) == [1, 1]
    key = stream_key(spark, "visitors_by_day", scratch_dir, ["visits"])
    visits_df(spark, more).coalesce(1).write.mode("append").parquet(path)
    assert visitors(spark, scratch_dir) == [2, 1] == visitors(spark, scratch_dir)
    assert stream_key(spark, "visitors_by_day", scratch_dir, ["visits"]) == key
    assert batches(spark, "visitors_by_day", key) == 2

    visits_df(spark, more).coalesce(1).write.mode("overwrite").parquet(path)
    assert visitors(spark, scratch_dir) == [2]
    assert stream_key(spark, "visitors_by_day", scratch_dir, ["visits"]) != key


def test_visitor_mart_goes_on_with_added_files(spark, scratch_dir):
    for part in (slice(0, None, 2), slice(1, None, 2)):
        visits_df(spark, VISITS[part]).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/visits.parquet")
        leads_df(spark, LEADS[part]).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/leads.parquet")
        got = reports.run_stream_last_paid_click(spark, scratch_dir)
        want = last_paid_click_mart(read_visits(spark, scratch_dir), read_leads(spark, scratch_dir))
        assert sorted(map(str, got.collect())) == sorted(map(str, want.select(*got.columns).collect()))


def test_visitor_mart_ranks_the_visits_of_a_batch_once(spark, scratch_dir, monkeypatch):
    # made-up rows: no visitor, no date, no source, repeats, a late click and a batch without paid clicks
    batches = [([("a", "2024-03-03 10:00", "vk", "cpc", "x"), ("b", "2024-03-01 10:00", None, "cpc", None),
                 ("a", "2024-03-09 10:00", "vk", "organic", "x"), (None, "2024-03-01 10:00", "vk", "cpc", "x")],
                [("a", "1", 10, "2024-03-04 10:00", WON, 142), ("c", "2", None, "2024-03-05 10:00", None, 143)]),
               ([("a", "2024-03-10 10:00", "vk", "organic", "x"), ("c", "2024-03-01 10:00", "vk", None, "x")],
                [("a", "1", 10, "2024-03-04 10:00", WON, 142), (None, "3", 5, "2024-03-04 10:00", WON, 142)]),
               ([("a", "2024-03-01 10:00", "ya", "cpc", "y"), ("b", None, "ya", "cpc", "y"),
                 ("c", "2024-03-05 10:00", "ya", "cpc", "y"), ("c", "2024-03-05 10:00", "ya", "cpc", "y")],
                [("b", "4", 7, "2024-03-02 10:00", WON, 142)])]
    plans = []

    def publish(df, location):
        if location.endswith("open_leads"):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        publish_version(df, location)

    monkeypatch.setattr(reports, "publish_version", publish)
    for visits, leads in batches:
        visits_df(spark, visits).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/visits.parquet")
        leads_df(spark, leads).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/leads.parquet")
        got = reports.run_stream_last_paid_click(spark, scratch_dir)
        want = last_paid_click_mart(read_visits(spark, scratch_dir), read_leads(spark, scratch_dir))
        assert sorted(map(str, got.collect())) == sorted(map(str, want.select(*got.columns).collect()))
    assert len(plans) == 3 and not any("medium" in plan for plan in plans)


def test_visitor_mart_stores_only_rows_that_can_change_it(spark, scratch_dir, monkeypatch):
    stored = []

    def apply(session, batch, *where):
        stored.extend(batch.collect())
        assert not {"landing_page", "content"} & set(batch.columns)
        apply_mart_batch(session, batch, *where)

    monkeypatch.setattr(reports, "apply_mart_batch", apply)
    visits_df(spark, [*VISITS, (None, "2023-06-01 09:00", "vk", "cpc", "a")]).write.parquet(f"{scratch_dir}/visits.parquet")
    leads_df(spark, [*LEADS, (None, "L7", 1, "2023-06-05 12:00", WON, 142)]).write.parquet(f"{scratch_dir}/leads.parquet")
    got = reports.run_stream_last_paid_click(spark, scratch_dir)
    want = last_paid_click_mart(read_visits(spark, scratch_dir), read_leads(spark, scratch_dir))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.select(*got.columns).collect()))
    paid = [v for v in VISITS if v[3] not in (None, "organic")]
    assert sorted(r.kind for r in stored) == ["lead"] * len(LEADS) + ["visit"] * len(paid)


def test_visitor_mart_is_whole_after_a_stop_between_its_two_tables(spark, scratch_dir, monkeypatch):
    def arrive(visits, leads):
        visits_df(spark, visits).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/visits.parquet")
        leads_df(spark, leads).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/leads.parquet")

    def stop(df, location):
        if location.endswith("open_leads"):
            raise RuntimeError("stopped")
        publish_version(df, location)

    arrive([("a", "2024-03-01 10:00", "vk", "cpc", "x")],
           [("a", "1", 10, "2024-03-02 10:00", WON, 142), ("b", "2", 5, "2024-03-04 10:00", WON, 142)])
    reports.run_stream_last_paid_click(spark, scratch_dir)
    arrive([("a", "2024-03-03 10:00", "ya", "cpc", "y")], [("a", "3", 7, "2024-03-05 10:00", WON, 142)])
    with monkeypatch.context() as patched:
        patched.setattr(reports, "publish_version", stop)
        with pytest.raises(StreamingQueryException, match="stopped"):
            reports.run_stream_last_paid_click(spark, scratch_dir)
    for visits in ([("b", "2024-03-04 09:00", "vk", "cpc", "x")], [("a", "2024-03-04 10:00", "vk", "cpc", "x")]):
        arrive(visits, [])
        got = reports.run_stream_last_paid_click(spark, scratch_dir)
        want = last_paid_click_mart(read_visits(spark, scratch_dir), read_leads(spark, scratch_dir))
        assert sorted(map(str, got.collect())) == sorted(map(str, want.select(*got.columns).collect()))
