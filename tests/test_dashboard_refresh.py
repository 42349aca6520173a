"""The dashboard job stores the same fourteen tables as the single reports, and the load profile flags broken promises."""

from __future__ import annotations

from paidtrail.plans import audits, jobs
from paidtrail.plans.catalog import REPORTS
from paidtrail.sources.tables import MarketingTables
from tests.compare import bag_difference
from tests.fixtures import leads_df, visits_df


def test_each_dataset_equals_its_report(spark, small_dir, scratch_dir):
    summary = jobs.refresh_dashboard(spark, MarketingTables.load(spark, small_dir), scratch_dir).collect()
    assert len(summary) == 14
    for row in summary:
        stored = [tuple(r) for r in spark.read.parquet(row.path).collect()]
        single = [tuple(r) for r in REPORTS[row.dataset](spark, small_dir).collect()]
        assert len(stored) == row.rows and not bag_difference(stored, single), row.dataset


def test_profile_counts_nulls_and_flags_broken_promises(spark):
    tables = {"visits": visits_df(spark, [("a", None, "vk", "cpc", None), (None, None, "vk", "cpc", "x")]),
              "leads": leads_df(spark, [("a", "1", None, "2024-03-01 10:00", None, 1)])}
    profile = audits.table_profile(tables)
    nulls = {(r.table_name, r.column_name): r.null_count for r in profile.collect()}
    assert nulls["visits", "campaign"] == 1 and nulls["visits", "source"] == 0 and nulls["leads", "amount"] == 1
    assert [(r.table_name, r.column_name) for r in audits.broken_promises(profile).collect()] == [("visits", "visitor_id")]
