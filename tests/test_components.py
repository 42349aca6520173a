"""Skew handling, ingestion, exports, resumable rebuild, streaming, sketches
and the multi-touch and model reports."""

from __future__ import annotations

import itertools
import math
import os

import pytest
from pyspark.sql import functions as F

from paidtrail.operators.attribution import attribute
from paidtrail.operators.lags import lag_pairs
from paidtrail.operators.skew import HOT_KEY_PARTS_CONF
from paidtrail.plans import dashboard, jobs, marts, models, sketches
from paidtrail.plans.incremental import upsert_visitor_mart
from paidtrail.sources import schemas
from paidtrail.sources.ingest import collapse_repeated_rows, one_row_per_lead, stacked_spend
from paidtrail.sources.store import publish_version
from paidtrail.sources.tables import MarketingTables, SchemaMismatch, conform, read_leads, read_visits
from paidtrail.streaming import reports as streaming
from paidtrail.streaming.runner import run_upserting_stream, stream_table
from tests.compare import bag_difference
from tests.conftest import data_root
from tests.fixtures import WON, feed_df, leads_df, visits_df


def bag(df):
    return [tuple(r) for r in df.collect()]


def test_salted_join_gives_the_same_attribution(spark, odd_dir):
    visits, leads = read_visits(spark, odd_dir), read_leads(spark, odd_dir)
    plain = bag(attribute(visits, leads))
    spark.conf.set(HOT_KEY_PARTS_CONF, "1000000000")
    try:
        salted_df = attribute(visits, leads)
        assert "_paidtrail_salt" in salted_df._jdf.queryExecution().analyzed().toString()
        salted = bag(salted_df)
    finally:
        spark.conf.unset(HOT_KEY_PARTS_CONF)
    assert not bag_difference(plain, salted)


def test_conform_rejects_missing_and_mistyped_columns(spark):
    missing = spark.createDataFrame([("a",)], "visitor_id string")
    with pytest.raises(SchemaMismatch, match="missing column visit_date"):
        conform(missing, schemas.VISITS, "visits")
    wrong = spark.createDataFrame([("1", "x", 3)], "lead_id string, visitor_id string, amount int")
    with pytest.raises(SchemaMismatch, match="amount is int"):
        conform(wrong, schemas.LEADS, "leads")


def test_ingestion_rules(spark, odd_dir):
    t = MarketingTables.load(spark, odd_dir)
    visits = collapse_repeated_rows(t.visits)
    assert visits.count() == t.visits.distinct().count()
    leads = one_row_per_lead(t.leads)
    assert leads.count() == t.leads.select("lead_id").distinct().count()
    spend = stacked_spend(t.ads)
    assert spend.count() == sum(df.count() for df in t.ads.values())
    assert spend.columns[0] == "feed"


def test_visitor_export_round_trip(spark, small_dir, scratch_dir):
    t = MarketingTables.load(spark, small_dir)
    path = os.path.join(scratch_dir, "visitor_csv")
    returned = bag(jobs.export_visitor_mart_csv(t.visits, t.leads, path))
    again = bag(jobs.export_visitor_mart_csv(t.visits, t.leads, path))  # overwrites
    assert returned == again
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8") as fh:
        header = fh.readline().strip()
    assert header == ",".join(schemas.VISITOR_MART_COLUMNS)
    back = bag(jobs.read_visitor_export(spark, path))

    def to_millis(row):
        return tuple(v.replace(microsecond=v.microsecond // 1000 * 1000) if hasattr(v, "microsecond") else v
                     for v in row)
    assert [to_millis(r) for r in back] == [to_millis(r) for r in returned]


def test_rebuild_resumes_after_a_stop(spark, small_dir, scratch_dir):
    location = os.path.join(scratch_dir, "rebuild")
    assert jobs.rebuild_marts(spark, small_dir, location, steps=("visits", "leads")) is None
    assert jobs.rebuild_progress(spark, small_dir, location) == ["visits", "leads"]
    resumed = bag(jobs.rebuild_marts(spark, small_dir, location))
    assert jobs.rebuild_progress(spark, small_dir, location) == list(jobs.REBUILD_STEPS)
    fresh = bag(jobs.rebuild_marts(spark, small_dir, os.path.join(scratch_dir, "rebuild2")))
    direct = bag(marts.run_campaign_daily_mart(spark, small_dir))
    assert resumed == fresh
    assert not bag_difference(resumed, direct)


def test_rebuild_attributes_clicks_once(spark, scratch_dir, monkeypatch):
    # made-up rows: no visitor, no date, no source, a repeated visit and a lead that comes twice
    visits = [("a", "2024-03-01 10:00", "vk", "cpc", "x"), ("a", "2024-03-01 10:00", "vk", "cpc", "x"),
              ("b", None, "ya", "cpc", "y"), ("c", "2024-03-02 10:00", None, "cpc", None),
              (None, "2024-03-01 10:00", "vk", "cpc", "x"), ("d", "2024-03-01 10:00", "vk", None, "x")]
    leads = [("a", "1", 10, "2024-03-02 10:00", WON, 142), ("a", "1", 10, "2024-03-02 10:00", WON, 142),
             ("b", "2", 5, "2024-03-02 10:00", WON, 142), ("c", "3", None, "2024-03-03 10:00", None, 143),
             (None, "4", 7, "2024-03-03 10:00", WON, 142)]
    tables = {"visits": visits_df(spark, visits), "leads": leads_df(spark, leads),
              "vk_ads": feed_df(spark, [("2024-03-01 00:00", "vk", "cpc", "x", 7)]), "ya_ads": feed_df(spark, [])}
    for name, df in tables.items():
        df.write.parquet(f"{scratch_dir}/{name}.parquet")
    read = {}

    def publish(df, location):
        read[os.path.basename(location)] = {path.split("/")[-3] for path in df.inputFiles()}
        publish_version(df, location)

    monkeypatch.setattr(jobs, "publish_version", publish)
    got = bag(jobs.rebuild_marts(spark, scratch_dir, f"{scratch_dir}/rebuild"))
    assert read["visitor_mart"] == {"visits", "leads"}
    assert read["campaign_mart"] == {"visitor_mart", "ad_spend"}
    assert not bag_difference(got, bag(marts.run_campaign_daily_mart(spark, scratch_dir)))
    assert len(got) == 3


def test_upsert_reads_the_new_rows_once(spark, scratch_dir):
    # made-up rows: the newest day has no visitor, no source, repeats, and a visitor without paid clicks
    old_visits = [("a", "2024-03-01 10:00", "vk", "cpc", "x"), ("b", None, "ya", "cpc", "y"),
                  ("d", "2024-03-01 10:00", "vk", "cpc", "x")]
    new_visits = [("a", "2024-03-05 10:00", None, "cpc", None), ("a", "2024-03-05 10:00", None, "cpc", None),
                  (None, "2024-03-05 10:00", "vk", "cpc", "x"), ("c", "2024-03-05 10:00", "vk", "organic", "x")]
    old_leads = [("a", "1", 10, "2024-03-02 10:00", WON, 142), ("d", "2", 5, "2024-03-02 10:00", WON, 142)]
    new_leads = [("a", "3", None, "2024-03-05 11:00", None, 143), ("b", "4", 7, "2024-03-05 10:00", WON, 142),
                 (None, "5", 7, "2024-03-05 10:00", WON, 142), ("d", "2", 5, "2024-03-02 10:00", WON, 142)]
    visits, leads = visits_df(spark, old_visits + new_visits), leads_df(spark, old_leads + new_leads)
    visits_df(spark, new_visits).write.parquet(f"{scratch_dir}/new_visits")
    leads_df(spark, new_leads).write.parquet(f"{scratch_dir}/new_leads")
    news = [spark.read.parquet(f"{scratch_dir}/{name}") for name in ("new_visits", "new_leads")]
    want = bag(marts.last_paid_click_mart(visits, leads))

    merged = upsert_visitor_mart(marts.last_paid_click_mart(visits_df(spark, old_visits), leads_df(spark, old_leads)),
                                 visits, leads, *news)
    assert not [path for path in merged.inputFiles() if "/new_" in path]  # only the stored list of their visitors
    assert not bag_difference(bag(merged), want)
    assert not bag_difference(bag(upsert_visitor_mart(merged, visits, leads, *news)), want)
    nothing = [df.limit(0) for df in news]
    assert not bag_difference(bag(upsert_visitor_mart(merged, visits, leads, *nothing)), want)


def test_stream_with_late_files_matches_batch(spark, odd_dir, scratch_dir):
    # the odd visits split into three files, the last holding rows of every day (late arrivals)
    visits = read_visits(spark, odd_dir)
    folder = os.path.join(scratch_dir, "raw")
    (visits.withColumn("part", F.pmod(F.xxhash64("visitor_id", "visit_date"), F.lit(3)))
     .repartition(3, "part").drop("part")
     .write.parquet(os.path.join(folder, "visits.parquet")))
    updates = streaming.visitors_by_day_updates(stream_table(spark, folder, "visits", max_files_per_trigger=1))
    got = run_upserting_stream(spark, "test_visitors_by_day", "t1", updates, ["visit_date"],
                               ["visit_date", "visitor_count"])
    expected = (visits.filter(F.col("visit_date").isNotNull())
                .groupBy(F.to_date("visit_date").alias("visit_date"))
                .agg(F.count_distinct("visitor_id").alias("visitor_count")))
    assert not bag_difference(bag(got), bag(expected))
    # a restart on the same checkpoint reads nothing new and counts nothing twice
    updates = streaming.visitors_by_day_updates(stream_table(spark, folder, "visits", max_files_per_trigger=1))
    again = run_upserting_stream(spark, "test_visitors_by_day", "t1", updates, ["visit_date"],
                                 ["visit_date", "visitor_count"])
    assert not bag_difference(bag(again), bag(expected))


def test_streaming_mart_equals_batch_mart(spark, odd_dir):
    got = bag(streaming.run_stream_last_paid_click(spark, odd_dir))
    assert not bag_difference(got, bag(marts.last_paid_click_mart(read_visits(spark, odd_dir),
                                                                   read_leads(spark, odd_dir))))


def test_sketch_estimates_within_five_percent(spark):
    path = os.path.join(data_root(), "sf0.01")
    visits = read_visits(spark, path)
    exact = dashboard.visitors_total(visits).first()[0]
    estimate = sketches.approx_visitors_total(visits).first()[0]
    assert abs(estimate - exact) <= 0.05 * exact
    exact_days = {r.visit_date: r.visitor_count for r in streaming.visitors_by_day_updates(visits).collect()}
    for r in sketches.approx_visitors_by_day(visits).collect():
        assert abs(r.visitor_count_estimate - exact_days[r.visit_date]) <= 0.05 * exact_days[r.visit_date]
    assert set(exact_days) == {r.visit_date for r in sketches.approx_visitors_by_day(visits).collect()}


def test_estimated_days_to_close_lie_at_the_ninth_decile(spark, small_dir):
    visits, leads = read_visits(spark, small_dir), read_leads(spark, small_dir)
    days = sorted(r.days_passed for r in lag_pairs(visits, leads).select("days_passed").collect())
    estimate = sketches.approx_days_to_close_p90(visits, leads).first()[0]
    assert len(days) >= 9 and estimate == days[(9 * len(days) + 9) // 10 - 1]


def test_models_fill_every_row(spark, small_dir):
    visits, leads = read_visits(spark, small_dir), read_leads(spark, small_dir)
    scores, quality = models.lead_purchase_propensity(models.lead_features(visits, leads))
    got = scores.collect()
    assert len(got) == leads.select("lead_id").distinct().count()
    assert all(0.0 <= r.purchase_score <= 1.0 for r in got)
    assert quality.first().metric == "area_under_roc"
    forecast, _ = models.daily_visitors_forecast(models.daily_paid_visitors(visits))
    days = [r.day for r in forecast.collect()]
    last = visits.agg(F.max(F.to_date("visit_date"))).first()[0]
    assert len(days) == 14 and days[0] > last and all(r.forecast_visitors >= 0 for r in forecast.collect())


def test_hot_key_list_is_bounded(spark, odd_dir):
    from paidtrail.operators.skew import hot_keys
    visits = read_visits(spark, odd_dir)
    keys = {r.visitor_id for r in hot_keys(visits, ["visitor_id"], parts=20).collect()}
    counts = {r.visitor_id: r["count"] for r in visits.groupBy("visitor_id").count().collect()}
    assert keys == {v for v, n in counts.items() if 20 * n >= sum(counts.values())} and 0 < len(keys) <= 20


def test_salted_left_join_keeps_unmatched_rows(spark):
    from paidtrail.operators.skew import salted_join
    many = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 0), (None, 0)], "k int, v int")
    few = spark.createDataFrame([(1, "a")], "k int, w string")
    got = salted_join(many, few, ["k"], salt_by=["v"], parts=2, how="left").collect()
    assert len(got) == 52 and sum(r.w == "a" for r in got) == 50


def test_csv_export_reads_back_equal(spark, scratch_dir):
    from paidtrail.sources.export import read_csv, write_csv
    texts = [" vk", "vk ", 'say "hi"', "", None, "back\\slash", "two\nlines", "a,b", '"', " "]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, source string")
    write_csv(df, f"{scratch_dir}/csv", [F.col("n")])
    assert [r.source for r in read_csv(spark, f"{scratch_dir}/csv", df.schema).orderBy("n").collect()] == texts


def test_forecast_follows_the_last_visit_and_short_history(spark):
    from datetime import date, timedelta
    from paidtrail.plans.models import daily_visitors_forecast
    start = date(2024, 3, 1)
    daily = spark.createDataFrame([(start + timedelta(i), 5 + i) for i in range(10)], "day date, visitors bigint")
    forecast, quality = daily_visitors_forecast(daily, last_day=date(2024, 3, 15))
    assert [r.day for r in forecast.collect()] == [date(2024, 3, 16) + timedelta(i) for i in range(14)]
    assert quality.first().value is None


def test_streaming_mart_over_many_batches(spark, odd_dir, scratch_dir):
    # The odd tables split by a hash into four files each, so visits and leads
    # of one visitor arrive in different batches and out of time order.
    folder = os.path.join(scratch_dir, "split")
    for name, reader in (("visits", read_visits), ("leads", read_leads)):
        df = reader(spark, odd_dir)
        (df.withColumn("part", F.pmod(F.xxhash64(*df.columns), F.lit(4)))
         .repartition(4, "part").drop("part")
         .write.parquet(os.path.join(folder, f"{name}.parquet")))
    got = bag(streaming.run_stream_last_paid_click(spark, folder, max_files_per_trigger=1, run_key="split"))
    expected = bag(marts.last_paid_click_mart(read_visits(spark, odd_dir), read_leads(spark, odd_dir)))
    assert not bag_difference(got, expected)
