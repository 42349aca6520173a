"""Cost, revenue and conversion reports beyond the dashboard's fixed views.

All of them start from the same two inputs as the dashboard: attribution
(last paid click) and the per-feed daily spend, so they share one plan shape:
attribution reduced to day x UTM key, then joined to spend, then regrouped.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paidtrail.functions.columns import (PURCHASE_REASON_LOWER, day, month_start, ratio_or_zero,
                                         rounded_ratio, week_start)
from paidtrail.operators.attribution import attribute
from paidtrail.operators.rollup import campaign_rollup, conversion, group_sums, unit_economics
from paidtrail.operators.spend import consolidate_spend, tag_feeds
from paidtrail.plans.dashboard import REPORTED_SOURCES, day_grain_rollup
from paidtrail.plans.marts import last_paid_click_mart
from paidtrail.sources.schemas import UTM_KEYS
from paidtrail.sources.tables import MarketingTables


def unit_economics_all_campaigns(rollup_lower: DataFrame) -> DataFrame:
    """Unit economics for every paid UTM key, NULL keys grouping together."""
    return unit_economics(rollup_lower, list(UTM_KEYS))


def unit_economics_by_month_source(rollup: DataFrame) -> DataFrame:
    reported = rollup.filter(F.col("utm_source").isin(*REPORTED_SOURCES))
    return unit_economics(reported.withColumn("month_start", month_start("visit_date")),
                          ["month_start", "utm_source"])


def unit_economics_by_day_source(rollup: DataFrame) -> DataFrame:
    return unit_economics(rollup, ["visit_date", "utm_source"])


def conversion_rates_by_source(rollup: DataFrame) -> DataFrame:
    sums = group_sums(rollup, ["utm_source"])
    return conversion(sums, ["utm_source", "visitors", "leads", "purchases"])


def network_weekly_economics(rollup: DataFrame) -> DataFrame:
    """Per reported ad network and Monday-based week: spend, attributed funnel,
    cost per lead, ROI and the spend change against the network's previous
    week with spend rows (NULL for its first week or a zero previous spend).

    The week-over-week window is partitioned by network over weekly rows,
    so it holds one row per week, whatever the traffic.
    """
    reported = rollup.filter(F.col("utm_source").isin(*REPORTED_SOURCES))
    weekly = group_sums(reported.withColumn("week_start", week_start("visit_date")), ["week_start", "utm_source"])
    # Visitors whose winning click has no date form a NULL week; it has no
    # previous week and is no other week's previous one.
    previous = Window.partitionBy("utm_source").orderBy(F.col("week_start").asc_nulls_last())
    previous_cost = F.when(F.col("week_start").isNotNull(), F.lag("cost").over(previous))
    return (weekly.withColumn("previous_cost", previous_cost)
            .select("week_start", "utm_source", "cost", "visitors", "leads", "purchases", "revenue",
                    ratio_or_zero("cost", "leads").alias("cpl"),
                    ratio_or_zero(F.col("revenue") - F.col("cost"), "cost", scale_by=100).alias("roi"),
                    rounded_ratio(F.col("cost") - F.col("previous_cost"), "previous_cost", scale_by=100)
                    .alias("cost_change_pct"))
            .orderBy("utm_source", F.col("week_start").asc_nulls_last()))


def cumulative_spend_revenue_by_day(mart: DataFrame, ads: Mapping[str, DataFrame]) -> DataFrame:
    """Daily spend and attributed revenue with running totals.

    Both sides are reduced to one row per day before they meet, so the
    running-total window runs over days (bounded by the calendar), never
    over visitors or spend rows.
    """
    spend = (tag_feeds({n: df.select("campaign_date", "daily_spent") for n, df in ads.items()})
             .groupBy(day("campaign_date").alias("day"))
             .agg(F.coalesce(F.sum("daily_spent"), F.lit(0)).cast("long").alias("spend")))
    revenue = (mart.filter(F.col("visit_date").isNotNull())
               .groupBy(day("visit_date").alias("day"))
               .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("revenue")))
    days = spend.join(revenue, "day", "full").select(
        "day", F.coalesce("spend", F.lit(0)).alias("spend"), F.coalesce("revenue", F.lit(0)).alias("revenue"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.withColumn("cum_spend", F.sum("spend").over(running).cast("long"))
            .withColumn("cum_revenue", F.sum("revenue").over(running).cast("long"))
            .orderBy("day"))


def unattributed_spend(mart: DataFrame, ads: Mapping[str, DataFrame]) -> DataFrame:
    """Per-feed daily spend rows whose day and UTM key match no attributed visitor."""
    spend = consolidate_spend(ads, with_feed=True)
    keys = (mart.select(day("visit_date").alias("campaign_date"), *UTM_KEYS)
            .filter(F.col("campaign_date").isNotNull()).distinct())
    return (spend.join(keys, ["campaign_date", *UTM_KEYS], "left_anti")
            .select("feed", "campaign_date", *UTM_KEYS, "daily_spent")
            .orderBy("feed", "campaign_date", *[F.col(k).asc_nulls_last() for k in UTM_KEYS]))


def spend_reconciliation_by_source(campaign_mart: DataFrame, ads: Mapping[str, DataFrame]) -> DataFrame:
    """Feed spend against spend carried into the campaign mart, per utm_source."""
    feed = (tag_feeds({n: df.select("utm_source", "daily_spent") for n, df in ads.items()})
            .groupBy("utm_source")
            .agg(F.coalesce(F.sum("daily_spent"), F.lit(0)).cast("long").alias("feed_spend")))
    carried = (campaign_mart.groupBy("utm_source")
               .agg(F.coalesce(F.sum("total_cost"), F.lit(0)).cast("long").alias("mart_spend")))
    return (feed.join(carried, "utm_source", "left")
            .select("utm_source", "feed_spend",
                    F.coalesce("mart_spend", F.lit(0)).cast("long").alias("mart_spend"))
            .withColumn("gap", (F.col("feed_spend") - F.col("mart_spend")).cast("long"))
            .orderBy(F.col("utm_source").asc_nulls_last()))


# ------------------------------------------------------------------------ jobs

def _day_rollup(spark: SparkSession, folder: str, purchase_reason: str | None = None) -> DataFrame:
    t = MarketingTables.load(spark, folder)
    if purchase_reason is None:
        return day_grain_rollup(t.visits, t.leads, t.ads)
    return day_grain_rollup(t.visits, t.leads, t.ads, purchase_reason=purchase_reason)


def run_unit_economics_all_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return unit_economics_all_campaigns(_day_rollup(spark, folder, PURCHASE_REASON_LOWER))


def run_unit_economics_by_month_source(spark: SparkSession, folder: str) -> DataFrame:
    return unit_economics_by_month_source(_day_rollup(spark, folder))


def run_unit_economics_by_day_source(spark: SparkSession, folder: str) -> DataFrame:
    return unit_economics_by_day_source(_day_rollup(spark, folder))


def run_conversion_rates_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return conversion_rates_by_source(_day_rollup(spark, folder))


def run_network_weekly_economics(spark: SparkSession, folder: str) -> DataFrame:
    return network_weekly_economics(_day_rollup(spark, folder))


def run_cumulative_spend_revenue_by_day(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketingTables.load(spark, folder)
    return cumulative_spend_revenue_by_day(last_paid_click_mart(t.visits, t.leads), t.ads)


def run_unattributed_spend(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketingTables.load(spark, folder)
    return unattributed_spend(last_paid_click_mart(t.visits, t.leads), t.ads)


def run_spend_reconciliation_by_source(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketingTables.load(spark, folder)
    mart = campaign_rollup(attribute(t.visits, t.leads), consolidate_spend(t.ads))
    return spend_reconciliation_by_source(mart, t.ads)
