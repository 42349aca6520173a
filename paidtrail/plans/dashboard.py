"""The marketing dashboard's datasets.

Traffic (visitors overall, by source, day, week of month, weekday), leads
(overall, by day), spend by day, unit economics and conversion of the paid
channels, time to conversion, campaign activity and the sales funnel.

Distinct counts run as Spark's two-level distinct aggregation: rows are first
reduced to distinct (group, visitor) pairs with map-side combining, so a
crawler with a huge number of visits adds only one row per group.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paidtrail.functions.columns import (PURCHASE_REASON, PURCHASE_REASON_LOWER, WON_REASON,
                                         WON_STATUS, day, day_label, day_of_week, is_purchase,
                                         source_label, week_of_month, weekday_label)
from paidtrail.operators.attribution import attribute
from paidtrail.operators.lags import lag_histogram, lag_pairs, lag_quantile, lag_deciles
from paidtrail.operators.rollup import campaign_rollup, conversion, group_sums, unit_economics
from paidtrail.operators.spend import consolidate_spend
from paidtrail.sources.schemas import UTM_KEYS
from paidtrail.sources.tables import MarketingTables, read_ad_feeds, read_leads, read_visits

# Sources the cost dashboard reports, as exact utm_source text.
REPORTED_SOURCES = ("vk", "yandex")

# Sources below this many visits are folded into 'other' on the traffic chart.
LONG_TAIL_MIN_VISITS = 1000

# Case-insensitive substrings that select vk- and yandex-like sources.
ACTIVITY_SOURCE_PATTERNS = ("vk", "ya")


# --------------------------------------------------------------------- traffic

def visitors_total(visits: DataFrame) -> DataFrame:
    return visits.agg(F.count_distinct("visitor_id").alias("visitor_count"))


def visits_by_source(visits: DataFrame, min_visits: int = LONG_TAIL_MIN_VISITS) -> DataFrame:
    """Visits per dashboard label; labels under ``min_visits`` become 'other'."""
    per_label = (visits.groupBy(source_label("source").alias("source"))
                 .agg(F.count(F.lit(1)).alias("visitor_count")))
    folded = F.when(F.col("visitor_count") < F.lit(min_visits), F.lit("other")).otherwise(F.col("source"))
    return (per_label.groupBy(folded.alias("source"))
            .agg(F.sum("visitor_count").cast("long").alias("visitor_count"))
            .orderBy(F.col("visitor_count").desc(), F.col("source").asc_nulls_last()))


def visitors_by_day(visits: DataFrame) -> DataFrame:
    return (visits.groupBy(day_label("visit_date").alias("visit_date"))
            .agg(F.count_distinct("visitor_id").alias("visitor_count"))
            .orderBy(F.col("visit_date").asc_nulls_last()))


def visitors_by_week_of_month(visits: DataFrame) -> DataFrame:
    return (visits.groupBy(week_of_month("visit_date").alias("week_of_month"))
            .agg(F.count_distinct("visitor_id").alias("visitor_count"))
            .orderBy(F.col("week_of_month").asc_nulls_last()))


def visitors_by_weekday(visits: DataFrame) -> DataFrame:
    per_day = (visits.groupBy(day_of_week("visit_date").alias("day_of_week"))
               .agg(F.count_distinct("visitor_id").alias("visitor_count")))
    return (per_day.select("day_of_week", "visitor_count", weekday_label("day_of_week").alias("day_name"))
            .orderBy(F.col("day_of_week").asc_nulls_last()))


def campaign_activity_by_day(visits: DataFrame,
                             patterns: tuple[str, ...] = ACTIVITY_SOURCE_PATTERNS) -> DataFrame:
    """Distinct visitors and campaigns per day among vk- or yandex-like sources."""
    lowered = F.lower(F.col("source"))
    hit = None
    for p in patterns:
        h = lowered.contains(p.lower())
        hit = h if hit is None else (hit | h)
    return (visits.filter(hit)
            .groupBy(day("visit_date").alias("visit_date"))
            .agg(F.count_distinct("visitor_id").alias("visitor_count"),
                 F.count_distinct("campaign").alias("campaign_count"))
            .orderBy(F.col("visit_date").asc_nulls_last()))


# ----------------------------------------------------------------------- leads

def leads_total(leads: DataFrame) -> DataFrame:
    return leads.agg(F.count_distinct("lead_id").alias("leads_count"))


def leads_by_day(leads: DataFrame) -> DataFrame:
    return (leads.groupBy(day("created_at").alias("creation_date"))
            .agg(F.count_distinct("lead_id").alias("leads_count"))
            .orderBy(F.col("creation_date").asc_nulls_last()))


def sales_funnel(visits: DataFrame, leads: DataFrame,
                 purchase_reason: str | None = PURCHASE_REASON,
                 won_status: int | None = WON_STATUS) -> DataFrame:
    """Unattributed funnel totals; purchased leads count repeated rows again."""
    purchase = is_purchase("closing_reason", "status_id", purchase_reason, won_status)
    v = visits.agg(F.count_distinct("visitor_id").alias("visitors"))
    lead_totals = leads.agg(
        F.count_distinct("lead_id").alias("leads"),
        F.count(F.when(purchase, F.col("lead_id"))).alias("purchased_leads"))
    stages = (v.select(F.lit("visitors").alias("category"), F.col("visitors").alias("counta"))
              .unionByName(lead_totals.unpivot([], ["leads", "purchased_leads"], "category", "counta")))
    return stages.orderBy(F.col("counta").desc(), F.col("category"))


# ----------------------------------------------------------------------- spend

def ad_spend_daily(ads: Mapping[str, DataFrame]) -> DataFrame:
    return consolidate_spend(ads).orderBy(F.col("campaign_date").asc_nulls_last(),
                                          *[F.col(k).asc_nulls_last() for k in UTM_KEYS],
                                          F.col("daily_spent").asc_nulls_last())


# ------------------------------------------------------- cost and conversion

def day_grain_rollup(visits: DataFrame, leads: DataFrame, ads: Mapping[str, DataFrame],
                     purchase_reason: str | None = PURCHASE_REASON) -> DataFrame:
    """Rollup over day-grain attribution, the input of the cost metrics."""
    return campaign_rollup(attribute(visits, leads, grain="day"), consolidate_spend(ads),
                           purchase_reason, WON_STATUS)


def _reported(rollup: DataFrame, sources=REPORTED_SOURCES) -> DataFrame:
    # Filtering the rollup, never the visits: the source filter must not
    # change which click wins.
    return rollup.filter(F.col("utm_source").isin(*sources))


def unit_economics_by_source(rollup: DataFrame) -> DataFrame:
    return unit_economics(_reported(rollup), ["utm_source"])


def unit_economics_by_campaign(rollup_lower: DataFrame) -> DataFrame:
    return unit_economics(_reported(rollup_lower), list(UTM_KEYS))


def conversion_rates(rollup: DataFrame) -> DataFrame:
    return conversion(group_sums(rollup, []), [])


def days_to_close_p90(visits: DataFrame, leads: DataFrame, reason: str = WON_REASON) -> DataFrame:
    return lag_quantile(lag_histogram(visits, leads, reason), tenths=9, min_pairs=9)


# ------------------------------------------------------------------------ jobs

def run_visitors_total(spark: SparkSession, folder: str) -> DataFrame:
    return visitors_total(read_visits(spark, folder))


def run_visits_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return visits_by_source(read_visits(spark, folder))


def run_visitors_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return visitors_by_day(read_visits(spark, folder))


def run_visitors_by_week_of_month(spark: SparkSession, folder: str) -> DataFrame:
    return visitors_by_week_of_month(read_visits(spark, folder))


def run_visitors_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return visitors_by_weekday(read_visits(spark, folder))


def run_leads_total(spark: SparkSession, folder: str) -> DataFrame:
    return leads_total(read_leads(spark, folder))


def run_leads_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return leads_by_day(read_leads(spark, folder))


def run_ad_spend_daily(spark: SparkSession, folder: str) -> DataFrame:
    return ad_spend_daily(read_ad_feeds(spark, folder))


def run_campaign_activity_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return campaign_activity_by_day(read_visits(spark, folder))


def run_sales_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return sales_funnel(read_visits(spark, folder), read_leads(spark, folder))


def run_unit_economics_by_source(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketingTables.load(spark, folder)
    return unit_economics_by_source(day_grain_rollup(t.visits, t.leads, t.ads))


def run_unit_economics_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketingTables.load(spark, folder)
    return unit_economics_by_campaign(
        day_grain_rollup(t.visits, t.leads, t.ads, purchase_reason=PURCHASE_REASON_LOWER))


def run_conversion_rates(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketingTables.load(spark, folder)
    return conversion_rates(day_grain_rollup(t.visits, t.leads, t.ads))


def run_days_to_close_p90(spark: SparkSession, folder: str) -> DataFrame:
    return days_to_close_p90(read_visits(spark, folder), read_leads(spark, folder))


def run_conversion_lag_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return lag_pairs(read_visits(spark, folder), read_leads(spark, folder))


def run_lag_deciles(spark: SparkSession, folder: str) -> DataFrame:
    return lag_deciles(lag_histogram(read_visits(spark, folder), read_leads(spark, folder)))
