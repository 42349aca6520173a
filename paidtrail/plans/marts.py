"""Visitor-level and campaign-level marts.

Pure functions take DataFrames; the ``run_*`` jobs read the raw tables from a
folder, build the mart and, where the mart is a stored table, write it to the
session's tables folder and return it read back from storage.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paidtrail.functions.columns import PURCHASE_REASON, WON_STATUS, is_purchase, week_start
from paidtrail.operators.attribution import attribute
from paidtrail.operators.rollup import COUNT_COLUMNS, campaign_rollup, mart_order
from paidtrail.operators.spend import consolidate_spend
from paidtrail.sources.schemas import CAMPAIGN_MART_COLUMNS, UTM_KEYS
from paidtrail.sources.store import write_table
from paidtrail.sources.tables import MarketingTables, read_leads, read_visits

VISITOR_MART_TABLE = "visitor_mart"
CAMPAIGN_MART_TABLE = "campaign_mart"
DAY_GRAIN_ATTRIBUTION_TABLE = "attribution_by_day"


# ---------------------------------------------------------------- visitor marts

def last_paid_click_mart(visits: DataFrame, leads: DataFrame) -> DataFrame:
    """Each visitor's last paid click with the lead credited to it."""
    return attribute(visits, leads, grain="timestamp", last=True)


def first_paid_click_mart(visits: DataFrame, leads: DataFrame) -> DataFrame:
    """Each visitor's first dated paid click with the lead created at or after it."""
    return attribute(visits, leads, grain="timestamp", last=False)


def attribution_by_day_mart(visits: DataFrame, leads: DataFrame) -> DataFrame:
    """Last paid click where a lead qualifies from the start of the visit's day."""
    return attribute(visits, leads, grain="day", last=True)


def top_k_by_amount(mart: DataFrame, k: int = 10) -> DataFrame:
    """The k visitor rows with the largest lead amounts, in report order.

    Amount descending (NULL last), then visit day, source, medium, campaign
    ascending (NULL last), then visitor_id. Runs as a per-partition top-k and
    one small merge.
    """
    order = [F.col("amount").desc_nulls_last(), F.to_date("visit_date").asc_nulls_last(),
             *[F.col(c).asc_nulls_last() for c in UTM_KEYS], F.col("visitor_id").asc_nulls_last()]
    return mart.orderBy(*order).limit(k)


def top10_order(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("amount").desc_nulls_last(), F.to_date("visit_date").asc_nulls_last(),
                      *[F.col(c).asc_nulls_last() for c in UTM_KEYS],
                      F.col("visitor_id").asc_nulls_last())


# --------------------------------------------------------------- campaign marts

def campaign_daily_rollup(visits: DataFrame, leads: DataFrame, ads: Mapping[str, DataFrame],
                          grain: str = "timestamp", purchase_reason: str | None = PURCHASE_REASON,
                          won_status: int | None = WON_STATUS) -> DataFrame:
    """Day x campaign mart rows, unordered (for further aggregation)."""
    attributed = attribute(visits, leads, grain=grain)
    return campaign_rollup(attributed, consolidate_spend(ads), purchase_reason, won_status)


def campaign_daily_mart(visits: DataFrame, leads: DataFrame, ads: Mapping[str, DataFrame],
                        grain: str = "timestamp", purchase_reason: str | None = PURCHASE_REASON,
                        won_status: int | None = WON_STATUS) -> DataFrame:
    """Day x campaign mart in mart order (revenue first)."""
    return campaign_daily_rollup(visits, leads, ads, grain, purchase_reason, won_status).orderBy(*mart_order())


def campaign_weekly_mart(daily_mart: DataFrame) -> DataFrame:
    """The daily mart summed per Monday-based week and UTM key."""
    return (daily_mart.groupBy(week_start("visit_date").alias("week_start"), *UTM_KEYS)
            .agg(*[F.sum(c).cast("long").alias(c) for c in ("total_cost", *COUNT_COLUMNS)])
            .orderBy(F.col("week_start").asc_nulls_last(),
                     *[F.col(k).asc_nulls_last() for k in UTM_KEYS]))


def top_campaigns_by_revenue(mart: DataFrame, k: int = 10) -> DataFrame:
    """UTM keys with the most attributed revenue under last paid click."""
    sums = mart.groupBy(*UTM_KEYS).agg(
        F.count("visitor_id").alias("visitors"),
        F.count("lead_id").alias("leads"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("revenue"))
    return sums.orderBy(F.col("revenue").desc(), F.col("visitors").desc(),
                        *[F.col(c).asc_nulls_last() for c in UTM_KEYS]).limit(k)


def funnel_by_source(mart: DataFrame, purchase_reason: str | None = PURCHASE_REASON,
                     won_status: int | None = WON_STATUS) -> DataFrame:
    """Attributed visitors, leads, purchases and revenue per paid source."""
    purchase = is_purchase("closing_reason", "status_id", purchase_reason, won_status)
    return (mart.groupBy("utm_source").agg(
        F.count("visitor_id").alias("visitors"),
        F.count("lead_id").alias("leads"),
        F.count(F.when(purchase, F.col("lead_id"))).alias("purchases"),
        F.sum("amount").cast("long").alias("revenue"))
        .orderBy(F.col("utm_source").asc_nulls_last()))


# ------------------------------------------------------------------------ jobs

def run_last_paid_click_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Build the visitor mart and write it as the visitor mart table."""
    mart = last_paid_click_mart(read_visits(spark, folder), read_leads(spark, folder))
    return write_table(mart, VISITOR_MART_TABLE)


def run_last_paid_click_top10(spark: SparkSession, folder: str) -> DataFrame:
    mart = last_paid_click_mart(read_visits(spark, folder), read_leads(spark, folder))
    return top_k_by_amount(mart, 10)


def run_first_paid_click_mart(spark: SparkSession, folder: str) -> DataFrame:
    return first_paid_click_mart(read_visits(spark, folder), read_leads(spark, folder))


def run_attribution_by_day_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Build day-grain attribution and write it as its own table."""
    mart = attribution_by_day_mart(read_visits(spark, folder), read_leads(spark, folder))
    return write_table(mart, DAY_GRAIN_ATTRIBUTION_TABLE)


def run_campaign_daily_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Build the campaign mart, write it, and return it in mart order."""
    t = MarketingTables.load(spark, folder)
    stored = write_table(campaign_daily_rollup(t.visits, t.leads, t.ads), CAMPAIGN_MART_TABLE)
    return stored.orderBy(*mart_order()).select(*CAMPAIGN_MART_COLUMNS)


def run_campaign_daily_mart_day_grain(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketingTables.load(spark, folder)
    return campaign_daily_mart(t.visits, t.leads, t.ads, grain="day")


def run_campaign_weekly_mart(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketingTables.load(spark, folder)
    return campaign_weekly_mart(campaign_daily_rollup(t.visits, t.leads, t.ads))


def run_top_campaigns_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    mart = last_paid_click_mart(read_visits(spark, folder), read_leads(spark, folder))
    return top_campaigns_by_revenue(mart)


def run_funnel_by_source(spark: SparkSession, folder: str) -> DataFrame:
    mart = last_paid_click_mart(read_visits(spark, folder), read_leads(spark, folder))
    return funnel_by_source(mart)
