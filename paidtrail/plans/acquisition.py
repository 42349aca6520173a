"""What each lead cost in advertising, over all the paid clicks that led to it."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paidtrail.functions.columns import day, is_paid
from paidtrail.operators.nextlead import sums_by_next_lead
from paidtrail.operators.skew import spread_join
from paidtrail.operators.spend import consolidate_spend
from paidtrail.plans.audits import distinct_leads
from paidtrail.sources.schemas import UTM_KEYS
from paidtrail.sources.store import write_table
from paidtrail.sources.tables import MarketingTables

_log = logging.getLogger(__name__)

LEAD_COST_TABLE = "lead_acquisition_cost"
SPEND_USE_TABLE = "spend_by_use"

_KEY = ("source", "medium", "campaign")


def paid_clicks(visits: DataFrame) -> DataFrame:
    """Dated paid visits, repeated rows counted once, with their day."""
    return visits.filter(is_paid("medium") & F.col("visit_date").isNotNull()).distinct().withColumn("day", day("visit_date"))


def click_prices(clicks: DataFrame, ads: Mapping[str, DataFrame]) -> DataFrame:
    """Spend of every day and UTM key with spend, its clicks (NULL without any) and the price of one."""
    spend = (consolidate_spend(ads).groupBy(F.col("campaign_date").alias("day"), *[F.col(u).alias(k) for u, k in zip(UTM_KEYS, _KEY)])
             .agg(F.coalesce(F.sum("daily_spent"), F.lit(0)).alias("spend")))
    counts = clicks.groupBy("day", *_KEY).agg(F.count("*").alias("day_clicks"))
    return spend.join(counts, ["day", *_KEY], "left").withColumn("price", F.col("spend") / F.col("day_clicks"))


def lead_acquisition_cost(clicks: DataFrame, leads: DataFrame, prices: DataFrame) -> DataFrame:
    """Every lead with the number and cost of the clicks between its visitor's lead before it and itself."""
    leads = distinct_leads(leads).select("lead_id", "visitor_id", "status_id", "amount", "created_at")
    led = (spread_join(clicks, leads.select("visitor_id").distinct(), "visitor_id", "visit_date", "left_semi")
           .join(prices.select("day", *_KEY, "price"), ["day", *_KEY], "left")
           .select("visitor_id", "visit_date", F.coalesce("price", F.lit(0.0)).alias("cost")))
    return (leads.join(sums_by_next_lead(led, leads), "lead_id", "left")
            .select("lead_id", "visitor_id", "status_id", "amount", F.coalesce("clicks", F.lit(0)).alias("clicks"),
                    F.coalesce("cost", F.lit(0.0)).alias("ad_cost")))


def spend_by_use(prices: DataFrame, costs: DataFrame) -> DataFrame:
    """One row: all spend, and how much of it went to leads, to clicks that no lead follows, and to no click at all."""
    spent = prices.agg(F.coalesce(F.sum("spend"), F.lit(0)).alias("spend"),
                       F.coalesce(F.sum(F.when(F.col("day_clicks").isNull(), F.col("spend"))), F.lit(0)).alias("without_clicks"))
    on_leads = F.coalesce(costs.agg(F.sum("ad_cost")).scalar(), F.lit(0.0))
    return (spent.withColumn("on_leads", on_leads)
            .withColumn("on_other_clicks", F.col("spend") - F.col("without_clicks") - F.col("on_leads"))
            .select("spend", "on_leads", "on_other_clicks", "without_clicks"))


def run_lead_acquisition_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cost of every lead, and log and store the spend that reached none."""
    tables = MarketingTables.load(spark, folder)
    clicks = paid_clicks(tables.visits)
    prices = write_table(click_prices(clicks, tables.ads), "click_prices")
    costs = write_table(lead_acquisition_cost(clicks, tables.leads, prices), LEAD_COST_TABLE)
    _log.info("spend %d: on leads %.2f, on other clicks %.2f, without clicks %d",
              *write_table(spend_by_use(prices, costs), SPEND_USE_TABLE).first())
    return costs
