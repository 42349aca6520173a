"""The sales work after a lead: where leads stand, what the open ones should bring, and what is reported back to ad networks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paidtrail.functions.columns import LOST_STATUS, WON_STATUS, day, epoch_micros, is_purchase, source_label
from paidtrail.operators.asof import CLICK, latest_clicks
from paidtrail.operators.skew import spread_join
from paidtrail.plans.audits import distinct_leads
from paidtrail.plans.leads import latest_status
from paidtrail.sources.export import WRITE_OPTIONS, export_location
from paidtrail.sources.store import write_table
from paidtrail.sources.tables import read_lead_changes, read_leads, read_visits

_log = logging.getLogger(__name__)

SALES_EXPORT = "sales_by_ad_network"


# ------------------------------------------------------------ leads by status

def leads_in_status_by_day(changes: DataFrame) -> DataFrame:
    """Leads that stand in each status at the end of every day, and how many moved in and out.

    Leads are reduced to their moves between days first; the running totals then have
    one row for each day and status.
    """
    changes = changes.filter("lead_id IS NOT NULL AND changed_at IS NOT NULL")
    last_of_day = F.min_by(F.struct("status_id"), F.struct(-epoch_micros("changed_at"), "status_id"))
    evenings = changes.groupBy("lead_id", day("changed_at").alias("day")).agg(last_of_day.alias("to"))
    moves = (evenings.withColumn("from", F.lag("to").over(Window.partitionBy("lead_id").orderBy("day")))
             .filter("NOT `from` <=> `to`"))
    sides = F.array(F.struct(F.col("to").alias("s"), F.lit(1).alias("entered")), F.struct(F.col("from").alias("s"), F.lit(0).alias("entered")))
    flows = (moves.select("day", F.explode(sides).alias("m")).filter("m.s IS NOT NULL")
             .groupBy("day", F.col("m.s.status_id").alias("status_id"))
             .agg(F.sum("m.entered").alias("moved_in"), F.sum(1 - F.col("m.entered")).alias("moved_out")))

    in_time = Window.partitionBy("status_id").orderBy("day")
    end = F.date_add(changes.agg(F.max(day("changed_at"))).scalar(), 1)
    levels = flows.withColumns({"leads": F.sum(F.col("moved_in") - F.col("moved_out")).over(in_time),
                                "until": F.date_sub(F.coalesce(F.lead("day").over(in_time), end), 1)})
    # Days without a move keep the level of the day before.
    days = levels.withColumn("on", F.explode(F.sequence("day", "until")))
    moved = F.col("on") == F.col("day")
    return (days.filter(moved | (F.col("leads") > 0))
            .select(F.col("on").alias("day"), "status_id", "leads",
                    *[F.when(moved, F.col(c)).otherwise(0).alias(c) for c in ("moved_in", "moved_out")]))


# -------------------------------------------------------------- open pipeline

def open_pipeline_forecast(leads: DataFrame, changes: DataFrame) -> DataFrame:
    """Revenue to expect from the open leads of each status, from how closed leads that passed through it ended."""
    moments = (changes.filter("lead_id IS NOT NULL AND changed_at IS NOT NULL")
               .groupBy("lead_id", "changed_at").agg(F.min("status_id").alias("status_id")))
    passed = (moments.groupBy("lead_id")
              .agg(F.collect_set("status_id").alias("passed"), F.max_by("status_id", "changed_at").alias("present")))
    amounts = distinct_leads(leads).select("lead_id", "amount")
    closed, won = F.col("present").isin(WON_STATUS, LOST_STATUS), F.col("present") == WON_STATUS
    here = F.col("status_id") == F.col("present")
    return (passed.join(amounts, "lead_id", "left").withColumn("status_id", F.explode("passed"))
            .groupBy("status_id")
            .agg(F.count(F.when(here & ~closed, 1)).alias("open_leads"), F.count(F.when(closed, 1)).alias("past_leads"),
                 F.count(F.when(won, 1)).alias("past_won"),
                 F.coalesce(F.sum(F.when(won, F.col("amount"))), F.lit(0)).alias("earned"))
            .filter("open_leads > 0")
            .select("status_id", "open_leads", "past_leads", "past_won",
                    F.try_divide("past_won", "past_leads").alias("win_rate"),
                    F.try_divide(F.col("open_leads") * F.col("earned"), F.col("past_leads")).alias("expected_revenue")))


# ----------------------------------------------------- reports to ad networks

def sales_with_click_ids(visits: DataFrame, leads: DataFrame, changes: DataFrame) -> DataFrame:
    """Every bought lead with its ad network and the id of its click (NULL where the click has none)."""
    sales = distinct_leads(leads).filter(is_purchase())
    clicked = (sales.join(latest_clicks(visits, sales), "lead_id", "left")
               .select("lead_id", "visitor_id", "amount", *[f"click.{c}" for c in CLICK]))
    # The names of the channel columns are told apart, since they may be NULL on both sides.
    parts = [F.col(c).alias(f"_{c}") for c in CLICK[1:]]
    with_id = (visits.withColumn("click_ref", F.nullif(F.regexp_extract("landing_page", "[?&]click_ref=([^&#]*)", 1), F.lit("")))
               .filter("click_ref IS NOT NULL"))
    ids = (spread_join(with_id, sales.select("visitor_id").distinct(), "visitor_id", "visit_date", "left_semi")
           .groupBy("visitor_id", "visit_date", *parts).agg(F.min("click_ref").alias("click_ref"))
           .withColumnsRenamed({"visitor_id": "_visitor_id", "visit_date": "_visit_date"}))
    same = (F.col("visitor_id") == F.col("_visitor_id")) & (F.col("visit_date") == F.col("_visit_date"))
    for c in CLICK[1:]:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return (clicked.join(ids, same, "left").join(latest_status(changes), "lead_id", "left")
            .select(F.coalesce(source_label("source"), F.lit("(none)")).alias("network"), "click_ref", "lead_id", "closed_at",
                    F.coalesce("amount", F.lit(0)).alias("amount")))


def export_sales(sales: DataFrame, location: str) -> None:
    """Write one CSV file per network, in a folder named for it, in place of an earlier export."""
    (sales.repartition("network").sortWithinPartitions("network", "click_ref", "lead_id")
     .write.mode("overwrite").partitionBy("network").options(**WRITE_OPTIONS).csv(location))


# ---------------------------------------------------------------------- jobs

def run_leads_in_status_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return leads_in_status_by_day(read_lead_changes(spark, folder))


def run_open_pipeline_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return open_pipeline_forecast(read_leads(spark, folder), read_lead_changes(spark, folder))


def run_export_sales_to_ad_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Export the sales that have a click id; number and amount of the others are stored and logged."""
    sales = write_table(sales_with_click_ids(read_visits(spark, folder), read_leads(spark, folder), read_lead_changes(spark, folder)),
                        "sales_with_click_ids")
    left_out = sales.filter("click_ref IS NULL").agg(F.count("*").alias("sales"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    _log.info("sales without a click id: %d, worth %d", *write_table(left_out, "sales_not_exported").first())
    exported = sales.filter("click_ref IS NOT NULL")
    export_sales(exported, export_location(spark, SALES_EXPORT))
    return exported
