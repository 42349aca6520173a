"""Lead-level reports: what led to each lead, and what became of it.

The visitor mart keeps one lead for each visitor's last click. Here every lead keeps
its own click, so revenue stays with the click that brought it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paidtrail.functions.columns import LOST_STATUS, WON_STATUS, day, epoch_micros, is_purchase, source_label
from paidtrail.operators.asof import dated_clicks, latest_clicks
from paidtrail.operators.skew import spread_join
from paidtrail.plans.audits import distinct_leads
from paidtrail.plans.marts import last_paid_click_mart
from paidtrail.sources.store import write_table
from paidtrail.sources.tables import read_lead_changes, read_leads, read_visits

LEAD_MART_TABLE = "lead_mart"
STATUS_HISTORY_TABLE = "lead_status_history"

LEAD_MART_COLUMNS = ("lead_id", "visitor_id", "created_at", "amount", "closing_reason", "status_id",
                     "visit_date", "utm_source", "utm_medium", "utm_campaign", "in_visitor_mart")


# -------------------------------------------------------------------- clicks

def last_paid_click_per_lead(visits: DataFrame, leads: DataFrame) -> DataFrame:
    """Every lead with the last paid click at or before it, and whether the visitor mart credits it too."""
    leads = distinct_leads(leads)
    credited = (last_paid_click_mart(visits, leads).filter("lead_id IS NOT NULL")
                .select("lead_id", F.lit(True).alias("credited")))
    return (leads.join(latest_clicks(visits, leads), "lead_id", "left").join(credited, "lead_id", "left")
            .select("*", "click.visit_date", F.col("click.source").alias("utm_source"),
                    F.col("click.medium").alias("utm_medium"), F.col("click.campaign").alias("utm_campaign"),
                    F.coalesce("credited", F.lit(False)).alias("in_visitor_mart"))
            .select(*LEAD_MART_COLUMNS))


def _without_repeats(labels: DataFrame, *window: str) -> DataFrame:
    """Leave out labels that equal the one before them in the same window."""
    before = F.lag("label").over(Window.partitionBy(*window).orderBy("at", "label"))
    return labels.withColumn("_before", before).filter("NOT label <=> _before").drop("_before")


def conversion_paths(visits: DataFrame, leads: DataFrame) -> DataFrame:
    """Leads, purchases and revenue by the sequence of paid channels that their visitors followed.

    Repeats are left out hour by hour first, so a visitor with very many clicks is
    spread over tasks, and only changes of channel are brought together.
    """
    leads = distinct_leads(leads).filter("visitor_id IS NOT NULL AND created_at IS NOT NULL")
    clicks = dated_clicks(spread_join(visits, leads.select("visitor_id").distinct(), "visitor_id", "visit_date", "left_semi"))
    labels = clicks.select("visitor_id", F.col("visit_date").alias("at"), F.date_trunc("hour", "visit_date").alias("hour"),
                           F.coalesce(source_label("source"), F.lit("(none)")).alias("label")).distinct()
    changes = _without_repeats(_without_repeats(labels, "visitor_id", "hour"), "visitor_id")
    routes = changes.groupBy("visitor_id").agg(F.array_sort(F.collect_list(F.struct("at", "label"))).alias("route"))
    path = F.filter("route", lambda step: step["at"] <= F.col("created_at"))["label"]
    return (leads.join(routes, "visitor_id").withColumn("path", F.array_join(path, " > ")).filter(F.size(path) > 0)
            .groupBy("path").agg(F.count("*").alias("leads"), F.count(F.when(is_purchase(), 1)).alias("purchases"),
                                 F.coalesce(F.sum("amount"), F.lit(0)).alias("revenue")))


def landing_page_conversion(visits: DataFrame, leads: DataFrame) -> DataFrame:
    """Visitors by the page on which they entered, and how many of them left a lead or bought afterwards.

    A visitor has a lead after some visit to a page exactly if the latest lead is not
    older than the first visit, so one row for each visitor and page is enough.
    """
    latest = leads.groupBy("visitor_id").agg(F.max("created_at").alias("lead_at"),
                                             F.max(F.when(is_purchase(), F.col("created_at"))).alias("bought_at"))
    entries = (visits.groupBy("visitor_id", F.substring_index("landing_page", "?", 1).alias("page"))
               .agg(F.count("*").alias("visits"), F.min("visit_date").alias("first_visit")))
    return (entries.join(latest, "visitor_id", "left").groupBy("page")
            .agg(F.sum("visits").alias("visits"), F.count("visitor_id").alias("visitors"),
                 F.count(F.when(F.col("lead_at") >= F.col("first_visit"), 1)).alias("with_lead"),
                 F.count(F.when(F.col("bought_at") >= F.col("first_visit"), 1)).alias("with_purchase")))


# ------------------------------------------------------------ status changes

def lead_status_history(changes: DataFrame) -> DataFrame:
    """Gapless periods of one status per lead; the last one is open (``valid_to`` is NULL)."""
    moments = (changes.filter("lead_id IS NOT NULL AND changed_at IS NOT NULL")
               .groupBy("lead_id", F.col("changed_at").alias("valid_from")).agg(F.min("status_id").alias("status_id")))
    in_time = Window.partitionBy("lead_id").orderBy("valid_from")
    starts = moments.withColumn("_before", F.struct(F.lag("status_id").over(in_time).alias("s"), F.lag("valid_from").over(in_time).alias("at")))
    return (starts.filter("_before.at IS NULL OR NOT status_id <=> _before.s")
            .select("lead_id", "status_id", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to")))


def latest_status(changes: DataFrame) -> DataFrame:
    """Each lead's present status and when it was given; of several at one instant the smallest counts."""
    newest = F.struct(-epoch_micros("changed_at"), "status_id")
    return (changes.filter("changed_at IS NOT NULL").groupBy("lead_id")
            .agg(F.min_by(F.struct("status_id", "changed_at"), newest).alias("_s"))
            .select("lead_id", F.col("_s.status_id").alias("last_status"), F.col("_s.changed_at").alias("closed_at")))


def _rank_quantile(numerator: int, denominator: int) -> Column:
    """The smallest value below or at which a given share of the rows lies, from running counts."""
    return F.min(F.when(F.col("up_to") * denominator >= F.col("all") * numerator, F.col("days")))


def lead_time_to_close(leads: DataFrame, changes: DataFrame) -> DataFrame:
    """Days from creation to the won or lost status, per learning format.

    Exact medians and ninth deciles come from counts per day, so no group is sorted.
    """
    group = ("learning_format", "outcome")
    outcome = F.when(F.col("last_status") == WON_STATUS, "won").when(F.col("last_status") == LOST_STATUS, "lost")
    counts = (distinct_leads(leads).join(latest_status(changes), "lead_id").withColumn("outcome", outcome)
              .filter("outcome IS NOT NULL")
              .groupBy(*group, F.datediff(day("closed_at"), day("created_at")).cast("bigint").alias("days"))
              .agg(F.count("*").alias("n")))
    whole = Window.partitionBy(*group)
    running = counts.withColumns({"up_to": F.sum("n").over(whole.orderBy("days")), "all": F.sum("n").over(whole)})
    return running.groupBy(*group).agg(
        F.sum("n").alias("leads"), (F.sum(F.col("days") * F.col("n")) / F.sum("n")).alias("avg_days"),
        _rank_quantile(1, 2).alias("median_days"), _rank_quantile(9, 10).alias("p90_days"))


# ---------------------------------------------------------------------- jobs

def run_last_paid_click_per_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Build the lead mart and write it as a table."""
    return write_table(last_paid_click_per_lead(read_visits(spark, folder), read_leads(spark, folder)), LEAD_MART_TABLE)


def run_conversion_paths(spark: SparkSession, folder: str) -> DataFrame:
    return conversion_paths(read_visits(spark, folder), read_leads(spark, folder))


def run_landing_page_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return landing_page_conversion(read_visits(spark, folder), read_leads(spark, folder))


def run_lead_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the periods of all leads and write them as a table."""
    return write_table(lead_status_history(read_lead_changes(spark, folder)), STATUS_HISTORY_TABLE)


def run_lead_time_to_close(spark: SparkSession, folder: str) -> DataFrame:
    return lead_time_to_close(read_leads(spark, folder), read_lead_changes(spark, folder))
