"""Data-quality audits and traffic-profile reports.

These explain what the marts leave out (unattributed spend and leads, orphan
leads), check a load before the marts run (column profiles, repeated rows,
heavy visitors) and describe the traffic (visit-count histogram, new versus
returning visitors, weekly cohorts, hour-by-weekday activity).
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paidtrail.functions.columns import (PURCHASE_REASON, WON_STATUS, day, day_of_week,
                                         is_paid, is_purchase, source_label, week_start)
from paidtrail.operators.attribution import winning_visits
from paidtrail.operators.skew import salted_join
from paidtrail.operators.spend import tag_feeds
from paidtrail.plans.marts import last_paid_click_mart
from paidtrail.sources import schemas
from paidtrail.sources.store import write_table
from paidtrail.sources.tables import MarketingTables, read_ad_feeds, read_leads, read_visits

_log = logging.getLogger(__name__)

PROFILE_TABLE = "load_profile"


def distinct_leads(leads: DataFrame) -> DataFrame:
    """One row per lead_id; copies of a lead are identical, so any one serves.

    A grouped ``first`` rather than a sort-based dedupe: combined map-side.
    """
    others = [c for c in leads.columns if c != "lead_id"]
    return (leads.filter(F.col("lead_id").isNotNull()).groupBy("lead_id")
            .agg(*[F.first(c, ignorenulls=False).alias(c) for c in others])
            .select(*leads.columns))


# ------------------------------------------------------------ attribution gaps

def orphan_leads(leads: DataFrame, visits: DataFrame) -> DataFrame:
    """Leads whose visitor is NULL or never appears in visits."""
    known = visits.select("visitor_id").filter(F.col("visitor_id").isNotNull()).distinct()
    return (distinct_leads(leads).join(known, "visitor_id", "left_anti")
            .select("lead_id", "visitor_id", "amount", "created_at", "closing_reason", "status_id"))


def unattributed_leads(visits: DataFrame, leads: DataFrame) -> DataFrame:
    """Every lead the last-paid-click mart does not credit, with the first reason.

    Reasons in order: no_visitor, no_paid_visit, before_last_paid_click,
    other_lead_credited.
    """
    mart = last_paid_click_mart(visits, leads)
    credited = mart.select("lead_id").filter(F.col("lead_id").isNotNull())
    known = visits.select("visitor_id").filter(F.col("visitor_id").isNotNull()).distinct() \
        .withColumn("_known", F.lit(True))
    winners = winning_visits(visits).select("visitor_id", F.col("visit_date").alias("_won_at")) \
        .withColumn("_paid", F.lit(True))
    lost = distinct_leads(leads).join(credited, "lead_id", "left_anti")
    lost = salted_join(lost, known.join(winners, "visitor_id", "left"), ["visitor_id"], ["lead_id"], how="left")
    reason = (F.when(F.col("visitor_id").isNull() | F.col("_known").isNull(), F.lit("no_visitor"))
              .when(F.col("_paid").isNull(), F.lit("no_paid_visit"))
              .when(F.col("_won_at").isNull() | (F.col("_won_at") > F.col("created_at")),
                    F.lit("before_last_paid_click"))
              .otherwise(F.lit("other_lead_credited")))
    return lost.select("lead_id", "visitor_id", "amount", "status_id", reason.alias("reason"))


# ---------------------------------------------------------------- load checks

def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values per table and column.

    Each table is profiled in one aggregation; exact distinct counts use
    Spark's expand-based distinct aggregation (partial, no driver state).
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for c in df.columns:
            aggs.append(F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"{c}__nulls"))
            aggs.append(F.count_distinct(F.col(c)).alias(f"{c}__distinct"))
        wide = df.agg(*aggs)
        stack = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nulls").alias("null_count"),
                     F.col(f"{c}__distinct").alias("distinct_count"))
            for c in df.columns]))
        parts.append(wide.select(F.lit(name).alias("table_name"), F.col("__rows").alias("row_count"),
                                 stack.alias("p"))
                     .select("table_name", "p.column_name", "row_count",
                             F.col("p.null_count").alias("null_count"),
                             F.col("p.distinct_count").alias("distinct_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def broken_promises(profile: DataFrame) -> DataFrame:
    """Profile rows of columns that hold NULLs although their table promises none."""
    broken = None
    for table, columns in schemas.NOT_NULL.items():
        hit = (F.col("table_name") == F.lit(table)) & F.col("column_name").isin(*columns)
        broken = hit if broken is None else (broken | hit)
    return profile.filter(broken & (F.col("null_count") > 0))


def repeated_rows_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All rows against distinct rows per table (NULL equal to NULL)."""
    parts = []
    for name, df in tables.items():
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(distinct_rows.agg(
            F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("row_count"),
            F.count(F.lit(1)).cast("long").alias("distinct_rows"))
            .select(F.lit(name).alias("table_name"), "row_count", "distinct_rows",
                    (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_visitors_by_visits(visits: DataFrame, k: int = 20) -> DataFrame:
    """Heaviest visitors by visit rows with their paid visits and share of all rows."""
    per_visitor = visits.groupBy("visitor_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count(F.when(is_paid("medium"), F.lit(1))).alias("paid_visits"))
    total = visits.agg(F.count(F.lit(1))).scalar()  # one-value subquery
    top = per_visitor.orderBy(F.col("visits").desc(), F.col("visitor_id").asc_nulls_last()).limit(k)
    return (top.select("visitor_id", "visits", "paid_visits",
                       (F.col("visits") / total).cast("double").alias("share"))
            .orderBy(F.col("visits").desc(), F.col("visitor_id").asc_nulls_last()))


def visits_per_visitor_histogram(visits: DataFrame) -> DataFrame:
    """Visitors by number of distinct visit rows."""
    per_visitor = (visits.distinct().groupBy("visitor_id")
                   .agg(F.count(F.lit(1)).alias("visit_count")))
    return (per_visitor.groupBy("visit_count").agg(F.count(F.lit(1)).alias("visitors"))
            .orderBy("visit_count"))


def source_label_map(visits: DataFrame) -> DataFrame:
    """Every raw source spelling with its dashboard label and visit rows."""
    return (visits.filter(F.col("source").isNotNull()).groupBy("source")
            .agg(F.count(F.lit(1)).alias("visits"))
            .select("source", source_label("source").alias("label"), "visits")
            .orderBy("source"))


# ------------------------------------------------------------------- CRM and spend

def leads_by_status(leads: DataFrame, purchase_reason: str = PURCHASE_REASON,
                    won_status: int = WON_STATUS) -> DataFrame:
    rule = is_purchase("closing_reason", "status_id", purchase_reason, won_status)
    return (distinct_leads(leads).groupBy("status_id", "closing_reason")
            .agg(F.count_distinct("lead_id").alias("leads"),
                 F.sum("amount").cast("long").alias("amount_total"))
            .withColumn("is_purchase_rule", rule)
            .orderBy(F.col("status_id").asc_nulls_last(), F.col("closing_reason").asc_nulls_last()))


def leads_by_format(leads: DataFrame, won_status: int = WON_STATUS) -> DataFrame:
    won = F.col("status_id") == F.lit(won_status)
    return (distinct_leads(leads).groupBy("learning_format")
            .agg(F.count_distinct("lead_id").alias("leads"),
                 F.count(F.when(won, F.col("lead_id"))).alias("won"),
                 F.coalesce(F.sum(F.when(won, F.col("amount"))), F.lit(0)).cast("long").alias("revenue"))
            .orderBy(F.col("learning_format").asc_nulls_last()))


def spend_by_feed_daily(ads: Mapping[str, DataFrame]) -> DataFrame:
    return (tag_feeds(ads).groupBy("feed", day("campaign_date").alias("campaign_date"))
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_distinct("ad_id").alias("ads"),
                 F.sum("daily_spent").cast("long").alias("spend"),
                 F.count(F.when(F.col("daily_spent").isNull(), F.lit(1))).alias("null_entries"))
            .orderBy("feed", "campaign_date"))


# Spend anomaly rule: a day is compared with the same ad's spend on the
# calendar days of the preceding week that have a spend, if there are at least
# three of them; it is flagged when it differs from their mean by more than
# three standard deviations and by more than half the mean.
SPEND_BASELINE_DAYS = 7
SPEND_MIN_BASELINE_DAYS = 3
SPEND_SPREAD_FACTOR = 3.0
SPEND_MIN_RELATIVE_CHANGE = 0.5


def spend_anomalies_by_ad(ads: Mapping[str, DataFrame],
                          baseline_days: int = SPEND_BASELINE_DAYS,
                          min_baseline_days: int = SPEND_MIN_BASELINE_DAYS,
                          spread_factor: float = SPEND_SPREAD_FACTOR,
                          min_relative_change: float = SPEND_MIN_RELATIVE_CHANGE) -> DataFrame:
    """Days on which an ad's spend breaks sharply from its own recent days.

    Catches feed errors (a doubled upload, a missing day reported as zero) and
    refunds. Each feed's rows are summed per ad and day first (intraday
    corrections add up; a day whose amounts are all NULL has no spend and is
    neither flagged nor part of a baseline). The baseline is a range window
    over the ad's day numbers, so gaps in the calendar shorten it rather than
    reaching further back. The test squares both sides (n = baseline days,
    S and Q the sum and sum of squares of their spends, x the day's spend):
    ``(n*x - S)^2 > factor^2 * (n*Q - S^2)`` and ``|n*x - S| > change * |S|``,
    so no square root or division decides a flag.

    Scale: the per-day sums are combined map-side; the window is partitioned
    by (feed, ad_id) and holds at most one row per calendar day of that ad,
    whatever the raw row count of a heavy ad.
    """
    per_day = (tag_feeds({name: df.select("ad_id", "campaign_date", "daily_spent") for name, df in ads.items()})
               .groupBy("feed", "ad_id", day("campaign_date").alias("campaign_date"))
               .agg(F.sum("daily_spent").alias("daily_spent"), F.count(F.lit(1)).alias("entries")))
    spent = F.col("daily_spent").cast("double")
    recent = (Window.partitionBy("feed", "ad_id").orderBy(F.unix_date("campaign_date"))
              .rangeBetween(-baseline_days, -1))
    n = F.col("baseline_days").cast("double")
    s, q = F.col("_sum"), F.col("_sum_sq")
    gap = n * spent - s
    spread = n * q - s * s
    return (per_day
            .select("*", F.count("daily_spent").over(recent).alias("baseline_days"),
                    F.sum(spent).over(recent).alias("_sum"),
                    F.sum(spent * spent).over(recent).alias("_sum_sq"))
            .filter((F.col("baseline_days") >= min_baseline_days) & F.col("daily_spent").isNotNull()
                    & (gap * gap > F.lit(spread_factor * spread_factor) * spread)
                    & (F.abs(gap) > F.lit(min_relative_change) * F.abs(s)))
            .select("feed", "ad_id", "campaign_date", "daily_spent", "entries", "baseline_days",
                    (s / n).alias("baseline_mean"),
                    (F.sqrt(F.greatest(spread, F.lit(0.0))) / n).alias("baseline_stddev"),
                    (gap / n).alias("deviation"))
            .orderBy("feed", "ad_id", "campaign_date"))


# --------------------------------------------------------------------- traffic

def visits_by_hour_weekday(visits: DataFrame) -> DataFrame:
    return (visits.filter(F.col("visit_date").isNotNull())
            .groupBy(day_of_week("visit_date").alias("day_of_week"),
                     F.hour("visit_date").cast("long").alias("hour"))
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count_distinct("visitor_id").alias("visitors"),
                 F.count(F.when(is_paid("medium"), F.lit(1))).alias("paid_visits"))
            .orderBy("day_of_week", "hour"))


def first_visits(visits: DataFrame) -> DataFrame:
    """visitor_id with its earliest non-NULL visit_date (map-side combined)."""
    return (visits.filter(F.col("visit_date").isNotNull() & F.col("visitor_id").isNotNull())
            .groupBy("visitor_id").agg(F.min("visit_date").alias("first_visit")))


def new_vs_returning_by_day(visits: DataFrame) -> DataFrame:
    """Per day, visitors on their first day against visitors seen before."""
    per_day = (visits.filter(F.col("visit_date").isNotNull() & F.col("visitor_id").isNotNull())
               .select("visitor_id", day("visit_date").alias("visit_date")).distinct())
    firsts = first_visits(visits).select("visitor_id", day("first_visit").alias("first_day"))
    tagged = per_day.join(firsts, "visitor_id")
    is_new = F.col("visit_date") == F.col("first_day")
    return (tagged.groupBy("visit_date")
            .agg(F.count(F.when(is_new, F.lit(1))).alias("new_visitors"),
                 F.count(F.when(~is_new, F.lit(1))).alias("returning_visitors"))
            .orderBy("visit_date"))


def first_visit_cohort_conversion(visits: DataFrame, leads: DataFrame,
                                  won_status: int = WON_STATUS) -> DataFrame:
    """Weekly first-visit cohorts: visitors, those with a later lead, those who bought."""
    firsts = first_visits(visits)
    # A visitor has a later lead exactly if the latest one is, so one row per visitor is joined.
    latest = leads.groupBy("visitor_id").agg(
        F.max("created_at").alias("lead_at"),
        F.max(F.when(F.col("status_id") == F.lit(won_status), F.col("created_at"))).alias("bought_at"))
    return (firsts.join(latest, "visitor_id", "left")
            .groupBy(week_start("first_visit").alias("cohort_week"))
            .agg(F.count(F.lit(1)).alias("visitors"),
                 F.count(F.when(F.col("lead_at") >= F.col("first_visit"), F.lit(1))).alias("with_lead"),
                 F.count(F.when(F.col("bought_at") >= F.col("first_visit"), F.lit(1))).alias("with_purchase"))
            .orderBy("cohort_week"))


# ------------------------------------------------------------------------ jobs

def run_orphan_leads(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_leads(read_leads(spark, folder), read_visits(spark, folder))


def run_unattributed_leads(spark: SparkSession, folder: str) -> DataFrame:
    return unattributed_leads(read_visits(spark, folder), read_leads(spark, folder))


def run_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the load, store the report, and flag broken NULL promises.

    The report has one row per column, so reading the flagged rows back to
    the driver is bounded by the schema, not by the data.
    """
    profile = write_table(table_profile(MarketingTables.load(spark, folder).raw()), PROFILE_TABLE)
    for row in broken_promises(profile).collect():
        _log.warning("%s.%s holds %d NULLs although the table promises none",
                     row.table_name, row.column_name, row.null_count)
    return profile


def run_repeated_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_rows_report(MarketingTables.load(spark, folder).raw())


def run_top_visitors_by_visits(spark: SparkSession, folder: str) -> DataFrame:
    return top_visitors_by_visits(read_visits(spark, folder))


def run_visits_per_visitor_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return visits_per_visitor_histogram(read_visits(spark, folder))


def run_source_label_map(spark: SparkSession, folder: str) -> DataFrame:
    return source_label_map(read_visits(spark, folder))


def run_leads_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return leads_by_status(read_leads(spark, folder))


def run_leads_by_format(spark: SparkSession, folder: str) -> DataFrame:
    return leads_by_format(read_leads(spark, folder))


def run_spend_by_feed_daily(spark: SparkSession, folder: str) -> DataFrame:
    return spend_by_feed_daily(read_ad_feeds(spark, folder))


def run_spend_anomalies_by_ad(spark: SparkSession, folder: str) -> DataFrame:
    return spend_anomalies_by_ad(read_ad_feeds(spark, folder))


def run_visits_by_hour_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return visits_by_hour_weekday(read_visits(spark, folder))


def run_new_vs_returning_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return new_vs_returning_by_day(read_visits(spark, folder))


def run_first_visit_cohort_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return first_visit_cohort_conversion(read_visits(spark, folder), read_leads(spark, folder))
