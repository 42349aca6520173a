"""What ad spend brings back: payback, response to the budget, effect on organic traffic, and keys that miss their spend."""

from __future__ import annotations

import logging
import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paidtrail.functions.columns import WON_STATUS, day, is_paid, week_start
from paidtrail.operators.spend import consolidate_spend
from paidtrail.plans.leads import last_paid_click_per_lead, latest_status
from paidtrail.sources.schemas import UTM_KEYS
from paidtrail.sources.store import write_table
from paidtrail.sources.tables import MarketingTables, read_ad_feeds, read_lead_changes, read_visits

_log = logging.getLogger(__name__)

#: Budgets to plan for, in percent of a source's usual one.
BUDGET_PERCENTS = (0, 50, 100, 150, 200)
#: One day in this many is held out of the first fit, to measure its error.
HOLDOUT_DAYS = 5
MOST_LAG_DAYS = 14


# ------------------------------------------------------------------- payback

def ad_spend_payback(lead_mart: DataFrame, changes: DataFrame, ads: Mapping[str, DataFrame]) -> DataFrame:
    """Days until the sales of a week's clicks on a source have earned back the week's spend.

    Sales are summed per lag first, so the running total has one row a day.
    """
    cohort = ("cohort_week", "utm_source")
    spend = (consolidate_spend(ads).groupBy(week_start("campaign_date").alias("cohort_week"), "utm_source")
             .agg(F.sum("daily_spent").alias("spend")).filter("spend > 0"))
    won = (lead_mart.filter("visit_date IS NOT NULL").join(latest_status(changes).filter(F.col("last_status") == WON_STATUS), "lead_id")
           .groupBy(week_start("visit_date").alias("cohort_week"), "utm_source",
                    F.datediff(day("closed_at"), day("visit_date")).cast("bigint").alias("lag"))
           .agg(F.count("*").alias("n"), F.coalesce(F.sum("amount"), F.lit(0)).alias("earned"))
           .withColumn("running", F.sum("earned").over(Window.partitionBy(*cohort).orderBy("lag"))))
    return (spend.join(won, list(cohort), "left").groupBy(*cohort, "spend")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("sales"), F.coalesce(F.sum("earned"), F.lit(0)).alias("revenue"),
                 F.min(F.when(F.col("running") >= F.col("spend"), F.col("lag"))).alias("payback_days")))


# ----------------------------------------------------------- budget response

def daily_response(lead_mart: DataFrame, ads: Mapping[str, DataFrame]) -> DataFrame:
    """Spend and leads of every source with spend, for each day from the first to the last one with either.

    A lead counts on the day of its click, when the money was spent.
    """
    spend = consolidate_spend(ads).groupBy("utm_source", F.col("campaign_date").alias("day")).agg(
        F.coalesce(F.sum("daily_spent"), F.lit(0)).alias("spend"), F.lit(1).alias("active"))
    leads = (lead_mart.filter("visit_date IS NOT NULL").groupBy("utm_source", day("visit_date").alias("day"))
             .agg(F.count("*").alias("leads")))
    known = spend.groupBy("utm_source").agg((F.sum("spend") / F.count("*")).alias("usual")).filter("usual > 0")
    days = spend.select("day").unionByName(leads.select("day"))
    span = F.sequence(days.agg(F.min("day")).scalar(), days.agg(F.max("day")).scalar())
    slots = known.withColumn("day", F.explode(span))
    return (slots.join(spend, ["utm_source", "day"], "left").join(leads, ["utm_source", "day"], "left")
            .fillna(0, ["spend", "active", "leads"])
            .withColumn("held_out", F.pmod(F.xxhash64("day"), F.lit(HOLDOUT_DAYS)) == 0))


#: How leads may follow the budget: in proportion, or ever more slowly.
RESPONSES = {"linear": lambda spend: F.greatest(spend, F.lit(0)).cast("double"),
             "square root": lambda spend: F.sqrt(F.greatest(spend, F.lit(0)).cast("double"))}


def _rising_line(x: Column, y: Column, use: Column) -> Column:
    """Least-squares ``base`` and ``slope`` of y over x, neither of them negative."""
    x, y = F.when(use, x), F.when(use, y.cast("double"))
    slope = F.coalesce(F.greatest(F.covar_pop(x, y) / F.nullif(F.var_pop(x), F.lit(0.0)), F.lit(0.0)), F.lit(0.0))
    base = F.coalesce(F.avg(y) - slope * F.avg(x), F.lit(0.0))
    through_zero = F.coalesce(F.sum(x * y) / F.nullif(F.sum(x * x), F.lit(0.0)), F.lit(0.0))
    return F.when(base >= 0, F.struct(base.alias("base"), slope.alias("slope"))).otherwise(
        F.struct(F.lit(0.0).alias("base"), through_zero.alias("slope")))


def budget_response_by_source(days: DataFrame, percents: tuple[int, ...] = BUDGET_PERCENTS) -> tuple[DataFrame, DataFrame]:
    """(expected leads at several budgets, mean error on held-out days), per source.

    Both kinds of response are fitted without the held-out days. The one that
    predicts those better is fitted again on all days.
    """
    parts = []
    for kind, response in RESPONSES.items():
        x, y = response(F.col("spend")), F.col("leads")
        fits = days.groupBy("utm_source", "usual").agg(_rising_line(x, y, ~F.col("held_out")).alias("trial"),
                                                       _rising_line(x, y, F.lit(True)).alias("fit"))
        error = F.avg(F.when(F.col("held_out"), F.abs(F.col("trial.base") + F.col("trial.slope") * x - y)))
        errors = days.join(fits.select("utm_source", "trial"), "utm_source").groupBy("utm_source").agg(error.alias("error"))
        parts.append(fits.join(errors, "utm_source").withColumn("kind", F.lit(kind)))
    fits = parts[0].unionByName(parts[1]).groupBy("utm_source", "usual").agg(
        F.min_by(F.struct("kind", "error", "fit"), F.struct(F.col("error").isNull(), "error", "kind")).alias("b"))
    budgets = fits.select("*", F.explode(F.array(*[F.lit(p).cast("bigint") for p in percents])).alias("budget_percent"))
    budgets = budgets.withColumn("daily_budget", F.col("usual") * F.col("budget_percent") / 100)
    driver = F.when(F.col("b.kind") == "linear", RESPONSES["linear"](F.col("daily_budget"))).otherwise(
        RESPONSES["square root"](F.col("daily_budget")))
    expected = budgets.select("utm_source", "budget_percent", "daily_budget",
                              (F.col("b.fit.base") + F.col("b.fit.slope") * driver).alias("expected_leads"))
    return expected, fits.select("utm_source", F.col("b.kind").alias("response"), F.col("b.error").alias("mean_error"))


# ----------------------------------------------------------- organic traffic

def spend_organic_correlation(visits: DataFrame, ads: Mapping[str, DataFrame], most_lag: int = MOST_LAG_DAYS) -> DataFrame:
    """Pearson's correlation between a day's ad spend and the organic visitors some days later."""
    visits = visits.filter("visit_date IS NOT NULL")
    span = visits.agg(F.min(day("visit_date")).alias("first"), F.max(day("visit_date")).alias("last")).filter("first IS NOT NULL")
    organic = (visits.filter("medium = 'organic'").groupBy(day("visit_date").alias("day"))
               .agg(F.count_distinct("visitor_id").alias("visitors")))
    spend = consolidate_spend(ads).groupBy(F.col("campaign_date").alias("day")).agg(F.sum("daily_spent").alias("spend"))
    days = (span.select(F.explode(F.sequence("first", "last")).alias("day")).join(organic, "day", "left").join(spend, "day", "left")
            .fillna(0, ["visitors", "spend"]))
    lags = F.sequence(F.lit(0), F.lit(most_lag))
    spent = days.select("spend", F.explode(lags).alias("lag_days"), "day").select("spend", "lag_days", F.date_add("day", F.col("lag_days")).alias("day"))
    pairs = spent.join(days.select("day", "visitors"), "day")
    varied = (F.min("spend") < F.max("spend")) & (F.min("visitors") < F.max("visitors"))
    correlation = F.try_divide(F.covar_pop("spend", "visitors"), F.stddev_pop("spend") * F.stddev_pop("visitors"))
    found = pairs.groupBy("lag_days").agg(F.count("*").alias("day_pairs"), F.when(varied, correlation).alias("correlation"))
    every = visits.sparkSession.range(most_lag + 1).toDF("lag_days")
    within = F.when(F.abs("correlation") > 1, F.signum("correlation")).otherwise(F.col("correlation"))  # rounding
    return every.join(found, "lag_days", "left").select("lag_days", F.coalesce("day_pairs", F.lit(0)).alias("day_pairs"),
                                                        within.alias("correlation"))


# ---------------------------------------------------------------- mismatches

def _cleaned(column: str) -> Column:
    return F.translate(F.trim(column), string.ascii_uppercase, string.ascii_lowercase)


def utm_key_mismatches(visits: DataFrame, ads: Mapping[str, DataFrame]) -> DataFrame:
    """UTM keys of paid visits that equal a key with spend only after trimming and lower-casing."""
    keys = ("source", "medium", "campaign")
    written = (visits.filter(is_paid("medium")).dropna(subset=["source", "campaign"]).groupBy(*keys)
               .agg(F.count("*").alias("visits"), F.count_distinct("visitor_id").alias("visitors")))
    spent = consolidate_spend(ads).select(*[F.col(u).alias(k) for u, k in zip(UTM_KEYS, keys)]).dropna().distinct()
    clean = [_cleaned(k).alias(f"_{k}") for k in keys]
    smallest = spent.groupBy(*clean).agg(F.min(F.struct(*keys)).alias("_spend"))
    return (written.join(spent, list(keys), "left_anti").select("*", *clean).join(smallest, [f"_{k}" for k in keys])
            .select(*keys, *[F.col(f"_spend.{k}").alias(f"spend_{k}") for k in keys], "visits", "visitors"))


# ---------------------------------------------------------------------- jobs

def _lead_mart(tables: MarketingTables) -> DataFrame:
    return last_paid_click_per_lead(tables.visits, tables.leads)


def run_ad_spend_payback(spark: SparkSession, folder: str) -> DataFrame:
    tables = MarketingTables.load(spark, folder)
    return ad_spend_payback(_lead_mart(tables), read_lead_changes(spark, folder), tables.ads)


def run_budget_response_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Expected leads per budget; the error on held-out days is stored beside the daily figures."""
    tables = MarketingTables.load(spark, folder)
    days = write_table(daily_response(_lead_mart(tables), tables.ads), "budget_response_days")
    expected, quality = budget_response_by_source(days)
    for row in write_table(quality, "budget_response_quality").collect():  # one row a source
        _log.info("budget response of %s: %s, mean error %s leads a day", *row)
    return expected


def run_spend_organic_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return spend_organic_correlation(read_visits(spark, folder), read_ad_feeds(spark, folder))


def run_utm_key_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return utm_key_mismatches(read_visits(spark, folder), read_ad_feeds(spark, folder))
