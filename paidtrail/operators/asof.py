"""The latest paid click at or before an instant of the same visitor.

A plain as-of join would pair each lead with all clicks of its visitor. Here time
is cut into hours: a window over one visitor's hour finds a click in the lead's own
hour, and a window over one row for each visitor and hour finds the latest click of
the hours before. A visitor with a large share of all visits spreads over its hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paidtrail.functions.columns import epoch_micros, is_paid, nulls_last_key
from paidtrail.operators.skew import spread_join

CLICK = ("visit_date", "source", "medium", "campaign")
_HOUR = ("visitor_id", "_hour")


def dated_clicks(visits: DataFrame) -> DataFrame:
    """Distinct paid clicks with a visitor and a date."""
    return (visits.filter(is_paid("medium") & F.col("visit_date").isNotNull() & F.col("visitor_id").isNotNull())
            .select("visitor_id", *CLICK).distinct())


def _hour(instant: str) -> Column:
    return F.date_trunc("hour", F.col(instant)).alias("_hour")


def latest_clicks(visits: DataFrame, leads: DataFrame) -> DataFrame:
    """lead_id with its ``click`` (a struct of date, source, medium and campaign), for leads that have one.

    ``leads`` has one row per lead_id. Clicks of one instant are ordered by source,
    medium, campaign; the smallest wins, NULLs last.
    """
    leads = leads.filter(F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull())
    # No hour is NULL here. The joins by hour filter for that on their branches only; with
    # the filter on all of them, Spark sees that they are equal and shuffles the clicks once.
    dated = F.col("_hour").isNotNull()
    buyers = leads.select("visitor_id").distinct()
    clicks = (dated_clicks(spread_join(visits, buyers, "visitor_id", "visit_date", "left_semi"))
              .select("visitor_id", _hour("visit_date"), F.col("visit_date").alias("at"), F.struct(*CLICK).alias("click")).filter(dated))
    moments = leads.select("visitor_id", _hour("created_at"), F.col("created_at").alias("at"), "lead_id").filter(dated)

    # Within an instant the winner comes last, and leads come after all its clicks.
    order = ["at", F.col("lead_id").isNotNull(), *[F.col(f"click.{c}").desc_nulls_first() for c in CLICK[1:]]]
    in_hour = Window.partitionBy(*_HOUR).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    seen = (clicks.unionByName(moments, allowMissingColumns=True)
            .withColumn("click", F.last("click", ignorenulls=True).over(in_hour))
            .filter("lead_id IS NOT NULL").select(*_HOUR, "lead_id", "click"))

    # Leads without a click in their hour take the last one of an earlier hour.
    wanted = seen.filter("click IS NULL").select(*_HOUR).distinct()
    newest = F.struct(-epoch_micros("at"), *[k for c in CLICK[1:] for k in nulls_last_key(f"click.{c}")])
    hours = clicks.groupBy(*_HOUR).agg(F.min_by("click", newest).alias("click"))
    by_hour = Window.partitionBy("visitor_id").orderBy("_hour", "_is_click").rowsBetween(Window.unboundedPreceding, 0)
    earlier = (hours.withColumn("_is_click", F.lit(True))
               .unionByName(wanted.withColumn("_is_click", F.lit(False)), allowMissingColumns=True)
               .withColumn("click", F.last("click", ignorenulls=True).over(by_hour))
               .filter("NOT _is_click AND click IS NOT NULL").drop("_is_click"))
    rest = seen.filter("click IS NULL").drop("click").join(earlier, list(_HOUR))
    return seen.filter("click IS NOT NULL").select("lead_id", "click").unionByName(rest.select("lead_id", "click"))
