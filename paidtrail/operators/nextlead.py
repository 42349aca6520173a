"""The next lead of the same visitor at or after each click, with what the clicks of a lead add up to.

The mirror image of ``asof``: clicks look forward within their own hour first, and what
is left is summed per visitor and hour before it looks at later hours. No lead is paired
with all clicks of its visitor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HOUR = ("visitor_id", "_hour")


def sums_by_next_lead(clicks: DataFrame, leads: DataFrame) -> DataFrame:
    """lead_id with the number (``clicks``) and summed ``cost`` of the clicks that it follows.

    ``clicks`` has visitor_id, visit_date and cost; ``leads`` one row per lead_id. Of
    leads created at one instant the smallest lead_id counts. Clicks that no lead follows
    have a row with a NULL lead_id.
    """
    visited = (clicks.groupBy("visitor_id", F.col("visit_date").alias("at"))
               .agg(F.count("*").alias("clicks"), F.sum("cost").alias("cost"))
               .withColumn("_hour", F.date_trunc("hour", "at")))
    moments = (leads.filter("visitor_id IS NOT NULL AND created_at IS NOT NULL")
               .groupBy("visitor_id", F.col("created_at").alias("at")).agg(F.min("lead_id").alias("lead_id"))
               .withColumn("_hour", F.date_trunc("hour", "at")))

    # Backwards in time; at one instant the lead comes before its clicks.
    in_hour = Window.partitionBy(*_HOUR).orderBy(F.desc("at"), F.col("clicks").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    seen = (visited.unionByName(moments, allowMissingColumns=True)
            .withColumn("lead_id", F.last("lead_id", ignorenulls=True).over(in_hour)).filter("clicks IS NOT NULL")
            .groupBy(*_HOUR, "lead_id").agg(F.sum("clicks").alias("clicks"), F.sum("cost").alias("cost")))

    # Clicks without a lead in their hour take the first one of a later hour.
    first = moments.groupBy(*_HOUR).agg(F.min_by("lead_id", "at").alias("lead_id"))
    by_hour = (Window.partitionBy("visitor_id").orderBy(F.desc("_hour"), F.col("clicks").isNull())
               .rowsBetween(Window.unboundedPreceding, 0))
    rest = (seen.filter("lead_id IS NULL").unionByName(first, allowMissingColumns=True)
            .withColumn("lead_id", F.last("lead_id", ignorenulls=True).over(by_hour)).filter("clicks IS NOT NULL"))
    return (seen.filter("lead_id IS NOT NULL").unionByName(rest)
            .groupBy("lead_id").agg(F.sum("clicks").alias("clicks"), F.sum("cost").alias("cost")))
