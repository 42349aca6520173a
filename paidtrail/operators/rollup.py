"""Campaign rollup and the metrics computed from it.

The rollup groups attributed visitors by visit day, UTM key and the spend of
that day and key (``total_cost``): visitors, leads, purchases and revenue.
Spend is a grouping key, not a sum: a key whose two feeds report different
daily sums yields two rows, equal sums yield one row with doubled counts.
Spend without attributed visitors is absent.

Plan shape: attributed visitors are first reduced to one row per day and UTM
key (partial aggregation, so a hot campaign never floods one task), and only
those rows meet the spend table, which is about as small. Adaptive execution
broadcasts whichever side turns out small at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paidtrail.functions.columns import (PURCHASE_REASON, WON_STATUS, day, is_purchase,
                                         ratio_or_zero, rounded_ratio)
from paidtrail.sources.schemas import CAMPAIGN_MART_COLUMNS, UTM_KEYS

COUNT_COLUMNS = ("visitors_count", "leads_count", "purchases_count", "revenue")


def campaign_rollup(attributed: DataFrame, spend: DataFrame,
                    purchase_reason: str | None = PURCHASE_REASON,
                    won_status: int | None = WON_STATUS) -> DataFrame:
    """Day x UTM key x spend rollup of attributed visitors.

    ``attributed`` has the visitor mart's columns (visit_date may be a
    timestamp or a date); ``spend`` is ``consolidate_spend``'s output.
    """
    purchase = is_purchase("closing_reason", "status_id", purchase_reason, won_status)
    per_key = (attributed
               .groupBy(day("visit_date").alias("visit_date"), *UTM_KEYS)
               .agg(F.count("visitor_id").alias("visitors_count"),
                    F.count("lead_id").alias("leads_count"),
                    F.count(F.when(purchase, F.col("lead_id"))).alias("purchases_count"),
                    F.sum("amount").alias("revenue")))
    costs = spend.select(F.col("campaign_date").alias("visit_date"), *UTM_KEYS,
                         F.col("daily_spent").alias("total_cost"))
    joined = per_key.join(costs, ["visit_date", *UTM_KEYS], "left")
    return (joined.groupBy("visit_date", *UTM_KEYS, "total_cost")
            .agg(*[F.sum(c).cast("long").alias(c) for c in COUNT_COLUMNS])
            .select(*CAMPAIGN_MART_COLUMNS))


def mart_order() -> list[Column]:
    """Revenue first, then day, then busiest, then key; NULLs last throughout."""
    return [F.col("revenue").desc_nulls_last(), F.col("visit_date").asc_nulls_last(),
            F.col("visitors_count").desc_nulls_last(),
            *[F.col(k).asc_nulls_last() for k in UTM_KEYS],
            F.col("total_cost").asc_nulls_last()]


def group_sums(rollup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sums of cost, visitors, leads, purchases and revenue per group.

    Each rollup row's total_cost counts once and a group without any spend
    costs 0. Revenue stays NULL when no row of the group has revenue, so ROI
    is undefined there (and reported as 0), not -100.
    """
    return rollup.groupBy(*keys).agg(
        F.coalesce(F.sum("total_cost"), F.lit(0)).cast("long").alias("cost"),
        F.coalesce(F.sum("visitors_count"), F.lit(0)).cast("long").alias("visitors"),
        F.coalesce(F.sum("leads_count"), F.lit(0)).cast("long").alias("leads"),
        F.coalesce(F.sum("purchases_count"), F.lit(0)).cast("long").alias("purchases"),
        F.sum("revenue").cast("long").alias("revenue"))


def unit_economics(rollup: DataFrame, keys: Sequence[str], missing_revenue_as_zero: bool = False) -> DataFrame:
    """Cost per visitor, lead and purchase and ROI per group, two exact places.

    cpu = cost / visitors, cpl = cost / leads, cppu = cost / purchases,
    roi = 100 * (revenue - cost) / cost; 0 when a denominator is 0 or the
    result is undefined. A group without any revenue has an undefined ROI
    (reported 0) unless ``missing_revenue_as_zero``, which counts its
    revenue as 0 and so reports -100 for a group with spend.
    """
    sums = group_sums(rollup, keys)
    if missing_revenue_as_zero:
        sums = sums.withColumn("revenue", F.coalesce(F.col("revenue"), F.lit(0)).cast("long"))
    return sums.select(
        *keys,
        ratio_or_zero("cost", "visitors").alias("cpu"),
        ratio_or_zero("cost", "leads").alias("cpl"),
        ratio_or_zero("cost", "purchases").alias("cppu"),
        ratio_or_zero(F.col("revenue") - F.col("cost"), "cost", scale_by=100).alias("roi"))


def conversion(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Click-to-lead and lead-to-purchase percentages; NULL for a zero base.

    ``keys`` are the columns of ``sums`` kept in front of the two rates.
    """
    return sums.select(
        *keys,
        rounded_ratio("leads", "visitors", scale_by=100).alias("clicks_to_leads_conversion"),
        rounded_ratio("purchases", "leads", scale_by=100).alias("leads_to_purchases_conversion"))
