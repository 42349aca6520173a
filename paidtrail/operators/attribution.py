"""Paid-click attribution: pick each visitor's winning paid visit and its lead.

Semantics (the last-paid-click model):

- A paid visit has a medium that is not NULL and not an unpaid medium
  (``organic``), compared as exact text.
- Each visitor keeps one winning paid visit: the latest ``visit_date``, a NULL
  date winning; ties go to the smallest source, medium, campaign, NULLs last.
  The first-click variant takes the earliest non-NULL date instead.
- Its lead is the visitor's lead created at or after the winning visit
  (``grain="timestamp"``) or on or after its day (``grain="day"``): earliest
  ``created_at``, then smallest ``lead_id``. A NULL visit date gets no lead.
  There is no lookback limit: a later click takes the visitor away from an
  earlier click's lead.

Plan shape: the winner is a grouped ``min`` over a struct of sort keys, so it
is combined map-side before the shuffle and a visitor with millions of visits
costs no more than a handful of rows in the exchange. Leads are then joined to
the single winning row per visitor (hot visitors salted, see ``skew``) and
reduced the same way. Repeated rows of either table change nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paidtrail.functions.columns import UNPAID_MEDIA, day, epoch_micros, is_paid
from paidtrail.operators.skew import salted_join
from paidtrail.sources.schemas import VISITOR_MART_COLUMNS

GRAINS = ("timestamp", "day")

LEAD_FIELDS = ("lead_id", "created_at", "amount", "closing_reason", "status_id")


def paid_visits(visits: DataFrame, unpaid: Sequence[str] = UNPAID_MEDIA) -> DataFrame:
    return visits.filter(is_paid("medium", unpaid))


def _nulls_last(name: str) -> list[Column]:
    return [F.col(name).isNull().alias(f"{name}_missing"), F.col(name).alias(name)]


def winning_visits(visits: DataFrame, last: bool = True,
                   unpaid: Sequence[str] = UNPAID_MEDIA) -> DataFrame:
    """One row per visitor with a paid visit: its winning paid visit.

    Columns: visitor_id, visit_date, source, medium, campaign.
    """
    # A NULL visitor_id is no visitor. Filtering it here also keeps this
    # subtree identical wherever it is used (the lead join would otherwise
    # infer the filter on one branch only), so Spark reuses one exchange.
    paid = (paid_visits(visits, unpaid).filter(F.col("visitor_id").isNotNull())
            .select("visitor_id", "visit_date", "source", "medium", "campaign"))
    if last:
        # NULL date first (isNotNull is false), then newest first.
        order = [F.col("visit_date").isNotNull().alias("dated"),
                 (-epoch_micros("visit_date")).alias("age")]
    else:
        paid = paid.filter(F.col("visit_date").isNotNull())
        order = [epoch_micros("visit_date").alias("age")]
    key = F.struct(*order, *_nulls_last("source"), *_nulls_last("medium"), *_nulls_last("campaign"),
                   F.col("visit_date").alias("visit_date"))
    best = paid.groupBy("visitor_id").agg(F.min(key).alias("w"))
    return best.select("visitor_id", "w.visit_date", "w.source", "w.medium", "w.campaign")


def qualifying(created_at: Column, visit_date: Column, grain: str) -> Column:
    """Whether a lead created at ``created_at`` can be credited to the visit."""
    if grain == "timestamp":
        return created_at >= visit_date
    if grain == "day":
        return day(created_at) >= day(visit_date)
    raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")


def credited_leads(winners: DataFrame, leads: DataFrame, grain: str = "timestamp") -> DataFrame:
    """The lead credited to each winning visit, for visitors that have one.

    Columns: visitor_id plus the lead fields.
    """
    candidates = (leads.filter(F.col("visitor_id").isNotNull())
                  .select("visitor_id", *LEAD_FIELDS))
    anchors = (winners.filter(F.col("visit_date").isNotNull())
               .select("visitor_id", F.col("visit_date").alias("_won_at")))
    pairs = salted_join(candidates, anchors, ["visitor_id"], salt_by=["lead_id"])
    pairs = pairs.filter(qualifying(F.col("created_at"), F.col("_won_at"), grain))
    key = F.struct(*_nulls_last("created_at"), *_nulls_last("lead_id"),
                   F.col("amount"), F.col("closing_reason"), F.col("status_id"))
    best = pairs.groupBy("visitor_id").agg(F.min(key).alias("l"))
    return best.select("visitor_id", *[F.col(f"l.{f}").alias(f) for f in LEAD_FIELDS])


def attribute(visits: DataFrame, leads: DataFrame, grain: str = "timestamp", last: bool = True,
              unpaid: Sequence[str] = UNPAID_MEDIA) -> DataFrame:
    """Visitor-level attribution in the visitor mart's column layout.

    With ``grain="day"`` the visit_date column is reduced to its day after the
    winner and lead are chosen, so ranking still uses the full timestamp.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    winners = winning_visits(visits, last=last, unpaid=unpaid)
    return assemble(winners, credited_leads(winners, leads, grain), grain)


def assemble(winners: DataFrame, chosen: DataFrame, grain: str = "timestamp") -> DataFrame:
    """Winning visits with their credited leads, in the visitor mart's layout."""
    out = winners.join(chosen, "visitor_id", "left").select(
        "visitor_id",
        "visit_date",
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
        *LEAD_FIELDS,
    )
    if grain == "day":
        out = out.withColumn("visit_date", day("visit_date"))
    return out.select(*VISITOR_MART_COLUMNS)
