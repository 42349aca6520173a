"""Incremental refresh of the visitor mart.

A new click can move a visitor away from an earlier day's lead (there is no
lookback limit), so appending a day's attribution to the mart would be wrong.
Instead, every visitor touched by a new visit or lead is recomputed over all
of its rows and replaces its mart row; every other visitor keeps its row.
Recomputing from all rows makes the merge idempotent: applying the same day
again yields the same mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paidtrail.functions.columns import day, is_purchase
from paidtrail.plans.marts import last_paid_click_mart
from paidtrail.sources.schemas import UTM_KEYS, VISITOR_MART_COLUMNS
from paidtrail.sources.store import write_table

TOUCHED_VISITORS_TABLE = "touched_visitors"


def touched_visitors(new_visits: DataFrame, new_leads: DataFrame) -> DataFrame:
    """Distinct visitor_id of the new rows."""
    return (new_visits.select("visitor_id").unionByName(new_leads.select("visitor_id"))
            .filter(F.col("visitor_id").isNotNull()).distinct())


def upsert_visitor_mart(mart: DataFrame, visits: DataFrame, leads: DataFrame,
                        new_visits: DataFrame, new_leads: DataFrame) -> DataFrame:
    """The mart with every visitor of the new rows recomputed and replaced.

    ``visits`` and ``leads`` hold all rows, the new ones included. Only the
    touched visitors' rows are recomputed. Their list is stored first: the new
    rows are read once for the three joins with it, and Spark knows its size, so
    it broadcasts a small list instead of shuffling all visits, leads and mart rows.
    """
    touched = write_table(touched_visitors(new_visits, new_leads), TOUCHED_VISITORS_TABLE)
    fresh = last_paid_click_mart(visits.join(touched, "visitor_id", "left_semi"),
                                 leads.join(touched, "visitor_id", "left_semi"))
    kept = mart.join(touched, "visitor_id", "left_anti")
    return kept.select(*VISITOR_MART_COLUMNS).unionByName(fresh.select(*VISITOR_MART_COLUMNS))


def campaign_mart_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Days and campaigns whose figures differ between two states of the visitor mart.

    Columns: day, UTM key and, after minus before, the change in visitors, leads,
    purchases and revenue. A day or campaign that one state lacks has zeros there.
    """
    figures = {"visitors": F.lit(1), "leads": F.col("lead_id").isNotNull().cast("int"),
               "purchases": (F.col("lead_id").isNotNull() & is_purchase()).cast("int"),
               "revenue": F.coalesce("amount", F.lit(0))}
    # Rows of the earlier state count as negative, so one sum gives each change.
    signed = before.withColumn("_sign", F.lit(-1)).unionByName(after.withColumn("_sign", F.lit(1)))
    changes = [F.sum(F.col("_sign") * value).cast("bigint").alias(f"{name}_change") for name, value in figures.items()]
    return (signed.groupBy(day("visit_date").alias("visit_date"), *UTM_KEYS).agg(*changes)
            .filter(" OR ".join(f"{name}_change <> 0" for name in figures)))
