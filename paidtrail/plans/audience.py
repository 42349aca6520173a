"""Who the paid campaigns reach: shared audiences, how soon visitors leave a lead, and how sure revenue per visitor is."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paidtrail.functions.columns import day, is_paid
from paidtrail.plans.marts import first_paid_click_mart, last_paid_click_mart
from paidtrail.sources.tables import read_leads, read_visits

_CAMPAIGN = ("source", "medium", "campaign")


# ------------------------------------------------------------------- overlap

def campaign_audience_overlap(visits: DataFrame) -> DataFrame:
    """Visitors that every two campaigns share.

    Visitors who came through the same set of campaigns are counted together, so pairs
    are made once for each distinct set, not for each visitor.
    """
    sets = (visits.filter(is_paid("medium")).dropna(subset=["visitor_id", "source", "campaign"])
            .groupBy("visitor_id").agg(F.array_sort(F.collect_set(F.struct(*_CAMPAIGN))).alias("campaigns"))
            .groupBy("campaigns").agg(F.count("*").alias("n")))
    sizes = sets.select(F.explode("campaigns").alias("c"), "n").groupBy("c").agg(F.sum("n").alias("visitors"))
    later = F.slice("campaigns", F.col("at") + 2, F.size("campaigns"))
    pairs = (sets.select("campaigns", "n", F.posexplode("campaigns").alias("at", "a"))
             .select("a", F.explode(later).alias("b"), "n")
             .groupBy("a", "b").agg(F.sum("n").alias("shared_visitors")))
    counted = (pairs.join(sizes.toDF("a", "visitors_a"), "a").join(sizes.toDF("b", "visitors_b"), "b"))
    return counted.select(*[F.col(f"{side}.{c}").alias(f"{c}_{side}") for side in "ab" for c in _CAMPAIGN],
                          "visitors_a", "visitors_b", "shared_visitors",
                          (F.col("shared_visitors") / F.least("visitors_a", "visitors_b")).alias("overlap"))


# --------------------------------------------------------------- time to lead

def lead_probability_curve(visits: DataFrame, leads: DataFrame) -> DataFrame:
    """Share of a source's visitors with a lead within so many days of their first paid click (Kaplan-Meier).

    Visitors without a lead are at risk until the data ends. They are counted per
    source and day, so the running sums have one row a day.
    """
    ends = (visits.agg(F.max("visit_date").alias("at")).unionByName(leads.agg(F.max("created_at").alias("at")))
            .agg(F.max(day("at"))).scalar())
    until = F.coalesce(day("created_at"), ends)
    counts = (first_paid_click_mart(visits, leads)
              .groupBy("utm_source", F.datediff(until, day("visit_date")).cast("bigint").alias("days"))
              .agg(F.count("*").alias("n"), F.count("lead_id").alias("leads")))
    source = Window.partitionBy("utm_source")
    curve = (counts.withColumn("at_risk", F.sum("n").over(source.orderBy(F.col("days").desc())))
             .withColumn("lead_share", 1 - F.product(1 - F.col("leads") / F.col("at_risk")).over(source.orderBy("days"))))
    return curve.filter("leads > 0").select("utm_source", "days", "leads", "at_risk", "lead_share")


# --------------------------------------------------------- revenue per visitor

#: Means drawn per source; an end of the interval is then off by about 0.15 points of rank.
DRAWS = 10_000
#: Distinct amounts that one task draws from.
AMOUNTS_PER_PART = 10_000
_DRAWS_AT_ONCE = 250


def _draw_totals(cells: pd.DataFrame) -> pd.DataFrame:
    """For every draw, what the visitors drawn from this part of a source's amounts bring together.

    How many visitors a draw takes from each part is drawn with a seed that all parts
    of a source share, so the parts add up to one draw of all its visitors.
    """
    cells = cells.sort_values("amount")
    source, part, sizes = cells["utm_source"].iloc[0], int(cells["part"].iloc[0]), np.array(cells["part_sizes"].iloc[0])
    seed = zlib.crc32(repr(source).encode())
    taken = np.random.default_rng(seed).multinomial(sizes.sum(), sizes / sizes.sum(), size=DRAWS)[:, part]
    own = np.random.default_rng([seed, part])
    amounts, share = cells["amount"].to_numpy(), cells["n"].to_numpy() / cells["n"].sum()
    totals = [own.multinomial(taken[i:i + _DRAWS_AT_ONCE], share) @ amounts for i in range(0, DRAWS, _DRAWS_AT_ONCE)]
    return pd.DataFrame({"utm_source": source, "draw": np.arange(DRAWS), "total": np.concatenate(totals)})


def revenue_per_visitor_interval(mart: DataFrame) -> DataFrame:
    """Mean revenue per attributed visitor of each source, and a 95 % interval from redrawing its visitors.

    Visitors are drawn by amount: all visitors with the same amount are one cell, and a
    source with very many amounts is split into parts.
    """
    cells = mart.groupBy("utm_source", F.coalesce("amount", F.lit(0)).alias("amount")).agg(F.count("*").alias("n"))
    source = ["utm_source"]
    sums = cells.groupBy(*source).agg(F.sum("n").alias("visitors"), F.sum(F.col("n") * F.col("amount")).alias("revenue"),
                                      F.ceil(F.count("*") / AMOUNTS_PER_PART).alias("parts"))
    named = sums.select(F.col("utm_source").alias("_source"), "parts")
    parted = (cells.join(named, F.col("utm_source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumn("part", F.pmod(F.xxhash64("amount"), F.col("parts"))))
    filled = parted.groupBy(*source, "parts", "part").agg(F.sum("n").alias("size"))
    by_part = F.map_from_entries(F.collect_list(F.struct("part", "size")))
    sizes = (filled.groupBy(F.col("utm_source").alias("_source"), "parts").agg(by_part.alias("_sizes"))
             .select("_source", F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                                            lambda p: F.coalesce(F.try_element_at("_sizes", p), F.lit(0))).alias("part_sizes")))
    totals = (parted.join(sizes, F.col("utm_source").eqNullSafe(F.col("_source"))).select(*source, "part", "part_sizes", "amount", "n")
              .groupBy(*source, "part").applyInPandas(_draw_totals, "utm_source string, draw int, total bigint")
              .groupBy(*source, "draw").agg(F.sum("total").alias("total"))
              .groupBy(F.col("utm_source").alias("_source")).agg(F.array_sort(F.collect_list("total")).alias("drawn")))

    def quantile(per_mille: int) -> Column:
        return F.element_at("drawn", -(-DRAWS * per_mille // 1000)) / F.col("visitors")
    return (sums.join(totals, F.col("utm_source").eqNullSafe(F.col("_source")))
            .select("utm_source", "visitors", (F.col("revenue") / F.col("visitors")).alias("revenue_per_visitor"),
                    quantile(25).alias("low"), quantile(975).alias("high")))


# ---------------------------------------------------------------------- jobs

def run_campaign_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return campaign_audience_overlap(read_visits(spark, folder))


def run_lead_probability_curve(spark: SparkSession, folder: str) -> DataFrame:
    return lead_probability_curve(read_visits(spark, folder), read_leads(spark, folder))


def run_revenue_per_visitor_interval(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_per_visitor_interval(last_paid_click_mart(read_visits(spark, folder), read_leads(spark, folder)))
