"""Approximate counts with small, mergeable state.

Distinct visitors use HyperLogLog sketches (Spark's built-in Apache
DataSketches HLL). A sketch per day (or per file, per partition) is a small
binary value; sketches of days or parts merge with ``hll_union_agg`` without
going back to the rows, so a week or a month is a union of stored day
sketches. Memory per sketch is fixed by ``lg_config_k`` whatever the number of
visits, and a crawler's millions of repeated visits hash to the same register.

The approximate time-to-close figure reads the ninth decile from the lag
histogram (one row per distinct lag), which needs no sort of the pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paidtrail.functions.columns import day
from paidtrail.operators.lags import lag_histogram, lag_quantile
from paidtrail.sources.tables import read_leads, read_visits

# 2^14 registers: about 0.8% relative standard error, about 16 KB per sketch.
LG_CONFIG_K = 14


def visitor_sketches_by_day(visits: DataFrame, lg_config_k: int = LG_CONFIG_K) -> DataFrame:
    """One HLL sketch of visitor_id per day of visit_date (binary column ``sketch``)."""
    return (visits.filter(F.col("visit_date").isNotNull() & F.col("visitor_id").isNotNull())
            .groupBy(day("visit_date").alias("visit_date"))
            .agg(F.hll_sketch_agg("visitor_id", lg_config_k).alias("sketch")))


def merge_sketches(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Union stored sketches per group of ``keys`` (empty list: one overall sketch)."""
    return sketches.groupBy(*keys).agg(F.hll_union_agg("sketch", True).alias("sketch"))


def approx_visitors_total(visits: DataFrame, lg_config_k: int = LG_CONFIG_K) -> DataFrame:
    sketch = (visits.filter(F.col("visitor_id").isNotNull())
              .agg(F.hll_sketch_agg("visitor_id", lg_config_k).alias("sketch")))
    return sketch.select(F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0))
                         .cast("double").alias("visitor_count_estimate"))


def approx_visitors_by_day(visits: DataFrame, lg_config_k: int = LG_CONFIG_K) -> DataFrame:
    return (visitor_sketches_by_day(visits, lg_config_k)
            .select("visit_date", F.hll_sketch_estimate("sketch").cast("double").alias("visitor_count_estimate"))
            .orderBy("visit_date"))


def approx_days_to_close_p90(visits: DataFrame, leads: DataFrame) -> DataFrame:
    return lag_quantile(lag_histogram(visits, leads), tenths=9, min_pairs=9)


def run_approx_visitors_total(spark: SparkSession, folder: str) -> DataFrame:
    return approx_visitors_total(read_visits(spark, folder))


def run_approx_visitors_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return approx_visitors_by_day(read_visits(spark, folder))


def run_approx_days_to_close_p90(spark: SparkSession, folder: str) -> DataFrame:
    return approx_days_to_close_p90(read_visits(spark, folder), read_leads(spark, folder))
