"""Visit-to-won-lead lags and their equal-count deciles.

A pair is a visit and a won lead of the same visitor with the visit's day on
or before the lead's day; organic visits count and repeated rows form further
pairs. ``days_passed`` is the lead's day minus the visit's day.

The distribution never materialises the pairs: visits and won leads are each
reduced to counts per (visitor, day) with map-side combining, the two count
tables meet on visitor (at most days x days rows per visitor, however many
visits a crawler makes), and each (visit day, lead day) combination adds
``visits * leads`` pairs to a histogram keyed by lag. The histogram has one row
per distinct lag, bounded by the span of dates, so ranking it needs no global
sort of pairs; quantiles and decile bounds are read from its running counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paidtrail.functions.columns import WON_REASON, day
from paidtrail.operators.skew import salted_join


def won_leads(leads: DataFrame, reason: str = WON_REASON) -> DataFrame:
    """Leads whose closing reason is exactly the won literal (status ignored)."""
    return leads.filter(F.col("closing_reason") == F.lit(reason))


def lag_pairs(visits: DataFrame, leads: DataFrame, reason: str = WON_REASON) -> DataFrame:
    """Every (visit, won lead) pair with its lag in days; repeats kept.

    Columns: visitor_id, visit_date (day), lead_id, created_at (day), days_passed.
    The output size is the number of pairs; a visitor with very many visits
    is salted across tasks.
    """
    v = (visits.filter(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
         .select("visitor_id", day("visit_date").alias("visit_day"),
                 F.col("visit_date").alias("_visit_ts")))
    won = (won_leads(leads, reason).filter(F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull())
           .select("visitor_id", "lead_id", day("created_at").alias("lead_day")))
    pairs = salted_join(v, won, ["visitor_id"], salt_by=["_visit_ts"])
    return (pairs.filter(F.col("visit_day") <= F.col("lead_day"))
            .select("visitor_id", F.col("visit_day").alias("visit_date"), "lead_id",
                    F.col("lead_day").alias("created_at"),
                    F.datediff("lead_day", "visit_day").cast("long").alias("days_passed")))


def lag_histogram(visits: DataFrame, leads: DataFrame, reason: str = WON_REASON) -> DataFrame:
    """Pairs counted per lag: days_passed, pairs. One row per distinct lag."""
    v = (visits.filter(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
         .groupBy("visitor_id", day("visit_date").alias("visit_day"))
         .agg(F.count(F.lit(1)).alias("n_visits")))
    won = (won_leads(leads, reason).filter(F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull())
           .groupBy("visitor_id", day("created_at").alias("lead_day"))
           .agg(F.count(F.lit(1)).alias("n_leads")))
    pairs = (v.join(won, "visitor_id", "inner")
             .filter(F.col("visit_day") <= F.col("lead_day")))
    return (pairs.groupBy(F.datediff("lead_day", "visit_day").cast("long").alias("days_passed"))
            .agg(F.sum(F.col("n_visits") * F.col("n_leads")).cast("long").alias("pairs")))


def _with_ranks(histogram: DataFrame) -> DataFrame:
    """Adds rank bounds: pairs of lag L occupy ranks (below, upto]; n is the total.

    The window has no partition key on purpose: the histogram holds one row
    per distinct lag (bounded by the date span), never one row per pair.
    """
    ordered = Window.orderBy("days_passed").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(F.lit(0))
    return (histogram.withColumn("upto", F.sum("pairs").over(ordered))
            .withColumn("below", F.col("upto") - F.col("pairs"))
            .withColumn("n", F.sum("pairs").over(everything)))


def lag_quantile(histogram: DataFrame, tenths: int = 9, min_pairs: int = 9) -> DataFrame:
    """The lag at rank ceil(tenths/10 * n), one row; NULL when n < min_pairs."""
    ranked = _with_ranks(histogram)
    target = F.floor((F.col("n") * F.lit(tenths) + F.lit(9)) / F.lit(10))
    hit = ranked.filter((F.col("below") < target) & (target <= F.col("upto"))
                        & (F.col("n") >= F.lit(min_pairs)))
    return hit.agg(F.max("days_passed").cast("long").alias("days_passed"))


def _bucket_of(rank, q, m):
    """Bucket (1-based) of a 1-based rank when n = 10 q + m: the first m
    buckets hold q + 1 pairs, the rest q."""
    big = m * (q + 1)
    return (F.when(rank <= big, F.ceil(rank / (q + F.lit(1))))
            .otherwise(m + F.ceil((rank - big) / F.greatest(q, F.lit(1))))).cast("long")


def lag_deciles(histogram: DataFrame, buckets: int = 10) -> DataFrame:
    """Equal-count buckets of the sorted lags: bucket, pair_count, min_days, max_days.

    Bucket b holds ranks (start_b, end_b] with end_b = b q + min(b, m) for
    n = buckets q + m. Each histogram row is split over the buckets its rank
    interval overlaps (at most ``buckets`` of them), so no pair is expanded.
    """
    ranked = _with_ranks(histogram).filter(F.col("pairs") > 0)
    k = F.lit(buckets)
    q = F.floor(F.col("n") / k).cast("long")
    m = (F.col("n") - q * k).cast("long")
    first = _bucket_of(F.col("below") + F.lit(1), q, m)
    last = _bucket_of(F.col("upto"), q, m)
    spread = ranked.select("days_passed", "below", "upto", q.alias("q"), m.alias("m"),
                           F.explode(F.sequence(first, last)).alias("bucket"))
    start = (F.col("bucket") - 1) * F.col("q") + F.least(F.col("bucket") - 1, F.col("m"))
    end = F.col("bucket") * F.col("q") + F.least(F.col("bucket"), F.col("m"))
    overlap = F.least(F.col("upto"), end) - F.greatest(F.col("below"), start)
    return (spread.select("bucket", "days_passed", overlap.alias("overlap"))
            .filter(F.col("overlap") > 0)
            .groupBy("bucket")
            .agg(F.sum("overlap").cast("long").alias("pair_count"),
                 F.min("days_passed").cast("long").alias("min_days"),
                 F.max("days_passed").cast("long").alias("max_days"))
            .orderBy("bucket"))
