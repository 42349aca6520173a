"""How much of a visitor's traffic came before each of its leads.

For every lead: visits and paid visits of its visitor with ``visit_date <=
created_at``. Computed as a two-level running count (per visitor-hour totals,
then the position inside the lead's own hour), so no lead is paired with every
visit of its visitor and a heavy visitor's rows spread over its hour chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paidtrail.functions.columns import is_paid


def visits_before_leads(visits: DataFrame, leads: DataFrame) -> DataFrame:
    """lead_id, visits_before, paid_before for leads with a visitor and a time.

    ``leads`` must have one row per lead_id.
    """
    v = (visits.filter(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
         .select("visitor_id", F.col("visit_date").alias("ts"), F.lit(1).cast("long").alias("nv"),
                 is_paid("medium").cast("long").alias("np"), F.lit(0).alias("kind"),
                 F.lit(None).cast("string").alias("lead_id")))
    lead_rows = (leads.filter(F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull())
                 .select("visitor_id", F.col("created_at").alias("ts"), F.lit(0).cast("long").alias("nv"),
                         F.lit(0).cast("long").alias("np"), F.lit(1).alias("kind"), "lead_id"))
    events = v.unionByName(lead_rows).withColumn("chunk", F.date_trunc("hour", F.col("ts")))
    per_chunk = events.groupBy("visitor_id", "chunk").agg(F.sum("nv").alias("cv"), F.sum("np").alias("cp"))
    earlier = Window.partitionBy("visitor_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select("visitor_id", "chunk",
                               F.coalesce(F.sum("cv").over(earlier), F.lit(0)).alias("v_before"),
                               F.coalesce(F.sum("cp").over(earlier), F.lit(0)).alias("p_before"))
    in_chunk = (Window.partitionBy("visitor_id", "chunk").orderBy("ts", "kind")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = (events.select("*", F.sum("nv").over(in_chunk).alias("v_in"), F.sum("np").over(in_chunk).alias("p_in"))
               .filter(F.col("kind") == 1))
    return (running.join(offsets, ["visitor_id", "chunk"])
            .select("lead_id", (F.col("v_before") + F.col("v_in")).alias("visits_before"),
                    (F.col("p_before") + F.col("p_in")).alias("paid_before")))
