"""Streaming versions of the daily traffic, leads and spend reports and of
the visitor mart.

Counts are exact: distinct visitors (or leads, or campaigns) per day are a
streaming deduplication of (day, id) followed by a count per day, so a late
visit updates its own day and a repeated copy never counts again. Spend is a
running sum per feed, day and UTM key, so intraday corrections and late rows
add to their day.

The visitor mart has no lookback limit, so it cannot be kept by a windowed
aggregate. Each micro-batch merges its visits and leads into two state
tables, the mart itself and the leads that can still be credited, and
recomputes only the visitors it touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paidtrail.functions.columns import is_paid
from paidtrail.operators.attribution import assemble, credited_leads, winning_visits
from paidtrail.sources import schemas
from paidtrail.sources.store import publish_version, read_published
from paidtrail.streaming.runner import (day_column, run_foreach_batch_stream, run_upserting_stream,
                                        stream_key, stream_table)

_ACTIVITY_PATTERNS = ("vk", "ya")


def visitors_by_day_updates(visits: DataFrame) -> DataFrame:
    """Streaming distinct visitors per non-NULL day (update mode)."""
    pairs = (visits.filter(F.col("visit_date").isNotNull() & F.col("visitor_id").isNotNull())
             .select(day_column("visit_date").alias("visit_date"), "visitor_id")
             .dropDuplicates(["visit_date", "visitor_id"]))
    return pairs.groupBy("visit_date").agg(F.count(F.lit(1)).alias("visitor_count"))


def leads_by_day_updates(leads: DataFrame) -> DataFrame:
    """Streaming distinct leads per creation day; a late copy of a lead is ignored."""
    firsts = (leads.filter(F.col("lead_id").isNotNull())
              .select(day_column("created_at").alias("creation_date"), "lead_id")
              .dropDuplicates(["creation_date", "lead_id"]))
    return firsts.groupBy("creation_date").agg(F.count(F.lit(1)).alias("leads_count"))


def campaign_activity_updates(visits: DataFrame) -> DataFrame:
    """Streaming distinct visitors and campaigns per day among vk/yandex-like sources."""
    lowered = F.lower(F.col("source"))
    hit = None
    for p in _ACTIVITY_PATTERNS:
        h = lowered.contains(p)
        hit = h if hit is None else (hit | h)
    rows = visits.filter(hit & F.col("visit_date").isNotNull())
    tagged = (rows.select(day_column("visit_date").alias("visit_date"), F.lit("v").alias("kind"),
                          F.col("visitor_id").alias("value"))
              .unionByName(rows.select(day_column("visit_date").alias("visit_date"), F.lit("c").alias("kind"),
                                       F.col("campaign").alias("value")))
              .filter(F.col("value").isNotNull())
              .dropDuplicates(["visit_date", "kind", "value"]))
    return tagged.groupBy("visit_date").agg(
        F.count(F.when(F.col("kind") == "v", F.lit(1))).alias("visitor_count"),
        F.count(F.when(F.col("kind") == "c", F.lit(1))).alias("campaign_count"))


def ad_spend_updates(feeds: dict[str, DataFrame]) -> DataFrame:
    """Streaming daily spend per feed and UTM key; NULL only if every amount is NULL."""
    parts = [df.select(F.lit(name).alias("feed"), "campaign_date", *schemas.UTM_KEYS, "daily_spent")
             for name, df in sorted(feeds.items())]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return (rows.groupBy("feed", day_column("campaign_date").alias("campaign_date"), *schemas.UTM_KEYS)
            .agg(F.sum("daily_spent").alias("daily_spent")))


# ------------------------------------------------------------------------ jobs

def run_stream_visitors_by_day(spark: SparkSession, folder: str) -> DataFrame:
    updates = visitors_by_day_updates(stream_table(spark, folder, "visits"))
    out = run_upserting_stream(spark, "visitors_by_day", stream_key(spark, "visitors_by_day", folder, ["visits"]), updates,
                               ["visit_date"], ["visit_date", "visitor_count"])
    return out.orderBy("visit_date")


def run_stream_leads_by_day(spark: SparkSession, folder: str) -> DataFrame:
    updates = leads_by_day_updates(stream_table(spark, folder, "leads"))
    out = run_upserting_stream(spark, "leads_by_day", stream_key(spark, "leads_by_day", folder, ["leads"]), updates,
                               ["creation_date"], ["creation_date", "leads_count"])
    return out.orderBy("creation_date")


def run_stream_campaign_activity_by_day(spark: SparkSession, folder: str) -> DataFrame:
    updates = campaign_activity_updates(stream_table(spark, folder, "visits"))
    out = run_upserting_stream(spark, "campaign_activity_by_day", stream_key(spark, "campaign_activity_by_day", folder, ["visits"]), updates,
                               ["visit_date"], ["visit_date", "visitor_count", "campaign_count"])
    return out.orderBy("visit_date")


def run_stream_ad_spend_daily(spark: SparkSession, folder: str) -> DataFrame:
    feeds = {name: stream_table(spark, folder, name) for name in schemas.AD_FEEDS}
    keys = ["feed", "campaign_date", *schemas.UTM_KEYS]
    out = run_upserting_stream(spark, "ad_spend_daily", stream_key(spark, "ad_spend_daily", folder, schemas.AD_FEEDS),
                               ad_spend_updates(feeds), keys, [*keys, "daily_spent"])
    return out.orderBy("feed", "campaign_date", *schemas.UTM_KEYS)


# ---------------------------------------------------------------- visitor mart

_EVENT_COLUMNS = ("kind", "visitor_id", "visit_date", "landing_page", "source", "medium", "campaign",
                  "content", "lead_id", "created_at", "amount", "closing_reason", "status_id",
                  "learning_format")


def _as_events(visits: DataFrame, leads: DataFrame) -> DataFrame:
    """Visits and leads as one stream of tagged rows with a shared schema."""
    def widen(df: DataFrame, kind: str, schema) -> DataFrame:
        present = {f.name for f in schema.fields}
        cols = [F.lit(kind).alias("kind")]
        for c in _EVENT_COLUMNS[1:]:
            if c in present:
                cols.append(F.col(c))
            else:
                dtype = (schemas.VISITS if c in {f.name for f in schemas.VISITS.fields} else schemas.LEADS)[c].dataType
                cols.append(F.lit(None).cast(dtype).alias(c))
        return df.select(*cols)
    return widen(visits, "visit", schemas.VISITS).unionByName(widen(leads, "lead", schemas.LEADS))


def _mart_events(events: DataFrame) -> DataFrame:
    """Leads and paid visits of known visitors: all that can change the mart, without the columns it never uses."""
    return (events.filter(F.col("visitor_id").isNotNull() & ((F.col("kind") == "lead") | is_paid("medium")))
            .drop("landing_page", "content"))


def _visits_of(events: DataFrame) -> DataFrame:
    return events.filter(F.col("kind") == "visit").select("visitor_id", "visit_date", "source", "medium", "campaign")


def _leads_of(events: DataFrame) -> DataFrame:
    return events.filter(F.col("kind") == "lead").select(*[f.name for f in schemas.LEADS.fields])


def _winner_rows(mart: DataFrame) -> DataFrame:
    """Mart rows turned back into the paid visits that won them."""
    return mart.select("visitor_id", "visit_date", F.col("utm_source").alias("source"),
                       F.col("utm_medium").alias("medium"), F.col("utm_campaign").alias("campaign"))


def _touched(visits: DataFrame, leads: DataFrame) -> DataFrame:
    """Visitors that a batch has rows of."""
    return visits.select("visitor_id").unionByName(leads.select("visitor_id")).distinct()


def _known_leads(open_leads: DataFrame | None, leads: DataFrame, touched: DataFrame) -> DataFrame:
    """The batch's leads and the open leads of its visitors, each once."""
    if open_leads is not None:
        leads = leads.unionByName(open_leads.join(touched, "visitor_id", "left_semi"))
    return leads.distinct()


def merge_mart_batch(mart: DataFrame | None, open_leads: DataFrame | None,
                     visits: DataFrame, leads: DataFrame) -> DataFrame:
    """The mart after applying one batch of new paid visits and leads.

    State per visitor is its mart row (the winning paid visit and its lead)
    plus the leads that could still be credited. Only the visitors the batch
    touches are recomputed; the work per batch is a pass over the two state
    tables, which hold one row per visitor and per open lead, never over the
    visit history.
    """
    touched = _touched(visits, leads)
    if mart is not None:
        visits = visits.unionByName(_winner_rows(mart.join(touched, "visitor_id", "left_semi")))
    winners = winning_visits(visits)
    leads = _known_leads(open_leads, leads, touched)
    fresh = assemble(winners, credited_leads(winners, leads, "timestamp"), "timestamp")
    if mart is not None:
        fresh = mart.join(touched, "visitor_id", "left_anti").unionByName(fresh)
    return fresh


def merge_open_leads(mart: DataFrame, open_leads: DataFrame | None,
                     visits: DataFrame, leads: DataFrame) -> DataFrame:
    """The leads that can still be credited, given the mart with the batch applied.

    A winner only moves to a later visit (or to a NULL date, which wins for
    good), so a lead created before the current winner can never qualify
    again and is dropped from the state; leads of visitors without a paid
    visit yet are kept. The mart already names every winner, so the batch's
    visits are not ranked again.
    """
    touched = _touched(visits, leads)
    anchor = mart.select("visitor_id", F.col("visit_date").alias("_won_at"), F.lit(True).alias("_paid"))
    if open_leads is not None:
        anchor = anchor.join(touched, "visitor_id", "left_semi")
    still_open = (_known_leads(open_leads, leads, touched).join(anchor, "visitor_id", "left")
                  .filter(F.col("_paid").isNull()
                          | (F.col("_won_at").isNotNull() & (F.col("created_at") >= F.col("_won_at"))))
                  .select(*[f.name for f in schemas.LEADS.fields]))
    if open_leads is not None:
        still_open = open_leads.join(touched, "visitor_id", "left_anti").unionByName(still_open)
    return still_open


def apply_mart_batch(spark: SparkSession, batch: DataFrame, batch_id: int, location: str) -> None:
    """Apply one micro-batch to the published mart and open-lead tables.

    The batch is staged once (overwritten by batch id, so a replay rewrites
    it rather than adding it twice). Replaying a batch after a failure
    between the two publishes gives the same state: a winner merged twice is
    still the same winner, and a lead merged twice is one distinct row.
    """
    staged = f"{location}/_staged/batch={batch_id:012d}"
    batch.write.mode("overwrite").parquet(staged)
    rows = spark.read.parquet(staged)
    visits, leads = _visits_of(rows), _leads_of(rows)
    open_leads = read_published(spark, f"{location}/open_leads")
    mart = merge_mart_batch(read_published(spark, f"{location}/mart"), open_leads, visits, leads)
    publish_version(mart.select(*schemas.VISITOR_MART_COLUMNS), f"{location}/mart")
    publish_version(merge_open_leads(read_published(spark, f"{location}/mart"), open_leads, visits, leads),
                    f"{location}/open_leads")


def run_stream_last_paid_click(spark: SparkSession, folder: str,
                               max_files_per_trigger: int | None = None, run_key: str | None = None) -> DataFrame:
    events = _mart_events(_as_events(stream_table(spark, folder, "visits", max_files_per_trigger),
                                     stream_table(spark, folder, "leads", max_files_per_trigger)))
    location = run_foreach_batch_stream(
        spark, "last_paid_click", run_key or stream_key(spark, "last_paid_click", folder, ["visits", "leads"]), events,
        lambda batch, batch_id, loc: apply_mart_batch(spark, batch, batch_id, loc))
    mart = read_published(spark, f"{location}/mart")
    if mart is None:
        mart = spark.createDataFrame([], schemas.VISITOR_MART)
    return mart.select(*schemas.VISITOR_MART_COLUMNS)
