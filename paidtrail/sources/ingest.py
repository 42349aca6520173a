"""Ingestion of raw exports into the tables the marts read.

Each job reads its raw files under the declared schema (a missing column or a
column of another type fails the load), removes what ingestion removes and
writes the table, replacing an earlier load:

- visits: exact repeated rows collapse to one (NULL equal to NULL), values
  unchanged; the row set does not depend on file order or late arrivals.
- leads: one row per lead_id (copies of a lead are identical).
- ad spend: both feeds stacked, each row tagged with its feed; repeated rows
  stay, since each is a separate spend entry.

Deduplication is a grouped aggregation, so copies are combined map-side before
the exchange; a group of copies holding a large share of the rows costs one
row per map task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paidtrail.operators.spend import tag_feeds
from paidtrail.sources import schemas
from paidtrail.sources.store import write_table
from paidtrail.sources.tables import read_ad_feeds, read_leads, read_visits

VISITS_TABLE = "visits"
LEADS_TABLE = "leads"
AD_SPEND_TABLE = "ad_spend"


def collapse_repeated_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row, NULL equal to NULL."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies")).select(*df.columns)


def one_row_per_lead(leads: DataFrame) -> DataFrame:
    """One row per lead_id; any copy serves because copies are identical."""
    others = [c for c in leads.columns if c != "lead_id"]
    return (leads.groupBy("lead_id")
            .agg(*[F.first(c).alias(c) for c in others])
            .select(*[f.name for f in schemas.LEADS.fields]))


def stacked_spend(ads: dict[str, DataFrame]) -> DataFrame:
    """Every spend row once per occurrence, with its feed name in front."""
    return tag_feeds(ads).select("feed", *[f.name for f in schemas.AD_SPEND.fields])


def ingest_visits(spark: SparkSession, raw_folder: str, location: str | None = None) -> DataFrame:
    return write_table(collapse_repeated_rows(read_visits(spark, raw_folder)), VISITS_TABLE, location)


def ingest_leads(spark: SparkSession, raw_folder: str, location: str | None = None) -> DataFrame:
    return write_table(one_row_per_lead(read_leads(spark, raw_folder)), LEADS_TABLE, location)


def ingest_ad_spend(spark: SparkSession, raw_folder: str, location: str | None = None) -> DataFrame:
    return write_table(stacked_spend(read_ad_feeds(spark, raw_folder)), AD_SPEND_TABLE, location)


def run_ingest_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Load visits from the raw folder into the visits table."""
    return ingest_visits(spark, folder)


def run_ingest_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Load leads from the raw folder into the leads table."""
    return ingest_leads(spark, folder)


def run_ingest_ad_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Load both spend feeds from the raw folder into one stacked table."""
    return ingest_ad_spend(spark, folder)
