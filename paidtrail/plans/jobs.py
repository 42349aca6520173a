"""Batch entry points that write several tables: exports, the dashboard
refresh and the resumable rebuild of both marts.
"""

from __future__ import annotations

import hashlib
import json
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paidtrail.functions.columns import PURCHASE_REASON_LOWER
from paidtrail.operators.attribution import attribute
from paidtrail.operators.lags import lag_histogram, lag_quantile
from paidtrail.operators.rollup import campaign_rollup, mart_order
from paidtrail.operators.spend import consolidate_spend
from paidtrail.plans import dashboard
from paidtrail.plans.marts import last_paid_click_mart, top10_order, top_k_by_amount
from paidtrail.sources import schemas
from paidtrail.sources.export import export_location, read_csv, write_csv
from paidtrail.sources.ingest import collapse_repeated_rows, one_row_per_lead, stacked_spend
from paidtrail.sources.store import (file_statuses, path_exists, publish_version, read_published,
                                     write_table)
from paidtrail.sources.tables import MarketingTables, read_leads, read_visits, table_path
from paidtrail.session import tables_dir

_log = logging.getLogger(__name__)


# --------------------------------------------------------------------- exports

def export_visitor_mart_csv(visits: DataFrame, leads: DataFrame, path: str) -> DataFrame:
    """Write the top-ten visitor sample as one CSV file and return its rows."""
    top = top_k_by_amount(last_paid_click_mart(visits, leads), 10)
    stored = write_table(top, "visitor_sample")
    order = [F.col("amount").desc_nulls_last(), F.to_date("visit_date").asc_nulls_last(),
             *[F.col(c).asc_nulls_last() for c in schemas.UTM_KEYS], F.col("visitor_id").asc_nulls_last()]
    write_csv(stored, path, order, single_file=True)
    return top10_order(stored)


def export_campaign_mart_csv(visits: DataFrame, leads: DataFrame, ads: dict[str, DataFrame],
                             path: str) -> DataFrame:
    """Write the full campaign mart as CSV in mart order and return its rows."""
    mart = campaign_rollup(attribute(visits, leads), consolidate_spend(ads))
    stored = write_table(mart, "campaign_mart")
    write_csv(stored, path, mart_order())
    return stored.orderBy(*mart_order())


def run_export_visitor_mart_csv(spark: SparkSession, folder: str) -> DataFrame:
    return export_visitor_mart_csv(read_visits(spark, folder), read_leads(spark, folder),
                                   export_location(spark, "visitor_mart_csv"))


def run_export_campaign_mart_csv(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketingTables.load(spark, folder)
    return export_campaign_mart_csv(t.visits, t.leads, t.ads, export_location(spark, "campaign_mart_csv"))


def read_visitor_export(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, schemas.VISITOR_MART)


# ----------------------------------------------------------- dashboard refresh

CONCURRENT_WRITES = 4

DASHBOARD_DATASETS = (
    "visitors_total", "visits_by_source", "visitors_by_day", "visitors_by_week_of_month",
    "visitors_by_weekday", "leads_total", "leads_by_day", "unit_economics_by_source",
    "unit_economics_by_campaign", "conversion_rates", "ad_spend_daily", "days_to_close_p90",
    "campaign_activity_by_day", "sales_funnel",
)


def refresh_dashboard(spark: SparkSession, tables: MarketingTables, location: str) -> DataFrame:
    """Materialise the fourteen dashboard datasets from one shared pass.

    Day-grain attribution and the stacked daily spend are written once and
    read back, so the four cost datasets reuse them instead of recomputing
    attribution; each dataset is then written under ``location/<name>``.
    Returns one row per dataset: name, rows, path.
    """
    attributed = write_table(attribute(tables.visits, tables.leads, grain="day"), "dashboard_attribution",
                             f"{location}/_shared/attribution")
    spend = write_table(consolidate_spend(tables.ads), "dashboard_spend", f"{location}/_shared/spend")
    rollup = campaign_rollup(attributed, spend)
    rollup_lower = campaign_rollup(attributed, spend, purchase_reason=PURCHASE_REASON_LOWER)
    v, leads = tables.visits, tables.leads
    datasets = {
        "visitors_total": dashboard.visitors_total(v),
        "visits_by_source": dashboard.visits_by_source(v),
        "visitors_by_day": dashboard.visitors_by_day(v),
        "visitors_by_week_of_month": dashboard.visitors_by_week_of_month(v),
        "visitors_by_weekday": dashboard.visitors_by_weekday(v),
        "leads_total": dashboard.leads_total(leads),
        "leads_by_day": dashboard.leads_by_day(leads),
        "unit_economics_by_source": dashboard.unit_economics_by_source(rollup),
        "unit_economics_by_campaign": dashboard.unit_economics_by_campaign(rollup_lower),
        "conversion_rates": dashboard.conversion_rates(rollup),
        "ad_spend_daily": spend.orderBy("campaign_date"),
        "days_to_close_p90": lag_quantile(lag_histogram(v, leads)),
        "campaign_activity_by_day": dashboard.campaign_activity_by_day(v),
        "sales_funnel": dashboard.sales_funnel(v, leads),
    }
    summary = [(name, f"{location}/{name}") for name in DASHBOARD_DATASETS]

    def write(item: tuple[str, str]) -> None:
        name, path = item
        datasets[name].write.mode("overwrite").parquet(path)

    # The datasets are independent jobs; submitting several at once lets the
    # scheduler fill the cluster instead of running one small job at a time.
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        list(pool.map(write, summary))
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("dataset"), "rows", F.lit(path).alias("path"))
             for name, path in summary]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_refresh_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_dashboard(spark, MarketingTables.load(spark, folder), f"{tables_dir(spark)}/dashboard")


# ------------------------------------------------------------ resumable rebuild

REBUILD_STEPS = ("visits", "leads", "ad_spend", "visitor_mart", "campaign_mart")

# Bumped whenever a step's output changes meaning, so a rebuild never resumes
# from tables an older definition published.
REBUILD_LAYOUT = "v2"


def input_fingerprint(spark: SparkSession, folder: str) -> str:
    """Identifies a load by its raw files' paths, sizes and modification times."""
    parts = []
    for name in ("visits", *schemas.AD_FEEDS, "leads"):
        parts.extend(file_statuses(spark, table_path(folder, name)))
    return hashlib.sha256(json.dumps(sorted(parts)).encode()).hexdigest()[:16]


def rebuild_marts(spark: SparkSession, folder: str, location: str,
                  steps: tuple[str, ...] = REBUILD_STEPS) -> DataFrame | None:
    """Ingest, build the visitor mart and the campaign mart, resumably.

    Each step publishes its table as a complete version (readers only see
    versions whose commit marker exists), and a step whose table is already
    published for this load is skipped. A stop at any point therefore leaves
    either no version or a whole one; a restart continues with the first
    unpublished step, and its inputs come from the published tables, so two
    complete runs give identical marts. The campaign mart is rolled up from the
    published visitor mart, so clicks are attributed once. ``steps`` names the steps to run
    (a prefix of ``REBUILD_STEPS`` stops early); returns the campaign mart in
    mart order once its step has run, else None.
    """
    run_root = f"{location}/{REBUILD_LAYOUT}-{input_fingerprint(spark, folder)}"

    def step(name: str, build) -> DataFrame:
        published = read_published(spark, f"{run_root}/{name}")
        if published is not None:
            _log.info("step %s already published, skipping", name)
            return published
        publish_version(build(), f"{run_root}/{name}")
        return read_published(spark, f"{run_root}/{name}")

    raw = MarketingTables.load(spark, folder)
    built: dict[str, DataFrame] = {}

    def ads() -> dict[str, DataFrame]:
        rows = built["ad_spend"]
        return {feed: rows.filter(F.col("feed") == feed).drop("feed") for feed in schemas.AD_FEEDS}

    builders = {
        "visits": lambda: collapse_repeated_rows(raw.visits),
        "leads": lambda: one_row_per_lead(raw.leads),
        "ad_spend": lambda: stacked_spend(raw.ads),
        "visitor_mart": lambda: last_paid_click_mart(built["visits"], built["leads"]),
        "campaign_mart": lambda: campaign_rollup(built["visitor_mart"], consolidate_spend(ads())),
    }
    for name in REBUILD_STEPS:
        if name not in steps:
            break
        built[name] = step(name, builders[name])
    if "campaign_mart" not in built:
        return None
    return built["campaign_mart"].orderBy(*mart_order()).select(*schemas.CAMPAIGN_MART_COLUMNS)


def run_rebuild_marts_resumable(spark: SparkSession, folder: str) -> DataFrame:
    return rebuild_marts(spark, folder, f"{tables_dir(spark)}/rebuild")


def rebuild_progress(spark: SparkSession, folder: str, location: str) -> list[str]:
    """Steps already published for the load in ``folder``."""
    run_root = f"{location}/{REBUILD_LAYOUT}-{input_fingerprint(spark, folder)}"
    return [s for s in REBUILD_STEPS
            if path_exists(spark, f"{run_root}/{s}") and read_published(spark, f"{run_root}/{s}") is not None]
