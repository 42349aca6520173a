"""Declared schemas of the raw tables and the marts.

Raw tables are read under these schemas; a file that lacks a column or stores
it with another type is rejected rather than silently cast.
"""

from __future__ import annotations

from pyspark.sql import types as T

VISITS = T.StructType([
    T.StructField("visitor_id", T.StringType()),
    T.StructField("visit_date", T.TimestampNTZType()),
    T.StructField("landing_page", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("medium", T.StringType()),
    T.StructField("campaign", T.StringType()),
    T.StructField("content", T.StringType()),
])

LEADS = T.StructType([
    T.StructField("lead_id", T.StringType()),
    T.StructField("visitor_id", T.StringType()),
    T.StructField("amount", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("closing_reason", T.StringType()),
    T.StructField("status_id", T.LongType()),
    T.StructField("learning_format", T.StringType()),
])

AD_SPEND = T.StructType([
    T.StructField("ad_id", T.LongType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("utm_source", T.StringType()),
    T.StructField("utm_medium", T.StringType()),
    T.StructField("utm_campaign", T.StringType()),
    T.StructField("utm_content", T.StringType()),
    T.StructField("campaign_date", T.TimestampNTZType()),
    T.StructField("daily_spent", T.LongType()),
])

LEAD_CHANGES = T.StructType([
    T.StructField("lead_id", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("status_id", T.LongType()),
])

# The two spend feeds, by table name.
AD_FEEDS = ("vk_ads", "ya_ads")

RAW_TABLES = {"visits": VISITS, "leads": LEADS, "vk_ads": AD_SPEND, "ya_ads": AD_SPEND,
              "lead_changes": LEAD_CHANGES}

# Columns each raw table promises never to be NULL.
NOT_NULL = {
    "visits": ("visitor_id",),
    "leads": ("created_at", "lead_id", "status_id"),
    "lead_changes": ("changed_at", "lead_id", "status_id"),
    "vk_ads": ("ad_id", "campaign_date", "campaign_id", "campaign_name", "utm_campaign",
               "utm_content", "utm_medium", "utm_source"),
    "ya_ads": ("ad_id", "campaign_date", "campaign_id", "campaign_name", "utm_campaign",
               "utm_content", "utm_medium", "utm_source"),
}

VISITOR_MART = T.StructType([
    T.StructField("visitor_id", T.StringType()),
    T.StructField("visit_date", T.TimestampNTZType()),
    T.StructField("utm_source", T.StringType()),
    T.StructField("utm_medium", T.StringType()),
    T.StructField("utm_campaign", T.StringType()),
    T.StructField("lead_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("amount", T.LongType()),
    T.StructField("closing_reason", T.StringType()),
    T.StructField("status_id", T.LongType()),
])

VISITOR_MART_COLUMNS = tuple(f.name for f in VISITOR_MART.fields)

CAMPAIGN_MART_COLUMNS = ("visit_date", "utm_source", "utm_medium", "utm_campaign", "total_cost",
                         "visitors_count", "leads_count", "purchases_count", "revenue")

UTM_KEYS = ("utm_source", "utm_medium", "utm_campaign")
