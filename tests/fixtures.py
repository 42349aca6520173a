"""Small hand-made tables for exact tests.

Every row here is made up for the tests: ten visits of seven visitors, six
leads and five spend rows, each chosen to exercise one rule (a later organic
visit ignored, a lead earlier the same day, a later click taking a lead away,
two leads after one click, a NULL medium, a visitor without spend).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from paidtrail.sources import schemas


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


def visits_df(spark: SparkSession, rows) -> DataFrame:
    """rows: (visitor_id, visit_date, source, medium, campaign)."""
    full = [(v, d if isinstance(d, dt.datetime) or d is None else ts(d), None, s, m, c, None)
            for v, d, s, m, c in rows]
    return spark.createDataFrame(full, schemas.VISITS)


def leads_df(spark: SparkSession, rows) -> DataFrame:
    """rows: (visitor_id, lead_id, amount, created_at, closing_reason, status_id)."""
    full = [(lead, v, amount, created if isinstance(created, dt.datetime) else ts(created), reason, status, "group")
            for v, lead, amount, created, reason, status in rows]
    return spark.createDataFrame(full, schemas.LEADS)


def feed_df(spark: SparkSession, rows) -> DataFrame:
    """rows: (campaign_date, utm_source, utm_medium, utm_campaign, daily_spent)."""
    full = [(i, 1, "made-up campaign", s, m, c, "ad", ts(d), spent)
            for i, (d, s, m, c, spent) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.AD_SPEND)


WON = "Успешная продажа"
DONE = "Успешно реализовано"

VISITS = [
    ("v1", "2023-06-01 09:00", "vk", "cpc", "a"),
    ("v1", "2023-06-02 10:00", "yandex", "cpc", "a"),
    ("v1", "2023-06-03 08:00", "google", "organic", None),
    ("v2", "2023-06-02 18:00", "yandex", "cpc", "a"),
    ("v3", "2023-06-01 11:00", "vk", "cpc", "a"),
    ("v3", "2023-06-08 11:00", "vk", "cpc", "b"),
    ("v4", "2023-06-02 12:00", "yandex", "cpc", "a"),
    ("v5", "2023-06-04 12:00", "google", "organic", None),
    ("v6", "2023-06-07 12:00", "partner-network", None, "a"),
    ("v7", "2023-07-01 12:00", "tg", "social", None),
]

LEADS = [
    ("v1", "L1", 1000, "2023-06-05 12:00", WON, 142),
    ("v2", "L2", 300, "2023-06-02 09:00", DONE, 143),
    ("v3", "L3", 700, "2023-06-04 12:00", WON, 142),
    ("v4", "L4", 50, "2023-06-02 12:00", None, 143),
    ("v4", "L5", 900, "2023-06-06 12:00", WON, 142),
    ("v5", "L6", 400, "2023-06-05 12:00", WON, 142),
]

YA_ADS = [
    ("2023-06-02 00:00", "yandex", "cpc", "a", 120),
    ("2023-06-02 13:00", "yandex", "cpc", "a", 81),
    ("2023-06-03 00:00", "yandex", "cpc", "a", 500),
]

VK_ADS = [
    ("2023-06-01 00:00", "vk", "cpc", "a", 60),
    ("2023-06-08 00:00", "vk", "cpc", "b", 40),
]


def small_tables(spark: SparkSession):
    return (visits_df(spark, VISITS), leads_df(spark, LEADS),
            {"vk_ads": feed_df(spark, VK_ADS), "ya_ads": feed_df(spark, YA_ADS)})
