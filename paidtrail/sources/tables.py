"""Readers for the raw marketing tables.

A folder holds one Parquet dataset per table (``visits``, ``leads``,
``vk_ads``, ``ya_ads``), either as ``<name>.parquet`` or as a ``<name>``
directory. Readers select only the declared columns so that Parquet column
pruning and predicate pushdown reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paidtrail.sources import schemas


class SchemaMismatch(ValueError):
    """A raw file lacks a declared column or stores it with another type."""


def table_path(folder: str, name: str) -> str:
    folder = folder.rstrip("/")
    return f"{folder}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Select the declared columns, failing on a missing column or a wrong type.

    Zone-less timestamps may arrive as Spark's legacy TIMESTAMP when the files
    were written by a zone-aware writer; those are rejected too, since the
    wall clock would then depend on the reader's time zone.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*[field.name for field in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table from a folder under its declared schema."""
    df = spark.read.parquet(table_path(folder, name))
    return conform(df, schemas.RAW_TABLES[name], name)


def read_visits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "visits")


def read_leads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "leads")


def read_lead_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lead_changes")


def read_ad_feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Both spend feeds, keyed by feed name (``vk_ads``, ``ya_ads``)."""
    return {name: read_table(spark, folder, name) for name in schemas.AD_FEEDS}


@dataclass(frozen=True)
class MarketingTables:
    """The four raw tables of one load."""

    visits: DataFrame
    leads: DataFrame
    ads: dict[str, DataFrame]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "MarketingTables":
        return cls(read_visits(spark, folder), read_leads(spark, folder),
                   read_ad_feeds(spark, folder))

    def raw(self) -> dict[str, DataFrame]:
        return {"visits": self.visits, "leads": self.leads, **self.ads}
