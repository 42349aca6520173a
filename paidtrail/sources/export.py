"""CSV exports of the marts for analysts and spreadsheet tools.

Layout: a header line, commas, UTF-8 (Cyrillic kept as is), NULL as an empty
field, an empty text as a quoted one, quotes doubled, spaces kept, timestamps as ``yyyy-MM-dd HH:mm:ss.SSS`` and dates as ``yyyy-MM-dd``.
An export replaces the previous one at the same location.

The visitor sample is ten rows and is written as one file. The campaign mart
has no row limit, so it is written by many tasks after a range-partitioned
sort: part files in name order hold the rows in mart order, and no single task
or the driver ever holds the whole mart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from paidtrail.session import tables_dir

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSS",
    "dateFormat": "yyyy-MM-dd",
}

WRITE_OPTIONS = {**CSV_OPTIONS, "nullValue": "", "emptyValue": '""'}
# The parser stands this value in for an unquoted empty field, so that a quoted
# one stays an empty text.
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "nullValue": "\u0001"}


def export_location(spark: SparkSession, name: str) -> str:
    return f"{tables_dir(spark)}/exports/{name}"


def write_csv(df: DataFrame, path: str, order: list[Column], single_file: bool = False) -> None:
    """Write rows in the given order as CSV, replacing what is at ``path``."""
    ordered = df.orderBy(*order)
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an export back with the mart's schema."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
