"""paidtrail: last-paid-click marketing attribution on Spark.

The library turns raw site visits, CRM leads and daily ad-spend feeds into
visitor-level and campaign-level marts and the dashboard metrics built on them
(traffic, cost per visitor, lead and purchase, ROI, conversion, time to
conversion). Every operator is a DataFrame-in, DataFrame-out function so that
Catalyst plans the whole report as one job.

Layout:

- ``functions``: column expressions (purchase rules, exact rounding, labels).
- ``sources``: table schemas, readers, ingestion, CSV export and table storage.
- ``operators``: reusable relational building blocks (attribution, spend,
  rollups, lag distributions, skew handling, multi-touch credit).
- ``plans``: the reports themselves, each with a ``run_*`` job that reads the
  tables from a folder.
- ``streaming``: Structured Streaming versions of the incremental reports.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
