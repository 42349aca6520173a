"""Daily ad spend from the spend feeds.

Each feed is summed on its own by day and UTM key (an ad can have several rows
per day: intraday corrections), then the feeds are stacked without merging. A
key present in both feeds therefore keeps one row per feed. ``sum`` ignores
NULL amounts and is NULL only when every amount of the group is NULL; zero and
negative amounts (refunds) count.

Spend tables are small next to visits (one row per ad and day), and the sums
are computed with partial aggregation before any exchange.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paidtrail.functions.columns import day
from paidtrail.sources.schemas import UTM_KEYS


def feed_daily_spend(feed: DataFrame) -> DataFrame:
    """One feed summed per day of campaign_date and UTM key."""
    return (feed.groupBy(day("campaign_date").alias("campaign_date"), *UTM_KEYS)
            .agg(F.sum("daily_spent").alias("daily_spent")))


def tag_feeds(ads: Mapping[str, DataFrame]) -> DataFrame:
    """Every spend row of every feed once, with a ``feed`` column naming it."""
    parts = [df.select(F.lit(name).alias("feed"), *df.columns) for name, df in sorted(ads.items())]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def consolidate_spend(ads: Mapping[str, DataFrame], with_feed: bool = False) -> DataFrame:
    """Per-feed daily sums stacked: campaign_date (day), utm keys, daily_spent.

    Aggregating after tagging rows with their feed is the same as summing
    each feed on its own and stacking, and needs only one exchange.
    """
    tagged = tag_feeds({name: df.select("campaign_date", *UTM_KEYS, "daily_spent")
                        for name, df in ads.items()})
    out = (tagged.groupBy("feed", day("campaign_date").alias("campaign_date"), *UTM_KEYS)
           .agg(F.sum("daily_spent").alias("daily_spent")))
    cols = ["campaign_date", *UTM_KEYS, "daily_spent"]
    return out.select("feed", *cols) if with_feed else out.select(*cols)
