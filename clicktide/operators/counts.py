"""Click aggregations by time, ad and location.

Every function accepts individual clicks or pre-aggregated rows with a ``click_count``, so totals
can be rolled up to a coarser grain. Each task computes partial aggregates before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktide.functions.time import (
    MINUTE_MS,
    floor_to,
    grain_buckets,
    time_parts,
    utc_date,
    wall_clock_ms,
)
from clicktide.operators.joins import lookup_join

PROVINCE_TOTALS_VIEW = "province_totals"
PROVINCE_TOTALS_SCHEMA = (
    "click_day string, ad_id string, province string, click_count bigint"
)


def count_by(clicks: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``click_count`` grouped by ``keys``."""
    total = F.sum("click_count") if "click_count" in clicks.columns else F.count("*")
    return clicks.groupBy(*keys).agg(total.alias("click_count"))


def daily_counts(clicks: DataFrame, *keys: Column | str) -> DataFrame:
    """Count clicks per UTC ``click_day`` and keys. Dates are cast to strings after aggregation."""
    counts = count_by(clicks, utc_date("click_ms").alias("click_day"), *keys)
    return counts.withColumn("click_day", F.col("click_day").cast("string"))


def minute_counts(clicks: DataFrame) -> DataFrame:
    """Count clicks per ad and ``minute_ms``, the event time truncated to the minute."""
    return count_by(clicks, "ad_id", floor_to("click_ms", MINUTE_MS).alias("minute_ms"))


def label_minutes(counts: DataFrame) -> DataFrame:
    """Format the ``minute_ms`` of minute counts as day, hour and minute columns."""
    return counts.select(*time_parts("minute_ms"), "ad_id", "click_count")


def minute_trend(clicks: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Count clicks per ad and local day, hour and minute in ``timezone``."""
    if timezone != "UTC":
        clicks = clicks.withColumn("click_ms", wall_clock_ms("click_ms", timezone))
    return label_minutes(minute_counts(clicks))


def count_clicks_by_grain(
    clicks: DataFrame, grains: tuple[str, ...], *keys: str
) -> DataFrame:
    """Count clicks per time bucket and keys at each grain, in a single pass."""
    bucketed = clicks.select("*", grain_buckets("click_ms", grains))
    return count_by(bucketed, "grain", "bucket_ms", *keys)


def compute_province_shares(clicks: DataFrame) -> DataFrame:
    """Count clicks per day, province and ad, with the ad's share of the province's daily total."""
    keys = ["click_day", "province"]
    counts = daily_counts(clicks, "province", "ad_id")
    totals = count_by(counts, *keys).withColumnRenamed("click_count", "group_clicks")
    share = F.col("click_count") / F.col("group_clicks")
    return lookup_join(counts, totals, keys).select(
        *counts.columns, share.alias("click_share")
    )


def aggregate_stored_totals(stored: DataFrame, *keys: str) -> DataFrame:
    """Sum ``click_count`` per key in a table that may have duplicate keys. Null counts become 0.

    ``keys`` defaults to all columns except ``click_count``.
    """
    keys = keys or tuple(name for name in stored.columns if name != "click_count")
    return count_by(stored.fillna({"click_count": 0}), *keys)


def query_province_totals(
    totals: DataFrame, statement: str, view: str = PROVINCE_TOTALS_VIEW
) -> DataFrame:
    """Register totals as a temp view with ``PROVINCE_TOTALS_SCHEMA`` and run the SQL statement."""
    totals.to(StructType.fromDDL(PROVINCE_TOTALS_SCHEMA)).createOrReplaceTempView(view)
    return totals.sparkSession.sql(statement)
