"""Bot detection signals based on each user's click patterns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.time import MINUTE_MS, utc_date
from clicktide.operators.ordered import with_previous_row


def find_province_hops(
    clicks: DataFrame, max_gap_ms: int = 10 * MINUTE_MS
) -> DataFrame:
    """Find users whose consecutive clicks come from different provinces within ``max_gap_ms``.

    Clicks in the same millisecond are ordered by province. They are pre-aggregated into one row,
    so a user never has more than 60,000 rows per minute.
    """
    clicks_by_ms = (
        clicks.select("user_id", "click_ms", "province")
        .distinct()
        .groupBy("user_id", "click_ms")
        .agg(
            F.min("province").alias("first_province"),
            F.max("province").alias("last_province"),
            (F.count("*") - 1).alias("hops"),
        )
    )
    gap = F.col("click_ms") - F.col("previous.click_ms")
    has_moved = (F.col("first_province") != F.col("previous.last_province")) & (
        gap <= max_gap_ms
    )
    has_multiple_provinces = F.col("hops") > 0
    has_hop = has_moved | has_multiple_provinces
    return (
        with_previous_row(
            clicks_by_ms, ["user_id"], "click_ms", MINUTE_MS, has_hop, ["last_province"]
        )
        .groupBy("user_id")
        .agg(
            (F.sum("hops") + F.count_if(has_moved)).alias("hop_count"),
            F.min(F.when(has_multiple_provinces, 0).otherwise(gap)).alias(
                "shortest_gap_ms"
            ),
            F.min("click_ms").alias("first_hop_ms"),
        )
    )


def click_interval_stats(clicks: DataFrame, min_gaps: int = 2) -> DataFrame:
    """Measure click regularity per day, user and ad from the gaps between distinct click times.

    The exact median keeps one counter per distinct gap. Distinct gaps must sum to less than a
    day, so no group has more than about 13,000 of them.
    """
    group_cols = ["click_day", "user_id", "ad_id"]
    click_times = clicks.select(
        utc_date("click_ms").alias("click_day"), "user_id", "ad_id", "click_ms"
    ).distinct()
    gap = F.col("click_ms") - F.col("previous.click_ms")
    return (
        with_previous_row(
            click_times, group_cols, "click_ms", MINUTE_MS, F.isnotnull("previous")
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("gap_count"),
            F.min(gap).alias("min_gap_ms"),
            F.median(gap).alias("median_gap_ms"),
            (F.stddev_pop(gap) / F.avg(gap)).alias("gap_variation"),
        )
        .filter(F.col("gap_count") >= min_gaps)
        .withColumn("click_day", F.col("click_day").cast("string"))
    )
