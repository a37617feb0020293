"""Time series of clicks per ad.

Clicks are pre-aggregated per ad and time bucket, so the size of an ad's window partition is bounded
by the time range, regardless of click volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.time import (
    DAY_MS,
    MINUTE_MS,
    TREND_MS,
    floor_to,
    interval_starts,
    in_time_range,
    utc_date,
)
from clicktide.operators.counts import minute_counts


def build_chart_series(
    clicks: DataFrame, lookback_ms: int = TREND_MS, as_of_ms: int | None = None
) -> DataFrame:
    """Build a zero-filled per-minute series for each ad clicked within the lookback period.

    The period ends with the minute containing ``as_of_ms``. This defaults to the latest arrival
    time, which is unaffected by device clock skew but requires a full scan of the clicks.
    """
    if as_of_ms is None:
        as_of_ms = clicks.agg(F.max("arrived_ms")).first()[0] or 0
    last_minute = as_of_ms - as_of_ms % MINUTE_MS
    end_ms = last_minute + MINUTE_MS
    start_ms = end_ms - lookback_ms
    minutes = interval_starts(F.lit(start_ms), F.lit(last_minute), MINUTE_MS)
    counts = minute_counts(clicks.filter(in_time_range("clicked_at", start_ms, end_ms)))
    counts_by_minute = F.map_from_entries(
        F.collect_list(F.struct("minute_ms", "click_count"))
    )
    click_count = F.coalesce(F.try_element_at("by_minute", "minute_ms"), F.lit(0))
    running_window = Window.partitionBy("ad_id").orderBy("minute_ms")
    return (
        counts.groupBy("ad_id")
        .agg(counts_by_minute.alias("by_minute"))
        .withColumn("minute_ms", F.explode(minutes))
        .select("ad_id", "minute_ms", click_count.alias("click_count"))
        .withColumn("running_clicks", F.sum("click_count").over(running_window))
    )


def detect_spikes(
    clicks: DataFrame,
    min_clicks: int = 10,
    factor: int = 5,
    baseline_ms: int = TREND_MS,
) -> DataFrame:
    """Find minutes where an ad's clicks exceed ``factor`` times its trailing per-minute mean."""
    minute_stats = clicks.groupBy(
        "ad_id", floor_to("click_ms", MINUTE_MS).alias("minute_ms")
    ).agg(
        F.count("*").alias("click_count"),
        F.count_distinct("user_id").alias("user_count"),
    )
    baseline_window = (
        Window.partitionBy("ad_id").orderBy("minute_ms").rangeBetween(-baseline_ms, -1)
    )
    count = F.col("click_count")
    prior_count = F.col("prior_clicks")
    return (
        minute_stats.withColumn(
            "prior_clicks", F.coalesce(F.sum(count).over(baseline_window), F.lit(0))
        )
        .filter(
            (count >= min_clicks)
            & (count * (baseline_ms // MINUTE_MS) > prior_count * factor)
        )
        .select("ad_id", "minute_ms", count, prior_count, "user_count")
    )


def find_restated_totals(clicks: DataFrame) -> DataFrame:
    """Find daily totals per province and ad that late-arriving clicks increased after midnight."""
    is_on_time = F.col("arrived_ms") < floor_to("click_ms", DAY_MS) + DAY_MS
    return (
        clicks.groupBy(utc_date("click_ms").alias("click_day"), "province", "ad_id")
        .agg(
            F.count_if(is_on_time).alias("count_at_close"),
            F.count("*").alias("final_count"),
            F.max("arrived_ms").alias("last_arrived_ms"),
        )
        .filter(F.col("final_count") > F.col("count_at_close"))
        .withColumn("click_day", F.col("click_day").cast("string"))
    )
