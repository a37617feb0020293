"""Batch reports by ad, location and time."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.functions.time import GRAIN_MS
from clicktide.operators import audience, audit, counts, ranking, related_ads, trend
from clicktide.operators.blacklist import drop_listed
from clicktide.operators.validity import get_flagged_users, get_valid_clicks
from clicktide.sources.archive import Archive

AD_SUMMARY_SQL = f"""
SELECT ad_id,
       sum(click_count) AS total_clicks,
       count(DISTINCT click_day) AS active_days,
       count(DISTINCT province) AS province_count,
       max(click_count) AS best_count,
       min(click_day) AS first_day,
       max(click_day) AS last_day
FROM {counts.PROVINCE_TOTALS_VIEW}
GROUP BY ad_id
"""


def _load_non_blacklisted_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = Archive(spark, data_dir)
    return drop_listed(archive.clicks(), archive.blacklist())


def top_ads_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five ads per day and province, excluding blacklisted and over-limit users."""
    archive = Archive(spark, data_dir)
    clicks = archive.clicks()
    banned_users = archive.blacklist().union(
        get_flagged_users(get_valid_clicks(clicks))
    )
    return ranking.top_ads(
        counts.daily_counts(drop_listed(clicks, banned_users), "province", "ad_id")
    )


def top_ads_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the previous day's rank and the streak length for each province's top five ads."""
    return ranking.compute_top_ads_movement(
        _load_non_blacklisted_clicks(spark, data_dir)
    )


def ad_geo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per ad, province and city at day, hour, minute and millisecond grain."""
    clicks = Archive(spark, data_dir).clicks()
    return counts.count_clicks_by_grain(
        clicks, tuple(GRAIN_MS), "ad_id", "province", "city"
    )


def province_ad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per day, province and ad, with each ad's share of the province's daily total."""
    return counts.compute_province_shares(_load_non_blacklisted_clicks(spark, data_dir))


def query_counts_sql(
    spark: SparkSession, data_dir: str, statement: str = AD_SUMMARY_SQL
) -> DataFrame:
    """Run a SQL query against the ``province_totals`` view. Defaults to a per-ad summary."""
    totals = counts.daily_counts(Archive(spark, data_dir).clicks(), "ad_id", "province")
    return counts.query_province_totals(totals, statement)


def geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily clicks, users and ads by city, with province, day and grand totals."""
    return audience.geo_rollup(Archive(spark, data_dir).table("click_log"))


def location_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per province and city, and validate each pair against the reference table."""
    archive = Archive(spark, data_dir)
    return audit.check_locations(
        archive.table("click_log"), archive.table("province_cities")
    )


def local_time_trend(
    spark: SparkSession, data_dir: str, zone: str = "Asia/Shanghai"
) -> DataFrame:
    """Count each ad's clicks per local day, hour and minute in the given time zone."""
    return counts.minute_trend(Archive(spark, data_dir).clicks(), zone)


def trend_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled time series of the last 30 minutes for each active ad, for plotting."""
    return trend.build_chart_series(Archive(spark, data_dir).clicks())


def trend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes in which an ad's clicks spike above its trailing 30-minute baseline."""
    return trend.detect_spikes(Archive(spark, data_dir).clicks())


def late_click_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the daily totals restated by clicks that arrived after the day closed."""
    return trend.find_restated_totals(Archive(spark, data_dir).clicks())


def ad_reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per ad and click frequency."""
    return audience.reach_frequency(_load_non_blacklisted_clicks(spark, data_dir))


def ad_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ad, find the five other ads with the largest audience overlap."""
    return related_ads.audience_overlap(_load_non_blacklisted_clicks(spark, data_dir))
