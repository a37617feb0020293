"""Streaming statistics jobs, each run over a full replay of an archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.time import HOUR_MS
from clicktide.jobs import backfill
from clicktide.operators.counts import aggregate_stored_totals
from clicktide.schemas import USER_AD_DAY_KEY
from clicktide.sinks.catalog import (
    AD_COUNTS,
    AD_TREND,
    BLACKLIST,
    TOP_ADS,
    USER_CLICKS,
    to_blacklist_rows,
    union_tables,
    read_table_union,
)
from clicktide.sinks.console import PRINTED_ROWS, LoggedConsolePreview, Preview
from clicktide.sinks.database import MAX_TEXT_CHARACTERS, get_session_database
from clicktide.sinks.store import Store
from clicktide.sources.archive import Archive
from clicktide.streaming import alerts, lateness, repeats, sessions, windows
from clicktide.streaming.replay import Replay


def top_ad_leader_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch that changes the top-ranked ad for a province and day."""
    return Replay(Archive(spark, data_dir), "click_log").in_arrival_order(
        alerts.LeaderChanges()
    )


def running_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of occurrences of each distinct click."""
    return Replay(Archive(spark, data_dir), "click_feed").in_any_order(
        repeats.RunningClickCounts()
    )


def ad_trend_last_30_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per ad and minute over the last 30 minutes of feed records."""
    archive = Archive(spark, data_dir)
    return Replay(archive, "click_feed").in_any_order(
        windows.RecentTrend(archive.blacklist())
    )


def sliding_ad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes in each ad's click count over a 30-minute window with a 5-second slide."""
    return Replay(Archive(spark, data_dir), "click_log").in_any_order(
        windows.SlidingCounts()
    )


def sliding_top_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five ads by clicks over a 30-minute window with a 1-minute slide."""
    archive = Archive(spark, data_dir)
    return Replay(archive, "click_log").in_any_order(
        windows.SlidingTopAds(archive.blacklist())
    )


def trend_with_lateness_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per ad and minute, diverting those more than 30 minutes late or early."""
    return Replay(Archive(spark, data_dir), "click_log").in_arrival_order(
        lateness.TimelyTrend()
    )


def user_click_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's clicks, splitting on inactivity gaps longer than 30 minutes."""
    return Replay(Archive(spark, data_dir), "click_log").in_any_order(
        sessions.UserSessions()
    )
