"""Building, checking and repairing the stored result tables in batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.jobs import backfill, maintenance
from clicktide.operators import audit
from clicktide.operators.blacklist import with_blacklist_flag
from clicktide.operators.counts import minute_trend, aggregate_stored_totals
from clicktide.scratch import new_folder
from clicktide.sinks.catalog import (
    AD_COUNTS,
    AD_TREND,
    BLACKLIST,
    RESULT_TABLES,
    TOP_ADS,
    to_blacklist_rows,
    read_table_union,
)
from clicktide.sinks.database import get_session_database
from clicktide.sinks.store import Store
from clicktide.sources.archive import Archive


def _create_store(spark: SparkSession) -> Store:
    return Store(spark, new_folder(spark, "tables"))


def click_stats_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all five result tables from the click log, leaving banned users out altogether."""
    archive = Archive(spark, data_dir)
    store = _create_store(spark)
    store.seed({BLACKLIST: to_blacklist_rows(archive.blacklist())})
    backfill.backfill(archive.table("click_log"), store)
    return read_table_union(store, RESULT_TABLES)


def append_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append users over the daily click limit to a copy of the blacklist, without duplicates."""
    archive = Archive(spark, data_dir)
    store = _create_store(spark)
    store.seed({BLACKLIST: to_blacklist_rows(archive.blacklist())})
    initial_blacklist = store.read(BLACKLIST)
    backfill.ban_heavy_clickers(archive.table("click_log"), store)
    updated_blacklist = with_blacklist_flag(store.read(BLACKLIST), initial_blacklist)
    return updated_blacklist.select("user_id", (~F.col("is_listed")).alias("is_new"))


def classify_trend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an upsert of per-minute counts, showing inserts and the values updates overwrite."""
    archive = Archive(spark, data_dir)
    new_counts = minute_trend(archive.clicks())
    return audit.classify_changes(
        new_counts, archive.table("stored_ad_trend"), AD_TREND.key
    )


def compact_user_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the per-user table to one row per key, normalizing raw timestamps to days."""
    store = _create_store(spark)
    maintenance.compact_user_clicks(
        Archive(spark, data_dir).table("stored_user_clicks"), store
    )
    return store.read(maintenance.COMPACT_USER_CLICKS)


def reconcile_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's and ad's total across three separately written result tables."""
    archive = Archive(spark, data_dir)
    return audit.reconcile(
        archive.table("stored_user_clicks"),
        archive.table("stored_ad_counts"),
        archive.table("stored_ad_trend"),
    )


def retract_banned_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract blacklisted users' pre-ban clicks from a copy of the ad totals."""
    archive = Archive(spark, data_dir)
    store = _create_store(spark)
    store.seed({AD_COUNTS: aggregate_stored_totals(archive.table("stored_ad_counts"))})
    user_clicks = archive.table("stored_user_clicks")
    maintenance.retract_banned_clicks(user_clicks, archive.blacklist(), store)
    return maintenance.corrected_ad_counts(store)


def reinstate_cleared_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unban cleared users, add their clicks to a copy of the ad totals, and recompute rankings."""
    archive = Archive(spark, data_dir)
    store = _create_store(spark)
    totals = aggregate_stored_totals(archive.table("stored_ad_counts"))
    store.seed({BLACKLIST: to_blacklist_rows(archive.blacklist()), AD_COUNTS: totals})
    maintenance.reinstate_cleared_users(
        archive.reviews(), archive.table("click_log"), store
    )
    return read_table_union(store, [BLACKLIST, AD_COUNTS, TOP_ADS])
