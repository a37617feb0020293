"""Approximate queries that use sketches instead of exact counts."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.jobs.reach import AD_USER_SKETCHES, update_user_sketches
from clicktide.operators import estimates
from clicktide.scratch import new_folder
from clicktide.sinks.store import Store
from clicktide.sources.archive import Archive
from clicktide.streaming.replay import Replay
from clicktide.streaming.windows import SlidingUsers


def approx_ad_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ad's daily and seven-day distinct users from stored daily sketches."""
    store = Store(spark, new_folder(spark, "reach"))
    update_user_sketches(Archive(spark, data_dir).clicks(), store)
    return estimates.estimate_trailing_reach(store.read(AD_USER_SKETCHES))


def approx_sliding_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per province over a 30-minute sliding window of the stream."""
    return Replay(Archive(spark, data_dir), "click_log").in_any_order(SlidingUsers())


def approx_accounts_per_subnet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct accounts per day and /24 subnet."""
    return estimates.estimate_accounts_per_subnet(Archive(spark, data_dir).clicks())


def approx_frequent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, IP addresses and ads that each account for more than 0.15% of all clicks."""
    clicks = Archive(spark, data_dir).clicks()
    return estimates.find_frequent_values(
        clicks, ("user_id", "ip", "ad_id"), min_share=0.0015
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of click-to-arrival latency per province."""
    return estimates.estimate_delay_quantiles(Archive(spark, data_dir).clicks())
