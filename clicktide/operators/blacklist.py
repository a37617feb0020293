"""Filters and joins against the blacklist, a table with one row per banned ``user_id``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.predicates import sum_if
from clicktide.functions.time import BATCH_MS
from clicktide.operators.counts import count_by
from clicktide.operators.joins import lookup_join, stream_lookup_join


def _blacklisted_users(blacklist: DataFrame) -> DataFrame:
    return blacklist.select("user_id").filter(F.col("user_id").isNotNull())


def drop_listed(df: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Drop blacklisted users from a batch or streaming DataFrame. Null user ids are kept."""
    if df.isStreaming:
        return stream_lookup_join(
            df, _blacklisted_users(blacklist), ["user_id"], "left_anti", ["arrived_ms"]
        )
    return lookup_join(df, _blacklisted_users(blacklist), ["user_id"], "left_anti")


def drop_banned(clicks: DataFrame, bans: DataFrame) -> DataFrame:
    """Drop clicks that arrived while their user was banned.

    A ban takes effect after the batch at ``listed_batch_ms``, or always applies if that is null.
    """
    bans = bans.select(F.struct("user_id").alias("_banned"), "listed_batch_ms")
    is_active = F.col("arrived_ms") >= F.col("listed_batch_ms") + BATCH_MS
    join_condition = (F.struct("user_id") == F.col("_banned")) & F.coalesce(
        is_active, F.lit(True)
    )
    return clicks.join(bans, join_condition, "left_anti")


def keep_blacklisted(df: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Keep only rows from blacklisted users."""
    return lookup_join(df, _blacklisted_users(blacklist), ["user_id"], "left_semi")


def with_blacklist_flag(df: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Add an ``is_listed`` column indicating whether the user is blacklisted."""
    flags = _blacklisted_users(blacklist).withColumn("is_listed", F.lit(True))
    return lookup_join(df, flags, ["user_id"], "left").fillna({"is_listed": False})


def find_evasion_suspects(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Find non-blacklisted users who clicked the same ad from the same IP as a blacklisted user."""
    join_keys = ["ip", "ad_id"]
    counts = with_blacklist_flag(count_by(clicks, "user_id", *join_keys), blacklist)
    tainted_pairs = count_by(counts.filter("is_listed"), *join_keys).toDF(
        *join_keys, "listed_clicks"
    )
    is_tainted = F.isnotnull("listed_clicks")
    return (
        lookup_join(
            counts.filter(~F.col("is_listed")), tainted_pairs, join_keys, "left"
        )
        .groupBy("user_id")
        .agg(
            F.count_if(is_tainted).alias("tainted_pairs"),
            sum_if(is_tainted, "click_count").alias("tainted_clicks"),
            F.sum("click_count").alias("total_clicks"),
        )
        .filter(F.col("tainted_pairs") > 0)
    )
