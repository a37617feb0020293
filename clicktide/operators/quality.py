"""Reports on fraudulent traffic volume and the impact of stricter thresholds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.predicates import sum_if
from clicktide.functions.time import utc_date
from clicktide.operators.blacklist import with_blacklist_flag
from clicktide.operators.counts import count_by
from clicktide.operators.reviews import get_user_labels
from clicktide.operators.validity import (
    DAILY_LIMIT,
    count_copies_per_batch,
    find_counts_over_limit,
    get_valid_clicks,
)


def classify_traffic_quality(
    clicks: DataFrame, blacklist: DataFrame, threshold: int = DAILY_LIMIT
) -> DataFrame:
    """Count each ad's daily clicks by category, assigning each click to the first that matches.

    The categories are: from a blacklisted user, duplicated within a batch, from a user over the
    daily limit for this ad, and clean.
    """
    user_counts = (
        count_copies_per_batch(clicks)
        .groupBy(utc_date("click_ms").alias("click_day"), "user_id", "ad_id")
        .agg(
            F.sum("click_count").alias("clicks"),
            F.count_if(F.col("click_count") == 1).alias("valid"),
        )
    )
    is_blacklisted = F.col("is_listed")
    is_over_limit = F.col("valid") > threshold
    return (
        with_blacklist_flag(user_counts, blacklist)
        .groupBy("click_day", "ad_id")
        .agg(
            F.sum("clicks").alias("total_clicks"),
            sum_if(is_blacklisted, "clicks").alias("blacklisted_clicks"),
            sum_if(~is_blacklisted, F.col("clicks") - F.col("valid")).alias(
                "repeated_clicks"
            ),
            sum_if(~is_blacklisted & is_over_limit, "valid").alias("excessive_clicks"),
            sum_if(~is_blacklisted & ~is_over_limit, "valid").alias("clean_clicks"),
        )
        .withColumn("click_day", F.col("click_day").cast("string"))
    )


def sweep_thresholds(
    clicks: DataFrame, reviews: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Count banned users, their clicks and their review labels for each candidate daily limit."""
    peak_counts = (
        find_counts_over_limit(get_valid_clicks(clicks), min(thresholds))
        .groupBy("user_id")
        .agg(F.max("click_count").alias("peak"))
    )
    users = peak_counts.join(count_by(clicks, "user_id"), "user_id")
    users = users.join(get_user_labels(reviews), "user_id", "left")

    def build_metrics(threshold: int) -> Column:
        is_banned = F.col("peak") > threshold
        return F.struct(
            F.lit(threshold).alias("threshold"),
            F.count_if(is_banned).alias("banned_users"),
            sum_if(is_banned, "click_count").alias("removed_clicks"),
            F.count_if(is_banned & F.col("is_fraud")).alias("fraud_users"),
            F.count_if(is_banned & ~F.col("is_fraud")).alias("honest_users"),
        )

    metrics = users.agg(F.array(*map(build_metrics, thresholds)).alias("outcomes"))
    return metrics.select(F.inline("outcomes"))
