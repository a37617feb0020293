"""Exact distinct user counts by IP address, location and ad.

Users are deduplicated with the user id in the shuffle key, so a skewed group is spread across
all tasks and the final aggregation only merges partial counts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.predicates import sum_if
from clicktide.functions.time import grain_buckets, utc_date
from clicktide.operators.clicks import with_epoch_ms
from clicktide.operators.counts import count_by


def accounts_per_ip(
    clicks: DataFrame, grains: tuple[str, ...] = ("hour", "day")
) -> DataFrame:
    """Count clicks and distinct users per IP address at each time grain."""
    return (
        clicks.select("ip", "user_id", grain_buckets("click_ms", grains))
        .groupBy("grain", "bucket_ms", "ip")
        .agg(
            F.count_distinct("user_id").alias("account_count"),
            F.count("*").alias("click_count"),
        )
    )


def reach_frequency(clicks: DataFrame) -> DataFrame:
    """For each ad and click frequency, count the users with exactly and at least that frequency.

    An ad with n clicks has at most sqrt(2n) distinct frequencies, so window partitions stay small.
    """
    histogram = (
        count_by(clicks, "ad_id", "user_id")
        .groupBy("ad_id", F.col("click_count").alias("frequency"))
        .agg(F.count("*").alias("user_count"))
    )
    window = Window.partitionBy("ad_id").orderBy(F.desc("frequency"))
    return histogram.withColumn("users_at_least", F.sum("user_count").over(window))


def geo_rollup(log: DataFrame) -> DataFrame:
    """Count clicks, users and ads per day and city, rolled up to province, day and grand total.

    Log rows only need a click time. Users and ads are unpivoted into one ``member`` column and
    deduplicated per day and city. Each member's rows are sorted by the rollup keys, and a row
    counts as distinct from the first level at which it differs from the previous row. As a result,
    only city-level aggregates are exploded to the four rollup levels.
    """
    keys = ["click_day", "province", "city"]
    unpivoted = with_epoch_ms(log.filter(F.col("clicked_at").isNotNull())).select(
        utc_date("click_ms").alias("click_day"),
        "province",
        "city",
        F.posexplode(F.array("user_id", "ad_id")).alias("kind", "member"),
    )
    previous = F.lag(F.struct(*keys)).over(
        Window.partitionBy("member", "kind").orderBy(*keys)
    )
    change_depth = F.when(F.isnull("previous"), 0)
    for depth, name in enumerate(keys, 1):
        change_depth = change_depth.when(
            ~F.col(name).eqNullSafe(F.col("previous")[name]), depth
        )
    city_totals = (
        count_by(unpivoted, *keys, "kind", "member")
        .withColumn("previous", previous)
        .groupBy(*keys, "kind", change_depth.alias("new_from"))
        .agg(
            F.sum("click_count").alias("click_count"),
            F.count("member").alias("members"),
        )
    )
    levels = F.posexplode(F.lit(["all", "day", "province", "city"])).alias(
        "depth", "rollup_level"
    )
    group_cols = [
        F.when(F.col("depth") > i, F.col(name)).alias(name)
        for i, name in enumerate(keys)
    ]
    is_user = F.col("kind") == 0
    is_first_occurrence = F.col("new_from") <= F.col("depth")
    return (
        city_totals.select("*", levels)
        .groupBy("rollup_level", *group_cols)
        .agg(
            sum_if(is_user, "click_count").alias("click_count"),
            sum_if(is_user & is_first_occurrence, "members").alias("user_count"),
            sum_if(~is_user & is_first_occurrence, "members").alias("ad_count"),
        )
        .withColumn("click_day", F.col("click_day").cast("string"))
    )
