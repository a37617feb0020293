"""Click validity rules and detection of users who exceed the daily limit.

A click is *valid* if it has no duplicate in the same 5-second batch. All occurrences of a
duplicated click in that batch are dropped, so this is stricter than deduplication. If legitimate
clients retry, a higher ``max_repeats`` allows that many occurrences, each of which is counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.time import DAY_MS, MINUTE_MS, format_day
from clicktide.operators.clicks import batch_start
from clicktide.operators.counts import count_by, daily_counts
from clicktide.operators.joins import lookup_join
from clicktide.operators.ordered import top_n, with_running_total
from clicktide.schemas import CLICK_KEY, USER_AD_DAY_KEY
from clicktide.scratch import ScratchSpace

# Users with more valid clicks than this on one ad in one UTC day are banned.
DAILY_LIMIT = 50

# A click that occurs more times than this is invalid.
MAX_REPEATS = 1


def count_copies_per_batch(clicks: DataFrame) -> DataFrame:
    """Return one row per batch and distinct click, with its occurrence count in ``click_count``."""
    return clicks.groupBy(batch_start(), *CLICK_KEY).agg(
        F.count("*").alias("click_count"), F.min("arrived_ms").alias("arrived_ms")
    )


def filter_by_max_repeats(
    click_counts: DataFrame, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Keep clicks whose occurrence count (``click_count``) is at most ``max_repeats``."""
    return click_counts.filter(F.col("click_count") <= max_repeats)


def get_valid_clicks(clicks: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Return the valid clicks with their batch start (``batch_ms``) and ``click_count``."""
    return filter_by_max_repeats(count_copies_per_batch(clicks), max_repeats)


def count_daily_user_ad_clicks(valid_clicks: DataFrame) -> DataFrame:
    """Count valid clicks per day, user and ad. The daily limit applies to this count."""
    return daily_counts(valid_clicks, "user_id", "ad_id")


def find_counts_over_limit(
    valid_clicks: DataFrame, threshold: int = DAILY_LIMIT
) -> DataFrame:
    """Find the (day, user, ad) groups with more than ``threshold`` valid clicks."""
    return count_daily_user_ad_clicks(valid_clicks).filter(
        F.col("click_count") > threshold
    )


def get_flagged_users(
    valid_clicks: DataFrame, threshold: int = DAILY_LIMIT
) -> DataFrame:
    """Return the distinct users who exceeded the daily limit."""
    return find_counts_over_limit(valid_clicks, threshold).select("user_id").distinct()


def find_heavy_clickers(
    valid_clicks: DataFrame, threshold: int = DAILY_LIMIT
) -> DataFrame:
    """Find the (day, user, ad) groups over the limit, and when each exceeded it.

    ``passed_ms`` is the arrival time of the first click over the limit. Allowed duplicates use the
    arrival time of their first occurrence in the batch.
    """
    arrival_times = F.explode(
        F.array_repeat("arrived_ms", F.col("click_count").cast("int"))
    )
    dated_clicks = valid_clicks.withColumn(
        "click_day", format_day("click_ms")
    ).withColumn("arrived_ms", arrival_times)
    # Both join sides use the same columns of the valid clicks, so Spark shuffles them only once.
    totals = dated_clicks.groupBy(*USER_AD_DAY_KEY).agg(
        F.count("arrived_ms").alias("click_count")
    )
    over_limit = totals.filter(F.col("click_count") > threshold)
    flagged_clicks = lookup_join(
        dated_clicks.select(*USER_AD_DAY_KEY, "arrived_ms"), over_limit, USER_AD_DAY_KEY
    )
    return (
        top_n(flagged_clicks, USER_AD_DAY_KEY, ["arrived_ms"], threshold + 1, "nth")
        .filter(F.col("nth") > threshold)
        .select(*USER_AD_DAY_KEY, "click_count", F.col("arrived_ms").alias("passed_ms"))
    )


def find_rolling_heavy_clickers(
    valid_clicks: DataFrame, threshold: int = DAILY_LIMIT, span_ms: int = DAY_MS
) -> DataFrame:
    """Find (user, ad) pairs with more than ``threshold`` valid clicks in any ``span_ms`` window.

    Each click increments a running count at its event time and decrements it ``span_ms`` later. The
    rolling count is thus a prefix sum, needing neither a self join nor a window over the whole pair.
    """
    key_cols = ["user_id", "ad_id"]
    candidate_keys = (
        count_by(valid_clicks, *key_cols)
        .filter(F.col("click_count") > threshold)
        .select(key_cols)
    )
    candidate_clicks = lookup_join(
        valid_clicks.select(*key_cols, "click_ms", "click_count"),
        candidate_keys,
        key_cols,
        "left_semi",
    )
    candidate_clicks = ScratchSpace(valid_clicks.sparkSession, "rolling").save(
        candidate_clicks
    )
    count = F.col("click_count")
    entry_delta = F.struct(F.col("click_ms").alias("at_ms"), count.alias("step"))
    expiry_delta = F.struct(
        (F.col("click_ms") + span_ms).alias("at_ms"), (-count).alias("step")
    )
    deltas = (
        candidate_clicks.select(*key_cols, F.inline(F.array(entry_delta, expiry_delta)))
        .groupBy(*key_cols, "at_ms")
        .agg(F.sum("step").alias("step"))
    )
    rolling_counts = with_running_total(
        deltas, key_cols, "at_ms", "step", MINUTE_MS, "in_span"
    )
    peaks = rolling_counts.groupBy(*key_cols).agg(
        F.max("in_span").alias("peak_clicks"),
        F.max_by("at_ms", F.struct("in_span", -F.col("at_ms"))).alias("peak_end_ms"),
    )
    daily_rule_flags = (
        count_daily_user_ad_clicks(candidate_clicks)
        .groupBy(*key_cols)
        .agg((F.max("click_count") > threshold).alias("caught_by_day_rule"))
    )
    return peaks.filter(F.col("peak_clicks") > threshold).join(
        daily_rule_flags, key_cols
    )


def compare_rules(clicks: DataFrame, threshold: int = DAILY_LIMIT) -> DataFrame:
    """Compare the users flagged under the per-batch and cumulative (never duplicated) rules."""
    distinct_clicks = (
        count_copies_per_batch(clicks)
        .groupBy(*CLICK_KEY)
        .agg(
            F.sum("click_count").alias("copies"),
            F.count_if(F.col("click_count") == 1).alias("alone_in_batch"),
        )
    )
    totals = distinct_clicks.groupBy(
        format_day("click_ms").alias("click_day"), "user_id", "ad_id"
    ).agg(
        F.sum("copies").alias("all_clicks"),
        F.sum("alone_in_batch").alias("batch_valid"),
        F.count_if(F.col("copies") == 1).alias("cumulative_valid"),
    )
    flagged_by = (
        F.when(F.col("cumulative_valid") > threshold, "both")
        .when(F.col("batch_valid") > threshold, "batch_only")
        .otherwise("neither")
    )
    return totals.filter(F.col("all_clicks") > threshold).withColumn(
        "flagged_by", flagged_by
    )
