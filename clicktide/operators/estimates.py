"""Approximate aggregations using sketches whose size is independent of traffic volume."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.network import subnet
from clicktide.functions.sketches import build_sketch
from clicktide.functions.time import floor_to, utc_date, window_ends

# Number of per-partition frequent-item sketches merged in each branch of the tree aggregation.
_FAN_IN = 1024


def build_daily_user_sketches(clicks: DataFrame, *keys: str) -> DataFrame:
    """Build an HLL sketch of distinct users (``users``) per UTC ``click_day`` and ``keys``."""
    return (
        clicks.groupBy(utc_date("click_ms").alias("click_day"), *keys)
        .agg(build_sketch("user_id").alias("users"))
        .withColumn("click_day", F.col("click_day").cast("string"))
    )


def estimate_reach_between(
    sketches: DataFrame, first_day: str, last_day: str
) -> DataFrame:
    """Estimate distinct users per ad over an inclusive date range by merging daily sketches."""
    return (
        sketches.filter(F.col("click_day").between(first_day, last_day))
        .groupBy("ad_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"))
    )


def estimate_trailing_reach(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct users per ad for each day and its trailing window of ``days`` days."""
    day = F.col("click_day").cast("date")
    window_end_days = F.posexplode(F.sequence(day, F.date_add(day, days - 1))).alias(
        "age", "last_day"
    )
    daily_users = F.when(F.col("age") == 0, F.hll_sketch_estimate("users"))
    return (
        sketches.select("ad_id", "users", window_end_days)
        .groupBy("ad_id", F.col("last_day").cast("string").alias("click_day"))
        .agg(
            F.max(daily_users).alias("daily_users"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("week_users"),
        )
        .filter(F.col("daily_users").isNotNull())
    )


def build_window_user_sketches(
    clicks: DataFrame, key: str, length_ms: int, slide_ms: int
) -> DataFrame:
    """Build a ``users`` sketch per key and sliding window by merging one sketch per pane."""
    panes = clicks.groupBy(key, floor_to("click_ms", slide_ms).alias("pane_ms")).agg(
        build_sketch("user_id").alias("users")
    )
    return (
        panes.withColumn(
            "window_end_ms", F.explode(window_ends("pane_ms", length_ms, slide_ms))
        )
        .groupBy(key, "window_end_ms")
        .agg(F.hll_union_agg("users").alias("users"))
    )


def estimate_accounts_per_subnet(clicks: DataFrame) -> DataFrame:
    """Estimate distinct users per day and /24 subnet."""
    sketches = build_daily_user_sketches(
        clicks.withColumn("subnet", subnet(F.col("ip"))), "subnet"
    )
    return sketches.select(
        "click_day", "subnet", F.hll_sketch_estimate("users").alias("approx_accounts")
    )


def find_frequent_values(
    clicks: DataFrame, fields: Sequence[str], min_share: float
) -> DataFrame:
    """Return each field's values that occur in more than ``min_share`` of rows, with their counts.

    The first pass finds at most ``2 / min_share`` candidates per field, few enough to broadcast.
    The second counts only those and drops false positives. ``min_share`` can be as low as 0.00001.
    """
    values = clicks.unpivot([], list(fields), "field_name", "field_value")
    candidates = _find_frequent_candidates(values, min_share).withColumn(
        "is_candidate", F.lit(True)
    )
    counts = (
        values.join(F.broadcast(candidates), ["field_name", "field_value"], "left")
        .groupBy(
            "field_name",
            F.when(F.col("is_candidate"), F.col("field_value")).alias("field_value"),
        )
        .agg(F.count("*").alias("approx_clicks"))
    )
    total_rows = F.sum("approx_clicks").over(Window.partitionBy("field_name"))
    return (
        counts.withColumn(
            "is_frequent", F.col("approx_clicks") > total_rows * min_share
        )
        .filter(F.col("is_frequent") & F.col("field_value").isNotNull())
        .drop("is_frequent")
    )


def _find_frequent_candidates(values: DataFrame, min_share: float) -> DataFrame:
    """Return each field's approximate top-k values using a two-level tree aggregation.

    Each Misra-Gries sketch (Anderson et al., 2017) is sized to keep its error below a third of
    ``min_share`` regardless of row order, so every frequent value appears in the top k.
    """
    num_counters, top_k = (F.lit(math.ceil(factor / min_share)) for factor in (8, 2))
    sketch = F.call_function("approx_top_k_accumulate", "field_value", num_counters)
    merged_sketch = F.call_function("approx_top_k_combine", "summary", num_counters)
    top_values = F.call_function("approx_top_k_estimate", "summary", top_k)["item"]
    return (
        values.withColumn("branch", F.floor(F.spark_partition_id() / _FAN_IN))
        .groupBy("field_name", "branch")
        .agg(sketch.alias("summary"))
        .groupBy("field_name")
        .agg(merged_sketch.alias("summary"))
        .select("field_name", F.explode(top_values).alias("field_value"))
    )


def estimate_delay_quantiles(
    clicks: DataFrame,
    percentiles: Sequence[int] = (50, 90, 95, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate quantiles of the click-to-arrival delay for each province."""
    delay = F.col("arrived_ms") - F.col("click_ms")
    quantiles = F.percentile_approx(
        delay, [p / 100 for p in percentiles], round(1 / rank_error)
    )
    return (
        clicks.groupBy("province")
        .agg(F.count("*").alias("click_count"), quantiles.alias("delay_ms"))
        .withColumn("quantile_pct", F.lit(list(percentiles)))
        .select(
            "province",
            "click_count",
            F.inline(F.arrays_zip("quantile_pct", "delay_ms")),
        )
        .select("province", "quantile_pct", "click_count", "delay_ms")
    )
