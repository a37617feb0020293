"""Checks on the feed, on click locations and on stored result tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.predicates import sum_if
from clicktide.operators.counts import count_by
from clicktide.operators.joins import lookup_join
from clicktide.operators.ordered import with_previous_row

_OFFSETS_PER_BLOCK = 2**14


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find the ranges of missing offsets between records in each topic partition."""
    partition_cols = ["topic", "partition_id"]
    offsets = records.select(*partition_cols, "record_offset", "arrived_at")
    offset = F.col("record_offset")
    prev_offset = F.col("previous.record_offset")
    is_gap = offset - prev_offset > 1
    return with_previous_row(
        offsets, partition_cols, "record_offset", _OFFSETS_PER_BLOCK, is_gap
    ).select(
        *partition_cols,
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing_count"),
        F.unix_millis("arrived_at").alias("resumed_ms"),
    )


def check_locations(log: DataFrame, province_cities: DataFrame) -> DataFrame:
    """Count clicks per raw province and city, with each pair's validation result in ``verdict``."""
    locations = count_by(log, "province", "city")
    checks = {
        "is_pair": ["province", "city"],
        "is_province": ["province"],
        "is_city": ["city"],
    }
    for flag_col, join_keys in checks.items():
        lookup = province_cities.select(
            *join_keys, F.lit(True).alias(flag_col)
        ).distinct()
        locations = lookup_join(locations, lookup, join_keys, "left")
    is_populated = (F.col("province") != "") & (F.col("city") != "")
    verdict = (
        F.when(~F.coalesce(is_populated, F.lit(False)), "missing")
        .when(F.col("is_pair"), "ok")
        .when(F.col("is_province").isNull(), "unknown_province")
        .when(F.col("is_city"), "wrong_province")
        .otherwise("unknown_city")
    )
    return locations.select("province", "city", verdict.alias("verdict"), "click_count")


def classify_changes(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Classify each incoming count as an insert or update, with the count it would replace."""
    stored_totals = stored.groupBy(*keys).agg(
        F.sum(F.coalesce("click_count", F.lit(0))).alias("old_count"),
        F.count("*").alias("stored_rows"),
    )
    return incoming.join(stored_totals, list(keys), "left").select(
        *keys,
        F.col("click_count").alias("new_count"),
        F.when(F.isnull("stored_rows"), "insert")
        .otherwise("update")
        .alias("change_type"),
        "old_count",
        F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
    )


def reconcile(
    user_clicks: DataFrame, ad_counts: DataFrame, ad_trend: DataFrame
) -> DataFrame:
    """Each day's and ad's total in three result tables, and whether they agree.

    The per-user table leaves out repeated clicks, so it may be lower than the other two.
    """
    tables = {
        "user_total": user_clicks,
        "geo_total": ad_counts,
        "trend_total": ad_trend,
    }
    tagged = [
        table.select("click_day", "ad_id", "click_count", F.lit(name).alias("origin"))
        for name, table in tables.items()
    ]
    user_total, geo_total, trend_total = map(F.col, tables)
    return (
        reduce(DataFrame.union, tagged)
        .groupBy("click_day", "ad_id")
        .agg(
            *(
                sum_if(F.col("origin") == name, "click_count").alias(name)
                for name in tables
            )
        )
        .withColumn(
            "is_consistent", (geo_total == trend_total) & (user_total <= geo_total)
        )
    )
