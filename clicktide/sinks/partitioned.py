"""Helpers for partitioned Parquet writes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.time import matches_date_format, utc_date

_NUM_SHARDS = 32

# A day is hot if it meets the minimum share or row count and ranks in the top _MAX_HOT_DAYS.
_HOT_DAY_MIN_SHARE = 1 / 16
_HOT_DAY_MIN_ROWS = 1000
_MAX_HOT_DAYS = 400


def find_hot_days(
    df: DataFrame, timestamps_ms: Sequence[Column], weight_col: str | None = None
) -> set[str] | None:
    """Return the days with enough rows for their own partition, or None if ``df`` is empty.

    ``weight_col`` optionally names a column holding the number of clicks each row represents.
    """
    dates = df.withColumn("date", F.explode(F.array(*map(utc_date, timestamps_ms))))
    day = F.col("date").cast("string")
    count_expr = (F.sum(weight_col) if weight_col else F.count("*")).alias("count")
    counts = (
        dates.groupBy("date")
        .agg(count_expr)
        .select(F.when(matches_date_format(day), day), "count")
    )
    top_days = counts.orderBy(F.desc("count")).limit(_MAX_HOT_DAYS).collect()
    threshold = min(
        _HOT_DAY_MIN_ROWS, _HOT_DAY_MIN_SHARE * sum(count for _, count in top_days)
    )
    return (
        {day for day, count in top_days if day and count >= threshold}
        if top_days
        else None
    )


def repartition_for_write(
    df: DataFrame, partition_col: str, shard_cols: Sequence[str]
) -> DataFrame:
    """Repartition to avoid many small files for rare values and task skew for frequent ones.

    Each partition value is split into shards by a hash of ``shard_cols``. AQE then coalesces
    the small shards and splits the large ones further.
    """
    sharded_df = df.withColumn(
        "_shard", F.pmod(F.xxhash64(*shard_cols), F.lit(_NUM_SHARDS))
    )
    return sharded_df.hint("rebalance", partition_col, "_shard").drop("_shard")
