"""Track consumer group offsets and compute consumer lag."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.time import HOUR_MS, floor_to
from clicktide.operators.joins import lookup_join
from clicktide.schemas import TOPIC_PARTITION_KEY
from clicktide.scratch import ScratchSpace
from clicktide.sinks.store import Store
from clicktide.sinks.table import Table

GROUP_POSITIONS = Table(
    "group_positions",
    "consumer_group string, topic string, partition_id bigint, start_offset bigint",
)
"""Restart offset per consumer group and partition; null if the group never read the partition."""

_CONSUMER_PARTITION_KEY = ("consumer_group", *TOPIC_PARTITION_KEY)
_BLOCK_OFFSETS = 2**16


def get_committed_offsets(commits: DataFrame, consumer_group: str) -> DataFrame:
    """Return the group's last committed ``start_offset`` per partition, even if it was a rewind."""
    group_commits = commits.filter(F.col("consumer_group") == consumer_group)
    return group_commits.groupBy(*TOPIC_PARTITION_KEY).agg(_latest_offset())


def store_committed_offsets(
    commits: DataFrame, records: DataFrame, store: Store
) -> None:
    """Save each group's offsets for the partitions in ``records`` so that sources can resume."""
    latest_offsets = commits.groupBy(*_CONSUMER_PARTITION_KEY).agg(_latest_offset())
    positions = _consumer_partitions(commits, records).join(
        latest_offsets, list(_CONSUMER_PARTITION_KEY), "left"
    )
    with store.transaction() as tx:
        tx.overwrite(GROUP_POSITIONS, positions)


def compute_consumer_lag(
    commits: DataFrame, records: DataFrame, interval_ms: int = HOUR_MS
) -> DataFrame:
    """Compute the offset, unread record count and lag per consumer group and partition.

    Lag is checked at the end of each interval in which records arrived. Offsets may not follow
    arrival order, so records are pre-aggregated by interval and *segment*: the range between two
    consecutive offsets held by any group at a check. Only these aggregates are joined to the
    checks, so the join scales with the time range rather than with record volume.
    """
    scratch = ScratchSpace(records.sparkSession, "lag")
    check_ms = (
        floor_to(F.unix_millis("committed_at"), interval_ms) + interval_ms
    ).alias("check_ms")
    offset_updates = scratch.save(
        commits.groupBy(*_CONSUMER_PARTITION_KEY, check_ms).agg(_latest_offset())
    )
    segments = scratch.save(
        _count_records_by_segment(records, offset_updates, interval_ms)
    )

    check_times = F.explode(_distinct_values_array(segments, "seen_ms")).alias(
        "check_ms"
    )
    check_grid = _consumer_partitions(offset_updates, segments).select(
        "*", check_times, F.lit(True).alias("is_check")
    )
    fill_window = Window.partitionBy(*_CONSUMER_PARTITION_KEY).orderBy("check_ms")
    positions = (
        check_grid.unionByName(offset_updates, allowMissingColumns=True)
        .withColumn(
            "start_offset", F.last("start_offset", ignorenulls=True).over(fill_window)
        )
        .filter("is_check")
    )
    is_unread = (
        (F.struct(*TOPIC_PARTITION_KEY) == F.col("partition"))
        & (F.col("seen_ms") <= F.col("check_ms"))
        & (F.isnull("start_offset") | (F.col("segment") >= F.col("start_offset")))
    )
    segments = segments.withColumn("partition", F.struct(*TOPIC_PARTITION_KEY)).drop(
        *TOPIC_PARTITION_KEY
    )
    return (
        positions.join(segments, is_unread, "left")
        .groupBy(*_CONSUMER_PARTITION_KEY, "check_ms", "start_offset")
        .agg(
            F.coalesce(F.sum("records"), F.lit(0)).alias("unread_records"),
            (F.col("check_ms") - F.min("oldest_ms")).alias("lag_ms"),
        )
    )


def _count_records_by_segment(
    records: DataFrame, offset_updates: DataFrame, interval_ms: int
) -> DataFrame:
    """Aggregate ``records`` and ``oldest_ms`` by partition, ``seen_ms`` and ``segment``.

    ``seen_ms`` is the first check after a record arrived. Each record is compared only with the
    segment starts in its own offset block. The partial aggregates, about one row per block, are
    then matched against all segment starts.
    """
    segment_starts = offset_updates.select(
        *TOPIC_PARTITION_KEY, F.col("start_offset").alias("segment")
    ).distinct()
    block = floor_to("segment", _BLOCK_OFFSETS).alias("block")
    starts_by_block = segment_starts.groupBy(*TOPIC_PARTITION_KEY, block).agg(
        F.collect_list("segment").alias("starts")
    )
    preceding_start = F.array_max(
        F.filter("starts", lambda start: start <= F.col("record_offset"))
    )
    arrived_ms = F.unix_millis("arrived_at")
    seen_ms = (floor_to(arrived_ms, interval_ms) + interval_ms).alias("seen_ms")
    records_with_block = records.withColumn(
        "block", floor_to("record_offset", _BLOCK_OFFSETS)
    )
    offset_window = Window.partitionBy(*TOPIC_PARTITION_KEY).orderBy("first_offset")
    return (
        lookup_join(
            records_with_block, starts_by_block, [*TOPIC_PARTITION_KEY, "block"], "left"
        )
        .groupBy(
            *TOPIC_PARTITION_KEY,
            seen_ms,
            F.coalesce(preceding_start, "block").alias("first_offset"),
        )
        .agg(F.count("*").alias("records"), F.min(arrived_ms).alias("oldest_ms"))
        .unionByName(
            segment_starts.withColumn("first_offset", F.col("segment")),
            allowMissingColumns=True,
        )
        .withColumn("segment", F.max("segment").over(offset_window))
        .filter(F.isnotnull("records"))
        .groupBy(*TOPIC_PARTITION_KEY, "seen_ms", "segment")
        .agg(F.sum("records").alias("records"), F.min("oldest_ms").alias("oldest_ms"))
    )


def _consumer_partitions(commits: DataFrame, records: DataFrame) -> DataFrame:
    groups = F.explode(_distinct_values_array(commits, "consumer_group")).alias(
        "consumer_group"
    )
    return (
        records.select(*TOPIC_PARTITION_KEY)
        .distinct()
        .select(groups, *TOPIC_PARTITION_KEY)
    )


def _distinct_values_array(df: DataFrame, col_name: str) -> Column:
    """Collect the distinct values of a low-cardinality column into an array literal."""
    values = sorted(row[0] for row in df.select(col_name).distinct().collect())
    return F.lit(values).cast(f"array<{dict(df.dtypes)[col_name]}>")


def _latest_offset() -> Column:
    return F.max_by("next_offset", F.struct("committed_at", "next_offset")).alias(
        "start_offset"
    )
