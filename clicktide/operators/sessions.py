"""Sessionization: split each user's clicks wherever inactivity exceeds the session gap.

Time is bucketed into slots as wide as the gap. A user's clicks in one slot always share a session,
so each slot is aggregated to one row before sorting. Rows per user are then bounded by the time
range rather than by click volume, and late clicks are handled by updating their slot.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.time import MINUTE_MS, floor_to, interval_starts
from clicktide.operators.joins import lookup_join

SESSION_GAP_MS = 30 * MINUTE_MS
USER_SLOT_KEY = ("user_id", "slot_ms")


def aggregate_slot_activity(
    clicks: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Return the first and last click time and the click count per user, ``slot_ms`` and ad."""
    return clicks.groupBy(
        "user_id", floor_to("click_ms", gap_ms).alias("slot_ms"), "ad_id"
    ).agg(
        F.min("click_ms").alias("start_ms"),
        F.max("click_ms").alias("end_ms"),
        F.count("*").alias("click_count"),
    )


def merge_into_sessions(
    intervals: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Merge each user's intervals (``start_ms``, ``end_ms``, ``click_count``) into sessions.

    An interval, such as a slot's activity or an existing session, must not contain a gap longer
    than ``gap_ms``.
    """
    slots = intervals.groupBy(
        "user_id", floor_to("start_ms", gap_ms).alias("slot_ms")
    ).agg(F.min("start_ms").alias("start_ms"), *_session_aggregates())
    user_window = Window.partitionBy("user_id").orderBy("slot_ms")
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    idle_ms = F.col("start_ms") - F.max("end_ms").over(preceding_window)
    session_start = F.when(idle_ms.isNull() | (idle_ms > gap_ms), F.col("start_ms"))
    return (
        slots.withColumn("opening", session_start)
        .withColumn("start_ms", F.max("opening").over(user_window))
        .groupBy("user_id", "start_ms")
        .agg(*_session_aggregates())
    )


def with_ad_count(
    sessions: DataFrame, activity: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Add each session's distinct ad count, using the output of ``aggregate_slot_activity``."""
    session_slots = sessions.withColumn("slot_ms", explode_session_intervals(gap_ms))
    return (
        lookup_join(
            activity.select(*USER_SLOT_KEY, "ad_id"), session_slots, USER_SLOT_KEY
        )
        .groupBy(*sessions.columns)
        .agg(F.count_distinct("ad_id").alias("ad_count"))
    )


def explode_session_intervals(width_ms: int) -> Column:
    """Generate the start of every ``width_ms`` interval that a session overlaps."""
    return F.explode(interval_starts("start_ms", "end_ms", width_ms))


def _session_aggregates() -> list[Column]:
    return [F.max("end_ms").alias("end_ms"), F.sum("click_count").alias("click_count")]
