"""Streaming job that groups each user's clicks into sessions."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.time import DAY_MS, floor_to
from clicktide.operators.clicks import as_clicks
from clicktide.operators.sessions import (
    SESSION_GAP_MS,
    USER_SLOT_KEY,
    explode_session_intervals,
    merge_into_sessions,
    aggregate_slot_activity,
    with_ad_count,
)
from clicktide.sinks.store import Store, Transaction
from clicktide.sinks.table import MergeMode, Table
from clicktide.streaming.job import StreamJob

SLOT_ACTIVITY = Table(
    "slot_activity",
    "user_id string, slot_ms bigint, ad_id string, start_ms bigint, end_ms bigint,"
    " click_count bigint",
    MergeMode.ADD,
    key=(*USER_SLOT_KEY, "ad_id"),
    day="slot_ms",
    combine={"start_ms": F.min, "end_ms": F.max},
)

# A session is stored in every day partition that it spans, so it can be looked up by a click's day.
SESSIONS = Table(
    "sessions",
    "user_id string, day_ms bigint, start_ms bigint, end_ms bigint, click_count bigint,"
    " is_absorbed boolean",
    MergeMode.UPSERT,
    key=("user_id", "day_ms", "start_ms"),
    day="day_ms",
    visible="NOT is_absorbed",
)


@dataclass
class UserSessions(StreamJob):
    """Maintains each user's sessions, including open ones, regardless of click order.

    Each micro-batch rebuilds only the sessions adjacent to its clicks. Spark's ``session_window``
    would shuffle all of a user's clicks to one task and cannot accept arbitrarily late clicks.
    """

    gap_ms: int = SESSION_GAP_MS

    def __post_init__(self):
        if DAY_MS % self.gap_ms:
            raise ValueError("a day must be a whole number of session gaps")

    def lookups(self, df: DataFrame) -> Mapping[Table, DataFrame]:
        return {SESSIONS: as_clicks(df).select("user_id")}

    def update(self, batch_df: DataFrame, tx: Transaction) -> None:
        activity = tx.cache(aggregate_slot_activity(as_clicks(batch_df), self.gap_ms))
        affected_df = tx.cache(self._sessions_next_to(activity, tx))
        tx.write(SLOT_ACTIVITY, activity)

        # Sessions only grow: an existing one either keeps its start or merges into an earlier one.
        merged_df = (
            merge_into_sessions(
                activity.select(affected_df.columns).union(affected_df), self.gap_ms
            )
            .withColumn("is_absorbed", F.lit(False))
            .unionByName(affected_df.withColumn("is_absorbed", F.lit(True)))
            .groupBy("user_id", "start_ms")
            .agg(
                *(F.max(name).alias(name) for name in ("end_ms", "click_count")),
                F.every("is_absorbed").alias("is_absorbed"),
            )
        )
        tx.write(
            SESSIONS, merged_df.withColumn("day_ms", explode_session_intervals(DAY_MS))
        )

    def result(self, store: Store) -> DataFrame:
        """Return the sessions. Distinct ad counts are not additive, so they are computed on read."""
        snapshot = store.snapshot()
        is_first_day = F.col("day_ms") == floor_to("start_ms", DAY_MS)
        sessions = (
            snapshot.read(SESSIONS).filter(is_first_day).drop("day_ms", "is_absorbed")
        )
        return with_ad_count(sessions, snapshot.read(SLOT_ACTIVITY), self.gap_ms)

    def _sessions_next_to(self, activity: DataFrame, tx: Transaction) -> DataFrame:
        """Return the stored sessions that overlap a slot in ``activity`` or an adjacent slot."""
        neighbours = F.array(*(F.col("slot_ms") + n * self.gap_ms for n in (-1, 0, 1)))
        slots = activity.select("user_id", F.explode(neighbours).alias("slot_ms"))
        user_days = slots.select("user_id", floor_to("slot_ms", DAY_MS).alias("day_ms"))
        return (
            tx.matching(SESSIONS, user_days)
            .withColumn("slot_ms", explode_session_intervals(self.gap_ms))
            .join(slots.distinct(), list(USER_SLOT_KEY), "left_semi")
            .select("user_id", "start_ms", "end_ms", "click_count")
            .distinct()
        )
