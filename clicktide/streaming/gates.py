"""Streaming jobs that temporarily block users based on rate limits or analyst reviews."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.predicates import sum_if
from clicktide.functions.time import MINUTE_MS, floor_to
from clicktide.operators.bans import timed_bans, with_trigger_minute
from clicktide.operators.blacklist import with_blacklist_flag
from clicktide.operators.clicks import as_clicks, batch_start
from clicktide.operators.counts import count_by, daily_counts
from clicktide.operators.reviews import with_verdict_as_of_batch
from clicktide.sinks.store import Store, Transaction
from clicktide.sinks.table import MergeMode, Table
from clicktide.streaming.job import StreamJob

TIMED_BANS = Table(
    "timed_bans",
    "user_id string, ban_start_ms bigint, ban_end_ms bigint, trigger_clicks bigint,"
    " dropped_clicks bigint",
    MergeMode.UPSERT,
    key=("user_id", "ban_start_ms"),
    day="ban_start_ms",
)
OPEN_MINUTES = Table(
    "open_minutes", "user_id string, minute_ms bigint, click_count bigint"
)
REVIEWED_TRAFFIC = Table(
    "reviewed_traffic",
    "click_day string, ad_id string, passed_clicks bigint, blocked_clicks bigint",
    MergeMode.ADD,
    key=("click_day", "ad_id"),
    day="click_day",
)


@dataclass
class TemporaryBans(StreamJob):
    """Bans a user for ``ban_minutes`` after a minute in which more than ``limit`` clicks arrived.

    The state holds each user's click counts for the current minute and for the minutes of an
    active ban. It is re-evaluated with the next micro-batch and evicted once the ban expires.
    Clicks must be in arrival order.
    """

    limit: int = 10
    ban_minutes: int = 5
    files_by_click_time = False

    def update(self, batch_df: DataFrame, tx: Transaction) -> None:
        ban_ms = self.ban_minutes * MINUTE_MS
        minute = floor_to("arrived_ms", MINUTE_MS).alias("minute_ms")
        clicks_df = as_clicks(batch_df).select(
            "user_id", minute, F.lit(1).alias("click_count")
        )
        counts_df = tx.cache(
            count_by(clicks_df.union(tx.read(OPEN_MINUTES)), "user_id", "minute_ms")
        )
        latest_minute_ms = counts_df.agg(F.max("minute_ms")).first()[0]

        flagged_df = with_trigger_minute(counts_df, self.limit, ban_ms)
        expiry_ms = F.coalesce(F.col("trigger_ms") + ban_ms, "minute_ms")
        state_df = tx.cache(
            flagged_df.filter(
                F.isnotnull("trigger_ms") | (expiry_ms >= latest_minute_ms)
            )
        )
        tx.write(TIMED_BANS, timed_bans(state_df, ban_ms))
        tx.overwrite(OPEN_MINUTES, state_df.filter(expiry_ms >= latest_minute_ms))

    def result(self, store: Store) -> DataFrame:
        return store.read(TIMED_BANS)


@dataclass
class ReviewBans(StreamJob):
    """Counts passed and blocked clicks based on analyst verdicts.

    The user's latest verdict from before the click's batch applies, falling back to the blacklist.
    ``reviews`` is called for every micro-batch, so new verdicts take effect without a restart.
    """

    blacklist: DataFrame
    reviews: Callable[[], DataFrame]

    def update(self, batch_df: DataFrame, tx: Transaction) -> None:
        counts_df = tx.cache(
            daily_counts(as_clicks(batch_df), "ad_id", "user_id", batch_start())
        )
        flagged_df = with_blacklist_flag(
            with_verdict_as_of_batch(counts_df, self.reviews()), self.blacklist
        )
        is_blocked = F.coalesce("is_fraud", "is_listed")
        traffic_df = flagged_df.groupBy("click_day", "ad_id").agg(
            sum_if(~is_blocked, "click_count").alias("passed_clicks"),
            sum_if(is_blocked, "click_count").alias("blocked_clicks"),
        )
        tx.write(REVIEWED_TRAFFIC, traffic_df)

    def result(self, store: Store) -> DataFrame:
        return store.read(REVIEWED_TRAFFIC)
