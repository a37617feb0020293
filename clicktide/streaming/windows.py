"""Streaming jobs that aggregate over sliding windows.

Event-time windows accept arbitrarily late clicks, so they never expire. Each micro-batch
recomputes only the windows and keys affected by its clicks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.time import BATCH_MS, MINUTE_MS, TREND_MS, floor_to
from clicktide.operators.clicks import as_clicks, batch_start
from clicktide.operators.counts import count_by, label_minutes
from clicktide.operators.estimates import build_window_user_sketches
from clicktide.operators.joins import lookup_join
from clicktide.operators.ranking import DEFAULT_TOP_N, top_ads
from clicktide.operators.sliding import AD_KEY, SlidingWindows
from clicktide.sinks.store import Store, Transaction
from clicktide.sinks.table import MergeMode, Table
from clicktide.streaming.job import StreamJob
from clicktide.streaming.totals import CountingJob

AD_PANES = Table(
    "ad_panes",
    "ad_id string, stretch_ms bigint, pane_ms bigint, click_count bigint",
    MergeMode.ADD,
    key=("ad_id", "stretch_ms", "pane_ms"),
    day="stretch_ms",
)
TOP_AD_PANES = replace(AD_PANES, name="top_ad_panes")
WINDOW_COUNTS = Table(
    "window_counts",
    "ad_id string, window_end_ms bigint, click_count bigint, step bigint",
    MergeMode.UPSERT,
    key=("ad_id", "window_end_ms"),
    day="window_end_ms",
    visible="step <> 0",
)
WINDOW_TOP_ADS = Table(
    "window_top_ads",
    "window_end_ms bigint, ad_rank int, ad_id string, click_count bigint",
    MergeMode.REPLACE_GROUP,
    key=("window_end_ms",),
    day="window_end_ms",
)
WINDOW_USERS = Table(
    "window_users",
    "province string, window_end_ms bigint, users binary",
    MergeMode.ADD,
    key=("province", "window_end_ms"),
    day="window_end_ms",
    combine={"users": F.hll_union_agg},
)
RECENT_ARRIVALS = Table(
    "recent_arrivals",
    "batch_ms bigint, ad_id string, minute_ms bigint, click_count bigint",
    day="batch_ms",
)
NEWEST_BATCH = Table("newest_batch", "batch_ms bigint")


@dataclass
class SlidingCounts(StreamJob):
    """Maintains each key's click count for every window where it differs from the previous one.

    ``keys`` are one or more string columns of a click. Each combination gets its own tables.
    """

    length_ms: int = TREND_MS
    slide_ms: int = BATCH_MS
    keys: Sequence[str] = AD_KEY

    @property
    def windows(self) -> SlidingWindows:
        return SlidingWindows.for_counts(self.keys, self.length_ms, self.slide_ms)

    @cached_property
    def panes(self) -> Table:
        return _rekey_table(AD_PANES, self.keys)

    @cached_property
    def counts(self) -> Table:
        return _rekey_table(WINDOW_COUNTS, self.keys)

    def lookups(self, df: DataFrame) -> Mapping[Table, DataFrame]:
        return {self.panes: self.windows.nearby_stretches(as_clicks(df), "click_ms")}

    def update(self, batch_df: DataFrame, tx: Transaction) -> None:
        blocks = _update_and_read_panes(
            self.windows, as_clicks(batch_df), self.panes, tx
        )
        if tx.has(self.panes):
            blocks = tx.cache(blocks)
        tx.write(self.counts, self.windows.count_steps(blocks))

    def result(self, store: Store) -> DataFrame:
        return store.read(self.counts).drop("step")


@dataclass
class SlidingTopAds(CountingJob):
    """Maintains the top N ads by click count for each window."""

    length_ms: int = TREND_MS
    slide_ms: int = MINUTE_MS
    top_size: int = DEFAULT_TOP_N

    @property
    def windows(self) -> SlidingWindows:
        # The windows in a short block mostly overlap, which makes pruning more effective.
        slides_per_block = max(1, self.length_ms // self.slide_ms // 3)
        return SlidingWindows(
            self.length_ms, self.slide_ms, slides_per_block * self.slide_ms
        )

    def lookups(self, df: DataFrame) -> Mapping[Table, DataFrame]:
        return {TOP_AD_PANES: self.windows.nearby_stretches(as_clicks(df), "click_ms")}

    def update(self, batch_df: DataFrame, tx: Transaction) -> None:
        blocks = _update_and_read_panes(
            self.windows, self.kept(as_clicks(batch_df), tx), TOP_AD_PANES, tx
        )
        thresholds = tx.cache(self.windows.entry_bars(blocks, self.top_size))
        top_df = self.windows.top_ads(blocks, thresholds, self.top_size)
        if tx.has(WINDOW_TOP_ADS):
            # Counts only grow, so the only candidates are the stored top N and ads with new clicks.
            stored_top_df = tx.matching(
                WINDOW_TOP_ADS, tx.cache(top_df).select("window_end_ms")
            )
            counts = top_df.unionByName(stored_top_df).groupBy("window_end_ms", "ad_id")
            counts = counts.agg(F.max("click_count").alias("click_count"))
            top_df = top_ads(counts, WINDOW_TOP_ADS.key, self.top_size)
        tx.write(WINDOW_TOP_ADS, top_df)

    def result(self, store: Store) -> DataFrame:
        return store.read(WINDOW_TOP_ADS)


def _rekey_table(table: Table, keys: Sequence[str]) -> Table:
    """Return the table definition with its leading ``ad_id`` column replaced by ``keys``."""
    if tuple(keys) == AD_KEY:
        return table
    name = "_".join([table.name, "by", *keys])
    schema = table.schema.replace(
        "ad_id string", ", ".join(f"{key} string" for key in keys)
    )
    return replace(table, name=name, schema=schema, key=(*keys, *table.key[1:]))


def _update_and_read_panes(
    windows: SlidingWindows, clicks: DataFrame, table: Table, tx: Transaction
) -> DataFrame:
    """Write pane counts and return the new and stored panes for the affected keys and blocks."""
    panes = tx.cache(windows.pane_counts(clicks))
    tx.write(table, panes)
    new_df = windows.in_blocks(panes)
    stored_df = windows.in_blocks(
        tx.increments(table, windows.nearby_stretches(panes, "pane_ms"))
    )
    join_keys = [*windows.keys, "block_ms"]
    return new_df.unionByName(
        lookup_join(
            stored_df, new_df.select(join_keys).distinct(), join_keys, "left_semi"
        )
    )


@dataclass
class SlidingUsers(StreamJob):
    """Estimates distinct users per province and window using bounded-size HyperLogLog sketches."""

    length_ms: int = TREND_MS
    slide_ms: int = 5 * MINUTE_MS

    def update(self, batch_df: DataFrame, tx: Transaction) -> None:
        sketches = build_window_user_sketches(
            as_clicks(batch_df), "province", self.length_ms, self.slide_ms
        )
        tx.write(WINDOW_USERS, sketches)

    def result(self, store: Store) -> DataFrame:
        estimate = F.hll_sketch_estimate("users").alias("approx_users")
        return store.read(WINDOW_USERS).select(*WINDOW_USERS.key, estimate)


@dataclass
class RecentTrend(CountingJob):
    """Maintains click counts per ad and minute for records that arrived in the last ``length_ms``.

    Any record advances the window, even a malformed one. Counts are stored per arrival interval,
    so they expire from the result by interval and are dropped from the store by day partition.
    """

    length_ms: int = TREND_MS
    files_by_click_time = False

    def update(self, batch_df: DataFrame, tx: Transaction) -> None:
        arrivals = batch_df.select(
            floor_to(F.unix_millis("arrived_at"), BATCH_MS).alias("batch_ms")
        )
        batches = arrivals.union(tx.read(NEWEST_BATCH))
        latest_batch = tx.cache(batches.agg(F.max("batch_ms").alias("batch_ms")))
        start_ms = self._window_start(latest_batch)
        recent_df = batch_df.filter(
            F.col("arrived_at") >= F.timestamp_millis(F.lit(start_ms))
        )
        clicks = self.kept(as_clicks(recent_df), tx)
        minute = floor_to("click_ms", MINUTE_MS).alias("minute_ms")
        tx.overwrite(NEWEST_BATCH, latest_batch)
        tx.write(RECENT_ARRIVALS, count_by(clicks, batch_start(), "ad_id", minute))

        first_day = datetime.fromtimestamp(start_ms / 1000, UTC).date().isoformat()
        tx.drop_days(
            RECENT_ARRIVALS,
            [day for day in tx.days(RECENT_ARRIVALS) if day < first_day],
        )

    def result(self, store: Store) -> DataFrame:
        snapshot = store.snapshot()
        start_ms = self._window_start(snapshot.read(NEWEST_BATCH))
        recent_df = snapshot.read(RECENT_ARRIVALS).filter(F.col("batch_ms") >= start_ms)
        trend = label_minutes(count_by(recent_df, "ad_id", "minute_ms"))
        return trend.select(
            "ad_id", "click_day", "click_hour", "click_minute", "click_count"
        )

    def _window_start(self, latest_batch: DataFrame) -> int:
        latest_batch_ms = latest_batch.agg(F.max("batch_ms")).first()[0] or 0
        return latest_batch_ms + BATCH_MS - self.length_ms
