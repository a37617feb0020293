"""Streaming jobs that keep state for every distinct click, to detect arbitrarily late duplicates."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.operators.clicks import as_clicks
from clicktide.operators.counts import count_by
from clicktide.operators.validity import MAX_REPEATS
from clicktide.schemas import CLICK_SCHEMA, CLICK_KEY
from clicktide.sinks.store import Store, Transaction
from clicktide.sinks.table import MergeMode, Table
from clicktide.streaming.job import StreamJob

CLICK_COUNTS = Table(
    "click_counts",
    f"{CLICK_SCHEMA}, click_count bigint",
    MergeMode.UPSERT,
    key=CLICK_KEY,
    day="click_ms",
)
NEVER_REPEATED = Table(
    "never_repeated",
    f"{CLICK_SCHEMA}, arrived_ms bigint, is_withdrawn boolean",
    MergeMode.UPSERT,
    key=CLICK_KEY,
    day="click_ms",
    visible="NOT is_withdrawn",
)
FIRST_COPIES = Table(
    "first_copies", f"{CLICK_SCHEMA}, first_arrived_ms bigint", day="click_ms"
)


class RunningClickCounts(StreamJob):
    """Maintains the all-time occurrence count of each click."""

    is_stateful = True

    def prepare(self, stream: DataFrame) -> DataFrame:
        return count_by(as_clicks(stream), *CLICK_KEY)

    def update(self, batch_df: DataFrame, tx: Transaction) -> None:
        tx.write(CLICK_COUNTS, batch_df)

    def result(self, store: Store) -> DataFrame:
        return store.read(CLICK_COUNTS)


@dataclass
class NeverRepeatedClicks(StreamJob):
    """Upserts each click, and soft-deletes it once it occurs more than ``max_repeats`` times."""

    max_repeats: int = MAX_REPEATS
    is_stateful = True

    def prepare(self, stream: DataFrame) -> DataFrame:
        exceeds_max_repeats = F.count("*") > self.max_repeats
        return (
            as_clicks(stream)
            .groupBy(*CLICK_KEY)
            .agg(
                F.min("arrived_ms").alias("arrived_ms"),
                exceeds_max_repeats.alias("is_withdrawn"),
            )
        )

    def update(self, batch_df: DataFrame, tx: Transaction) -> None:
        tx.write(NEVER_REPEATED, batch_df)

    def result(self, store: Store) -> DataFrame:
        return store.read(NEVER_REPEATED).drop("is_withdrawn")


class FirstCopies(StreamJob):
    """Deduplicates clicks, appending each once with the arrival time of its first occurrence.

    ``dropDuplicates`` would keep an arbitrary duplicate within a micro-batch, whereas aggregating
    keeps the earliest. A click is new if it has been read in only one micro-batch. In a streaming
    query, ``current_timestamp`` identifies the micro-batch and is stable across replays.
    """

    is_stateful = True

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            as_clicks(stream)
            .withColumn("read_at", F.current_timestamp())
            .groupBy(*CLICK_KEY)
            .agg(
                F.min("arrived_ms").alias("first_arrived_ms"),
                (F.min("read_at") == F.max("read_at")).alias("is_new"),
            )
        )

    def update(self, batch_df: DataFrame, tx: Transaction) -> None:
        tx.write(FIRST_COPIES, batch_df.filter("is_new"))

    def result(self, store: Store) -> DataFrame:
        return store.read(FIRST_COPIES)
