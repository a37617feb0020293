"""Streaming jobs that land, load and audit raw records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktide.functions.predicates import sum_if
from clicktide.functions.time import HOUR_MS, floor_to, utc_date
from clicktide.operators.blacklist import with_blacklist_flag
from clicktide.operators.clicks import (
    batch_start,
    inspect_records,
    malformed_records,
    parse_records,
)
from clicktide.operators.counts import count_by
from clicktide.operators.joins import lookup_join
from clicktide.schemas import CLICK_SCHEMA, TOPIC_PARTITION_KEY, RECORD_ID_COLUMNS
from clicktide.sinks.catalog import AD_COUNTS, QUARANTINE
from clicktide.sinks.store import Store, Transaction
from clicktide.sinks.table import MergeMode, Table
from clicktide.sources.feed import Source, parse_topic_names
from clicktide.streaming.job import StreamJob, start_query

LANDED_SCHEMA = (
    "topic string, partition_id bigint, record_offset bigint, arrived_ms bigint,"
    " record_key string, payload string"
)
LOADED_CLICKS = Table(
    "loaded_clicks",
    f"arrival_day string, {CLICK_SCHEMA}",
    day="arrival_day",
    regroup=False,
)
REJECTED_LINES = Table(
    "rejected_lines",
    "arrival_day string, file string, payload string, reason string",
    day="arrival_day",
)
READ_POSITIONS = Table(
    "read_positions",
    "topic string, partition_id bigint, start_offset bigint, last_offset bigint,"
    " rejected bigint, blocked bigint, counted bigint",
    MergeMode.ADD,
    key=TOPIC_PARTITION_KEY,
    combine={"start_offset": F.min, "last_offset": F.max},
)
FEED_BATCHES = Table(
    "feed_batches",
    "topic string, batch_ms bigint, record_count bigint, rejected bigint, payload_bytes bigint,"
    " max_delay_ms bigint",
    MergeMode.ADD,
    key=("topic", "batch_ms"),
    day="batch_ms",
    combine={"max_delay_ms": F.max},
)


def land_topics(
    spark: SparkSession,
    source: Source,
    topics: str,
    output_path: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append the raw records of a comma-separated list of topics to a plain Parquet folder.

    Spark's file sink logs the files of each micro-batch, so output is exactly-once across restarts.
    """
    records_df = source.stream(spark).filter(
        F.col("topic").isin(parse_topic_names(topics))
    )
    landed_df = records_df.select(
        *RECORD_ID_COLUMNS,
        F.unix_millis("arrived_at").alias("arrived_ms"),
        "record_key",
        "payload",
    )
    writer = landed_df.writeStream.format("parquet").option("path", str(output_path))
    return start_query(spark, writer, checkpoint, trigger_interval)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LANDED_SCHEMA).parquet(str(path))


class QuarantineJob(StreamJob):
    """Quarantines every malformed record with its rejection reason."""

    files_by_click_time = False

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return malformed_records(stream_df)

    def update(self, batch_df: DataFrame, tx: Transaction) -> None:
        tx.write(QUARANTINE, batch_df)

    def result(self, store: Store) -> DataFrame:
        return store.read(QUARANTINE).drop("arrived_ms")


class FileIngestJob(StreamJob):
    """Ingests text files partitioned by ``arrival_day``, storing each line as loaded or rejected."""

    folder_columns = ("arrival_day",)
    files_by_click_time = False

    def update(self, batch_df: DataFrame, tx: Transaction) -> None:
        rejected_df = malformed_records(batch_df, "arrival_day").withColumnRenamed(
            "topic", "file"
        )
        tx.write(LOADED_CLICKS, parse_records(batch_df))
        tx.write(REJECTED_LINES, rejected_df)

    def result(self, store: Store) -> DataFrame:
        snapshot = store.snapshot()
        lines_df = snapshot.read(LOADED_CLICKS).unionByName(
            snapshot.read(REJECTED_LINES), allowMissingColumns=True
        )
        return lines_df.groupBy("arrival_day").agg(
            F.count("*").alias("line_count"),
            F.count("user_id").alias("accepted"),
            F.count("reason").alias("rejected"),
            F.count_distinct("user_id").alias("user_count"),
        )


@dataclass
class ResumeCountingJob(StreamJob):
    """Resumes from the offsets saved in ``positions`` and adds unread clicks to the ad totals.

    Totals and new offsets are committed atomically, so every record is counted exactly once. The
    source should start from the same offsets; any earlier records it delivers are skipped.
    """

    blacklist: DataFrame
    positions: DataFrame

    def update(self, batch_df: DataFrame, tx: Transaction) -> None:
        is_unread = F.coalesce(
            F.col("record_offset") >= F.col("start_offset"), F.lit(True)
        )
        is_counted = is_unread & F.col("is_click") & ~F.col("is_listed")
        count_key = F.struct(
            utc_date("click_ms").alias("click_day"), "ad_id", "province", "city"
        )
        records_df = lookup_join(
            inspect_records(batch_df), self.positions, TOPIC_PARTITION_KEY, "left"
        )
        counts_df = tx.cache(
            with_blacklist_flag(records_df, self.blacklist)
            .groupBy(
                *TOPIC_PARTITION_KEY,
                "start_offset",
                F.when(is_counted, count_key).alias("spot"),
            )
            .agg(
                F.max(F.when(is_unread, F.col("record_offset"))).alias("last_offset"),
                F.count_if(is_unread & ~F.col("is_click")).alias("rejected"),
                F.count_if(is_unread & F.col("is_click") & F.col("is_listed")).alias(
                    "blocked"
                ),
                F.count_if(is_counted).alias("counted"),
            )
        )
        offsets_df = counts_df.groupBy(*TOPIC_PARTITION_KEY, "start_offset").agg(
            F.max("last_offset").alias("last_offset"),
            *(F.sum(name).alias(name) for name in ("rejected", "blocked", "counted")),
        )
        ad_counts_df = counts_df.filter("counted > 0").selectExpr(
            "spot.*", "counted AS click_count"
        )
        tx.write(AD_COUNTS, count_by(ad_counts_df, *AD_COUNTS.key))
        tx.write(READ_POSITIONS, offsets_df)

    def nothing_read(self, records_df: DataFrame) -> DataFrame:
        """Build initial ``READ_POSITIONS`` rows, so partitions with no new records are included."""
        zero_counts = dict.fromkeys(("rejected", "blocked", "counted"), F.lit(0))
        offsets_df = lookup_join(
            records_df.select(*TOPIC_PARTITION_KEY).distinct(),
            self.positions,
            TOPIC_PARTITION_KEY,
            "left",
        )
        return offsets_df.withColumns({"last_offset": F.lit(None), **zero_counts})

    def result(self, store: Store) -> DataFrame:
        return store.read(READ_POSITIONS)


def get_next_offsets(store: Store) -> DataFrame:
    """Return the offsets to resume from, in the format of ``ResumeCountingJob.positions``."""
    next_offset = F.coalesce(F.col("last_offset") + 1, "start_offset").alias(
        "start_offset"
    )
    return store.read(READ_POSITIONS).select(*TOPIC_PARTITION_KEY, next_offset)


class FeedHealth(StreamJob):
    """Tracks volume, malformed records and latency per topic and batch, and reports them hourly."""

    files_by_click_time = False

    def update(self, batch_df: DataFrame, tx: Transaction) -> None:
        delay_ms = F.when(F.col("is_click"), F.col("arrived_ms") - F.col("click_ms"))
        metrics_df = (
            inspect_records(batch_df)
            .groupBy("topic", batch_start())
            .agg(
                F.count("*").alias("record_count"),
                F.count_if(~F.col("is_click")).alias("rejected"),
                sum_if(F.isnotnull("payload"), F.octet_length("payload")).alias(
                    "payload_bytes"
                ),
                F.max(delay_ms).alias("max_delay_ms"),
            )
        )
        tx.write(FEED_BATCHES, metrics_df)

    def result(self, store: Store) -> DataFrame:
        return (
            store.read(FEED_BATCHES)
            .groupBy("topic", floor_to("batch_ms", HOUR_MS).alias("hour_ms"))
            .agg(
                F.sum("record_count").alias("record_count"),
                F.sum("rejected").alias("rejected"),
                F.sum("payload_bytes").alias("payload_bytes"),
                F.max("record_count").alias("largest_batch"),
                F.max("max_delay_ms").alias("max_delay_ms"),
            )
        )
