"""Streaming sources for click records."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide import schemas
from clicktide.functions.predicates import any_of

_MICRO_BATCH_BYTES_PER_CORE = 256 * 2**20
_MICRO_BATCH_RECORDS_PER_CORE = 2_000_000

# The starting offset for each (topic, partition); None means the earliest offset.
PartitionOffsets = Mapping[tuple[str, int], int | None]


class Source(Protocol):
    """An input source for a streaming job.

    ``whole_batches`` guarantees that no 5-second arrival interval is split across micro-batches,
    so jobs that evaluate clicks per interval do not need to wait for late records.
    """

    whole_batches: bool

    def stream(self, spark: SparkSession) -> DataFrame: ...


def micro_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch byte limit for a file backlog, sized to saturate the cluster."""
    return _MICRO_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def parse_topic_names(subscription: str) -> list[str]:
    """Parse a comma-separated list of topic names."""
    names = [name.strip() for name in subscription.split(",") if name.strip()]
    if not names:
        raise ValueError("the subscription names no topic")
    return names


@dataclass(frozen=True)
class ParquetSource:
    """Streams Parquet files from a folder: raw records by default, or logged clicks.

    Records before the offsets in ``start`` are filtered by predicate pushdown, so the scan skips
    their row groups. Topic partitions without a starting offset are read in full.
    """

    path: str
    schema: str = schemas.RECORD_SCHEMA
    options: Mapping[str, str] = field(default_factory=dict)
    whole_batches: bool = False
    start: PartitionOffsets = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(self.schema).options(
            **_file_options(spark, self.options)
        )
        return reader.parquet(self.path).filter(~is_before_offsets(self.start))


@dataclass(frozen=True)
class TextSource:
    """Streams UTF-8 text files from a folder, with one payload per line.

    A record's ``topic`` is its file path and its arrival time is the file's modification time; its
    partition and offset are null. ``folder_columns`` lists the Hive-style (``name=value``)
    partition columns in the path.
    """

    path: str
    folder_columns: tuple[str, ...] = ()
    options: Mapping[str, str] = field(default_factory=dict)
    whole_batches: bool = False

    def stream(self, spark: SparkSession) -> DataFrame:
        schema = ", ".join(f"{name} string" for name in ("value", *self.folder_columns))
        reader = spark.readStream.schema(schema).options(
            **_file_options(spark, self.options)
        )
        return reader.text(self.path).select(
            F.col("_metadata.file_path").alias("topic"),
            F.lit(None).cast("bigint").alias("partition_id"),
            F.lit(None).cast("bigint").alias("record_offset"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            F.lit(None).cast("string").alias("record_key"),
            F.col("value").alias("payload"),
            *self.folder_columns,
        )


@dataclass(frozen=True)
class KafkaSource:
    """Streams a comma-separated list of topics. Requires Spark's Kafka connector on the classpath.

    The Kafka timestamp is used as the arrival time, so the topics should use ``LogAppendTime``. A
    new stream starts from ``start``, which must cover every partition if set, and from the
    earliest offsets otherwise.
    """

    servers: str
    topics: str
    options: Mapping[str, str] = field(default_factory=dict)
    whole_batches: bool = False
    start: PartitionOffsets = field(default_factory=dict)

    def reader_options(self, cores: int = 1) -> dict[str, str]:
        topics = parse_topic_names(self.topics)
        offsets = {
            key: offset for key, offset in self.start.items() if key[0] in topics
        }
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(topics),
            "startingOffsets": (
                _to_kafka_offsets_json(offsets) if offsets else "earliest"
            ),
            "maxOffsetsPerTrigger": str(_MICRO_BATCH_RECORDS_PER_CORE * cores),
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        options = self.reader_options(spark.sparkContext.defaultParallelism)
        return from_kafka(spark.readStream.format("kafka").options(**options).load())


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from the Kafka connector's schema to the record schema."""
    return kafka_df.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("payload"),
    )


def to_partition_offsets(offsets_df: DataFrame) -> PartitionOffsets:
    """Collect a source's ``start`` mapping from one ``start_offset`` row per partition."""
    return {
        (row.topic, row.partition_id): row.start_offset for row in offsets_df.collect()
    }


def is_before_offsets(start_offsets: PartitionOffsets) -> Column:
    """Build a Parquet pushdown predicate for records before their partition's starting offset."""
    return any_of(
        (F.col("topic") == topic)
        & (F.col("partition_id") == partition)
        & (F.col("record_offset") < offset)
        for (topic, partition), offset in start_offsets.items()
        if offset is not None
    )


def _to_kafka_offsets_json(start_offsets: PartitionOffsets) -> str:
    earliest = -2
    offsets: dict[str, dict[str, int]] = {}
    for (topic, partition), offset in start_offsets.items():
        offsets.setdefault(topic, {})[str(partition)] = (
            earliest if offset is None else offset
        )
    return json.dumps(offsets, sort_keys=True)


def _file_options(spark: SparkSession, options: Mapping[str, str]) -> dict[str, str]:
    # By default, Spark silently skips new files whose modification time is over a week old.
    defaults = {"maxFileAge": "36500d"}
    if "maxFilesPerTrigger" not in options:
        defaults["maxBytesPerTrigger"] = str(micro_batch_bytes(spark))
    return {**defaults, **options}
