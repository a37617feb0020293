"""Queries that ingest and export raw records and audit the click feed."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.jobs import positions, records
from clicktide.operators.audit import find_offset_gaps
from clicktide.scratch import new_folder
from clicktide.sinks.store import Store
from clicktide.sources.archive import Archive
from clicktide.sources.feed import to_partition_offsets
from clicktide.streaming import ingest, repeats
from clicktide.streaming.replay import Replay


def subscribe_click_topics(
    spark: SparkSession, data_dir: str, topics: str = "web_clicks,app_clicks"
) -> DataFrame:
    """Ingest the raw records of the subscribed topics into a landing directory, exactly once."""
    output_dir = new_folder(spark, "landed")
    source = Archive(spark, data_dir).source("click_feed")
    query = ingest.land_topics(
        spark, source, topics, f"{output_dir}/records", f"{output_dir}/checkpoint"
    )
    query.awaitTermination()
    return ingest.read_landed(spark, f"{output_dir}/records")


def parse_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw records into a typed click table partitioned by day, quarantining bad records."""
    store = Store(spark, new_folder(spark, "parsed"))
    records.parse_into_table(Archive(spark, data_dir).table("click_feed"), store)
    return store.read(records.PARSED_CLICKS)


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every malformed record in the stream, with its rejection reason."""
    return Replay(Archive(spark, data_dir), "click_feed").in_any_order(
        ingest.QuarantineJob()
    )


def recover_quarantined_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover quarantined records whose only error is the delimiter or timestamp format."""
    store = Store(spark, new_folder(spark, "parsed"))
    records.parse_into_table(Archive(spark, data_dir).table("click_feed"), store)
    records.recover_quarantined(store)
    return records.recovery_report(store)


def deduplicate_click_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the click stream, keeping each click's earliest arrival time."""
    return Replay(Archive(spark, data_dir), "click_feed").in_arrival_order(
        repeats.FirstCopies()
    )


def publish_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the click log as tab-separated records, then read them back."""
    output_dir = new_folder(spark, "published")
    click_log = Archive(spark, data_dir).table("click_log")
    records.publish(
        click_log,
        records.text_folder_sink(f"{output_dir}/records"),
        f"{output_dir}/withheld",
    )
    return spark.read.text(f"{output_dir}/records").toDF("payload")


def click_stats_resume(
    spark: SparkSession, data_dir: str, consumer_group: str = "stats"
) -> DataFrame:
    """Resume counting from a group's committed offsets, processing each unread record once."""
    archive = Archive(spark, data_dir)
    committed_offsets = positions.get_committed_offsets(
        archive.table("offset_commits"), consumer_group
    )
    job = ingest.ResumeCountingJob(archive.blacklist(), committed_offsets)
    replay = Replay(
        archive,
        "click_feed",
        min_slices=2,
        start=to_partition_offsets(committed_offsets),
    )
    replay.store.seed(
        {ingest.READ_POSITIONS: job.nothing_read(archive.table("click_feed"))}
    )
    for end_ms in replay.sort_into_slices():
        replay.land(end_ms)
        job.catch_up(replay.inbox, replay.store, replay.checkpoint)
    return job.result(replay.store)


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each consumer group's committed offsets and report its hourly lag."""
    archive = Archive(spark, data_dir)
    commits = archive.table("offset_commits")
    feed = archive.table("click_feed")
    positions.store_committed_offsets(
        commits, feed, Store(spark, new_folder(spark, "positions"))
    )
    return positions.compute_consumer_lag(commits, feed)


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's hourly volume, largest batch, malformed records and maximum delay."""
    return Replay(Archive(spark, data_dir), "click_feed").in_any_order(
        ingest.FeedHealth()
    )


def feed_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing offset ranges in each partition of the feed."""
    return find_offset_gaps(Archive(spark, data_dir).table("click_feed"))
