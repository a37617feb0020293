"""Batch jobs that convert between raw records and click tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.payload import (
    encode_click,
    encoding_failure_reason,
    is_click,
    repair_payload,
)
from clicktide.functions.time import time_parts
from clicktide.operators.clicks import (
    malformed_records,
    parse_records,
    unvalidated_time_columns,
    with_epoch_ms,
)
from clicktide.schemas import CLICK_SCHEMA, CLICK_KEY, RECORD_ID_COLUMNS
from clicktide.sinks.catalog import QUARANTINE
from clicktide.sinks.partitioned import find_hot_days
from clicktide.sinks.store import Store
from clicktide.sinks.table import Table

PARSED_CLICKS = Table(
    "parsed_clicks",
    f"topic string, partition_id bigint, record_offset bigint, {CLICK_SCHEMA},"
    " click_day string, click_hour string, click_minute string",
    day="click_day",
    regroup=False,
)

RECOVERED_CLICKS = Table(
    "recovered_clicks",
    f"topic string, partition_id bigint, record_offset bigint, arrived_ms bigint, {CLICK_SCHEMA}",
    day="arrived_ms",
)
"""Records recovered from quarantine, with their parsed click fields."""


def parse_into_table(records: DataFrame, store: Store) -> None:
    """Parse ``records`` and overwrite the store's parsed click and quarantine tables."""
    with store.transaction() as tx:
        tx.expected_days = find_hot_days(records, unvalidated_time_columns(records))
        tx.overwrite(PARSED_CLICKS, _parse_with_time_parts(records))
        tx.overwrite(QUARANTINE, malformed_records(records))
        tx.drop_days(RECOVERED_CLICKS, tx.days(RECOVERED_CLICKS))


def recover_quarantined(store: Store) -> None:
    """Move quarantined records that ``repair_payload`` can fix to the click table.

    Both tables are updated in one transaction, so a rerun does not create duplicate clicks.
    Unrecoverable records stay in quarantine unchanged.
    """
    repaired_payload = repair_payload(F.col("payload"))
    with store.transaction() as tx:
        repaired_cols = {
            "payload": repaired_payload,
            "arrived_at": F.timestamp_millis("arrived_ms"),
        }
        clicks = tx.cache(
            _parse_with_time_parts(tx.read(QUARANTINE).withColumns(repaired_cols))
        )
        if days := tx.partitions_of(QUARANTINE, clicks):
            tx.expected_days = find_hot_days(clicks, unvalidated_time_columns(clicks))
            tx.write(PARSED_CLICKS, clicks)
            tx.write(RECOVERED_CLICKS, clicks)
            tx.write(
                QUARANTINE,
                tx.read(QUARANTINE, days).filter(~is_click(repaired_payload)),
            )
            tx.drop_days(QUARANTINE, days)


def recovery_report(store: Store) -> DataFrame:
    """Return all records ever quarantined, with click fields where ``is_recovered`` is true."""
    snapshot = store.snapshot()
    all_records = snapshot.read(RECOVERED_CLICKS).unionByName(
        snapshot.read(QUARANTINE), True
    )
    return all_records.select(
        *RECORD_ID_COLUMNS, F.isnotnull("click_ms").alias("is_recovered"), *CLICK_KEY
    )


def _parse_with_time_parts(records: DataFrame) -> DataFrame:
    return parse_records(records).select("*", *time_parts("click_ms"))


def text_folder_sink(path: str) -> dict[str, str]:
    """Return ``publish`` sink options for a directory of text files with one record per line."""
    return {"format": "text", "path": str(path)}


def kafka_topic_sink(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Return ``publish`` sink options for a Kafka topic, with acks from all in-sync replicas."""
    return {
        "format": "kafka",
        "kafka.bootstrap.servers": bootstrap_servers,
        "kafka.acks": "all",
        "topic": topic,
    }


def publish(
    click_log: DataFrame, sink_options: Mapping[str, str], rejected_path: str
) -> None:
    """Append log rows to a sink in the streaming jobs' input format, without keys or headers.

    Rows whose six values would not survive a serialization round trip are instead written to
    ``rejected_path`` as Parquet, with a ``reason`` column.
    """
    validated = with_epoch_ms(click_log).withColumn("reason", encoding_failure_reason())
    rejected = validated.filter(F.isnotnull("reason")).select(
        *click_log.columns, "reason"
    )
    records = validated.filter(F.isnull("reason")).select(encode_click().alias("value"))
    rejected.write.mode("append").parquet(str(rejected_path))
    records.write.save(mode="append", **sink_options)
