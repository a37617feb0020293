"""Parsing and validation of raw records and log rows into clicks.

A *click* is a row with the ``schemas.CLICK_KEY`` columns and ``arrived_ms``, all non-null.
It also has its event and arrival times as the timestamps ``clicked_at`` and ``arrived_at``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.payload import (
    EPOCH_MS_PATTERN,
    click_fields,
    is_click,
    rejection_reason,
)
from clicktide.functions.predicates import all_not_null
from clicktide.functions.time import BATCH_MS, format_day, floor_to
from clicktide.schemas import CLICK_TEXT_COLUMNS, RECORD_ID_COLUMNS

_LOG_COLUMNS = ("clicked_at", *CLICK_TEXT_COLUMNS, "arrived_at")


def batch_start() -> Column:
    """Return ``batch_ms``, the start of the 5-second interval in which a click arrived."""
    return floor_to("arrived_ms", BATCH_MS).alias("batch_ms")


def with_epoch_ms(log: DataFrame) -> DataFrame:
    """Add ``click_ms`` and ``arrived_ms`` to log rows."""
    return log.withColumns(
        {
            "click_ms": F.unix_millis("clicked_at"),
            "arrived_ms": F.unix_millis("arrived_at"),
        }
    )


def complete_clicks(log: DataFrame) -> DataFrame:
    """Return the log rows with no nulls in the required columns."""
    return with_epoch_ms(log.filter(all_not_null(_LOG_COLUMNS)))


def incomplete_rows(log: DataFrame) -> DataFrame:
    """Return the log rows that ``complete_clicks`` filters out."""
    return with_epoch_ms(log.filter(~all_not_null(_LOG_COLUMNS)))


def inspect_records(records: DataFrame) -> DataFrame:
    """Add an ``is_click`` flag and the parsed click columns, which are valid only if it is true."""
    payload = F.col("payload")
    return records.withColumns(
        {
            "is_click": is_click(payload),
            "arrived_ms": F.unix_millis("arrived_at"),
            **click_fields(payload),
        }
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse well-formed records into clicks, preserving their topic, partition and offset."""
    clicks = (
        inspect_records(records)
        .filter("is_click")
        .drop("is_click", "payload", "record_key")
    )
    return clicks.withColumn("clicked_at", F.timestamp_millis("click_ms"))


def malformed_records(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the records that ``parse_records`` rejects, each with a ``reason``."""
    payload = F.col("payload")
    return records.filter(~is_click(payload)).select(
        *RECORD_ID_COLUMNS,
        F.unix_millis("arrived_at").alias("arrived_ms"),
        "payload",
        rejection_reason(payload).alias("reason"),
        *extra_columns,
    )


def has_record_schema(df: DataFrame) -> bool:
    """Return whether the DataFrame holds raw records rather than log rows."""
    return "payload" in df.columns


def as_clicks(df: DataFrame) -> DataFrame:
    """Convert raw records or log rows to clicks, so that one job supports both source types."""
    return parse_records(df) if has_record_schema(df) else complete_clicks(df)


def dated_clicks(df: DataFrame) -> DataFrame:
    """Apply ``as_clicks`` and add the UTC ``click_day``."""
    return as_clicks(df).withColumn("click_day", format_day("click_ms"))


def unvalidated_time_columns(df: DataFrame) -> list[Column]:
    """Return the available click and arrival times in epoch milliseconds, without validation."""
    times = [F.col(name) for name in ("click_ms",) if name in df.columns]
    times += [
        F.unix_millis(name)
        for name in ("clicked_at", "arrived_at")
        if name in df.columns
    ]
    if has_record_schema(df):
        first_field = F.regexp_substr("payload", F.lit(rf"\A{EPOCH_MS_PATTERN}"))
        times.append(first_field.cast("bigint"))
    return times
