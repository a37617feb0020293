"""Tests for record ingestion, parsing and publishing."""

import json
import os

import pytest
from pyspark.sql import functions as F

from clicktide.functions.network import subnet
from clicktide.jobs import records
from clicktide.operators.clicks import malformed_records, parse_records, with_epoch_ms
from clicktide.schemas import CLICK_KEY, RECORD_SCHEMA
from clicktide.sinks.catalog import QUARANTINE
from clicktide.sources.archive import Archive
from clicktide.sources.feed import (
    KafkaSource,
    ParquetSource,
    TextSource,
    to_partition_offsets,
    from_kafka,
)
from clicktide.streaming import ingest
from tests.support import T0, at, to_multiset, make_df, land, make_payload, record


def test_malformed_record_gets_first_matching_reason(spark):
    # Synthetic corrupted payloads.
    expected_reasons = {
        None: "missing_field",
        "noon\t\t": "missing_field",
        make_payload("noon", city=""): "empty_field",
        make_payload("-1"): "bad_timestamp",
        make_payload("1\n"): "bad_timestamp",
        make_payload("9" * 20 + "x"): "bad_timestamp",
        make_payload(2**63 - 1): "timestamp_out_of_range",
    }
    feed_df = make_df(
        spark, RECORD_SCHEMA, [record(0, T0, payload) for payload in expected_reasons]
    )
    assert (
        dict(malformed_records(feed_df).select("payload", "reason").collect())
        == expected_reasons
    )
    assert parse_records(feed_df).isEmpty()


def test_parsing_preserves_field_values_and_ignores_extra_fields(spark):
    fields = (" 10.0.0.1", "u-1", "007", "A,B", '"X"\n')
    feed_df = make_df(
        spark, RECORD_SCHEMA, [record(0, T0, "\t".join(["0042", *fields, "", "extra"]))]
    )
    assert to_multiset(parse_records(feed_df).select(*CLICK_KEY)) == to_multiset(
        [(42, *fields)]
    )


def test_union_of_published_and_rejected_rows_matches_log(
    spark, awkward_archive, tmp_path
):
    log_df = Archive(spark, awkward_archive).table("click_log")
    records.publish(
        log_df, records.text_folder_sink(tmp_path / "out"), tmp_path / "withheld"
    )
    lines_df = spark.read.text(str(tmp_path / "out")).toDF("payload")
    parsed_df = parse_records(lines_df.withColumn("arrived_at", F.current_timestamp()))
    rejected_df = spark.read.parquet(str(tmp_path / "withheld"))
    combined_df = parsed_df.select(*CLICK_KEY).union(
        with_epoch_ms(rejected_df).select(*CLICK_KEY)
    )
    assert to_multiset(combined_df) == to_multiset(
        with_epoch_ms(log_df).select(*CLICK_KEY)
    )
    assert rejected_df.select("reason").distinct().count() == 4


def test_parsed_clicks_can_be_read_by_day(spark, store):
    rows = [
        record(0, T0, make_payload(T0)),
        record(1, T0, make_payload(T0 - 1)),
        record(2, T0, ""),
    ]
    records.parse_into_table(make_df(spark, RECORD_SCHEMA, rows), store)
    previous_day_df = store.read(records.PARSED_CLICKS, ["2023-12-31"])
    assert to_multiset(
        previous_day_df.select("record_offset", "click_hour", "click_minute")
    ) == to_multiset([(1, "23", "59")])
    assert to_multiset(store.read(QUARANTINE).select("record_offset")) == to_multiset(
        [(2,)]
    )


def test_recovered_clicks_are_removed_from_quarantine_and_loaded_once(spark, store):
    # Synthetic corrupted payloads.
    payloads = [
        make_payload(T0),
        make_payload(T0).replace("\t", ","),
        make_payload("2024-01-01T00:00:00.000"),
        "a,b",
    ]
    records.parse_into_table(
        make_df(spark, RECORD_SCHEMA, map(record, range(4), [T0] * 4, payloads)), store
    )
    for _ in range(2):
        records.recover_quarantined(store)
        loaded_df = store.read(records.PARSED_CLICKS).select(
            "record_offset", "click_ms"
        )
        assert to_multiset(loaded_df) == to_multiset([(0, T0), (1, T0), (2, T0)])
        assert to_multiset(store.read(QUARANTINE).select("payload")) == to_multiset(
            [("a,b",)]
        )


def test_source_skips_records_before_starting_offsets(spark, tmp_path):
    land(tmp_path / "inbox", [record(n, T0, None, "a", n % 2) for n in range(6)])
    source = ParquetSource(str(tmp_path / "inbox"), start={("a", 0): 4, ("a", 1): None})
    query = ingest.land_topics(
        spark, source, "a", tmp_path / "out", tmp_path / "restart"
    )
    query.awaitTermination()
    landed_df = ingest.read_landed(spark, tmp_path / "out").select("record_offset")
    assert to_multiset(landed_df) == to_multiset([(1,), (3,), (4,), (5,)])


def test_landing_resumes_without_data_loss_or_duplicates(spark, tmp_path):
    source = ParquetSource(str(tmp_path / "inbox"))
    for offset in range(2):
        land(
            tmp_path / "inbox",
            [record(offset, T0, None, topic) for topic in ("a", "b", "A")],
        )
        query = ingest.land_topics(
            spark, source, "a, b", tmp_path / "out", tmp_path / "restart"
        )
        query.awaitTermination()
    landed_df = ingest.read_landed(spark, tmp_path / "out").select(
        "topic", "record_offset"
    )
    assert to_multiset(landed_df) == to_multiset(
        [("a", 0), ("b", 0), ("a", 1), ("b", 1)]
    )


def test_incremental_run_loads_only_new_files_regardless_of_mtime(store, tmp_path):
    partition_dir = tmp_path / "inbox" / "arrival_day=2024-01-01"
    partition_dir.mkdir(parents=True)
    job = ingest.FileIngestJob()
    source = TextSource(str(partition_dir.parent), job.folder_columns)
    for name, lines in {
        "a": [make_payload(T0), "", '"unclosed'],
        "b": [make_payload(T0)],
    }.items():
        (partition_dir / f"{name}.txt").write_text("\n".join(lines) + "\n")
        if name == "b":
            os.utime(partition_dir / "b.txt", (T0 / 1000,) * 2)
        job.catch_up(source, store, tmp_path / "checkpoint")
    assert to_multiset(job.result(store)) == to_multiset([("2024-01-01", 4, 2, 2, 1)])


def test_converts_kafka_messages_to_records(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    payload = make_payload(T0, city="Bréa")
    messages_df = spark.createDataFrame(
        [(None, payload.encode(), "web_clicks", 0, 7, at(T0))], kafka_schema
    )
    expected_df = make_df(spark, RECORD_SCHEMA, [record(7, T0, payload)])
    assert from_kafka(messages_df).dtypes == expected_df.dtypes
    assert to_multiset(from_kafka(messages_df)) == to_multiset(expected_df)


def test_kafka_options_include_subscription_and_saved_offsets(spark):
    saved_offsets = [("a", 0, 5_000_000_000), ("a", 1, None), ("unsubscribed", 0, 7)]
    offsets_df = make_df(
        spark, "topic string, partition_id bigint, start_offset bigint", saved_offsets
    )
    options = KafkaSource(
        "broker.example:9092", "a, b,", start=to_partition_offsets(offsets_df)
    )
    options = options.reader_options()
    assert int(options["maxOffsetsPerTrigger"]) > 0
    assert options["subscribe"] == "a,b"
    assert json.loads(options["startingOffsets"]) == {
        "a": {"0": 5_000_000_000, "1": -2}
    }
    with pytest.raises(ValueError, match="no topic"):
        KafkaSource("broker.example:9092", " , ").reader_options()


def test_only_well_formed_ipv4_addresses_have_a_subnet(spark):
    invalid_ipv4 = [
        "10.1.2.03",
        "10.1.2.256",
        "10.1.2",
        "10.1.2.3.4",
        "10.1.2.3\n",
        " 10.1.2.3",
        "::1",
        "",
    ]
    expected = {"10.1.2.3": "10.1.2.0/24", "0.255.199.0": "0.255.199.0/24"}
    expected |= dict.fromkeys(invalid_ipv4, "other")
    addresses_df = make_df(spark, "ip string", [(ip,) for ip in expected])
    assert dict(addresses_df.select("ip", subnet(F.col("ip"))).collect()) == expected
