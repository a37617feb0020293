"""Tests for state retention, state eviction and mid-run updates in streaming jobs."""

from clicktide import schemas
from clicktide.functions.time import BATCH_MS, DAY_MS, HOUR_MS, MINUTE_MS
from clicktide.sinks.catalog import AD_COUNTS
from clicktide.sources.feed import ParquetSource
from clicktide.streaming import (
    alerts,
    gates,
    ingest,
    lateness,
    repeats,
    sessions,
    windows,
)
from tests.support import (
    T0,
    at,
    to_multiset,
    make_df,
    land,
    logged,
    make_payload,
    record,
    make_users_df,
)


def make_job_runner(job, store, tmp_path, schema=schemas.LOGGED_CLICK_SCHEMA):
    """Return a function that writes input rows, runs the job on them and returns its result."""

    def run_batch(*rows):
        land(tmp_path / "inbox", rows, schema)
        job.catch_up(
            ParquetSource(str(tmp_path / "inbox"), schema),
            store,
            tmp_path / "checkpoint",
        )
        return job.result(store)

    return run_batch


def test_stored_click_is_retracted_when_duplicate_arrives(store, tmp_path):
    run_batch = make_job_runner(repeats.NeverRepeatedClicks(), store, tmp_path)
    assert run_batch(logged(T0)).count() == 1
    assert run_batch(logged(T0, arrived=T0 + 30 * DAY_MS)).count() == 0


def test_late_click_merges_two_sessions(store, tmp_path):
    run_batch = make_job_runner(sessions.UserSessions(), store, tmp_path)
    start = T0 - 30 * MINUTE_MS
    end = T0 + 30 * MINUTE_MS
    assert run_batch(logged(start, ad="a"), logged(end, ad="b")).count() == 2
    assert to_multiset(
        run_batch(logged(T0, ad="a", arrived=T0 + DAY_MS))
    ) == to_multiset([("u", start, end, 3, 2)])


def test_counts_expire_from_recent_trend_then_from_store(spark, store, tmp_path):
    run_batch = make_job_runner(
        windows.RecentTrend(make_users_df(spark)),
        store,
        tmp_path,
        schemas.RECORD_SCHEMA,
    )
    assert (
        run_batch(
            record(0, T0, make_payload(T0)), record(1, T0 + 30 * MINUTE_MS - 1, None)
        ).count()
        == 1
    )
    assert run_batch(record(2, T0 + 30 * MINUTE_MS, None)).count() == 0
    run_batch(record(3, T0 + 2 * DAY_MS, None))
    assert not store.snapshot().has(windows.RECENT_ARRIVALS)


def test_out_of_order_clicks_are_counted_or_quarantined_without_state(store, tmp_path):
    input_dir = tmp_path / "inbox"
    source = ParquetSource(
        str(input_dir), schemas.LOGGED_CLICK_SCHEMA, {"maxFilesPerTrigger": "1"}
    )
    future_click = logged(T0 + 400 * DAY_MS, "fast", arrived=T0)
    land(
        input_dir,
        [future_click, logged(T0 + 30 * MINUTE_MS, arrived=T0)],
        source.schema,
    )
    land(input_dir, [logged(T0)], source.schema)
    land(
        input_dir,
        [logged(T0 - 30 * MINUTE_MS, arrived=T0), logged(T0 + 9 * HOUR_MS)],
        source.schema,
    )
    land(input_dir, [logged(T0 + 10 * HOUR_MS)], source.schema)
    land(input_dir, [logged(T0 + 3 * HOUR_MS, "read out of order")], source.schema)

    query = lateness.TimelyTrend().start(source, store, tmp_path / "checkpoint")
    query.awaitTermination()
    assert not query.lastProgress["stateOperators"]
    assert to_multiset(
        lateness.TimelyTrend().result(store).select("click_count")
    ) == to_multiset([(1,)] * 6)
    assert to_multiset(
        store.read(lateness.UNTIMELY_CLICKS).select("user_id")
    ) == to_multiset([("fast",)])


def test_expired_ban_is_evicted_from_state(store, tmp_path):
    run_batch = make_job_runner(
        gates.TemporaryBans(limit=1, ban_minutes=2), store, tmp_path
    )
    run_batch(logged(T0), logged(T0 + 1), logged(T0 + MINUTE_MS))
    bans_df = run_batch(
        *(logged(T0 + n * MINUTE_MS) for n in (2, 2, 3)), logged(T0 + HOUR_MS, "other")
    )
    assert to_multiset(bans_df) == to_multiset(
        [("u", T0 + MINUTE_MS, T0 + 3 * MINUTE_MS, 2, 3)]
    )
    assert to_multiset(store.read(gates.OPEN_MINUTES)) == to_multiset(
        [("other", T0 + HOUR_MS, 1)]
    )


def test_shared_ip_raises_one_alert_and_stores_six_accounts(store, tmp_path):
    run_batch = make_job_runner(alerts.SharedIpAlerts(), store, tmp_path)
    run_batch(*(logged(T0 + n, f"u{n}") for n in range(100)))
    alerts_df = run_batch(*(logged(T0 + n, f"u{n}") for n in range(100, 200)))
    assert to_multiset(alerts_df) == to_multiset([("2024-01-01", "10.0.0.1", T0 + 5)])
    assert store.read(alerts.FIRST_ACCOUNTS).count() == 6


def test_review_written_after_query_start_takes_effect(spark, store, tmp_path):
    input_dir = tmp_path / "inbox"
    reviews_dir = tmp_path / "reviews"
    land(reviews_dir, [], schemas.REVIEW_SCHEMA)
    land(input_dir, [record(0, T0, make_payload(T0))])
    job = gates.ReviewBans(
        make_users_df(spark), lambda: spark.read.parquet(str(reviews_dir))
    )
    query = job.start(
        ParquetSource(str(input_dir)),
        store,
        tmp_path / "checkpoint",
        "100 milliseconds",
    )
    try:
        query.processAllAvailable()
        land(reviews_dir, [(1, "u", True, at(T0 + BATCH_MS))], schemas.REVIEW_SCHEMA)
        land(
            input_dir, [record(n, T0 + n * BATCH_MS, make_payload(T0)) for n in (1, 2)]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(job.result(store)) == to_multiset([("2024-01-01", "7", 2, 1)])


def test_resumed_job_stores_totals_and_next_offsets(spark, store, tmp_path):
    saved_offsets = [("web_clicks", 0, 5)]
    offsets_df = make_df(
        spark, "topic string, partition_id bigint, start_offset bigint", saved_offsets
    )
    run_batch = make_job_runner(
        ingest.ResumeCountingJob(make_users_df(spark), offsets_df),
        store,
        tmp_path,
        schemas.RECORD_SCHEMA,
    )
    run_batch(*(record(offset, T0, make_payload(T0)) for offset in (4, 5, 8)))
    assert to_multiset(store.read(AD_COUNTS).select("click_count")) == to_multiset(
        [(2,)]
    )
    assert to_multiset(ingest.get_next_offsets(store)) == to_multiset(
        [("web_clicks", 0, 9)]
    )
