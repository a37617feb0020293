"""Test the CLI end to end, from exported clicks to query results."""

import pytest

from clicktide import schemas
from clicktide.cli import LIVE_JOBS, Run, main, build_parser
from clicktide.jobs.training import MODEL_TRIALS
from clicktide.plans import reports
from clicktide.sinks.catalog import AD_COUNTS, BLACKLIST, USER_CLICKS
from clicktide.sinks.database import get_session_database
from clicktide.sinks.store import Store
from tests.support import (
    T0,
    at,
    to_multiset,
    land,
    logged,
    make_payload,
    record,
    write_archive,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to a directory containing a small archive."""
    log_rows = [
        logged(T0 + n, user) for user in ("heavy", "listed") for n in range(3)
    ] + [logged(T0)]
    write_archive(tmp_path, click_log=log_rows, user_blacklist=[("listed",)])
    return lambda command, *extra_args: main(
        [*command.replace("@", str(tmp_path)).split(), *extra_args]
    )


def test_published_lines_are_streamed_to_tables_and_database(run, spark, store, capsys):
    database = get_session_database(spark)
    run("publish --log @/click_log.parquet --output @/lines --set-aside @/withheld")
    run(
        "stream click-stats --format text --source @/lines --tables @/tables --checkpoint @/restart"
        " --threshold 2 --blacklist @/user_blacklist.parquet --final --preview",
        *["--jdbc-url", database.url],
    )
    assert "ad_trend after commit" in capsys.readouterr().out
    for sink in (store, database):
        assert to_multiset(sink.read(BLACKLIST).select("user_id")) == to_multiset(
            [("heavy",), ("listed",)]
        )
        assert to_multiset(sink.read(AD_COUNTS).select("click_count")) == to_multiset(
            [(4,)]
        )


def test_backfilled_tables_can_be_maintained_and_queried(run, spark, tmp_path):
    run(
        "backfill --log @/click_log.parquet --tables @/tables --blacklist @/user_blacklist.parquet"
    )
    run("ban --log @/click_log.parquet --tables @/tables --threshold 2")
    run("compact --tables @/tables")
    run("retract --tables @/tables")
    run("sql --tables @/tables --output @/answer", "SELECT * FROM province_totals")
    result_df = spark.read.parquet(str(tmp_path / "answer"))
    assert to_multiset(result_df) == to_multiset([("2024-01-01", "7", "North", 1)])


def test_stream_resumes_from_log_counts_and_consumer_group_offsets(
    run, spark, tmp_path
):
    feed_records = [record(n, T0 + n, make_payload(T0 + n, "fed")) for n in range(5)]
    commits = [("stats", "web_clicks", 0, 3, at(T0))]
    write_archive(
        tmp_path,
        click_log=[logged(T0)],
        click_feed=feed_records,
        offset_commits=commits,
    )
    land(tmp_path / "inbox", feed_records)
    run("lag --feed @/inbox --commits @/offset_commits.parquet --tables @/tables")
    options = "--format records --source @/inbox --tables @/tables --final"
    for job_args, expected_total in [
        (
            f"click-stats {options} --checkpoint @/a --group stats --log @/click_log.parquet",
            3,
        ),
        (
            f"click-stats {options} --checkpoint @/a --group stats --log @/click_log.parquet",
            3,
        ),
        (f"ad-counts {options} --checkpoint @/b", 5),
    ]:
        run(f"stream {job_args}")
        run("sql --tables @/tables", "SELECT 1")
        assert to_multiset(
            spark.sql("SELECT click_count FROM ad_counts")
        ) == to_multiset([(expected_total,)])


def test_verdicts_ban_and_reinstate_users_and_quarantine_is_reprocessed(
    run, store, tmp_path
):
    verdicts = [(1, "u", True, at(T0 - 1)), (2, "u", False, at(T0))]
    write_archive(tmp_path, click_log=[logged(T0)], fraud_reviews=verdicts)
    run("ban-convicted --reviews @/fraud_reviews.parquet --tables @/tables")
    assert store.read(BLACKLIST).count() == 1
    run(
        "reinstate --reviews @/fraud_reviews.parquet --log @/click_log.parquet --tables @/tables"
    )
    run("recover --tables @/tables")
    assert (store.read(BLACKLIST).count(), store.read(AD_COUNTS).count()) == (0, 1)


def test_fraud_filter_can_be_trained_and_retrained_without_reviews(
    run, spark, tmp_path
):
    options = "--tables @/tables --models @/models --reviews @/fraud_reviews.parquet"
    run(f"train --log @/click_log.parquet {options}")
    run(f"retrain --output @/trials {options}")
    trials_df = Store(spark, tmp_path / "trials").read(MODEL_TRIALS)
    assert to_multiset(trials_df.select("is_promoted", "model_version")) == to_multiset(
        [(False, 1)]
    )


def test_duplicates_within_max_repeats_count_towards_ban_threshold(
    run, store, tmp_path
):
    write_archive(
        tmp_path, click_log=[logged(T0, "twice")] * 2 + [logged(T0, "thrice")] * 3
    )
    options = "--log @/click_log.parquet --tables @/tables --max-repeats 2"
    run(f"backfill {options}")
    assert to_multiset(
        store.read(USER_CLICKS).select("user_id", "click_count")
    ) == to_multiset([("twice", 2)])
    run(f"ban {options} --threshold 1")
    assert to_multiset(store.read(BLACKLIST).select("user_id")) == to_multiset(
        [("twice",)]
    )


@pytest.mark.parametrize(
    ("line", "settings"),
    [
        ("click-stats --max-repeats 3", {"max_repeats": 3, "threshold": 50}),
        ("user-clicks --max-repeats 3", {"max_repeats": 3}),
        ("never-repeated --max-repeats 3", {"max_repeats": 3}),
        ("recent-trend --window-minutes 1", {"length_ms": 60_000}),
        ("sliding-counts --keys ip city", {"keys": ["ip", "city"], "slide_ms": 5000}),
        (
            "sliding-top-ads --slide-seconds 10",
            {"length_ms": 1_800_000, "slide_ms": 10_000},
        ),
    ],
)
def test_options_are_passed_to_streaming_jobs(spark, line, settings):
    args = build_parser().parse_args(
        f"stream {line} --source s --tables t --checkpoint c".split()
    )
    job = LIVE_JOBS[args.job](Run(spark, args))
    assert {name: getattr(job, name) for name in settings} == settings


def test_predefined_query_prints_results(run, capsys):
    run("query top_ads_per_province --archive @")
    assert "|2024-01-01|   North|      1|    7|          4|" in capsys.readouterr().out


def test_missing_required_option_is_reported(run):
    with pytest.raises(SystemExit, match="--models"):
        run("stream fraud-filter --source @ --tables @/tables --checkpoint @/restart")


def test_inapplicable_option_is_rejected(run):
    with pytest.raises(SystemExit, match="result tables"):
        run(
            "stream sessions --source @ --tables @/tables --checkpoint @/restart --preview"
        )


@pytest.mark.parametrize("name", LIVE_JOBS)
def test_every_streaming_job_accepts_raw_records(name, spark, empty_archive, tmp_path):
    command = (
        f"stream {name} --format records --source {tmp_path} --tables {tmp_path} --checkpoint x"
        f" --models {tmp_path} --group g --commits {empty_archive}/offset_commits.parquet"
    )
    context = Run(spark, build_parser().parse_args(command.split()))
    assert context.source().schema == schemas.RECORD_SCHEMA
    assert LIVE_JOBS[name](context).prepare(context.source().stream(spark)).isStreaming


def test_queries_accept_parameters(spark, tmp_path):
    dst_end_ms = 1_730_613_600_000
    log_rows = [logged(dst_end_ms + minutes * 60_000) for minutes in (-30, 30)]
    archive = write_archive(tmp_path, click_log=log_rows)
    trend_df = reports.local_time_trend(spark, archive, "America/New_York")
    assert to_multiset(trend_df) == to_multiset([("2024-11-03", "01", "30", "7", 2)])
    statement = "SELECT sum(click_count) FROM province_totals"
    assert to_multiset(
        reports.query_counts_sql(spark, archive, statement)
    ) == to_multiset([(2,)])
