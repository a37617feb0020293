"""Tests that jobs avoid redundant input scans without changing how edge-case rows are handled."""

import pytest
from pyspark.sql import functions as F

from clicktide import schemas
from clicktide.functions.time import DAY_MS
from clicktide.jobs.backfill import INCOMPLETE_ROWS, UNCOVERED_CLICKS, backfill
from clicktide.sinks.catalog import (
    AD_COUNTS,
    BLACKLIST,
    QUARANTINE,
    USER_CLICKS,
    to_blacklist_rows,
)
from clicktide.sources.feed import ParquetSource
from tests.support import T0, to_multiset, make_df, land, logged, record, make_users_df

DAY_1, DAY_2 = "2024-01-01", "2024-01-02"


class RowReadCounter:
    """Counts the rows read from a DataFrame across all Spark jobs that scan it."""

    def __init__(self, spark):
        self.rows = spark.sparkContext.accumulator(0)

    def on(self, df):
        accumulator = self.rows

        def count_row():
            accumulator.add(1)
            return True

        return df.filter(F.udf(count_row, "boolean").asNondeterministic()())


@pytest.fixture
def meter(spark, monkeypatch) -> RowReadCounter:
    """Return a row counter attached to every Parquet stream."""
    counter = RowReadCounter(spark)
    original_stream = ParquetSource.stream
    monkeypatch.setattr(
        ParquetSource, "stream", lambda *args: counter.on(original_stream(*args))
    )
    return counter


def run_job_to_completion(job, store, base_dir, records, whole_batches=True):
    land(base_dir / "inbox", records)
    source = ParquetSource(str(base_dir / "inbox"), whole_batches=whole_batches)
    job.catch_up(source, store, base_dir / "restart", remember=False)
    job.finish(source, store)


def counts(store, table, *keys):
    return to_multiset(store.read(table).select(*keys, "click_count"))


def test_backfill_determines_days_without_extra_scan(spark, store, meter):
    log_df = make_df(
        spark, schemas.LOGGED_CLICK_SCHEMA, [logged(T0 + n) for n in range(3)]
    )
    backfill(meter.on(log_df), store)
    assert store.snapshot().days(AD_COUNTS) == {DAY_1}
    assert meter.rows.value == 4 * 3


@pytest.mark.parametrize(
    ("rows", "rebuilt"),
    [
        ([], False),
        ([logged(T0, user="listed")], True),
        ([logged(T0), logged(T0), logged(None, arrived=T0)], True),
        ([logged(T0, user=None), logged(T0, user=None), logged(T0 + DAY_MS)], True),
        ([logged(None, arrived=T0), logged(T0 + DAY_MS)], False),
    ],
)
def test_excluded_rows_still_trigger_day_partition_rebuild(spark, store, rows, rebuilt):
    existing_df = USER_CLICKS.row(spark, click_day=DAY_1, user_id="old", click_count=9)
    store.seed(
        {
            USER_CLICKS: existing_df,
            BLACKLIST: to_blacklist_rows(make_users_df(spark, "listed")),
        }
    )
    backfill(make_df(spark, schemas.LOGGED_CLICK_SCHEMA, rows), store)
    assert store.read(USER_CLICKS, [DAY_1]).isEmpty() == rebuilt
    assert store.read(INCOMPLETE_ROWS).count() == sum(None in row for row in rows)


def test_clicks_outside_backfilled_days_do_not_trigger_bans(spark, store):
    store.seed({USER_CLICKS: USER_CLICKS.row(spark, click_day=DAY_1, click_count=9)})
    late_clicks = [logged(T0 + n, arrived=T0 + DAY_MS) for n in range(2)]
    backfill(
        make_df(
            spark, schemas.LOGGED_CLICK_SCHEMA, [*late_clicks, logged(T0 + DAY_MS)]
        ),
        store,
        threshold=1,
    )
    assert counts(store, USER_CLICKS, "click_day") == to_multiset(
        [(DAY_1, 9), (DAY_2, 1)]
    )
    assert store.read(UNCOVERED_CLICKS).count() == 2
    assert store.read(BLACKLIST).isEmpty()
