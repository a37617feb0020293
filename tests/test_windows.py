"""Tests for sliding window counts against a brute-force reference, and for as-of chart series."""

import random
from collections import Counter

import pytest

from clicktide.functions.time import HOUR_MS, MINUTE_MS
from clicktide.operators import sliding
from clicktide.operators.sliding import sliding_counts
from clicktide.operators.trend import build_chart_series
from clicktide.streaming.windows import WINDOW_COUNTS, SlidingCounts
from tests.support import T0, to_multiset, make_clicks_df, logged
from tests.test_live_state import make_job_runner

LENGTH_MS, SLIDE_MS = 30, 10
LOCATION_KEY = ["province", "city"]


@pytest.fixture
def clicks() -> list[dict]:
    """Return out-of-order clicks around midnight, with the same city names in both provinces."""
    rng = random.Random(4)
    return [
        {
            "ms": T0 + rng.randint(-150, 150),
            "province": rng.choice("NS"),
            "city": rng.choice("ab"),
        }
        for _ in range(80)
    ]


def reference_window_changes(clicks: list[dict], keys: list[str]) -> list[tuple]:
    changes, previous_counts = [], Counter()
    for end_ms in range(T0 - 200, T0 + 300, SLIDE_MS):
        window_clicks = (
            click for click in clicks if end_ms - LENGTH_MS <= click["ms"] < end_ms
        )
        counts = Counter(tuple(click[key] for key in keys) for click in window_clicks)
        changes += [
            (*key, end_ms, counts[key])
            for key in counts | previous_counts
            if counts[key] != previous_counts[key]
        ]
        previous_counts = counts
    return changes


@pytest.mark.parametrize("keys", [LOCATION_KEY, []])
def test_sliding_counts_match_reference_with_and_without_grouping_keys(
    spark, clicks, keys
):
    clicks_df = make_clicks_df(spark, [logged(**click) for click in clicks])
    assert to_multiset(
        sliding_counts(clicks_df, keys, LENGTH_MS, SLIDE_MS)
    ) == to_multiset(reference_window_changes(clicks, keys))


def test_streaming_counts_by_location_include_late_clicks_and_use_separate_tables(
    store, tmp_path, clicks
):
    run_batch = make_job_runner(
        SlidingCounts(LENGTH_MS, SLIDE_MS, LOCATION_KEY), store, tmp_path
    )
    run_batch(*(logged(**click) for click in clicks[:50]))
    assert to_multiset(
        run_batch(*(logged(**click) for click in clicks[50:]))
    ) == to_multiset(reference_window_changes(clicks, LOCATION_KEY))
    assert not store.snapshot().has(WINDOW_COUNTS)


def test_chart_series_ends_at_as_of_minute(spark):
    timestamps = [T0 - 1, T0, T0 + 3 * MINUTE_MS - 1, T0 + 3 * MINUTE_MS, T0 + HOUR_MS]
    clicks_df = make_clicks_df(spark, map(logged, timestamps))
    series_df = build_chart_series(
        clicks_df, 3 * MINUTE_MS, as_of_ms=T0 + 2 * MINUTE_MS + 5
    )
    assert to_multiset(series_df) == to_multiset(
        [("7", T0, 1, 1), ("7", T0 + MINUTE_MS, 0, 1), ("7", T0 + 2 * MINUTE_MS, 1, 2)]
    )


def test_partition_size_stays_bounded_as_pane_count_grows(spark, monkeypatch):
    monkeypatch.setattr(sliding, "PANES_PER_TASK", 200, raising=False)
    ad_count = 200 * (spark.sparkContext.defaultParallelism + 8)
    clicks_df = spark.range(ad_count).selectExpr(
        "CAST(id AS string) AS ad_id", f"{T0} AS click_ms"
    )
    rows_per_partition = to_multiset(
        sliding_counts(clicks_df).selectExpr("spark_partition_id()")
    )
    assert rows_per_partition.total() == 2 * ad_count
    assert max(rows_per_partition.values()) < 3 * 200
