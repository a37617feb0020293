"""Tests for the ban rules when a limited number of duplicate clicks is allowed."""

import pytest

from clicktide.operators.validity import (
    find_heavy_clickers,
    find_rolling_heavy_clickers,
    get_valid_clicks,
)
from tests.support import T0, to_multiset, make_clicks_df, logged


@pytest.fixture
def valid(spark):
    """Return five valid clicks: one unique click and two duplicate pairs.

    The group of three duplicates exceeds ``max_repeats`` and is dropped entirely.
    """
    counts_by_timestamp = {T0: 1, T0 + 1: 2, T0 + 2: 3, T0 + 3: 2}
    rows = [
        logged(click_ms)
        for click_ms, count in counts_by_timestamp.items()
        for _ in range(count)
    ]
    return get_valid_clicks(make_clicks_df(spark, rows), max_repeats=2)


@pytest.mark.parametrize(("threshold", "passed_ms"), [(2, T0 + 1), (3, T0 + 3)])
def test_allowed_duplicates_count_towards_daily_limit(valid, threshold, passed_ms):
    assert to_multiset(find_heavy_clickers(valid, threshold)) == to_multiset(
        [("2024-01-01", "u", "7", 5, passed_ms)]
    )


def test_allowed_duplicates_enter_and_leave_rolling_window_together(valid):
    actual_df = find_rolling_heavy_clickers(valid, threshold=3, span_ms=3)
    assert to_multiset(actual_df) == to_multiset([("u", "7", 4, T0 + 3, True)])
