"""Test distinct user and ad counts at every level of the geographic rollup."""

from clicktide.functions.time import DAY_MS
from clicktide.operators.audience import geo_rollup
from clicktide.schemas import LOGGED_CLICK_SCHEMA
from tests.support import T0, to_multiset, get_executed_plan, make_df, logged


def test_rollup_counts_distinct_values_per_level_without_expand(spark):
    rows = [
        logged(T0, "u", city="Alba"),
        logged(T0, "u", city=None),
        logged(T0, None, ad="8", province=None, city=None),
        logged(T0 + DAY_MS, "u", ad=None),
    ]
    report_df = geo_rollup(make_df(spark, LOGGED_CLICK_SCHEMA, rows))
    assert to_multiset(report_df) == to_multiset(
        [
            ("all", None, None, None, 4, 1, 2),
            ("day", "2024-01-01", None, None, 3, 1, 2),
            ("day", "2024-01-02", None, None, 1, 1, 0),
            ("province", "2024-01-01", "North", None, 2, 1, 1),
            ("province", "2024-01-01", None, None, 1, 0, 1),
            ("province", "2024-01-02", "North", None, 1, 1, 0),
            ("city", "2024-01-01", "North", "Alba", 1, 1, 1),
            ("city", "2024-01-01", "North", None, 1, 1, 1),
            ("city", "2024-01-01", None, None, 1, 0, 1),
            ("city", "2024-01-02", "North", "Alba", 1, 1, 0),
        ]
    )
    assert "Expand" not in get_executed_plan(report_df)
