"""Tests that the related-ads search prunes candidate pairs that cannot reach the top N."""

from clicktide.operators import ordered, related_ads
from tests.test_network import check_audience_overlap


def test_pairs_far_below_top_n_threshold_are_pruned_before_sorting(spark, monkeypatch):
    row_counts = []

    def top_n_spy(df, *args):
        row_counts.append(df.count())
        return ordered.top_n(df, *args)

    monkeypatch.setattr(related_ads, "top_n", top_n_spy)
    ads_by_user = {f"fan{n}": set(range(n % 10 * 6, n % 10 * 6 + 6)) for n in range(50)}
    ads_by_user |= {"browser": set(range(60)), "roamer": set(range(30, 100))}
    check_audience_overlap(spark, ads_by_user, roamer_ads=64)
    assert max(row_counts) < 60 * 59 / 4
