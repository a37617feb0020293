"""Tests that approximate results stay within their error bounds of the exact values."""

import pytest
from pyspark.sql import functions as F

from clicktide.functions.time import DAY_MS
from clicktide.jobs.reach import AD_USER_SKETCHES, update_user_sketches
from clicktide.operators.estimates import find_frequent_values, estimate_reach_between
from clicktide.plans import estimates, with_archive_definitions
from tests.support import T0, to_multiset, run_duckdb


@pytest.fixture(params=["sample_archive", "awkward_archive"])
def archive(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_key(rows) -> dict:
    return {tuple(row[:-1]): row[-1] for row in rows}


def query_exact_values(archive: str, sql: str) -> dict:
    return index_by_key(run_duckdb(archive, with_archive_definitions(sql)).fetchall())


def assert_close(estimated: dict, exact: dict) -> None:
    assert estimated.keys() == exact.keys()
    errors = [(abs(estimated[key] - count), count) for key, count in exact.items()]
    assert all(error <= max(0.2 * count, 5) for error, count in errors)
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.95 * len(
        errors
    )


def test_daily_and_weekly_reach(spark, archive):
    reach_df = estimates.approx_ad_reach(spark, archive)
    for column, days in [("daily_users", 1), ("week_users", 7)]:
        sql = f"""
            SELECT ad_id, (click_day::DATE + age::INTEGER)::VARCHAR, count(DISTINCT user_id)
            FROM (SELECT *, unnest(range({days})) AS age FROM logged)
            GROUP BY ALL HAVING min(age) = 0"""
        estimated = index_by_key(
            reach_df.select("ad_id", "click_day", column).collect()
        )
        assert_close(estimated, query_exact_values(archive, sql))


def test_users_per_sliding_window(spark, archive):
    sql = """
        SELECT province, (floor(click_ms / 300000)::BIGINT + step) * 300000, count(DISTINCT user_id)
        FROM (SELECT *, unnest(range(1, 7)) AS step FROM logged) GROUP BY ALL"""
    estimated = index_by_key(estimates.approx_sliding_users(spark, archive).collect())
    assert_close(estimated, query_exact_values(archive, sql))


def test_accounts_per_subnet(spark, archive):
    sql = """
        SELECT click_day,
               if(len(parts) = 4 AND list_has_all(range(256)::VARCHAR[], parts),
                  array_to_string(parts[1:3], '.') || '.0/24', 'other'),
               count(DISTINCT user_id)
        FROM (SELECT *, string_split(ip, '.') AS parts FROM logged) GROUP BY ALL"""
    estimated = index_by_key(
        estimates.approx_accounts_per_subnet(spark, archive).collect()
    )
    assert_close(estimated, query_exact_values(archive, sql))


def test_frequent_sources(spark, archive):
    exact = query_exact_values(
        archive,
        "SELECT name, value, count(*) FROM (UNPIVOT logged ON user_id, ip, ad_id) GROUP BY ALL",
    )
    row_count = sum(exact.values()) / 3
    actual = index_by_key(estimates.approx_frequent_sources(spark, archive).collect())
    assert {
        key for key, count in exact.items() if count > 0.002 * row_count
    } <= actual.keys()
    assert all(
        count == exact[key] >= 0.001 * row_count for key, count in actual.items()
    )


def test_finds_frequent_value_followed_by_many_rare_values(spark):
    ip_col = F.when(F.col("id") < 201, "early").otherwise(F.col("id").cast("string"))
    clicks_df = spark.range(20_000, numPartitions=3).select(ip_col.alias("ip"))
    assert to_multiset(find_frequent_values(clicks_df, ["ip"], 0.01)) == to_multiset(
        [("ip", "early", 201)]
    )


def test_globally_frequent_value_is_retained_through_both_merge_stages(
    spark, monkeypatch
):
    monkeypatch.setattr("clicktide.operators.estimates._FAN_IN", 2)
    ip_col = F.expr(
        """CASE WHEN id % 90 = 0 THEN 'everywhere' WHEN id % 10 = 1 THEN NULL
                WHEN id % 2 = 0 THEN concat(id DIV 12000, '/', id % 50) ELSE string(id) END"""
    )
    clicks_df = spark.range(36_000, numPartitions=6).select(
        ip_col.alias("ip"), F.lit("").alias("city")
    )
    frequent_df = find_frequent_values(clicks_df, ["ip", "city"], 0.01)
    assert to_multiset(frequent_df) == to_multiset(
        [("ip", "everywhere", 400), ("city", "", 36_000)]
    )
    assert find_frequent_values(clicks_df.filter("ip = 'none'"), ["ip"], 0.01).isEmpty()


def test_delay_quantiles(spark, archive):
    exact = query_exact_values(
        archive, "SELECT province, list(arrived_ms - click_ms) FROM logged GROUP BY ALL"
    )
    quantiles = estimates.approx_delay_quantiles(spark, archive).collect()
    assert to_multiset(row[:2] for row in quantiles) == to_multiset(
        (*k, p) for k in exact for p in (50, 90, 95, 99)
    )
    for province, percentile, count, estimate in quantiles:
        delays = exact[(province,)]
        assert count == len(delays) and estimate in delays
        assert (
            100 * sum(delay < estimate for delay in delays)
            <= (percentile + 0.5) * count
        )
        assert (
            100 * sum(delay <= estimate for delay in delays)
            >= (percentile - 0.5) * count
        )


def test_sketches_have_bounded_size_and_count_distinct_users(spark, store):
    for day, first_user_id in [(0, 0), (1, 100_000), (1, 100_000), (2, 900_000)]:
        clicks_df = spark.range(first_user_id, first_user_id + 200_000).select(
            F.lit(T0 + day * DAY_MS).alias("click_ms"),
            F.lit("7").alias("ad_id"),
            F.col("id").cast("string").alias("user_id"),
        )
        update_user_sketches(clicks_df, store)
    sketches_df = store.read(AD_USER_SKETCHES)
    assert sketches_df.agg(F.max(F.length("users"))).first()[0] < 17_000
    reach = (
        estimate_reach_between(sketches_df, "2024-01-01", "2024-01-02")
        .first()
        .approx_users
    )
    assert reach == pytest.approx(300_000, rel=0.03)
