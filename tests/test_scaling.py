"""Tests for the operators that mitigate data skew and the physical plans they produce."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clicktide.jobs.backfill import backfill
from clicktide.operators.blacklist import drop_listed
from clicktide.operators.joins import (
    STREAM_SALT_BUCKETS,
    lookup_join,
    stream_lookup_join,
)
from clicktide.operators.ordered import with_previous_row, with_running_total
from clicktide.plans import fraud, reports
from clicktide.scratch import ScratchSpace, get_checkpoint_dir
from clicktide.session import overridden
from clicktide.sources.archive import Archive
from tests.support import to_multiset, get_executed_plan, make_df, make_users_df

# Make Spark treat a few kilobytes of data as too large to broadcast or to join in one task.
LARGE_SCALE_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture
def hot_clicks(spark):
    """Return skewed clicks where one user accounts for a third of the rows."""
    user_id = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    return spark.range(30_000, numPartitions=4).select(
        user_id.alias("user_id"), F.md5(F.col("id").cast("string")).alias("ad_id")
    )


@pytest.fixture
def series(spark):
    rng = random.Random(11)
    rows = [
        (key, ts, rng.randint(-3, 3))
        for key in "abc"
        for ts in rng.sample(range(-99, 99), 40)
    ]
    return make_df(
        spark, "key string, at bigint, amount bigint", [*rows, ("alone", 0, 1)]
    )


def test_lookup_join_with_aggregate_splits_skewed_partition(spark, hot_clicks):
    with overridden(spark, LARGE_SCALE_SETTINGS):
        joined_df = lookup_join(
            hot_clicks, hot_clicks.groupBy("user_id").count(), ["user_id"]
        )
        aggregated_df = joined_df.groupBy("user_id").agg(F.max("ad_id"), F.max("count"))
        assert "skew=true" in get_executed_plan(aggregated_df)


def test_large_lookup_join_sorts_by_key_hash_first(spark, hot_clicks):
    with overridden(spark, LARGE_SCALE_SETTINGS):
        plan = get_executed_plan(
            lookup_join(hot_clicks, make_users_df(spark, "1"), ["user_id"])
        )
    assert plan.count("Sort [xxhash64(") == 2


@pytest.mark.parametrize("kind", ["int", "bigint"])
def test_lookup_join_matches_null_keys_and_mixed_integer_types(spark, kind):
    lookup_df = make_df(spark, "key bigint, name string", [(1, "one"), (None, "none")])
    facts_df = make_df(spark, "key bigint", [(1,), (2,), (None,)]).select(
        F.col("key").cast(kind)
    )
    with overridden(spark, LARGE_SCALE_SETTINGS):
        actual = to_multiset(lookup_join(facts_df, lookup_df, ["key"], "left"))
    assert actual == to_multiset([(1, "one"), (2, None), (None, "none")])


def test_large_blacklist_uses_skew_join_instead_of_broadcast(spark, hot_clicks):
    with overridden(spark, LARGE_SCALE_SETTINGS):
        plan = get_executed_plan(drop_listed(hot_clicks, make_users_df(spark, "1")))
    assert "skew=true" in plan and "Broadcast" not in plan


def test_stream_lookup_join_salts_keys_when_too_large_to_broadcast(spark, hot_clicks):
    with overridden(
        spark, {**LARGE_SCALE_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    ):
        blacklist_df = make_users_df(spark, "1", "2")
        filtered_df = stream_lookup_join(
            hot_clicks, blacklist_df, ["user_id"], "left_anti", ["ad_id"], 0
        )
        hot_key_counts_df = filtered_df.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.col("user_id") == "hot")
        )
        assert "Broadcast" not in get_executed_plan(filtered_df)
        assert filtered_df.count() == 30_000 - 2
        assert (
            max(row[1] for row in hot_key_counts_df.collect())
            < 8 * 10_000 / STREAM_SALT_BUCKETS
        )


@pytest.mark.parametrize("block_width", [1, 10, 1000])
def test_blockwise_windows_match_native_window_functions(series, block_width):
    window_spec = Window.partitionBy("key").orderBy("at")
    lagged_df = series.withColumn(
        "previous", F.lag(F.struct("at", "amount")).over(window_spec)
    )
    for predicate in (F.lit(True), F.col("amount") > F.col("previous.amount")):
        actual_df = with_previous_row(
            series, ["key"], "at", block_width, predicate, ["amount"]
        )
        assert to_multiset(actual_df) == to_multiset(lagged_df.filter(predicate))
    running_total_df = with_running_total(
        series, ["key"], "at", "amount", block_width, "total"
    )
    assert to_multiset(running_total_df) == to_multiset(
        series.withColumn("total", F.sum("amount").over(window_spec))
    )


@pytest.mark.parametrize("query", [reports.top_ads_per_province, fraud.heavy_clickers])
def test_rankings_apply_group_limit_before_shuffle(spark, awkward_archive, query):
    plan_lines = get_executed_plan(query(spark, awkward_archive)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward_archive):
    assert "PushedFilters: [IsNotNull(clicked_at)" in get_executed_plan(
        reports.ad_geo_counts(spark, awkward_archive)
    )
    assert "user_id" not in get_executed_plan(
        reports.location_check(spark, awkward_archive)
    )


def test_time_range_filters_are_pushed_down(spark, awkward_archive, store, monkeypatch):
    plans, original_save = [], ScratchSpace.save

    def capture_plan_and_save(self, df):
        plans.append(get_executed_plan(df))
        return original_save(self, df)

    monkeypatch.setattr(ScratchSpace, "save", capture_plan_and_save)
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
        plans.append(
            get_executed_plan(reports.trend_chart_series(spark, awkward_archive))
        )
        backfill(
            Archive(spark, awkward_archive).table("click_log"),
            store,
            days=["2024-01-02"],
        )
    scans = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "click_log.parquet" in line
    ]
    assert len(scans) == 3 and not any("InMemoryRelation" in plan for plan in plans)
    assert all(
        "GreaterThanOrEqual(clicked_at" in line.split("PushedFilters")[1]
        for line in scans
    )


def test_scratch_tables_use_checkpoint_dir_and_can_be_deleted(spark, tmp_path):
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))

    scratch = ScratchSpace(spark, "test")
    old_df, (new_df, row_count) = scratch.save(spark.range(1)), scratch.save_counted(
        spark.range(5)
    )
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in new_df.inputFiles()
    )
    scratch.keep_only(new_df)
    assert new_df.count() == row_count == 5
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        old_df.collect()
