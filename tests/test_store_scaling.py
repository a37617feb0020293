"""Tests that logs and stored tables are read in bounded-size tasks at any compression ratio."""

from pyspark.sql import functions as F

from clicktide.jobs.backfill import backfill
from clicktide.session import overridden
from clicktide.sinks.catalog import AD_COUNTS, AD_TREND
from tests.support import T0


def test_highly_compressed_day_partition_is_read_in_multiple_tasks(spark, store):
    trend_df = spark.range(1_200_000).selectExpr(
        "'2025-01-02' AS click_day",
        "'10' AS click_hour",
        "10 + id % 50 AS click_minute",
        "id DIV 50 AS ad_id",
        "1 AS click_count",
    )
    store.seed({AD_TREND: trend_df})
    two_files_per_task_conf = {"spark.sql.files.maxPartitionBytes": "8m"}
    with overridden(spark, two_files_per_task_conf):
        rows_per_task = (
            store.read(AD_TREND).groupBy(F.spark_partition_id()).count().collect()
        )
    assert sum(row_count for _, row_count in rows_per_task) == 1_200_000
    assert max(row_count for _, row_count in rows_per_task) <= 250_000


def test_backfill_reads_log_in_small_tasks(spark, store, tmp_path):
    timestamp_col = F.timestamp_millis(F.col("id") + T0)
    string_cols = (
        F.lit("1").alias(name) for name in ("ip", "user_id", "ad_id", "province")
    )
    clicks_df = spark.range(24, numPartitions=24).select(
        timestamp_col.alias("clicked_at"),
        *string_cols,
        timestamp_col.alias("arrived_at"),
    )
    clicks_df.write.parquet(str(tmp_path / "log"))
    input_partition_id = F.spark_partition_id().cast("string")
    log_df = spark.read.parquet(str(tmp_path / "log")).withColumn(
        "city", input_partition_id
    )
    with overridden(spark, {"spark.sql.files.minPartitionNum": "1"}):
        backfill(log_df, store)
    files_per_task = [row.click_count for row in store.read(AD_COUNTS).collect()]
    assert sum(files_per_task) == 24
    assert max(files_per_task) <= 8
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None
