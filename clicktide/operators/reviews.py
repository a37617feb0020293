"""Analyst fraud verdicts on users. Open reviews are ignored and the latest verdict applies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.time import BATCH_MS, floor_to
from clicktide.operators.joins import lookup_join


def _latest_by_review_time(col_name: str) -> Column:
    return F.max_by(col_name, F.struct("reviewed_at", "review_id")).alias(col_name)


def _filter_closed_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.filter(F.col("is_fraud").isNotNull())


def get_user_labels(reviews: DataFrame) -> DataFrame:
    """Return ``is_fraud`` and ``review_id`` from each user's latest closed review."""
    return (
        _filter_closed_reviews(reviews)
        .groupBy("user_id")
        .agg(_latest_by_review_time("is_fraud"), _latest_by_review_time("review_id"))
    )


def get_first_fraud_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each user with a fraud verdict, and the ``listed_batch_ms`` of the earliest one."""
    first_fraud_batch = floor_to(F.unix_millis(F.min("reviewed_at")), BATCH_MS).alias(
        "listed_batch_ms"
    )
    return reviews.filter("is_fraud").groupBy("user_id").agg(first_fraud_batch)


def with_verdict_as_of_batch(df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``is_fraud``: the user's latest verdict from before the row's ``batch_ms``, or null.

    This as-of join unions verdicts and batches into one timeline per user and forward-fills the
    verdicts. Both are first aggregated to one row per 5-second interval, so the window partition
    size is bounded regardless of traffic.
    """
    join_keys = ["user_id", "batch_ms"]
    effective_batch = floor_to(F.unix_millis("reviewed_at"), BATCH_MS) + BATCH_MS
    verdicts = (
        _filter_closed_reviews(reviews)
        .groupBy("user_id", effective_batch.alias("batch_ms"))
        .agg(_latest_by_review_time("is_fraud"))
    )
    timeline = (
        df.select(*join_keys, F.lit(True).alias("is_asked"))
        .unionByName(verdicts, allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(F.max("is_fraud").alias("is_fraud"), F.max("is_asked").alias("is_asked"))
    )
    user_window = Window.partitionBy("user_id").orderBy("batch_ms")
    effective_verdicts = (
        timeline.withColumn(
            "is_fraud", F.last("is_fraud", ignorenulls=True).over(user_window)
        )
        .filter(F.col("is_asked") & F.col("is_fraud").isNotNull())
        .drop("is_asked")
    )
    return lookup_join(df, effective_verdicts, join_keys, "left")
