"""Tests that evaluate models on held-out data."""

from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktide.functions.time import BATCH_MS, DAY_MS, HOUR_MS
from clicktide.models import forecast, fraud
from clicktide.models.profiles import (
    FEATURES,
    aggregate_evidence,
    profile_deltas,
    build_profiles,
    profiles_by_batch,
)
from clicktide.models.segments import SEGMENT_FEATURES
from clicktide.operators.clicks import batch_start
from clicktide.plans import learning, with_archive_definitions
from clicktide.session import overridden
from clicktide.sources.archive import Archive
from clicktide.sources.feed import ParquetSource
from clicktide.streaming import replay
from clicktide.streaming.scoring import BLOCKED_CLICKS, PASSED_CLICKS, FraudFilter
from tests.support import (
    T0,
    auc,
    to_multiset,
    make_clicks_df,
    run_duckdb,
    land,
    logged,
    make_payload,
    record,
)


@pytest.fixture(scope="module")
def labels(sample_archive):
    sql = """
        SELECT DISTINCT ON (user_id) user_id, is_fraud AS label, review_id % 5 = 0 AS is_held_out
        FROM fraud_reviews WHERE is_fraud IS NOT NULL ORDER BY reviewed_at DESC, review_id DESC"""
    return run_duckdb(sample_archive, sql).df()


@pytest.fixture(scope="module")
def labelled_users(spark, sample_archive):
    archive = Archive(spark, sample_archive)
    return fraud.with_split(
        build_profiles(aggregate_evidence(archive.clicks())), archive.reviews()
    ).cache()


def test_fraud_scores_separate_held_out_users(spark, sample_archive, labels):
    scores_pdf = learning.fraud_user_model(spark, sample_archive).toPandas()
    all_users_pdf = run_duckdb(
        sample_archive, with_archive_definitions("SELECT DISTINCT user_id FROM logged")
    ).df()
    assert sorted(scores_pdf.user_id) == sorted(all_users_pdf.user_id)
    assert scores_pdf.fraud_score.between(0, 1).all()

    labelled_pdf = scores_pdf.merge(labels)
    assert (
        labelled_pdf.data_split == np.where(labelled_pdf.is_held_out, "test", "train")
    ).all()
    assert (scores_pdf.data_split == "unlabelled").sum() == len(scores_pdf) - len(
        labelled_pdf
    )
    held_out_pdf = labelled_pdf[labelled_pdf.is_held_out]
    assert auc(held_out_pdf.fraud_score, held_out_pdf.label) >= 0.9


def test_held_out_labels_do_not_leak_into_training(labelled_users):
    flipped_label = F.col("is_fraud") != (F.col("data_split") == "test")
    model = fraud.train(labelled_users)
    flipped_model = fraud.train(labelled_users.withColumn("is_fraud", flipped_label))
    assert flipped_model.weights == pytest.approx(model.weights)
    assert flipped_model.test_auc == pytest.approx(1 - model.test_auc)


def test_challenger_is_promoted_only_if_it_outperforms_champion(
    spark, labelled_users, tmp_path
):
    registry = fraud.ModelRegistry(spark, tmp_path)
    first_trial = fraud.train_and_promote(labelled_users, registry)
    assert first_trial.is_promoted and first_trial.champion_auc == 0.5

    flipped_label = F.col("is_fraud") != (F.col("data_split") == "train")
    second_trial = fraud.train_and_promote(
        labelled_users.withColumn("is_fraud", flipped_label), registry
    )
    assert (second_trial.is_promoted, second_trial.model_version) == (False, 1)
    assert (
        fraud.ModelRegistry(spark, tmp_path).current().test_auc
        == first_trial.challenger_auc
    )


def test_retraining_runs_on_schedule_and_promotes_models(
    spark, sample_archive, monkeypatch
):
    def collect_trials() -> list:
        return (
            learning.fraud_model_refresh(spark, sample_archive)
            .sort("as_of_ms")
            .collect()
        )

    trials = collect_trials()
    sql = f"SELECT max(arrived_ms) FROM fed GROUP BY arrived_ms // {8 * HOUR_MS}"
    schedule = run_duckdb(sample_archive, with_archive_definitions(sql)).fetchall()
    assert to_multiset([trial.as_of_ms] for trial in trials) == to_multiset(schedule)
    for previous, current in pairwise(trials):
        assert previous.train_users < current.train_users
        assert current.scoring_version == previous.model_version
        assert current.model_version == previous.model_version + current.is_promoted
    assert any(trial.is_promoted and trial.champion_auc > 0.5 for trial in trials[:-1])
    assert all(trial.champion_auc != 0.5 for trial in trials)
    assert trials[-1].champion_auc > 0.8

    monkeypatch.setattr(replay, "micro_batch_bytes", lambda spark: 10_000)
    with overridden(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_trials() == trials


def test_trained_model_is_replaced_mid_stream(spark, sample_archive, tmp_path):
    # Synthetic inverted labels that predate the feed train the first model; real ones supersede them.
    reviews_df = Archive(spark, sample_archive).reviews()
    overrides = {
        "is_fraud": ~F.col("is_fraud"),
        "reviewed_at": F.timestamp_millis(F.lit(T0)),
    }
    mislabelled_df = (
        reviews_df.orderBy("reviewed_at", "review_id").limit(100).withColumns(overrides)
    )
    reviews_df.union(mislabelled_df).write.parquet(f"{tmp_path}/fraud_reviews.parquet")
    for name in ("click_feed.parquet", "click_log.parquet"):
        (tmp_path / name).symlink_to(f"{sample_archive}/{name}")
    trials_df = learning.fraud_model_refresh(spark, str(tmp_path), hours=24)
    first_trial, second_trial = trials_df.sort("as_of_ms").collect()
    assert first_trial.champion_auc < 0.5 and first_trial.is_promoted
    assert (first_trial.scoring_version, second_trial.scoring_version) == (1, 2)


def test_streaming_profiles_match_point_in_time_batch_profiles(spark):
    rows = [
        logged(
            T0 + n % 2 * DAY_MS,
            f"u{n % 2}",
            str(n % 3),
            str(n % 7),
            arrived=T0 + n * 700,
        )
        for n in range(28)
    ]
    clicks_df = make_clicks_df(spark, rows)
    is_historical = F.col("arrived_ms") < T0 + BATCH_MS
    new_df = aggregate_evidence(clicks_df.where(~is_historical), batch_start())
    history_df = aggregate_evidence(clicks_df.where(is_historical))
    by_batch_df = profiles_by_batch(
        profile_deltas(new_df, history_df), build_profiles(history_df)
    )
    streaming_rows = by_batch_df.select("batch_ms", "user_id", *FEATURES).collect()
    for start in range(T0 + BATCH_MS, T0 + 4 * BATCH_MS, BATCH_MS):
        expected_df = build_profiles(
            aggregate_evidence(clicks_df.where(F.col("arrived_ms") < start + BATCH_MS))
        )
        assert to_multiset(
            row[1:] for row in streaming_rows if row.batch_ms == start
        ) == to_multiset(expected_df)


def test_fraud_filter_scores_each_record_once_and_loads_new_model(
    spark, store, tmp_path
):
    registry = fraud.ModelRegistry(spark, tmp_path / "models")
    third_click_model = fraud.FraudModel({"peak_clicks": 1.0}, intercept=-1.2)
    source = ParquetSource(str(tmp_path / "inbox"), whole_batches=True)
    phases = [
        (third_click_model, range(4)),
        (replace(third_click_model, intercept=-9), [4]),
    ]
    for model, offsets in phases:
        registry.publish(model)
        land(
            tmp_path / "inbox",
            [record(n, T0 + n * BATCH_MS, make_payload(T0)) for n in offsets],
        )
        FraudFilter(registry).catch_up(source, store, tmp_path / "checkpoint")
    assert to_multiset(
        store.read(PASSED_CLICKS).select("record_offset")
    ) == to_multiset([(0,), (1,), (4,)])
    assert to_multiset(
        store.read(BLOCKED_CLICKS).select("record_offset")
    ) == to_multiset([(2,), (3,)])


def test_fraud_filter_separates_held_out_users(spark, sample_archive, labels):
    scores_df = learning.fraud_model_stream_filter(spark, sample_archive)
    sql = with_archive_definitions(
        "SELECT topic, partition_id, record_offset, user_id FROM fed"
    )
    expected = run_duckdb(sample_archive, sql)
    assert to_multiset(scores_df.select(expected.columns)) == to_multiset(
        expected.fetchall()
    )

    scores_pdf = scores_df.toPandas()
    assert (scores_pdf.is_blocked == (scores_pdf.fraud_score > 0.5)).all()
    max_scores_pdf = scores_pdf.groupby("user_id", as_index=False).fraud_score.max()
    held_out_pdf = max_scores_pdf.merge(labels[labels.is_held_out])
    assert auc(held_out_pdf.fraud_score, held_out_pdf.label) >= 0.85


def test_anomaly_scores_detect_fraud_without_labels(spark, sample_archive, labels):
    scores_pdf = learning.user_anomaly_scores(spark, sample_archive).toPandas()
    labelled_pdf = scores_pdf.merge(labels)
    assert np.isfinite(scores_pdf.anomaly_score).all()
    assert (labelled_pdf.is_fraud == labelled_pdf.label).all() and len(
        labelled_pdf
    ) == scores_pdf.is_fraud.count()
    assert auc(labelled_pdf.anomaly_score, labelled_pdf.label) >= 0.9


def test_segments_form_compact_converged_clusters(spark, sample_archive):
    segments_df = learning.user_segments(spark, sample_archive)
    sql = """
        SELECT user_id, count(*), count(DISTINCT ad_id), count(DISTINCT ip),
               count(DISTINCT click_day)
        FROM logged GROUP BY user_id"""
    expected_counts = run_duckdb(
        sample_archive, with_archive_definitions(sql)
    ).fetchall()
    assert to_multiset(segments_df.drop("segment")) == to_multiset(expected_counts)

    segments_pdf = segments_df.toPandas()
    points = np.log1p(segments_pdf[list(SEGMENT_FEATURES)])
    centroids = points.groupby(segments_pdf.segment).mean()
    sq_distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), segments_pdf.segment]
    assert list(centroids.index) == list(range(8))
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.99
    assert (
        assigned_sq_distances.sum()
        <= 0.2 * ((points - points.mean()) ** 2).values.sum()
    )


def test_forecast_outperforms_previous_day_and_zero_baselines(spark, sample_archive):
    sql = """
        WITH aged AS (
            SELECT *, max(arrived_ms // 86400000) OVER () - arrived_ms // 86400000 AS age
            FROM logged
        )
        SELECT ad_id, arrived_ms // 3600000 % 24 AS hour_of_day,
               count(*) FILTER (age = 0) AS today, count(*) FILTER (age = 1) AS yesterday
        FROM aged GROUP BY ALL"""
    hourly_pdf = run_duckdb(sample_archive, with_archive_definitions(sql)).df()
    forecast_pdf = learning.ad_click_forecast(spark, sample_archive).toPandas()
    forecast_pdf = forecast_pdf.merge(hourly_pdf, how="left").fillna(0)
    assert (forecast_pdf.groupby("ad_id").size() == 24).all() and (
        forecast_pdf.actual_clicks == forecast_pdf.today
    ).all()
    squared_error = ((forecast_pdf.forecast_clicks - forecast_pdf.today) ** 2).sum()
    assert squared_error < min(
        ((forecast_pdf.yesterday - forecast_pdf.today) ** 2).sum(),
        (forecast_pdf.today**2).sum(),
    )


def test_forecast_ignores_test_day_and_single_outlier(spark):
    daily_counts = [2, 500, 2, 77]
    rows = [
        logged(T0 + day * DAY_MS + HOUR_MS)
        for day, n in enumerate(daily_counts)
        for _ in range(n)
    ]
    rows.append(logged(T0 + 3 * DAY_MS, ad="new today"))
    backtest_df = forecast.backtest_latest_day(make_clicks_df(spark, rows))
    assert to_multiset(backtest_df) == to_multiset(
        [("7", 1, 77, 2.0), *(("7", h, 0, 0.0) for h in range(24) if h != 1)]
    )
