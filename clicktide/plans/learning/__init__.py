"""ML models trained on an archive, and their predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.time import HOUR_MS
from clicktide.jobs import training
from clicktide.models import anomaly, forecast, fraud, segments
from clicktide.models.profiles import aggregate_evidence, build_profiles
from clicktide.operators.reviews import get_user_labels
from clicktide.scratch import ScratchSpace, new_folder
from clicktide.sinks.store import Snapshot, Store
from clicktide.sources.archive import Archive
from clicktide.streaming.replay import Replay
from clicktide.streaming.scoring import FraudFilter


def fraud_user_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fraud model on analyst labels, publish it, and score every user."""
    archive = Archive(spark, data_dir)
    profiles = fraud.with_split(
        build_profiles(aggregate_evidence(archive.clicks())), archive.reviews()
    )
    profiles = ScratchSpace(spark, "profiles").save(profiles)
    registry = fraud.ModelRegistry(spark, new_folder(spark, "models"))
    registry.publish(fraud.train(profiles))
    return profiles.select("user_id", "data_split", registry.current().score())


def fraud_model_stream_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the click log, then score each click in the feed and block likely fraud."""
    archive = Archive(spark, data_dir)
    replay = Replay(archive, "click_feed")
    registry = fraud.ModelRegistry(spark, f"{replay.folder}/models")
    training.bootstrap_filter(
        archive.clicks(), archive.reviews(), replay.store, registry
    )
    return replay.in_arrival_order(FraudFilter(registry))


def fraud_model_refresh(
    spark: SparkSession, data_dir: str, hours: int = 8
) -> DataFrame:
    """Retrain the streaming filter every ``hours`` hours of arrival time and report each trial.

    The initial model is trained on reviews that predate the feed. If there are none, it falls
    back to the daily click limit.
    """
    archive = Archive(spark, data_dir)
    replay = Replay(archive, "click_feed", interval_ms=hours * HOUR_MS)
    registry = fraud.ModelRegistry(spark, f"{replay.folder}/models")
    start_ms = (
        archive.table("click_feed").agg(F.unix_millis(F.min("arrived_at"))).first()[0]
    )
    prior_reviews = archive.reviews().filter(F.unix_millis("reviewed_at") < start_ms)
    training.bootstrap_filter(archive.clicks(), prior_reviews, replay.store, registry)
    trial_store = Store(spark, f"{replay.folder}/trials")

    def retrain(_: Snapshot) -> None:
        training.retrain(replay.store, archive.reviews(), registry, trial_store)

    replay.in_arrival_order(FraudFilter(registry), [retrain])
    return trial_store.read(training.MODEL_TRIALS)


def user_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unsupervised anomaly scores per user, joined with fraud labels for comparison."""
    archive = Archive(spark, data_dir)
    labels = get_user_labels(archive.reviews()).select("user_id", "is_fraud")
    return anomaly.anomaly_scores(archive.clicks()).join(labels, "user_id", "left")


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments by click volume and diversity."""
    return segments.user_segments(Archive(spark, data_dir).clicks())


def ad_click_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each ad's hourly clicks for the latest day from the preceding days."""
    return forecast.backtest_latest_day(Archive(spark, data_dir).clicks())
