"""Train and retrain the model used by the streaming fraud filter."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.models.fraud import (
    DAILY_LIMIT_RULE,
    ModelRegistry,
    train_and_promote,
    train,
    with_split,
)
from clicktide.scratch import ScratchSpace
from clicktide.sinks.store import Snapshot, Store
from clicktide.sinks.table import UNDATED_PARTITION, Table
from clicktide.streaming.scoring import (
    BLOCKED_CLICKS,
    PASSED_CLICKS,
    USER_PROFILES,
    seed_history,
)

MODEL_TRIALS = Table(
    "model_trials",
    "as_of_ms bigint, scoring_version int, train_users bigint, test_users bigint,"
    " champion_auc double, challenger_auc double, is_promoted boolean, model_version int",
)
"""``scoring_version`` scored the last click before a trial; ``model_version`` is active after it."""


def bootstrap_filter(
    clicks: DataFrame, reviews: DataFrame, store: Store, registry: ModelRegistry
) -> None:
    """Seed a new filter's store with user history and publish a model trained on it.

    Falls back to the daily limit rule if there are too few labels to train a model.
    """
    seed_history(clicks, store)
    model = train(_reviewed_users(store.snapshot(), reviews))
    registry.publish(model if model.weights else DAILY_LIMIT_RULE)


def retrain(
    store: Store, reviews: DataFrame, registry: ModelRegistry, trial_store: Store
) -> None:
    """Train a challenger on the filter's full history and evaluate it against the champion.

    The filter's store is only read, so this can run concurrently with the filter. Reviews dated
    after the latest scored click are deferred to a later run. The result is appended to
    ``MODEL_TRIALS``.
    """
    snapshot = store.snapshot()
    passed, blocked = (
        snapshot.read(
            table,
            [
                UNDATED_PARTITION,
                *sorted(snapshot.days(table) - {UNDATED_PARTITION})[-1:],
            ],
        )
        for table in (PASSED_CLICKS, BLOCKED_CLICKS)
    )
    latest_click = passed.union(blocked).agg(
        F.max("arrived_ms"), F.max_by("model_version", "arrived_ms")
    )
    as_of_ms, version = latest_click.first()
    eligible_reviews = reviews.filter(F.unix_millis("reviewed_at") <= as_of_ms)
    trial = asdict(
        train_and_promote(_reviewed_users(snapshot, eligible_reviews), registry)
    )
    with trial_store.transaction() as tx:
        row = MODEL_TRIALS.row(
            tx.spark, as_of_ms=as_of_ms, scoring_version=version, **trial
        )
        tx.write(MODEL_TRIALS, row)


def _reviewed_users(snapshot: Snapshot, reviews: DataFrame) -> DataFrame:
    profiles = snapshot.matching(USER_PROFILES, reviews.select("user_id"))
    return ScratchSpace(snapshot.spark, "training").save(with_split(profiles, reviews))
