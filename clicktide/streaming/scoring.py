"""Score and filter streaming clicks with the fraud model."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.models import profiles
from clicktide.models.fraud import ModelRegistry
from clicktide.operators.clicks import batch_start, parse_records
from clicktide.operators.counts import count_by
from clicktide.operators.joins import lookup_join
from clicktide.schemas import CLICK_SCHEMA, RECORD_ID_COLUMNS
from clicktide.sinks.store import Store, Transaction
from clicktide.sinks.table import MergeMode, Table
from clicktide.streaming.job import WholeBatchJob
from clicktide.streaming.memory import build_key_lookups

_SCORED_CLICK_SCHEMA = (
    f"topic string, partition_id bigint, record_offset bigint, arrived_ms bigint, {CLICK_SCHEMA},"
    " fraud_score double, model_version int"
)

USER_EVIDENCE = Table(
    "user_evidence",
    "user_id string, facet string, value string, click_day string, click_count bigint",
    MergeMode.ADD,
    key=profiles.EVIDENCE_KEY,
    day="click_day",
)
USER_PROFILES = Table(
    "user_profiles",
    ", ".join(["user_id string", *(f"{name} bigint" for name in profiles.FEATURES)]),
    MergeMode.ADD,
    key=("user_id",),
    combine=profiles.FEATURE_AGGREGATORS,
)
PASSED_CLICKS = Table(
    "passed_clicks", _SCORED_CLICK_SCHEMA, day="arrived_ms", regroup=False
)
BLOCKED_CLICKS = Table("blocked_clicks", _SCORED_CLICK_SCHEMA, day="arrived_ms")


def seed_history(clicks: DataFrame, store: Store) -> None:
    """Bootstrap user evidence and profiles from historical clicks, unless profiles already exist."""
    with store.transaction() as tx:
        if not tx.has(USER_PROFILES):
            evidence = tx.cache(profiles.aggregate_evidence(clicks))
            tx.write(USER_EVIDENCE, evidence)
            tx.write(USER_PROFILES, profiles.build_profiles(evidence))


@dataclass
class FraudFilter(WholeBatchJob):
    """Passes or blocks each click by scoring its user's profile as of the end of its batch.

    The model is reloaded for every micro-batch, so a new version takes effect without a restart.
    """

    registry: ModelRegistry
    block_above: float = 0.5

    def lookups(self, df: DataFrame) -> Mapping[Table, DataFrame]:
        clicks = parse_records(df)
        return {
            USER_EVIDENCE: profiles.evidence_keys(clicks),
            **build_key_lookups(clicks, USER_PROFILES),
        }

    def update(self, batch_df: DataFrame, tx: Transaction) -> None:
        join_keys = ["user_id", "batch_ms"]
        clicks = parse_records(batch_df).select("*", batch_start())
        new_evidence = tx.cache(profiles.aggregate_evidence(clicks, F.col("batch_ms")))
        stored_evidence = tx.increments(
            USER_EVIDENCE, new_evidence.select(*USER_EVIDENCE.key)
        )
        deltas = tx.cache(profiles.profile_deltas(new_evidence, stored_evidence))
        stored_profiles = tx.increments(USER_PROFILES, deltas.select("user_id"))
        version = self.registry.version()
        score_cols = [
            self.registry.load(version).score(),
            F.lit(version).alias("model_version"),
        ]
        scores = profiles.profiles_by_batch(deltas, stored_profiles).select(
            *join_keys, *score_cols
        )
        scored_clicks = tx.cache(
            PASSED_CLICKS.conform(lookup_join(clicks, scores, join_keys, "left"))
        )
        is_blocked = F.col("fraud_score") > self.block_above
        tx.write(USER_EVIDENCE, count_by(new_evidence, *USER_EVIDENCE.key))
        tx.write(USER_PROFILES, profiles.combine_deltas(deltas))
        tx.write(PASSED_CLICKS, scored_clicks.filter(~is_blocked))
        tx.write(BLOCKED_CLICKS, scored_clicks.filter(is_blocked))

    def result(self, store: Store) -> DataFrame:
        snapshot = store.snapshot()
        passed_df = snapshot.read(PASSED_CLICKS).withColumn("is_blocked", F.lit(False))
        blocked_df = snapshot.read(BLOCKED_CLICKS).withColumn("is_blocked", F.lit(True))
        return passed_df.union(blocked_df).select(
            *RECORD_ID_COLUMNS, "user_id", "fraud_score", "is_blocked"
        )
