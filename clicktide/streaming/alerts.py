"""Streaming jobs that append alert events in real time. Input must be in arrival order."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.operators.bans import totals_after_batches
from clicktide.operators.clicks import as_clicks, batch_start, dated_clicks
from clicktide.operators.counts import count_by, daily_counts
from clicktide.operators.ordered import top_n
from clicktide.operators.ranking import PROVINCE_DAY_KEY, compute_leaders_by_batch
from clicktide.sinks.store import Store, Transaction
from clicktide.sinks.table import MergeMode, Table
from clicktide.streaming.job import StreamJob, WholeBatchJob
from clicktide.streaming.memory import build_key_lookups

_IP_DAY_KEY = ("click_day", "ip")
_PROVINCE_AD_TOTAL_SCHEMA = (
    "click_day string, province string, ad_id string, click_count bigint"
)

PROVINCE_TOTALS = Table(
    "province_totals",
    _PROVINCE_AD_TOTAL_SCHEMA,
    MergeMode.ADD,
    key=(*PROVINCE_DAY_KEY, "ad_id"),
    day="click_day",
)
LEADERS = Table(
    "leaders", _PROVINCE_AD_TOTAL_SCHEMA, MergeMode.UPSERT, key=PROVINCE_DAY_KEY
)
LEADER_CHANGES = Table(
    "leader_changes",
    "click_day string, province string, batch_ms bigint, ad_id string, click_count bigint,"
    " previous_ad_id string",
    day="batch_ms",
)
FIRST_ACCOUNTS = Table(
    "first_accounts",
    "click_day string, ip string, user_id string, arrived_ms bigint",
    day="click_day",
)
SHARED_IP_ALERTS = Table(
    "shared_ip_alerts", "click_day string, ip string, alert_ms bigint", day="alert_ms"
)


class LeaderChanges(WholeBatchJob):
    """Emits an event for each batch that changes the top ad for a province and day."""

    def lookups(self, batch_df: DataFrame) -> Mapping[Table, DataFrame]:
        return build_key_lookups(dated_clicks(batch_df), PROVINCE_TOTALS)

    def update(self, batch_df: DataFrame, tx: Transaction) -> None:
        key = PROVINCE_TOTALS.key
        counts_df = tx.cache(
            daily_counts(as_clicks(batch_df), "province", "ad_id", batch_start())
        )
        prior_counts_df = tx.increments(PROVINCE_TOTALS, counts_df.select(*key))
        running_totals_df = totals_after_batches(counts_df, prior_counts_df, key)
        leaders_df = tx.cache(
            compute_leaders_by_batch(
                running_totals_df.withColumn("click_count", F.col("total")),
                tx.matching(LEADERS, counts_df.select(*PROVINCE_DAY_KEY)),
            )
        )
        tx.write(PROVINCE_TOTALS, count_by(counts_df, *key))
        tx.write(
            LEADERS,
            top_n(leaders_df, PROVINCE_DAY_KEY, [F.desc("batch_ms")], 1, "recency"),
        )
        tx.write(
            LEADER_CHANGES,
            leaders_df.filter(~F.col("ad_id").eqNullSafe(F.col("previous_ad_id"))),
        )

    def result(self, store: Store) -> DataFrame:
        return store.read(LEADER_CHANGES)


@dataclass
class SharedIpAlerts(StreamJob):
    """Emits one alert when more than ``max_accounts`` users click from one IP address in a day.

    Accounts seen after the one that triggers the alert are ignored, so state is bounded to the
    first ``max_accounts + 1`` accounts per IP address and day, even for a shared gateway.
    """

    max_accounts: int = 5

    def lookups(self, batch_df: DataFrame) -> Mapping[Table, DataFrame]:
        return {FIRST_ACCOUNTS: dated_clicks(batch_df).select(*_IP_DAY_KEY)}

    def update(self, batch_df: DataFrame, tx: Transaction) -> None:
        incoming_df = dated_clicks(batch_df).select(FIRST_ACCOUNTS.columns)
        existing_df = tx.matching(FIRST_ACCOUNTS, incoming_df.select(*_IP_DAY_KEY))
        accounts_df = (
            incoming_df.withColumn("is_new", F.lit(True))
            .unionByName(existing_df.withColumn("is_new", F.lit(False)))
            .groupBy(*_IP_DAY_KEY, "user_id")
            .agg(
                F.min("arrived_ms").alias("arrived_ms"),
                F.every("is_new").alias("is_new"),
            )
        )
        order_by = ["is_new", "arrived_ms", "user_id"]
        first_accounts_df = top_n(
            accounts_df, _IP_DAY_KEY, order_by, self.max_accounts + 1, "nth"
        )
        new_accounts_df = tx.cache(first_accounts_df.filter("is_new"))
        alerts_df = new_accounts_df.filter(F.col("nth") > self.max_accounts)
        tx.write(FIRST_ACCOUNTS, new_accounts_df)
        tx.write(
            SHARED_IP_ALERTS, alerts_df.withColumnRenamed("arrived_ms", "alert_ms")
        )

    def result(self, store: Store) -> DataFrame:
        return store.read(SHARED_IP_ALERTS)
