"""Repairing stored result tables."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.payload import EPOCH_MS_PATTERN
from clicktide.functions.predicates import all_not_null
from clicktide.functions.time import format_day, matches_date_format
from clicktide.operators.blacklist import drop_listed, keep_blacklisted
from clicktide.operators.clicks import batch_start, complete_clicks
from clicktide.operators.counts import count_by, daily_counts, aggregate_stored_totals
from clicktide.operators.joins import lookup_join
from clicktide.operators.ranking import PROVINCE_DAY_KEY, DEFAULT_TOP_N, top_ads
from clicktide.operators.reviews import get_user_labels
from clicktide.sinks.catalog import AD_COUNTS, BLACKLIST, TOP_ADS, USER_CLICKS
from clicktide.sinks.store import Store
from clicktide.sinks.table import Table

COMPACT_USER_CLICKS = replace(
    USER_CLICKS, schema=f"{USER_CLICKS.schema}, source_rows bigint"
)
"""The per-user table, with the number of source rows merged into each row by the last compaction."""

UNUSABLE_USER_CLICKS = Table(
    "unusable_user_clicks", f"{USER_CLICKS.schema}, reason string"
)

RETRACTIONS = Table(
    "retractions",
    "click_day string, ad_id string, province string, city string, banned_clicks bigint,"
    " removed_clicks bigint",
    day="click_day",
)
"""The number of clicks by banned users, and the number subtracted, for each affected ad total."""


def compact_user_clicks(user_clicks: DataFrame, store: Store) -> None:
    """Overwrite the store's per-user table with ``user_clicks`` aggregated to one row per key.

    Days in epoch milliseconds are normalized to dates. Rows with a null or an invalid date are
    quarantined in the same commit. ``user_clicks`` may be read from the table being overwritten.
    """
    raw_day = F.col("click_day")
    is_valid_date = matches_date_format(raw_day) & (
        F.year(raw_day.try_cast("date")) >= 1
    )
    normalized_day = F.when(is_valid_date, raw_day).when(
        raw_day.rlike(rf"\A{EPOCH_MS_PATTERN}\z"),
        format_day(raw_day.try_cast("bigint")),
    )
    reason = F.when(~all_not_null(USER_CLICKS.columns), "null_value").when(
        normalized_day.isNull(), "bad_day"
    )
    validated = USER_CLICKS.conform(user_clicks).withColumn("reason", reason)
    compacted = (
        validated.filter(F.isnull("reason"))
        .withColumn("click_day", normalized_day)
        .groupBy(*USER_CLICKS.key)
        .agg(
            F.sum("click_count").alias("click_count"), F.count("*").alias("source_rows")
        )
    )
    with store.transaction() as tx:
        invalid_rows = validated.filter(F.isnotnull("reason"))
        quarantined = tx.read(UNUSABLE_USER_CLICKS).distinct()
        tx.overwrite(COMPACT_USER_CLICKS, compacted)
        tx.write(
            UNUSABLE_USER_CLICKS,
            lookup_join(invalid_rows, quarantined, quarantined.columns, "left_anti"),
        )


def retract_banned_clicks(
    user_clicks: DataFrame,
    blacklist: DataFrame,
    store: Store,
    top_size: int = DEFAULT_TOP_N,
) -> None:
    """Subtract blacklisted users' clicks from the stored ad totals, clamping at zero.

    Retractions are recorded in the same commit and later runs apply only the delta, so the job is
    idempotent and can be rerun as the blacklist grows. If the store has top ad rankings, they are
    recomputed for the groups whose totals changed.
    """
    key_columns = AD_COUNTS.key
    banned_counts = aggregate_stored_totals(
        keep_blacklisted(user_clicks, blacklist), *key_columns
    )
    with store.transaction() as tx:
        totals = _with_retractions(tx.read(AD_COUNTS), tx.read(RETRACTIONS)).drop(
            "banned_clicks"
        )
        totals = lookup_join(
            totals,
            banned_counts.toDF(*key_columns, "banned_clicks"),
            key_columns,
            "left",
        ).fillna(0)
        corrected_count = F.greatest(
            F.col("old_count") - F.col("banned_clicks"), F.lit(0)
        )
        totals = tx.cache(
            totals.select(
                *key_columns,
                "banned_clicks",
                corrected_count.alias("click_count"),
                (F.col("old_count") - corrected_count).alias("removed_clicks"),
                (corrected_count - F.col("click_count")).alias("change"),
            )
        )
        changed_totals = totals.filter("change <> 0")
        tx.write(AD_COUNTS, changed_totals.withColumn("click_count", F.col("change")))
        tx.overwrite(
            RETRACTIONS, totals.filter("banned_clicks <> 0 OR removed_clicks <> 0")
        )
        if tx.has(TOP_ADS):
            groups = changed_totals.select(*PROVINCE_DAY_KEY).distinct()
            tx.write(
                TOP_ADS,
                _rank_top_ads(
                    lookup_join(totals, groups, PROVINCE_DAY_KEY, "left_semi"), top_size
                ),
            )


def reinstate_cleared_users(
    reviews: DataFrame, log: DataFrame, store: Store, top_size: int = DEFAULT_TOP_N
) -> None:
    """Unban users cleared by their latest review and restore their blocked clicks from the log.

    The blocked clicks are added to the ad totals and the affected top ad rankings are recomputed.
    The users are removed from the blacklist in the same commit, so reruns do not double-count.
    """
    cleared_users = get_user_labels(reviews).filter(~F.col("is_fraud"))
    with store.transaction() as tx:
        blacklist = tx.read(BLACKLIST)
        revoked_bans = tx.cache(keep_blacklisted(blacklist, cleared_users))
        if revoked_bans.isEmpty():
            return
        was_blocked = F.coalesce(batch_start() > F.col("listed_batch_ms"), F.lit(True))
        blocked_clicks = lookup_join(
            complete_clicks(log), revoked_bans, ["user_id"]
        ).filter(was_blocked)
        restored_counts = tx.cache(
            daily_counts(blocked_clicks, "ad_id", "province", "city")
        )
        existing_counts = tx.increments(
            AD_COUNTS, restored_counts.select(*PROVINCE_DAY_KEY)
        )
        tx.overwrite(BLACKLIST, drop_listed(blacklist, revoked_bans))
        tx.write(AD_COUNTS, restored_counts)
        tx.write(
            TOP_ADS,
            _rank_top_ads(restored_counts.unionByName(existing_counts), top_size),
        )


def corrected_ad_counts(store: Store) -> DataFrame:
    """Return the ad totals with their pre-retraction counts and banned-user click counts."""
    snapshot = store.snapshot()
    return _with_retractions(snapshot.read(AD_COUNTS), snapshot.read(RETRACTIONS))


def _rank_top_ads(totals: DataFrame, top_size: int) -> DataFrame:
    ad_counts = count_by(
        totals.filter(F.isnotnull("ad_id")), *PROVINCE_DAY_KEY, "ad_id"
    )
    return top_ads(ad_counts, n=top_size)


def _with_retractions(totals: DataFrame, retractions: DataFrame) -> DataFrame:
    old_count = (F.col("click_count") + F.col("removed_clicks")).alias("old_count")
    joined = lookup_join(totals, retractions, AD_COUNTS.key, "left").fillna(0)
    return joined.select(*AD_COUNTS.key, old_count, "banned_clicks", "click_count")
