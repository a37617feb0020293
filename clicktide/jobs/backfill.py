"""Rebuilding the result tables from archived clicks."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from clicktide.functions.predicates import any_of
from clicktide.functions.time import (
    DAY_MS,
    day_start_ms,
    format_day,
    in_time_range,
    utc_date,
)
from clicktide.jobs.maintenance import RETRACTIONS
from clicktide.operators.blacklist import drop_listed
from clicktide.operators.clicks import complete_clicks, incomplete_rows, with_epoch_ms
from clicktide.operators.counts import count_by, daily_counts, minute_trend
from clicktide.operators.joins import lookup_join
from clicktide.operators.ranking import PROVINCE_DAY_KEY, DEFAULT_TOP_N, top_ads
from clicktide.operators.reviews import get_first_fraud_verdicts
from clicktide.operators.validity import (
    DAILY_LIMIT,
    MAX_REPEATS,
    get_flagged_users,
    get_valid_clicks,
)
from clicktide.schemas import CLICK_SCHEMA, CLICK_TEXT_COLUMNS, USER_AD_DAY_KEY
from clicktide.scratch import ScratchSpace
from clicktide.session import overridden
from clicktide.sinks.catalog import (
    AD_COUNTS,
    AD_TREND,
    BLACKLIST,
    TOP_ADS,
    USER_CLICKS,
    to_blacklist_rows,
)
from clicktide.sinks.store import Store, Transaction
from clicktide.sinks.table import UNDATED_PARTITION, Table

INCOMPLETE_ROWS = Table(
    "incomplete_rows", f"{CLICK_SCHEMA}, arrived_ms bigint", day="arrived_ms"
)

UNCOVERED_CLICKS = Table("uncovered_clicks", INCOMPLETE_ROWS.schema, day="arrived_ms")
"""Clicks excluded from a backfill because their day has stored totals that were not rebuilt."""

_DAILY_TABLES = (USER_CLICKS, AD_COUNTS, TOP_ADS, AD_TREND)

# Nearly all clicks are distinct, so a task counting duplicates holds every input row in memory, at
# about ten times its size on disk. Limit the input split size unless the session already sets it.
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_SPLIT_SIZE = "32m"


def backfill(
    log: DataFrame,
    store: Store,
    threshold: int = DAILY_LIMIT,
    top_size: int = DEFAULT_TOP_N,
    days: Collection[str] | None = None,
    max_repeats: int = MAX_REPEATS,
) -> None:
    """Recompute the result tables for the days that the log covers, in one commit.

    Unlike a live job, this drops all clicks of a banned user, also those from before the ban.

    The log covers the days on which it has a click that arrived the same day. It also holds a few
    late or wrongly dated clicks of other days. These are counted if the store has nothing for their
    day, and set aside otherwise. With ``days``, just those are read and rebuilt.
    """
    clicks = complete_clicks(log)
    incomplete = incomplete_rows(log)
    if days is not None:
        arrival_days = covered_days = set(days)
        clicks = clicks.filter(_on_days("clicked_at", covered_days))
        incomplete = incomplete.filter(_on_days("arrived_at", covered_days))

    scratch = ScratchSpace(store.spark, "backfill")
    split_conf = {_SPLIT_SETTING: store.spark.conf.get(_SPLIT_SETTING, _SPLIT_SIZE)}
    with overridden(store.spark, split_conf), store.transaction() as tx:
        blacklist = tx.read(BLACKLIST)
        if days is None:
            observation = Observation()
            observed_clicks = complete_clicks(
                with_epoch_ms(log).observe(observation, *_day_set_aggregates())
            )
            user_counts, row_count = scratch.save_counted(
                _count_user_clicks(observed_clicks, blacklist, max_repeats)
            )
            # Spark optimizes away a plan whose result is empty, discarding its observed metrics.
            arrival_days, covered_days = _get_arrival_and_covered_days(
                log, observation if row_count else None
            )
        else:
            user_counts = scratch.save(
                _count_user_clicks(clicks, blacklist, max_repeats)
            )

        tx.expected_days = covered_days
        quarantined_by_table = {INCOMPLETE_ROWS: incomplete}
        if days is None and any(map(tx.has, _DAILY_TABLES)):
            preserved_days = tx.cache(
                _stored_days(tx).filter(~F.col("click_day").isin(*covered_days))
            )
            clicks = clicks.withColumn("click_day", format_day("click_ms"))
            quarantined_by_table[UNCOVERED_CLICKS] = lookup_join(
                clicks, preserved_days, ["click_day"], "left_semi"
            )
            clicks = lookup_join(
                clicks, preserved_days, ["click_day"], "left_anti"
            ).drop("click_day")
            user_counts = lookup_join(
                user_counts, preserved_days, ["click_day"], "left_anti"
            )

        over_threshold = count_by(user_counts, *USER_AD_DAY_KEY).filter(
            F.col("click_count") > threshold
        )
        flagged_users = scratch.save(to_blacklist_rows(over_threshold))
        allowed_clicks = drop_listed(clicks, blacklist.unionByName(flagged_users))
        ad_counts = scratch.save(
            daily_counts(allowed_clicks, "ad_id", "province", "city")
        )

        tx.write(BLACKLIST, flagged_users)
        tx.write(USER_CLICKS, drop_listed(user_counts, flagged_users))
        tx.write(AD_COUNTS, ad_counts)
        tx.write(
            TOP_ADS,
            top_ads(count_by(ad_counts, *PROVINCE_DAY_KEY, "ad_id"), n=top_size),
        )
        tx.write(AD_TREND, minute_trend(allowed_clicks))
        for table in (*_DAILY_TABLES, RETRACTIONS):
            tx.drop_days(table, covered_days)
        for table, df in quarantined_by_table.items():
            tx.drop_days(table, covered_days)
            tx.write(
                table,
                table.conform(df).exceptAll(
                    tx.read(table, arrival_days - covered_days)
                ),
            )
    scratch.keep_only()


def ban_heavy_clickers(
    log: DataFrame,
    store: Store,
    threshold: int = DAILY_LIMIT,
    max_repeats: int = MAX_REPEATS,
) -> None:
    """Add users who exceeded the daily click limit to the stored blacklist."""
    ban_users(
        get_flagged_users(
            get_valid_clicks(complete_clicks(log), max_repeats), threshold
        ),
        store,
    )


def ban_users(users: DataFrame, store: Store) -> None:
    """Add users to the stored blacklist, skipping those already on it."""
    with store.transaction() as tx:
        tx.write(BLACKLIST, drop_listed(to_blacklist_rows(users), tx.read(BLACKLIST)))


def ban_convicted_users(reviews: DataFrame, store: Store) -> None:
    """Blacklist users labeled fraudulent by analysts, effective from their first fraud verdict."""
    with store.transaction() as tx:
        tx.write(
            BLACKLIST,
            drop_listed(get_first_fraud_verdicts(reviews), tx.read(BLACKLIST)),
        )


def _count_user_clicks(
    clicks: DataFrame, blacklist: DataFrame, max_repeats: int
) -> DataFrame:
    return daily_counts(
        get_valid_clicks(drop_listed(clicks, blacklist), max_repeats),
        *CLICK_TEXT_COLUMNS,
    )


def _day_set_aggregates() -> list[Column]:
    """Build aggregates that collect arrival and covered days, casting to string only afterwards."""
    arrival_date = utc_date("arrived_ms")
    day_exprs = {
        "arrival": arrival_date,
        "covered": F.when(utc_date("click_ms") == arrival_date, arrival_date),
    }
    return [
        F.collect_set(day).cast("array<string>").alias(name)
        for name, day in day_exprs.items()
    ]


def _get_arrival_and_covered_days(
    log: DataFrame, observation: Observation | None = None
) -> tuple[set[str], set[str]]:
    """Return the log's arrival days and the subset of those days that it covers.

    Pass an ``observation`` of ``_day_set_aggregates`` from an earlier action to avoid a rescan.
    """
    day_sets = (
        observation.get
        if observation
        else with_epoch_ms(log).agg(*_day_set_aggregates()).first()
    )
    return set(day_sets["arrival"]), set(day_sets["covered"])


def _on_days(timestamp_col: str, days: Collection[str]) -> Column:
    return any_of(
        in_time_range(timestamp_col, ms, ms + DAY_MS)
        for ms in sorted(map(day_start_ms, days))
    )


def _stored_days(tx: Transaction) -> DataFrame:
    """Return the distinct ``click_day`` values across all daily tables."""
    partition_days = sorted(set().union(*map(tx.days, _DAILY_TABLES)))
    partition_days_df = tx.spark.range(1).select(
        F.explode(F.lit(partition_days)).alias("click_day")
    )
    undated_partition_dfs = (
        tx.read(table, [UNDATED_PARTITION]).select("click_day")
        for table in _DAILY_TABLES
    )
    return reduce(DataFrame.union, undated_partition_dfs, partition_days_df).distinct()
