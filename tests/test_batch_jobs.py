"""Test the idempotency of batch jobs that write tables."""

from clicktide.functions.time import BATCH_MS, DAY_MS
from clicktide.jobs import backfill, maintenance
from clicktide.plans import tables
from clicktide.schemas import LOGGED_CLICK_SCHEMA, REVIEW_SCHEMA
from clicktide.sinks.catalog import AD_COUNTS, BLACKLIST, TOP_ADS, USER_CLICKS
from clicktide.sources.archive import Archive
from tests.support import (
    T0,
    at,
    to_multiset,
    make_df,
    land,
    logged,
    record,
    make_users_df,
)


def read_daily_totals(store) -> dict[str, int]:
    return dict(store.read(AD_COUNTS).groupBy("click_day").sum("click_count").collect())


def test_second_backfill_overwrites_only_covered_days(spark, store):
    incomplete_row = logged(T0 + DAY_MS, city=None)
    first_batch = [logged(T0 + day * DAY_MS) for day in range(3)] + [incomplete_row]
    backfill.backfill(make_df(spark, LOGGED_CLICK_SCHEMA, first_batch), store)

    banned_clicks = [logged(T0 + 2 * DAY_MS + n, "heavy") for n in range(3)]
    second_batch = [
        logged(T0 + DAY_MS),
        logged(T0 + DAY_MS, "other"),
        incomplete_row,
        *banned_clicks,
    ]
    backfill.backfill(
        make_df(spark, LOGGED_CLICK_SCHEMA, second_batch), store, threshold=2
    )
    assert read_daily_totals(store) == {"2024-01-01": 1, "2024-01-02": 2}
    assert store.read(backfill.INCOMPLETE_ROWS).count() == 1


def test_late_clicks_do_not_overwrite_stored_day(spark, store):
    first_day_rows = [logged(T0 + n, f"u{n}") for n in range(100)]
    late_click = logged(T0, arrived=T0 + DAY_MS)
    bad_timestamp_click = logged(5, arrived=T0 + DAY_MS)
    backfill.backfill(make_df(spark, LOGGED_CLICK_SCHEMA, first_day_rows), store)
    second_day_rows = [
        logged(T0 + DAY_MS),
        late_click,
        bad_timestamp_click,
        logged(T0 + DAY_MS, city=None),
    ]
    for _ in range(2):
        backfill.backfill(make_df(spark, LOGGED_CLICK_SCHEMA, second_day_rows), store)
        assert read_daily_totals(store) == {
            "1970-01-01": 1,
            "2024-01-01": 100,
            "2024-01-02": 1,
        }
        assert (
            store.read(backfill.UNCOVERED_CLICKS).filter(f"click_ms = {T0}").count()
            == 1
        )

    backfill.backfill(
        make_df(spark, LOGGED_CLICK_SCHEMA, [*first_day_rows, late_click]), store
    )
    assert read_daily_totals(store) == {
        "1970-01-01": 1,
        "2024-01-01": 101,
        "2024-01-02": 1,
    }
    assert store.read(backfill.INCOMPLETE_ROWS).count() == 1


def test_retraction_after_second_backfill_does_not_restore_clicks(spark, store):
    log_df = make_df(
        spark,
        LOGGED_CLICK_SCHEMA,
        [logged(T0 + n, "x" if n < 4 else "u") for n in range(14)],
    )
    backfill.backfill(log_df, store)
    backfill.ban_users(make_users_df(spark, "x"), store)
    for _ in range(2):
        maintenance.retract_banned_clicks(
            store.read(USER_CLICKS), store.read(BLACKLIST), store
        )
        assert read_daily_totals(store) == {"2024-01-01": 10}
        backfill.backfill(log_df, store)


def test_reinstatement_restores_only_blocked_clicks_and_is_idempotent(spark, store):
    bans = {"live": T0, "old": None, "x": T0}
    store.seed({BLACKLIST: make_df(spark, BLACKLIST.schema, bans.items())})
    rows = [logged(T0 + n * BATCH_MS, user, user) for user in bans for n in range(3)]
    reviews_df = make_df(
        spark, REVIEW_SCHEMA, [(1, "live", False, at(T0)), (2, "old", False, at(T0))]
    )
    for _ in range(2):
        maintenance.reinstate_cleared_users(
            reviews_df, make_df(spark, LOGGED_CLICK_SCHEMA, rows), store, 1
        )
        assert read_daily_totals(store) == {"2024-01-01": 5}
        assert to_multiset(
            store.read(TOP_ADS).select("ad_id", "click_count")
        ) == to_multiset([("old", 3)])
        assert to_multiset(store.read(BLACKLIST)) == to_multiset([("x", T0)])


def test_banning_creates_blacklist_and_is_idempotent(spark, store):
    rows = [logged(T0 + n, "heavy", ad) for n in range(3) for ad in "ab"] + [
        logged(T0, "light")
    ]
    for _ in range(2):
        backfill.ban_heavy_clickers(
            make_df(spark, LOGGED_CLICK_SCHEMA, rows), store, threshold=2
        )
        assert to_multiset(store.read(BLACKLIST)) == to_multiset([("heavy", None)])


def test_missing_archive_blacklist_is_treated_as_empty(spark, tmp_path):
    land(
        tmp_path / "click_log.parquet",
        [logged(T0 + n) for n in range(51)],
        LOGGED_CLICK_SCHEMA,
    )
    assert to_multiset(tables.append_blacklist(spark, str(tmp_path))) == to_multiset(
        [("u", True)]
    )


def test_compaction_is_idempotent_and_accounts_for_all_rows(
    spark, store, awkward_archive
):
    stored_df = Archive(spark, awkward_archive).table("stored_user_clicks")
    maintenance.compact_user_clicks(stored_df, store)
    first_result = to_multiset(store.read(USER_CLICKS))
    compacted_row_count = sum(
        row.source_rows for row in store.read(maintenance.COMPACT_USER_CLICKS).collect()
    )
    for input_df in (stored_df, store.read(USER_CLICKS)):
        maintenance.compact_user_clicks(input_df, store)
        assert to_multiset(store.read(USER_CLICKS)) == first_result
        assert (
            compacted_row_count + store.read(maintenance.UNUSABLE_USER_CLICKS).count()
            == stored_df.count()
        )


def test_retraction_tracks_blacklist_and_is_idempotent(spark, store):
    users_by_ad = {"a": ["x", "x", "y", "honest"], "b": ["honest", "honest"]}
    rows = [
        logged(T0 + n, user, ad)
        for ad in users_by_ad
        for n, user in enumerate(users_by_ad[ad])
    ]
    backfill.backfill(make_df(spark, LOGGED_CLICK_SCHEMA, rows), store)
    for banned_users, expected_total in [("x", 4), ("x", 4), ("xy", 3)]:
        maintenance.retract_banned_clicks(
            store.read(USER_CLICKS), make_users_df(spark, *banned_users), store
        )
        assert read_daily_totals(store) == {"2024-01-01": expected_total}
    report_df = maintenance.corrected_ad_counts(store).drop(
        "click_day", "province", "city"
    )
    assert to_multiset(report_df) == to_multiset([("a", 4, 3, 1), ("b", 2, 0, 2)])
    assert to_multiset(store.read(TOP_ADS).select("ad_rank", "ad_id")) == to_multiset(
        [(1, "b"), (2, "a")]
    )
