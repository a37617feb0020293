"""Test the relational database sink using Derby embedded in the Spark process."""

from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from clicktide.jobs import backfill
from clicktide.schemas import LOGGED_CLICK_SCHEMA
from clicktide.sinks.catalog import (
    AD_COUNTS,
    BLACKLIST,
    QUARANTINE,
    RESULT_TABLES,
    to_blacklist_rows,
)
from clicktide.sinks.database import Database, get_session_database
from tests.support import to_multiset, make_df, land, record, make_users_df


@pytest.fixture
def database(spark):
    return get_session_database(spark)


def make_ad_counts_df(spark, *counts: tuple[str, int]):
    rows = [("2024-01-01", ad, "North", "Alba", count) for ad, count in counts]
    return make_df(spark, AD_COUNTS.schema, rows)


def assert_mirrored(database, store) -> None:
    for table in RESULT_TABLES:
        mirrored_df = database.read(table)
        assert (
            to_multiset(mirrored_df)
            == to_multiset(store.read(table).select(mirrored_df.columns))
            != to_multiset([])
        )


def test_upsert_keys_are_sensitive_to_case_and_trailing_spaces(spark, database):
    max_length_key = "\N{GRINNING FACE}" * 255
    database.replace(
        {AD_COUNTS: make_ad_counts_df(spark, ("a", 1), ("a ", 2), ("A", 3), ("", 4))}
    )
    database.replace(
        {AD_COUNTS: make_ad_counts_df(spark, ("a ", 20), (" ", 5), (max_length_key, 6))}
    )
    expected_df = make_ad_counts_df(
        spark, ("a", 1), ("a ", 20), ("A", 3), ("", 4), (" ", 5), (max_length_key, 6)
    )
    assert to_multiset(database.read(AD_COUNTS)) == to_multiset(expected_df)


def test_deduplicates_rows_staged_twice_by_task_retry(spark, database):
    database.replace(
        {AD_COUNTS: make_ad_counts_df(spark, ("a", 1), ("a", 1), ("b", 2))}
    )
    assert to_multiset(database.read(AD_COUNTS)) == to_multiset(
        make_ad_counts_df(spark, ("a", 1), ("b", 2))
    )


def test_failed_write_raises_and_rolls_back_all_tables(spark, database):
    database.replace({AD_COUNTS: make_ad_counts_df(spark, ("a", 1))})
    database.execute(["ALTER TABLE ad_counts ADD CHECK (click_count < 100)"])
    changes = {
        BLACKLIST: to_blacklist_rows(make_users_df(spark, "u")),
        AD_COUNTS: make_ad_counts_df(spark, ("a", 2), ("b", 100)),
    }
    with pytest.raises(Py4JJavaError, match="constraint"):
        database.replace(changes)
    assert to_multiset(database.read(AD_COUNTS)) == to_multiset(
        make_ad_counts_df(spark, ("a", 1))
    )
    assert database.read(BLACKLIST).isEmpty()


def test_reads_and_extends_externally_created_blacklist(spark, database):
    database.execute(["CREATE TABLE blacklist (user_id VARCHAR(255) PRIMARY KEY)"])
    database.execute(["INSERT INTO blacklist VALUES ('known')"])
    database.replace({BLACKLIST: make_users_df(spark, "known", "known ", "new")})
    assert to_multiset(database.read(BLACKLIST)) == to_multiset([("known",), ("new",)])


def test_bulk_write_commits_one_key_range_per_transaction(spark, database, monkeypatch):
    counts_df = make_ad_counts_df(spark, *((str(n), n) for n in range(100)))
    original_execute = Database.execute
    transaction_sizes = []

    def spy_execute(self, statements):
        original_execute(self, statements)
        if statements[-1].startswith("INSERT"):
            transaction_sizes.append(
                self.read(AD_COUNTS).count() - sum(transaction_sizes)
            )

    monkeypatch.setattr(Database, "execute", spy_execute)
    replace(database, transaction_rows=25).replace_in_bulk(AD_COUNTS, counts_df)
    assert len(transaction_sizes) == 4 and max(transaction_sizes) < 50
    assert to_multiset(database.read(AD_COUNTS)) == to_multiset(counts_df)
