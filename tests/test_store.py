import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clicktide.sinks.store import Store
from clicktide.sinks.table import UNDATED_PARTITION, MergeMode, Table
from tests.support import to_multiset, make_df

SCHEMA = "click_day string, ad_id string, click_count bigint"
MONDAY, TUESDAY = "2024-01-01", "2024-01-02"


def table(merge_mode: MergeMode, **options) -> Table:
    key_cols = (
        ("click_day",)
        if merge_mode is MergeMode.REPLACE_GROUP
        else ("click_day", "ad_id")
    )
    return Table(
        merge_mode.name.lower(), SCHEMA, merge_mode, key_cols, "click_day", **options
    )


def write(store: Store, target: Table, *rows: tuple) -> None:
    with store.transaction() as tx:
        tx.write(target, make_df(store.spark, SCHEMA, rows))


@pytest.mark.parametrize(
    ("merge", "monday"),
    [
        (MergeMode.APPEND, [("a", 1), ("b", 2), ("a", 10)]),
        (MergeMode.ADD, [("a", 11), ("b", 2)]),
        (MergeMode.UPSERT, [("a", 10), ("b", 2)]),
        (MergeMode.REPLACE_GROUP, [("a", 10)]),
    ],
)
def test_writes_follow_table_merge_mode(store, merge, monday):
    target = table(merge)
    unchanged_rows = [(TUESDAY, "a", 3), (None, None, 4), ("1704067200000", "a", 5)]
    write(store, target, (MONDAY, "a", 1), (MONDAY, "b", 2), *unchanged_rows)
    write(store, target, (MONDAY, "a", 10))
    assert to_multiset(store.read(target)) == to_multiset(
        [(MONDAY, *row) for row in monday] + unchanged_rows
    )
    assert store.snapshot().days(target) == {MONDAY, TUESDAY, UNDATED_PARTITION}


def test_unwritten_table_is_empty(store):
    df = store.read(table(MergeMode.ADD))
    assert (df.columns, df.count()) == (["click_day", "ad_id", "click_count"], 0)


def test_failed_write_aborts_entire_transaction(spark, store):
    valid_table = table(MergeMode.ADD)
    failing_table = table(MergeMode.UPSERT)
    df = make_df(spark, SCHEMA, [(MONDAY, "a", 1)])
    with pytest.raises(PySparkException, match="disk full"), store.transaction() as tx:
        tx.write(valid_table, df)
        tx.write(failing_table, df.withColumn("ad_id", F.raise_error("disk full")))
    assert Store(spark, store.root).snapshot().version == 0
    write(store, valid_table, (MONDAY, "a", 1))
    assert to_multiset(store.read(valid_table)) == to_multiset([(MONDAY, "a", 1)])


def test_reader_keeps_snapshot_when_table_is_overwritten(spark, store):
    target = table(MergeMode.ADD)
    write(store, target, (MONDAY, "a", 1))
    reader = Store(spark, store.root)
    snapshot_df = reader.read(target)
    with store.transaction() as tx:
        tx.overwrite(target, make_df(spark, SCHEMA, [(TUESDAY, "b", 2)]))
    assert to_multiset(snapshot_df) == to_multiset([(MONDAY, "a", 1)])
    assert to_multiset(reader.read(target)) == to_multiset([(TUESDAY, "b", 2)])


def test_later_commit_fails_on_write_conflict(spark, store):
    target = table(MergeMode.ADD)
    with pytest.raises(FileExistsError), store.transaction() as tx:
        tx.write(target, make_df(spark, SCHEMA, [(MONDAY, "slow", 1)]))
        write(Store(spark, store.root), target, (MONDAY, "fast", 1))
    assert to_multiset(store.read(target)) == to_multiset([(MONDAY, "fast", 1)])


def test_concurrent_writes_to_different_tables_do_not_conflict(spark, store):
    first_table = table(MergeMode.ADD)
    second_table = table(MergeMode.UPSERT)
    with store.transaction({"slow": 3}) as tx:
        tx.write(first_table, make_df(spark, SCHEMA, [(MONDAY, "slow", 1)]))
        tx.write(second_table, make_df(spark, SCHEMA, []))
        write(Store(spark, store.root), second_table, (MONDAY, "fast", 1))
    assert to_multiset(
        store.read(first_table).union(store.read(second_table))
    ) == to_multiset([(MONDAY, "slow", 1), (MONDAY, "fast", 1)])
    assert store.snapshot().batches == {"slow": 3}


def test_unexpected_days_share_partition_until_expected_or_dropped(spark, store):
    target = table(MergeMode.ADD)
    epoch_day = "1970-01-01"
    rows = [(day, "a", 1) for day in (MONDAY, TUESDAY, epoch_day, "2099-01-01")]
    for write_count, (expected_day, partition_count) in enumerate(
        [(MONDAY, 2), (TUESDAY, 3)], start=1
    ):
        with store.transaction() as tx:
            tx.expected_days = {expected_day}
            tx.write(target, make_df(spark, SCHEMA, rows))
        assert len(store.snapshot().days(target)) == partition_count
        assert to_multiset(store.read(target, [TUESDAY])) == to_multiset(
            [(TUESDAY, "a", write_count)]
        )
    with store.transaction() as tx:
        tx.drop_days(target, [epoch_day])
    assert to_multiset(store.read(target)) == to_multiset(
        (day, "a", 2) for day, *_ in rows if day != epoch_day
    )


def test_lookup_prunes_partitions_by_day(spark, store):
    target = table(MergeMode.ADD)
    write(store, target, (MONDAY, "a", 1), (MONDAY, "b", 2), (TUESDAY, "a", 3))
    lookup_keys_df = make_df(
        spark, "click_day string, ad_id string", [(MONDAY, "a")] * 2
    )
    matched_df = store.snapshot().matching(target, lookup_keys_df)
    assert to_multiset(matched_df) == to_multiset([(MONDAY, "a", 1)])
    assert all(MONDAY in path for path in matched_df.inputFiles())


def test_compaction_preserves_results_and_limits_part_count(spark, tmp_path):
    store = Store(spark, tmp_path, compact_after=2)
    add_table = table(MergeMode.ADD)
    replace_table = table(MergeMode.REPLACE_GROUP)
    upsert_table = table(MergeMode.UPSERT, visible="click_count > 0")
    for n in range(1, 10):
        with store.transaction() as tx:
            rows = [(MONDAY, "always", n)] + [(MONDAY, "deleted", 3 - n)] * (n <= 3)
            for target in (add_table, replace_table, upsert_table):
                tx.write(target, make_df(spark, SCHEMA, rows))
    assert to_multiset(store.read(add_table)) == to_multiset(
        [(MONDAY, "always", 45), (MONDAY, "deleted", 3)]
    )
    assert (
        to_multiset(store.read(upsert_table))
        == to_multiset(store.read(replace_table))
        == to_multiset([(MONDAY, "always", 9)])
    )
    assert len(store.snapshot().parts[add_table.name]) <= 4


def test_store_deletes_only_its_own_superseded_directories(spark, tmp_path):
    target = table(MergeMode.APPEND)
    write(Store(spark, tmp_path), target, (MONDAY, "earlier run", 1))
    (tmp_path / target.name / "notes").mkdir()
    preexisting_dirs = set((tmp_path / target.name).iterdir())
    store = Store(spark, tmp_path, keep_commits=2)
    for n in range(4):
        with store.transaction() as tx:
            tx.overwrite(target, make_df(spark, SCHEMA, [(MONDAY, "a", n)]))
    remaining_dirs = set((tmp_path / target.name).iterdir())
    assert (
        preexisting_dirs < remaining_dirs
        and len(remaining_dirs - preexisting_dirs) == 2
    )
    assert len(list((tmp_path / "_commits").glob("*.json"))) == 1 + 2
    assert store.unused_folders() == [str(path) for path in sorted(remaining_dirs)[:2]]
    assert to_multiset(store.read(target)) == to_multiset([(MONDAY, "a", 3)])


def test_keyed_table_requires_day_column_in_key():
    with pytest.raises(ValueError, match="part of the key"):
        Table("broken", SCHEMA, MergeMode.ADD, ("ad_id",), "click_day")
