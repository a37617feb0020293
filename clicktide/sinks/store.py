"""A transactional store of Parquet tables with atomic multi-table commits.

Plain Parquet supports neither row updates nor multi-table transactions, and streaming jobs need
both. Spark therefore only writes new, immutable delta folders, and one small JSON manifest per
commit lists the folders that make up each table. Publishing the manifest commits atomically:
readers see all changes or none, and a failed attempt leaves nothing visible. The manifest also
records the last micro-batch of each stream, which makes replays idempotent.

Tables are partitioned by day. Device clocks can report arbitrary dates, so a writer may declare
the days it expects; days that were never expected share one fallback partition. Each day is always
stored in exactly one partition.

Each table supports one writer at a time and any number of readers.
"""

import json
from collections import Counter, deque
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from threading import Lock
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.files import Folder, TrackedFileWriter
from clicktide.operators.joins import lookup_join
from clicktide.session import AQE_SETTINGS, overridden
from clicktide.sinks.partitioned import repartition_for_write
from clicktide.sinks.table import UNDATED_PARTITION, VERSION_COLUMN, Table

_COMMITS_DIR = "_commits"
_DAY_COLUMN = "day"

# Spark packs files into read tasks by size, largest first, and sorted counts compress to a few
# bytes per row. A task reads at most 32 files by default, so this caps it at four million rows.
_ROWS_PER_FILE = 125_000

# A rename on a local file system overwrites its target, so serialize commits within the process.
_COMMIT_LOCK = Lock()


class Part(NamedTuple):
    """The files of one day partition in a data folder. ``level`` is their compaction level."""

    folder: str
    day: str
    level: int


class Snapshot:
    """A consistent view of all tables in a store as of one commit.

    ``revisions`` counts the commits that wrote to each table, and ``day_revisions`` records the
    revision at which each partition last changed. ``notes`` holds small metadata values that jobs
    commit with their data.
    """

    def __init__(self, spark: SparkSession, root: str, commit: dict):
        self.spark = spark
        self.root = root
        self.version: int = commit.get("version", 0)
        self.batches: dict[str, int] = commit.get("batches", {})
        self.notes: dict[str, object] = commit.get("notes", {})
        self.revisions: Counter[str] = Counter(commit.get("revisions", {}))
        self.day_revisions: dict[str, dict[str, int]] = commit.get("day_revisions", {})
        self.changed: dict[str, str | None] = commit.get("changed", {})
        self.parts = {
            name: [Part(*part) for part in parts]
            for name, parts in commit.get("parts", {}).items()
        }

    def has(self, table: Table) -> bool:
        return bool(self.parts.get(table.name))

    def days(self, table: Table) -> set[str]:
        """Return the table's non-empty partitions."""
        return {part.day for part in self.parts.get(table.name, [])}

    def own_days(self, table: Table) -> set[str]:
        """Return the days that have a dedicated partition, including empty ones."""
        return (self.days(table) | set(self.day_revisions.get(table.name, ()))) - {
            UNDATED_PARTITION
        }

    def days_changed_since(self, table: Table, revision: int) -> set[str]:
        return {
            day
            for day, rev in self.day_revisions.get(table.name, {}).items()
            if rev > revision
        }

    def partitions_of(self, table: Table, df: DataFrame) -> set[str]:
        """Return the table partitions that the rows of ``df`` map to."""
        partitions_df = df.select(table.partition(self.own_days(table))).distinct()
        return {row[0] for row in partitions_df.collect()}

    def read(self, table: Table, days: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``days``. An unwritten table reads as empty."""
        parts = self._parts_of(table, days)
        parts_per_day = Counter(part.day for part in parts)
        merged_parts = [part for part in parts if parts_per_day[part.day] == 1]
        unmerged_parts = [part for part in parts if parts_per_day[part.day] > 1]
        groups = [group for group in (merged_parts, unmerged_parts) if group] or [[]]
        dfs = [
            self._current(table, group, self._scan(table, group)) for group in groups
        ]
        df = reduce(DataFrame.union, dfs)
        if (
            days is not None
            and UNDATED_PARTITION in parts_per_day
            and UNDATED_PARTITION not in days
        ):
            return df.filter(table.partition(days) != UNDATED_PARTITION)
        return df

    def matching(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df`` on all its columns, which must be key columns.

        The scan is pruned to the days in ``keys_df``, and only matching rows are merged.
        """
        return self._current(table, *self._probe(table, keys_df))

    def increments(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return the unmerged ``matching`` rows of an ``ADD`` table, for callers that sum them."""
        _, matched_df = self._probe(table, keys_df)
        return matched_df.drop(VERSION_COLUMN)

    def latest_writes(self, table: Table) -> DataFrame | None:
        """Return the rows written by the table's latest revision, or None if it dropped days."""
        folder = self.changed.get(table.name, "")
        if folder is None:
            return None
        parts = [part for part in self._parts_of(table, None) if part.folder == folder]
        return self._scan(table, parts).drop(VERSION_COLUMN)

    def _probe(self, table: Table, keys_df: DataFrame) -> tuple[list[Part], DataFrame]:
        can_prune = len(self.days(table)) > 1 and table.day in keys_df.columns
        parts = self._parts_of(
            table, self.partitions_of(table, keys_df) if can_prune else None
        )
        df = self._scan(table, parts)
        return parts, _filter_by_keys(df, keys_df) if parts else df

    def _parts_of(self, table: Table, days: Collection[str] | None) -> list[Part]:
        parts = self.parts.get(table.name, [])
        if days is None:
            return parts
        partitions = (
            set(days)
            if set(days) <= self.own_days(table)
            else {*days, UNDATED_PARTITION}
        )
        return [part for part in parts if part.day in partitions]

    def _scan(self, table: Table, parts: list[Part]) -> DataFrame:
        if not parts:
            return table.empty(self.spark).selectExpr("*", f"0L AS {VERSION_COLUMN}")
        paths = [
            f"{self.root}/{part.folder}/{_DAY_COLUMN}={part.day}" for part in parts
        ]
        return self.spark.read.schema(
            f"{table.schema}, {VERSION_COLUMN} bigint"
        ).parquet(*paths)

    @staticmethod
    def _current(table: Table, parts: list[Part], df: DataFrame) -> DataFrame:
        if len({part.day for part in parts}) < len(parts) or table.is_view:
            df = table.fold(df)
        return df.filter(table.visible or "true").drop(VERSION_COLUMN)


class Transaction(Snapshot):
    """Changes staged on top of a snapshot. Reads do not see them until they are committed.

    Lookups on a table in ``known`` are served from that DataFrame, which must contain every
    requested row. The callbacks in ``alongside`` run in parallel with the writes.
    """

    def __init__(self, spark: SparkSession, root: str, commit: dict):
        super().__init__(spark, root, commit)
        self.writes: dict[Table, DataFrame] = {}
        self.dropped: dict[Table, set[str]] = {}
        self.new_notes: dict[str, object] = {}
        self.expected_days: set[str] | None = None
        self.known: dict[Table, DataFrame] = {}
        self.alongside: list[Callable[[], None]] = []
        self.cached: list[DataFrame] = []

    def cache(self, df: DataFrame) -> DataFrame:
        """Eagerly cache a DataFrame shared by several writes until the transaction ends.

        Materializing it up front stops parallel writes from each recomputing it, and gives the
        optimizer accurate size statistics for join planning.
        """
        self.cached.append(df.persist())
        df.select().write.format("noop").mode("append").save()
        return df

    def write(self, table: Table, df: DataFrame) -> None:
        """Stage ``df`` to be merged into the table according to its merge mode."""
        if table in self.writes:
            raise ValueError(f"{table.name} is written twice in one transaction")
        self.writes[table] = table.conform(df)

    def drop_days(self, table: Table, days: Collection[str]) -> None:
        if days:
            self.dropped.setdefault(table, set()).update(days)

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Replace the whole table."""
        self.drop_days(table, self.days(table))
        self.write(table, df)

    def kept_parts(self, table: Table) -> list[Part]:
        dropped_days = self.dropped.get(table, ())
        return [
            part
            for part in self.parts.get(table.name, [])
            if part.day not in dropped_days
        ]

    def next_own_days(self, table: Table) -> set[str] | None:
        """Return the post-commit ``own_days``, or None if every valid day gets a partition."""
        if self.expected_days is None and all(
            p.day != UNDATED_PARTITION for p in self.kept_parts(table)
        ):
            return None
        declared_days = (
            {*(self.expected_days or ()), *self.dropped.get(table, ())}
            if table.day
            else set()
        )
        return self.own_days(table) | declared_days - {UNDATED_PARTITION}

    def folded(self, table: Table, parts: list[Part]) -> DataFrame:
        return table.fold(self._scan(table, parts))

    def _probe(self, table: Table, keys_df: DataFrame) -> tuple[list[Part], DataFrame]:
        if table in self.known:
            return [], _filter_by_keys(
                self.known[table].withColumn(VERSION_COLUMN, F.lit(0)), keys_df
            )
        return super()._probe(table, keys_df)


class Store:
    """A transactional store for the tables under ``root``.

    Once a partition has ``compact_after`` parts at the same level, they are compacted into one, so
    reads open few files and write amplification stays logarithmic. Files written by this instance
    are deleted once none of the last ``keep_commits`` commits references them. No other files are
    ever deleted; see ``unused_folders``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        compact_after: int = 8,
        keep_commits: int = 720,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._compact_after = compact_after
        self._files = Folder(spark, self.root)
        self._own = TrackedFileWriter(self._files)
        self._recently_listed: deque[set[str]] = deque(maxlen=keep_commits)

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self.root, self._latest_commit())

    def read(self, table: Table, days: Collection[str] | None = None) -> DataFrame:
        return self.snapshot().read(table, days)

    def seed(self, initial_data: dict[Table, DataFrame]) -> None:
        """Write initial rows to each table that is still empty."""
        with self.transaction() as tx:
            for table, df in initial_data.items():
                if not tx.has(table):
                    tx.write(table, df)

    def unused_folders(self) -> list[str]:
        """List the orphaned folders left by earlier runs and failed commits."""
        snapshot = self.snapshot()
        referenced_folders = {
            part.folder for parts in snapshot.parts.values() for part in parts
        }
        return [
            f"{self.root}/{table}/{name}"
            for table in snapshot.parts
            for name in self._files.list(table)
            if name < f"{snapshot.version:012d}"
            and f"{table}/{name}" not in referenced_folders
        ]

    @contextmanager
    def transaction(
        self, batch_ids: dict[str, int] | None = None, spark: SparkSession | None = None
    ) -> Iterator[Transaction]:
        """Commit the block's changes atomically, recording each given stream's micro-batch ID."""
        tx = Transaction(spark or self.spark, self.root, self._latest_commit())
        try:
            # Spark disables AQE for stateful streams, but their writes still need it.
            with overridden(tx.spark, AQE_SETTINGS):
                yield tx
                if tx.writes or tx.dropped or tx.new_notes or batch_ids:
                    self._commit(tx, batch_ids or {})
        finally:
            for df in reversed(tx.cached):
                df.unpersist()

    def _latest_commit(self) -> dict:
        name = self._files.last(f"{_COMMITS_DIR}/*.json")
        return (
            json.loads(self._files.read_text(f"{_COMMITS_DIR}/{name}")) if name else {}
        )

    def _commit(self, tx: Transaction, batch_ids: dict[str, int]) -> None:
        folders = {table: self._new_folder(table, tx) for table in tx.writes}

        def apply_changes(table: Table) -> list[Part]:
            parts = self._tidied(tx, table)
            if table in tx.writes:
                df = tx.writes[table].withColumn(
                    VERSION_COLUMN, F.lit(tx.version + 1).cast("bigint")
                )
                parts += self._write(tx, table, df, folders[table], 0)
            return parts

        with ThreadPoolExecutor() as pool:

            def submit(func: Callable, *args: Table) -> Future:
                return pool.submit(inheritable_thread_target(tx.spark)(func), *args)

            callback_futures = [submit(callback) for callback in tx.alongside]
            table_futures = {
                table: submit(apply_changes, table)
                for table in {*tx.writes, *tx.dropped}
            }
        parts_by_table = {
            table: future.result() for table, future in table_futures.items()
        }
        for future in callback_futures:
            future.result()

        with _COMMIT_LOCK:
            commit = _build_next_commit(
                self.snapshot(), tx, parts_by_table, folders, batch_ids
            )
            self._own.publish_text(_commit_path(commit["version"]), json.dumps(commit))
        referenced_folders = {
            part.folder for parts in commit["parts"].values() for part in parts
        }
        self._recently_listed.append(
            {_commit_path(commit["version"]), *referenced_folders}
        )
        self._own.keep_only(set().union(*self._recently_listed))

    def _tidied(self, tx: Transaction, table: Table) -> list[Part]:
        """Compact the table's existing parts where needed and return the resulting parts.

        Rewrite the fallback partition if a day is moving to a dedicated partition. Otherwise,
        compact the highest level that has reached the compaction threshold.
        """
        parts = tx.kept_parts(table)
        dedicated_days = tx.next_own_days(table)
        to_rewrite, level = [part for part in parts if part.day == UNDATED_PARTITION], 0
        if not to_rewrite or dedicated_days == tx.own_days(table):
            part_counts = Counter((part.level, part.day) for part in parts)
            to_rewrite = [
                part
                for part in parts
                if part_counts[part.level, part.day] >= self._compact_after
            ]
            level = max((part.level for part in to_rewrite), default=0) + 1
            to_rewrite = [part for part in to_rewrite if part.level == level - 1]
        if not to_rewrite:
            return parts
        df = tx.folded(table, to_rewrite).filter(
            table.partition(tx.dropped.get(table, ())) == UNDATED_PARTITION
        )
        new_parts = self._write(tx, table, df, self._new_folder(table, tx), level)
        return [part for part in parts if part not in to_rewrite] + new_parts

    def _new_folder(self, table: Table, tx: Transaction) -> str:
        return self._own.new_folder(f"{table.name}/{tx.version + 1:012d}")

    def _write(
        self, tx: Transaction, table: Table, df: DataFrame, folder: str, level: int
    ) -> list[Part]:
        output_df = df.withColumn(_DAY_COLUMN, table.partition(tx.next_own_days(table)))
        if table.day and table.regroup:
            output_df = repartition_for_write(
                output_df, _DAY_COLUMN, table.key or table.columns
            )
        output_df = output_df.sortWithinPartitions(_DAY_COLUMN, *table.sort_by)
        writer = output_df.write.option("maxRecordsPerFile", _ROWS_PER_FILE)
        writer.partitionBy(_DAY_COLUMN).parquet(f"{self.root}/{folder}")
        days = [
            name.removeprefix(f"{_DAY_COLUMN}=") for name in self._files.list(folder)
        ]
        return [Part(folder, day, level) for day in days]


def _filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return lookup_join(df, keys_df.distinct(), keys_df.columns, "left_semi")


def _build_next_commit(
    head: Snapshot,
    tx: Transaction,
    parts_by_table: dict[Table, list[Part]],
    folders: dict[Table, str],
    batch_ids: dict[str, int],
) -> dict:
    """Build a manifest by rebasing ``tx`` onto ``head``, which other writers may have advanced."""
    for table, new_parts in parts_by_table.items():
        name = table.name
        base_parts = tx.parts.get(table.name, [])
        head.revisions[name] += 1
        head.changed[name] = None if table in tx.dropped else folders[table]
        if head.parts.get(name, []) != base_parts or head.own_days(
            table
        ) != tx.own_days(table):
            if new_parts != base_parts:
                raise FileExistsError(
                    f"another writer has committed to {name} meanwhile"
                )
            continue
        written_days = {
            part.day for part in new_parts if part.folder == folders.get(table)
        }
        head.day_revisions[name] = {
            **dict.fromkeys(tx.next_own_days(table) or (), 0),
            **dict.fromkeys({part.day for part in new_parts}, head.revisions[name]),
            **head.day_revisions.get(name, {}),
            **dict.fromkeys(
                written_days | tx.dropped.get(table, set()), head.revisions[name]
            ),
        }
        head.parts[name] = new_parts
    return {
        "version": head.version + 1,
        "batches": head.batches | batch_ids,
        "notes": head.notes | tx.new_notes,
        "revisions": head.revisions,
        "day_revisions": head.day_revisions,
        "changed": head.changed,
        "parts": head.parts,
    }


def _commit_path(version: int) -> str:
    return f"{_COMMITS_DIR}/{version:012d}.json"
