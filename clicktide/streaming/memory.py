"""Cache a streaming job's lookup rows in Spark's state store.

A plain streaming aggregation cannot maintain totals that depend on decisions made later in the same
micro-batch, such as bans. Instead, each micro-batch writes the updated rows for its keys to a
journal, which the same query reads back as a second source. A single stateful aggregation holds the
latest rows per key. Incoming clicks probe it so that it emits only the rows for their keys, which
keeps the cost of a micro-batch independent of table size.

The stored tables remain the source of truth. Each journal entry records their revision. If another
writer, such as a backfill, has changed them, they are reloaded and older entries are ignored.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.files import Folder, TrackedFileWriter
from clicktide.sinks.store import Snapshot, Transaction
from clicktide.sinks.table import VERSION_COLUMN, Table

# Maps input rows to the keys that a job will look up in each table.
Lookups = Callable[[DataFrame], Mapping[Table, DataFrame]]

# An ``availableNow`` query does not ingest journal entries written after it starts. Above this
# limit, reading them directly is no cheaper than reading the tables' day partitions.
_MAX_UNREAD_ENTRIES = 32


def build_key_lookups(df: DataFrame, *tables: Table) -> dict[Table, DataFrame]:
    """Build lookups by selecting each table's full key from ``df``."""
    return {table: df.select(*table.key) for table in tables}


class _JournalEntry(NamedTuple):
    """A journal entry at revision ``stamp``. ``loaded`` is the revision of the last full load."""

    stamp: int
    loaded: int

    @property
    def name(self) -> str:
        return f"journal/{self.stamp:012d}-{self.loaded:012d}"


class StateCache:
    """Caches the lookup rows of one stream, with its journal stored in ``folder``.

    Each key must have few rows, and the job may only write rows for keys that it has looked up.
    """

    def __init__(self, lookups: Lookups, stream: DataFrame, folder: str):
        self._lookups = lookups
        self._stream = stream
        self._by = {table: probes.columns for table, probes in lookups(stream).items()}
        self._folder = Folder(stream.sparkSession, folder)
        self._own = TrackedFileWriter(self._folder)
        self._schema = self._entry(
            {t: t.empty(stream.sparkSession) for t in self._by}, 0
        ).schema
        self._recalled: list[DataFrame] = []
        self._absorbed = self._durable = -1
        self._draft: tuple[str, _JournalEntry] | None = None

    def attach(self, snapshot: Snapshot) -> DataFrame:
        """Union the stream with the cached state for its keys, held in the ``recalled`` column."""
        self._entries(snapshot)
        reader = snapshot.spark.readStream.schema(self._schema)
        journal_df = reader.parquet(f"{self._folder.path}/journal/*")
        state_df = self._newest([journal_df, self._probes(self._stream)])
        return _union_by_name(
            [self._stream, state_df.select(F.struct("*").alias("recalled"))]
        )

    def detach(self, batch_df: DataFrame, tx: Transaction) -> DataFrame:
        """Extract the cached state from a micro-batch and return its input rows."""
        tx.cached.append(batch_df.persist())
        max_revision = batch_df.agg(
            F.coalesce(F.max("recalled.stamp"), F.lit(-1))
        ).collect()[0][0]
        self._recalled = [batch_df.filter(F.isnotnull("recalled")).select("recalled.*")]
        self._durable, self._absorbed = self._absorbed, max(
            self._absorbed, max_revision
        )
        return batch_df.filter(F.isnull("recalled")).drop("recalled")

    def serve(self, df: DataFrame, tx: Transaction) -> None:
        """Resolve the transaction's lookups for ``df`` and stage a journal entry for its changes.

        ``df`` may include rows that were served earlier but are still unprocessed. Their keys are
        in the latest entry, because each entry includes every key that was looked up.
        """
        entries = self._entries(tx)
        unread = [
            entry for entry in entries[:-1] if entry.stamp > self._absorbed
        ] + entries[-1:]
        if not any(map(tx.has, self._by)):
            tx.known = {table: table.empty(tx.spark) for table in self._by}
        elif len(unread) > _MAX_UNREAD_ENTRIES:
            lookups = self._lookups(df).items()
            tx.known = {
                table: tx.cache(tx.matching(table, keys)) for table, keys in lookups
            }
        else:
            paths = (f"{self._folder.path}/{entry.name}" for entry in unread)
            state_dfs = [
                *self._recalled,
                tx.spark.read.schema(self._schema).parquet(*paths),
            ]
            latest_df = self._newest([*state_dfs, self._probes(df)])
            latest_df = tx.cache(latest_df.filter(F.col("stamp") >= entries[-1].loaded))
            tx.known = {
                table: latest_df.select(F.inline(table.name)) for table in self._by
            }
        tx.alongside.append(lambda: self._write_changes(tx, entries[-1].loaded))

    def publish(self) -> None:
        """Move the staged entry into the journal. Call only after its transaction has committed."""
        if self._draft:
            (staging_dir, entry), self._draft = self._draft, None
            self._own.move(staging_dir, entry.name)
            self._own.keep_only(
                {e.name for e in self._listed() if e.stamp > self._durable}
            )

    def _write_changes(self, tx: Transaction, load_revision: int) -> None:
        writes = {table.name: df for table, df in tx.writes.items()}
        merged = {}
        for table, existing_df in tx.known.items():
            versions = (existing_df, table.conform(writes[table.name]))
            versioned_dfs = (
                df.withColumn(VERSION_COLUMN, F.lit(n)) for n, df in enumerate(versions)
            )
            merged[table] = table.fold(_union_by_name(versioned_dfs))
        self._write_draft(
            merged, _JournalEntry(self._stamp(tx) + len(self._by), load_revision)
        )

    def _write_draft(
        self, table_dfs: Mapping[Table, DataFrame], entry: _JournalEntry
    ) -> None:
        staging_dir = self._own.new_folder("draft")
        self._entry(table_dfs, entry.stamp).write.parquet(
            f"{self._folder.path}/{staging_dir}"
        )
        self._draft = staging_dir, entry

    def _entries(self, snapshot: Snapshot) -> list[_JournalEntry]:
        """Return the valid journal entries, first reloading the tables if the journal is stale.

        Even empty tables are loaded, because the first entry determines the state schema.
        """
        entries, revision = self._listed(), self._stamp(snapshot)
        if not entries or entries[-1].stamp != revision:
            entries = [_JournalEntry(revision, revision)]
            self._write_draft(
                {table: snapshot.read(table) for table in self._by}, entries[-1]
            )
            self.publish()
        return [entry for entry in entries if entry.stamp >= entries[-1].loaded]

    def _listed(self) -> list[_JournalEntry]:
        return [
            _JournalEntry(*map(int, name.split("-")))
            for name in self._folder.list("journal")
        ]

    def _stamp(self, snapshot: Snapshot) -> int:
        return sum(snapshot.revisions[table.name] for table in self._by)

    def _key(self, table: Table) -> Column:
        return F.struct(*self._by[table]).alias(f"{table.name}_key")

    def _probes(self, df: DataFrame) -> DataFrame:
        lookups = self._lookups(df).items()
        probes = _union_by_name(
            keys.select(self._key(table)) for table, keys in lookups
        )
        return probes.withColumn("is_asked", F.lit(True))

    def _entry(self, table_dfs: Mapping[Table, DataFrame], revision: int) -> DataFrame:
        """Build a journal entry with one row per table and key, and a key/value column pair per table.

        An extra keyless sentinel row always probes itself, signalling that the entry was ingested.
        """
        keyed_dfs = (self._per_key(table, df) for table, df in table_dfs.items())
        sentinel_df = self._stream.sparkSession.sql("SELECT true AS is_asked")
        return _union_by_name([*keyed_dfs, sentinel_df]).withColumn(
            "stamp", F.lit(revision).cast("bigint")
        )

    def _per_key(self, table: Table, df: DataFrame) -> DataFrame:
        row_struct = F.struct(*table.columns)
        if set(self._by[table]) == set(table.key):
            return df.select(self._key(table), F.array(row_struct).alias(table.name))
        return df.groupBy(self._key(table)).agg(
            F.collect_list(row_struct).alias(table.name)
        )

    def _newest(self, dfs: list[DataFrame]) -> DataFrame:
        """Return the latest rows for every key ever probed. A leading hash speeds up the sort."""
        key_cols = [f"{table.name}_key" for table in self._by]
        latest_aggs = [
            F.max_by(table.name, "stamp").alias(table.name) for table in self._by
        ]
        return (
            _union_by_name(dfs)
            .groupBy(F.xxhash64(*key_cols).alias("hash"), *key_cols)
            .agg(
                *latest_aggs,
                F.max("stamp").alias("stamp"),
                F.max("is_asked").alias("is_asked"),
            )
            .filter("is_asked AND stamp IS NOT NULL")
            .drop("hash", "is_asked")
        )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
