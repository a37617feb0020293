"""Base classes for streaming jobs: query lifecycle and exactly-once micro-batch commits."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clicktide.functions.time import MINUTE_MS
from clicktide.operators.clicks import unvalidated_time_columns
from clicktide.session import is_local, overridden
from clicktide.sinks.partitioned import find_hot_days
from clicktide.sinks.store import Snapshot, Store, Transaction
from clicktide.sinks.table import Table
from clicktide.sources.feed import Source
from clicktide.streaming.memory import StateCache
from clicktide.streaming.progress import Mark, advanced, batches_reached, drained

IDLE_MS = 5 * MINUTE_MS

Listener = Callable[[Snapshot], None]

# State outgrows the heap, so use RocksDB with changelog checkpointing to upload only the changes.
# Row count tracking is disabled because it costs a read before every write.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query with ``every`` as its trigger interval, or with ``availableNow`` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    defaults = dict(_STATE_STORE_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    with overridden(spark, unset):
        return (
            writer.option("checkpointLocation", str(checkpoint))
            .trigger(**trigger)
            .start()
        )


class StreamJob(ABC):
    """A streaming job that incrementally updates tables in a store.

    ``prepare`` defines the Structured Streaming transformations, including any stateful
    aggregation. ``update`` applies each resulting micro-batch in a single transaction.
    """

    # Shared result tables maintained by the job, for listeners that print or export them.
    result_tables: ClassVar[tuple[Table, ...]] = ()

    # Tables scoped to a single stream, truncated when the job starts on a new one.
    stream_tables: ClassVar[tuple[Table, ...]] = ()

    # Partition columns (``name=value`` directories) that the job expects in a text source.
    folder_columns: ClassVar[tuple[str, ...]] = ()

    # Whether ``prepare`` is stateful, and whether any table is partitioned by device event time.
    is_stateful: ClassVar[bool] = False
    files_by_click_time: ClassVar[bool] = True

    # Whether ``update`` sets ``tx.expected_days`` itself from rows that it already caches.
    # This saves one source scan per micro-batch.
    finds_busy_days: ClassVar[bool] = False

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def lookups(self, df: DataFrame) -> Mapping[Table, DataFrame]:
        """Return the keys that ``update`` may read and write for ``df`` in each large table.

        Keys must be derivable from each row alone, and ``update`` must always write these tables.
        Their rows are then cached in Spark's state store; see ``StateCache``.
        """
        return {}

    @abstractmethod
    def update(self, batch_df: DataFrame, tx: Transaction) -> None:
        """Stage the writes for one micro-batch in the transaction."""

    @abstractmethod
    def result(self, store: Store) -> DataFrame:
        """Read the job's current result from its tables."""

    def start(
        self,
        source: Source,
        store: Store,
        checkpoint: str,
        every: str | None = None,
        listeners: Sequence[Listener] = (),
        remember: bool = True,
    ) -> StreamingQuery:
        """Start or resume the job. Listeners receive a store snapshot after every micro-batch.

        With ``remember=False``, lookups read the stored tables instead of the state cache. This is
        cheaper for very short streams and gives the same result, but cannot be changed on resume.
        """
        stream = self.prepare(source.stream(store.spark))
        cache = self._memory(stream, checkpoint) if remember else None

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            last_batch_id = store.snapshot().batches.get(query_id, -1)
            if batch_id <= last_batch_id:
                # An already committed batch must still be consumed so that Spark rebuilds its state.
                batch_df.write.format("noop").mode("append").save()
                _notify_listeners(listeners, store)
                return
            if last_batch_id < 0:
                with store.transaction() as tx:
                    self._forget_last_stream(tx)
            with store.transaction({query_id: batch_id}, spark) as tx:
                if cache:
                    batch_df = cache.detach(batch_df, tx)
                elif self.is_stateful:
                    batch_df = tx.cache(batch_df)
                if self.finds_busy_days:
                    # A journal entry alone triggers a micro-batch, which must not write a new entry.
                    if cache and batch_df.isEmpty():
                        return
                elif self.files_by_click_time:
                    tx.expected_days = find_hot_days(
                        batch_df, unvalidated_time_columns(batch_df)
                    )
                    if tx.expected_days is None:
                        return
                self._receive(batch_df, tx, source, cache)
            _after_commit(cache, listeners, store)

        output_df = cache.attach(store.snapshot()) if cache else stream
        writer = output_df.writeStream.outputMode("update").foreachBatch(commit_batch)
        return start_query(store.spark, writer, checkpoint, every)

    def catch_up(
        self,
        source: Source,
        store: Store,
        checkpoint: str,
        listeners: Sequence[Listener] = (),
        remember: bool = True,
    ) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start(
            source, store, checkpoint, None, listeners, remember
        ).awaitTermination()

    def finish(
        self, source: Source, store: Store, listeners: Sequence[Listener] = ()
    ) -> None:
        """Finalize a stopped job once its source has ended. Does nothing by default."""

    def _forget_last_stream(self, tx: Transaction) -> None:
        for table in self.stream_tables:
            tx.drop_days(table, tx.days(table))

    def _memory(self, stream: DataFrame, checkpoint: str) -> StateCache | None:
        if not self.lookups(stream):
            return None
        return StateCache(self.lookups, stream, f"{checkpoint}/memory")

    def _receive(
        self,
        batch_df: DataFrame,
        tx: Transaction,
        source: Source,
        cache: StateCache | None,
    ) -> None:
        if cache:
            cache.serve(batch_df, tx)
        self.update(batch_df, tx)


class WholeBatchJob(StreamJob):
    """A job that processes complete 5-second arrival intervals, in order.

    A micro-batch may span any number of intervals and end partway through one. Unless the source
    guarantees whole batches, an interval is buffered in the store until every known partition has
    advanced past it. The job waits for a lagging partition however far behind it is, while an idle
    partition times out once the stream has advanced by ``idle_ms``. Late records for an interval
    that has already been processed are handled as a separate batch.
    """

    idle_ms = IDLE_MS

    def catch_up(
        self,
        source: Source,
        store: Store,
        checkpoint: str,
        listeners: Sequence[Listener] = (),
        remember: bool = True,
    ) -> None:
        super().catch_up(source, store, checkpoint, listeners, remember)
        watermarks = self._marks(store.snapshot())
        if (active_watermarks := drained(watermarks, self.idle_ms)) != watermarks:
            stream = self.prepare(source.stream(store.spark))
            cache = self._memory(stream, checkpoint) if remember else None
            with store.transaction() as tx:
                self._release(
                    tx.read(self.held_back(stream)), active_watermarks, tx, cache
                )
            _after_commit(cache, listeners, store)

    def finish(
        self, source: Source, store: Store, listeners: Sequence[Listener] = ()
    ) -> None:
        buffer_table = self.held_back(self.prepare(source.stream(store.spark)))
        if store.snapshot().has(buffer_table):
            with store.transaction() as tx:
                self._release(tx.read(buffer_table), {}, tx, None)
            _notify_listeners(listeners, store)

    def held_back(self, df: DataFrame) -> Table:
        """Return the table that buffers rows of incomplete batches, with the schema of ``df``."""
        return Table(
            self._name, ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
        )

    @property
    def _name(self) -> str:
        return f"held_back_{type(self).__name__.lower()}"

    def _forget_last_stream(self, tx: Transaction) -> None:
        super()._forget_last_stream(tx)
        if self._marks(tx):
            tx.new_notes[self._name] = {}

    def _marks(self, snapshot: Snapshot) -> dict[str, Mark]:
        return {
            name: Mark(*mark)
            for name, mark in snapshot.notes.get(self._name, {}).items()
        }

    def _receive(
        self,
        batch_df: DataFrame,
        tx: Transaction,
        source: Source,
        cache: StateCache | None,
    ) -> None:
        if source.whole_batches:
            super()._receive(batch_df, tx, source, cache)
        elif latest_batches := batches_reached(batch_df):
            watermarks = advanced(self._marks(tx), latest_batches, self.idle_ms)
            self._release(
                batch_df.unionByName(tx.read(self.held_back(batch_df))),
                watermarks,
                tx,
                cache,
            )

    def _release(
        self,
        pending_df: DataFrame,
        watermarks: dict[str, Mark],
        tx: Transaction,
        cache: StateCache | None,
    ) -> None:
        """Process the batches before the lowest partition watermark and buffer the rest."""
        is_open = F.lit(False)
        if watermarks:
            min_watermark_ms = min(mark.reached_ms for mark in watermarks.values())
            is_open = F.unix_millis("arrived_at") >= min_watermark_ms
        if cache:
            cache.serve(pending_df, tx)
        tx.expected_days = tx.expected_days or set()
        tx.new_notes[self._name] = watermarks
        tx.overwrite(self.held_back(pending_df), pending_df.filter(is_open))
        self.update(pending_df.filter(~is_open), tx)


def _after_commit(
    cache: StateCache | None, listeners: Sequence[Listener], store: Store
) -> None:
    if cache:
        cache.publish()
    _notify_listeners(listeners, store)


def _notify_listeners(listeners: Sequence[Listener], store: Store) -> None:
    for listener in listeners:
        listener(store.snapshot())
