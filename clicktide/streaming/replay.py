"""Replay archived tables through a streaming job."""

import math
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import replace
from functools import reduce
from queue import Queue

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.files import Folder
from clicktide.functions.time import BATCH_MS, floor_to
from clicktide.scratch import new_folder
from clicktide.sinks.partitioned import repartition_for_write
from clicktide.sinks.store import Store
from clicktide.sources.archive import Archive
from clicktide.sources.feed import (
    PartitionOffsets,
    is_before_offsets,
    micro_batch_bytes,
)
from clicktide.streaming.job import Listener, StreamJob

_TRIGGER_INTERVAL = "100 milliseconds"
_UNLIMITED_FILES_OPTIONS = {"maxFilesPerTrigger": str(2**31 - 1)}
_MAX_TIMESTAMP_MS = 2**62

# Estimated cost of caching a key in the state store, measured in table reads of that key.
_READS_PER_CACHED_KEY = 32


def compute_slice_ends(df: DataFrame, num_slices: int) -> Column:
    """Return each row's slice end, splitting by arrival time into about ``num_slices`` equal parts.

    Boundaries align with 5-second intervals, so no batch spans two slices.
    """
    batch_ms = floor_to(F.unix_millis("arrived_at"), BATCH_MS)
    quantiles = F.percentile_approx(
        batch_ms, [n / num_slices for n in range(1, num_slices)], 100 * num_slices
    )
    slice_ends = [*sorted(set(df.agg(quantiles).first()[0] or ())), _MAX_TIMESTAMP_MS]

    def bisect(low: int, high: int) -> Column:
        if low == high:
            return F.lit(slice_ends[low])
        middle = (low + high) // 2
        is_earlier = batch_ms < slice_ends[middle]
        return F.when(is_earlier, bisect(low, middle)).otherwise(
            bisect(middle + 1, high)
        )

    return bisect(0, len(slice_ends) - 1)


class Replay:
    """Replays archived tables as a single stream, with a fresh store and checkpoint directory.

    An arrival-order replay is split into slices, one per micro-batch. For most jobs slicing does
    not affect the result: there are ``min_slices`` slices, or more for large tables. To run an
    action between slices, set ``interval_ms`` to split only at multiples of it in arrival time.
    With ``whole_batches=False``, the source does not guarantee complete batches, so the job waits
    for partitions as it would on a live stream. Records before the ``start`` offsets are skipped.
    """

    def __init__(
        self,
        archive: Archive,
        *tables: str,
        min_slices: int = 1,
        interval_ms: int | None = None,
        whole_batches: bool = True,
        start: PartitionOffsets | None = None,
    ):
        if interval_ms is not None and (interval_ms <= 0 or interval_ms % BATCH_MS):
            raise ValueError("the interval must be a whole number of batches")
        self.archive = archive
        self.tables = tables
        self.interval_ms = interval_ms
        self.folder = new_folder(archive.spark, "replay")
        self.store = Store(archive.spark, f"{self.folder}/tables")
        self.checkpoint = f"{self.folder}/checkpoint"
        total_bytes = sum(
            Folder(archive.spark, archive.path(table)).size() for table in tables
        )
        self._count = max(
            min_slices, math.ceil(total_bytes / micro_batch_bytes(archive.spark))
        )
        self._in_place = replace(archive.source(*tables), start=start or {})
        self._whole = replace(
            self._in_place,
            options=_UNLIMITED_FILES_OPTIONS,
            whole_batches=whole_batches,
        )
        self.inbox = replace(self._whole, path=f"{self.folder}/inbox/*")

    def in_any_order(self, job: StreamJob) -> DataFrame:
        """Stream the tables in place, for jobs whose result does not depend on order."""
        job.catch_up(self._in_place, self.store, self.checkpoint, remember=False)
        return job.result(self.store)

    def in_arrival_order(
        self, job: StreamJob, listeners: Sequence[Listener] = ()
    ) -> DataFrame:
        """Run a single query, publishing each slice as soon as the previous one is committed."""
        if self._count == 1 and self.interval_ms is None:
            job.catch_up(
                self._whole, self.store, self.checkpoint, listeners, remember=False
            )
        elif slice_ends := self.sort_into_slices():

            def publish_next_slice(_: object = None) -> None:
                if slice_ends:
                    self.land(slice_ends.pop(0))

            options = {
                "listeners": [*listeners, publish_next_slice],
                "remember": self._are_thin(slice_ends),
            }
            publish_next_slice()
            query = job.start(
                self.inbox, self.store, self.checkpoint, _TRIGGER_INTERVAL, **options
            )
            try:
                query.processAllAvailable()
            finally:
                query.stop()
        job.finish(self._whole, self.store, listeners)
        return job.result(self.store)

    def side_by_side(
        self, jobs: Sequence[StreamJob], before_slice: Callable[[int], None]
    ) -> None:
        """Run jobs as concurrent queries on one store. ``before_slice`` receives each slice's end."""
        slice_ends = self.sort_into_slices()
        use_cache = self._are_thin(slice_ends)
        with ExitStack() as stack:
            queries = []
            for index, job in enumerate(jobs):
                store, commits = Store(self.store.spark, self.store.root), Queue()
                checkpoint = f"{self.checkpoint}/{index}"
                query = job.start(
                    self.inbox,
                    store,
                    checkpoint,
                    _TRIGGER_INTERVAL,
                    [commits.put],
                    use_cache,
                )
                stack.callback(query.stop)
                queries.append((query, commits))
            for end_ms in slice_ends:
                before_slice(end_ms)
                self.land(end_ms)
                for query, commits in queries:
                    # A query may report idle based on a poll made just before the slice landed.
                    while commits.empty():
                        query.processAllAvailable()
                    commits.get()
            for query, _ in queries:
                query.processAllAvailable()

    def sort_into_slices(self) -> list[int]:
        """Partition the rows into slices by arrival time and return the sorted slice end times.

        Archive files may be in any order, which a file stream cannot correct by itself, so the
        rows are copied into one directory per slice in a single parallel pass.
        """
        df = reduce(DataFrame.union, map(self.archive.table, self.tables))
        df = df.filter(~is_before_offsets(self.inbox.start))
        if self.interval_ms:
            slice_end = (
                floor_to(F.unix_millis("arrived_at"), self.interval_ms)
                + self.interval_ms
            )
        else:
            slice_end = compute_slice_ends(df, self._count)
        sliced_df = repartition_for_write(
            df.withColumn("end", slice_end), "end", df.columns
        )
        sliced_df.write.partitionBy("end").parquet(f"{self.folder}/queue")
        partition_dirs = Folder(self.archive.spark, self.folder).list("queue")
        return sorted(int(name.removeprefix("end=")) for name in partition_dirs)

    def land(self, end_ms: int) -> None:
        """Move a queued slice into the ``inbox`` source directory."""
        Folder(self.archive.spark, self.folder).move(
            f"queue/end={end_ms}", f"inbox/{end_ms}"
        )

    def _are_thin(self, slice_ends: Sequence[int]) -> bool:
        """Return whether the slices are numerous and small enough to benefit from the state cache.

        A large slice looks up much of the stored data, so a single join with the tables is cheaper.
        """
        return len(slice_ends) > _READS_PER_CACHED_KEY * self._count
