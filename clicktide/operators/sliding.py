"""Sliding windows over click counts, without replicating every click into every window.

Clicks are pre-aggregated per key and *pane*, an interval as long as the slide. Consecutive windows
are then grouped into *blocks*. Each block receives only the panes that its windows need, which
bounds the work per task and lets a streaming job recompute only the blocks that changed.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.time import BATCH_MS, TREND_MS, floor_to, interval_starts
from clicktide.operators.counts import count_by
from clicktide.operators.joins import lookup_join
from clicktide.operators.ordered import top_n
from clicktide.operators.ranking import DEFAULT_TOP_N, top_ads

AD_KEY = ("ad_id",)

# Target number of panes per task when computing count deltas.
PANES_PER_TASK = 400_000


@dataclass(frozen=True)
class SlidingWindows:
    """Sliding windows of ``length_ms`` that end at every multiple of ``slide_ms``.

    A block contains the windows that end in ``[block_ms, block_ms + block_width_ms)``.
    Clicks are grouped by ``keys``, which must include ``ad_id`` in order to rank ads.
    """

    length_ms: int
    slide_ms: int
    block_width_ms: int
    keys: tuple[str, ...] = AD_KEY

    def __post_init__(self):
        if self.length_ms % self.slide_ms or self.block_width_ms % self.slide_ms:
            raise ValueError(
                "window length and block width must be multiples of the slide"
            )

    @classmethod
    def for_counts(
        cls, keys: Sequence[str], length_ms: int, slide_ms: int
    ) -> "SlidingWindows":
        """Create windows with blocks of twice ``length_ms``, so a pane is in at most two blocks."""
        return cls(length_ms, slide_ms, 2 * length_ms, tuple(keys))

    def pane_counts(self, clicks: DataFrame) -> DataFrame:
        """Count clicks per key and ``pane_ms``, and add the storage bucket ``stretch_ms``."""
        panes = count_by(
            clicks, *self.keys, floor_to("click_ms", self.slide_ms).alias("pane_ms")
        )
        return panes.withColumn("stretch_ms", floor_to("pane_ms", self._reach_ms))

    def nearby_stretches(self, df: DataFrame, time_col: str) -> DataFrame:
        """Return each row's key with its own and both adjacent ``stretch_ms`` buckets.

        These buckets cover all panes that share a block with the row.
        """
        bucket = floor_to(time_col, self._reach_ms)
        nearby_buckets = F.array(
            bucket - self._reach_ms, bucket, bucket + self._reach_ms
        )
        return df.select(*self.keys, F.explode(nearby_buckets).alias("stretch_ms"))

    def in_blocks(self, panes: DataFrame) -> DataFrame:
        """Replicate each pane to every ``block_ms`` from its first window until it expires."""
        block_starts = interval_starts(
            self._enters(), self._leaves(), self.block_width_ms
        )
        return panes.withColumn("block_ms", F.explode(block_starts))

    def count_steps(self, blocks: DataFrame) -> DataFrame:
        """Return each key's ``click_count`` at the window ends where clicks enter or expire.

        ``step`` is the delta from the previous window, 0 when as many clicks enter as expire.
        A pane produces two rows per block, regardless of how many windows contain it.

        Adaptive query execution sizes partitions by shuffle bytes, but panes take far more space
        in task memory. They are therefore counted first, and large inputs get more partitions.
        """
        partition_cols = [*self.keys, "block_ms"]
        num_partitions = math.ceil(blocks.count() / PANES_PER_TASK)
        is_large = num_partitions > blocks.sparkSession.sparkContext.defaultParallelism
        blocks = (
            blocks.repartition(num_partitions, *partition_cols)
            if is_large
            else blocks.repartition(*partition_cols)
        )
        count = F.col("click_count")
        entry_delta = F.struct(
            self._enters().alias("window_end_ms"), count.alias("step")
        )
        expiry_delta = F.struct(
            self._leaves().alias("window_end_ms"), (-count).alias("step")
        )
        running_window = Window.partitionBy(*partition_cols).orderBy("window_end_ms")
        return (
            blocks.select(*partition_cols, F.inline(F.array(entry_delta, expiry_delta)))
            .groupBy(*partition_cols, "window_end_ms")
            .agg(F.sum("step").alias("step"))
            .withColumn("click_count", F.sum("step").over(running_window))
            .filter(floor_to("window_end_ms", self.block_width_ms) == F.col("block_ms"))
            .select(*self.keys, "window_end_ms", "click_count", "step")
        )

    def entry_bars(self, blocks: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
        """Return each block's pruning threshold (``bar``), if it has one.

        The threshold is a count that at least ``n`` ads reach in every window of the block.
        """
        in_all_windows = (self._enters() <= F.col("block_ms")) & (
            self._leaves() >= self._block_end()
        )
        lower_bounds = count_by(blocks.filter(in_all_windows), "block_ms", "ad_id")
        return (
            top_n(lower_bounds, ["block_ms"], [F.desc("click_count")], n, "place")
            .filter(F.col("place") >= n)
            .select("block_ms", F.col("click_count").alias("bar"))
        )

    def top_ads(
        self, blocks: DataFrame, thresholds: DataFrame, n: int = DEFAULT_TOP_N
    ) -> DataFrame:
        """Return the ``n`` most-clicked ads of every non-empty window.

        An ad whose block total is below the block's threshold cannot rank in any of its windows.
        This prunes the long tail before panes are exploded into windows, without changing results.
        """
        block_total = F.sum("click_count").over(Window.partitionBy("block_ms", "ad_id"))
        first_end = F.greatest(self._enters(), F.col("block_ms"))
        last_end = F.least(self._leaves(), self._block_end()) - self.slide_ms
        windows = (
            lookup_join(blocks, thresholds, ["block_ms"], "left")
            .withColumn("may_rank", block_total >= F.coalesce("bar", F.lit(0)))
            .filter(F.col("may_rank") & (first_end <= last_end))
            .withColumn(
                "window_end_ms",
                F.explode(interval_starts(first_end, last_end, self.slide_ms)),
            )
        )
        counts = count_by(windows, "block_ms", "ad_id", "window_end_ms")
        return top_ads(counts, ("window_end_ms",), n)

    @property
    def _reach_ms(self) -> int:
        return self.length_ms + self.block_width_ms

    def _enters(self) -> Column:
        """Return the end of the first window that contains the pane."""
        return F.col("pane_ms") + self.slide_ms

    def _leaves(self) -> Column:
        """Return the end of the first window that no longer contains the pane."""
        return self._enters() + self.length_ms

    def _block_end(self) -> Column:
        return F.col("block_ms") + self.block_width_ms


def sliding_counts(
    clicks: DataFrame,
    keys: Sequence[str] = AD_KEY,
    length_ms: int = TREND_MS,
    slide_ms: int = BATCH_MS,
) -> DataFrame:
    """Return each key's ``click_count`` at every ``window_end_ms`` where the count changes."""
    windows = SlidingWindows.for_counts(keys, length_ms, slide_ms)
    deltas = windows.count_steps(windows.in_blocks(windows.pane_counts(clicks)))
    return deltas.filter("step <> 0").drop("step")
