"""Size-balanced sharding by range partitioning on sampled splitters.

Records are sorted by group hash and then by id. Keys are sampled in proportion to record size, and
the sample's quantiles become the range boundaries. Oversized ranges are resampled and subdivided,
so even a heavily skewed group is spread over many tasks. If enough records share a group and id to
overfill a range, a unique tie-breaker is first appended to the keys.
A shard is a run of consecutive ranges; a range that crosses shards is split at the record level.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.llm.arrays import lengths_to_offsets
from clicktide.scratch import ScratchSpace

RANGES_PER_SHARD = 16
RANGE_BYTES = 64 * 2**20
SAMPLES_PER_RANGE = 16

# Bounds the size of the sample and the range table. Past this limit, ranges get larger instead.
MAX_RANGES = 2**16

# Per-row overhead added to each record's size, so that a range of empty records is bounded too.
_ROW_BYTES = 64


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column | str,
    group: Column | str,
    samples_per_range: int = SAMPLES_PER_RANGE,
) -> DataFrame:
    """Add or replace the zero-based ``shard`` and ``slot``, the consecutive row index within it.

    Each shard's total ``size`` is within one record of an equal share. Records in the same
    ``group`` are contiguous, ordered by ``doc_id``, and split only at shard boundaries. The result
    does not depend on the sample or on how the input is partitioned.

    All rows are preserved, and duplicate rows get distinct slots. A size that is null or below 1
    counts as 1. Null is treated as an ordinary group, and null ids sort first within their group.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = F.greatest(size, F.lit(1)).cast("bigint").alias("size")
    sortable_id = F.col("doc_id").cast("bigint").bitwiseXOR(F.lit(-(2**63)))
    key = _encode_sort_key(F.xxhash64(group), sortable_id).alias("key")
    records = df.select(key, size, F.struct("*").alias("row"))
    scratch = ScratchSpace(df.sparkSession, "shards")
    keys = scratch.save(records.drop("row"))
    splitters, range_stats = choose_ranges(
        keys, num_shards * RANGES_PER_SHARD, samples_per_range
    )
    if any(range_stats["is_tied"].to_pylist()):
        # Generated ids are only stable once materialized. The dash keeps null ids sorting first.
        tie_breaker = _encode_sort_key(F.col("size"), F.monotonically_increasing_id())
        records = scratch.save(
            records.withColumn("key", F.concat_ws("-", "key", tie_breaker))
        )
        keys = records.drop("row")
        splitters, range_stats = choose_ranges(
            keys, num_shards * RANGES_PER_SHARD, samples_per_range
        )

    byte_offsets, row_offsets = (
        lengths_to_offsets(range_stats[name].to_numpy()) for name in ("bytes", "rows")
    )
    range_offsets = {
        "range": range_stats["range"],
        "offset": byte_offsets[:-1],
        "position": row_offsets[:-1],
    }
    range_offsets = df.sparkSession.createDataFrame(pa.table(range_offsets))
    shard_expr = f"CAST(2 * offset - size AS DECIMAL(20)) * {num_shards:d} DIV {2 * byte_offsets[-1] or 1}"

    def with_shard_position(keyed_df: DataFrame) -> DataFrame:
        """Add each record's global position and assign it to the shard containing its midpoint."""
        window = Window.partitionBy("range").orderBy("key", "size")
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return (
            keyed_df.withColumn("range", _range_id(splitters))
            .join(F.broadcast(range_offsets), "range")
            .withColumn("offset", F.col("offset") + F.sum("size").over(window))
            .withColumn("position", F.col("position") + F.row_number().over(window))
            .withColumn("shard", F.expr(shard_expr).cast("int"))
        )

    shard_starts = (
        with_shard_position(keys).groupBy("shard").agg(F.min("position").alias("first"))
    )
    slot = F.col("position") - F.col("first")
    output_row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", slot)
        .alias("row")
    )
    return (
        with_shard_position(records)
        .join(F.broadcast(shard_starts), "shard")
        .select(output_row)
        .select("row.*")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with each file sorted by ``slot``."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def choose_ranges(
    keys: DataFrame, min_ranges: int, samples_per_range: int = SAMPLES_PER_RANGE
) -> tuple[np.ndarray, pa.Table]:
    """Return splitters for (``key``, ``size``) rows, and the ``bytes`` and ``rows`` per ``range``.

    No resulting range exceeds twice the target weight unless it holds a single key. Such a range is
    flagged ``is_tied`` if it has multiple rows.
    """
    keys = keys.withColumn("weight", F.col("size") + _ROW_BYTES)
    total_weight = keys.agg(F.sum("weight")).first()[0] or 1
    target_weight = total_weight / min(
        max(min_ranges, total_weight // RANGE_BYTES), MAX_RANGES
    )
    weight_per_sample = target_weight / samples_per_range

    splitters, keys_to_split = np.empty(0, "S"), keys
    for seed in count():
        sample = (
            keys_to_split.filter(
                F.rand(seed << 32) * weight_per_sample < F.col("weight")
            )
            .groupBy("key")
            .agg(F.sum(F.greatest("weight", F.lit(weight_per_sample))).alias("weight"))
        )
        splitters = np.union1d(
            splitters, _quantiles(sample.toArrow().sort_by("key"), target_weight)
        )
        keys_with_range = keys.withColumn("range", _range_id(splitters))
        exceeds_limit = F.sum("weight") > 2 * target_weight
        aggregations = [
            F.sum("size").alias("bytes"),
            F.count("*").alias("rows"),
            (exceeds_limit & (F.min("key") < F.max("key"))).alias("is_overfull"),
            (exceeds_limit & (F.count("*") > 1)).alias("is_tied"),
        ]
        range_stats = keys_with_range.groupBy("range").agg(*aggregations).toArrow()
        oversized_ranges = (
            range_stats["range"].filter(range_stats["is_overfull"]).to_pylist()
        )
        if not oversized_ranges:
            return splitters, range_stats.sort_by("range")
        keys_to_split = keys_with_range.filter(F.col("range").isin(oversized_ranges))


def _encode_sort_key(*cols: Column) -> Column:
    """Encode integer columns as a hex string that sorts in unsigned order, skipping nulls."""
    return F.concat_ws("", *(F.lpad(F.hex(col), 16, "0") for col in cols))


def _quantiles(sample: pa.Table, target_weight: float) -> np.ndarray:
    """Return the keys at each multiple of ``target_weight``. A heavier key gets its own range."""
    keys = np.array(sample["key"].to_pylist(), "S")
    weights = sample["weight"].to_numpy()
    is_boundary = np.diff(weights.cumsum() // target_weight, prepend=0) > 0
    return np.concatenate(
        [keys[is_boundary], np.char.add(keys[weights > target_weight], b"!")]
    )


def _range_id(splitters: np.ndarray) -> Column:
    def search(keys: pa.Array) -> pa.Array:
        return pa.array(
            splitters.searchsorted(np.array(keys.to_pylist(), "S"), "right")
        )

    return F.arrow_udf(search, "bigint").asNondeterministic()("key")
