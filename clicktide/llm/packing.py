"""Best-fit bin packing of documents into training sequences, with source and cluster constraints.

Only documents longer than a sequence are split (Ding et al., 2024). Chunks are hash-partitioned
into pools of bounded size, which spreads every source and cluster evenly, and each pool is packed
independently, longest chunk first. Identical chunks are assigned to pools round-robin.

Partially filled bins are then pooled by free space and repacked. Each further pass merges the
emptiest bins into at most half as many pools, until a single pool remains.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.llm.texts import word_count
from clicktide.operators.joins import lookup_join
from clicktide.operators.ordered import with_running_total
from clicktide.scratch import ScratchSpace

CAPACITY = 2048
MAX_PER_SOURCE = 4
POOL_SIZE = 4096

_NUMBERING_BATCH_SIZE = 2**16
_CHUNK_COLUMNS = ["serial", "doc_id", "chunk", "doc_offset", "length"]
_ITEM_COLUMNS = [*_CHUNK_COLUMNS, "cluster", "source"]
_PLACEMENT_COLUMNS = [*_ITEM_COLUMNS, "bin_id", "bin_offset", "room"]


def pack_documents(
    docs: DataFrame,
    length: Column | None = None,
    cluster: Column | str = "text",
    source: Column | str = "source",
    capacity: int = CAPACITY,
    max_per_source: int = MAX_PER_SOURCE,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Pack all documents into bins of ``capacity`` tokens.

    ``length`` is a document's token count and defaults to its word count. A bin holds at most one
    chunk per duplicate ``cluster`` (identical texts by default) and at most ``max_per_source``
    chunks per ``source``.

    Returns one row per chunk: ``doc_id``, the zero-based ``chunk`` index, its ``doc_offset`` and
    ``length`` in tokens, ``bin_id``, and its starting ``bin_offset``. Chunks in a bin are contiguous.

    A document with a zero or null length yields one chunk of length 0 with no bin. Null sources and
    clusters are unconstrained. Duplicate rows and rows with a null id are packed like any others.
    """
    length = word_count() if length is None else length
    chunks, num_chunks = _split_into_chunks(
        docs.select(_doc_metadata(cluster, source), length.alias("size")), capacity
    )
    return _assign_bins(chunks, num_chunks, capacity, max_per_source, pool_size).drop(
        "serial"
    )


def build_sequences(
    docs: DataFrame,
    tokens: Column | str,
    cluster: Column | str = "text",
    source: Column | str = "source",
    capacity: int = CAPACITY,
    max_per_source: int = MAX_PER_SOURCE,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Build training sequences from each document's ``tokens``, packed as in ``pack_documents``.

    Returns one row per bin: ``bin_id``, its unpadded ``tokens``, and its ordered ``chunks``, each
    with ``bin_offset``, ``length``, ``doc_id`` and ``doc_offset`` for building attention masks.
    Documents with a null or empty token array are omitted. ``tokens`` is evaluated only once.
    """
    docs = docs.select(_doc_metadata(cluster, source), tokens).toDF("doc", "tokens")
    start, length = (F.col(name).cast("int") for name in ("doc_offset", "length"))
    chunk_tokens = F.slice("tokens", start + 1, length).alias("tokens")
    chunks, num_chunks = _split_into_chunks(
        docs.withColumn("size", F.size("tokens")), capacity, chunk_tokens
    )
    placement = F.struct("bin_offset", "length", "doc_id", "doc_offset").alias("place")
    return (
        _assign_bins(chunks, num_chunks, capacity, max_per_source, pool_size)
        .filter("length > 0")
        .join(chunks.select("serial", "tokens"), "serial")
        .groupBy("bin_id")
        .agg(F.sort_array(F.collect_list(F.struct(placement, "tokens"))).alias("parts"))
        .selectExpr(
            "bin_id", "flatten(parts.tokens) AS tokens", "parts.place AS chunks"
        )
    )


def _doc_metadata(cluster: Column | str, source: Column | str) -> Column:
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    keys = [_key(cluster).alias("cluster"), _key(source).alias("source")]
    return F.struct(doc_id, *keys).alias("doc")


def _split_into_chunks(
    docs: DataFrame, capacity: int, *extra_cols: Column
) -> tuple[DataFrame, int]:
    """Split rows with ``doc`` and ``size`` columns into chunks, each with a unique ``serial``.

    Returns the materialized chunks and their count.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    last_chunk = F.expr(f"greatest(CAST(size AS BIGINT) - 1, 0) DIV {capacity:d}")
    remaining = F.greatest(F.col("size").cast("bigint") - F.col("doc_offset"), F.lit(0))
    return ScratchSpace(docs.sparkSession, "chunks").save_counted(
        docs.withColumn("chunk", F.explode(F.sequence(F.lit(0), last_chunk)))
        .withColumn("doc_offset", F.col("chunk") * capacity)
        .withColumn("length", F.least(remaining, F.lit(capacity)))
        .select("doc.*", "chunk", "doc_offset", "length", *extra_cols)
        .withColumn("serial", F.monotonically_increasing_id())
    )


def _assign_bins(
    chunks: DataFrame,
    num_chunks: int,
    capacity: int,
    max_per_source: int,
    pool_size: int,
) -> DataFrame:
    if max_per_source < 1:
        raise ValueError("max_per_source must be positive")

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        tie_breakers = [
            (name, "ascending") for name in ("doc_id", "chunk", "cluster", "source")
        ]
        pool = pool.sort_by([("length", "descending"), *tie_breakers])
        items = zip(
            pool["length"].to_pylist(),
            _assign_key_bits(pool["source"]),
            _assign_key_bits(pool["cluster"]),
        )
        bins, offsets = np.array(
            list(best_fit(list(items), capacity, max_per_source))
        ).T
        # Best fit is a heuristic, so repacking can use more bins. Only accept it if it uses fewer.
        if "bin_id" in pool.column_names and bins.max() >= len(pool["bin_id"].unique()):
            return pool.select(_PLACEMENT_COLUMNS)
        free_space = np.full(bins.max() + 1, capacity)
        np.subtract.at(free_space, bins, pool["length"].to_numpy())
        placements = [key[0].as_py() << 32 | bins, offsets, free_space[bins]]
        return pa.table(
            [*pool.select(_ITEM_COLUMNS).columns, *placements], _PLACEMENT_COLUMNS
        )

    def pack_all_pools(pooled: DataFrame) -> DataFrame:
        schema = ", ".join(f"{name} bigint" for name in _PLACEMENT_COLUMNS)
        return (
            pooled.repartition(num_partitions, "pool")
            .groupBy("pool")
            .applyInArrow(pack_pool, schema)
        )

    scratch = ScratchSpace(chunks.sparkSession, "bins")
    num_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_pools = max_pools = next_pool_id = max(math.ceil(num_chunks / pool_size), 1)
    packed = pack_all_pools(
        _assign_pools(chunks.filter("length > 0").select(_ITEM_COLUMNS), num_pools)
    )
    finalized = []
    while num_pools > 1:
        pooled, num_pools = _assign_pools_by_free_space(
            scratch.save(packed), pool_size, next_pool_id, max_pools
        )
        finalized.append(pooled.filter(F.isnull("pool")).drop("pool"))
        packed = pack_all_pools(pooled.filter(F.isnotnull("pool")))
        next_pool_id = next_pool_id + num_pools
        max_pools = num_pools // 2
    packed = reduce(DataFrame.union, finalized, packed).select(
        *_CHUNK_COLUMNS, "bin_id", "bin_offset"
    )
    return packed.unionByName(
        chunks.filter("length = 0").select(_CHUNK_COLUMNS), allowMissingColumns=True
    )


def _assign_pools(chunks: DataFrame, num_pools: int) -> DataFrame:
    """Add ``pool`` by hashing each chunk's metadata, distributing duplicates round-robin."""
    chunks = chunks.withColumn(
        "hash", F.xxhash64("doc_id", "chunk", "length", "cluster", "source")
    )
    duplicate_hashes, num_duplicate_hashes = ScratchSpace(
        chunks.sparkSession, "repeats"
    ).save_counted(chunks.groupBy("hash").count().filter("count > 1").select("hash"))
    chunks = chunks.withColumn("repeat", F.lit(1))
    if num_duplicate_hashes:
        duplicates = lookup_join(chunks, duplicate_hashes, ["hash"], "left_semi")
        duplicates = with_running_total(
            duplicates, ["hash"], "serial", "repeat", _NUMBERING_BATCH_SIZE, "repeat"
        )
        chunks = lookup_join(
            chunks, duplicate_hashes, ["hash"], "left_anti"
        ).unionByName(duplicates)
    return chunks.withColumn(
        "pool", (F.pmod("hash", F.lit(num_pools)) + F.col("repeat")) % num_pools
    )


def _assign_pools_by_free_space(
    packed: DataFrame, pool_size: int, first_pool_id: int, max_pools: int
) -> tuple[DataFrame, int]:
    """Assign whole bins to at most ``max_pools`` pools, emptiest first, and count the pools.

    ``pool`` starts at ``first_pool_id``. It is null for full bins and bins beyond the last pool.
    """
    space_bucket = F.when(F.col("room") > 0, F.floor(F.log2("room")))
    bucket_sizes = packed.filter("room > 0").groupBy(space_bucket).count().collect()
    position, total = F.lit(None).cast("bigint"), 0
    for bucket, size in sorted(bucket_sizes, reverse=True):
        offset = F.pmod(F.xxhash64("bin_id"), F.lit(size))
        position = F.when(space_bucket == bucket, total + offset).otherwise(position)
        total = total + size
    pool = F.floor(position / pool_size)
    num_pools = min(math.ceil(total / pool_size), max_pools)
    return (
        packed.withColumn("pool", F.when(pool < num_pools, first_pool_id + pool)),
        num_pools,
    )


class _Bin:
    """Bitmaps of a bin's clusters, and of the sources it holds at least once, twice and so on."""

    def __init__(self, max_per_source: int):
        self.clusters = 0
        self.sources = [0] * max_per_source

    def admits(self, source: int, cluster: int) -> bool:
        return not (self.sources[-1] & source or self.clusters & cluster)

    def add(self, source: int, cluster: int) -> None:
        self.clusters |= cluster
        self.sources[sum(bool(bitmap & source) for bitmap in self.sources)] |= source


def best_fit(
    items: Sequence[tuple[int, int, int]], capacity: int, max_per_source: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin and offset of each (length, source bit, cluster bit), packed in input order.

    Open bins are sorted by residual capacity. The search starts at the first bin with enough space
    and scans forward until one satisfies the constraints. Ties go to the older bin.
    """
    bins: list[_Bin] = []
    open_bins: list[tuple[int, int]] = []
    for length, source, cluster in items:
        for i in range(bisect_left(open_bins, (length, 0)), len(open_bins)):
            if bins[open_bins[i][1]].admits(source, cluster):
                residual, bin_id = open_bins.pop(i)
                break
        else:
            residual, bin_id = capacity, len(bins)
            bins.append(_Bin(max_per_source))
        bins[bin_id].add(source, cluster)
        if residual > length:
            insort(open_bins, (residual - length, bin_id))
        yield bin_id, capacity - residual


def _key(value: Column | str) -> Column:
    return F.when(F.isnotnull(value), F.xxhash64(value))


def _assign_key_bits(keys: pa.ChunkedArray) -> list[int]:
    """Map each distinct key in a pool to a unique single-bit mask, and nulls to 0."""
    indices = keys.combine_chunks().dictionary_encode().indices.to_pylist()
    return [0 if index is None else 1 << index for index in indices]
