"""Shuffle many small records as a few compressed payloads, one row per destination bucket."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from clicktide.llm.arrays import find_runs

PARCEL_SCHEMA = "bucket int, parcel binary"


def serialize_records(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Group a structured array by bucket and compress each group into a ``PARCEL_SCHEMA`` row."""
    order = buckets.astype(np.min_scalar_type(buckets.max(initial=0))).argsort(
        kind="stable"
    )
    records, buckets = records.take(order), buckets[order]
    starts, sizes = find_runs(buckets)
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(records[start : start + size].tobytes())
        for start, size in zip(starts, sizes)
    ]
    return pa.record_batch(
        {
            "bucket": buckets[starts].astype(np.int32),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def shuffle_and_map(
    payloads: DataFrame,
    map_fn: Callable[[int, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Shuffle payloads by bucket and stream each bucket through ``map_fn(bucket, batches)``.

    Buckets are similar in size, so they are assigned to partitions round-robin; hash partitioning
    would cause skew.
    """

    def map_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return map_fn(key[0].as_py(), batches)

    num_partitions = int(payloads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = payloads.repartitionById(num_partitions, "bucket").groupBy("bucket")
    return buckets.applyInArrow(map_bucket, schema)


def deserialize_records(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Decompress each payload and yield its records as an array."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for payload in batch["parcel"]:
            yield np.frombuffer(decompress(payload.as_buffer()), dtype)


def coalesce_arrays(
    arrays: Iterable[np.ndarray], target_bytes: int
) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays until they reach ``target_bytes``. No batch is empty."""
    pending, pending_bytes = [], 0
    for array in arrays:
        pending.append(array)
        pending_bytes += array.nbytes
        if pending_bytes >= target_bytes:
            batch = np.concatenate(pending)
            pending = []
            pending_bytes = 0
            yield batch
    if pending_bytes:
        yield np.concatenate(pending)
