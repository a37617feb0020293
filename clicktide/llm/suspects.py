"""Find the pieces of a corpus whose anchor occurs more than once; see ``anchors``.

Only these *candidates* can contain a duplicate window. They are found by shuffling one small
*occurrence* record per piece. On both sides of the shuffle, the occurrences of a repeated anchor
are collapsed into a few *markers*, so no task receives every occurrence of a frequent anchor. There
is one marker per distinct piece, up to a limit. Above it, one marker flags the anchor as *hot*.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.anchors import Windows
from clicktide.llm.arrays import find_runs
from clicktide.llm.parcels import (
    PARCEL_SCHEMA,
    shuffle_and_map,
    coalesce_arrays,
    serialize_records,
    deserialize_records,
)
from clicktide.llm.texts import Texts, split_batches, span_hashes
from clicktide.operators.joins import lookup_join
from clicktide.scratch import ScratchSpace

_BATCH_BYTES = 12 * 2**20
_MARKERS_PER_BATCH = 64

# ``shape`` is a short hash of the piece. Markers have ``place`` 0, and hot anchor markers also have
# ``shape`` 0.
_OCCURRENCE_DTYPE = np.dtype(
    [("anchor", "i8"), ("shape", "u2"), ("row", "i8"), ("place", "i8")]
)
_CANDIDATE_COLUMNS = ("anchor", "row", "place")


def find_duplicate_candidates(
    texts: DataFrame,
    windows: Windows,
    num_buckets: int,
    hot_anchor_threshold: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the candidate locations (``places``) for each ``row`` whose ``text`` has any.

    A location is negated if its anchor occurs in more than roughly ``hot_anchor_threshold``
    distinct pieces.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences = (
            _extract_occurrences(batch, windows, num_buckets)
            for batch in split_batches(batches)
        )
        for records in coalesce_arrays(occurrences, _BATCH_BYTES):
            candidates, pending = _split_candidates(
                records, min(hot_anchor_threshold, _MARKERS_PER_BATCH)
            )
            yield serialize_records(pending, pending["anchor"] >> 32)
            # Known candidates pass through unchanged, in negative buckets keyed by row.
            yield serialize_records(candidates, -1 - candidates["row"] % num_buckets)

    def reduce_bucket(
        bucket: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        pending = np.empty(0, _OCCURRENCE_DTYPE)
        for records in coalesce_arrays(
            deserialize_records(batches, _OCCURRENCE_DTYPE), _BATCH_BYTES
        ):
            if bucket >= 0:
                records, pending = _split_candidates(
                    np.concatenate([pending, records]), hot_anchor_threshold
                )
            yield _to_record_batch(records)
        yield _to_record_batch(pending[pending["shape"] == 0])

    schema = ", ".join(f"{name} bigint" for name in _CANDIDATE_COLUMNS)
    reduced = scratch.save(
        shuffle_and_map(
            texts.mapInArrow(map_partition, PARCEL_SCHEMA), reduce_bucket, schema
        )
    )
    hot_anchors = scratch.save(
        reduced.filter("place = 0").select("anchor", F.lit(-1).alias("sign"))
    )
    candidates = scratch.save(
        lookup_join(reduced.filter("place > 0"), hot_anchors, ["anchor"], "left")
        .select("row", F.expr("place * coalesce(sign, 1)").alias("place"))
        .groupBy("row")
        .agg(F.collect_list("place").alias("places"))
    )
    scratch.keep_only(candidates)
    return candidates


def hash_to_bucket(
    data: np.ndarray, starts: np.ndarray, length: int, num_buckets: int
) -> np.ndarray:
    """Hash fixed-length strings to a bucket id (upper 32 bits) and an in-bucket tag (lower 32)."""
    hashes = span_hashes(data, starts, starts + length)
    return ((hashes >> 32) % num_buckets << 32 | hashes & 0xFFFFFFFF).astype(np.int64)


def _extract_occurrences(
    batch: pa.RecordBatch, windows: Windows, num_buckets: int
) -> np.ndarray:
    texts = Texts.of(batch["text"])
    pieces = windows.pieces(texts)
    text_ids = texts.owners(pieces.starts)
    ends = pieces.starts + windows.piece_length(pieces.windows)
    occurrences = np.empty(len(text_ids), _OCCURRENCE_DTYPE)
    occurrences["anchor"] = hash_to_bucket(
        texts.data, pieces.anchors, windows.anchor_length, num_buckets
    )
    occurrences["shape"] = span_hashes(texts.data, pieces.starts, ends) >> 48 | 1
    occurrences["row"] = batch["row"].to_numpy()[text_ids]
    occurrences["place"] = pieces.places(texts.offsets[text_ids])
    return occurrences


def _split_candidates(
    occurrences: np.ndarray, max_markers: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split occurrences into candidates and pending records (singletons and markers)."""
    order = occurrences["anchor"].argsort()
    _, run_lengths = find_runs(occurrences["anchor"][order])
    is_repeated = np.empty(len(order), bool)
    is_repeated[order] = (run_lengths > 1).repeat(run_lengths)
    repeated = occurrences.compress(is_repeated)

    markers = repeated.take(np.lexsort((repeated["shape"], repeated["anchor"])))
    markers = markers.take(find_runs(markers["anchor"], markers["shape"])[0])
    markers["row"] = markers["place"] = 0
    marker_starts, marker_counts = find_runs(markers["anchor"])
    markers["shape"][marker_starts[marker_counts > max_markers]] = 0
    keep_mask = (markers["shape"][marker_starts] != 0).repeat(marker_counts)
    keep_mask[marker_starts] = True
    pending = np.concatenate(
        [occurrences.compress(~is_repeated), markers.compress(keep_mask)]
    )
    return repeated.compress(repeated["place"] != 0), pending


def _to_record_batch(occurrences: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: np.ascontiguousarray(occurrences[name]) for name in _CANDIDATE_COLUMNS}
    )
