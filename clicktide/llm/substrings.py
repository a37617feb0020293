"""Exact substring deduplication across documents, using suffix arrays.

A suffix array over the whole corpus would not fit on one machine, so suffixes are partitioned by
anchor (see ``anchors``), which always keeps identical windows together:

1. Filter out pieces whose anchor occurs only once; see ``suspects``.
2. Shuffle the remaining pieces by anchor and build a suffix array over each anchor's distinct
   pieces, making identical windows adjacent. Mark those outside the earliest document.
3. Join the marked spans back to their documents.

Hashes are only used for partitioning; matching always compares bytes. Identical pieces are
deduplicated to their earliest copy on both sides of the shuffle, so heavily duplicated text causes
no skew. The windows of a hot anchor (one with many distinct pieces) are partitioned individually.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.anchors import Pieces, Windows
from clicktide.llm.arrays import (
    hash64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    batch_slices,
)
from clicktide.llm.parcels import (
    PARCEL_SCHEMA,
    shuffle_and_map,
    coalesce_arrays,
    serialize_records,
    deserialize_records,
)
from clicktide.llm.spans import CUT_SCHEMA, remove_spans, merge_spans
from clicktide.llm.suffix_array import suffix_arrays
from clicktide.llm.suspects import hash_to_bucket, find_duplicate_candidates
from clicktide.llm.texts import Texts, split_batches, sliding_uint64, with_struct_fields
from clicktide.scratch import ScratchSpace
from clicktide.session import overridden

MIN_LENGTH = 50

# Per-task memory limits: bytes of text per anchor bucket, distinct pieces per anchor, bytes of
# records per batch, and bytes per suffix sort.
BUCKET_BYTES = 8 * 2**20
HOT_ANCHOR_THRESHOLD = 512
_BATCH_BYTES = 8 * 2**20
_SORT_BYTES = 3 * 2**16

# Delete each step's shuffle files once its result is saved, and send Python small Arrow batches.
_LOW_RESOURCE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_SPAN_SCHEMA = "doc_id bigint, row bigint, span bigint"


def cut_duplicate_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    whole_characters: bool = False,
    bucket_bytes: int = BUCKET_BYTES,
    crowd: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every window of ``min_length`` bytes that also occurs under a smaller ``doc_id``.

    Adds or replaces two columns: ``removed``, the maximal removed spans as half-open UTF-8 byte
    ranges of ``text``, and ``kept``, the remaining bytes. With ``whole_characters``, spans are
    expanded to character boundaries. ``bucket_bytes`` and ``crowd`` (the hot anchor threshold) only
    affect performance.

    Every row is returned. Null text is treated as empty. Rows with the same id are not deduplicated
    against each other, and rows with a null id are excluded from matching.

    ``docs`` is read several times and must have a deterministic order, as a stored table does.
    """
    spark = docs.sparkSession
    windows = Windows(min_length)
    key_cols = [
        F.col("doc_id").cast("bigint"),
        F.xxhash64("doc_id", "text").alias("row"),
    ]
    texts = docs.filter(F.isnotnull("doc_id") & (F.octet_length("text") >= min_length))
    texts = texts.select(*key_cols, "text")
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = num_partitions * max(
        round(total_bytes / bucket_bytes / num_partitions), 1
    )

    scratch = ScratchSpace(spark, "substrings")
    matcher = _Matcher(windows, num_buckets)
    with overridden(spark, _LOW_RESOURCE_CONF):
        candidates = find_duplicate_candidates(
            texts.drop("doc_id"), windows, num_buckets, crowd, scratch
        )
        spans = scratch.save(
            matcher.repeated_spans(texts.join(candidates.hint("merge"), "row"))
            .groupBy("doc_id", "row")
            .agg(F.collect_list("span").alias("spans"))
        )
    scratch.keep_only(spans)

    def cut_batch(text: pa.Array, spans: pa.Array) -> pa.Array:
        return remove_spans(text, spans, whole_characters)

    annotated = docs.select(*key_cols, F.struct("*").alias("doc"))
    annotated = annotated.join(spans.hint("merge"), ["doc_id", "row"], "left")
    annotated = with_struct_fields(
        annotated,
        F.arrow_udf(cut_batch, CUT_SCHEMA).asNondeterministic()("doc.text", "spans"),
    )
    updated_doc = (
        F.col("doc")
        .withField("removed", F.col("removed"))
        .withField("kept", F.col("kept"))
    )
    return annotated.select(updated_doc.alias("doc")).select("doc.*")


def deduplicate_substrings(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Replace each document's ``text`` with what remains after ``cut_duplicate_spans``.

    Partially covered characters are removed entirely. Documents that lose all their text are
    dropped. Documents with nothing removed are unchanged, even if their text is null or empty.
    """
    # The struct only records whether the text is null, to avoid shuffling the text twice.
    doc_without_text = (
        F.struct("*").withField("text", F.substring("text", 1, 0)).alias("doc")
    )
    return (
        cut_duplicate_spans(
            docs.select("doc_id", "text", doc_without_text),
            min_length,
            whole_characters=True,
        )
        .withColumn("text", F.concat("doc.text", F.col("kept").cast("string")))
        .filter("size(removed) = 0 OR text != ''")
        .select(F.col("doc").withField("text", F.col("text")).alias("doc"))
        .select("doc.*")
    )


@dataclass(frozen=True)
class _Matcher:
    """Map and reduce sides of the shuffle that groups pieces by anchor."""

    windows: Windows
    buckets: int

    @property
    def record(self) -> np.dtype:
        """The dtype of a piece record, with its content zero-padded to whole 64-bit words."""
        num_words = -(-int(self.windows.piece_length(self.windows.per_piece)) // 8)
        header = [("anchor", "i8"), ("doc_id", "i8"), ("row", "i8"), ("start", "i4")]
        return np.dtype([*header, ("windows", "i4"), ("content", "<u8", (num_words,))])

    def repeated_spans(self, candidates: DataFrame) -> DataFrame:
        return shuffle_and_map(
            candidates.mapInArrow(self._send, PARCEL_SCHEMA),
            self._receive,
            _SPAN_SCHEMA,
        )

    def _send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_arrays = (
            pieces
            for batch in split_batches(batches)
            for pieces in self._excerpts(batch)
        )
        for records in coalesce_arrays(piece_arrays, _BATCH_BYTES):
            earliest, duplicates = _split_duplicates(records)
            yield serialize_records(earliest, earliest["anchor"] >> 32)
            # Known duplicates pass through with zeroed content, in negative buckets keyed by row.
            duplicates["anchor"] = duplicates["content"] = 0
            duplicates = duplicates.take(
                np.lexsort((duplicates["start"], duplicates["row"]))
            )
            yield serialize_records(duplicates, -1 - duplicates["row"] % self.buckets)

    def _receive(
        self, bucket: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        earliest = np.empty(0, self.record)
        for records in coalesce_arrays(
            deserialize_records(batches, self.record), _BATCH_BYTES
        ):
            if bucket >= 0:
                earliest, records = _split_duplicates(
                    np.concatenate([earliest, records])
                )
            yield self._spans(records, np.arange(len(records)), 0, records["windows"])
        for pieces in self._contested(earliest):
            piece_indices, window_offsets = self._repeated_windows(pieces).nonzero()
            yield self._spans(pieces, piece_indices, window_offsets, 1)

    def _excerpts(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield the records of candidate pieces, with one piece per window for hot anchors."""
        texts = Texts.of(batch["text"])
        locations = batch["places"].flatten().to_numpy()
        text_ids = np.arange(len(texts)).repeat(
            batch["places"].value_lengths().to_numpy()
        )
        starts, window_counts, anchors = Pieces.at(
            np.abs(locations), texts.offsets[text_ids]
        )
        # Rows with colliding hashes also receive each other's locations, so check the bounds.
        in_bounds = (
            starts + self.windows.piece_length(window_counts)
            <= texts.offsets[text_ids + 1]
        )
        width = self.record["content"].itemsize
        view = sliding_window_view(
            np.concatenate([texts.data, np.zeros(width, np.uint8)]), width
        )

        def build_records(
            text_ids, starts, window_counts, anchors, anchor_length: int
        ) -> np.ndarray:
            pieces = np.empty(len(starts), self.record)
            pieces["anchor"] = hash_to_bucket(
                texts.data, anchors, anchor_length, self.buckets
            )
            for name in ("doc_id", "row"):
                pieces[name] = batch[name].to_numpy()[text_ids]
            pieces["start"], pieces["windows"] = (
                starts - texts.offsets[text_ids],
                window_counts,
            )
            content_mask = np.tri(width + 1, width, -1, np.uint8)[
                self.windows.piece_length(window_counts)
            ]
            pieces["content"] = (view[starts] * content_mask).view("<u8")
            return pieces

        for chunk in batch_slices(window_counts, _BATCH_BYTES // self.record.itemsize):
            idx = chunk.start + np.flatnonzero(
                in_bounds[chunk] & (locations[chunk] > 0)
            )
            length = self.windows.anchor_length
            yield build_records(
                text_ids[idx], starts[idx], window_counts[idx], anchors[idx], length
            )
            idx = chunk.start + np.flatnonzero(
                in_bounds[chunk] & (locations[chunk] < 0)
            )
            window_starts = concat_ranges(starts[idx], window_counts[idx])
            yield build_records(
                text_ids[idx].repeat(window_counts[idx]),
                window_starts,
                1,
                window_starts,
                self.windows.length,
            )

    def _contested(self, pieces: np.ndarray) -> Iterator[np.ndarray]:
        """Yield pieces whose anchor occurs in multiple documents, batched by anchor group size."""
        run_starts, run_lengths = find_runs(pieces["anchor"])
        doc_ids = pieces["doc_id"]
        is_shared = np.minimum.reduceat(doc_ids, run_starts) < np.maximum.reduceat(
            doc_ids, run_starts
        )
        order = np.flatnonzero(is_shared)[run_lengths[is_shared].argsort()]
        run_starts = run_starts[order]
        run_lengths = run_lengths[order]
        for chunk in batch_slices(run_lengths, _SORT_BYTES // self.windows.length):
            yield pieces.take(concat_ranges(run_starts[chunk], run_lengths[chunk]))

    def _repeated_windows(self, pieces: np.ndarray) -> np.ndarray:
        """Return a (piece, window) mask of the windows that also occur in an earlier document."""
        run_starts, run_lengths = _equal_runs(pieces)
        distinct = pieces.take(run_starts)
        lengths = self.windows.piece_length(distinct["windows"])
        padded = np.ascontiguousarray(distinct["content"]).view(np.uint8)
        data = padded[np.arange(padded.shape[1]) < lengths[:, None]]
        offsets = lengths_to_offsets(lengths)
        anchor_bounds = np.append(find_runs(distinct["anchor"])[0], len(distinct))
        suffixes = suffix_arrays(Texts(data, offsets[anchor_bounds]))

        piece_indices = np.arange(len(distinct)).repeat(lengths)[suffixes]
        is_window = (
            suffixes - offsets[piece_indices] < distinct["windows"][piece_indices]
        )
        suffixes, piece_indices = suffixes[is_window], piece_indices[is_window]
        values = sliding_uint64(data)
        length = self.windows.length
        window_keys = [
            values[suffixes + i] << 8 * max(i + 8 - length, 0)
            for i in range(0, length, 8)
        ]
        group_starts, group_sizes = find_runs(*window_keys)
        doc_ids = distinct["doc_id"][piece_indices]
        is_duplicate = doc_ids > np.minimum.reduceat(doc_ids, group_starts).repeat(
            group_sizes
        )

        duplicate_mask = np.zeros((len(distinct), self.windows.per_piece), bool)
        duplicate_mask[piece_indices, suffixes - offsets[piece_indices]] = is_duplicate
        return duplicate_mask.repeat(run_lengths, axis=0)

    def _spans(
        self,
        pieces: np.ndarray,
        piece_indices: np.ndarray,
        window_offsets,
        window_counts,
    ) -> pa.RecordBatch:
        """Return merged byte spans covering the given range of windows in each selected piece."""
        order = np.lexsort((pieces["doc_id"], pieces["row"]))
        run_starts, run_lengths = find_runs(
            pieces["row"][order], pieces["doc_id"][order]
        )
        text_ids = np.empty(len(pieces), np.int64)
        text_ids[order] = order[run_starts].repeat(run_lengths)
        starts = pieces["start"][piece_indices].astype(np.int64) + window_offsets
        ends = starts + self.windows.piece_length(window_counts)
        text_ids, spans = merge_spans(text_ids[piece_indices], starts << 32 | ends)
        doc_ids = pieces["doc_id"][text_ids]
        row_hashes = pieces["row"][text_ids]
        return pa.record_batch({"doc_id": doc_ids, "row": row_hashes, "span": spans})


def _split_duplicates(pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split pieces into earliest occurrences and their duplicates in later documents.

    Both outputs are sorted by anchor and content hash.
    """
    content = pieces["content"]
    hashes = hash64(content @ (hash64(np.arange(content.shape[1])) | 1))
    pieces = pieces.take(
        (pieces["anchor"].astype(np.uint64) << 32 | hashes >> 32).argsort()
    )
    run_starts, run_lengths = _equal_runs(pieces)
    is_duplicate = pieces["doc_id"] > np.minimum.reduceat(
        pieces["doc_id"], run_starts
    ).repeat(run_lengths)
    return pieces.compress(~is_duplicate), pieces.compress(is_duplicate)


def _equal_runs(pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return find_runs(pieces["anchor"], pieces["windows"], *pieces["content"].T)
