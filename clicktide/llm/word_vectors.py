"""Word vectors by random indexing (Kanerva et al., 2000), and pooled document embeddings.

Every term has a fixed, sparse *index vector* with a few random entries of 1 or -1. Its *context
vector* is the sum of its neighbours' index vectors across the corpus, so terms that occur in
similar contexts get similar vectors. The sums need no vocabulary and can be merged in any order.

Each word yields two terms: its spelling and its word shape, such as "an uppercase letter, lowercase
letters and a comma". The shape provides a signal for words too rare to learn a vector for. Terms
are hashed into a fixed number of slots, so the vectors have the same size for any corpus.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.arrays import hash64
from clicktide.llm.parcels import PARCEL_SCHEMA, serialize_records, deserialize_records
from clicktide.llm.texts import Texts, split_batches, span_hashes

DIMENSIONS = 48
SPELLING_SLOTS = 2**15
SHAPE_SLOTS = 2**12
SLOTS = SPELLING_SLOTS + SHAPE_SLOTS

# Document embedding size: three statistics each for spellings and shapes, plus the log word count.
POOLED_WIDTH = 2 * 3 * DIMENSIONS + 1

_INDEX_ENTRIES = 2
_SUM_BUCKETS = 64
_SUM_FAN_IN = 256


def _byte_class(byte: int) -> int:
    """Map lowercase or non-ASCII to "a", uppercase to "A" and digits to "0"; keep other bytes."""
    if byte > 0x7F or chr(byte).islower():
        return ord("a")
    if chr(byte).isupper():
        return ord("A")
    return ord("0") if chr(byte).isdigit() else byte


_BYTE_CLASSES = np.array([_byte_class(byte) for byte in range(256)], np.uint8)


def extract_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's document index, hash, and spelling and shape slots."""
    starts, ends = texts.words()
    word_hashes = span_hashes(texts.data, starts, ends)

    # A shape is a word's byte classes, with each run of one class collapsed to a single byte.
    classes = _BYTE_CLASSES[texts.data]
    is_run_start = np.ones(len(classes) + 1, bool)
    is_run_start[1:-1] = classes[1:] != classes[:-1]
    is_run_start[starts] = True
    run_index = is_run_start.cumsum() - 1
    shape_hashes = span_hashes(
        classes[is_run_start[:-1]], run_index[starts], run_index[ends]
    )

    slots = [word_hashes % SPELLING_SLOTS, SPELLING_SLOTS + shape_hashes % SHAPE_SLOTS]
    return texts.owners(starts), word_hashes, np.array(slots, np.int64)


def index_vectors(offset: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the dimensions and signs of each slot's nonzero entries at a context ``offset``."""
    hashes = hash64(np.arange(_INDEX_ENTRIES * SLOTS) * 3 + offset + 1).reshape(
        _INDEX_ENTRIES, SLOTS
    )
    return (hashes % DIMENSIONS).astype(np.int64), np.where(hashes >> 63, 1, -1)


def context_sums(docs: DataFrame) -> np.ndarray:
    """Sum the index vectors of each slot's neighbours over the ``text`` column.

    Each task computes partial sums, which are merged in a two-level tree aggregation.
    """
    size = SLOTS * DIMENSIONS

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size, np.int64)
        left_index = index_vectors(-1)
        right_index = index_vectors(1)
        for chunk in split_batches(batches):
            doc_ids, _, slots = extract_terms(Texts.of(chunk["text"]))
            bigram_starts = np.flatnonzero(doc_ids[1:] == doc_ids[:-1])
            left = slots[:, bigram_starts].ravel()
            right = slots[:, bigram_starts + 1].ravel()
            for target, context, index in (
                (right, left, left_index),
                (left, right, right_index),
            ):
                for dimensions, signs in zip(*index):
                    np.add.at(
                        sums, target * DIMENSIONS + dimensions[context], signs[context]
                    )
        if sums.any():
            yield serialize_records(
                sums, np.arange(_SUM_BUCKETS).repeat(size // _SUM_BUCKETS)
            )

    def merge_partial_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(deserialize_records(batches, np.int64))
        yield serialize_records(total, np.full(len(total), key[0].as_py()))

    bucket_sums = (
        docs.select("text")
        .mapInArrow(sum_partition, PARCEL_SCHEMA)
        .withColumn("branch", F.floor(F.spark_partition_id() / _SUM_FAN_IN))
        .groupBy("bucket", "branch")
        .applyInArrow(merge_partial_sums, PARCEL_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(merge_partial_sums, PARCEL_SCHEMA)
    )
    sums = list(
        deserialize_records(
            bucket_sums.toArrow().sort_by("bucket").to_batches(), np.int64
        )
    )
    return np.concatenate(sums or [np.zeros(size, np.int64)]).reshape(SLOTS, DIMENSIONS)


def fit_word_vectors(docs: DataFrame) -> np.ndarray:
    """Fit one unit vector per slot from its normalised context vector and its own index vector."""
    index_matrix = np.zeros((SLOTS, DIMENSIONS), np.float32)
    for dimensions, signs in zip(*index_vectors(0)):
        index_matrix[np.arange(SLOTS), dimensions] = signs
    return _l2_normalise(
        _l2_normalise(context_sums(docs).astype(np.float32))
        + _l2_normalise(index_matrix) / 2
    )


def pool_word_vectors(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return one embedding of size ``POOLED_WIDTH`` per text, all zeros if it has no words.

    For both spellings and shapes, it holds the mean and standard deviation of the word vectors,
    and the part of their mean square due to repetition: doubled words and repeated bigrams.
    """
    texts = Texts.of(column)
    doc_ids, hashes, slots = extract_terms(texts)
    prev_hashes = np.where(doc_ids == np.roll(doc_ids, 1), np.roll(hashes, 1), 0)
    prev_hashes[:1] = 0
    is_repeat = np.ones(len(doc_ids), bool)
    is_repeat[
        np.unique(hash64(prev_hashes + hash64(doc_ids)) + hashes, return_index=True)[1]
    ] = False
    is_repeat |= prev_hashes == hashes

    pooled = np.zeros((len(texts), POOLED_WIDTH), np.float32)
    bounds = doc_ids.searchsorted(np.arange(len(texts) + 1))
    for row in np.flatnonzero(np.diff(bounds)):
        word_slice = slice(bounds[row], bounds[row + 1])
        pooled[row] = _pooled_statistics(
            vectors, slots[:, word_slice].T, is_repeat[word_slice]
        )
    return pooled


def _pooled_statistics(
    vectors: np.ndarray, slots: np.ndarray, is_repeat: np.ndarray
) -> np.ndarray:
    word_count, chunk_size = len(slots), 4096
    mean = np.zeros(2 * DIMENSIONS)
    mean_squares = np.zeros((2, 2 * DIMENSIONS))
    for start in range(0, word_count, chunk_size):
        chunk = vectors.take(slots[start : start + chunk_size], axis=0).reshape(
            -1, 2 * DIMENSIONS
        )
        weights = np.ones((2, len(chunk)), np.float32)
        weights[1] = is_repeat[start : start + chunk_size]
        mean += weights[0] @ chunk / word_count
        mean_squares += weights @ np.square(chunk, out=chunk) / word_count
    stddev = np.sqrt(np.maximum(mean_squares[0] - mean**2, 0))
    return np.concatenate([mean, stddev, mean_squares[1], [np.log1p(word_count)]])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
