"""Utilities for processing text columns as flat byte arrays, in batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.llm.arrays import (
    GOLDEN_RATIO_64,
    hash64,
    lengths_to_offsets,
    concat_ranges,
    batch_slices,
)

MAX_BATCH_BYTES = 2**19
MAX_BATCH_ROWS = 1024

# Word delimiters: ASCII space, and tab through carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column. Nulls are treated as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position. Positions must be sorted."""
        return np.arange(len(self)).repeat(
            np.diff(positions.searchsorted(self.offsets))
        )

    def in_word(self) -> np.ndarray:
        """Return a mask of the bytes that are not in ``WHITESPACE_CHARS``."""
        return (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of each word."""
        in_word = self.in_word()
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        return starts, np.flatnonzero(in_word & ~continues_word[1:]) + 1


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each span. Spans must be non-empty."""
    lengths = ends - starts
    block_counts = (lengths + 7) >> 3
    block_indices = concat_ranges(0, block_counts)
    offsets = lengths_to_offsets(block_counts)
    blocks = sliding_uint64(data)[starts.repeat(block_counts) + 8 * block_indices]
    blocks[offsets[1:] - 1] <<= (8 * (8 * block_counts - lengths)).astype(np.uint64)
    sums = np.add.reduceat(
        hash64(blocks + block_indices.view(np.uint64) * GOLDEN_RATIO_64), offsets[:-1]
    )
    return sums + lengths.astype(np.uint64) * GOLDEN_RATIO_64


def text_batch_slices(
    column: pa.Array, max_bytes: int = MAX_BATCH_BYTES, max_rows: int = MAX_BATCH_ROWS
) -> Iterator[slice]:
    """Split a column into slices within both limits. An oversized text gets its own slice."""
    return batch_slices(
        pc.binary_length(column).fill_null(0).to_numpy(), max_bytes, max_rows
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each record batch by applying ``text_batch_slices`` to its ``text`` column."""
    return (
        batch[rows] for batch in batches for rows in text_batch_slices(batch["text"])
    )


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` to size-bounded batches of a text column as a ``return_type`` Arrow UDF."""

    def apply(column: pa.Array) -> pa.Array:
        # Python workers are reused and would otherwise retain their peak memory indefinitely.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(
            [func(column[rows]) for rows in text_batch_slices(column)]
        )

    # Mark the UDF nondeterministic so the optimizer cannot inline it into filters and run it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()(text)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any with the same name."""
    temp_col = "_" * (1 + max(map(len, df.columns)))
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def word_count(text: Column | str = "text") -> Column:
    """Count the words in each text, returning 0 for null."""

    def count_words(column: pa.Array) -> pa.Array:
        texts = Texts.of(column)
        return pa.array(np.diff(texts.words()[0].searchsorted(texts.offsets)))

    return map_text_batches(count_words, "bigint", text)
