"""Merge and remove byte spans of text, each packed into one integer as ``start << 32 | end``."""

import numpy as np
import pyarrow as pa

from clicktide.llm.arrays import lengths_to_offsets, runs_from_flags
from clicktide.llm.texts import Texts, text_batch_slices

CUT_SCHEMA = "struct<removed: array<struct<start: bigint, end: bigint>>, kept: binary>"
_END = 2**32 - 1


def merge_spans(
    text_ids: np.ndarray, spans: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans within each text. ``text_ids`` are zero-based."""
    starts = np.sort(text_ids << 32 | spans >> 32)
    ends = np.sort(text_ids << 32 | spans & _END)
    run_starts, run_lengths = runs_from_flags(
        starts > np.concatenate([[-1], ends])[:-1]
    )
    starts = starts[run_starts]
    ends = ends[run_starts + run_lengths - 1]
    return starts >> 32, starts << 32 | ends & _END


def remove_spans(
    text: pa.Array, spans: pa.Array, whole_characters: bool = False
) -> pa.Array:
    """Remove each text's spans and return ``CUT_SCHEMA`` structs. Nulls are treated as empty.

    With ``whole_characters``, spans are first expanded to UTF-8 character boundaries.
    """
    batches = (
        _remove_spans_batch(Texts.of(text[rows]), spans[rows], whole_characters)
        for rows in text_batch_slices(text)
    )
    return pa.concat_arrays(list(batches))


def _remove_spans_batch(
    texts: Texts, span_lists: pa.Array, whole_characters: bool
) -> pa.Array:
    indices = np.arange(len(texts) + 1)
    text_ids = indices[:-1].repeat(span_lists.value_lengths().fill_null(0).to_numpy())
    spans = span_lists.flatten().to_numpy()
    if whole_characters:
        spans = _expand_to_char_boundaries(
            spans, texts.data, texts.offsets[text_ids], texts.offsets[text_ids + 1]
        )
    text_ids, spans = merge_spans(text_ids, spans)
    starts = spans >> 32
    ends = spans & _END
    span_offsets = text_ids.searchsorted(indices)

    bounds = (np.column_stack([starts, ends]) + texts.offsets[text_ids, None]).ravel()
    lengths = np.diff(bounds, prepend=0, append=len(texts.data))
    keep_mask = (np.arange(len(lengths)) % 2 == 0).repeat(lengths)
    kept = Texts(
        texts.data[keep_mask],
        texts.offsets - lengths_to_offsets(ends - starts)[span_offsets],
    )

    span_structs = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    removed = pa.ListArray.from_arrays(span_offsets.astype(np.int32), span_structs)
    fields = [removed, kept.to_arrow().cast(pa.binary())]
    return pa.StructArray.from_arrays(fields, ["removed", "kept"])


def _expand_to_char_boundaries(
    spans: np.ndarray, data: np.ndarray, text_starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    """Expand each span to UTF-8 character boundaries, staying within the bounds of its text."""
    bounds = np.array([spans >> 32, spans & _END]) + text_starts
    while True:
        is_mid_char = (
            (text_starts < bounds)
            & (bounds < text_ends)
            & (data.take(bounds, mode="clip") & 0xC0 == 0x80)
        )
        if not is_mid_char.any():
            return (bounds[0] - text_starts) << 32 | (bounds[1] - text_starts)
        bounds += is_mid_char * [[-1], [1]]
