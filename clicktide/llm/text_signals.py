"""Per-document text quality signals: exact counts of symbols and repeated lines and phrases."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from clicktide.llm.arrays import lengths_to_offsets
from clicktide.llm.texts import Texts, map_text_batches

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"

_PHRASE_WORDS = 3
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def text_signals(text: Column | str = "text") -> Column:
    """Compute a struct of ``SIGNALS`` over the full text. All are 0 for null or empty text.

    * ``n_words``: number of words.
    * ``word_chars``: number of code points in those words.
    * ``n_symbols``: number of characters that are in ``SYMBOLS``.
    * ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: number of words covered by a trigram that occurs more than once.
    """
    return map_text_batches(
        _compute_signals,
        f"struct<{', '.join(f'{name}: bigint' for name in SIGNALS)}>",
        text,
    )


def _compute_signals(column: pa.Array) -> pa.Array:
    texts = Texts.of(column)
    starts, ends = texts.words()
    words = Texts(texts.data[texts.in_word()], lengths_to_offsets(ends - starts))
    first_word_idx = starts.searchsorted(texts.offsets)

    def count_per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.flatnonzero(flags).searchsorted(bounds))

    continuation_bytes = count_per_text(texts.data & 0xC0 == 0x80, texts.offsets)
    counts = [
        np.diff(first_word_idx),
        np.diff(words.offsets[first_word_idx]) - continuation_bytes,
        count_per_text(_IS_SYMBOL[texts.data], texts.offsets),
        np.array(
            [_count_duplicate_lines(text) for text in texts.to_arrow().to_pylist()],
            np.int64,
        ),
        count_per_text(
            _in_repeated_phrase(words, texts.owners(starts)), first_word_idx
        ),
    ]
    return pa.StructArray.from_arrays(counts, SIGNALS)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _in_repeated_phrase(words: Texts, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within its text.

    N-grams are dictionary-encoded again after each added word, so their ids never collide.
    """
    word_ids = words.to_arrow().dictionary_encode().indices.to_numpy()
    last_offset = _PHRASE_WORDS - 1
    starts = np.flatnonzero(text_ids[last_offset:] == text_ids[:-last_offset])
    ngram_ids = text_ids[starts]
    for offset in range(_PHRASE_WORDS):
        ngram_keys = pa.array(ngram_ids << 32 | word_ids[starts + offset])
        ngram_ids = ngram_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(words), bool)
    is_covered[starts[:, None] + np.arange(_PHRASE_WORDS)] = True
    return is_covered
