r"""Pre-tokenization for byte-level BPE, which never merges across pre-token boundaries.

This is a vectorized implementation of the following regular expression over byte arrays::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import sys
from collections.abc import Iterable

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

from clicktide.llm.arrays import concat_ranges
from clicktide.llm.texts import Texts

CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
_SURROGATES = range(0xD800, 0xE000)


class PreTokenizer:
    """Split texts into pre-tokens. Each special token is kept whole and ends the preceding segment."""

    def __init__(self, special_tokens: Iterable[str]):
        longest_first = sorted(
            (token.encode() for token in special_tokens), key=len, reverse=True
        )
        self._specials = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")

        # Character classes depend on the Unicode version, so take them from the tokenizers library.
        code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
        all_chars = code_points.tobytes().decode("utf-32-le")
        self._kinds = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
        for char_class, negated_pattern in {
            _LETTER: r"\P{L}+",
            _NUMBER: r"\P{N}+",
            _BLANK: r"\S+",
        }.items():
            self._kinds[
                _code_points(
                    Replace(Regex(negated_pattern), "").normalize_str(all_chars)
                )
            ] = char_class

    def bounds(self, texts: Texts) -> np.ndarray:
        """Return the start offset of each pre-token, followed by the end offset of the last one."""
        data = texts.data
        char_classes = self._byte_kinds(data)
        starts, ends = self._special_spans(texts)
        is_segment_edge = np.zeros(len(data) + 1, bool)
        is_segment_edge[np.concatenate([texts.offsets, starts, ends])] = True
        is_boundary = is_segment_edge.copy()
        is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split off the last whitespace character before non-whitespace; a space joins what follows.
        is_whitespace = char_classes == _BLANK
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_segment_edge[1:-1]
        )
        is_boundary[last_whitespace + 1] = data[last_whitespace] != ord(" ")
        while (is_continuation := data[last_whitespace] & 0xC0 == 0x80).any():
            last_whitespace -= is_continuation
        is_boundary[last_whitespace] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(contraction[1:], start=1):
                matches = matches[~is_segment_edge[matches + offset]]
                matches = matches[data[matches + offset] == byte]
            is_boundary[matches + 1], is_boundary[matches + len(contraction)] = (
                False,
                True,
            )

        is_boundary[concat_ranges(starts + 1, ends - starts - 1)] = False
        return np.flatnonzero(is_boundary)

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character each byte belongs to, or ``_OTHER`` for invalid UTF-8."""
        char_classes = self._kinds[data]
        non_ascii = np.flatnonzero(data > 0x7F)
        code_points = _code_points(
            data[non_ascii].tobytes().decode(errors="surrogateescape")
        )
        is_invalid = (code_points >= _SURROGATES.start) & (
            code_points < _SURROGATES.stop
        )
        widths = np.where(
            is_invalid, 1, 2 + (code_points > 0x7FF) + (code_points > 0xFFFF)
        )
        char_classes[non_ascii] = self._kinds[code_points].repeat(widths)
        return char_classes

    def _special_spans(self, texts: Texts) -> np.ndarray:
        data = texts.data.tobytes()
        offsets = texts.offsets.tolist()
        matches = (
            self._specials.finditer(data, *text_span)
            for text_span in zip(offsets, offsets[1:])
        )
        spans = [match.span() for text_matches in matches for match in text_matches]
        return np.array(spans, np.int64).reshape(-1, 2).T


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
