"""Split texts into pieces so that identical windows always fall in pieces with identical anchors.

A *window* is any ``length`` consecutive bytes of a text. Its *anchor* is a substring of slightly
over half its length, selected from the window's content alone using the mod-minimizer scheme
(Groot Koerkamp and Pibiri, 2024). Adjacent windows usually share an anchor, and a run of such
windows is a *piece*. Every window belongs to exactly one piece.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from clicktide.llm.arrays import GOLDEN_RATIO_64, runs_from_flags
from clicktide.llm.texts import Texts, sliding_uint64

# Number of windows per batch, sized to keep the working set in the CPU cache.
_STRIDE = 2**15
_POSITION_MASK = np.uint64(2 * _STRIDE - 1)


class Pieces(NamedTuple):
    """Parallel arrays of each piece's start offset, window count and anchor start offset."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def places(self, text_starts: np.ndarray) -> np.ndarray:
        """Pack each piece into one positive integer, relative to the start of its text."""
        return (
            (self.starts - text_starts) << 16
            | (self.anchors - self.starts) << 8
            | self.windows
        )

    @classmethod
    def at(cls, packed: np.ndarray, text_starts: np.ndarray) -> "Pieces":
        """Unpack the integers produced by ``places``."""
        starts = text_starts + (packed >> 16)
        return cls(starts, packed & 0xFF, starts + (packed >> 8 & 0xFF))


@dataclass(frozen=True)
class Windows:
    length: int

    def __post_init__(self):
        if not 2 <= self.length <= 500:
            raise ValueError("a window must have 2 to 500 bytes")

    @property
    def per_piece(self) -> int:
        """Maximum number of windows per piece."""
        return max(1, (self.length - 5) // 2)

    @property
    def anchor_length(self) -> int:
        return self.length + 1 - self.per_piece

    def piece_length(self, num_windows: np.ndarray | int) -> np.ndarray:
        """Return the number of bytes spanned by ``num_windows`` consecutive windows."""
        return np.asarray(num_windows, np.int64) + self.length - 1

    def pieces(self, texts: Texts) -> Pieces:
        anchor_offsets = self._anchor_offsets(texts.data)
        start_limits = np.maximum(
            texts.offsets[1:] - self.length + 1, texts.offsets[:-1]
        )
        is_start = np.ones(len(anchor_offsets), bool)
        is_start[1:] = anchor_offsets[1:] + 1 != anchor_offsets[:-1]
        for boundaries in (texts.offsets, start_limits):
            is_start[boundaries[boundaries < len(is_start)]] = True
        starts, counts = runs_from_flags(is_start)
        in_bounds = starts < start_limits[texts.owners(starts)]
        starts = starts[in_bounds]
        return Pieces(starts, counts[in_bounds], starts + anchor_offsets[starts])

    def _anchor_offsets(self, data: np.ndarray) -> np.ndarray:
        """Return the offset of each window's anchor from the start of the window."""
        num_seeds = 2 * self.per_piece
        unused_bits = 8 * (8 - (self.length + 1 - num_seeds))
        offsets = np.empty(max(len(data) - self.length + 1, 0), np.uint8)
        values = sliding_uint64(data)
        positions = np.arange(2 * _STRIDE, dtype=np.uint64)
        for start in range(0, len(offsets), _STRIDE):
            count = min(_STRIDE, len(offsets) - start)
            hashes = (
                values[start : start + count + num_seeds - 1] << unused_bits
            ) * GOLDEN_RATIO_64
            minimizers = _sliding_minimum(
                hashes & ~_POSITION_MASK | positions[: len(hashes)], num_seeds
            )
            seed_offsets = (minimizers - positions[:count]).astype(np.uint16)
            offsets[start : start + count] = (
                seed_offsets - seed_offsets // self.per_piece * self.per_piece
            )
        return offsets


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
