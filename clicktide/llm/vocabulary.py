"""Byte-level BPE vocabularies, loaded from the JSON files of the tokenizers library."""

import json
import math
from dataclasses import dataclass, field
from pathlib import Path

from clicktide.llm.pieces import PreTokenizer

_BYTE = (-1, -1, -1)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary and its merge rules.

    ``spellings`` maps token ids to bytes, and ``specials`` maps added tokens to their ids.
    ``ranks`` holds the rank of each mergeable pair. ``origins`` maps every token reachable through
    merges to its ``(rank, left, right)``; single-byte tokens have rank -1.
    """

    spellings: list[bytes]
    specials: dict[bytes, int]
    splitter: PreTokenizer
    ranks: dict[tuple[int, int], int] = field(default_factory=dict)
    origins: dict[int, tuple[int, int, int]] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a tokenizer file, raising ``ValueError`` unless it is plain byte-level BPE."""
        tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(tokenizer):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        token_ids = tokenizer["model"]["vocab"]
        byte_decoder = _byte_alphabet()
        added_tokens = {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }
        special_tokens = {
            text.encode(): token_id for text, token_id in added_tokens.items()
        }
        id_to_bytes = {
            token_id: content for content, token_id in special_tokens.items()
        }
        for text, token_id in token_ids.items():
            id_to_bytes.setdefault(
                token_id, text.translate(byte_decoder).encode("latin-1", "replace")
            )
        token_bytes = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]
        vocabulary = cls(token_bytes, special_tokens, PreTokenizer(added_tokens))

        vocabulary.origins.update(
            {token_ids[chr(codepoint)]: _BYTE for codepoint in byte_decoder}
        )
        for rank, merge in enumerate(tokenizer["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            vocabulary._learn(
                rank, token_ids[left], token_ids[right], token_ids[left + right]
            )
        return vocabulary

    def compatible(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to exactly those tokens.

        Undoes their merges in reverse rank order, checking that no pair spanning the boundary
        could have merged first. Merges of equal rank apply from left to right.
        """
        rank_limit = math.inf
        while self.ranks.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_tail = self.origins[left]
            right_rank, right_head, _ = self.origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_head
            else:
                return True
        return False

    def _learn(self, rank: int, left: int, right: int, merged: int) -> None:
        if (
            left in self.origins
            and right in self.origins
            and self.compatible(left, right)
        ):
            self.origins[merged] = (rank, left, right)
            self.ranks[left, right] = rank


def _byte_alphabet() -> dict[int, int]:
    """Map the code points used in tokenizer files to byte values.

    Visible Latin-1 bytes keep their own code point; the rest are numbered from 256.
    """
    remapped = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    visible = {byte: byte for byte in range(256) if byte not in remapped}
    return visible | dict(enumerate(remapped, start=256))


def _is_plain_byte_bpe(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or tokenizer.get("normalizer"))
        and not any(model.get(option) for option in unsupported)
        and not any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in tokenizer["added_tokens"]
        )
    )
