"""Byte-pair encoding by dynamic programming over prefixes (van Antwerpen and Neubeck, 2024).

A token sequence is the encoding of its bytes if and only if all adjacent pairs are compatible. Each
prefix of a text therefore has exactly one valid last token: the one that ends there and is
compatible with the last token of the prefix preceding it. An Aho-Corasick automaton finds the
tokens that are suffixes of each prefix, and the ids are recovered by backtracking through the table
of last tokens.

Texts are encoded within their input partitions, so no shuffle is needed.
"""

from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.llm.arrays import lengths_to_offsets, batch_slices
from clicktide.llm.texts import Texts, text_batch_slices
from clicktide.llm.vocabulary import Vocabulary

_BATCH_BYTES = 2**21
_PIECE_CACHE_SIZE = 600_000
_PAIR_CACHE_SIZE = 2**16
_ID_BYTES = 4


def encode(vocabulary: Vocabulary, text: Column | str = "text") -> Column:
    """Encode text as token ids, mapping added tokens to their own ids. Null gives an empty array."""

    def encode_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            slices = text_batch_slices(batch, _BATCH_BYTES, len(batch))
            yield pa.concat_arrays(
                [encoder.encode(Texts.of(batch[rows])) for rows in slices]
            )

    return F.arrow_udf(encode_all, "array<int>").asNondeterministic()(text)


def decode(vocabulary: Vocabulary, ids: Column | str = "ids") -> Column:
    """Decode an array of token ids to text, including added tokens.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    bytes become replacement characters.
    """
    decoder = Decoder(vocabulary)

    def decode_all(batch: pa.Array) -> pa.Array:
        slices = batch_slices(
            batch.value_lengths().fill_null(0).to_numpy(), _BATCH_BYTES // _ID_BYTES
        )
        return pa.concat_arrays([decoder.decode(batch[rows]) for rows in slices])

    return F.arrow_udf(decode_all, "string")(ids)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode each row's ``text``, returning ``doc_id``, ``ids`` and ``decoded``.

    Equivalent to ``encode`` followed by ``decode``, but uses one Python worker instead of two.
    """

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        decoder = Decoder(vocabulary)
        for batch in batches:
            for rows in text_batch_slices(batch["text"], _BATCH_BYTES, len(batch)):
                ids = encoder.encode(Texts.of(batch["text"][rows]))
                columns = {"doc_id": batch["doc_id"][rows], "ids": ids}
                yield pa.record_batch({**columns, "decoded": decoder.decode(ids)})

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(
        encode_and_decode, "doc_id bigint, ids array<int>, decoded string"
    )


class Decoder:
    def __init__(self, vocabulary: Vocabulary):
        self._unknown = len(vocabulary.spellings)
        self._spellings = pa.array([*vocabulary.spellings, b""], pa.large_binary())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy().astype(np.uint64)
        tokens = Texts.of(self._spellings.take(np.minimum(ids, self._unknown)))
        list_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        raw_texts = (
            Texts(tokens.data, tokens.offsets[list_offsets]).to_arrow().to_pylist()
        )
        return pa.array(
            [raw.decode(errors="replace") for raw in raw_texts], pa.string()
        )


class Encoder:
    """Per-task BPE encoder with bounded caches of recent pieces and token pairs."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._suffixes = ahocorasick.Automaton()
        for token in vocabulary.origins:
            token_text = vocabulary.spellings[token].decode("latin-1")
            self._suffixes.add_word(token_text, (token, len(token_text)))
        self._suffixes.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(vocabulary.compatible)
        self._specials = {
            raw: array("i", [token]).tobytes()
            for raw, token in vocabulary.specials.items()
        }
        self._known = dict(self._specials)

    def encode(self, texts: Texts) -> pa.Array:
        """Encode each distinct piece once, then use Arrow to copy its ids to every occurrence."""
        if len(self._known) > _PIECE_CACHE_SIZE:
            self._known = dict(self._specials)
        bounds = self._vocabulary.splitter.bounds(texts)
        cache = self._known
        pieces = Texts(texts.data, bounds).to_arrow().dictionary_encode()
        encoded = [
            cache.get(piece) or cache.setdefault(piece, self._piece_ids(piece))
            for piece in pieces.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids = Texts.of(pa.array(encoded, pa.large_binary()).take(pieces.indices))
        offsets = ids.offsets[bounds.searchsorted(texts.offsets)] // _ID_BYTES
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids.data.view(np.int32)
        )

    def _piece_ids(self, piece: bytes) -> bytes:
        last_tokens, backpointers = [-1], [0]
        for end, (token, length) in self._suffixes.iter(piece.decode("latin-1")):
            if len(last_tokens) == end + 1:
                start = end + 1 - length
                if not start or self._compatible(last_tokens[start], token):
                    last_tokens.append(token)
                    backpointers.append(start)
        ids, end = array("i"), len(piece)
        while end:
            ids.append(last_tokens[end])
            end = backpointers[end]
        return ids[::-1].tobytes()
