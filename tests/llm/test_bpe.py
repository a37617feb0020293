"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clicktide.llm import queries
from clicktide.llm.bpe import Encoder, decode, encode, round_trip
from clicktide.llm.texts import Texts
from clicktide.llm.vocabulary import Vocabulary
from tests.llm.corpora import (
    with_conflicting_columns,
    make_documents_df,
    make_edge_case_rows,
)
from tests.support import to_multiset

# Synthetic fragments that exercise pre-tokenization boundaries.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\u200b'sSt0٣½.-=éßя中\N{GRINNING FACE}\u0301",
    *[
        "  ",
        "\n\n",
        "'ll",
        "'re",
        "the",
        "aaa",
        "000",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ],
]


@pytest.fixture(scope="module")
def path() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def vocabulary(path) -> Vocabulary:
    return Vocabulary.load(path)


@pytest.fixture(scope="module")
def agree(library, vocabulary):
    encoder = Encoder(vocabulary)

    def assert_matches_reference(texts: list[str]) -> None:
        actual = encoder.encode(Texts.of(pa.array(texts, pa.string()))).to_pylist()
        expected = library.encode_batch(texts, add_special_tokens=False)
        assert [
            text
            for text, a, b in zip(texts, actual, expected, strict=True)
            if a != b.ids
        ] == []

    return assert_matches_reference


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4)
)
def test_token_boundaries_match_reference(agree, texts):
    agree(texts)


def test_concatenated_tokens_and_long_runs_match_reference(agree, vocabulary):
    rng = random.Random(1)
    words = [token.decode() for token in vocabulary.spellings if token.isalpha()]
    agree(["".join(rng.choices(words, k=4)) for _ in range(3000)])
    agree(
        [
            unit * count
            for unit in ("a", "-", "0", "ab", "=-", " ", "\n")
            for count in range(140)
        ]
    )


def test_all_unicode_scripts_match_reference(agree):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 37),
    ]
    agree([f"a{chr(code_point)}'s 1{chr(code_point)}" for code_point in code_points])


def test_edge_case_rows_round_trip(spark, library, vocabulary):
    docs = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows())
    ).withColumn("ids", encode(vocabulary))
    rows = docs.select("text", "ids", decode(vocabulary)).collect()
    assert len(rows) == len(make_edge_case_rows())
    round_trip_rows = round_trip(docs, vocabulary).collect()
    assert sorted(row[1:] for row in round_trip_rows) == sorted(row[1:] for row in rows)
    for text, ids, decoded in rows:
        assert ids == library.encode(text or "", add_special_tokens=False).ids
        assert decoded == (text or "")


def test_decoding_invalid_ids_matches_reference(spark, library, vocabulary):
    rng = random.Random(2)
    id_lists = [
        [rng.choice([rng.randrange(256), 50256, 60000]) for _ in range(9)]
        for _ in range(99)
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, -1]]], "ids array<int>"
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [row[0] for row in df.select(decode(vocabulary)).collect()] == [
        *expected,
        "",
        "",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert make_documents_df(spark, []).select(encode(vocabulary)).collect() == []


def test_query_digests_match_reference(spark, sample_archive, library):
    expected = []
    for row in queries.read_table(spark, sample_archive, "documents").collect():
        ids = library.encode(row.text, add_special_tokens=False).ids
        texts = (",".join(map(str, ids)), row.text)
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((row.doc_id, len(ids), *digests))
    assert to_multiset(queries.bpe_round_trip(spark, sample_archive)) == to_multiset(
        expected
    )
