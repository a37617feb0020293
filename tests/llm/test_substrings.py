"""Test suffix array construction and substring deduplication against brute force."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktide.llm import queries
from clicktide.llm.anchors import Windows
from clicktide.llm.substrings import cut_duplicate_spans, deduplicate_substrings
from clicktide.llm.suffix_array import suffix_arrays
from clicktide.llm.suspects import find_duplicate_candidates
from clicktide.llm.texts import Texts
from clicktide.scratch import ScratchSpace
from tests.llm.corpora import (
    with_conflicting_columns,
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_multiset

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from(b"ab\x00\xff"), max_size=60).map(bytes)


def brute_force_dedup(rows, length: int = 50) -> list[tuple]:
    """Return the id, removed spans and remaining bytes for each (id, text, ...) row."""
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    min_id_by_window = {}
    for doc_id, text in sorted(pair for pair in texts if pair[0] is not None):
        for pos in range(len(text) - length + 1):
            min_id_by_window.setdefault(text[pos : pos + length], doc_id)
    results = []
    for doc_id, text in texts:
        duplicate_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - length + 1):
            if (
                doc_id is not None
                and min_id_by_window[text[pos : pos + length]] < doc_id
            ):
                duplicate_mask[pos : pos + length] = True
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        remaining_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        results.append(
            (doc_id, tuple((run[0], run[-1] + 1) for run in runs), remaining_bytes)
        )
    return results


def collect_dedup_results(df) -> list[tuple]:
    rows = df.select("doc_id", "removed", "kept").collect()
    return [
        (doc_id, tuple(map(tuple, removed_spans)), bytes(remaining_bytes))
        for doc_id, removed_spans, remaining_bytes in rows
    ]


@settings(deadline=None, database=None)
@given(st.lists(SMALL_ALPHABET_BYTES | st.binary(max_size=40), max_size=6))
def test_suffix_arrays_match_naive_sort(texts):
    packed_texts = Texts.of(pa.array(texts, pa.binary()))
    expected = [
        offset + pos
        for text, offset in zip(texts, packed_texts.offsets)
        for _, pos in sorted((text[pos:], pos) for pos in range(len(text)))
    ]
    assert suffix_arrays(packed_texts).tolist() == expected


@settings(deadline=None, database=None)
@given(st.lists(SMALL_ALPHABET_BYTES, min_size=1, max_size=4), st.integers(2, 30))
def test_windows_are_covered_exactly_once_with_content_defined_anchors(texts, length):
    packed_texts = Texts.of(pa.array([*texts, b"x" + texts[0]], pa.binary()))
    windows = Windows(length)
    data = packed_texts.data.tobytes()
    covered_starts = []
    anchor_offsets = {}
    for start, count, anchor in zip(*windows.pieces(packed_texts)):
        assert count <= windows.per_piece
        for pos in range(start, start + count):
            covered_starts.append(pos)
            assert 0 <= anchor - pos <= length - windows.anchor_length
            assert (
                anchor_offsets.setdefault(data[pos : pos + length], anchor - pos)
                == anchor - pos
            )
    bounds = zip(packed_texts.offsets, packed_texts.offsets[1:])
    assert covered_starts == [
        pos for start, end in bounds for pos in range(start, end - length + 1)
    ]


def test_edge_case_rows_match_brute_force(spark):
    result_df = cut_duplicate_spans(
        with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    ).cache()
    assert to_multiset(collect_dedup_results(result_df)) == to_multiset(
        brute_force_dedup(make_edge_case_rows())
    )
    assert to_multiset(
        result_df.select("row", "spans", "`a.b`").distinct()
    ) == to_multiset([("row", "spans", "a.b")])


@pytest.mark.parametrize(("length", "crowd"), [(50, 512), (50, 1), (13, 4)])
def test_overlapping_duplicates_match_brute_force(spark, length, crowd):
    rng = random.Random(length)
    fragments = ["".join(rng.choices("abé", k=rng.randint(1, 70))) for _ in range(12)]
    rows = make_document_rows(
        "".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(150)
    )
    rng.shuffle(rows)
    result_df = cut_duplicate_spans(
        make_documents_df(spark, rows), length, bucket_bytes=4000, crowd=crowd
    )
    assert to_multiset(collect_dedup_results(result_df)) == to_multiset(
        brute_force_dedup(rows, length)
    )


def test_matches_require_fifty_bytes_within_document_boundaries(spark):
    text = hashlib.sha512(b"any").hexdigest()
    rows = make_document_rows(
        [text[:30], text[30:80], text[:60], f"<{text[30:79]}>", f"<{text[30:80]}>"]
    )
    removed_spans = {
        doc_id: spans
        for doc_id, spans, _ in collect_dedup_results(
            cut_duplicate_spans(make_documents_df(spark, rows))
        )
    }
    assert removed_spans == {0: (), 1: (), 2: (), 3: (), 4: ((0, 51),)}


def test_phrase_in_many_contexts_is_flagged_as_hot_key(spark):
    rng = random.Random(2)
    phrase = "all rights reserved by the owner of this site"
    rows = make_document_rows(
        rng.randbytes(20).hex() + phrase + rng.randbytes(20).hex() for _ in range(90)
    )
    texts_df = make_documents_df(
        spark, [*rows, (90, rng.randbytes(99).hex(), None, None, None)]
    )
    texts_df = texts_df.selectExpr("doc_id AS row", "text")
    candidates = dict(
        find_duplicate_candidates(
            texts_df, Windows(50), 4, 20, ScratchSpace(spark, "test")
        ).collect()
    )
    assert set(candidates) == set(range(90))
    assert all(min(positions) < 0 for positions in candidates.values())


def test_dedup_respects_character_boundaries_and_drops_emptied_documents(spark):
    shared_text = generate_text(random.Random(1), 30)
    rows = make_document_rows(
        [f"{shared_text}é", f"intro: {shared_text}è end", shared_text, None, ""]
    )
    deduplicated_df = deduplicate_substrings(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert (
        deduplicated_df.columns
        == with_conflicting_columns(make_documents_df(spark, [])).columns
    )
    expected = [(0, f"{shared_text}é"), (1, "intro:  end"), (3, None), (4, "")]
    assert to_multiset(deduplicated_df.select("doc_id", "text", "kept")) == to_multiset(
        (*row, "kept") for row in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert cut_duplicate_spans(make_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, sample_archive):
    rows = queries.read_table(spark, sample_archive, "documents").collect()
    expected = []
    for doc_id, spans, remaining_bytes in brute_force_dedup(rows):
        removed_byte_count = sum(end - start for start, end in spans)
        digest = hashlib.sha256(remaining_bytes).hexdigest()
        expected.append(
            (
                doc_id,
                removed_byte_count + len(remaining_bytes),
                removed_byte_count,
                len(spans),
                digest,
            )
        )
    assert to_multiset(queries.suffix_dedup(spark, sample_archive)) == to_multiset(
        expected
    )
