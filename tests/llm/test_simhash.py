"""Test SimHash fingerprints and connected components against brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from clicktide.llm import queries
from clicktide.llm.simhash import (
    find_close_pairs,
    connected_components,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpora import (
    with_conflicting_columns,
    make_documents_df,
    make_edge_case_rows,
)
from tests.support import to_multiset, make_df

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[pos : pos + 3] for pos in range(max(len(words) - 2, 1)) if words]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(
    fingerprints: list[tuple], max_distance: int = 2
) -> list[tuple]:
    """Return (id, fingerprint, component) for each (id, unsigned fingerprint) pair."""
    ids = np.array([doc_id for doc_id, _ in fingerprints if doc_id is not None])
    values = np.array(
        [value for doc_id, value in fingerprints if doc_id is not None], np.uint64
    )
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    roots = ids
    while (
        (min_roots := np.where(adjacency, roots, roots.max()).min(axis=1)) != roots
    ).any():
        roots = min_roots
    root_by_fingerprint = dict(zip(values.tolist(), roots.tolist()))
    return [
        (doc_id, value, None if doc_id is None else root_by_fingerprint[value])
        for doc_id, value in fingerprints
    ]


def collect_unsigned(df) -> list[tuple]:
    return [(doc_id, value & UINT64_MASK, root) for doc_id, value, root in df.collect()]


def generate_clustered_fingerprints(rng: random.Random) -> list[int]:
    """Generate singletons, chains that flip up to three bits per step, and one dense cluster."""
    values = []
    for _ in range(150):
        values.append(rng.getrandbits(64))
        for _ in range(rng.choice([0, 0, 1, 12])):
            flipped_bits = rng.sample(range(64), rng.randint(0, 3))
            values.append(values[-1] ^ sum(1 << bit for bit in flipped_bits))
    values += [values[0] ^ rng.getrandbits(13) << 51 for _ in range(300)]
    rng.shuffle(values)
    return values


@pytest.mark.parametrize("max_distance", [0, 2, 5])
def test_pivot_pruning_preserves_all_close_pairs(max_distance):
    values = np.array(generate_clustered_fingerprints(random.Random(1)), np.uint64)
    pairs = [
        sorted(pair)
        for batch in find_close_pairs(values, max_distance)
        for pair in zip(*batch)
    ]
    is_close = np.bitwise_count(values[:, None] ^ values) <= max_distance
    assert sorted(pairs) == np.argwhere(np.triu(is_close, 1)).tolist()


@pytest.mark.parametrize(("max_distance", "cell_size"), [(2, 2048), (2, 16), (3, 64)])
def test_splitting_cells_preserves_connected_components(spark, max_distance, cell_size):
    fingerprints = list(enumerate(generate_clustered_fingerprints(random.Random(2))))
    signed_fingerprints = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints
    ]
    fingerprints_df = make_df(
        spark, "doc_id bigint, fingerprint bigint", signed_fingerprints
    )
    result_df = connected_components(fingerprints_df, max_distance, cell_size=cell_size)
    assert to_multiset(collect_unsigned(result_df)) == to_multiset(
        reference_components(fingerprints, max_distance)
    )


def test_edge_case_rows_match_brute_force(spark):
    expected = reference_components(
        [(row[0], reference_fingerprint(row[1])) for row in make_edge_case_rows()]
    )
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    assert to_multiset(collect_unsigned(find_near_duplicates(docs_df))) == to_multiset(
        expected
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    representatives = {
        row for row in expected if row[0] is not None and row[0] == row[2]
    }
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "content")) == to_multiset(
        (row[0], "content") for row in representatives
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, sample_archive):
    rows = queries.read_table(spark, sample_archive, "documents").collect()
    expected = reference_components(
        [(row.doc_id, reference_fingerprint(row.text)) for row in rows]
    )
    result_df = queries.simhash_dedup(spark, sample_archive)
    assert to_multiset(result_df) == to_multiset(
        (doc_id, f"{value:016x}", root) for doc_id, value, root in expected
    )
