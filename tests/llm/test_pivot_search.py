"""Test pivot-based top-k search against brute-force scoring of every pair."""

import math
import random

import duckdb
import numpy as np
import pytest

from clicktide.llm import pivot_search, queries
from clicktide.llm.pivot_search import PivotTable, choose_block_counts, quantize, top_k
from tests.llm.corpora import with_conflicting_columns
from tests.support import to_multiset

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(query_rows, candidate_rows, k: int) -> list[tuple]:
    hits = []
    for query_id, query in query_rows:
        other_rows = (row for row in candidate_rows if row[0] != query_id)
        top_hits = sorted(
            (-sum(a * b for a, b in zip(query, v)), vec_id) for vec_id, v in other_rows
        )[:k]
        hits += [
            (query_id, n + 1, vec_id, -neg_score)
            for n, (neg_score, vec_id) in enumerate(top_hits)
        ]
    return hits


@pytest.mark.parametrize(("span", "block_size"), [(2, 4096), (2, 7), (10**8, 50)])
def test_blocked_search_with_ties_matches_brute_force(spark, span, block_size):
    rng = random.Random(span)
    rows = [(n, [rng.randint(-span, span) for _ in range(4)]) for n in range(-20, 180)]
    rows += [(n, rows[0][1]) for n in range(180, 280)]
    vectors = spark.createDataFrame(rows, VECTOR_SCHEMA)
    actual = top_k(vectors.filter("vec_id % 10 = 0"), vectors, 5, block_size=block_size)
    assert to_multiset(actual) == to_multiset(brute_force_top_k(rows[::10], rows, 5))


def test_pivots_prune_most_candidates_in_clustered_data():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 32)).repeat(100, axis=0) + rng.normal(
        0, 0.05, (2000, 32)
    )
    vectors = (256 * points / np.linalg.norm(points, axis=1, keepdims=True)).astype(
        np.int64
    )
    table = PivotTable(np.arange(2000), vectors)
    _, scores = table.search(vectors[0], 5, own_id=0)
    assert scores.tolist() == sorted(vectors[1:] @ vectors[0], reverse=True)[:5]
    assert table.scored < 200


def test_previous_hits_prune_distant_table():
    rng = np.random.default_rng(1)
    near, far = (sign * 100 + rng.integers(-3, 4, (500, 8)) for sign in (1, -1))
    previous_hits = PivotTable(np.arange(500), near).search(near[0], 5, own_id=0)
    table = PivotTable(np.arange(500, 1000), far)
    assert (
        np.array_equal(table.search(near[0], 5, 0, previous_hits), previous_hits)
        and table.scored == 0
    )


def test_duplicate_rows_do_not_skew_multi_table_blocks(spark, monkeypatch):
    original_padded = pivot_search._padded

    def pad_with_size_limit(vectors):
        if len(vectors) > 170:
            raise MemoryError(f"{len(vectors)} vectors in one task")
        return original_padded(vectors)

    monkeypatch.setattr(pivot_search, "_padded", pad_with_size_limit)
    monkeypatch.setattr(pivot_search, "TABLE_SIZE", 3)
    rng = random.Random(3)
    rows = [(n, [rng.randint(-3, 3) for _ in range(4)]) for n in range(400)]
    rows += [(7, [3, 3, 3, 3])] * 300
    vectors = spark.createDataFrame(rows, VECTOR_SCHEMA)
    actual = top_k(vectors.filter("vec_id % 20 = 0"), vectors, 5, block_size=100)
    assert to_multiset(actual) == to_multiset(brute_force_top_k(rows[:400:20], rows, 5))


def test_block_size_shrinks_only_to_increase_parallelism():
    assert choose_block_counts(2**20, 2**26, 2**15, tasks=1000) == (32, 2048)
    assert choose_block_counts(2**10, 2**18, 2**15, tasks=8) == (1, 32)
    assert choose_block_counts(0, 0, 2**15, tasks=8) == (1, 1)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [None, 1.0], [math.nan, 1.0], [1.0, -math.inf]]
    valid_rows = [(0, [0.5, -0.001]), (1, []), (2, [1.0]), (3, [0.0, -1.0, 9.0])]
    valid_rows += [(4, [-1.0, 0.0])] * 2
    rows = [*valid_rows, *enumerate(invalid_vectors, start=5), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    vectors = with_conflicting_columns(
        vectors.withColumn("vector", quantize("embedding"))
    )
    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    assert to_multiset(top_k(vectors, vectors, 9)) == to_multiset(
        brute_force_top_k(quantized[:-1], quantized, 9)
    )


@pytest.mark.parametrize("block_size", [None, 7])
def test_supports_large_norm_vectors_as_queries_and_candidates(spark, block_size):
    rng = random.Random(4)
    rows = [(n, [rng.randint(-200, 200) for _ in range(4)]) for n in range(40)]
    rows += [
        (40, [256 * 10**7 + 1, 1, 0, 0]),
        (41, [0, -(2**50) - 1, 3]),
        (42, [0, 0, 0, 2**31]),
    ]
    rows += [(43, rows[42][1])]
    vectors = spark.createDataFrame(rows, VECTOR_SCHEMA)
    assert to_multiset(
        top_k(vectors, vectors, 5, block_size=block_size)
    ) == to_multiset(brute_force_top_k(rows, rows, 5))


def test_bigint_overflow_raises_only_for_returned_scores(spark):
    query_rows = [(0, [2**62, 2**62, 1])]
    candidate_rows = [
        (1, [2**62, -(2**62), 7]),
        (2, [-(2**62), 0, 0]),
        (3, [-1, -1, 0]),
        (4, [1, 1, -1]),
    ]
    input_dfs = [
        spark.createDataFrame(rows, VECTOR_SCHEMA)
        for rows in (query_rows, candidate_rows)
    ]
    assert to_multiset(top_k(*input_dfs, 3, block_size=1)) == to_multiset(
        brute_force_top_k(query_rows, candidate_rows, 3)
    )
    with pytest.raises(Exception, match="the score of 0 and 2 does not fit a bigint"):
        top_k(*input_dfs, 4).collect()
    overflow_df = spark.createDataFrame(
        [*candidate_rows, (5, [1, 1, 0])], VECTOR_SCHEMA
    )
    with pytest.raises(Exception, match="the score of 0 and 5 does not fit a bigint"):
        top_k(input_dfs[0], overflow_df, 1).collect()


def test_quantize_raises_when_finite_component_overflows_bigint(spark):
    vectors = spark.createDataFrame([([1e30, 1.0],)], "embedding array<float>")
    with pytest.raises(Exception, match="the component 1.0E30 does not fit a bigint"):
        vectors.select(quantize("embedding")).collect()


def test_returns_no_rows_without_queries_or_candidates(spark):
    empty_df, one_row_df = (
        spark.createDataFrame(rows, VECTOR_SCHEMA) for rows in ([], [(0, [1])])
    )
    for query_df, candidate_df in [
        (empty_df, empty_df),
        (one_row_df, empty_df),
        (empty_df, one_row_df),
        (one_row_df, one_row_df),
    ]:
        assert top_k(query_df, candidate_df, 5).collect() == []


def test_query_matches_reference_sql(spark, sample_archive):
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW embeddings AS FROM '{sample_archive}/embeddings.parquet'"
    )
    actual = queries.pivot_top_k(spark, sample_archive)
    assert [dtype for _, dtype in actual.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert to_multiset(actual) == to_multiset(
        connection.sql(queries.BEST_INNER_PRODUCTS_SQL).fetchall()
    )
