"""Test best-fit bin packing against a brute-force reference and check packing invariants."""

import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicktide.llm import queries
from clicktide.llm.packing import (
    CAPACITY,
    MAX_PER_SOURCE,
    best_fit,
    build_sequences,
    pack_documents,
)
from tests.llm.corpora import (
    with_conflicting_columns,
    make_documents_df,
    make_edge_case_rows,
)
from tests.support import to_multiset

BIT_STRATEGY = st.sampled_from([0, 1, 2, 4, 8])


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 20), BIT_STRATEGY, BIT_STRATEGY), max_size=60),
    st.integers(1, 3),
)
def test_assigns_each_item_to_tightest_compatible_bin(items, max_per_source):
    bins, expected = [], []
    for item in items:
        length, source, cluster = item
        candidates = [
            (-used, bin_id)
            for bin_id, members in enumerate(bins)
            if (used := sum(member[0] for member in members)) + length <= 20
            and sum(bool(member[1] & source) for member in members) < max_per_source
            and not any(member[2] & cluster for member in members)
        ]
        neg_offset, bin_id = min(candidates, default=(0, len(bins)))
        bins += [[]] * (not candidates)
        bins[bin_id].append(item)
        expected.append((bin_id, -neg_offset))
    assert list(best_fit(items, 20, max_per_source)) == expected


def validate_and_count_bins(
    placements, rows, capacity: int, max_per_source: int
) -> int:
    """Validate every bin against the documents in ``rows`` and return the bin count."""
    docs_by_id = {row[0]: row for row in rows}
    bins = defaultdict(list)
    for chunk in sorted(
        (c for c in placements if c.length), key=lambda chunk: chunk.bin_offset
    ):
        assert chunk.bin_offset == sum(
            previous.length for previous in bins[chunk.bin_id]
        )
        assert chunk.bin_offset + chunk.length <= capacity
        bins[chunk.bin_id].append(chunk)
    for chunks in bins.values():
        assert (
            max(Counter(docs_by_id[chunk.doc_id][1] for chunk in chunks).values()) == 1
        )
        assert (
            max(Counter(docs_by_id[chunk.doc_id][3] for chunk in chunks).values())
            <= max_per_source
        )
    return len(bins)


def test_spreads_skewed_source_and_cluster_across_bins(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            rng.choice(["copy", str(n), str(n)]),
            "",
            rng.choice("aaabcdefg"),
            rng.randint(1, 130),
        )
        for n in range(900)
    ]

    def collect_placements(docs):
        options = {"capacity": 100, "max_per_source": 1, "pool_size": 200}
        return pack_documents(docs, F.col("n_chars"), **options).collect()

    placements = collect_placements(make_documents_df(spark, rows))
    assert (
        validate_and_count_bins(placements, rows, 100, 1)
        < 1.1 * sum(row[4] for row in rows) / 100
    )
    assert to_multiset(placements) == to_multiset(
        collect_placements(make_documents_df(spark, rows[::-1]).repartition(5))
    )


def test_null_and_duplicate_ids_do_not_skew_pools(spark):
    rows = [(None, str(n), "", "a", 1 + n % 50) for n in range(600)]
    rows += [(7, "copy", "", "b", 30)] * 600 + [
        (n, str(-n), "", "c", 9) for n in range(600)
    ]

    def collect_placements(docs):
        return pack_documents(
            docs, F.col("n_chars"), capacity=100, pool_size=200
        ).collect()

    placements = collect_placements(make_documents_df(spark, rows))
    pool_sizes = Counter(chunk.bin_id >> 32 for chunk in placements)
    assert pool_sizes.total() == len(rows) and max(pool_sizes.values()) < 260
    assert to_multiset(placements) == to_multiset(
        collect_placements(make_documents_df(spark, rows[::-1]).repartition(5))
    )


def test_merges_partially_filled_bins_across_pools(spark):
    for length in (10, 30):
        rows = [(n, str(n), "", str(n), length) for n in range(600)]
        docs = make_documents_df(spark, rows)
        placements = pack_documents(
            docs, F.col("n_chars"), capacity=100, pool_size=50
        ).collect()
        assert sorted(chunk.doc_id for chunk in placements) == list(range(600))
        assert validate_and_count_bins(
            placements, rows, 100, MAX_PER_SOURCE
        ) == 600 // (100 // length)


def test_preserves_bins_of_fully_packed_pools(spark):
    rows = [(n, str(n), "", "a", 100) for n in range(60)]
    placements = pack_documents(
        make_documents_df(spark, rows), F.col("n_chars"), capacity=100, pool_size=20
    )
    assert validate_and_count_bins(placements.collect(), rows, 100, 1) == 60


def test_packs_every_word_of_edge_case_rows_exactly_once(spark):
    placements = pack_documents(
        with_conflicting_columns(make_documents_df(spark, make_edge_case_rows())),
        capacity=500,
    ).collect()
    expected = [
        (doc_id, start // 500, start, min(num_words - start, 500), bool(num_words))
        for doc_id, num_words in (
            (row[0], len((row[1] or "").encode().split()))
            for row in make_edge_case_rows()
        )
        for start in range(0, max(num_words, 1), 500)
    ]
    assert to_multiset(
        (*chunk[:4], chunk.bin_id is not None) for chunk in placements
    ) == to_multiset(expected)


def test_sequences_match_plan_and_contain_every_token_once(spark):
    docs = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    words = F.array_remove(F.split("text", " "), "")
    placements, contents = [], []
    for bin_id, tokens, chunks in build_sequences(docs, words, capacity=500).collect():
        assert len(tokens) == sum(chunk.length for chunk in chunks) <= 500
        for start, length, doc_id, doc_offset in chunks:
            placements.append((doc_id, doc_offset, length, bin_id, start))
            contents.append((doc_id, doc_offset, *tokens[start : start + length]))

    plan = pack_documents(docs, F.size(words), capacity=500)
    assert to_multiset(placements) == to_multiset(
        plan.filter("length > 0").drop("chunk")
    )
    tokenized_docs = [
        (row[0], [word for word in (row[1] or "").split(" ") if word])
        for row in make_edge_case_rows()
    ]
    assert to_multiset(contents) == to_multiset(
        (doc_id, start, *tokens[start : start + 500])
        for doc_id, tokens in tokenized_docs
        for start in range(0, len(tokens), 500)
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(make_documents_df(spark, [])).isEmpty()
    assert build_sequences(make_documents_df(spark, []), F.split("text", " ")).isEmpty()


def test_query_achieves_high_bin_utilization(spark, sample_archive):
    rows = queries.read_table(spark, sample_archive, "documents").collect()
    placements = queries.best_fit_packing(spark, sample_archive).collect()
    total_words = sum(len(row.text.encode().split()) for row in rows)
    assert sum(chunk.length for chunk in placements) == total_words
    assert (
        validate_and_count_bins(placements, rows, CAPACITY, MAX_PER_SOURCE)
        < 1.03 * total_words / CAPACITY
    )
