"""Test sharding invariants and the underlying range partitioning."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktide.llm import queries, sharding
from clicktide.llm.sharding import assign_shards, choose_ranges, write_shards
from tests.llm.corpora import (
    with_conflicting_columns,
    make_documents_df,
    make_edge_case_rows,
)
from tests.support import to_multiset, make_df


def assert_shard_invariants(sharded_pdf, num_shards: int, size_column: str) -> None:
    shard_sizes = np.bincount(sharded_pdf.shard, sharded_pdf[size_column], num_shards)
    assert (
        len(shard_sizes) == num_shards
        and np.abs(shard_sizes - shard_sizes.mean()).max()
        <= sharded_pdf[size_column].max()
    )
    for _, shard_rows in sharded_pdf.groupby("shard"):
        assert sorted(shard_rows.slot) == list(range(len(shard_rows)))


@pytest.fixture(scope="module")
def lopsided():
    """Return skewed rows: a third share the same text, and a few are far larger than the rest."""
    rng = random.Random(1)
    sizes = rng.choices([1, 40, 900], [10, 10, 1], k=3000)
    return [
        (n, str(n // 2) if n % 3 else "copy", "en", "web", sizes[n])
        for n in range(3000)
    ]


def test_shards_are_balanced_and_groups_are_contiguous(spark, lopsided):
    sharded_pdf = assign_shards(
        make_documents_df(spark, lopsided), 7, "n_chars", "text"
    ).toPandas()
    assert_shard_invariants(sharded_pdf, 7, "n_chars")
    texts = sharded_pdf.sort_values(["shard", "slot"]).text
    assert sorted(sharded_pdf.doc_id) == list(range(3000))
    assert (texts != texts.shift()).sum() == texts.nunique()


def test_sharding_is_independent_of_sample_size_and_input_order(spark, lopsided):
    baseline_df = assign_shards(
        make_documents_df(spark, lopsided), 3, "n_chars", "text"
    )
    reversed_df = make_documents_df(spark, lopsided[::-1])
    small_sample_df = assign_shards(
        reversed_df, 3, "n_chars", "text", samples_per_range=2
    )
    assert to_multiset(baseline_df) == to_multiset(small_sample_df)


def test_oversized_ranges_are_split_down_to_single_keys(spark):
    keys = [(f"{n:05d}", 1000) for n in range(2000)] + [("00777", 1000)] * 999
    _, range_stats = choose_ranges(
        make_df(spark, "key string, size bigint", keys), 60, 2
    )
    *other_counts, max_count = sorted(range_stats["rows"].to_pylist())
    assert (
        max_count == 1000
        and sum(other_counts) == 1999
        and max(other_counts) <= 2 * 3000 / 60
    )


def test_duplicate_group_and_id_keys_do_not_skew_ranges(spark, monkeypatch):
    max_row_counts = []

    def spy_choose_ranges(*args):
        boundaries, range_stats = choose_ranges(*args)
        max_row_counts.append(max(range_stats["rows"].to_pylist()))
        return boundaries, range_stats

    monkeypatch.setattr(sharding, "choose_ranges", spy_choose_ranges)
    ids = [None] * 1000 + [-(2**63)] * 1000 + list(range(1000))
    docs_df = make_documents_df(
        spark, [(doc_id, "copy", "en", "web", 9) for doc_id in ids]
    )
    rows = (
        assign_shards(docs_df, 3, "n_chars", "text")
        .select("shard", "slot", "doc_id")
        .collect()
    )
    assert sorted(rows) == [(*divmod(n, 1000), doc_id) for n, doc_id in enumerate(ids)]
    assert max_row_counts[-1] <= 2 * len(ids) / (3 * sharding.RANGES_PER_SHARD)


def test_all_edge_case_rows_are_sharded_and_written(spark, tmp_path):
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    write_shards(
        assign_shards(docs_df, 4, F.octet_length("text"), "text"), f"{tmp_path}/shards"
    )
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert to_multiset(written_df.drop("shard", "slot")) == to_multiset(
        docs_df.drop("shard", "slot")
    )
    size_column = F.greatest(F.octet_length("text"), F.lit(1)).alias("bytes")
    assert_shard_invariants(
        written_df.select("shard", "slot", size_column).toPandas(), 4, "bytes"
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(make_documents_df(spark, []), 4, "n_chars", "text").collect()
        == []
    )


def test_query_satisfies_shard_invariants(spark, sample_archive):
    sharded_pdf = queries.range_sharding(spark, sample_archive).toPandas()
    assert_shard_invariants(sharded_pdf, queries.SHARDS, "size")
    docs = queries.read_table(spark, sample_archive, "documents").collect()
    expected = [
        (d.doc_id, len(d.text.encode()) + 1, zlib.crc32(d.text.encode())) for d in docs
    ]
    assert to_multiset(
        sharded_pdf[["doc_id", "size", "text_crc32"]].values
    ) == to_multiset(expected)
    assert set(sharded_pdf.law) == {"bytes"} and sharded_pdf.grown_shard.isna().all()
