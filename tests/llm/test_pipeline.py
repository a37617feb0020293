"""Test all five stages on the sample plus synthetic cases, and on edge-case and empty tables."""

import random

import pytest

import corpus_pipeline
from clicktide.llm.queries import read_table
from tests.llm.corpora import (
    with_conflicting_columns,
    make_documents_df,
    make_edge_case_rows,
)
from tests.llm.test_simhash import reference_fingerprint
from tests.support import to_multiset, make_df


def collect_stage_results(spark, docs, input_dir: str, scratch_dir) -> list[list]:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        stage(spark, docs, input_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        assert docs.dtypes == input_dtypes or name == corpus_pipeline.STAGES[-1][0]
        results.append(docs.collect())
    return results


def hamming_distance_from(text: str):
    return lambda other: (
        reference_fingerprint(text) ^ reference_fingerprint(other)
    ).bit_count()


def test_each_stage_handles_injected_cases_and_preserves_clean_documents(
    spark, sample_archive, tmp_path
):
    docs, labels = (
        read_table(spark, sample_archive, name) for name in ("documents", "labels")
    )
    high_quality_docs = docs.join(
        labels.filter("quality = 1"), "doc_id", "left_semi"
    ).filter("lang = 'en'")
    rng = random.Random(1)
    words = [w for row in sorted(high_quality_docs.collect()) for w in row.text.split()]
    lengths = (3000, 60, 200, 200)
    clean_text, passage, first_text, second_text = (
        " ".join(rng.choices(words, k=n)) for n in lengths
    )
    cases = {
        "clean": clean_text,
        "copy": clean_text,
        "near copy": min(
            (f"{clean_text} {word}" for word in words[:9]),
            key=hamming_distance_from(clean_text),
        ),
        "junk": " ".join(f"{word.upper()}!!" for word in first_text.split()[:30] * 6),
        "quoted": f"{first_text} ({passage})",
        "quoting": f"{second_text} [{passage}]",
    }
    ids = {name: 10**6 + n for n, name in enumerate(cases)}
    rows = [(ids[name], text, "en", "web", len(text)) for name, text in cases.items()]
    results = collect_stage_results(
        spark, docs.union(make_documents_df(spark, rows)), sample_archive, tmp_path
    )
    after_quality, after_language, after_simhash, after_substrings, packed = (
        {r.doc_id: r for r in rows} for rows in results
    )

    def get_dropped_cases(before, after) -> set[str]:
        return {
            name for name in cases if ids[name] in before and ids[name] not in after
        }

    assert get_dropped_cases(ids.values(), after_quality) == {"junk"}
    high_quality_ids = {row.doc_id for row in labels.filter("quality = 1").collect()}
    assert len(high_quality_ids - set(after_language)) <= 0.02 * len(high_quality_ids)
    assert get_dropped_cases(after_quality, after_language) == set()
    assert get_dropped_cases(after_language, after_simhash) == {"copy", "near copy"}
    assert [after_substrings[ids[name]].text for name in ("clean", "quoted")] == [
        clean_text,
        cases["quoted"],
    ]
    assert after_substrings[ids["quoting"]].text == f"{second_text} []"
    assert all(row.n_chars == len(row.text) for row in after_substrings.values())
    assert set(packed) == set(after_substrings)
    assert sum(row.length for row in results[-1]) == sum(
        len(r.text.split()) for r in after_substrings.values()
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_end_to_end_run_matches_staged_run_on_edge_case_tables(spark, rows, tmp_path):
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = make_df(
        spark, "doc_id bigint, quality bigint", [(row[0], 1) for row in rows]
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    packed = collect_stage_results(spark, docs, str(tmp_path), tmp_path)[-1]
    assert bool(packed) == bool(rows)
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/output"])
    assert to_multiset(spark.read.parquet(f"{tmp_path}/output")) == to_multiset(packed)
