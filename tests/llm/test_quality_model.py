"""Test word vectors against a reference implementation and the classifier on held-out labels."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clicktide.llm import queries, word_vectors
from clicktide.llm.fitting import fit_temperature, softmax
from clicktide.llm.network import Network
from clicktide.llm.quality_model import (
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from clicktide.llm.texts import Texts
from tests.llm.corpora import (
    with_conflicting_columns,
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import auc, make_df

LABEL_SCHEMA = "doc_id bigint, quality bigint"


def get_feature_indices(text: str | None) -> np.ndarray:
    return word_vectors.extract_terms(Texts.of(pa.array([text], pa.string())))[2]


def test_context_sums_include_all_neighbours_within_document_boundaries(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        "alone",
        "Two, words!",
        *(generate_text(rng, 30) for _ in range(20)),
    ]
    expected = np.zeros((word_vectors.SLOTS, word_vectors.DIMENSIONS), np.int64)
    for side in (-1, 1):
        dimensions, signs = word_vectors.index_vectors(side)
        for indices in (row for text in texts for row in get_feature_indices(text)):
            for pos in range(max(-side, 0), len(indices) - max(side, 0)):
                neighbour = indices[pos + side]
                np.add.at(
                    expected[indices[pos]],
                    dimensions[:, neighbour],
                    signs[:, neighbour],
                )
    assert (
        word_vectors.context_sums(make_documents_df(spark, make_document_rows(texts)))
        == expected
    ).all()


def test_words_in_same_context_have_similar_vectors(spark):
    texts = ["the cat sleeps", "the dog sleeps", "pay taxes today"]
    vectors = word_vectors.fit_word_vectors(
        make_documents_df(spark, make_document_rows(texts))
    )
    cat, dog, taxes = vectors[get_feature_indices("cat dog taxes")[0]]
    assert cat @ dog > 0.6 > cat @ taxes


def test_pooling_uses_full_text_and_is_independent_of_batch():
    vectors = np.random.default_rng(0).normal(
        size=(word_vectors.SLOTS, word_vectors.DIMENSIONS)
    )
    vectors, long_text = vectors.astype(np.float32), generate_text(
        random.Random(1), 9000
    )
    texts = ["echo", "echo echo", None, long_text, f"{long_text} END!!"]
    batched = word_vectors.pool_word_vectors(pa.array(texts), vectors)
    unbatched = [
        word_vectors.pool_word_vectors(pa.array([text], pa.string()), vectors)[0]
        for text in texts
    ]
    assert (batched == unbatched).all() and (batched[3] != batched[4]).any()
    mean = vectors[get_feature_indices(long_text)[0]].mean(axis=0)
    assert batched[3, : word_vectors.DIMENSIONS] == pytest.approx(mean, abs=1e-4)


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(1500, 2))
    labels = (points.prod(axis=1) > 0).astype(int)
    predictions = (
        Network.fit(points[:1000], labels[:1000]).probabilities(points[1000:]) > 0.5
    )
    assert (predictions == labels[1000:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 2))
    labels = (rng.random(len(logits)) < softmax(logits)[:, 1]).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_training_and_scoring_handle_edge_case_rows_and_labels(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    labels = [
        (0, 0),
        (8, 0),
        (8, 1),
        (10, 1),
        (100, 1),
        (101, 1),
        (3, None),
        (None, 1),
        (999, 0),
    ]
    model = fit_quality_model(docs_df, make_df(spark, LABEL_SCHEMA, labels))
    scores_pdf = score_quality(docs_df, model).toPandas()
    assert (
        len(scores_pdf) == len(make_edge_case_rows())
        and scores_pdf.score.between(0, 1).all()
    )
    texts = list(scores_pdf.text.fillna(""))
    assert len(set(zip(texts, scores_pdf.score))) == len(set(texts))
    filtered_rows = filter_by_quality(docs_df, model).collect()
    assert len(filtered_rows) == (scores_pdf.score >= 0.7).sum() and {
        row.score for row in filtered_rows
    } == {"score"}
    assert {0, 8, 10} & {row.doc_id for row in filtered_rows} == {10}


def test_score_defaults_to_one_half_without_labels(spark):
    model = fit_quality_model(
        make_documents_df(spark, []), make_df(spark, LABEL_SCHEMA, [])
    )
    assert score_quality(make_documents_df(spark, []), model).isEmpty()
    assert (
        score_quality(make_documents_df(spark, make_document_rows(["words"])), model)
        .first()
        .score
        == 0.5
    )


def test_query_is_accurate_without_leaking_held_out_labels(
    spark, sample_archive, tmp_path
):
    labels_df = queries.read_table(spark, sample_archive, "labels")
    flipped_quality = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_archive}/documents.parquet")
    result_pdf = (
        queries.quality_classifier(spark, str(tmp_path))
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (result_pdf.predicted == (result_pdf.score >= 0.7)).all()
    held_out_pdf = result_pdf[result_pdf.held_out]
    assert auc(held_out_pdf.score, held_out_pdf.quality) >= 0.95
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() >= 0.95
