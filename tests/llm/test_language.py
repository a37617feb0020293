"""Test language identification on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clicktide.llm import queries
from clicktide.llm.language import (
    fit_language_model,
    extract_ngram_features,
    identify_language,
    filter_by_language,
)
from clicktide.llm.svm import fit_svm
from tests.llm.corpora import (
    SYLLABLES,
    with_conflicting_columns,
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_multiset


def make_multilingual_rows(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [8, 2, 1, 1], k=count)
    return [
        (n, generate_text(rng, 25, lang), lang, "web", 0)
        for n, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_documents_df(spark, make_multilingual_rows(1, 600)), max_examples=160
    )


def test_svm_solver_converges_to_minimum():
    rng = np.random.default_rng(0)
    labels = np.resize([1, -1], 200)
    features = rng.normal(size=(200, 5)) + 0.4 * labels[:, None]
    weights = fit_svm(features, labels, cost=1.0)
    hinge_losses = np.maximum(1 - labels * (features @ weights), 0)
    assert weights == pytest.approx(2 * (labels * hinge_losses) @ features, abs=0.05)


def test_groups_languages_by_family_with_one_svm_per_pair(model):
    assert model.languages == (("de", "en"), ("es", "fr"))
    assert [
        len(classifier.weights) for classifier in (model.between, *model.within)
    ] == [1, 1, 1]


def test_identifies_language_of_unseen_texts(spark, model):
    predictions = identify_language(
        make_documents_df(spark, make_multilingual_rows(2, 200)), model
    ).toPandas()
    assert (
        predictions.lang_pred == predictions.lang
    ).all() and predictions.score.between(0.5, 1).all()


def test_supports_three_language_family_and_ungrouped_language(spark):
    families = {"made-up": ("en", "de", "fr")}
    model = fit_language_model(
        make_documents_df(spark, make_multilingual_rows(1, 300)), families=families
    )
    assert model.languages == (("es",), ("de", "en", "fr"))
    predictions = identify_language(
        make_documents_df(spark, make_multilingual_rows(2, 100)), model
    )
    assert predictions.where("lang_pred != lang").isEmpty()


def test_distinguishes_language_variants_within_family(spark):
    tags = {"en": "xx-Latn", "de": "xx_Cyrl", "fr": "pt-BR", "es": "ES"}
    corpora = (
        make_documents_df(spark, make_multilingual_rows(seed, 200)) for seed in (1, 2)
    )
    train_docs, test_docs = (docs.replace(tags, subset="lang") for docs in corpora)
    model = fit_language_model(train_docs)
    assert model.languages == (("ES", "pt-BR"), ("xx-Latn", "xx_Cyrl"))
    assert identify_language(test_docs, model).where("lang_pred != lang").isEmpty()


def test_features_use_full_text_and_are_independent_of_batch(model):
    rng = random.Random(3)
    texts = [
        f"{generate_text(rng, 2000)} {generate_text(rng, 90_000, 'fr')}",
        "th",
        None,
        "üsch",
    ]
    assert model.predict(pa.array(texts))[0]["lang_pred"].as_py() == "fr"
    unbatched_features = [
        extract_ngram_features(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert (extract_ngram_features(pa.array(texts)) == unbatched_features).all()


def test_fits_and_predicts_on_edge_case_rows(spark):
    docs = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    predictions = identify_language(docs, fit_language_model(docs)).collect()
    assert len(predictions) == len(make_edge_case_rows())
    for row in predictions:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert row.lang_pred in (("en", "de") if has_letter else ("und",))
        assert 0 <= row.score <= has_letter and row["a.b"] == "a.b"


def test_predicts_undetermined_without_training_data(spark):
    model = fit_language_model(make_documents_df(spark, []))
    predictions = identify_language(
        make_documents_df(spark, make_document_rows(["some words"])), model
    )
    assert to_multiset(predictions.select("lang_pred", "score")) == to_multiset(
        [("und", 0.0)]
    )
    assert identify_language(make_documents_df(spark, []), model).isEmpty()


def test_filter_keeps_requested_languages(spark, model):
    rows = [*make_multilingual_rows(4, 50), (50, "1 + 1", "en", "web", 0)]
    docs = make_documents_df(spark, rows)
    assert to_multiset(filter_by_language(docs, model)) == to_multiset(rows[:-1])
    assert to_multiset(filter_by_language(docs, model, ["de"])) == to_multiset(
        row for row in rows if row[2] == "de"
    )


def test_query_is_accurate_without_label_leakage(spark, sample_archive, tmp_path):
    docs = queries.read_table(spark, sample_archive, "documents")
    masked_lang = F.when(queries.is_held_out(), "xx").otherwise(F.col("lang"))
    docs.withColumn("lang", masked_lang).write.parquet(f"{tmp_path}/documents.parquet")
    predictions = (
        queries.language_id(spark, str(tmp_path)).join(docs, "doc_id").toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == docs.count()
        and 0.2 < len(held_out) / len(predictions) < 0.3
    )
    assert "xx" not in set(predictions.lang_pred)
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.98
