"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-versus-one linear SVMs over hashed byte n-grams of the full text. Each
second-stage classifier is trained on a single family, so its weights focus on the features that
distinguish closely related languages.
"""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.fitting import (
    vectors_to_matrix,
    matrix_to_vectors,
    select_calibration_rows,
    is_sample_candidate,
    sample_sort_keys,
)
from clicktide.llm.svm import OneVersusOne
from clicktide.llm.texts import Texts, map_text_batches, with_struct_fields
from clicktide.operators.joins import lookup_join
from clicktide.operators.ordered import top_n
from clicktide.scratch import ScratchSpace

UNDETERMINED = "und"
MAX_EXAMPLES = 6000
MIN_SCORE = 0.5

# ISO 639-1 codes of the major languages in each family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_FEATURE_BITS = 11
_MAX_NGRAM_SIZE = 4
_STRIDE = 2**20
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)

# The last feature collects n-grams with no letters and is then overwritten with the bias term.
_NUM_FEATURES = 2**_FEATURE_BITS + 1
_BIAS_FEATURE = 0.1

# Lookup table that maps every ASCII byte except lowercase letters to a space.
_LETTERS_ONLY = np.array(
    [byte if byte > 0x7F or chr(byte).islower() else 0x20 for byte in range(256)],
    np.uint8,
)


def extract_ngram_features(column: pa.Array) -> np.ndarray:
    """Return square-rooted relative frequencies of hashed 1- to 4-grams per text, plus a bias."""
    texts = Texts.of(pc.utf8_lower(column))
    pad_positions = texts.offsets.repeat(_MAX_NGRAM_SIZE - 1)
    data = np.insert(_LETTERS_ONLY[texts.data], pad_positions, 0x20)
    padded = Texts(
        data, texts.offsets + np.arange(len(texts) + 1) * (_MAX_NGRAM_SIZE - 1)
    )

    counts = np.zeros(len(texts) * _NUM_FEATURES, np.int64)
    for start in range(0, padded.offsets[-1], _STRIDE):
        stop = min(start + _STRIDE, padded.offsets[-1])
        row_offsets = padded.owners(np.arange(start, stop)) * _NUM_FEATURES
        ngrams = np.zeros(stop - start, np.uint32)
        blank_ngram = 0
        for offset in reversed(range(_MAX_NGRAM_SIZE)):
            ngrams = ngrams << 8 | data[start + offset : stop + offset]
            blank_ngram = blank_ngram << 8 | 0x20
            buckets = (ngrams * _GOLDEN_RATIO_32) >> (32 - _FEATURE_BITS)
            buckets[ngrams == blank_ngram] = _NUM_FEATURES - 1
            counts += np.bincount(row_offsets + buckets, minlength=len(counts))
    features = counts.reshape(-1, _NUM_FEATURES).astype(np.float32)
    features = np.sqrt(
        features / np.maximum(features[:, :-1].sum(axis=1, keepdims=True), 1)
    )
    features[:, -1] = _BIAS_FEATURE
    return features


@dataclass(frozen=True)
class LanguageModel:
    """Two-stage model. ``languages`` and ``within`` hold each family's labels and classifier."""

    languages: tuple[tuple[str, ...], ...] = ()
    between: OneVersusOne | None = None
    within: tuple[OneVersusOne, ...] = ()

    def predict(self, column: pa.Array) -> pa.Array:
        predictions = np.full(len(column), UNDETERMINED, object)
        scores = np.zeros(len(column))
        has_letter = pc.match_substring_regex(column, r"\p{L}").fill_null(False)
        rows = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
        if self.languages and len(rows):
            features = extract_ngram_features(column.take(rows))
            family_ids, family_probs = self.between.predict(features)
            for family in np.unique(family_ids):
                in_family = family_ids == family
                lang_ids, lang_probs = self.within[family].predict(features[in_family])
                predictions[rows[in_family]] = np.array(self.languages[family], object)[
                    lang_ids
                ]
                scores[rows[in_family]] = family_probs[in_family] * lang_probs
        fields = [pa.array(predictions, pa.string()), scores.round(9)]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])


def fit_language_model(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    families: Mapping[str, Collection[str]] = FAMILIES,
    cost: float = 4.0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on at most ``max_examples`` documents.

    Documents are sampled by ``doc_id`` with an equal quota per language. A language not listed in
    ``families`` forms its own family. A tag with a region or script, such as ``pt-BR``, is a
    separate language in the family of its primary subtag. Rows missing an id or language, or with
    no letters, are dropped. If no rows remain, the model always predicts ``und``.
    """
    labelled = (
        docs.select("doc_id", "lang", "text")
        .dropna()
        .filter(F.col("text").rlike(r"\p{L}"))
    )
    lang_counts, num_languages = ScratchSpace(
        docs.sparkSession, "languages"
    ).save_counted(labelled.groupBy("lang").count())
    max_per_lang = max(max_examples // max(num_languages, 1), 1)
    candidates = lookup_join(labelled.drop("text"), lang_counts, ["lang"]).filter(
        is_sample_candidate(max_per_lang, F.col("count"))
    )
    sample_keys = top_n(candidates, ["lang"], sample_sort_keys(), max_per_lang, "draw")
    sample_keys = sample_keys.orderBy("draw", F.desc("count"), "lang").limit(
        max_examples
    )
    features = map_text_batches(
        lambda texts: matrix_to_vectors(extract_ngram_features(texts)), "array<float>"
    )
    sample = (
        labelled.join(F.broadcast(sample_keys), ["doc_id", "lang"], "left_semi")
        .groupBy("doc_id", "lang")
        .agg(F.min("text").alias("text"))
        .select("doc_id", "lang", features.alias("features"))
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("lang", "ascending")])
    )
    if not len(sample):
        return LanguageModel()
    labels = np.array(sample["lang"].to_pylist(), object)
    return _fit(
        vectors_to_matrix(sample["features"], _NUM_FEATURES), labels, families, cost
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and its calibrated probability ``score``, using only ``text``.

    All rows are preserved. Text that is null or has no letters is labelled ``und`` with score 0.
    """
    return with_struct_fields(
        docs,
        map_text_batches(model.predict, "struct<lang_pred: string, score: double>"),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    target_langs: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep documents predicted as one of ``target_langs`` (default: any) with at least ``min_score``."""
    scored = identify_language(docs.select("text", F.struct("*").alias("doc")), model)
    supported_langs = [lang for family in model.languages for lang in family]
    is_target_lang = F.col("lang_pred").isin(
        supported_langs if target_langs is None else list(target_langs)
    )
    return scored.filter(is_target_lang & (F.col("score") >= min_score)).select("doc.*")


def _fit(
    features: np.ndarray,
    labels: np.ndarray,
    families: Mapping[str, Collection[str]],
    cost: float,
) -> LanguageModel:
    _, family_ids = np.unique(
        [_language_family(label, families) for label in labels], return_inverse=True
    )
    is_holdout = select_calibration_rows(labels)
    languages, lang_classifiers = [], []
    for family in range(family_ids.max() + 1):
        lang_ids = np.full(len(labels), -1)
        lang_tags, lang_ids[family_ids == family] = np.unique(
            labels[family_ids == family], return_inverse=True
        )
        languages.append(tuple(lang_tags))
        lang_classifiers.append(OneVersusOne.fit(features, lang_ids, is_holdout, cost))
    family_classifier = OneVersusOne.fit(features, family_ids, is_holdout, cost)
    return LanguageModel(tuple(languages), family_classifier, tuple(lang_classifiers))


def _language_family(tag: str, families: Mapping[str, Collection[str]]) -> str:
    code = re.split("[-_]", tag)[0].lower()
    return next(
        (name for name, members in families.items() if {tag, code} & set(members)), code
    )
