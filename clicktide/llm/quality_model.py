"""Document quality classifier: a small neural network over pooled random-indexing word vectors."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.fitting import (
    vectors_to_matrix,
    matrix_to_vectors,
    is_sample_candidate,
    sample_sort_keys,
)
from clicktide.llm.network import Network
from clicktide.llm.texts import map_text_batches
from clicktide.llm.word_vectors import POOLED_WIDTH, fit_word_vectors, pool_word_vectors
from clicktide.scratch import ScratchSpace

MAX_EXAMPLES = 16_000
THRESHOLD = 0.7


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. The broadcast word ``vectors`` take 7 MB for any corpus."""

    vectors: Broadcast
    network: Network


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit word vectors on every ``text`` and train the network on ``labels``.

    ``labels`` maps ``doc_id`` to a ``quality`` of 0 or 1, and at most ``max_examples`` labelled
    documents are sampled. Other values are ignored, and conflicting labels resolve to the minimum.
    If no document is labelled, every score is 0.5.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(fit_word_vectors(docs))
    labelled, num_labelled = ScratchSpace(docs.sparkSession, "labels").save_counted(
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    candidates = labelled.filter(
        is_sample_candidate(max_examples, num_labelled)
    ).orderBy(*sample_sort_keys())
    pooled = map_text_batches(
        lambda texts: matrix_to_vectors(pool_word_vectors(texts, vectors.value)),
        "array<float>",
    )
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(candidates.limit(max_examples)), "doc_id")
        .select("doc_id", "quality", pooled.alias("pooled"))
        .groupBy("doc_id", "quality")
        .agg(F.min("pooled").alias("pooled"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = vectors_to_matrix(sample["pooled"], POOLED_WIDTH)
    return QualityModel(vectors, Network.fit(features, sample["quality"].to_numpy()))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``: the probability of quality 1, predicted from ``text`` alone.

    All rows are preserved. Null text is scored as an empty string.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.network.probabilities(
                pool_word_vectors(texts, model.vectors.value)
            ).round(9)
        )

    return docs.withColumn("score", map_text_batches(score_batch, "double"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score at least ``threshold``, with their columns unchanged."""
    scored = score_quality(docs.select("text", F.struct("*").alias("doc")), model)
    return scored.filter(F.col("score") >= threshold).select("doc.*")
