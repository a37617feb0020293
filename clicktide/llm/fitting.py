"""Sampling, probability and calibration helpers shared by the lightweight classifiers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Nth example is held out from training for calibration.
CALIBRATION_PERIOD = 5

_TEMPERATURES = np.geomspace(0.02, 50, 160)


def sample_sort_keys() -> list[Column]:
    """Return sort keys that put documents in a deterministic pseudorandom order."""
    return [F.xxhash64("doc_id"), F.col("doc_id")]


def is_sample_candidate(sample_size: int, population_size: Column | int) -> Column:
    """Prefilter to slightly more than ``sample_size`` documents to avoid sorting all of them."""
    return (
        F.abs(F.xxhash64("doc_id") / 2.0**63) * population_size
        <= 1.2 * sample_size + 20
    )


def matrix_to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an ``array<float>`` column."""
    rows = pa.FixedSizeListArray.from_arrays(
        matrix.astype(np.float32).ravel(), matrix.shape[1]
    )
    return rows.cast(pa.list_(pa.float32()))


def vectors_to_matrix(vectors: pa.ChunkedArray, num_features: int) -> np.ndarray:
    """Convert an ``array<float>`` column to a matrix; the inverse of ``matrix_to_vectors``."""
    return vectors.combine_chunks().flatten().to_numpy().reshape(-1, num_features)


def select_calibration_rows(labels: np.ndarray) -> np.ndarray:
    """Return a stratified holdout mask that never includes the first example of a class."""
    is_holdout = np.zeros(len(labels), bool)
    for label in np.unique(labels):
        is_holdout[
            np.flatnonzero(labels == label)[
                CALIBRATION_PERIOD - 1 :: CALIBRATION_PERIOD
            ]
        ] = 1
    return is_holdout


def softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(_log_softmax(logits))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the softmax temperature that minimizes cross-entropy (Guo et al., 2017).

    Targets use Laplace smoothing so that a small, perfectly classified sample does not cause
    overconfidence. Returns 1 if there are no examples.
    """
    num_examples, num_classes = logits.shape
    if not num_examples:
        return 1.0
    targets = (np.eye(num_classes)[labels] * num_examples + 1) / (
        num_examples + num_classes
    )
    losses = [
        -(targets * _log_softmax(logits / temperature)).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits.astype(np.float64) - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
