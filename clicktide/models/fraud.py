"""A fraud model trained on labels from analyst reviews.

The model is a logistic regression on user profiles. Its few weights are easy to interpret, are
stored as JSON, and allow scoring with a native column expression.
"""

import json
import logging
import math
from dataclasses import asdict, dataclass, field, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.files import Folder
from clicktide.models.profiles import FEATURES, log_feature_vector
from clicktide.operators.reviews import get_user_labels
from clicktide.operators.validity import DAILY_LIMIT

logger = logging.getLogger(__name__)

# A user is held out for testing if the id of the review that set their label is divisible by this.
HOLD_OUT_EVERY = 5


@dataclass(frozen=True)
class FraudModel:
    """Feature weights and evaluation metrics. The default model scores every user 0.5."""

    weights: dict[str, float] = field(default_factory=dict)
    intercept: float = 0.0
    train_users: int = 0
    test_users: int = 0
    test_auc: float | None = None

    def score(self) -> Column:
        """Return a profile row's ``fraud_score``, from 0 to 1; higher means more likely fraud."""
        terms = (weight * F.log1p(name) for name, weight in self.weights.items())
        return (1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))).alias(
            "fraud_score"
        )

    def auc(self, users: DataFrame) -> float:
        """Compute the area under the ROC curve on the test split."""
        scored = users.filter(F.col("data_split") == "test").select(
            self.score().alias("rawPrediction"),
            F.col("is_fraud").cast("double").alias("label"),
        )
        # Round for determinism: the last digits depend on the summation order across tasks.
        return round(BinaryClassificationEvaluator(numBins=0).evaluate(scored), 9)


DAILY_LIMIT_RULE = FraudModel(
    {"peak_clicks": 1.0}, intercept=-math.log1p(DAILY_LIMIT + 0.5)
)
"""A rule-based model that needs no labels: users who exceed the daily limit score above 0.5."""


def with_split(profiles: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add each user's ``is_fraud`` label and ``data_split``: train, test or unlabelled."""
    split = (
        F.when(F.isnull("is_fraud"), "unlabelled")
        .when(F.col("review_id") % HOLD_OUT_EVERY == 0, "test")
        .otherwise("train")
    )
    labelled = profiles.join(get_user_labels(reviews), "user_id", "left")
    return labelled.withColumn("data_split", split).drop("review_id")


def train(users: DataFrame) -> FraudModel:
    """Fit a model on the train split from ``with_split`` and evaluate it on the test split.

    ``users`` is read several times and should be materialised or cached. Fitting and evaluation
    are each skipped unless their split contains both classes.
    """
    counts = {
        (row.data_split, row.is_fraud): row["count"]
        for row in users.groupBy("data_split", "is_fraud").count().collect()
    }
    train_counts, test_counts = (
        [counts.get((split, label), 0) for label in (True, False)]
        for split in ("train", "test")
    )
    model = FraudModel(train_users=sum(train_counts), test_users=sum(test_counts))
    if all(train_counts):
        examples = users.filter(F.col("data_split") == "train").select(
            array_to_vector(log_feature_vector(FEATURES)).alias("features"),
            F.col("is_fraud").cast("double").alias("label"),
        )
        fitted = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(examples)
        weights = dict(zip(FEATURES, fitted.coefficients.toArray().tolist()))
        model = replace(model, weights=weights, intercept=fitted.intercept)
    if all(test_counts):
        model = replace(model, test_auc=model.auc(users))
    logger.info("trained %s", model)
    return model


class ModelRegistry:
    """A directory of versioned models, where the latest version is the active one."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def version(self) -> int:
        """Return the active model version, or 0 if none has been published."""
        filename = self._folder.last("*.json")
        return int(filename.removesuffix(".json")) if filename else 0

    def load(self, version: int) -> FraudModel:
        if not version:
            return FraudModel()
        return FraudModel(**json.loads(self._folder.read_text(f"{version:06d}.json")))

    def current(self) -> FraudModel:
        return self.load(self.version())

    def publish(self, model: FraudModel) -> None:
        """Publish a new active version. Running filters pick it up in their next micro-batch."""
        filename = f"{self.version() + 1:06d}.json"
        self._folder.publish_text(filename, json.dumps(asdict(model), indent=2))


@dataclass(frozen=True)
class TrialResult:
    """The result of a champion/challenger evaluation."""

    train_users: int
    test_users: int
    champion_auc: float | None
    challenger_auc: float | None
    is_promoted: bool
    model_version: int


def train_and_promote(
    users: DataFrame, registry: ModelRegistry, min_gain: float = 0.002
) -> TrialResult:
    """Train a challenger and publish it if it beats the champion's test AUC by over ``min_gain``."""
    challenger = train(users)
    champion_auc = (
        None if challenger.test_auc is None else registry.current().auc(users)
    )
    should_promote = (
        champion_auc is not None and challenger.test_auc > champion_auc + min_gain
    )
    if should_promote:
        registry.publish(challenger)
    return TrialResult(
        challenger.train_users,
        challenger.test_users,
        champion_auc,
        challenger.test_auc,
        should_promote,
        registry.version(),
    )
