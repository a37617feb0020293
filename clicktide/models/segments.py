"""User segmentation by click volume and diversity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.models.profiles import (
    aggregate_evidence,
    log_feature_vector,
    build_profiles,
)
from clicktide.scratch import ScratchSpace

SEGMENT_FEATURES = ("click_count", "ad_count", "ip_count", "day_count")


def user_segments(clicks: DataFrame, num_segments: int = 8, seed: int = 1) -> DataFrame:
    """Return each user's features and k-means ``segment``, numbered from least to most active.

    Many users have identical features, so clustering runs on the distinct feature vectors
    weighted by user count. This solves the same problem on far fewer rows.
    """
    users = build_profiles(
        aggregate_evidence(clicks, features=SEGMENT_FEATURES), SEGMENT_FEATURES
    )
    users, user_count = ScratchSpace(clicks.sparkSession, "segments").save_counted(
        users
    )
    if not user_count:
        return users.withColumn("segment", F.lit(0))
    points = (
        users.groupBy(*SEGMENT_FEATURES)
        .count()
        .withColumn("features", array_to_vector(log_feature_vector(SEGMENT_FEATURES)))
    )
    model = KMeans(
        k=num_segments, weightCol="count", seed=seed, maxIter=100, tol=1e-3
    ).fit(points)
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    return users.withColumn("segment", _nearest_centroid(centroids))


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (F.log1p(name) - coord) ** 2
            for name, coord in zip(SEGMENT_FEATURES, centroid)
        )

    distances = F.array(*map(squared_distance, centroids))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
