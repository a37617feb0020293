"""Unsupervised anomaly scoring for users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.models.profiles import aggregate_evidence, build_profiles
from clicktide.operators.graph import build_user_ip_edges
from clicktide.operators.joins import lookup_join
from clicktide.scratch import ScratchSpace

# An IP address with at least this many accounts is considered shared beyond one household.
SHARED_IP_ACCOUNTS = 3

_PROFILE_SIGNALS = ("peak_clicks", "ip_count", "province_count")


def anomaly_scores(clicks: DataFrame) -> DataFrame:
    """Compute each user's ``anomaly_score`` as the L2 norm of their positive z-scores.

    The signals are peak daily clicks on one ad and the counts of IPs, provinces and shared IPs.
    Each is log-transformed and standardised. Negative z-scores are clipped to zero, since
    below-average activity does not indicate fraud.
    """
    edges = build_user_ip_edges(clicks)
    shared_ips = (
        edges.groupBy("ip")
        .count()
        .filter(F.col("count") >= SHARED_IP_ACCOUNTS)
        .select("ip")
    )
    shared_ip_counts = (
        lookup_join(edges, shared_ips, ["ip"], "left_semi")
        .groupBy("user_id")
        .agg(F.count("*").alias("shared_ips"))
    )
    users = build_profiles(
        aggregate_evidence(clicks, features=_PROFILE_SIGNALS), _PROFILE_SIGNALS
    )
    users = users.join(shared_ip_counts, "user_id", "left").fillna({"shared_ips": 0})
    users = ScratchSpace(clicks.sparkSession, "anomaly").save(users)

    signals = [F.log1p(name) for name in (*_PROFILE_SIGNALS, "shared_ips")]
    moments = users.agg(*(F.struct(F.avg(x), F.stddev_pop(x)) for x in signals)).first()
    squared_z_scores = (
        F.greatest((signal - mean) / stddev, F.lit(0.0)) ** 2
        for signal, (mean, stddev) in zip(signals, moments)
        if stddev
    )
    return users.select(
        "user_id", F.sqrt(sum(squared_z_scores, F.lit(0.0))).alias("anomaly_score")
    )
