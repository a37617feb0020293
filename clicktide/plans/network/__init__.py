"""Detection of coordinated accounts from shared IPs and similar click patterns."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators import graph, overlap
from clicktide.sources.archive import Archive


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of users sharing IPs, and count the blacklisted users in each."""
    archive = Archive(spark, data_dir)
    return graph.find_rings(archive.clicks(), archive.blacklist())


def blacklist_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's distance to the nearest blacklisted user, in shared-IP hops."""
    archive = Archive(spark, data_dir)
    return graph.compute_blacklist_distance(archive.clicks(), archive.blacklist())


def blacklist_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every user by propagating risk from blacklisted users through shared IPs."""
    archive = Archive(spark, data_dir)
    return graph.propagate_risk(archive.clicks(), archive.blacklist())


def click_farm_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the k-core (k=3) of the user-IP graph."""
    return graph.find_k_core(Archive(spark, data_dir).clicks())


def lockstep_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs that clicked the same ad in the same 5-second window at least five times."""
    return overlap.find_lockstep_pairs(Archive(spark, data_dir).clicks())


def approx_twin_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs whose sets of clicked (ad, hour) combinations overlap by at least half."""
    return overlap.find_similar_accounts(Archive(spark, data_dir).clicks())
