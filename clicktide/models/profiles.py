"""User profiles: features describing the volume and diversity of each user's clicks.

A profile is derived from *evidence*: a user's click counts per value of each *facet*, such as IP
address. Evidence is additive, so a streaming job can update it incrementally and get exactly the
same profiles as a batch job. Its key includes the value, which limits skew from very active users.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.predicates import sum_if
from clicktide.functions.time import utc_date
from clicktide.operators.bans import totals_after_batches
from clicktide.operators.counts import count_by

# ``click_day`` is null for the facets that are counted over all time.
EVIDENCE_KEY = ("user_id", "facet", "value", "click_day")

# Features that count a facet's distinct values.
DISTINCT_COUNT_FACETS = {
    "ad_count": "ad",
    "ad_day_count": "ad_day",
    "day_count": "day",
    "ip_count": "ip",
    "province_count": "province",
}

# Input features of the fraud model. ``peak_clicks`` is the most clicks on one ad in one day.
# Updating these requires only a user's IPs and the current day, not their full history.
FEATURES = ("click_count", "ad_day_count", "ip_count", "peak_clicks")

# The aggregate function that merges each feature's deltas into a profile.
FEATURE_AGGREGATORS = {
    name: F.max if name == "peak_clicks" else F.sum for name in FEATURES
}

_FEATURE_FACETS = {
    "click_count": "ip",
    **DISTINCT_COUNT_FACETS,
    "peak_clicks": "ad_day",
}


def aggregate_evidence(
    clicks: DataFrame, *keys: Column, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Count clicks per user, facet, value and extra keys, for the facets ``features`` require."""
    counts = count_by(_with_facets(clicks, features), *EVIDENCE_KEY, *keys)
    return counts.withColumn("click_day", F.col("click_day").cast("string"))


def evidence_keys(clicks: DataFrame) -> DataFrame:
    """Return the grouping keys that ``aggregate_evidence`` uses for each click."""
    keys = _with_facets(clicks, FEATURES).select(*EVIDENCE_KEY)
    return keys.withColumn("click_day", F.col("click_day").cast("string"))


def _with_facets(clicks: DataFrame, features: Sequence[str]) -> DataFrame:
    day = utc_date("click_ms")
    facet_values = {
        "ad": F.col("ad_id"),
        "ip": F.col("ip"),
        "day": F.unix_date(day).cast("string"),
        "province": F.col("province"),
        "ad_day": F.col("ad_id"),
    }
    facets = [
        F.struct(F.lit(facet).alias("facet"), facet_values[facet].alias("value"))
        for facet in sorted({_FEATURE_FACETS[name] for name in features})
    ]
    exploded = clicks.select("*", F.inline(F.array(*facets)))
    return exploded.withColumn("click_day", F.when(F.col("facet") == "ad_day", day))


def _aggregate_feature(name: str, is_new_value: Column, total: Column) -> Column:
    matches_facet = F.col("facet") == _FEATURE_FACETS[name]
    if name in DISTINCT_COUNT_FACETS:
        return F.count_if(matches_facet & is_new_value).alias(name)
    if name == "peak_clicks":
        return F.max(F.when(matches_facet, total)).alias(name)
    return sum_if(matches_facet, "click_count").alias(name)


def build_profiles(
    evidence: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Aggregate evidence into one row of features per user."""
    columns = [
        _aggregate_feature(name, F.lit(True), F.col("click_count")) for name in features
    ]
    return evidence.groupBy("user_id").agg(*columns)


def profile_deltas(new_evidence: DataFrame, prior_counts: DataFrame) -> DataFrame:
    """Compute profile deltas per user and ``batch_ms`` from new evidence and prior counts."""
    total = F.col("total")
    return (
        totals_after_batches(new_evidence, prior_counts, EVIDENCE_KEY)
        .groupBy("user_id", "batch_ms")
        .agg(
            *(
                _aggregate_feature(name, total == F.col("click_count"), total)
                for name in FEATURES
            )
        )
    )


def profiles_by_batch(deltas: DataFrame, prior_profiles: DataFrame) -> DataFrame:
    """Return each user's cumulative profile after each batch, starting from ``prior_profiles``."""
    window = Window.partitionBy("user_id").orderBy(F.asc_nulls_first("batch_ms"))
    return (
        deltas.unionByName(prior_profiles, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_fn(name).over(window)
                for name, agg_fn in FEATURE_AGGREGATORS.items()
            }
        )
        .filter(F.col("batch_ms").isNotNull())
    )


def combine_deltas(deltas: DataFrame) -> DataFrame:
    """Merge each user's deltas into a single row."""
    totals = [agg_fn(name).alias(name) for name, agg_fn in FEATURE_AGGREGATORS.items()]
    return deltas.groupBy("user_id").agg(*totals)


def log_feature_vector(features: Sequence[str]) -> Column:
    """Return the features as an array, log-transformed because they are all heavy-tailed."""
    return F.array(*(F.log1p(name) for name in features))
