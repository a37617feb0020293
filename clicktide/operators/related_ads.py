"""Audience overlap: for each ad, the ads that share the most users with it.

A regular user clicks few ads, so their ad pairs are enumerated directly. A *high-degree* user
("roamer" in column and parameter names), such as a crawler, may click nearly every ad, which makes
enumeration infeasible. However, a pair cannot share more high-degree users than either ad has.
Each ad's n-th highest count among regular users is thus a pruning *threshold* (``bar``): an ad with
fewer high-degree users than that gets no new candidate pairs from them, and they are counted for
its existing pairs only if those pairs could reach the threshold.

The remaining ads (``is_open``) are grouped into *equivalence classes* with identical sets of
high-degree users, and overlap is counted per pair of classes. Within a class, candidates with no
regular-user overlap differ only by id, so only the first few can rank. The result is exact.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.operators.joins import lookup_join, tiled_pairs
from clicktide.operators.ordered import top_n
from clicktide.operators.ranking import DEFAULT_TOP_N
from clicktide.scratch import ScratchSpace

_AD_PAIR_KEY = ["ad_id", "other_ad_id"]


def audience_overlap(
    clicks: DataFrame, n: int = DEFAULT_TOP_N, roamer_ads: int = 128
) -> DataFrame:
    """Return each ad's top ``n`` related ads by ``shared_users``, with each pair's Jaccard index.

    Users who click more than ``roamer_ads`` distinct ads are treated as high-degree. This only
    affects performance. Set it above what a human would click, since each additional high-degree
    user splits the equivalence classes further.
    """
    user_ads = clicks.select("user_id", "ad_id").distinct()
    user_flags = user_ads.groupBy("user_id").agg(
        (F.count("*") > roamer_ads).alias("is_roamer")
    )
    scratch = ScratchSpace(clicks.sparkSession, "audience-overlap")
    user_ads, high_degree_row_count = scratch.save_counted(
        lookup_join(user_ads, user_flags.filter("is_roamer"), ["user_id"], "left"),
        "is_roamer",
    )

    pair_counts = _count_shared_users(user_ads.filter(F.isnull("is_roamer")), scratch)
    pair_counts = _prune_candidate_pairs(
        pair_counts, user_ads.filter("is_roamer"), n, scratch
    )
    if high_degree_row_count:
        pair_counts = _add_high_degree_users(
            pair_counts, user_ads.filter("is_roamer"), n, scratch
        )
    top_pairs = top_n(
        pair_counts,
        ["ad_id"],
        [F.desc("shared_users"), "other_ad_id"],
        n,
        "overlap_rank",
    )

    audience_sizes = user_ads.groupBy("ad_id").count()
    for ad_col, size_col in zip(_AD_PAIR_KEY, ("users", "other_users")):
        top_pairs = lookup_join(
            top_pairs, audience_sizes.toDF(ad_col, size_col), [ad_col]
        )
    union_size = F.col("users") + F.col("other_users") - F.col("shared_users")
    jaccard = (F.col("shared_users") / union_size).alias("jaccard")
    return top_pairs.select(
        "ad_id", "overlap_rank", "other_ad_id", "shared_users", jaccard
    )


def _count_shared_users(user_ads: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Count shared users per ad pair. Pairs are counted in one direction and then mirrored."""
    subsequent_ads = F.slice("ads", F.col("index") + 2, F.size("ads"))
    symmetric_pairs = F.array(
        F.struct(*_AD_PAIR_KEY),
        F.struct(
            F.col("other_ad_id").alias("ad_id"), F.col("ad_id").alias("other_ad_id")
        ),
    )
    pair_counts = (
        user_ads.groupBy("user_id")
        .agg(F.array_sort(F.collect_list("ad_id")).alias("ads"))
        .select("ads", F.posexplode("ads").alias("index", "ad_id"))
        .select("ad_id", F.explode(subsequent_ads).alias("other_ad_id"))
        .groupBy(*_AD_PAIR_KEY)
        .agg(F.count("*").alias("shared_users"))
    )
    return scratch.save(pair_counts).select(F.inline(symmetric_pairs), "shared_users")


def _prune_candidate_pairs(
    pair_counts: DataFrame,
    high_degree_user_ads: DataFrame,
    n: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Keep pairs that would reach their ad's threshold if all its high-degree users were added.

    An ad has few distinct counts, so their histogram gives the threshold without sorting the pairs.
    """
    descending_window = Window.partitionBy("ad_id").orderBy(F.desc("shared_users"))
    thresholds = (
        pair_counts.groupBy("ad_id", "shared_users")
        .count()
        .withColumn("places", F.sum("count").over(descending_window))
        .filter(F.col("places") >= n)
        .groupBy("ad_id")
        .agg(F.max("shared_users").alias("bar"))
    )
    thresholds = thresholds.join(
        high_degree_user_ads.groupBy("ad_id").count(), "ad_id", "left"
    ).fillna(0, "count")
    min_counts = scratch.save(
        thresholds.select("ad_id", (F.col("bar") - F.col("count")).alias("needed"))
    )
    candidates = lookup_join(pair_counts, min_counts, ["ad_id"], "left")
    return candidates.filter("needed IS NULL OR shared_users >= needed").drop("needed")


def _add_high_degree_users(
    pair_counts: DataFrame, user_ads: DataFrame, n: int, scratch: ScratchSpace
) -> DataFrame:
    """Add high-degree users to the pair counts, including pairs that could rank on them alone."""
    # A 128-bit fingerprint identifies an ad's set of high-degree users without collecting it.
    fingerprint = F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(half), "user_id")).alias(half)
            for half in ("low", "high")
        )
    )
    user_ads = user_ads.select("user_id", "ad_id")
    pair_counts = scratch.save(pair_counts)
    nth_pairs = top_n(
        pair_counts, ["ad_id"], [F.desc("shared_users")], n, "place"
    ).filter(F.col("place") >= n)
    ads = user_ads.groupBy("ad_id").agg(
        fingerprint.alias("ad_class"), F.count("*").alias("roamers")
    )
    ads = ads.join(
        nth_pairs.selectExpr("ad_id", "shared_users AS bar"), "ad_id", "left"
    ).fillna(1, "bar")
    ads = scratch.save(ads.withColumn("is_open", F.col("roamers") >= F.col("bar")))
    other_ads = ads.select("ad_id", "ad_class", "roamers").toDF(
        "other_ad_id", "other_class", "most"
    )
    class_overlap = scratch.save(_count_high_degree_users_by_class_pair(user_ads, ads))

    # Take n + 1 candidates because one of them may be the ad itself.
    class_candidates = top_n(
        other_ads, ["other_class"], ["other_ad_id"], n + 1, "place"
    ).drop("place")
    order_by = [F.desc("common"), "other_ad_id"]
    top_by_class = top_n(
        lookup_join(class_overlap, class_candidates, ["other_class"]),
        ["ad_class"],
        order_by,
        n + 1,
        "place",
    )
    high_degree_pairs = (
        lookup_join(ads.filter("is_open"), top_by_class, ["ad_class"])
        .filter(F.col("ad_id") != F.col("other_ad_id"))
        .select(*_AD_PAIR_KEY, F.lit(0).alias("shared_users"))
    )
    pairs = (
        pair_counts.union(high_degree_pairs)
        .groupBy(*_AD_PAIR_KEY)
        .agg(F.sum("shared_users").alias("ordinary"))
    )
    pairs = lookup_join(
        lookup_join(pairs, ads, ["ad_id"], "left"), other_ads, ["other_ad_id"], "left"
    )
    pairs = pairs.fillna(0, ["roamers", "most", "bar"])
    pairs = scratch.save(pairs.filter("ordinary + least(roamers, most) >= bar"))

    # Count high-degree users for the remaining pairs: by class where available, otherwise by user.
    class_matches = lookup_join(
        pairs.filter("is_open"), class_overlap, ["ad_class", "other_class"]
    )
    candidate_users = lookup_join(
        pairs.filter("NOT is_open AND most > 0").select(_AD_PAIR_KEY),
        user_ads,
        ["ad_id"],
    )
    join_keys = ["user_id", "other_ad_id"]
    return (
        pairs.select(*_AD_PAIR_KEY, F.col("ordinary").alias("users"))
        .union(class_matches.select(*_AD_PAIR_KEY, "common"))
        .union(
            lookup_join(
                candidate_users, user_ads.toDF(*join_keys), join_keys, "left_semi"
            ).select(*_AD_PAIR_KEY, F.lit(1))
        )
        .groupBy(*_AD_PAIR_KEY)
        .agg(F.sum("users").alias("shared_users"))
    )


def _count_high_degree_users_by_class_pair(
    user_ads: DataFrame, ads: DataFrame
) -> DataFrame:
    """Count ``common`` high-degree users per class pair whose first class has an ``is_open`` ad."""
    user_classes = lookup_join(user_ads, ads, ["ad_id"]).groupBy("user_id", "ad_class")
    user_classes = user_classes.agg(F.bool_or("is_open").alias("is_open"))
    user_classes = lookup_join(
        user_classes,
        user_classes.groupBy("user_id").agg(F.count("*").alias("classes")),
        ["user_id"],
    )
    return (
        tiled_pairs(
            user_classes.filter("is_open"),
            user_classes,
            "user_id",
            "classes",
            "ad_class",
        )
        .groupBy(
            F.col("a.ad_class").alias("ad_class"),
            F.col("b.ad_class").alias("other_class"),
        )
        .agg(F.count("*").alias("common"))
    )
