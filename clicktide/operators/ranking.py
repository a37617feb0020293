"""Ad rankings, ordered by click count descending with ties broken lexicographically by ad id."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.time import utc_date
from clicktide.operators.counts import count_by
from clicktide.operators.joins import lookup_join
from clicktide.operators.ordered import top_n
from clicktide.scratch import ScratchSpace

DEFAULT_TOP_N = 5
PROVINCE_DAY_KEY = ("click_day", "province")


def rank_sort_key() -> Column:
    """Return a sort key that orders ads by click count descending, then by ad id."""
    return F.struct((-F.col("click_count")).alias("negated_count"), "ad_id")


def top_ads(
    counts: DataFrame,
    group_cols: tuple[str, ...] = PROVINCE_DAY_KEY,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the top ``n`` ads per group, given one ``click_count`` per group and ad."""
    ranked = top_n(counts, group_cols, [F.desc("click_count"), "ad_id"], n, "ad_rank")
    return ranked.select(*group_cols, "ad_rank", "ad_id", "click_count")


def get_overall_top_n(counts: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the ``n`` largest (day, province, ad) totals overall."""
    order_by = [F.desc("click_count"), *PROVINCE_DAY_KEY, "ad_id"]
    ranked = top_n(counts, (), order_by, n, "overall_rank")
    return ranked.select("overall_rank", *PROVINCE_DAY_KEY, "ad_id", "click_count")


def get_top_n_candidates(
    updated_counts: DataFrame, previous_top: DataFrame
) -> DataFrame:
    """Merge the updated totals with the previous top N to get the candidates for the new top N.

    Totals only grow, so no other ad can qualify. An updated total may span several rows, which
    are summed.
    """
    key_cols = [*PROVINCE_DAY_KEY, "ad_id"]
    previous_counts = previous_top.select(
        *key_cols, F.col("click_count").alias("old_count")
    )
    return (
        updated_counts.select(*key_cols, "click_count")
        .unionByName(previous_counts, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(F.coalesce(F.sum("click_count"), F.max("old_count")).alias("click_count"))
    )


def compute_top_ads_movement(clicks: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each province's daily top ads with their previous-day rank and top-N streak in days.

    An ad may have ranked very low the previous day. To avoid sorting the full ranking in one task,
    its previous rank is computed by counting the ads that ranked at or above it.
    """
    key_cols = [*PROVINCE_DAY_KEY, "ad_id"]
    counts = count_by(
        clicks, utc_date("click_ms").alias("click_day"), "province", "ad_id"
    )
    counts = ScratchSpace(clicks.sparkSession, "movement").save(counts)
    daily_top = top_ads(counts, n=n)

    previous_day_counts = counts.withColumn("click_day", F.date_add("click_day", 1))
    top_sort_keys = previous_day_counts.join(
        daily_top.select(key_cols), key_cols
    ).select(*PROVINCE_DAY_KEY, rank_sort_key().alias("leader"))
    previous_ranks = (
        lookup_join(previous_day_counts, top_sort_keys, PROVINCE_DAY_KEY)
        .filter(rank_sort_key() <= F.col("leader"))
        .groupBy(*PROVINCE_DAY_KEY, F.col("leader.ad_id").alias("ad_id"))
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )

    # Gaps and islands: the date minus the row number is constant across consecutive days.
    row_num = F.row_number().over(
        Window.partitionBy("province", "ad_id").orderBy("click_day")
    )
    streak_window = Window.partitionBy("province", "ad_id", "streak_id").orderBy(
        "click_day"
    )
    return (
        daily_top.join(previous_ranks, key_cols, "left")
        .withColumn("streak_id", F.unix_date("click_day") - row_num)
        .select(
            *daily_top.columns,
            "previous_rank",
            F.row_number().over(streak_window).alias("streak_days"),
        )
        .withColumn("click_day", F.col("click_day").cast("string"))
    )


def compute_leaders_by_batch(
    running_totals: DataFrame, previous_leaders: DataFrame
) -> DataFrame:
    """Return the current and previous top ad per day and province after each batch.

    ``running_totals`` has an ad's cumulative ``click_count`` after every ``batch_ms`` in which it
    was clicked; ``previous_leaders`` has the top ad and its count from before those batches. Totals
    only grow, so the leader is the running minimum of the sort key and no re-ranking is needed.
    """
    batch_best = running_totals.groupBy(*PROVINCE_DAY_KEY, "batch_ms").agg(
        F.min(rank_sort_key()).alias("best")
    )
    previous_best = previous_leaders.select(
        *PROVINCE_DAY_KEY, rank_sort_key().alias("best")
    )
    running_window = Window.partitionBy(*PROVINCE_DAY_KEY).orderBy(
        F.asc_nulls_first("batch_ms")
    )
    return (
        batch_best.unionByName(previous_best, allowMissingColumns=True)
        .withColumn("leader", F.min("best").over(running_window))
        .select(
            *PROVINCE_DAY_KEY,
            "batch_ms",
            "leader.ad_id",
            (-F.col("leader.negated_count")).alias("click_count"),
            F.lag("leader.ad_id").over(running_window).alias("previous_ad_id"),
        )
        .filter(F.col("batch_ms").isNotNull())
    )
