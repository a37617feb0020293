"""Click fraud detection rules and queries for evaluating them."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators import audience, behaviour, blacklist, quality, validity
from clicktide.operators.clicks import with_epoch_ms
from clicktide.schemas import CLICK_KEY
from clicktide.sources.archive import Archive
from clicktide.streaming import alerts, gates, repeats
from clicktide.streaming.replay import Replay


def _load_valid_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return validity.get_valid_clicks(Archive(spark, data_dir).clicks())


def valid_clicks_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the clicks that occur only once within their five-second batch."""
    return _load_valid_clicks(spark, data_dir).select("batch_ms", *CLICK_KEY)


def valid_clicks_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the clicks that were never duplicated, retracting a click when a duplicate arrives."""
    return Replay(Archive(spark, data_dir), "click_log").in_any_order(
        repeats.NeverRepeatedClicks()
    )


def drop_blacklisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all click log rows from blacklisted users."""
    archive = Archive(spark, data_dir)
    click_log = with_epoch_ms(archive.table("click_log")).select(
        *CLICK_KEY, "arrived_ms"
    )
    return blacklist.drop_listed(click_log, archive.blacklist())


def user_ad_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid clicks per user, ad and day, the metric that the daily limit applies to."""
    return validity.count_daily_user_ad_clicks(_load_valid_clicks(spark, data_dir))


def heavy_clickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user, ad and day over the daily limit, and when the limit was exceeded."""
    return validity.find_heavy_clickers(_load_valid_clicks(spark, data_dir))


def rolling_heavy_clickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the limit over a rolling 24-hour window to also catch activity that spans midnight."""
    return validity.find_rolling_heavy_clickers(_load_valid_clicks(spark, data_dir))


def validity_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the users flagged under the per-batch and cumulative validity rules."""
    return validity.compare_rules(Archive(spark, data_dir).clicks())


def ban_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the bans that daily limits from 10 to 100 would produce against analyst verdicts."""
    archive = Archive(spark, data_dir)
    return quality.sweep_thresholds(
        archive.clicks(), archive.reviews(), range(10, 101, 10)
    )


def traffic_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ad's daily clicks as blacklisted, duplicated, over the limit or clean."""
    archive = Archive(spark, data_dir)
    return quality.classify_traffic_quality(archive.clicks(), archive.blacklist())


def ban_evasion_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-blacklisted users who click the same ads from the same IPs as blacklisted users."""
    archive = Archive(spark, data_dir)
    return blacklist.find_evasion_suspects(archive.clicks(), archive.blacklist())


def accounts_per_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts that click from each IP address per hour and per day."""
    return audience.accounts_per_ip(Archive(spark, data_dir).clicks())


def province_hopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect impossible travel: users who change province implausibly fast between clicks."""
    return behaviour.find_province_hops(Archive(spark, data_dir).clicks())


def click_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure click interval regularity per user and ad, as bots are more regular than humans."""
    return behaviour.click_interval_stats(Archive(spark, data_dir).clicks())


def temporary_bans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ban users for five minutes after a minute with more than ten clicks."""
    return Replay(Archive(spark, data_dir), "click_log").in_arrival_order(
        gates.TemporaryBans()
    )


def shared_ip_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise one alert as soon as a sixth account clicks from the same IP address on one day."""
    return Replay(Archive(spark, data_dir), "click_log").in_arrival_order(
        alerts.SharedIpAlerts()
    )


def live_review_bans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply analyst verdicts to ban and unban users mid-stream, and count the affected clicks."""
    archive = Archive(spark, data_dir)
    job = gates.ReviewBans(archive.blacklist(), archive.reviews)
    return Replay(archive, "click_feed").in_any_order(job)
