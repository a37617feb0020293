"""Day-ahead forecasts of hourly clicks per ad.

A single ad's hourly counts are too sparse and bursty to model. The forecast is therefore the
ad's typical daily volume, allocated according to the hourly distribution of all traffic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.predicates import sum_if
from clicktide.functions.time import DAY_MS, floor_to, hour_of_day
from clicktide.operators.counts import count_by
from clicktide.scratch import ScratchSpace

HOURS = range(24)


def hourly_arrivals(clicks: DataFrame) -> DataFrame:
    """Count clicks per ad, ``day_ms`` and ``hour_of_day``, based on arrival time."""
    day = floor_to("arrived_ms", DAY_MS).alias("day_ms")
    return count_by(
        clicks, "ad_id", day, hour_of_day("arrived_ms").alias("hour_of_day")
    )


def forecast_next_day(history: DataFrame) -> DataFrame:
    """Predict the next day's ``forecast_clicks`` per ad and hour from ``hourly_arrivals`` output.

    With at least three days of history, each ad's peak day is excluded, since spikes rarely recur.
    """
    hourly_sums = [
        sum_if(F.col("hour_of_day") == hour, "click_count") for hour in HOURS
    ]
    days, *hourly_totals = history.agg(F.count_distinct("day_ms"), *hourly_sums).first()
    hourly_shares = [total / max(sum(hourly_totals), 1) for total in hourly_totals]

    clicks = F.sum("click_count")
    volume = (
        (clicks - F.max("click_count")) / (days - 1)
        if days >= 3
        else clicks / max(days, 1)
    )
    return (
        count_by(history, "ad_id", "day_ms")
        .groupBy("ad_id")
        .agg(volume.alias("volume"))
        .select("*", F.posexplode(F.lit(hourly_shares)).alias("hour_of_day", "share"))
        .select(
            "ad_id",
            "hour_of_day",
            (F.col("volume") * F.col("share")).alias("forecast_clicks"),
        )
    )


def backtest_latest_day(clicks: DataFrame) -> DataFrame:
    """Forecast the latest arrival day from earlier days, returning forecast and actual clicks."""
    hourly = ScratchSpace(clicks.sparkSession, "forecast").save(hourly_arrivals(clicks))
    test_day = hourly.agg(F.max("day_ms")).first()[0]
    forecast = forecast_next_day(hourly.filter(F.col("day_ms") < test_day))
    actual = hourly.filter(F.col("day_ms") == test_day)
    return forecast.join(actual, ["ad_id", "hour_of_day"], "left").select(
        "ad_id",
        "hour_of_day",
        F.coalesce("click_count", F.lit(0)).alias("actual_clicks"),
        "forecast_clicks",
    )
