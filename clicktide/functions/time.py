"""Time arithmetic on epoch milliseconds, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Clicks that arrive in the same epoch-aligned interval of this length form one batch.
BATCH_MS = 5 * SECOND_MS

# Lookback window for the streaming trend.
TREND_MS = 30 * MINUTE_MS

GRAIN_MS = {"day": DAY_MS, "hour": HOUR_MS, "minute": MINUTE_MS, "raw": 1}


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def floor_to(ms: Column | str, interval_ms: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned interval, even before 1970."""
    return _to_column(ms) - F.pmod(_to_column(ms), F.lit(interval_ms))


def utc_date(ms: Column | str) -> Column:
    return F.date_from_unix_date((floor_to(ms, DAY_MS) / DAY_MS).cast("int"))


def day_start_ms(day: str) -> int:
    """Convert a yyyy-MM-dd date to epoch milliseconds at midnight UTC."""
    return (date.fromisoformat(day) - date(1970, 1, 1)).days * DAY_MS


def in_time_range(timestamp_col: str, start_ms: int, end_ms: int) -> Column:
    """Check that a timestamp is in ``[start_ms, end_ms)``. Supports Parquet predicate pushdown."""
    start, end = (F.timestamp_millis(F.lit(ms)) for ms in (start_ms, end_ms))
    return (F.col(timestamp_col) >= start) & (F.col(timestamp_col) < end)


def hour_of_day(ms: Column | str) -> Column:
    return (F.pmod(_to_column(ms), F.lit(DAY_MS)) / HOUR_MS).cast("int")


def format_day(ms: Column | str) -> Column:
    """Format the UTC date as yyyy-MM-dd."""
    return utc_date(ms).cast("string")


def time_parts(ms: Column | str) -> list[Column]:
    """Return the ``click_day`` (yyyy-MM-dd), ``click_hour`` (HH) and ``click_minute`` (mm) columns."""
    minute = (F.pmod(_to_column(ms), F.lit(HOUR_MS)) / MINUTE_MS).cast("int")
    return [
        format_day(ms).alias("click_day"),
        F.lpad(hour_of_day(ms).cast("string"), 2, "0").alias("click_hour"),
        F.lpad(minute.cast("string"), 2, "0").alias("click_minute"),
    ]


def wall_clock_ms(ms: Column | str, time_zone: str) -> Column:
    """Shift a timestamp so that reading it as UTC gives the wall-clock time in ``time_zone``."""
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(ms), time_zone))


def grain_buckets(ms: Column | str, grains: tuple[str, ...]) -> Column:
    """Explode a timestamp into one (``grain``, ``bucket_ms``) row per requested grain."""
    unknown_grains = set(grains) - set(GRAIN_MS)
    if unknown_grains:
        raise ValueError(
            f"unknown grains {sorted(unknown_grains)}; choose from {list(GRAIN_MS)}"
        )
    buckets = [
        F.struct(
            F.lit(grain).alias("grain"),
            floor_to(ms, GRAIN_MS[grain]).alias("bucket_ms"),
        )
        for grain in grains
    ]
    return F.inline(F.array(*buckets))


def interval_starts(
    first_ms: Column | str, last_ms: Column | str, interval_ms: int
) -> Column:
    """Return the start times of the intervals covering ``first_ms`` to ``last_ms``, inclusive."""
    step = F.lit(interval_ms).cast("bigint")
    return F.sequence(
        floor_to(first_ms, interval_ms), floor_to(last_ms, interval_ms), step
    )


def window_ends(ms: Column | str, length_ms: int, slide_ms: int) -> Column:
    """Return an array with the end time of every sliding window that contains the timestamp."""
    if length_ms % slide_ms:
        raise ValueError("a window's length must be a multiple of its slide")
    return interval_starts(
        _to_column(ms) + slide_ms, _to_column(ms) + length_ms, slide_ms
    )


def matches_date_format(column: Column | str) -> Column:
    """Check whether a string exactly matches the yyyy-MM-dd pattern."""
    return _to_column(column).rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
