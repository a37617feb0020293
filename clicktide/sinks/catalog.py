"""The result tables that live jobs, backfills and maintenance jobs share."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide import schemas
from clicktide.sinks.store import Store
from clicktide.sinks.table import MergeMode, Table

BLACKLIST = Table(
    "blacklist", "user_id string, listed_batch_ms bigint", key=("user_id",)
)
"""Banned users. A ban applies after batch ``listed_batch_ms``, or to all batches if it is null."""

USER_CLICKS = Table(
    "user_clicks",
    schemas.ARCHIVE_SCHEMAS["stored_user_clicks"],
    MergeMode.ADD,
    key=("click_day", *schemas.CLICK_TEXT_COLUMNS),
    day="click_day",
)
"""Valid click counts per day, IP, user, ad and location."""

AD_COUNTS = Table(
    "ad_counts",
    schemas.ARCHIVE_SCHEMAS["stored_ad_counts"],
    MergeMode.ADD,
    key=("click_day", "ad_id", "province", "city"),
    day="click_day",
    sort_by=("ad_id",),
)
"""Click counts per day, ad and location, including duplicates."""

AD_TREND = Table(
    "ad_trend",
    schemas.ARCHIVE_SCHEMAS["stored_ad_trend"],
    MergeMode.ADD,
    key=("click_day", "click_hour", "click_minute", "ad_id"),
    day="click_day",
    sort_by=("ad_id",),
)
"""Click counts per minute and ad, including duplicates."""

TOP_ADS = Table(
    "top_ads",
    "click_day string, province string, ad_id string, click_count bigint, ad_rank int",
    MergeMode.REPLACE_GROUP,
    key=("click_day", "province"),
    day="click_day",
    regroup=False,
)
"""Top-ranked ads per day and province."""

QUARANTINE = Table(
    "quarantine",
    "topic string, partition_id bigint, record_offset bigint, arrived_ms bigint,"
    " payload string, reason string",
    day="arrived_ms",
)
"""Malformed records and their rejection reasons."""

RESULT_TABLES = (BLACKLIST, USER_CLICKS, AD_COUNTS, TOP_ADS, AD_TREND)

_UNION_COLUMNS = (
    "click_day",
    "click_hour",
    "click_minute",
    *schemas.CLICK_TEXT_COLUMNS,
    "click_count",
)


def to_blacklist_rows(users: DataFrame) -> DataFrame:
    """Convert users banned outside a streaming job to ``BLACKLIST`` rows."""
    user_ids = users.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
    return user_ids.withColumn("listed_batch_ms", F.lit(None).cast("bigint"))


def union_tables(
    table_dfs: Sequence[tuple[Table, DataFrame]], *leading_cols: str
) -> DataFrame:
    """Rows of several result tables in one frame, told apart by ``table_name``."""
    tagged_dfs = [
        df.withColumn("table_name", F.lit(table.name)) for table, df in table_dfs
    ]
    union_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs
    )
    output_cols = [name for name in _UNION_COLUMNS if name in union_df.columns]
    return union_df.select(*leading_cols, "table_name", *output_cols)


def read_table_union(store: Store, tables: Sequence[Table]) -> DataFrame:
    """Read result tables from a single snapshot and combine them with ``union_tables``."""
    snapshot = store.snapshot()
    return union_tables([(table, snapshot.read(table)) for table in tables])
