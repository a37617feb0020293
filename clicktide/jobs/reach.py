"""Maintain daily HyperLogLog sketches of each ad's users to estimate reach over any date range."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.operators.estimates import build_daily_user_sketches
from clicktide.sinks.store import Store
from clicktide.sinks.table import MergeMode, Table

AD_USER_SKETCHES = Table(
    "ad_user_sketches",
    "click_day string, ad_id string, users binary",
    MergeMode.ADD,
    key=("click_day", "ad_id"),
    day="click_day",
    combine={"users": F.hll_union_agg},
)


def update_user_sketches(clicks: DataFrame, store: Store) -> None:
    """Merge the users in ``clicks`` into the stored sketches. Adding a user is idempotent."""
    with store.transaction() as tx:
        tx.write(AD_USER_SKETCHES, build_daily_user_sketches(clicks, "ad_id"))
