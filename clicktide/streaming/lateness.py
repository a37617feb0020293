"""Per-minute click counts, made final by routing late and early clicks to a side table.

Timeliness depends only on a click's own event and arrival times, so a device whose clock runs far
ahead cannot make other clicks late. Every click is either counted or diverted, in the same commit.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.time import MINUTE_MS
from clicktide.operators.clicks import as_clicks
from clicktide.operators.counts import minute_counts
from clicktide.schemas import CLICK_SCHEMA
from clicktide.sinks.store import Store, Transaction
from clicktide.sinks.table import MergeMode, Table
from clicktide.streaming.job import StreamJob

TIMELY_TREND = Table(
    "timely_trend",
    "ad_id string, minute_ms bigint, click_count bigint",
    MergeMode.ADD,
    key=("ad_id", "minute_ms"),
    day="minute_ms",
)
UNTIMELY_CLICKS = Table(
    "untimely_clicks", f"{CLICK_SCHEMA}, arrived_ms bigint", day="arrived_ms"
)


@dataclass
class TimelyTrend(StreamJob):
    """Counts timely clicks per ad and minute, regardless of processing order.

    The job is stateless: each micro-batch only adds its own counts to the table. A minute is final
    once every record that arrived within ``tolerance_ms`` of its end has been processed.
    """

    tolerance_ms: int = 30 * MINUTE_MS

    def update(self, batch_df: DataFrame, tx: Transaction) -> None:
        clicks = as_clicks(batch_df)
        time_diff_us = F.abs(F.unix_micros("arrived_at") - F.unix_micros("clicked_at"))
        is_timely = time_diff_us <= self.tolerance_ms * 1000
        tx.write(TIMELY_TREND, minute_counts(clicks.filter(is_timely)))
        tx.write(UNTIMELY_CLICKS, clicks.filter(~is_timely))

    def result(self, store: Store) -> DataFrame:
        return store.read(TIMELY_TREND)
