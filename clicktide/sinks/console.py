"""Console previews of stored tables for monitoring streaming jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.predicates import all_of, any_of
from clicktide.sinks.catalog import AD_COUNTS, AD_TREND, TOP_ADS, union_tables
from clicktide.sinks.store import Snapshot, Store
from clicktide.sinks.table import MergeMode, Table

PRINTED_ROWS = Table(
    "printed_rows",
    "micro_batch int, table_name string, click_day string, click_hour string, click_minute string,"
    " ad_id string, province string, city string, click_count bigint",
)


@dataclass(frozen=True)
class Preview:
    """After each micro-batch, print the current rows for that batch's top keys by click count."""

    tables: Sequence[Table] = (AD_COUNTS, TOP_ADS, AD_TREND)
    rows: int = 10

    def head(self, snapshot: Snapshot, table: Table) -> DataFrame:
        """Return the rows to preview. Predicate pushdown on the keys skips most of the table."""
        count_order = [F.desc("click_count")] if "click_count" in table.columns else []
        sort_cols = [*count_order, *table.columns]
        latest_writes = snapshot.latest_writes(table)
        sorted_df = (
            snapshot.read(table) if latest_writes is None else latest_writes
        ).orderBy(*sort_cols)
        if latest_writes is None or table.merge is not MergeMode.ADD:
            return sorted_df.limit(self.rows)
        top_keys = (
            sorted_df.limit(self.rows).select(table.partition(), *table.key).collect()
        )
        key_filter = any_of(
            all_of(F.col(name) == key[name] for name in table.key) for key in top_keys
        )
        return (
            snapshot.read(table, {key[0] for key in top_keys})
            .filter(key_filter)
            .orderBy(*sort_cols)
        )

    def __call__(self, snapshot: Snapshot) -> None:
        for table in self.tables:
            print(f"{table.name} after commit {snapshot.version}")
            self.head(snapshot, table).show(self.rows, truncate=40)


@dataclass(frozen=True)
class LoggedConsolePreview:
    """Print the ad tables like ``Preview`` and append those rows to the ``log`` store."""

    log: Store
    preview: Preview = Preview()

    def __call__(self, snapshot: Snapshot) -> None:
        previews = [
            (table, self.preview.head(snapshot, table)) for table in self.preview.tables
        ]
        with self.log.transaction() as tx:
            batch_number = F.lit(tx.revisions[PRINTED_ROWS.name])
            tx.write(
                PRINTED_ROWS,
                union_tables(previews).withColumn("micro_batch", batch_number),
            )
        logged_df = self.log.snapshot().latest_writes(PRINTED_ROWS)
        max_rows = len(self.preview.tables) * self.preview.rows
        logged_df.orderBy("table_name", F.desc("click_count")).show(
            max_rows, truncate=40
        )
