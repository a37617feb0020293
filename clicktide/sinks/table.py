"""Table definitions: schema, partitioning and how new rows merge with existing ones."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.functions.time import format_day, matches_date_format

# The column that records which commit wrote a row.
VERSION_COLUMN = "_version"

# The fallback partition for rows whose day is malformed or too rare for a dedicated partition.
UNDATED_PARTITION = "undated"


class MergeMode(Enum):
    APPEND = auto()
    """Append new rows to the existing ones."""
    ADD = auto()
    """Sum, or otherwise aggregate, new values with the existing values for the same key."""
    UPSERT = auto()
    """Insert each new row, replacing any existing row with the same key."""
    REPLACE_GROUP = auto()
    """Replace all rows for a key with its new rows. Meant for small groups, such as a top five."""


@dataclass(frozen=True, eq=False)
class Table:
    """The definition of a stored table.

    ``day`` names the partition column, either a yyyy-MM-dd string or epoch milliseconds; a keyed
    table must include it in the key. ``combine`` overrides the default sum aggregate for ``ADD``
    columns. Rows that fail the SQL predicate ``visible`` are treated as deleted. A write to an
    ``ADD`` or ``UPSERT`` table must not contain duplicate keys. Writes are repartitioned by day to
    avoid small files; disable ``regroup`` if they are small or already mostly clustered by day.
    Files are sorted by ``sort_by`` to enable Parquet data skipping for filters on those columns.
    """

    name: str
    schema: str
    merge: MergeMode = MergeMode.APPEND
    key: tuple[str, ...] = ()
    day: str | None = None
    combine: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    visible: str | None = None
    regroup: bool = True
    sort_by: tuple[str, ...] = ()
    is_view: bool = False

    def __post_init__(self):
        if self.merge is not MergeMode.APPEND and self.day and self.day not in self.key:
            raise ValueError(f"{self.name}: the day column must be part of the key")

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in schema order and cast them to the declared types."""
        return df.selectExpr(
            *(f"CAST({n} AS {dtype}) AS {n}" for n, dtype in self.types.items())
        )

    def row(self, spark: SparkSession, **values: object) -> DataFrame:
        """Create a single-row DataFrame with the table's schema. Omitted columns are null."""
        columns = [F.lit(values.get(name)).alias(name) for name in self.columns]
        return self.conform(spark.range(1, numPartitions=1).select(columns))

    def empty(self, spark: SparkSession) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.types.items()
        )
        return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")

    def partition(self, dedicated_days: Collection[str] | None = None) -> Column:
        """Return an expression for each row's partition value.

        This is the row's day if it is in ``dedicated_days`` (by default, any valid date), and
        ``UNDATED_PARTITION`` otherwise.
        """
        if self.day is None:
            return F.lit(UNDATED_PARTITION)
        day = (
            F.col(self.day)
            if self.types[self.day] == "string"
            else format_day(self.day)
        )
        is_dedicated = (
            matches_date_format(day)
            if dedicated_days is None
            else day.isin(sorted(dedicated_days))
        )
        return F.when(is_dedicated, day).otherwise(UNDATED_PARTITION)

    def rolled_up(self, key: tuple[str, ...]) -> "Table":
        """Return a view that aggregates an ``ADD`` table by a subset of its key columns."""
        view_columns = (
            name for name in self.columns if name in key or name not in self.key
        )
        schema = ", ".join(f"{name} {self.types[name]}" for name in view_columns)
        return replace(self, schema=schema, key=key, is_view=True)

    def fold(self, df: DataFrame) -> DataFrame:
        """Merge rows from several commits. The result can be merged again with later commits."""
        if self.merge is MergeMode.APPEND:
            return df
        if self.merge is MergeMode.REPLACE_GROUP:
            version_rank = F.rank().over(
                Window.partitionBy(*self.key).orderBy(F.desc(VERSION_COLUMN))
            )
            return df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")
        agg_exprs = [
            self._merged(name).alias(name)
            for name in self.columns
            if name not in self.key
        ]
        merged_df = df.groupBy(*self.key).agg(
            *agg_exprs, F.max(VERSION_COLUMN).alias(VERSION_COLUMN)
        )
        return merged_df.select(*self.columns, VERSION_COLUMN)

    def _merged(self, name: str) -> Column:
        if self.merge is MergeMode.UPSERT:
            return F.max_by(name, VERSION_COLUMN)
        return self.combine.get(name, F.sum)(name)
