"""Helpers for building small test inputs and comparing results."""

import os
import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from clicktide import schemas
from clicktide.operators.clicks import complete_clicks

# 2024-01-01 00:00:00 UTC.
T0 = 1_704_067_200_000

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(ms: float | None) -> datetime | None:
    return (
        None
        if ms is None
        else datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=ms)
    )


def logged(
    ms, user="u", ad="7", ip="10.0.0.1", province="North", city="Alba", arrived=None
):
    """Build a click log row. The arrival time defaults to the event time."""
    return at(ms), ip, user, ad, province, city, at(ms if arrived is None else arrived)


def make_payload(
    ms, user="u", ad="7", ip="10.0.0.1", province="North", city="Alba"
) -> str:
    return "\t".join([str(ms), ip, user, ad, province, city])


def record(offset, arrived, text, topic="web_clicks", partition=0):
    """Build a raw click feed record."""
    return topic, partition, offset, at(arrived), None, text


def make_clicks_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return complete_clicks(make_df(spark, schemas.LOGGED_CLICK_SCHEMA, rows))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_users_df(spark: SparkSession, *user_ids: str) -> DataFrame:
    return make_df(spark, "user_id string", [(user,) for user in user_ids])


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    columns = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def write_archive(archive_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the given rows as a Parquet archive. Omitted tables are written empty."""
    for name, schema in schemas.ARCHIVE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            archive_dir / f"{name}.parquet",
        )
    return str(archive_dir)


def land(
    landing_dir: Path, rows: Iterable[tuple], schema: str = schemas.RECORD_SCHEMA
) -> None:
    """Add a Parquet file to the landing directory with a later mtime than the existing files."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(landing_dir.iterdir()))
    temp_file = landing_dir / "_draft"
    pq.write_table(make_arrow_table(schema, rows), temp_file)
    os.utime(temp_file, (time.time() + file_index,) * 2)
    temp_file.rename(landing_dir / f"{file_index}.parquet")


def run_duckdb(archive: str, statement: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL statement in DuckDB against the archive's tables."""
    connection = duckdb.connect()
    for name in schemas.ARCHIVE_SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{archive}/{name}.parquet'")
    return connection.sql(statement)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as an unordered multiset, rounding floats to nine significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def auc(scores: pd.Series, labels: pd.Series) -> float:
    """Return ROC AUC: the fraction of positive-negative pairs ranked correctly; ties count half."""
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    assert min(positives, negatives) >= 10
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def run_ahead(request, work: Callable[..., object]) -> Iterator[dict[str, Future]]:
    """Submit ``work(**params)`` for every selected test that uses the requesting fixture.

    Small Spark jobs spend most of their time waiting on stages, so running them concurrently is
    much faster. Yields a mapping from each test's name to its future.
    """
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {
            item.name: pool.submit(work, **item.callspec.params)
            for item in selected_tests
        }
    finally:
        pool.shutdown(cancel_futures=True)
