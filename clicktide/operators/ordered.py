"""Order-dependent operators for groups too large for one task.

A standard window sends a whole group to one task. These operators split each group into blocks by
a numeric ordering column, process each block, and pass one summary row per block across boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.time import floor_to


def top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark recognises a filter on ``row_number`` and keeps only ``n`` rows per group in every task
    before the shuffle, so a large group is never sent to a single task in full.
    """
    if not keys:
        df = df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block_width: int,
    condition: Column,
    lag_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a ``previous`` column, then filter the rows by ``condition``.

    ``previous`` is a struct of ``order_col`` and ``lag_cols`` from the group's preceding row, or
    null for its first row. A block's interior rows that fail ``condition`` are shuffled only once.
    """
    current_row = F.struct(order_col, *lag_cols)
    block = F.col("_block")
    block_window = Window.partitionBy(*keys, block).orderBy(order_col)
    is_last = F.lead(order_col).over(block_window).isNull()
    is_boundary = F.isnull("previous") | F.col("_is_last")

    # The first and last rows of a group's blocks share a partition; others are partitioned by block.
    boundary_window = Window.partitionBy(*keys, F.when(~is_boundary, block)).orderBy(
        order_col, "_is_last"
    )
    return (
        df.withColumn("_block", floor_to(order_col, block_width))
        .withColumns(
            {"previous": F.lag(current_row).over(block_window), "_is_last": is_last}
        )
        .filter(is_boundary | condition)
        .withColumn(
            "previous", F.coalesce("previous", F.lag(current_row).over(boundary_window))
        )
        .filter(condition)
        .drop("_block", "_is_last")
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    amount_col: str,
    block_width: int,
    total_col: str,
) -> DataFrame:
    """Add ``total_col``, the inclusive cumulative sum of ``amount_col`` per group by ``order_col``."""
    with_block = df.withColumn("_block", floor_to(order_col, block_width))
    block_sums = with_block.groupBy(*keys, "_block").agg(
        F.sum(amount_col).alias("_sum")
    )
    cumulative_sum = F.sum("_sum").over(Window.partitionBy(*keys).orderBy("_block"))
    block_offsets = block_sums.select(
        *keys, "_block", (cumulative_sum - F.col("_sum")).alias(amount_col)
    )

    # A block's offset row has a null ordering value, so it sorts before the block's data rows.
    block_window = Window.partitionBy(*keys, "_block").orderBy(
        F.asc_nulls_first(order_col)
    )
    return (
        with_block.unionByName(
            block_offsets.filter(F.col(amount_col) != 0), allowMissingColumns=True
        )
        .withColumn(total_col, F.sum(amount_col).over(block_window))
        .filter(F.col(order_col).isNotNull())
        .drop("_block")
    )
