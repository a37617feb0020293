"""Skew-resistant joins for data where a hot key accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum table size to broadcast in a stream-static join, and the assumed overhead per row.
BROADCAST_THRESHOLD_BYTES = 64 * 2**20
_ROW_OVERHEAD_BYTES = 48

# Number of salt buckets for a stream's hot keys when the static side is too large to broadcast.
STREAM_SALT_BUCKETS = 32

# Target number of right-side rows per tile in a within-group join.
TILE_ROWS = 256


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a batch DataFrame to a lookup table with few rows per key, using null-safe equality.

    Adaptive query execution (AQE) broadcasts ``lookup`` if it is small at runtime, and otherwise
    splits skewed partitions across tasks. It only splits when both sides are shuffled for the
    join itself and nothing downstream relies on that partitioning, which fails in the common case
    of a table just aggregated by the same key. Packing the join keys into a struct guarantees
    both conditions. Structs sort slowly, so their hash is the first join key when the types match.
    """
    value_cols = [name for name in lookup.columns if name not in on]
    facts = facts.select("*", F.struct(*on).alias("_key"))
    lookup = lookup.select(F.struct(*on).alias("_found"), *value_cols)
    join_condition = F.col("_key") == F.col("_found")
    if dict(facts.dtypes)["_key"] == dict(lookup.dtypes)["_found"]:
        join_condition = (F.xxhash64("_key") == F.xxhash64("_found")) & join_condition
    return facts.join(lookup, join_condition, how).drop("_key", "_found")


def stream_lookup_join(
    stream: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    salt_cols: Sequence[str],
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Join a stream to a static lookup table, where AQE cannot handle skew.

    The table's size is estimated once. It is broadcast if small; otherwise the join is salted with
    a hash of the input partition ID and ``salt_cols``, which distributes even exact duplicates.
    """
    row_bytes = F.octet_length(F.concat_ws("", *lookup.columns)) + _ROW_OVERHEAD_BYTES
    if (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= broadcast_bytes:
        return stream.join(F.broadcast(lookup), list(on), how)
    salt = F.pmod(
        F.hash(F.spark_partition_id(), *salt_cols), F.lit(STREAM_SALT_BUCKETS)
    )
    salted_stream = stream.withColumn("_salt", salt)
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(STREAM_SALT_BUCKETS - 1)))
    )
    return salted_stream.join(salted_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def tiled_pairs(
    left: DataFrame, right: DataFrame, group: str, size: str, id_col: str
) -> DataFrame:
    """Cross join left and right rows within each group, returning the structs ``a`` and ``b``.

    The output is far larger than the input, so AQE would coalesce the partitions rather than
    split them. Instead, each group's right rows (at most ``size``) are hashed into tiles by
    ``id_col``, and the tiles are distributed over a fixed number of partitions.
    """
    num_tiles = F.ceil(F.col(size) / TILE_ROWS)
    all_tile_ids = F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("_tile")
    tile_id = F.pmod(F.xxhash64(id_col), num_tiles).alias("_tile")
    a = left.select(group, F.struct(*left.columns).alias("a"), all_tile_ids)
    b = right.select(group, F.struct(*right.columns).alias("b"), tile_id)
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    a, b = (side.repartition(num_partitions, group, "_tile") for side in (a, b))
    return a.join(b.hint("merge"), [group, "_tile"]).select("a", "b")
