"""HyperLogLog sketches of ID sets, which can be stored and merged later."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: at most 16 KiB per sketch, with a standard error of about 0.8%.
REGISTER_BITS = 14


def build_sketch(column: str) -> Column:
    """Aggregate IDs into an HLL sketch, hashing them first because Spark skips empty strings."""
    return F.hll_sketch_agg(F.xxhash64(column), REGISTER_BITS)
