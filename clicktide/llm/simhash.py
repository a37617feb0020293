"""Near-duplicate detection with SimHash (Charikar, 2002) and pivot-based filtering.

By the triangle inequality, the difference between two fingerprints' distances to a reference
fingerprint (a *pivot*) is a lower bound on their Hamming distance. A table of distances to many
pivots therefore prunes almost all pairs, and only the remaining candidates are compared exactly.

Each table covers one *cell*, a partition of bounded size. All distinct fingerprints start in the
same cell. An oversized cell is split ``max_distance + 1`` times using disjoint bit masks. By the
pigeonhole principle, near duplicates agree on at least one mask, so no match is lost. The masks use
the bits that divide the cell most evenly, which also breaks up dense clusters of near duplicates.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.llm.arrays import hash64, concat_ranges, batch_slices
from clicktide.llm.texts import map_text_batches
from clicktide.operators.graph import find_connected_components
from clicktide.operators.joins import lookup_join
from clicktide.scratch import ScratchSpace

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
NUM_PIVOTS = 32
CELL_SIZE = 2048

_BITS = 64
_HASH_SEED = 42
_PAIR_BATCH_SIZE = 2**18


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and a repeated shingle counts each time. A text shorter than
    ``shingle_words`` words forms one shingle. Null texts and texts without words hash to 0.
    """

    def hash_text(text: bytes) -> np.ndarray:
        words = text.lower().split()
        shifted = [
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.int32)
        )
        return np.packbits(bit_counts > len(hashes) // 2)

    def hash_batch(column: pa.Array) -> pa.Array:
        texts = column.cast(pa.binary()).fill_null(b"").to_pylist()
        return pa.array(np.concatenate([hash_text(text) for text in texts]).view("<i8"))

    return map_text_batches(hash_batch, "bigint", text)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    See ``connected_components`` for how components are assigned.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return connected_components(fingerprints, max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each component, deduplicating repeated rows.

    Rows with a null id cannot be identified and are dropped.
    """
    keyed = docs.select("doc_id", "text", F.struct("*").alias("doc"))
    keyed = keyed.withColumn("content", F.xxhash64("text"))
    fingerprints = keyed.withColumn(
        "fingerprint", fingerprint("text", shingle_words)
    ).drop("text", "doc")
    canonical_keys = connected_components(fingerprints, max_distance).filter(
        "doc_id = component_id"
    )
    canonical_docs = keyed.drop("text").join(
        canonical_keys, ["doc_id", "content"], "left_semi"
    )
    return canonical_docs.dropDuplicates(["doc_id", "content"]).select("doc.*")


def connected_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    pivots: int = NUM_PIVOTS,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in each row's connected component.

    Two rows share an edge if their ``fingerprint`` values differ in at most ``max_distance`` bits.
    ``pivots`` and ``cell_size`` only affect performance. Every row is returned, including
    duplicates. A row with a null id or fingerprint has no edges and gets a null component.
    """
    if cell_size < 2 ** (max_distance + 1):
        raise ValueError("cell_size is too small for this distance")
    scratch = ScratchSpace(fingerprints.sparkSession, "simhash")
    fingerprints = scratch.save(fingerprints.drop("component_id"))
    valid_rows = fingerprints.dropna(subset=["doc_id", "fingerprint"])
    min_doc_id = F.min("doc_id").cast("bigint").alias("node")
    nodes = scratch.save(valid_rows.groupBy("fingerprint").agg(min_doc_id))

    def build_cell_edges(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("node")
        ids = cell["node"].to_numpy()
        values = cell["fingerprint"].to_numpy().view(np.uint64)
        roots = np.arange(len(ids))
        for left, right in find_close_pairs(values, max_distance, pivots):
            roots = _union_sets(roots, left, right)
        has_parent = ids[roots] != ids
        return pa.table({"node": ids[has_parent], "parent": ids[roots[has_parent]]})

    cells = _assign_cells(nodes, max_distance + 1, cell_size, scratch)
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    by_cell = cells.repartition(num_partitions, "cell").groupBy("cell")
    roots = find_connected_components(
        by_cell.applyInArrow(build_cell_edges, "node bigint, parent bigint")
    )
    scratch.keep_only(fingerprints, nodes)

    components = nodes.join(roots, "node", "left")
    components = components.select(
        "fingerprint", F.coalesce("parent", "node").alias("component_id")
    )
    rows = fingerprints.select("fingerprint", F.struct("*").alias("row"))
    component_id = F.when(F.isnotnull("row.doc_id"), F.col("component_id")).alias(
        "component_id"
    )
    return lookup_join(rows, components, ["fingerprint"], "left").select(
        "row.*", component_id
    )


def find_close_pairs(
    values: np.ndarray, max_distance: int, pivots: int = NUM_PIVOTS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs whose unsigned fingerprints are within ``max_distance``."""
    pivot_distances = np.bitwise_count(
        hash64(np.arange(pivots))[:, None] ^ values
    ).astype(np.int8)
    order = pivot_distances[0].argsort(kind="stable")
    pivot_distances = pivot_distances[:, order]
    values = values[order]

    # Sorting by distance to the first pivot avoids generating the pairs that it would prune.
    rows = np.arange(len(values))
    pair_counts = (
        pivot_distances[0].searchsorted(pivot_distances[0] + max_distance, "right")
        - rows
        - 1
    )
    for chunk in batch_slices(pair_counts, _PAIR_BATCH_SIZE):
        left = rows[chunk].repeat(pair_counts[chunk])
        right = concat_ranges(rows[chunk] + 1, pair_counts[chunk])
        for distances in pivot_distances[1:]:
            candidates = np.flatnonzero(
                np.abs(distances[left] - distances[right]) <= max_distance
            )
            left, right = left[candidates], right[candidates]
        is_close = np.bitwise_count(values[left] ^ values[right]) <= max_distance
        yield order[left[is_close]], order[right[is_close]]


def _assign_cells(
    nodes: DataFrame, num_splits: int, cell_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Replicate nodes across cells so that every near-duplicate pair shares a ``cell``."""

    def compute_masks(sizes: pa.Array, bit_counts: pa.Array) -> pa.Array:
        cells = zip(sizes.to_pylist(), bit_counts.to_pylist())
        cell_masks = [
            _split_masks(size, np.array(counts), num_splits, cell_size)
            for size, counts in cells
        ]
        return pa.array(cell_masks, pa.list_(pa.int64()))

    bit_sums_sql = ", ".join(f"sum(getbit(fingerprint, {bit}))" for bit in range(_BITS))
    agg_exprs = [
        F.count("*").alias("size"),
        F.expr(f"array({bit_sums_sql})").alias("ones"),
    ]
    masks_col = F.arrow_udf(compute_masks, "array<bigint>")("size", "ones").alias(
        "masks"
    )
    subcell_id = F.xxhash64(
        "cell", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )

    assigned = []
    members = nodes.withColumn("cell", F.lit(0).cast("bigint"))
    while True:
        sizes = members.groupBy("cell").count()
        oversized, num_oversized = scratch.save_counted(
            sizes.filter(F.col("count") > cell_size)
        )
        if not num_oversized:
            return reduce(DataFrame.union, [*assigned, members])
        cell_stats = (
            lookup_join(members, oversized, ["cell"], "left_semi")
            .groupBy("cell")
            .agg(*agg_exprs)
        )
        members = lookup_join(
            members,
            scratch.save(cell_stats.select("cell", masks_col)),
            ["cell"],
            "left",
        )
        assigned.append(members.filter(F.isnull("masks")).drop("masks"))
        members = members.withColumn("mask", F.explode("masks"))
        members = members.select("fingerprint", "node", subcell_id.alias("cell"))


def _split_masks(
    size: int, bit_counts: np.ndarray, num_splits: int, cell_size: int
) -> list[int]:
    """Build disjoint masks from a cell's most balanced bits, each sized for half-full subcells."""
    num_varying = np.count_nonzero((bit_counts > 0) & (bit_counts < size))
    num_required = num_splits * math.ceil(math.log2(2 * size / cell_size))
    bits = np.abs(2 * bit_counts - size).argsort(kind="stable")[
        : min(num_varying, num_required)
    ]
    return [
        int(np.bitwise_or.reduce(1 << bits[i::num_splits])) for i in range(num_splits)
    ]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of the given pairs and return each element's root, the minimum of its set."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
