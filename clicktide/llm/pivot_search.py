"""Exact top-k inner product search using pivot tables (Micó, Oncina and Vidal, 1994).

By the triangle inequality, the distance between a query and a candidate is at least the difference
of their distances to any pivot. The largest such difference gives an upper bound on their inner
product. Candidates are scored in descending bound order until no bound reaches the k-th best score.

Queries and candidates are partitioned into blocks of bounded size, and each pair of blocks is
searched independently. Nothing is broadcast, and a block emits at most ``k`` rows per query. Blocks
are large because each is shuffled once per block of the other side. Pivot tables are small enough
to stay in the CPU cache, and each query's running top-k carries over between a block's tables.

Pairs with a vector whose norm is too large for 64-bit arithmetic are scored by brute force, using
arbitrary-precision integers.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.operators.ordered import top_n
from clicktide.scratch import ScratchSpace

NUM_PIVOTS = 24
TABLE_SIZE = 4096

# Total vector components per block. Each vector counts as at least ``_MIN_WIDTH`` components.
BLOCK_COMPONENTS = 2**21
_MIN_WIDTH = 32

# Up to this squared norm, all scores and squared distances fit in 64 bits.
MAX_SQUARED_NORM = 2.0**60
_LEAST, _GREATEST = -(2**63), 2**63 - 1

# Upper bounds are padded by this fraction of the squared norms, far more than any rounding error.
_TOLERANCE = 1e-12

# ``overflow`` is 1 for a score above the int64 range, -1 for one below it, and 0 otherwise.
_HIT_COLUMNS = ("query_id", "vec_id", "score", "overflow")

# Ids and their scores, in descending score order.
Hits = tuple[np.ndarray, np.ndarray]
_NO_HITS = (np.empty(0, np.int64), np.empty(0, np.int64))

# Block pairs are hash-partitioned, so several per task are needed to keep all tasks busy.
_PAIRS_PER_TASK = 4


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, infinite or NaN.

    Raises an error if a finite component overflows a bigint after scaling.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        in_range = (scaled >= float(_LEAST)) & (scaled < -float(_LEAST))
        error = F.format_string("the component %s does not fit a bigint once scaled", x)
        return F.when(in_range, F.floor(scaled)).otherwise(F.raise_error(error))

    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(vector, quantize_component))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    pivots: int = NUM_PIVOTS,
    block_size: int | None = None,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. A query never matches its own id. Ties
    go to the smaller id, and shorter vectors are zero-padded. Candidates are not deduplicated,
    while queries with the same id share one ranking.

    Rows with a null id, vector or component are ignored. All others are ranked exactly, and an
    error is raised if a top-k score overflows a bigint. ``pivots`` and ``block_size`` only affect
    performance; by default a block holds as many vectors as ``BLOCK_COMPONENTS`` allows.
    """
    if k < 1 or pivots < 1:
        raise ValueError("k and pivots must be positive")
    scratch = ScratchSpace(queries.sparkSession, "search")
    # Materialized row ids avoid skew from duplicate rows and stay stable across task retries.
    (queries, num_queries), (candidates, num_candidates) = (
        scratch.save_counted(
            df.withColumns(
                {"serial": F.monotonically_increasing_id(), "width": F.size("vector")}
            )
        )
        for df in (
            _filter_valid_vectors(queries).distinct(),
            _filter_valid_vectors(candidates),
        )
    )
    if block_size is None:
        max_width = queries.union(candidates).agg(F.max("width")).first()[0] or 0
        block_size = max(BLOCK_COMPONENTS // max(max_width, _MIN_WIDTH), 1)
    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    query_blocks, candidate_blocks = choose_block_counts(
        num_queries, num_candidates, block_size, num_partitions
    )

    def assign_block(num_blocks: int) -> Column:
        return F.pmod(F.xxhash64("serial"), F.lit(num_blocks))

    def explode_blocks(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_blocks - 1)))

    def search_tile(tile: pa.Table) -> pa.Table:
        ids = tile["vec_id"].to_numpy()
        vectors = _padded(tile["vector"].combine_chunks())
        is_query = tile["is_query"].to_numpy()
        may_overflow = (
            np.einsum("ij,ij->i", vectors, vectors, dtype=float) > MAX_SQUARED_NORM
        )
        hits_by_query = dict.fromkeys(np.flatnonzero(is_query), _NO_HITS)
        # Search pivot tables first, since they cannot merge in arbitrary-precision scores.
        for table_factory, query_mask, candidate_mask in (
            (
                partial(PivotTable, pivots=pivots),
                is_query & ~may_overflow,
                ~is_query & ~may_overflow,
            ),
            (_BruteForceTable, is_query & ~may_overflow, ~is_query & may_overflow),
            (_BruteForceTable, is_query & may_overflow, ~is_query),
        ):
            query_rows = np.flatnonzero(query_mask)
            candidate_rows = np.flatnonzero(candidate_mask & query_mask.any())
            for start in range(0, len(candidate_rows), TABLE_SIZE):
                batch = candidate_rows[start : start + TABLE_SIZE]
                table = table_factory(ids[batch], vectors[batch])
                for i in query_rows:
                    hits_by_query[i] = table.search(
                        vectors[i], k, ids[i], hits_by_query[i]
                    )
        hits = [np.empty((len(_HIT_COLUMNS), 0), np.int64)]
        for i, (hit_ids, scores) in hits_by_query.items():
            clipped = scores.clip(_LEAST, _GREATEST)
            hit_columns = [
                np.full(len(hit_ids), ids[i]),
                hit_ids,
                clipped,
                np.sign(scores - clipped),
            ]
            hits.append(np.array(hit_columns, np.int64))
        return pa.table(list(np.concatenate(hits, axis=1)), _HIT_COLUMNS)

    tiled_queries = queries.select(
        "vec_id",
        "vector",
        F.lit(True),
        assign_block(query_blocks),
        explode_blocks(candidate_blocks),
    )
    tiled_candidates = candidates.select(
        "vec_id",
        "vector",
        F.lit(False),
        explode_blocks(query_blocks),
        assign_block(candidate_blocks),
    )
    hits = (
        tiled_queries.union(tiled_candidates)
        .toDF("vec_id", "vector", "is_query", "row", "column")
        .repartition(num_partitions, "row", "column")
        .groupBy("row", "column")
        .applyInArrow(search_tile, ", ".join(f"{name} bigint" for name in _HIT_COLUMNS))
    )
    top_hits = top_n(
        hits, ["query_id"], [F.desc("score"), F.desc("overflow"), "vec_id"], k, "rank"
    )
    error = F.format_string(
        "the score of %d and %d does not fit a bigint", "query_id", "vec_id"
    )
    score = F.when(F.col("overflow") == 0, F.col("score")).otherwise(
        F.raise_error(error)
    )
    return top_hits.select("query_id", "rank", "vec_id", score.alias("score"))


def choose_block_counts(
    num_queries: int, num_candidates: int, block_size: int, tasks: int
) -> tuple[int, int]:
    """Return query and candidate block counts that are small but still keep all tasks busy."""
    while True:
        query_blocks, candidate_blocks = (
            max(math.ceil(n / block_size), 1) for n in (num_queries, num_candidates)
        )
        if (
            query_blocks * candidate_blocks >= _PAIRS_PER_TASK * tasks
            or block_size <= TABLE_SIZE
        ):
            return query_blocks, candidate_blocks
        block_size //= 2


class PivotTable:
    """An index of vectors and their distances to pivots chosen by farthest-first traversal.

    ``scored`` counts the candidates that searches could not prune.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: int = NUM_PIVOTS):
        self._ids, self._vectors = ids, vectors
        self._norms = np.einsum("ij,ij->i", vectors, vectors)
        self.scored = 0
        pivot_rows = []
        distances = []
        min_distances = np.full(len(ids), np.inf)
        for _ in range(min(pivots, len(ids))):
            pivot_rows.append(min_distances.argmax())
            distances.append(_distances(vectors, self._norms, vectors[pivot_rows[-1]]))
            min_distances = np.minimum(min_distances, distances[-1])
        self._pivots = np.array(pivot_rows)
        self._table = np.array(distances)

    def search(
        self, query: np.ndarray, k: int, own_id: int, prior_hits: Hits = _NO_HITS
    ) -> Hits:
        """Return the top ``k`` among ``prior_hits`` and the vectors whose id is not ``own_id``."""
        (ids, scores), upper_bounds = prior_hits, self._caps(query)
        threshold = scores[-1] if len(scores) == k else -np.inf
        pending = np.flatnonzero((upper_bounds >= threshold) & (self._ids != own_id))
        pending = pending[np.argsort(-upper_bounds[pending])]
        batch_size = 2 * k
        while len(pending):
            rows = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            new_scores = self._vectors.take(rows, axis=0) @ query
            self.scored += len(rows)
            if len(scores) == k:
                rows = rows[new_scores >= scores[-1]]
                new_scores = new_scores[new_scores >= scores[-1]]
            ids = np.concatenate([ids, self._ids[rows]])
            scores = np.concatenate([scores, new_scores])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            pending = pending[upper_bounds[pending] >= scores[-1]]
        return ids, scores

    def _caps(self, query: np.ndarray) -> np.ndarray:
        query_distances = _distances(
            self._vectors[self._pivots], self._norms[self._pivots], query
        )
        diffs = self._table - query_distances[:, None]
        distance_lower_bounds = np.abs(diffs, out=diffs).max(axis=0)
        squared_norm_sums = self._norms + query @ query
        return (
            squared_norm_sums - distance_lower_bounds**2
        ) / 2 + _TOLERANCE * squared_norm_sums.max()


class _BruteForceTable:
    """A ``PivotTable`` fallback that scores every vector using arbitrary-precision integers."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids = ids
        self._vectors = vectors.astype(object)

    def search(self, query: np.ndarray, k: int, own_id: int, prior_hits: Hits) -> Hits:
        is_candidate = self._ids != own_id
        new_scores = self._vectors @ query.astype(object)
        ids = np.concatenate([prior_hits[0], self._ids[is_candidate]])
        scores = np.concatenate(
            [prior_hits[1].astype(object), new_scores[is_candidate]]
        )
        top_indices = np.lexsort((ids, -scores))[:k]
        return ids[top_indices], scores[top_indices]


def _distances(
    vectors: np.ndarray, squared_norms: np.ndarray, point: np.ndarray
) -> np.ndarray:
    return np.sqrt(squared_norms + point @ point - 2 * (vectors @ point))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return df.filter(
        F.isnotnull("vec_id") & F.forall("vector", lambda x: x.isNotNull())
    )


def _padded(vectors: pa.Array) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
