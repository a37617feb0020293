"""Tests that compare similarity joins and graph algorithms with brute force on adversarial inputs."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from clicktide.operators import graph, joins, overlap, related_ads
from clicktide.operators.overlap import SetSimilarityJoin
from clicktide.operators.related_ads import audience_overlap
from clicktide.scratch import ScratchSpace
from tests.support import (
    T0,
    to_multiset,
    make_clicks_df,
    make_df,
    logged,
    make_users_df,
)


def generate_skewed_sets(seed: int) -> dict[str, set[int]]:
    """Generate many small sets of popular items, a group of near-duplicates and two large sets."""
    rng = random.Random(seed)
    popularity = [1 / (item + 3) for item in range(60)]
    sets = {
        f"u{n}": set(rng.choices(range(60), popularity, k=rng.randint(1, 9)))
        for n in range(300)
    }
    sets |= {f"ring{n}": set(range(100, 109)) - {100 + n % 9} for n in range(14)}
    return sets | {"all": set(range(109)), "most": set(range(5, 100))}


def make_items_df(spark, sets):
    rows = [(user, item) for user, items in sets.items() for item in items]
    return make_df(spark, "user_id string, item bigint", rows + rows[:50])


@pytest.mark.parametrize(
    "search",
    [
        SetSimilarityJoin(min_shared=4, crowd=4, max_ordered=30),
        SetSimilarityJoin(
            min_shared=3, min_jaccard=0.5, min_size=4, crowd=4, max_ordered=100
        ),
    ],
)
def test_splitting_skewed_groups_preserves_all_pairs(spark, search, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 7)
    sets = generate_skewed_sets(1)
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if len(sets[a] & sets[b]) >= search.min_shared
        and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= search.min_jaccard
        and min(len(sets[a]), len(sets[b])) >= search.min_size
    ]
    assert to_multiset(search.pairs(make_items_df(spark, sets))) == to_multiset(
        expected
    )


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs produced by each tiled join."""
    pair_counts = []

    def tiled_pairs_spy(*args):
        pairs_df = joins.tiled_pairs(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(overlap, "tiled_pairs", tiled_pairs_spy)
    monkeypatch.setattr(related_ads, "tiled_pairs", tiled_pairs_spy)
    return pair_counts


@pytest.fixture
def saved(monkeypatch) -> list[int]:
    """Record the number of rows materialized by each step of an iterative job."""
    row_counts = []
    save_counted = ScratchSpace.save_counted

    def save_counted_spy(*args):
        df, flagged_count = save_counted(*args)
        row_counts.append(df.count())
        return df, flagged_count

    monkeypatch.setattr(ScratchSpace, "save_counted", save_counted_spy)
    return row_counts


def test_sets_just_below_jaccard_threshold_produce_no_candidates(spark, compared):
    sets = {f"u{n}": {-1, -2, -3, -4, 3 * n, 3 * n + 1, 3 * n + 2} for n in range(3000)}
    assert (
        SetSimilarityJoin(min_shared=4, min_jaccard=0.5)
        .pairs(make_items_df(spark, sets))
        .isEmpty()
    )
    assert set(compared) == {0}


def test_large_groups_below_min_overlap_produce_no_candidates(spark, compared):
    # Each set has item 0 plus 12 items that occur in 59 sets each, but no two sets share 3 items.
    prime = 59
    sets = {
        f"{slope}-{intercept}": {
            0,
            *(1 + x * prime + (slope * x + intercept) % prime for x in range(12)),
        }
        for slope in range(prime)
        for intercept in range(prime)
    }
    assert (
        SetSimilarityJoin(min_shared=5, crowd=32)
        .pairs(make_items_df(spark, sets))
        .isEmpty()
    )
    assert set(compared) == {0}


@pytest.mark.parametrize(
    ("min_shared", "crowd"), [(1, 1000), (2, 1000), (3, 25), (5, 1000)]
)
def test_requiring_two_matches_per_candidate_preserves_all_pairs(
    spark, min_shared, crowd
):
    sets = generate_skewed_sets(3)
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if len(sets[a] & sets[b]) >= min_shared
    ]
    search = SetSimilarityJoin(min_shared, crowd=crowd, max_ordered=100)
    assert to_multiset(search.pairs(make_items_df(spark, sets))) == to_multiset(
        expected
    )


def test_incidental_overlaps_are_pruned_before_exact_counting(spark, monkeypatch):
    candidate_counts = []
    count_shared = overlap._count_shared

    def count_shared_spy(candidates_df, entries_df):
        candidate_counts.append(candidates_df.count())
        return count_shared(candidates_df, entries_df)

    monkeypatch.setattr(overlap, "_count_shared", count_shared_spy)
    rng = random.Random(8)
    sets = {f"u{n}": set(rng.sample(range(3000), 60)) for n in range(200)}
    expected = sum(len(a & b) >= 5 for a, b in combinations(sets.values(), 2))
    assert (
        SetSimilarityJoin(min_shared=5).pairs(make_items_df(spark, sets)).count()
        == expected
    )
    assert sum(candidate_counts) < 2 * expected


def check_audience_overlap(
    spark, ads_by_user: dict[str, set[int]], roamer_ads: int
) -> None:
    audiences = defaultdict(set)
    for user, ads in ads_by_user.items():
        for ad in ads:
            audiences[str(ad)].add(user)
    expected = []
    for ad, users in audiences.items():
        candidates = [
            (-len(users & other_users), other_ad)
            for other_ad, other_users in audiences.items()
            if other_ad != ad
        ]
        for rank, (neg_overlap, other_ad) in enumerate(sorted(candidates)[:5], 1):
            expected.append(
                (
                    ad,
                    rank,
                    other_ad,
                    -neg_overlap,
                    -neg_overlap / len(users | audiences[other_ad]),
                )
            )
    user_ads_df = make_items_df(spark, ads_by_user).withColumn(
        "ad_id", F.col("item").cast("string")
    )
    assert to_multiset(
        audience_overlap(user_ads_df, roamer_ads=roamer_ads)
    ) == to_multiset(expected)


@pytest.mark.parametrize("roamer_ads", [0, 4, 7])
def test_audience_overlap_is_independent_of_heavy_user_threshold(spark, roamer_ads):
    check_audience_overlap(spark, generate_skewed_sets(2), roamer_ads)


def test_unrelated_heavy_users_generate_only_pairs_that_can_affect_ranking(
    spark, compared
):
    rng = random.Random(4)
    ads_by_user = {f"roamer{n}": set(rng.sample(range(306), 100)) for n in range(50)}
    ads_by_user |= {
        f"fan{n}": set(range(n % 50 * 6, n % 50 * 6 + 6)) for n in range(1500)
    }
    check_audience_overlap(spark, ads_by_user, roamer_ads=64)
    assert sum(compared) < 50 * 100**2 / 20


def test_long_chain_is_one_connected_component(spark):
    users = [f"{n:03d}" for n in range(200)]
    random.Random(5).shuffle(users)
    rows = [
        logged(T0, user, ip=str(n + step))
        for n, user in enumerate(users)
        for step in (0, 1)
    ]
    rows.append(logged(T0, "loner", ip="000"))
    rings_df = graph.find_rings(
        make_clicks_df(spark, rows), make_users_df(spark, "123")
    )
    expected_chain = [(user, "000", 200, 201, 1) for user in users]
    assert to_multiset(rings_df) == to_multiset(
        [*expected_chain, ("loner", "loner", 1, 1, 0)]
    )


def test_nearest_blacklisted_user_breaks_ties_by_smallest_id(spark):
    path = ["z-listed", "near-z", "middle", "near-a", "a-listed"]
    rows = [
        logged(T0, user, ip=str(n + step))
        for n, user in enumerate(path)
        for step in (0, 1)
    ]
    clicks_df = make_clicks_df(spark, [*rows, logged(T0, "apart", ip="own")])
    distances_df = graph.compute_blacklist_distance(
        clicks_df, make_users_df(spark, "a-listed", "z-listed")
    )
    nearest = ["z-listed"] * 2 + ["a-listed"] * 3
    assert to_multiset(distances_df) == to_multiset(
        [*zip(path, [0, 1, 2, 1, 0], nearest), ("apart", None, None)]
    )


def test_k_core_prunes_entire_dangling_chain(spark):
    core_edges = [(user, ip) for user in "ab" for ip in ("x", "0")]
    chain_edges = [(f"t{n}", str(n + step)) for n in range(4) for step in (0, 1)]
    clicks_df = make_clicks_df(
        spark, [logged(T0, user, ip=ip) for user, ip in core_edges + chain_edges]
    )
    expected = [("user", "a", 2), ("user", "b", 2), ("ip", "x", 2), ("ip", "0", 2)]
    assert to_multiset(graph.find_k_core(clicks_df, min_links=2)) == to_multiset(
        expected
    )


def test_long_chain_does_not_rewrite_full_graph_each_iteration(spark, saved):
    core_edges = [(f"c{n}", ip) for n in range(1000) for ip in ("x", "0")]
    chain_edges = [(f"t{n}", str(n + step)) for n in range(12) for step in (0, 1)]
    clicks_df = make_clicks_df(
        spark, [logged(T0, user, ip=ip) for user, ip in core_edges + chain_edges]
    )
    distances_df = graph.compute_blacklist_distance(
        clicks_df, make_users_df(spark, "c0")
    )
    assert distances_df.agg(F.max("hops")).first()[0] == 12
    assert sum(saved) < 2.2 * len(core_edges)

    saved.clear()
    assert graph.find_k_core(clicks_df, min_links=2).count() == 1002
    assert sum(saved) < 2.3 * len(core_edges)


def test_chain_of_200_edges_converges_in_few_iterations(spark, saved):
    core_edges = [(f"c{n}", ip) for n in range(5000) for ip in ("x", "0")]
    chain_edges = [(f"t{n}", str(n + step)) for n in range(100) for step in (0, 1)]
    clicks_df = make_df(spark, "user_id string, ip string", core_edges + chain_edges)
    distances_df = graph.compute_blacklist_distance(
        clicks_df, make_users_df(spark, "c0"), patience=2
    )
    expected_chain = [(f"t{n}", n + 1, "c0") for n in range(100)]
    assert to_multiset(distances_df) == to_multiset(
        [*expected_chain, *((f"c{n}", min(n, 1), "c0") for n in range(5000))]
    )
    assert len(saved) < 20 and sum(saved) < 2.4 * len(core_edges)

    saved.clear()
    assert graph.find_k_core(clicks_df, min_links=2, patience=2).count() == 5002
    assert len(saved) < 20 and sum(saved) < 2.4 * len(core_edges)


@pytest.fixture(scope="module")
def tangle() -> set[tuple[str, str]]:
    """Return user-IP edges: paths that fork and rejoin, an isolated cycle and a cycle attached at one IP."""
    rng = random.Random(6)
    degrees = rng.choices([1, 2, 3], [2, 6, 1], k=70)
    edges = {
        (f"u{n}", str(ip))
        for n, k in enumerate(degrees)
        for ip in rng.sample(range(70), k)
    }
    for prefix, ips in (("closed", ["a", "b", "c"]), ("hanging", ["0", "d", "e"])):
        edges |= {(f"{prefix}{n}", ips[n - step]) for n in range(3) for step in (0, 1)}
    return edges


def test_accelerated_distances_match_naive_shortest_paths(spark, tangle):
    blacklist = ["u1", "u20", "u33"]
    shortest = {user: (0, user) for user in blacklist}
    neighbours = [
        (a, b) for a, ip in tangle for b, other_ip in tangle if ip == other_ip
    ]
    for _ in tangle:
        for a, b in neighbours:
            if a in shortest:
                candidate = (shortest[a][0] + 1, shortest[a][1])
                shortest[b] = min(shortest.get(b, candidate), candidate)
    assert max(shortest.values())[0] > 3
    clicks_df = make_df(spark, "user_id string, ip string", tangle)
    distances_df = graph.compute_blacklist_distance(
        clicks_df, make_users_df(spark, *blacklist), patience=1
    )
    assert to_multiset(distances_df) == to_multiset(
        {(user, *shortest.get(user, (None, None))) for user, _ in tangle}
    )


def test_accelerated_k_core_matches_naive_pruning(spark, tangle):
    edges = tangle | {(f"c{n}", ip) for n in range(200) for ip in ("x", "1")}
    clicks_df = make_df(spark, "user_id string, ip string", edges)
    for _ in tangle:
        degrees = Counter(
            vertex for edge in edges for vertex in zip(("user", "ip"), edge)
        )
        edges = {
            (a, b) for a, b in edges if min(degrees["user", a], degrees["ip", b]) >= 2
        }
    core_df = graph.find_k_core(clicks_df, min_links=2, patience=1)
    assert to_multiset(core_df) == to_multiset(
        (*vertex, degree) for vertex, degree in degrees.items()
    )
