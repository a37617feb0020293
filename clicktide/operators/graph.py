"""The network of users and the addresses they click from.

Users are never joined to each other. Every step passes through the addresses with an aggregate and
a many-to-one join, so a gateway costs as much as it has users, not the square of that. Progress is
saved to shared scratch space, so losing an executor never sends a computation back to its start.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.operators.blacklist import keep_blacklisted, with_blacklist_flag
from clicktide.operators.joins import lookup_join
from clicktide.scratch import ScratchSpace

# Iterations that run as one query share their shuffles of the links.
_CHECKPOINT_INTERVAL = 5

# A search or peeling that outlasts this many steps is probably creeping along chains, which are
# then taken whole. That costs a few passes of its own, and never affects a result.
MAX_SIMPLE_ITERATIONS = 12


def build_user_ip_edges(clicks: DataFrame) -> DataFrame:
    return clicks.select("user_id", "ip").distinct()


def _vertex_struct(kind: str, column: str) -> Column:
    return F.struct(F.lit(kind).alias("member_kind"), F.col(column).alias("member_id"))


def _to_directed_edges(links: DataFrame) -> DataFrame:
    """Each link in both directions, from a ``member`` to the ``other``."""
    user = _vertex_struct("user", "user_id")
    ip = _vertex_struct("ip", "ip")
    ends = (
        F.struct(a.alias("member"), b.alias("other"))
        for a, b in ((user, ip), (ip, user))
    )
    return links.select(F.inline(F.array(*ends)))


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Point each ``node`` at the smallest of its connected component, its ``parent``.

    Edges must lead from a larger ``node`` to a smaller ``parent``; the smallest nodes get no row.
    Alternates the large-star and small-star steps of Kiveris et al. (2014), which never add edges
    and shorten chains geometrically.
    """
    scratch = ScratchSpace(edges.sparkSession, "components")
    edges, unsettled = scratch.save_counted(edges.select("node", "parent").distinct())
    while unsettled:
        lowest = (
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        jumped = lookup_join(edges, lowest, ["parent"], "left").select(
            "node",
            F.coalesce("grandparent", "parent").alias("parent"),
            F.col("grandparent").isNotNull().alias("moved"),
        )
        lowest = jumped.groupBy("node").agg(F.min("parent").alias("lowest"))
        is_extra = F.col("parent") != F.col("lowest")
        hooked = (
            lookup_join(jumped, lowest, ["node"])
            .groupBy(
                F.when(is_extra, F.col("parent"))
                .otherwise(F.col("node"))
                .alias("node"),
                F.col("lowest").alias("parent"),
            )
            .agg(F.max(F.col("moved") | is_extra).alias("moved"))
        )
        edges, unsettled = scratch.save_counted(hooked, "moved")
        scratch.keep_only(edges)
    return edges.select("node", "parent")


def find_rings(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Each user's ring: everyone connected through shared addresses, named by its smallest user."""
    scratch = ScratchSpace(clicks.sparkSession, "rings")
    links = build_user_ip_edges(clicks)
    anchors = links.groupBy("ip").agg(F.min("user_id").alias("anchor"))
    links = scratch.save(
        lookup_join(links, anchors, ["ip"]).select("user_id", "anchor")
    )
    is_anchor = F.col("user_id") == F.col("anchor")
    roots = find_connected_components(links.filter(~is_anchor).toDF("node", "parent"))

    # Each address has exactly one anchor, so counting it there counts it once.
    users = links.groupBy("user_id").agg(F.count_if(is_anchor).alias("ips"))
    members = users.join(
        roots.toDF("user_id", "ring_id"), "user_id", "left"
    ).withColumn("ring_id", F.coalesce("ring_id", "user_id"))
    totals = (
        with_blacklist_flag(members, blacklist)
        .groupBy("ring_id")
        .agg(
            F.count("*").alias("ring_users"),
            F.sum("ips").alias("ring_ips"),
            F.count_if("is_listed").alias("listed_users"),
        )
    )
    return lookup_join(members.select("user_id", "ring_id"), totals, ["ring_id"])


def compute_blacklist_distance(
    clicks: DataFrame, blacklist: DataFrame, patience: int = MAX_SIMPLE_ITERATIONS
) -> DataFrame:
    """Each user's ``hops`` over shared addresses to the nearest listed user, and who that is.

    A breadth-first search from all listed users at once. Each step starts from the users that the
    step before reached for the first time. Addresses with a single user take no part, and those
    that the search has passed are removed from the links whenever they make up half of them.
    Beyond ``patience`` hops, the search leaps from junction to junction.
    """
    results, scratch = (
        ScratchSpace(clicks.sparkSession, name) for name in ("distances", "search")
    )
    links = build_user_ip_edges(clicks)
    sharing = links.groupBy("ip").agg((F.count("*") > 1).alias("is_shared"))
    links, size = results.save_counted(lookup_join(links, sharing, ["ip"]), "is_shared")
    users = links.select("user_id").distinct()
    open_links = links.filter("is_shared").select("user_id", "ip")

    nearest = F.min("nearest_listed").alias("nearest_listed")
    start = keep_blacklisted(users, blacklist).withColumn(
        "nearest_listed", F.col("user_id")
    )
    levels = [results.save(start.withColumn("hops", F.lit(0)))]
    passed = [open_links.select("ip").limit(0)]
    passed_links = 0
    for hops in range(1, patience + 1):
        # A level's addresses either led to it or are new, and the users of new ones likewise.
        addresses = (
            lookup_join(open_links, levels[-1], ["user_id"]).groupBy("ip").agg(nearest)
        )
        addresses = scratch.save(addresses.join(passed[-1], "ip", "left_anti"))
        reached, followed = scratch.save_counted(
            lookup_join(open_links, addresses, ["ip"])
        )
        if not followed:
            break
        level = (
            reached.groupBy("user_id")
            .agg(nearest)
            .join(levels[-1], "user_id", "left_anti")
        )
        levels.append(results.save(level.withColumn("hops", F.lit(hops))))
        passed = [*passed, addresses.select("ip")]
        passed_links = passed_links + followed
        if 2 * passed_links >= size:
            open_links = lookup_join(
                open_links, reduce(DataFrame.union, passed), ["ip"], "left_anti"
            )
            open_links, size = scratch.save_counted(open_links)
            scratch.keep_only(open_links)
            passed, passed_links = passed[:1], 0
    else:
        open_links = lookup_join(
            open_links, reduce(DataFrame.union, passed), ["ip"], "left_anti"
        )
        levels.append(_compute_remaining_distances(levels[-1], open_links))
    found = reduce(DataFrame.union, levels)
    return users.join(found, "user_id", "left").select(
        "user_id", "hops", "nearest_listed"
    )


def _compute_remaining_distances(level: DataFrame, links: DataFrame) -> DataFrame:
    """All further levels at once, given the links of the addresses that are not yet passed.

    Leaps differ in length, so a member passes its ``label`` on again whenever it gets a better one.
    """
    scratch = ScratchSpace(links.sparkSession, "labels")
    start = F.struct((2 * F.col("hops")).alias("links"), "nearest_listed").alias(
        "label"
    )
    best = level.select(_vertex_struct("user", "user_id").alias("member"), start)
    best, improved = scratch.save_counted(best.withColumn("is_new", F.lit(True)))
    if not improved:
        return level
    leaps = _contract_paths(_to_directed_edges(links), best.select("member"))
    offer = F.col("label").withField("links", F.col("label.links") + F.col("length"))
    while improved:
        senders = scratch.save(
            best.filter("is_new").selectExpr("member AS origin", "label")
        )
        offers = lookup_join(leaps, senders, ["origin"]).select(
            "target", offer, F.lit(True)
        )
        labels = best.withColumn("is_new", F.lit(False)).union(offers)
        best = labels.groupBy("member").agg(
            F.min(F.struct("label", "is_new")).alias("least")
        )
        best, improved = scratch.save_counted(
            best.select("member", "least.*"), "is_new"
        )
        scratch.keep_only(best)
    users = best.filter("member.member_kind = 'user'").select(
        "member.member_id",
        "label.nearest_listed",
        (F.col("label.links") / 2).cast("int"),
    )
    return users.toDF(*level.columns).join(level, "user_id", "left_anti")


def _contract_paths(arcs: DataFrame, stops: DataFrame) -> DataFrame:
    """Trace each arc into a ``target`` back to its ``origin``, which is ``length`` links away.

    An origin is the nearest member that is one of the ``stops`` or has other than two links. Each
    pass doubles the traced length (Wyllie, 1979). Once a pass finds no more origins, only closed
    loops are left, which nothing can enter.
    """
    scratch = ScratchSpace(arcs.sparkSession, "leaps")
    inner = arcs.groupBy("member").agg(F.count("*"), F.min("other"), F.max("other"))
    inner = inner.toDF("member", "degree", "low", "high").filter("degree = 2")
    behind = F.when(F.col("other") == F.col("low"), F.col("high")).otherwise(
        F.col("low")
    )
    before = F.struct(behind.alias("member"), F.col("member").alias("other"))
    walks = lookup_join(
        arcs, inner.join(stops, "member", "left_anti"), ["member"], "left"
    ).select(
        F.struct("member", "other").alias("arc"),
        F.col("member").alias("origin"),
        F.lit(1).alias("length"),
        F.when(F.isnotnull("degree"), before).alias("before"),
    )
    done, were_open = [], None
    while True:
        walks = walks.withColumn("is_open", F.isnotnull("before"))
        walks, are_open = scratch.save_counted(walks, "is_open")
        done.append(walks.filter("NOT is_open").drop("is_open"))
        if are_open in (0, were_open):
            leaps = reduce(DataFrame.union, done)
            return leaps.select("origin", F.col("arc.other").alias("target"), "length")
        walks = walks.filter("is_open").drop("is_open")
        were_open = are_open
        earlier = reduce(DataFrame.union, done, walks).select("arc", F.struct("*"))
        walks = walks.join(earlier.toDF("before", "earlier"), "before").selectExpr(
            "arc",
            "earlier.origin",
            "length + earlier.length AS length",
            "earlier.before",
        )


def propagate_risk(
    clicks: DataFrame, blacklist: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Spread ``risk`` from listed users to those who share their addresses.

    In each iteration an address takes the mean risk of its users, so a crowd dilutes it. A user
    then takes ``damping`` times the mean of their addresses, plus the rest of 1 if listed.
    """
    scratch = ScratchSpace(clicks.sparkSession, "risk")
    links = scratch.save(with_blacklist_flag(build_user_ip_edges(clicks), blacklist))
    base = F.col("is_listed").cast("double")
    users = links.select("user_id", "is_listed").distinct().withColumn("risk", base)
    for iteration in range(iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            users = scratch.save(users)
            scratch.keep_only(links, users)
        addresses = (
            lookup_join(links, users.drop("is_listed"), ["user_id"])
            .groupBy("ip")
            .agg(F.avg("risk").alias("risk"))
        )
        users = (
            lookup_join(links, addresses, ["ip"])
            .groupBy("user_id", "is_listed")
            .agg(((1 - damping) * base + damping * F.avg("risk")).alias("risk"))
        )
    return users


def find_k_core(
    clicks: DataFrame, min_links: int = 3, patience: int = MAX_SIMPLE_ITERATIONS
) -> DataFrame:
    """The largest set of users and addresses in which each has ``min_links`` links to the others.

    Members with too few links are peeled off until none is left to remove. Only the degrees of
    their neighbours are updated. The links are counted and written anew when half of them are cut.
    After every ``patience`` layers, chains that would go one member at a time go at once.
    """
    scratch = ScratchSpace(clicks.sparkSession, "core")
    arcs = _to_directed_edges(build_user_ip_edges(clicks))
    is_settled = False
    while not is_settled:
        degrees = arcs.groupBy("member").agg(F.count("*").alias("degree"))
        arcs, size = scratch.save_counted(lookup_join(arcs, degrees, ["member"]))
        scratch.keep_only(arcs)
        removed, is_settled = _peel_low_degree_vertices(
            arcs, size // 2, min_links, patience, scratch
        )
        for end in ("member", "other"):
            arcs = lookup_join(
                arcs.drop("degree"), removed.toDF(end), [end], "left_anti"
            )
    return arcs.groupBy("member.member_kind", "member.member_id").agg(
        F.count("*").alias("core_links")
    )


def _peel_low_degree_vertices(
    arcs: DataFrame, budget: int, min_links: int, patience: int, scratch: ScratchSpace
) -> tuple[DataFrame, bool]:
    """The members that go before ``budget`` arcs have, and whether no more will.

    Each link is two arcs, which carry the ``degree`` of their ``member``. ``touched`` has the
    members that are weak or have lost a link, and marks those that have just become weak.
    """
    is_weak = F.col("degree") < min_links
    touched = arcs.filter(is_weak).select("member", "degree").distinct()
    touched, falling = scratch.save_counted(touched.withColumn("falls", F.lit(True)))
    layers = count(1)
    while falling and (budget := budget - 2 * falling) > 0:
        # Saved apart, the few that fall are known to be small, so the arcs are not shuffled.
        fallen = scratch.save(touched.filter("falls").selectExpr("member AS other"))
        cut = lookup_join(arcs, fallen, ["other"])
        before = F.min("degree")
        lost = F.count_if(F.isnull("falls"))
        falls = (before >= min_links) & (before - lost < min_links)
        touched = touched.unionByName(
            cut.drop("other"), allowMissingColumns=True
        ).groupBy("member")
        touched = touched.agg((before - lost).alias("degree"), falls.alias("falls"))
        touched, falling = scratch.save_counted(touched, "falls")
        if falling and next(layers) % patience == 0:
            toppled = _cascade_removals(arcs, touched, min_links, scratch)
            touched, falling = scratch.save_counted(toppled, "falls")
        scratch.keep_only(arcs, touched)
    return touched.filter(is_weak).select("member"), not falling


def _cascade_removals(
    arcs: DataFrame, touched: DataFrame, min_links: int, scratch: ScratchSpace
) -> DataFrame:
    """``touched``, in which all members fall that are certain to follow those that do.

    A member with no link to spare falls with any neighbour, and so does a connected group of them.
    """

    def with_touched(rows: DataFrame) -> DataFrame:
        latest = [F.min("degree").alias("degree"), F.bool_or("falls").alias("falls")]
        return touched.union(rows).groupBy("member").agg(*latest)

    is_taut = F.col("degree") == min_links
    frail = with_touched(arcs.filter(is_taut).select("member", "degree", F.lit(False)))
    frail = scratch.save(frail.filter(is_taut | F.col("falls")))
    edges = arcs.filter("member > other").select("member", "other")
    for end in edges.columns:
        edges = lookup_join(edges, frail.select("member").toDF(end), [end], "left_semi")
    roots = find_connected_components(edges.toDF("node", "parent")).toDF(
        "member", "root"
    )
    groups = frail.join(roots, "member", "left").withColumn(
        "root", F.coalesce("root", "member")
    )
    doomed = lookup_join(
        groups, groups.filter("falls").select("root").distinct(), ["root"], "left_semi"
    )
    return with_touched(doomed.select("member", F.lit(0), F.lit(True)))
