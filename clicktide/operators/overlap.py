"""Exact set similarity join over users' item sets, without an all-pairs comparison.

1. Items are ordered by ascending frequency. Two users who share t items must share one before
   their last t - 1, so a user's most frequent items never generate candidates (prefix filtering:
   Chaudhuri, Ganti and Kaushik, 2006).
2. Users are grouped by each prefix item. An oversized group is split by a second shared item,
   then a third and so on, as long as that reduces the number of pairs.
3. Within a group, positional filters (Xiao et al., 2008) and bitmap filters (Sandes, Teodoro
   and Melo, 2017) prune pairs inside the join.
4. Without a similarity threshold, those filters pass any two active users who co-occur by chance.
   In that case the prefix is extended by one item, and a pair must co-occur twice (Wang, Li and
   Feng, 2012) and get the rest of the required overlap from the few suffix items.
5. The remaining candidates are verified by counting their exact overlap.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.time import BATCH_MS, HOUR_MS, floor_to
from clicktide.operators.joins import lookup_join, tiled_pairs
from clicktide.scratch import ScratchSpace

_SIGNATURE_WORDS = ("signature_0", "signature_1")
_ROUNDING_TOLERANCE = 1e-9
_PAIR_SIDES = ("small", "large")


@dataclass(frozen=True)
class SetSimilarityJoin:
    """Finds user pairs that share at least ``min_shared`` items and reach ``min_jaccard``.

    Users with fewer than ``min_size`` items are ignored. ``crowd`` is the size above which a
    group is split, and ``max_ordered`` is the maximum number of one user's items sorted together.
    These two settings affect performance but never the result.
    """

    min_shared: int
    min_jaccard: float = 0.0
    min_size: int = 1
    crowd: int = 256
    max_ordered: int = 100_000

    def pairs(self, items: DataFrame) -> DataFrame:
        """Return ``user_a``, ``user_b``, ``shared`` and set sizes from (``user_id``, ``item``) rows."""
        scratch = ScratchSpace(items.sparkSession, "overlap")
        entries = scratch.save(self._entries(items.distinct()))
        candidates = self._meetings(self._groups(entries, scratch))
        if self._least_meetings > 1:
            candidates = self._often_enough(candidates, entries, scratch)
        overlaps = _count_shared(candidates.select(*_PAIR_SIDES).distinct(), entries)
        return overlaps.filter(
            self._suffices(F.col("shared"), F.col("size_a") + F.col("size_b"))
        )

    @property
    def _least_meetings(self) -> int:
        return 2 if self.min_shared > 1 and not self.min_jaccard else 1

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        return (overlap >= self.min_shared) & (
            overlap / (total_size - overlap) >= self.min_jaccard
        )

    def _entries(self, items: DataFrame) -> DataFrame:
        """Index the items shared by multiple users. ``after`` bounds a user's count of later items."""
        sizes = items.groupBy("user_id").agg(F.count("*").alias("size"))
        sizes = sizes.filter(F.col("size") >= max(self.min_size, self.min_shared))
        item_frequencies = items.groupBy("item").agg(F.count("*").alias("holders"))
        shared_items = lookup_join(
            items, item_frequencies.filter(F.col("holders") > 1), ["item"]
        )

        # Users with too many items to sort are sharded and get no positional or bitmap bounds.
        shard = F.pmod(F.xxhash64("item"), F.ceil(F.col("size") / self.max_ordered))
        user_window = Window.partitionBy("user_id", "shard")
        remaining_count = (
            F.row_number().over(user_window.orderBy(F.desc("holders"), F.desc("item")))
            - 1
        )
        max_remaining = F.when(F.col("is_ordered"), remaining_count).otherwise(
            F.col("size")
        )
        signature = {
            word: F.bit_xor(bit).over(user_window)
            for word, bit in _signature_bits().items()
        }
        return (
            lookup_join(shared_items, sizes, ["user_id"])
            .withColumns(
                {"shard": shard, "is_ordered": F.col("size") <= self.max_ordered}
            )
            .withColumns(
                {
                    "after": max_remaining,
                    "shareable": F.count("*").over(user_window),
                    **signature,
                }
            )
            .filter(~F.col("is_ordered") | (F.col("shareable") >= self.min_shared))
            .drop("shard", "holders")
        )

    def _leaves_room(self, depth: int, as_smaller: bool = False) -> Column:
        """Return the prefix filter: whether an entry can be a pair's ``depth``-th shared item.

        The smaller set of a similar pair must share a larger fraction of its items.
        """
        jaccard = self.min_jaccard
        min_fraction = 2 * jaccard / (1 + jaccard) if as_smaller else jaccard
        min_overlap = F.ceil(F.col("size") * min_fraction - _ROUNDING_TOLERANCE)
        return F.col("after") + depth >= F.greatest(min_overlap, F.lit(self.min_shared))

    def _groups(self, entries: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Group users so that every qualifying pair shares a group where either has ``probes`` set.

        ``is_split`` flags users who may have been moved from one of their groups to its subgroups.
        """
        initial_depth = self._least_meetings
        level = entries.filter(self._leaves_room(initial_depth)).withColumn(
            "group", F.xxhash64("item")
        )
        level, splittable_count = scratch.save_counted(
            self._sized(level, initial_depth), "can_split"
        )
        split_users = level.filter("can_split").select(
            "user_id", F.lit(True).alias("is_split")
        )
        completed_levels = []
        for depth in range(2, self.min_shared + 1):
            if not splittable_count:
                break
            subgroups, splittable_count = scratch.save_counted(
                self._split(level, entries, depth), "can_split"
            )
            dense_groups = _find_unsplittable_groups(level, subgroups)
            is_probe = ~F.col("can_split") | F.col("is_dense").isNotNull()
            completed_levels.append(
                lookup_join(level, dense_groups, ["group"], "left").withColumn(
                    "probes", is_probe
                )
            )
            dense_parents = dense_groups.select(F.col("group").alias("parent"))
            level = lookup_join(subgroups, dense_parents, ["parent"], "left_anti").drop(
                "parent"
            )
        last_level = level.withColumn("probes", F.lit(True))
        groups = reduce(
            DataFrame.union,
            (df.select(last_level.columns) for df in completed_levels),
            last_level,
        )
        if initial_depth > 1 and completed_levels:
            return lookup_join(
                groups, scratch.save(split_users.distinct()), ["user_id"], "left"
            )
        return groups.withColumn("is_split", F.lit(bool(completed_levels)))

    def _sized(self, members: DataFrame, depth: int) -> DataFrame:
        """Drop groups that cannot yield a pair, and flag members cheaper to split than to pair."""
        members = members.withColumn(
            "can_be_smaller", self._leaves_room(depth, as_smaller=True)
        )
        group_size = F.col("group_size")
        group_sizes = (
            members.groupBy("group")
            .agg(
                F.count("*").alias("group_size"),
                F.max("can_be_smaller").alias("has_smaller"),
            )
            .filter((group_size > 1) & F.col("has_smaller"))
            .drop("has_smaller")
        )
        can_split = (
            (group_size > self.crowd)
            & F.col("is_ordered")
            & (F.col("after") < group_size)
        )
        return lookup_join(members.drop("item"), group_sizes, ["group"]).withColumns(
            {"depth": F.lit(depth), "can_split": can_split}
        )

    def _split(self, level: DataFrame, entries: DataFrame, depth: int) -> DataFrame:
        """Assign members of oversized groups to one subgroup for each of their later items."""
        parents = level.filter("can_split").select(
            "user_id",
            F.col("group").alias("parent"),
            F.col("after").alias("parent_after"),
        )
        members = (
            lookup_join(entries.filter(self._leaves_room(depth)), parents, ["user_id"])
            .filter(F.col("after") < F.col("parent_after"))
            .withColumn("group", F.xxhash64("parent", "item"))
            .drop("parent_after")
        )
        return self._sized(members, depth)

    def _meetings(self, groups: DataFrame) -> DataFrame:
        """Return each group's pairs that pass all filters, as the structs ``small`` and ``large``.

        Two users who were both split might not co-occur in other groups, so they get full ``credit``.
        """

        def pair_within_groups(
            probe_side: DataFrame, index_side: DataFrame
        ) -> DataFrame:
            return tiled_pairs(
                probe_side.filter("probes"),
                index_side,
                "group",
                "group_size",
                "user_id",
            )

        smaller = groups.filter("can_be_smaller")
        found_by_larger = pair_within_groups(
            groups, smaller.filter("NOT probes")
        ).select("b", "a")
        pairs = pair_within_groups(smaller, groups).union(found_by_larger)

        a, b = F.col("a"), F.col("b")
        hamming_distance = sum(
            F.bit_count(a[word].bitwiseXOR(b[word])) for word in _SIGNATURE_WORDS
        )
        signature_bound = (a["shareable"] + b["shareable"] - hamming_distance) / 2
        max_overlap = F.least(
            a["size"],
            a["depth"] + F.least(a["after"], b["after"]),
            F.when(a["is_ordered"] & b["is_ordered"], signature_bound),
        )
        small, large = (
            F.struct(f"{side}.size", f"{side}.user_id") for side in ("a", "b")
        )
        credit = F.when(a["is_split"] & b["is_split"], self.min_shared).otherwise(1)
        candidates = pairs.filter(
            self._suffices(max_overlap, a["size"] + b["size"]) & (small < large)
        )
        return candidates.select(
            small.alias("small"), large.alias("large"), credit.alias("credit")
        )

    def _often_enough(
        self, candidates: DataFrame, entries: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Keep pairs whose prefix co-occurrences plus shared suffix items reach ``min_shared``."""
        # Flat keys make the many chance co-occurrences cheaper to count and shuffle than structs do.
        fields = {
            side: {name: f"{side}_{name}" for name in ("size", "user_id")}
            for side in _PAIR_SIDES
        }
        flat_cols = [
            F.col(side)[name].alias(alias)
            for side in _PAIR_SIDES
            for name, alias in fields[side].items()
        ]
        struct_cols = [
            F.struct(
                *(F.col(alias).alias(name) for name, alias in fields[side].items())
            ).alias(side)
            for side in _PAIR_SIDES
        ]
        credit = F.col("credit")
        total_credit = F.sum("credit").alias("credit")
        pairs = (
            candidates.groupBy(*flat_cols)
            .agg(total_credit)
            .filter(credit >= self._least_meetings)
        )
        pairs = scratch.save(pairs.select(*struct_cols, credit))

        below_threshold = pairs.filter(credit < self.min_shared).select(*_PAIR_SIDES)
        suffixes = entries.filter(~self._leaves_room(self._least_meetings))
        probes = _build_item_probes(below_threshold, suffixes, *_PAIR_SIDES).union(
            _build_item_probes(below_threshold, suffixes, *_PAIR_SIDES[::-1])
        )
        matches = _match_item_probes(probes, entries).select(*_PAIR_SIDES, F.lit(1))
        return (
            pairs.union(matches)
            .groupBy(*_PAIR_SIDES)
            .agg(total_credit)
            .filter(credit >= self.min_shared)
        )


def _signature_bits() -> dict[str, Column]:
    """Map each item to one bit to flip, so Hamming distance is at most the symmetric difference."""
    position = F.pmod(F.hash("item"), F.lit(64 * len(_SIGNATURE_WORDS)))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), position % 64)
    return {
        word: F.when(F.floor(position / 64) == index, bit).otherwise(0)
        for index, word in enumerate(_SIGNATURE_WORDS)
    }


def _find_unsplittable_groups(level: DataFrame, subgroups: DataFrame) -> DataFrame:
    """Find dense groups (genuine rings), where splitting would increase the number of pairs."""
    member_count = F.count("*").cast("double")
    counts_before = (
        level.filter("can_split")
        .groupBy("group")
        .agg((member_count * (member_count - 1)).alias("old"))
    )
    counts_after = subgroups.groupBy(F.col("parent").alias("group")).agg(
        F.sum(F.col("group_size") - 1.0).alias("new")
    )
    dense_groups = counts_before.join(counts_after, "group").filter(
        F.col("new") > F.col("old")
    )
    return dense_groups.select("group", F.lit(True).alias("is_dense"))


def _build_item_probes(
    pairs: DataFrame, entries: DataFrame, source_side: str, target_side: str
) -> DataFrame:
    """For each pair, return the source user's items in ``entries``, keyed by the target user's ID."""
    keyed_pairs = pairs.withColumn("user_id", F.col(source_side)["user_id"])
    probes = lookup_join(keyed_pairs, entries.select("user_id", "item"), ["user_id"])
    return probes.withColumn("user_id", F.col(target_side)["user_id"])


def _match_item_probes(probes: DataFrame, entries: DataFrame) -> DataFrame:
    return probes.join(
        entries.select("user_id", "item"), ["user_id", "item"], "left_semi"
    )


def _count_shared(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    """Count each pair's overlap by looking up the smaller set's items in the larger set."""
    user_structs = [F.struct(f"{side}.user_id", f"{side}.size") for side in _PAIR_SIDES]
    user_a = F.least(*user_structs)
    user_b = F.greatest(*user_structs)
    return (
        _match_item_probes(
            _build_item_probes(candidates, entries, *_PAIR_SIDES), entries
        )
        .groupBy(*_PAIR_SIDES)
        .agg(F.count("*").alias("shared"))
        .select(
            user_a["user_id"].alias("user_a"),
            user_b["user_id"].alias("user_b"),
            "shared",
            user_a["size"].alias("size_a"),
            user_b["size"].alias("size_b"),
        )
    )


def _to_ad_slot_items(clicks: DataFrame, slot_ms: int) -> DataFrame:
    item = F.struct("ad_id", floor_to("click_ms", slot_ms).alias("start_ms"))
    return clicks.select("user_id", item.alias("item"))


def find_lockstep_pairs(
    clicks: DataFrame, min_slots: int = 5, slot_ms: int = BATCH_MS
) -> DataFrame:
    """Find user pairs who clicked the same ad in the same time slot at least ``min_slots`` times."""
    pairs = SetSimilarityJoin(min_shared=min_slots).pairs(
        _to_ad_slot_items(clicks, slot_ms)
    )
    return pairs.toDF("user_a", "user_b", "shared_slots", "slots_a", "slots_b")


def find_similar_accounts(
    clicks: DataFrame, min_similarity: float = 0.5, min_size: int = 5
) -> DataFrame:
    """Find user pairs whose (ad, hour) sets have Jaccard ``similarity`` >= ``min_similarity``."""
    min_overlap = 2 * min_size * min_similarity / (1 + min_similarity)
    similarity_join = SetSimilarityJoin(
        math.ceil(min_overlap - _ROUNDING_TOLERANCE), min_similarity, min_size
    )
    similarity = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return similarity_join.pairs(_to_ad_slot_items(clicks, HOUR_MS)).select(
        "user_a", "user_b", similarity.alias("similarity")
    )
