"""Items that occur in the same groups, such as drugs in trials, without listing every pair of a group.

A group of n items has n * n pairs, so one outsized group would swamp any job that forms them. Here one of each
item's largest groups, its *home*, is never expanded: what it adds is found by a lookup or from its size.
All results are exact.
"""

import copy

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialweave.operators.partitioning import n_shuffle_partitions
from trialweave.operators.skew import (
    get_most_common_keys,
    fanned_out_join,
    build_hot_key_condition,
    broadcast_join_common_keys,
    skew_join,
)
from trialweave.workspace import materialize

# Groups are matched in tiles of about this many items, so no task takes a large group whole.
TILE_ITEMS = 512

# Listing the pairs of a group this small costs less than looking them up. It is a power of two, so that every larger
# group has a higher number.
SMALL_GROUP_ITEMS = 16

# A group's number holds its size class above this many bits, so that numbers rise with size.
_SERIAL_BITS = 57


class Cooccurrence:
    """An index over rows of a non-null ``item`` and ``group``; repeated rows count once.

    ``members`` has the ``item``, ``group`` and ``size`` of each membership in a group of several, with groups
    renamed to numbers. ``items`` has every ``item``'s ``n_groups``, and its ``home`` and ``home_size``, which are
    null if it is alone in all its groups.
    """

    def __init__(self, memberships: DataFrame, tile_items: int = TILE_ITEMS):
        rows = materialize(memberships.select("item", "group"))
        outsized = build_hot_key_condition(rows, "group")
        distinct = rows.filter(outsized).distinct()
        numbered = skew_join(distinct, _number_shared_groups(distinct), "group", "left")
        numbered = numbered.unionByName(
            _number_groups_with_window(rows.filter(~outsized))
        )
        stored = materialize(
            numbered.select("item", F.col("number").alias("group"), "size")
        )
        self._tile_items = tile_items
        self.members = stored.dropna(subset="group")
        self._residents, self._expanded = (
            self.members.select("group", "item"),
            self.members,
        )
        self.items = materialize(
            stored.groupBy("item").agg(
                F.count("*").alias("n_groups"),
                F.max("group").alias("home"),
                F.max_by("size", "group").alias("home_size"),
            )
        )

    def repeated_pairs(self) -> DataFrame:
        """Items ``a`` < ``b`` that share ``n_shared`` >= 2 groups, with their own counts ``n_a`` and ``n_b``.

        Of two shared groups the lower-numbered is home to neither item, so such a pair meets away from home.
        Only one more group can then be shared: the lower of the two homes. A small home is expanded like any other
        group, so only pairs of items that both have a large one need that lookup.
        """
        # Pairs far outnumber items, so they are formed of numbers. Stored at once, these survive a rerun task.
        large_home = F.when(F.col("home_size") > SMALL_GROUP_ITEMS, F.col("home"))
        regulars = (
            self.items.dropna(subset="home")
            .filter(F.col("n_groups") > 1)
            .withColumn("home", large_home)
        )
        network = copy.copy(self)
        network.items = items = materialize(
            regulars.withColumn("number", F.monotonically_increasing_id())
        )
        away = network._away(get_most_common_keys(items, "item", "n_groups"))
        away = materialize(
            away.select(F.col("number").alias("item"), "group", "size", "home")
        )
        at_home = items.dropna(subset="home").select(
            F.col("home").alias("group"), F.col("number").alias("item")
        )
        network._residents = (
            away.filter(F.col("size") > SMALL_GROUP_ITEMS)
            .select("group", "item")
            .union(at_home)
        )

        probes = self._meetings(away).filter(
            (F.col("n_away") >= 2) | F.col("home").isNotNull()
        )
        n_shared = (F.col("n_away") + F.col("at_home").cast("long")).alias("n_shared")
        shared = (
            network.flag_at_home(probes)
            .select("item", "partner", n_shared)
            .filter(F.col("n_shared") >= 2)
        )
        for end, name in (("item", "a"), ("partner", "b")):
            names = items.select(
                F.col("number").alias(end), F.struct("item", "n_groups").alias(name)
            )
            shared = skew_join(shared, names, end).drop(end)
        first = F.least("a", "b")
        second = F.greatest("a", "b")
        return shared.select(
            first["item"].alias("a"),
            second["item"].alias("b"),
            "n_shared",
            first["n_groups"].alias("n_a"),
            second["n_groups"].alias("n_b"),
        )

    def partners_beyond_home(self) -> DataFrame:
        """Each ``item`` and ``partner`` that share a group while the partner is not in the item's home."""
        partners = self.members.withColumn("partner", F.col("item"))
        met = self._tiled_join(
            self._away(), partners, ["item", "home"], ["partner"]
        ).distinct()
        return (
            self.flag_at_home(met).filter(~F.col("at_home")).select("item", "partner")
        )

    def partners_at_home(self, most: int) -> DataFrame:
        """Each ``item`` whose home has at most ``most`` items, with every other one of them as ``partner``."""
        lodgers = self.items.filter(F.col("home_size") <= most).select(
            "item", F.col("home").alias("group")
        )
        met = skew_join(
            self._residents.withColumnRenamed("item", "partner"), lodgers, "group"
        )
        return met.filter(F.col("item") != F.col("partner")).select("item", "partner")

    def partner_counts(self) -> DataFrame:
        """``n_partners``, the number of other items sharing a group, for each ``item`` that has any."""
        # Pairs far outnumber items, so they are formed of numbers. Stored at once, these survive a rerun task.
        items = materialize(
            self.items.dropna(subset="home").withColumn(
                "number", F.monotonically_increasing_id()
            )
        )
        network = self._numbered(items).with_wider_homes()
        at_home = network.items.filter(F.col("home_size") > 1).select(
            "item", (F.col("home_size") - 1).alias("n")
        )
        beyond = network.partners_beyond_home().select("item", F.lit(1).alias("n"))
        counts = (
            at_home.union(beyond)
            .groupBy(F.col("item").alias("number"))
            .agg(F.sum("n").alias("n_partners"))
        )
        return items.join(counts, "number").select("item", "n_partners")

    def with_wider_homes(self) -> "Cooccurrence":
        """This index for finding who has met at all, as opposed to how often; it has no ``repeated_pairs``.

        Two large groups that overlap would still be expanded for each item in both. So the items with the same
        large groups form a class, whose home is the union of these, wherever listing that once is cheaper.
        """
        is_large = F.col("size") > self._tile_items
        large = self.members.filter(is_large)
        # Two sums of hashes stand for a set of groups, which could be too large for a cell.
        kind = F.struct(
            *(F.bit_xor(F.xxhash64(F.lit(seed), "group")) for seed in (1, 2))
        ).alias("kind")
        kinds = materialize(
            large.groupBy("item").agg(
                kind, F.sum("size").alias("reach"), F.max("size").alias("most")
            )
        )
        classes = (
            kinds.groupBy("kind", "reach", "most")
            .count()
            .filter("count * (reach - most) > 2 * reach")
        )
        if classes.isEmpty():
            return self
        # Real groups have positive numbers.
        homes = materialize(
            classes.select("kind", (-2 - F.monotonically_increasing_id()).alias("wide"))
        )
        movers = materialize(skew_join(kinds, homes, "kind").select("item", "wide"))
        parts = (
            skew_join(large, movers, "item").select("wide", "group", "size").distinct()
        )
        unions = materialize(
            self._tiled_join(parts, large, ["wide"], ["item"]).distinct()
        )
        sized = skew_join(
            movers, unions.groupBy("wide").agg(F.count("*").alias("wide_size")), "wide"
        )

        wider = copy.copy(self)
        moved = {
            "home": F.coalesce("wide", "home"),
            "home_size": F.coalesce("wide_size", "home_size"),
        }
        wider.items = materialize(
            self.items.join(sized, "item", "left")
            .withColumns(moved)
            .select(self.items.columns)
        )
        wider._residents = self._residents.union(unions)
        wider._expanded = self.members.filter(~is_large).unionByName(
            skew_join(large, movers, "item", "left_anti")
        )
        return wider

    def flag_at_home(self, probes: DataFrame) -> DataFrame:
        """Add ``at_home``: whether the row's ``partner`` is a member of the group in its ``home``."""
        residents = self._residents.select(
            F.col("group").alias("home"),
            F.col("item").alias("partner"),
            F.lit(True).alias("at_home"),
        )
        return skew_join(probes, residents, ["home", "partner"], "left").fillna(
            {"at_home": False}
        )

    def _numbered(self, items: DataFrame) -> "Cooccurrence":
        """This index with each of the ``items`` renamed to its ``number``."""
        members = skew_join(self.members, items.select("item", "number"), "item")
        renamed = copy.copy(self)
        renamed.members = materialize(
            members.select(F.col("number").alias("item"), "group", "size")
        )
        renamed.items = items.withColumn("item", F.col("number")).drop("number")
        renamed._residents, renamed._expanded = (
            renamed.members.select("group", "item"),
            renamed.members,
        )
        return renamed

    def _away(self, common: DataFrame | None = None) -> DataFrame:
        """The memberships outside the item's home, if it has one, with the columns of ``items``.

        Those of the ``common`` items are not shuffled.
        """
        if common is None:
            housed = skew_join(self._expanded, self.items, "item")
        else:
            housed = broadcast_join_common_keys(
                self._expanded, self.items, "item", common
            )
        return housed.filter(~F.equal_null("group", "home"))

    def _meetings(self, away: DataFrame) -> DataFrame:
        """Each ``item`` and ``partner`` that share ``n_away`` groups of ``away``; the item has the lower ``home``."""
        is_small = F.col("size") <= SMALL_GROUP_ITEMS
        profile = F.struct("home", "item")
        small = away.filter(is_small).select("group", profile.alias("a"))
        large = away.filter(~is_small)
        # Small groups need no tiles, so one shuffle serves both sides of their join. Its rows are about to multiply,
        # so its partitions must not be merged.
        small = small.repartition(n_shuffle_partitions(away.sparkSession), "group")
        in_small = small.join(small.withColumnRenamed("a", "b"), "group").select(
            "a", "b"
        )
        in_large = self._tiled_join(
            large.withColumn("a", profile), large.withColumn("b", profile), ["a"], ["b"]
        )
        met = in_small.union(in_large).filter(F.col("a") < F.col("b"))
        pairs = met.select("a.home", "a.item", F.col("b.item").alias("partner"))
        return pairs.groupBy("home", "item", "partner").agg(
            F.count("*").alias("n_away")
        )

    def _tiled_join(
        self,
        left: DataFrame,
        right: DataFrame,
        left_cols: list[str],
        right_cols: list[str],
    ) -> DataFrame:
        """Match two sets of memberships by group; a left row visits each tile of its group's right rows."""
        n_tiles = F.ceil(F.col("size") / self._tile_items).cast("int")
        visitors = left.select(
            "group",
            F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("tile"),
            *left_cols
        )
        tiles = right.select(
            "group", F.pmod(F.hash("item"), n_tiles).alias("tile"), *right_cols
        )
        return fanned_out_join(visitors, tiles, ["group", "tile"]).select(
            *left_cols, *right_cols
        )


def _number_shared_groups(memberships: DataFrame) -> DataFrame:
    """Each ``group`` of several items with its ``size``, and an odd ``number`` that rises with it."""
    sizes = (
        memberships.groupBy("group")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    number = _group_number(2 * F.monotonically_increasing_id() + 1)
    # Sorted first, a task that is run again hands out the same numbers.
    return sizes.sortWithinPartitions(F.xxhash64("group"), "group").withColumn(
        "number", number
    )


def _number_groups_with_window(memberships: DataFrame) -> DataFrame:
    """The distinct memberships; those in a group of several with its ``size``, and an even ``number``.

    This takes one shuffle and one sort, but gives each group to one task.
    """
    # The hash leads because sorts compare eight bytes first, and codes often share their own first eight.
    gathered = memberships.repartition("group").withColumn("hash", F.xxhash64("group"))
    group = Window.partitionBy("hash", "group")
    in_order = group.orderBy("item")
    is_first = F.row_number().over(in_order) == F.rank().over(in_order)
    distinct = gathered.withColumn("is_first", is_first).filter("is_first")
    sized = distinct.withColumn("serial", F.monotonically_increasing_id()).select(
        "item",
        "group",
        F.count("group").over(group).alias("size"),
        F.min("serial").over(group).alias("serial"),
    )
    size = F.when(F.col("size") > 1, F.col("size"))
    return sized.withColumn("size", size).select(
        "item", "group", "size", _group_number(2 * F.col("serial"))
    )


def _group_number(serial: Column) -> Column:
    """A ``number`` for a group of a ``size``, above that of any group half as large."""
    return (F.shiftleft(F.ceil(F.log2("size")), _SERIAL_BITS) + serial).alias("number")
