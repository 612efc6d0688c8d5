"""An exact Jaccard similarity self-join that avoids enumerating all set pairs that share a member.

In each pair, the larger set (side a) probes for the smaller (side b). Two optimizations keep the
cost close to the size of the input and output.

* Prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008): a pair that must share k members is still
  found if a set's k - 1 most frequent members (its suffix) are excluded from the join. Suffix
  members are checked afterwards, for candidate pairs only.
* A set may be given as several disjoint parts, and a part may belong to many sets. Members that
  many sets have in common are then stored and compared once.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    rank,
    zeroifnull,
)

from reelmart.operators.joins import join_in_blocks, lookup_join, anti_join
from reelmart.operators.lineage import materialize
from reelmart.operators.ranking import top_per_group

# Performance tuning only; these values do not affect the result.
WIDESPREAD_ABOVE = 32
MAX_SUFFIX_LENGTH = 1000

SIDES = ("a", "b")


def find_similar_sets(
    members: DataFrame,
    min_shared: int,
    min_jaccard: Fraction,
    parts: DataFrame | None = None,
) -> DataFrame:
    """Find all set pairs with overlap >= `min_shared` and Jaccard similarity >= `min_jaccard`.

    `members` contains distinct (part, member) rows, and `parts` contains (set, part) rows.
    Without `parts`, each part is a set. Returns `set_a`, `set_b` (the greater ID), `size_a`,
    `size_b`, `shared` and `jaccard`.
    """

    def meets_thresholds(overlap: Column) -> Column:
        return (overlap >= min_shared) & _meets_ratio(
            overlap, min_jaccard, _union_size(overlap)
        )

    members = materialize(members.toDF("part", "member"))
    sets = materialize(_with_set_sizes(members, parts, min_shared, min_jaccard))
    part_stats = sets.groupBy("part", "part_size").agg(
        count("*").alias("holders"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
    )
    frequencies = (
        members.groupBy("member").agg(count("*").alias("spread")).filter("spread > 1")
    )
    shared_members = materialize(
        lookup_join(lookup_join(members, frequencies, ["member"]), part_stats, ["part"])
    )

    frequent_members = shared_members.filter(col("spread") > WIDESPREAD_ABOVE)
    suffixes = _suffix_members(frequent_members, sets)
    prefixes = {
        side: anti_join(shared_members, suffixes[side], ["part", "member"])
        for side in SIDES
    }

    prefix_overlaps = _set_overlaps(
        _part_overlaps(prefixes, part_stats, min_jaccard), sets
    )
    max_overlap = least(col("found") + greatest("spare_a", "spare_b"), "size_b")
    candidates = materialize(prefix_overlaps.filter(meets_thresholds(max_overlap)))
    suffix_overlaps = _suffix_overlaps(candidates, suffixes, frequent_members, sets)
    pairs = (
        candidates.join(suffix_overlaps, ["set_a", "set_b"], "left")
        .withColumn("shared", col("found") + zeroifnull("found_late"))
        .filter(meets_thresholds(col("shared")))
    )
    return _canonicalize_pairs(pairs)


def _with_set_sizes(
    members: DataFrame, parts: DataFrame | None, min_shared: int, min_jaccard: Fraction
) -> DataFrame:
    """Return one row per (set, part) with the set's size and maximum suffix length per side."""

    def compute_suffix_limit(ratio: Fraction) -> Column:
        max_below_ratio = expr(
            f"(size * {ratio.numerator} - 1) div {ratio.denominator}"
        )
        return greatest(max_below_ratio, lit(min_shared - 1))

    part_sizes = members.groupBy("part").agg(count("*").alias("part_size"))
    if parts is None:
        sets = part_sizes.selectExpr("*", "part AS set", "part_size AS size")
    else:
        set_size = F.sum("part_size").over(Window.partitionBy("set"))
        sets = lookup_join(parts.toDF("set", "part"), part_sizes, ["part"]).withColumn(
            "size", set_size
        )
    overlap_ratios = {
        "spare_a": min_jaccard,
        "spare_b": 2 * min_jaccard / (1 + min_jaccard),
    }
    suffix_limits = {
        name: compute_suffix_limit(ratio) for name, ratio in overlap_ratios.items()
    }
    return sets.filter(col("size") >= min_shared).withColumns(suffix_limits)


def _suffix_members(
    frequent_members: DataFrame, sets: DataFrame
) -> dict[str, DataFrame]:
    """Return, per side, each part's members that are in the suffix of every set with that part.

    Filtering both sides is only correct because they use one global ordering across a set's parts.
    """
    frequency_order = [desc("spread"), "member"]
    top_members = top_per_group(
        frequent_members, ["part"], frequency_order, MAX_SUFFIX_LENGTH, "in_part"
    )
    set_window = Window.partitionBy("set").orderBy(*frequency_order)
    # Ranks within a set are unknown once any of its parts reaches the top-k cutoff.
    rank_is_known = F.max("in_part").over(set_window) < MAX_SUFFIX_LENGTH
    in_suffix = {
        side: rank_is_known & (rank().over(set_window) <= col(f"spare_{side}"))
        for side in SIDES
    }
    suffix_flags = materialize(
        lookup_join(
            sets, top_members.select("part", "member", "spread", "in_part"), ["part"]
        )
        .withColumns(in_suffix)
        .groupBy("part", "member")
        .agg(*[bool_and(side).alias(side) for side in SIDES])
    )
    return {
        side: suffix_flags.filter(col(side)).select("part", "member") for side in SIDES
    }


def _part_overlaps(
    prefixes: dict[str, DataFrame], part_stats: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Count the prefix members shared by each pair of parts. A part's self-overlap is its size."""
    part_cols = ("part", "holders", "smallest", "largest")
    left, right = (
        _alias_for_side(prefixes[side], side, part_cols, ["member", "spread"])
        for side in SIDES
    )
    cross_overlaps = (
        join_in_blocks(left, right, "member", "spread")
        .filter("part_a != part_b AND largest_a >= smallest_b")
        .filter(_meets_ratio(col("largest_b"), min_jaccard, col("smallest_a")))
        .groupBy("part_a", "holders_a", "part_b", "holders_b")
        .agg(count("*").alias("found"))
    )
    self_overlaps = part_stats.select("part", "holders", "part", "holders", "part_size")
    return cross_overlaps.union(self_overlaps.filter("holders > 1"))


def _set_overlaps(part_overlaps: DataFrame, sets: DataFrame) -> DataFrame:
    """Aggregate part-level overlaps into set-level overlaps."""
    set_parts = lookup_join(
        sets, sets.groupBy("part").agg(count("*").alias("holders")), ["part"]
    )
    pairs = part_overlaps
    for side in SIDES:
        side_parts = _alias_for_side(
            set_parts, side, ("part", "holders", "set", "size"), [f"spare_{side}"]
        )
        pairs = join_in_blocks(pairs, side_parts, f"part_{side}", f"holders_{side}")
    return (
        pairs.filter("size_a > size_b OR (size_a = size_b AND set_a < set_b)")
        .groupBy("set_a", "size_a", "spare_a", "set_b", "size_b", "spare_b")
        .agg(F.sum("found").alias("found"))
    )


def _suffix_overlaps(
    pairs: DataFrame,
    suffixes: dict[str, DataFrame],
    frequent_members: DataFrame,
    sets: DataFrame,
) -> DataFrame:
    """Count the shared members that the prefix join missed because they are in either suffix."""

    def find_suffix_matches(
        side: str, other_side: str, other_members: DataFrame
    ) -> DataFrame:
        set_suffixes = _alias_for_side(
            lookup_join(sets, suffixes[side], ["part"]),
            side,
            ("set", "part"),
            ["member"],
        )
        return (
            pairs.join(set_suffixes, f"set_{side}")
            .join(
                _alias_for_side(sets, other_side, ("set", "part")), f"set_{other_side}"
            )
            .filter("part_a != part_b")
            .join(
                _alias_for_side(other_members, other_side, ["part"], ["member"]),
                [f"part_{other_side}", "member"],
            )
            .select("set_a", "set_b")
        )

    frequent_prefix_a = anti_join(frequent_members, suffixes["a"], ["part", "member"])
    matches = find_suffix_matches("a", "b", frequent_members).union(
        find_suffix_matches("b", "a", frequent_prefix_a)
    )
    return matches.groupBy("set_a", "set_b").agg(count("*").alias("found_late"))


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    sides = [expr(f"struct(set_{side} AS id, size_{side} AS size)") for side in SIDES]
    first = least(*sides)
    second = greatest(*sides)
    return pairs.select(
        first["id"].alias("set_a"),
        second["id"].alias("set_b"),
        first["size"].alias("size_a"),
        second["size"].alias("size_b"),
        "shared",
        (col("shared") / _union_size(col("shared"))).alias("jaccard"),
    )


def _alias_for_side(
    rows: DataFrame, side: str, names: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    return rows.select(
        *keep_cols, *[col(name).alias(f"{name}_{side}") for name in names]
    )


def _union_size(overlap: Column) -> Column:
    return col("size_a") + col("size_b") - overlap


def _meets_ratio(amount: Column, min_ratio: Fraction, total: Column) -> Column:
    return amount * min_ratio.denominator >= total * min_ratio.numerator
