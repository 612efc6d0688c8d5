"""Shared preprocessing and clustering steps for exact Jaccard self-joins.

Each join method supplies its own token sets, candidate generation and verification. This module

1. prunes sets that overlap too little with the rest of the corpus to have a match,
2. deduplicates identical sets,
3. sorts tokens by ascending frequency to keep boilerplate out of the prefixes,
4. batches similar sets into bounded-size packs, so candidates are pairs of packs and a large
   group of near-duplicates is never expanded into document pairs.
"""

from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reelmart.llm.frames import array_sum, let, store
from reelmart.operators.components import connected_components
from reelmart.operators.graphs import apply_labels
from reelmart.operators.joins import lookup_join, semi_join
from reelmart.operators.lineage import release
from reelmart.session import shuffle_partitions

# The prefilter extends each set's prefix by about 1 / SCREEN_MARGIN of the set's size.
SCREEN_MARGIN = 20
PACK_SETS = 256
PACK_TOKENS = 2**18
# In groups of at least this many sets, each set is first compared with the most central member.
STAR_SETS = 16


class JaccardThreshold(NamedTuple):
    """A minimum Jaccard similarity, stored as a fraction so boundary comparisons are exact."""

    numerator: int
    denominator: int

    def overlap(self, size: Column) -> Column:
        """Return the minimum number of tokens a set of this size must share with a match."""
        return ceil(size.cast("long") * self.numerator / self.denominator)

    def is_met(self, intersection_size, size_sum):
        """Check the threshold, given intersection and summed sizes as 64-bit columns or arrays."""
        return (
            intersection_size * self.denominator
            >= (size_sum - intersection_size) * self.numerator
        )

    def links(self, left: Column, right: Column) -> Column:
        """Check whether two (`size`, `tokens`) structs match. A size filter prunes most pairs."""
        size_sum = left["size"] + right["size"]
        intersection_size = F.size(
            array_intersect(left["tokens"], right["tokens"])
        ).cast("long")
        return self.is_met(least(left["size"], right["size"]), size_sum) & self.is_met(
            intersection_size, size_sum
        )


def to_jaccard_threshold(similarity: float) -> JaccardThreshold:
    """Convert a similarity in (0, 1] to a `JaccardThreshold`."""
    if not 0 < similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1")
    return JaccardThreshold(
        *Fraction(similarity).limit_denominator(10**6).as_integer_ratio()
    )


class PackedSets(NamedTuple):
    """A corpus prepared for a self-join.

    `members` has one row per document, and `sets` one per distinct set that has duplicates or may
    match. `packs` has a `unit` and an array of `sets`, each with its `node`, `label`, `copies`,
    `size`, shared `tokens` and `prefix`. Sets with the same label are known to be connected. Each
    pack has its own unit ID, except that packs in a star cluster share a negative one.
    """

    members: DataFrame
    sets: DataFrame
    packs: DataFrame

    def pairs(self, candidates: DataFrame) -> DataFrame:
        """Expand candidate unit pairs into `left` and `right` packs, flagging self-pairs as `same`.

        Each pair of sets appears in at most one row, even if the candidates contain duplicates.
        """
        first_col, second_col = candidates.columns
        unit_pairs = candidates.select(
            least(first_col, second_col).alias("low"),
            greatest(first_col, second_col).alias("high"),
        )
        is_self_pair = col("low") == col("high")
        pairs_to_verify = unit_pairs.filter(
            ~is_self_pair | (col("low") >= 0)
        ).distinct()
        packs = self.packs.select("unit", "sets")
        with_left = lookup_join(pairs_to_verify, packs.toDF("low", "left"), ["low"])
        pack_pairs = lookup_join(with_left, packs.toDF("high", "right"), ["high"])
        # Verification costs far more than reading, so repartition regardless of data size.
        partition_keys = [col(side)[0]["node"] for side in ("left", "right")]
        repartitioned = pack_pairs.repartition(
            shuffle_partitions(candidates.sparkSession), *partition_keys
        )
        return repartitioned.select("left", "right", is_self_pair.alias("same"))

    def classes(self, edges: DataFrame) -> DataFrame:
        """Return each document's `doc_id`, `size`, `copies`, `component_id` and its set's `node`.

        `edges` contains pairs of connected labels in `src` and `dst`.
        """
        star_labels = self.packs.select(inline("sets")).select("node", "label")
        labelled = apply_labels(
            self.sets.withColumn("class", col("node")), "class", star_labels
        )
        sets = store(apply_labels(labelled, "class", connected_components(edges)))
        min_doc_ids = sets.groupBy("class").agg(F.min("doc_id").alias("smallest"))
        set_components = lookup_join(sets, min_doc_ids, ["class"]).select(
            "digest", "node", "copies", "smallest"
        )
        return lookup_join(self.members, set_components, ["digest"], "left").select(
            "doc_id",
            "size",
            coalesce("node", "row").alias("node"),
            coalesce("copies", lit(1)).alias("copies"),
            coalesce("smallest", "doc_id").alias("component_id"),
        )


def pack_sets(
    docs: DataFrame,
    to_sets: Callable[[DataFrame], DataFrame],
    threshold: JaccardThreshold,
    prefix_overlap: int,
    stars: bool,
) -> PackedSets:
    """Prepare documents for a self-join. Empty sets are excluded from the join.

    `to_sets` returns the `doc_id`, the distinct `tokens` in ascending order, and their `digest`.
    The prefixes of two matching sets share at least `prefix_overlap` tokens. If `stars` is true,
    sets that match the centre of a large group inherit its label and are not compared with each
    other. This preserves the connected components but may omit edges.
    """
    size = F.size("tokens").cast("long")
    heads = store(
        to_sets(docs).select(
            monotonically_increasing_id().alias("node"),
            "doc_id",
            "digest",
            size.alias("size"),
            F.slice("tokens", 1, _head_length(size, threshold).cast("int")).alias(
                "head"
            ),
        )
    )
    members = store(heads.select(col("node").alias("row"), "doc_id", "digest", "size"))
    sets = store(_prefilter_sets(heads, threshold))
    release(heads)

    recomputed_sets = to_sets(semi_join(docs, sets, ["doc_id"])).select(
        "digest", "tokens"
    )
    full_sets = store(
        recomputed_sets.dropDuplicates(["digest"])
        .join(sets, "digest")
        .select("node", "tokens")
    )
    prefixed_sets = store(_with_prefixes(full_sets, sets, threshold, prefix_overlap))
    packs = store(
        _build_packs(_with_stars(prefixed_sets, threshold) if stars else prefixed_sets)
    )
    release(full_sets, prefixed_sets)
    return PackedSets(members, sets, packs)


def _head_length(size: Column, threshold: JaccardThreshold) -> Column:
    return least(size, size - threshold.overlap(size) + ceil(size / SCREEN_MARGIN))


def _prefilter_sets(heads: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return the distinct sets whose head (extended prefix) shares enough tokens with other heads.

    If the prefixes of two matching sets are extended by k or more tokens, they share at least k.
    Counting singleton tokens avoids a join on token, so frequent tokens never become hot keys.
    """
    singleton_counts = (
        heads.select("node", explode("head").alias("token"))
        .groupBy("token")
        .agg(count("*").alias("holders"), F.min("node").alias("node"))
        .filter(col("holders") == 1)
        .groupBy("node")
        .agg(count("*").alias("private"))
    )
    size = col("size")
    shared_count = _head_length(size, threshold) - zeroifnull("private")
    return (
        heads.join(singleton_counts, "node", "left")
        .filter(
            (size > 0) & (shared_count >= ceil(threshold.overlap(size) / SCREEN_MARGIN))
        )
        .groupBy("digest", "size")
        .agg(
            F.min("node").alias("node"),
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
        )
    )


def _with_prefixes(
    full_sets: DataFrame,
    sets: DataFrame,
    threshold: JaccardThreshold,
    prefix_overlap: int,
) -> DataFrame:
    """Keep each set's shared tokens, rarest first, and compute its `prefix` and `group`.

    The group key is the first of the most frequent tokens in the prefix. This groups sets that
    would share long posting lists, regardless of the rare tokens that distinguish them.
    """
    postings = full_sets.select("node", explode("tokens").alias("token"))
    token_frequencies = postings.groupBy("token").agg(count("*").alias("holders"))
    ranked_tokens = (
        lookup_join(postings, token_frequencies.filter(col("holders") > 1), ["token"])
        .groupBy("node")
        .agg(sort_array(collect_list(struct("holders", "token"))).alias("ranked"))
    )
    overlap_slack = (F.size("ranked") - threshold.overlap(col("size"))).cast("int")
    # Append padding tokens so even the smallest matching sets reach the required prefix overlap.
    padding = lit(list(range(prefix_overlap - 1))).cast("array<long>")
    frequent_tokens = let(
        col("ranked")[overlap_slack]["holders"],
        lambda max_frequency: F.filter(
            "ranked", lambda entry: 2 * entry["holders"] >= max_frequency
        ),
    )
    prefix_length = overlap_slack + prefix_overlap
    return (
        ranked_tokens.join(sets, "node")
        .filter(overlap_slack >= 0)
        .select(
            "node",
            "copies",
            "size",
            col("ranked.token").alias("tokens"),
            F.slice(concat("ranked.token", padding), 1, prefix_length).alias("prefix"),
            (array_sum(col("ranked.holders")) / col("size")).alias("centrality"),
            frequent_tokens[0]["token"].alias("group"),
            lit(None).cast("long").alias("star"),
        )
    )


def _with_stars(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    set_struct = struct("node", "size", "tokens")
    centres = (
        sets.groupBy("group")
        .agg(
            max_by(set_struct, struct("centrality", "node")).alias("centre"),
            count("*").alias("n"),
        )
        .filter(col("n") >= STAR_SETS)
    )
    matches_centre = col("centre").isNotNull() & threshold.links(
        set_struct, col("centre")
    )
    with_centres = lookup_join(sets, centres, ["group"], "left")
    return with_centres.withColumn(
        "star", when(matches_centre, col("centre.node"))
    ).select(*sets.columns)


def _build_packs(sets: DataFrame) -> DataFrame:
    num_packs = ceil(greatest(count("*") / PACK_SETS, F.sum("size") / PACK_TOKENS))
    pack_counts = sets.groupBy("group", "star").agg(num_packs.alias("packs"))
    label = coalesce("star", "node").alias("label")
    set_struct = struct("node", label, "copies", "size", "tokens", "prefix")
    return (
        lookup_join(sets, pack_counts, ["group", "star"])
        .groupBy("group", "star", pmod(xxhash64("node"), col("packs")))
        .agg(F.min("node").alias("first"), collect_list(set_struct).alias("sets"))
        .select(coalesce(-1 - col("star"), "first").alias("unit"), "sets")
    )
