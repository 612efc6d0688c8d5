"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008) using only built-in functions.

A signature is a common word (the anchor) plus a chain of the content words that follow it. Anchors
are frequent in prose and rare in navigation bars, so signatures capture a page's main content.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    get,
    inline,
    lit,
    log,
    lower,
    lpad,
    md5,
    pmod,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from reelmart.functions.columns import ColumnOrName
from reelmart.llm.frames import let, null_as_empty, store
from reelmart.llm.set_classes import JaccardThreshold, pack_sets, to_jaccard_threshold
from reelmart.operators.lineage import release

# Articles and forms of "to be" in English, German, French and Spanish.
ANCHORS = (
    "the a an is are was were be "
    "der die das ein eine ist sind "
    "le la les un une est sont "
    "el los las una es son"
)
# Prepositions, conjunctions and pronouns in the same languages, skipped when building chains.
STOP_WORDS = (
    "of and to in that it with for as on by at from this or "
    "und den dem des von zu mit auf für im als "
    "de du et en que qui pour dans par au sur "
    "y del al por con para se su lo"
)

# A text with fewer than one anchor per SPARSE_ANCHORS words is a list or in another language. In
# that case, one in SUBSTITUTE_ANCHORS content words, sampled by hash, is also used as an anchor.
SPARSE_ANCHORS = 40
SUBSTITUTE_ANCHORS = 4


@dataclass(frozen=True)
class SpotRules:
    """SpotSigs settings: chain `chain_length` content words, `distance` apart, to each anchor."""

    anchors: tuple[str, ...] = tuple(ANCHORS.split())
    stop_words: tuple[str, ...] = tuple(STOP_WORDS.split())
    chain_length: int = 3
    distance: int = 1


DEFAULT_RULES = SpotRules()


def spot_signatures(text: ColumnOrName, rules: SpotRules = DEFAULT_RULES) -> Column:
    """Return a text's distinct signatures as 64-bit hashes in ascending order.

    Case and punctuation are ignored, and chains are truncated at the end of the text. A text with
    no signatures falls back to a single hash of the full text, unless it is empty or null.
    """
    lower_text = lower(null_as_empty(text))
    tokens = F.filter(
        split(lower_text, r"[^\p{L}\p{M}\p{N}]+"),
        lambda word: ~word.isin("", *rules.stop_words),
    )

    def build_signatures(words: Column) -> Column:
        content_words = F.filter(words, lambda word: ~word.isin(*rules.anchors))
        return let(content_words, lambda content: _extract_spots(words, content, rules))

    fallback = array_compact(array(when(lower_text != "", xxhash64(lower_text))))
    signatures = let(
        let(tokens, build_signatures), lambda spots: when(size(spots) > 0, spots)
    )
    return sort_array(array_distinct(coalesce(signatures, fallback)))


def fingerprint(signatures: ColumnOrName) -> Column:
    """Concatenate signatures into a hex string, with 16 digits per signature."""
    return array_join(
        transform(signatures, lambda value: lpad(F.hex(value), 16, "0")), ""
    )


def jaccard_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two signature arrays, or 1.0 if both are empty."""
    total_size = size(left) + size(right)
    ratio = let(
        size(array_intersect(left, right)), lambda n: try_divide(n, total_size - n)
    )
    return coalesce(ratio, lit(1.0))


def fingerprint_classes(
    docs: DataFrame, similarity: float = 0.8, rules: SpotRules = DEFAULT_RULES
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_signatures` and `class_id` per document.

    Documents match when the Jaccard similarity of their signatures is at least `similarity`.
    `class_id` is the smallest id in the connected component, and each empty text is a singleton.
    Only sets of similar size that share a rare signature are compared, but no match is missed.
    """
    threshold = to_jaccard_threshold(similarity)
    doc_signatures = store(
        docs.select("doc_id", spot_signatures("text", rules).alias("tokens"))
    )
    digest = unhex(md5(col("tokens").cast("string")))
    packed = pack_sets(
        doc_signatures,
        lambda df: df.withColumn("digest", digest),
        threshold,
        1,
        stars=True,
    )
    release(doc_signatures)
    candidate_pairs = packed.pairs(
        _find_candidates_by_length_partition(packed.packs, similarity)
    )
    return packed.classes(_build_match_edges(candidate_pairs, threshold)).select(
        "doc_id",
        col("size").alias("n_signatures"),
        col("component_id").alias("class_id"),
    )


def _extract_spots(words: Column, content_words: Column, rules: SpotRules) -> Column:
    def hash_chain(anchor: Column, chain_start: Column) -> Column:
        steps = range(1, rules.chain_length + 1)
        chain = [
            get(content_words, chain_start + (step * rules.distance - 1))
            for step in steps
        ]
        return xxhash64(anchor, *chain)

    def hash_if_sampled(word: Column, pos: Column) -> Column:
        return when(
            pmod(F.hash(word), SUBSTITUTE_ANCHORS) == 0, hash_chain(word, pos + 1)
        )

    anchor_positions = transform(
        words, lambda word, pos: when(word.isin(*rules.anchors), pos)
    )
    # An anchor's position minus the number of preceding anchors indexes the next content word.
    spots = transform(
        array_compact(anchor_positions), lambda pos, i: hash_chain(words[pos], pos - i)
    )
    is_sparse = (size(words) - size(content_words)).cast(
        "long"
    ) * SPARSE_ANCHORS < size(words)
    extra_spots = when(
        is_sparse, array_compact(transform(content_words, hash_if_sampled))
    )
    return concat(spots, extra_spots.otherwise(array()))


def _find_candidates_by_length_partition(
    packs: DataFrame, similarity: float
) -> DataFrame:
    """Pair units whose sets share a prefix signature in the same or adjacent length partitions.

    Each partition spans slightly more than the maximum size ratio between matching sets.
    """
    partition = floor(log("size") / math.log(1.01 / similarity))
    index = (
        packs.select("unit", inline("sets"))
        .select("unit", partition.alias("partition"), explode("prefix").alias("token"))
        .groupBy("partition", "token", "unit")
        .agg(count("*").alias("holders"))
    )
    probes = index.withColumn("step", explode(lit([0, 1]))).withColumn(
        "partition", col("partition") + col("step")
    )
    postings = index.select("partition", "token", col("unit").alias("other"))
    not_self = (col("unit") != col("other")) | (col("step") > 0) | (col("holders") > 1)
    return (
        probes.join(postings, ["partition", "token"])
        .filter(not_self)
        .select("unit", "other")
    )


def _build_match_edges(pairs: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Build edges between the labels of matching sets. All sets in a star count as one match."""

    def collect_matches(current: Column) -> Column:
        def is_match(other: Column) -> Column:
            is_canonical_pair = ~col("same") | (current["node"] < other["node"])
            return is_canonical_pair & threshold.links(current, other)

        labels = array_distinct(F.filter("left", is_match)["label"])
        return struct(current["label"].alias("src"), labels.alias("partners"))

    matches = pairs.select(inline(transform("right", collect_matches)))
    return matches.select("src", explode("partners").alias("dst"))
