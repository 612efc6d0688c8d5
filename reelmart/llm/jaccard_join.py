"""Exact Jaccard self-join on word shingles, using the size-aware method of Deng, Tao and Li (2018).

The prefixes of two matching sets share at least two shingles. Small sets enumerate the shingle
pairs in their prefixes and use them as join keys. Large sets have too many pairs, so they scan the
inverted lists of their prefix tokens and count hits. The size boundary minimizes the total cost.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    count,
    explode,
    flatten,
    size,
    sqrt,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from reelmart.llm.frames import store, select_doc_texts
from reelmart.llm.memory import returning_memory
from reelmart.llm.set_classes import JaccardThreshold, pack_sets, to_jaccard_threshold
from reelmart.llm.words import (
    counts_to_offsets,
    offsets_to_group_ids,
    split_batches,
    spaced_words,
)
from reelmart.operators.joins import lookup_join, semi_join, anti_join

SUBSET_SIZE = 2
# Largest prefix length considered for the boundary, so that a pack's subsets still fit in memory.
MAX_BOUNDARY = 64
# Number of shingles per matrix block when computing overlaps.
MATRIX_COLUMNS = 4096


def shingle_sets(docs: DataFrame, words: int = 5) -> DataFrame:
    """Return the `doc_id`, sorted `tokens` and their `digest` for each document.

    Tokens are 64-bit hashes of the distinct word n-grams of length `words`. Text is split on ASCII
    whitespace, and case is ignored for A-Z only. A text shorter than one n-gram produces a single
    token, and a blank text produces none.
    """

    @returning_memory
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes, hash_offsets = spaced_words(batch["text"]).ngram_hashes(words)
            for start, stop in pairwise(hash_offsets):
                hashes[start:stop].sort()
            is_first = np.append(hashes != np.roll(hashes, 1), True)
            is_first[hash_offsets] = True
            tokens, offsets = hashes[is_first[:-1]], counts_to_offsets(is_first)[
                hash_offsets
            ].astype(np.int32)
            digests = [
                xxh3_128_digest(tokens[start:stop]) for start, stop in pairwise(offsets)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": digests,
                    "tokens": pa.ListArray.from_arrays(offsets, tokens),
                }
            )

    return select_doc_texts(docs).mapInArrow(
        shingle_batches, "doc_id long, digest binary, tokens array<long>"
    )


def jaccard_classes(
    docs: DataFrame,
    words: int = 5,
    similarity: float = 0.8,
    count_links: bool = True,
    boundary: int | None = None,
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `n_links`.

    Two documents are linked if the Jaccard similarity of their shingle sets is >= `similarity`.
    `component_id` is the smallest id in the connected component, and `n_links` counts the other
    directly linked rows. Documents without words have no links; duplicate rows link to each other.

    Counting links requires comparing all distinct texts in a near-duplicate cluster, pack by pack.
    With `count_links=False`, `n_links` is omitted and the cost per cluster is roughly linear.
    `boundary` overrides the cost model and does not affect the result.
    """
    threshold = to_jaccard_threshold(similarity)
    to_sets = partial(shingle_sets, words=words)
    packed = pack_sets(
        select_doc_texts(docs), to_sets, threshold, SUBSET_SIZE, stars=not count_links
    )
    postings = store(_build_inverted_lists(packed.packs))
    if boundary is None:
        boundary = find_optimal_boundary(postings)
    small_set_pairs = _find_candidates_by_subsets(packed.packs, boundary)
    large_set_pairs = _find_candidates_by_inverted_lists(postings, boundary)
    links = store(
        _verify(packed.pairs(small_set_pairs.union(large_set_pairs)), threshold)
    )
    components = packed.classes(links).withColumnRenamed("size", "n_shingles")
    if not count_links:
        return components.select("doc_id", "n_shingles", "component_id")
    neighbor_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    n_links = col("copies") - 1 + zeroifnull("partners")
    return lookup_join(components, neighbor_counts, ["node"], "left").select(
        "doc_id", "n_shingles", "component_id", n_links.alias("n_links")
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, preserving all columns.

    Documents are identified by `doc_id`. Rows that share a retained id, or have a null id, are
    deduplicated by text.
    """
    components = jaccard_classes(docs, words, similarity, count_links=False)
    is_canonical = bool_or(col("doc_id").eqNullSafe(col("component_id"))).alias("leads")
    id_stats = components.groupBy("doc_id").agg(is_canonical, count("*").alias("rows"))
    duplicate_ids = store(
        id_stats.filter(~col("leads") | (col("rows") > 1)).drop("rows")
    )
    nested_docs = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("rest")
    )
    deduplicated = anti_join(nested_docs, duplicate_ids, ["doc_id"])
    if not duplicate_ids.filter("leads").isEmpty():
        shared_id_docs = semi_join(
            nested_docs, duplicate_ids.filter("leads"), ["doc_id"]
        )
        deduplicated = deduplicated.union(
            shared_id_docs.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.select("text", "rest.*").to(docs.schema)


def find_optimal_boundary(postings: DataFrame) -> int:
    """Return the prefix length cutoff at which subset enumeration saves the most over list scans.

    `postings` has one row per `token` and unit, with the `length` of the longest prefix containing
    the token. A row's scan cost is the size of its inverted list. Its enumeration cost is half the
    number of other tokens in its prefix, times the number of units containing each pair, which is
    estimated as the square root of the list size.
    """
    list_sizes = postings.groupBy("token").agg(count("*").alias("units"))
    length = col("length")
    savings = (
        lookup_join(postings.filter(length <= MAX_BOUNDARY), list_sizes, ["token"])
        .groupBy(length)
        .agg(F.sum(col("units") - (length - 1) / 2 * sqrt("units")))
    )
    savings_by_length = np.zeros(MAX_BOUNDARY + 1)
    for prefix_length, saving in savings.take(MAX_BOUNDARY):
        savings_by_length[prefix_length] = saving
    return int(savings_by_length.cumsum().argmax())


def _find_candidates_by_subsets(packs: DataFrame, boundary: int) -> DataFrame:
    """Return candidate unit pairs in which two small sets share a pair of prefix tokens."""

    def hash_subsets(prefix: Column) -> Column:
        def hash_pairs_from(first: Column, index: Column) -> Column:
            remaining = F.slice(prefix, index + 2, size(prefix))
            return transform(remaining, lambda second: xxhash64(first, second))

        return flatten(transform(prefix, hash_pairs_from))

    short_prefixes = F.filter("sets.prefix", lambda prefix: size(prefix) <= boundary)
    subsets = packs.select(
        "unit", flatten(transform(short_prefixes, hash_subsets)).alias("all")
    )
    deduped = subsets.withColumn("distinct", array_distinct("all"))
    flagged = deduped.select(
        "unit", (size("all") > size("distinct")).alias("twice"), "distinct"
    )
    left = flagged.select("unit", "twice", explode("distinct").alias("subset"))
    right = left.select(col("unit").alias("other"), "subset")
    unit, other = col("unit"), col("other")
    pairs = left.join(right, "subset").filter(
        (unit < other) | ((unit == other) & col("twice"))
    )
    return pairs.select("unit", "other")


def _build_inverted_lists(packs: DataFrame) -> DataFrame:
    return (
        packs.select("unit", explode("sets.prefix").alias("prefix"))
        .withColumn("length", size("prefix"))
        .select("unit", "length", explode("prefix").alias("token"))
        .groupBy("token", "unit")
        .agg(F.max("length").alias("length"), count("*").alias("holders"))
    )


def _find_candidates_by_inverted_lists(postings: DataFrame, boundary: int) -> DataFrame:
    """Return candidate unit pairs in which large sets share enough prefix tokens with any others."""
    other_postings = postings.select("token", col("unit").alias("other"))
    return (
        postings.filter(col("length") > boundary)
        .join(other_postings, "token")
        .filter((col("unit") != col("other")) | (col("holders") > 1))
        .groupBy("unit", "other")
        .agg(count("*").alias("hits"))
        .filter(col("hits") >= SUBSET_SIZE)
        .select("unit", "other")
    )


class _Pack(NamedTuple):
    nodes: np.ndarray
    labels: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    owners: np.ndarray


def _verify(pairs: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Verify each pack pair, returning a spanning forest edge and neighbor count per linked set."""
    columns = ["node", "src", "dst", "partners"]

    @returning_memory
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(
                _unpack(batch["left"]),
                _unpack(batch["right"]),
                batch["same"].to_pylist(),
            )
            edges = np.hstack([_build_spanning_forest(*row, threshold) for row in rows])
            yield pa.record_batch(list(np.ascontiguousarray(edges)), columns)

    return pairs.mapInArrow(
        verify_batches, ", ".join(f"{name} long" for name in columns)
    )


def _unpack(packs: pa.ListArray) -> Iterator[_Pack]:
    sets = packs.values
    fields = [
        sets.field(name).to_numpy() for name in ("node", "label", "copies", "size")
    ]
    tokens = sets.field("tokens").values.to_numpy()
    offsets = sets.field("tokens").offsets.to_numpy()
    for start, stop in pairwise(packs.offsets.to_numpy()):
        yield _Pack(
            *(field[start:stop] for field in fields),
            tokens[offsets[start] : offsets[stop]],
            offsets_to_group_ids(offsets[start : stop + 1]),
        )


def _build_spanning_forest(
    left: _Pack, right: _Pack, same_pack: bool, threshold: JaccardThreshold
) -> np.ndarray:
    linked = threshold.is_met(
        _count_overlaps(left, right), left.sizes[:, None] + right.sizes
    )
    if same_pack:
        # Sets store only their shared tokens, so a set could otherwise fail to match itself.
        np.fill_diagonal(linked, True)
    roots = left.labels
    sentinel = np.iinfo(np.int64).max
    while True:
        right_roots = np.minimum(
            right.labels, np.where(linked, roots[:, None], sentinel).min(0)
        )
        new_roots = np.minimum(roots, np.where(linked, right_roots, sentinel).min(1))
        if np.array_equal(new_roots, roots):
            break
        roots = new_roots
    edges = np.array(
        [
            left.nodes,
            left.labels,
            roots,
            linked @ right.copies - same_pack * left.copies,
        ]
    )
    if not same_pack:
        edges = np.hstack(
            [edges, [right.nodes, right.labels, right_roots, left.copies @ linked]]
        )
    return edges[:, edges[-1] > 0]


def _count_overlaps(left: _Pack, right: _Pack) -> np.ndarray:
    """Count the shared tokens of each left and right set by multiplying binary matrices."""
    tokens, columns = np.unique(
        np.concatenate([left.tokens, right.tokens]), return_inverse=True
    )
    n_left = len(left.nodes)
    rows = np.concatenate([left.owners, right.owners + n_left])
    overlaps = np.zeros((n_left, len(right.nodes)), np.int64)
    for start in range(0, len(tokens), MATRIX_COLUMNS):
        width = min(MATRIX_COLUMNS, len(tokens) - start)
        in_block = (columns >= start) & (columns < start + width)
        incidence = np.zeros((n_left + len(right.nodes), width), np.float32)
        incidence[rows[in_block], columns[in_block] - start] = 1
        overlaps += (incidence[:n_left] @ incidence[n_left:].T).astype(np.int64)
    return overlaps
