"""Detect benchmark contamination in training documents with BM25 retrieval and an overlap check.

Index terms are word trigrams, ignoring case and punctuation. Each passage of each document is run
as a query. An item's threshold is the minimum BM25 score of any passage with the required question
overlap, so retrieval never misses a leak that would pass the overlap check.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    desc,
    get,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    when,
    xxhash64,
)

from reelmart.llm.frames import null_as_empty, store, select_doc_texts
from reelmart.llm.wand import InvertedIndex
from reelmart.llm.words import Words, count_pairs, letter_words, split_batches
from reelmart.operators.joins import lookup_join

NGRAM_SIZE = 3
BM25_K1, BM25_B = 1.2, 0.75
# Weights are normalized by their item's threshold, so the cutoff is 1 minus a rounding tolerance.
UNIT_THRESHOLD = 1 - 1e-9
ANSWER_MARKER = r"(?i)\banswer\s*:"

LEAKS_SCHEMA = "doc_id long, item_id long, bm25 double, question_overlap double, answer_overlap double"
LEAK_TYPE = pa.struct(
    {"doc_id": pa.int64(), "item_id": pa.int64()}
    | dict.fromkeys(["bm25", "question_overlap", "answer_overlap"], pa.float64())
)


@dataclass(frozen=True)
class LeakRules:
    """Minimum fractions of distinct question and answer terms that a passage must contain.

    Passages are sliding windows with 50% overlap. Their length is `passage_words` or twice that of
    the longest item, whichever is greater, so every occurrence of an item fits in one passage. The
    index is broadcast in shards of about `shard_terms` postings, and the corpus is scanned once per
    shard. Sharding does not affect the results.
    """

    min_question_overlap: float = 0.5
    min_answer_overlap: float = 0.5
    passage_words: int = 256
    shard_terms: int = 2_000_000


DEFAULT_RULES = LeakRules()


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split the `text` of each `item_id` into `question` and `answer` at the first "Answer:"."""
    parts = split("text", ANSWER_MARKER, 2)
    return benchmark.select(
        "item_id", parts[0].alias("question"), get(parts, 1).alias("answer")
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = DEFAULT_RULES
) -> DataFrame:
    """Return a row per matching `doc_id` and `item_id`, with the scores of the best passage.

    The scores are `bm25`, `question_overlap` and `answer_overlap`. `items` must have `item_id`,
    `question` and `answer` columns. An item without an answer is matched on its question alone and
    has a null `answer_overlap`. Questions under three words are too short to indicate a leak and
    never match. Document text is not shuffled.
    """
    spark = docs.sparkSession
    prepared = store(_prepare_items(items))
    n_items, mean_length, max_length = prepared.agg(
        F.count("*"), avg("length"), F.max("length")
    ).first()
    if not n_items:
        return spark.createDataFrame([], LEAKS_SCHEMA)
    n_shards = int(n_items * mean_length // rules.shard_terms) + 1
    shard = pmod(xxhash64("item"), lit(n_shards))
    postings = _build_postings(
        prepared, n_items, mean_length, rules.min_question_overlap
    )
    postings = store(postings.withColumn("shard", shard), ["shard"])
    stride = max(rules.passage_words // 2, max_length + 2 * NGRAM_SIZE)

    def search_shard(shard_id: int) -> DataFrame:
        shard_postings = postings.filter(col("shard") == shard_id)
        thresholds = shard_postings.select("item", "threshold").distinct()
        texts = prepared.select("item", "item_id", "question", "answer").join(
            thresholds, "item"
        )
        columns = shard_postings.select("term", "item", "weight").toArrow().columns
        index = InvertedIndex(*(column.to_numpy() for column in columns))
        matcher = _Matcher(index, texts.toArrow().sort_by("item"), stride, rules)
        return select_doc_texts(docs).mapInArrow(
            lambda batches: map(matcher.leaks, split_batches(batches)), LEAKS_SCHEMA
        )

    return reduce(
        lambda left, right: left.union(right), map(search_shard, range(n_shards))
    )


def flag_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = DEFAULT_RULES
) -> DataFrame:
    """Return each `doc_id` with a `contaminated` flag, its `item_ids` and max `question_overlap`.

    Rows with the same `doc_id` are treated as one document.
    """
    leaks_by_doc = (
        find_leaks(docs, items, rules)
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("question_overlap").alias("overlap"),
        )
    )
    return lookup_join(docs.select("doc_id"), leaks_by_doc, ["doc_id"], "left").select(
        "doc_id",
        col("item_ids").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("overlap", lit(0.0)).alias("question_overlap"),
    )


def drop_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = DEFAULT_RULES
) -> DataFrame:
    """Drop every row whose `doc_id` is contaminated, preserving all columns."""
    leaked_ids = store(find_leaks(docs, items, rules).select("doc_id").distinct())
    return docs.join(
        leaked_ids, docs["doc_id"].eqNullSafe(leaked_ids["doc_id"]), "left_anti"
    )


def _prepare_items(items: DataFrame) -> DataFrame:
    """Deduplicate items and add a surrogate key, the question and answer terms, and term counts."""

    @arrow_udf("array<long>")
    def extract_terms(texts: pa.Array) -> pa.Array:
        words = letter_words(texts)
        hashes, offsets = words.ngram_hashes(NGRAM_SIZE)
        term_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), hashes)
        too_short = np.diff(words.bounds) < NGRAM_SIZE
        return term_lists.take(pa.array(np.arange(len(texts)), mask=too_short))

    text_cols = [null_as_empty(name).alias(name) for name in ("question", "answer")]
    return (
        items.select(col("item_id").cast("long"), *text_cols)
        .distinct()
        .withColumns(
            {"asked": extract_terms("question"), "answered": extract_terms("answer")}
        )
        .filter(col("asked").isNotNull())
        .withColumn("terms", concat("asked", coalesce("answered", array())))
        .withColumns({"item": monotonically_increasing_id(), "length": size("terms")})
        .withColumn("question_length", size("asked"))
        .drop("asked", "answered")
    )


def _build_postings(
    items: DataFrame, n_items: int, mean_length: float, min_overlap: float
) -> DataFrame:
    """Build postings with each `term`'s BM25 `weight` normalized by its item's `threshold`."""
    term_freqs = (
        items.select(
            "item", "length", "question_length", posexplode("terms").alias("at", "term")
        )
        .groupBy("item", "length", "term")
        .agg(
            F.count("*").alias("frequency"),
            bool_or(col("at") < col("question_length")).alias("asked"),
        )
    )
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("holders"))
    idf = log1p((n_items - col("holders") + 0.5) / (col("holders") + 0.5))
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * col("length") / mean_length)
    bm25 = idf * col("frequency") * (BM25_K1 + 1) / (col("frequency") + length_norm)

    item_window = Window.partitionBy("item")
    term_rank = (
        row_number().over(item_window.orderBy(desc("asked"), "bm25", "term")) - 1
    )
    below_min_overlap = term_rank / count_if("asked").over(item_window) < min_overlap
    return (
        lookup_join(term_freqs, doc_freqs, ["term"])
        .withColumn("bm25", bm25)
        .withColumn("needed", (term_rank == 0) | below_min_overlap)
        .withColumn(
            "threshold", F.sum(when(col("needed"), col("bm25"))).over(item_window)
        )
        .select(
            "term",
            "item",
            "threshold",
            (col("bm25") / col("threshold")).alias("weight"),
        )
    )


class _Matcher:
    """Matches documents against the benchmark items in one index shard."""

    def __init__(
        self, index: InvertedIndex, items: pa.Table, stride: int, rules: LeakRules
    ):
        self._index = index
        self._items = items
        self._stride = stride
        self._rules = rules
        self._numbers = items["item"].to_numpy()

    def leaks(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = letter_words(batch["text"])
        best_leaks = {}
        for row, first_word, list_ids in self._hopeful_passages(words):
            passage = None
            for item_key, score in self._index.search(list_ids, UNIT_THRESHOLD):
                passage = passage or _extract_word_bytes(
                    words, row, first_word, 2 * self._stride
                )
                (item,) = self._items.slice(
                    np.searchsorted(self._numbers, item_key), 1
                ).to_pylist()
                if overlaps := self._verify(passage, item):
                    doc_id = batch["doc_id"][row].as_py()
                    leak = (
                        doc_id,
                        item["item_id"],
                        score * item["threshold"],
                        *overlaps,
                    )
                    best_leaks[row, item_key] = max(
                        best_leaks.get((row, item_key), leak), leak
                    )
        return pa.RecordBatch.from_struct_array(
            pa.array(best_leaks.values(), LEAK_TYPE)
        )

    def _hopeful_passages(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield candidate passages that have a WAND pivot, using a vectorized upper-bound check."""
        terms, offsets = words.ngram_hashes(NGRAM_SIZE)
        positions, list_ids = self._index.find(terms)
        rows = np.searchsorted(offsets, positions, "right") - 1
        # A passage is identified by its first term's position. Most terms fall in two passages.
        starts = positions - (positions - offsets[rows]) % self._stride
        prev_starts = np.maximum(starts - self._stride, offsets[rows])
        passages, list_ids, _ = count_pairs(
            np.concatenate([prev_starts, starts]), np.tile(list_ids, 2)
        )
        upper_bounds = np.bincount(passages, self._index.list_maxima[list_ids])
        for passage in np.flatnonzero(upper_bounds >= UNIT_THRESHOLD):
            start, stop = np.searchsorted(passages, [passage, passage + 1])
            row = int(np.searchsorted(offsets, passage, "right")) - 1
            yield row, passage - offsets[row], list_ids[start:stop].tolist()

    def _verify(
        self, passage: list[bytes], item: dict
    ) -> tuple[float, float | None] | None:
        item_words = letter_words(pa.array([item["question"], item["answer"]]))
        question_overlap, answer_overlap = (
            _ngram_overlap(
                _extract_word_bytes(item_words, row, 0, self._stride), passage
            )
            for row in (0, 1)
        )
        answer_matches = (
            answer_overlap is None or answer_overlap >= self._rules.min_answer_overlap
        )
        if answer_matches and question_overlap >= self._rules.min_question_overlap:
            return question_overlap, answer_overlap
        return None


def _extract_word_bytes(
    words: Words, row: int, first_word: int, count: int
) -> list[bytes]:
    start = words.bounds[row] + first_word
    span = slice(start, min(start + count, words.bounds[row + 1]))
    return [
        words.data[a:b].tobytes() for a, b in zip(words.starts[span], words.ends[span])
    ]


def _ngram_overlap(target: list[bytes], passage: list[bytes]) -> float | None:
    """Return the fraction of distinct target n-grams in the passage. A short target is one n-gram."""
    if not target:
        return None
    shifts = range(min(NGRAM_SIZE, len(target)))
    target_ngrams, passage_ngrams = (
        set(zip(*(words[i:] for i in shifts))) for words in (target, passage)
    )
    return len(target_ngrams & passage_ngrams) / len(target_ngrams)
