"""Detect credentials using regex rules and a randomness score.

Two character-level Markov models are trained on labelled data, one on random strings and one on
ordinary identifiers. Any long run of key characters that is far more likely under the random model
is flagged as a secret, even if no rule matches its format.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    crc32,
    elt,
    initcap,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    rtrim,
    sha2,
    split,
    transform,
    translate,
    unhex,
    upper,
)

from reelmart.llm.frames import bounded_sample, select_doc_texts
from reelmart.llm.words import offsets_to_group_ids, split_batches, utf8_bytes
from reelmart.session import shuffle_partitions


class Rule(NamedTuple):
    """A regex whose matches are secrets if capture `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int
    min_length: int


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}", group=0, min_length=20),
    Rule("hex", "[0-9a-f]{24,}", group=0, min_length=24),
)
# Matches candidate strings for the Markov models to score.
CANDIDATE_RULE = Rule("random", "[A-Za-z0-9+/_-]{16,}", group=0, min_length=16)

KEY_CHARACTERS = string.ascii_letters + string.digits + "+/_-"
# Symbol 0 represents both the start of a string and any out-of-alphabet character.
ALPHABET_SIZE = len(KEY_CHARACTERS) + 1
# Pseudo-count given to the lower-order estimate when smoothing a higher-order one.
BACKOFF_WEIGHT = 20.0

SPANS_SCHEMA = "doc_id long, spans array<struct<kind string, start int, end int, log_ratio double>>"
SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "log_ratio": pa.float64(),
    }
)


class RandomnessModel(NamedTuple):
    """Log-likelihood ratios (random vs. ordinary) for each character given the previous two."""

    log_ratios: np.ndarray

    def score(self, values: pa.Array) -> np.ndarray:
        """Return each string's log-likelihood ratio in nats. Positive means likely random."""
        trigrams, string_ids = _index_trigrams(values)
        return np.bincount(string_ids, self.log_ratios[trigrams], len(values))


def train_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models on rows of `text` labelled by `is_random`.

    Unlabelled rows are dropped. If either class is missing, every string scores 0. Only trigram
    counts are collected to the driver, and their number is bounded by the alphabet.
    """
    labelled = samples.select("text", col("is_random").cast("int")).dropna()
    partial_counts = labelled.mapInArrow(_count_trigrams, "cell long, count long")
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((2, ALPHABET_SIZE, ALPHABET_SIZE, ALPHABET_SIZE))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    ordinary_counts, random_counts = counts
    if not (ordinary_counts.any() and random_counts.any()):
        return RandomnessModel(np.zeros(ALPHABET_SIZE**3, np.float32))
    log_ratios = np.log(
        _smooth_trigram_counts(random_counts) / _smooth_trigram_counts(ordinary_counts)
    )
    return RandomnessModel(log_ratios.astype(np.float32).ravel())


def generate_labelled_samples(docs: DataFrame, max_documents: int = 2000) -> DataFrame:
    """Generate synthetic training data from at most `max_documents` unlabelled documents.

    Ordinary identifiers are corpus words joined using common naming conventions. Random strings
    are hash digests in encodings commonly used for keys.
    """
    sample = bounded_sample(select_doc_texts(docs), "doc_id", max_documents)
    repartitioned = sample.repartition(shuffle_partitions(docs.sparkSession), "doc_id")
    word_triples = regexp_extract_all(
        "text", lit("[A-Za-z]+(?:[^A-Za-z]+[A-Za-z]+){0,2}"), 0
    )
    phrases = repartitioned.select(
        "doc_id", posexplode(word_triples).alias("place", "phrase")
    ).select(
        split("phrase", "[^A-Za-z]+").alias("words"),
        sha2(concat_ws(" ", "doc_id", "place"), 256).alias("digest"),
    )
    variants_by_label = (
        _identifier_variants(col("words"), crc32("digest")),
        _digest_encodings(col("digest")),
    )
    selected_variants = [
        elt(pmod(F.hash("digest"), len(variants)) + 1, *variants)
        for variants in variants_by_label
    ]
    labelled = phrases.select(
        posexplode(array(*selected_variants)).alias("label", "text")
    )
    return labelled.select("text", (col("label") == 1).alias("is_random"))


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_log_ratio: float = 15.0
) -> DataFrame:
    """Return the `doc_id` and secret `spans` of each document, without a shuffle.

    Each span has a `kind`, a `start` and an exclusive `end` in code points, and a `log_ratio`. Rule
    spans cover the full leftmost, non-overlapping matches. The models add spans of kind `random`
    unless contained in a rule span. Spans are sorted by start and then by rule order.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            spans_by_row = [[] for _ in range(len(batch))]
            for rule in (*RULES, CANDIDATE_RULE):
                matches = list(_matches(batch["text"], rule))
                values = pa.array(
                    [match[rule.group] for _, match in matches], pa.string()
                )
                for (row_index, match), log_ratio in zip(
                    matches, model.score(values).tolist()
                ):
                    if rule in RULES or log_ratio >= min_log_ratio:
                        spans_by_row[row_index].append(
                            (rule.kind, *match.span(), log_ratio)
                        )
            spans = pa.array(
                [list(_sort_and_deduplicate_spans(spans)) for spans in spans_by_row],
                pa.list_(SPAN_TYPE),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    return select_doc_texts(docs).mapInArrow(scan_batches, SPANS_SCHEMA)


def _matches(texts: pa.Array, rule: Rule) -> Iterator[tuple[int, re.Match]]:
    """Prefilter texts with Arrow's fast regex engine, then locate the matches with `re`."""
    pattern = re.compile(rule.pattern, re.ASCII)
    for row_index in pc.indices_nonzero(
        pc.match_substring_regex(texts, rule.pattern)
    ).to_pylist():
        for match in pattern.finditer(texts[row_index].as_py()):
            if len(match[rule.group]) >= rule.min_length:
                yield row_index, match


def _sort_and_deduplicate_spans(spans: list[tuple]) -> Iterator[tuple]:
    max_end = 0
    for kind, start, end, log_ratio in sorted(spans, key=lambda span: span[1]):
        if kind != CANDIDATE_RULE.kind or end > max_end:
            yield kind, start, end, log_ratio
        max_end = max(max_end, end)


def _index_trigrams(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each byte, the index of the trigram ending there and the index of its string."""
    byte_to_symbol = np.zeros(256, np.int64)
    byte_to_symbol[list(KEY_CHARACTERS.encode())] = np.arange(1, ALPHABET_SIZE)
    data, offsets = utf8_bytes(values)
    symbols = byte_to_symbol[data]
    string_ids = offsets_to_group_ids(offsets)
    positions = np.arange(len(data)) - offsets[string_ids]
    prev_symbols = [
        np.where(positions >= lag, np.roll(symbols, lag), 0) for lag in (2, 1)
    ]
    return (
        np.ravel_multi_index((*prev_symbols, symbols), (ALPHABET_SIZE,) * 3),
        string_ids,
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * ALPHABET_SIZE**3, np.int64)
    for batch in split_batches(batches):
        trigrams, string_ids = _index_trigrams(batch["text"])
        cells = trigrams + ALPHABET_SIZE**3 * batch["is_random"].to_numpy()[string_ids]
        counts += np.bincount(cells, minlength=len(counts))
    nonzero_cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_cells, "count": counts[nonzero_cells]})


def _smooth_trigram_counts(trigram_counts: np.ndarray) -> np.ndarray:
    """Estimate P(character | previous two), interpolating with lower-order n-gram estimates."""
    probabilities = 1 / ALPHABET_SIZE
    for counts in (trigram_counts.sum((0, 1)), trigram_counts.sum(0), trigram_counts):
        context_totals = counts.sum(-1, keepdims=True)
        probabilities = (counts + BACKOFF_WEIGHT * probabilities) / (
            context_totals + BACKOFF_WEIGHT
        )
    return probabilities


def _identifier_variants(words: Column, number: Column) -> list[Column]:
    capitalised = transform(words, lambda word: initcap(word))
    return [
        *[array_join(words, separator) for separator in ("", "_", "-", "/")],
        *[upper(array_join(words, separator)) for separator in ("", "_")],
        array_join(capitalised, ""),
        concat(array_join(capitalised, ""), (number % 100).cast("string")),
        concat_ws("_", words[0], number),
        concat_ws("-", number, number % 10_000),
    ]


def _digest_encodings(digest: Column) -> list[Column]:
    base64 = rtrim(F.base64(unhex(digest)), lit("="))
    base36 = concat(*[conv(digest.substr(start, 15), 16, 36) for start in (1, 16, 31)])
    return [
        digest,
        upper(digest),
        base64,
        translate(base64, "+/", "-_"),
        translate(base64, "+/", ""),
        base36,
        lower(base36),
    ]
