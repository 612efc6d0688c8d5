"""Lexicon-based toxicity scoring that fuzzy-matches misspellings and down-weights quotations."""

import math
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count_distinct,
    desc,
    greatest,
    least,
    length,
    lit,
    struct,
    zeroifnull,
)

from reelmart.llm.frames import bounded_sample, null_as_empty, store, select_doc_texts
from reelmart.llm.fuzzy_trie import MAX_TERM_LENGTH, FuzzyTrie
from reelmart.llm.memory import returning_memory
from reelmart.llm.words import (
    Words,
    count_pairs,
    letter_words,
    slice_by_bytes,
    split_batches,
)
from reelmart.operators.joins import lookup_join
from reelmart.operators.lineage import release

TOXICITY_THRESHOLD = 0.3

# Prior odds that a word is abusive, and the probability that a document containing an abusive word
# is toxic.
PRIOR_ODDS = 1e-3
TERM_PRECISION = 0.97
STEM_LENGTH = 5
MIN_TERM_WEIGHT = 0.05
MISSPELLING_CONFIDENCE = 0.9

# Context window size in words on each side of a match, and the weight multiplier per context type.
WINDOW_WORDS = 12
QUOTED = 0.2
REPORTED = 0.4
PLAIN = 1.0
ADDRESSED = 2.0
OPEN_QUOTE = re.compile(r"""(?:(?<![^\s(:])["'](?!\s)|[“„«‘])[^"“”»\n]*\Z""")
CLOSE_QUOTE = re.compile(r"""[^„«\n]*?(?:(?<!\s)["'’](?!\w)|[”“»])""")
QUOTED_LINE = re.compile(r"(?:^|\n)>[^\n]*\Z")
# Cue words for reported speech and direct address in English, German, French and Spanish. A cue
# applies within the same sentence, up to four words before a match.
REPORTING_WORDS = "said says wrote quoted called calling word term slur sagte nannte wort dit mot dijo palabra"
ADDRESSING_WORDS = (
    "you your yourself ur dich dein deine bist toi vous êtes eres tú usted"
)
REPORTING, ADDRESSING = (
    re.compile(
        rf"\b(?:{'|'.join(cues.split())})\b(?:[^\w.!?\n]+\w+){{0,4}}[^\w.!?\n]*\Z"
    )
    for cues in (REPORTING_WORDS, ADDRESSING_WORDS)
)

# Evidence at which a short text scores 0.5. Beyond SHORT_TEXT_WORDS it grows with the square root
# of the word count, because long texts accumulate more spurious matches.
HALF_SCORE_EVIDENCE = 1.4
SHORT_TEXT_WORDS = 300

SCORE_SCHEMA = "score double, n_matches long, n_misspelled long, n_quoted long"


class Term(NamedTuple):
    """A lowercase abusive word with evidence weights for exact and misspelled matches."""

    word: str
    weight: float = 1.0
    misspelling_weight: float = MISSPELLING_CONFIDENCE


class Lexicon(NamedTuple):
    """Abusive terms, plus an allowlist of harmless words with similar spellings."""

    terms: tuple[Term, ...]
    harmless: tuple[str, ...] = ()


def build_lexicon(words: Iterable[str], harmless: Iterable[str] = ()) -> Lexicon:
    """Build a lexicon from a curated word list."""
    return Lexicon(
        tuple(Term(word.lower()) for word in words), tuple(map(str.lower, harmless))
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 50_000,
    max_terms: int = 2000,
    max_harmless: int = 100_000,
) -> Lexicon:
    """Learn a lexicon from at most `max_labelled` label rows of `doc_id` and `toxic` (0 or 1).

    Null labels are dropped, conflicting labels resolve to toxic, and duplicate ids use the
    lexicographically greatest text. The lexicon is empty unless both classes are present. A term's
    misspelling weight decreases with the number of harmless words that fuzzy-match it.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = broadcast(bounded_sample(doc_labels, "doc_id", max_labelled))
    labelled_docs = select_doc_texts(docs).join(sampled_labels, "doc_id")
    sample = store(
        labelled_docs.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )

    doc_counts = store(_document_counts(sample))
    weights = _estimate_term_weights(sample, doc_counts, max_terms)
    near_matches = store(_find_harmless_near_matches(doc_counts, list(weights)))
    near_match_counts = dict(near_matches.groupBy("term").count().take(max_terms))
    harmless = (
        near_matches.orderBy(desc("clean"), "word").select("word").limit(max_harmless)
    )
    terms = [
        Term(
            word,
            weight,
            weight * MISSPELLING_CONFIDENCE / (1 + near_match_counts.get(index, 0)),
        )
        for index, (word, weight) in enumerate(weights.items())
    ]
    lexicon = Lexicon(tuple(terms), tuple(harmless.toArrow()["word"].to_pylist()))
    release(sample, doc_counts, near_matches)
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1), `n_matches`, `n_misspelled` and `n_quoted` per document.

    The score depends only on the text and is 0 when nothing matches. No shuffle is required.
    """
    return docs.select("doc_id", _score_text(lexicon).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold, preserving all columns."""
    return docs.filter(_score_text(lexicon)["score"] < threshold)


def _score_text(lexicon: Lexicon) -> Column:
    @arrow_udf(SCORE_SCHEMA)
    @returning_memory
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(lexicon)
        for texts in batches:
            yield pa.concat_arrays(
                [scorer.verdicts(texts[chunk]) for chunk in slice_by_bytes(texts)]
            )

    return score_udf(null_as_empty("text"))


class _Scorer:
    def __init__(self, lexicon: Lexicon):
        self._trie = FuzzyTrie([term.word for term in lexicon.terms])
        self._harmless = frozenset(lexicon.harmless)
        # The last row is a zero-weight sentinel for words that match no term.
        self._weights = np.array([*(term[1:] for term in lexicon.terms), (0.0, 0.0)])

    def verdicts(self, texts: pa.Array) -> pa.StructArray:
        words = letter_words(texts)
        encoded = words.strings().dictionary_encode()
        term_ids, edits = self._trie.nearest(encoded.dictionary)
        weights = self._weights[term_ids, np.minimum(edits, 1)]
        matched_ids = np.flatnonzero(weights)
        matched_words = encoded.dictionary.take(matched_ids).to_pylist()
        weights[matched_ids] *= [word not in self._harmless for word in matched_words]

        ids = encoded.indices.to_numpy()
        positions = np.flatnonzero((weights > 0)[ids])
        doc_idx = np.searchsorted(words.bounds, positions, "right") - 1
        factors = np.array(
            [
                _context_factor(*window)
                for window in _context_windows(words, positions, doc_idx)
            ]
        )
        evidence = np.bincount(doc_idx, weights[ids[positions]] * factors, len(texts))
        length_norm = HALF_SCORE_EVIDENCE**2 * (
            1 + np.diff(words.bounds) / SHORT_TEXT_WORDS
        )
        counts = [
            np.bincount(matched, minlength=len(texts))
            for matched in (
                doc_idx,
                doc_idx[edits[ids[positions]] > 0],
                doc_idx[factors < PLAIN],
            )
        ]
        return pa.StructArray.from_arrays(
            [evidence**2 / (evidence**2 + length_norm), *counts],
            ["score", "n_matches", "n_misspelled", "n_quoted"],
        )


def _context_windows(
    words: Words, places: np.ndarray, doc_idx: np.ndarray
) -> Iterator[tuple[str, str]]:
    """Yield the text before and after each word position, up to `WINDOW_WORDS` words per side."""
    first = places - WINDOW_WORDS - 1
    last = places + WINDOW_WORDS + 1
    lefts = np.where(
        first < words.bounds[doc_idx],
        words.text_offsets[doc_idx],
        words.ends.take(first, mode="clip"),
    )
    rights = np.where(
        last >= words.bounds[doc_idx + 1],
        words.text_offsets[doc_idx + 1],
        words.starts.take(last, mode="clip"),
    )
    data = words.data.tobytes()
    for left, start, end, right in zip(
        lefts, words.starts[places], words.ends[places], rights
    ):
        yield data[left:start].decode(), data[end:right].decode()


def _context_factor(before: str, after: str) -> float:
    if (OPEN_QUOTE.search(before) and CLOSE_QUOTE.match(after)) or QUOTED_LINE.search(
        before
    ):
        return QUOTED
    if REPORTING.search(before):
        return REPORTED
    return ADDRESSED if ADDRESSING.search(before) else PLAIN


def _estimate_term_weights(
    sample: DataFrame, counts: DataFrame, max_terms: int
) -> dict[str, float]:
    """Return the words most likely to be abusive, mapped to their estimated probabilities.

    A word's toxic count is capped at its number of distinct contexts (neighbouring words) in toxic
    documents; otherwise near-duplicates of one toxic document would make all its rare words look
    abusive. Individual inflected forms are rare, so other words with the same stem can raise a
    word's prior odds, up to 1:1.
    """
    toxic_rate = sample.agg(avg("toxic")).first()[0]
    if not toxic_rate or toxic_rate >= TERM_PRECISION:
        return {}
    contexts = (
        sample.filter(col("toxic") == 1)
        .mapInArrow(_word_contexts, "word string, context long")
        .groupBy("word")
        .agg(count_distinct("context").alias("contexts"))
    )
    evidence = least("toxic", zeroifnull("contexts")) * math.log(
        TERM_PRECISION / toxic_rate
    )
    evidence += col("clean") * math.log((1 - TERM_PRECISION) / (1 - toxic_rate))
    stem = struct(F.left("word", lit(STEM_LENGTH)), length("word") > STEM_LENGTH)
    words = counts.join(contexts, "word", "left").withColumns(
        {"evidence": evidence, "stem": stem}
    )
    stems = words.groupBy("stem").agg(F.sum("evidence").alias("of_stem"))
    stem_boost = greatest(col("of_stem") - col("evidence"), lit(0))
    log_odds = F.round(
        col("evidence") + least(math.log(PRIOR_ODDS) + stem_boost, lit(0)), 6
    )
    ranked = (
        lookup_join(words.filter(col("toxic") > 0), stems, ["stem"])
        .filter(length("word") <= MAX_TERM_LENGTH)
        .filter(log_odds >= math.log(MIN_TERM_WEIGHT / (1 - MIN_TERM_WEIGHT)))
        .select("word", log_odds.alias("log_odds"))
        .orderBy(desc("log_odds"), "word")
    )
    return {word: 1 / (1 + math.exp(-logit)) for word, logit in ranked.take(max_terms)}


def _find_harmless_near_matches(counts: DataFrame, terms: list[str]) -> DataFrame:
    """Find words that fuzzy-match a `term` but occur mostly in `clean` documents."""

    @arrow_udf("long")
    @returning_memory
    def match_term_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie = FuzzyTrie(terms)
        for words in batches:
            is_exact_match = pc.is_in(words, pa.array(terms, words.type))
            yield pc.if_else(is_exact_match, -1, trie.nearest(words)[0])

    mostly_clean = counts.filter(col("clean") >= col("toxic"))
    return mostly_clean.withColumn("term", match_term_udf("word")).filter(
        col("term") >= 0
    )


def _document_counts(sample: DataFrame) -> DataFrame:
    """Count the `toxic` and `clean` documents that contain each `word`."""

    @returning_memory
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = letter_words(batch["text"])
            encoded = words.strings().dictionary_encode()
            doc_idx, ids, _ = count_pairs(words.owners(), encoded.indices.to_numpy())
            is_toxic = batch["toxic"].to_numpy()[doc_idx] == 1
            yield pa.record_batch(
                {
                    "word": encoded.dictionary.cast(pa.string()),
                    "toxic": np.bincount(
                        ids[is_toxic], minlength=len(encoded.dictionary)
                    ),
                    "clean": np.bincount(
                        ids[~is_toxic], minlength=len(encoded.dictionary)
                    ),
                }
            )

    partial = sample.mapInArrow(count_batches, "word string, toxic long, clean long")
    return partial.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


@returning_memory
def _word_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = letter_words(batch["text"])
        hashes = words.hashes().view(np.int64)
        doc_idx = words.owners()
        prev_hashes = np.roll(hashes, 1) * (np.diff(doc_idx, prepend=-1) == 0)
        next_hashes = np.roll(hashes, -1) * (np.diff(doc_idx, append=-1) == 0)
        word_strings = words.strings().cast(pa.string())
        yield pa.record_batch(
            {"word": word_strings, "context": prev_hashes ^ (next_hashes >> 1)}
        )
