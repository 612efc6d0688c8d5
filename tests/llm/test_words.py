"""Tests for vectorized tokenization, fuzzy matching and retrieval against Python references."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import wand, words
from reelmart.llm.fuzzy_trie import FuzzyTrie

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
TEXTS_STRATEGY = st.lists(
    st.text("aB é\0\t\n\x1f\xa0.7“🔥字。", max_size=40), max_size=6
)


@hypothesis_settings
@given(TEXTS_STRATEGY)
def test_tokenization_matches_regex_reference(texts):
    array = pa.array(["skipped", *texts], pa.string())[1:]
    for tokenize, pattern in (
        (words.spaced_words, r"[^ \t-\r]+"),
        (words.letter_words, r"\w+"),
    ):
        expected = [re.findall(pattern, text.lower()) for text in texts]
        tokens = tokenize(array)
        assert tokens.strings().to_pylist() == sum(expected, [])
        assert np.diff(tokens.bounds).tolist() == list(map(len, expected))


@hypothesis_settings
@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_ngrams_map_one_to_one_to_hashes(texts, n):
    ngrams = []
    for text in texts:
        tokens = re.findall(r"[^ \t-\r]+", text.lower())
        ngrams += [
            tuple(tokens[i : i + n])
            for i in range(max(len(tokens) - n + 1, bool(tokens)))
        ]
    hashes, _ = words.spaced_words(pa.array(texts, pa.string())).ngram_hashes(n)
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_slice_by_bytes_limits_batch_size_and_preserves_all_texts(monkeypatch):
    monkeypatch.setattr(words, "SLICE_BYTES", 4)
    texts = pa.array(["ab", "", "cd", "a long one", "e"])
    batches = [
        texts[batch_slice].to_pylist() for batch_slice in words.slice_by_bytes(texts)
    ]
    assert batches == [["ab", "", "cd"], ["a long one"], ["e"]]


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def test_trie_matches_brute_force_edit_distance_search():
    rng = Random(1)
    terms = list(
        dict.fromkeys("".join(rng.choices("abé", k=n % 12 + 1)) for n in range(60))
    )
    terms.append("a" * 28)
    queries = [
        "".join(rng.choices("abéz", [5, 5, 5, 1], k=n % 14)) for n in range(1500)
    ]
    queries += ["a" * length for length in range(25, 40)]
    queries += [f"z{term[1:-1]}z" for term in terms] + [
        f"z{term[:-1]}" for term in terms
    ]
    term_indices, distances = FuzzyTrie(terms).nearest(pa.array(queries))
    for word, term_index, distance in zip(queries, term_indices, distances):
        candidates = [
            (edit_distance(word, candidate), index)
            for index, candidate in enumerate(terms)
            if edit_distance(word, candidate)
            <= (len(candidate) >= 5) + (len(candidate) >= 9)
        ]
        assert (
            (distance, term_index) == min(candidates)
            if candidates
            else term_index == -1
        )
    assert {0, 1, 2} <= set(distances)


def test_trie_results_are_independent_of_cache_state(monkeypatch):
    monkeypatch.setattr("reelmart.llm.fuzzy_trie.REMEMBERED_WORDS", 3)
    trie = FuzzyTrie(["apple", "tangerine"])
    expected = {
        "": -1,
        "pple": 0,
        "pear": -1,
        "mangerina": 1,
        "4pple": 0,
        "tangerine": 1,
    }
    for queries in (["pear"], [], list(expected), list(expected)[::-1]):
        term_indices, _ = trie.nearest(pa.array(queries, pa.string()))
        assert list(term_indices) == [expected[word] for word in queries]


@pytest.mark.parametrize("threshold", [0.01, 1.0, 2.5])
def test_block_max_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(2)
    weights = rng.random((30, 2000)) ** 8 * (
        rng.random((30, 2000)) < rng.random((30, 1))
    )
    terms, items = np.nonzero(weights)
    index = wand.InvertedIndex(terms * -977, items, weights[terms, items])
    for _ in range(5):
        query = rng.choice(40, 15, replace=False)
        scores = weights[query[query < 30]].sum(0)
        results = dict(index.search(index.find(query * -977)[1].tolist(), threshold))
        assert results == pytest.approx(
            {i: s for i, s in enumerate(scores) if s >= threshold}
        )


def test_block_max_wand_skips_blocks_below_threshold(monkeypatch):
    weights = np.full(10_000, 0.1)
    weights[7000] = 2.0
    index = wand.InvertedIndex(np.zeros(10_000, np.int64), np.arange(10_000), weights)
    scored, weight_fn = [], wand._Cursor.weight
    monkeypatch.setattr(
        wand._Cursor,
        "weight",
        lambda cursor: scored.append(cursor.item) or weight_fn(cursor),
    )
    assert list(index.search([0], 1.0)) == [(7000, 2.0)]
    assert len(scored) == wand.BLOCK_POSTINGS
