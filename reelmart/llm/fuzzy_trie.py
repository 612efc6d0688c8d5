"""Fuzzy matching by intersecting the Levenshtein automata of many words with a trie of terms.

Each word's automaton is simulated with bit masks (Wu and Manber, 1992): bit j of row e is set if
the current trie path is within e edits of the word's first j characters. The trie is traversed
breadth-first for a whole array of words, and a branch is pruned once it has no active states.

Allowing an edit on the first character would visit every branch. Following Mihov and Schulz (2004),
a forward trie requires an exact first character and a trie of reversed terms requires an exact last
character. A word with edits at both ends has used its edit budget, so its middle must match exactly.
"""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmart.llm.words import (
    counts_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    utf8_bytes,
)

# Minimum term lengths at which one and two edits are allowed, respectively.
EDIT_LENGTH_THRESHOLDS = (5, 9)
# A match packs the edit distance (high 32 bits) and term index (low 32 bits), so lower is better.
NO_MATCH = (len(EDIT_LENGTH_THRESHOLDS) + 1) << 32
# With two insertions and the start state, a term of this length fills a 32-bit mask.
MAX_TERM_LENGTH = 28
# Maps leetspeak digits to the letters they represent.
LEETSPEAK_TABLE = bytes.maketrans(b"013457", b"oieast")
WORDS_PER_BATCH = 1024
# Maximum number of words in the match cache. Once it is full, new words are searched on every call.
REMEMBERED_WORDS = 2**18
# Slice bounds for a word with or without its first and last character.
TRIMS = tuple(product((0, 1), (None, -1)))


class _Node:
    def __init__(self):
        self.children: dict[int, _Node] = {}
        self.term = -1
        self.edits_here = -1
        self.edits_below = 0
        # Bit n is set if a word of length n could match a term in this subtree.
        self.lengths_below = 0


class FuzzyTrie:
    """Finds the closest term to each word by edit distance, allowing edits at any position."""

    def __init__(self, terms: Sequence[str]):
        if not all(0 < len(term) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(f"A term must have 1 to {MAX_TERM_LENGTH} letters")
        normalized_terms = [
            term.encode().translate(LEETSPEAK_TABLE).decode() for term in terms
        ]
        self._forward = _Trie(normalized_terms)
        self._backward = _Trie([term[::-1] for term in normalized_terms])
        infix_matches: dict[str, int] = {}
        for (index, term), (start, stop) in product(enumerate(normalized_terms), TRIMS):
            if len(term) >= EDIT_LENGTH_THRESHOLDS[-1]:
                infix_matches.setdefault(
                    term[start:stop], len(EDIT_LENGTH_THRESHOLDS) << 32 | index
                )
        self._middles = pa.array(infix_matches, pa.large_string())
        self._middle_matches = np.array([*infix_matches.values(), NO_MATCH])
        self._seen = pa.array([], pa.large_string())
        self._seen_matches = np.array([NO_MATCH])

    def nearest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the closest term's index (-1 if none) and the edit distance for each word.

        Ties are broken by the lowest term index.
        """
        words = words.cast(pa.large_string())
        cache_indices = pc.index_in(words, self._seen).fill_null(-1).to_numpy()
        best = self._seen_matches[cache_indices]
        lengths = pc.utf8_length(words).to_numpy()
        valid_length = (lengths > 0) & (
            lengths <= MAX_TERM_LENGTH + len(EDIT_LENGTH_THRESHOLDS)
        )
        cache_misses = np.flatnonzero(valid_length & (cache_indices < 0))
        for start in range(0, len(cache_misses), WORDS_PER_BATCH):
            rows = cache_misses[start : start + WORDS_PER_BATCH]
            best[rows] = self._matches(
                _normalize_leetspeak(words.take(rows)), lengths[rows]
            )
        rows_to_cache = cache_misses[: REMEMBERED_WORDS - len(self._seen)]
        self._seen = pa.concat_arrays([words.take(rows_to_cache), self._seen])
        self._seen_matches = np.concatenate([best[rows_to_cache], self._seen_matches])
        return np.where(best < NO_MATCH, best & 0xFFFFFFFF, -1), best >> 32

    def _matches(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        matches = [
            self._forward.search(words, lengths),
            self._backward.search(pc.utf8_reverse(words), lengths),
        ]
        for start, stop in TRIMS:
            infix_indices = pc.index_in(
                pc.utf8_slice_codeunits(words, start, stop), self._middles
            )
            matches.append(self._middle_matches[infix_indices.fill_null(-1).to_numpy()])
        return np.min(matches, axis=0)


class _Trie:
    """Fuzzy-matches words against terms with the same first character."""

    def __init__(self, terms: Sequence[str]):
        alphabet = sorted({ord(char) for term in terms for char in term})
        # Characters outside the alphabet map to symbol 0. The last entry covers higher code points.
        self._symbols = np.zeros(max(alphabet, default=0) + 2, np.int64)
        self._symbols[alphabet] = np.arange(1, len(alphabet) + 1)
        self._width = len(alphabet) + 1
        root = _Node()
        for index, term in enumerate(terms):
            max_edits = sum(len(term) >= length for length in EDIT_LENGTH_THRESHOLDS)
            length_mask = ((2 << 2 * max_edits) - 1) << (len(term) - max_edits)
            node = root
            for char in term:
                node = node.children.setdefault(int(self._symbols[ord(char)]), _Node())
                node.edits_below = max(node.edits_below, max_edits)
                node.lengths_below |= length_mask
            if node.term < 0:
                node.term, node.edits_here = index, max_edits

        # Number nodes in breadth-first order so that each node's children are contiguous.
        queue = [(0, root)]
        for _, node in queue:
            queue.extend(node.children.items())
        self._symbol = np.array([symbol for symbol, _ in queue])
        self._term = np.array([node.term for _, node in queue])
        self._edits_here = np.array([node.edits_here for _, node in queue], np.int8)
        self._edits_below = np.array([node.edits_below for _, node in queue], np.int8)
        self._lengths_below = np.array(
            [node.lengths_below for _, node in queue], np.uint32
        )
        self._n_children = np.array([len(node.children) for _, node in queue])
        self._first_child = 1 + counts_to_offsets(self._n_children)

    def search(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Return each word's best match as a packed edit distance and term index."""
        best = np.full(len(words), NO_MATCH)
        masks = self._letter_masks(words, lengths)
        accept_bits = (1 << lengths).astype(np.uint32)
        branches, word_ids = np.nonzero(
            masks[self._symbol[1 : self._first_child[1]]] & 2
        )
        initial_states = (
            2 << np.arange(len(EDIT_LENGTH_THRESHOLDS) + 1, dtype=np.uint32)
        ) - 1
        nodes = branches + 1
        states = np.repeat(initial_states[:, None], len(word_ids), 1)
        while len(word_ids):
            accept = accept_bits[word_ids]
            states = _advance_automata(states, masks[self._symbol[nodes], word_ids]) & (
                2 * accept - 1
            )
            # Each row is a superset of the previous one, so the edit distance is the number of
            # non-accepting rows.
            edits = (states & accept == 0).sum(0, np.int8)
            matched = np.flatnonzero(edits <= self._edits_here[nodes])
            matches = edits[matched].astype(np.int64) << 32 | self._term[nodes[matched]]
            np.minimum.at(best, word_ids[matched], matches)

            active = np.flatnonzero(
                (states == 0).sum(0, np.int8) <= self._edits_below[nodes]
            )
            n_children = self._n_children[nodes[active]]
            parents = np.repeat(active, n_children)
            children = concat_ranges(self._first_child[nodes[active]], n_children)
            length_compatible = np.flatnonzero(
                accept[parents] & self._lengths_below[children] != 0
            )
            parents = parents[length_compatible]
            nodes = children[length_compatible]
            word_ids = word_ids[parents]
            states = states.take(parents, axis=1)
        return best

    def _letter_masks(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Build a mask per symbol and word, with bit j set if the j-th character is that symbol."""
        text = utf8_bytes(words)[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        symbols = self._symbols[np.minimum(code_points, len(self._symbols) - 1)]
        offsets = counts_to_offsets(lengths)
        word_ids = offsets_to_group_ids(offsets)
        bits = (2 << (np.arange(len(code_points)) - offsets[word_ids])).astype(
            np.uint32
        )
        masks = np.zeros(self._width * len(words), np.uint32)
        np.add.at(masks, symbols * len(words) + word_ids, bits)
        return masks.reshape(self._width, len(words))


def _normalize_leetspeak(words: pa.Array) -> pa.Array:
    data, offsets = utf8_bytes(words)
    normalized = pa.py_buffer(data.tobytes().translate(LEETSPEAK_TABLE))
    return pa.LargeStringArray.from_buffers(
        len(words), pa.py_buffer(offsets), normalized
    )


def _advance_automata(states: np.ndarray, char_mask: np.ndarray) -> np.ndarray:
    """Advance the automata by one term character: match, deletion, substitution or insertion."""
    next_states = (states << 1) & char_mask
    for edits in range(1, len(states)):
        next_states[edits] |= (
            states[edits - 1] | (states[edits - 1] | next_states[edits - 1]) << 1
        )
    return next_states
