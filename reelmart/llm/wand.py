"""Threshold retrieval from an inverted index using block-max WAND (Ding and Suel, 2011)."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from operator import attrgetter
from sys import maxsize

import numpy as np

from reelmart.llm.words import counts_to_offsets, concat_ranges

BLOCK_POSTINGS = 32
FILTER_BITS = 24
EXHAUSTED = maxsize


class InvertedIndex:
    """Maps each 64-bit term to a sorted posting list with weights and per-block maxima."""

    def __init__(self, terms: np.ndarray, items: np.ndarray, weights: np.ndarray):
        order = np.lexsort((items, terms))
        self.items = items[order]
        self.weights = weights[order]
        self.terms, list_lengths = np.unique(terms, return_counts=True)
        self.list_bounds = counts_to_offsets(list_lengths)
        block_counts = -(-list_lengths // BLOCK_POSTINGS)
        self.first_blocks = counts_to_offsets(block_counts)
        relative_offsets = BLOCK_POSTINGS * concat_ranges(
            np.zeros_like(block_counts), block_counts
        )
        block_starts = np.repeat(self.list_bounds[:-1], block_counts) + relative_offsets
        self.block_maxima = np.maximum.reduceat(self.weights, block_starts)
        self.list_maxima = np.maximum.reduceat(self.weights, self.list_bounds[:-1])
        bitmap = np.zeros(1 << FILTER_BITS, bool)
        bitmap[self.terms & (len(bitmap) - 1)] = True
        self._filter = np.packbits(bitmap, bitorder="little")

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and posting list ids of the terms found in the index."""
        buckets = terms & ((1 << FILTER_BITS) - 1)
        positions = np.flatnonzero(self._filter[buckets >> 3] >> (buckets & 7) & 1)
        list_ids = np.minimum(
            np.searchsorted(self.terms, terms[positions]), len(self.terms) - 1
        )
        found = self.terms[list_ids] == terms[positions]
        return positions[found], list_ids[found]

    def search(
        self, list_ids: Iterable[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield (item, score) where the summed weight in the given lists meets the threshold."""
        cursors = [_Cursor(self, list_id) for list_id in list_ids]
        while True:
            cursors.sort(key=attrgetter("item"))
            pivot = _find_pivot(cursors, threshold)
            if pivot == EXHAUSTED:
                return
            leading = [cursor for cursor in cursors if cursor.item <= pivot]
            block_maxima, block_ends = zip(
                *(cursor.block_of(pivot) for cursor in leading)
            )
            if sum(block_maxima) < threshold:
                target = min(
                    [*block_ends, *(cursor.item for cursor in cursors[len(leading) :])]
                )
            elif leading[0].item < pivot:
                target = pivot
            else:
                score = sum(cursor.weight() for cursor in leading)
                if score >= threshold:
                    yield pivot, score
                target = pivot + 1
            for cursor in leading:
                cursor.skip_to(target)


class _Cursor:
    def __init__(self, index: InvertedIndex, list_id: int):
        self._index = index
        self._start, self._stop = index.list_bounds[list_id : list_id + 2].tolist()
        self._first_block = index.first_blocks.item(list_id)
        self._at = self._start
        self.maximum = index.list_maxima.item(list_id)
        self.item = index.items.item(self._at)

    def weight(self) -> float:
        return self._index.weights.item(self._at)

    def skip_to(self, item: int) -> None:
        self._at = bisect_left(self._index.items, item, self._at, self._stop)
        self.item = (
            self._index.items.item(self._at) if self._at < self._stop else EXHAUSTED
        )

    def block_of(self, item: int) -> tuple[float, int]:
        """Return the max weight and exclusive end item of the block that would contain `item`."""
        pos = bisect_left(self._index.items, item, self._at, self._stop)
        if pos == self._stop:
            return 0.0, EXHAUSTED
        block = (pos - self._start) // BLOCK_POSTINGS
        last_pos = min(self._start + (block + 1) * BLOCK_POSTINGS, self._stop) - 1
        block_max = self._index.block_maxima.item(self._first_block + block)
        return block_max, self._index.items.item(last_pos) + 1


def _find_pivot(cursors: list[_Cursor], threshold: float) -> int:
    """Return the first item whose cumulative score upper bound meets the threshold."""
    upper_bound = 0.0
    for cursor in cursors:
        upper_bound += cursor.maximum
        if upper_bound >= threshold:
            return cursor.item
    return EXHAUSTED
