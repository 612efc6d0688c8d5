"""Vectorized tokenization of Arrow text batches, without creating a Python object per word."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in slices of this many bytes to bound the size of intermediate arrays.
SLICE_BYTES = 2**21

# One- and two-byte UTF-8 prefixes of the blocks that contain punctuation, symbols and emoji.
SYMBOL_LEADS = (0xC2, 0xE2)
SYMBOL_LEAD_PAIRS = (0xE380, 0xF09F)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class Words(NamedTuple):
    """The words of several texts as byte ranges. Text i has words `bounds[i]` to `bounds[i+1]`."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return offsets_to_group_ids(self.bounds)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_separators = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in eight-byte chunks."""
        chunk_counts = (self.ends - self.starts + 7) >> 3
        offsets_in_word = 8 * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        chunk_starts = np.repeat(self.starts, chunk_counts) + offsets_in_word
        chunk_lengths = np.minimum(np.repeat(self.ends, chunk_counts) - chunk_starts, 8)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        values = np.ndarray(len(self.data), "<u8", padded, strides=(1,))[chunk_starts]
        values <<= (64 - 8 * chunk_lengths).view(np.uint64)
        chunk_hashes = _mix(
            _mix(values) + (offsets_in_word + chunk_lengths).view(np.uint64)
        )
        return np.add.reduceat(chunk_hashes, counts_to_offsets(chunk_counts)[:-1])

    def ngram_hashes(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word n-gram hashes, in order, and each text's offsets into them.

        A text with fewer than n words gets a single hash, and a text with no words gets none.
        """
        word_counts = np.diff(self.bounds)
        offsets = counts_to_offsets(word_counts + n - 1)
        padded = np.zeros(offsets[-1] + n, np.uint64)
        padded[concat_ranges(offsets[:-1], word_counts)] = self.hashes()
        rolling_hashes = padded[:-n].copy()
        for step in range(1, n):
            rolling_hashes *= np.uint64(GOLDEN_GAMMA)
            rolling_hashes += padded[step : step - n]
        ngram_counts = np.maximum(word_counts - n + 1, np.minimum(word_counts, 1))
        return _mix(rolling_hashes[concat_ranges(offsets[:-1], ngram_counts)]).view(
            np.int64
        ), counts_to_offsets(ngram_counts)


def spaced_words(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace, lowercasing only ASCII letters."""
    data, offsets = _with_trailing_spaces(pc.ascii_lower(texts))
    return _words_from_mask(data, offsets, (data != 32) & ((data < 9) | (data > 13)))


def letter_words(texts: pa.Array) -> Words:
    """Tokenize into lowercased runs of letters and digits in any script."""
    data, offsets = _with_trailing_spaces(pc.utf8_lower(texts))
    word_mask = (
        (data >= 128) | ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57))
    )
    lead_idx = np.flatnonzero(data >= 0xC2)
    lead_pairs = data[lead_idx].astype(np.int32) << 8 | data[lead_idx + 1]
    symbol_idx = lead_idx[
        np.isin(data[lead_idx], SYMBOL_LEADS) | np.isin(lead_pairs, SYMBOL_LEAD_PAIRS)
    ]
    word_mask[
        concat_ranges(
            symbol_idx, 2 + (data[symbol_idx] >= 0xE0) + (data[symbol_idx] >= 0xF0)
        )
    ] = False
    return _words_from_mask(data, offsets, word_mask)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the byte offsets that delimit them."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_bytes(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of about `SLICE_BYTES`. An oversized text gets its own slice."""
    offsets, start = utf8_bytes(texts)[1], 0
    while start < len(texts):
        stop_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        )
        stop = max(stop_within_limit, start + 1)
        yield slice(start, stop)
        start = stop


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each has about `SLICE_BYTES` in its `text` column."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            yield batch[row_slice]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Expand group offsets into one group index per element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (left, right) index pairs and their counts."""
    pairs, counts = np.unique(left.astype(np.int64) << 32 | right, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _with_trailing_spaces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return utf8_bytes(pc.binary_join_element_wise(texts.cast(pa.string()), "", " "))


def _words_from_mask(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> Words:
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def _mix(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))
