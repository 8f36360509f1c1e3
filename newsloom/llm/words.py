"""Word splitting and 64-bit hashing of words and word n-grams for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsloom.llm.ragged import get_bytes_and_offsets, lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB

# Number of spaces appended to each text, so an 8-byte read from anywhere in a word is in bounds.
PADDING = 8

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Byte offsets of words in ``data`` (the concatenated padded texts) and counts per text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.view(np.uint64) + GOLDEN
    for shift, multiplier in (30, _FIRST), (27, _SECOND):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace all but letters, marks, digits and newlines with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\p{L}\p{M}\p{N} \n]+", " "
    )


def split_words(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace. A null text has no words."""
    padded = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), " " * PADDING, ""
    )
    data, offsets = get_bytes_and_offsets(padded)
    is_whitespace = (data == 32) | ((data >= 9) & (data <= 13))
    starts, ends = (
        np.flatnonzero(np.diff(is_whitespace, prepend=True)).reshape(-1, 2).T.copy()
    )
    return WordSpans(data, starts, ends, np.diff(np.searchsorted(starts, offsets)))


def word_hashes(words: WordSpans) -> np.ndarray:
    """Return one hash per word, computed over all of its bytes."""
    data, starts, ends, _ = words
    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))

    def hash_block(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix64(
            uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(end - start, 8)]
        ) + (end - start).view(np.uint64)

    hashes = hash_block(starts, ends)
    long_words = np.flatnonzero(ends - starts > 8)
    tail_block_counts = (ends[long_words] - starts[long_words] - 1) // 8
    tail_hashes = hash_block(
        np.repeat(starts[long_words], tail_block_counts)
        + 8 * concat_ranges(1, tail_block_counts),
        np.repeat(ends[long_words], tail_block_counts),
    )
    hashes[long_words] += np.add.reduceat(
        mix64(tail_hashes), lengths_to_offsets(tail_block_counts)[:-1]
    )
    return hashes


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each window of ``width`` consecutive hashes into one, indexed by start position."""
    return sliding_reduce(
        hashes, width, lambda left, right: mix64(left * GOLDEN + right)
    )


def sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce every sliding window of ``width`` values by doubling. Combined halves may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word n-gram hashes of all texts in order, and the n-gram count per text.

    A text shorter than ``width`` words yields one shingle of all its words, or none if it has none.
    """
    words = split_words(texts)
    offsets = lengths_to_offsets(words.counts + width - 1)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = word_hashes(words)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return ngram_hashes(padded, width)[concat_ranges(offsets[:-1], counts)], counts
