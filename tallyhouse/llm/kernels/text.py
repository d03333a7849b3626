"""Vectorised word tokenisation and byte n-grams for a batch of texts, without a Python object per word.

A word is a run of anything but spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    chained,
    from_binary,
    row_indices,
    concat_ranges,
    row_sums,
    mix64,
    sliding_reduce,
)

# Sentinels for the start and end of a text. Neither byte occurs in UTF-8.
TEXT_START, TEXT_END = b"\xfe", b"\xff"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Texts:
    """The concatenated UTF-8 bytes of a batch of texts. Nulls are treated as empty; ``fold_case`` lower-cases A-Z."""

    def __init__(self, column: pa.Array, fold_case: bool = False):
        data, self.bounds = from_binary(column)
        padded = np.concatenate((data, np.zeros(8, np.uint8)))
        if fold_case:
            padded += (padded - np.uint8(ord("A")) < 26) * np.uint8(32)
        self.bytes = padded[:-8]
        # The eight bytes that start at each position, read as a little-endian uint64.
        self.octets = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range. Ranges may be of any length."""
        lengths = ends - starts
        hashes = (
            mix64(self._leading(starts, lengths))
            + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        long_ranges = np.flatnonzero(lengths > 8)
        tail_chunk_counts = (lengths[long_ranges] - 1) // 8
        offsets = 8 * concat_ranges(1, tail_chunk_counts)
        range_indices = np.repeat(long_ranges, tail_chunk_counts)
        tail_chunks = self._leading(
            starts[range_indices] + offsets, lengths[range_indices] - offsets
        )
        hashes[long_ranges] += row_sums(
            mix64(tail_chunks + mix64(offsets)), lengths_to_bounds(tail_chunk_counts)
        )
        return hashes

    def _leading(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self.octets[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


class Words:
    """A tokenised batch: byte offsets ``starts`` and ``ends`` per word, and ``counts`` and ``bounds`` per text."""

    def __init__(self, column: pa.Array, fold_case: bool = False):
        self.texts = texts = Texts(column, fold_case)
        self.inside = (texts.bytes != ord(" ")) & (
            texts.bytes - np.uint8(ord("\t")) > 4
        )
        continues_word = np.zeros(len(texts.bytes) + 1, bool)
        continues_word[1:-1] = self.inside[1:] & self.inside[:-1]
        continues_word[texts.bounds] = False
        self.starts = np.flatnonzero(self.inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.inside & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.texts.hashes(self.starts, self.ends)

    @cached_property
    def text_of(self) -> np.ndarray:
        return row_indices(self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each window of ``width`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash each sliding window of ``width`` words. Only the hashes at :meth:`window_starts` are valid."""
        return sliding_reduce(self.hashes, width, chained)

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the words that fall in at least one of the given word ranges."""
        size = len(self.starts) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
            )[:-1]
            > 0
        )


def byte_ngrams(column: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``order``-byte n-grams ending at each text byte and end sentinel, plus the bounds per text.

    Each n-gram is packed into a little-endian integer. Texts are left-padded with start sentinels.
    """
    markers = (
        pa.scalar(marker, pa.large_binary())
        for marker in (TEXT_START * (order - 1), TEXT_END, b"")
    )
    texts = Texts(
        pc.binary_join_element_wise(
            next(markers), column.cast(pa.large_binary()).fill_null(b""), *markers
        )
    )
    is_complete = np.ones(len(texts.bytes), bool)
    is_complete[texts.bounds[1:, None] - np.arange(1, order)] = False
    ngrams = (texts.octets[:-1] & _LOW_BYTE_MASKS[order])[is_complete]
    return ngrams.view(np.int64), lengths_to_bounds(np.diff(texts.bounds) - (order - 1))
