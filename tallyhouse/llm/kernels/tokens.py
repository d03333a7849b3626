"""Batch tokenization with a cache, so that each distinct word is tokenized only once."""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tallyhouse.llm.kernels.arrays import (
    lengths_to_bounds,
    distinct,
    find,
    is_first_occurrence,
    concat_ranges,
    to_binary,
)
from tallyhouse.llm.kernels.text import Texts

# The cache is cleared when either limit is exceeded, which keeps it under about 100 MB.
MAX_CACHED_CHUNKS = 2_000_000
MAX_CACHED_IDS = 12_000_000

_CHUNKS_PER_CALL = 256


def token_id_dtype(tokenizer: Tokenizer) -> np.dtype:
    """Return little-endian uint16 if it fits every token id, and uint32 otherwise."""
    return np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")


class CachingEncoder:
    """Cached encoder that produces the same ids as ``tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer pre-tokenizes text with a regex and never merges across those splits. Texts are
    therefore chunked at positions where the regex is guaranteed to split, and the ids of each chunk are cached.
    With any other kind of tokenizer, each text is a single chunk.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        pre_tokenizer = tokenizer.pre_tokenizer
        uses_regex = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        self._may_cut = (
            uses_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
        )
        self._forget()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the bounds of each text. A null text produces no ids."""
        if len(self._hashes) > MAX_CACHED_CHUNKS or len(self._ids) > MAX_CACHED_IDS:
            self._forget()
        texts = Texts(column)
        splits = self._cuts(column, texts)
        hashes, inverse = distinct(texts.hashes(splits[:-1], splits[1:]))
        sort_order = np.argsort(hashes)
        cache_misses = sort_order[find(self._hashes, hashes[sort_order]) < 0]
        new_chunks = to_binary(texts.bytes, splits).take(
            np.flatnonzero(is_first_occurrence(inverse))[cache_misses]
        )
        self._learn(
            hashes[cache_misses], new_chunks.cast(pa.large_string()).to_pylist()
        )

        cache_idx = np.empty(len(hashes), np.int64)
        cache_idx[sort_order] = np.searchsorted(self._hashes, hashes[sort_order])
        starts = self._starts[cache_idx][inverse]
        lengths = self._lengths[cache_idx][inverse]
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_bounds(lengths)[np.searchsorted(splits, texts.bounds)],
        )

    def _forget(self) -> None:
        self._hashes = np.empty(0, np.uint64)
        self._starts, self._lengths = np.empty(0, np.int32), np.empty(0, np.int32)
        self._ids = np.empty(0, token_id_dtype(self._tokenizer))

    def _cuts(self, column: pa.Array, texts: Texts) -> np.ndarray:
        """Return chunk boundaries: before the last whitespace preceding a word, and between a letter and punctuation."""
        data = texts.bytes
        is_boundary = np.zeros(len(texts.bytes) + 1, bool)
        if self._may_cut:
            is_space = (data == ord(" ")) | _between(data, "\t", "\r")
            # In UTF-8, non-ASCII whitespace has a lead byte of C2 or E1 to E3.
            is_non_space = np.append(
                (data > ord(" ")) & (data != 0xC2) & ~_between(data, "\xe1", "\xe3"),
                False,
            )
            is_non_space[texts.bounds] = False
            is_letter = _between(data | 32, "a", "z")
            is_punct = _between(data, "!", "/") | _between(data, ":", "@")
            is_boundary[:-1] = is_space & is_non_space[1:]
            is_boundary[1:-1] |= is_letter[:-1] & is_punct[1:]
            # Added tokens are extracted before the regex is applied, so texts that contain one are not split.
            for token in self._added_tokens:
                for text_idx in pc.indices_nonzero(
                    pc.match_substring(column, token)
                ).to_pylist():
                    is_boundary[texts.bounds[text_idx] : texts.bounds[text_idx + 1]] = (
                        False
                    )
        is_boundary[texts.bounds] = True
        return np.flatnonzero(is_boundary)

    def _learn(self, sorted_hashes: np.ndarray, chunks: list[str]) -> None:
        ids, lengths = [], np.empty(len(chunks), np.int32)
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = chunks[start : start + _CHUNKS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoding.ids)
            lengths[start : start + len(batch)] = np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            )
        insert_idx = np.searchsorted(self._hashes, sorted_hashes)
        self._hashes = np.insert(self._hashes, insert_idx, sorted_hashes)
        self._starts = np.insert(
            self._starts, insert_idx, len(self._ids) + lengths_to_bounds(lengths)[:-1]
        )
        self._lengths = np.insert(self._lengths, insert_idx, lengths)
        self._ids = np.concatenate(
            (self._ids, np.fromiter(chain.from_iterable(ids), self._ids.dtype))
        )


def _between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)
