"""Test that the executor-side batch kernels match pure-Python reference implementations on arbitrary input."""

import itertools
import os
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.kernels.arrays import lengths_to_bounds
from tallyhouse.llm.kernels.divide_skip import find_spanning_links, merge_skip
from tallyhouse.llm.kernels.markov import HiddenMarkov
from tallyhouse.llm.kernels.text import Words, byte_ngrams
from tallyhouse.llm.kernels.tokens import CachingEncoder
from tests.llm import plain

hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)

TEXT_FRAGMENTS = [
    *"ab Z.,'s1\n\t\x0b\x00\x1c\x85\xa0é 　語😀",
    "  ",
    "n't",
    "<|endoftext|>",
    "longerthaneight",
]
texts = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=5,
)


def split_by_offsets(values: np.ndarray, offsets: np.ndarray) -> list[list]:
    return [values[start:end].tolist() for start, end in itertools.pairwise(offsets)]


@hypothesis_settings
@given(texts, st.booleans())
def test_word_hashes_are_equal_iff_words_are_equal(batch, fold_case):
    words = Words(pa.array(["cut off", *batch], pa.string())[1:], fold_case)
    expected = [plain.split_words(text, fold_case) for text in batch]
    assert words.counts.tolist() == list(map(len, expected))
    flat_words = sum(expected, [])
    assert (
        len(set(zip(flat_words, words.hashes)))
        == len(set(flat_words))
        == len(set(words.hashes))
    )


@hypothesis_settings
@given(texts, st.integers(1, 7))
def test_byte_ngrams_end_at_every_byte_and_at_end_marker(batch, order):
    padded = [b"\xfe" * (order - 1) + (text or "").encode() + b"\xff" for text in batch]
    expected = [
        [
            int.from_bytes(bytes(ngram), "little")
            for ngram in plain.sliding_windows(text, order)
        ]
        for text in padded
    ]
    assert (
        split_by_offsets(*byte_ngrams(pa.array(batch, pa.string()), order)) == expected
    )


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(file, monkeypatch):
    monkeypatch.setattr("tallyhouse.llm.kernels.tokens.MAX_CACHED_CHUNKS", 100)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    encoder = CachingEncoder(tokenizer)

    @hypothesis_settings
    @given(texts)
    def assert_token_ids_match(batch):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in batch
        ]
        assert (
            split_by_offsets(*encoder.encode(pa.array(batch, pa.string()))) == expected
        )

    assert_token_ids_match()


@hypothesis_settings
@given(
    st.lists(st.sets(st.integers(0, 15)), max_size=8),
    st.integers(1, 5),
    st.sets(st.integers(0, 15)),
)
def test_merge_skip_finds_members_meeting_occurrence_threshold(
    posting_lists, threshold, excluded
):
    members = [
        member for posting_list in posting_lists for member in sorted(posting_list)
    ]
    candidate_mask = bytes(member not in excluded for member in range(16))
    spans = list(
        itertools.pairwise(lengths_to_bounds(list(map(len, posting_lists))).tolist())
    )
    expected = [
        (m, members.count(m))
        for m in range(16)
        if candidate_mask[m] and members.count(m) >= threshold
    ]
    assert (
        list(
            merge_skip(
                members, spans, threshold, lambda start: candidate_mask.find(1, start)
            )
        )
        == expected
    )


@hypothesis_settings
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=12),
    st.sampled_from(["0.3", "0.6", "1"]),
)
def test_divide_skip_links_are_valid_and_connect_all_similar_sets(sets, similarity):
    def is_similar(left, right):
        return len(sets[left] & sets[right]) >= Fraction(similarity) * len(
            sets[left] | sets[right]
        )

    elements = np.array([x for members in sets for x in members])
    offsets = lengths_to_bounds(list(map(len, sets)))
    components = np.arange(len(sets))
    for left, right in list(
        find_spanning_links(
            elements,
            offsets,
            components,
            range(len(sets)),
            len(sets),
            Fraction(similarity),
        )
    ):
        assert is_similar(left, right) and components[left] != components[right]
        components[components == components[left]] = components[right]
    assert all(
        components[a] == components[b]
        for a, b in itertools.combinations(range(len(sets)), 2)
        if is_similar(a, b)
    )


def test_forward_backward_matches_path_enumeration():
    rng = np.random.default_rng(1)
    model = HiddenMarkov(
        *(
            rng.dirichlet(np.ones(size), num_rows)
            for size, num_rows in ((3, None), (3, 3), (4, 3))
        )
    )
    sequences = [[2], [0, 3, 3, 1, 2], [1, 0, 1]]
    likelihoods, counts = [], np.zeros((3, 1 + 3 + 4))
    for sequence in sequences:
        paths = np.array(list(itertools.product(range(3), repeat=len(sequence))))
        transition_probs = model.transitions[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        joint_probs = (
            model.initial[paths[:, 0]]
            * transition_probs
            * model.emissions[paths, sequence].prod(axis=1)
        )
        likelihoods.append(joint_probs.sum())
        for path, posterior in zip(paths, joint_probs / joint_probs.sum()):
            counts[path[0], 0] += posterior
            np.add.at(counts, (path[:-1], 1 + path[1:]), posterior)
            np.add.at(counts, (path, 4 + np.array(sequence)), posterior)
    lengths = np.array(list(map(len, sequences)))
    packed = np.concatenate(sequences), lengths_to_bounds(lengths)[:-1], lengths
    assert model.log10_likelihoods(*packed) == pytest.approx(np.log10(likelihoods))
    assert model.expected_counts(*packed) == pytest.approx(counts)
