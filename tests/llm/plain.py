"""Naive pure-Python reference implementations of the corpus operators."""

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations


def split_words(text: str | None, fold_case: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if fold_case else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def sliding_windows(words: list[str], width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def find_similar_groups(docs: list[tuple], width: int, similarity: str) -> list[tuple]:
    """Return ``(doc_id, n_shingles, component_id)`` from the pairwise Jaccard similarity of all ``(doc_id, text)``."""
    shingles = {}
    for doc_id, text in docs:
        words = split_words(text, fold_case=True)
        shingles[doc_id] = (
            set(sliding_windows(words, min(width, len(words)))) if words else set()
        )
    components, threshold = {doc_id: doc_id for doc_id in shingles}, Fraction(
        similarity
    )
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and overlap >= threshold * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            min_label, max_label = sorted((components[left], components[right]))
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), components[doc_id]) for doc_id in shingles
    )


def words_after_dedup(docs: list[tuple], width: int) -> dict[int, list[str]]:
    """Return the words of each ``(doc_id, text)`` that are not covered by a previously seen window."""
    seen, words_by_doc = set(), {}
    for doc_id, text in sorted(docs):
        words, duplicate_positions = split_words(text), set()
        for start, window in enumerate(sliding_windows(words, width)):
            if window in seen:
                duplicate_positions.update(range(start, start + width))
            seen.add(window)
        words_by_doc[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
    return words_by_doc


def quality_counts(text: str | None) -> tuple:
    """Count words, their code points, symbols, duplicate lines and words in repeated 8-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = sliding_windows(words, 8)
    counts = Counter(windows)
    repeated_positions = {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(8)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def compute_add_one_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    """Return each text's token count, known token count and log10 probability under an add-one smoothed unigram model."""
    counts = Counter(
        token
        for text in train_texts
        for token in [*split_words(text, fold_case=True), None]
    )
    total = counts.total() + len(counts) + 1
    scores = []
    for text in texts:
        frequencies = [
            counts[token] for token in [*split_words(text, fold_case=True), None]
        ]
        scores.append(
            (
                len(frequencies),
                sum(map(bool, frequencies)),
                sum(math.log10((count + 1) / total) for count in frequencies),
            )
        )
    return scores


def top_k(queries: list[tuple], candidates: list[tuple], k: int) -> list[tuple]:
    """Return the top ``k`` ``(query_id, rank, vec_id, score)`` per query by brute-force dot product of ``(vec_id, vector)`` rows."""
    results = []
    for query_id, query in queries:
        other_candidates = (
            (vec_id, vector) for vec_id, vector in candidates if vec_id != query_id
        )
        neg_scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in other_candidates
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], 1)
        ]
    return sorted(results)
