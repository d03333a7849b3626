import random
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.kneser_ney import fit_kneser_ney
from tallyhouse.llm.quality import QualityRules, fit_quality_rules
from tallyhouse.session import overridden
from tallyhouse.sources.scratch import scratch_scope
from tests.llm import plain
from tests.llm.corpus import (
    documents,
    generate_words,
    conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, collect_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_kneser_ney_probability(texts: list[str], ngram: bytes) -> float:
    """Compute the interpolated modified Kneser-Ney probability directly from its definition."""
    padded = [b"\xfe" * (len(ngram) - 1) + text.encode() + b"\xff" for text in texts]
    levels = [
        Counter(
            bytes(gram)
            for text in padded
            for gram in plain.sliding_windows(text, len(ngram))
        )
    ]
    while len(levels) < len(ngram):
        levels.append(Counter(gram[1:] for gram in levels[-1]))
    probability = 1 / 256
    for order, counts in enumerate(reversed(levels), start=1):
        n = Counter(counts.values())
        y = n[1] / (n[1] + 2 * n[2]) if n[1] else 0
        estimated = [
            k - (k + 1) * y * n[k + 1] / n[k] if n[k] else 0 for k in (1, 2, 3)
        ]
        discounts = [0, *(estimated if min(estimated) > 0 else (0.5, 1, 1.5))]
        ngram_count = counts[ngram[-order:]]
        if context_counts := [
            count for gram, count in counts.items() if gram[:-1] == ngram[-order:-1]
        ]:
            backoff_mass = sum(discounts[min(count, 3)] for count in context_counts)
            probability = (
                ngram_count
                - discounts[min(ngram_count, 3)]
                + backoff_mass * probability
            ) / sum(context_counts)
    return probability


def encode_ngrams(ngrams: list[bytes]) -> np.ndarray:
    return np.array([int.from_bytes(ngram, "little") for ngram in ngrams])


def test_kneser_ney_matches_reference_and_sums_to_one_when_pruned(spark):
    rng = random.Random(1)
    weights = [1 / rank**2 for rank in range(1, 18)]
    texts = [
        "".join(rng.choices("abcdefghijklmnop ", weights, k=400)) for _ in range(8)
    ]
    docs = documents(
        spark, [(0, text, "aa") for text in texts] + [(0, "other language", "bb")]
    )
    full = fit_kneser_ney(docs, 3)
    pruned = fit_kneser_ney(docs, 3, max_ngrams=60)
    ngrams = [b"aaa", b"abc", b"\xfe\xfea", b"aa\xff", b"ppa", b"zzz", b"oth"]
    expected = [reference_kneser_ney_probability(texts, ngram) for ngram in ngrams]
    assert full.probabilities("aa", encode_ngrams(ngrams)) == pytest.approx(expected)
    assert len(pruned.shares) <= 60 < len(full.shares)
    for context in (b"aa", b"ab", b"pa", b"zz"):
        continuations = encode_ngrams([context + bytes([byte]) for byte in range(256)])
        assert [
            model.probabilities("aa", continuations).sum() for model in (full, pruned)
        ] == pytest.approx([1, 1])


def test_max_ngrams_does_not_change_perplexity_after_save_and_load(spark, tmp_path):
    rng = random.Random(6)
    rows = [
        (n, generate_text(rng, 60, lang), lang)
        for n, lang in enumerate(["aa"] * 20 + ["bb"] * 3)
    ]
    docs = documents(spark, rows)
    edge_cases = [
        (30, None, "aa"),
        (31, "", "aa"),
        (32, generate_text(rng, 30, "cc"), "bb"),
        (33, rows[0][1], None),
        rows[0],
    ]
    full = fit_quality_rules(docs, fit_kneser_ney(docs))
    with scratch_scope(spark):
        fit_quality_rules(docs, fit_kneser_ney(docs, max_ngrams=100)).save(
            spark, tmp_path
        )
    bounded = QualityRules.load(spark, tmp_path)

    def collect_assessments(rules: QualityRules) -> np.ndarray:
        assessed_df = rules.assess(documents(spark, rows + edge_cases))
        return np.array(
            sorted(
                assessed_df.select(
                    "doc_id", "kept", "perplexity", "max_perplexity"
                ).collect()
            )
        )

    assert len(bounded.model.shares) <= 100 < len(full.model.shares)
    with overridden(spark, LARGE_DATA_CONF):
        assert collect_assessments(bounded) == pytest.approx(
            collect_assessments(full), rel=1e-12
        )


@pytest.fixture(scope="module")
def rules(spark):
    rng = random.Random(2)
    rows = [
        (0, generate_text(rng, rng.randint(30, 400), lang or "cc"), lang)
        for lang in ["aa", "bb", None] * 60
    ]
    return fit_quality_rules(
        with_conflicting_columns(documents(spark, [*rows, (None, None, None)]))
    )


def test_min_and_max_perplexity_apply_per_language(spark, rules):
    rng = random.Random(3)
    clean = [
        (0, generate_text(rng, rng.randint(25, 900), lang), lang)
        for lang in ["aa", "bb"] * 25
    ]
    # Synthetic corrupted texts. The last uses only the most probable letters but has no repeated window.
    corrupted = [
        (1, " | ".join(generate_words(rng, 100)), "aa"),
        (2, " ".join(rng.randbytes(4).hex() for _ in range(100)), "aa"),
        (3, generate_text(rng, 100, "bb"), "aa"),
        (
            4,
            " ".join(
                "".join(rng.choices(["ung", "ver", "ber"], k=3)) for _ in range(200)
            ),
            "bb",
        ),
    ]
    actual = collect_rows(rules.assess(documents(spark, clean + corrupted)))
    assert not any(row["base_failed"] for row in actual)
    assert sorted(row["doc_id"] for row in actual if not row["kept"]) == [1, 2, 3, 4]
    assert [
        row["doc_id"] for row in actual if row["perplexity"] < row["min_perplexity"]
    ] == [4]
    assert rules.filter(documents(spark, clean + corrupted)).count() == len(clean)


@pytest.mark.parametrize(
    "edited, settings", [(False, {}), (True, LARGE_DATA_CONF)], ids=["exact", "near"]
)
def test_large_duplicate_group_does_not_shift_perplexity_band(spark, edited, settings):
    rng = random.Random(5)
    clean = [(0, generate_text(rng, 200), "aa") for _ in range(120)]
    words = generate_words(rng, 40) + generate_words(rng, 60, "cc")

    def make_duplicate() -> tuple:
        position = rng.randrange(len(words))
        return (
            0,
            " ".join(
                words[:position] + generate_words(rng, int(edited)) + words[position:]
            ),
            "aa",
        )

    duplicates = [make_duplicate() for _ in range(60)]
    expected = fit_quality_rules(documents(spark, clean + duplicates[:1])).quartiles[
        "aa"
    ]
    with overridden(spark, settings):
        fitted_rules = fit_quality_rules(documents(spark, clean + duplicates))
    assert fitted_rules.quartiles["aa"] == pytest.approx(expected, abs=0.005 * edited)
    # Synthetic corrupted text.
    corrupted = (1, f"{generate_text(rng, 180)} {rng.randbytes(25).hex()}", "aa")
    assert [
        row["doc_id"]
        for row in collect_rows(
            fitted_rules.filter(documents(spark, [*clean, corrupted] * 2))
        )
    ] == [0] * 240


def test_edge_case_rows(spark, rules):
    rng = random.Random(4)
    nine_words = generate_text(rng, 9)
    distinct_words = [f"w{n}" for n in range(42)]
    texts = [
        None,
        "",
        "é語😀\xa0<b> #1",
        "a\n \n \na\r\na\n\na",
        "la " * 9,
        generate_text(rng, 19),
        generate_text(rng, 20),
    ]
    # 18 repeated words out of 60 is exactly at the threshold; 18 out of 59 exceeds it.
    texts += [
        f"{nine_words} {' '.join(distinct_words[:count])} {nine_words}"
        for count in (42, 41)
    ]
    texts += [generate_text(rng, 100_000, "cc")] * 2
    actual = collect_rows(
        rules.assess(
            with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
        )
    )
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in actual] == list(
        map(plain.quality_counts, texts)
    )
    assert [row["base_failed"] for row in actual] == [True] * 6 + [
        False,
        False,
        True,
        False,
        False,
    ]
    assert (
        actual[-1]["kept"]
        and conflicting_columns_preserved(actual)
        and [row["text"] for row in actual] == texts
    )
    assert (
        rules.filter(
            documents(spark, [(1, generate_text(rng, 50), "never seen")])
        ).count()
        == 1
    )


def test_empty_table(spark):
    assert (
        fit_quality_rules(documents(spark, [])).assess(documents(spark, [])).isEmpty()
    )
