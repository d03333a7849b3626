import random

import pytest

from tallyhouse.llm.substrings import remove_repeats, without_repeats
from tests.llm import plain
from tests.llm.corpus import (
    documents,
    conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows


def generate_overlapping_texts(rng: random.Random) -> list[tuple]:
    """Generate small-vocabulary texts from overlapping spans of earlier texts, periodic runs and noise."""
    texts = [rng.choices("abc", k=200)]
    for _ in range(80):
        words = []
        for _ in range(rng.randint(0, 5)):
            source = rng.choice(texts)
            start = rng.randint(0, len(source))
            periodic = rng.choices("ab", k=rng.randint(1, 3)) * rng.randint(1, 25)
            span = source[start : start + rng.randint(15, 45)]
            noise = rng.choices("abcdefg", k=12)
            words += rng.choice([span, noise, periodic])
        texts.append(words)
    return list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    "min_words, max_together", [(20, 512), (20, 3), (7, 40), (1, 512)]
)
def test_matches_brute_force_regardless_of_anchor_splitting(
    spark, as_if_large, min_words, max_together
):
    rows = generate_overlapping_texts(random.Random(min_words + max_together))
    actual = collect_rows(
        remove_repeats(documents(spark, rows), min_words, max_together)
    )
    assert {
        row["doc_id"]: plain.split_words(row["text"]) for row in actual
    } == plain.words_after_dedup(rows, min_words)
    for row in actual:
        boundaries = [
            boundary for repeat in row["repeats"] for boundary in repeat.values()
        ]
        assert boundaries == sorted(set(boundaries))
        assert row["n_words"] - row["n_removed"] == len(plain.split_words(row["text"]))


@pytest.mark.parametrize("max_together", [512, 1])
def test_edge_case_rows(spark, max_together):
    rng = random.Random(1)
    passage, short, duplicate_text, long_text = (
        generate_text(rng, count) for count in (20, 19, 30, 80_000)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, f"{passage} x {short}"),
        (4, f" Ä\n\n{passage}\ty  {short}\n"),
        (None, passage),
    ]
    rows += [
        (5, passage.upper()),
        (6, duplicate_text),
        (6, duplicate_text),
        (7, f"{long_text} {passage}"),
        (8, "z " * 50_000),
    ]
    docs = with_conflicting_columns(documents(spark, rows))

    actual = collect_rows(remove_repeats(docs, max_together=max_together))
    expected_changes = {4: f" Ä\n\ny  {short}\n", None: "", 7: f"{long_text} ", 8: "z "}
    assert len(actual) == len(rows) and conflicting_columns_preserved(actual)
    assert all(
        row["text"] == (dict(rows) | expected_changes)[row["doc_id"]] for row in actual
    )
    assert sorted(row["doc_id"] for row in collect_rows(without_repeats(docs))) == [
        1,
        2,
        3,
        4,
        5,
        6,
        6,
        7,
        8,
    ]


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
