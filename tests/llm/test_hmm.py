import math
import random

import pytest

from tallyhouse.llm.hmm import train_hmm
from tests.llm import plain
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows


def test_counts_are_exact_and_hmm_outperforms_unigram_baseline(spark, as_if_large):
    rng = random.Random(1)
    texts = [
        generate_text(rng, rng.randint(100, 400), lang) for lang in list(SYLLABLES) * 50
    ]
    train_texts, held_out = texts[:120], texts[120:]
    shuffled_text = " ".join(rng.sample(" ".join(held_out).split(), 300))
    test_texts = [*held_out, shuffled_text, "TA Ta unseen Ü ü"]
    train_df, test_df = (
        documents(spark, list(enumerate(split))) for split in (train_texts, test_texts)
    )

    model = train_hmm(train_df, iterations=3, own_symbols=50, max_frequent=200)
    scores = collect_rows(model.score(test_df).orderBy("doc_id"))
    assert model.train_tokens == sum(len(text.split()) + 1 for text in train_texts)
    for row, expected in zip(
        scores, plain.compute_add_one_scores(train_texts, test_texts), strict=True
    ):
        assert (row["n_tokens"], row["n_known"], row["base_score"]) == pytest.approx(
            expected
        )
    *gains, shuffled_gain, _ = [
        (row["score"] - row["base_score"]) / row["n_tokens"] for row in scores
    ]
    assert min(gains) > 0.2 and shuffled_gain < 0

    in_memory_scores_df = (
        train_hmm(train_df, iterations=3, own_symbols=50)
        .score(test_df)
        .orderBy("doc_id")
    )
    assert [row["score"] for row in collect_rows(in_memory_scores_df)] == pytest.approx(
        [row["score"] for row in scores]
    )


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a b"),
        (3, "a b"),
        (3, "a b"),
        (4, generate_text(random.Random(2), 40_000)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    scores = collect_rows(
        train_hmm(docs_df, iterations=1).score(docs_df).orderBy("doc_id")
    )
    assert [(row["n_tokens"], row["n_known"]) for row in scores] == [
        (n, n) for n in (3, 1, 1, 3, 3, 40_001)
    ]
    assert all(
        -math.inf < row["score"] < 0 for row in scores
    ) and conflicting_columns_preserved(scores)
    assert scores[0]["score"] == pytest.approx(scores[3]["score"])


def test_empty_tables(spark):
    model = train_hmm(documents(spark, []), iterations=1)
    [row] = collect_rows(model.score(documents(spark, [(1, "a b")])))
    assert (model.train_tokens, row["n_known"], row["base_score"]) == (0, 0, 0) and row[
        "score"
    ] < 0
    assert model.score(documents(spark, [])).isEmpty()
