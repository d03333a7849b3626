import random

from tallyhouse.llm.language import fit_language_filters
from tests.llm.corpus import (
    documents,
    conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows


def test_identifies_more_than_eight_languages(spark):
    rng = random.Random(1)
    syllables_by_lang = {
        f"l{n}": ["".join(rng.sample("abcdefghijkl", 2)) for _ in range(8)]
        for n in range(11)
    }
    rows = [
        (0, " ".join("".join(rng.choices(syllables, k=3)) for _ in range(40)), lang)
        for lang, syllables in list(syllables_by_lang.items()) * 12
    ]
    predictions = collect_rows(
        fit_language_filters(documents(spark, rows[:99])).identify(
            documents(spark, rows[99:])
        )
    )
    assert all(
        row["lang_pred"] == row["lang"] and 0.8 < row["score"] <= 1
        for row in predictions
    )


def test_prediction_corrects_for_false_positives_of_saturated_filter(spark):
    rng = random.Random(2)
    # Synthetic random letters give one language far more n-grams than its filter's capacity.
    noise = "".join(rng.choices("bcdfghjpqvwxyz", k=1200))
    filters = fit_language_filters(
        documents(spark, [(0, noise, "noise"), (0, generate_text(rng, 40), "aa")]),
        slots=2048,
    )
    assert filters.false_positive_rates()[filters.languages.index("noise")] > 0.5
    [row] = collect_rows(
        filters.identify(
            documents(
                spark, [(0, generate_text(rng, 900) + generate_text(rng, 300, "cc"))]
            )
        )
    )
    assert row["lang_pred"] == "aa" and row["score"] < 0.4


def test_edge_case_rows(spark):
    rng = random.Random(3)
    train_rows = [
        (1, generate_text(rng, 900), "aa"),
        (1, generate_text(rng, 200, "cc"), "cc"),
        (2, None, "dd"),
        (None, "x", None),
    ]
    filters = fit_language_filters(
        with_conflicting_columns(documents(spark, train_rows))
    )
    assert filters.languages == ["aa", "cc"]
    mixed_language_text = generate_text(rng, 20_000) + generate_text(rng, 60_000, "cc")
    texts = [None, "", "12 + 3 😀", "語", "語", mixed_language_text]
    predictions = collect_rows(
        filters.identify(
            with_conflicting_columns(
                documents(spark, [(None, text, "cc") for text in texts])
            )
        )
    )
    assert [(row["lang_pred"], row["score"]) for row in predictions[:-1]] == [
        ("und", 0)
    ] * 3 + [("aa", 0)] * 2
    assert predictions[-1]["lang_pred"] == "cc" and conflicting_columns_preserved(
        predictions
    )


def test_empty_tables(spark):
    filters = fit_language_filters(documents(spark, []))
    assert filters.identify(documents(spark, [(1, "text")])).first().lang_pred == "und"
    assert filters.identify(documents(spark, [])).isEmpty()
