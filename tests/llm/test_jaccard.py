import random
from collections import Counter

import pytest

from tallyhouse.llm import jaccard
from tests.llm import plain
from tests.llm.corpus import (
    documents,
    generate_words,
    conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, collect_sorted_tuples


def generate_near_duplicates(rng: random.Random) -> list[tuple]:
    """Generate texts by making small edits to earlier ones, so that many similarities fall near any threshold."""
    boilerplate, texts = generate_words(rng, 30), []
    for cluster_id in range(12):
        members = [
            generate_words(rng, rng.randint(5, 90)) + boilerplate * (cluster_id % 2)
        ]
        for _ in range(rng.choice([1, 4, 60])):
            words = list(rng.choice(members))
            for _ in range(rng.randint(0, 2)):
                position = rng.randrange(len(words) + 1)
                words[position : position + rng.randint(0, 2)] = generate_words(
                    rng, rng.randint(0, 2)
                )
            members.append(words)
        texts += map(" ".join, members)
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "width, similarity, block_shingles", [(3, "0.9", 300), (5, "0.8", 100)]
)
def test_groups_match_brute_force_with_small_blocks(
    spark, as_if_large, width, similarity, block_shingles
):
    rows = generate_near_duplicates(random.Random(width))
    groups_df = jaccard.similar_groups(
        documents(spark, rows), width, float(similarity), block_shingles
    )
    assert collect_sorted_tuples(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == plain.find_similar_groups(rows, width, similarity)


@pytest.fixture
def visits(monkeypatch) -> list[int]:
    """Record how many times each search sends a node to another block."""
    counts, plan_visits = [], jaccard._visits

    def spy_on_visits(*dfs):
        visits_df = plan_visits(*dfs)
        counts.append(visits_df.count())
        return visits_df

    monkeypatch.setattr(jaccard, "_visits", spy_on_visits)
    return counts


def test_avoids_pairwise_search_for_near_duplicates_and_boilerplate(spark, visits):
    rng = random.Random(3)
    original = generate_text(rng, 150)
    boilerplate = generate_text(rng, 100)
    rows = [
        (n, f"{original} v{n}" if n % 2 else f"{boilerplate} {generate_text(rng, 40)}")
        for n in range(1, 1201)
    ]
    actual = collect_rows(
        jaccard.similar_groups(documents(spark, rows), block_shingles=6000)
    )
    assert all(
        row["component_id"] == (1 if row["doc_id"] % 2 else row["doc_id"])
        for row in actual
    )
    assert visits == [0]


def test_variants_matching_only_original_or_nothing_rarely_cross_blocks(spark, visits):
    rng, rows = random.Random(5), []
    original = generate_words(rng, 150)
    for n in range(600):
        edit_positions = rng.sample(
            range(5, 145, 5), 0 if n == 0 else 5 if n % 2 else 3
        )
        rows.append(
            (
                n,
                " ".join(
                    f"e{n}" if position in edit_positions else word
                    for position, word in enumerate(original)
                ),
            )
        )
    actual = collect_rows(
        jaccard.similar_groups(documents(spark, rows), block_shingles=6000)
    )
    assert all(
        row["component_id"] == (row["doc_id"] if row["doc_id"] % 2 else 0)
        for row in actual
    )
    assert visits[0] < len(rows) / 10


def test_edge_case_rows(spark):
    long_text = generate_text(random.Random(4), 50_000)
    numbered_words = [f"w{n}" for n in range(12)]
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two Words"),
        (5, "two\twords"),
        (6, "É a"),
        (7, "é a"),
    ]
    rows += [
        (None, "two words"),
        (None, "alone"),
        (8, long_text),
        (9, long_text + " more"),
        (9, long_text + " more"),
    ]
    # Sharing 9 of 10 shingles meets the threshold exactly; 8 of 9 is below it.
    rows += [
        (10, " ".join(numbered_words)),
        (11, " ".join(numbered_words[:11])),
        (12, " ".join(numbered_words[:10])),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))

    actual = collect_rows(jaccard.similar_groups(docs_df, 3, 0.9))
    components = [1, 2, 3, 4, 4, 6, 7, 4, None, 8, 8, 8, 10, 10, 12]
    expected = zip((doc_id for doc_id, _ in rows), components, strict=True)
    assert Counter((row["doc_id"], row["component_id"]) for row in actual) == Counter(
        expected
    )
    assert {row["doc_id"]: row["n_shingles"] for row in actual}.items() >= {
        1: 0,
        3: 0,
        4: 1,
        10: 10,
    }.items()

    deduplicated = collect_rows(
        jaccard.without_near_duplicates(docs_df.union(docs_df), 3, 0.9)
    )
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(
        [1, 2, 3, 4, 6, 7, None, 8, 10, 12]
    )
    assert conflicting_columns_preserved(deduplicated)


def test_empty_table(spark):
    assert jaccard.similar_groups(documents(spark, [])).isEmpty()
