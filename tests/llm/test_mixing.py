import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest

from tallyhouse.llm.mixing import capped_targets, mix_sources
from tests.llm import plain
from tests.llm.corpus import (
    documents,
    conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, collect_sorted_tuples


def test_redistributes_excess_until_all_targets_are_within_caps():
    sizes = {"a": 10, "b": 45, "c": 500, "d": 70}
    weights = {"a": 3, "b": 2, "c": 1}
    assert capped_targets(sizes, weights, Fraction(240), Fraction(2)) == {
        "a": 20,
        "b": 90,
        "c": 130,
        "d": 0,
    }
    assert capped_targets(sizes, weights, Fraction(9999), Fraction(2)) == {
        "a": 20,
        "b": 90,
        "c": 1000,
        "d": 0,
    }
    with pytest.raises(ValueError):
        capped_targets(sizes, {"a": -1}, Fraction(1), Fraction(2))


def test_every_schedule_prefix_matches_target_proportions(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        (
            n,
            generate_text(rng, rng.randint(1, 90)),
            None,
            "aab"[n % 3] if n % 9 else "c",
        )
        for n in range(300)
    ]
    weights = {"a": 5, "b": 3, "c": 2}
    mixture = mix_sources(documents(spark, rows), weights, block_words=16, max_epochs=4)
    pieces = collect_rows(
        mixture.schedule.join(mixture.entries, "entry").orderBy("slot", "offset")
    )

    source_counts = Counter()
    slot_counts = Counter()
    read_offsets = Counter()
    for piece in pieces:
        assert (
            piece["offset"] == slot_counts[piece["slot"]]
            and piece["start"] == read_offsets[piece["entry"], piece["epoch"]]
        )
        entry_epoch = piece["entry"], piece["epoch"]
        for counter, key in (
            (source_counts, piece["source"]),
            (slot_counts, piece["slot"]),
            (read_offsets, entry_epoch),
        ):
            counter[key] += piece["length"]
        assert all(
            abs(source_counts[source] - source_counts.total() * weight / 10) < 4 * 16
            for source, weight in weights.items()
        )
    assert source_counts == {
        source: round(target) for source, target in mixture.targets.items()
    }
    assert sum(num_words != 16 for num_words in slot_counts.values()) <= len(weights)

    reordered_mixture = mix_sources(
        documents(spark, rows[::-1]).repartition(5),
        weights,
        block_words=16,
        max_epochs=4,
    )
    assert collect_sorted_tuples(
        reordered_mixture.usage(), "doc_id", "taken"
    ) == collect_sorted_tuples(mixture.usage(), "doc_id", "taken")


def test_edge_case_rows(spark):
    long_text = generate_text(random.Random(2), 60_000).replace("a ", "a\n\t")
    rows = [
        (1, None, None, "a"),
        (2, " ", None, "blank"),
        (None, "x y", None, None),
        (3, long_text, None, "a"),
    ]
    rows += [(4, "p q r", None, "b")] * 2
    mixture = mix_sources(
        with_conflicting_columns(documents(spark, rows)),
        lambda sources: [1] * len(sources),
        scale=1.5,
    )
    assert list(mixture.targets.items()) == [
        ("a", 89_996),
        ("b", 12),
        ("blank", 0),
        (None, 4),
    ]

    usage = collect_rows(mixture.usage())
    expected = [(1, 0), (2, 0), (None, 4), (3, 89_996), (4, 6), (4, 6)]
    assert Counter((row["doc_id"], row["taken"]) for row in usage) == Counter(expected)
    mixed_docs = collect_rows(mixture.documents())
    assert Counter(row["doc_id"] for row in mixed_docs) == {None: 2, 3: 2, 4: 4}
    prefix, full_text = sorted(row["text"] for row in mixed_docs if row["doc_id"] == 3)
    assert (
        full_text == long_text
        and full_text.startswith(prefix)
        and len(plain.split_words(prefix)) == 29_996
    )
    assert conflicting_columns_preserved(usage + mixed_docs)


def test_empty_table(spark):
    mixture = mix_sources(documents(spark, []), {})
    assert mixture.usage().isEmpty() and mixture.documents().isEmpty()


def test_pieces_fill_fixed_size_blocks_and_reconstruct_mixed_documents(spark):
    rng = random.Random(7)
    rows = [
        (
            n,
            f" {generate_text(rng, rng.randint(0, 90), 'cc')}\n",
            None,
            ("a", None)[n % 2],
        )
        for n in range(40)
    ]
    rows += [
        (40, None),
        (None, "two\t\r\n words"),
        (41, generate_text(rng, 5000), None, "a"),
    ]
    mixture = mix_sources(
        documents(spark, rows), {"a": 1, None: 1}, scale=1.5, block_words=64
    )
    pieces = collect_rows(mixture.pieces().orderBy("slot", "offset"))

    slot_counts, words_by_doc_epoch = Counter(), {}
    for piece in pieces:
        doc_words = words_by_doc_epoch.setdefault((piece["doc_id"], piece["epoch"]), [])
        assert piece["offset"] == slot_counts[piece["slot"], piece["source"]] and piece[
            "start"
        ] == len(doc_words)
        assert any(piece["text"] in row[1] for row in rows if row[0] == piece["doc_id"])
        doc_words += piece["text"].split()
        slot_counts[piece["slot"], piece["source"]] += piece["length"]
    assert sum(num_words != 64 for num_words in slot_counts.values()) <= 2
    mixed_docs = Counter(
        (row["doc_id"], *row["text"].split())
        for row in collect_rows(mixture.documents())
    )
    assert (
        Counter((doc_id, *words) for (doc_id, _), words in words_by_doc_epoch.items())
        == mixed_docs
    )
    with pytest.raises(ValueError, match="keep_text"):
        replace(mixture, has_text=False).pieces()
