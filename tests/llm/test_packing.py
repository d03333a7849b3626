import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.packing import (
    DEFAULT_TOKENIZER,
    DeficitRoundRobin,
    assemble_sequences,
    pack_documents,
)
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import collect_rows


def decode_token_ids(raw: bytes) -> list[int]:
    return np.frombuffer(raw, "<u4").tolist()


def assert_round_trip(
    pieces: list[dict], rows: list[tuple], window: int, end_id: int = 0
) -> None:
    """Assert that the pieces fill the windows contiguously and reconstruct each row's tokens exactly."""
    reconstructed, position = defaultdict(list), 0
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        doc_tokens = reconstructed[piece["doc_id"], piece["copy"]]
        assert (piece["sequence_id"], piece["offset"]) == divmod(
            position, window
        ) and piece["start"] == len(doc_tokens)
        assert (
            0
            < piece["length"]
            == len(decode_token_ids(piece["ids"]))
            <= window - piece["offset"]
        )
        doc_tokens += decode_token_ids(piece["ids"])
        position += piece["length"]
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    expected = [
        (row[0], *tokenizer.encode(row[1] or "", add_special_tokens=False).ids, end_id)
        for row in rows
    ]
    assert Counter(
        (doc_id, *ids) for (doc_id, _), ids in reconstructed.items()
    ) == Counter(expected)


def test_positions_match_sequential_deficit_round_robin():
    totals = [500, 37, 3, 260]
    quanta = [9.75, 0.625, 0.0078125, 5.625]
    remaining = list(totals)
    deficits = [0.0] * 4
    expected_order = []
    while any(remaining):
        for queue, quantum in enumerate(quanta):
            num_tokens = min(int(deficits[queue] + quantum), remaining[queue])
            expected_order += [
                (queue, totals[queue] - remaining[queue] + n) for n in range(num_tokens)
            ]
            deficits[queue], remaining[queue] = (
                deficits[queue] + quantum - num_tokens,
                remaining[queue] - num_tokens,
            )

    runs = [
        (queue, offset, min(23, total - offset))
        for queue, total in enumerate(totals)
        for offset in range(0, total, 23)
    ]
    turns = DeficitRoundRobin(np.array(totals, float), np.array(quanta)).turns(
        *np.array(runs).T
    )
    actual = [
        (position + n, (runs[run][0], runs[run][1] + start + n))
        for run, start, size, position in zip(*turns)
        for n in range(size)
    ]
    assert sorted(actual) == list(enumerate(expected_order))


def test_every_window_matches_weights_until_a_source_is_exhausted(spark, as_if_large):
    rng = random.Random(1)
    weights = {"a": 4, "b": 2, None: 1}
    rows = [
        (n, generate_text(rng, rng.randint(0, 80)), None, ("a", "b", None)[n % 3])
        for n in range(120)
    ]
    packed_df = pack_documents(
        documents(spark, rows), window=100, end_id=50256, weights=weights
    )
    pieces = collect_rows(packed_df)
    assert_round_trip(pieces, rows, 100, 50256)

    token_counts = defaultdict(Counter)
    for piece in pieces:
        token_counts[piece["sequence_id"]][piece["source"]] += piece["length"]
    for sequence_id in range(
        max(piece["sequence_id"] for piece in pieces if piece["source"] == "a")
    ):
        assert all(
            abs(token_counts[sequence_id][source] - 100 * weight / 7) <= 3
            for source, weight in weights.items()
        )

    reordered_df = documents(spark, rows[::-1]).repartition(5)
    reordered_pieces = collect_rows(
        pack_documents(reordered_df, window=100, end_id=50256, weights=weights)
    )
    assert sorted(map(str, reordered_pieces)) == sorted(map(str, pieces))

    token_stream = decode_token_ids(
        b"".join(
            piece["ids"]
            for piece in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"]))
        )
    )
    sequences = collect_rows(
        assemble_sequences(packed_df, 100, pad_id=7).orderBy("sequence_id")
    )
    assert decode_token_ids(
        b"".join(sequence["ids"] for sequence in sequences)
    ) == token_stream + [7] * (-len(token_stream) % 100)


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (None, "none either"),
        (3, "twice"),
        (3, "twice"),
    ]
    rows += [
        (4, "a <|endoftext|> 語", None, "b"),
        (5, generate_text(random.Random(2), 30_000, "cc"), None, "a"),
    ]
    assert_round_trip(
        collect_rows(pack_documents(with_conflicting_columns(documents(spark, rows)))),
        rows,
        1024,
    )
    with pytest.raises(ValueError):
        pack_documents(documents(spark, rows[:2]), weights={"a": 1})


def test_empty_table(spark):
    assert pack_documents(documents(spark, [])).isEmpty()
