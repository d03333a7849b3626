"""Test that CSV and JSON files round-trip when reads are split across multiple tasks."""

import csv
import io
import json
import random

import pytest

from tallyhouse.session import overridden
from tallyhouse.sources import layouts
from tallyhouse.sources.extracts import ExtractError, Extracts
from tests.support import assert_same_rows, collect_sorted_tuples


def test_csv_round_trips_across_split_boundaries(spark, tmp_path):
    """Values contain CSV special characters. Each file has its own column order and line endings."""
    rng = random.Random(1)
    layout = layouts.ACCOUNTS
    rows = []
    (tmp_path / "core_accounts.csv").mkdir()
    for name, line_ending in (("1.csv", "\r\n"), ("2.csv", "\n")):
        column_order, buffer = rng.sample(range(7), 7), io.StringIO()
        writer = csv.writer(buffer, lineterminator=line_ending)
        writer.writerow(layout.headers[index] for index in column_order)
        for _ in range(150):
            characters = ["x", "é", ",", '"', "\n", "\r\n", " "]
            rows.append(
                [
                    "".join(rng.choices(characters, k=rng.choice([0, 1, 2, 5, 90])))
                    for _ in column_order
                ]
            )
            writer.writerow(rows[-1][index] for index in column_order)
            buffer.write(line_ending * (rng.random() < 0.1))
        rows.append(
            ['5" disk' if index == column_order[0] else "" for index in range(7)]
        )
        (tmp_path / "core_accounts.csv" / name).write_bytes(
            f'\ufeff{buffer.getvalue()}5" disk'.encode()
        )

    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        actual_df = Extracts(spark, tmp_path)[layout]
    expected = [
        (row_no, *(value or None for value in row))
        for row_no, row in enumerate(rows, start=1)
    ]
    assert collect_sorted_tuples(actual_df, *layout.schema.names) == expected

    (tmp_path / "core_accounts.csv" / "3.csv").write_text(
        ",".join(layout.headers) + '\nA1,"cut'
    )
    with pytest.raises(ExtractError, match="ends inside a quoted field"):
        Extracts(spark, tmp_path).check([layout])


def test_split_json_array_read_matches_unsplit_read(spark, tmp_path):
    """Values contain JSON special characters."""
    rng = random.Random(2)
    events_dir = tmp_path / "app_events.json"
    events = [
        {
            "event_id": "".join(rng.choices('{}[]",\\é', k=n % 40)),
            "more": [{}, [{}]],
            "metadata": {"amount": n},
        }
        for n in range(300)
    ]
    events_dir.mkdir()
    for name, text in {
        "1": json.dumps(events),
        "2": " [ ]\n",
        "3": json.dumps([{}, *events], indent=1),
    }.items():
        (events_dir / name).write_text(text)
    unsplit_df = Extracts(spark, tmp_path)[layouts.APP_EVENTS]
    assert unsplit_df.count() == 601

    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        assert_same_rows(Extracts(spark, tmp_path)[layouts.APP_EVENTS], unsplit_df)
        (events_dir / "2").write_text('[{"cut": "short"}')
        with pytest.raises(ExtractError, match="not one whole array"):
            Extracts(spark, tmp_path).check([layouts.APP_EVENTS])
