"""Tests for parsing CSV deliveries and JSON uploads. The malformed records are synthetic."""

import csv

import pytest

from tallyhouse.plans.schema import QUARANTINE
from tallyhouse.queries.cleaning import scan_csv, scan_json
from tallyhouse.sources import layouts
from tallyhouse.sources.store import TableStore
from tests.plain_parsers import expected_events, expected_records
from tests.support import assert_same_rows, read_extracts, collect_sorted_tuples

HEADER = ",".join(layouts.LEDGER.headers)


def test_csv_parsing_matches_standard_library(spark, bank_dir, tmp_path):
    deliveries = read_extracts(bank_dir)["ledger_deliveries"]
    expected = expected_records(deliveries)
    assert {row["outcome"] for row in expected} == {"ok", "malformed", "bad_header"}
    assert_same_rows(scan_csv(spark, bank_dir, tmp_path), expected)

    raw_records = {row["row_no"]: row["record_text"] for row in deliveries}
    quarantined_rows = collect_sorted_tuples(
        TableStore(spark, tmp_path).snapshot()[QUARANTINE], "row_no", "raw_record"
    )
    assert quarantined_rows == [
        (row["row_no"], raw_records[row["row_no"]])
        for row in expected
        if row["outcome"] != "ok"
    ]


def test_json_parsing_matches_standard_library(spark, bank_dir, tmp_path):
    uploads = read_extracts(bank_dir)["app_uploads"]
    expected = expected_events(uploads)
    assert_same_rows(scan_json(spark, bank_dir, tmp_path), expected)

    payloads = {row["row_no"]: row["payload"] for row in uploads}
    quarantined_rows = collect_sorted_tuples(
        TableStore(spark, tmp_path).snapshot()[QUARANTINE], "row_no", "raw_record"
    )
    assert quarantined_rows == [
        (row["row_no"], payloads[row["row_no"]])
        for row in expected
        if row["outcome"] != "ok"
    ]
