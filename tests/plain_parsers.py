"""Reference parsers for late deliveries and uploads, built on Python's csv and json modules."""

import csv
import io
import json

from tallyhouse.sources import layouts


def parse_strict_fields(record: str | None) -> list[str] | None:
    """Return a CSV record's fields, or None if serialising them (each quoted or unquoted) does not reproduce it."""
    remaining = record or ""
    fields = next(csv.reader(io.StringIO(remaining, newline="")), [])
    for field in fields:
        is_quoted = remaining.startswith('"')
        serialised = '"' + field.replace('"', '""') + '"' if is_quoted else field
        if not remaining.startswith(serialised) or (not is_quoted and '"' in field):
            return None
        remaining = remaining[len(serialised) :].removeprefix(",")
    return None if remaining else fields


def expected_records(deliveries: list[dict]) -> list[dict]:
    headers, expected = {}, []
    for row in deliveries:
        fields = parse_strict_fields(row["record_text"])
        if row["file_name"] not in headers:
            headers[row["file_name"]] = fields or []
        elif row["record_text"]:
            header = headers[row["file_name"]]
            if any(header.count(name) != 1 for name in layouts.LEDGER.headers):
                outcome = "bad_header"
            else:
                outcome = (
                    "malformed" if fields is None or len(fields) < len(header) else "ok"
                )
            values = [
                fields[header.index(name)] if outcome == "ok" else None
                for name in layouts.LEDGER.headers
            ]
            metadata = {
                "row_no": row["row_no"],
                "file_name": row["file_name"],
                "outcome": outcome,
            }
            expected.append(metadata | dict(zip(layouts.LEDGER.columns, values)))
    return expected


def expected_events(uploads: list[dict]) -> list[dict]:
    def flatten_event(event: dict) -> dict:
        column_keys = zip(layouts.APP_EVENTS.text_columns, layouts.APP_EVENTS.headers)
        metadata = event.get("metadata") or {}
        types = {"amount": (int, float), "duration_sec": (int,), "success": (bool,)}
        typed_fields = {
            name: (
                metadata.get(name) if type(metadata.get(name)) in types[name] else None
            )
            for name in types
        }
        return {column: event.get(key) for column, key in column_keys} | typed_fields

    expected = []
    for upload in uploads:
        try:
            events = [
                (pos, "ok", event)
                for pos, event in enumerate(
                    json.loads(upload["payload"] or ""), start=1
                )
            ]
        except json.JSONDecodeError:
            events = [(0, "malformed", {})]
        for pos, outcome, event in events:
            expected.append(
                {"row_no": upload["row_no"], "event_pos": pos, "outcome": outcome}
                | flatten_event(event)
            )
    return expected
