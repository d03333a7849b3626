"""Test loading, auditing, updating and querying the warehouse."""

import csv
import json
import os
import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import cli
from tallyhouse.config import Policy
from tallyhouse.jobs.ledger_updates import merge_deliveries
from tallyhouse.jobs.load import IntegrityError, Scope, load
from tallyhouse.plans import quality, schema
from tallyhouse.plans.load import KEYED_EXTRACTS
from tallyhouse.queries.warehouse import (
    merge_ledger_deliveries,
    restate_after_fx_corrections,
)
from tallyhouse.session import overridden
from tallyhouse.sources import layouts
from tallyhouse.sources.extracts import ExtractError, Extracts
from tallyhouse.sources.store import TableStore
from tests.plain_parsers import expected_records
from tests.support import (
    assert_same_rows,
    read_extracts,
    collect_rows,
    run_named_sql,
    collect_sorted_tuples,
    write_extracts,
)

STATEMENT_BY_TABLE = {
    schema.DIM_CUSTOMER: "enrich_customers",
    schema.DIM_ACCOUNT: "build_accounts",
    schema.FACT_TRANSACTIONS: "build_transactions",
    schema.FACT_LOANS: "build_loans",
    schema.FACT_TICKETS: "build_tickets",
    schema.FACT_APP_EVENTS: "build_app_events",
    schema.DIM_FX_RATES: "build_fx_rates",
}


def assert_matches_full_load(
    store: TableStore, extracts_dir: str, tables=schema.STAR_TABLES
) -> None:
    for table in tables:
        expected = [
            {name: row[name] for name in table.columns}
            for row in run_named_sql(extracts_dir, STATEMENT_BY_TABLE[table])
        ]
        assert_same_rows(store.snapshot()[table.name], expected)


def expected_rows_by_key(extracts_dir: str, table: schema.Table) -> dict:
    return {
        row[table.key[0]]: row
        for row in run_named_sql(extracts_dir, STATEMENT_BY_TABLE[table])
    }


def write_csv(path: Path, layout: layouts.Layout, rows: list[dict]) -> None:
    """Write a CSV export in reverse column order, since columns must be resolved by name."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [
                layout.headers[::-1],
                *([row[c] for c in layout.columns[::-1]] for row in rows),
            ]
        )


def test_every_raw_row_is_loaded_quarantined_or_deduplicated(bank_dir, warehouse):
    tables = warehouse.snapshot()
    raw = read_extracts(bank_dir)
    quarantined_rows = collect_rows(tables[schema.QUARANTINE])
    duplicate_rows = collect_rows(
        tables[schema.AUDIT_TRAIL].filter("rule = 'duplicate_removed'")
    )
    excluded_counts = Counter(
        row["source"] for row in quarantined_rows + duplicate_rows
    )
    for table, layout in quality.EXTRACT_OF_TABLE.items():
        if layout in KEYED_EXTRACTS:
            assert tables[table.name].count() + excluded_counts[layout.name] == len(
                raw[layout.name]
            )
    for row in quarantined_rows:
        assert {"row_no": row["row_no"]} | json.loads(row["raw_record"]) == raw[
            row["source"]
        ][row["row_no"] - 1]


@pytest.mark.usefixtures("as_if_large")
def test_rows_are_numbered_in_order_across_files_and_splits(spark, tmp_path):
    rows = [
        dict.fromkeys(layouts.ACCOUNTS.columns, str(number))
        for number in range(1, 1001)
    ]
    for name, file_rows in (
        ("1.csv", rows[:50]),
        ("2.csv", rows[50:900]),
        ("3.csv", rows[900:]),
    ):
        write_csv(tmp_path / "core_accounts.csv" / name, layouts.ACCOUNTS, file_rows)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        numbered_df = Extracts(spark, tmp_path)[layouts.ACCOUNTS]
    assert collect_sorted_tuples(numbered_df, "row_no", "acc_num") == [
        (number, str(number)) for number in range(1, 1001)
    ]


def test_malformed_json_exports(spark, tmp_path):
    """Read synthetic JSON files with type mismatches and truncated records."""
    mistyped_record = (
        '{"event_id": 7, "metadata": {"amount": "n/a", "duration_sec": 3}}'
    )
    file_contents = {
        "array/app_events.json": f"[{mistyped_record}, {{}}]",
        "lines/app_events.jsonl": f'{mistyped_record}\n{{"cut',
        "cut/app_events.json": "[{}, {",
    }
    for name, text in file_contents.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text(text)
    for subdir in ("array", "lines"):
        events_df = Extracts(spark, tmp_path / subdir)[layouts.APP_EVENTS].select(
            "*", "metadata.*"
        )
        assert collect_sorted_tuples(
            events_df, "row_no", "event_id", "amount", "duration_sec"
        ) == [
            (1, "7", None, 3),
            (2, None, None, None),
        ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        Extracts(spark, tmp_path / "cut").check([layouts.APP_EVENTS])


def test_invalid_input_fails_before_any_write(spark, bank_dir, tmp_path):
    extracts_dir = shutil.copytree(bank_dir, tmp_path / "extracts")
    target_store = TableStore(spark, tmp_path / "warehouse")
    with pytest.raises(IntegrityError, match="refers to unknown"):
        load(Extracts(spark, extracts_dir), target_store, policy=Policy(strict=True))

    loans_path = extracts_dir / "loan_records.parquet"
    pq.write_table(pq.read_table(loans_path).drop_columns(["principal"]), loans_path)
    with pytest.raises(ExtractError, match="lacks the columns principal"):
        load(Extracts(spark, extracts_dir), target_store)

    with pytest.raises(ExtractError, match="has no fx_quotes"):
        load(
            Extracts(spark, tmp_path), target_store, Scope(tables=[schema.DIM_FX_RATES])
        )
    assert not os.path.exists(target_store.folder)


def test_full_refresh_is_atomic_and_replaces_all_tables(
    spark, own_warehouse, empty_dir, monkeypatch
):
    def get_row_counts() -> dict[str, int]:
        tables = own_warehouse.snapshot()
        return {name: tables[name].count() for name in tables}

    def raise_interrupted(*_):
        raise InterruptedError

    own_warehouse.replace("left_over", spark.range(1))
    initial_counts = get_row_counts()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(quality, "key_violations", raise_interrupted)
        load(Extracts(spark, empty_dir), own_warehouse)
    assert get_row_counts() == initial_counts

    load(Extracts(spark, empty_dir), own_warehouse)
    assert {name: count for name, count in get_row_counts().items() if count} == {
        schema.QUALITY_COUNTS: 25
    }


def test_detects_primary_and_foreign_key_violations(own_warehouse):
    with own_warehouse.transaction() as transaction:
        invalid_df = (
            transaction[schema.FACT_LOANS.name]
            .filter("loan_id = ''")
            .selectExpr("* EXCEPT (customer_id)", "'X' AS customer_id")
        )
        transaction.append(schema.FACT_LOANS.name, invalid_df)
        violations = collect_sorted_tuples(
            quality.key_violations(transaction, schema.FACT_LOANS), "problem"
        )
    assert violations == [
        ("fact_loans refers to unknown customer_id X",),
        ("fact_loans repeats ",),
    ]


@pytest.fixture(scope="module")
def longer_ledger_dir(bank_dir, tmp_path_factory) -> str:
    """Write the bank dataset with all parseable deliveries appended to the ledger extract."""
    raw = read_extracts(bank_dir)
    raw["ledger_entries"] += [
        row
        for row in expected_records(raw["ledger_deliveries"])
        if row["outcome"] == "ok"
    ]
    return write_extracts(tmp_path_factory.mktemp("longer"), **raw)


def test_queries_are_listed_and_run_by_name(warehouse, capsys):
    cli.main(["list"])
    assert "kpi_npl_rate" in capsys.readouterr().out
    cli.main(["run", "kpi_npl_rate", warehouse.folder])
    assert "npl_rate_pct" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name, options, message",
    [
        ("kpi_npl_rate", ["--out", "unused"], "has no use for"),
        ("fraud_structuring", [], "has no ledger_entries"),
    ],
)
def test_cli_reports_usage_errors(warehouse, capsys, name, options, message):
    with pytest.raises(SystemExit):
        cli.main(["run", name, warehouse.folder, *options])
    assert message in capsys.readouterr().err
