"""Test that tables and their audit records match a full load of all data after any incremental update."""

import pytest

from tallyhouse import cli
from tallyhouse.jobs.decisions import read_decisions
from tallyhouse.jobs.event_updates import merge_uploads
from tallyhouse.jobs.ledger_updates import merge_deliveries
from tallyhouse.jobs.readmit import readmit
from tallyhouse.plans import schema
from tallyhouse.queries import warehouse as queries
from tallyhouse.queries.portfolio import duplicate_customer_candidates
from tallyhouse.sources import layouts
from tallyhouse.sources.store import TableStore
from tests.plain_parsers import expected_events, expected_records
from tests.support import read_extracts, collect_sorted_tuples, write_extracts
from tests.test_warehouse import write_csv

EXTRACT_BY_SOURCE = {"ledger_deliveries": "ledger_entries", "app_uploads": "app_events"}


@pytest.fixture(scope="module")
def increments(bank_dir) -> dict[str, list[dict]]:
    raw = read_extracts(bank_dir)
    events = [row | {"metadata": row} for row in expected_events(raw["app_uploads"])]
    return {
        "ledger_deliveries": list(expected_records(raw["ledger_deliveries"])),
        "app_uploads": events,
    }


@pytest.fixture(scope="module")
def longer_dir(bank_dir, increments, tmp_path_factory) -> str:
    """Write the bank dataset with all parseable deliveries and uploads appended to their extracts."""
    raw = read_extracts(bank_dir)
    for source, extract in EXTRACT_BY_SOURCE.items():
        raw[extract] += [row for row in increments[source] if row["outcome"] == "ok"]
    return write_extracts(tmp_path_factory.mktemp("longer"), **raw)


def test_merge_does_not_skip_deliveries(spark, tmp_path):
    """Deliveries are still merged after a header fix, an earlier batch with higher row numbers, or a table rebuild."""
    extracts_dir = write_extracts(
        tmp_path / "extracts",
        core_customers=[{"cust_id": "C1", "pais": "AR"}],
        core_accounts=[{"acc_num": "A1", "cust_id": "C1", "moneda": "USD"}],
    )
    store = TableStore(spark, tmp_path / "warehouse")
    header = ",".join(layouts.LEDGER.headers)

    def merge_records(*records: str, first_row_no: int = 1) -> list[tuple]:
        numbered_rows = [
            (row_no, "day.csv", text)
            for row_no, text in enumerate(records, first_row_no)
        ]
        merge_deliveries(
            store,
            spark.createDataFrame(numbered_rows, layouts.LEDGER_DELIVERIES.schema),
        )
        return get_amounts()

    def get_amounts() -> list[tuple]:
        return collect_sorted_tuples(
            store.snapshot()[schema.FACT_TRANSACTIONS.name], "txn_id", "amount"
        )

    queries.load_warehouse(spark, extracts_dir, store.folder)
    posting = "T1,A1,2021-01-01T10:00,fee,5,USD,atm,,completed"
    assert merge_records(header.replace("AMOUNT", "SUM"), posting, first_row_no=7) == []
    assert merge_records(header, posting, first_row_no=7) == [("T1", 5)]

    correction = dict(zip(layouts.LEDGER.columns, posting.split(","))) | {"amount": "9"}
    write_csv(
        tmp_path / "later" / "ledger_deliveries.csv" / "day.csv",
        layouts.LEDGER,
        [correction],
    )
    cli.main(["merge", str(tmp_path / "later"), store.folder])
    assert get_amounts() == [("T1", 9)]
    decisions = [
        decision
        for decision, in collect_sorted_tuples(
            read_decisions(store.snapshot()), "decision"
        )
    ]
    assert decisions == ["duplicate_removed", "inserted"]

    queries.build_transactions(spark, extracts_dir, store.folder)
    assert get_amounts() == [] and merge_records(header, posting, first_row_no=7) == [
        ("T1", 5)
    ]


def test_readmit_recovers_quarantined_orphans_from_deliveries(spark, tmp_path):
    records = [
        ",".join(layouts.LEDGER.headers),
        "T1,A1,2021-01-01T10:00,fee,5,USD,atm,,completed",
    ]
    extracts_dir = write_extracts(
        tmp_path / "extracts",
        core_customers=[
            {"cust_id": "C1", "pais": country} for country in ("Atlantis", "AR")
        ],
        core_accounts=[{"acc_num": "A1", "cust_id": "C1", "moneda": "USD"}],
        ledger_deliveries=[
            {"file_name": "day.csv", "record_text": text} for text in records
        ],
    )
    store = TableStore(spark, tmp_path / "warehouse")
    for command in ("refresh", "update", "readmit"):
        cli.main([command, extracts_dir, store.folder])
    tables = store.snapshot()
    assert collect_sorted_tuples(
        tables[schema.FACT_TRANSACTIONS.name], "txn_id", "amount_usd"
    ) == [("T1", 5)]
    assert (
        collect_sorted_tuples(read_decisions(tables), "decision") == [("inserted",)]
        and tables[schema.QUARANTINE].isEmpty()
    )
    assert (
        tables[schema.QUALITY_COUNTS]
        .filter("metric = 'fact_transactions'")
        .first()
        .value
        == 1
    )


def test_control_totals_detect_missing_row(spark, bank_dir, own_warehouse):
    loans_df = own_warehouse.snapshot()[schema.FACT_LOANS.name]
    dropped_loan = loans_df.filter("principal BETWEEN 1000 AND 1e9").first()
    own_warehouse.replace(
        schema.FACT_LOANS.name,
        loans_df.filter(loans_df.loan_id != dropped_loan.loan_id),
    )
    queries.reconcile_control_totals(spark, bank_dir, own_warehouse.folder)
    imbalances = collect_sorted_tuples(
        own_warehouse.snapshot()[queries.IMBALANCES],
        "source",
        "rows_missing",
        "amount_missing",
    )
    assert imbalances == [("loan_records", 1, pytest.approx(dropped_loan.principal))]
