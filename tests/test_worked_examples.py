"""Test analytical queries on small inputs with hand-calculated expected results."""

from datetime import date, datetime

import pytest

from tallyhouse.queries import fraud, portfolio
from tests.support import collect_sorted_tuples, write_extracts


@pytest.fixture
def bank(tmp_path):
    """Return a factory that writes the given tables plus customers C1 to C4 and their accounts (100 to 400 USD)."""
    customers = [{"cust_id": f"C{n}", "pais": "US"} for n in range(1, 5)]
    account = {"moneda": "USD", "apertura": "2020-01-01", "estado_cta": "ACTIVA"}
    accounts = [
        account | {"acc_num": f"A{n}", "cust_id": f"C{n}", "saldo": f"{n}00"}
        for n in range(1, 5)
    ]
    return lambda **tables: write_extracts(
        tmp_path, core_customers=customers, core_accounts=accounts, **tables
    )


def make_ledger_rows(*postings: tuple[str, str]) -> list[dict]:
    return [
        {
            "txn_id": f"T{n}",
            "acc_num": "A1",
            "txn_time": f"2021-01-{time}",
            "amount": amount,
        }
        for n, (time, amount) in enumerate(postings, start=1)
    ]


def test_structuring_uses_24_hour_lookback_window(spark, bank):
    postings = [
        ("01T10:00", "4000"),
        ("01T12:00", "4999.99"),
        ("02T10:00", "4500"),
        ("02T12:00:01", "4500"),
    ]
    alerts_df = fraud.fraud_structuring(
        spark, bank(ledger_entries=make_ledger_rows(*postings, ("02T09:00", "5000")))
    )
    [(txn_id, count, total, first_ts)] = collect_sorted_tuples(
        alerts_df, "txn_id", "pieces", "total_usd", "first_ts"
    )
    assert (txn_id, count, str(total), first_ts) == (
        "T3",
        3,
        "13499.99",
        datetime(2021, 1, 1, 10),
    )


def test_threshold_sweep_evaluates_each_setting_independently(spark, bank):
    postings = make_ledger_rows(
        ("01T03:00", "2500"), ("01T03:01", "7"), ("01T03:10", "3000")
    )
    sweep_df = fraud.fraud_threshold_sweep(spark, bank(ledger_entries=postings)).filter(
        "flagged_rows > 0"
    )
    assert collect_sorted_tuples(
        sweep_df, "rule", "threshold", "window_sec", "flagged_rows", "exposure_usd"
    ) == [
        ("round_large_amount", 1000, 0, 1, 3000),
        ("round_large_amount", 2500, 0, 1, 2500),
        ("unusual_hour_large_amount", 1000, 0, 2, 5500),
        ("unusual_hour_large_amount", 2500, 0, 1, 3000),
        ("velocity", 3, 600, 3, 5507),
        ("velocity", 3, 3600, 3, 5507),
    ]


def test_deposit_concentration_assigns_four_customers_to_distinct_deciles(spark, bank):
    shares = collect_sorted_tuples(
        portfolio.deposit_concentration(spark, bank()),
        "decile",
        "share_pct",
        "cumulative_share_pct",
    )
    assert shares == [(1, 40, 40), (3, 30, 70), (6, 20, 90), (8, 10, 100)]


def test_loan_amortises_over_two_months_at_one_percent_monthly_interest(spark, bank):
    loan = {
        "customer_ref": "C1",
        "currency": "USD",
        "status": "active",
        "start_date": "2021-01-31",
    }
    extracts_dir = bank(
        loan_records=[
            loan | {"principal": "2010", "interest_rate": "0.12", "term_months": "2"}
        ]
    )
    projection_df = portfolio.loan_repayment_projection(spark, extracts_dir)
    assert collect_sorted_tuples(
        projection_df, "month_start", "interest_usd", "repaid_usd"
    ) == [
        (date(2021, 2, 1), pytest.approx(20.1), pytest.approx(1000)),
        (date(2021, 3, 1), pytest.approx(10.1), pytest.approx(1010)),
    ]
