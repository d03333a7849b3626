"""Tests for report sort order and for report metrics against hand-computed values."""

import statistics
from decimal import Decimal

import pytest

from tallyhouse.queries import fraud, reports
from tests.support import collect_rows, collect_sorted_tuples, write_extracts

CUSTOMER = {"cust_id": "C1", "pais": "US"}

# Sort columns for each report; a "-" prefix means descending order.
SORT_ORDER_BY_REPORT = {
    "kpi_portfolio_by_country": ["-deposits_usd"],
    "kpi_churn_distribution": ["churn_risk", "-deposits_usd"],
    "kpi_channel_volume": ["country", "-volume_usd"],
    "kpi_fraud_by_reason": ["-total_exposure_usd"],
    "kpi_loan_quality": ["country", "-loans"],
    "kpi_npl_rate": ["-npl_rate_pct"],
    "kpi_support_resolution": ["country", "-tickets"],
    "kpi_digital_adoption": ["-digital_customers"],
    "kpi_high_value_at_risk": ["-total_deposits_usd", "customer_id"],
}


@pytest.mark.parametrize("name", SORT_ORDER_BY_REPORT)
def test_report_rows_follow_documented_sort_order(spark, warehouse, name):
    def sort_key(row: dict) -> list:
        return [
            (row[c[1:]] is None, -(row[c[1:]] or 0)) if c[0] == "-" else row[c]
            for c in SORT_ORDER_BY_REPORT[name]
        ]

    rows = [
        row.asDict()
        for row in getattr(reports, name)(spark, warehouse.folder).collect()
    ]
    assert len(rows) > 1 and rows == sorted(rows, key=sort_key)


def test_mean_rates_are_rounded_once_at_any_magnitude(spark, tmp_path):
    cases = {
        "just below a half": (["0.123449999999999"], 12.34),
        "a half": (["0.12345"], 12.35),
        "a half from tiny parts": (["0.1234500000000001", "0.1234499999999999"], 12.35),
        "a negative half": (["-0.12345"], -12.35),
        "just above a negative half": (["-0.123449999999999"], -12.34),
        "large rates that cancel": (["5000", "-5000", "0.03015"], 1.01),
        "absurd": (["1e30", "0.1"], pytest.approx(5e31)),
        "blank": ([""], None),
    }
    loans = [
        {
            "loan_id": case + rate,
            "customer_ref": "C1",
            "country": case,
            "interest_rate": rate,
        }
        for case, (rates, _) in cases.items()
        for rate in rates
    ]
    report = reports.kpi_loan_quality(
        spark, write_extracts(tmp_path, core_customers=[CUSTOMER], loan_records=loans)
    )
    assert dict(collect_sorted_tuples(report, "country", "avg_rate_pct")) == {
        case: mean for case, (_, mean) in cases.items()
    }


def test_npl_rate_denominator_includes_paid_off_principal(spark, tmp_path):
    loan = {"customer_ref": "C1", "currency": "USD", "start_date": "2021-01-01"}
    principals_by_country = {
        "US": {"defaulted": "100", "restructured": "100", "paid_off": "400"},
        "UY": {"active": "50"},
    }
    loans = [
        loan
        | {
            "loan_id": status,
            "country": country,
            "status": status,
            "principal": principal,
        }
        for country, principals in principals_by_country.items()
        for status, principal in principals.items()
    ]
    report = reports.kpi_npl_rate(
        spark, write_extracts(tmp_path, core_customers=[CUSTOMER], loan_records=loans)
    )
    assert list(map(tuple, report.collect())) == [
        ("US", 600, 200, 33.33),
        ("UY", 50, None, None),
    ]


def test_stddev_keeps_precision_for_large_amounts(spark, tmp_path):
    amounts_by_account = {
        "equal": ["777777777777.77"] * 12,
        "a cent apart": ["779999999999.99", "780000000000.00"] * 6,
    }
    ledger = [
        {
            "txn_id": f"{account}{day}",
            "acc_num": account,
            "txn_time": f"2021-01-{day}T10:00",
            "amount": amount,
        }
        for account, amounts in amounts_by_account.items()
        for day, amount in enumerate([*amounts, "790000000000"], start=10)
    ]
    accounts = [
        {"acc_num": account, "cust_id": "C1", "moneda": "USD"}
        for account in amounts_by_account
    ]
    folder = write_extracts(
        tmp_path,
        core_customers=[CUSTOMER],
        core_accounts=accounts,
        ledger_entries=ledger,
    )
    [outlier] = collect_rows(fraud.fraud_amount_outliers(spark, folder))
    assert outlier["account_id"] == "a cent apart"
    assert outlier["stddev_usd"] == pytest.approx(
        float(statistics.stdev(map(Decimal, amounts_by_account["a cent apart"])))
    )
