"""Test business rules on small synthetic extracts with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.config import DEFAULT_POLICY, LEGACY_POLICY, FraudRules, Policy
from tallyhouse.plans.load import LoadPlan
from tallyhouse.queries import cleaning, plan_load
from tallyhouse.queries.warehouse import legacy_load_differences
from tallyhouse.reports import kpi
from tallyhouse.sources.extracts import Extracts
from tests.support import collect_sorted_tuples, write_extracts


def quote(day: int, provider: str, rate: str) -> dict:
    return {
        "quote_date": f"2021-01-0{day}",
        "provider": f"Provider_{provider}",
        "ars_usd": rate,
        "uyu_usd": "40",
    }


QUOTES = [
    quote(1, "A", "100"),
    quote(1, "B", "102"),
    quote(2, "B", "110"),
    quote(2, "A", "0"),
    quote(3, "C", "115"),
    quote(4, "A", "120"),
    quote(4, "A", "125"),
    quote(4, "A", "n/a"),
]


def test_rates_prefer_the_primary_provider_and_fill_gaps(spark, tmp_path):
    rates_df = plan_load(
        spark, write_extracts(tmp_path, fx_quotes=QUOTES)
    ).rates.filter("currency = 'ARS'")
    series = [
        (day.day, rate, origin)
        for day, rate, origin in collect_sorted_tuples(
            rates_df, "date", "rate_to_usd", "origin"
        )
    ]
    assert series == [
        (1, 100, "primary"),
        (2, 110, "fallback"),
        (3, 110, "carried"),
        (4, 125, "primary"),
    ]


def test_usd_conversion_clamps_dates_to_fx_date_range(spark, tmp_path):
    cases = {
        ("1100", "ARS", "2021-01-03"): Decimal("10.00"),
        ("1000", "ARS", "2015-06-01"): Decimal("10.00"),
        ("-1000", "ARS", "2030-01-01"): Decimal("-8.00"),
        ("0.10", "ARS", "2021-01-01"): Decimal("0.00"),
        ("2.675", "USD", "2021-01-01"): Decimal("2.67"),
        ("0", "USD", "2021-01-01"): None,
        ("50", "USD", None): None,
        ("50", "ARS", None): None,
        ("50", "EUR", "2021-01-01"): None,
    }
    accounts = [dict(zip(("saldo", "moneda", "apertura"), case)) for case in cases]
    converted_df = cleaning.convert_to_usd(
        spark, write_extracts(tmp_path, fx_quotes=QUOTES, core_accounts=accounts)
    )
    assert [
        usd for _, usd in collect_sorted_tuples(converted_df, "row_no", "amount_usd")
    ] == list(cases.values())


def get_fraud_reasons(
    spark, extracts_dir: str, policy: Policy = DEFAULT_POLICY
) -> list[str]:
    ledger_df = LoadPlan(Extracts(spark, extracts_dir), policy).labelled_ledger
    return [
        reason
        for _, reason in collect_sorted_tuples(ledger_df, "row_no", "fraud_reason")
    ]


def test_fraud_rule_boundaries(spark, tmp_path):
    cases = {
        ("03:00:00", "5000", "USD", ""): "round_large_amount",
        ("04:59:59", "5000.01", "USD", ""): "unusual_hour_large_amount",
        ("05:00:00", "9000", "USD", ""): "",
        (
            "02:00:00",
            "10000 DR",
            "USD",
            "FLAGGED",
        ): "flagged_by_source|unusual_hour_large_amount|round_large_amount",
        ("03:00:00", "10000", "EUR", ""): "",
    }
    postings = [
        {
            "txn_time": f"2021-01-01T{time}",
            "amount": amount,
            "currency": currency,
            "status": status,
        }
        for time, amount, currency, status in cases
    ]
    extracts_dir = write_extracts(tmp_path, ledger_entries=postings)
    assert get_fraud_reasons(spark, extracts_dir) == list(cases.values())
    stricter_policy = Policy(FraudRules(night_hours=(2, 5), round_usd=3000))
    assert (
        get_fraud_reasons(spark, extracts_dir, stricter_policy)[2]
        == "unusual_hour_large_amount|round_large_amount"
    )


def test_identity_resolution_matches_first_registrations(spark, tmp_path):
    customers = [
        ("C00001", "AR"),
        ("C00002", "UY"),
        ("C00007", "Brasil"),
        ("C00007", "AR"),
    ]
    cases = {
        ("1", "C00002"): ("C00002", "core_ref"),
        ("1", ""): ("C00001", "reconstructed"),
        ("0000001", "C99999"): ("C00001", "reconstructed"),
        ("7", "C00007"): (None, "unresolved"),
        ("x", "c00001"): (None, "unresolved"),
    }
    extracts_dir = write_extracts(
        tmp_path,
        core_customers=[
            {"cust_id": customer_id, "pais": country}
            for customer_id, country in customers
        ],
        crm_records=[
            {"crm_id": crm_id, "core_ref": core_ref} for crm_id, core_ref in cases
        ],
    )
    resolved_rows = collect_sorted_tuples(
        cleaning.resolve_identities(spark, extracts_dir),
        "row_no",
        "customer_id",
        "match_method",
    )
    assert [row[1:] for row in resolved_rows] == list(cases.values())


@pytest.fixture(scope="module")
def quirks_dir(tmp_path_factory) -> str:
    """Write extracts with one high-risk customer, covering every difference between the current and legacy rules."""
    account = {
        "cust_id": "C00001",
        "moneda": "USD",
        "apertura": "2021-01-01",
        "estado_cta": "ACTIVA",
    }
    loan = {
        "customer_ref": "C00001",
        "currency": "USD",
        "principal": "500",
        "start_date": "2021-01-01",
        "status": "active",
    }
    ticket = {
        "customer_id": "1",
        "created_at": "2021-03-04 10:00:00",
        "resolved_at": "2021-03-04 10:45:00",
    }
    return write_extracts(
        tmp_path_factory.mktemp("quirks"),
        core_customers=[
            {"cust_id": "C00001", "pais": "AR", "fecha_nac": "03-04-55"},
            {"cust_id": "C00002", "pais": "UY"},
        ],
        crm_records=[{"core_ref": "C00001", "churn_risk": "high"}],
        core_accounts=[
            account | {"acc_num": "A1", "saldo": "3000"},
            account | {"acc_num": "A2", "saldo": "1000"},
            account
            | {"acc_num": "A3", "saldo": "10", "cust_id": "C00002", "moneda": "USD "},
        ],
        loan_records=[loan | {"loan_id": "L1"}, loan | {"loan_id": "L2"}],
        call_tickets=[ticket | {"ticket_id": f"T{number}"} for number in range(3)],
        ledger_entries=[
            {"acc_num": "A1", "amount": "1", "txn_time": f"2021-01-01T10:0{minute}"}
            for minute in range(6)
        ],
    )


@pytest.mark.parametrize(
    "policy, born, minutes, portfolios, rated, at_risk, last_label",
    [
        (
            DEFAULT_POLICY,
            1955,
            45.0,
            [("AR", 4000, 1000), ("UY", 10, None)],
            1,
            [],
            "velocity",
        ),
        (
            LEGACY_POLICY,
            2055,
            None,
            [("AR", 8000, 2000), ("UY", None, None)],
            4,
            [(24000,)],
            "velocity|velocity",
        ),
    ],
    ids=["current", "legacy"],
)
def test_current_and_legacy_policy_results(
    spark, quirks_dir, policy, born, minutes, portfolios, rated, at_risk, last_label
):
    plan = LoadPlan(Extracts(spark, quirks_dir), policy)
    assert collect_sorted_tuples(plan.customers, "customer_id", "dob")[0] == (
        "C00001",
        date(born, 3, 4),
    )
    assert collect_sorted_tuples(
        kpi.support_resolution(plan), "avg_resolution_min"
    ) == [(minutes,)]
    by_country_df = kpi.portfolio_by_country(plan, policy.legacy)
    assert (
        collect_sorted_tuples(
            by_country_df, "country", "deposits_usd", "loan_portfolio_usd"
        )
        == portfolios
    )
    assert collect_sorted_tuples(
        kpi.churn_distribution(plan, policy.legacy), "customers"
    ) == [(rated,)]
    assert (
        collect_sorted_tuples(
            kpi.high_value_at_risk(plan, policy.legacy), "total_deposits_usd"
        )
        == at_risk
    )
    assert (
        get_fraud_reasons(spark, quirks_dir, policy) == ["velocity"] + [last_label] * 5
    )


def test_legacy_differences_are_reported_per_column(spark, quirks_dir):
    differences_df = legacy_load_differences(spark, quirks_dir)
    assert collect_sorted_tuples(differences_df, *differences_df.columns) == [
        ("dim_account", "balance_usd", 1, 3),
        ("dim_customer", "dob", 1, 2),
        ("fact_support_tickets", "created_at", 3, 3),
        ("fact_support_tickets", "resolved_at", 3, 3),
        ("fact_transactions", "fraud_reason", 1, 1),
    ]
