"""Tests for analyses without reference SQL, checked against brute-force Python or their error bounds."""

import calendar
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations, product
from statistics import stdev

import pytest

from tallyhouse.analytics.fraud_patterns import amount_outliers
from tallyhouse.analytics.fraud_rules import audit_sample
from tallyhouse.analytics.lending import usd_yield
from tallyhouse.analytics.money_flows import transfer_risk_rank
from tallyhouse.queries import cleaning, fraud, plan_load
from tallyhouse.sources import layouts
from tests.support import (
    assert_same_rows,
    read_extracts,
    collect_rows,
    run_named_sql,
    collect_sorted_tuples,
    write_extracts,
)


def group_rows(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def get_customers_with_names(directory: str) -> list[dict]:
    customers = sorted(
        run_named_sql(directory, "build_customers"), key=lambda row: row["customer_id"]
    )
    return [
        c | {"name": f"{c['first_name']} {c['last_name']}".lower()}
        for c in customers
        if c["first_name"] and c["last_name"]
    ]


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_risk_rank_without_flags_starts_from_all_accounts(spark, tmp_path):
    transfer = {
        "acc_num": "ACC1",
        "txn_type": "transfer",
        "amount": "9",
        "txn_time": "2021-01-01T10:00",
        "description": "TO ACC2",
    }
    accounts = [
        {"acc_num": account_id, "cust_id": "C1", "moneda": "USD"}
        for account_id in ("ACC1", "ACC2")
    ]
    customers = [{"cust_id": "C1", "pais": "US"}]
    plan = plan_load(
        spark,
        write_extracts(
            tmp_path,
            core_customers=customers,
            core_accounts=accounts,
            ledger_entries=[transfer],
        ),
    )
    ranked_df = transfer_risk_rank(plan.transactions, plan.accounts, steps=1).drop(
        "is_source"
    )
    assert_same_rows(
        ranked_df,
        [
            {"account_id": "ACC1", "risk_score": 0.2875},
            {"account_id": "ACC2", "risk_score": 0.7125},
        ],
    )


def add_months(start: date, months: int) -> date:
    year, month = divmod(start.year * 12 + start.month - 1 + months, 12)
    return date(
        year, month + 1, min(start.day, calendar.monthrange(year, month + 1)[1])
    )


def test_usd_yield_converges_under_constant_devaluation(spark):
    """With a constant monthly devaluation factor, the USD yield factor is the loan's yield factor divided by it."""
    start, months = date(2000, 1, 1), (1, 12, 600)
    fx_factors = {"flat": 1.0, "collapsing": 2.5, "sliding": 1.02, "soaring": 0.5}
    rates = [
        (add_months(start, k), currency, factor**k)
        for currency, factor in fx_factors.items()
        for k in range(max(months) + 1)
    ]
    terms = list(product(fx_factors, months, (0.0, 1e-12, 0.3, 1.0)))
    loans = spark.createDataFrame(
        [(loan_id, *term, start, 1) for loan_id, term in enumerate(terms)],
        "loan_id int, currency string, term_months int, interest_rate double, start_date date, principal_usd int",
    )
    yields = usd_yield(
        loans,
        spark.createDataFrame(rates, "date date, currency string, rate_to_usd double"),
    )
    expected = [
        (1 + annual_rate / 12) / fx_factors[currency]
        for currency, _, annual_rate in terms
    ]
    assert [
        factor
        for _, factor in collect_sorted_tuples(yields, "loan_id", "monthly_factor")
    ] == pytest.approx(expected, rel=1e-12)


def test_outliers_require_nonzero_variance_and_ignore_amounts_outside_window(spark):
    start = date(2021, 1, 1)
    histories = {
        "steady": [(400, "0.10")] * 12,
        "varied": [(400, "10"), (400, "11")] * 6,
        "huge long ago": [(0, "9e15"), *[(400, "10"), (400, "11")] * 6],
        "huge lately": [(399, "9e15"), *[(400, "10"), (400, "11")] * 6],
    }
    rows = [
        (f"{account} {index}", account, start + timedelta(day), Decimal(amount))
        for account, history in histories.items()
        for index, (day, amount) in enumerate([*history, (401, "100")])
    ]
    transactions = spark.createDataFrame(
        rows, "txn_id string, account_id string, date date, amount_usd decimal(18,2)"
    )
    actual = collect_sorted_tuples(
        amount_outliers(transactions), "account_id", "stddev_usd"
    )
    assert actual == [
        (account, pytest.approx(stdev([10, 11] * 6)))
        for account in ("huge long ago", "varied")
    ]


def test_profile(spark, bank_dir):
    raw = read_extracts(bank_dir)
    profiles = {
        (row.pop("source"), row.pop("column_name")): row
        for row in collect_rows(cleaning.profile_extracts(spark, bank_dir))
    }
    for layout in layouts.EXTRACTS:
        for column in layout.text_columns:
            values = [row[column] or "" for row in raw[layout.name]]
            non_blank = [value for value in values if value.strip()]
            assert profiles.pop((layout.name, column)) == {
                "row_count": len(values),
                "blank_count": len(values) - len(non_blank),
                "padded_count": sum(value != value.strip() for value in non_blank),
                "max_length": max(map(len, values)),
                "approx_distinct": approx_count(
                    len({value.strip() for value in non_blank})
                ),
            }
    assert not profiles


def test_profile_of_empty_extracts_is_all_zero(spark, empty_dir):
    profiles = (
        cleaning.profile_extracts(spark, empty_dir)
        .drop("source", "column_name")
        .collect()
    )
    assert profiles == [(0, 0, 0, 0, 0)] * sum(
        len(layout.text_columns) for layout in layouts.EXTRACTS
    )
