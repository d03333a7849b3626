"""Account and loan transformations. Unparseable values become null; no rows are dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lower, upper

from tallyhouse.config import DEFAULT_POLICY, Policy
from tallyhouse.functions.codes import loan_status_code
from tallyhouse.functions.numbers import parse_amount
from tallyhouse.plans import fields, fx
from tallyhouse.sources import layouts


def clean_accounts(raw_df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Parse every row of the account extract into typed columns."""
    columns = {
        "account_id": col("acc_num"),
        "customer_id": col("cust_id"),
        "product": lower("producto"),
        "currency": col("moneda"),
        "pricing_currency": col("raw_moneda" if policy.legacy else "moneda"),
        "balance": parse_amount("saldo"),
        "opened_at": fields.OPENING_DATE.parse(policy),
        "status": upper("estado_cta"),
        "reject_reason": expr("CAST(NULL AS STRING)"),
    }
    return (
        fields.trim_text(raw_df, layouts.ACCOUNTS)
        .withColumns(columns)
        .selectExpr("row_no", "raw", *columns)
    )


def with_balance_usd(accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``balance_usd`` using the exchange rate on the account's opening date."""
    return fx.with_usd(accounts, rates, "balance", "opened_at", "pricing_currency")


def clean_loans(raw_df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Parse every row of the loan extract into typed columns. ``status_corrected`` ignores case-only changes."""
    status = loan_status_code("raw_status", policy.legacy)
    columns = {
        "customer_id": col("customer_ref"),
        "principal": parse_amount("principal"),
        "interest_rate": fields.INTEREST_RATE.parse(),
        "term_months": fields.TERM_MONTHS.parse(),
        "start_date": fields.LOAN_START.parse(policy),
        "end_date": fields.LOAN_END.parse(policy),
        "status": status,
        "status_corrected": status != lower("status"),
        "days_overdue": fields.DAYS_OVERDUE.parse(),
        "collateral": lower("collateral"),
        "reject_reason": expr("CAST(NULL AS STRING)"),
    }
    loans_df = fields.trim_text(raw_df, layouts.LOANS).withColumns(columns)
    return loans_df.selectExpr(
        "row_no", "raw", "loan_id", "country", "currency", *columns
    )


def price_loans(loans: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``principal_usd`` using the exchange rate on the loan's start date."""
    return fx.with_usd(loans, rates, "principal", "start_date")
