"""Customer holdings and activity, aggregated to one row per customer for each table.

Reports join these summaries rather than the base tables to avoid join fan-out. Joining several one-to-many
tables first would count each account once per loan and produce a Cartesian product of the largest customer's rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.operators.lookup import broadcast_if_small
from tallyhouse.plans.schema import ACTIVE_ACCOUNT, ACTIVE_LOAN, DEPOSIT
from tallyhouse.plans.star import StarSchema


def aggregate_by_customer(df: DataFrame, *agg_exprs: str) -> DataFrame:
    """Group by customer and apply the given SQL aggregate expressions."""
    return df.groupBy("customer_id").agg(*map(expr, agg_exprs))


def accounts(star: StarSchema) -> DataFrame:
    """Aggregate account counts and balances per customer.

    ``deposits_usd`` covers active accounts only; ``credit_balances_usd`` covers accounts of any status.
    """
    return aggregate_by_customer(
        star.accounts,
        "count(*) AS accounts",
        f"count_if({ACTIVE_ACCOUNT}) AS active_accounts",
        "sum(balance_usd) FILTER (WHERE balance_usd > 0) AS credit_balances_usd",
        f"sum(balance_usd) FILTER (WHERE {DEPOSIT}) AS deposits_usd",
    )


def loans(star: StarSchema) -> DataFrame:
    return aggregate_by_customer(
        star.loans.filter(ACTIVE_LOAN),
        "count(*) AS active_loans",
        "sum(principal_usd) AS loans_usd",
    )


def transactions(star: StarSchema) -> DataFrame:
    return aggregate_by_customer(
        star.transactions,
        "count(*) AS txn_count",
        "sum(amount_usd) AS volume_usd",
        "count_if(fraud_flag = 1) AS flagged_count",
        "max(date) AS last_transaction",
    )


def tickets(star: StarSchema) -> DataFrame:
    return aggregate_by_customer(
        star.tickets,
        "count(*) AS tickets",
        "max(CAST(created_at AS DATE)) AS last_ticket",
    )


def app_events(star: StarSchema) -> DataFrame:
    return aggregate_by_customer(
        star.app_events, "count(*) AS app_event_count", "max(date) AS last_app_event"
    )


def with_holdings(customers: DataFrame, *summaries: DataFrame) -> DataFrame:
    """Left-join the summaries to the customers. For unmatched customers, counts are 0 and sums stay null."""
    for summary in summaries:
        customers = customers.join(broadcast_if_small(summary), "customer_id", "left")
    count_columns = [
        name
        for summary in summaries
        for name, dtype in summary.dtypes
        if dtype == "bigint"
    ]
    return customers.fillna(0, count_columns)


def with_country(summary: DataFrame, star: StarSchema) -> DataFrame:
    """Add the customer's country to a DataFrame already aggregated to a few rows per customer."""
    return summary.join(
        broadcast_if_small(star.customers.select("customer_id", "country")),
        "customer_id",
    )
