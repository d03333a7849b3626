"""Star schema interface for reports and analyses, backed by stored tables or computed on demand."""

from typing import Protocol

from pyspark.sql import DataFrame

from tallyhouse.operators.lookup import lookup
from tallyhouse.plans import schema
from tallyhouse.sources.store import Snapshot


class StarSchema(Protocol):
    """Interface to the seven tables, which may include intermediate columns. Implemented by ``LoadPlan``.

    ``customers``, ``postings`` and ``priced_postings`` may omit CRM attributes, USD amounts or fraud
    labels. Use the least enriched DataFrame you need, since a load plan computes only what is requested.
    """

    customers: DataFrame
    enriched_customers: DataFrame
    accounts: DataFrame
    postings: DataFrame
    priced_postings: DataFrame
    transactions: DataFrame
    loans: DataFrame
    tickets: DataFrame
    app_events: DataFrame
    rates: DataFrame


def _snapshot_table_property(table: schema.Table) -> property:
    return property(lambda star: star.snapshot[table.name])


class StoredStarSchema:
    """Star schema backed by a warehouse snapshot."""

    def __init__(self, snapshot: Snapshot):
        self.snapshot = snapshot

    customers = enriched_customers = _snapshot_table_property(schema.DIM_CUSTOMER)
    accounts = _snapshot_table_property(schema.DIM_ACCOUNT)
    postings = priced_postings = transactions = _snapshot_table_property(
        schema.FACT_TRANSACTIONS
    )
    loans = _snapshot_table_property(schema.FACT_LOANS)
    tickets = _snapshot_table_property(schema.FACT_TICKETS)
    app_events = _snapshot_table_property(schema.FACT_APP_EVENTS)
    rates = _snapshot_table_property(schema.DIM_FX_RATES)


def with_owner_country(fact_df: DataFrame, star: StarSchema, row_id: str) -> DataFrame:
    """Join ``owner_country`` onto fact rows if the column is missing. Rows from a load plan already include it."""
    if "owner_country" in fact_df.columns:
        return fact_df
    countries_df = star.customers.selectExpr("customer_id", "country AS owner_country")
    return lookup(fact_df, countries_df, ["customer_id"], "inner", [row_id])
