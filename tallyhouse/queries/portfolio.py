"""Queries for customers, identity resolution, accounts and loans."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import accounts, identity, lending
from tallyhouse.queries import plan_load, get_star_schema
from tallyhouse.sources.store import TableStore


def customer_360(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return one unified row per customer across all source systems."""
    return TableStore(spark, out_dir).replace(
        "customer_360", accounts.customer_360(get_star_schema(spark, data_dir))
    )


def account_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the version history of each account."""
    return TableStore(spark, out_dir).replace(
        "account_history",
        accounts.account_history(plan_load(spark, data_dir).account_rows),
    )


def account_monthly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly inflows and outflows per account, with a running net total."""
    return accounts.monthly_flows(get_star_schema(spark, data_dir).priced_postings)


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open accounts with no transactions for a year, along with their balances."""
    star = get_star_schema(spark, data_dir)
    return accounts.dormant_accounts(star.accounts, star.postings)


def deposit_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each depositor decile's share of deposits per country."""
    return accounts.deposit_concentration(get_star_schema(spark, data_dir))


def fx_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue deposits and active loans at the latest FX rate and compare with their booked USD values."""
    return accounts.fx_revaluation(get_star_schema(spark, data_dir))


def loan_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise loan quality and arrears by origination quarter."""
    return lending.vintages(get_star_schema(spark, data_dir).loans)


def loan_repayment_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project scheduled interest and principal payments on active loans by month."""
    return lending.repayment_projection(get_star_schema(spark, data_dir).loans)


def loan_usd_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loan's USD rate of return, with instalments adjusted for currency devaluation."""
    star = get_star_schema(spark, data_dir)
    return lending.usd_yield(star.loans, star.rates)


def duplicate_customer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of customer ids that likely belong to the same person."""
    return identity.duplicate_candidates(get_star_schema(spark, data_dir).customers)


def match_orphan_crm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match CRM records to customers by name when they cannot be resolved by id."""
    plan = plan_load(spark, data_dir)
    return identity.match_orphan_crm(plan.crm, plan.customers)


def crm_core_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose attributes differ between the core system and the CRM."""
    plan = plan_load(spark, data_dir)
    return identity.crm_core_mismatches(plan.customers, plan.crm)


def contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into connected components (households or fraud rings) by shared emails and phones."""
    plan = plan_load(spark, data_dir)
    return identity.contact_clusters(plan.customers, plan.crm)
