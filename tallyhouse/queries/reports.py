"""Standard KPI reports, computed from extracts or a stored warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries import get_star_schema
from tallyhouse.reports import kpi


def kpi_executive_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of customers, deposits, loans and fraud exposure."""
    return kpi.executive_overview(get_star_schema(spark, data_dir))


def kpi_portfolio_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers, deposits and active loans by country."""
    return kpi.portfolio_by_country(get_star_schema(spark, data_dir))


def kpi_churn_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers, loyalty score, loans and deposits by churn rating and country."""
    return kpi.churn_distribution(get_star_schema(spark, data_dir))


def kpi_channel_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transaction volume and fraud rate by country and channel."""
    return kpi.channel_volume(get_star_schema(spark, data_dir))


def kpi_fraud_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fraud exposure for each combination of rule labels."""
    return kpi.fraud_by_reason(get_star_schema(spark, data_dir))


def kpi_loan_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loans, principal, interest rate and arrears by country and status."""
    return kpi.loan_quality(get_star_schema(spark, data_dir))


def kpi_npl_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the non-performing share of loan principal by country."""
    return kpi.npl_rate(get_star_schema(spark, data_dir))


def kpi_support_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report resolution time, satisfaction and escalations by country and ticket category."""
    return kpi.support_resolution(get_star_schema(spark, data_dir))


def kpi_digital_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report app users, devices and failure rate by country."""
    return kpi.digital_adoption(get_star_schema(spark, data_dir))


def kpi_high_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 depositors among customers rated likely to churn."""
    return kpi.high_value_at_risk(get_star_schema(spark, data_dir))


def legacy_portfolio_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare country totals with the inflated legacy totals published before the migration."""
    return kpi.legacy_portfolio_parity(get_star_schema(spark, data_dir))
