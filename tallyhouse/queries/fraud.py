"""Queries for fraud rule hits, rule performance and additional fraud patterns."""

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.analytics import fraud_patterns, fraud_rules, money_flows
from tallyhouse.config import DEFAULT_POLICY
from tallyhouse.plans import fraud
from tallyhouse.plans.star import with_owner_country
from tallyhouse.queries import plan_load, get_star_schema
from tallyhouse.sources import layouts
from tallyhouse.sources.extracts import Extracts

_HIT_COLUMNS = ("row_no", "txn_id", "account_id", "ts")


def fraud_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every parseable ledger row with the fraud rules it matches."""
    return plan_load(spark, data_dir).labelled_ledger.select(
        "row_no", "txn_id", "fraud_flag", "fraud_reason"
    )


def fraud_source_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger rows flagged as suspicious by the source system."""
    return (
        plan_load(spark, data_dir)
        .parseable_ledger.filter("source_flagged")
        .select(*_HIT_COLUMNS, "status", "description")
    )


def _get_rule_hits_with_usd(
    spark: SparkSession, data_dir: str, rule: Column
) -> DataFrame:
    return (
        plan_load(spark, data_dir)
        .priced_ledger.filter(rule)
        .select(*_HIT_COLUMNS, "amount_usd")
    )


def fraud_unusual_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger rows with a large amount and a night-time timestamp."""
    return _get_rule_hits_with_usd(
        spark, data_dir, fraud.is_large_night_amount(DEFAULT_POLICY.fraud)
    )


def fraud_round_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger rows with a large, round USD amount."""
    return _get_rule_hits_with_usd(
        spark, data_dir, fraud.is_large_round_amount(DEFAULT_POLICY.fraud)
    )


def fraud_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger rows in a transaction burst on their account, with the number of bursts containing each row."""
    plan = plan_load(spark, data_dir)
    return fraud.with_bursts(plan.stored_ledger, plan.bursts, "inner").select(
        *_HIT_COLUMNS, "bursts"
    )


def fraud_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud by country, channel and hour, with all subtotals."""
    star = get_star_schema(spark, data_dir)
    return fraud_rules.concentration(
        with_owner_country(star.transactions, star, "txn_id")
    )


def fraud_rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the hits per rule and the overlap between each pair of rules."""
    return fraud_rules.rule_overlap(get_star_schema(spark, data_dir).transactions)


def fraud_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the alerts the rules would raise at alternative thresholds."""
    return fraud_rules.threshold_sweep(plan_load(spark, data_dir).priced_ledger)


def fraud_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's precision and recall against fraud review outcomes."""
    plan = plan_load(spark, data_dir)
    return fraud_rules.rule_backtest(
        plan.transactions, plan.extracts[layouts.FRAUD_REVIEWS]
    )


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate transaction amount percentiles per country and channel, for tuning thresholds."""
    star = get_star_schema(spark, data_dir)
    return fraud_rules.amount_percentiles(
        with_owner_country(star.priced_postings, star, "txn_id")
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic transaction sample for manual audit, stratified by country and label combination."""
    star = get_star_schema(spark, data_dir)
    return fraud_rules.audit_sample(
        with_owner_country(star.transactions, star, "txn_id")
    )


def fraud_velocity_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one case per episode of high-velocity transactions."""
    return fraud_patterns.velocity_episodes(plan_load(spark, data_dir).velocity_ledger)


def fraud_structuring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect structuring: amounts split into several transactions just under 5,000 USD within a day."""
    return fraud_patterns.structuring(plan_load(spark, data_dir).priced_postings)


def fraud_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with amounts far above the account's baseline over the preceding year."""
    return fraud_patterns.amount_outliers(
        get_star_schema(spark, data_dir).priced_postings
    )


def fraud_reports_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each customer fraud report to the transactions flagged in the preceding week."""
    plan = plan_load(spark, data_dir)
    return fraud_patterns.match_fraud_reports(plan.tickets, plan.transactions)


def approx_busiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with at least 0.1% of a channel's raw ledger rows."""
    return fraud_patterns.busiest_accounts(Extracts(spark, data_dir)[layouts.LEDGER])


def trace_flagged_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every account that flagged funds could have reached through later transfers, and when."""
    plan = plan_load(spark, data_dir)
    return money_flows.trace_flagged_funds(
        plan.transactions, plan.account_screening.accepted
    )


def transfer_risk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account's exposure to funds from accounts with flagged transactions."""
    plan = plan_load(spark, data_dir)
    return money_flows.transfer_risk_rank(
        plan.transactions, plan.account_screening.accepted
    )
