"""Train each model and return its scores. Models and their test metrics are saved to the output directory.

The four classifiers accept ``retrain=False`` to score new data with the previously saved model.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.learning import (
    anomalies,
    forecast,
    identity_links,
    risk,
    segments,
    ticket_categories,
)
from tallyhouse.learning.training import ModelRegistry
from tallyhouse.plans.star import with_owner_country
from tallyhouse.queries import plan_load, get_star_schema
from tallyhouse.sources import layouts
from tallyhouse.sources.store import TableStore


def learn_fraud_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    retrain: bool = True
) -> DataFrame:
    """Predict each transaction's fraud probability with a model trained on fraud review outcomes."""
    plan = plan_load(spark, data_dir)
    return risk.fraud_scores(
        plan.transactions,
        plan.extracts[layouts.FRAUD_REVIEWS],
        ModelRegistry(spark, out_dir, retrain),
    )


def learn_churn_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    retrain: bool = True
) -> DataFrame:
    """Predict each customer's probability of a high churn rating with a model trained on rated customers."""
    return risk.churn_scores(
        get_star_schema(spark, data_dir), ModelRegistry(spark, out_dir, retrain)
    )


def learn_loan_default(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    retrain: bool = True
) -> DataFrame:
    """Predict each loan's probability of becoming non-performing."""
    star = get_star_schema(spark, data_dir)
    return risk.default_scores(
        star.loans, star.customers, ModelRegistry(spark, out_dir, retrain)
    )


def learn_ticket_category(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    retrain: bool = True
) -> DataFrame:
    """Predict a standard category for each ticket from the agent's notes."""
    return ticket_categories.predict_categories(
        plan_load(spark, data_dir).tickets, ModelRegistry(spark, out_dir, retrain)
    )


def learn_customer_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster customers by channel usage."""
    return segments.channel_segments(
        get_star_schema(spark, data_dir).postings, TableStore(spark, out_dir)
    )


def forecast_channel_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily transaction count forecasts against actuals for the ledger's last four weeks."""
    star = get_star_schema(spark, data_dir)
    return forecast.backtest_volume_forecast(
        with_owner_country(star.postings, star, "txn_id")
    )


def learn_account_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by anomaly score, based on transaction timing, amounts and channels."""
    return anomalies.account_anomalies(get_star_schema(spark, data_dir).transactions)


def learn_identity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a match probability for each uncertain link between a CRM record and a customer."""
    plan = plan_load(spark, data_dir)
    return identity_links.identity_links(plan.crm, plan.customers)
