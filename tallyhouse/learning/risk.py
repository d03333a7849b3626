"""Fraud, churn and loan default models. Each is evaluated on the latest period, which is held out from training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.analytics.fraud_rules import with_review_outcomes
from tallyhouse.learning.training import (
    ModelRegistry,
    learn_probability,
    train_test_split_sql,
)
from tallyhouse.operators.lookup import lookup
from tallyhouse.plans import fraud
from tallyhouse.plans.schema import (
    ACTIVE_ACCOUNT,
    DEPOSIT,
    NON_PERFORMING_LOAN,
    PERFORMING_LOAN,
)
from tallyhouse.plans.star import StarSchema
from tallyhouse.reports.holdings import aggregate_by_customer, with_holdings

_AMOUNT_BAND = "coalesce(string(floor(2 * log2(1 + amount_usd))), 'unpriced')"
_WIDE_AMOUNT_BAND = "floor(log2(1 + amount_usd) / 2)"

FRAUD_FEATURES = {
    **{label: f"contains(fraud_reason, '{label}')" for label in fraud.FRAUD_LABELS},
    "hour": "string(hour)",
    "country": "owner_country",
    "amount": _AMOUNT_BAND,
    "just_under_threshold": "concat_ws('/', txn_type, amount_usd >= 4000 AND amount_usd < 5000)",
    "channel_and_type": "concat_ws('/', channel, txn_type)",
    "channel_and_amount": f"concat_ws('/', channel, {_WIDE_AMOUNT_BAND})",
    "type_and_amount": f"concat_ws('/', txn_type, {_WIDE_AMOUNT_BAND})",
    "segment_and_amount": f"concat_ws('/', owner_segment, {_WIDE_AMOUNT_BAND})",
    "night_and_amount": f"concat_ws('/', hour < 6, {_WIDE_AMOUNT_BAND})",
    "reason_and_channel": "concat_ws('/', fraud_reason, channel)",
}

CHURN_FEATURES = {
    "nps": "coalesce(least(nps_score, 10), 7)",
    "nps_missing": "nps_score IS NULL",
    "status": "status",
    "segment": "segment",
    "country": "country",
    "unmanaged": "assigned_exec IS NULL",
    "last_contact": "string(year(last_contact) * 2 + int(month(last_contact) > 6))",
    "last_transaction": "string(year(last_transaction))",
    "last_app_event": "string(year(last_app_event))",
    "satisfaction": "least(coalesce(satisfaction, 4), 5)",
    "app_failure_share": "app_failure_share",
    **{
        column: f"log1p(coalesce({column}, 0))"
        for column in (
            "active_accounts",
            "deposits_usd",
            "txns",
            "tickets",
            "complaints",
            "escalations",
            "app_events",
        )
    },
}

LOAN_FEATURES = {
    "interest_rate": "if(interest_rate BETWEEN 0 AND 1, 10 * (interest_rate - 0.25), NULL)",
    "rate_missing": "NOT coalesce(interest_rate BETWEEN 0 AND 1, false)",
    "term": "ln(if(term_months > 0, term_months, 36))",
    "principal": "log1p(coalesce(abs(principal_usd), 0))",
    "principal_missing": "principal_usd IS NULL",
    "collateral": "collateral",
    "country_and_currency": "concat_ws('/', home_country, currency)",
    "segment": "segment",
    "age": "string(floor(months_between(start_date, dob) / 180))",
    "tenure": "string(floor(log2(1 + greatest(months_between(start_date, registered_at) / 12, 0))))",
}


def fraud_scores(
    transactions: DataFrame,
    reviews: DataFrame,
    registry: ModelRegistry,
    test_start_date: str = "2024-01-01",
) -> DataFrame:
    """Score each transaction's probability of confirmed fraud, using the rule-based flag as the baseline."""
    labelled = with_review_outcomes(transactions, reviews, "left").withColumnRenamed(
        "confirmed", "label"
    )
    examples = labelled.selectExpr(
        "*", train_test_split_sql(f"date >= DATE '{test_start_date}'")
    )
    return learn_probability(
        "fraud_score", examples, "txn_id", FRAUD_FEATURES, "fraud_flag", registry
    )


def churn_scores(
    star: StarSchema, registry: ModelRegistry, test_start_date: str = "2020-01-01"
) -> DataFrame:
    """Score each customer's probability of being rated a high churn risk, using NPS alone as the baseline."""
    customer_features = with_holdings(
        star.enriched_customers,
        aggregate_by_customer(
            star.accounts,
            f"count_if({ACTIVE_ACCOUNT}) AS active_accounts",
            f"sum(if({DEPOSIT}, balance_usd, 0)) AS deposits_usd",
        ),
        aggregate_by_customer(
            star.postings, "count(*) AS txns", "max(date) AS last_transaction"
        ),
        aggregate_by_customer(
            star.tickets,
            "count(*) AS tickets",
            "count_if(category = 'complaint') AS complaints",
            "count_if(resolution = 'escalated') AS escalations",
            "avg(satisfaction) AS satisfaction",
        ),
        aggregate_by_customer(
            star.app_events,
            "count(*) AS app_events",
            "avg(1 - success) AS app_failure_share",
            "max(date) AS last_app_event",
        ),
    )
    label = expr(
        "CASE WHEN churn_risk = 'high' THEN true WHEN churn_risk IN ('low', 'medium') THEN false END"
    )
    examples = customer_features.withColumn("label", label).selectExpr(
        "*", train_test_split_sql(f"registered_at >= DATE '{test_start_date}'")
    )
    return learn_probability(
        "churn_risk",
        examples,
        "customer_id",
        CHURN_FEATURES,
        "-coalesce(nps_score, 7)",
        registry,
    )


def default_scores(
    loans: DataFrame,
    customers: DataFrame,
    registry: ModelRegistry,
    test_start_date: str = "2024-01-01",
) -> DataFrame:
    """Score each loan's probability of becoming non-performing, using features known at origination."""
    borrowers = customers.selectExpr(
        "customer_id", "country AS home_country", "segment", "dob", "registered_at"
    )
    label = expr(
        f"CASE WHEN {NON_PERFORMING_LOAN} THEN true WHEN {PERFORMING_LOAN} THEN false END"
    )
    labelled = lookup(loans, borrowers, ["customer_id"], row_id=["loan_id"]).withColumn(
        "label", label
    )
    examples = labelled.selectExpr(
        "*", train_test_split_sql(f"start_date >= DATE '{test_start_date}'")
    )
    return learn_probability(
        "loan_default",
        examples,
        "loan_id",
        LOAN_FEATURES,
        "round(coalesce(interest_rate, 0), 6)",
        registry,
    )
