"""The ten standard KPI reports.

Sums use exact decimals and are rounded once, after aggregation, half away from zero. Three reports accept
``legacy``, which reproduces the inflated totals published before the migration. Those were caused by join
fan-out: each row was counted once per combination of its customer's rows in the other joined tables.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, desc, expr

from tallyhouse.functions.numbers import rounded_ratio, round_to_dollars
from tallyhouse.operators.frames import union_all
from tallyhouse.plans.schema import (
    ACTIVE_ACCOUNT,
    ACTIVE_CUSTOMER,
    ACTIVE_LOAN,
    NON_PERFORMING_LOAN,
)
from tallyhouse.plans.star import StarSchema
from tallyhouse.reports import holdings
from tallyhouse.reports.holdings import with_country, with_holdings

HIGH_VALUE_USD = 10_000
WATCH_LIST_SIZE = 20


def _sum_dollars(amount: str) -> Column:
    return round_to_dollars(expr(f"sum({amount})"))


def _ratio(numerator: str, denominator: str, scale: int) -> Column:
    return rounded_ratio(expr(numerator), expr(denominator), scale)


def _mean(column: str, scale: int) -> Column:
    return _ratio(f"sum({column})", f"count({column})", scale)


def _fanout_factor(legacy: bool, *count_columns: str) -> str:
    """Return SQL for a customer's join fan-out: the product of the joined row counts if ``legacy``, else 1."""
    return (
        " * ".join(f"greatest({column}, 1)" for column in count_columns)
        if legacy
        else "1"
    )


def executive_overview(star: StarSchema) -> DataFrame:
    """Return a one-row summary of active customers, deposits, the active loan portfolio and fraud exposure."""
    metric_dfs = (
        star.customers.filter(ACTIVE_CUSTOMER).agg(
            count("*").alias("active_customers")
        ),
        star.accounts.filter(ACTIVE_ACCOUNT).agg(
            count("*").alias("active_accounts"),
            _sum_dollars("if(balance_usd > 0, balance_usd, NULL)").alias(
                "total_deposits_usd"
            ),
        ),
        star.loans.filter(ACTIVE_LOAN).agg(
            count("*").alias("active_loans"),
            _sum_dollars("principal_usd").alias("loan_portfolio_usd"),
        ),
        star.transactions.filter("fraud_flag = 1").agg(
            count("*").alias("flagged_transactions"),
            _sum_dollars("amount_usd").alias("fraud_exposure_usd"),
        ),
    )
    combined_df = union_all(metric_dfs)
    return combined_df.selectExpr(
        *(f"max({name}) AS {name}" for name in combined_df.columns)
    )


def _portfolio_totals(legacy: bool, prefix: str = "") -> tuple[Column, Column]:
    return (
        _sum_dollars(
            f"credit_balances_usd * {_fanout_factor(legacy, 'active_loans')}"
        ).alias(f"{prefix}deposits_usd"),
        _sum_dollars(f"loans_usd * {_fanout_factor(legacy, 'accounts')}").alias(
            f"{prefix}loan_portfolio_usd"
        ),
    )


def _build_portfolios(star: StarSchema, customers: DataFrame) -> DataFrame:
    return with_holdings(customers, holdings.accounts(star), holdings.loans(star))


def portfolio_by_country(star: StarSchema, legacy: bool = False) -> DataFrame:
    """Aggregate customers, accounts of any status and active loans by customer country."""
    deposits, loan_book = _portfolio_totals(legacy)
    report_df = (
        _build_portfolios(star, star.customers)
        .groupBy("country")
        .agg(
            expr("count(*) AS customers"),
            expr("sum(accounts) AS accounts"),
            deposits,
            expr("sum(active_loans) AS loans"),
            loan_book,
        )
    )
    return report_df.orderBy(desc("deposits_usd"), "country")


def legacy_portfolio_parity(star: StarSchema) -> DataFrame:
    """Return the corrected and the inflated legacy totals by country, for reconciliation."""
    deposits, loan_book = _portfolio_totals(legacy=False)
    legacy_deposits, legacy_loan_book = _portfolio_totals(legacy=True, prefix="legacy_")
    return (
        _build_portfolios(star, star.customers)
        .groupBy("country")
        .agg(deposits, legacy_deposits, loan_book, legacy_loan_book)
    )


def churn_distribution(star: StarSchema, legacy: bool = False) -> DataFrame:
    """Aggregate customers, average NPS, active loans and deposits by churn risk and country."""
    weight = _fanout_factor(legacy, "active_accounts", "active_loans")
    rated_df = star.enriched_customers.filter("churn_risk IS NOT NULL")
    report_df = (
        _build_portfolios(star, rated_df)
        .groupBy("churn_risk", "country")
        .agg(
            expr(f"sum({weight}) AS customers"),
            _ratio(
                f"sum(nps_score * {weight})", f"sum(nvl2(nps_score, {weight}, 0))", 1
            ).alias("avg_nps"),
            expr("sum(active_loans) AS active_loans"),
            _sum_dollars(
                f"deposits_usd * {_fanout_factor(legacy, 'active_loans')}"
            ).alias("deposits_usd"),
        )
    )
    return report_df.orderBy("churn_risk", desc("deposits_usd"), "country")


def channel_volume(star: StarSchema) -> DataFrame:
    """Compute volume and fraud rate by customer country and channel, for transactions with a USD amount."""
    per_customer_df = (
        star.transactions.filter("amount_usd IS NOT NULL")
        .groupBy("customer_id", "channel")
        .agg(
            expr("count(*) AS txns"),
            expr("sum(amount_usd) AS usd"),
            expr("sum(fraud_flag) AS flagged"),
        )
    )
    report_df = (
        with_country(per_customer_df, star)
        .groupBy("country", "channel")
        .agg(
            expr("sum(txns) AS total_transactions"),
            _sum_dollars("usd").alias("volume_usd"),
            _ratio("sum(usd)", "sum(txns)", 2).alias("avg_amount_usd"),
            expr("sum(flagged) AS fraud_count"),
            _ratio("100 * sum(flagged)", "sum(txns)", 2).alias("fraud_rate_pct"),
        )
    )
    return report_df.orderBy("country", desc("volume_usd"), "channel")


def fraud_by_reason(star: StarSchema) -> DataFrame:
    """Aggregate exposure by combination of fraud labels, so that each transaction is counted exactly once."""
    report_df = (
        star.transactions.filter("fraud_flag = 1 AND amount_usd IS NOT NULL")
        .groupBy("fraud_reason")
        .agg(
            expr("count(*) AS flagged_txns"),
            _sum_dollars("amount_usd").alias("total_exposure_usd"),
            _mean("amount_usd", 2).alias("avg_amount_usd"),
            expr("min(date) AS first_seen"),
            expr("max(date) AS last_seen"),
        )
    )
    return report_df.orderBy(desc("total_exposure_usd"), "fraud_reason")


def _mean_rate_pct() -> Column:
    """Return the mean interest rate as a percentage, using decimals exact to 22 places and rounding once.

    No single decimal type covers all rates, so the sum is split into three parts: digits up to the fifth decimal
    place, the remainder, and values of magnitude 1e18 or more, where a double has no fractional part. Rounding ties
    fall on the fifth decimal place, so truncating the total there does not affect the result.
    """
    decimal_rate = "TRY_CAST(interest_rate AS DECIMAL(38,22))"
    integral_rate = "TRY_CAST(interest_rate AS DECIMAL(18,0))"
    floored_sum = f"sum(coalesce(floor({decimal_rate}, 5), {integral_rate}, 0))"
    remainder_sum = f"sum(coalesce(pmod({decimal_rate}, 0.00001), 0))"
    total = f"{floored_sum} + if({floored_sum} + floor({remainder_sum}, 5) >= 0, floor({remainder_sum}, 5), ceil({remainder_sum}, 5))"
    overflow_pct = expr(
        f"round(100 * avg(if({integral_rate} IS NULL, interest_rate, 0)), 2)"
    )
    return _ratio(f"100 * ({total})", "count(interest_rate)", 2) + overflow_pct


def loan_quality(star: StarSchema) -> DataFrame:
    """Aggregate loan count, principal, interest rate and days overdue by loan country and status."""
    report_df = star.loans.groupBy("country", "status").agg(
        expr("count(*) AS loans"),
        _sum_dollars("principal_usd").alias("principal_usd"),
        _mean_rate_pct().alias("avg_rate_pct"),
        _mean("days_overdue", 1).alias("avg_days_overdue"),
    )
    return report_df.orderBy("country", desc("loans"), "status")


def npl_rate(star: StarSchema) -> DataFrame:
    """Compute the non-performing share of loan principal by country. The denominator includes paid-off loans."""
    npl_principal = f"if({NON_PERFORMING_LOAN}, principal_usd, NULL)"
    report_df = star.loans.groupBy("country").agg(
        _sum_dollars("principal_usd").alias("total_portfolio_usd"),
        _sum_dollars(npl_principal).alias("npl_usd"),
        _ratio(f"100 * sum({npl_principal})", "sum(principal_usd)", 2).alias(
            "npl_rate_pct"
        ),
    )
    return report_df.orderBy(desc("npl_rate_pct"), "country")


def support_resolution(star: StarSchema) -> DataFrame:
    """Aggregate resolution time, satisfaction and escalations by call centre country and ticket category."""
    resolution_sec = "CAST(resolved_at - created_at AS BIGINT)"
    report_df = star.tickets.groupBy("country", "category").agg(
        expr("count(*) AS tickets"),
        _ratio(f"sum({resolution_sec})", f"60 * count({resolution_sec})", 1).alias(
            "avg_resolution_min"
        ),
        _mean("satisfaction", 2).alias("avg_satisfaction"),
        expr("count_if(resolution = 'escalated') AS escalated_count"),
    )
    return report_df.orderBy("country", desc("tickets"), "category")


def digital_adoption(star: StarSchema) -> DataFrame:
    """Aggregate app users, events per device and failure rate by country. Duration is averaged per event."""
    per_customer_df = star.app_events.groupBy("customer_id").agg(
        expr("count(*) AS events"),
        expr("sum(duration_sec) AS seconds"),
        expr("count(duration_sec) AS timed"),
        expr("count_if(device = 'ios') AS ios"),
        expr("count_if(device = 'android') AS android"),
        expr("count_if(success = 0) AS failures"),
    )
    report_df = (
        with_country(per_customer_df, star)
        .groupBy("country")
        .agg(
            expr("count(*) AS digital_customers"),
            expr("sum(events) AS total_events"),
            _ratio("sum(seconds)", "sum(timed)", 1).alias("avg_session_sec"),
            expr("sum(ios) AS ios_events"),
            expr("sum(android) AS android_events"),
            _ratio("100 * sum(failures)", "sum(events)", 2).alias("failure_rate_pct"),
        )
    )
    return report_df.orderBy(desc("digital_customers"), "country")


def high_value_at_risk(star: StarSchema, legacy: bool = False) -> DataFrame:
    """Return the top 20 high-value customers with high churn risk, by deposits. Ticket counts cover all years."""
    at_risk_df = star.enriched_customers.filter("churn_risk = 'high'")
    customers = with_holdings(
        at_risk_df,
        holdings.accounts(star),
        holdings.loans(star),
        holdings.tickets(star),
    )
    deposits = round_to_dollars(
        expr(f"deposits_usd * ({_fanout_factor(legacy, 'active_loans', 'tickets')})")
    )
    high_value_df = customers.withColumn("total_deposits_usd", deposits).filter(
        f"total_deposits_usd > {HIGH_VALUE_USD}"
    )
    report_df = high_value_df.selectExpr(
        "customer_id",
        "concat_ws(' ', first_name, last_name) AS customer_name",
        "country",
        "segment",
        "churn_risk",
        "nps_score",
        "total_deposits_usd",
        "active_loans",
        "tickets AS support_tickets_ytd",
    )
    return report_df.orderBy(desc("total_deposits_usd"), "customer_id").limit(
        WATCH_LIST_SIZE
    )


def standard_reports(
    legacy: bool = False,
) -> dict[str, Callable[[StarSchema], DataFrame]]:
    """Return the builders of the reports that are published together, keyed by report name."""
    return {
        "kpi_executive_overview": executive_overview,
        "kpi_portfolio_by_country": partial(portfolio_by_country, legacy=legacy),
        "kpi_churn_distribution": partial(churn_distribution, legacy=legacy),
        "kpi_channel_volume": channel_volume,
        "kpi_fraud_by_reason": fraud_by_reason,
        "kpi_loan_quality": loan_quality,
        "kpi_npl_rate": npl_rate,
        "kpi_support_resolution": support_resolution,
        "kpi_digital_adoption": digital_adoption,
        "kpi_high_value_at_risk": partial(high_value_at_risk, legacy=legacy),
    }
