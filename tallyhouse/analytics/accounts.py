"""Customer and account analytics: customer 360, cash flows, history, dormancy and deposit concentration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, desc, expr, lit, struct

from tallyhouse.functions.numbers import USD_TOTAL, percent, usd_sum
from tallyhouse.operators.lookup import broadcast_if_small
from tallyhouse.operators.ordered import BlockedWindow
from tallyhouse.plans import fx
from tallyhouse.plans.schema import ACTIVE_ACCOUNT, ACTIVE_LOAN, DEPOSIT
from tallyhouse.plans.star import StarSchema
from tallyhouse.reports import holdings
from tallyhouse.sources.scratch import stage

VERSIONED_COLUMNS = (
    "customer_id",
    "product",
    "currency",
    "balance",
    "opened_at",
    "status",
)


def customer_360(star: StarSchema) -> DataFrame:
    """Return one row per customer with aggregates from every table and the last activity date."""
    aggregators = (
        holdings.accounts,
        holdings.loans,
        holdings.transactions,
        holdings.tickets,
        holdings.app_events,
    )

    def usd_or_zero_sql(name: str) -> str:
        return f"CAST(coalesce({name}, 0) AS {USD_TOTAL}) AS {name}"

    return holdings.with_holdings(
        star.enriched_customers, *(agg_fn(star) for agg_fn in aggregators)
    ).selectExpr(
        "customer_id",
        "country",
        "segment",
        "churn_risk",
        "accounts",
        usd_or_zero_sql("deposits_usd"),
        "active_loans",
        usd_or_zero_sql("loans_usd"),
        "txn_count",
        usd_or_zero_sql("volume_usd"),
        "flagged_count",
        "tickets",
        "app_event_count",
        "greatest(last_transaction, last_app_event, last_ticket) AS last_activity",
    )


def monthly_flows(transactions: DataFrame) -> DataFrame:
    """Compute inflow, outflow and cumulative net flow per account and month. Only deposits count as inflows."""
    monthly_totals = transactions.groupBy(
        "account_id", expr("trunc(date, 'month') AS month_start")
    ).agg(
        expr("count(*) AS txn_count"),
        expr("count_if(amount_usd IS NULL) AS unpriced_count"),
        usd_sum(expr("if(txn_type = 'deposit', amount_usd, NULL)")).alias("inflow_usd"),
        usd_sum(expr("if(txn_type = 'deposit', NULL, amount_usd)")).alias(
            "outflow_usd"
        ),
    )
    running_net = expr("sum(inflow_usd - outflow_usd)").over(
        Window.partitionBy("account_id").orderBy("month_start")
    )
    return monthly_totals.withColumn("cumulative_net_usd", running_net.cast(USD_TOTAL))


def account_history(account_rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 account history. Each version is valid from its source row until the next change."""
    window = BlockedWindow(["account_id"], ["row_no"])
    states = window.split(
        account_rows.select(
            "account_id", "row_no", struct(*VERSIONED_COLUMNS).alias("state")
        )
    )
    versions = stage(
        window.with_previous(states, "state", "before")
        .filter("NOT (state <=> before)")
        .drop("before")
    )
    numbered_versions = window.with_running_total(
        versions, lit(1), "version_no", "versions"
    )
    return window.with_next(numbered_versions, "row_no", "valid_to_row").selectExpr(
        "account_id",
        "CAST(version_no AS INT) AS version_no",
        "state.*",
        "row_no AS valid_from_row",
        "valid_to_row",
    )


def dormant_accounts(
    accounts: DataFrame, transactions: DataFrame, min_idle_days: int = 365
) -> DataFrame:
    """Return active accounts idle for at least ``min_idle_days`` as of the latest ledger date.

    Accounts with neither a transaction date nor an opening date are also included.
    """
    last_txns = stage(
        transactions.groupBy("account_id").agg(expr("max(date) AS last_txn_date"))
    )
    activity = accounts.filter(ACTIVE_ACCOUNT).join(
        broadcast_if_small(last_txns), "account_id", "left"
    )
    activity = activity.withColumn(
        "reporting_day", last_txns.agg(F.max("last_txn_date")).scalar()
    )
    idle = activity.withColumn(
        "idle_days", datediff("reporting_day", coalesce("last_txn_date", "opened_at"))
    )
    dormant = idle.filter(
        f"reporting_day IS NOT NULL AND (idle_days IS NULL OR idle_days >= {min_idle_days})"
    )
    return dormant.select(
        "account_id", "customer_id", "balance_usd", "last_txn_date", "idle_days"
    )


def deposit_concentration(star: StarSchema) -> DataFrame:
    """Rank each country's depositors into exact deciles, largest first, and compute each decile's deposit share."""
    depositors = holdings.with_country(
        holdings.accounts(star).filter("deposits_usd IS NOT NULL"), star
    )
    rank_window = BlockedWindow(["country"], [desc("deposits_usd"), "customer_id"])
    blocks = rank_window.split(
        depositors.select("country", "customer_id", "deposits_usd")
    )
    ranked = rank_window.with_running_total(blocks, lit(1), "place", "depositors")
    deciles = ranked.groupBy(
        "country", expr("CAST(10 * (place - 1) DIV depositors + 1 AS INT) AS decile")
    ).agg(
        expr("count(*) AS customers"),
        usd_sum("deposits_usd").alias("deposits_usd"),
        expr("min(deposits_usd) AS min_usd"),
    )
    country_window = Window.partitionBy("country")
    total = F.sum("deposits_usd").over(country_window)
    return deciles.withColumns(
        {
            "share_pct": percent(col("deposits_usd"), total),
            "cumulative_share_pct": percent(
                F.sum("deposits_usd").over(country_window.orderBy("decile")), total
            ),
        }
    )


def fx_revaluation(star: StarSchema) -> DataFrame:
    """Revalue deposits and active loans at the latest FX rate and compare with the USD value booked at opening."""
    deposits = star.accounts.filter(DEPOSIT).selectExpr(
        "'deposits' AS book",
        "customer_id",
        "currency",
        "balance AS amount",
        "balance_usd AS booked",
    )
    loans = star.loans.filter(
        f"{ACTIVE_LOAN} AND principal_usd IS NOT NULL"
    ).selectExpr(
        "'loans' AS book",
        "customer_id",
        "currency",
        "principal AS amount",
        "principal_usd AS booked",
    )
    # Dates after the end of the FX series use the latest available rate.
    positions = deposits.union(loans).selectExpr("*", "DATE '9999-12-31' AS valued_on")
    revalued = fx.with_usd(positions, star.rates, "amount", "valued_on")
    customer_totals = revalued.groupBy("customer_id", "book", "currency").agg(
        expr("count(*) AS positions"),
        expr("sum(booked) AS booked"),
        expr("sum(amount_usd) AS revalued"),
    )
    return (
        holdings.with_country(customer_totals, star)
        .groupBy("book", "country", "currency")
        .agg(
            expr("sum(positions) AS positions"),
            expr(f"CAST(sum(booked) AS {USD_TOTAL}) AS booked_usd"),
            expr(f"CAST(sum(revalued) AS {USD_TOTAL}) AS current_usd"),
            expr(f"CAST(sum(revalued) - sum(booked) AS {USD_TOTAL}) AS change_usd"),
        )
    )
