"""Streaming jobs for the ledger feed: transaction loading, velocity alerts and daily channel volume."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.config import DEFAULT_POLICY, FraudRules
from tallyhouse.functions.numbers import usd_sum
from tallyhouse.functions.temporal import from_seconds
from tallyhouse.jobs.ledger_updates import apply_ledger_rows
from tallyhouse.operators.timeline import Timeline, filter_near_recent_rows
from tallyhouse.plans import ledger
from tallyhouse.plans.schema import FACT_TRANSACTIONS
from tallyhouse.sources import layouts
from tallyhouse.sources.store import TableStore, Transaction
from tallyhouse.streaming.feeds import Feed, run_stream

VELOCITY_ALERTS = "velocity_alerts"
LEDGER_TICKS = "ledger_ticks"
CHANNEL_VOLUME = "channel_volume"


def load_transactions(
    feed: Feed, warehouse: TableStore, rules: FraudRules = DEFAULT_POLICY.fraud
) -> None:
    """Incrementally update the transaction table, including fraud labels, to match a full load of all rows so far."""
    stream = feed.read(warehouse.spark, layouts.LEDGER)
    run_stream(
        FACT_TRANSACTIONS.name,
        stream,
        warehouse,
        partial(apply_ledger_rows, rules=rules),
        feed.poll_interval,
    )


def raise_velocity_alerts(
    feed: Feed, store: TableStore, rules: FraudRules = DEFAULT_POLICY.fraud
) -> None:
    """Upsert an alert for each account and second at which a burst starts. Late rows may add or update alerts."""
    stream = ledger.parse_ledger(feed.read(store.spark, layouts.LEDGER)).filter(
        "reject_reason IS NULL"
    )
    apply_batch = partial(_update_velocity_alerts, rules=rules)
    run_stream(
        VELOCITY_ALERTS,
        stream.select("account_id", "t"),
        store,
        apply_batch,
        feed.poll_interval,
    )


def _update_velocity_alerts(
    transaction: Transaction, rows: DataFrame, rules: FraudRules
) -> None:
    """Recompute only the windows that may contain a new row. Counts only increase, so alerts are never retracted."""
    window_seconds = rules.burst_seconds
    new_counts = transaction.append(
        LEDGER_TICKS,
        rows.groupBy("account_id", "t")
        .agg(expr("count(*) AS n"))
        .sortWithinPartitions("t"),
    )
    per_second_counts = filter_near_recent_rows(
        transaction[LEDGER_TICKS],
        new_counts,
        ["account_id"],
        window_seconds,
        row_id=["t"],
    )
    timeline = Timeline(["account_id"], 0, window_seconds)
    window_counts = timeline.split(per_second_counts).withColumns(
        {
            "row_count": timeline.total("n", 0, window_seconds),
            "closer": timeline.latest("n", 0, window_seconds),
        }
    )
    burst_windows = timeline.rejoin(window_counts).filter(
        f"precedes_recent AND row_count >= {rules.burst_rows}"
    )
    alerts = burst_windows.select(
        "account_id",
        from_seconds("t").alias("window_start"),
        "row_count",
        from_seconds("closer.t").alias("last_ts"),
    )
    transaction.upsert(
        VELOCITY_ALERTS, alerts.distinct(), ["account_id", "window_start"]
    )


def monitor_channel_volume(
    feed: Feed, store: TableStore, accounts: DataFrame, rates: DataFrame
) -> None:
    """Maintain daily totals of all parseable rows by country and channel; rows with no customer get country 'unknown'.

    ``accounts`` has one row per ID, including orphans, with ``owner_country``. State grows with the number
    of dates rather than rows, so the totals are held as streaming state and only updated ones are written.
    """
    parsed_df = ledger.parse_ledger(feed.read(store.spark, layouts.LEDGER)).filter(
        "reject_reason IS NULL"
    )
    enriched_df = ledger.attach_account(
        parsed_df,
        accounts,
        ledger.busy_accounts(feed.arrived(store.spark, layouts.LEDGER)),
    )
    usd_df = ledger.with_amount_usd(ledger.with_date_and_hour(enriched_df), rates)
    totals = usd_df.groupBy(
        "date", expr("coalesce(owner_country, 'unknown') AS country"), "channel"
    ).agg(
        expr("count(*) AS row_count"),
        expr("count_if(amount_usd IS NULL) AS unpriced_count"),
        usd_sum("amount_usd").alias("volume_usd"),
    )

    def upsert_totals(transaction: Transaction, updated_totals: DataFrame) -> None:
        transaction.upsert(
            CHANNEL_VOLUME, updated_totals, ["date", "country", "channel"]
        )

    run_stream(
        CHANNEL_VOLUME,
        totals,
        store,
        upsert_totals,
        feed.poll_interval,
        aggregated=True,
    )
