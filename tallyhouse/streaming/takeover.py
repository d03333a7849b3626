"""Join the app and ledger feeds to detect account takeovers: large transfers soon after a profile change."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.temporal import HOUR
from tallyhouse.jobs import increments
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.lookup import salted_join
from tallyhouse.operators.timeline import filter_to_recent_periods, time_bucket
from tallyhouse.plans import ledger
from tallyhouse.session import run_in_parallel
from tallyhouse.sources import layouts
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.store import TableStore, Transaction
from tallyhouse.streaming.app import parse_timestamped_events
from tallyhouse.streaming.feeds import Feed, run_stream

TAKEOVER_ALERTS = "takeover_alerts"
PROFILE_CHANGES = "profile_changes"
LARGE_TRANSFERS = "large_transfers"

LARGE_TRANSFER_USD = 5000
MAX_LAG_SECONDS = HOUR


def raise_takeover_alerts(
    app_feed: Feed,
    ledger_feed: Feed,
    store: TableStore,
    accounts: DataFrame,
    rates: DataFrame,
) -> None:
    """Upsert an alert for each pair of a profile change and a large transfer by that customer within the next hour.

    Both sides of the join are stored, so results do not depend on which feed is ahead or how late a row arrives.
    """
    changes = parse_timestamped_events(
        app_feed.read(store.spark, layouts.APP_EVENTS)
    ).filter("event_type = 'update_profile' AND success = 1 AND customer_id != ''")
    transfers = ledger.parse_ledger(
        ledger_feed.read(store.spark, layouts.LEDGER)
    ).filter("reject_reason IS NULL AND txn_type = 'transfer'")
    combined_stream = union_all(
        [
            changes.selectExpr("struct(customer_id, event_id, t) AS change"),
            transfers.selectExpr(
                "struct(row_no, txn_id, account_id, currency, amount, ts, t, reject_reason) AS transfer"
            ),
        ]
    )
    run_stream(
        TAKEOVER_ALERTS,
        combined_stream,
        store,
        partial(_update_takeover_alerts, accounts=accounts, rates=rates),
        ledger_feed.poll_interval,
    )


def _update_takeover_alerts(
    transaction: Transaction, batch: DataFrame, accounts: DataFrame, rates: DataFrame
) -> None:
    batch = stage(batch)
    changes = batch.filter("change IS NOT NULL").select("change.*").distinct()
    enriched_transfers = ledger.attach_account(
        batch.filter("transfer IS NOT NULL").select("transfer.*"), accounts
    )
    large_transfers = ledger.with_amount_usd(
        ledger.with_date_and_hour(enriched_transfers), rates
    ).filter(f"customer_id IS NOT NULL AND amount_usd > {LARGE_TRANSFER_USD}")
    transfers = large_transfers.groupBy("customer_id", "txn_id", "t").agg(
        expr("max(amount_usd) AS amount_usd")
    )
    new_changes, new_transfers = run_in_parallel(
        transaction.spark,
        [
            partial(transaction.append, PROFILE_CHANGES, changes),
            partial(transaction.append, LARGE_TRANSFERS, transfers),
        ],
    )

    # A pair of two new rows appears in both joins; the min/max aggregation below deduplicates it.
    pairs = _join_changes_to_transfers(
        new_changes,
        filter_to_recent_periods(
            transaction[LARGE_TRANSFERS], new_changes, after=MAX_LAG_SECONDS
        ),
    ).union(
        _join_changes_to_transfers(
            filter_to_recent_periods(
                transaction[PROFILE_CHANGES], new_transfers, before=MAX_LAG_SECONDS
            ),
            new_transfers,
        )
    )
    key_columns = ["customer_id", "event_id", "txn_id"]
    aggregations = (
        expr("min(lag_sec) AS lag_sec"),
        expr("max(amount_usd) AS amount_usd"),
    )
    updated_alerts = increments.merge_partial_totals(
        transaction.get(TAKEOVER_ALERTS), pairs, key_columns, *aggregations
    )
    transaction.upsert(TAKEOVER_ALERTS, updated_alerts, key_columns)


def _join_changes_to_transfers(changes: DataFrame, transfers: DataFrame) -> DataFrame:
    """Range-join profile changes to transfers, comparing each change only with its own hourly bucket and the next."""
    bucketed_changes = changes.withColumn(
        "own", time_bucket("t", MAX_LAG_SECONDS)
    ).selectExpr(
        "customer_id",
        "event_id",
        "t AS changed",
        "explode(array(own, own + 1)) AS cell",
    )
    bucketed_transfers = transfers.withColumn("cell", time_bucket("t", MAX_LAG_SECONDS))
    pairs = salted_join(
        bucketed_transfers,
        bucketed_changes,
        ["customer_id", "cell"],
        ["txn_id"],
        ["event_id"],
    )
    pairs_with_lag = pairs.selectExpr(
        "customer_id", "event_id", "txn_id", "t - changed AS lag_sec", "amount_usd"
    )
    return pairs_with_lag.filter(f"lag_sec >= 0 AND lag_sec <= {MAX_LAG_SECONDS}")
