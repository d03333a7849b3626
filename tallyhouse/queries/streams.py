"""Run each streaming job until all available input is processed, and return its output table.

Static inputs are read from the data directory. If no ``feed`` is given, the job's source extract is
replayed as a stream. Calling a job again with the same output directory resumes it.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.load import load_missing
from tallyhouse.operators.frames import create_empty_dataframe
from tallyhouse.plans import schema
from tallyhouse.queries import plan_load
from tallyhouse.session import run_in_parallel
from tallyhouse.sources import layouts
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming import app, crm, ledger, takeover
from tallyhouse.streaming.feeds import Feed, create_replay_feed


def stream_ledger_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Load the ledger in micro-batches and return the transaction table."""
    extracts = Extracts(spark, data_dir)
    warehouse = TableStore(spark, out_dir)
    setup_tasks = [
        lambda: feed or create_replay_feed(extracts, layouts.LEDGER, warehouse),
        lambda: load_missing(
            extracts, warehouse, [schema.DIM_ACCOUNT, schema.DIM_FX_RATES]
        ),
    ]
    ledger_feed, _ = run_in_parallel(spark, setup_tasks)
    ledger.load_transactions(ledger_feed, warehouse)
    return warehouse.snapshot()[schema.FACT_TRANSACTIONS.name]


def stream_velocity_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Emit an alert for the start of each ten-minute window in which an account reaches five transactions."""
    store = TableStore(spark, out_dir)
    ledger.raise_velocity_alerts(
        feed or create_replay_feed(Extracts(spark, data_dir), layouts.LEDGER, store),
        store,
    )
    return store.snapshot()[ledger.VELOCITY_ALERTS]


def stream_channel_volume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Aggregate daily ledger volume in USD by country and channel."""
    plan = plan_load(spark, data_dir)
    store = TableStore(spark, out_dir)
    setup_tasks = [
        lambda: feed or create_replay_feed(plan.extracts, layouts.LEDGER, store),
        lambda: stage(
            plan.account_screening.winners.select(
                "account_id", "customer_id", "currency", "owner_country"
            )
        ),
        lambda: plan.rates,
    ]
    ledger_feed, accounts, rates = run_in_parallel(spark, setup_tasks)
    ledger.monitor_channel_volume(ledger_feed, store, accounts, rates)
    return store.snapshot()[ledger.CHANNEL_VOLUME]


def stream_app_uploads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Merge all JSON uploads into the app event table and return it."""
    plan = plan_load(spark, data_dir)
    warehouse = TableStore(spark, out_dir)
    setup_tasks = [
        lambda: feed
        or create_replay_feed(plan.extracts, layouts.APP_UPLOADS, warehouse),
        lambda: stage(plan.customers.select("customer_id", "country", "segment")),
        lambda: load_missing(plan.extracts, warehouse, [schema.FACT_APP_EVENTS]),
    ]
    upload_feed, customers, _ = run_in_parallel(spark, setup_tasks)
    app.load_uploads(upload_feed, warehouse, customers)
    return warehouse.snapshot()[schema.FACT_APP_EVENTS.name]


def stream_app_failure_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Count app events and failures per device over one-hour sliding windows, with outage alerts."""
    store = TableStore(spark, out_dir)
    app.monitor_failures(
        feed
        or create_replay_feed(Extracts(spark, data_dir), layouts.APP_EVENTS, store),
        store,
    )
    return store.snapshot()[app.FAILURE_WINDOWS]


def stream_app_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Sessionize each customer's app events by inactivity gap."""
    store = TableStore(spark, out_dir)
    app.sessionize_events(
        feed
        or create_replay_feed(Extracts(spark, data_dir), layouts.APP_EVENTS, store),
        store,
    )
    return store.snapshot()[app.SESSIONS]


def stream_takeover_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    app_feed: Feed | None = None,
    ledger_feed: Feed | None = None,
) -> DataFrame:
    """Emit account takeover alerts for large transfers within an hour of a customer profile change."""
    plan = plan_load(spark, data_dir)
    store = TableStore(spark, out_dir)
    setup_tasks = [
        lambda: app_feed
        or create_replay_feed(plan.extracts, layouts.APP_EVENTS, store),
        lambda: ledger_feed or create_replay_feed(plan.extracts, layouts.LEDGER, store),
        lambda: stage(
            plan.latest_account_rows.select("account_id", "customer_id", "currency")
        ),
        lambda: plan.rates,
    ]
    event_feed, posting_feed, accounts, rates = run_in_parallel(spark, setup_tasks)
    takeover.raise_takeover_alerts(event_feed, posting_feed, store, accounts, rates)
    return store.snapshot()[takeover.TAKEOVER_ALERTS]


def stream_crm_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Merge streamed CRM records into the customer dimension, first loading it without CRM values if missing."""
    extracts = Extracts(spark, data_dir)
    extracts_without_crm = Extracts(spark, data_dir)
    warehouse = TableStore(spark, out_dir)
    extracts_without_crm[layouts.CRM] = create_empty_dataframe(
        spark, layouts.CRM.schema
    )
    setup_tasks = [
        lambda: feed or create_replay_feed(extracts, layouts.CRM, warehouse),
        lambda: load_missing(extracts_without_crm, warehouse, [schema.DIM_CUSTOMER]),
    ]
    crm_feed, _ = run_in_parallel(spark, setup_tasks)
    crm.merge_crm_updates(crm_feed, warehouse)
    return warehouse.snapshot()[schema.DIM_CUSTOMER.name]
