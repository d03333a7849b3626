"""Stream CRM updates into the customer dimension."""

from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.jobs import increments
from tallyhouse.operators.lookup import broadcast_if_small
from tallyhouse.plans import customers, quality
from tallyhouse.plans.schema import (
    APPLIED_CRM_RECORDS,
    CRM_COLUMNS,
    DIM_CUSTOMER,
    MASTER_COLUMNS,
)
from tallyhouse.session import run_in_parallel
from tallyhouse.sources import layouts
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.store import TableStore, Transaction
from tallyhouse.streaming.feeds import Feed, run_stream


def merge_crm_updates(feed: Feed, warehouse: TableStore) -> None:
    """Update each customer's CRM columns from their latest record. Customers are never inserted or deleted."""
    # The feed never changes the master columns, so a snapshot taken at startup is sufficient.
    master = warehouse.snapshot()[DIM_CUSTOMER.name].select(*MASTER_COLUMNS)
    stream = feed.read(warehouse.spark, layouts.CRM)
    run_stream(
        DIM_CUSTOMER.name,
        stream,
        warehouse,
        partial(_apply_crm_updates, master=master),
        feed.poll_interval,
    )


def _apply_crm_updates(
    transaction: Transaction, raw: DataFrame, master: DataFrame
) -> None:
    records = stage(customers.resolve_identities(customers.clean_crm(raw), master))

    def update_customers() -> None:
        resolved = records.filter("customer_id IS NOT NULL").select(
            "customer_id", "row_no", *CRM_COLUMNS
        )
        latest_records = increments.keep_latest_across_batches(
            transaction, APPLIED_CRM_RECORDS, resolved, "customer_id", ["row_no"]
        )
        updated_customers = master.join(
            broadcast_if_small(latest_records), "customer_id"
        )
        transaction.upsert(
            DIM_CUSTOMER.name,
            updated_customers.select(*DIM_CUSTOMER.columns),
            DIM_CUSTOMER.key,
        )

    write_audit = partial(
        increments.audit,
        transaction,
        layouts.CRM.name,
        quality.audit_reconstructed_identities(records),
    )
    run_in_parallel(transaction.spark, [update_customers, write_audit])
