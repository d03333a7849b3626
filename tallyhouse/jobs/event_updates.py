"""Merge uploaded app events into the event table, with the same result as a full load of the combined log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from tallyhouse.jobs.decisions import ARRIVAL_ORDER, UPLOADS, IS_LATEST_FOR_ID
from tallyhouse.jobs.intake import UpdateBatch
from tallyhouse.plans import quality
from tallyhouse.plans.contacts import clean_app_events
from tallyhouse.plans.schema import DIM_CUSTOMER, EVENT_HISTORY, FACT_APP_EVENTS
from tallyhouse.plans.screening import raw_record, with_owner
from tallyhouse.sources import layouts
from tallyhouse.sources.deliveries import parse_json_uploads
from tallyhouse.sources.scratch import scratch_scope, stage
from tallyhouse.sources.store import DELETED_COLUMN, TableStore


def validate_uploads(uploads: DataFrame, customers: DataFrame) -> DataFrame:
    """Parse, clean and stage uploaded events. An invalid upload yields one row with ``outcome`` as its reject reason."""
    parsed = parse_json_uploads(uploads).withColumn(
        "metadata", struct(*layouts.EVENT_METADATA_SCHEMA.names)
    )
    cleaned = clean_app_events(parsed).withColumn(
        "reject_reason", expr("if(outcome = 'ok', reject_reason, outcome)")
    )
    return stage(with_owner(cleaned, customers))


def upload_raw_record() -> Column:
    """Build the quarantine's ``raw_record`` column: the event's raw values, or the payload of an invalid upload."""
    return (
        when(expr("outcome = 'ok'"), raw_record("raw"))
        .otherwise(col("payload"))
        .alias("raw_record")
    )


def merge_uploads(warehouse: TableStore, uploads: DataFrame, origin: str = "") -> None:
    """Upsert events from unprocessed uploads, and update the quarantine, audit trail and counts."""
    with scratch_scope(warehouse.spark), warehouse.transaction() as transaction:
        batch = UpdateBatch(transaction, layouts.APP_UPLOADS, uploads, origin)
        if batch.rows.isEmpty():
            return
        events = validate_uploads(batch.rows, transaction[DIM_CUSTOMER.name])
        events = events.withColumn("revision", lit(batch.register()))
        records = events.select(
            *ARRIVAL_ORDER,
            *FACT_APP_EVENTS.columns,
            expr("event_id AS record_key"),
            expr("nullif(reject_reason, 'orphan') AS fault"),
            expr("reject_reason <=> 'orphan' AS is_orphan"),
            when(expr("reject_reason IS NOT NULL"), upload_raw_record()).alias(
                "raw_record"
            ),
        )
        history = transaction[EVENT_HISTORY].withColumnRenamed("event_id", "record_key")
        classified = UPLOADS.judge(transaction, records, history)

        latest_events = classified.filter(IS_LATEST_FOR_ID).withColumnRenamed(
            "is_orphan", DELETED_COLUMN
        )
        transaction.upsert(
            FACT_APP_EVENTS.name,
            latest_events.select(*FACT_APP_EVENTS.columns, DELETED_COLUMN),
            FACT_APP_EVENTS.key,
        )
        transaction.append(
            EVENT_HISTORY, latest_events.select("event_id", *ARRIVAL_ORDER)
        )
        metric_exprs = {
            "app_events.clean": "count_if(fault IS NULL)",
            "app_events.rejected": "count_if(fault != 'malformed')",
        }
        audit_entries = quality.audit_unparseable_values(
            events.filter("outcome = 'ok'").select("row_no", "raw.*"),
            layouts.APP_EVENTS,
        )
        UPLOADS.record(
            transaction,
            classified,
            quality.compute_metrics(classified, metric_exprs),
            audit_entries,
        )
