"""Clean the two customer interaction logs: support tickets and app events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lower, upper

from tallyhouse.config import DEFAULT_POLICY, Policy
from tallyhouse.functions.codes import category_code, customer_id_from_number
from tallyhouse.functions.temporal import parse_timestamp
from tallyhouse.functions.text import null_to_empty
from tallyhouse.plans import fields
from tallyhouse.sources import layouts

ANONYMOUS_EVENT = "coalesce(raw_customer_id, '') = ''"


def clean_tickets(raw: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Parse every call-centre log row into typed columns, converting bare customer numbers to customer ids."""
    columns = {
        "customer_id": coalesce(customer_id_from_number("customer_id"), "customer_id"),
        "created_at": fields.TICKET_CREATED.parse(policy),
        "resolved_at": fields.TICKET_RESOLVED.parse(policy),
        "category": category_code("raw_category"),
        "channel": lower("channel"),
        "resolution": lower("resolution"),
        "satisfaction": fields.SATISFACTION.parse(),
        "country": upper("country"),
        "reject_reason": expr("CAST(NULL AS STRING)"),
    }
    tickets = fields.trim_text(raw, layouts.TICKETS).withColumns(columns)
    return tickets.selectExpr(
        "row_no", "raw", "raw_customer_id", "ticket_id", "agent_id", "notes", *columns
    )


def clean_app_events(raw: DataFrame) -> DataFrame:
    """Flatten every app event, passing through any columns outside the source schema.

    Ids and codes are generated by the app, so they are not trimmed. Events with no customer, or that the
    app marked ``INVALID_DATE``, are rejected; any other invalid timestamp only leaves ``date`` null.
    """
    reject_reason = f"""
        CASE WHEN {ANONYMOUS_EVENT} THEN 'missing_customer'
             WHEN raw_event_time = 'INVALID_DATE' THEN 'invalid_date' END
    """
    columns = {
        "event_id": null_to_empty("raw_event_id"),
        "date": fields.EVENT_DATE.parse(),
        "ts": parse_timestamp("event_time"),
        "event_type": lower(null_to_empty("raw_event_type")),
        "device": lower(null_to_empty("raw_device")),
        "app_version": null_to_empty("raw_app_version"),
        "session_id": null_to_empty("raw_session_id"),
        "amount": col("metadata.amount"),
        "duration_sec": col("metadata.duration_sec"),
        "success": expr("if(metadata.success, 1, 0)"),
        "reject_reason": expr(reject_reason),
    }
    passthrough_columns = [
        name
        for name in raw.columns
        if name not in (*layouts.APP_EVENTS.columns, *columns)
    ]
    events = fields.trim_text(raw, layouts.APP_EVENTS).withColumns(columns)
    return events.selectExpr(*passthrough_columns, "raw", "customer_id", *columns)
