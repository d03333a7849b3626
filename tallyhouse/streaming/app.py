"""Streaming jobs for the app feeds: event loading, outage detection and sessionization."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from tallyhouse.functions.temporal import HOUR, MINUTE, from_seconds, to_seconds
from tallyhouse.jobs import increments
from tallyhouse.jobs.event_updates import validate_uploads, upload_raw_record
from tallyhouse.operators.frames import compute_once, union_all
from tallyhouse.operators.lookup import broadcast_if_small
from tallyhouse.operators.timeline import (
    get_covering_periods,
    time_bucket,
    with_session_start,
)
from tallyhouse.plans.contacts import clean_app_events
from tallyhouse.plans.schema import APPLIED_UPLOADS, FACT_APP_EVENTS
from tallyhouse.plans.screening import select_rejects
from tallyhouse.session import run_in_parallel
from tallyhouse.sources import layouts
from tallyhouse.sources.store import DELETED_COLUMN, TableStore, Transaction
from tallyhouse.streaming.feeds import Feed, run_stream

FAILURE_WINDOWS = "app_failure_windows"
SESSIONS = "app_sessions"

# State tables used to deduplicate events across batches.
COUNTED_EVENTS = "counted_app_events"
SESSION_EVENTS = "session_events"

UPLOAD_ORDER = ("row_no", "event_pos")

WINDOW_SECONDS = HOUR
WINDOW_SLIDE_SECONDS = 15 * MINUTE
MIN_ALERT_FAILURES = 3
SESSION_GAP_SECONDS = 30 * MINUTE


def parse_timestamped_events(raw: DataFrame) -> DataFrame:
    """Return events with a parseable timestamp, added as ``t`` in seconds. Customer IDs are not validated."""
    return compute_once(clean_app_events(raw), {"t": to_seconds("ts")}).filter(
        "t IS NOT NULL"
    )


def load_uploads(feed: Feed, warehouse: TableStore, customers: DataFrame) -> None:
    """Upsert events from JSON uploads into the event table. Delete event IDs whose latest record is an orphan."""
    stream = feed.read(warehouse.spark, layouts.APP_UPLOADS)
    run_stream(
        FACT_APP_EVENTS.name,
        stream,
        warehouse,
        partial(_apply_uploads, customers=customers),
        feed.poll_interval,
    )


def _apply_uploads(
    transaction: Transaction, uploads: DataFrame, customers: DataFrame
) -> None:
    source = layouts.APP_UPLOADS.name
    events = validate_uploads(uploads, customers)

    def upsert_latest_events() -> None:
        candidates = events.filter(
            "reject_reason IS NULL OR reject_reason = 'orphan'"
        ).selectExpr(
            *FACT_APP_EVENTS.columns,
            f"reject_reason IS NOT NULL AS {DELETED_COLUMN}",
            *UPLOAD_ORDER,
        )
        latest_events = increments.keep_latest_across_batches(
            transaction, APPLIED_UPLOADS, candidates, "event_id", UPLOAD_ORDER
        )
        transaction.upsert(
            FACT_APP_EVENTS.name, latest_events.drop(*UPLOAD_ORDER), FACT_APP_EVENTS.key
        )

    def quarantine_rejects() -> None:
        increments.quarantine(
            transaction,
            source,
            select_rejects(events, source, "event_id", upload_raw_record()),
        )

    run_in_parallel(transaction.spark, [upsert_latest_events, quarantine_rejects])


def monitor_failures(feed: Feed, store: TableStore) -> None:
    """Count distinct events and failures per device in one-hour sliding windows, and flag likely outages."""
    events = parse_timestamped_events(
        feed.read(store.spark, layouts.APP_EVENTS)
    ).select("event_id", "t", "device", "success")
    run_stream(
        FAILURE_WINDOWS, events, store, _update_failure_windows, feed.poll_interval
    )


def _update_failure_windows(transaction: Transaction, events: DataFrame) -> None:
    key_columns = ["window_start", "device"]
    new_events = increments.deduplicate_across_batches(
        transaction, COUNTED_EVENTS, events
    )
    bucket_counts = new_events.groupBy(
        "device", time_bucket("t", WINDOW_SLIDE_SECONDS).alias("quarter")
    ).agg(
        expr("count(*) AS event_count"), expr("count_if(success = 0) AS failure_count")
    )
    windows = bucket_counts.selectExpr(
        "*",
        f"explode(sequence(0, {WINDOW_SECONDS // WINDOW_SLIDE_SECONDS - 1})) AS back",
    ).select(
        from_seconds(f"((quarter - back) * {WINDOW_SLIDE_SECONDS})").alias(
            "window_start"
        ),
        "device",
        "event_count",
        "failure_count",
    )
    aggregations = (
        expr("sum(event_count) AS event_count"),
        expr("sum(failure_count) AS failure_count"),
    )
    stored_windows = transaction.get(FAILURE_WINDOWS)
    if stored_windows is not None:
        stored_windows = stored_windows.filter(
            _overlaps_periods(
                "window_start",
                "window_start",
                get_covering_periods(new_events, before=WINDOW_SECONDS),
            )
        )
    updated_windows = increments.merge_partial_totals(
        stored_windows, windows, key_columns, *aggregations
    )
    is_alert = f"failure_count >= {MIN_ALERT_FAILURES} AND 2 * failure_count >= event_count AS is_alert"
    transaction.upsert(
        FAILURE_WINDOWS, updated_windows.selectExpr("*", is_alert), key_columns
    )


def _overlaps_periods(
    start_column: str, end_column: str, periods: list[tuple[int, int]]
) -> Column:
    """Check whether the interval between two time columns overlaps any period. Supports Parquet predicate pushdown."""
    bounds = (
        (from_seconds(f"{start}L"), from_seconds(f"{end}L")) for start, end in periods
    )
    overlap_conditions = (
        (col(end_column) >= start) & (col(start_column) <= end) for start, end in bounds
    )
    return reduce(or_, overlap_conditions, lit(False))


def sessionize_events(
    feed: Feed, store: TableStore, gap: int = SESSION_GAP_SECONDS
) -> None:
    """Maintain customer sessions, split by more than ``gap`` seconds of inactivity. Late events may merge sessions."""
    customer_events = parse_timestamped_events(
        feed.read(store.spark, layouts.APP_EVENTS)
    ).filter("customer_id != ''")
    events = customer_events.select("event_id", "customer_id", "t")
    run_stream(
        SESSIONS, events, store, partial(_update_sessions, gap=gap), feed.poll_interval
    )


def _update_sessions(transaction: Transaction, events: DataFrame, gap: int) -> None:
    """Merge new events with the stored sessions they may affect, and delete superseded sessions."""
    new_events = increments.deduplicate_across_batches(
        transaction, SESSION_EVENTS, events
    )
    intervals = [
        new_events.selectExpr(
            "customer_id",
            "t AS first_t",
            "t AS last_t",
            "1L AS events",
            "CAST(NULL AS BIGINT) AS stored_start",
        )
    ]
    if SESSIONS in transaction:
        intervals.append(
            _find_affected_sessions(transaction[SESSIONS], new_events, gap)
        )
    buckets = (
        union_all(intervals)
        .groupBy("customer_id", time_bucket("first_t", gap).alias("cell"))
        .agg(
            expr("min(first_t) AS first_t"),
            expr("max(last_t) AS last_t"),
            expr("sum(events) AS events"),
            expr("max(stored_start) AS stored_start"),
        )
    )
    # Each bucket emits a row for its session and a null row at its stored start; starts with only nulls are deleted.
    session_rows = with_session_start(buckets, ["customer_id"], gap).selectExpr(
        "customer_id",
        "stack(2, session_start, last_t, events, stored_start, NULL, NULL) AS (start, until, n)",
    )
    sessions = (
        session_rows.filter("start IS NOT NULL")
        .groupBy("customer_id", "start")
        .agg(expr("max(until) AS until"), expr("sum(n) AS n"))
    )
    session_changes = sessions.select(
        "customer_id",
        from_seconds("start").alias("started_at"),
        from_seconds("until").alias("ended_at"),
        expr("until - start AS length_sec"),
        expr("n AS event_count"),
        expr(f"n IS NULL AS {DELETED_COLUMN}"),
    )
    transaction.upsert(SESSIONS, session_changes, ["customer_id", "started_at"])


def _find_affected_sessions(
    sessions: DataFrame, new_events: DataFrame, gap: int
) -> DataFrame:
    time_ranges = new_events.groupBy("customer_id").agg(
        expr(f"min(t) - {gap} AS reach_from"), expr(f"max(t) + {gap} AS reach_until")
    )
    candidates = sessions.filter(
        _overlaps_periods(
            "started_at", "ended_at", get_covering_periods(new_events, gap, gap)
        )
    )
    # The semi-join is pushed down to the scan, so other customers' sessions are dropped before versions are resolved.
    customer_sessions = candidates.join(
        broadcast_if_small(time_ranges), "customer_id", "left_semi"
    )
    intervals = customer_sessions.withColumns(
        {"first_t": to_seconds("started_at"), "last_t": to_seconds("ended_at")}
    )
    overlaps_range = "last_t >= reach_from AND first_t <= reach_until"
    affected = intervals.join(broadcast_if_small(time_ranges), "customer_id").filter(
        overlaps_range
    )
    return affected.selectExpr(
        "customer_id",
        "first_t",
        "last_t",
        "event_count AS events",
        "first_t AS stored_start",
    )
