"""Shared helpers for jobs that incrementally update stored tables from a batch of new rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallyhouse.functions.text import trim_whitespace
from tallyhouse.operators.dedup import keep_last
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.lookup import broadcast_if_small
from tallyhouse.operators.timeline import filter_to_recent_periods
from tallyhouse.plans import quality, schema
from tallyhouse.sources.layouts import Layout
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.store import Transaction


def quarantine(transaction: Transaction, source: str, rejects: DataFrame) -> None:
    """Append a batch's ``(source, row_no, record_key, reason, raw_record)`` rows to the quarantine table."""
    transaction.append(schema.QUARANTINE, transaction.stamped(rejects), part=source)


def audit(transaction: Transaction, source: str, decisions: DataFrame) -> None:
    """Append a batch's decisions to the audit trail."""
    transaction.append(schema.AUDIT_TRAIL, transaction.stamped(decisions), part=source)


def release_from_quarantine(
    transaction: Transaction, layout: Layout, orphans: DataFrame
) -> None:
    """Delete ``orphans``, identified by ``(row_no, record_key)``, from the quarantine table and the audit trail."""
    if orphans.isEmpty():
        return
    rejects = orphans.select(
        "row_no",
        trim_whitespace("record_key").alias("record_key"),
        lit("orphan").alias("reason"),
    )
    for table_name, to_delete in (
        (schema.QUARANTINE, rejects),
        (schema.AUDIT_TRAIL, quality.audit_rejects(rejects, layout)),
    ):
        if (stored := transaction.part(table_name, layout.name)) is not None:
            remaining = stored.join(
                broadcast_if_small(to_delete), to_delete.columns, "left_anti"
            )
            transaction.replace_part(
                table_name, layout.name, remaining.select(stored.columns)
            )


def adjust_counts(
    transaction: Transaction, layout: Layout, *changes: DataFrame
) -> None:
    """Add ``(stage, metric, value)`` deltas to an extract's quality counts, if the warehouse stores them."""
    if (stored := transaction.part(schema.QUALITY_COUNTS, layout.name)) is not None:
        counts = (
            union_all([stored, *changes])
            .groupBy("stage", "metric")
            .agg(expr("sum(value) AS value"))
        )
        transaction.replace_part(
            schema.QUALITY_COUNTS, layout.name, transaction.stamped(counts)
        )


def deduplicate_across_batches(
    transaction: Transaction, state_table: str, batch: DataFrame
) -> DataFrame:
    """Return the distinct rows of ``batch`` not seen in earlier batches, and append them to ``state_table``.

    The rows must have a time column ``t`` and no nulls. The state table is only scanned for the batch's
    time periods, and is semi-joined to the batch before the anti join.
    """
    deduplicated = batch.distinct()
    if state_table in transaction:
        deduplicated = stage(deduplicated)
        seen = filter_to_recent_periods(transaction[state_table], deduplicated).join(
            broadcast_if_small(deduplicated), batch.columns, "left_semi"
        )
        deduplicated = deduplicated.join(seen, batch.columns, "left_anti")
    return transaction.append(state_table, deduplicated.sortWithinPartitions("t"))


def keep_latest_across_batches(
    transaction: Transaction,
    state_table: str,
    batch: DataFrame,
    key: str,
    arrival_order: Sequence[str],
) -> DataFrame:
    """Return the latest row per key, unless an earlier batch had a later one, so batch order does not matter.

    ``state_table`` records the arrival order of each returned row. It is only read from this batch's minimum
    ``row_no`` onward, which matches no rows when batches arrive in order. ``batch`` is read twice.
    """
    candidates = batch.withColumn("_is_new", lit(True))
    if state_table in transaction:
        stored_arrivals = transaction[state_table].filter(
            col("row_no") >= batch.agg(F.min("row_no")).scalar()
        )
        candidates = union_all([candidates, stored_arrivals])
    latest = stage(
        keep_last(candidates, [key], [*arrival_order, "_is_new"])
        .filter("_is_new")
        .drop("_is_new")
    )
    transaction.append(state_table, latest.select(key, *arrival_order))
    return latest


def merge_partial_totals(
    stored: DataFrame | None,
    partials: DataFrame,
    key: Sequence[str],
    *aggregations: Column,
) -> DataFrame:
    """Merge a batch's partial aggregates with any ``stored`` ones, for the keys present in the batch.

    The stored rows are filtered to those keys at the scan, so the others are never shuffled.
    """
    batch_totals = partials.groupBy(*key).agg(*aggregations)
    if stored is None:
        return batch_totals
    batch_totals = stage(batch_totals)
    stored_totals = stored.select(batch_totals.columns).join(
        broadcast_if_small(batch_totals), list(key), "left_semi"
    )
    return union_all([batch_totals, stored_totals]).groupBy(*key).agg(*aggregations)
