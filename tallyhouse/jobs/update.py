"""Incrementally update a warehouse from a folder of new FX quotes, ledger files and app uploads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.numbers import USD_TOTAL
from tallyhouse.jobs.event_updates import merge_uploads
from tallyhouse.jobs.fx_corrections import apply_fx_corrections
from tallyhouse.jobs.ledger_updates import merge_deliveries
from tallyhouse.operators.frames import union_all
from tallyhouse.plans import schema
from tallyhouse.sources import layouts
from tallyhouse.sources.extracts import ExtractError, Extracts
from tallyhouse.sources.store import Snapshot, TableStore

# Apply FX quotes first, so that new transactions are converted to USD only once.
_JOB_BY_INPUT = {
    layouts.FX_QUOTES: apply_fx_corrections,
    layouts.LEDGER_DELIVERIES: merge_deliveries,
    layouts.APP_UPLOADS: merge_uploads,
}


def update(warehouse: TableStore, new_files: Extracts) -> list[Snapshot]:
    """Apply each available input in a separate commit, and return the warehouse snapshot after each.

    The job is safe to rerun after an interruption: inputs that were already committed are skipped.
    """
    available_inputs = [layout for layout in _JOB_BY_INPUT if layout in new_files]
    if not available_inputs:
        raise ExtractError(
            f"{new_files.folder} has none of {', '.join(layout.name for layout in _JOB_BY_INPUT)}"
        )
    new_files.check(available_inputs)
    snapshots = []
    for layout in available_inputs:
        _JOB_BY_INPUT[layout](warehouse, new_files[layout], origin=new_files.folder)
        snapshots.append(warehouse.snapshot())
    return snapshots


def counts_with_totals(tables: Snapshot) -> DataFrame:
    """Return the stored quality counts, with each table's USD total alongside its row count."""
    totals = (
        tables[table.name].selectExpr(
            "'load' AS stage",
            f"'{table.name}' AS metric",
            f"sum({table.usd_column}) AS usd",
        )
        for table in schema.STAR_TABLES
        if table.usd_column
    )
    aggregations = expr("max(value) AS value"), expr(
        f"CAST(max(usd) AS {USD_TOTAL}) AS total_usd"
    )
    return (
        union_all([tables[schema.QUALITY_COUNTS], *totals])
        .groupBy("stage", "metric")
        .agg(*aggregations)
    )
