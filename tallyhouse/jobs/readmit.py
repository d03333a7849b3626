"""Repair customers rejected for an invalid country, and reprocess their quarantined child rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, expr, from_json, inline, lit
from pyspark.sql.types import StructType

from tallyhouse.functions.numbers import USD
from tallyhouse.functions.text import trim_whitespace
from tallyhouse.jobs import increments
from tallyhouse.jobs.decisions import DELIVERIES, UPLOADS
from tallyhouse.jobs.ledger_updates import parseable_history
from tallyhouse.jobs.load import Scope, load_into
from tallyhouse.operators.dedup import keep_first
from tallyhouse.operators.frames import create_empty_dataframe, union_all
from tallyhouse.operators.lookup import broadcast_if_small, lookup
from tallyhouse.operators.timeline import filter_near_recent_rows
from tallyhouse.plans import customers, fraud, ledger, quality, schema
from tallyhouse.plans.load import LoadPlan
from tallyhouse.plans.products import with_balance_usd, price_loans
from tallyhouse.plans.schema import Table
from tallyhouse.session import run_in_parallel
from tallyhouse.sources import layouts
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.layouts import CUSTOMERS, Layout
from tallyhouse.sources.scratch import stage, stage_result
from tallyhouse.sources.store import TableStore, Transaction

_CHILD_TABLES = tuple(dict.fromkeys(key.child for key in schema.FOREIGN_KEYS))
_READMITTED_SCHEMA = f"source string, row_no bigint, record_key string, customer_id string, value_usd {USD}"


def readmit(warehouse: TableStore, extracts: Extracts) -> DataFrame:
    """Update a fully loaded warehouse in one commit to match a load with the repairs, and return the readmitted rows.

    A rejected customer's country is backfilled from their first later row with a known country. Only the customer
    and CRM extracts are reread; accounts and facts come from the quarantine, including deliveries and uploads.
    If nothing is left to repair, nothing is written.
    """

    def apply_repairs() -> DataFrame:
        with warehouse.transaction() as transaction:
            repairs = stage(_find_country_repairs(extracts[CUSTOMERS]))
            pending = stage(
                repairs.join(
                    transaction.part(schema.QUARANTINE, CUSTOMERS.name),
                    "row_no",
                    "left_semi",
                )
            )
            readmitted = [
                create_empty_dataframe(
                    warehouse.spark, StructType.fromDDL(_READMITTED_SCHEMA)
                )
            ]
            if not pending.isEmpty():
                repaired = _repair_customers(transaction, extracts, repairs)
                readmitted.append(
                    _to_readmitted_rows(pending, schema.DIM_CUSTOMER, CUSTOMERS)
                )
                readmitted += _readmit_children(transaction, repaired)
            return union_all(readmitted)

    return stage_result(warehouse.spark, apply_repairs)


def _find_country_repairs(raw: DataFrame) -> DataFrame:
    """Return each repairable rejected first registration, with the replacement ``country`` and its source row."""
    cleaned = customers.clean_customers(raw).select("row_no", "customer_id", "country")
    rejected = (
        customers.get_first_registrations(cleaned)
        .filter("reject_reason IS NOT NULL")
        .select("row_no", "customer_id")
    )
    candidates = cleaned.filter("country IS NOT NULL").withColumnRenamed(
        "row_no", "copy_row_no"
    )
    return keep_first(
        lookup(candidates, rejected, ["customer_id"], "inner", ["copy_row_no"]),
        ["row_no"],
        ["copy_row_no"],
    )


def _repair_customers(
    transaction: Transaction, extracts: Extracts, repairs: DataFrame
) -> Extracts:
    """Rebuild the whole customer dimension, since a readmitted customer may take over another's CRM match."""
    patched = extracts[CUSTOMERS].join(
        broadcast_if_small(repairs.select("row_no", "country")), "row_no", "left"
    )
    repaired = extracts.replacing(
        {CUSTOMERS: patched.withColumn("pais", coalesce("country", "pais"))}
    )
    load_into(
        transaction, repaired, Scope([schema.DIM_CUSTOMER], [CUSTOMERS, layouts.CRM])
    )
    increments.audit(
        transaction, CUSTOMERS.name, quality.audit_repaired_countries(repairs)
    )
    return repaired


def _readmit_children(transaction: Transaction, repaired: Extracts) -> list[DataFrame]:
    """Reprocess the quarantined orphans: first those from the extracts, then those from incremental updates."""
    layout_by_table = {
        table: quality.EXTRACT_OF_TABLE[table] for table in _CHILD_TABLES
    }
    orphans = repaired.replacing(
        {
            layout: _read_quarantined_orphans(transaction, layout, layout)
            for layout in layout_by_table.values()
        }
    )
    plan = LoadPlan(orphans)
    stored = run_in_parallel(
        transaction.spark,
        [partial(_store, transaction, plan, *item) for item in layout_by_table.items()],
    )
    readmitted = [
        _to_readmitted_rows(rows, *item)
        for rows, item in zip(stored, layout_by_table.items())
    ]
    for updates in (DELIVERIES, UPLOADS):
        if updates.decisions in transaction:
            update_orphans = orphans.replacing(
                {
                    updates.extract: _read_quarantined_orphans(
                        transaction, updates.source, updates.extract
                    )
                }
            )
            rows = _store(
                transaction, LoadPlan(update_orphans), updates.table, updates.source
            )
            updates.admit(transaction, rows)
            readmitted.append(_to_readmitted_rows(rows, updates.table, updates.source))
    return readmitted


def _store(
    transaction: Transaction, plan: LoadPlan, table: Table, source: Layout
) -> DataFrame:
    """Upsert the plan's accepted rows into the table, remove them from the source's quarantine, and return them."""
    accepted = stage(
        _build_accepted_rows(transaction, plan, table).select("row_no", *table.columns)
    )
    transaction.upsert(table.name, accepted.drop("row_no"), table.key)
    increments.release_from_quarantine(
        transaction, source, _to_readmitted_rows(accepted, table, source)
    )
    count_delta = quality.compute_metrics(accepted, {f"load.{table.name}": "count(*)"})
    increments.adjust_counts(transaction, quality.EXTRACT_OF_TABLE[table], count_delta)
    return accepted


def _build_accepted_rows(
    transaction: Transaction, plan: LoadPlan, table: Table
) -> DataFrame:
    """Build the table's accepted rows. The plan only contains orphans, so rates and bursts come from the warehouse."""
    accepted = plan.screened(quality.EXTRACT_OF_TABLE[table]).accepted
    rates = transaction[schema.DIM_FX_RATES.name]
    match table:
        case schema.DIM_ACCOUNT:
            return with_balance_usd(accepted, rates)
        case schema.FACT_LOANS:
            return price_loans(accepted, rates)
        case schema.FACT_TRANSACTIONS:
            postings = stage(
                ledger.with_amount_usd(ledger.with_date_and_hour(accepted), rates)
            )
            rules = plan.policy.fraud
            neighbours = filter_near_recent_rows(
                parseable_history(transaction),
                postings,
                ["account_id"],
                rules.burst_seconds,
                ["row_no"],
            )
            return fraud.with_fraud_labels(
                fraud.with_bursts(postings, fraud.find_bursts(neighbours, rules))
            )
    return accepted


def _read_quarantined_orphans(
    transaction: Transaction, source: Layout, layout: Layout
) -> DataFrame:
    orphans = transaction.part(schema.QUARANTINE, source.name).filter(
        "reason = 'orphan'"
    )
    return orphans.select(
        "row_no", inline(array(from_json("raw_record", layout.schema[1:])))
    )


def _to_readmitted_rows(df: DataFrame, table: Table, source: Layout) -> DataFrame:
    id_columns = (
        lit(source.name).alias("source"),
        "row_no",
        trim_whitespace(table.key[0]).alias("record_key"),
    )
    return df.select(
        *id_columns,
        "customer_id",
        expr(f"CAST({table.usd_column or 'NULL'} AS {USD}) AS value_usd"),
    )
