"""Build, audit, update and query the warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import assurance, control_totals
from tallyhouse.config import DEFAULT_POLICY, LEGACY_POLICY, Policy
from tallyhouse.jobs import (
    consolidate,
    decisions,
    event_updates,
    fx_corrections,
    ledger_updates,
    publish,
    readmit,
    update,
)
from tallyhouse.jobs.load import (
    FULL_SCOPE,
    LoadResult,
    Scope,
    load,
    load_missing,
    require_no_orphans,
)
from tallyhouse.operators.frames import create_empty_dataframe, union_all
from tallyhouse.plans import fx, quality, schema
from tallyhouse.plans.customers import CRM_RECORD_COLUMNS
from tallyhouse.plans.load import KEYED_EXTRACTS, LoadPlan
from tallyhouse.queries import plan_load
from tallyhouse.sources import layouts
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.store import TableStore

ORPHAN_ROWS = "orphan_rows"
CONTROL_TOTALS = "control_totals"
IMBALANCES = "control_imbalances"


def _load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    scope: Scope,
    policy: Policy = DEFAULT_POLICY,
) -> LoadResult:
    return load(Extracts(spark, data_dir), TableStore(spark, out_dir), scope, policy)


def _rebuild_table(
    spark: SparkSession, data_dir: str, out_dir: str | None, table: schema.Table
) -> DataFrame:
    """Overwrite one table and its extract's quarantine, audit trail and quality counts; return the stored table."""
    return _load(spark, data_dir, out_dir, Scope.of_table(table)).tables[table.name]


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Rebuild the star schema, quarantine, audit trail and quality counts in one commit; return per-table totals."""
    return _load(spark, data_dir, out_dir, FULL_SCOPE, policy).summary()


def load_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite only the seven star schema tables, without data quality records; return per-table totals."""
    return _load(spark, data_dir, out_dir, Scope(tables=schema.STAR_TABLES)).summary()


def build_fx_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the daily FX rates and quarantine invalid quotes; return each rate with its origin."""
    return _load(
        spark, data_dir, out_dir, Scope.of_table(schema.DIM_FX_RATES)
    ).plan.rates


def reconcile_fx_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each day's last valid raw quote, preferring the primary provider over the fallback."""
    selected_quotes = fx.reconcile_providers(plan_load(spark, data_dir).quotes)
    return selected_quotes.drop("origin").withColumnsRenamed(fx.QUOTE_COLUMNS)


def forward_fill_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forward-filled daily FX rates with their original quote dates to show staleness."""
    return fx.build_rate_calendar(plan_load(spark, data_dir).quotes)


def unpivot_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return FX rates with one row per day and currency, the format used for currency conversion joins."""
    return plan_load(spark, data_dir)[schema.DIM_FX_RATES.name]


def build_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the customer master, quarantining customers with an unknown country and counting duplicates."""
    return _load(
        spark, data_dir, out_dir, Scope(audited=[layouts.CUSTOMERS])
    ).plan.customers


def build_crm(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return all CRM records, resolved to a customer where possible. Repaired links are audited and counted."""
    return _load(
        spark, data_dir, out_dir, Scope(audited=[layouts.CRM])
    ).plan.crm.select(*CRM_RECORD_COLUMNS)


def enrich_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the customer dimension: master records enriched with the latest CRM values."""
    return _load(spark, data_dir, out_dir, Scope(tables=[schema.DIM_CUSTOMER])).tables[
        schema.DIM_CUSTOMER.name
    ]


def build_accounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the account dimension, with balances converted to USD as of the opening date."""
    return _rebuild_table(spark, data_dir, out_dir, schema.DIM_ACCOUNT)


def build_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the transaction table, deduplicated by id, with USD amounts and fraud labels."""
    return _rebuild_table(spark, data_dir, out_dir, schema.FACT_TRANSACTIONS)


def build_loans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the loan table, with repaired statuses and principals converted to USD as of the start date."""
    return _rebuild_table(spark, data_dir, out_dir, schema.FACT_LOANS)


def build_tickets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the support ticket table, with repaired customer ids and standardised categories."""
    return _rebuild_table(spark, data_dir, out_dir, schema.FACT_TICKETS)


def build_app_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the flattened app event table, excluding malformed events."""
    return _rebuild_table(spark, data_dir, out_dir, schema.FACT_APP_EVENTS)


def audit_trail(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return every data quality decision in a load, each with a reference to its raw row."""
    scope = Scope(audited=layouts.EXTRACTS, records=[schema.AUDIT_TRAIL])
    return (
        _load(spark, data_dir, out_dir, scope).tables[schema.AUDIT_TRAIL].drop("run_at")
    )


def data_quality_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the audit trail and the quality counts for each load stage; return the counts."""
    scope = Scope(
        audited=layouts.EXTRACTS, records=[schema.QUALITY_COUNTS, schema.AUDIT_TRAIL]
    )
    return (
        _load(spark, data_dir, out_dir, scope)
        .tables[schema.QUALITY_COUNTS]
        .drop("run_at")
    )


def quarantine_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected rows with their raw values, by source; return their keys and rejection reasons."""
    scope = Scope(audited=quality.SCREENED_EXTRACTS, records=[schema.QUARANTINE])
    return (
        _load(spark, data_dir, out_dir, scope)
        .tables[schema.QUARANTINE]
        .drop("raw_record", "run_at")
    )


def superseded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row dropped by deduplication, the row that superseded it, and whether the two differ."""
    plan = plan_load(spark, data_dir)
    return union_all(plan.screened(layout).superseded() for layout in KEYED_EXTRACTS)


def check_referential_integrity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write orphan rows and return counts per foreign key. If ``strict``, raise on the first orphan instead."""
    checks = stage(quality.check_foreign_keys(plan_load(spark, data_dir)))
    if strict:
        require_no_orphans(checks)
    TableStore(spark, out_dir).replace(ORPHAN_ROWS, quality.orphan_rows(checks))
    return quality.summarize_referential_integrity(checks)


def fx_rate_reliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly ledger volume converted at a fallback, forward-filled or out-of-range FX rate."""
    plan = plan_load(spark, data_dir)
    return assurance.volume_by_rate_origin(plan.priced_postings, plan.rates)


def legacy_load_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored columns that differ between the default and legacy policies, with affected row counts."""
    extracts = Extracts(spark, data_dir)
    return assurance.compare_load_policies(
        LoadPlan(extracts), LoadPlan(extracts, LEGACY_POLICY)
    )


def merge_ledger_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving ledger files into the transaction table, loading it first if missing; return the changes."""
    extracts = Extracts(spark, data_dir)
    warehouse = TableStore(spark, out_dir)
    load_missing(
        extracts,
        warehouse,
        [schema.FACT_TRANSACTIONS, schema.DIM_ACCOUNT, schema.DIM_FX_RATES],
    )
    return ledger_updates.merge_deliveries(
        warehouse, extracts[layouts.LEDGER_DELIVERIES], origin=extracts.folder
    )


def restate_after_fx_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load with each provider's initial quotes, then apply their corrections; return the restated rows."""
    extracts = Extracts(spark, data_dir)
    warehouse = TableStore(spark, out_dir)
    extracts[layouts.FX_QUOTES], corrections = fx_corrections.split_first_quotes(
        extracts[layouts.FX_QUOTES]
    )
    load(
        extracts,
        warehouse,
        Scope(
            tables=[
                schema.FACT_TRANSACTIONS,
                schema.DIM_ACCOUNT,
                schema.FACT_LOANS,
                schema.DIM_FX_RATES,
            ]
        ),
    )
    return fx_corrections.apply_fx_corrections(warehouse, corrections)


def update_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load with the initial quotes, then apply later quotes, deliveries and uploads; return counts after each run."""
    extracts = Extracts(spark, data_dir)
    warehouse = TableStore(spark, out_dir)
    quote_batches = fx_corrections.split_first_rows(extracts[layouts.FX_QUOTES])
    initial_extracts, update_extracts = (
        extracts.replacing({layouts.FX_QUOTES: batch}) for batch in quote_batches
    )
    snapshots = [
        load(initial_extracts, warehouse).tables,
        *update.update(warehouse, update_extracts),
    ]
    counts_per_run = (update.counts_with_totals(snapshot) for snapshot in snapshots)
    return union_all(
        df.selectExpr(f"{run_no} AS run_no", "*")
        for run_no, df in enumerate(counts_per_run)
    )


def audit_increments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge ledger deliveries and app uploads, loading missing tables first; return each record's outcome."""
    extracts, warehouse = Extracts(spark, data_dir), TableStore(spark, out_dir)
    # The FX and CRM extracts are optional because no merge decision depends on them.
    missing_layouts = [
        layout for layout in (layouts.FX_QUOTES, layouts.CRM) if layout not in extracts
    ]
    extracts = extracts.replacing(
        {
            layout: create_empty_dataframe(spark, layout.schema)
            for layout in missing_layouts
        }
    )
    excluded_tables = (schema.FACT_LOANS, schema.FACT_TICKETS)
    load_missing(
        extracts,
        warehouse,
        [table for table in schema.STAR_TABLES if table not in excluded_tables],
    )
    ledger_updates.merge_deliveries(
        warehouse, extracts[layouts.LEDGER_DELIVERIES], origin=extracts.folder
    )
    event_updates.merge_uploads(
        warehouse, extracts[layouts.APP_UPLOADS], extracts.folder
    )
    return decisions.read_decisions(warehouse.snapshot())


def readmit_quarantined(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load, then repair unknown customer countries from later duplicates; return rows released from quarantine."""
    extracts = Extracts(spark, data_dir)
    warehouse = TableStore(spark, out_dir)
    load(extracts, warehouse)
    return readmit.readmit(warehouse, extracts)


def merge_duplicate_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a copy of the star schema with customers deduplicated; map each customer to its surviving record."""
    tables = _get_or_load_warehouse(spark, data_dir, schema.STAR_TABLES).snapshot()
    return consolidate.consolidate_customers(tables, TableStore(spark, out_dir))


def reconcile_control_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile source amounts with stored, superseded and quarantined amounts; write the totals and imbalances.

    If the output directory already contains a full load of these extracts, that load is the one reconciled.
    """
    extracts = Extracts(spark, data_dir)
    warehouse = TableStore(spark, out_dir)
    if not warehouse.version():
        tables = [schema.DIM_ACCOUNT, schema.FACT_LOANS, schema.FACT_TRANSACTIONS]
        audited_layouts = [quality.EXTRACT_OF_TABLE[table] for table in tables]
        load(
            extracts,
            warehouse,
            Scope(tables, audited_layouts, [schema.QUARANTINE, schema.AUDIT_TRAIL]),
        )
    with warehouse.transaction() as transaction:
        totals = transaction.replace(
            CONTROL_TOTALS,
            control_totals.control_totals(LoadPlan(extracts), transaction),
        )
        transaction.replace(IMBALANCES, control_totals.find_imbalances(totals))
    return totals


def publish_kpi_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the ten standard reports as one set; return each report's size and USD total."""
    return publish.publish_reports(
        _get_or_load_warehouse(spark, data_dir, schema.STAR_TABLES),
        TableStore(spark, out_dir),
    )


def customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per country using ad hoc SQL over the stored customer dimension."""
    warehouse = _get_or_load_warehouse(spark, data_dir, [schema.DIM_CUSTOMER])
    return publish.run_sql(
        warehouse,
        "SELECT country, count(*) AS customers FROM dim_customer GROUP BY country",
    )


def _get_or_load_warehouse(
    spark: SparkSession, data_dir: str, tables: Sequence[schema.Table]
) -> TableStore:
    """Return the warehouse at ``data_dir`` if one exists; otherwise load its extracts into a temporary warehouse."""
    warehouse = TableStore(spark, data_dir)
    if not warehouse.version():
        warehouse = TableStore(spark)
        load(Extracts(spark, data_dir), warehouse, Scope(tables=tables))
    return warehouse
