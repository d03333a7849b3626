"""Load extracts into a warehouse, along with the quarantine, audit trail and quality counts."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.config import DEFAULT_POLICY, Policy
from tallyhouse.functions.numbers import USD_TOTAL
from tallyhouse.operators.frames import union_all
from tallyhouse.plans import quality, schema
from tallyhouse.plans.load import LoadPlan
from tallyhouse.plans.schema import Table
from tallyhouse.session import run_in_parallel
from tallyhouse.sources import layouts
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.layouts import Layout
from tallyhouse.sources.scratch import scratch_scope, stage
from tallyhouse.sources.store import Snapshot, TableStore, Transaction

# The upstream extracts required to load each extract.
_PREREQUISITES = {
    layouts.CRM: (layouts.CUSTOMERS,),
    layouts.ACCOUNTS: (layouts.CUSTOMERS, layouts.FX_QUOTES),
    layouts.LEDGER: (layouts.CUSTOMERS, layouts.ACCOUNTS, layouts.FX_QUOTES),
    layouts.LOANS: (layouts.CUSTOMERS, layouts.FX_QUOTES),
    layouts.TICKETS: (layouts.CUSTOMERS,),
    layouts.APP_EVENTS: (layouts.CUSTOMERS,),
}

# History tables store a table's parsed input rows, so that later jobs can update it without the extracts.
_HISTORY_BY_TABLE = {
    schema.FACT_TRANSACTIONS: schema.LEDGER_HISTORY,
    schema.DIM_FX_RATES: schema.QUOTE_HISTORY,
}

# Each table's incremental input and the state tables that track its updates. Reloading the table resets that state.
_UPDATES_BY_TABLE = {
    schema.FACT_TRANSACTIONS: (layouts.LEDGER_DELIVERIES, [schema.DELIVERY_DECISIONS]),
    schema.FACT_APP_EVENTS: (
        layouts.APP_UPLOADS,
        [schema.UPLOAD_DECISIONS, schema.APPLIED_UPLOADS],
    ),
    schema.DIM_FX_RATES: (layouts.FX_QUOTES, []),
    schema.DIM_CUSTOMER: (layouts.CRM, [schema.APPLIED_CRM_RECORDS]),
}

_QUALITY_TABLE_BUILDERS = {
    schema.QUARANTINE: quality.quarantine,
    schema.AUDIT_TRAIL: quality.audit_trail,
    schema.QUALITY_COUNTS: quality.quality_counts,
}


class IntegrityError(Exception):
    """A key constraint of the star schema is violated. The warehouse is left unchanged."""


@dataclass(frozen=True)
class Scope:
    """The outputs of a load: ``tables``, plus the quality tables in ``records`` for each ``audited`` extract."""

    tables: Sequence[Table] = ()
    audited: Sequence[Layout] = ()
    records: Sequence[str] = tuple(_QUALITY_TABLE_BUILDERS)

    @classmethod
    def of_table(cls, table: Table) -> "Scope":
        """Return the scope for one table and all quality tables of its source extract."""
        return cls([table], [quality.EXTRACT_OF_TABLE[table]])

    @property
    def extracts(self) -> set[Layout]:
        direct_inputs = {
            *self.audited,
            *(quality.EXTRACT_OF_TABLE[table] for table in self.tables),
        }
        if schema.DIM_CUSTOMER in self.tables:
            direct_inputs.add(layouts.CRM)
        return direct_inputs.union(
            *(_PREREQUISITES.get(layout, ()) for layout in direct_inputs)
        )


FULL_SCOPE = Scope(schema.STAR_TABLES, layouts.EXTRACTS)


@dataclass(frozen=True)
class LoadResult:
    """The lazy plan and resulting warehouse snapshot of a completed load. Its scratch space is already freed."""

    plan: LoadPlan
    tables: Snapshot

    def summary(self) -> DataFrame:
        """Return rows read, rows stored, distinct customers and total USD for each table of a full load."""
        return (
            union_all(map(self._measure, schema.STAR_TABLES))
            .groupBy("table_name")
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("rows_read", "rows_stored", "customers", "total_usd")
                )
            )
        )

    def _measure(self, table: Table) -> DataFrame:
        name = f"'{table.name}' AS table_name"
        customer_count = (
            "count(DISTINCT customer_id)" if "customer_id" in table.columns else "NULL"
        )
        total_usd = f"sum({table.usd_column})" if table.usd_column else "NULL"
        input_metrics = self.plan.extracts[quality.EXTRACT_OF_TABLE[table]].selectExpr(
            name, "count(*) AS rows_read"
        )
        output_metrics = self.tables[table.name].selectExpr(
            name,
            "count(*) AS rows_stored",
            f"CAST({customer_count} AS BIGINT) AS customers",
            f"CAST({total_usd} AS {USD_TOTAL}) AS total_usd",
        )
        return union_all([input_metrics, output_metrics])


def load(
    extracts: Extracts,
    warehouse: TableStore,
    scope: Scope = FULL_SCOPE,
    policy: Policy = DEFAULT_POLICY,
) -> LoadResult:
    """Overwrite the part of the warehouse covered by ``scope`` in a single commit.

    Missing inputs, and orphans under a strict policy, fail the load before anything is written. A
    full load discards all data from earlier loads, and validates the key constraints of its output
    before committing.
    """
    extracts.check(scope.extracts)
    if policy.strict and (
        foreign_keys := [
            key for key in schema.FOREIGN_KEYS if key.child in scope.tables
        ]
    ):
        require_no_orphans(
            quality.check_foreign_keys(LoadPlan(extracts, policy), foreign_keys)
        )
    is_full = scope == FULL_SCOPE
    with scratch_scope(extracts.spark), warehouse.transaction(
        start_empty=is_full
    ) as transaction:
        load_into(transaction, extracts, scope, policy)
        if is_full:
            require_key_integrity(transaction)
    return LoadResult(LoadPlan(extracts, policy), warehouse.snapshot())


def load_into(
    transaction: Transaction,
    extracts: Extracts,
    scope: Scope,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Write the outputs in ``scope`` within an existing transaction."""
    plan = LoadPlan(
        extracts, policy, keep=partial(_materialize_step, transaction, scope)
    )
    for table in scope.tables:
        _reset_update_state(transaction, table)
    # Rates and bursts do not depend on ledger validation, so they can run in parallel with it.
    actions = (
        [lambda: plan.rates, lambda: plan.bursts]
        if schema.FACT_TRANSACTIONS in scope.tables
        else []
    )
    for table in scope.tables:
        actions += [
            partial(_write_table, transaction, plan, table),
            partial(_write_incremental_state, transaction, plan, table),
        ]
    actions += [
        partial(_write_quality_table, transaction, plan, quality_table, layout)
        for quality_table in scope.records
        for layout in scope.audited
        if quality_table != schema.QUARANTINE or layout in quality.SCREENED_EXTRACTS
    ]
    run_in_parallel(extracts.spark, actions)


def load_missing(
    extracts: Extracts, warehouse: TableStore, tables: Sequence[Table]
) -> None:
    """Load only the ``tables`` missing from the warehouse, so that a restarted job keeps its earlier updates."""
    snapshot = warehouse.snapshot()
    if missing := [table for table in tables if table.name not in snapshot]:
        load(extracts, warehouse, Scope(tables=missing))


def require_no_orphans(checks: DataFrame) -> None:
    """Raise :class:`IntegrityError` if the foreign key checks found a row whose parent does not exist."""
    if orphan := quality.orphan_rows(checks).first():
        raise IntegrityError(
            f"{orphan.child_table} {orphan.record_key!r} refers to unknown {orphan.fk_column} {orphan.missing_key!r}"
        )


def require_key_integrity(tables: Snapshot) -> None:
    """Raise :class:`IntegrityError` if the star schema has a duplicate primary key or a dangling foreign key."""

    def check_keys(table: Table) -> None:
        if (
            violation := quality.key_violations(tables, table)
            .agg(F.min("problem"))
            .first()[0]
        ):
            raise IntegrityError(violation)

    run_in_parallel(
        tables.spark, [partial(check_keys, table) for table in schema.STAR_TABLES]
    )


def _reset_update_state(transaction: Transaction, table: Table) -> None:
    """Clear the table's incremental update state, so that the same updates can be reapplied."""
    if table not in _UPDATES_BY_TABLE:
        return
    layout, state_tables = _UPDATES_BY_TABLE[table]
    transaction.restart_feed(table.name)
    for state_table in state_tables:
        transaction.forget(state_table)
    if transaction.part(schema.RECEIVED_INPUTS, layout.name) is not None:
        transaction.forget(schema.RECEIVED_INPUTS, layout.name)
        transaction.forget(schema.QUALITY_COUNTS, quality.EXTRACT_OF_TABLE[table].name)
    if layout not in layouts.EXTRACTS:
        transaction.forget(schema.QUARANTINE, layout.name)
        transaction.forget(schema.AUDIT_TRAIL, layout.name)


def _materialize_step(
    transaction: Transaction, scope: Scope, name: str, rows: DataFrame
) -> DataFrame:
    """Materialize a plan step if it belongs in the warehouse or if several writes will read it."""
    for table in scope.tables:
        if name == table.name:
            return _replace(transaction, table, rows)
        if name == _HISTORY_BY_TABLE.get(table):
            return transaction.replace(name, rows)
    if name == schema.LEDGER_HISTORY:
        return stage(rows)
    if (
        name in {layout.name for layout in scope.audited}
        and len(scope.tables) + len(scope.records) > 1
    ):
        return stage(rows.drop("description") if name == layouts.LEDGER.name else rows)
    return rows


def _replace(transaction: Transaction, table: Table, rows: DataFrame) -> DataFrame:
    return transaction.replace(
        table.name,
        rows.sortWithinPartitions(table.date_column) if table.date_column else rows,
    )


def _write_table(transaction: Transaction, plan: LoadPlan, table: Table) -> DataFrame:
    """Write a table. Transactions are written as a shared plan step, since the fraud flag count reads them back."""
    if table == schema.FACT_TRANSACTIONS:
        return plan.transaction_table
    return _replace(transaction, table, plan[table.name])


def _write_incremental_state(
    transaction: Transaction, plan: LoadPlan, table: Table
) -> None:
    """Write the extra state that incremental updates need: orphan account currencies and event arrival order."""
    if table == schema.DIM_ACCOUNT:
        transaction.replace(
            schema.KNOWN_ACCOUNTS,
            plan.latest_account_rows.select("account_id", "currency"),
        )
    if table == schema.FACT_APP_EVENTS:
        events = plan.app_event_screening.contenders
        arrivals = events.selectExpr(
            "event_id", "0 AS revision", "row_no", "0 AS event_pos"
        )
        transaction.replace(schema.EVENT_HISTORY, arrivals)


def _write_quality_table(
    transaction: Transaction, plan: LoadPlan, record: str, layout: Layout
) -> None:
    transaction.replace_part(
        record,
        layout.name,
        transaction.stamped(_QUALITY_TABLE_BUILDERS[record](plan, layout)),
    )
