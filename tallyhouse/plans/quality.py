"""Data quality outputs for a load: rejected rows, audit trail, metrics and key integrity checks."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from tallyhouse.config import DEFAULT_POLICY, Policy
from tallyhouse.operators.frames import explode_records, union_all
from tallyhouse.operators.lookup import (
    broadcast_if_small,
    prefilter_by_keys,
    materialize_for_size_check,
)
from tallyhouse.plans import contacts, fields, fx, schema
from tallyhouse.plans.load import KEYED_EXTRACTS, LoadPlan
from tallyhouse.plans.schema import ForeignKey, Table
from tallyhouse.plans.screening import raw_record, select_rejects
from tallyhouse.sources import layouts
from tallyhouse.sources.layouts import Layout
from tallyhouse.sources.store import Snapshot

# Extracts whose rows can be rejected. Unresolved CRM records are kept, not rejected.
SCREENED_EXTRACTS = (*KEYED_EXTRACTS, layouts.FX_QUOTES)

# Source extract for each warehouse table.
EXTRACT_OF_TABLE = {
    schema.DIM_CUSTOMER: layouts.CUSTOMERS,
    schema.DIM_ACCOUNT: layouts.ACCOUNTS,
    schema.FACT_TRANSACTIONS: layouts.LEDGER,
    schema.FACT_LOANS: layouts.LOANS,
    schema.FACT_TICKETS: layouts.TICKETS,
    schema.FACT_APP_EVENTS: layouts.APP_EVENTS,
    schema.DIM_FX_RATES: layouts.FX_QUOTES,
}

_TYPED_FIELDS = (
    *fields.DATE_FIELDS,
    fields.TICKET_CREATED,
    fields.TICKET_RESOLVED,
    *fields.NUMERIC_FIELDS,
)


def rejects(plan: LoadPlan, layout: Layout) -> DataFrame:
    """Return the rejected rows of an extract, each with its first validation failure."""
    if layout is layouts.FX_QUOTES:
        return select_rejects(plan.quotes, layout.name, "quote_date")
    return plan.screened(layout).rejects


def quarantine(plan: LoadPlan, layout: Layout) -> DataFrame:
    """Return rejected rows with their raw values, which are re-read to avoid carrying them through every shuffle."""
    rejects_df = materialize_for_size_check(rejects(plan, layout))
    joined_df = prefilter_by_keys(plan.extracts[layout], rejects_df, ["row_no"]).join(
        broadcast_if_small(rejects_df), "row_no"
    )
    return joined_df.select(*rejects_df.columns, raw_record(struct(*layout.columns)))


def _build_audit_rows(
    df: DataFrame, layout: Layout, level: str, rule: str, detail: str, field: str = "''"
) -> DataFrame:
    """Build audit rows. ``rule``, ``detail`` and ``field`` are SQL expressions evaluated against ``df``."""
    return df.selectExpr(
        f"'{layout.name}' AS source",
        "row_no",
        f"{rule} AS rule",
        f"{field} AS field",
        f"'{level}' AS level",
        f"{detail} AS detail",
    )


def audit_reconstructed_identities(crm_df: DataFrame) -> DataFrame:
    """Return an audit row for each CRM record matched by its number because it had no valid customer reference."""
    detail = "concat('CRM id ', crm_id, ' linked to ', customer_id)"
    return _build_audit_rows(
        crm_df.filter("match_method = 'reconstructed'"),
        layouts.CRM,
        "INFO",
        "'identity_reconstructed'",
        detail,
    )


def audit_repaired_countries(repairs_df: DataFrame) -> DataFrame:
    """Return an audit row for each customer whose ``country`` was backfilled from their later row ``copy_row_no``."""
    detail = "concat(country, ' taken from row ', copy_row_no, ' for ', customer_id)"
    return _build_audit_rows(
        repairs_df, layouts.CUSTOMERS, "INFO", "'country_repaired'", detail
    )


def audit_rejects(rejects_df: DataFrame, layout: Layout) -> DataFrame:
    """Return an audit row for each quarantined row."""
    return _build_audit_rows(
        rejects_df, layout, "WARN", "reason", "concat('quarantined: ', record_key)"
    )


def audit_duplicates(duplicates_df: DataFrame, layout: Layout) -> DataFrame:
    """Return an audit row for each duplicate superseded by row ``kept_row_no``."""
    detail = "concat('row ', kept_row_no, ' kept for ', record_key)"
    return _build_audit_rows(
        duplicates_df, layout, "INFO", "'duplicate_removed'", detail
    )


def audit_unparseable_values(
    raw_df: DataFrame, layout: Layout, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return an audit row for each non-blank date or number that parses to null."""
    typed_fields = [field for field in _TYPED_FIELDS if field.layout is layout]
    trimmed_df = fields.trim_text(raw_df, layout)
    if layout is layouts.APP_EVENTS:
        trimmed_df = trimmed_df.filter(f"NOT ({contacts.ANONYMOUS_EVENT})")
    outcomes_df = trimmed_df.withColumns(
        {f"{f.column}_outcome": f.outcome(f.parse(policy)) for f in typed_fields}
    )
    field_outcomes = explode_records(
        {
            "field": lit(f.column),
            "value": col(f.column),
            "outcome": col(f"{f.column}_outcome"),
        }
        for f in typed_fields
    )
    errors_df = outcomes_df.select("row_no", field_outcomes).filter(
        "outcome IN ('unparseable', 'malformed')"
    )
    rule = "if(outcome = 'malformed', 'malformed_number', 'unparseable_date')"
    return _build_audit_rows(
        errors_df, layout, "WARN", rule, "concat('read as null: ', value)", "field"
    )


def _iter_audit_frames(plan: LoadPlan, layout: Layout) -> Iterator[DataFrame]:
    if layout in SCREENED_EXTRACTS:
        yield audit_rejects(rejects(plan, layout), layout)
    if layout in KEYED_EXTRACTS:
        yield audit_duplicates(plan.screened(layout).losers, layout)
    if any(field.layout is layout for field in _TYPED_FIELDS):
        errors_df = audit_unparseable_values(plan.extracts[layout], layout, plan.policy)
        if layout is layouts.CUSTOMERS:
            errors_df = plan.customer_screening.accepted.select("row_no").join(
                broadcast_if_small(errors_df), "row_no"
            )
        yield errors_df
    if layout is layouts.CRM:
        yield audit_reconstructed_identities(plan.crm)
    if layout is layouts.LOANS:
        detail = "concat(raw.status, ' read as ', status)"
        yield _build_audit_rows(
            plan.loan_rows.filter("status_corrected"),
            layout,
            "INFO",
            "'status_corrected'",
            detail,
        )


def audit_trail(plan: LoadPlan, layout: Layout) -> DataFrame:
    """Return the audit trail of all row-level load decisions for an extract."""
    return union_all(_iter_audit_frames(plan, layout))


def compute_metrics(df: DataFrame, counts: Mapping[str, str]) -> DataFrame:
    """Compute a ``(stage, metric, value)`` row for each 'stage.metric' in ``counts`` in a single pass over ``df``."""
    metric_structs = (
        "struct('{}' AS stage, '{}' AS metric, {} AS value)".format(
            *name.split("."), agg_expr
        )
        for name, agg_expr in counts.items()
    )
    return df.selectExpr(f"inline(array({', '.join(metric_structs)}))")


def compute_rate_metrics(rates: DataFrame) -> DataFrame:
    """Count the days with quoted, fallback-provider and forward-filled rates, plus the total rate rows."""
    day_count_template = "count_if({}) DIV " + str(len(fx.QUOTE_COLUMNS))
    counts = {
        "fx.dates_loaded": day_count_template.format("origin != 'carried'"),
        "fx.fallback_dates": day_count_template.format("origin = 'fallback'"),
        "fx.carried_dates": day_count_template.format("origin = 'carried'"),
        f"load.{schema.DIM_FX_RATES.name}": "count(*)",
    }
    return compute_metrics(rates, counts)


def _iter_metric_frames(plan: LoadPlan, layout: Layout) -> Iterator[DataFrame]:
    valid_count = "count_if(reject_reason IS NULL)"
    reject_count = "count(reject_reason)"
    match layout:
        case layouts.FX_QUOTES:
            yield compute_rate_metrics(plan.rates)
        case layouts.CUSTOMERS:
            yield compute_metrics(
                plan.customer_screening.cleaned,
                {"customers.duplicates": "count(*) - count(DISTINCT customer_id)"},
            )
            yield compute_metrics(
                plan.customer_screening.winners,
                {
                    "customers.clean": valid_count,
                    "customers.unknown_country": reject_count,
                },
            )
        case layouts.CRM:
            yield compute_metrics(
                plan.crm,
                {
                    "crm.resolved": "count(customer_id)",
                    "crm.reconstructed": "count_if(match_method = 'reconstructed')",
                    "crm.unresolved": "count_if(match_method = 'unresolved')",
                },
            )
        case layouts.ACCOUNTS:
            yield compute_metrics(plan.extracts[layout], {"accounts.clean": "count(*)"})
        case layouts.LEDGER:
            yield compute_metrics(
                plan.parsed_ledger,
                {
                    "transactions.clean": valid_count,
                    "transactions.parse_errors": reject_count,
                },
            )
            flags_df = plan.left_out_postings.select("fraud_flag").union(
                plan.transaction_table.select("fraud_flag")
            )
            yield compute_metrics(
                flags_df, {"transactions.fraud_flags": "count_if(fraud_flag = 1)"}
            )
        case layouts.LOANS:
            yield compute_metrics(
                plan.loan_rows,
                {
                    "loans.clean": "count(*)",
                    "loans.status_corrections": "count_if(status_corrected)",
                },
            )
        case layouts.TICKETS:
            yield compute_metrics(plan.extracts[layout], {"tickets.clean": "count(*)"})
        case layouts.APP_EVENTS:
            yield compute_metrics(
                plan.app_event_screening.cleaned,
                {"app_events.clean": valid_count, "app_events.rejected": reject_count},
            )
    for table, extract in EXTRACT_OF_TABLE.items():
        if extract is layout and layout in KEYED_EXTRACTS:
            yield compute_metrics(
                plan.screened(layout).winners, {f"load.{table.name}": valid_count}
            )


def quality_counts(plan: LoadPlan, layout: Layout) -> DataFrame:
    """Return counts of cleaned, repaired, flagged, rejected and loaded rows for an extract."""
    return union_all(_iter_metric_frames(plan, layout))


def check_foreign_keys(
    plan: LoadPlan, keys: Sequence[ForeignKey] = schema.FOREIGN_KEYS
) -> DataFrame:
    """Check foreign keys in a single pass over each child table.

    Orphan rows are listed individually with their ``missing_key``. Rows that pass are only counted.
    """

    def check_child_table(child: Table) -> DataFrame:
        fk_structs = ", ".join(
            f"struct('{key.column}' AS fk_column, {key.column} AS parent_key)"
            for key in keys
            if key.child == child
        )
        orphan_struct = (
            f"struct(row_no, {child.key[0]} AS record_key, parent_key AS missing_key)"
        )
        return (
            plan.screened(EXTRACT_OF_TABLE[child])
            .winners.selectExpr("*", f"inline(array({fk_structs}))")
            .selectExpr(
                f"'{child.name}' AS child_table",
                "fk_column",
                f"if(reject_reason = 'orphan' AND parent_key IS NOT NULL, {orphan_struct}, NULL) AS orphan",
            )
        )

    checks_df = union_all(
        map(check_child_table, dict.fromkeys(key.child for key in keys))
    )
    counts_df = checks_df.groupBy("child_table", "fk_column", "orphan").agg(
        expr("count(*) AS n")
    )
    return counts_df.select("child_table", "fk_column", "orphan.*", "n")


def orphan_rows(checks_df: DataFrame) -> DataFrame:
    """Return the orphan rows, one per foreign key violation."""
    return checks_df.filter("missing_key IS NOT NULL").drop("n")


def summarize_referential_integrity(checks_df: DataFrame) -> DataFrame:
    """Count checked rows, orphan rows and distinct missing keys for each foreign key."""
    fk_values = ", ".join(
        f"('{key.child.name}', '{key.column}', '{key.parent.name}')"
        for key in schema.FOREIGN_KEYS
    )
    foreign_keys_df = checks_df.sparkSession.sql(
        f"VALUES {fk_values} AS foreign_keys (child_table, fk_column, parent_table)"
    )
    return (
        union_all([checks_df, foreign_keys_df])
        .groupBy("child_table", "fk_column")
        .agg(
            expr("max(parent_table) AS parent_table"),
            expr("coalesce(sum(n), 0) AS checked_rows"),
            expr("count(missing_key) AS orphan_rows"),
            expr("count(DISTINCT missing_key) AS orphan_keys"),
        )
    )


def key_violations(tables: Snapshot, table: Table) -> DataFrame:
    """Return one ``problem`` row per duplicate primary key or unmatched foreign key in a stored table."""
    table_df = tables[table.name]

    def format_violations(keys_df: DataFrame, message: str) -> DataFrame:
        return keys_df.selectExpr(
            f"concat_ws(' ', '{table.name} {message}', {', '.join(keys_df.columns)}) AS problem"
        )

    def find_fk_violations(key: ForeignKey) -> DataFrame:
        parent_keys_df = broadcast_if_small(tables[key.parent.name].select(key.column))
        unmatched_df = (
            table_df.select(key.column)
            .distinct()
            .join(parent_keys_df, key.column, "left_anti")
        )
        return format_violations(unmatched_df, f"refers to unknown {key.column}")

    duplicate_keys_df = (
        table_df.groupBy(*table.key).count().filter("count > 1").drop("count")
    )
    return union_all(
        [
            format_violations(duplicate_keys_df, "repeats"),
            *(
                find_fk_violations(key)
                for key in schema.FOREIGN_KEYS
                if key.child == table
            ),
        ]
    )
