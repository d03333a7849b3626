"""Reconcile source row counts and amounts against the warehouse to verify that a load is complete."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.operators.frames import union_all
from tallyhouse.operators.lookup import broadcast_if_small
from tallyhouse.plans import ledger, quality, schema
from tallyhouse.plans.load import LoadPlan
from tallyhouse.plans.schema import Table
from tallyhouse.sources.store import Snapshot

DISPOSITIONS = ("quarantined", "superseded", "stored")

# Relative tolerance for floating-point error when summing doubles.
TOLERANCE = 1e-11

# (amount column, date column) for each table with monetary values.
_AMOUNT_COLUMNS_BY_TABLE = {
    schema.DIM_ACCOUNT: ("balance", "opened_at"),
    schema.FACT_LOANS: ("principal", "start_date"),
    schema.FACT_TRANSACTIONS: ("amount", "date"),
}


def control_totals(plan: LoadPlan, snapshot: Snapshot) -> DataFrame:
    """Compute control totals by source, currency and month, for the input and for each disposition.

    Totals are row counts and absolute amounts in the original currency. Input totals come from the extracts; the
    rest come from the warehouse tables, quarantine and audit trail, so a dropped, duplicated or modified row shows
    up as a discrepancy.
    """
    source_dfs = {
        schema.DIM_ACCOUNT: plan.account_rows,
        schema.FACT_LOANS: plan.loan_rows,
        schema.FACT_TRANSACTIONS: ledger.with_date_and_hour(
            ledger.attach_account(
                plan.parsed_ledger, plan.latest_account_rows, plan.busy_accounts
            )
        ),
    }
    superseded = snapshot[schema.AUDIT_TRAIL].filter("rule = 'duplicate_removed'")
    excluded = union_all(
        [
            snapshot[schema.QUARANTINE].selectExpr(
                "source", "row_no", "'quarantined' AS fate"
            ),
            superseded.selectExpr("source", "row_no", "'superseded' AS fate"),
        ]
    )
    source_amounts = union_all(
        _select_amounts(df, table, "row_no") for table, df in source_dfs.items()
    )
    stored = (
        _select_amounts(snapshot[table.name], table, "'stored' AS fate")
        for table in _AMOUNT_COLUMNS_BY_TABLE
    )
    combined = union_all(
        [
            source_amounts.join(
                broadcast_if_small(excluded), ["source", "row_no"], "left"
            ),
            *stored,
        ]
    )

    agg_exprs = []
    for name, condition in {
        "read": "row_no IS NOT NULL",
        **{disposition: f"fate = '{disposition}'" for disposition in DISPOSITIONS},
    }.items():
        agg_exprs += [
            f"count_if({condition}) AS rows_{name}",
            f"zeroifnull(sum(if({condition}, amount, 0))) AS amount_{name}",
        ]
    return combined.groupBy("source", "currency", "month").agg(*map(expr, agg_exprs))


def find_imbalances(totals: DataFrame) -> DataFrame:
    """Return the groups that fail reconciliation, with their row count and amount discrepancies."""
    diffs = (
        " - ".join(f"{metric}_{name}" for name in ("read", *DISPOSITIONS))
        + f" AS {metric}_missing"
        for metric in ("rows", "amount")
    )
    return totals.selectExpr("*", *diffs).filter(
        f"rows_missing != 0 OR abs(amount_missing) > {TOLERANCE} * amount_read"
    )


def _select_amounts(df: DataFrame, table: Table, extra_expr: str) -> DataFrame:
    amount_col, date_col = _AMOUNT_COLUMNS_BY_TABLE[table]
    source_expr = f"'{quality.EXTRACT_OF_TABLE[table].name}' AS source"
    month_expr = f"coalesce(left(string({date_col}), 7), '') AS month"
    return df.selectExpr(
        source_expr, "currency", month_expr, f"abs({amount_col}) AS amount", extra_expr
    )
