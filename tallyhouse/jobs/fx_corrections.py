"""Restate stored USD amounts and fraud labels when providers correct their FX quotes."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, struct
from pyspark.sql.types import StructType

from tallyhouse.config import DEFAULT_POLICY, FraudRules, Policy
from tallyhouse.functions.numbers import USD
from tallyhouse.jobs import increments
from tallyhouse.jobs.intake import UpdateBatch
from tallyhouse.jobs.ledger_updates import known_accounts, parseable_history
from tallyhouse.operators.dedup import keep_first
from tallyhouse.operators.frames import create_empty_dataframe, union_all
from tallyhouse.operators.lookup import broadcast_if_small, prefilter_by_keys
from tallyhouse.operators.timeline import filter_near_recent_rows
from tallyhouse.plans import fraud, fx, ledger, products, quality
from tallyhouse.plans.schema import (
    DIM_ACCOUNT,
    DIM_FX_RATES,
    FACT_LOANS,
    FACT_TRANSACTIONS,
    QUALITY_COUNTS,
    QUOTE_HISTORY,
    Table,
)
from tallyhouse.plans.screening import raw_record, select_rejects
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.layouts import FX_QUOTES, LEDGER
from tallyhouse.sources.scratch import stage, stage_result
from tallyhouse.sources.store import TableStore, Transaction

_CHANGES_SCHEMA = f"table_name string, record_key string, old_usd {USD}, new_usd {USD}, old_reason string, new_reason string"


def split_first_quotes(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw quotes into each provider's first valid quote per date, and the remaining rows."""
    valid_quotes = fx.parse_quotes(raw).filter("reject_reason IS NULL")
    first_rows = (
        valid_quotes.groupBy("date", "provider")
        .agg(F.min("row_no").alias("row_no"))
        .select("row_no")
    )
    return raw.join(first_rows, "row_no", "left_semi"), raw.join(
        first_rows, "row_no", "left_anti"
    )


def split_first_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw quotes into the first row, valid or not, per unparsed date and provider, and the remaining rows."""
    raw_keys = raw.selectExpr(
        "row_no",
        "coalesce(quote_date, '') AS day",
        "coalesce(provider, '') AS provider",
    )
    first_rows = keep_first(raw_keys, ["day", "provider"])
    return raw.join(first_rows, "row_no", "left_semi"), raw.join(
        first_rows, "row_no", "left_anti"
    )


def apply_fx_corrections(
    warehouse: TableStore,
    quotes: DataFrame,
    rules: FraudRules = DEFAULT_POLICY.fraud,
    origin: str = "",
) -> DataFrame:
    """Apply raw quotes so that the warehouse's tables and quality records match a full load that includes them.

    The stored tables hold everything needed to reprice a row, so no extract is read. Previously processed quotes
    are skipped, and only changed rows are written. Returns their old and new values.
    """

    def apply_corrections() -> DataFrame:
        with warehouse.transaction() as transaction:
            batch = UpdateBatch(transaction, FX_QUOTES, quotes, origin)
            if batch.rows.isEmpty():
                return create_empty_dataframe(
                    warehouse.spark, StructType.fromDDL(_CHANGES_SCHEMA)
                )
            return _add_quotes(transaction, batch.rows, batch.register(), rules)

    return stage_result(warehouse.spark, apply_corrections)


def _add_quotes(
    transaction: Transaction, raw: DataFrame, revision: int, rules: FraudRules
) -> DataFrame:
    parsed = transaction.append(QUOTE_HISTORY, fx.parse_quotes(raw, revision))
    old_rates = transaction[DIM_FX_RATES.name]
    rates = fx.build_daily_rates(transaction[QUOTE_HISTORY])
    repricers = {
        DIM_ACCOUNT: partial(
            fx.with_usd, rates=rates, amount="balance", date="opened_at"
        ),
        FACT_LOANS: partial(products.price_loans, rates=rates),
        FACT_TRANSACTIONS: partial(_reprice_transactions, rates=rates, rules=rules),
    }
    changed_rates = rates.select(*DIM_FX_RATES.columns).subtract(old_rates)
    actions = [
        *(partial(_restate, transaction, *item) for item in repricers.items()),
        partial(transaction.upsert, DIM_FX_RATES.name, changed_rates, DIM_FX_RATES.key),
        partial(_record_quote_quality, transaction, raw, parsed, rates),
        partial(_recount_flags, transaction, old_rates, rates, rules),
    ]
    return union_all(run_in_parallel(transaction.spark, actions)[: len(repricers)])


def _record_quote_quality(
    transaction: Transaction, raw: DataFrame, parsed: DataFrame, rates: DataFrame
) -> None:
    rejects = select_rejects(parsed, FX_QUOTES.name, "quote_date")
    rejects_with_raw = rejects.join(raw, "row_no").select(
        *rejects.columns, raw_record(struct(*FX_QUOTES.columns))
    )
    increments.quarantine(transaction, FX_QUOTES.name, rejects_with_raw)
    increments.audit(
        transaction, FX_QUOTES.name, quality.audit_rejects(rejects, FX_QUOTES)
    )
    if transaction.part(QUALITY_COUNTS, FX_QUOTES.name) is not None:
        transaction.replace_part(
            QUALITY_COUNTS,
            FX_QUOTES.name,
            transaction.stamped(quality.compute_rate_metrics(rates)),
        )


def _recount_flags(
    transaction: Transaction, old_rates: DataFrame, rates: DataFrame, rules: FraudRules
) -> None:
    """Adjust the fraud flag count for ledger rows that become flagged or unflagged under the new rates."""
    if transaction.part(QUALITY_COUNTS, LEDGER.name) is None:
        return
    history = parseable_history(transaction)
    matches_amount_rule = coalesce(
        fraud.is_large_night_amount(rules) | fraud.is_large_round_amount(rules),
        lit(False),
    )
    candidates = _filter_repriced_days(
        ledger.with_date_and_hour(history.filter("NOT source_flagged")),
        old_rates,
        rates,
    )
    candidates = ledger.attach_account(candidates, known_accounts(transaction))
    for col_name, daily_rates in (("was_flagged", old_rates), ("is_flagged", rates)):
        candidates = (
            ledger.with_amount_usd(candidates, daily_rates)
            .withColumn(col_name, matches_amount_rule)
            .drop("rate", "amount_usd")
        )
    flag_changes = stage(
        candidates.filter("was_flagged != is_flagged").select(
            "row_no", "account_id", "t", "is_flagged"
        )
    )
    bursts = fraud.find_bursts(
        filter_near_recent_rows(
            history, flag_changes, ["account_id"], rules.burst_seconds, ["row_no"]
        ),
        rules,
    )
    metric_exprs = {
        "transactions.fraud_flags": "count_if(is_flagged) - count_if(NOT is_flagged)"
    }
    changes_outside_bursts = fraud.with_bursts(flag_changes, bursts, "left_anti")
    increments.adjust_counts(
        transaction,
        LEDGER,
        quality.compute_metrics(changes_outside_bursts, metric_exprs),
    )


def _filter_repriced_days(
    df: DataFrame, old_rates: DataFrame, rates: DataFrame
) -> DataFrame:
    """Keep rows whose ``date`` has a changed rate in any currency, including dates outside the rate series."""
    date_currencies = (
        df.select("date")
        .distinct()
        .withColumn("currency", explode(lit(list(fx.QUOTE_COLUMNS))))
    )
    with_old_rate = fx.with_rate(date_currencies, old_rates, "date").withColumnRenamed(
        "rate", "old_rate"
    )
    changed_dates = stage(
        fx.with_rate(with_old_rate, rates, "date")
        .filter("NOT (old_rate <=> rate)")
        .select("date")
    )
    return prefilter_by_keys(df, changed_dates, ["date"]).join(
        broadcast_if_small(changed_dates), "date", "left_semi"
    )


def _reprice_transactions(
    transactions: DataFrame, rates: DataFrame, rules: FraudRules
) -> DataFrame:
    """Recompute USD amounts and the two fraud rules that depend on them, reusing stored labels for the other two."""
    stored_flags = {
        "source_flagged": fraud.has_label(fraud.SOURCE_FLAG_LABEL),
        "bursts": fraud.has_label(fraud.VELOCITY_LABEL).cast("int"),
    }
    return fraud.with_fraud_labels(
        ledger.with_amount_usd(transactions.withColumns(stored_flags), rates),
        Policy(fraud=rules),
    )


def _restate(
    transaction: Transaction, table: Table, reprice: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    reason_sql = (
        "fraud_reason" if "fraud_reason" in table.columns else "CAST(NULL AS STRING)"
    )
    local_currency_rows = transaction[table.name].filter(
        col("currency").isin(*fx.QUOTE_COLUMNS)
    )
    before = local_currency_rows.selectExpr(
        "*", f"{table.usd_column} AS old_usd", f"{reason_sql} AS old_reason"
    )
    after = reprice(before).selectExpr(
        "*", f"{table.usd_column} AS new_usd", f"{reason_sql} AS new_reason"
    )
    changed = stage(
        after.filter("NOT (old_usd <=> new_usd AND old_reason <=> new_reason)")
    )
    transaction.upsert(table.name, changed.select(*table.columns), table.key)
    return changed.selectExpr(
        f"'{table.name}' AS table_name",
        f"{table.key[0]} AS record_key",
        "old_usd",
        "new_usd",
        "old_reason",
        "new_reason",
    )
