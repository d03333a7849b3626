"""Incrementally merge ledger rows into the transaction table, with the same result as a full reload."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from tallyhouse.config import DEFAULT_POLICY, FraudRules, Policy
from tallyhouse.jobs import increments
from tallyhouse.jobs.decisions import DELIVERIES
from tallyhouse.jobs.intake import UpdateBatch
from tallyhouse.operators.dedup import keep_last_stored
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.lookup import (
    HotKeySalter,
    broadcast_if_small,
    lookup,
    prefilter_by_keys,
    materialize_for_size_check,
)
from tallyhouse.operators.timeline import filter_near_recent_rows
from tallyhouse.plans import fraud, ledger, quality
from tallyhouse.plans.schema import (
    DIM_ACCOUNT,
    DIM_FX_RATES,
    FACT_TRANSACTIONS,
    KNOWN_ACCOUNTS,
    LEDGER_HISTORY,
)
from tallyhouse.plans.screening import raw_record, select_rejects
from tallyhouse.session import run_in_parallel
from tallyhouse.sources import layouts
from tallyhouse.sources.deliveries import parse_csv_records
from tallyhouse.sources.scratch import scratch_scope, stage
from tallyhouse.sources.store import DELETED_COLUMN, Snapshot, TableStore, Transaction


def merge_deliveries(
    warehouse: TableStore,
    deliveries: DataFrame,
    rules: FraudRules = DEFAULT_POLICY.fraud,
    origin: str = "",
) -> DataFrame:
    """Merge late-arriving and corrected ledger files from ``origin``, and return the transactions that changed.

    The job is idempotent: a file is only reapplied if its content or the table has been replaced.
    Independently numbered deliveries take precedence over all earlier ones. The quarantine, audit trail and
    quality counts are updated in the same commit.
    """
    with scratch_scope(warehouse.spark), warehouse.transaction() as transaction:
        before = transaction[FACT_TRANSACTIONS.name]
        batch = UpdateBatch(
            transaction, layouts.LEDGER_DELIVERIES, deliveries, origin, file="file_name"
        )
        empty_upserts = before.filter("false").withColumn(DELETED_COLUMN, lit(False))
        upserts = (
            empty_upserts if batch.rows.isEmpty() else _merge(transaction, batch, rules)
        )
    return _classify_changes(before, upserts)


def apply_ledger_rows(
    transaction: Transaction, raw: DataFrame, rules: FraudRules = DEFAULT_POLICY.fraud
) -> None:
    """Upsert a batch of raw ledger rows, and quarantine the unparseable and orphaned ones.

    The warehouse must already contain the accounts and FX rates. Batches may arrive in any order.
    """
    history, appended, labelled = _append_and_label(
        transaction, ledger.parse_ledger(raw), rules
    )

    def quarantine_rejects() -> None:
        rejects = appended.filter("reject_reason IS NOT NULL"), labelled.filter(
            "is_new AND customer_id IS NULL"
        )
        row_numbers = materialize_for_size_check(
            union_all(df.select("row_no") for df in rejects)
        )
        raw_rejects = prefilter_by_keys(raw, row_numbers, ["row_no"]).join(
            broadcast_if_small(row_numbers), "row_no", "left_semi"
        )
        raw_rejects = materialize_for_size_check(raw_rejects)
        parsed = ledger.parse_ledger(raw_rejects)
        source = layouts.LEDGER.name
        with_account = ledger.attach_account(
            parsed, transaction[DIM_ACCOUNT.name], ledger.busy_accounts(raw_rejects)
        )
        reason = expr("coalesce(reject_reason, nvl2(customer_id, NULL, 'orphan'))")
        with_reason = with_account.withColumn("reject_reason", reason)
        increments.quarantine(
            transaction,
            source,
            select_rejects(with_reason, source, "txn_id", raw_record("raw")),
        )

    run_in_parallel(
        transaction.spark,
        [
            partial(_upsert_transactions, transaction, labelled, history),
            quarantine_rejects,
        ],
    )


def parseable_history(tables: Snapshot) -> DataFrame:
    """Return all ledger history rows with a parseable amount and time, including superseded rows and orphans."""
    return _filter_parseable(tables[LEDGER_HISTORY])


def known_accounts(tables: Snapshot) -> DataFrame:
    """Return every account with its currency. Quarantined accounts have a null ``customer_id``."""
    owners = tables[DIM_ACCOUNT.name].select("account_id", "customer_id")
    return tables[KNOWN_ACCOUNTS].join(broadcast_if_small(owners), "account_id", "left")


def _merge(
    transaction: Transaction, batch: UpdateBatch, rules: FraudRules
) -> DataFrame:
    records = stage(parse_csv_records(batch.rows))
    postings = records.filter("outcome = 'ok'").select(layouts.LEDGER.schema.names)
    revision = batch.register(accepted=records.filter("outcome != 'bad_header'"))
    parsed = stage(ledger.parse_ledger(postings, revision))

    arrival_columns = (
        "revision",
        "row_no",
        expr("0 AS event_pos"),
        expr("coalesce(txn_id, '') AS record_key"),
    )
    well_formed = ledger.attach_account(parsed, transaction[DIM_ACCOUNT.name]).select(
        *arrival_columns,
        expr("reject_reason AS fault"),
        expr("customer_id IS NULL AS is_orphan"),
        raw_record("raw"),
    )
    failed_records = records.filter("outcome != 'ok'").withColumn(
        "revision", lit(revision)
    )
    malformed = failed_records.select(
        *arrival_columns,
        expr("outcome AS fault"),
        raw_record(struct("file_name", "record_text")),
    )
    history = parseable_history(transaction).select(*arrival_columns)
    decisions = DELIVERIES.judge(
        transaction, union_all([well_formed, malformed]), history
    )

    prior_history, _, relabelled = _append_and_label(transaction, parsed, rules)
    upserts = _upsert_transactions(transaction, relabelled, prior_history)
    newly_flagged = (
        f"count_if(if(is_new, fraud_flag = 1, fraud_reason = '{fraud.VELOCITY_LABEL}'))"
    )
    parse_metrics = {
        "transactions.clean": "count_if(reject_reason IS NULL)",
        "transactions.parse_errors": "count(reject_reason)",
    }
    counts = quality.compute_metrics(parsed, parse_metrics).union(
        quality.compute_metrics(relabelled, {"transactions.fraud_flags": newly_flagged})
    )
    DELIVERIES.record(transaction, decisions, counts)
    return upserts


def _append_and_label(
    transaction: Transaction, parsed: DataFrame, rules: FraudRules
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Append the new rows to the history, and compute fraud labels for them and for earlier rows newly in a burst.

    Returns the prior history, the new rows as stored, and the labelled rows, including superseded ones.
    """
    new_history = parsed.drop("raw")
    transaction.declare(LEDGER_HISTORY, new_history.schema)
    history = parseable_history(transaction)
    appended = transaction.append(LEDGER_HISTORY, new_history)
    new_rows = _filter_parseable(appended)
    affected = _affected_rows(history, new_rows, rules)
    with_account = ledger.attach_account(
        affected, known_accounts(transaction), HotKeySalter(new_rows, ["account_id"])
    )
    with_usd = ledger.with_amount_usd(
        ledger.with_date_and_hour(with_account), transaction[DIM_FX_RATES.name]
    )
    labelled = fraud.with_fraud_labels(with_usd, Policy(fraud=rules))
    return (
        history,
        appended,
        stage(
            labelled.select(*FACT_TRANSACTIONS.columns, *ledger.ARRIVAL_ORDER, "is_new")
        ),
    )


def _upsert_transactions(
    transaction: Transaction, labelled: DataFrame, history: DataFrame
) -> DataFrame:
    """Upsert only the labelled rows that are the latest version of their transaction id."""
    is_orphan = f"customer_id IS NULL AS {DELETED_COLUMN}"
    latest = _drop_superseded(labelled, history).selectExpr(
        *FACT_TRANSACTIONS.columns, is_orphan
    )
    return transaction.upsert(FACT_TRANSACTIONS.name, latest, FACT_TRANSACTIONS.key)


def _filter_parseable(history: DataFrame) -> DataFrame:
    return history.filter("reject_reason IS NULL").drop("description")


def _affected_rows(
    history: DataFrame, new_rows: DataFrame, rules: FraudRules
) -> DataFrame:
    """Return the new rows and the earlier rows that are newly part of a burst, with a ``bursts`` column.

    Any new burst lies within one window of a new row, and a second window shows whether its rows were
    already in a burst. Labels are never removed, so all other rows are unchanged.
    """
    margin_seconds = 2 * rules.burst_seconds
    neighbours = stage(
        filter_near_recent_rows(
            history, new_rows, ["account_id"], margin_seconds, ["row_no"]
        ).drop("precedes_recent")
    )
    new_rows = new_rows.withColumn("is_new", lit(True))
    burst_inputs = neighbours, union_all([new_rows, neighbours])
    actions = [partial(fraud.find_stored_bursts, df, rules) for df in burst_inputs]
    bursts_before, bursts_after = run_in_parallel(history.sparkSession, actions)
    non_burst_rows = fraud.with_bursts(neighbours, bursts_before, "left_anti")
    return fraud.with_bursts(
        union_all([new_rows, non_burst_rows]), bursts_after
    ).filter("is_new OR bursts > 0")


def _history_since(history: DataFrame, df: DataFrame) -> DataFrame:
    """Return the history from the first arrival in ``df`` onward. It is stored in that order, so the scan skips the rest."""
    first_arrival = df.agg(F.min(struct(*ledger.ARRIVAL_ORDER))).first()[0]
    if first_arrival is None:
        return history.filter("false")
    return history.filter(
        f"revision > {first_arrival.revision} OR revision = {first_arrival.revision} AND row_no >= {first_arrival.row_no}"
    )


def _drop_superseded(affected: DataFrame, history: DataFrame) -> DataFrame:
    """Return the affected rows that are the latest version of their transaction id.

    A row can only be superseded by a later arrival. When batches arrive in order, no stored row is later
    than a new one, so only the few relabelled neighbours need a lookup in the history.
    """
    arrivals = history.select("txn_id", *ledger.ARRIVAL_ORDER)
    neighbours = stage(affected.filter("is_new IS NULL").select(arrivals.columns))
    later_arrivals = prefilter_by_keys(
        _history_since(arrivals, neighbours), neighbours, ["txn_id"]
    )
    later_versions = materialize_for_size_check(
        lookup(
            later_arrivals,
            neighbours.select("txn_id").distinct(),
            ["txn_id"],
            "left_semi",
        )
    )
    out_of_order = _history_since(arrivals, affected.filter("is_new"))
    candidates = union_all(
        [affected.withColumn("is_affected", lit(True)), later_versions, out_of_order]
    )
    return keep_last_stored(
        candidates, ["txn_id"], [*ledger.ARRIVAL_ORDER, "is_affected"]
    ).filter("is_affected")


def _classify_changes(before: DataFrame, upserts: DataFrame) -> DataFrame:
    """Classify the upserts as 'inserted', 'updated' or 'deleted', with their new values. No-op upserts are dropped."""
    values = f"struct({', '.join(name for name in FACT_TRANSACTIONS.columns if name != 'txn_id')})"
    ids = upserts.select("txn_id")
    matched = prefilter_by_keys(before, ids, ["txn_id"]).join(
        broadcast_if_small(ids), "txn_id", "left_semi"
    )
    old = matched.selectExpr("txn_id", f"{values} AS old")
    new = upserts.selectExpr("txn_id", f"if({DELETED_COLUMN}, NULL, {values}) AS new")
    change_type = "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END"
    changed = new.join(old, "txn_id", "left").filter("NOT (old <=> new)")
    return changed.selectExpr("txn_id", f"{change_type} AS change_type", "new.*")
