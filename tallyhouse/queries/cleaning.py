"""Standalone queries for each cleaning step, used to preview how a load will transform the extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from tallyhouse.functions.text import null_to_empty
from tallyhouse.operators.frames import union_all
from tallyhouse.plans import fields, fx, ledger, standardize
from tallyhouse.plans.schema import QUARANTINE
from tallyhouse.plans.screening import select_rejects, select_unparseable_records
from tallyhouse.queries import plan_load
from tallyhouse.sources import deliveries, layouts
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.store import TableStore


def scan_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse ledger deliveries into string columns. Malformed records are also quarantined with their raw text."""
    records_df = deliveries.parse_csv_records(
        Extracts(spark, data_dir)[layouts.LEDGER_DELIVERIES]
    )
    return _quarantine_unparseable(
        records_df, layouts.LEDGER_DELIVERIES.name, "file_name", "record_text", out_dir
    )


def scan_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse app event uploads into flat, typed rows. Malformed payloads are also quarantined with their raw text."""
    events_df = deliveries.parse_json_uploads(
        Extracts(spark, data_dir)[layouts.APP_UPLOADS]
    )
    return _quarantine_unparseable(
        events_df, layouts.APP_UPLOADS.name, "event_id", "payload", out_dir
    )


def _quarantine_unparseable(
    parsed_df: DataFrame, source: str, key: str, raw_text_col: str, out_dir: str | None
) -> DataFrame:
    parsed_df = stage(parsed_df)
    with TableStore(parsed_df.sparkSession, out_dir).transaction() as transaction:
        rejects_df = select_unparseable_records(
            parsed_df, source, key, raw_text_col
        ).withColumn("run_at", current_timestamp())
        transaction.replace_part(QUARANTINE, source, rejects_df)
    return parsed_df.drop(raw_text_col)


def profile_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each text column of the eight extracts: blanks, padding, length and approximate distinct count."""
    extracts = Extracts(spark, data_dir)
    return union_all(
        standardize.profile_extract(extracts[layout], layout)
        for layout in layouts.EXTRACTS
    )


def standardize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all raw dates, distinguishing missing values from unparseable ones."""
    return standardize.standardize_dates(Extracts(spark, data_dir))


def standardize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all raw time values into wall-clock timestamps."""
    return standardize.standardize_timestamps(Extracts(spark, data_dir))


def standardize_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all raw monetary amounts into signed numbers."""
    return standardize.standardize_amounts(Extracts(spark, data_dir))


def coerce_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct raw value in the numeric columns, flagging blank and malformed values."""
    return standardize.coerce_numerics(Extracts(spark, data_dir))


def conform_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw value in the categorical columns with its standard code and frequency."""
    return standardize.conform_codes(Extracts(spark, data_dir))


def conform_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw countries to standard codes. A null code marks values that cause a customer to be rejected."""
    return standardize.conform_codes(Extracts(spark, data_dir), fields.COUNTRY_FIELDS)


def conform_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw customer segments from the core system and the CRM to standard codes."""
    return standardize.conform_codes(Extracts(spark, data_dir), fields.SEGMENT_FIELDS)


def conform_loan_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw loan statuses, including typos and translations, to standard codes."""
    return standardize.conform_codes(
        Extracts(spark, data_dir), fields.LOAN_STATUS_FIELDS
    )


def conform_ticket_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw ticket categories to standard codes."""
    return standardize.conform_codes(Extracts(spark, data_dir), fields.CATEGORY_FIELDS)


def canonicalize_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw customer reference and canonical customer ID for each ticket row."""
    tickets_df = plan_load(spark, data_dir).ticket_rows
    return tickets_df.select(
        "row_no", null_to_empty("raw_customer_id").alias("raw_value"), "customer_id"
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace and normalize case in the names, city and status of each raw customer row."""
    return plan_load(spark, data_dir).customer_screening.cleaned.select(
        "row_no", "first_name", "last_name", "city", "status"
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate customers, keeping the first raw row for each customer ID."""
    return plan_load(spark, data_dir).customer_screening.winners.select(
        "customer_id", "row_no", "raw.*"
    )


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate accounts, keeping the last raw row for each account ID."""
    return plan_load(spark, data_dir).latest_account_rows.select(
        "account_id", "row_no", "raw.*"
    )


def reject_unknown_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers rejected because their first row has no recognized country, with the raw country value."""
    deduped_df = plan_load(spark, data_dir).customer_screening.winners
    return select_rejects(
        deduped_df, layouts.CUSTOMERS.name, "customer_id", col("raw.pais")
    )


def reject_unparseable_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger rows with an unparseable amount or timestamp, including both raw values."""
    parsed_df = plan_load(spark, data_dir).parsed_ledger
    return select_rejects(
        parsed_df, layouts.LEDGER.name, "txn_id", col("raw.amount"), col("raw.txn_time")
    )


def reject_malformed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return app events rejected because they have no customer or are marked as undated."""
    return select_rejects(
        plan_load(spark, data_dir).app_event_rows, layouts.APP_EVENTS.name, "event_id"
    )


def flatten_event_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested metadata of each raw app event into columns."""
    return plan_load(spark, data_dir).app_event_rows.select(
        "row_no", "event_id", "amount", "duration_sec", "success"
    )


def resolve_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both candidate IDs, the resolved customer ID and the match method for each CRM record."""
    return plan_load(spark, data_dir).crm.select(
        "row_no", "core_ref", "number_ref", "customer_id", "match_method"
    )


def derive_transaction_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the date, hour and absolute amount for each parseable ledger row."""
    ledger_df = ledger.with_date_and_hour(plan_load(spark, data_dir).parseable_ledger)
    return ledger_df.select("row_no", "txn_id", "date", "hour", "amount")


def attach_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the account's owner and currency for each parseable ledger row."""
    return plan_load(spark, data_dir).attached_ledger.select(
        "row_no", "account_id", "customer_id", "currency"
    )


def convert_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw balance and principal to USD as of its opening or start date, and include the rate used."""
    plan = plan_load(spark, data_dir)
    amounts_df = union_all(
        df.selectExpr(
            f"'{layout.name}' AS source",
            "row_no",
            "currency",
            f"{amount_col} AS amount",
            f"{date_col} AS date",
        )
        for layout, df, amount_col, date_col in (
            (layouts.ACCOUNTS, plan.account_rows, "balance", "opened_at"),
            (layouts.LOANS, plan.loan_rows, "principal", "start_date"),
        )
    )
    converted_df = fx.with_usd(amounts_df, plan.rates, "amount", "date")
    return converted_df.selectExpr(
        "source", "row_no", "nvl2(amount_usd, rate, NULL) AS rate_used", "amount_usd"
    )


def clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all parseable ledger rows, enriched with the account's owner and currency and the USD amount."""
    return plan_load(spark, data_dir).priced_ledger.select(*ledger.CLEAN_COLUMNS)
