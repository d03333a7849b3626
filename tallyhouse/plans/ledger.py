"""Parse ledger rows, join them to their accounts and convert their amounts to USD."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, hour, lit, lower

from tallyhouse.functions.numbers import parse_amount
from tallyhouse.functions.temporal import parse_timestamp, to_seconds
from tallyhouse.functions.text import trim_whitespace
from tallyhouse.operators.dedup import keep_last, keep_last_stored
from tallyhouse.operators.frames import compute_once
from tallyhouse.operators.lookup import HotKeySalter, hint_hash_join_if_small, lookup
from tallyhouse.plans import fields, fraud, fx
from tallyhouse.plans.screening import OWNER_COLUMNS, mark_orphans
from tallyhouse.sources import layouts

# The base ledger is revision 0, and each separately numbered set of deliveries has a higher revision.
ARRIVAL_ORDER = ("revision", "row_no")

CLEAN_COLUMNS = (
    "row_no",
    "txn_id",
    "account_id",
    "customer_id",
    "ts",
    "txn_type",
    "amount",
    "amount_usd",
    "currency",
    "channel",
    "status",
    "description",
)


def parse_ledger(raw: DataFrame, revision: int = 0) -> DataFrame:
    """Parse every ledger row into typed columns, setting ``reject_reason`` if its amount or timestamp is invalid.

    Amounts are absolute because the ledger's signs are unreliable. ``t`` is ``ts`` in seconds.
    """
    expensive_columns = {
        "amount": F.abs(parse_amount("amount")),
        "ts": parse_timestamp("txn_time"),
    }
    columns = {
        "revision": lit(revision),
        "account_id": col("acc_num"),
        "t": to_seconds("ts"),
        "txn_type": lower("txn_type"),
        "channel": lower("channel"),
        "status": lower("status"),
        "source_flagged": fraud.is_flagged_by_source(),
        "reject_reason": expr(
            "CASE WHEN amount IS NULL THEN 'bad_amount' WHEN ts IS NULL THEN 'bad_timestamp' END"
        ),
    }
    parsed = compute_once(
        fields.trim_text(raw, layouts.LEDGER), expensive_columns
    ).withColumns(columns)
    return parsed.selectExpr(
        "row_no",
        "raw",
        "txn_id",
        "currency",
        "description",
        *expensive_columns,
        *columns
    )


def busy_accounts(raw: DataFrame) -> HotKeySalter:
    """Return a salter for the hot account keys in a raw ledger. Detection scans one column and parses nothing."""
    return HotKeySalter(
        raw.select(trim_whitespace("acc_num").alias("account_id")), ["account_id"]
    )


def get_latest_postings(df: DataFrame, stored: bool = False) -> DataFrame:
    """Return the latest valid row per transaction id. For ``stored`` input, only duplicate ids are shuffled."""
    return (keep_last_stored if stored else keep_last)(
        df.filter("reject_reason IS NULL"), ["txn_id"], ARRIVAL_ORDER
    )


def attach_account(
    df: DataFrame, accounts: DataFrame, hot_keys: HotKeySalter | None = None
) -> DataFrame:
    """Add the account's owner and currency to each row, falling back to the row's currency for unknown accounts.

    If ``accounts`` includes owner details, those are added too, and rows without them are marked as
    orphans. This avoids a second join from the ledger to the customers.
    """
    owner_columns = [name for name in OWNER_COLUMNS if name in accounts.columns]
    account_details = accounts.selectExpr(
        "account_id", "customer_id", "currency AS account_currency", *owner_columns
    )
    joined = lookup(
        df, hint_hash_join_if_small(account_details), ["account_id"], hot_keys=hot_keys
    )
    joined = joined.withColumn(
        "currency", coalesce("account_currency", "currency")
    ).drop("account_currency")
    return mark_orphans(joined) if owner_columns else joined


def with_date_and_hour(df: DataFrame) -> DataFrame:
    return df.withColumns({"date": expr("CAST(ts AS DATE)"), "hour": hour("ts")})


def with_amount_usd(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``amount_usd`` using the rate for the row's ``date``. Amounts under half a cent become null."""
    converted = fx.with_usd(df, rates, "amount", "date")
    return compute_once(
        converted, {"amount_usd": expr("if(amount_usd = 0, NULL, amount_usd)")}
    )
