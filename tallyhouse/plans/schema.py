"""Star schema definitions: tables, keys and the codes that reports filter on."""

from dataclasses import dataclass
from typing import NamedTuple


@dataclass(frozen=True)
class Table:
    """Warehouse table definition. Files are sorted by ``date_column`` so that date filters can skip most pages."""

    name: str
    key: tuple[str, ...]
    columns: tuple[str, ...]
    usd_column: str | None = None
    date_column: str | None = None


def _split_names(text: str) -> tuple[str, ...]:
    return tuple(text.split())


MASTER_COLUMNS = _split_names(
    "customer_id first_name last_name dob country city segment registered_at status"
)
CRM_COLUMNS = _split_names(
    "email phone nps_score churn_risk assigned_exec last_contact"
)

DIM_CUSTOMER = Table("dim_customer", ("customer_id",), MASTER_COLUMNS + CRM_COLUMNS)
DIM_ACCOUNT = Table(
    "dim_account",
    ("account_id",),
    _split_names(
        "account_id customer_id product currency balance balance_usd opened_at status"
    ),
    usd_column="balance_usd",
)
FACT_TRANSACTIONS = Table(
    "fact_transactions",
    ("txn_id",),
    _split_names(
        "txn_id account_id customer_id date hour txn_type amount amount_usd currency channel status "
        "fraud_flag fraud_reason"
    ),
    usd_column="amount_usd",
    date_column="date",
)
FACT_LOANS = Table(
    "fact_loans",
    ("loan_id",),
    _split_names(
        "loan_id customer_id country currency principal principal_usd interest_rate term_months start_date end_date "
        "status days_overdue collateral"
    ),
    usd_column="principal_usd",
)
FACT_TICKETS = Table(
    "fact_support_tickets",
    ("ticket_id",),
    _split_names(
        "ticket_id customer_id created_at resolved_at category channel agent_id resolution satisfaction country"
    ),
)
FACT_APP_EVENTS = Table(
    "fact_app_events",
    ("event_id",),
    _split_names(
        "event_id customer_id date event_type device app_version session_id amount duration_sec success"
    ),
    date_column="date",
)
DIM_FX_RATES = Table(
    "dim_fx_rates", ("date", "currency"), _split_names("date currency rate_to_usd")
)

STAR_TABLES = (
    DIM_CUSTOMER,
    DIM_ACCOUNT,
    FACT_TRANSACTIONS,
    FACT_LOANS,
    FACT_TICKETS,
    FACT_APP_EVENTS,
    DIM_FX_RATES,
)


class ForeignKey(NamedTuple):
    child: Table
    column: str
    parent: Table


FOREIGN_KEYS = (
    ForeignKey(DIM_ACCOUNT, "customer_id", DIM_CUSTOMER),
    ForeignKey(FACT_TRANSACTIONS, "account_id", DIM_ACCOUNT),
    ForeignKey(FACT_TRANSACTIONS, "customer_id", DIM_CUSTOMER),
    ForeignKey(FACT_LOANS, "customer_id", DIM_CUSTOMER),
    ForeignKey(FACT_TICKETS, "customer_id", DIM_CUSTOMER),
    ForeignKey(FACT_APP_EVENTS, "customer_id", DIM_CUSTOMER),
)

# Auxiliary tables stored alongside the star schema.
QUARANTINE = "quarantine"
AUDIT_TRAIL = "audit_trail"
QUALITY_COUNTS = "quality_counts"
LEDGER_HISTORY = "ledger_history"
QUOTE_HISTORY = "quote_history"
EVENT_HISTORY = "event_history"
KNOWN_ACCOUNTS = "known_accounts"

# State tables that incremental jobs use to track previous updates.
RECEIVED_INPUTS = "received_inputs"
DELIVERY_DECISIONS = "delivery_decisions"
UPLOAD_DECISIONS = "upload_decisions"
APPLIED_UPLOADS = "applied_uploads"
APPLIED_CRM_RECORDS = "applied_crm_records"

# Business definitions shared by the reports, as SQL predicates.
ACTIVE_CUSTOMER = "status = 'A'"
ACTIVE_ACCOUNT = "status = 'ACTIVA'"
DEPOSIT = f"{ACTIVE_ACCOUNT} AND balance_usd > 0"
ACTIVE_LOAN = "status = 'active'"
PERFORMING_LOAN = "status IN ('active', 'paid_off')"
NON_PERFORMING_LOAN = "status IN ('defaulted', 'written_off', 'restructured')"

# The ledger's standard channels and transaction types.
LEDGER_CHANNELS = ("atm", "branch", "mobile", "online", "pos")
TRANSACTION_TYPES = ("deposit", "fee", "payment", "purchase", "transfer", "withdrawal")
