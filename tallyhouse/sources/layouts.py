"""Schema definitions for all inputs."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

EVENT_METADATA_SCHEMA = (
    StructType()
    .add("amount", DoubleType())
    .add("duration_sec", IntegerType())
    .add("success", BooleanType())
)


class ExtractError(Exception):
    """Raised when an input is missing, lacks a required column or is truncated."""


@dataclass(frozen=True, eq=False)
class Layout:
    """The schema of an input. Columns are strings unless overridden in ``types``.

    Every input also has a unique ``row_no`` that increases in arrival order. ``export_name`` and
    ``export_headers`` are the file and column names used by the source system.
    """

    name: str
    columns: tuple[str, ...]
    export_name: str | None = None
    export_headers: tuple[str, ...] | None = None
    types: Mapping[str, DataType] = field(default_factory=dict)

    @property
    def headers(self) -> tuple[str, ...]:
        return self.export_headers or self.columns

    @property
    def text_columns(self) -> list[str]:
        return [name for name in self.columns if name not in self.types]

    def type_of(self, column: str) -> DataType:
        return self.types.get(column, StringType())

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField("row_no", LongType()),
                *(StructField(c, self.type_of(c)) for c in self.columns),
            ]
        )


def text_schema(columns: Iterable[str]) -> StructType:
    """Build a schema with a string field for each of the given columns."""
    return StructType([StructField(name, StringType()) for name in columns])


def _split_names(text: str) -> tuple[str, ...]:
    return tuple(text.split())


CUSTOMERS = Layout(
    "core_customers",
    _split_names(
        "cust_id nombre apellido fecha_nac pais ciudad segmento fecha_alta estado"
    ),
    export_name="core_banking_customers",
    export_headers=_split_names(
        "CUST_ID NOMBRE APELLIDO FECHA_NAC PAIS CIUDAD SEGMENTO FECHA_ALTA ESTADO"
    ),
)
ACCOUNTS = Layout(
    "core_accounts",
    _split_names("acc_num cust_id producto moneda saldo apertura estado_cta"),
    export_name="core_banking_accounts",
    export_headers=_split_names(
        "ACC_NUM CUST_ID PRODUCTO MONEDA SALDO APERTURA ESTADO_CTA"
    ),
)
LEDGER = Layout(
    "ledger_entries",
    _split_names(
        "txn_id acc_num txn_time txn_type amount currency channel description status"
    ),
    export_name="transactions",
    export_headers=_split_names(
        "TXN_ID ACC_NUM TIMESTAMP TYPE AMOUNT CURRENCY CHANNEL DESCRIPTION STATUS"
    ),
)
CRM = Layout(
    "crm_records",
    _split_names(
        "crm_id core_ref full_name email phone segment assigned_exec last_contact nps_score churn_risk products_count"
    ),
    export_name="crm_clients",
    export_headers=_split_names(
        "id core_ref full_name email phone segment assigned_exec last_contact nps_score churn_risk products_count"
    ),
)
LOANS = Layout(
    "loan_records",
    _split_names(
        "loan_id customer_ref country currency principal interest_rate term_months start_date end_date status "
        "days_overdue collateral"
    ),
    export_name="loan_system",
)
TICKETS = Layout(
    "call_tickets",
    _split_names(
        "ticket_id customer_id created_at resolved_at category channel agent_id resolution satisfaction notes country"
    ),
    export_name="callcenter_logs",
)
APP_EVENTS = Layout(
    "app_events",
    _split_names(
        "event_id event_time customer_id event_type device app_version session_id metadata"
    ),
    export_headers=_split_names(
        "event_id timestamp customer_id event_type device app_version session_id metadata"
    ),
    types={"metadata": EVENT_METADATA_SCHEMA},
)
FX_QUOTES = Layout(
    "fx_quotes",
    _split_names("quote_date provider ars_usd uyu_usd quote_source"),
    export_name="fx_rates",
    export_headers=_split_names("date provider ARS_USD UYU_USD source"),
)

# The eight extracts of a full load.
EXTRACTS = (CUSTOMERS, ACCOUNTS, LEDGER, CRM, LOANS, TICKETS, APP_EVENTS, FX_QUOTES)

LEDGER_DELIVERIES = Layout("ledger_deliveries", _split_names("file_name record_text"))
APP_UPLOADS = Layout("app_uploads", _split_names("payload"))
FRAUD_REVIEWS = Layout(
    "fraud_reviews",
    _split_names("txn_id reviewed_at confirmed"),
    types={"reviewed_at": TimestampNTZType(), "confirmed": BooleanType()},
)
