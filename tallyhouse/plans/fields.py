"""Field definitions and parsing rules for the raw date, time, amount, numeric and code columns.

The cleaning plans, the audit trail and the standardisation reports all share these definitions, so
they handle each column consistently.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tallyhouse.config import DEFAULT_POLICY, Policy
from tallyhouse.functions import temporal
from tallyhouse.functions.numbers import parse_decimal, parse_integer
from tallyhouse.functions.text import trim_whitespace
from tallyhouse.sources import layouts
from tallyhouse.sources.layouts import Layout


def trim_text(raw: DataFrame, layout: Layout) -> DataFrame:
    """Trim every text column of an extract, preserving each original value in ``raw_<column>``.

    The struct ``raw`` holds the whole original record. Using any of its fields makes Spark read them all.
    """
    raw_aliases = (f"{name} AS raw_{name}" for name in layout.text_columns)
    with_originals = raw.selectExpr(
        "*", f"struct({', '.join(layout.columns)}) AS raw", *raw_aliases
    )
    return with_originals.withColumns(
        {name: trim_whitespace(name) for name in layout.text_columns}
    )


@dataclass(frozen=True)
class Field:
    """A raw text column. Subclass methods expect the column to be trimmed already."""

    layout: Layout
    column: str

    @property
    def label(self) -> str:
        return f"{self.layout.name}.{self.column}"


@dataclass(frozen=True)
class DateField(Field):
    first_year: int = temporal.DEFAULT_FIRST_YEAR

    def parse(self, policy: Policy = DEFAULT_POLICY) -> Column:
        return temporal.parse_date(
            self.column,
            temporal.DEFAULT_FIRST_YEAR if policy.legacy else self.first_year,
        )

    def outcome(self, parsed: Column) -> Column:
        return temporal.date_parse_status(col(self.column), parsed)


class TicketTimeField(DateField):
    """A call-centre timestamp. Date-only values are parsed as midnight."""

    def parse(self, policy: Policy = DEFAULT_POLICY) -> Column:
        if policy.legacy:
            return temporal.parse_date(self.column).cast("timestamp_ntz")
        return temporal.parse_timestamp_or_date(self.column)


class DecimalField(Field):
    def parse(self, policy: Policy = DEFAULT_POLICY) -> Column:
        return parse_decimal(self.column)

    def outcome(self, parsed: Column) -> Column:
        return (
            when(col(self.column) == "", "blank")
            .when(parsed.isNull(), "malformed")
            .otherwise("ok")
        )


@dataclass(frozen=True)
class IntegerField(DecimalField):
    signed: bool = True
    if_blank: int | None = None

    def parse(self, policy: Policy = DEFAULT_POLICY) -> Column:
        text = col(self.column)
        number = parse_integer(text, self.signed)
        return (
            number
            if self.if_blank is None
            else when(text == "", self.if_blank).otherwise(number)
        )


BIRTH_DATE = DateField(layouts.CUSTOMERS, "fecha_nac", temporal.BIRTH_FIRST_YEAR)
REGISTRATION_DATE = DateField(layouts.CUSTOMERS, "fecha_alta")
OPENING_DATE = DateField(layouts.ACCOUNTS, "apertura")
LAST_CONTACT = DateField(layouts.CRM, "last_contact")
LOAN_START = DateField(layouts.LOANS, "start_date")
LOAN_END = DateField(layouts.LOANS, "end_date")
EVENT_DATE = DateField(layouts.APP_EVENTS, "event_time")
DATE_FIELDS = (
    BIRTH_DATE,
    REGISTRATION_DATE,
    OPENING_DATE,
    LAST_CONTACT,
    LOAN_START,
    LOAN_END,
    EVENT_DATE,
)

TICKET_CREATED = TicketTimeField(layouts.TICKETS, "created_at")
TICKET_RESOLVED = TicketTimeField(layouts.TICKETS, "resolved_at")
TIME_FIELDS = (
    Field(layouts.LEDGER, "txn_time"),
    TICKET_CREATED,
    TICKET_RESOLVED,
    Field(layouts.APP_EVENTS, "event_time"),
)

AMOUNT_FIELDS = (
    Field(layouts.LEDGER, "amount"),
    Field(layouts.ACCOUNTS, "saldo"),
    Field(layouts.LOANS, "principal"),
)

NPS = IntegerField(layouts.CRM, "nps_score", signed=False)
PRODUCTS_COUNT = IntegerField(layouts.CRM, "products_count")
INTEREST_RATE = DecimalField(layouts.LOANS, "interest_rate")
TERM_MONTHS = IntegerField(layouts.LOANS, "term_months")
DAYS_OVERDUE = IntegerField(layouts.LOANS, "days_overdue", if_blank=0)
SATISFACTION = IntegerField(layouts.TICKETS, "satisfaction", signed=False)
NUMERIC_FIELDS = (
    NPS,
    PRODUCTS_COUNT,
    INTEREST_RATE,
    TERM_MONTHS,
    DAYS_OVERDUE,
    SATISFACTION,
)

COUNTRY_FIELDS = (Field(layouts.CUSTOMERS, "pais"),)
SEGMENT_FIELDS = (Field(layouts.CUSTOMERS, "segmento"), Field(layouts.CRM, "segment"))
LOAN_STATUS_FIELDS = (Field(layouts.LOANS, "status"),)
CATEGORY_FIELDS = (Field(layouts.TICKETS, "category"),)
