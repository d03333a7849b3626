"""Lazy load plan that builds each cleaned table on demand from the raw extracts."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.config import DEFAULT_POLICY, Policy
from tallyhouse.operators.dedup import keep_last
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.lookup import HotKeySalter, materialize_for_size_check
from tallyhouse.plans import contacts, customers, fraud, fx, ledger, products, schema
from tallyhouse.plans.screening import ScreeningResult, with_owner
from tallyhouse.session import thread_safe_cached_property
from tallyhouse.sources import layouts
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.layouts import Layout


class LoadPlan:
    """Transformation steps from raw extracts to the star schema. Each step reads only the extracts it depends on.

    ``plan["fact_loans"]`` returns a warehouse table. Attributes expose the same rows with intermediate
    columns, such as a transaction's timestamp or its owner's country. For each source, ``*_rows`` holds
    all cleaned rows, ``*_screening`` validates and deduplicates them, and the plural name (e.g. ``loans``)
    holds the accepted rows. The ``*_ledger`` steps include duplicates and orphans; postings and
    transactions do not.

    Jobs that reuse a step pass a ``keep`` callback, which receives the extract or table name and the
    DataFrame of each shared step and returns a materialized copy. By default, only rates, bursts and
    large ledgers that need fraud labelling are materialized.
    """

    def __init__(
        self,
        extracts: Extracts,
        policy: Policy = DEFAULT_POLICY,
        keep: Callable[[str, DataFrame], DataFrame] | None = None,
    ):
        self.extracts = extracts
        self.policy = policy
        self._keep = keep

    def __getitem__(self, table: str) -> DataFrame:
        attribute, columns = _STEP_BY_TABLE[table]
        return getattr(self, attribute).selectExpr(*columns)

    def screened(self, layout: Layout) -> ScreeningResult:
        """Return the screening result for one of the six keyed extracts."""
        return getattr(self, _SCREENING_STEP_BY_EXTRACT[layout])

    def _shared(self, name: str, df: DataFrame) -> DataFrame:
        return self._keep(name, df.drop("raw")) if self._keep else df

    def _screen_by_owner(
        self, layout: Layout, key: str, cleaned_df: DataFrame
    ) -> ScreeningResult:
        latest_df = keep_last(cleaned_df.filter("reject_reason IS NULL"), [key])
        with_owner_df = with_owner(
            latest_df, self.customers, HotKeySalter(cleaned_df, ["customer_id"])
        )
        return ScreeningResult(
            layout, key, cleaned_df, self._shared(layout.name, with_owner_df)
        )

    @thread_safe_cached_property
    def quotes(self) -> DataFrame:
        return self._shared(
            schema.QUOTE_HISTORY, fx.parse_quotes(self.extracts[layouts.FX_QUOTES])
        )

    @thread_safe_cached_property
    def rates(self) -> DataFrame:
        return fx.build_daily_rates(self.quotes)

    @thread_safe_cached_property
    def customer_screening(self) -> ScreeningResult:
        cleaned_df = customers.clean_customers(
            self.extracts[layouts.CUSTOMERS], self.policy
        )
        deduped_df = self._shared(
            layouts.CUSTOMERS.name, customers.get_first_registrations(cleaned_df)
        )
        return ScreeningResult(
            layouts.CUSTOMERS, "customer_id", cleaned_df, deduped_df, first_wins=True
        )

    @thread_safe_cached_property
    def customers(self) -> DataFrame:
        return self.customer_screening.accepted.select(*schema.MASTER_COLUMNS)

    @thread_safe_cached_property
    def crm(self) -> DataFrame:
        crm_df = customers.clean_crm(self.extracts[layouts.CRM], self.policy)
        return self._shared(
            layouts.CRM.name, customers.resolve_identities(crm_df, self.customers)
        )

    @thread_safe_cached_property
    def enriched_customers(self) -> DataFrame:
        return customers.enrich_customers(self.customers, self.crm)

    @thread_safe_cached_property
    def account_rows(self) -> DataFrame:
        return products.clean_accounts(self.extracts[layouts.ACCOUNTS], self.policy)

    @thread_safe_cached_property
    def latest_account_rows(self) -> DataFrame:
        """The latest row for each account, including orphaned accounts."""
        return keep_last(self.account_rows, ["account_id"])

    @thread_safe_cached_property
    def account_screening(self) -> ScreeningResult:
        return self._screen_by_owner(layouts.ACCOUNTS, "account_id", self.account_rows)

    @thread_safe_cached_property
    def accounts(self) -> DataFrame:
        return products.with_balance_usd(self.account_screening.accepted, self.rates)

    @thread_safe_cached_property
    def loan_rows(self) -> DataFrame:
        return products.clean_loans(self.extracts[layouts.LOANS], self.policy)

    @thread_safe_cached_property
    def loan_screening(self) -> ScreeningResult:
        return self._screen_by_owner(layouts.LOANS, "loan_id", self.loan_rows)

    @thread_safe_cached_property
    def loans(self) -> DataFrame:
        return products.price_loans(self.loan_screening.accepted, self.rates)

    @thread_safe_cached_property
    def ticket_rows(self) -> DataFrame:
        return contacts.clean_tickets(self.extracts[layouts.TICKETS], self.policy)

    @thread_safe_cached_property
    def ticket_screening(self) -> ScreeningResult:
        return self._screen_by_owner(layouts.TICKETS, "ticket_id", self.ticket_rows)

    @property
    def tickets(self) -> DataFrame:
        return self.ticket_screening.accepted

    @thread_safe_cached_property
    def app_event_rows(self) -> DataFrame:
        return contacts.clean_app_events(self.extracts[layouts.APP_EVENTS])

    @thread_safe_cached_property
    def app_event_screening(self) -> ScreeningResult:
        return self._screen_by_owner(
            layouts.APP_EVENTS, "event_id", self.app_event_rows
        )

    @property
    def app_events(self) -> DataFrame:
        return self.app_event_screening.accepted

    @thread_safe_cached_property
    def parsed_ledger(self) -> DataFrame:
        return self._shared(
            schema.LEDGER_HISTORY, ledger.parse_ledger(self.extracts[layouts.LEDGER])
        )

    @thread_safe_cached_property
    def busy_accounts(self) -> HotKeySalter:
        return ledger.busy_accounts(self.extracts[layouts.LEDGER])

    @thread_safe_cached_property
    def parseable_ledger(self) -> DataFrame:
        """Ledger rows with a parseable amount and timestamp, including duplicates and orphans."""
        return self.parsed_ledger.filter("reject_reason IS NULL")

    @thread_safe_cached_property
    def stored_ledger(self) -> DataFrame:
        """Parseable rows for fraud labelling, which scans them repeatedly. Materialized if large to avoid reparsing."""
        return (
            self.parseable_ledger
            if self._keep
            else materialize_for_size_check(self.parseable_ledger.drop("raw"))
        )

    @thread_safe_cached_property
    def bursts(self) -> DataFrame:
        """Bursts that trigger the velocity rule. All parseable rows count, including superseded duplicates."""
        return fraud.find_stored_bursts(self.stored_ledger, self.policy.fraud)

    def _with_account(self, df: DataFrame) -> DataFrame:
        return ledger.attach_account(df, self.latest_account_rows, self.busy_accounts)

    @thread_safe_cached_property
    def attached_ledger(self) -> DataFrame:
        return ledger.with_date_and_hour(self._with_account(self.parseable_ledger))

    @thread_safe_cached_property
    def priced_ledger(self) -> DataFrame:
        return ledger.with_amount_usd(self.attached_ledger, self.rates)

    @thread_safe_cached_property
    def velocity_ledger(self) -> DataFrame:
        """Ledger rows within a burst, with USD amounts. Other rows are filtered out before currency conversion."""
        burst_df = fraud.with_bursts(self.stored_ledger, self.bursts, "inner")
        return ledger.with_amount_usd(
            ledger.with_date_and_hour(self._with_account(burst_df)), self.rates
        )

    @thread_safe_cached_property
    def labelled_ledger(self) -> DataFrame:
        enriched_df = ledger.with_date_and_hour(
            self._with_account(fraud.with_bursts(self.stored_ledger, self.bursts))
        )
        return fraud.with_fraud_labels(
            ledger.with_amount_usd(enriched_df, self.rates), self.policy
        )

    def _with_owner(self, df: DataFrame) -> DataFrame:
        return ledger.attach_account(
            df, self.account_screening.winners, self.busy_accounts
        )

    @thread_safe_cached_property
    def _ledger_winners(self) -> DataFrame:
        return self._with_owner(
            ledger.get_latest_postings(
                self.parsed_ledger, stored=self._keep is not None
            )
        )

    @thread_safe_cached_property
    def ledger_screening(self) -> ScreeningResult:
        deduped_df = (
            self._keep(layouts.LEDGER.name, self._ledger_winners)
            if self._keep
            else self._ledger_winners
        )
        return ScreeningResult(layouts.LEDGER, "txn_id", self.parsed_ledger, deduped_df)

    @thread_safe_cached_property
    def postings(self) -> DataFrame:
        """Transactions before USD conversion and fraud labelling, for analyses that need neither."""
        return ledger.with_date_and_hour(self.ledger_screening.accepted)

    @thread_safe_cached_property
    def priced_postings(self) -> DataFrame:
        """Transactions with USD amounts, before fraud labelling (the most expensive step)."""
        return ledger.with_amount_usd(self.postings, self.rates)

    @thread_safe_cached_property
    def measured_postings(self) -> DataFrame:
        """Postings with USD amounts and ``bursts``, providing all inputs to the fraud rules.

        Adding bursts scans the input twice, so it runs directly after the last materialized step.
        """
        if self._keep and self.ledger_screening.winners is not self._ledger_winners:
            postings_df = fraud.with_bursts(self.ledger_screening.accepted, self.bursts)
        else:
            latest_df = ledger.get_latest_postings(self.stored_ledger, stored=True)
            postings_df = self._with_owner(
                fraud.with_bursts(latest_df, self.bursts)
            ).filter("reject_reason IS NULL")
        return ledger.with_amount_usd(
            ledger.with_date_and_hour(postings_df), self.rates
        )

    @thread_safe_cached_property
    def transactions(self) -> DataFrame:
        return fraud.with_fraud_labels(self.measured_postings, self.policy)

    @thread_safe_cached_property
    def transaction_table(self) -> DataFrame:
        return self._shared(
            schema.FACT_TRANSACTIONS.name, self[schema.FACT_TRANSACTIONS.name]
        )

    @thread_safe_cached_property
    def left_out_postings(self) -> DataFrame:
        """The few parseable rows excluded from ``transactions`` as duplicates or orphans, with fraud labels."""
        screening = self.ledger_screening
        df = union_all(
            [
                self._with_account(screening.losers),
                screening.winners.filter("reject_reason IS NOT NULL"),
            ]
        )
        converted_df = ledger.with_amount_usd(
            ledger.with_date_and_hour(materialize_for_size_check(df)), self.rates
        )
        return fraud.with_fraud_labels(
            fraud.with_bursts(converted_df, self.bursts), self.policy
        )


_SCREENING_STEP_BY_EXTRACT = {
    layouts.CUSTOMERS: "customer_screening",
    layouts.ACCOUNTS: "account_screening",
    layouts.LEDGER: "ledger_screening",
    layouts.LOANS: "loan_screening",
    layouts.TICKETS: "ticket_screening",
    layouts.APP_EVENTS: "app_event_screening",
}
KEYED_EXTRACTS = tuple(_SCREENING_STEP_BY_EXTRACT)

_STEP_BY_TABLE = {
    table.name: (attribute, table.columns)
    for table, attribute in (
        (schema.DIM_CUSTOMER, "enriched_customers"),
        (schema.DIM_ACCOUNT, "accounts"),
        (schema.FACT_TRANSACTIONS, "transactions"),
        (schema.FACT_LOANS, "loans"),
        (schema.FACT_TICKETS, "tickets"),
        (schema.FACT_APP_EVENTS, "app_events"),
        (schema.DIM_FX_RATES, "rates"),
    )
}
