"""A small synthetic bank whose extracts concentrate on the boundary conditions of every rule.

All names, contacts and corrupted values here are synthetic test data. IDs are duplicated and often
empty, activity is skewed toward one account and one customer, and timestamps cluster so that gaps of
exactly one window, ties, midnights and a daylight saving transition are common.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

from tallyhouse.sources import layouts

# Clocks in New York, the time zone of the test session, skip from 02:00 to 03:00 on this day.
DST_TRANSITION = datetime(2023, 3, 12, 2, 0)
GAP_SECONDS = (
    0,
    0,
    1,
    59,
    60,
    300,
    301,
    599,
    600,
    601,
    1200,
    1800,
    1801,
    3600,
    3601,
    10799,
    10800,
)
DAY_SHIFTS = (0, 0, 0, 0, 1, 7, 8, 30, 31, 300, 365, 366, -500)

BAD_DATES = (
    "",
    None,
    "None",
    "INVALID_DATE",
    " INVALID_DATE",
    "31/02/2021",
    "0000-01-01",
    "2021-03-04 10:11:12",
    "s/d",
)
BAD_TIMES = (
    *BAD_DATES,
    "2023-03-12",
    "2023-03-12T24:00:00",
    "2023-03-12T10:00:60",
    "2023-03-12T10:00:00Z",
)
BAD_NUMBERS = (
    "",
    " ",
    None,
    "NaN",
    "7d",
    "-1",
    "7.0",
    "1e999",
    "99999999999",
    "+3",
    "007",
    "(100)",
    "IDR 100",
)
USD_AMOUNTS = (
    0,
    0.004,
    2.675,
    18.125,
    25,
    25,
    25,
    3999.99,
    4000,
    4500,
    4500,
    4999.99,
    5000,
    5000.01,
    7500,
    10000,
    12000,
)
FIRST_NAMES = ("ana", "ANA", "anna", "ána", "ana-maría", "jo", "", None)
LAST_NAMES = ("o'nel", "O'NEL", "onel", "de la  ríu", "de la riu", "")


class AdversarialBankGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.customer_ids = [f"C{number:05d}" for number in range(1, 60)] + [
            "C123456",
            "",
        ]
        self.account_ids = [f"ACC{number:06d}" for number in range(1, 70)] + [""]

    def pick(self, *values):
        return self.random.choice(values)

    def dirty(self, text, bad_values=(None,), share=0.05):
        """Return the text, occasionally padded with whitespace or replaced by a bad value."""
        if self.random.random() < share:
            return self.pick(*bad_values)
        return text if text is None or self.random.random() < 0.9 else f" {text} \t"

    def skewed(self, ids):
        return self.pick(ids[0], self.pick(*ids[:4]), self.pick(*ids, "UNKNOWN"))

    def moment(self) -> datetime:
        return DST_TRANSITION + timedelta(
            days=self.pick(*DAY_SHIFTS),
            seconds=self.pick(*GAP_SECONDS) * self.pick(1, 1, -1),
        )

    def time_text(self):
        timestamp_format = self.pick(
            "%Y-%m-%dT%H:%M:%S",
            "%Y-%m-%dT%H:%M:%S",
            "%d/%m/%Y %H:%M",
            "%Y%m%d%H%M%S",
            "%Y-%m-%d %H:%M:%S",
        )
        return self.dirty(self.moment().strftime(timestamp_format), BAD_TIMES)

    def date_text(self, day: date):
        return self.dirty(
            day.strftime(
                self.pick("%Y-%m-%d", "%d/%m/%Y", "%m-%d-%y", "%Y%m%d", "%d-%m-%Y")
            ),
            BAD_DATES,
            0.1,
        )

    def amount_text(self, usd_amount=None):
        amount_format = self.pick(
            "{}", "{}", "-{}", "{} DR", "{} CR", "${:,}", "USD {:,}", "$-{}"
        )
        return self.dirty(
            amount_format.format(
                self.pick(*USD_AMOUNTS) if usd_amount is None else usd_amount
            ),
            BAD_NUMBERS,
        )

    def number_text(self, *values):
        return self.dirty(str(self.pick(*values)), BAD_NUMBERS, 0.15)

    def currency(self):
        return self.dirty(
            self.pick("USD", "USD", "USD", "ARS", "UYU"), ("usd", "EUR", None)
        )

    def customer(self, customer_id) -> dict:
        return {
            "cust_id": self.dirty(customer_id, share=0.02),
            "nombre": self.dirty(self.pick(*FIRST_NAMES)),
            "apellido": self.dirty(self.pick(*LAST_NAMES)),
            "fecha_nac": self.date_text(
                self.pick(date(1955, 3, 4), date(1955, 3, 4), date(1990, 12, 25))
            ),
            "pais": self.dirty(
                self.pick("AR", "Argentina", "arg", "ury", "Estados Unidos"),
                ("Brasil", None),
            ),
            "ciudad": self.dirty(self.pick("villa norte", "VILLA NORTE", "")),
            "segmento": self.dirty(
                self.pick("RETAIL", "Personal", "High Value", "SME", " ", "VIP")
            ),
            "fecha_alta": self.date_text(self.pick(date(2016, 1, 2), date(2020, 1, 1))),
            "estado": self.dirty(self.pick("A", "a", "I")),
        }

    def account(self, account_id) -> dict:
        return {
            "acc_num": self.dirty(account_id, share=0.02),
            "cust_id": self.dirty(
                self.pick(self.skewed(self.customer_ids), self.pick(*self.customer_ids))
            ),
            "producto": self.dirty("Savings_Account"),
            "moneda": self.currency(),
            "saldo": self.amount_text(
                self.pick(*USD_AMOUNTS, 10000.49, 10000.5, 90000, 1e17)
            ),
            "apertura": self.date_text(self.moment()),
            "estado_cta": self.dirty(
                self.pick("ACTIVA", "ACTIVA", "activa", "CERRADA")
            ),
        }

    def posting(self) -> dict:
        return {
            "txn_id": self.dirty(f"T{self.random.randrange(2500)}", share=0.02),
            "acc_num": self.dirty(self.skewed(self.account_ids[:40]), share=0.02),
            "txn_time": self.time_text(),
            "txn_type": self.dirty(self.pick("transfer", "Transfer", "deposit", "fee")),
            "amount": self.amount_text(
                400_000 if self.random.random() < 0.01 else None
            ),
            "currency": self.currency(),
            "channel": self.dirty(
                self.pick("mobile", "MOBILE", "atm", "pos", "online", "branch")
            ),
            "description": self.dirty(
                f"TO {self.pick(*self.account_ids)}",
                ("[SUSPICIOUS]", "[suspicious]", 'a, "b"\nc', None),
            ),
            "status": self.dirty("completed", ("FLAGGED", None)),
        }

    def crm_record(self) -> dict:
        customer_id = self.pick(*self.customer_ids[:45], "C123456", "C99999", "C99998")
        return {
            "crm_id": self.dirty(
                customer_id[1:], ("x1", "0" * 30 + "2", "9" * 30, None), 0.25
            ),
            "core_ref": self.dirty(customer_id, ("", "c00001", "C00002", None), 0.35),
            "full_name": self.dirty(
                f"{self.pick(*FIRST_NAMES[:-1])} {self.pick(*LAST_NAMES)}"
            ),
            "email": self.dirty(
                self.pick(
                    "none@bank.test",
                    "NONE@bank.test",
                    f"box{self.random.randrange(50)}@bank.test",
                )
            ),
            "phone": self.dirty(
                self.pick("+999 {}", "999-{}").format(self.random.randrange(200)),
                ("n/a", "", None),
                0.3,
            ),
            "segment": self.dirty(
                self.pick("Personal", "high value", "Corp", "Business", "")
            ),
            "assigned_exec": self.dirty("Exec One"),
            "last_contact": self.date_text(self.moment()),
            "nps_score": self.number_text(0, 7, 11),
            "churn_risk": self.dirty(self.pick("HIGH", "high", "low", "medium")),
            "products_count": self.number_text(1, 5),
        }

    def loan(self) -> dict:
        return {
            "loan_id": self.dirty(f"LN{self.random.randrange(120)}"),
            "customer_ref": self.dirty(self.skewed(self.customer_ids)),
            "country": self.dirty(self.pick("AR", "ar", "US")),
            "currency": self.currency(),
            "principal": self.amount_text(),
            "interest_rate": self.number_text(0, 0.12345, 0.3, 1, 1.5),
            "term_months": self.number_text(1, 12, 36, 0, 601),
            "start_date": self.date_text(self.pick(self.moment(), date(2023, 1, 31))),
            "end_date": self.date_text(self.moment()),
            "status": self.dirty(
                self.pick(
                    "active", "ACTIVE", "Activo", "paidoff", "defualted", "written_off"
                )
            ),
            "days_overdue": self.number_text(0, 1, 30, 31, 90, 91),
            "collateral": self.dirty("Vehicle"),
        }

    def ticket(self) -> dict:
        return {
            "ticket_id": self.dirty(f"TKT{self.random.randrange(300)}"),
            "customer_id": self.dirty(
                self.skewed(self.customer_ids), ("1", "0000002", "123456", None), 0.2
            ),
            "created_at": self.time_text(),
            "resolved_at": self.time_text(),
            "category": self.dirty(
                self.pick("Fraud Report", "fraud_report", "complaint", "Lost  PIN")
            ),
            "channel": self.dirty("Phone"),
            "agent_id": self.dirty(
                self.pick("AGT1", "AGT1", "agt1", f"AGT{self.random.randrange(20)}")
            ),
            "resolution": self.dirty(self.pick("Escalated", "resolved")),
            "satisfaction": self.number_text(1, 4, 5),
            "notes": self.dirty("card was stolen"),
            "country": self.dirty(self.pick("ar", "US")),
        }

    def event(self) -> dict:
        metadata = {
            "amount": self.pick(25.0, 4500.0, 0.0, None),
            "duration_sec": self.pick(5, 8, None),
            "success": self.pick(True, True, True, False, None),
        }
        return {
            "event_id": self.dirty(f"EVT{self.random.randrange(900)}"),
            "event_time": self.time_text(),
            "customer_id": self.dirty(self.skewed(self.customer_ids), (" ", "", None)),
            "event_type": self.dirty(
                self.pick(
                    "login",
                    "LOGIN",
                    "apply_loan",
                    "transfer",
                    "pay_bill",
                    "update_profile",
                )
            ),
            "device": self.dirty(self.pick("iOS", "android")),
            "app_version": self.dirty("3.1.4"),
            "session_id": self.dirty("SES1"),
            "metadata": metadata if self.random.random() < 0.9 else None,
        }

    def quote(self) -> dict:
        quote_date = DST_TRANSITION.date() + timedelta(
            days=self.pick(-20, -3, 0, 0, 1, 5, 30, 90, 320)
        )
        return {
            "quote_date": self.dirty(
                quote_date.isoformat(), ("2023-3-1", "2023-02-30", None), 0.1
            ),
            "provider": self.dirty(
                self.pick("Provider_A", "Provider_B", "Provider_B"),
                ("provider_a", None),
                0.1,
            ),
            "ars_usd": self.number_text(0.5, 0.8, 1, 2, 0),
            "uyu_usd": self.number_text(0.9, 1, 1.25),
            "quote_source": "feed",
        }

    def review(self) -> dict:
        return {
            "txn_id": self.dirty(f"T{self.random.randrange(300)}"),
            "reviewed_at": self.pick(DST_TRANSITION, self.moment(), None),
            "confirmed": self.pick(True, False, None),
        }

    def deliveries(self, ledger: list[dict]) -> list[dict]:
        """Generate interleaved CSV records of new postings and corrections; the last move known IDs to an unknown account."""
        standard_headers = list(layouts.LEDGER.headers)
        headers_by_file = {
            "a.csv": standard_headers,
            "b.csv": ["BATCH", *reversed(standard_headers)],
            "c.csv": standard_headers[1:],
            "d.csv": [*standard_headers, "TYPE"],
        }
        records = [
            {"file_name": file_name, "record_text": _format_csv_line(header)}
            for file_name, header in headers_by_file.items()
        ]
        for _ in range(250):
            file_name = self.pick(
                "a.csv", "a.csv", "a.csv", "b.csv", "b.csv", "c.csv", "d.csv"
            )
            values = dict(zip(standard_headers, self.posting().values()))
            line = _format_csv_line(
                values.get(header) for header in headers_by_file[file_name]
            )
            malformed_lines = (
                line[:20],
                line + ",surplus",
                line + '"',
                'x"y,' + line,
                "",
                None,
            )
            records.append(
                {
                    "file_name": file_name,
                    "record_text": (
                        self.pick(*malformed_lines)
                        if self.random.random() < 0.15
                        else line
                    ),
                }
            )
        for posting in ledger[:5]:
            records.append(
                {
                    "file_name": "a.csv",
                    "record_text": _format_csv_line(
                        (posting | {"acc_num": "UNKNOWN"}).values()
                    ),
                }
            )
        return records

    def upload(self) -> dict:
        events = [
            dict(zip(layouts.APP_EVENTS.headers, self.event().values()))
            for _ in range(self.random.randrange(12))
        ]
        payload = json.dumps(events, indent=self.pick(None, 2))
        return {
            "payload": (
                self.pick(payload[:-9], "upload failed", None)
                if self.random.random() < 0.15
                else payload
            )
        }

    def resent(self, rows: list[dict]) -> list[dict]:
        """Return the rows followed by exact duplicates of a 10% sample."""
        return rows + self.random.choices(rows, k=len(rows) // 10)

    def extracts(self) -> dict[str, list[dict]]:
        def generate_rows(row_factory, count):
            return self.resent([row_factory() for _ in range(count)])

        main_customer = self.customer("C00001") | {"cust_id": "C00001", "pais": "AR"}
        main_account = self.account("ACC000001") | {
            "acc_num": "ACC000001",
            "cust_id": "C00001",
            "moneda": "USD",
        }
        account_updates = [
            self.account(self.pick(self.account_ids[0], self.pick(*self.account_ids)))
            for _ in range(60)
        ]
        same_name_customers = [
            main_customer
            | {"cust_id": f"C7000{n}", "nombre": "Jo", "apellido": "O'Nel"}
            for n in range(3)
        ]
        ledger = generate_rows(self.posting, 1500)
        return {
            "core_customers": self.resent(
                [
                    main_customer,
                    *same_name_customers,
                    *map(self.customer, self.customer_ids + self.customer_ids[:9]),
                ]
            ),
            "core_accounts": [
                *self.resent([*map(self.account, self.account_ids), *account_updates]),
                main_account,
                main_account,
            ],
            "ledger_entries": ledger,
            "crm_records": [
                *generate_rows(self.crm_record, 110),
                {"crm_id": "x2", "full_name": " JO ONEL"},
            ],
            "loan_records": generate_rows(self.loan, 200),
            "call_tickets": generate_rows(self.ticket, 250),
            "app_events": generate_rows(self.event, 700),
            "fx_quotes": generate_rows(self.quote, 60),
            "fraud_reviews": generate_rows(self.review, 200),
            "ledger_deliveries": self.deliveries(ledger),
            "app_uploads": generate_rows(self.upload, 50),
        }


def _format_csv_line(values) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")
