"""Settings that affect the results of a load."""

from dataclasses import dataclass


@dataclass(frozen=True)
class FraudRules:
    """Thresholds for the four fraud rules. Amounts are in USD."""

    night_hours: tuple[int, int] = (2, 4)
    night_usd: int = 5000
    round_usd: int = 5000
    burst_rows: int = 5
    burst_seconds: int = 600


@dataclass(frozen=True)
class Policy:
    """Options that control how a load validates and transforms its input.

    ``strict`` fails the load on an orphan row instead of quarantining the row.

    ``legacy`` reproduces the quirks of figures published before the migration, so that old and new
    numbers can be reconciled: ticket timestamps are parsed as dates, code lookups are case-sensitive,
    two-digit birth years can resolve to the future, accounts with a whitespace-padded currency are not
    converted, and the velocity label is repeated for every burst window that covers a transaction.
    """

    fraud: FraudRules = FraudRules()
    strict: bool = False
    legacy: bool = False


DEFAULT_POLICY = Policy()
LEGACY_POLICY = Policy(strict=True, legacy=True)
