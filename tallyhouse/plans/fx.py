"""Build a daily exchange rate series from two providers and convert amounts to USD."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_sub,
    expr,
    lead,
    lit,
    max_by,
    rlike,
    struct,
    when,
)

from tallyhouse.functions.numbers import parse_decimal, round_to_cents
from tallyhouse.functions.text import trim_whitespace
from tallyhouse.operators.frames import compute_once, estimate_input_bytes
from tallyhouse.sources.scratch import stage

# The providers in order of preference, and the quote column of each local currency.
PRIMARY_PROVIDER = "Provider_A"
FALLBACK_PROVIDER = "Provider_B"
QUOTE_COLUMNS = {"ARS": "ars_usd", "UYU": "uyu_usd"}

# Broadcast threshold for a staged series. It fits centuries of rates, but one outlier date can far exceed it.
MAX_BROADCAST_SERIES_BYTES = 1 << 20


def parse_quotes(raw: DataFrame, revision: int = 0) -> DataFrame:
    """Parse every quote into a date and a rate column per currency, setting ``reject_reason`` if it is invalid.

    Quotes with a higher ``revision`` arrived later, regardless of row number.
    """
    is_iso = rlike("quote_date", lit(r"^(?!0000)\d{4}-\d\d-\d\d\z"))
    parsed = {
        currency: parse_decimal(column) for currency, column in QUOTE_COLUMNS.items()
    }
    parsed["date"] = when(is_iso, col("quote_date").try_cast("date"))
    checks = [
        "date IS NOT NULL",
        f"provider IN ('{PRIMARY_PROVIDER}', '{FALLBACK_PROVIDER}')",
        *(f"{currency} > 0" for currency in QUOTE_COLUMNS),
    ]
    reject_reason = expr(f"if({' AND '.join(checks)}, NULL, 'invalid_quote')")
    quotes = compute_once(raw, parsed).withColumns(
        {"quote_date": trim_whitespace("quote_date"), "reject_reason": reject_reason}
    )
    return quotes.selectExpr(
        f"{revision} AS revision",
        "row_no",
        "quote_date",
        "date",
        "provider",
        *QUOTE_COLUMNS,
        "reject_reason",
    )


def reconcile_providers(quotes: DataFrame) -> DataFrame:
    """Select one complete quote per date: the primary provider's latest valid quote, otherwise the fallback's."""
    origin = expr(
        f"if(provider = '{PRIMARY_PROVIDER}', 'primary', 'fallback') AS origin"
    )
    priority = struct(expr(f"provider = '{PRIMARY_PROVIDER}'"), "revision", "row_no")
    preferred_quote = max_by(
        struct("provider", "row_no", *QUOTE_COLUMNS, origin), priority
    ).alias("quote")
    return (
        quotes.filter("reject_reason IS NULL")
        .groupBy("date")
        .agg(preferred_quote)
        .select("date", "quote.*")
    )


def unpivot_rates(daily_quotes: DataFrame) -> DataFrame:
    """Unpivot quotes to one row per date and currency. ``rate_to_usd`` is in local currency units per USD."""
    return daily_quotes.unpivot(
        ["date", "origin"], list(QUOTE_COLUMNS), "currency", "rate_to_usd"
    )


def forward_fill(rates: DataFrame) -> DataFrame:
    """Forward-fill each rate until the next quote date, so that every day in the series has a rate."""
    next_quote_date = lead("date").over(Window.partitionBy("currency").orderBy("date"))
    days = rates.withColumn(
        "until", coalesce(date_sub(next_quote_date, 1), "date")
    ).selectExpr("*", "explode(sequence(0, datediff(until, date))) AS age")
    return days.selectExpr(
        "date_add(date, age) AS date",
        "currency",
        "rate_to_usd",
        "if(age = 0, origin, 'carried') AS origin",
        "age AS age_days",
    )


def build_daily_rates(quotes: DataFrame) -> DataFrame:
    """Build and stage a gap-free daily series per local currency, from the first to the last valid quote."""
    return stage(
        forward_fill(unpivot_rates(reconcile_providers(quotes))).drop("age_days")
    )


def build_rate_calendar(quotes: DataFrame) -> DataFrame:
    """Return one row per day with all its rates, their quote date and their age in days."""
    filled = forward_fill(unpivot_rates(reconcile_providers(quotes)))
    rate_columns = (
        expr(f"max(if(currency = '{code}', rate_to_usd, NULL)) AS {name}")
        for code, name in QUOTE_COLUMNS.items()
    )
    return filled.groupBy(
        "date", expr("date_sub(date, age_days) AS quoted_on"), "age_days"
    ).agg(*rate_columns)


def with_rate(
    rows: DataFrame, rates: DataFrame, date: str, currency: str = "currency"
) -> DataFrame:
    """Add ``rate``: 1 for USD, otherwise the daily rate, with ``date`` clamped to the range of the series.

    It is null for a null date or a currency without rates. ``rates`` must be materialized. It has one row per
    currency and day regardless of data volume, so it is usually broadcast and ``rows`` is not shuffled.
    """
    can_broadcast = estimate_input_bytes(rates) <= MAX_BROADCAST_SERIES_BYTES
    series = rates.selectExpr(
        "currency AS _currency", "date AS _date", "rate_to_usd AS _rate"
    )
    date_bounds = rates.groupBy(expr("currency AS _quoted")).agg(
        expr("min(date) AS _first"), expr("max(date) AS _last")
    )
    return (
        rows.join(broadcast(date_bounds), expr(f"{currency} = _quoted"), "left")
        .join(
            broadcast(series) if can_broadcast else series,
            expr(
                f"_quoted = _currency AND greatest(_first, least({date}, _last)) = _date"
            ),
            "left",
        )
        .selectExpr(
            *rows.columns,
            f"if({date} IS NULL, NULL, if({currency} = 'USD', 1D, _rate)) AS rate",
        )
    )


def with_usd(
    rows: DataFrame,
    rates: DataFrame,
    amount: str,
    date: str,
    currency: str = "currency",
) -> DataFrame:
    """Add the ``rate`` for ``date`` and the converted ``<amount>_usd``, rounded to cents. Zero converts to null."""
    usd_amount = expr(f"if({amount} = 0, NULL, {amount} / rate)")
    converted = with_rate(rows, rates, date, currency).withColumn(
        "_dollars", usd_amount
    )
    return converted.withColumn(f"{amount}_usd", round_to_cents("_dollars")).drop(
        "_dollars"
    )
