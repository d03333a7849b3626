"""Numeric parsing of trimmed text, and rounding that does not depend on how rows are partitioned."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    contains,
    expr,
    lit,
    nanvl,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    rlike,
    signum,
    startswith,
    substring_index,
    try_divide,
    when,
)

from tallyhouse.functions.text import WHITE_SPACE

USD = "decimal(18,2)"
USD_TOTAL = "decimal(28,2)"

_PADDING = f"[{WHITE_SPACE}]*+"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_USD_LIMIT = 1e16


def parse_decimal(text: Column | str) -> Column:
    """Parse decimal notation as a finite double, or null. A plain cast would also accept '7d' and 'NaN'."""
    number = regexp_extract(text, rf"^{_PADDING}({_DECIMAL}){_PADDING}\z", 1).try_cast(
        "double"
    )
    # Infinity times zero is NaN, so an overflowing exponent becomes null without a second parse.
    return nanvl(number + number * 0, lit(None))


def parse_integer(text: Column, signed: bool = True) -> Column:
    """Parse digits as a 32-bit integer, allowing a leading sign if ``signed``. Invalid values become null."""
    return when(
        text.rlike(r"^[+-]?\d+\z" if signed else r"^\d+\z"), text.try_cast("int")
    )


def parse_amount(text: Column | str) -> Column:
    """Parse a signed amount from a monetary string such as '$1,234.50', 'ARS 100' or '12.5 DR'.

    A leading minus or a DR marker makes it negative. Commas are always thousands separators. Nearly all
    amounts are plain numbers with at most a minus and a DR/CR suffix, and take a fast path with no replacements.
    """
    is_debit = startswith(text, lit("-")) | contains(text, lit("DR"))
    is_plain = rlike(text, lit(r"^-?\d{1,20}+(?:\.\d*+)?(?: [DC]R)?\z"))
    plain_amount = F.abs(substring_index(text, " ", 1).try_cast("double"))
    without_markers = replace(regexp_replace(text, "^-|DR", ""), lit("CR"))
    cleaned_amount = parse_decimal(
        regexp_replace(without_markers, f"^{_PADDING}[A-Z]{{3}}|[$,]", "")
    )
    return when(is_plain, plain_amount).otherwise(cleaned_amount) * when(
        is_debit, -1
    ).otherwise(1)


def round_to_cents(col_name: str) -> Column:
    """Round the exact binary value of a double column to cents, half to even. Out-of-range values become null.

    Spark's own rounding starts from the shortest decimal form, which treats 2.675 as a tie although
    the double is slightly smaller. Here an apparent tie is broken using the exact rounding error of the
    multiplication by 100, found by splitting the fraction into two parts that multiply without precision loss.
    """
    integer_part = f"CAST({col_name} AS BIGINT)"
    fraction = f"({col_name} - {integer_part})"
    cents = f"({fraction} * 100)"
    fraction_high = f"CAST(CAST({fraction} AS FLOAT) AS DOUBLE)"
    error = f"({fraction_high} * 100 - {cents}) + ({fraction} - {fraction_high}) * 100"
    tie_breaker = f"if(abs({cents} - rint({cents})) = 0.5D, signum({error}) / 4, 0D)"
    total_cents = (
        f"{integer_part} * 100 + CAST(rint({cents} + {tie_breaker}) AS BIGINT)"
    )
    cents_in_range = expr(
        f"if(abs({col_name}) < {_USD_LIMIT}, CAST({total_cents} AS DECIMAL(18,0)), NULL)"
    )
    return (cents_in_range * Decimal("0.01")).cast(USD)


def round_to_dollars(total: Column | str) -> Column:
    """Round an exact decimal total to whole dollars, half away from zero."""
    return F.round(total).try_cast("bigint")


def usd_sum(amount: Column | str) -> Column:
    """Sum USD amounts exactly, returning 0 if there are no values."""
    return coalesce(F.sum(amount), lit(0)).cast(USD_TOTAL)


def count_sum(count: Column | str) -> Column:
    """Sum partial counts, returning 0 if there are no values."""
    return coalesce(F.sum(count), lit(0))


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Return the exact quotient of two integers or decimals, rounded once, half away from zero.

    Dividing first would round twice. The result is a double, or null for a zero or null denominator.
    """
    scale = 10**places
    divisor = nullif(F.abs(denominator), lit(0))
    dividend = F.abs(numerator) * Decimal(2 * scale) + divisor
    doubled_divisor = divisor * Decimal(2)
    scaled_quotient = ((dividend - dividend % doubled_divisor) / doubled_divisor).cast(
        "double"
    )
    return signum(numerator) * signum(denominator) * scaled_quotient / scale + 0.0


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is zero or null."""
    return try_divide((part * 100).cast("double"), total.cast("double"))
