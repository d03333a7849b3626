"""Normalise source system values to standard codes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    regexp_replace,
    replace,
    rlike,
    upper,
    when,
)

from tallyhouse.functions.text import null_to_empty, trim_whitespace

Vocabulary = Mapping[str, tuple[str, ...]]

# Map each standard code to its lower-case aliases.
COUNTRIES: Vocabulary = {
    "AR": ("ar", "arg", "argentina"),
    "UY": ("uy", "ury", "uruguay"),
    "US": ("us", "usa", "united states", "estados unidos"),
}
SEGMENTS: Vocabulary = {
    "retail": ("personal",),
    "premium": ("high value",),
    "corporate": ("corp",),
    "sme": ("business",),
}
LOAN_STATUSES: Vocabulary = {
    "active": ("activo",),
    "paid_off": ("paidoff",),
    "defaulted": ("defualted",),
}


def lookup_code(value: Column, vocabulary: Vocabulary) -> Column:
    """Return the code with an alias that exactly matches ``value``, or null if there is none."""
    return coalesce(
        *(when(value.isin(*aliases), code) for code, aliases in vocabulary.items())
    )


def country_code(col_name: str) -> Column:
    """Normalise a raw country column to AR, UY or US. Unrecognised values become null."""
    return lookup_code(lower(trim_whitespace(col_name)), COUNTRIES)


def segment_code(col_name: str, legacy: bool = False) -> Column:
    """Normalise a raw segment column: map aliases to codes and empty values to 'unknown', and lower-case the rest.

    In legacy mode, an alias matches only when it is all upper or all lower case.
    """
    text = trim_whitespace(col_name)
    lowered = lower(text)
    lookup_key = (
        when(text == upper(text), lowered).otherwise(text) if legacy else lowered
    )
    return when(null_to_empty(col_name) == "", "unknown").otherwise(
        coalesce(lookup_code(lookup_key, SEGMENTS), lowered)
    )


def loan_status_code(col_name: str, legacy: bool = False) -> Column:
    """Lower-case a raw loan status column and map known typos and translations to standard codes.

    In legacy mode, the lookup is case-sensitive, so 'Activo' becomes 'activo' rather than 'active'.
    """
    text = trim_whitespace(col_name)
    lowered = lower(text)
    return coalesce(lookup_code(text if legacy else lowered, LOAN_STATUSES), lowered)


def category_code(col_name: str) -> Column:
    """Normalise a raw ticket category column to snake case."""
    return replace(lower(trim_whitespace(col_name)), lit(" "), lit("_"))


def customer_id_from_number(text: Column | str) -> Column:
    """Return 'C' plus the number zero-padded to at least five digits, or null if the text is not all digits.

    Only string operations are used, so long numbers cannot overflow.
    """
    padded = regexp_replace(concat(lit("00000"), text), r"^0*(?=\d{5})", "C")
    return when(rlike(text, lit(r"^\d+\z")), padded)
