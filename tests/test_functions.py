"""Tests for column expressions against hand-computed cases and Python arithmetic."""

import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tallyhouse.functions import codes, numbers, temporal, text


@pytest.fixture
def check(spark):
    """Assert that an expression over the column ``value`` maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases, value_type="string"):
        df = spark.createDataFrame([(value,) for value in cases], f"value {value_type}")
        assert dict(df.select("value", expression).collect()) == cases

    return assert_cases


def map_to_null(*values) -> dict:
    return dict.fromkeys(values)


def test_trim_handles_unicode_whitespace(check):
    padding = "".join(map(chr, text.WHITE_SPACE_CODE_POINTS))
    zero_width = "\N{ZERO WIDTH SPACE}a"
    cases = {
        None: "",
        "": "",
        padding: "",
        f"{padding}a b{padding}": "a b",
        "é\t": "é",
        "~~": "~~",
        zero_width: zero_width,
    }
    check(text.trim_whitespace("value"), cases)


def test_title_case_starts_a_word_after_any_non_letter(check):
    names = ("o'nel-tarí", "ÁNA  MARÍA", "de la ñu", "3rd", "")
    check(text.title_case("value"), {name: name.title() for name in names})


def test_parse_date_uses_first_matching_format(check):
    march, april = date(2021, 3, 4), date(2021, 4, 3)
    cases = dict.fromkeys(
        ("2021-3-4", "03-04-21", "20210304", "2021-03-04T10:11:12", "2021-3-4T1:2:3"),
        march,
    )
    cases |= {
        "03/04/2021": april,
        "03-04-2021": april,
        "12/25/2021": date(2021, 12, 25),
        "0001-01-01": date(1, 1, 1),
    }
    cases |= {
        "03-04-69": date(1969, 3, 4),
        "03-04-68": date(2068, 3, 4),
        "02-29-00": date(2000, 2, 29),
    }
    cases |= map_to_null(
        "",
        "31/02/2021",
        "2021-03-04 10:11:12",
        "2021-03-04T24:00:00",
        "2021-03-04T10:11",
        "0000-01-01",
    )
    cases |= map_to_null(
        "202134", "2021-03", "2021-03-04\n", "٢٠٢١-03-04", "1900-02-29"
    )
    check(temporal.parse_date("value"), cases)


def test_two_digit_birth_years_use_earlier_century_pivot(check):
    cases = {
        "03-04-55": date(1955, 3, 4),
        "03-04-30": date(1930, 3, 4),
        "03-04-29": date(2029, 3, 4),
    }
    check(temporal.parse_date("value", temporal.BIRTH_FIRST_YEAR), cases)


def test_parse_timestamp_returns_wall_clock_time(check):
    timestamp_strings = (
        "14/03/2021 02:05",
        "14/3/2021 2:5:0",
        "2021-03-14T02:05",
        "2021-3-14 2:05:00",
        "20210314020500",
    )
    cases = dict.fromkeys(timestamp_strings, datetime(2021, 3, 14, 2, 5))
    cases |= map_to_null(
        "2021-03-14",
        "2021-03-14T02:05:00Z",
        "2021-03-14T02:05:00.5",
        "2021-03-14t02:05",
        "2021-03-14  02:05",
    )
    cases |= map_to_null(
        "12/25/2021 10:00",
        "20210314240000",
        "20210314235960",
        "00000101000000",
        "2021-02-30 10:00",
        "",
    )
    check(temporal.parse_timestamp("value"), cases)


def test_epoch_seconds_ignore_daylight_saving(check):
    timestamps = (
        datetime(2021, 3, 14, 2, 30),
        datetime(2021, 11, 7, 1, 30),
        datetime(1, 1, 1),
        datetime(9999, 12, 31),
    )
    epoch_seconds = {
        ts: int((ts - datetime(1970, 1, 1)).total_seconds()) for ts in timestamps
    }
    check(temporal.to_seconds("value"), epoch_seconds, "timestamp_ntz")
    check(
        temporal.from_seconds("value"),
        {seconds: ts for ts, seconds in epoch_seconds.items()},
        "bigint",
    )


def test_parse_amount(check):
    cases = dict.fromkeys(
        ("$1,234.50", "ARS 1,234.50", "1234.5 CR", "CR USD 1234.5", "+1234.5"), 1234.5
    )
    cases |= dict.fromkeys(
        ("-12.5", "12.5 DR", "-12.5 DR", "$-12.5", "-12.5 CR", "DR12.5", "- 12.5"),
        -12.5,
    )
    cases |= {
        "0": 0,
        "1e3": 1000,
        "--5": 5,
        ".5": 0.5,
        "5.": 5,
        "1.234,56": 1.23456,
        "$-5 DR": 5,
    }
    cases |= map_to_null(
        "",
        "-",
        ".",
        "NaN",
        "7d",
        "1e999",
        "9" * 400,
        "ars 100",
        "US$100",
        "100 USD",
        "IDR 100",
        "(100)",
        "1 000",
    )
    check(numbers.parse_amount("value"), cases)


def test_parse_integer(check):
    value = col("value")
    check(
        numbers.parse_integer(value, signed=False),
        {"0": 0, "11": 11, "07": 7} | map_to_null("-1", "+1", "7.0", ""),
    )
    check(
        numbers.parse_integer(value),
        {"-2147483648": -(2**31), "+3": 3, "0" * 30 + "4": 4}
        | map_to_null("2147483648", "1e2"),
    )


def test_round_to_cents_uses_exact_binary_value(check):
    rng = random.Random(0)
    values = [thousandths / 1000 for thousandths in range(-4005, 20000, 10)]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-3, 15) for _ in range(2000)]
    values += [math.nextafter(0.125, direction) for direction in (0, 1)] + [
        18.125,
        1e15 + 0.125,
        1e16 - 2,
    ]
    cases = {value: Decimal(f"{value:.2f}") for value in values} | map_to_null(
        1e16, -1e300, math.inf, None
    )
    check(numbers.round_to_cents("value"), cases, "double")


def test_rounded_ratio_rounds_once_half_away_from_zero(spark):
    rng = random.Random(0)
    pairs = [(1, 8), (-1, 8), (1, -8), (201, 200), (49_999_999_999, 10**13), (0, 3)]
    pairs += [(rng.randint(-999, 999), rng.randint(1, 400)) for _ in range(1000)]
    ratio = numbers.rounded_ratio(col("n"), col("d"), 2)
    results = (
        spark.createDataFrame([*pairs, (1, 0)], "n bigint, d bigint")
        .select("n", "d", ratio)
        .collect()
    )
    for n, d, rounded in results:
        expected = (
            math.copysign(math.floor(abs(Fraction(100 * n, d)) + Fraction(1, 2)), n * d)
            / 100
            if d
            else None
        )
        assert rounded == expected


def test_code_normalisation(check):
    check(
        codes.country_code("value"),
        {" ury": "UY", "Estados Unidos": "US", "ARG": "AR"}
        | map_to_null("Brasil", "", None),
    )
    check(
        codes.segment_code("value"),
        {
            "High Value": "premium",
            "VIP": "vip",
            "": "unknown",
            None: "unknown",
            " ": "",
        },
    )
    check(
        codes.loan_status_code("value"),
        {"Activo": "active", "ACTIVE": "active", "defualted": "defaulted", None: ""},
    )
    check(
        codes.category_code("value"),
        {" Card Blocked ": "card_blocked", "Lost  PIN": "lost__pin"},
    )


def test_legacy_codes_are_case_sensitive(check):
    check(
        codes.segment_code("value", legacy=True),
        {"High Value": "high value", "HIGH VALUE": "premium", "corp": "corporate"},
    )
    check(
        codes.loan_status_code("value", legacy=True),
        {"Activo": "activo", "activo": "active", "ACTIVE": "active"},
    )


def test_customer_ids_from_numbers(check):
    cases = {
        "42": "C00042",
        "0000042": "C00042",
        "0": "C00000",
        "123456": "C123456",
        "9" * 30: "C" + "9" * 30,
    }
    check(
        codes.customer_id_from_number("value"),
        cases | map_to_null("c42", "", "4 2", "-4"),
    )
