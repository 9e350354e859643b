import math
import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.functions import dates, numbers, text
from starmart.functions.draws import Draws
from starmart.session import session_settings
from tests.support import make_df, collect_tuples


def apply_column_function(spark, function, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_tuples(df.select(function("value")))]


def assert_maps(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, data_type)))
        == cases
    )


def test_whitespace_handling_matches_python(spark):
    values = [f"{c}a{c}b{c}" for c in map(chr, [*range(0x3100), 0xFEFF])]
    assert apply_column_function(spark, text.strip_text, values) == [
        value.strip() for value in values
    ]
    chars = [value[0] for value in values]
    assert apply_column_function(spark, text.is_blank, chars) == [
        c.isspace() for c in chars
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(st.text(" \t\n\xa0\x1c\u2003aZ~!\xc9\u03a3\u0130\U0001f332"), min_size=20)
)
def test_text_normalisation_matches_python(spark, values):
    actual = apply_column_function(
        spark, lambda column: text.normalise_text(column, "_"), values
    )
    assert actual == ["_".join(value.lower().split()) for value in values]


def test_default_replaces_null_but_not_blank_text(spark):
    assert_maps(
        spark, lambda c: text.strip_text(c, "?"), {None: "?", "  ": "", " a ": "a"}
    )


def test_full_match_rejects_trailing_newline_and_non_ascii_digits(spark):
    cases = {"C12": True, "C12\n": False, "xC12": False, "C1\u0662": False, None: None}
    assert_maps(spark, lambda c: text.matches_fully(c, r"C\d\d"), cases)


def test_ids_are_padded_but_never_truncated(spark):
    assert_maps(
        spark,
        lambda c: text.format_id("%", c, 3),
        {7: "%007", 12345: "%12345"},
        "bigint",
    )


def test_parse_number(spark):
    valid = {
        "4": 4,
        "4.": 4,
        ".5": 0.5,
        "04.70": 4.7,
        "+1.2e3": 1200,
        "\xa0-5E-1\n": -0.5,
    }
    invalid = [
        "",
        ".",
        "e3",
        "1e",
        "NaN",
        "inf",
        "-1e999",
        "4d",
        "75f",
        "0x1p3",
        "1,5",
        "1 2",
    ]
    cases = {**valid, "1e-999": 0, **dict.fromkeys([*invalid, "\u0664", "1_0", None])}
    assert_maps(spark, numbers.parse_number, cases)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Pacific/Apia"])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_utc_timestamp(spark, zone, ansi):
    valid = {
        "2025-03-01": datetime(2025, 3, 1),
        "\u3000\t 2025-03-09 02:30\n": datetime(2025, 3, 9, 2, 30),
        "2011-12-30T12:00Z": datetime(2011, 12, 30, 12),
        "2025-03-01T23:30:00-02:00": datetime(2025, 3, 2, 1, 30),
        "2025-03-01T23:50-00:30": datetime(2025, 3, 2, 0, 20),
        "2024-02-29T00:00:00.000001+18:00": datetime(2024, 2, 28, 6, 0, 0, 1),
        "1678-01-01T00:00+18:00": datetime(1677, 12, 31, 6),
        "2261-12-31 23:59:59.5": datetime(2261, 12, 31, 23, 59, 59, 500000),
    }
    bad_dates = [
        "2025",
        "2025-3-1",
        "2025-02-29",
        "2025-00-10",
        "1677-12-31",
        "2262-01-01",
        "10:00:00",
    ]
    suffixes = [
        "Z",
        "+01:00",
        "T",
        "T10",
        "t10:00",
        "  10:00",
        "T24:00",
        "T10:60",
        "T10:00:60",
    ]
    suffixes += [
        "T10:00.5",
        "T10:00:00.1234567",
        "T10:00+18:01",
        "T10:00+0100",
        "T10:00 Z",
    ]
    invalid = [
        *bad_dates,
        *(f"2025-03-01{suffix}" for suffix in suffixes),
        "today",
        "epoch",
        "",
        None,
    ]
    conf = {"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi}
    with session_settings(spark, conf):
        assert_maps(
            spark, dates.parse_utc_timestamp, {**valid, **dict.fromkeys(invalid)}
        )


def test_parses_only_years_1678_to_2261(spark):
    parsed = apply_column_function(
        spark, dates.parse_utc_timestamp, [f"{y:04d}-06-01" for y in range(10000)]
    )
    assert [timestamp.year for timestamp in parsed if timestamp] == list(
        range(1678, 2262)
    )


def test_calendar_attributes(spark):
    days = [date(2020, 12, 20) + timedelta(n) for n in range(1900)]
    attributes = ("year", "month", "day", "week", "weekday_name")
    df = make_df(spark, "d date", [(day,) for day in days])
    month_start = dates.month_from_index(dates.month_index("d"))
    actual_df = df.select(
        dates.date_key("d"), month_start, *dates.calendar_attributes("d", *attributes)
    )
    assert collect_tuples(actual_df) == [
        (
            int(f"{d:%Y%m%d}"),
            d.replace(day=1),
            d.year,
            d.month,
            d.day,
            int(f"{d:%V}"),
            f"{d:%A}",
        )
        for d in days
    ]


def test_month_start_is_null_for_invalid_month(spark):
    cases = {12: date(2025, 12, 1), 13: None, 0: None, None: None}
    assert_maps(
        spark, lambda month: dates.month_start(F.lit(2025), month), cases, "int"
    )


def test_round_scaled_uses_floating_point_semantics(spark):
    assert_maps(
        spark, numbers.round_scaled, {41 / 40: 1.02, 25 / 8: 3.13, None: None}, "double"
    )


def money_total(spark, amounts):
    unit, units = numbers.split_money_units("amount")
    df = make_df(spark, "amount double", [(amount,) for amount in amounts]).repartition(
        5
    )
    subtotals_df = df.groupBy(unit).agg(F.sum(units).alias("units"))
    return subtotals_df.agg(numbers.total_money()).first()[0]


def test_money_is_rounded_only_once(spark):
    assert money_total(spark, [0.0049999999999999]) == 0
    assert money_total(spark, [0.0049999999999999, 1e-16, None]) == 0.01


def test_sum_of_large_amounts_is_order_independent(spark):
    amounts = [1e33, *[3e16] * 40]
    assert (
        money_total(spark, amounts)
        == money_total(spark, amounts[::-1])
        == math.fsum(amounts)
    )


def test_money_total_matches_exact_decimal_sum(spark):
    rng = random.Random(1)
    amounts = [rng.randint(1, 10**12) / 100 for _ in range(999)] + [0.005]
    exact_sum = sum(Decimal(str(amount)) for amount in amounts)
    assert money_total(spark, amounts) == float(
        exact_sum.quantize(Decimal("0.01"), ROUND_HALF_UP)
    )


def test_money_total_handles_extreme_amount_without_overflow(spark):
    assert money_total(spark, [1e300, 9999999999999998.0, 1.0]) == 1e300


@pytest.mark.parametrize("shape", [0.5, 3.2])
def test_gamma_samples_match_theoretical_cdf(spark, shape):
    size = 200_000
    samples = (
        spark.range(size)
        .select(Draws(1, "id").gamma(shape, 2.0))
        .toArrow()[0]
        .to_numpy()
    )
    grid = np.linspace(0, 20, 41)[1:] / 2
    series = (grid ** (shape + k) / math.gamma(shape + k + 1) for k in range(80))
    theoretical_cdf = np.exp(-grid) * sum(series)
    empirical_cdf = np.searchsorted(np.sort(samples), grid * 2) / size
    assert np.abs(empirical_cdf - theoretical_cdf).max() < 2 / math.sqrt(size)


def test_forked_streams_are_uncorrelated(spark):
    streams = [
        Draws(1, "id"),
        Draws(2, "id"),
        Draws(1, "id").fork("a"),
        Draws(1, "id").fork("b"),
    ]
    samples_df = spark.range(50_000).select(
        *(s.uniform().alias(f"u{n}") for n, s in enumerate(streams))
    )
    assert (
        np.abs(np.corrcoef(np.array(collect_tuples(samples_df)).T) - np.eye(4)).max()
        < 0.02
    )
