"""Test column expressions against known examples and pure-Python reference implementations."""

import csv
import math
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caskline.functions.aggregates import (
    first_non_null,
    last_non_null,
    sum_money,
    sum_or_zero,
)
from caskline.functions.dates import (
    DateRange,
    days_before,
    get_last_full_week_end,
    get_week_end,
    week_ending,
)
from caskline.functions.numeric import (
    cases_to_cover,
    clip_lower,
    full_cases,
    divide_with_sentinels,
    round_half_even,
)
from caskline.functions.parsing import (
    is_blank,
    may_be_in_years,
    parse_code,
    parse_date,
    parse_integer,
    parse_money,
)
from caskline.functions.text import is_one_of, contains_text, split_tab_separated

hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate_column(spark, column, values, data_type=pa.string()):
    """Evaluate ``column`` over ``values``, supplied as input column ``x``, and return the results as a list."""
    rows = (
        spark.createDataFrame(pa.table({"x": pa.array(values, data_type)}))
        .select(column)
        .collect()
    )
    return [row[0] for row in rows]


def assert_examples(spark, column, examples, data_type=pa.string()):
    assert (
        dict(zip(examples, evaluate_column(spark, column, list(examples), data_type)))
        == examples
    )


def make_batch_strategy(strategy):
    return st.lists(strategy, min_size=50, max_size=100)


def test_parse_code(spark):
    valid = dict.fromkeys(["101", " 101 ", "00101", "101.0", "101.000"], 101) | {
        "0": 0,
        "9" * 18: 10**18 - 1,
    }
    invalid = dict.fromkeys(
        [
            None,
            "",
            "DA",
            "12-B",
            "-5",
            "+5",
            "101.",
            "101.5",
            "1" * 19,
            "101\n",
            "\t1",
            "١",
        ]
    )
    assert_examples(spark, parse_code("x"), valid | invalid)


def test_parse_integer(spark):
    assert_examples(
        spark,
        parse_integer("x"),
        {"-12.0": -12, " +3 ": 3, "1.5": None, "9" * 19: None, "": None},
    )


def test_is_blank_matches_null_and_empty_but_not_whitespace(spark):
    assert_examples(
        spark, is_blank("x"), {None: True, "": True, " ": False, "a": False}
    )


def test_parse_money(spark):
    valid = {
        "$1,234.50": "1234.5",
        "-$3.00": "-3",
        "$-3": "-3",
        " $ 5. ": "5",
        ".5": "0.5",
        "0.0000005": "0.000001",
        "-0.0000005": "-0.000001",
        "999999999999.999999": "999999999999.999999",
        "0" * 50 + "7." + "1" * 50: "7.111111",
    }
    invalid = [
        None,
        "",
        "($5.00)",
        "n/c",
        "1e3",
        "1000000000000",
        "- 5",
        "1.2.3",
        ".",
        "5\n",
        "NaN",
        "5d",
    ]
    examples = {
        text: Decimal(amount) for text, amount in valid.items()
    } | dict.fromkeys(invalid)
    assert_examples(spark, parse_money("x"), examples)


@hypothesis_settings
@given(make_batch_strategy(st.text("0159$,.+- e", max_size=9)))
def test_parse_money_matches_reference_parser(spark, texts):
    def parse_reference(text):
        number = text.replace("$", "").replace(",", "").strip(" ")
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", number):
            return Decimal(number).quantize(Decimal("0.000001"), ROUND_HALF_UP)
        return None

    assert evaluate_column(spark, parse_money("x"), texts) == [
        parse_reference(text) for text in texts
    ]


def test_parse_date(spark):
    valid = dict.fromkeys(
        ["3/4/25", "03/04/25", " 3/4/2025 ", "2025-03-04", " 2025-03-04 "],
        date(2025, 3, 4),
    ) | {
        "1/1/00": date(2000, 1, 1),
        "12/31/68": date(2068, 12, 31),
        "1/1/69": date(1969, 1, 1),
        "2/29/24": date(2024, 2, 29),
    }
    invalid = [
        None,
        "",
        "00/00/00",
        "02/30/24",
        "13/1/25",
        "2025-3-4",
        "3/4/025",
        "3/4/25 9:00",
        "0000-01-01",
    ]
    assert_examples(spark, parse_date("x"), valid | dict.fromkeys(invalid))


@hypothesis_settings
@given(make_batch_strategy(st.dates(date(1969, 1, 1), date(2068, 12, 31))))
def test_parse_date_round_trips_all_formats(spark, days):
    date_strings = [
        text
        for d in days
        for text in (
            f"{d:%m/%d/%y}",
            f"{d.month}/{d.day}/{d:%y}",
            f"{d:%m/%d/%Y}",
            f"{d}",
        )
    ]
    assert evaluate_column(spark, parse_date("x"), date_strings) == [
        day for day in days for _ in range(4)
    ]


@pytest.mark.parametrize(
    ("first", "last"),
    [(2025, 2025), (1999, 2001), (2025, 9999), (2001, 9999), (1, 2025)],
)
def test_year_prefilter_has_no_false_negatives(spark, first, last):
    years = [*range(1960, 2130), 25, 9999]
    date_strings = [
        text
        for y in years
        for text in (f"1/25/{y % 100:02d}", f"1/2/{y:04d}", f"{y:04d}-01-25")
    ]
    texts = [
        padding.format(text)
        for text in date_strings
        for padding in ("{}", " {}", "{} ")
    ]
    matches = evaluate_column(spark, may_be_in_years("x", first, last), texts)
    assert all(
        is_match
        for is_match, day in zip(
            matches, evaluate_column(spark, parse_date("x"), texts)
        )
        if first <= day.year <= last
    )
    assert first != 2025 or not matches[texts.index("1/25/24")]


def test_round_half_even_matches_numpy_and_avoids_negative_zero(spark):
    values = [
        1.015,
        0.625,
        -0.001,
        *(np.arange(-400, 400) / 8 / 3),
        *(np.arange(2000) / 1000),
    ]
    rounded = evaluate_column(spark, round_half_even("x"), values, pa.float64())
    assert rounded[:2] == [1.01, 0.62]
    assert math.copysign(1, rounded[2]) == 1
    assert rounded == list(np.round(values, 2))


def test_division_by_zero_returns_sentinels(spark):
    assert_examples(
        spark, divide_with_sentinels("x", "0"), {5: -999, -5: -100, 0: 0}, pa.int64()
    )
    assert_examples(spark, divide_with_sentinels("x", "4"), {5: 1.25}, pa.int64())


def test_cases_round_down_for_claims_and_up_for_orders(spark):
    large_qty = 12 * 10**17 + 11
    assert_examples(
        spark,
        full_cases("x", "12"),
        {30: 2, 24: 2, 0: 0, -1: -1, large_qty: 10**17, None: None},
        pa.int64(),
    )
    assert_examples(
        spark, cases_to_cover("x", "12"), {30: 3, 24: 2, 0: 0, -13: -1}, pa.int64()
    )
    assert_examples(spark, full_cases("30", "x"), {0: None}, pa.int64())


def test_clip_lower_preserves_null(spark):
    assert_examples(spark, clip_lower("x"), {-3: 0, 4: 4, None: None}, pa.int64())


def test_negated_text_predicates_are_true_for_null(spark):
    assert_examples(
        spark,
        ~contains_text("x", "Bill Back"),
        {"Vendor Bill Back": False, "bill back": True, None: True},
    )
    assert_examples(
        spark,
        contains_text("x", "a.k", ignore_case=True),
        {"MA.K": True, "abk": False, "a.\u212a": False},
    )
    assert_examples(
        spark,
        ~is_one_of("x", ["Keg Deposits"]),
        {"Keg Deposits": False, "Keg": True, None: True},
    )


@hypothesis_settings
@given(make_batch_strategy(st.text('a"\t ,\\', min_size=1, max_size=10)))
def test_split_tab_separated_matches_python_csv_reader(spark, lines):
    expected = [next(csv.reader([text], delimiter="\t")) for text in lines]
    assert evaluate_column(spark, split_tab_separated("x"), lines) == expected


def test_split_tab_separated_handles_very_long_quoted_field(spark):
    assert evaluate_column(
        spark, split_tab_separated("x"), ['"' + 'a""\t' * 50_000 + '"\tb']
    ) == [['a"\t' * 50_000, "b"]]


def test_aggregates_skip_nulls_and_empty_sums_are_zero(spark):
    df = spark.sql("VALUES (4, NULL), (2, 20), (3, 30), (1, NULL) AS t (row_no, x)")
    result_df = df.agg(
        first_non_null("x"),
        last_non_null("x"),
        sum_or_zero("x"),
        sum_or_zero("x", "x > 99"),
        sum_money("x", "x IS NULL"),
    )
    assert tuple(result_df.first()) == (20, 30, 50, 0, 0)


def test_weeks_end_on_sunday(spark):
    week_ends = {
        date(2025, 1, 5): date(2025, 1, 5),
        date(2025, 1, 6): date(2025, 1, 12),
        date(1969, 12, 31): date(1970, 1, 4),
    }
    assert_examples(spark, week_ending("x"), week_ends, pa.date32())
    assert {day: get_week_end(day) for day in week_ends} == week_ends
    assert (
        get_last_full_week_end(date(2025, 8, 9))
        == get_last_full_week_end(date(2025, 8, 3))
        == date(2025, 8, 3)
    )


def test_trailing_weeks_window_is_start_exclusive_and_end_inclusive(spark):
    examples = {
        date(2025, 7, 9): False,
        date(2025, 7, 10): True,
        date(2025, 8, 6): True,
        date(2025, 8, 7): False,
    }
    assert_examples(
        spark,
        DateRange.trailing_weeks(date(2025, 8, 6), 4).contains("x"),
        examples,
        pa.date32(),
    )
    assert_examples(
        spark, days_before(date(2025, 8, 6), "x"), {date(2025, 8, 8): -2}, pa.date32()
    )


def test_calendar_periods():
    assert DateRange.year_to_date(date(2024, 2, 29)).year_earlier() == DateRange(
        date(2023, 1, 1), date(2023, 2, 28)
    )
    assert [len(DateRange.calendar_year(year).sundays()) for year in (2023, 2025)] == [
        53,
        52,
    ]
    with pytest.raises(ValueError, match="after its end"):
        DateRange(date(2025, 2, 1), date(2025, 1, 1))
