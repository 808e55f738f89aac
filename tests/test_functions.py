from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rxforge.functions import csv_text, dates, numbers
from rxforge.functions.columns import first_non_null, matches_selection
from rxforge.operators.frames import create_small_dataframe
from tests.awkward import BAD_DATES
from tests.support import round_to_cents


def evaluate_expression(spark, expression, values, data_type="string"):
    """Load `values` into a column named `value` and return the expression's results as a list."""
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [result for (result,) in df.select(expression).collect()]


def test_parse_iso_date_returns_null_for_invalid_dates(spark):
    parsed = evaluate_expression(
        spark, dates.parse_iso_date("value"), ["2024-02-29", "2023-02-29", *BAD_DATES]
    )
    assert parsed == [date(2024, 2, 29)] + [None] * (1 + len(BAD_DATES))


def test_parse_month_first_date_accepts_optional_zero_padding(spark):
    date_strings = [
        "3/9/2025",
        "03/09/2025",
        "2/30/2025",
        "13/1/2025",
        "3/9/25",
        "3/9/2025 ",
        None,
    ]
    parsed = evaluate_expression(
        spark, dates.parse_month_first_date("value"), date_strings
    )
    assert parsed == [date(2025, 3, 9)] * 2 + [None] * 5


def test_period_includes_start_and_excludes_end(spark):
    period = dates.Period(date(2024, 1, 1), date(2024, 2, 1))
    days = [date(2023, 12, 31), date(2024, 1, 1), date(2024, 1, 31), date(2024, 2, 1)]
    assert evaluate_expression(spark, period.contains("value"), days, "date") == [
        False,
        True,
        True,
        False,
    ]


def test_clip_preserves_nulls(spark):
    clipped = evaluate_expression(
        spark, numbers.clip("value", 0, 60), [-1, 30, 61, None], "int"
    )
    assert clipped == [0, 30, 60, None]


def test_rounded_ratio_rounds_half_away_from_zero_without_float_error(spark):
    amounts = [Decimal("2.01"), Decimal("-2.01"), Decimal("0.25"), None]
    halved = evaluate_expression(
        spark, numbers.rounded_ratio("value", F.lit(2)), amounts, numbers.MONEY_TYPE
    )
    assert halved == [1.01, -1.01, 0.13, None]


def test_percent_matches_exact_decimal_arithmetic(spark):
    amounts = [
        Decimal(cents) / 100 for cents in (*range(-40, 41), 800, 1_600, 10**14 - 1)
    ]
    pairs = [(part, whole) for part in amounts for whole in amounts if whole]
    df = create_small_dataframe(
        spark, pairs, f"part {numbers.MONEY_TYPE}, whole {numbers.MONEY_TYPE}"
    )
    percentages = [
        pct for (pct,) in df.select(numbers.percent("part", "whole")).collect()
    ]
    assert percentages == [
        float(round_to_cents(100 * part / whole)) for part, whole in pairs
    ]


def test_division_by_zero_returns_null(spark):
    quotients = F.array(
        numbers.ratio(F.lit(1), "value"), numbers.percent(F.lit(1), "value")
    )
    assert evaluate_expression(spark, quotients, [0, 8], "int") == [
        [None, None],
        [0.125, 12.5],
    ]


def test_large_totals_preserve_decimal_precision(spark):
    total = Decimal("123456789012345678.91")
    assert evaluate_expression(
        spark, numbers.sum_money("value"), [total] * 2, numbers.MONEY_TYPE
    ) == [2 * total]
    percent_expr = numbers.percent("value", F.lit(8 * total))
    assert evaluate_expression(spark, percent_expr, [total], numbers.MONEY_TYPE) == [
        12.5
    ]


def test_all_null_column_has_zero_total_and_null_mean(spark):
    aggregates = F.struct(numbers.total("value"), numbers.rounded_mean("value"))
    assert evaluate_expression(spark, aggregates, [None, None], "int") == [(0, None)]


def test_first_non_null_skips_nulls(spark):
    df = create_small_dataframe(
        spark, [(3, "late"), (1, None), (2, "early")], "place int, name string"
    )
    assert df.agg(first_non_null("name", "place")).first()[0] == "early"


@pytest.mark.parametrize(
    ("selection", "passed"),
    [
        ([], ["a", "b", None]),
        (["a"], ["a"]),
        (["b", None], ["b", None]),
        ([None], [None]),
    ],
)
def test_matches_selection_filters_rows(spark, selection, passed):
    df = create_small_dataframe(spark, [("a",), ("b",), (None,)], "value string")
    assert [
        row.value for row in df.where(matches_selection("value", selection)).collect()
    ] == passed


def test_matches_selection_rejects_bare_string():
    with pytest.raises(TypeError, match="list of values"):
        matches_selection("tier", "Tier 1")


def test_split_fields_splits_only_on_unquoted_delimiters(spark):
    fields = F.transform(csv_text.split_fields("value"), csv_text.unquote)
    lines = ['a,"b,""c""", d', ',"",', 'a,"open', 'in"side', '"a"b']
    assert evaluate_expression(spark, fields, lines) == [
        ["a", 'b,"c"', " d"],
        [None] * 3,
        None,
        None,
        None,
    ]


def test_split_fields_handles_very_long_lines(spark):
    lines = [",".join(['"x""y"'] * 50_000), '"' + 'x""' * 200_000 + '"']
    assert evaluate_expression(
        spark, F.array_size(csv_text.split_fields("value")), lines
    ) == [50_000, 1]
