"""Arithmetic for reports: exact money, safe division, and halves rounded away from zero.

Money is summed as decimals, so that a total does not depend on the order of rows. Rounded
ratios are divided as decimals too, because a binary float cannot hold a half such as 1.005.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxforge.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(24,2)"

# Dividing this type by MONEY leaves the quotient 14 decimals.
_DIVIDEND_TYPE = "decimal(28,6)"
_TRUSTED_FLOAT_DIGITS = 9


def clip(value: ColumnOrName, low: int, high: int | None = None) -> Column:
    """Bound a value. Null stays null, unlike with `greatest` and `least`."""
    value = as_column(value)
    bounded = F.when(value < low, low)
    if high is not None:
        bounded = bounded.when(value > high, high)
    return bounded.otherwise(value)


def or_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def to_money(value: ColumnOrName) -> Column:
    return as_column(value).cast(MONEY_TYPE)


def total(value: ColumnOrName) -> Column:
    """Aggregate: the sum, which is 0 rather than null if there is no value."""
    return or_zero(F.sum(value))


def sum_money(value: ColumnOrName) -> Column:
    """Aggregate: `total`, typed as money."""
    return to_money(total(value))


def ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """The unrounded quotient; null if the divisor is 0."""
    return F.try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def mean(value: ColumnOrName) -> Column:
    """Aggregate: the unrounded mean. The built-in `avg` cuts a mean of money to six decimals."""
    return ratio(F.sum(value), F.count(value))


def population_variance(value: ColumnOrName) -> Column:
    """Aggregate: the population variance, which is exactly 0 unless some values differ.

    The built-in one leaves rounding noise when it merges tasks, which must not be divided by.
    """
    return F.when(F.min(value) < F.max(value), F.var_pop(value)).otherwise(0.0)


def rounded_ratio(
    dividend: ColumnOrName, divisor: ColumnOrName, digits: int = 2
) -> Column:
    """The quotient of counts, money or rounded figures, itself rounded; null for divisor 0."""
    quotient = F.try_divide(as_column(dividend).cast(_DIVIDEND_TYPE), to_money(divisor))
    return F.round(quotient, digits).cast("double")


def percent(part: ColumnOrName, whole: ColumnOrName, digits: int = 2) -> Column:
    """`part` as a rounded percentage of `whole`; null if that is 0."""
    return rounded_ratio(to_money(part) * 100, whole, digits)


def percent_change(
    current: ColumnOrName, previous: ColumnOrName, digits: int = 2
) -> Column:
    """The rounded growth from `previous` to `current` in percent; null if `previous` is 0."""
    return percent(to_money(current) - to_money(previous), previous, digits)


def rounded_mean(value: ColumnOrName, digits: int = 2) -> Column:
    """Aggregate: the rounded mean of integers or decimals; null if there is no value."""
    return rounded_ratio(F.sum(value), F.count(value), digits)


def to_exact_decimal(value: ColumnOrName, digits: int = 2) -> Column:
    """The decimal that a double stands for, if it was rounded to at most `digits` decimals."""
    return as_column(value).cast(f"decimal({20 + digits},{digits})")


def round_float(value: ColumnOrName, digits: int = 2) -> Column:
    """Round a computed double, without letting noise in its last bits decide a half."""
    return F.round(F.round(value, _TRUSTED_FLOAT_DIGITS), digits)
