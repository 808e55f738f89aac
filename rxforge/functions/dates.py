"""Strict date parsing and calendar arithmetic."""

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxforge.functions.columns import ColumnOrName, as_column

# A cast alone would also accept "2024", "2024-1-5", padding, a time of day and the year 0.
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_TIMESTAMP_PATTERN = r"\A.{10}[ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,9})?\z"
_MONTH_FIRST_DATE_PATTERN = r"\A(\d{1,2})/(\d{1,2})/((?!0000)\d{4})\z"


class Period(NamedTuple):
    """A date range from `start` (inclusive) to `end` (exclusive)."""

    start: date
    end: date

    def contains(self, date_col: ColumnOrName) -> Column:
        """Check if a date is in range. Also works on valid ISO strings, which sort by date."""
        return (as_column(date_col) >= str(self.start)) & (
            as_column(date_col) < str(self.end)
        )


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a date in strict `yyyy-MM-dd` format; null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATE_PATTERN), text).try_cast("date")


def parse_month_first_date(text: ColumnOrName) -> Column:
    """Parse a date in `M/d/yyyy` format, such as `3/9/2025`; null if invalid."""
    text = as_column(text)
    year_first = F.regexp_replace(text, _MONTH_FIRST_DATE_PATTERN, "$3-$1-$2")
    return F.when(text.rlike(_MONTH_FIRST_DATE_PATTERN), year_first).try_cast("date")


def parse_timestamp_date(text: ColumnOrName) -> Column:
    """Extract the date from a naive timestamp, such as `2025-03-09 14:30:00`; null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), parse_iso_date(text.substr(1, 10)))


DATE_FORMATS = {
    "iso": parse_iso_date,
    "timestamp": parse_timestamp_date,
    "month_first": parse_month_first_date,
}
STRICT_DATE_FORMATS = ("iso",)


def get_date_parsers(
    formats: Sequence[str],
) -> dict[str, Callable[[ColumnOrName], Column]]:
    if not formats or set(formats) - DATE_FORMATS.keys():
        raise ValueError(
            f"Choose date formats from {', '.join(DATE_FORMATS)}, not {formats}"
        )
    return {name: DATE_FORMATS[name] for name in formats}


def parse_date(text: ColumnOrName, formats: Sequence[str]) -> Column:
    """Parse a date in any of the named `DATE_FORMATS`; null if invalid."""
    return F.coalesce(*(parse(text) for parse in get_date_parsers(formats).values()))


def month_start(date_col: ColumnOrName) -> Column:
    return F.trunc(date_col, "month")


def month_index(date_col: ColumnOrName) -> Column:
    """Return an index in which consecutive months differ by one, even across years."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def calendar_parts(date_col: ColumnOrName, *names: str) -> dict[str, Column]:
    """Return the named calendar attributes of a date (all by default). Monday is weekday 0."""
    parts = {
        "calendar_date": as_column(date_col),
        "year": F.year(date_col),
        "quarter": F.quarter(date_col),
        "month": F.month(date_col),
        "day_of_week": F.weekday(date_col),
        "month_start": month_start(date_col),
        "quarter_start": F.trunc(date_col, "quarter"),
    }
    return {name: parts[name] for name in names or parts}
