"""Expressions for parsing CSV lines whose schema depends on each file's header.

Spark's CSV reader needs one schema for all rows and silently repairs malformed quoting, so these
lines are split with regular expressions. All quantifiers are possessive: matching never
backtracks, and takes linear time and constant stack space on lines of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxforge.functions.columns import ColumnOrName, as_column

_FIELD_PATTERN = r'(?>"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(as_column(line).rlike(_LINE_PATTERN), fields)


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes. Return null for an empty field."""
    inner = F.replace(
        F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), inner)
        .otherwise(field)
    )


def parse_integer(text: ColumnOrName) -> Column:
    """Parse digits with an optional minus sign as an int; null if invalid or out of range."""
    text = as_column(text)
    return F.when(text.rlike(r"\A-?\d++\z"), text).try_cast("int")


def parse_amount(text: ColumnOrName, data_type: str) -> Column:
    """Like `parse_integer`, but allow up to two decimal places and cast to `data_type`."""
    text = as_column(text)
    return F.when(text.rlike(r"\A-?\d++(?:\.\d{1,2})?\z"), text).try_cast(data_type)
