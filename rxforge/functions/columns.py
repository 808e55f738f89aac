"""General-purpose column expressions."""

from collections.abc import Collection, Mapping
from functools import reduce
from operator import and_, ge, le

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_RANGE_OPERATORS = {"from": ge, "to": le}


def as_column(column: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as the built-in functions do."""
    return F.col(column) if isinstance(column, str) else column


def all_of(*conditions: Column) -> Column:
    """Combine conditions with AND, returning true if none are given."""
    return reduce(and_, conditions) if conditions else F.lit(True)


def all_not_null(*names: str) -> Column:
    """Return true if none of the named columns is null."""
    return all_of(*(F.col(name).isNotNull() for name in names))


def matches_selection(column: ColumnOrName, selection: Collection) -> Column:
    """Build a dashboard filter. An empty selection matches all rows; a `None` entry matches nulls.

    A mapping specifies an inclusive range with `from` and `to` bounds; either may be omitted.
    """
    if isinstance(selection, str):
        raise TypeError(
            f"A selection is a list of values, not the single text {selection!r}"
        )
    if not selection:
        return F.lit(True)
    column = as_column(column)
    if isinstance(selection, Mapping):
        if unknown := selection.keys() - _RANGE_OPERATORS.keys():
            raise ValueError(
                f"A range has the ends from and to, not {', '.join(sorted(unknown))}"
            )
        return all_of(
            *(
                _RANGE_OPERATORS[bound](column, value)
                for bound, value in selection.items()
            )
        )
    matches = column.isin([value for value in selection if value is not None])
    return matches | column.isNull() if None in selection else matches


def first_non_null(column: str, order_by: str) -> Column:
    """Aggregate: return the first non-null value of `column`, ordered by `order_by`."""
    return F.min_by(column, F.when(F.col(column).isNotNull(), F.col(order_by)))
