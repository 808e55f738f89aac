"""The dashboard star schema: each table's direct attributes and those reachable through joins.

Filters and groupings propagate from dimensions to the tables that reference them, never in reverse
and never between fact tables.
"""

from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame

from rxforge.functions.dates import Period

DAILY_ATTRIBUTES = frozenset({"calendar_date", "day_of_week"})
_MONTHLY_ATTRIBUTES = frozenset(
    {"year", "quarter", "month", "month_start", "quarter_start"}
)
CALENDAR_ATTRIBUTES = DAILY_ATTRIBUTES | _MONTHLY_ATTRIBUTES

# Attributes whose cardinality grows with the business. All others have a bounded set of values.
HIGH_CARDINALITY_ATTRIBUTES = frozenset(
    {"hcp_id", "city", "territory_id", "territory_name", "rep_id", "rep_name"}
    | {"campaign_id", "campaign_name", "observation"}
)


class SourceFrames(Protocol):
    """The source DataFrames of the star schema. Only those that a measure needs are accessed.

    An optional `is_output` attribute indicates that they are materialized and cheap to rescan.
    """

    sales: DataFrame
    prescriptions: DataFrame
    activities: DataFrame
    campaigns: DataFrame
    hcps: DataFrame
    territories: DataFrame
    segments: DataFrame
    territory_forecasts: DataFrame
    demand_forecasts: DataFrame

    def within(self, source: str, period: Period) -> DataFrame:
        """Return the named DataFrame's rows in `period`. Rows outside it may also be included."""


class Table(NamedTuple):
    """A schema table. `source` names its DataFrame and `date` is its calendar date column."""

    source: str
    attributes: tuple[str, ...]
    date: str | None = None


class Dimension(NamedTuple):
    """Attributes added to a table by joining the DataFrame named `source` on `key`.

    `marker` is an additional boolean attribute that indicates whether the key matched.
    """

    source: str
    key: str
    attributes: tuple[str, ...]
    marker: str


_CONTACT_ATTRIBUTES = ("rep_id", "rep_name", "activity_type", "outcome", "hcp_id")

SEGMENTS = Dimension("segments", "hcp_id", ("segment",), "is_segmented")
HCPS = Dimension(
    "hcps",
    "hcp_id",
    ("specialty", "tier", "city", "state", "territory_id"),
    "is_known_hcp",
)
TERRITORIES = Dimension(
    "territories", "territory_id", ("territory_name", "region"), "is_known_territory"
)

# Order matters: each dimension must follow any that can supply its join key.
DIMENSIONS = (SEGMENTS, HCPS, TERRITORIES)

TABLES = {
    "sales": Table("sales", ("drug_name", "territory_id"), "sale_date"),
    "prescriptions": Table(
        "prescriptions",
        ("drug_name", "therapeutic_class", "hcp_id"),
        "prescription_date",
    ),
    # Activities attribute a contact to the rep's territory; engagements use the HCP's territory.
    "activities": Table(
        "activities", (*_CONTACT_ATTRIBUTES, "territory_id"), "activity_date"
    ),
    "engagements": Table("activities", _CONTACT_ATTRIBUTES, "activity_date"),
    "campaigns": Table(
        "campaigns",
        ("campaign_id", "campaign_name", "channel", "drug_name"),
        "start_date",
    ),
    "hcps": Table("hcps", (HCPS.key, *HCPS.attributes)),
    "territories": Table("territories", (TERRITORIES.key, *TERRITORIES.attributes)),
    "segments": Table(
        "segments", ("hcp_id", "segment", "specialty", "tier", "territory_id")
    ),
    "territory_forecasts": Table("territory_forecasts", ("territory_id",)),
    "demand_forecasts": Table(
        "demand_forecasts", ("drug_name", "observation"), "year_month"
    ),
}


def get_direct_attributes(table: str) -> frozenset[str]:
    """Return the attributes available on a table without a join."""
    _, attributes, date_col = TABLES[table]
    return frozenset(attributes) | (CALENDAR_ATTRIBUTES if date_col else frozenset())


def gains(table: str) -> dict[Dimension, frozenset[str]]:
    """Map each dimension reachable from a table to the attributes it adds, in join order."""
    available_attrs = get_direct_attributes(table)
    added_attrs = {}
    for dimension in DIMENSIONS:
        if dimension.key in available_attrs:
            added_attrs[dimension] = (
                frozenset({*dimension.attributes, dimension.marker}) - available_attrs
            )
            available_attrs |= added_attrs[dimension]
    return added_attrs


def reachable(table: str) -> frozenset[str]:
    """Return all attributes by which a table can be grouped or filtered."""
    return get_direct_attributes(table).union(*gains(table).values())


ATTRIBUTES = frozenset().union(*map(reachable, TABLES))

# Prefer dimension tables, because they also include members that have no fact rows.
_TABLE_PRIORITY = ("territories", "hcps", "segments", *TABLES)


def find_source_tables(attribute: str) -> list[str]:
    """Return the tables that supply the values of an attribute."""
    if attribute in CALENDAR_ATTRIBUTES:
        return ["sales", "prescriptions", "activities"]
    return [next(table for table in _TABLE_PRIORITY if attribute in reachable(table))]
