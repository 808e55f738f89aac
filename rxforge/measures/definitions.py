"""Dashboard measure definitions, each a formula over a few aggregates (`Total`).

Totals are sums or distinct counts, so they can be computed at any grain. Ratios are calculated
after aggregation, from the totals in the same row. Rates are fractions, and are 0 when the
denominator is 0.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column

from rxforge.functions.numbers import to_money, or_zero, ratio
from rxforge.measures.star import ATTRIBUTES, reachable
from rxforge.operators.reps import (
    PHONE_CALL,
    POSITIVE,
    SAMPLE_DROP,
    VIRTUAL_MEETING,
    VISIT,
)


class Scope(NamedTuple):
    """The filter context of a total: which rows of `table` are aggregated for each report row.

    Attributes in `ignored` are excluded from grouping and filtering. `months_back` selects the rows
    dated that many calendar months earlier.
    """

    table: str
    ignored: frozenset[str] = frozenset()
    months_back: int = 0


class Total(NamedTuple):
    """The sum or distinct count of a SQL expression over the rows in `scope`."""

    scope: Scope
    expression: str
    is_distinct_count: bool = False

    def ignoring(self, attributes: Iterable[str]) -> "Total":
        return self._replace(scope=self.scope._replace(ignored=frozenset(attributes)))

    def a_month_earlier(self) -> "Total":
        return self._replace(scope=self.scope._replace(months_back=1))


class Measure:
    """A metric computed by `formula`, which receives one column for each of `totals`."""

    def __init__(self, formula: Callable[..., Column], *totals: Total):
        self.formula = formula
        self.totals = totals


def _sum(table: str, expression: str) -> Total:
    return Total(Scope(table), expression)


def _rows(table: str, condition: str = "true") -> Total:
    return _sum(table, f"if({condition}, 1, 0)")


def _count_distinct(table: str, column: str, null_counts: bool = True) -> Total:
    return Total(Scope(table), f"struct({column})" if null_counts else column, True)


def _amount(value: Column) -> Column:
    return to_money(or_zero(value))


def _rate(part: Column, whole: Column) -> Column:
    return or_zero(ratio(part, whole))


def _change(after: Column, before: Column) -> Column:
    return or_zero(after) - or_zero(before)


def _relative_change(after: Column, before: Column, base: Column) -> Column:
    return _rate(_change(after, before), base)


def _identity(value: Column) -> Column:
    return value


_REVENUE = _sum("sales", "revenue")
_PREVIOUS_MONTH_REVENUE = _REVENUE.a_month_earlier()

EXECUTIVE = {
    "total_revenue": Measure(_amount, _REVENUE),
    "total_units_sold": Measure(_identity, _sum("sales", "units_sold")),
    "avg_transaction": Measure(ratio, _REVENUE, _rows("sales")),
    "active_territories": Measure(or_zero, _count_distinct("sales", "territory_id")),
    "active_brands": Measure(or_zero, _count_distinct("sales", "drug_name")),
    "sales_transactions": Measure(or_zero, _rows("sales")),
    "revenue_mom": Measure(
        _relative_change, _REVENUE, _PREVIOUS_MONTH_REVENUE, _PREVIOUS_MONTH_REVENUE
    ),
    "brand_share": Measure(_rate, _REVENUE, _REVENUE.ignoring(["drug_name"])),
}

_RX_VALUE = _sum("prescriptions", "total_value")
_ENGAGED_HCPS = _count_distinct("engagements", "hcp_id", null_counts=False)

TERRITORY = {
    "hcp_count": Measure(or_zero, _rows("hcps")),
    "total_rx_value": Measure(_amount, _RX_VALUE),
    "prescription_count": Measure(or_zero, _rows("prescriptions")),
    "rx_value_per_hcp": Measure(_rate, _RX_VALUE, _rows("hcps")),
    "target_penetration": Measure(_rate, _ENGAGED_HCPS, _rows("hcps")),
    "territory_count": Measure(or_zero, _rows("territories")),
}

_SEGMENTED = _rows("segments")
_MONETARY = _sum("segments", "monetary")
_ALL_MONETARY = _MONETARY.ignoring(ATTRIBUTES)
_AT_RISK = _rows("segments", "segment = 'At Risk'")

PRESCRIBER = {
    "segmented_hcp_count": Measure(or_zero, _SEGMENTED),
    "avg_frequency": Measure(ratio, _sum("segments", "frequency"), _SEGMENTED),
    "avg_recency": Measure(ratio, _sum("segments", "recency"), _SEGMENTED),
    "avg_monetary": Measure(ratio, _MONETARY, _SEGMENTED),
    "total_monetary": Measure(_amount, _MONETARY),
    "avg_rx_per_transaction": Measure(
        ratio, _RX_VALUE, _rows("prescriptions", "total_value IS NOT NULL")
    ),
    "revenue_contribution": Measure(_rate, _MONETARY, _ALL_MONETARY),
    "champions_count": Measure(or_zero, _rows("segments", "segment = 'Champions'")),
    "at_risk_count": Measure(or_zero, _AT_RISK),
    "at_risk_share": Measure(_rate, _AT_RISK, _SEGMENTED),
    "champion_revenue_share": Measure(
        _rate, _sum("segments", "if(segment = 'Champions', monetary, 0)"), _ALL_MONETARY
    ),
}

_CONTACTS = _rows("activities")
_CONTACTED_HCPS = _count_distinct("activities", "hcp_id")
_IS_POSITIVE = f"outcome = '{POSITIVE}'"
_IS_SAMPLE_DROP = f"activity_type = '{SAMPLE_DROP}'"
_TERRITORY_HCPS = _rows("hcps", "territory_id IS NOT NULL").ignoring(
    ATTRIBUTES - reachable("territories")
)


def _count_contacts_of_type(activity_type: str) -> Measure:
    return Measure(or_zero, _rows("activities", f"activity_type = '{activity_type}'"))


FIELD_FORCE = {
    "total_reps": Measure(or_zero, _count_distinct("activities", "rep_id")),
    "total_activities": Measure(or_zero, _CONTACTS),
    "unique_hcps_touched": Measure(or_zero, _CONTACTED_HCPS),
    "avg_duration": Measure(
        ratio,
        _sum("activities", "duration_minutes"),
        _rows("activities", "duration_minutes IS NOT NULL"),
    ),
    "total_visits": _count_contacts_of_type(VISIT),
    "total_phone_calls": _count_contacts_of_type(PHONE_CALL),
    "total_virtual_meetings": _count_contacts_of_type(VIRTUAL_MEETING),
    "total_sample_drops": _count_contacts_of_type(SAMPLE_DROP),
    "total_samples_distributed": Measure(
        or_zero, _sum("activities", f"if({_IS_SAMPLE_DROP}, samples_left, 0)")
    ),
    "positive_outcome_rate": Measure(
        _rate, _rows("activities", _IS_POSITIVE), _CONTACTS
    ),
    "positive_sample_outcome_rate": Measure(
        _rate,
        _rows("activities", f"{_IS_SAMPLE_DROP} AND {_IS_POSITIVE}"),
        _rows("activities", _IS_SAMPLE_DROP),
    ),
    "hcp_coverage": Measure(_rate, _CONTACTED_HCPS, _TERRITORY_HCPS),
}

_BUDGET = _sum("campaigns", "budget")
_REACHED = _sum("campaigns", "hcps_reached")
_RX_BEFORE = _sum("campaigns", "prescriptions_before")
_RX_CHANGE = (_sum("campaigns", "prescriptions_after"), _RX_BEFORE)
_REVENUE_CHANGE = (
    _sum("campaigns", "revenue_after"),
    _sum("campaigns", "revenue_before"),
)

PROMOTION = {
    "total_budget": Measure(_amount, _BUDGET),
    "incremental_revenue": Measure(
        lambda *totals: to_money(_change(*totals)), *_REVENUE_CHANGE
    ),
    "rx_lift": Measure(_change, *_RX_CHANGE),
    "roi_multiple": Measure(_relative_change, *_REVENUE_CHANGE, _BUDGET),
    "rx_lift_rate": Measure(_relative_change, *_RX_CHANGE, _RX_BEFORE),
    "cost_per_hcp_reached": Measure(_rate, _BUDGET, _REACHED),
    "reach_rate": Measure(_rate, _REACHED, _sum("campaigns", "hcps_targeted")),
    "incremental_revenue_per_hcp": Measure(
        _relative_change, *_REVENUE_CHANGE, _REACHED
    ),
}

_HOLDOUT_ACTUAL = _sum("demand_forecasts", "actual")

FORECAST = {
    "forecast_territory_count": Measure(or_zero, _rows("territory_forecasts")),
    "latest_actual_units": Measure(
        or_zero, _sum("territory_forecasts", "latest_actual_units")
    ),
    "forecasted_units": Measure(
        or_zero, _sum("territory_forecasts", "total_forecasted_units")
    ),
    "forecasted_revenue": Measure(
        _amount, _sum("territory_forecasts", "total_forecasted_revenue")
    ),
    "holdout_actual_units": Measure(or_zero, _HOLDOUT_ACTUAL),
    "variance_to_actuals": Measure(
        _change, _sum("demand_forecasts", "predicted"), _HOLDOUT_ACTUAL
    ),
}

MEASURES = EXECUTIVE | TERRITORY | PRESCRIBER | FIELD_FORCE | PROMOTION | FORECAST
