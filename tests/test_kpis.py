"""Test KPIs against hand-calculated values at band, period and window boundaries."""

from datetime import date, timedelta

import pytest

from rxforge.operators import demand, rep_scores, reps, territories
from rxforge.operators.frames import create_small_dataframe
from rxforge.sources import datasets
from tests.support import assert_same_rows, make_df


def sale(sale_date, revenue, territory_id="T1", units=1):
    return {
        "sale_date": sale_date,
        "drug_name": "Alvora",
        "territory_id": territory_id,
        "units_sold": units,
        "revenue": revenue,
    }


@pytest.fixture
def sales_with_a_gap(spark):
    """Return sales for January, February and May, with none in March or April."""
    amount_by_month = {1: 100, 2: 150, 5: 300}
    rows = [
        sale(date(2024, month, 9), amount, units=amount)
        for month, amount in amount_by_month.items()
    ]
    return make_df(spark, datasets.SALES, rows)


def test_quota_bands_include_lower_bound(spark):
    revenues = {"at": "100.00", "near": "90.00", "below": "89.99", "no quota": "500.00"}
    sales_rows = [
        sale(date(2024, 1, 1), revenue, territory_id)
        for territory_id, revenue in revenues.items()
    ]
    quotas = dict.fromkeys([*revenues, "idle"], 100) | {"no quota": None}
    territory_rows = [
        {"territory_id": territory_id, "annual_quota": quota}
        for territory_id, quota in quotas.items()
    ]
    attainment_df = territories.quota_attainment(
        make_df(spark, datasets.SALES, sales_rows),
        make_df(spark, datasets.TERRITORIES, territory_rows),
    )
    assert_same_rows(
        attainment_df.select(
            "territory_id", "quota_attainment_pct", "attainment_band"
        ).collect(),
        [
            ("at", 100.0, "At/Above Quota"),
            ("near", 90.0, "Near Quota"),
            ("below", 89.99, "Below Quota"),
            ("no quota", None, "Below Quota"),
            ("idle", 0.0, "Below Quota"),
        ],
    )


def test_average_growth_treats_gap_as_single_drop_to_zero(sales_with_a_gap):
    growth = demand.compute_average_growth(
        demand.build_monthly_panel(sales_with_a_gap)
    ).first()
    assert (growth.months, growth.empty_months, growth.changes) == (5, 2, 2)
    assert growth.avg_growth_pct == (50 - 100) / 2


def test_lag_features_offset_by_rows_not_months(sales_with_a_gap):
    february, may = (
        demand.demand_features(sales_with_a_gap).orderBy("year_month").collect()
    )
    assert (february.lag_1, february.rolling_mean_3) == (100, 125)
    assert (may.lag_1, may.lag_3, may.rolling_mean_3) == (
        150,
        None,
        pytest.approx(550 / 3),
    )


def test_visit_lift_windows_span_30_days_and_exclude_visit_date(spark):
    visit_date = date(2024, 6, 15)
    visit = {
        "rep_id": "R1",
        "hcp_id": "H1",
        "activity_type": "Visit",
        "activity_date": visit_date,
    }
    value_by_offset = {-31: 1, -30: 2, -1: 4, 0: 8, 1: 16, 30: 32, 31: 64}
    prescriptions = [
        {
            "hcp_id": "H1",
            "prescription_date": visit_date + timedelta(offset),
            "total_value": value,
        }
        for offset, value in value_by_offset.items()
    ]
    lift_df = reps.compute_visit_lift(
        make_df(spark, datasets.ACTIVITIES, [visit, visit]),
        make_df(spark, datasets.PRESCRIPTIONS, prescriptions),
    )
    assert lift_df.collect() == [("R1", 2, 4, 4, 12, 96, 42.0)]


def test_constant_and_missing_metrics_score_fifty(spark):
    schema = "rep_id string, total_activities int, unique_hcps_covered int"
    scored_df = rep_scores.with_scores(
        create_small_dataframe(spark, [("R1", 10, 3), ("R2", 30, 3)], schema)
    )
    assert dict(scored_df.select("rep_id", "productivity_score").collect()) == {
        "R1": 42.5,
        "R2": 57.5,
    }


@pytest.mark.parametrize(
    ("scores", "tiers"),
    [
        ([1, 2, 3, 10], [0, 1, 2, 3]),
        ([1, 2, 3, 4, 5], [0, 0, 1, 2, 3]),
        ([5, 5, 5], [0, 0, 0]),
    ],
)
def test_score_on_quartile_boundary_gets_lower_tier(spark, scores, tiers):
    scored_df = create_small_dataframe(
        spark, [(float(score),) for score in scores], "productivity_score double"
    )
    tiered_rows = (
        rep_scores.with_tiers(scored_df).orderBy("productivity_score").collect()
    )
    assert [
        rep_scores.TIERS.index(rep.performance_tier) for rep in tiered_rows
    ] == tiers


def test_histogram_range_is_centered_on_identical_scores(spark):
    scored_df = create_small_dataframe(
        spark, [(50.0,)] * 3, "productivity_score double"
    )
    histogram = rep_scores.build_score_histogram(scored_df, bins=2).collect()
    assert_same_rows(histogram, [(0, 49.5, 50.0, 0), (1, 50.0, 50.5, 3)])
