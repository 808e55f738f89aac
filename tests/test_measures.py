"""Test filter propagation and grouping in the star schema, and model-based dashboard pages."""

from collections import defaultdict
from datetime import date
from statistics import mean
from types import SimpleNamespace

import pytest
from rxforge.measures.evaluation import evaluate
from rxforge.plans import dashboards
from rxforge.sources import datasets
from tests.support import assert_same_rows, make_df, run_report_sql


@pytest.fixture(scope="module")
def star(spark):
    """Build a star schema: two territories with one prescriber each, and one orphaned sale."""
    territories = [("T1", None, "North"), ("T2", None, "South")]
    hcps = [
        {"hcp_id": "H1", "tier": "Tier 1", "territory_id": "T1"},
        {"hcp_id": "H2", "tier": "Tier 2", "territory_id": "T1"},
        {"hcp_id": "H3", "tier": "Tier 2", "territory_id": "T2"},
    ]
    sales = [
        (1, date(2024, 1, 31), "Alvora", "T1", 1, None, 100),
        (2, date(2024, 2, 1), "Alvora", "T1", 1, None, 150),
        (3, date(2024, 2, 9), "Brexin", "T2", 1, None, 50),
        (4, date(2024, 4, 9), "Alvora", "T9", 1, None, 700),
    ]
    prescriptions = [
        {"hcp_id": "H1", "total_value": 30},
        {"hcp_id": "H3", "total_value": 5},
    ]
    activities = [
        {"rep_id": "R1", "territory_id": "T1", "hcp_id": hcp_id}
        for hcp_id in ("H1", "H1", None)
    ]
    return SimpleNamespace(
        territories=make_df(spark, datasets.TERRITORIES, territories),
        hcps=make_df(spark, datasets.HCPS, hcps),
        sales=make_df(spark, datasets.SALES, sales),
        prescriptions=make_df(spark, datasets.PRESCRIPTIONS, prescriptions),
        activities=make_df(spark, datasets.ACTIVITIES, activities),
        campaigns=make_df(spark, datasets.CAMPAIGNS, [{"budget": 11}]),
    )


def test_region_filter_propagates_only_to_related_fact_tables(star):
    measures = ["total_revenue", "total_rx_value", "rx_value_per_hcp", "total_budget"]
    assert evaluate(star, measures, where={"region": ["North"]}).collect() == [
        (250, 30, 15, 11)
    ]


def test_facts_with_unmatched_dimension_keys_are_grouped_under_null(star):
    assert dict(evaluate(star, ["total_revenue"], ["region"]).collect()) == {
        "North": 250,
        "South": 50,
        None: 700,
    }


def test_brand_share_denominator_ignores_brand_filter(star):
    share_df = evaluate(
        star, ["brand_share"], where={"drug_name": ["Brexin"], "month": [2]}
    )
    assert share_df.collect() == [(0.25,)]


def test_monthly_growth_uses_previous_calendar_month_regardless_of_filter(star):
    growth_df = evaluate(star, ["revenue_mom"], ["month"], where={"month": [2, 4]})
    assert dict(growth_df.collect()) == {2: 1.0, 4: 0.0}


def test_hcp_coverage_denominator_ignores_non_territory_filters(star):
    coverage_df = evaluate(
        star, ["hcp_coverage"], ["territory_id"], where={"tier": ["Tier 1"]}
    )
    assert coverage_df.collect() == [("T1", 0.5)]


def test_subtotals_recompute_distinct_counts(star):
    brand_counts = evaluate(
        star, ["active_brands"], ["region"], subtotals=[[]]
    ).collect()
    assert_same_rows(
        brand_counts, [(0, "North", 1), (0, "South", 1), (0, None, 1), (1, None, 2)]
    )


@pytest.mark.parametrize(
    ("measures", "by", "where", "expected"),
    [
        (["hcp_count"], ["year"], {"year": [2024]}, [(2024, 3)]),
        (["total_budget"], ["region"], {}, [("North", 11), ("South", 11)]),
        (["total_revenue"], ["tier"], {"region": ["South"]}, [("Tier 2", 50)]),
        (
            ["total_revenue"],
            ["territory_id", "hcp_id"],
            {},
            [("T1", "H1", 250), ("T1", "H2", 250), ("T2", "H3", 50), ("T9", None, 700)],
        ),
        (
            ["total_revenue", "total_activities"],
            ["drug_name", "rep_id"],
            {},
            [("Alvora", "R1", 950, 3), ("Brexin", "R1", 50, 3)],
        ),
    ],
)
def test_measure_repeats_across_unrelated_dimensions(
    star, measures, by, where, expected
):
    assert_same_rows(evaluate(star, measures, by, where).collect(), expected)


def test_range_filter_bounds_are_inclusive_and_optional(star):
    def get_revenue(month_range):
        return evaluate(star, ["total_revenue"], where={"month": month_range}).first()[
            0
        ]

    assert [get_revenue({"from": 2, "to": 4}), get_revenue({"to": 2})] == [900, 300]
    with pytest.raises(ValueError, match="not until"):
        get_revenue({"until": 2})


def test_date_range_filter_matches_explicit_date_list(spark, sample_dir):
    def collect_measures(date_filter):
        measures = ["revenue_mom", "total_rx_value"]
        where = {"calendar_date": date_filter}
        return dashboards.ad_hoc_measures(
            spark, sample_dir, measures, ["month"], where
        ).collect()

    expected = collect_measures([date(2025, 3, day) for day in range(1, 32)])
    assert (
        expected
        and collect_measures({"from": "2025-03-01", "to": "2025-03-31"}) == expected
    )


@pytest.mark.parametrize(
    ("measures", "by", "complaint"),
    [
        (["profit"], [], "Unknown measure 'profit'"),
        (["total_revenue"], ["colour"], "Unknown attribute 'colour'"),
        (["total_budget"], ["campaign_id", "hcp_id"], "Cannot pair every campaign_id"),
    ],
)
def test_invalid_queries_raise_value_error(star, measures, by, complaint):
    with pytest.raises(ValueError, match=complaint):
        evaluate(star, measures, by)


def test_ad_hoc_sql_queries_cleaned_tables(spark, awkward_dir):
    result_df = dashboards.ad_hoc_sql(
        spark, awkward_dir, "SELECT sum(revenue) FROM pharma_sales"
    )
    assert (
        result_df.first()[0]
        == run_report_sql("executive_scorecard", awkward_dir)[0]["total_revenue"]
    )


def test_release_checks_evaluate_all_rules_against_configured_bounds(spark, data_dir):
    def get_non_null_values(report, column):
        return [
            row[column]
            for row in run_report_sql(report, data_dir)
            if row[column] is not None
        ]

    durations_by_rep = defaultdict(list)
    for activity in run_report_sql("clean_rep_activity", data_dir):
        if activity["duration_minutes"] is not None:
            durations_by_rep[activity["rep_id"]].append(activity["duration_minutes"])
    mean_durations = [mean(values) for values in durations_by_rep.values()]
    territory_count = len(get_non_null_values("clean_territories", "territory_id"))
    assigned_rep_count = sum(
        get_non_null_values("clean_territories", "assigned_rep_count")
    )
    hcp_count = len(get_non_null_values("clean_hcps", "hcp_id"))
    (total_row,) = (
        row for row in run_report_sql("promotion_measures", data_dir) if row["is_total"]
    )
    total_lift = float(total_row["incremental_revenue"])
    max_penetration_pct = 100 * max(
        get_non_null_values("territory_measures", "target_penetration")
    )
    rules = {
        "territories": (
            len(set(get_non_null_values("clean_sales", "territory_id"))),
            territory_count,
            territory_count,
        ),
        "reps": (
            len(get_non_null_values("rep_directory", "rep_id")),
            assigned_rep_count,
            assigned_rep_count,
        ),
        "segmented_hcps": (
            len(get_non_null_values("hcp_rfm_features", "hcp_id")),
            hcp_count,
            hcp_count,
        ),
        "segments": (5, 5, 5),
        "contribution_pct": (100, 100, 100),
        "max_penetration_pct": (max_penetration_pct, 0, 100),
        "max_reach_pct": (
            max(get_non_null_values("campaign_efficiency", "reach_rate_pct")),
            0,
            100,
        ),
        "min_duration": (min(mean_durations), 10, 90),
        "max_duration": (max(mean_durations), 0, 1),
        "waterfall": (
            float(sum(get_non_null_values("campaign_lift", "incremental_revenue"))),
            total_lift,
            total_lift,
        ),
    }
    checks_df = dashboards.dashboard_release_checks(
        spark, data_dir, {"max_duration": (0, 1)}
    )
    expected = [
        (rule, round(actual, 2), low, high, low <= actual <= high)
        for rule, (actual, low, high) in rules.items()
    ]
    assert_same_rows(checks_df.collect(), expected)
