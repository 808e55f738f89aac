"""Test reports end to end on small raw inputs against hand-calculated results."""

from datetime import date

import pytest

from rxforge.cli import COMMANDS
from rxforge.models.demand_model import compare_with_history
from rxforge.plans.tables import SOURCES
from rxforge.sources import datasets
from tests.support import assert_same_rows, make_df, write_source


@pytest.fixture
def report(spark, tmp_path):
    """Run a command on the given raw rows, adding row numbers as needed. Other sources are empty."""

    def run_report(name, **rows_by_table):
        for table, source in SOURCES.items():
            rows = rows_by_table.get(table, [])
            needs_row_number = table != "promotion_campaigns"
            numbered_rows = [(row_number, *row) for row_number, row in enumerate(rows)]
            write_source(
                tmp_path, source.raw, numbered_rows if needs_row_number else rows
            )
        return COMMANDS[name](spark, str(tmp_path)).collect()

    return run_report


def sale(sale_date, revenue, territory="T1", drug="Alvora", units=1):
    return sale_date, drug, territory, units, 1, revenue


def prescription(rx_id, hcp_id, rx_date, total_value):
    return rx_id, hcp_id, "Alvora", "Statin", rx_date, 1, total_value


def hcp(name, territory="T1", tier="Tier 1"):
    return name, None, None, "Oncology", tier, 5, None, None, "NY", territory


def make_activity_row(
    rep_id,
    territory,
    hcp_id,
    activity_date,
    kind="Visit",
    minutes=None,
    samples=None,
    outcome=None,
):
    return (
        rep_id,
        f"Rep {rep_id}",
        territory,
        hcp_id,
        kind,
        activity_date,
        minutes,
        samples,
        outcome,
    )


def territory(name, quota):
    return name, None, "North", None, 1, 1, quota


def test_campaign_observed_lift(report):
    revenues = {
        "02-27": 999,
        "02-28": 10,
        "03-01": 30,
        "03-02": 20,
        "03-04": 40,
        "03-05": 999,
    }
    rows = report(
        "campaign_observed_lift",
        promotion_campaigns=[
            ("C1", None, "Alvora", None, "2024-03-02", "2024-03-04"),
            ("backwards", None, "Alvora", None, "2024-03-04", "2024-03-02"),
        ],
        pharma_sales=[sale(f"2024-{day}", revenue) for day, revenue in revenues.items()]
        + [sale("2024-03-03", 999, drug="Brexin")],
        prescriptions=[prescription("RX1", "H1", "2024-03-04", 5)],
    )
    assert rows == [("C1", "Alvora", 3, 40, 60, 0, 1, 50.0, None)]


def test_hcp_growth_targets(report):
    value_by_hcp = {"H2": 10, "H3": 31, "H4": 100, "other tier": 1}
    rows = report(
        "hcp_growth_targets",
        hcp_master=[
            *map(hcp, ["H1", "H2", "H3", "H4"]),
            hcp("other tier", tier="Tier 2"),
        ],
        prescriptions=[
            prescription(h, h, "2024-01-01", value) for h, value in value_by_hcp.items()
        ],
        rep_activity=[
            make_activity_row("R1", "T9", "H2", day)
            for day in ("2024-05-05", "2024-02-02")
        ],
    )
    assert sorted(rows) == [
        ("T1", 1, "H1", "Oncology", "Tier 1", 0, 20.5, 20.5, None),
        ("T1", 2, "H2", "Oncology", "Tier 1", 10, 20.5, 10.5, date(2024, 5, 5)),
    ]


def test_busy_territories_below_quota(report):
    rows = report(
        "busy_territories_below_quota",
        territories=[territory(name, 100) for name in ("T1", "T2", "T3")],
        pharma_sales=[sale("2024-01-01", 60), sale("2025-12-31", 100, "T2")],
        rep_activity=[
            *(
                make_activity_row("R1", "T1", "H1", day)
                for day in ("2024-01-01", "2025-12-31", "2026-01-01")
            ),
            make_activity_row("R2", "T1", "H1", "2024-06-01"),
            make_activity_row("R3", "T2", "H1", "2024-06-01"),
        ],
    )
    assert sorted(rows) == [
        ("T1", "North", 60, "Below Quota", 3, 2, 20.0, 1.0, True),
        ("T2", "North", 100, "At/Above Quota", 1, 1, 100.0, 1.0, False),
        ("T3", "North", 0, "Below Quota", 0, 0, None, 1.0, False),
    ]


def test_rep_features(report):
    (row,) = report(
        "rep_features",
        hcp_master=[*map(hcp, ["H1", "H2", "H3"]), hcp("H4", "T2")],
        prescriptions=[prescription(h, h, "2024-01-01", 600) for h in ("H3", "H4")],
        rep_activity=[
            make_activity_row(
                "R1", None, "H1", "2024-01-01", "Visit", 10, 2, "Positive"
            ),
            make_activity_row(
                "R1", "T1", "H1", "2024-01-01", "Visit", 15, -1, "Follow-up Required"
            ),
            make_activity_row("R1", "T2", "H2", "2024-01-02", "Phone Call", None, 3),
            make_activity_row("R1", "T2", None, "2024-01-02", None),
        ],
    )
    assert row[:8] == ("R1", "Rep R1", "T1", 3, 2, 1, 0, 0)
    assert row[8:] == (2, 12.5, 5, 1, 1, 2, 0.3333, 1.5, 600, 99.99, 3, 66.67)


def test_promotion_kpis(report):
    metrics_by_campaign = {
        "gain": (300, 8, 9, 3, 10, 100, 700),
        "free": (-5, 0, 0, 0, 0, 10, 12),
        "loss": (300, 3, 1, 8, 7, 200, 100),
        "unknown": (300, 3, 1, 8, None, 200, None),
    }
    campaigns = [
        (name, *[None] * 5, *metrics) for name, metrics in metrics_by_campaign.items()
    ]
    rows = report("promotion_kpis", promotion_campaigns=campaigns)
    assert {row.campaign_id: row[4:] for row in rows} == {
        "gain": (300, 7, 233.33, 600, 2.0, 42.86, 100.0, 1),
        "free": (0, 0, 0.0, 2, 2.0, 0.0, 0.0, 1),
        "loss": (300, -1, -12.5, -100, -0.3333, 300.0, 33.33, 2),
        "unknown": (300, None, None, None, None, None, 33.33, None),
    }


def test_source_profile(report):
    rows = report(
        "source_profile",
        pharma_sales=[
            sale(f"2024-01-0{day}", revenue) for revenue, day in enumerate((1, 1, 2, 3))
        ],
        rep_activity=[
            make_activity_row("R1", territory_id, "H1", "2024-02-02")
            for territory_id in (None, "T1", "T2")
        ],
    )
    expected = [
        ("pharma_sales.drug_name", "Alvora", 4),
        ("pharma_sales.sale_date", "2024-01-01", 2),
        ("pharma_sales.sale_date", "2024-01-03", 1),
        ("rep_activity.activity_type", "Visit", 3),
        ("rep_activity.outcome", None, 3),
        ("rep_activity.activity_date", "2024-02-02", 3),
        ("reps.territory_id", "T1", 1),
    ]
    assert_same_rows(rows, expected)


def test_demand_seasonality(report):
    # 10 units per month, except 20 in January and no sales in June.
    units_by_month = {month: 10 for month in range(2, 13) if month != 6} | {1: 20}
    sales = [
        sale(f"{year}-{month:02d}-15", 1, units=units)
        for year in (2023, 2024)
        for month, units in units_by_month.items()
    ]
    rows = report(
        "demand_seasonality", pharma_sales=[*sales, sale("2024-01-01", 1, drug="New")]
    )
    by_drug_month = {row[:2]: row[2:] for row in rows}
    assert len(rows) == 25
    assert by_drug_month["Alvora", date(2023, 6, 1)] == (0, None, 0.0, None)
    assert by_drug_month["Alvora", date(2023, 7, 1)] == (10, 10.0, 1.0, 10.0)
    assert by_drug_month["Alvora", date(2024, 1, 1)] == (20, 10.0, 2.0, 10.0)
    assert by_drug_month["New", date(2024, 1, 1)] == (1, None, None, None)


def test_forecast_against_history(spark):
    march, april = date(2024, 3, 1), date(2024, 4, 1)
    panel = [("A", "T1", march, 10), ("A", "T2", march, 5), ("A", "T3", march, 2)]
    holdout_forecasts = [("A", "T2", march, 0, 5, 9), ("A", "T3", march, 1, 2, 1)]
    comparison = compare_with_history(
        make_df(spark, datasets.DEMAND_PANEL, [*panel, ("A", "T1", april, 4)]),
        make_df(spark, datasets.DEMAND_FORECASTS, holdout_forecasts),
    )
    expected = [
        ("A", march, 17, 2, 7, 10, 3, 20),
        ("A", april, 4, 0, None, None, None, 4),
    ]
    assert sorted(comparison.collect()) == expected
