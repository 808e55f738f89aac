"""Unit tests for the cleaning rules, using small hand-written inputs."""

from datetime import date
from decimal import Decimal

from rxforge.operators import cleaning
from rxforge.sources import datasets
from tests.support import assert_same_rows, make_df


def test_deduplicates_sales_keeping_lowest_id(spark):
    sale = ("2024-03-05", "Alvora", None, 2, None, 20)
    raw_df = make_df(spark, datasets.RAW_SALES, [(9, *sale), (4, *sale), (9, *sale)])
    expected = [(4, date(2024, 3, 5), "Alvora", None, 2, None, 20)]
    assert_same_rows(cleaning.clean_sales(raw_df).collect(), expected)


def test_clamps_returns_to_zero_without_merging_them(spark):
    returns = [
        (1, "2024-03-05", "A", "T1", -1, 5, -5),
        (2, "2024-03-05", "A", "T1", -2, 5, -10),
    ]
    cleaned_df = cleaning.clean_sales(make_df(spark, datasets.RAW_SALES, returns))
    actual = cleaned_df.select("sale_id", "units_sold", "revenue").collect()
    assert_same_rows(actual, [(1, 0, 0), (2, 0, 0)])


def test_sales_require_drug_revenue_and_valid_date(spark):
    rows = [
        (1, "2024-02-30", "Alvora", "T1", 1, 5, 5),
        (2, "2024-03-05", None, "T1", 1, 5, 5),
        (3, "2024-03-05", "Alvora", "T1", 1, 5, None),
        (4, "2024-03-05", "", None, None, None, 5),
    ]
    cleaned_df = cleaning.clean_sales(make_df(spark, datasets.RAW_SALES, rows))
    assert [row.sale_id for row in cleaned_df.collect()] == [4]


def test_deduplicates_prescriptions_before_dropping_invalid_rows(spark):
    lines = [
        (2, "RX1", "H1", "Alvora", None, "2024-03-05", 3, 2, 6),
        (1, "RX1", "H1", "Alvora", None, "pending", 3, 2, 6),
        (4, "RX2", "H1", "Alvora", None, "2024-03-06", 9, 9, 81),
        (3, "RX2", "H2", "Alvora", None, "2024-03-06", -4, "2.50", 999),
    ]
    cleaned_df = cleaning.clean_prescriptions(
        make_df(spark, datasets.RAW_PRESCRIPTIONS, lines)
    )
    actual = cleaned_df.select(
        "prescription_id", "hcp_id", "quantity", "total_value"
    ).collect()
    assert actual == [("RX2", "H2", 1, Decimal("2.50"))]


def test_fills_hcp_nulls_from_defaults_not_later_records(spark):
    records = [
        {"line_no": 1, "hcp_id": "H1", "years_experience": 75},
        {
            "line_no": 2,
            "hcp_id": "H1",
            "specialty": "Oncology",
            "tier": "Tier 1",
            "city": "Lyon",
        },
        {"line_no": 3, "hcp_id": "H2", "specialty": "", "tier": "Tier 2"},
    ]
    cleaned_df = cleaning.clean_hcps(make_df(spark, datasets.RAW_HCPS, records))
    assert_same_rows(
        cleaned_df.select(
            "hcp_id", "specialty", "tier", "years_experience", "city"
        ).collect(),
        [
            ("H1", "General Practice", "Tier 3", 60, None),
            ("H2", "", "Tier 2", None, None),
        ],
    )


def test_campaign_reach_is_capped_at_target_and_defaults_to_target(spark):
    campaigns = [
        {"campaign_id": "over", "hcps_targeted": 10, "hcps_reached": 12},
        {"campaign_id": "no reach", "hcps_targeted": 10},
        {"campaign_id": "no target", "hcps_reached": 12},
        {"campaign_id": "neither"},
    ]
    cleaned_df = cleaning.clean_campaigns(
        make_df(spark, datasets.RAW_CAMPAIGNS, campaigns)
    )
    reach = dict(cleaned_df.select("campaign_id", "hcps_reached").collect())
    assert reach == {"over": 10, "no reach": 10, "no target": 12, "neither": None}
