"""Test sketch-based estimates against exact values."""

from collections import defaultdict
from datetime import date

import pytest

from rxforge.plans.prescribers import approx_prescriber_reach
from rxforge.plans.sales import approx_price_quantiles
from tests.support import get_sample_data_dir, run_report_sql


@pytest.fixture(params=["awkward", "large"])
def data_dir(request, awkward_dir):
    """Return the edge-case data directory, or a sample large enough to make the sketches inexact."""
    return awkward_dir if request.param == "awkward" else get_sample_data_dir("sf0.1")


def test_prescriber_reach_is_within_five_percent(spark, data_dir):
    prescribers = defaultdict(list)
    for prescription in run_report_sql("clean_prescriptions", data_dir):
        day = prescription["prescription_date"]
        for drug in (prescription["drug_name"], None):
            for quarter in (date(day.year, (day.month - 1) // 3 * 3 + 1, 1), None):
                prescribers[drug, quarter].append(prescription["hcp_id"])

    estimates = approx_prescriber_reach(spark, data_dir).collect()
    assert len(estimates) == len(prescribers)
    for drug, quarter, prescription_count, reach in estimates:
        assert prescription_count == len(prescribers[drug, quarter])
        assert reach == pytest.approx(len(set(prescribers[drug, quarter])), rel=0.05)


def test_price_quantile_rank_error_is_within_one_percent(spark, data_dir):
    prices_by_drug_year = defaultdict(list)
    for sale in run_report_sql("clean_sales", data_dir):
        if sale["unit_price"] is not None:
            prices_by_drug_year[sale["drug_name"], sale["sale_date"].year].append(
                sale["unit_price"]
            )

    quantile_rows = approx_price_quantiles(spark, data_dir).collect()
    assert len(quantile_rows) == len(prices_by_drug_year)
    for drug, year, count, min_price, max_price, *quantiles in quantile_rows:
        prices = prices_by_drug_year[drug, year]
        assert (count, min_price, max_price) == (len(prices), min(prices), max(prices))
        for probability, estimate in zip(
            (0.05, 0.25, 0.5, 0.75, 0.95), quantiles, strict=True
        ):
            assert (
                sum(price < estimate for price in prices) / count <= probability + 0.01
            )
            assert (
                sum(price <= estimate for price in prices) / count >= probability - 0.01
            )
