"""Test how dashboard versions are stored and when they are published."""

import shutil

import pytest

from rxforge.measures.release import DEFAULT_BOUNDS
from rxforge.models import demand_model
from rxforge.plans import dashboards, releases
from rxforge.sources import datasets
from tests.support import (
    assert_same_rows,
    read_source_rows,
    run_report_sql,
    write_source,
)

PERMISSIVE_BOUNDS = dict.fromkeys(DEFAULT_BOUNDS, (-1e15, 1e15))


@pytest.mark.slow
def test_version_is_published_only_if_release_checks_pass(
    spark, sample_dir, tmp_path, monkeypatch, caplog
):
    # Publishing does not depend on model accuracy, so train only two trees.
    original_train = demand_model.train
    monkeypatch.setattr(
        demand_model, "train", lambda split, _: original_train(split, 2)
    )
    # The sample files may be read-only, so copy their contents without their permissions.
    source_dir = shutil.copytree(
        sample_dir, tmp_path / "raw", copy_function=shutil.copyfile
    )
    output_dir = str(tmp_path / "dashboards")

    def refresh(bounds):
        rows = releases.dashboard_refresh(
            spark, str(source_dir), output_dir, bounds
        ).collect()
        return {row.dataset: row for row in rows}

    def count_published_activities():
        rep_measures_df = releases.published_dashboard(
            spark, output_dir, "rep_measures"
        )
        return sum(row.total_activities for row in rep_measures_df.collect())

    with pytest.raises(FileNotFoundError, match="No version"):
        count_published_activities()
    first_run = refresh(PERMISSIVE_BOUNDS)
    activity_count = len(run_report_sql("clean_rep_activity", sample_dir))
    total_units = sum(
        row["units_sold"] for row in run_report_sql("monthly_demand_panel", sample_dir)
    )
    assert len(first_run) == 9 and first_run["dashboard_release_checks"][1:] == (
        10,
        10,
        True,
    )
    assert (
        first_run["rep_measures"].control_total
        == count_published_activities()
        == activity_count
    )
    assert first_run["forecast_vs_actual_by_month"].control_total == total_units
    assert (
        releases.published_dashboard(spark, output_dir, "feature_importance").count()
        == 14
    )
    assert_same_rows(refresh(PERMISSIVE_BOUNDS).values(), first_run.values())

    activity_subset = read_source_rows(sample_dir, datasets.RAW_ACTIVITIES)[:100]
    write_source(source_dir, datasets.RAW_ACTIVITIES, activity_subset)
    failed_run = refresh(PERMISSIVE_BOUNDS | {"segments": (6, 6)})
    assert failed_run["dashboard_release_checks"][1:] == (10, 9, False)
    assert failed_run["rep_measures"].control_total == len(
        run_report_sql("clean_rep_activity", str(source_dir))
    )
    assert "FAIL segments: 5.0 is not between 6.0 and 6.0" in caplog.text
    assert count_published_activities() == activity_count
