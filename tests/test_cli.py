from datetime import date

import pytest

from rxforge import cli
from rxforge.sources.folders import output_folder
from tests.support import read_csv_records, run_report_sql


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.COMMANDS)


def test_help_handles_percent_sign_in_command_description(capsys):
    def discount(spark):
        """Take 5% off."""

    with pytest.raises(SystemExit):
        cli.main(["--help"], {"discount": discount})
    assert "Take 5% off." in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "name", "value"),
    [
        ("quota_attainment raw --start 2025-01-01", "start", date(2025, 1, 1)),
        ("top_reps raw --count 3", "count", 3),
        ("warehouse_load raw tables --replace", "replace", True),
        ("hcp_profile_slice raw --tiers", "tiers", []),
        ("ad_hoc_measures raw --by region tier", "by", ["region", "tier"]),
        ('ad_hoc_measures raw --where {"year":[2025]}', "where", {"year": [2025]}),
        ("hcp_segmentation raw --output-dir out", "output_dir", "out"),
        ("clean_all_sources raw --file-format parquet", "file_format", "parquet"),
    ],
)
def test_parses_options_by_type(arguments, name, value):
    assert getattr(cli.build_parser().parse_args(arguments.split()), name) == value


def test_prints_report_in_requested_sort_order(spark, sample_dir, capsys):
    cli.main(
        ["brand_revenue_share", sample_dir, "--sort", "revenue:desc", "--show", "1"]
    )
    top_brand = max(
        run_report_sql("brand_revenue_share", sample_dir),
        key=lambda brand: brand["revenue"],
    )
    assert f"|{top_brand['revenue']}" in capsys.readouterr().out


def test_saves_all_rows_regardless_of_show_limit(spark, sample_dir, tmp_path):
    cli.main(["campaign_lift", sample_dir, "--show", "1", "--save-to", str(tmp_path)])
    saved_rows = read_csv_records(tmp_path / "campaign_lift.csv")
    assert len(saved_rows) == len(run_report_sql("campaign_lift", sample_dir))


def test_require_option_fails_command_only_if_a_check_fails(
    spark, empty_dir, awkward_dir
):
    cli.main(["orphan_row_checks", empty_dir, "--require", "passed"])
    with pytest.raises(SystemExit, match="passed is not true"):
        cli.main(["orphan_row_checks", awkward_dir, "--require", "passed"])


def test_reports_missing_source_without_traceback(spark, tmp_path):
    with pytest.raises(SystemExit, match="holds no dataset pharma_sales"):
        cli.main(["executive_scorecard", str(tmp_path)])


def test_rejects_saving_result_over_its_input(spark, tmp_path):
    output = output_folder(spark, tmp_path)
    with pytest.raises(SystemExit, match="in use by this command"):
        cli.main(["territory_forecasts", output.root, "--save-to", f"{output.root}/"])
