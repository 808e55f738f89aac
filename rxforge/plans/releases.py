"""Refresh the dashboards' data as a whole, and publish it only if it passes its checks.

An output folder holds `builds/<sources>` with the batch for each state of the sources,
`versions/<version>` with the pages, and under `releases` an empty, numbered file for each time
that a version was published. Creating that file is the one step that changes what readers see.
"""

import hashlib
import json
import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxforge.functions.numbers import to_money, sum_money
from rxforge.measures.release import Bound
from rxforge.operators.frames import union_all
from rxforge.plans import batch, dashboards, stages
from rxforge.plans.tables import SOURCES
from rxforge.session import run_all, run_concurrently
from rxforge.sources import datasets, filesystem
from rxforge.sources.folders import Folder, output_folder

log = logging.getLogger(__name__)

# The reports of a version, each with a column whose sum vouches for its content.
CONTROL_COLUMNS = {
    dashboards.calendar_dimension: "sale_count",
    dashboards.executive_measures: "total_revenue",
    dashboards.territory_measures: "total_rx_value",
    dashboards.hcp_measures: "total_rx_value",
    dashboards.rep_measures: "total_activities",
    dashboards.promotion_measures: "incremental_revenue",
    dashboards.forecast_measures: "latest_actual_units",
    dashboards.forecast_vs_actual_by_month: "history_units",
    dashboards.dashboard_release_checks: "passed",
}

# These need the cleaned tables alone, and so do not have to wait for features and models.
_NON_MODEL_REPORTS = (
    dashboards.calendar_dimension,
    dashboards.executive_measures,
    dashboards.territory_measures,
    dashboards.rep_measures,
    dashboards.promotion_measures,
)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bounds: Mapping[str, tuple[Bound, Bound]] | None = None,
) -> DataFrame:
    """Rebuild all dashboard pages as one version, and publish it if every release check passes.

    The version is stored either way. Returns each dataset's rows and control total, and whether it
    was `released`. `bounds` are those of `dashboard_release_checks`.
    """
    sources = Folder(spark, data_dir)
    output = output_folder(spark, output_dir)
    inputs = filesystem.fingerprint(
        spark, *(sources.require(s.raw) for s in SOURCES.values())
    )
    rules = hashlib.sha256(
        json.dumps(dict(bounds or {}), sort_keys=True).encode()
    ).hexdigest()
    name = f"{inputs}-{rules[:8]}"
    version = output_folder(spark, output.path(f"versions/{name}"))
    build = output_folder(spark, output.path(f"builds/{inputs}"))
    stages.run_once(
        version,
        "dashboards",
        name,
        lambda: _build_release(sources, inputs, build, version, bounds),
    )

    failures = (
        _read_dashboard_page(version, "dashboard_release_checks")
        .where(~F.col("passed"))
        .collect()
    )
    for rule, actual, low, high, _ in failures:
        log.warning("FAIL %s: %s is not between %s and %s", rule, actual, low, high)
    releases = _list_published_versions(output)
    if not failures and releases[-1:] != [name]:
        filesystem.write_text(
            spark, output.path(f"releases/{len(releases):08d}_{name}"), ""
        )
    return union_all(
        _read_dashboard_page(version, report.__name__).agg(
            F.lit(report.__name__).alias("dataset"),
            F.count("*").alias("row_count"),
            sum_money(to_money(column)).alias("control_total"),
            F.lit(not failures).alias("released"),
        )
        for report, column in CONTROL_COLUMNS.items()
    )


def published_dashboard(
    spark: SparkSession, output_dir: str, dataset: str
) -> DataFrame:
    """One `dataset` of the version that `dashboard_refresh` has published last."""
    output = Folder(spark, output_dir)
    releases = _list_published_versions(output)
    if not releases:
        raise FileNotFoundError(
            f"No version in {output_dir} has passed its release checks"
        )
    return _read_dashboard_page(
        Folder(spark, output.path(f"versions/{releases[-1]}")), dataset
    )


def _build_release(
    sources: Folder, inputs: str, build: Folder, version: Folder, bounds: Mapping | None
) -> None:
    spark = version.spark

    def store(report: Callable[..., DataFrame]) -> None:
        options = (
            {"bounds": bounds} if report is dashboards.dashboard_release_checks else {}
        )
        version.export(report.__name__, report(spark, build.root, **options))

    def store_models_and_their_reports() -> None:
        batch.full_analytics_run(spark, sources.root, build.root)
        reports = [
            report for report in CONTROL_COLUMNS if report not in _NON_MODEL_REPORTS
        ]
        run_concurrently(spark, store, reports)

    # The batch finds this stage finished, and goes on from there.
    stages.run_once(
        build, "clean", inputs, lambda: stages.clean_sources(sources, build)
    )
    run_all(
        spark,
        store_models_and_their_reports,
        lambda: run_concurrently(spark, store, _NON_MODEL_REPORTS),
    )
    for dataset in (datasets.DEMAND_MODEL_METRICS, datasets.FEATURE_IMPORTANCE):
        version.write(dataset.stored_as("parquet"), build.read(dataset))


def _read_dashboard_page(version: Folder, name: str) -> DataFrame:
    return version.spark.read.parquet(version.path(f"{name}.parquet"))


def _list_published_versions(output: Folder) -> list[str]:
    """The versions that have been published, from the first to the current one."""
    marks = sorted(filesystem.glob(output.spark, output.path("releases/*")))
    return [mark.rpartition("_")[2] for mark in marks]
