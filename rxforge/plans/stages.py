"""Batch pipeline stages. Each stage overwrites its datasets in an output folder."""

import logging
from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rxforge.functions.dates import STRICT_DATE_FORMATS
from rxforge.functions.numbers import total
from rxforge.models import demand_model, segmentation
from rxforge.operators import (
    campaigns,
    demand,
    prescribers,
    profiling,
    quality,
    rep_scores,
    reps,
    sales,
    territories,
)
from rxforge.operators.frames import create_small_dataframe
from rxforge.operators.source_dates import with_standard_dates
from rxforge.plans import lineage
from rxforge.plans.tables import DEMAND_MODEL, SEGMENT_MODEL, SOURCES, Tables
from rxforge.session import run_all, run_concurrently
from rxforge.sources import datasets, filesystem
from rxforge.sources.datasets import Dataset
from rxforge.sources.folders import Folder, output_folder

log = logging.getLogger(__name__)

FEATURE_TABLES = (
    datasets.DEMAND_FEATURES,
    datasets.RFM_FEATURES,
    datasets.REP_FEATURES,
)

_CLEANING_REPORT_SCHEMA = (
    "table_name string, rows_before bigint, rows_repeated bigint, rows_invalid bigint,"
    " rows_after bigint"
)


def run_once(
    output: Folder, stage: str, input_fingerprint: str, run: Callable[[], object]
) -> None:
    """Run a stage unless it has already completed for `input_fingerprint`."""
    marker_path = _completion_marker_path(output, stage)
    if filesystem.exists(output.spark, marker_path):
        if filesystem.read_text(output.spark, marker_path) == input_fingerprint:
            log.info("Stage %s has already finished for these sources", stage)
            return
    log.info("Stage %s starts", stage)
    run()
    filesystem.write_text(output.spark, marker_path, input_fingerprint)
    log.info("Stage %s has finished", stage)


def _mark_incomplete(output: Folder, stage: str) -> None:
    """Clear a stage's completion marker. Call this before modifying any of its output."""
    filesystem.write_text(output.spark, _completion_marker_path(output, stage), "")


def _rebuild_stage(output: Folder, stage: str) -> AbstractContextManager:
    """Mark a stage incomplete and return a context that propagates its feature table's lineage."""
    _mark_incomplete(output, stage)
    return lineage.stamping(
        output,
        stage,
        lineage.read_source_versions(output, *lineage.DEPENDENCIES[stage]),
    )


def _completion_marker_path(output: Folder, stage: str) -> str:
    return output.path(f"_finished/{stage}")


def clean_sources(
    sources: Folder,
    output: Folder,
    names: Iterable[str] = SOURCES,
    file_format: str = "parquet",
    date_formats: Sequence[str] = STRICT_DATE_FORMATS,
) -> DataFrame:
    """Clean and write the named sources, and report the number of rows dropped from each.

    Missing sources are skipped with a warning and omitted from the report.
    """
    if sources.is_output:
        raise ValueError(
            f"{sources.root} holds the output of earlier jobs, not raw sources"
        )
    _mark_incomplete(output, "clean")

    def clean_source(name: str) -> tuple | None:
        raw, cleaned, cleaner = SOURCES[name]
        if not sources.locate(raw):
            log.warning("Skipping %s, which is missing from %s", name, sources.root)
            return None
        df = sources.read(raw)
        version = filesystem.fingerprint(output.spark, sources.locate(raw))
        if tuple(date_formats) != STRICT_DATE_FORMATS:
            df = with_standard_dates(df, date_formats)
            version = f"{version} {date_formats}"
        # Both observations are collected in the write stage to avoid extra passes over the data.
        dedup_obs = Observation()
        valid_obs = Observation()
        deduplicated_df = cleaner.collapse(df).observe(
            dedup_obs, total("copies").alias("delivered"), F.count("*").alias("rows")
        )
        valid_df = cleaner.repair(deduplicated_df).observe(
            valid_obs, F.count("*").alias("rows")
        )
        if file_format == "parquet" and name in datasets.FACT_DATES:
            # Sort by date so that date filters can skip data using Parquet min/max statistics.
            valid_df = valid_df.sortWithinPartitions(datasets.FACT_DATES[name])
        with lineage.stamping(output, name, {name: version}):
            output.write(cleaned.stored_as(file_format), valid_df)
        raw_count = dedup_obs.get["delivered"]
        unique_count = dedup_obs.get["rows"]
        valid_count = valid_obs.get["rows"]
        log.info("Kept %d of the %d rows of %s", valid_count, raw_count, name)
        return (
            name,
            raw_count,
            raw_count - unique_count,
            unique_count - valid_count,
            valid_count,
        )

    report_rows = run_concurrently(output.spark, clean_source, names)
    return create_small_dataframe(
        output.spark, filter(None, report_rows), _CLEANING_REPORT_SCHEMA
    )


def build_features(
    tables: Tables, output: Folder, features: Sequence[Dataset] = FEATURE_TABLES
) -> None:
    """Recompute the feature tables from the cleaned `tables` and write them."""
    _mark_incomplete(output, "features")

    def compute_features(dataset: Dataset) -> DataFrame:
        if dataset == datasets.DEMAND_FEATURES:
            return demand.demand_features(tables.sales)
        if dataset == datasets.RFM_FEATURES:
            rfm_df = prescribers.compute_current_rfm(tables.prescriptions).features
            return prescribers.with_profile(rfm_df, tables.hcps)
        return reps.features(tables.activities, tables.prescriptions, tables.hcps)

    def write_features(dataset: Dataset) -> None:
        with lineage.stamping(
            output, dataset.name, tables.versions(lineage.DEPENDENCIES[dataset.name])
        ):
            output.write(dataset, compute_features(dataset))

    run_concurrently(output.spark, write_features, features)


def segment_hcps(
    output: Folder, segment_count: int = segmentation.SEGMENT_COUNT
) -> None:
    """Fit on the stored RFM features and write the model, segments, summary and metrics."""
    with _rebuild_stage(output, "segments"):
        rfm_df = output.read(datasets.RFM_FEATURES)
        model = segmentation.fit_segments(rfm_df, segment_count)
        model.save(output.spark, output.path(SEGMENT_MODEL))
        segments_df = output.write(datasets.HCP_SEGMENTS, model.assign(rfm_df))
        run_all(
            output.spark,
            lambda: output.write(
                datasets.SEGMENT_SUMMARY, segmentation.summarize_segments(segments_df)
            ),
            lambda: output.write(
                datasets.SEGMENTATION_METRICS,
                segmentation.compute_segmentation_metrics(segments_df, model),
            ),
        )


def forecast_demand(output: Folder, tree_count: int = demand_model.TREES) -> None:
    """Train on stored demand features and write the model, forecasts, metrics and importances."""
    with _rebuild_stage(output, "forecast"):
        spark = output.spark
        split = demand_model.split_by_position(output.read(datasets.DEMAND_FEATURES))
        model = demand_model.train(split, tree_count)
        run_all(
            spark,
            lambda: model.save(spark, output.path(DEMAND_MODEL)),
            lambda: output.write(
                datasets.DEMAND_FORECASTS,
                demand_model.build_holdout_forecasts(model, split),
            ),
            lambda: output.write(
                datasets.TERRITORY_FORECASTS,
                demand_model.territory_forecasts(model, split.rows),
            ),
            lambda: output.write(
                datasets.FEATURE_IMPORTANCE,
                demand_model.feature_importance(spark, model),
            ),
            lambda: output.write(
                datasets.DEMAND_MODEL_METRICS,
                demand_model.compute_metrics(model, split),
            ),
        )


def score_reps(output: Folder) -> None:
    """Score the stored rep features and write the scorecard, top/bottom comparison and summary."""
    with _rebuild_stage(output, "reps"):
        scored_df = rep_scores.with_scores(output.read(datasets.REP_FEATURES))
        scorecard_df = output.write(
            datasets.REP_SCORECARD, rep_scores.with_tiers(scored_df)
        )
        run_all(
            output.spark,
            lambda: output.write(
                datasets.REP_TOP_VS_BOTTOM,
                rep_scores.compare_top_and_bottom(scorecard_df),
            ),
            lambda: output.write(
                datasets.REP_SCORE_SUMMARY, rep_scores.summarize_scores(scorecard_df)
            ),
        )


def generate_kpis(tables: Tables, output: Folder) -> None:
    """Write the executive, territory and promotion KPIs."""
    _mark_incomplete(output, "kpis")
    sales_df = tables.sales
    run_all(
        output.spark,
        lambda: output.write(
            datasets.EXECUTIVE_KPIS,
            sales.executive_kpis(sales_df, tables.prescriptions, tables.hcps),
        ),
        lambda: output.write(
            datasets.TERRITORY_KPIS, territories.kpis(sales_df, tables.territories)
        ),
        lambda: output.write(datasets.PROMOTION_KPIS, campaigns.kpis(tables.campaigns)),
    )


def validate(tables: Tables, output: Folder) -> DataFrame:
    """Write the validation report sections under `validation/` and return the summary metrics."""
    report = output_folder(output.spark, output.path("validation"))
    cleaned_tables = tables.all_cleaned()

    def export_checks_and_metrics() -> DataFrame:
        results_df = quality.summarize_key_checks(
            quality.find_orphan_keys(cleaned_tables)
        )
        key_checks_df = report.export("key_checks", results_df, "csv")
        for check in key_checks_df.where(F.col("status") == "FAIL").collect():
            log.warning(
                "FAIL %s: %d undefined values", check.check_name, check.missing_values
            )
        return report.export(
            "figures",
            profiling.compute_validation_metrics(cleaned_tables, key_checks_df),
            "csv",
        )

    metrics_df, *_ = run_all(
        output.spark,
        export_checks_and_metrics,
        lambda: report.export(
            "drug_price_ranges", sales.price_ranges(tables.sales), "csv"
        ),
        lambda: report.export(
            "rep_variation", reps.summarize_rep_variation(tables.activities), "csv"
        ),
        lambda: report.export(
            "campaign_outcomes", campaigns.outcomes(tables.campaigns), "csv"
        ),
    )
    return metrics_df
