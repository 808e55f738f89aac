"""Cleaned tables and source data quality reports."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxforge.operators import profiling, quality
from rxforge.plans.tables import SOURCES, Tables
from rxforge.session import checkpoint_with_metrics
from rxforge.sources.datasets import DRUG_REFERENCE
from rxforge.sources.folders import Folder

log = logging.getLogger(__name__)


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid sales (keeping the lowest ID), parse dates and clip returns to 0."""
    return Tables(spark, data_dir).sales


def clean_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each prescription's first record if it is valid, and recompute its value."""
    return Tables(spark, data_dir).prescriptions


def clean_rep_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid rep activities (keeping the lowest ID) and bound durations and samples."""
    return Tables(spark, data_dir).activities


def clean_hcps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each HCP's first master record, clip experience and fill missing specialty and tier."""
    return Tables(spark, data_dir).hcps


def clean_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each territory's first record and enforce a non-negative quota and rep count."""
    return Tables(spark, data_dir).territories


def clean_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all campaigns with parsed dates, non-negative budgets and reach capped at target."""
    return Tables(spark, data_dir).campaigns


def constraint_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that violate each primary key, not-null and unique constraint."""
    folder = Folder(spark, data_dir)
    raw_datasets = [DRUG_REFERENCE, *(source.raw for source in SOURCES.values())]
    return quality.count_constraint_violations(
        {dataset.name: folder.read(dataset) for dataset in raw_datasets}
    )


def orphan_row_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that reference a missing territory or HCP, per foreign key."""
    folder = Folder(spark, data_dir)
    table_names = quality.get_required_tables(quality.LOAD_CHECKS)
    return quality.orphan_rows(
        {name: folder.read(SOURCES[name].raw) for name in table_names}
    )


def orphan_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find territory, HCP and drug keys in the cleaned tables that have no parent record.

    Also logs the consistency gate result. Use `consistency_gate` to get that result as a row.
    """
    orphan_keys, failures = checkpoint_with_metrics(
        quality.find_orphan_keys(Tables(spark, data_dir).all_cleaned()),
        count=F.count_if("fails_gate"),
    )
    if failures["count"]:
        log.warning(
            "The data is INCONSISTENT: %d key values fail the gate", failures["count"]
        )
    else:
        log.info("The data is consistent")
    return orphan_keys


def foreign_key_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PASS or FAIL for each of the seven foreign keys, with its orphan values and rows."""
    return quality.summarize_key_checks(
        quality.find_orphan_keys(Tables(spark, data_dir).all_cleaned())
    )


def consistency_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity of HCPs, activities and prescriptions; return one result row."""
    tables = Tables(spark, data_dir)
    cleaned_tables = {
        name: tables.cleaned(name)
        for name in quality.get_required_tables(quality.GATE_CHECKS)
    }
    return quality.evaluate_quality_gate(
        quality.find_orphan_keys(cleaned_tables, quality.GATE_CHECKS)
    )


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile categorical value frequencies, HCP and rep counts per territory, and date ranges."""
    return profiling.profile_values(Tables(spark, data_dir).all_cleaned())
