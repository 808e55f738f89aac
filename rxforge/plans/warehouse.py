"""Jobs that load files into the warehouse and validate its contents.

The warehouse is the catalog database `database`, with its tables under `warehouse_dir`.
"""

import logging
from collections.abc import Callable, Iterable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxforge.functions.dates import STRICT_DATE_FORMATS
from rxforge.functions.numbers import total
from rxforge.operators import quality
from rxforge.operators.frames import count_table_rows, create_small_dataframe, union_all
from rxforge.plans.tables import SOURCES
from rxforge.session import run_concurrently
from rxforge.sources import datasets, deliveries
from rxforge.sources.datasets import Dataset
from rxforge.sources.delivered_csv import SOURCE_FILE_COLUMN
from rxforge.sources.folders import Folder
from rxforge.sources.jdbc import JdbcDatabase
from rxforge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Result = TypeVar("Result")

DEFAULT_DATABASE = "commercial"

# Tables are loaded in phases so that parent tables finish loading before their children start.
LOAD_PHASES = (
    ("drug_reference", "territories"),
    ("hcp_master",),
    ("pharma_sales", "rep_activity", "prescriptions", "promotion_campaigns"),
)
CORE_LOAD_PHASES = (
    ("territories",),
    ("hcp_master",),
    ("prescriptions", "rep_activity", "promotion_campaigns"),
)

_CATALOG = {"drug_reference": datasets.DRUG_REFERENCE}
RAW_TABLES = _CATALOG | {name: source.raw for name, source in SOURCES.items()}
CLEANED_TABLES = _CATALOG | {name: source.cleaned for name, source in SOURCES.items()}

APPENDED_OUTPUTS = (
    datasets.DEMAND_FORECASTS,
    datasets.HCP_SEGMENTS,
    datasets.REP_SCORECARD,
    datasets.TERRITORY_KPIS,
    datasets.PROMOTION_KPIS,
)
SYNCED_OUTPUTS = {
    "pharma_sales": datasets.SALES,
    "drug_reference": datasets.DRUG_REFERENCE,
    "demand_features": datasets.DEMAND_FEATURES,
    "hcp_rfm_features": datasets.RFM_FEATURES,
    "rep_features": datasets.REP_FEATURES,
    "demand_forecasts": datasets.DEMAND_FORECASTS,
    "territory_forecasts": datasets.TERRITORY_FORECASTS,
    "hcp_segments": datasets.HCP_SEGMENTS,
    "segment_summary": datasets.SEGMENT_SUMMARY,
    "public_feature_importance": datasets.FEATURE_IMPORTANCE,
}

# Tables previewed during an audit, mapped to the sort column used to select their first rows.
PREVIEW_SORT_KEYS = {
    "territories": "territory_id",
    "hcp_segments": "hcp_id",
    "demand_forecasts": "observation",
}


def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    database: str = DEFAULT_DATABASE,
    replace: bool = False,
    date_formats: Sequence[str] = STRICT_DATE_FORMATS,
) -> DataFrame:
    """Load the seven raw sources, uncleaned but with parsed dates, and check their foreign keys.

    Rows are appended unless `replace` is set. Files are identified by content hash and never
    appended twice. Dates that match none of the `date_formats` become null. Missing sources are
    skipped with a warning and reported with 0 rows.
    """
    folder = Folder(spark, data_dir)
    warehouse = Warehouse(spark, database, warehouse_dir)

    def load_table(table: str) -> DataFrame:
        dataset = RAW_TABLES[table]
        if _load(folder, dataset, warehouse, table, replace, date_formats) is not None:
            return warehouse.read(table)
        empty_df = quality.with_typed_dates(
            create_small_dataframe(spark, [], dataset.schema)
        )
        warehouse.create(table, like=empty_df)
        return empty_df

    loaded_tables = _run_in_phases(spark, load_table, LOAD_PHASES)
    checks_df = quality.orphan_rows(
        {table: warehouse.read(table) for table in loaded_tables}
    )
    failed_checks = {
        row.check_name: row.orphan_rows for row in checks_df.collect() if not row.passed
    }
    if failed_checks:
        log.warning("Foreign keys FAIL; orphan rows by check: %s", failed_checks)
    else:
        log.info("Foreign keys PASS")
    return union_all(
        _summarize_load(table, load_order, df)
        for load_order, (table, df) in enumerate(loaded_tables.items(), 1)
    )


def _summarize_load(table: str, load_order: int, rows: DataFrame) -> DataFrame:
    date_columns = [name for name, data_type in rows.dtypes if data_type == "date"]
    null_date = F.lit(None).cast("date")
    return rows.agg(
        F.lit(table).alias("table_name"),
        F.lit(load_order).alias("load_order"),
        F.count("*").alias("rows_loaded"),
        (F.count("*") * len(date_columns) - sum(map(F.count, date_columns))).alias(
            "null_dates"
        ),
        F.array_min(F.array(null_date, *map(F.min, date_columns))).alias("first_date"),
        F.array_max(F.array(null_date, *map(F.max, date_columns))).alias("last_date"),
    )


def warehouse_replace_core(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Overwrite the five core tables with the cleaned files in `data_dir` and report row counts."""
    folder = Folder(spark, data_dir)
    warehouse = Warehouse(spark, database, warehouse_dir)
    for phase in CORE_LOAD_PHASES:
        for table in phase:
            folder.require(CLEANED_TABLES[table])

    def replace_table(table: str) -> tuple[int, int]:
        previous_count = warehouse.count(table) or 0
        _load(folder, CLEANED_TABLES[table], warehouse, table, replace=True)
        return previous_count, warehouse.count(table)

    counts = _run_in_phases(spark, replace_table, CORE_LOAD_PHASES)
    rows = [
        (table, load_order, *counts[table])
        for load_order, table in enumerate(counts, 1)
    ]
    schema = "table_name string, load_order int, rows_before bigint, rows_after bigint"
    return create_small_dataframe(spark, rows, schema)


def warehouse_sync_outputs(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    database: str = DEFAULT_DATABASE,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Publish cleaned sales, the drug catalog, features and model outputs, replacing old tables.

    The drug catalog is read from `catalog_dir` if provided. A table that fails is reported
    and does not prevent the others from being published.
    """
    warehouse = Warehouse(spark, database, warehouse_dir)

    def publish_table(table: str) -> tuple:
        folder = Folder(
            spark, catalog_dir if catalog_dir and table in _CATALOG else data_dir
        )
        try:
            row_count = _load(
                folder, SYNCED_OUTPUTS[table], warehouse, table, replace=True
            )
        except Exception:
            log.exception("Could not publish %s", table)
            return table, "FAILED", None
        return (
            table,
            "SKIPPED" if row_count is None else "SUCCESS",
            warehouse.count(table),
        )

    rows = run_concurrently(spark, publish_table, SYNCED_OUTPUTS)
    return create_small_dataframe(
        spark, rows, "table_name string, status string, row_count bigint"
    )


def warehouse_append_outputs(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Idempotently append the forecasts, segments, rep scores and KPIs found in `data_dir`.

    Each output is identified by a hash of all its rows, so identical output is not appended again.
    """
    folder = Folder(spark, data_dir)
    warehouse = Warehouse(spark, database, warehouse_dir)

    def append_dataset(dataset: Dataset) -> tuple:
        row_count = _load(
            folder, dataset, warehouse, dataset.name, replace=False, as_one_file=True
        )
        return (
            dataset.name,
            APPENDED_OUTPUTS.index(dataset) + 1,
            row_count is None,
            row_count or 0,
        )

    rows = run_concurrently(spark, append_dataset, APPENDED_OUTPUTS)
    schema = "table_name string, load_order int, skipped boolean, rows_loaded bigint"
    return create_small_dataframe(spark, rows, schema)


def warehouse_audit(
    spark: SparkSession, warehouse_dir: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Count rows per warehouse table and orphan rows for three foreign keys, and log previews."""
    warehouse = Warehouse(spark, database, warehouse_dir)
    tables = {name: warehouse.read(name) for name in warehouse.table_names()}
    if not tables:
        log.warning("The warehouse %s is empty", database)
        return create_small_dataframe(
            spark, [], "section string, item string, row_count bigint"
        )

    for preview in warehouse_previews(spark, warehouse_dir, database).collect():
        log.info("Preview of %s: %s", preview.table_name, preview.record)
    sections = [
        count_table_rows(tables).selectExpr(
            "'table' AS section", "table_name AS item", "row_count"
        )
    ]
    if checks := quality.filter_applicable_checks(quality.AUDIT_CHECKS, tables):
        orphan_counts_df = quality.orphan_rows(tables, checks)
        sections.append(
            orphan_counts_df.selectExpr(
                "'orphans' AS section", "check_name AS item", "orphan_rows AS row_count"
            )
        )
    return union_all(sections)


def warehouse_previews(
    spark: SparkSession,
    warehouse_dir: str,
    database: str = DEFAULT_DATABASE,
    rows: int = 3,
) -> DataFrame:
    """Return the first `rows` records of the territory, segment and forecast tables as JSON."""
    warehouse = Warehouse(spark, database, warehouse_dir)
    previews = [
        warehouse.read(table)
        .orderBy(sort_key)
        .limit(rows)
        .select(
            F.lit(table).alias("table_name"), F.to_json(F.struct("*")).alias("record")
        )
        for table, sort_key in PREVIEW_SORT_KEYS.items()
        if warehouse.has(table)
    ]
    return union_all(
        [
            create_small_dataframe(spark, [], "table_name string, record string"),
            *previews,
        ]
    )


def reconcile_row_counts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    database: str = DEFAULT_DATABASE,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Compare row counts between each cleaned file and its table to detect stale loads.

    The drug catalog is read from `catalog_dir` if provided. A missing file or table has a null
    count and is reported as a mismatch.
    """
    warehouse = Warehouse(spark, database, warehouse_dir)

    def compare_counts(table: str) -> tuple:
        folder = Folder(
            spark, catalog_dir if catalog_dir and table in _CATALOG else data_dir
        )
        dataset = CLEANED_TABLES[table]
        source_count = folder.read(dataset).count() if folder.locate(dataset) else None
        target_count = warehouse.count(table)
        if source_count is None or target_count is None:
            log.warning(
                "The %s of %s is missing",
                "file" if source_count is None else "table",
                table,
            )
        matches = source_count is not None and source_count == target_count
        return table, source_count, target_count, "MATCH" if matches else "MISMATCH"

    rows = run_concurrently(spark, compare_counts, CLEANED_TABLES)
    all_match = all(status == "MATCH" for *_, status in rows)
    schema = "table_name string, file_rows bigint, table_rows bigint, status string"
    return create_small_dataframe(spark, rows, schema).withColumn(
        "all_match", F.lit(all_match)
    )


def warehouse_export(
    spark: SparkSession,
    warehouse_dir: str,
    jdbc_url: str,
    database: str = DEFAULT_DATABASE,
    tables: Sequence[str] = (),
    connections: int = 8,
) -> DataFrame:
    """Export the warehouse `tables` (all by default) over JDBC and reconcile their row counts.

    A task that is retried after committing inserts duplicate rows, which is reported as a
    MISMATCH. Re-export the table to fix it.
    """
    warehouse = Warehouse(spark, database, warehouse_dir)
    target = JdbcDatabase(spark, jdbc_url, connections)

    def export_table(table: str) -> tuple:
        target.replace(table, warehouse.read(table))
        source_count = warehouse.count(table)
        target_count = target.count(table)
        return (
            table,
            source_count,
            target_count,
            "MATCH" if source_count == target_count else "MISMATCH",
        )

    schema = "table_name string, table_rows bigint, exported_rows bigint, status string"
    return create_small_dataframe(
        spark, map(export_table, tables or warehouse.table_names()), schema
    )


def _load(
    folder: Folder,
    dataset: Dataset,
    warehouse: Warehouse,
    table: str,
    replace: bool,
    date_formats: Sequence[str] = STRICT_DATE_FORMATS,
    as_one_file: bool = False,
) -> int | None:
    """Idempotently load a dataset and return its row count, or None if the dataset is missing."""
    if folder.locate(dataset) is None:
        log.warning("Skipping %s, which is missing from %s", dataset.name, folder.root)
        return None
    df = folder.read_with_file(dataset)
    # Exclude reader-generated arrival numbers from the digest, since they depend on other files.
    content_df = (
        folder.read_with_file(dataset.without_arrival_numbers())
        if dataset.defaults
        else df
    )
    if as_one_file:
        df = content_df = df.withColumn(SOURCE_FILE_COLUMN, F.lit(dataset.name))
    use_json_digests = not replace and deliveries.has_json_digests(warehouse, table)
    digests_df = deliveries.compute_file_digests(content_df, use_json_digests)
    write_table = deliveries.replace_all if replace else deliveries.append_unseen
    write_table(
        warehouse, table, quality.with_typed_dates(df, date_formats), digests_df
    )
    return digests_df.agg(total("row_count")).first()[0]


def _run_in_phases(
    spark: SparkSession, action: Callable[[str], Result], waves: Iterable[Iterable[str]]
) -> dict[str, Result]:
    results = {}
    for phase in waves:
        results.update(zip(phase, run_concurrently(spark, action, phase)))
    return results
