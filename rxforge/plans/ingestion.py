"""Ingestion jobs for external feeds: registry pages, distributor files and pharmacy reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxforge.functions.dates import DATE_FORMATS
from rxforge.operators.frames import union_all
from rxforge.operators.source_dates import date_readings, with_standard_dates
from rxforge.session import checkpoint, run_all, run_concurrently
from rxforge.sources import datasets, distributor_files, outlet_units, registry_pages
from rxforge.sources.folders import Folder, output_folder
from rxforge.sources.landed_files import read_feed

DATED_SOURCES = (
    datasets.RAW_SALES,
    datasets.RAW_PRESCRIPTIONS,
    datasets.RAW_ACTIVITIES,
    datasets.RAW_CAMPAIGNS,
    datasets.OUTLET_MONTHLY_UNITS,
    datasets.OUTLET_WEEKLY_UNITS,
)


def ingest_drug_reference(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten landed registry pages into a catalog with one row per brand, and write it as CSV.

    Unreadable pages are reported in `unreadable_pages` and do not fail the job.
    """
    output = output_folder(spark, output_dir)
    raw_pages = read_feed(Folder(spark, data_dir), datasets.REGISTRY_PAGES)
    pages = registry_pages.parse_pages(raw_pages)
    catalog, _ = run_all(
        spark,
        lambda: output.export(
            "registry_catalog", registry_pages.extract_catalog_entries(pages), "csv"
        ),
        lambda: output.export_problems(
            "unreadable_pages", registry_pages.find_unreadable_pages(pages)
        ),
    )
    return catalog


def read_sales_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse distributor files with varying headers into a common typed sales schema.

    Malformed lines are flagged and written to `malformed_sales_lines` with their raw text.
    """
    files = read_feed(Folder(spark, data_dir), datasets.DISTRIBUTOR_FILES)
    lines = checkpoint(distributor_files.parse_lines(files).drop("layout"))
    malformed = lines.where("malformed").select("file_id", "line_no", "raw_line")
    output_folder(spark, output_dir).export_problems("malformed_sales_lines", malformed)
    return lines.drop("raw_line")


def standardize_sales_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write distributor sales as CSV after deriving missing prices and assigning territories.

    Files missing a required column are still ingested, and are reported in `incomplete_files`.
    """
    sources = Folder(spark, data_dir)
    output = output_folder(spark, output_dir)
    files = read_feed(sources, datasets.DISTRIBUTOR_FILES)

    def export_sales() -> DataFrame:
        sales = distributor_files.standardize(distributor_files.parse_lines(files))
        enriched_sales = distributor_files.assign_territories(
            sales, sources.read(datasets.RAW_TERRITORIES)
        )
        return output.export("distributor_sales", enriched_sales, "csv")

    exported_sales, _ = run_all(
        spark,
        export_sales,
        lambda: output.export_problems(
            "incomplete_files", distributor_files.find_incomplete_files(files)
        ),
    )
    return exported_sales


def melt_monthly_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot monthly pharmacy reports from wide to long format in the standard sales schema."""
    return outlet_units.unpivot_monthly_sales(
        Folder(spark, data_dir).read(datasets.OUTLET_MONTHLY_UNITS)
    )


def weekly_units_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wide weekly pharmacy reports into monthly totals per outlet and drug class."""
    reports = Folder(spark, data_dir).read(datasets.OUTLET_WEEKLY_UNITS)
    return outlet_units.aggregate_weekly_to_monthly(reports)


def standardize_source_dates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_formats: Sequence[str] = tuple(DATE_FORMATS),
) -> DataFrame:
    """Write all dated sources with dates normalized to yyyy-MM-dd, and return a parsing report.

    Dates that match none of the `date_formats` become null. All rows and other columns are
    preserved, so the `standardized` subfolder can be used as raw input for any other job.
    """
    sources = Folder(spark, data_dir)
    output = Folder(spark, output_folder(spark, output_dir).path("standardized"))

    def standardize_dataset(dataset: datasets.Dataset) -> DataFrame:
        raw_df = sources.read(dataset)
        output.write(dataset, with_standard_dates(raw_df, date_formats))
        parse_report = date_readings(raw_df, date_formats)
        return parse_report.select(F.lit(dataset.name).alias("table_name"), "*")

    return union_all(run_concurrently(spark, standardize_dataset, DATED_SOURCES))
