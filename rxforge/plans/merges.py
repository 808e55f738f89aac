"""Jobs that incrementally merge new data into persisted tables.

Tables are stored in `store_dir`, which defaults to a new subfolder of the cluster's shared folder.
On its first run against a folder, a job initializes the tables from the sources in `data_dir`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxforge.functions.dates import month_start
from rxforge.operators import merging
from rxforge.operators.cleaning import SALE_DEDUP_KEYS, clean_drug_catalog, clean_sales
from rxforge.operators.demand import PANEL_KEY, build_monthly_panel
from rxforge.operators.frames import semi_join, union_all
from rxforge.session import materialize, run_all
from rxforge.sources import datasets, distributor_files, registry_pages
from rxforge.sources.datasets import Dataset
from rxforge.sources.folders import Folder, output_folder
from rxforge.sources.incremental import AppendTable, UpsertTable
from rxforge.sources.landed_files import read_feed

DRUG_CATALOG = Dataset("drug_catalog", datasets.DRUG_REFERENCE.columns)
MERGED_SALES = Dataset(
    "merged_sales",
    datasets.SALES.columns
    | {"unit_price": distributor_files.DERIVED_PRICE_TYPE, "year_month": "date"},
)
MERGED_DEMAND = Dataset("merged_demand", datasets.DEMAND_PANEL.columns)


def merge_drug_reference(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert landed registry pages into the drug catalog; return every brand with its `action`."""
    sources = Folder(spark, data_dir)
    catalog = UpsertTable(output_folder(spark, store_dir), DRUG_CATALOG, ["brand_name"])
    raw_reference = sources.read(datasets.DRUG_REFERENCE)
    if catalog.latest_batch() < 0:
        catalog.upsert(clean_drug_catalog(raw_reference), 0)

    existing = catalog.read()
    batch_id = catalog.latest_batch() + 1
    pages = registry_pages.parse_pages(read_feed(sources, datasets.REGISTRY_PAGES))
    incoming = registry_pages.extract_catalog_entries(pages)
    catalog.upsert(
        merging.compute_catalog_upserts(
            existing, incoming, union_all([existing, raw_reference])
        ),
        batch_id,
    )
    return merging.apply_catalog_upserts(existing, catalog.changes.read([batch_id]))


class SalesStore:
    """Maintain the sales table and its monthly demand aggregate.

    Demand batch n corresponds to sales batch n. If a merge fails between the two writes, the next
    merge detects the unprocessed sales batch and updates the demand table for it.
    """

    def __init__(self, folder: Folder):
        self.sales = AppendTable(folder, MERGED_SALES, partition_by="year_month")
        self.demand = UpsertTable(folder, MERGED_DEMAND, PANEL_KEY)

    def start_with(self, cleaned_sales: DataFrame) -> None:
        """Initialize both tables from cleaned sales, skipping any that is already initialized."""
        if not self.sales.batches():
            self.sales.append(_with_month(cleaned_sales), 0)
        if self.demand.latest_batch() < 0:
            self.demand.upsert(build_monthly_panel(self.sales.read([0])), 0)

    def merge(self, incoming: DataFrame) -> DataFrame:
        """Insert new sales from deduplicated `incoming`; return affected monthly demand rows."""
        self.insert_unseen(incoming)
        last_processed_id = self.demand.latest_batch()
        pending_ids = [
            batch_id
            for batch_id in self.sales.batches()
            if batch_id > last_processed_id
        ]
        added_counts = (
            self.sales.read(pending_ids)
            .groupBy(*PANEL_KEY)
            .agg(F.count("*").alias("added_sales"))
        )
        monthly_demand = build_monthly_panel(
            self._sales_in(self.sales.partition_values(pending_ids))
        )
        self.demand.upsert(
            semi_join(monthly_demand, added_counts, PANEL_KEY), pending_ids[-1]
        )
        return (
            added_counts.join(
                self.demand.changes.read(pending_ids[-1:]), list(PANEL_KEY)
            )
            .withColumn("is_new", F.col("added_sales") == F.col("n_transactions"))
            .select(
                *PANEL_KEY,
                "added_sales",
                "is_new",
                "units_sold",
                "revenue",
                "n_transactions"
            )
        )

    def insert_unseen(self, incoming: DataFrame) -> None:
        """Assign surrogate keys to new sales and append them as a batch (first step of a merge)."""
        months = (
            incoming.select(month_start("sale_date").cast("string"))
            .distinct()
            .collect()
        )
        new_sales = merging.find_new_sales(
            incoming, self._sales_in([month for (month,) in months])
        )
        sales_with_ids = merging.assign_surrogate_keys(
            new_sales, SALE_DEDUP_KEYS, "sale_id", self.sales.read()
        )
        self.sales.append(
            _with_month(sales_with_ids), max(self.sales.batches(), default=-1) + 1
        )

    def _sales_in(self, months: Sequence[str]) -> DataFrame:
        return self.sales.read().where(F.col("year_month").cast("string").isin(*months))


def merge_late_sales(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge distributor sales into the sales table and refresh demand for the affected months.

    The merge is idempotent: existing sales are skipped, so files can safely be reprocessed.
    """
    sources = Folder(spark, data_dir)
    store = SalesStore(output_folder(spark, store_dir))
    lines = distributor_files.parse_lines(
        read_feed(sources, datasets.DISTRIBUTOR_FILES)
    )
    incoming, _ = run_all(
        spark,
        lambda: materialize(
            merging.select_mergeable_sales(distributor_files.standardize(lines))
        ),
        lambda: store.start_with(clean_sales(sources.read(datasets.RAW_SALES))),
    )
    return store.merge(incoming)


def _with_month(sales: DataFrame) -> DataFrame:
    return sales.withColumn("year_month", month_start("sale_date"))
