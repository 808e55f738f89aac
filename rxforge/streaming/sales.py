"""Streaming sales jobs: ingestion, monthly demand and quota attainment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxforge.functions.dates import month_start, parse_iso_date
from rxforge.functions.numbers import clip, sum_money
from rxforge.operators.cleaning import SALE_DEDUP_KEYS, repair_sales
from rxforge.operators.demand import PANEL_KEY, build_monthly_panel
from rxforge.operators.frames import union_all
from rxforge.operators.territories import compute_yearly_attainment
from rxforge.session import checkpoint, run_all
from rxforge.sources.datasets import DEMAND_PANEL, RAW_SALES, SALES, Dataset
from rxforge.sources.incremental import AppendTable, UpsertTable
from rxforge.streaming.job import (
    CORRUPT_RECORD_COLUMN,
    StreamJob,
    deduplicate_events,
    with_arrival_time,
)

TERRITORY_YEAR_KEY = ("territory_id", "year")

_INPUT_COLUMNS = {**RAW_SALES.columns, CORRUPT_RECORD_COLUMN: "string"}
QUARANTINED_SALES = Dataset("quarantined_sales", {**_INPUT_COLUMNS, "reason": "string"})
DUPLICATE_SALES = Dataset("repeated_sales", {**_INPUT_COLUMNS, "repeats": "bigint"})
DAILY_REVENUE = Dataset(
    "daily_revenue",
    {
        "territory_id": "string",
        "year": "int",
        "sale_date": "date",
        "revenue": "decimal(24,2)",
    },
)
YEARLY_ATTAINMENT = Dataset(
    "quota_attainment",
    {
        "territory_id": "string",
        "year": "int",
        "revenue": "decimal(24,2)",
        "annual_quota": "decimal(14,2)",
        "quota_attainment_pct": "double",
        "attainment_band": "string",
        "reached_on": "date",
    },
)


class SalesIngestion(StreamJob):
    """Appends valid sales to a table, quarantines invalid ones and counts duplicates."""

    source = RAW_SALES
    has_quarantine = True

    def __init__(self, spark: SparkSession, store_dir: str):
        super().__init__(spark, store_dir)
        self.accepted = AppendTable(self.store, SALES)
        self.quarantine = AppendTable(self.store, QUARANTINED_SALES)
        self.repeated = UpsertTable(
            self.store, DUPLICATE_SALES, [*SALE_DEDUP_KEYS, CORRUPT_RECORD_COLUMN]
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return (
            with_arrival_time(stream_df)
            .groupBy(*SALE_DEDUP_KEYS, CORRUPT_RECORD_COLUMN)
            .agg(
                F.min("sale_id").alias("sale_id"),
                (F.count("*") - 1).alias("repeats"),
                (F.min("arrived") == F.max("arrived")).alias("is_new"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_sales = (
            batch_df.persist()
            .where("is_new")
            .withColumn("reason", _get_rejection_reason())
        )
        try:
            run_all(
                self.spark,
                lambda: self.accepted.append(
                    repair_sales(new_sales.where(F.isnull("reason"))), batch_id
                ),
                lambda: self.quarantine.append(
                    new_sales.where(F.isnotnull("reason")), batch_id
                ),
                lambda: self.repeated.upsert(
                    batch_df.where(F.col("repeats") > 0), batch_id
                ),
            )
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        """Return row counts and revenue by month and disposition, counting each input row once."""

        def to_summary_rows(
            df: DataFrame, sale_date: Column, disposition: Column, row_count: Column
        ) -> DataFrame:
            return df.select(
                month_start(sale_date).alias("sales_month"),
                disposition.alias("disposition"),
                row_count.alias("row_count"),
                (clip("revenue", 0) * row_count).alias("revenue"),
            )

        parsed_date = parse_iso_date("sale_date")
        one = F.lit(1)
        combined_df = union_all(
            [
                to_summary_rows(
                    self.accepted.read(), F.col("sale_date"), F.lit("accepted"), one
                ),
                to_summary_rows(
                    self.quarantine.read(), parsed_date, F.col("reason"), one
                ),
                to_summary_rows(
                    self.repeated.read(),
                    parsed_date,
                    F.lit("duplicate"),
                    F.col("repeats"),
                ),
            ]
        )
        return combined_df.groupBy("sales_month", "disposition").agg(
            F.sum("row_count").alias("row_count"), sum_money("revenue").alias("revenue")
        )


def _get_rejection_reason() -> Column:
    """Return the first validation failure for a raw sale, or null if it is valid."""
    return (
        F.when(F.isnotnull(CORRUPT_RECORD_COLUMN), "unreadable")
        .when(F.col("drug_name").isNull(), "missing_drug")
        .when(F.col("revenue").isNull(), "missing_revenue")
        .when(parse_iso_date("sale_date").isNull(), "bad_date")
    )


class MonthlyDemand(StreamJob):
    """Maintains the monthly demand table; late-arriving sales update the month they occurred in."""

    source = RAW_SALES

    def __init__(self, spark: SparkSession, store_dir: str):
        super().__init__(spark, store_dir)
        self.demand = UpsertTable(self.store, DEMAND_PANEL, PANEL_KEY)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return build_monthly_panel(
            repair_sales(deduplicate_events(stream_df, SALE_DEDUP_KEYS))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.demand.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.demand.read()


class QuotaAttainment(StreamJob):
    """Maintains yearly revenue and quota attainment for each of the cleaned `territories`.

    A late-arriving sale can change the date a quota was reached, so revenue is stored per day and
    each year affected by a batch is recomputed from its daily totals.
    """

    source = RAW_SALES

    def __init__(self, spark: SparkSession, store_dir: str, territories: DataFrame):
        super().__init__(spark, store_dir)
        self._territories = checkpoint(
            territories.select("territory_id", "annual_quota")
        )
        self.daily = UpsertTable(
            self.store,
            DAILY_REVENUE,
            [*TERRITORY_YEAR_KEY, "sale_date"],
            bucket_by="territory_id",
        )
        self.attainment = UpsertTable(self.store, YEARLY_ATTAINMENT, TERRITORY_YEAR_KEY)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        sales = repair_sales(deduplicate_events(stream_df, SALE_DEDUP_KEYS))
        daily_revenue = sales.groupBy("territory_id", "sale_date").agg(
            F.sum("revenue").alias("revenue")
        )
        return daily_revenue.withColumn("year", F.year("sale_date"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.daily.upsert(batch_df, batch_id)
        affected_revenue = self.daily.groups_changed_by(batch_id, TERRITORY_YEAR_KEY)
        self.attainment.upsert(
            compute_yearly_attainment(affected_revenue, self._territories), batch_id
        )

    def result(self) -> DataFrame:
        return self.attainment.read()
