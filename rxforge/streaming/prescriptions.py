"""Streaming aggregation of prescription lines into prescriber RFM metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxforge.functions.numbers import sum_money, total
from rxforge.operators.cleaning import repair_prescriptions
from rxforge.operators.frames import anti_join, global_aggregate, union_all
from rxforge.sources.datasets import RAW_PRESCRIPTIONS, Dataset
from rxforge.sources.incremental import MAX_BROADCAST_KEYS, UpsertTable
from rxforge.streaming.job import StreamJob, with_arrival_time

HCP_DRUG_KEY = ("hcp_id", "drug_name")
_LINE_KEY_COLUMNS = {"prescription_id": "string", "line_no": "bigint"}
_METRIC_COLUMNS = {
    "frequency": "bigint",
    "monetary": "decimal(24,2)",
    "total_quantity": "bigint",
    "first_rx_date": "date",
    "last_rx_date": "date",
}

LEADING_LINES = Dataset(
    "leading_lines", {**RAW_PRESCRIPTIONS.columns, "displaces": "boolean"}
)
HCP_DRUG_TOTALS = Dataset(
    "hcp_drug_tallies", {**dict.fromkeys(HCP_DRUG_KEY, "string"), **_METRIC_COLUMNS}
)
METRIC_ENTRIES = Dataset(
    "tally_entries", {**_LINE_KEY_COLUMNS, **HCP_DRUG_TOTALS.columns}
)
PRESCRIBERS = Dataset(
    "prescribers", {"hcp_id": "string", "unique_drugs": "bigint", **_METRIC_COLUMNS}
)


class PrescriberRfm(StreamJob):
    """Maintains recency, frequency and monetary value (RFM) for each prescriber.

    Streaming state deduplicates each prescription to the line with the lowest `line_no`. A new
    prescription is added incrementally to the totals for its HCP and drug. When a line supersedes
    one from an earlier batch, min/max dates cannot be retracted, so the old entry's metrics are set
    to null and the affected totals are recomputed from the remaining entries. Each lookup reads
    only the buckets of the affected prescriptions or HCPs.
    """

    source = RAW_PRESCRIPTIONS

    def __init__(self, spark: SparkSession, store_dir: str):
        super().__init__(spark, store_dir)
        self.lines = UpsertTable(
            self.store, LEADING_LINES, ["prescription_id"], bucket_by="prescription_id"
        )
        self.entries = UpsertTable(
            self.store,
            METRIC_ENTRIES,
            [*HCP_DRUG_KEY, *_LINE_KEY_COLUMNS],
            bucket_by="hcp_id",
        )
        self.tallies = UpsertTable(
            self.store, HCP_DRUG_TOTALS, HCP_DRUG_KEY, bucket_by="hcp_id"
        )
        self.prescribers = UpsertTable(self.store, PRESCRIBERS, ["hcp_id"])

    def changes(self, stream_df: DataFrame) -> DataFrame:
        timestamped_df = with_arrival_time(stream_df)
        first_lines = timestamped_df.groupBy("prescription_id").agg(
            F.min_by(F.struct(*timestamped_df.columns), "line_no").alias("line"),
            F.min("arrived").alias("first_arrival"),
            F.max("arrived").alias("last_arrival"),
        )
        is_replacement = (F.col("first_arrival") != F.col("last_arrival")).alias(
            "displaces"
        )
        is_from_current_batch = F.col("line.arrived") == F.current_timestamp()
        return first_lines.where(is_from_current_batch).select("line.*", is_replacement)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.lines.upsert(batch_df, batch_id)
        new_lines = self.lines.changed_by(batch_id)
        superseded_lines = self.lines.read(
            batch_id - 1, new_lines.where("displaces").select("prescription_id")
        )
        tombstones = repair_prescriptions(superseded_lines).select(
            *_LINE_KEY_COLUMNS, *HCP_DRUG_KEY
        )
        self.entries.upsert(
            union_all(
                [_to_metric_entries(repair_prescriptions(new_lines)), tombstones]
            ),
            batch_id,
        )

        changed_entries = self.entries.changed_by(batch_id)
        partial_totals = union_all(
            [
                changed_entries,
                self.tallies.read(batch_id - 1, changed_entries.select(*HCP_DRUG_KEY)),
            ]
        )
        stale_keys = changed_entries.where(F.isnull("frequency")).select(*HCP_DRUG_KEY)
        if stale_count := stale_keys.count():
            valid_totals = anti_join(
                partial_totals,
                stale_keys,
                HCP_DRUG_KEY,
                broadcast=stale_count <= MAX_BROADCAST_KEYS,
            )
            partial_totals = union_all(
                [valid_totals, self.entries.read(batch_id, stale_keys)]
            )
        self.tallies.upsert(
            partial_totals.groupBy(*HCP_DRUG_KEY).agg(*_build_metric_aggregations()),
            batch_id,
        )

        unique_drugs = F.count_if(F.col("frequency") > 0).alias("unique_drugs")
        affected_totals = self.tallies.groups_changed_by(batch_id, ["hcp_id"])
        self.prescribers.upsert(
            affected_totals.groupBy("hcp_id").agg(
                unique_drugs, *_build_metric_aggregations()
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return active prescribers. Recency is computed on read, since each new day changes it."""
        active_prescribers = self.prescribers.read().where(F.col("frequency") > 0)
        recency = F.datediff(
            global_aggregate(active_prescribers, F.max("last_rx_date")), "last_rx_date"
        )
        return active_prescribers.select(
            "hcp_id",
            recency.alias("recency"),
            "frequency",
            "monetary",
            "unique_drugs",
            "total_quantity",
            "first_rx_date",
            "last_rx_date",
        )


def _to_metric_entries(prescriptions: DataFrame) -> DataFrame:
    return prescriptions.select(
        *_LINE_KEY_COLUMNS,
        *HCP_DRUG_KEY,
        F.lit(1).alias("frequency"),
        F.col("total_value").alias("monetary"),
        F.col("quantity").alias("total_quantity"),
        F.col("prescription_date").alias("first_rx_date"),
        F.col("prescription_date").alias("last_rx_date"),
    )


def _build_metric_aggregations() -> list[Column]:
    return [
        total("frequency").alias("frequency"),
        sum_money("monetary").alias("monetary"),
        total("total_quantity").alias("total_quantity"),
        F.min("first_rx_date").alias("first_rx_date"),
        F.max("last_rx_date").alias("last_rx_date"),
    ]
