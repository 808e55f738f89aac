"""Streaming aggregation of sales rep activity reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxforge.functions.numbers import total
from rxforge.operators.cleaning import ACTIVITY_DEDUP_KEYS, repair_activities
from rxforge.operators.frames import union_all
from rxforge.operators.reps import POSITIVE, VISIT, count_outcome, count_type
from rxforge.sources.datasets import RAW_ACTIVITIES, Dataset
from rxforge.sources.incremental import UpsertTable
from rxforge.streaming.job import StreamJob, deduplicate_events

REP_WEEK_KEY = ("rep_id", "week_start")

WEEKLY_ACTIVITY = Dataset(
    "rep_weekly_activity",
    {
        "rep_id": "string",
        "week_start": "date",
        "activities": "bigint",
        "visits": "bigint",
        "positive_outcomes": "bigint",
        "unique_hcps": "bigint",
        "total_minutes": "bigint",
        "total_samples": "bigint",
    },
)


class RepWeeklyActivity(StreamJob):
    """Maintains activity, reach and outcome metrics per rep and week (Monday to Sunday).

    Streaming queries do not support distinct counts. HCPs are instead deduplicated per rep and
    week and then counted as rows, so no state entry has to hold an unbounded set.
    """

    source = RAW_ACTIVITIES

    def __init__(self, spark: SparkSession, store_dir: str):
        super().__init__(spark, store_dir)
        self.weeks = UpsertTable(self.store, WEEKLY_ACTIVITY, REP_WEEK_KEY)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        activities = _prepare_weekly_activities(
            deduplicate_events(stream_df, ACTIVITY_DEDUP_KEYS)
        )
        distinct_hcps = deduplicate_events(
            _prepare_weekly_activities(stream_df), [*REP_WEEK_KEY, "hcp_id"]
        )
        return (
            union_all([activities.drop("hcp_id"), distinct_hcps])
            .groupBy(*REP_WEEK_KEY)
            .agg(
                F.count("activity_date").alias("activities"),
                count_type(VISIT).alias("visits"),
                count_outcome(POSITIVE).alias("positive_outcomes"),
                F.count("hcp_id").alias("unique_hcps"),
                total("duration_minutes").alias("total_minutes"),
                total("samples_left").alias("total_samples"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.weeks.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.weeks.read()


def _prepare_weekly_activities(reports: DataFrame) -> DataFrame:
    return repair_activities(reports).withColumn(
        "week_start", F.trunc("activity_date", "week")
    )
