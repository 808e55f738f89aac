"""Shared streaming job logic: file ingestion, deduplication and query execution.

Data can arrive arbitrarily late, so jobs use no watermark and state is never evicted. State is
stored in RocksDB, where the cost of a micro-batch depends only on the keys it touches.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxforge.sources.datasets import Dataset
from rxforge.sources.folders import READ_OPTIONS, output_folder

FILES_PER_BATCH = 1_000

# Holds the raw text of a CSV or JSON record that does not match the schema; null otherwise.
CORRUPT_RECORD_COLUMN = "unreadable_record"

_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _STATE_STORE_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for jobs that update tables in `store_dir` as `source` files arrive.

    The checkpoint is stored alongside the tables, so a job recreated with the same `store_dir`
    resumes where the previous run stopped. Corrupt records are excluded from the results without
    failing the query. They are written to `unreadable_rows` unless the job has its own quarantine.
    """

    source: Dataset
    has_quarantine = False

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.store = output_folder(spark, store_dir)

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Apply the stateful transformation to the raw stream, returning a stream of updates."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of updates. Must be idempotent: interrupted batches are retried."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(
        self,
        landing_dir: str,
        file_format: str = "parquet",
        files_per_batch: int = FILES_PER_BATCH,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Poll for files every `interval`, or process all available files and stop if unset."""
        stream_df = self._arrivals(str(landing_dir), file_format, files_per_batch)
        valid_df = stream_df.where(F.isnull(CORRUPT_RECORD_COLUMN)).drop(
            CORRUPT_RECORD_COLUMN
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.write_batch(batch_df, batch_id)
            if file_format != "parquet" and not self.has_quarantine:
                self._set_aside(stream_df.where(F.isnotnull(CORRUPT_RECORD_COLUMN)))

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _apply_default_settings(self.spark, STATE_STORE_SETTINGS):
            return (
                self.changes(stream_df if self.has_quarantine else valid_df)
                .writeStream.outputMode("update")
                .option(
                    "checkpointLocation",
                    self.store.path(f"_state/{type(self).__name__}"),
                )
                .foreachBatch(process_batch)
                .trigger(**trigger)
                .start()
            )

    def run(self, landing_dir: str, *args, **kwargs) -> DataFrame:
        """`start` the job with these arguments, await termination, and return the `result`."""
        self.start(landing_dir, *args, **kwargs).awaitTermination()
        return self.result()

    def _arrivals(
        self, landing_dir: str, file_format: str, files_per_batch: int
    ) -> DataFrame:
        reader = self.spark.readStream.format(file_format).options(
            maxFilesPerTrigger=files_per_batch, **READ_OPTIONS[file_format]
        )
        if file_format == "parquet":
            stream_df = reader.load(landing_dir, schema=self.source.schema)
            return stream_df.withColumn(
                CORRUPT_RECORD_COLUMN, F.lit(None).cast("string")
            )
        permissive_reader = reader.options(
            mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN
        )
        return permissive_reader.load(
            landing_dir, schema=f"{self.source.schema}, {CORRUPT_RECORD_COLUMN} string"
        )

    def _set_aside(self, corrupt_df: DataFrame) -> None:
        """Write pending corrupt records. A second sink requires its own streaming query."""
        sink_name = f"unreadable_rows/{type(self).__name__}"
        writer = corrupt_df.writeStream.trigger(availableNow=True)
        writer = writer.option(
            "checkpointLocation", self.store.path(f"_state/{sink_name}")
        )
        writer.start(self.store.path(sink_name), "parquet").awaitTermination()


def deduplicate_events(stream_df: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Deduplicate the stream on the `identity` columns, returning only those columns.

    Streaming `dropDuplicates` shuffles every row, so a heavily duplicated row would skew a single
    task. To avoid this, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            distinct = table.group_by(table.column_names, use_threads=False).aggregate(
                []
            )
            yield from distinct.to_batches()

    events = stream_df.select(*identity)
    return events.mapInArrow(deduplicate_batches, events.schema).dropDuplicates()


def with_arrival_time(stream_df: DataFrame) -> DataFrame:
    """Add an `arrived` column with the micro-batch timestamp, which is stable across retries."""
    return stream_df.withColumn("arrived", F.current_timestamp())


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` unset in the session, so a query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
