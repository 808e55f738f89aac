"""Incremental Parquet tables written in numbered batches by streaming and merge jobs.

Each batch is a partition directory that becomes visible once it has a `_SUCCESS` marker. Rewriting
a batch overwrites it, so rerunning an interrupted job neither loses nor duplicates rows. The cost
of writing a batch scales with the changed rows rather than with the table size.
"""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxforge.operators.frames import (
    last_per_key,
    semi_join,
    create_small_dataframe,
    union_all,
)
from rxforge.sources import filesystem
from rxforge.sources.datasets import Dataset
from rxforge.sources.folders import SUCCESS_MARKER_OPTIONS, Folder

# The bucket count for new bucketed tables; it is fixed once a table is created.
BUCKETS_SETTING = "spark.rxforge.table.buckets"
DEFAULT_BUCKETS = 16

# Broadcast up to this many lookup keys to avoid shuffling the table being filtered.
MAX_BROADCAST_KEYS = 500_000

_BUCKET_COLUMN = "bucket"
_REQUESTED_COLUMN = "_wanted"


class AppendTable:
    """An append-only table, optionally partitioned by one of its columns within each batch."""

    def __init__(
        self, folder: Folder, dataset: Dataset, partition_by: str | None = None
    ):
        self._spark = folder.spark
        self._root = folder.path(dataset.name)
        self._dataset = dataset
        self._partition_by = partition_by

    def batches(self) -> list[int]:
        """Return the IDs of the committed batches in ascending order."""
        markers = filesystem.glob(self._spark, f"{self._root}/batch=*/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        )

    def partition_values(self, batch_ids: Iterable[int]) -> list[str]:
        """Return the distinct partition values in the given batches, parsed from directory names."""
        patterns = [
            f"{self._path(batch_id)}/{self._partition_by}=*" for batch_id in batch_ids
        ]
        paths = [
            path
            for pattern in patterns
            for path in filesystem.glob(self._spark, pattern)
        ]
        return sorted({path.rpartition("=")[2] for path in paths})

    def size(self, batch_ids: Iterable[int]) -> int:
        """Return the total size in bytes of the given batches."""
        return sum(
            filesystem.size(self._spark, self._path(batch_id)) for batch_id in batch_ids
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        df = self._dataset.conform(df)
        if self._partition_by:
            df = df.hint("rebalance", self._partition_by)
        writer = df.write.options(**SUCCESS_MARKER_OPTIONS)
        writer.parquet(self._path(batch_id), "overwrite", self._partition_by)

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self.read_numbered(
            self.batches() if batch_ids is None else batch_ids
        ).drop("batch")

    def read_numbered(
        self, batch_ids: Iterable[int], partitions: Collection | None = None
    ) -> DataFrame:
        """Read the given batches, including each row's batch ID in the `batch` column.

        `partitions` prunes the file listing to those partition values, which must not need escaping.
        """
        schema = f"{self._dataset.schema}, batch bigint"
        paths = [self._path(batch_id) for batch_id in batch_ids]
        if partitions is not None:
            partition_glob = (
                f"{self._partition_by}={{{','.join(map(str, partitions))}}}"
            )
            paths = [
                p
                for path in paths
                for p in filesystem.glob(self._spark, f"{path}/{partition_glob}")
            ]
        if not paths:
            return create_small_dataframe(self._spark, [], schema)
        df = (
            self._spark.read.schema(schema)
            .option("basePath", self._root)
            .parquet(*paths)
        )
        return df.select(*self._dataset.columns, "batch")

    def _path(self, batch_id: int) -> str:
        return f"{self._root}/batch={batch_id}"


class UpsertTable:
    """A merge-on-read table with one row per key, taken from the latest batch that wrote the key.

    Reads start from the latest full snapshot. Every `snapshot_interval` batches, a new snapshot is
    written if the changes since the last one exceed half its size. This keeps both read and
    compaction costs proportional to the table size.

    If `bucket_by` names one of the key columns, rows are partitioned by a hash bucket of that
    column, so key lookups read only the matching buckets.
    """

    def __init__(
        self,
        folder: Folder,
        dataset: Dataset,
        keys: Sequence[str],
        snapshot_interval: int = 20,
        bucket_by: str | None = None,
    ):
        table_folder = Folder(folder.spark, folder.path(dataset.name))
        columns = dataset.columns | ({_BUCKET_COLUMN: "int"} if bucket_by else {})
        self.changes = AppendTable(
            table_folder, Dataset("changes", columns), bucket_by and _BUCKET_COLUMN
        )
        self._snapshots = AppendTable(
            table_folder, Dataset("snapshots", columns), bucket_by and _BUCKET_COLUMN
        )
        self._keys = keys
        self._snapshot_interval = snapshot_interval
        self._bucket_by = bucket_by
        self._bucket_count = _bucket_count(table_folder) if bucket_by else None

    def latest_batch(self) -> int:
        """Return the ID of the latest committed batch, or -1 if there is none."""
        return max(self.changes.batches(), default=-1)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace the rows of `df`, which must not contain duplicate keys."""
        self.changes.append(self._with_bucket(df), batch_id)
        if batch_id and batch_id % self._snapshot_interval == 0:
            snapshot_batches, change_batches = self._batches_behind(batch_id)
            if (
                self.changes.size(change_batches)
                > self._snapshots.size(snapshot_batches) / 2
            ):
                self._snapshots.append(
                    self._with_bucket(self.read(as_of=batch_id)), batch_id
                )

    def read(
        self, as_of: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table state, or its state after batch `as_of`.

        `among` holds values for some or all key columns and filters the result to matching rows.
        """
        snapshot_batches, change_batches = self._batches_behind(
            self.latest_batch() if as_of is None else as_of
        )
        df, is_filtered = self._versions(snapshot_batches, change_batches, among)
        if not is_filtered and set(among.columns) == set(self._keys):
            # Use a single aggregation to both match the requested keys and find their latest versions.
            latest_values = [
                F.max_by(name, "batch").alias(name)
                for name in df.columns
                if name not in self._keys
            ]
            flagged_df = union_all(
                [df, among.withColumn(_REQUESTED_COLUMN, F.lit(True))]
            )
            latest_df = flagged_df.groupBy(*self._keys).agg(
                *latest_values, F.max(_REQUESTED_COLUMN).alias(_REQUESTED_COLUMN)
            )
            df = latest_df.where(
                F.col(_REQUESTED_COLUMN) & F.isnotnull("batch")
            ).select(*df.columns)
            return df.drop("batch")
        if not is_filtered:
            df = semi_join(df, among, among.columns)
        if len(snapshot_batches) + len(change_batches) > 1:
            df = last_per_key(df, self._keys, "batch").select(*df.columns)
        return df.drop("batch")

    def changed_by(self, batch_id: int) -> DataFrame:
        """Return the rows upserted in the given batch."""
        return self.changes.read([batch_id]).drop(_BUCKET_COLUMN)

    def groups_changed_by(self, batch_id: int, group_keys: Sequence[str]) -> DataFrame:
        """Return all rows, as of `batch_id`, whose `group_keys` match a row changed in that batch.

        Rows are shuffled once, by the first group key, so joins, windows and aggregations on that
        column need no further shuffle. Each of its values must have a bounded number of keys,
        such as one per calendar day.
        """
        changed_groups_df = self.changed_by(batch_id).select(*group_keys)
        versions_df, is_filtered = self._versions(
            *self._batches_behind(batch_id), changed_groups_df
        )
        latest_df = last_per_key(
            versions_df.repartition(group_keys[0]), self._keys, "batch"
        )
        if not is_filtered:
            is_changed = (
                F.max("batch").over(Window.partitionBy(*group_keys)) == batch_id
            )
            latest_df = latest_df.withColumn(_REQUESTED_COLUMN, is_changed).where(
                _REQUESTED_COLUMN
            )
        return latest_df.select(*versions_df.columns).drop("batch")

    def _versions(
        self,
        snapshot_batches: list[int],
        change_batches: list[int],
        among: DataFrame | None,
    ) -> tuple[DataFrame, bool]:
        """Return all row versions in the buckets of `among`, and whether key filtering is complete."""
        buckets, should_broadcast = None, False
        if among is not None and (snapshot_batches or change_batches):
            can_prune_buckets = self._bucket_by in among.columns
            key_counts = (
                among.groupBy(*([self._bucket()] if can_prune_buckets else []))
                .count()
                .collect()
            )
            buckets = (
                [bucket for bucket, _ in key_counts] if can_prune_buckets else None
            )
            should_broadcast = (
                sum(row["count"] for row in key_counts) <= MAX_BROADCAST_KEYS
            )
        sources = (self._snapshots, snapshot_batches), (self.changes, change_batches)
        df = union_all(
            table.read_numbered(batch_ids, buckets) for table, batch_ids in sources
        )
        if should_broadcast:
            df = semi_join(df, among, among.columns, broadcast=True)
        return df.drop(_BUCKET_COLUMN), should_broadcast or among is None or not (
            snapshot_batches or change_batches
        )

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self._bucket_by), F.lit(self._bucket_count))

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_BUCKET_COLUMN, self._bucket()) if self._bucket_by else df

    def _batches_behind(self, as_of: int) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and later changes, through `as_of`."""
        snapshot_batches = [
            batch_id for batch_id in self._snapshots.batches() if batch_id <= as_of
        ][-1:]
        snapshot_id = max(snapshot_batches, default=-1)
        return snapshot_batches, [
            batch_id
            for batch_id in self.changes.batches()
            if snapshot_id < batch_id <= as_of
        ]


def _bucket_count(table_folder: Folder) -> int:
    spark = table_folder.spark
    path = table_folder.path("_buckets")
    if not (table_folder.has("_buckets") and filesystem.read_text(spark, path)):
        filesystem.write_text(
            spark, path, spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )
    return int(filesystem.read_text(spark, path))
