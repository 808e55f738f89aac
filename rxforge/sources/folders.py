"""Read and write declared datasets in a folder, as Parquet, CSV or JSON."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rxforge.session import new_run_dir
from rxforge.sources import filesystem
from rxforge.sources.datasets import Dataset
from rxforge.sources.delivered_csv import SOURCE_FILE_COLUMN, read_by_header

log = logging.getLogger(__name__)

OUTPUT_MARKER = "_OUTPUT_FOLDER"

# Make Spark write a `_SUCCESS` marker on commit, regardless of the cluster default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Standard CSV: an empty field is null and a quoted empty field is an empty string.
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"ignoreNullFields": False},
}
READ_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        # Unquoted empty fields are always null; the default would make quoted ones null too.
        "nullValue": "\uffff",
        "enforceSchema": False,
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
}


class Folder:
    """A folder in which each dataset is a file or directory named `<name>.<format>`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return filesystem.exists(self.spark, self.path(name))

    @property
    def is_output(self) -> bool:
        """Whether this is a job output folder rather than a landing folder for source data."""
        return self.has(OUTPUT_MARKER)

    def is_same_as(self, other: "Folder") -> bool:
        this_path, other_path = (
            filesystem.qualify_path(self.spark, folder.root) for folder in (self, other)
        )
        return this_path == other_path

    def locate(self, dataset: Dataset) -> str | None:
        """Return the dataset's path in its most recently written format, or None if it is missing.

        Partial output from an interrupted job is treated as missing.
        """
        names = [f"{dataset.name}.{file_format}" for file_format in READ_OPTIONS]
        complete_names = [
            name for name in names if self.has(name) and self._is_whole(name)
        ]
        if len(complete_names) > 1:
            complete_names.sort(key=self._written_at)
        return self.path(complete_names[-1]) if complete_names else None

    def require(self, dataset: Dataset) -> str:
        """Like `locate`, but raise FileNotFoundError if the dataset is missing."""
        path = self.locate(dataset)
        if path is None:
            raise FileNotFoundError(f"{self.root} holds no dataset {dataset.name}")
        return path

    def read(self, dataset: Dataset) -> DataFrame:
        """Read a dataset with its declared schema, failing on values that do not match their type."""
        return self._read(dataset).drop(SOURCE_FILE_COLUMN)

    def read_with_file(self, dataset: Dataset) -> DataFrame:
        """Like `read`, but include each row's source file path in `SOURCE_FILE_COLUMN`."""
        df = self._read(dataset)
        return (
            df
            if SOURCE_FILE_COLUMN in df.columns
            else df.withColumn(SOURCE_FILE_COLUMN, F.col("_metadata.file_path"))
        )

    def write(self, dataset: Dataset, df: DataFrame) -> DataFrame:
        """Write the declared columns of `df`, overwriting any previous version.

        Returns the data read back from storage, so downstream steps do not recompute `df`.
        """
        file_format = dataset.file_format
        path = self.path(f"{dataset.name}.{file_format}")
        writer = dataset.conform(df).write.options(
            **SUCCESS_MARKER_OPTIONS, **_WRITE_OPTIONS[file_format]
        )
        writer.save(path, file_format, "overwrite")
        return self._load(path, dataset)

    def export(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Write a final output that no other job reads and that needs no declared schema."""
        return self.write(Dataset.like(df, name, file_format), df)

    def export_problems(self, name: str, problems_df: DataFrame) -> None:
        """Export rows that need manual review as CSV, and log a warning if there are any."""
        observation = Observation()
        self.export(
            name, problems_df.observe(observation, F.count("*").alias("rows")), "csv"
        )
        if observation.get["rows"]:
            log.warning(
                "Found %d %s; see %s",
                observation.get["rows"],
                name,
                self.path(f"{name}.csv"),
            )

    def _read(self, dataset: Dataset) -> DataFrame:
        path = self.require(dataset)
        if path.endswith(".csv") and not self.is_output:
            return read_by_header(self.spark, path, dataset, READ_OPTIONS["csv"])
        return self._load(path, dataset)

    def _load(self, path: str, dataset: Dataset) -> DataFrame:
        file_format = path.rpartition(".")[2]
        return self.spark.read.load(
            path, file_format, dataset.schema, **READ_OPTIONS[file_format]
        )

    def _is_whole(self, name: str) -> bool:
        # Only job outputs reliably have a `_SUCCESS` marker; external deliveries often do not.
        if self.is_output:
            return self.has(f"{name}/_SUCCESS")
        return not self.has(f"{name}/_temporary")

    def _written_at(self, name: str) -> int:
        # Object stores have no modification time for directories, so prefer the `_SUCCESS` marker's.
        marker = f"{name}/_SUCCESS"
        return filesystem.get_modification_time(
            self.spark, self.path(marker if self.has(marker) else name)
        )


def output_folder(spark: SparkSession, output_dir: str | None = None) -> Folder:
    """Return a job's output folder: `output_dir`, or a new run directory in the shared folder.

    The folder must be new, empty or the output of earlier jobs. This ensures that a rerun
    overwrites only job output, never source data or unrelated files.
    """
    output = Folder(spark, output_dir or new_run_dir(spark))
    if not output.is_output:
        if not filesystem.is_empty(spark, output.root):
            raise FileExistsError(
                f"{output.root} holds other files; choose a new or empty folder"
            )
        filesystem.write_text(spark, output.path(OUTPUT_MARKER), "")
        log.info("Writing to %s", output.root)
    return output
