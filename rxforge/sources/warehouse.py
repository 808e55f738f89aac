"""The warehouse that dashboards query: one database of Parquet tables in Spark's catalog."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxforge.sources import filesystem
from rxforge.sources.datasets import Dataset
from rxforge.sources.folders import Folder, output_folder
from rxforge.sources.incremental import AppendTable

LOAD_ID_COLUMN = "load_id"

# Tracks loaded files by a digest of their rows, with a copy number to distinguish identical files.
LOAD_LEDGER = Dataset("loaded", {"digest": "string", "copy": "int"})

# Stores the schema in each table directory, since an empty table has no files to infer it from.
_SCHEMA_FILE = "_schema.ddl"

# An empty marker file, named with this prefix and a version number, commits that table version.
_VERSION_MARKER_PREFIX = "_version_"

# Directory name suffix for odd-numbered table versions.
_ALTERNATE_DIR_SUFFIX = ".alternate"


class Warehouse:
    """The catalog database `name`, whose tables are stored under `location`.

    Tables are partitioned by load ID. A load is committed once its files are recorded in the
    table's `ledger`. If it is left uncommitted, the next load reuses its ID and overwrites its
    partition, which makes appends safe to retry.

    Replacements alternate between two directories and are committed by a version marker. An
    interrupted one leaves the table unchanged, and a running query can finish on the old version.
    """

    def __init__(self, spark: SparkSession, name: str, location: str):
        if not name.isidentifier():
            raise ValueError(f"Not a valid database name: {name!r}")
        self.spark = spark
        self.name = name
        self._location = filesystem.qualify_path(
            spark, output_folder(spark, location).root
        )
        escaped_location = self._location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{escaped_location}'"
        )
        catalog_location = unquote(spark.catalog.getDatabase(name).locationUri)
        if filesystem.qualify_path(spark, catalog_location) != self._location:
            raise ValueError(
                f"The database {name} is kept in {catalog_location}, not in {location}"
            )
        self._register_stored_tables()

    def table_names(self) -> list[str]:
        tables = self.spark.sql(f"SHOW TABLES IN `{self.name}`").collect()
        return sorted(row.tableName for row in tables if not row.isTemporary)

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._qualified(table)).drop(LOAD_ID_COLUMN)

    def ledger(self, table: str) -> AppendTable:
        """Return the ledger (one batch per committed load), stored and replaced with the table."""
        return self._ledger(table, self._version(table))

    def count(self, table: str) -> int | None:
        """Return the table's row count, or None if the table does not exist."""
        return self.read(table).count() if self.has(table) else None

    def create(self, table: str, like: DataFrame) -> None:
        """Create an empty table with the schema of `like`, unless the table exists."""
        if not self.has(table):
            version = self._version(table)
            self._declare(table, version, like)
            self._register(table, version)

    def append(self, table: str, df: DataFrame, load_id: str) -> None:
        """Write `df` to the `load_id` partition, overwriting any earlier attempt at that load."""
        self.create(table, df)
        self.spark.sql(
            f"INSERT OVERWRITE {self._qualified(table)} PARTITION ({LOAD_ID_COLUMN} = '{load_id}')"
            " BY NAME SELECT * FROM {rows}",
            rows=df,
        )

    def replace(self, table: str, df: DataFrame, loaded_files: DataFrame) -> None:
        """Replace the table's data and schema with `df`, and its ledger with `loaded_files`."""
        version = self._version(table) + 1
        writer = df.withColumn(LOAD_ID_COLUMN, F.lit("0")).write
        writer.option("partitionOverwriteMode", "static")
        writer.parquet(self._home(table, version).root, "overwrite", LOAD_ID_COLUMN)
        self._ledger(table, version).append(loaded_files, 0)
        self._declare(table, version, df)
        marker_path = self._home(table, version).path(
            f"{_VERSION_MARKER_PREFIX}{version}"
        )
        filesystem.write_text(self.spark, marker_path, "")
        self._register(table, version)

    def _qualified(self, table: str) -> str:
        return f"`{self.name}`.`{table}`"

    def _home(self, table: str, version: int) -> Folder:
        return Folder(
            self.spark, f"{self._location}/{_table_directory(table, version)}"
        )

    def _version(self, table: str) -> int:
        """Return the latest committed version, or 0 if the table has never been replaced."""
        patterns = [
            self._home(table, version).path(f"{_VERSION_MARKER_PREFIX}*")
            for version in (0, 1)
        ]
        markers = [
            path
            for pattern in patterns
            for path in filesystem.glob(self.spark, pattern)
        ]
        return max(
            (int(marker.rpartition(_VERSION_MARKER_PREFIX)[2]) for marker in markers),
            default=0,
        )

    def _ledger(self, table: str, version: int) -> AppendTable:
        return AppendTable(
            Folder(self.spark, self._home(table, version).path("_ledger")), LOAD_LEDGER
        )

    def _declare(self, table: str, version: int, like: DataFrame) -> None:
        schema = Dataset.like(like, table).schema
        filesystem.write_text(
            self.spark, self._home(table, version).path(_SCHEMA_FILE), schema
        )

    def _register(self, table: str, version: int) -> None:
        """Register a version in the catalog. Tables are external, so DROP TABLE deletes no data."""
        qualified_name = self._qualified(table)
        schema = filesystem.read_text(
            self.spark, self._home(table, version).path(_SCHEMA_FILE)
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({schema}, {LOAD_ID_COLUMN} string) USING parquet"
            f" PARTITIONED BY ({LOAD_ID_COLUMN}) LOCATION '{_table_directory(table, version)}'"
        )
        self.spark.catalog.recoverPartitions(qualified_name)
        self.spark.sql(
            f"COMMENT ON TABLE {qualified_name} IS '{_version_description(version)}'"
        )

    def _is_registered(self, table: str, version: int) -> bool:
        if not self.has(table):
            return False
        metadata = self.spark.catalog.getTable(self._qualified(table))
        return metadata.description == _version_description(version)

    def _register_stored_tables(self) -> None:
        """Restore catalog entries lost without a metastore or left stale by an interrupted run."""
        paths = filesystem.glob(self.spark, f"{self._location}/*/{_SCHEMA_FILE}")
        for table in {
            path.split("/")[-2].removesuffix(_ALTERNATE_DIR_SUFFIX) for path in paths
        }:
            version = self._version(table)
            has_schema_file = self._home(table, version).has(_SCHEMA_FILE)
            if has_schema_file and not self._is_registered(table, version):
                self._register(table, version)


def _table_directory(table: str, version: int) -> str:
    return table + _ALTERNATE_DIR_SUFFIX if version % 2 else table


def _version_description(version: int) -> str:
    return f"version {version}"
