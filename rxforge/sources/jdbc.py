"""JDBC access to a relational database, for dashboards that cannot query the Spark catalog."""

import os

from pyspark.sql import DataFrame, SparkSession

# Credentials come from these environment variables, to keep them out of command lines and logs.
CREDENTIAL_ENV_VARS = {"user": "RXFORGE_JDBC_USER", "password": "RXFORGE_JDBC_PASSWORD"}

INSERT_BATCH_SIZE = 10_000


class JdbcDatabase:
    """A client for the database at `url` that writes with at most `max_connections` parallel tasks."""

    def __init__(self, spark: SparkSession, url: str, max_connections: int):
        self._spark = spark
        self._url = url
        self._connections = max_connections
        self._credentials = {
            option: os.environ[env_var]
            for option, env_var in CREDENTIAL_ENV_VARS.items()
            if env_var in os.environ
        }

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite `table` with `df`. An existing table is truncated, keeping its indexes and grants."""
        options = {
            "truncate": "true",
            "numPartitions": str(self._connections),
            "batchsize": str(INSERT_BATCH_SIZE),
        }
        df.write.jdbc(self._url, table, "overwrite", self._credentials | options)

    def count(self, table: str) -> int:
        """Return the table's row count, pushing the aggregation down to the database."""
        query = f"(SELECT count(*) AS row_count FROM {table}) counted"
        return self._spark.read.jdbc(
            self._url, query, properties=self._credentials
        ).first()[0]
