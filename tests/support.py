"""Helpers for building small inputs and comparing results."""

import csv
import math
import os
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rxforge.plans import sql
from rxforge.sources.datasets import Dataset


class Stopped(Exception):
    """Raised to simulate a killed job."""


def stop(*_: object) -> None:
    raise Stopped


def get_sample_data_dir(scale: str = "sf0.001") -> str:
    """Return the sample data directory for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def round_to_cents(amount: Decimal) -> Decimal:
    """Round to two decimal places, with ties rounded away from zero."""
    return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)


def make_arrow_table(dataset: Dataset, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table with the dataset's schema from tuples or dicts; omitted columns are null."""

    def coerce_value(value: object, data_type: str) -> object:
        is_decimal = value is not None and data_type.startswith("decimal")
        return Decimal(str(value)) if is_decimal else value

    records = [
        row if isinstance(row, Mapping) else dict(zip(dataset.columns, row))
        for row in rows
    ]
    return pa.Table.from_pylist(
        [
            {name: coerce_value(row[name], dataset.columns[name]) for name in row}
            for row in records
        ],
        pa.schema(
            {
                name: _to_arrow_type(data_type)
                for name, data_type in dataset.columns.items()
            }
        ),
    )


def _to_arrow_type(data_type: str) -> pa.DataType:
    if data_type.startswith("decimal"):
        return pa.decimal128(*map(int, re.findall(r"\d+", data_type)))
    aliases = {"bigint": "int64", "int": "int32", "date": "date32"}
    return pa.type_for_alias(aliases.get(data_type, data_type))


def make_df(
    spark: SparkSession, dataset: Dataset, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(dataset, rows))


def write_source(
    folder: Path, dataset: Dataset, rows: Iterable[Mapping | Sequence]
) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(dataset, rows), folder / f"{dataset.name}.parquet")


def read_source_rows(data_dir: str, dataset: Dataset) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{dataset.name}.parquet").to_pylist()


def read_csv_records(folder: Path) -> list[tuple[str, ...]]:
    """Read Spark's CSV output as an external consumer would, skipping each file's header."""
    records = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            records += list(map(tuple, csv.reader(file)))[1:]
    return records


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the Parquet tables in `data_dir`; return column names and rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def run_report_sql(name: str, data_dir: str) -> list[dict]:
    """Run a report's reference SQL and return the rows as dicts."""
    columns, rows = run_sql(sql.load_statement(sql.FOLDER / f"{name}.sql"), data_dir)
    return [dict(zip(columns, row)) for row in rows]


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> None:
    columns, expected = run_sql(statement, data_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), expected)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order: floats within a 1e-9 tolerance, other values exactly."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> list:
    def round_if_float(value: object) -> object:
        return float(f"{value:.7g}") if isinstance(value, float) else value

    return [(value is not None, round_if_float(value)) for value in row]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stage_sizes(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    for job in map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)):
        task_counts.extend(
            stage.numTasks for stage in map(tracker.getStageInfo, job.stageIds) if stage
        )
