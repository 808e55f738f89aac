"""Read externally delivered CSV files whose column order may vary from file to file."""

import csv
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxforge.operators.frames import join_lookup, create_small_dataframe, union_all
from rxforge.sources.datasets import ARRIVAL_COLUMN, Dataset

SOURCE_FILE_COLUMN = "source_file"

# An arrival number holds the row position in this many low bits, and the file index above them.
_ROW_POSITION_BITS = 40


class _CsvLayout(NamedTuple):
    """A file's header and whether it has multiline values, which make it non-splittable."""

    header: tuple[str, ...]
    is_multiline: bool


def read_by_header(
    spark: SparkSession, path: str, dataset: Dataset, options: Mapping[str, object]
) -> DataFrame:
    """Read the declared columns of all files under `path` and add `SOURCE_FILE_COLUMN`.

    Columns are matched by header name, ignoring case. Missing arrival numbers are generated in
    order of file modification time, file path and row position.
    """
    layouts = _detect_layouts(spark, path)
    files_by_layout = defaultdict(list)
    for file_path, layout in layouts.items():
        files_by_layout[layout].append(file_path)
    file_order_df = create_small_dataframe(
        spark, enumerate(layouts), f"_file_no bigint, {SOURCE_FILE_COLUMN} string"
    )

    def read_layout_group(layout: _CsvLayout, file_paths: Sequence[str]) -> DataFrame:
        missing_columns = [
            name for name in dataset.columns if name not in layout.header
        ]
        if missing_required := [
            name for name in missing_columns if name not in dataset.defaults
        ]:
            raise ValueError(
                f"{file_paths[0]} lacks the columns {', '.join(missing_required)}"
            )
        columns = {name: dataset.columns.get(name, "string") for name in layout.header}
        reader = spark.read.options(**{**options, "multiLine": layout.is_multiline})
        df = reader.csv(path, Dataset(dataset.name, columns).schema)
        df = df.withColumn(SOURCE_FILE_COLUMN, F.col("_metadata.file_path"))
        if len(files_by_layout) > 1:
            df = df.where(F.col(SOURCE_FILE_COLUMN).isin(file_paths))
        if any(dataset.defaults[name] == ARRIVAL_COLUMN for name in missing_columns):
            # Add the per-task row index to the split's byte offset; a split never has more rows than bytes.
            row_position = (
                F.col("_metadata.file_block_start")
                + F.monotonically_increasing_id() % 2**33
            )
            df = join_lookup(
                df.withColumn(ARRIVAL_COLUMN, row_position),
                file_order_df,
                [SOURCE_FILE_COLUMN],
            )
            df = df.withColumn(
                ARRIVAL_COLUMN,
                F.shiftleft("_file_no", _ROW_POSITION_BITS) + F.col(ARRIVAL_COLUMN),
            )
        filled_df = df.withColumns(
            {name: F.expr(dataset.defaults[name]) for name in missing_columns}
        )
        return dataset.with_columns({SOURCE_FILE_COLUMN: "string"}).conform(filled_df)

    empty_df = create_small_dataframe(
        spark, [], f"{dataset.schema}, {SOURCE_FILE_COLUMN} string"
    )
    return union_all(
        [read_layout_group(*group) for group in files_by_layout.items()] or [empty_df]
    )


def _detect_layouts(spark: SparkSession, path: str) -> dict[str, _CsvLayout]:
    """Return the layout of each file that has a header, ordered by modification time and path."""
    lines_df = spark.read.text(path).select(
        "value", "_metadata.*", F.monotonically_increasing_id().alias("line")
    )
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    layouts_df = (
        lines_df.where(F.col("value") != "")
        .groupBy("file_modification_time", "file_path")
        .agg(
            F.min_by("value", F.struct("file_block_start", "line")),
            F.bool_or(quote_count % 2 == 1),
        )
    )
    return {
        file_path: _CsvLayout(tuple(next(csv.reader([header.lower()]))), is_multiline)
        for _, file_path, header, is_multiline in sorted(layouts_df.collect())
    }
