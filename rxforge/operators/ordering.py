"""Exact global row numbers, running totals, ranks and quantiles.

An unpartitioned window would send every row through one task. Instead, rows are split into range
partitions of similar size. Each partition is numbered or summed independently and then offset by
the total of the preceding partitions, so only one row per partition is collected. The partitions
are checkpointed because their bounds are sampled and could change on recomputation.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from rxforge.functions.columns import ColumnOrName
from rxforge.operators.frames import join_lookup
from rxforge.session import checkpoint, materialize, run_concurrently

_PARTITION_ID_COLUMN = "_slice"

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


class RowNumberResult(NamedTuple):
    rows: DataFrame
    row_count: int


class RunningSumResult(NamedTuple):
    rows: DataFrame
    totals: dict[str, int | Decimal]


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_column: str = "position",
    start: int = 1,
) -> RowNumberResult:
    """Add consecutive global row numbers. `order_by` must be a unique sort key."""
    index_in_partition = F.monotonically_increasing_id().bitwiseAND(
        _ROW_IN_PARTITION_MASK
    )
    partitioned = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                _PARTITION_ID_COLUMN: F.spark_partition_id(),
                output_column: index_in_partition,
            }
        )
    )
    partition_sizes = (
        partitioned.groupBy(_PARTITION_ID_COLUMN)
        .agg(F.count("*").alias(output_column))
        .collect()
    )
    offset, row_count = _compute_partition_offsets(partition_sizes, output_column)
    numbered = partitioned.withColumn(
        output_column, F.col(output_column) + offset + start
    )
    return RowNumberResult(numbered.drop(_PARTITION_ID_COLUMN), row_count)


def add_running_sums(
    df: DataFrame, order_by: Sequence[ColumnOrName], amounts: Mapping[str, Column]
) -> RunningSumResult:
    """Add running sums of `amounts`, which must be non-null, by the unique sort key `order_by`."""
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn(
            _PARTITION_ID_COLUMN, F.spark_partition_id()
        )
    )
    sum_exprs = [F.sum(amount).alias(name) for name, amount in amounts.items()]
    partition_sums = partitioned.groupBy(_PARTITION_ID_COLUMN).agg(*sum_exprs).collect()
    running_window = (
        Window.partitionBy(_PARTITION_ID_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums, totals = {}, {}
    for name, amount in amounts.items():
        offset, totals[name] = _compute_partition_offsets(partition_sums, name)
        running_sums[name] = offset + F.sum(amount).over(running_window)
    return RunningSumResult(
        partitioned.withColumns(running_sums).drop(_PARTITION_ID_COLUMN), totals
    )


def _compute_partition_offsets(
    partition_sums: Sequence[Row], column: str
) -> tuple[Column, int | Decimal]:
    """Return each row's offset (the sum over all preceding partitions) and the grand total."""
    sums_by_id = {row[_PARTITION_ID_COLUMN]: row[column] for row in partition_sums}
    offsets = [0]
    for partition_id in range(max(sums_by_id, default=0) + 1):
        offsets.append(offsets[-1] + sums_by_id.get(partition_id, 0))
    return F.lit(offsets)[F.col(_PARTITION_ID_COLUMN)], offsets[-1]


def with_rank(
    df: DataFrame, value_column: str, output_column: str, dense: bool = False
) -> DataFrame:
    """Rank rows by `value_column` descending. Ties share a rank, and nulls get a null rank.

    Only the distinct values are sorted, so skewed values add no extra cost.
    `df` is read twice; checkpoint it first if it is expensive to compute.
    """
    value_counts = (
        df.where(F.col(value_column).isNotNull())
        .groupBy(value_column)
        .agg(F.count("*").alias("_ties"))
    )
    if dense:
        ranks = add_row_numbers(
            value_counts.drop("_ties"), [F.desc(value_column)], output_column
        ).rows
    else:
        running_counts = add_running_sums(
            value_counts, [F.desc(value_column)], {"_through": F.col("_ties")}
        ).rows
        ranks = running_counts.select(
            value_column, (F.col("_through") - F.col("_ties") + 1).alias(output_column)
        )
    return join_lookup(df, ranks, [value_column])


def with_category_codes(df: DataFrame, code_columns: Mapping[str, str]) -> DataFrame:
    """Label-encode categories by their zero-based index in sort order, encoding null as -1.

    `code_columns` maps each category column to its code column. The lookup tables are materialized
    so that Spark knows their size and can broadcast the small ones instead of shuffling `df`.
    """

    def build_code_lookup(category: str) -> DataFrame:
        values = df.select(category).dropna().distinct()
        return materialize(
            add_row_numbers(values, [category], code_columns[category], start=0).rows
        )

    for category, codes in zip(
        code_columns, run_concurrently(df.sparkSession, build_code_lookup, code_columns)
    ):
        df = join_lookup(df, codes, [category])
    return df.withColumns(
        {
            name: F.coalesce(name, F.lit(-1)).cast("int")
            for name in code_columns.values()
        }
    )


def exact_quantiles(
    df: DataFrame,
    value_column: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with a column for each named quantile of the non-null values.

    The quantile for probability p is interpolated linearly at index p * (n - 1) of the n sorted
    values. Unlike the built-in `percentile`, this never holds a group's values in one task, and it
    keeps integers and decimals exact.
    """
    value_counts = (
        df.where(F.col(value_column).isNotNull())
        .groupBy(*by, value_column)
        .agg(F.count("*").alias("_ties"))
    )
    index_ranges, totals = add_running_sums(
        value_counts, [*by, value_column], {"_end": F.col("_ties")}
    )
    index_ranges = index_ranges.withColumn("_start", F.col("_end") - F.col("_ties"))
    if by:
        group_bounds = index_ranges.groupBy(*by).agg(
            F.min("_start").alias("_group_start"), F.sum("_ties").alias("_group_size")
        )
        index_ranges = join_lookup(index_ranges, group_bounds, by, match_nulls=True)
    else:
        index_ranges = index_ranges.withColumns(
            {"_group_start": F.lit(0), "_group_size": F.lit(totals["_end"])}
        )
    return index_ranges.groupBy(*by).agg(
        *(
            _interpolated(value_column, Decimal(str(p))).alias(name)
            for name, p in probabilities.items()
        )
    )


def _interpolated(value_column: str, probability: Decimal) -> Column:
    """Build an aggregate that interpolates a quantile from a group's distinct values.

    Each value covers the sorted indices from `_start` (inclusive) to `_end` (exclusive).
    """

    def value_at(index: Column) -> Column:
        return F.max(
            F.when(
                (F.col("_start") <= index) & (index < F.col("_end")),
                F.col(value_column),
            )
        )

    position = F.col("_group_start") + F.lit(probability) * (F.col("_group_size") - 1)
    scale = -probability.as_tuple().exponent
    weight = F.max(position - F.floor(position)).cast(f"decimal({scale + 1},{scale})")
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * weight
