"""General-purpose DataFrame utilities that are robust to data skew."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxforge.functions.columns import all_of, all_not_null


def first_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the lowest `order_col` per key; `order_col` must be unique within a key.

    Aggregating reduces hot keys map-side before the shuffle, and using one aggregate per column
    lets Spark prune unused columns.
    """
    value_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(F.min_by(name, order_col).alias(name) for name in value_cols)
    )


def last_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the highest `order_col` per key. See `first_per_key`."""
    value_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(F.max_by(name, order_col).alias(name) for name in value_cols)
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], match_nulls: bool = False
) -> DataFrame:
    """Left join a possibly skewed `df` to `lookup_df`, which must have one row per join key."""
    return _skew_safe_join(
        df,
        lookup_df if match_nulls else lookup_df.where(all_not_null(*keys)),
        keys,
        "left",
    )


def semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], broadcast: bool = False
) -> DataFrame:
    """Return the rows of `left` with a matching key in `right`, using null-safe equality."""
    return _skew_safe_join(
        left, _select_join_keys(right, keys, broadcast), keys, "left_semi"
    )


def anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], broadcast: bool = False
) -> DataFrame:
    """Return the rows of `left` with no matching key in `right`, using null-safe equality."""
    return _skew_safe_join(
        left, _select_join_keys(right, keys, broadcast), keys, "left_anti"
    )


def _select_join_keys(df: DataFrame, keys: Sequence[str], broadcast: bool) -> DataFrame:
    """Select the distinct join keys, optionally with a broadcast hint.

    Without the hint, Spark only detects that the key set is small after shuffling the other side.
    """
    distinct_keys = df.select(*keys).distinct()
    return F.broadcast(distinct_keys) if broadcast else distinct_keys


def _skew_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a many-to-one join that adaptive query execution (AQE) can always optimize for skew.

    AQE broadcasts `right` if it is small at runtime, and otherwise splits the skewed partitions
    of `left`. Splitting requires both sides to be shuffled for the join itself, but plain equality
    would skip that shuffle if `right` was just aggregated on the same keys. Null-safe equality
    hashes differently, which forces the shuffle and keeps skew handling available.
    """
    aliases = {key: f"_table_{key}" for key in keys}
    join_condition = all_of(
        *(F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def global_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over all of `df` as a scalar subquery."""
    return df.agg(agg_expr).scalar()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_join_all(
    dfs: Iterable[DataFrame], keys: Sequence[str] = ()
) -> DataFrame:
    """Full outer join DataFrames that have disjoint non-key columns and at most one row per key."""
    unioned = union_all(dfs)
    agg_exprs = [
        F.max(name).alias(name) for name in unioned.columns if name not in keys
    ]
    return unioned.groupBy(*keys).agg(*agg_exprs) if agg_exprs else unioned.distinct()


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator column that explodes each input row into one row per record."""
    structs = [
        F.struct(*(col.alias(name) for name, col in record.items()))
        for record in records
    ]
    return F.inline(F.array(*structs))


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its `table_name` and `row_count`."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few report rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
