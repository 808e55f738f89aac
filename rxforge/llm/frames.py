"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxforge.operators.frames import join_lookup, global_aggregate
from rxforge.session import new_run_dir, setting

# Broadcast threshold in bytes of Parquet; larger tables are shuffled.
BROADCAST_BYTES = 8 << 20

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Intermediate results materialized during the current `Stored.outcome_of` call.
_stored_intermediates: ContextVar[list["Stored"]] = ContextVar("stored_on_the_way")


class Stored:
    """A DataFrame materialized as Parquet in a new directory on shared storage.

    The data survives executor loss. Upstream shuffle files are cleaned up immediately, since they
    would otherwise accumulate to several times the size of the corpus.
    """

    def __init__(self, df: DataFrame):
        spark = df.sparkSession
        output_dir = new_run_dir(spark)
        with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            df.write.parquet(output_dir, compression="zstd")
        self.rows = spark.read.schema(df.schema).parquet(output_dir)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(output_dir)
        self._storage = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        _stored_intermediates.get([]).append(self)

    @classmethod
    def outcome_of(cls, transform: Callable[..., DataFrame], *args: object) -> "Stored":
        """Materialize `transform(*args)`, then delete the intermediate results it stored."""
        intermediates = []
        token = _stored_intermediates.set(intermediates)
        try:
            df = transform(*args)
        finally:
            _stored_intermediates.reset(token)
        result = cls(df)
        for stored in intermediates:
            stored.discard()
        return result

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if its size is at most `BROADCAST_BYTES`."""
        is_small = (
            self._storage.getContentSummary(self._path).getLength() <= BROADCAST_BYTES
        )
        return F.broadcast(self.rows) if is_small else self.rows

    def discard(self) -> None:
        """Delete the backing directory. Call only when the data will not be read again."""
        self._storage.delete(self._path, True)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def alias_passthrough_columns(df: DataFrame) -> list[Column]:
    """Alias all columns of `df` to avoid name collisions with an operator's working columns.

    Unlike packing them into a struct, this still lets Spark prune unused columns.
    """
    escaped_names = (name.replace("`", "``") for name in df.columns)
    return [
        F.col(f"`{name}`").alias(f"carried_{i}") for i, name in enumerate(escaped_names)
    ]


def restore_passthrough_columns(df: DataFrame, *output_cols: str) -> list[Column]:
    """Undo `alias_passthrough_columns` and add `output_cols`, replacing same-named ones in place."""
    restored = [
        (
            F.col(name.lower())
            if name.lower() in output_cols
            else F.col(f"carried_{i}").alias(name)
        )
        for i, name in enumerate(df.columns)
    ]
    return restored + [
        F.col(name) for name in output_cols if name not in map(str.lower, df.columns)
    ]


def expand_struct(struct_col: Column) -> Column:
    """Expand a struct into columns so that downstream filters do not recompute it."""
    return F.inline(F.array(struct_col))


def document_key() -> Column:
    """Build a key that distinguishes documents with duplicate or null ids. Sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def add_salt(df: DataFrame, *identity: str | Column) -> DataFrame:
    """Add a `salt` column that spreads rows across partitions and is stable across task retries."""
    num_salts = F.lit(4 * get_shuffle_partitions(df))
    return df.withColumn("salt", F.pmod(F.xxhash64(*identity), num_salts).cast("int"))


def collect_salts() -> Column:
    """Aggregate: collect a group's distinct salts from `add_salt`, for use in `salted_join`."""
    return F.collect_set("salt").alias("salts")


def salted_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join a salted DataFrame with potentially skewed keys to a `lookup` with one row per key.

    `lookup` must include the `collect_salts` column, so rows are replicated only for salts in use.
    """
    replicated = lookup.withColumn("salt", F.explode("salts")).drop("salts")
    return join_lookup(df, replicated, [*keys, "salt"], match_nulls=True).drop("salt")


def bounded_sample(df: DataFrame, size: int, stratum: str | None = None) -> DataFrame:
    """Sample the `size` distinct rows with the lowest hashes, overall or per `stratum` value.

    A first pass estimates a hash threshold, so that only about twice `size` rows per stratum are
    shuffled.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(*df.columns), 11) / 2.0**53
    rate = F.try_divide(F.lit(2 * size + 100), F.approx_count_distinct(row_hash))
    if stratum is None:
        return (
            df.where(row_hash < global_aggregate(df, rate))
            .distinct()
            .orderBy(row_hash)
            .limit(size)
        )
    rates = df.groupBy(stratum).agg(rate.alias("sampling_rate"))
    with_rates = join_lookup(df, Stored(rates).for_join(), [stratum], match_nulls=True)
    return (
        with_rates.where(row_hash < F.col("sampling_rate"))
        .distinct()
        .withColumn(
            "drawn_as",
            F.row_number().over(Window.partitionBy(stratum).orderBy(row_hash)),
        )
        .where(F.col("drawn_as") <= size)
        .select(*df.columns)
    )
