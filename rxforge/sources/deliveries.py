"""Load delivered files into a warehouse table idempotently.

Files are identified by a digest of their rows, so a file is not reloaded when it is touched,
renamed or redelivered, or when other files are added to its directory.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxforge.operators.frames import semi_join, anti_join
from rxforge.session import materialize
from rxforge.sources.delivered_csv import SOURCE_FILE_COLUMN
from rxforge.sources.warehouse import LOAD_LEDGER, Warehouse

# Prefix of digests computed from typed values; all others come from JSON-serialized rows.
_TYPED = "typed"

# Hashes are summed in chunks of this many bits so that a trillion rows cannot overflow a bigint.
_PART_BITS = 22


def compute_file_digests(rows: DataFrame, as_json: bool = False) -> DataFrame:
    """Return the `row_count` and load ledger entry for each `SOURCE_FILE_COLUMN` value in `rows`.

    This scans every row, so unreadable input fails before any table is modified.
    `as_json` is much slower; use it only to append to a table where `has_json_digests` is true.
    """
    data_columns = rows.drop(SOURCE_FILE_COLUMN).columns
    if as_json:
        hash_inputs = [F.to_json(F.struct(*data_columns))]
        digest_parts = [F.count("*"), F.sum(F.col("hash").cast("decimal(28,0)"))]
    else:
        # xxhash64 skips nulls, so include a null indicator for each column.
        hash_inputs = [*data_columns, *map(F.isnull, data_columns)]
        hash_chunks = [
            F.shiftrightunsigned("hash", shift) for shift in range(0, 64, _PART_BITS)
        ]
        digest_parts = [
            F.lit(_TYPED),
            F.count("*"),
            *(F.sum(chunk % 2**_PART_BITS) for chunk in hash_chunks),
        ]
    digests_df = (
        rows.select(SOURCE_FILE_COLUMN, F.xxhash64(*hash_inputs).alias("hash"))
        .groupBy(SOURCE_FILE_COLUMN)
        .agg(
            F.count("*").alias("row_count"),
            F.concat_ws(":", *digest_parts).alias("digest"),
        )
    )
    digest_window = Window.partitionBy("digest").orderBy(SOURCE_FILE_COLUMN)
    return materialize(
        digests_df.withColumn("copy", F.row_number().over(digest_window))
    )


def has_json_digests(warehouse: Warehouse, table: str) -> bool:
    """Return whether the ledger has legacy JSON digests, which remain until the table is replaced."""
    return (
        not warehouse.ledger(table)
        .read()
        .where(~F.col("digest").startswith(_TYPED))
        .isEmpty()
    )


def append_unseen(
    warehouse: Warehouse, table: str, rows: DataFrame, files: DataFrame
) -> None:
    """Append the `rows` of any `files` not yet recorded in the table's load ledger."""
    ledger = warehouse.ledger(table)
    load_id = len(ledger.batches())
    new_files_df = files
    if load_id:
        new_files_df = anti_join(files, ledger.read(), list(LOAD_LEDGER.columns))
        if new_files_df.isEmpty():
            return
        rows = semi_join(rows, new_files_df, [SOURCE_FILE_COLUMN])
    warehouse.append(table, rows.drop(SOURCE_FILE_COLUMN), str(load_id))
    ledger.append(new_files_df, load_id)


def replace_all(
    warehouse: Warehouse, table: str, rows: DataFrame, files: DataFrame
) -> None:
    """Overwrite the table with `rows` and reset its load ledger to `files`."""
    warehouse.replace(table, rows.drop(SOURCE_FILE_COLUMN), files)
