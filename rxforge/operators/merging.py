"""Compute the changes to merge from an incoming batch into the drug catalog and sales table."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxforge.functions.columns import all_not_null
from rxforge.functions.numbers import or_zero
from rxforge.operators.cleaning import SALE_DEDUP_KEYS, clip_returns
from rxforge.operators.frames import semi_join, anti_join, union_all
from rxforge.operators.ordering import add_row_numbers
from rxforge.session import checkpoint
from rxforge.sources.datasets import DRUG_ATTRIBUTES

_MAX_ID = 2**63 - 1


def assign_surrogate_keys(
    df: DataFrame, order_by: Sequence[str], id_column: str, used_ids: DataFrame
) -> DataFrame:
    """Assign consecutive IDs not in `used_ids`, ordered by the unique sort key `order_by`."""
    numbered, row_count = add_row_numbers(df, order_by, id_column, start=0)
    first_id = _find_free_id_range_start(
        used_ids.select(F.col(id_column).alias("id")), max(row_count, 1)
    )
    return numbered.withColumn(id_column, F.col(id_column) + first_id)


def _find_free_id_range_start(used_ids: DataFrame, count: int) -> int:
    """Return the start of a range of `count` unused IDs.

    The range starts after the maximum ID or, if that would overflow, at the first empty block.
    """
    (max_used_id,) = used_ids.agg(or_zero(F.max("id"))).first()
    if max_used_id + count <= _MAX_ID:
        return max_used_id + 1
    block_bits = count.bit_length()
    used_blocks = used_ids.where("id >= 0").select(
        F.shiftright("id", block_bits).alias("block")
    )
    next_blocks = used_blocks.select(
        F.pmod(F.col("block") + 1, (_MAX_ID >> block_bits) + 1).alias("block")
    )
    return (
        next_blocks.subtract(used_blocks).agg(F.min("block")).first()[0] << block_bits
    )


def compute_catalog_upserts(
    existing: DataFrame, incoming: DataFrame, used_ids: DataFrame
) -> DataFrame:
    """Return the catalog rows to insert or update. Incoming nulls keep the existing value."""
    previous = existing.select(
        "brand_name", "drug_id", F.struct(*DRUG_ATTRIBUTES).alias("stored")
    )
    merged_columns = {
        name: F.coalesce(name, f"stored.{name}") for name in DRUG_ATTRIBUTES
    }
    is_changed = reduce(
        or_,
        (~F.col(name).eqNullSafe(F.col(f"stored.{name}")) for name in merged_columns),
    )
    is_new = F.col("drug_id").isNull()
    upserts = checkpoint(
        incoming.join(previous, "brand_name", "left")
        .withColumns(merged_columns)
        .where(is_new | is_changed)
        .select(*existing.columns)
    )
    inserts = assign_surrogate_keys(
        upserts.where(is_new), ["brand_name"], "drug_id", used_ids
    )
    return union_all([upserts.where(~is_new), inserts])


def apply_catalog_upserts(existing: DataFrame, upserts: DataFrame) -> DataFrame:
    """Apply `upserts` to the catalog and record the `action` taken for each brand."""
    is_changed = F.col("changed")
    versions = union_all(
        [
            existing.withColumn("changed", F.lit(False)),
            upserts.withColumn("changed", F.lit(True)),
        ]
    )
    latest_values = [
        F.max_by(name, is_changed).alias(name) for name in ("drug_id", *DRUG_ATTRIBUTES)
    ]
    action = (
        F.when(F.bool_and(is_changed), "inserted")
        .when(F.bool_or(is_changed), "updated")
        .otherwise("unchanged")
    )
    return versions.groupBy("brand_name").agg(*latest_values, action.alias("action"))


def select_mergeable_sales(standardized: DataFrame) -> DataFrame:
    """Return deduplicated distributor sales with all required fields and no imputed territory."""
    is_complete = all_not_null("sale_date", "drug_name", "territory_id", "revenue")
    valid_sales = standardized.where(is_complete & ~F.col("territory_assigned"))
    return clip_returns(valid_sales).select(*SALE_DEDUP_KEYS).distinct()


def find_new_sales(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming sales that match no existing sale on the deduplication keys.

    An anti join cannot broadcast its left side and would shuffle all existing sales. Finding the
    duplicates with a semi join first lets Spark broadcast a small batch and scan the large table
    without shuffling it.
    """
    duplicates = semi_join(existing, incoming, SALE_DEDUP_KEYS)
    return anti_join(incoming, duplicates, SALE_DEDUP_KEYS)
