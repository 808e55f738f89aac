"""Clean the six raw sources: deduplicate, cast types and drop invalid rows.

Strings are never trimmed or case-folded, and empty strings are not treated as null. Deduplication
uses the raw values, so rows that become identical only after clipping are not merged.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxforge.functions.columns import all_not_null
from rxforge.functions.dates import parse_iso_date
from rxforge.functions.numbers import clip, to_money
from rxforge.operators.frames import first_per_key

# Rows that match on these columns are duplicates of the same event, regardless of their IDs.
SALE_DEDUP_KEYS = (
    "sale_date",
    "drug_name",
    "territory_id",
    "units_sold",
    "unit_price",
    "revenue",
)
ACTIVITY_DEDUP_KEYS = (
    "rep_id",
    "rep_name",
    "territory_id",
    "hcp_id",
    "activity_type",
    "activity_date",
    "duration_minutes",
    "samples_left",
    "outcome",
)

# Bounds and defaults for master data and contact reports.
MAX_YEARS_EXPERIENCE = 60
MAX_CONTACT_MINUTES = 480
DEFAULT_SPECIALTY = "General Practice"
DEFAULT_TIER = "Tier 3"


@dataclass(frozen=True)
class Cleaner:
    """Cleans one source in two steps, which a job can run separately to count dropped rows.

    `collapse` deduplicates rows and records each group's size in `copies`. Deduplication is always
    an aggregation, so even heavily duplicated rows are combined map-side before the shuffle.
    `repair` then casts types, clips values and drops invalid rows.
    """

    collapse: Callable[[DataFrame], DataFrame]
    repair: Callable[[DataFrame], DataFrame]

    def __call__(self, raw: DataFrame) -> DataFrame:
        return self.repair(self.collapse(raw).drop("copies"))


def _deduplicate_events(
    raw: DataFrame, id_column: str, identity: Sequence[str]
) -> DataFrame:
    """Deduplicate events on the `identity` columns, keeping the lowest ID."""
    return (
        raw.groupBy(*identity)
        .agg(F.min(id_column).alias(id_column), F.count("*").alias("copies"))
        .select(id_column, *identity, "copies")
    )


def _deduplicate_by_key(raw: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key by `line_no`, without filling its nulls from later rows."""
    value_cols = [name for name in raw.columns if name not in (key, "line_no")]
    first_values = [F.min_by(name, "line_no").alias(name) for name in value_cols]
    return raw.groupBy(key).agg(*first_values, F.count("*").alias("copies"))


def _keep_all_rows(raw: DataFrame) -> DataFrame:
    return raw.withColumn("copies", F.lit(1))


def repair_sales(sales: DataFrame) -> DataFrame:
    """Keep sales with a drug, revenue and a valid date, and clip returns (negative values) to 0."""
    parsed = sales.withColumn("sale_date", parse_iso_date("sale_date"))
    return clip_returns(parsed.where(all_not_null("drug_name", "revenue", "sale_date")))


def clip_returns(sales: DataFrame) -> DataFrame:
    return sales.withColumns(
        {"units_sold": clip("units_sold", 0), "revenue": clip("revenue", 0)}
    )


def repair_activities(activities: DataFrame) -> DataFrame:
    """Keep activities with a rep and a valid date, and clip durations and sample counts."""
    return activities.withColumns(
        {
            "activity_date": parse_iso_date("activity_date"),
            "duration_minutes": clip("duration_minutes", 0, MAX_CONTACT_MINUTES),
            "samples_left": clip("samples_left", 0),
        }
    ).where(all_not_null("rep_id", "activity_date"))


def repair_prescriptions(lines: DataFrame) -> DataFrame:
    """Keep lines with a prescriber, a drug and a valid date, and recompute `total_value`."""
    quantity = clip("quantity", 1)
    return lines.withColumns(
        {
            "prescription_date": parse_iso_date("prescription_date"),
            "quantity": quantity,
            "total_value": to_money(quantity * F.col("unit_price")),
        }
    ).where(all_not_null("hcp_id", "drug_name", "prescription_date"))


def repair_hcps(hcps: DataFrame) -> DataFrame:
    """Clip years of experience and fill null specialties and tiers with defaults."""
    clipped = hcps.withColumn(
        "years_experience", clip("years_experience", 0, MAX_YEARS_EXPERIENCE)
    )
    return clipped.fillna({"specialty": DEFAULT_SPECIALTY, "tier": DEFAULT_TIER})


def repair_territories(territories: DataFrame) -> DataFrame:
    """Clip negative quotas and rep counts to 0."""
    return territories.withColumns(
        {name: clip(name, 0) for name in ("annual_quota", "assigned_rep_count")}
    )


def repair_campaigns(campaigns: DataFrame) -> DataFrame:
    """Parse dates, clip negative budgets to 0 and cap `hcps_reached` at `hcps_targeted`."""
    return campaigns.withColumns(
        {
            "start_date": parse_iso_date("start_date"),
            "end_date": parse_iso_date("end_date"),
            "budget": clip("budget", 0),
            "hcps_reached": F.least("hcps_reached", "hcps_targeted"),
        }
    )


clean_sales = Cleaner(
    partial(_deduplicate_events, id_column="sale_id", identity=SALE_DEDUP_KEYS),
    repair_sales,
)
clean_rep_activity = Cleaner(
    partial(_deduplicate_events, id_column="activity_id", identity=ACTIVITY_DEDUP_KEYS),
    repair_activities,
)
clean_prescriptions = Cleaner(
    partial(_deduplicate_by_key, key="prescription_id"), repair_prescriptions
)
clean_hcps = Cleaner(partial(_deduplicate_by_key, key="hcp_id"), repair_hcps)
clean_territories = Cleaner(
    partial(_deduplicate_by_key, key="territory_id"), repair_territories
)
clean_campaigns = Cleaner(_keep_all_rows, repair_campaigns)


def clean_drug_catalog(raw: DataFrame) -> DataFrame:
    """Deduplicate the catalog by brand, keeping the entry with the lowest `drug_id`."""
    return first_per_key(raw, ["brand_name"], "drug_id").select(*raw.columns)
