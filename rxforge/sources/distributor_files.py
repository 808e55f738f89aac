"""Parse distributor sales files, whose column names and order vary by distributor."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxforge.functions.csv_text import (
    parse_amount,
    parse_integer,
    split_fields,
    unquote,
)
from rxforge.functions.dates import parse_iso_date
from rxforge.functions.numbers import clip
from rxforge.operators.frames import join_lookup
from rxforge.operators.ordering import add_row_numbers
from rxforge.session import materialize
from rxforge.sources.datasets import SALES

# Maps each standard sales column to the header aliases that distributors use for it.
HEADER_ALIASES = {
    "sale_date": ("datum", "date", "Date"),
    "drug_name": ("product", "Product", "Drug"),
    "territory_id": ("region", "Region", "Territory"),
    "units_sold": ("quantity", "Quantity"),
    "unit_price": (),
    "revenue": ("amount", "Amount", "Sales"),
}
REQUIRED_COLUMNS = ("sale_date", "drug_name", "units_sold", "revenue")

# A unit price derived from revenue can be as large as the revenue, so it needs the same precision.
DERIVED_PRICE_TYPE = SALES.columns["revenue"]

_LINE_BREAK = r"\r?\n"


def parse_lines(files_df: DataFrame) -> DataFrame:
    """Parse each non-empty line after a file's header into a row of typed standard columns.

    A line is `malformed` if its quoting is invalid or its field count differs from the header's.
    Malformed rows have null values but keep `raw_line`. Every row includes its file's `layout`.
    """
    lines_df = (
        _with_layout(files_df)
        .select("file_id", "layout", F.posexplode(F.split("content", _LINE_BREAK)))
        .where((F.col("pos") > 0) & (F.col("col") != ""))
        .select(
            "file_id",
            (F.col("pos") + 1).alias("line_no"),
            F.col("col").alias("raw_line"),
            "layout",
        )
        # Repartition so that a large file is parsed in parallel, not just by the task that read it.
        .repartition("file_id", "line_no")
        .withColumn("fields", split_fields("raw_line"))
    )
    is_well_formed = F.coalesce(
        F.array_size("fields") == F.col("layout.width"), F.lit(False)
    )
    raw_fields = {
        name: F.when(is_well_formed, F.get("fields", F.col("layout")[name] - 1))
        for name in HEADER_ALIASES
    }
    unquoted_df = lines_df.withColumns(
        {**raw_fields, "malformed": ~is_well_formed}
    ).withColumns({name: unquote(F.col(name)) for name in HEADER_ALIASES})
    return unquoted_df.drop("fields").withColumns(
        {
            "raw_line": F.when(F.col("malformed"), F.col("raw_line")),
            "sale_date": parse_iso_date("sale_date"),
            "units_sold": parse_integer("units_sold"),
            "unit_price": parse_amount("unit_price", SALES.columns["unit_price"]),
            "revenue": parse_amount("revenue", SALES.columns["revenue"]),
        }
    )


def standardize(lines_df: DataFrame) -> DataFrame:
    """Convert well-formed lines to sales records, deriving prices for files with no price column.

    `territory_assigned` flags rows from files with no territory column, to be filled in by
    `assign_territories`.
    """
    derived_price = F.round(F.col("revenue") / clip("units_sold", 1), 2)
    price = F.when(_is_column_missing("unit_price"), derived_price).otherwise(
        F.col("unit_price")
    )
    return (
        lines_df.where(~F.col("malformed"))
        .withColumn("unit_price", price.cast(DERIVED_PRICE_TYPE))
        .select(
            "file_id",
            "line_no",
            *HEADER_ALIASES,
            _is_column_missing("territory_id").alias("territory_assigned"),
            _missing_columns().alias("missing_columns"),
        )
    )


def assign_territories(sales_df: DataFrame, territories_df: DataFrame) -> DataFrame:
    """Distribute sales from files with no territory column evenly across all known territories.

    Assignment hashes the file ID and line number, so it is deterministic across runs and retries.
    """
    candidates_df = territories_df.select(
        F.col("territory_id").alias("drawn")
    ).distinct()
    slots_df, slot_count = add_row_numbers(candidates_df, ["drawn"], "slot", start=0)
    hashed_df = sales_df.withColumn(
        "slot", F.pmod(F.xxhash64("file_id", "line_no"), max(slot_count, 1))
    )
    territory = F.when(F.col("territory_assigned"), F.col("drawn")).otherwise(
        F.col("territory_id")
    )
    # Materialize the lookup so Spark knows it is small enough to broadcast, avoiding a sales shuffle.
    assigned_df = join_lookup(hashed_df, materialize(slots_df), ["slot"])
    return assigned_df.withColumn("territory_id", territory).select(*sales_df.columns)


def find_incomplete_files(files_df: DataFrame) -> DataFrame:
    """Return the files whose header is missing a required column, including files with no records."""
    return (
        _with_layout(files_df)
        .select("file_id", "file_name", _missing_columns().alias("missing_columns"))
        .where(F.col("missing_columns").isNotNull())
    )


def _with_layout(files_df: DataFrame) -> DataFrame:
    """Add `layout`: the header `width` and each standard column's 1-based position (0 if missing)."""

    def resolve_alias(field: Column) -> Column:
        accepted_headers = {
            name: [name, *aliases] for name, aliases in HEADER_ALIASES.items()
        }
        header_name = unquote(field)
        return F.coalesce(
            *(
                F.when(header_name.isin(variants), name)
                for name, variants in accepted_headers.items()
            )
        )

    header = F.split("content", _LINE_BREAK, 2)[0]
    # Use a generator because predicate pushdown would inline a projection into every pushed filter.
    headers_df = files_df.withColumn(
        "names", F.explode(F.array(F.transform(split_fields(header), resolve_alias)))
    )
    positions = [
        F.array_position("names", name).cast("int").alias(name)
        for name in HEADER_ALIASES
    ]
    return headers_df.withColumn(
        "layout", F.struct(F.array_size("names").alias("width"), *positions)
    )


def _is_column_missing(name: str) -> Column:
    return F.coalesce(F.col("layout")[name], F.lit(0)) == 0


def _missing_columns() -> Column:
    missing = F.concat_ws(
        ",", *(F.when(_is_column_missing(name), name) for name in REQUIRED_COLUMNS)
    )
    return F.nullif(missing, F.lit(""))
