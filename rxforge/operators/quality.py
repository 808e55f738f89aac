"""Key and constraint checks. Spark does not enforce constraints, so violations are counted.

`tables` always maps table names to raw or cleaned DataFrames.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxforge.functions.dates import STRICT_DATE_FORMATS, parse_date
from rxforge.functions.numbers import total
from rxforge.operators.frames import explode_records, create_small_dataframe, union_all


class ForeignKey(NamedTuple):
    """A constraint that values of `column` in `child` exist in the same column of `parent`."""

    child: str
    column: str
    parent: str

    @property
    def domain(self) -> str:
        return f"{self.parent}.{self.column}"


FOREIGN_KEYS = {
    "sales_territory": ForeignKey("pharma_sales", "territory_id", "territories"),
    "hcp_territory": ForeignKey("hcp_master", "territory_id", "territories"),
    "activity_territory": ForeignKey("rep_activity", "territory_id", "territories"),
    "prescription_hcp": ForeignKey("prescriptions", "hcp_id", "hcp_master"),
    "activity_hcp": ForeignKey("rep_activity", "hcp_id", "hcp_master"),
    "prescription_drug": ForeignKey("prescriptions", "drug_name", "pharma_sales"),
    "campaign_drug": ForeignKey("promotion_campaigns", "drug_name", "pharma_sales"),
}

# Check suites, mapping each check name to whether a null key counts as a violation.
LOAD_CHECKS = {
    "hcp_territory": True,
    "sales_territory": False,
    "activity_territory": False,
    "prescription_hcp": True,
    "activity_hcp": False,
}
AUDIT_CHECKS = {
    "activity_territory": True,
    "hcp_territory": True,
    "prescription_hcp": True,
}
GATE_CHECKS = {**AUDIT_CHECKS, "activity_hcp": False}

# Warehouse constraints. A primary key implies both NOT NULL and UNIQUE.
PRIMARY_KEYS = {
    "drug_reference": "drug_id",
    "territories": "territory_id",
    "hcp_master": "hcp_id",
    "pharma_sales": "sale_id",
    "rep_activity": "activity_id",
    "prescriptions": "prescription_id",
    "promotion_campaigns": "campaign_id",
}
NOT_NULL_COLUMNS = {
    "drug_reference": ("brand_name",),
    "territories": ("territory_name", "region"),
    "pharma_sales": ("sale_date",),
    "rep_activity": ("rep_id",),
}
UNIQUE_COLUMNS = {"hcp_master": ("npi_number",)}


def get_required_tables(checks: Iterable[str]) -> set[str]:
    """Return the names of the tables read by the foreign key `checks`."""
    keys = [FOREIGN_KEYS[name] for name in checks]
    return {table for key in keys for table in (key.child, key.parent)}


def filter_applicable_checks(
    checks: Mapping[str, bool], table_names: Iterable[str]
) -> dict[str, bool]:
    """Return the `checks` whose required tables are all in `table_names`."""
    return {
        name: checks[name]
        for name in checks
        if get_required_tables([name]) <= set(table_names)
    }


def with_typed_dates(
    df: DataFrame, formats: Sequence[str] = STRICT_DATE_FORMATS
) -> DataFrame:
    """Parse every string column with "date" in its name. Invalid dates become null."""
    date_columns = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and "date" in name.lower()
    ]
    return df.withColumns({name: parse_date(name, formats) for name in date_columns})


def count_constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per constraint with its violation count, using one pass per table."""
    results = union_all(
        _count_table_violations(name, with_typed_dates(df))
        for name, df in tables.items()
    )
    return results.withColumn("passed", F.col("violations") == 0)


def _count_table_violations(table: str, df: DataFrame) -> DataFrame:
    primary_key = PRIMARY_KEYS[table]
    count_exprs = {}
    for name in (primary_key, *NOT_NULL_COLUMNS.get(table, ())):
        count_exprs[name, "not_null"] = F.count("*") - F.count(name)
    for name in (primary_key, *UNIQUE_COLUMNS.get(table, ())):
        count_exprs[name, "unique"] = F.count(name) - F.count_distinct(name)
    violation_counts = df.agg(F.array(*count_exprs.values()).alias("counts"))
    report = explode_records(
        {
            "column_name": F.lit(name),
            "rule": F.lit(rule),
            "violations": F.col("counts")[index],
        }
        for index, (name, rule) in enumerate(count_exprs)
    )
    return violation_counts.select(F.lit(table).alias("table_name"), report)


def orphan_rows(
    tables: Mapping[str, DataFrame], checks: Mapping[str, bool] = LOAD_CHECKS
) -> DataFrame:
    """Return one row per check with the child table's total and orphan row counts."""
    is_orphan = ~F.col("found") & _is_violation(checks, "value")
    return (
        _pad_missing_checks(_count_key_references(tables, list(checks)), list(checks))
        .groupBy("check_name")
        .agg(
            total("child_rows").alias("child_rows"),
            total(F.when(is_orphan, F.col("child_rows"))).alias("orphan_rows"),
        )
        .withColumn("passed", F.col("orphan_rows") == 0)
    )


def find_orphan_keys(
    tables: Mapping[str, DataFrame], checks: Iterable[str] = FOREIGN_KEYS
) -> DataFrame:
    """Return each foreign key's values that have no match in the parent table, including null."""
    return (
        _count_key_references(tables, list(checks))
        .where(~F.col("found"))
        .select(
            "check_name",
            F.col("value").alias("missing_value"),
            "child_rows",
            _is_violation(GATE_CHECKS, "value").alias("fails_gate"),
        )
    )


def summarize_key_checks(orphan_keys: DataFrame) -> DataFrame:
    """Aggregate `find_orphan_keys` output to one row per foreign key, marked PASS or FAIL."""
    return (
        _pad_missing_checks(orphan_keys, list(FOREIGN_KEYS))
        .groupBy("check_name")
        .agg(
            F.count("child_rows").alias("missing_values"),
            total("child_rows").alias("child_rows"),
            (F.count_if("fails_gate") > 0).alias("fails_gate"),
        )
        .withColumn(
            "status", F.when(F.col("missing_values") == 0, "PASS").otherwise("FAIL")
        )
    )


def evaluate_quality_gate(orphan_keys: DataFrame) -> DataFrame:
    """Aggregate `find_orphan_keys` output to one row, `consistent` if no key fails the gate."""
    return orphan_keys.where("fails_gate").agg(
        (F.count("*") == 0).alias("consistent"),
        F.count("*").alias("failing_values"),
        total("child_rows").alias("failing_rows"),
    )


def _count_key_references(
    tables: Mapping[str, DataFrame], checks: Sequence[str]
) -> DataFrame:
    """Count `child_rows` per check and key `value`, and flag the keys `found` in the parent table.

    Each child table is read once for all of its checks, and both sides are reduced to distinct
    values before the join, so hot keys cannot skew it.
    """
    keys = {name: FOREIGN_KEYS[name] for name in checks}

    def unpivot_keys(child: str) -> DataFrame:
        columns = {
            name: F.col(key.column) for name, key in keys.items() if key.child == child
        }
        return (
            tables[child]
            .withColumns(columns)
            .unpivot([], list(columns), "check_name", "value")
        )

    domain_by_check = F.create_map(
        *(F.lit(text) for name in keys for text in (name, keys[name].domain))
    )
    parent_keys = union_all(
        tables[key.parent].select(F.lit(key.domain), key.column).toDF("domain", "value")
        for key in {key.domain: key for key in keys.values()}.values()
    )
    return (
        union_all(map(unpivot_keys, sorted({key.child for key in keys.values()})))
        .groupBy("check_name", "value")
        .agg(F.count("*").alias("child_rows"))
        .withColumn("domain", domain_by_check[F.col("check_name")])
        .join(
            parent_keys.distinct().withColumn("found", F.lit(True)),
            ["domain", "value"],
            "left",
        )
        .fillna({"found": False})
    )


def _is_violation(checks: Mapping[str, bool], key_column: str) -> Column:
    """Return a predicate for whether an unmatched key in `key_column` violates its check."""
    not_null_checks = [name for name, rejects_null in checks.items() if rejects_null]
    check = F.col("check_name")
    return check.isin(not_null_checks) | (
        check.isin(list(checks)) & F.col(key_column).isNotNull()
    )


def _pad_missing_checks(results: DataFrame, checks: Sequence[str]) -> DataFrame:
    """Add a placeholder row per check so that checks with no results are still reported."""
    placeholders = create_small_dataframe(
        results.sparkSession, [(name,) for name in checks], "check_name string"
    )
    return union_all([results, placeholders])
