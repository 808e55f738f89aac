"""Evaluate measures with arbitrary groupings and filters."""

from collections.abc import Collection, Iterator, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from rxforge.functions.columns import all_of, matches_selection
from rxforge.functions.dates import Period, calendar_parts, month_start
from rxforge.measures import star
from rxforge.measures.definitions import MEASURES, Scope, Total
from rxforge.operators.frames import (
    join_lookup,
    global_aggregate,
    full_outer_join_all,
    create_small_dataframe,
    union_all,
)
from rxforge.session import checkpoint

LEVEL = "level"

Selections = Mapping[str, Collection]


def evaluate(
    tables: star.SourceFrames,
    measures: Sequence[str],
    by: Sequence[str] = (),
    where: Selections | None = None,
    subtotals: Sequence[Sequence[str]] = (),
) -> DataFrame:
    """Return one row per observed combination of the `by` attributes, with a column per measure.

    `where` maps attributes to their allowed values or range. An attribute that is not reachable
    from a measure's table does not affect that measure, which is repeated for each of its values.
    Only groupings that would cross join two unrelated high-cardinality dimensions are rejected.

    Each entry in `subtotals` is a subset of `by` to add as a grouping set. The result then includes
    a `level` column with the index of the grouping set, where 0 is `by` itself.
    """
    where = where or {}
    _validate_names(measures, MEASURES, "measure")
    _validate_names([*by, *where], star.ATTRIBUTES, "attribute")
    _validate_names(
        [name for grouping in subtotals for name in grouping], by, "subtotal attribute"
    )

    required_totals = dict.fromkeys(
        total for name in measures for total in MEASURES[name].totals
    )
    aliases = {total: f"_total_{index}" for index, total in enumerate(required_totals)}
    grouping_sets = [by, *subtotals]

    # Totals at the full report grain define the output rows; the rest are joined on as lookups.
    base_dfs, lookups, partial_key_dfs = [], [], []
    for scope, totals, fact_df in _plan_scans(tables, aliases, by, where):
        scope_attrs = star.reachable(scope.table) - scope.ignored
        keys = [name for name in by if name in scope_attrs]
        selections = {
            name: values for name, values in where.items() if name in scope_attrs
        }
        partial_df = _compute_partial_totals(
            tables, fact_df, scope, totals, keys, selections
        )
        is_at_key_grain = {*keys, *selections} <= star.get_direct_attributes(
            scope.table
        )
        totals_df = _finalize_totals(
            partial_df, totals, keys, grouping_sets, is_at_key_grain
        )
        if len(keys) == len(by) and scope == Scope(scope.table):
            base_dfs.append(totals_df)
        else:
            lookups.append((totals_df, keys))
        if len(keys) < len(by) and scope == Scope(scope.table):
            partial_key_dfs.append(partial_df.select(*keys).distinct())
    if not base_dfs:
        expanded_df = union_all(
            _expand_missing_attributes(tables, df, by, where) for df in partial_key_dfs
        )
        base_dfs.append(
            _group_by_grouping_sets(expanded_df, by, grouping_sets)
            .count()
            .drop("count")
        )

    grand_totals = [
        (level,) for level, grouping in enumerate(grouping_sets) if not grouping
    ]
    if grand_totals:
        base_dfs.append(
            create_small_dataframe(
                base_dfs[0].sparkSession, grand_totals, f"{LEVEL} int"
            )
        )
    report_df = full_outer_join_all(base_dfs, [LEVEL, *by])
    for totals_df, keys in lookups:
        report_df = join_lookup(report_df, totals_df, [LEVEL, *keys], match_nulls=True)

    def build_measure(name: str) -> Column:
        measure = MEASURES[name]
        return measure.formula(
            *(F.col(aliases[total]) for total in measure.totals)
        ).alias(name)

    return report_df.select(
        *([LEVEL] if subtotals else []), *by, *map(build_measure, measures)
    )


def _plan_scans(
    tables: star.SourceFrames,
    aliases: Mapping[Total, str],
    by: Sequence[str],
    where: Selections,
) -> Iterator[tuple[Scope, dict[str, Total], DataFrame]]:
    """Yield (scope, totals, input DataFrame) for each group of totals aggregated together.

    Sums computed alongside a distinct count are shuffled once per distinct value. When the tables
    are materialized, and so cheap to rescan, each distinct count therefore gets its own scan.
    """
    is_materialized = getattr(tables, "is_output", False)
    totals_by_scan = {}
    for total, name in aliases.items():
        scan_key = name if is_materialized and total.is_distinct_count else None
        totals_by_scan.setdefault((total.scope.table, scan_key), {})[name] = total
    for (table, _), totals in totals_by_scan.items():
        fact_df = _add_total_inputs(tables, table, totals, by, where)
        for scope in dict.fromkeys(total.scope for total in totals.values()):
            yield scope, {
                name: agg for name, agg in totals.items() if agg.scope == scope
            }, fact_df


def _add_total_inputs(
    tables: star.SourceFrames,
    table_name: str,
    totals: Mapping[str, Total],
    by: Sequence[str],
    where: Selections,
) -> DataFrame:
    """Read a table and add an aggregation input column for each of `totals`.

    Totals with different scopes, such as the current and previous month, share one checkpointed
    pre-aggregation so that the fact table is scanned only once.
    """
    table = star.TABLES[table_name]
    scopes = {total.scope for total in totals.values()}
    common_filters = {
        a: values
        for a, values in where.items()
        if not any(a in s.ignored for s in scopes)
    }
    period = _get_scan_period(
        common_filters, max((scope.months_back for scope in scopes), default=0)
    )
    df = (
        tables.within(table.source, period) if period else getattr(tables, table.source)
    )
    df = df.withColumns(
        {column: F.expr(total.expression) for column, total in totals.items()}
    )
    if len(scopes) < 2 or not table.date:
        return df

    required_attrs, _ = _resolve_lookups(table_name, {*by, *where})
    date_col = (
        F.col(table.date)
        if required_attrs & star.DAILY_ATTRIBUTES
        else month_start(table.date)
    )
    distinct_cols = [
        column for column, total in totals.items() if total.is_distinct_count
    ]
    sums = [
        F.sum(column).alias(column) for column in totals if column not in distinct_cols
    ]
    grain = [
        date_col.alias(table.date),
        *sorted(required_attrs.intersection(table.attributes)),
        *distinct_cols,
    ]
    return checkpoint(df.groupBy(*grain).agg(F.count("*").alias("_rows"), *sums))


def _resolve_lookups(table: str, attributes: set[str]) -> tuple[set[str], list[tuple]]:
    """Return `attributes` plus the join keys they require, and the dimension lookups to perform."""
    required_attrs, lookups = set(attributes), []
    for dimension, dimension_attrs in reversed(star.gains(table).items()):
        if required_attrs & dimension_attrs:
            lookups.insert(0, (dimension, sorted(required_attrs & dimension_attrs)))
            required_attrs.add(dimension.key)
    return required_attrs, lookups


def _compute_partial_totals(
    tables: star.SourceFrames,
    df: DataFrame,
    scope: Scope,
    totals: Mapping[str, Total],
    keys: Sequence[str],
    selections: Selections,
) -> DataFrame:
    """Return filtered partial totals with `keys`, pre-aggregating before any dimension join."""
    table = star.TABLES[scope.table]
    direct_attrs = star.get_direct_attributes(scope.table)
    required_attrs, lookups = _resolve_lookups(
        scope.table, {*keys, *(selections.keys() - direct_attrs)}
    )
    if table.date:
        date_col = (
            F.add_months(table.date, scope.months_back)
            if scope.months_back
            else table.date
        )
        df = df.withColumns(calendar_parts(date_col))
    distinct_cols = [name for name, total in totals.items() if total.is_distinct_count]
    sums = [F.sum(name).alias(name) for name in totals if name not in distinct_cols]
    df = (
        df.where(_build_selection_filter(selections, direct_attrs))
        .groupBy(*sorted(required_attrs & direct_attrs), *distinct_cols)
        .agg(F.count("*").alias("_rows"), *sums)
    )
    for dimension, attributes in lookups:
        dimension_df = getattr(tables, dimension.source).withColumn(
            dimension.marker, F.lit(True)
        )
        df = join_lookup(
            df, dimension_df.select(dimension.key, *attributes), [dimension.key]
        )
    return df.fillna(False).where(
        _build_selection_filter(selections, selections.keys() - direct_attrs)
    )


def _finalize_totals(
    partial_df: DataFrame,
    totals: Mapping[str, Total],
    keys: Sequence[str],
    grouping_sets: Sequence[Sequence[str]],
    is_at_key_grain: bool,
) -> DataFrame:
    """Aggregate the partial totals into final totals for each grouping set.

    If `partial_df` is grouped only by `keys` (`is_at_key_grain`) and one distinct-count column, its
    values are already unique per group in any grouping set with all keys. A plain count is used
    there to avoid a second shuffle.
    """
    finest_levels = [
        level for level, grouping in enumerate(grouping_sets) if {*keys} <= {*grouping}
    ]
    has_single_distinct = sum(total.is_distinct_count for total in totals.values()) == 1

    def count_distinct(name: str) -> Column:
        if not (is_at_key_grain and has_single_distinct):
            return F.count_distinct(name)
        if len(finest_levels) == len(grouping_sets):
            return F.count(name)
        is_unique = F.col(LEVEL).isin(finest_levels)
        value = F.col(name)
        return F.count(F.when(is_unique, value)) + F.count_distinct(
            F.when(~is_unique, value)
        )

    agg_exprs = [
        (count_distinct(name) if total.is_distinct_count else F.sum(name)).alias(name)
        for name, total in totals.items()
    ]
    return _group_by_grouping_sets(partial_df, keys, grouping_sets).agg(*agg_exprs)


def _group_by_grouping_sets(
    df: DataFrame, keys: Sequence[str], grouping_sets: Sequence[Sequence[str]]
) -> GroupedData:
    """Group by all grouping sets in one pass; keys outside a set are null at that level."""

    def mask_key(key: str) -> Column:
        levels = [
            level for level, grouping in enumerate(grouping_sets) if key in grouping
        ]
        return F.when(F.col(LEVEL).isin(levels), F.col(key)).alias(key)

    exploded_df = df.withColumn(
        LEVEL, F.explode(F.lit(list(range(len(grouping_sets)))))
    )
    return exploded_df.groupBy(LEVEL, *map(mask_key, keys))


def _expand_missing_attributes(
    tables: star.SourceFrames, df: DataFrame, by: Sequence[str], where: Selections
) -> DataFrame:
    """Add the `by` attributes missing from `df`, repeating rows for each selected member."""
    while missing_attrs := [name for name in by if name not in df.columns]:
        members_df = _get_attribute_members(tables, missing_attrs[0], by, where)
        common_cols = {*members_df.columns} & {*df.columns}
        new_cols = [name for name in members_df.columns if name not in common_cols]
        high_cardinality = [
            star.HIGH_CARDINALITY_ATTRIBUTES & {*names}
            for names in (df.columns, new_cols, common_cols)
        ]
        if high_cardinality[0] and high_cardinality[1] and not high_cardinality[2]:
            raise ValueError(
                f"Cannot pair every {min(high_cardinality[0])} with every {min(high_cardinality[1])}"
            )
        if common_cols:
            # Wrap the keys in a struct to make the join null-safe.
            join_key = F.struct(*sorted(common_cols)).alias("_link")
            df = df.select("*", join_key).join(
                members_df.select(*new_cols, join_key), "_link", "left"
            )
            df = df.drop("_link")
        else:
            large_df, small_df = (
                (members_df, df)
                if high_cardinality[1] or not df.columns
                else (df, members_df)
            )
            inlined_rows = F.inline(
                global_aggregate(small_df, F.collect_list(F.struct("*")))
            )
            df = large_df.select("*", inlined_rows) if small_df.columns else large_df
    return df


def _get_attribute_members(
    tables: star.SourceFrames, attribute: str, by: Sequence[str], where: Selections
) -> DataFrame:
    """Return the distinct selected values of `attribute` and its related attributes in `by`."""
    source_tables = star.find_source_tables(attribute)
    related_attrs = star.CALENDAR_ATTRIBUTES
    if attribute not in related_attrs:
        related_attrs = star.reachable(source_tables[0]) - related_attrs
    keys = [name for name in by if name in related_attrs]
    selections = {
        name: values for name, values in where.items() if name in related_attrs
    }

    def read_members(table: str) -> DataFrame:
        df = _add_total_inputs(tables, table, {}, keys, selections)
        return _compute_partial_totals(
            tables, df, Scope(table), {}, keys, selections
        ).select(*keys)

    return union_all(map(read_members, source_tables)).distinct()


def _get_scan_period(selections: Selections, months_back: int) -> Period | None:
    """Return the period to scan for a date or year range filter, so other dates can be pruned."""
    date_range, year_range = (
        selections.get(name) for name in ("calendar_date", "year")
    )
    if not isinstance(date_range, Mapping):
        if not isinstance(year_range, Mapping):
            return None
        date_range = {
            "from": date(year_range.get("from", 1), 1, 1),
            "to": date(year_range.get("to", 9999), 12, 31),
        }
    start_ordinal = (
        date.fromisoformat(str(date_range.get("from", date.min))).toordinal()
        - 31 * months_back
    )
    end_date = date.fromisoformat(str(date_range.get("to", date.max)))
    return Period(
        date.fromordinal(max(start_ordinal, 1)),
        end_date + timedelta(end_date < date.max),
    )


def _build_selection_filter(
    selections: Selections, attributes: Collection[str]
) -> Column:
    names = [name for name in selections if name in attributes]
    return all_of(*(matches_selection(name, selections[name]) for name in names))


def _validate_names(names: Sequence[str], allowed: Collection[str], kind: str) -> None:
    for name in names:
        if name not in allowed:
            raise ValueError(
                f"Unknown {kind} {name!r}; choose from {', '.join(sorted(allowed))}"
            )
