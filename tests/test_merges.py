"""Test merges against pure-Python reference implementations, and their target tables."""

from collections import defaultdict

import pytest

from rxforge.operators.cleaning import SALE_DEDUP_KEYS
from rxforge.operators.demand import build_monthly_panel
from rxforge.operators.frames import create_small_dataframe
from rxforge.operators.merging import assign_surrogate_keys
from rxforge.plans import ingestion, merges
from rxforge.sources import datasets
from rxforge.sources.datasets import DRUG_ATTRIBUTES, Dataset
from rxforge.sources.folders import Folder
from rxforge.sources.incremental import AppendTable, UpsertTable
from tests.support import (
    Stopped,
    assert_same_rows,
    make_df,
    settings,
    read_source_rows,
    run_report_sql,
)

STOCK = Dataset("stock", {"item": "string", "units": "int"})


def test_catalog_merge_overwrites_only_with_non_null_values(spark, data_dir, tmp_path):
    existing_rows = read_source_rows(data_dir, datasets.DRUG_REFERENCE)
    existing = {
        row["brand_name"]: row
        for row in sorted(existing_rows, key=lambda row: -row["drug_id"])
    }
    incoming = {
        row["brand_name"]: row
        for row in run_report_sql("ingest_drug_reference", data_dir)
    }

    def build_expected_row(brand):
        old, new = (
            [*map(side.get(brand, {}).get, DRUG_ATTRIBUTES)]
            for side in (existing, incoming)
        )
        values = [
            old_value if new_value is None else new_value
            for old_value, new_value in zip(old, new)
        ]
        action = (
            "inserted"
            if brand not in existing
            else "unchanged" if values == old else "updated"
        )
        return brand, *values, action

    catalog_rows = merges.merge_drug_reference(spark, data_dir, str(tmp_path)).collect()
    assert_same_rows(
        [(row[0], *row[2:]) for row in catalog_rows],
        map(build_expected_row, existing | incoming),
    )
    id_by_brand = {row.brand_name: row.drug_id for row in catalog_rows}
    new_ids = {id_by_brand[brand] for brand in incoming.keys() - existing.keys()}
    assert all(
        id_by_brand[brand] == entry["drug_id"] for brand, entry in existing.items()
    )
    assert len(new_ids - {entry["drug_id"] for entry in existing_rows}) == len(
        id_by_brand
    ) - len(existing)

    rerun_rows = merges.merge_drug_reference(spark, data_dir, str(tmp_path)).collect()
    assert_same_rows(rerun_rows, [(*row[:-1], "unchanged") for row in catalog_rows])


def test_catalog_merge_recovers_from_partial_write(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def fail_after_partial_write(table, df, batch, upsert=UpsertTable.upsert):
        upsert(table, df.limit(1) if batch else df, batch)
        if batch:
            next(tmp_path.rglob("batch=1/_SUCCESS")).unlink()
            raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(UpsertTable, "upsert", fail_after_partial_write)
        merges.merge_drug_reference(spark, awkward_dir, str(tmp_path))
    resumed_df = merges.merge_drug_reference(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        resumed_df.collect(), merges.merge_drug_reference(spark, awkward_dir).collect()
    )


def get_expected_changed_months(spark, data_dir):
    """Return the expected totals for months changed by merging the distributor files."""
    existing = [
        tuple(map(sale.get, SALE_DEDUP_KEYS))
        for sale in run_report_sql("clean_sales", data_dir)
    ]
    distributor_df = ingestion.standardize_sales_files(spark, data_dir).where(
        "NOT territory_assigned"
    )
    incoming = {
        (sale_date, drug, territory, units and max(units, 0), price, max(revenue, 0))
        for sale_date, drug, territory, units, price, revenue in distributor_df[
            list(SALE_DEDUP_KEYS)
        ].collect()
        if None not in (sale_date, drug, territory, revenue)
    }
    monthly_sales = defaultdict(list)
    for is_new, sales in enumerate([existing, incoming - set(existing)]):
        for sale_date, drug, territory, units, _, revenue in sales:
            monthly_sales[drug, territory, sale_date.replace(day=1)].append(
                (is_new, units or 0, revenue, 1)
            )
    totals = {key: map(sum, zip(*sales)) for key, sales in monthly_sales.items()}
    return [
        (*key, new_count, new_count == total_count, units, revenue, total_count)
        for key, (new_count, units, revenue, total_count) in totals.items()
        if new_count
    ]


def assert_tables_consistent(store):
    sales_df = store.sales.read()
    assert sales_df.select("sale_id").distinct().count() == sales_df.count()
    assert_same_rows(
        store.demand.read().collect(), build_monthly_panel(sales_df).collect()
    )


def test_late_sales_merge_is_idempotent(spark, data_dir, tmp_path):
    report_df = merges.merge_late_sales(spark, data_dir, str(tmp_path))
    assert_same_rows(report_df.collect(), get_expected_changed_months(spark, data_dir))
    assert merges.merge_late_sales(spark, data_dir, str(tmp_path)).collect() == []
    assert_tables_consistent(merges.SalesStore(Folder(spark, tmp_path)))


def test_late_sales_merge_recovers_from_failure_between_table_writes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def fail_after_initial_load(table, df, batch, upsert=UpsertTable.upsert):
        if batch:
            raise Stopped
        upsert(table, df, batch)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(UpsertTable, "upsert", fail_after_initial_load)
        merges.merge_late_sales(spark, awkward_dir, str(tmp_path))
    report_df = merges.merge_late_sales(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        report_df.collect(), get_expected_changed_months(spark, awkward_dir)
    )
    assert_tables_consistent(merges.SalesStore(Folder(spark, tmp_path)))


@pytest.mark.parametrize(
    ("taken", "first_id"),
    [([], 1), ([7, -3], 8), ([2**63 - 1], 0), ([2**63 - 1, 1, 5], 8)],
)
def test_surrogate_keys_do_not_collide_with_existing_ids(spark, taken, first_id):
    existing_ids_df = create_small_dataframe(
        spark, [(existing_id,) for existing_id in taken], "number bigint"
    )
    keyed_df = assign_surrogate_keys(spark.range(3), ["id"], "number", existing_ids_df)
    assert dict(keyed_df.collect()) == {index: first_id + index for index in range(3)}


def test_append_table_is_idempotent_and_ignores_uncommitted_batches(spark, tmp_path):
    table = AppendTable(Folder(spark, tmp_path), STOCK)
    for batch in (0, 0, 1):
        table.append(make_df(spark, STOCK, [("pills", batch)]), batch)
    (tmp_path / "stock" / "batch=1" / "_SUCCESS").unlink()
    assert table.read().collect() == [("pills", 0)]


def test_upsert_table_returns_latest_row_per_key_across_snapshots(spark, tmp_path):
    table = UpsertTable(Folder(spark, tmp_path), STOCK, ["item"], snapshot_interval=2)
    expected_versions = [{}]
    for batch, items in enumerate(
        [["a", None], ["b"], ["a"], [None], ["b", "c"], ["a"]]
    ):
        table.upsert(make_df(spark, STOCK, [(item, batch) for item in items]), batch)
        expected_versions.append(expected_versions[-1] | dict.fromkeys(items, batch))
    assert [
        dict(table.read(as_of=batch).collect()) for batch in range(-1, 6)
    ] == expected_versions
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch=4",
        "batch=5",
    }


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = UpsertTable(Folder(spark, tmp_path), STOCK, ["item"], snapshot_interval=1)
    for batch, row_count in [(0, 50_000), (1, 1), (1, 1), (2, 1), (3, 50_000)]:
        table.upsert(
            spark.range(row_count).selectExpr("id AS item", f"{batch} AS units"), batch
        )
    snapshots = {path.name for path in (tmp_path / "stock" / "snapshots").iterdir()}
    assert snapshots == {"batch=1", "batch=3"}


@pytest.fixture(scope="module")
def shelves(spark, tmp_path_factory):
    dataset = Dataset("shelves", {"shop": "string", **STOCK.columns})
    folder = Folder(spark, tmp_path_factory.mktemp("shelves"))
    table = UpsertTable(folder, dataset, ["shop", "item"], bucket_by="shop")
    initial_rows = [
        ("A", "x", 1),
        ("A", "y", 2),
        ("B", "x", 3),
        (None, "x", 4),
        (None, None, 5),
    ]
    table.upsert(make_df(spark, dataset, initial_rows), 0)
    table.upsert(make_df(spark, dataset, [("A", "x", None), (None, None, 6)]), 1)
    return table


def collect_rows_and_plan(build_df, spark):
    """Run a query with automatic broadcast joins disabled and return its rows and executed plan."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        df = build_df()
        rows = df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return rows, plan.partition("== Initial Plan ==")[0]


@pytest.mark.parametrize("few", [0, 100])
def test_key_lookup_avoids_sort_merge_join(spark, shelves, monkeypatch, few):
    monkeypatch.setattr("rxforge.sources.incremental.MAX_BROADCAST_KEYS", few)
    keys = [("A", "x"), ("A", "x"), ("A", "z"), (None, None), ("B", "x")]
    keys_df = create_small_dataframe(spark, keys, "shop string, item string")
    rows, plan = collect_rows_and_plan(lambda: shelves.read(among=keys_df), spark)
    assert_same_rows(rows, [("A", "x", None), (None, None, 6), ("B", "x", 3)])
    assert "SortMergeJoin" not in plan
    assert_same_rows(
        shelves.read(among=keys_df.select("shop")).collect(), shelves.read().collect()
    )


@pytest.mark.parametrize("few", [0, 100])
def test_changed_groups_are_read_and_aggregated_in_one_shuffle(
    spark, shelves, monkeypatch, few
):
    monkeypatch.setattr("rxforge.sources.incremental.MAX_BROADCAST_KEYS", few)
    rows, plan = collect_rows_and_plan(
        lambda: shelves.groups_changed_by(1, ["shop"]).groupBy("shop").sum("units"),
        spark,
    )
    assert dict(rows) == {"A": 2, None: 10}
    key_shuffle_count = 1 if few else 0
    assert plan.count("Exchange hashpartitioning") == 1 + key_shuffle_count
    changed_rows = shelves.groups_changed_by(1, ["shop", "item"]).collect()
    assert_same_rows(changed_rows, [("A", "x", None), (None, None, 6)])
