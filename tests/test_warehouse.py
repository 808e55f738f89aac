import os
import uuid
from datetime import date
from urllib.parse import unquote

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from rxforge.plans import warehouse
from rxforge.sources import datasets, deliveries
from rxforge.sources.delivered_csv import SOURCE_FILE_COLUMN
from rxforge.sources.folders import Folder
from rxforge.sources.warehouse import Warehouse
from tests.support import Stopped, assert_same_rows, write_source

SALES = [(1, "2024-03-05", "Alvora", "T1")] * 2 + [(2, "soon", "", "T9")]


@pytest.fixture
def target(tmp_path):
    """Return the location and database keyword arguments for a new warehouse."""
    location = tmp_path / "team's 100% warehouse"
    return {"warehouse_dir": str(location), "database": f"test_{uuid.uuid4().hex}"}


@pytest.fixture
def delivery(tmp_path):
    """Create an input directory containing only two of the seven sources."""
    write_source(tmp_path / "delivery", datasets.RAW_SALES, SALES)
    write_source(tmp_path / "delivery", datasets.RAW_TERRITORIES, [(1, "T1")])
    return tmp_path / "delivery"


def table(spark, target, name):
    return Warehouse(spark, target["database"], target["warehouse_dir"]).read(name)


def test_load_parses_dates_and_reports_missing_files_and_orphans(
    spark, delivery, target, caplog
):
    report = warehouse.warehouse_load(spark, str(delivery), **target).collect()
    sale_date = date(2024, 3, 5)
    assert ("pharma_sales", 4, 3, 1, sale_date, sale_date) in report
    assert ("prescriptions", 6, 0, 0, None, None) in report
    assert "Skipping prescriptions" in caplog.text
    assert "FAIL; orphan rows by check: {'sales_territory': 1}" in caplog.text


def test_load_appends_only_new_files_and_replace_resets_ledger(
    spark, delivery, target, monkeypatch
):
    def load_and_count(**options):
        warehouse.warehouse_load(spark, str(delivery), **target, **options)
        return [
            table(spark, target, name).count()
            for name in ("territories", "pharma_sales")
        ]

    def fail_after_append(*args, append=Warehouse.append):
        append(*args)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Warehouse, "append", fail_after_append)
        load_and_count()
    assert load_and_count() == [1, 3]
    write_source(delivery, datasets.RAW_SALES, SALES[:2])
    assert load_and_count() == [1, 5]
    assert load_and_count(replace=True) == [1, 2]
    write_source(delivery, datasets.RAW_SALES, SALES)
    assert load_and_count() == [1, 5]


@pytest.mark.parametrize(
    "step, rows_left", [("_ledger", 3), ("_declare", 3), ("_register", 2)]
)
def test_replace_is_atomic_when_interrupted(
    spark, target, tmp_path, monkeypatch, step, rows_left
):
    def load(write_fn, sales):
        write_source(tmp_path / "delivery", datasets.RAW_SALES, sales)
        df = Folder(spark, tmp_path / "delivery").read_with_file(datasets.RAW_SALES)
        target_warehouse = Warehouse(spark, target["database"], target["warehouse_dir"])
        write_fn(target_warehouse, "sales", df, deliveries.compute_file_digests(df))
        return table(spark, target, "sales")

    def simulate_failure(*_):
        raise Stopped

    load(deliveries.append_unseen, SALES)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Warehouse, step, simulate_failure)
        load(deliveries.replace_all, SALES[:2])
    assert table(spark, target, "sales").count() == rows_left

    # The ledger must match the remaining rows, and their files must stay readable after the next replace.
    old_files = load(deliveries.append_unseen, SALES[:rows_left]).inputFiles()
    assert load(deliveries.replace_all, SALES[:1]).count() == 1
    assert spark.read.parquet(*map(unquote, old_files)).count() == rows_left


def test_file_digests_distinguish_content_without_json_serialization(
    spark, monkeypatch
):
    monkeypatch.delattr(F, "to_json")
    files = {
        "sent": [("a", None), ("b", "c")],
        "sent in another order": [("b", "c"), ("a", None)],
        "null in another column": [(None, "a"), ("b", "c")],
        "empty instead of null": [("a", ""), ("b", "c")],
        "cut elsewhere": [("a", None), ("bc", "")],
        "paired otherwise": [("a", "c"), ("b", None)],
    }
    rows = [(*row, name) for name, file_rows in files.items() for row in file_rows]
    digests = deliveries.compute_file_digests(
        spark.createDataFrame(rows, ["x", "y", SOURCE_FILE_COLUMN])
    )
    copy_numbers = dict(digests.select(SOURCE_FILE_COLUMN, "copy").collect())
    assert copy_numbers == dict.fromkeys(files, 1) | {"sent in another order": 2}


def test_load_skips_files_recorded_with_json_digests(spark, delivery, target):
    df = Folder(spark, delivery).read(datasets.RAW_TERRITORIES)
    ledger_entry = df.selectExpr(
        "concat('1:', xxhash64(to_json(struct(*)))) AS digest", "1 AS copy"
    )
    target_warehouse = Warehouse(spark, target["database"], target["warehouse_dir"])
    target_warehouse.replace("territories", df, ledger_entry)
    warehouse.warehouse_load(spark, str(delivery), **target)
    assert table(spark, target, "territories").count() == 1
    assert deliveries.has_json_digests(target_warehouse, "territories")
    assert not deliveries.has_json_digests(target_warehouse, "pharma_sales")


def test_file_is_appended_once_even_if_touched_or_renamed(spark, target, tmp_path):
    sales_dir = tmp_path / "delivery" / "pharma_sales.csv"
    sales_dir.mkdir(parents=True)

    def write_sales_csv(name, *units):
        lines = [f"3/9/2024,Alvora,T1,{count},1.00,1.00" for count in units]
        header = ",".join(list(datasets.RAW_SALES.columns)[1:])
        (sales_dir / name).write_text("\n".join([header, *lines]))

    def load_and_get_units():
        warehouse.warehouse_load(
            spark, str(sales_dir.parent), **target, date_formats=["month_first"]
        )
        sales = table(spark, target, "pharma_sales").where("sale_date = '2024-03-09'")
        return sorted(row.units_sold for row in sales.collect())

    write_sales_csv("a.csv", 1, 2)
    assert load_and_get_units() == [1, 2]
    write_sales_csv("b.csv", 3)
    assert load_and_get_units() == [1, 2, 3]
    os.utime(sales_dir / "a.csv")
    (sales_dir / "b.csv").rename(sales_dir / "c.csv")
    assert load_and_get_units() == [1, 2, 3]


def test_audit_counts_unmatched_and_null_foreign_keys_as_orphans(
    spark, delivery, target
):
    rows_by_table = {
        "hcp_master": [{"hcp_id": "H1", "territory_id": t} for t in ("T1", "T9")],
        "rep_activity": [
            {"territory_id": territory} for territory in ("T1", "t1", None)
        ],
        "prescriptions": [{"hcp_id": hcp} for hcp in ("H1", "H2", "H2", None)],
    }
    for name, rows in rows_by_table.items():
        write_source(delivery, warehouse.RAW_TABLES[name], rows)
    warehouse.warehouse_load(spark, str(delivery), **target)
    orphans = warehouse.warehouse_audit(spark, **target).where("section = 'orphans'")
    counts = dict(orphans.drop("section").collect())
    assert counts == {
        "hcp_territory": 1,
        "activity_territory": 2,
        "prescription_hcp": 3,
    }


def test_reconciliation_reports_missing_file_or_table_as_mismatch(
    spark, delivery, target, tmp_path, caplog
):
    write_source(tmp_path / "earlier", datasets.DRUG_REFERENCE, [(1, "Alvora")])
    warehouse.warehouse_sync_outputs(spark, str(tmp_path / "earlier"), **target)
    report = warehouse.reconcile_row_counts(spark, str(delivery), **target).collect()
    assert ("drug_reference", None, 1, "MISMATCH", False) in report
    assert ("territories", 1, None, "MISMATCH", False) in report
    assert "The file of drug_reference is missing" in caplog.text
    assert "The table of territories is missing" in caplog.text


def test_all_ten_outputs_are_published(spark, target, tmp_path):
    row_counts = {name: count for count, name in enumerate(warehouse.SYNCED_OUTPUTS)}
    for name, dataset in warehouse.SYNCED_OUTPUTS.items():
        write_source(tmp_path / "outputs", dataset, [{}] * row_counts[name])
    report = warehouse.warehouse_sync_outputs(
        spark, str(tmp_path / "outputs"), **target
    ).collect()
    assert len(report) == 10
    assert report == [(name, "SUCCESS", count) for name, count in row_counts.items()]


@pytest.mark.parametrize("replace", [False, True])
def test_new_session_discovers_existing_tables_including_empty_ones(
    spark, delivery, target, replace
):
    write_source(delivery, datasets.RAW_HCPS, [])
    warehouse.warehouse_load(spark, str(delivery), replace=replace, **target)
    initial_audit = warehouse.warehouse_audit(spark, **target).collect()
    for name in warehouse.RAW_TABLES:
        spark.sql(f"DROP TABLE {target['database']}.{name}")
    assert ("table", "pharma_sales", 3) in initial_audit
    assert_same_rows(
        warehouse.warehouse_audit(spark, **target).collect(), initial_audit
    )


def test_opening_database_at_different_location_raises(spark, target, tmp_path):
    Warehouse(spark, target["database"], target["warehouse_dir"])
    with pytest.raises(ValueError, match="is kept in"):
        Warehouse(spark, target["database"], str(tmp_path / "elsewhere"))


def test_failed_publish_preserves_rows_and_does_not_block_other_tables(
    spark, target, tmp_path
):
    output_dir = tmp_path / "outputs"
    write_source(output_dir, datasets.HCP_SEGMENTS, [("H1",), ("H2",)])
    warehouse.warehouse_sync_outputs(spark, str(output_dir), **target)
    # Simulate a corrupt Parquet file.
    (output_dir / "hcp_segments.parquet").write_text("not Parquet")
    write_source(output_dir, datasets.FEATURE_IMPORTANCE, [("lag_1", 100.0, 1)])

    report = warehouse.warehouse_sync_outputs(spark, str(output_dir), **target)
    assert_same_rows(
        report.where("status != 'SKIPPED'").collect(),
        [("hcp_segments", "FAILED", None), ("public_feature_importance", "SUCCESS", 1)],
    )
    assert table(spark, target, "hcp_segments").count() == 2


def test_available_outputs_are_appended_once_and_can_be_previewed(
    spark, target, tmp_path
):
    write_source(
        tmp_path / "outputs", datasets.HCP_SEGMENTS, [(f"H{n}",) for n in (4, 2, 3, 1)]
    )
    for _ in range(2):
        report = warehouse.warehouse_append_outputs(
            spark, str(tmp_path / "outputs"), **target
        )
    assert report.where("NOT skipped").collect() == [("hcp_segments", 2, False, 4)]
    assert warehouse.warehouse_audit(spark, **target).collect() == [
        ("table", "hcp_segments", 4)
    ]
    previews = [
        row.record for row in warehouse.warehouse_previews(spark, **target).collect()
    ]
    assert previews == [f'{{"hcp_id":"H{number}"}}' for number in (1, 2, 3)]


def test_audit_reports_empty_warehouse(spark, target, caplog):
    assert warehouse.warehouse_audit(spark, **target).collect() == []
    assert "is empty" in caplog.text


def test_export_overwrites_tables_and_detects_row_count_mismatch(
    spark, delivery, target, monkeypatch
):
    """Mock Spark's JDBC calls so the test does not need a database server."""
    jdbc_writes = {}

    def record_jdbc_write(writer, url, name, mode, properties):
        jdbc_writes[name] = mode, properties["user"], properties["numPartitions"]

    monkeypatch.setattr(DataFrameWriter, "jdbc", record_jdbc_write)
    monkeypatch.setattr(DataFrameReader, "jdbc", lambda *_, **__: spark.range(3, 4))
    # Dummy username.
    monkeypatch.setenv("RXFORGE_JDBC_USER", "tester")
    warehouse.warehouse_load(spark, str(delivery), **target)
    table_names = ["pharma_sales", "territories"]
    report = warehouse.warehouse_export(
        spark, jdbc_url="jdbc:none", tables=table_names, **target
    )
    assert jdbc_writes == dict.fromkeys(table_names, ("overwrite", "tester", "8"))
    assert report.collect() == [
        ("pharma_sales", 3, 3, "MATCH"),
        ("territories", 1, 3, "MISMATCH"),
    ]
