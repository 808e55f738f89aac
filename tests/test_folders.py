import os
from decimal import Decimal

import pytest

from rxforge.plans import ingestion, quality
from rxforge.sources import datasets
from rxforge.sources.datasets import Dataset
from rxforge.sources.folders import Folder, output_folder
from tests.awkward import TEXTS
from tests.support import assert_same_rows, make_df, settings

NOTES = Dataset("notes", {"text": "string", "amount": "decimal(24,2)"})


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_round_trip_preserves_strings_and_decimals(spark, tmp_path, file_format):
    amount = Decimal("123456789012345678.91")
    rows = [(text, amount) for text in [*TEXTS, "long " * 50_000]] + [(None, None)]
    folder = output_folder(spark, tmp_path)
    folder.write(NOTES.stored_as(file_format), make_df(spark, NOTES, rows))
    assert_same_rows(folder.read(NOTES).collect(), rows)


@pytest.mark.parametrize(
    "formats", [("csv", "csv"), ("csv", "parquet"), ("parquet", "csv")]
)
def test_reads_latest_written_version(spark, tmp_path, formats):
    folder = output_folder(spark, tmp_path)
    for text, file_format in zip(["old", "new"], formats):
        folder.write(NOTES.stored_as(file_format), make_df(spark, NOTES, [(text, 1)]))
    assert folder.read(NOTES).collect() == [("new", 1)]


def test_partially_written_dataset_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "notes.parquet" / "_temporary").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="notes"):
        Folder(spark, tmp_path).read(NOTES)


def test_failed_write_is_not_treated_as_empty_dataset(spark, tmp_path):
    folder = output_folder(spark, tmp_path)
    single_partition_df = spark.range(0, 1, numPartitions=1)
    failing_df = single_partition_df.selectExpr(
        "raise_error('task failed') AS text", "1 AS amount"
    )
    with pytest.raises(Exception, match="task failed"):
        folder.write(NOTES, failing_df)
    assert folder.locate(NOTES) is None


def test_rejects_output_folder_with_unmanaged_files(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("text,amount\n")
    with pytest.raises(FileExistsError, match="other files"):
        output_folder(spark, tmp_path)
    assert [path.name for path in tmp_path.iterdir()] == ["notes.csv"]


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
def test_matches_source_csv_columns_by_header(spark, tmp_path, encoding):
    (tmp_path / "notes.csv").write_text(
        'Amount,remark,TEXT\r\n1.50,unused,"a,b"\r\n', encoding
    )
    assert Folder(spark, tmp_path).read(NOTES).collect() == [("a,b", Decimal("1.50"))]


def test_source_csv_must_match_declared_schema(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("text\nhello\n")
    with pytest.raises(ValueError, match="lacks the columns amount"):
        Folder(spark, tmp_path).read(NOTES)
    (tmp_path / "notes.csv").write_text("text,amount\nhello,plenty\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        Folder(spark, tmp_path).read(NOTES).collect()


def test_deduplication_keeps_first_row_in_file_without_line_numbers(spark, tmp_path):
    lines = [
        ",".join(datasets.TERRITORIES.columns),
        "T1,First,,,1,5,9.50",
        "T1,Again,,,2,6,1.00",
    ]
    (tmp_path / "territories.csv").write_text("\n".join(lines))
    cleaned_df = quality.clean_territories(spark, str(tmp_path))
    assert cleaned_df.collect() == [("T1", "First", None, None, 1, 5, Decimal("9.50"))]


def test_orders_files_by_mtime_and_name_regardless_of_size_and_column_order(
    spark, tmp_path
):
    def write_csv(name, mtime, columns, territories):
        rows = [
            {"territory_id": territory, "territory_name": name}
            for territory in territories
        ]
        lines = [
            columns,
            *([row.get(column, "") for column in columns] for row in rows),
        ]
        file = tmp_path / "territories.csv" / name
        file.write_text("\n".join(map(",".join, lines)))
        os.utime(file, (mtime, mtime))

    (tmp_path / "territories.csv").mkdir()
    columns = list(datasets.TERRITORIES.columns)
    write_csv("001 a.csv", 2_000, columns, ["T1", "T2"])
    write_csv("002.csv", 2_000, columns[::-1], [*["T3"] * 500, "T1", "T2"])
    write_csv("003.csv", 1_000, columns, ["T2"])
    cleaned_df = quality.clean_territories(spark, str(tmp_path))
    names = dict(cleaned_df.select("territory_id", "territory_name").collect())
    assert names == {"T1": "001 a.csv", "T2": "003.csv", "T3": "002.csv"}


@pytest.mark.parametrize(
    ("last_drug", "is_shared"), [("Alvora", True), ('"two\nlines"', False)]
)
def test_splits_large_csv_into_partitions_unless_multiline(
    spark, tmp_path, last_drug, is_shared
):
    drugs = [*["Alvora"] * 999, last_drug]
    lines = [
        f"2024-01-01,{drug},T1,{number},1.00,1.00" for number, drug in enumerate(drugs)
    ]
    header = ",".join(list(datasets.RAW_SALES.columns)[1:])
    (tmp_path / "pharma_sales.csv").write_text("\n".join([header, *lines]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        sales_df = Folder(spark, tmp_path).read(datasets.RAW_SALES)
        assert (sales_df.rdd.getNumPartitions() > 1) == is_shared
        assert [row.units_sold for row in sorted(sales_df.collect())] == list(
            range(1_000)
        )


def test_outlet_column_is_optional_for_single_pharmacy_report(spark, tmp_path):
    header = ",".join(["datum", *map(str.upper, datasets.DRUG_CLASSES)])
    (tmp_path / "outlet_monthly_units.csv").write_text(
        f"{header}\n2024-01-31,1,2,3,4,5,6,7,8.5\n"
    )
    melted_df = ingestion.melt_monthly_units(spark, str(tmp_path))
    assert dict(melted_df.select("drug_name", "units_sold").collect())["R06"] == 8.5
