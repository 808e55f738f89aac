"""Test distributor file ingestion against a reference CSV parser, and registry side outputs."""

import json
import os
import re
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from rxforge.functions.csv_text import split_fields, unquote
from rxforge.operators.frames import create_small_dataframe
from rxforge.plans import ingestion
from rxforge.sources import datasets
from tests.support import (
    assert_same_rows,
    round_to_cents,
    read_csv_records,
    read_source_rows,
    run_report_sql,
    write_source,
)

COLUMN_ALIASES = {
    "sale_date": ["sale_date", "datum", "date", "Date"],
    "drug_name": ["drug_name", "product", "Product", "Drug"],
    "territory_id": ["territory_id", "region", "Region", "Territory"],
    "units_sold": ["units_sold", "quantity", "Quantity"],
    "unit_price": ["unit_price"],
    "revenue": ["revenue", "amount", "Amount", "Sales"],
}


def split(line):
    """Split a CSV line into fields, or return None if its quoting is malformed."""
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (char == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += char
            state = {"start": "plain", "closed": "quoted"}.get(state, state)
    return None if state == "quoted" else fields


def parse_value(column, text):
    if column == "sale_date":
        try:
            return date.fromisoformat(text) if len(text) == 10 else None
        except ValueError:
            return None
    if column == "units_sold":
        return (
            int(text)
            if re.fullmatch(r"-?\d+", text) and -(2**31) <= int(text) < 2**31
            else None
        )
    if column in ("unit_price", "revenue"):
        limit = 10**8 if column == "unit_price" else 10**12
        is_valid_amount = (
            re.fullmatch(r"-?\d+(\.\d\d?)?", text) and abs(Decimal(text)) < limit
        )
        return Decimal(text) if is_valid_amount else None
    return text or None


def records(data_dir):
    """Yield (file ID, line number, raw line, values by column); values is None if malformed."""
    for file in read_source_rows(data_dir, datasets.DISTRIBUTOR_FILES):
        header_line, *lines = re.split(r"\r?\n", file["content"] or "")
        header = split(header_line)
        for line_no, line in enumerate(lines, start=2):
            fields, values = split(line), None
            if fields is not None and len(fields) == len(header):
                values = {
                    column: parse_value(column, text)
                    for source_column, text in reversed(list(zip(header, fields)))
                    for column, aliases in COLUMN_ALIASES.items()
                    if source_column in aliases
                }
            if line:
                yield file["file_id"], line_no, line, values


def test_split_fields_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in product('a,"\r', repeat=length)
    ]
    fields = F.transform(
        split_fields("line"), lambda field: F.ifnull(unquote(field), F.lit(""))
    )
    parsed_df = create_small_dataframe(
        spark, [(line,) for line in lines], "line string"
    ).select("line", fields)
    assert dict(parsed_df.collect()) == {line: split(line) for line in lines}


def test_read_sales_files_parses_rows_and_quarantines_malformed_lines(
    spark, data_dir, tmp_path
):
    rows = ingestion.read_sales_files(spark, data_dir, str(tmp_path)).collect()
    expected = [
        (file_id, line_no, *map((values or {}).get, COLUMN_ALIASES), values is None)
        for file_id, line_no, _, values in records(data_dir)
    ]
    assert_same_rows(rows, expected)

    malformed = [
        tuple(map(str, line_info))
        for *line_info, values in records(data_dir)
        if values is None
    ]
    assert_same_rows(
        read_csv_records(tmp_path / "malformed_sales_lines.csv"), malformed
    )


def test_standardize_sales_files_matches_reference_implementation(
    spark, data_dir, tmp_path
):
    rows = ingestion.standardize_sales_files(spark, data_dir, str(tmp_path)).collect()
    assigned_territories = {
        (row.file_id, row.line_no): row.territory_id
        for row in rows
        if row.territory_assigned
    }
    known_territories = {
        row["territory_id"]
        for row in read_source_rows(data_dir, datasets.RAW_TERRITORIES)
    }
    assert set(assigned_territories.values()) <= known_territories

    def build_expected_row(file_id, line_no, values):
        defaults = {"territory_id": assigned_territories.get((file_id, line_no))}
        if values.get("revenue") is not None and values.get("units_sold") is not None:
            defaults["unit_price"] = round_to_cents(
                values["revenue"] / max(values["units_sold"], 1)
            )
        required_columns = ["sale_date", "drug_name", "units_sold", "revenue"]
        missing_columns = (
            ",".join(column for column in required_columns if column not in values)
            or None
        )
        fields = map((defaults | values).get, COLUMN_ALIASES)
        return file_id, line_no, *fields, "territory_id" not in values, missing_columns

    well_formed = [record for record in records(data_dir) if record[-1] is not None]
    assert_same_rows(
        rows,
        [build_expected_row(*line_key, values) for *line_key, _, values in well_formed],
    )
    assert len(read_csv_records(tmp_path / "distributor_sales.csv")) == len(rows)


def test_territory_assignment_is_uniform_and_deterministic(spark, tmp_path):
    content = "product,amount\n" + "Alvora,1\n" * 4_000
    write_source(tmp_path, datasets.DISTRIBUTOR_FILES, [(1, "sales.csv", content)])
    write_source(
        tmp_path, datasets.RAW_TERRITORIES, enumerate(["T1"] * 9 + ["T2", "T3", "T4"])
    )
    first_df, second_df = (
        ingestion.standardize_sales_files(spark, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(first_df.collect(), second_df.collect())
    counts = Counter(row.territory_id for row in first_df.collect())
    assert list(counts.values()) == pytest.approx([1_000] * 4, rel=0.1)


def test_files_missing_required_columns_are_reported(spark, tmp_path, caplog):
    files = [
        (1, "whole.csv", "date,Drug,quantity,Sales\n"),
        (2, "short.csv", "Drug,Sales\nA,1\n"),
    ]
    write_source(tmp_path / "in", datasets.DISTRIBUTOR_FILES, files)
    write_source(tmp_path / "in", datasets.RAW_TERRITORIES, [(1, "T1")])
    ingestion.standardize_sales_files(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    reported = read_csv_records(tmp_path / "out" / "incomplete_files.csv")
    assert reported == [("2", "short.csv", "sale_date,units_sold")]
    assert "Found 1 incomplete_files" in caplog.text


def test_registry_catalog_is_written_as_csv(spark, awkward_dir, tmp_path):
    ingestion.ingest_drug_reference(spark, awkward_dir, str(tmp_path))
    expected = [
        ["" if value is None else str(value) for value in row.values()]
        for row in run_report_sql("ingest_drug_reference", awkward_dir)
    ]
    assert_same_rows(read_csv_records(tmp_path / "registry_catalog.csv"), expected)


def test_nested_schema_mismatches_do_not_drop_page(spark, tmp_path):
    results = [
        None,
        "text",
        {"products": {"brand_name": "Not in a list"}},
        {
            "openfda": [],
            "products": [None, 7, {"brand_name": "A", "route": [None, "ORAL"]}],
        },
        {
            "openfda": {"generic_name": ["b"], "pharm_class_epc": 3},
            "products": [{"brand_name": "B"}],
        },
    ]
    write_source(
        tmp_path, datasets.REGISTRY_PAGES, [(1, json.dumps({"results": results}))]
    )
    catalog_df = ingestion.ingest_drug_reference(spark, str(tmp_path))
    rows = catalog_df.select(
        "brand_name", "generic_name", "route", "pharm_class"
    ).collect()
    assert_same_rows(rows, [("A", None, None, None), ("B", "b", None, None)])


def test_landed_pages_are_read_in_arrival_order_and_unreadable_pages_reported(
    spark, tmp_path
):
    def make_page(dosage_form):
        return json.dumps(
            {
                "results": [
                    {"products": [{"brand_name": "É", "dosage_form": dosage_form}]}
                ]
            }
        )

    # The second and third pages simulate failed downloads.
    bodies = {
        "z": make_page("TABLET"),
        "y": make_page("CUT")[:-4],
        "x": '{"error": {}}',
        "w": make_page("GEL"),
    }
    landing_dir = tmp_path / "in" / "drug_api_pages"
    landing_dir.mkdir(parents=True)
    for arrival_time, (name, body) in enumerate(bodies.items(), start=1):
        (landing_dir / f"{name}.json").write_text(body, encoding="utf-8-sig")
        os.utime(landing_dir / f"{name}.json", (arrival_time, arrival_time))

    catalog_df = ingestion.ingest_drug_reference(
        spark, str(landing_dir.parent), str(tmp_path / "out")
    )
    assert catalog_df.select("brand_name", "product_type", "page_no").collect() == [
        ("É", "TABLET", 1)
    ]
    assert_same_rows(
        read_csv_records(tmp_path / "out" / "unreadable_pages.csv"),
        [("2", "not valid JSON"), ("3", "no results list")],
    )


def test_duplicate_json_keys_are_tolerated_and_non_string_routes_are_null(
    spark, tmp_path
):
    routes = {"A": "ORAL", "B": ["NASAL", "ORAL"], "C": {"x": 1}, "D": 7, "E": []}
    products = [
        {"brand_name": brand, "route": route} for brand, route in routes.items()
    ]
    body = f'{{"meta": {{"a": 1, "a": 2}}, "results": {json.dumps([{"products": products}])}}}'
    write_source(tmp_path, datasets.REGISTRY_PAGES, [(1, body)])
    catalog_df = ingestion.ingest_drug_reference(spark, str(tmp_path)).select(
        "brand_name", "route"
    )
    assert dict(catalog_df.collect()) == {
        "A": "ORAL",
        "B": "NASAL",
        "C": None,
        "D": None,
        "E": None,
    }
