"""Test that streaming jobs match plain Python over the full input, across micro-batches and restarts."""

from collections import Counter
from datetime import date, timedelta
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rxforge.plans import streams
from rxforge.session import get_shared_dir
from rxforge.sources import datasets
from rxforge.sources.incremental import AppendTable
from rxforge.streaming.activity import RepWeeklyActivity
from rxforge.streaming.prescriptions import PrescriberRfm
from rxforge.streaming.sales import MonthlyDemand, QuotaAttainment, SalesIngestion
from tests.awkward import BAD_DATES
from tests.support import (
    Stopped,
    make_arrow_table,
    assert_same_rows,
    round_to_cents,
    read_source_rows,
    run_report_sql,
)


def groups(rows, key):
    """Group rows by key and collect the non-null values of each column."""
    grouped = {}
    for row in rows:
        columns = grouped.setdefault(key(row), {name: [] for name in row})
        for name in (name for name in row if row[name] is not None):
            columns[name].append(row[name])
    return grouped.items()


def dispositions(data_dir):
    seen = set()
    counts = Counter()
    revenues = Counter()
    for row in read_source_rows(data_dir, datasets.RAW_SALES):
        dedup_key = sale_date, drug, *_, revenue = tuple(row.values())[1:]
        violations = {
            "duplicate": dedup_key in seen,
            "missing_drug": drug is None,
            "missing_revenue": revenue is None,
            "bad_date": sale_date in BAD_DATES,
        }
        month = (
            None
            if violations["bad_date"]
            else date.fromisoformat(sale_date).replace(day=1)
        )
        key = month, next(filter(violations.get, violations), "accepted")
        seen.add(dedup_key)
        counts[key] += 1
        revenues[key] += max(revenue or 0, 0)
    return [(*key, counts[key], revenues[key]) for key in counts]


def monthly_demand(data_dir):
    return [row.values() for row in run_report_sql("monthly_demand_panel", data_dir)]


def yearly_attainment(data_dir):
    quotas = {
        t["territory_id"]: t["annual_quota"]
        for t in run_report_sql("clean_territories", data_dir)
    }
    sales = [
        sale
        for sale in run_report_sql("clean_sales", data_dir)
        if sale["territory_id"] in quotas
    ]
    sales.sort(key=lambda sale: sale["sale_date"])
    for key, group in groups(
        sales, lambda sale: (sale["territory_id"], sale["sale_date"].year)
    ):
        revenue, quota = sum(group["revenue"]), quotas[key[0]]
        band, reached_on = "Below Quota", None
        if quota is not None and revenue * 10 >= quota * 9:
            running_totals = zip(group["sale_date"], accumulate(group["revenue"]))
            reached_on = next(
                (sale_date for sale_date, total in running_totals if total >= quota),
                None,
            )
            band = "At/Above Quota" if reached_on else "Near Quota"
        attainment_pct = round_to_cents(100 * revenue / quota) if quota else None
        yield *key, revenue, quota, attainment_pct, band, reached_on


def prescribers(data_dir):
    prescriptions = run_report_sql("clean_prescriptions", data_dir)
    latest_date = max(rx["prescription_date"] for rx in prescriptions)
    for hcp_id, group in groups(prescriptions, lambda rx: rx["hcp_id"]):
        rx_dates = group["prescription_date"]
        drug_count = len(set(group["drug_name"]))
        totals = (
            len(rx_dates),
            sum(group["total_value"]),
            drug_count,
            sum(group["quantity"]),
        )
        yield hcp_id, (latest_date - max(rx_dates)).days, *totals, min(rx_dates), max(
            rx_dates
        )


def rep_weeks(data_dir):
    def get_rep_week_key(activity):
        activity_date = activity["activity_date"]
        return activity["rep_id"], activity_date - timedelta(activity_date.weekday())

    for key, group in groups(
        run_report_sql("clean_rep_activity", data_dir), get_rep_week_key
    ):
        counts = group["activity_type"].count("Visit"), group["outcome"].count(
            "Positive"
        )
        totals = sum(group["duration_minutes"]), sum(group["samples_left"])
        yield *key, len(group["rep_id"]), *counts, len(set(group["hcp_id"])), *totals


JOBS = {
    SalesIngestion: (streams.stream_sales_intake, dispositions),
    MonthlyDemand: (streams.stream_monthly_demand, monthly_demand),
    QuotaAttainment: (streams.stream_quota_attainment, yearly_attainment),
    PrescriberRfm: (streams.stream_hcp_rfm, prescribers),
    RepWeeklyActivity: (streams.stream_rep_weekly_activity, rep_weeks),
}


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def write_landing_file(landing, dataset, rows):
    file_index = len(list(landing.iterdir()))
    pq.write_table(make_arrow_table(dataset, rows), landing / f"{file_index}.parquet")


@pytest.mark.parametrize("job", JOBS)
def test_restarted_stream_processes_rows_exactly_once(
    spark, awkward_dir, landing, tmp_path, monkeypatch, job
):
    command, compute_expected = JOBS[job]
    rows = read_source_rows(awkward_dir, job.source)
    static_source_kwargs = {"data_dir": awkward_dir} if job is QuotaAttainment else {}

    def run_stream():
        return command(
            spark,
            landing,
            tmp_path / "live store",
            files_per_batch=1,
            **static_source_kwargs,
        )

    def fail_before_commit(self, changes, batch_id, write_batch=job.write_batch):
        write_batch(self, changes, batch_id)
        if batch_id == 1:
            raise Stopped

    write_landing_file(landing, job.source, rows[0::3])
    write_landing_file(landing, job.source, rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(job, "write_batch", fail_before_commit)
        run_stream()
    write_landing_file(landing, job.source, rows[2::3])
    assert_same_rows(run_stream().collect(), compute_expected(awkward_dir))


def test_late_record_with_lower_line_number_supersedes_prescription(
    spark, landing, tmp_path
):
    def process_batch(*records):
        rows = [
            (line_no, rx, hcp, "Alvora", None, rx_date, 2, 10)
            for line_no, rx, hcp, rx_date in records
        ]
        write_landing_file(landing, datasets.RAW_PRESCRIPTIONS, rows)
        rfm = streams.stream_hcp_rfm(spark, landing, tmp_path / "live store")
        return sorted(rfm.select("hcp_id", "frequency", "last_rx_date").collect())

    assert process_batch(
        (10, "RX1", "H1", "2024-01-01"),
        (11, "RX2", "H1", "2024-09-09"),
        (12, "RX3", "H3", "2024-05-05"),
    ) == [("H1", 2, date(2024, 9, 9)), ("H3", 1, date(2024, 5, 5))]
    assert process_batch(
        (1, "RX2", "H2", "2024-02-02"),
        (2, "RX3", "H3", "pending"),
        (99, "RX1", "H9", "2024-12-12"),
    ) == [("H1", 1, date(2024, 1, 1)), ("H2", 1, date(2024, 2, 2))]


def test_running_ingestion_routes_csv_rows_to_accepted_or_quarantine(
    spark, landing, tmp_path
):
    header = ",".join(datasets.RAW_SALES.columns)
    batches = [
        ["1,2024-03-05,Alvora,T1,-2,5.00,-10.00", "2,soon,,T1,1,5.00,5.00"],
        ["3,2024-03-05,Alvora,T1,-2,5.00,-10.00", "4,soon,Alvora,T1,1,5.00,5.00"],
    ]
    ingestion = SalesIngestion(spark, tmp_path / "live store")
    query = ingestion.start(landing, "csv", interval="100 milliseconds")
    for file_index, lines in enumerate(batches):
        (tmp_path / "upload").write_text("\n".join([header, *lines]))
        (tmp_path / "upload").rename(landing / f"{file_index}.csv")
        query.processAllAvailable()
    query.stop()
    ingestion.run(landing, "csv")
    assert ingestion.accepted.read().collect() == [
        (1, date(2024, 3, 5), "Alvora", "T1", 0, 5, 0)
    ]
    reasons = ingestion.quarantine.read().select("sale_id", "reason").collect()
    assert_same_rows(reasons, [(2, "missing_drug"), (4, "bad_date")])


def test_type_mismatch_is_quarantined_without_failing_stream(spark, landing, tmp_path):
    valid = "1,2024-03-05,Alvora,T1,2,5.00,10.00"
    malformed = "2,2024-03-06,Alvora,T1,2,5.00,unknown"
    (landing / "0.csv").write_text(
        "\n".join([",".join(datasets.RAW_SALES.columns), valid, malformed])
    )

    ingestion = SalesIngestion(spark, tmp_path / "intake")
    disposition_counts = (
        ingestion.run(landing, "csv").select("disposition", "row_count").collect()
    )
    assert dict(disposition_counts) == {"accepted": 1, "unreadable": 1}
    assert ingestion.quarantine.read().select(
        "sale_id", "unreadable_record"
    ).collect() == [(2, malformed)]

    demand = MonthlyDemand(spark, tmp_path / "demand").run(landing, "csv")
    assert demand.select("units_sold", "n_transactions").collect() == [(2, 1)]
    quarantined = spark.read.parquet(
        str(tmp_path / "demand" / "unreadable_rows" / "MonthlyDemand")
    )
    assert [row.unreadable_record for row in quarantined.collect()] == [malformed]


@pytest.mark.parametrize("job", [PrescriberRfm, QuotaAttainment])
def test_small_late_batch_reads_one_bucket_per_table_and_leaves_no_temp_files(
    spark, landing, tmp_path, monkeypatch, job
):
    def make_row(row_id, key):
        if job is PrescriberRfm:
            return (
                row_id,
                f"RX{key}",
                f"H{key}",
                "Alvora",
                None,
                "2024-01-01",
                1,
                row_id,
            )
        return row_id, "2024-01-01", "Alvora", f"T{key}", 1, 1, row_id

    territories = spark.range(1).selectExpr(
        "'T7' AS territory_id", "100.00 AS annual_quota"
    )
    stream = job(
        spark, tmp_path / "store", *([territories] if job is QuotaAttainment else [])
    )
    write_landing_file(
        landing, job.source, [make_row(100 + key, key) for key in range(100)]
    )
    stream.run(landing)

    def record_bucket_reads(table, *args, read=AppendTable.read_numbered):
        df = read(table, *args)
        scanned_buckets.update(
            (path.split("/")[-5], path.split("/")[-2]) for path in df.inputFiles()
        )
        return df

    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    scanned_buckets = set()
    existing_temp_paths = set(shared_dir.glob("*/*"))
    write_landing_file(landing, job.source, [make_row(1, 7)])
    with monkeypatch.context() as patch:
        patch.setattr(AppendTable, "read_numbered", record_bucket_reads)
        stream.start(landing).awaitTermination()
    assert set(Counter(table for table, _ in scanned_buckets).values()) == {1}
    assert set(shared_dir.glob("*/*")) <= existing_temp_paths
