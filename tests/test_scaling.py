"""Test physical plan properties that only matter on a cluster and are not visible in results."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rxforge.cli import COMMANDS
from rxforge.operators import cleaning, ordering
from rxforge.operators.frames import join_lookup
from rxforge.session import CHECKPOINT_SETTING, checkpoint, get_shared_dir
from rxforge.sources import datasets
from tests.support import assert_same_rows, settings

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "ad_hoc_measures",
        "campaign_observed_lift",
        "hcp_growth_targets",
        "rep_territory_value",
        "territory_measures",
        "territory_scorecard",
        "visit_prescription_lift",
    ],
)
def test_joins_require_no_broadcasts_cartesian_products_or_python_udfs(
    spark, sample_dir, plan_of, name
):
    with settings(spark, NO_BROADCASTS):
        plan = plan_of(COMMANDS[name](spark, sample_dir))
    assert "Join" in plan
    assert not re.search("Broadcast|Cartesian|Python|Arrow", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir, plan_of):
    plan = plan_of(COMMANDS["territory_specialty_mix"](spark, sample_dir))
    assert (
        "struct<line_no:bigint,hcp_id:string,specialty:string,territory_id:string>"
        in plan
    )
    plan = plan_of(COMMANDS["rep_sample_drops"](spark, sample_dir))
    assert "EqualTo(activity_type,Sample Drop)" in plan
    plan = plan_of(COMMANDS["quota_attainment"](spark, sample_dir))
    assert (
        "GreaterThanOrEqual(sale_date,2024-01-01), LessThan(sale_date,2026-01-01)"
        in plan
    )


def test_measure_date_range_is_pushed_down_to_fact_table_scan(
    spark, sample_dir, plan_of
):
    where = {"calendar_date": {"from": "2025-01-01", "to": "2025-03-31"}}
    plan = plan_of(
        COMMANDS["ad_hoc_measures"](spark, sample_dir, ["total_revenue"], (), where)
    )
    assert (
        "GreaterThanOrEqual(sale_date,2025-01-01), LessThan(sale_date,2025-04-01)"
        in plan
    )


@pytest.mark.parametrize(
    ("dataset", "cleaner"),
    [
        (datasets.RAW_SALES, cleaning.clean_sales),
        (datasets.RAW_PRESCRIPTIONS, cleaning.clean_prescriptions),
    ],
)
def test_deduplication_uses_partial_aggregation_before_single_shuffle(
    spark, sample_dir, plan_of, dataset, cleaner
):
    plan = plan_of(cleaner(spark.read.parquet(f"{sample_dir}/{dataset.name}.parquet")))
    before_shuffle, _ = plan.split(") Exchange")
    assert "partial_min" in before_shuffle


@pytest.mark.parametrize("name", ["rep_features", "visit_prescription_lift"])
def test_activities_are_scanned_once(spark, sample_dir, plan_of, name):
    report_df = COMMANDS[name](spark, sample_dir)
    report_df.collect()
    plan = plan_of(report_df)
    executed_scans = re.findall(
        r"Scan parquet +\((\d+)\)", plan.partition("== Initial Plan ==")[0]
    )
    activity_scans = re.findall(r"\((\d+)\) Scan parquet.*\nOutput.*rep_id", plan)
    assert len([scan for scan in executed_scans if scan in activity_scans]) == 1


def test_skew_join_applies_when_lookup_is_grouped_by_join_key(spark, plan_of):
    skewed_df = spark.range(0, 90_000, 1, 12).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id"
    )
    key_counts_df = skewed_df.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, NO_BROADCASTS | skew_join_conf):
        joined_df = join_lookup(skewed_df, key_counts_df, ["key"])
        assert len(joined_df.collect()) == 90_000
        assert "skew=true" in plan_of(joined_df)


def test_row_numbering_spreads_skewed_sort_key_across_partitions(spark):
    skewed_df = spark.range(8_000).selectExpr("id", "if(id % 10 = 0, id, 5) AS value")
    with settings(spark, NO_COALESCING):
        numbered_df = ordering.add_row_numbers(skewed_df, ["value", "id"]).rows
    partition_sizes = dict(
        numbered_df.groupBy(F.spark_partition_id()).count().collect()
    )
    assert max(partition_sizes.values()) < 2_000


def test_checkpoints_are_written_to_shared_dir(spark):
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    existing_checkpoints = set(shared_dir.rglob("rdd-*"))
    df = checkpoint(spark.range(10))
    assert set(shared_dir.rglob("rdd-*")) - existing_checkpoints
    assert df.count() == 10


@pytest.mark.parametrize(
    "name", ["prescriber_concentration", "territory_kpis", "top_reps"]
)
def test_report_recovers_from_lost_shuffle_output_and_cached_blocks(
    spark, sample_dir, name
):
    report_df = COMMANDS[name](spark, sample_dir)
    expected = report_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_same_rows(report_df.collect(), expected)


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
