"""Test forecast accuracy on holdout data and the calculations derived from the forecasts."""

import math
from collections import defaultdict
from datetime import date
from statistics import mean, median
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxforge.models import binned_rows, demand_model, outlook
from rxforge.models.boosting import BoostedTrees, Features
from rxforge.models.layout import ROWS_PER_TASK_SETTING, get_training_partitions
from rxforge.operators.demand import PANEL_KEY
from rxforge.plans import dashboards, demand
from rxforge.plans.tables import Tables
from rxforge.sources import datasets
from tests.support import (
    assert_same_rows,
    read_csv_records,
    make_df,
    settings,
    stage_sizes,
    run_report_sql,
)

FAST_TRAINING_PARAMS = {"maxIter": 3, "maxDepth": 5, "seed": 1}


def panel_key(row):
    return tuple(row[name] for name in PANEL_KEY)


class RollingMeanModelStub:
    """Model stub that uses `rolling_mean_3` as its prediction."""

    def predict(self, rows):
        return rows.withColumn("prediction", F.col("rolling_mean_3"))


def test_predictions_are_clamped_and_truncated_but_residuals_are_not_truncated(spark):
    rows = [
        {"drug_name": f"D{number}", "units_sold": 0, "rolling_mean_3": prediction}
        for number, prediction in enumerate([9.0, 9.0, 9.0, 9.0, -1.5, 3.9])
    ]
    split = demand_model.split_by_position(
        make_df(spark, datasets.DEMAND_FEATURES, rows)
    )
    forecasts_df = demand_model.build_holdout_forecasts(RollingMeanModelStub(), split)
    assert_same_rows(
        forecasts_df.select(
            "drug_name", "observation", "predicted", "residual"
        ).collect(),
        [("D4", 0, 0, 0.0), ("D5", 1, 3, -3.9)],
    )


def test_training_is_independent_of_row_order_and_partitioning(spark, tmp_path):
    df = spark.range(600).selectExpr(
        "id", "nullif(id % 7, 0) AS x", "id % 7 + id % 3 AS y"
    )
    features = Features(["x", "id"])
    first_model, second_model = (
        BoostedTrees.fit(
            train_df,
            features,
            "y",
            ["id"],
            600,
            subsamplingRate=0.8,
            **FAST_TRAINING_PARAMS,
        )
        for train_df in (df, df.orderBy(F.desc("id")).repartition(3))
    )
    second_model.save(spark, str(tmp_path))
    loaded_model = BoostedTrees.load(spark, str(tmp_path))
    assert_same_rows(
        first_model.predict(df).collect(), loaded_model.predict(df).collect()
    )


def test_trees_can_split_within_a_long_tail(spark):
    size_expr = "CASE id WHEN 0 THEN 1000 WHEN 1 THEN 10000 ELSE 1 + id / 100 END"
    df = spark.range(1_000).selectExpr("id", f"{size_expr} AS size")
    model = BoostedTrees.fit(
        df, Features(["size"], ["size"]), "size", ["id"], 1_000, **FAST_TRAINING_PARAMS
    )
    outliers = model.predict(df).where("id < 2").orderBy("id").collect()
    assert [row.prediction for row in outliers] == pytest.approx(
        [1_000, 10_000], rel=0.01
    )
    assert model.importances() == {"size": pytest.approx(1)}


def test_importances_recover_known_effects_of_independent_features(spark):
    # The first tree can split only once, so later trees fit the weak effect with a small step size.
    df = spark.range(400).selectExpr("id", "id % 2 AS strong", "id div 2 % 2 AS weak")
    df = df.withColumn("y", 3 * F.col("strong") + F.col("weak"))
    stump_params = {"maxIter": 25, "maxDepth": 1, "stepSize": 0.1}
    model = BoostedTrees.fit(
        df, Features(["strong", "weak"]), "y", ["id"], 400, **stump_params
    )
    assert model.importances() == pytest.approx({"strong": 0.9, "weak": 0.1}, abs=0.001)


def test_detects_long_tailed_features_from_input_rows(spark):
    df = spark.range(1_000).selectExpr(
        "id AS even", "1e6 / (id + 1) AS long", "7 AS flat"
    )
    assert Features(df.columns).with_long_tails_of(df).long_tailed == ["long"]
    assert (
        Features(df.columns).with_long_tails_of(df.where("even > 500")).long_tailed
        == []
    )


def test_training_partitions_scale_with_row_count(spark):
    assert [get_training_partitions(spark, 10**power) for power in (6, 8, 10)] == [
        50,
        5_000,
        500_000,
    ]
    with settings(spark, {ROWS_PER_TASK_SETTING: "1000000"}):
        assert get_training_partitions(spark, 10**10) == 10_000


@pytest.fixture
def noisy_rows(spark):
    return spark.range(3_000).selectExpr(
        "id",
        "nullif(id % 7, 0) AS x",
        "sin(id) AS z",
        "1 + id % 5 / 3 AS w",
        "id % 7 * sin(id) + id / 900 + cos(id * id) AS y",
    )


def fit_model(rows, rows_per_task, **options):
    with settings(rows.sparkSession, {ROWS_PER_TASK_SETTING: str(rows_per_task)}):
        return BoostedTrees.fit(
            rows, Features(["x", "z", "id"]), "y", ["id"], 3_000, **options
        )


@pytest.mark.parametrize(
    "options", [{"maxBins": 128}, {"weightCol": "w", "stepSize": 0.15}]
)
def test_large_table_training_builds_same_trees_with_bounded_task_count(
    spark, noisy_rows, options
):
    options = FAST_TRAINING_PARAMS | options | {"minInstancesPerNode": 20}
    small_table_model = fit_model(noisy_rows, 3_000, **options)
    with stage_sizes(spark) as task_counts:
        large_table_model = fit_model(noisy_rows, 10, **options)
    assert max(task_counts) <= max(spark.sparkContext.defaultParallelism, 8)
    expected, actual = (
        dict(model.predict(noisy_rows).select("id", "prediction").collect())
        for model in (small_table_model, large_table_model)
    )
    assert actual == pytest.approx(expected, abs=1e-8)
    assert large_table_model.importances() == pytest.approx(
        small_table_model.importances()
    )


def test_large_table_subsampling_is_independent_of_partitioning(
    spark, noisy_rows, tmp_path, monkeypatch
):
    monkeypatch.setattr("rxforge.models.binned_rows._TREES_PER_CHECKPOINT", 2)
    options = FAST_TRAINING_PARAMS | {
        "maxDepth": 2,
        "subsamplingRate": 0.8,
        "featureSubsetStrategy": "0.6",
    }
    first_model = fit_model(noisy_rows, 10, **options)
    fit_model(noisy_rows.repartition(3), 20, **options).save(spark, str(tmp_path))
    loaded_model = BoostedTrees.load(spark, str(tmp_path))
    assert (
        first_model.predict(noisy_rows).collect()
        == loaded_model.predict(noisy_rows).collect()
    )
    roots_df = spark.read.parquet(str(tmp_path / "trees" / "data")).where(
        "nodeData.id = 0"
    )
    sample_sizes = {root.nodeData.rawCount for root in roots_df.collect()}
    assert list(sample_sizes) == pytest.approx([2_400] * 3, abs=80)


def test_forecast_chart_does_not_rescan_raw_sales(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(demand_model, "train", lambda _: RollingMeanModelStub())
    chart_df = dashboards.forecast_vs_actual_by_month(spark, sample_dir)
    assert not [
        path for path in chart_df.inputFiles() if datasets.RAW_SALES.name in path
    ]
    history = defaultdict(int)
    for row in run_report_sql("monthly_demand_panel", sample_dir):
        history[row["drug_name"], row["year_month"]] += row["units_sold"]
    assert {row[:2]: row.history_units for row in chart_df.collect()} == history


@pytest.mark.parametrize("options", [{"subsamplingRate": 0.8}, {"weightCol": "w"}])
def test_tail_split_optimization_reduces_tasks_without_changing_predictions(
    spark, noisy_rows, monkeypatch, options
):
    x_with_outliers = F.when(F.col("id") < 12, F.col("id") + 10).otherwise(F.col("x"))
    df = noisy_rows.withColumn("x", x_with_outliers).withColumn(
        "y", F.expr("y + pow(nvl(x, 0), 5)")
    )
    task_totals, predictions = [], []
    for max_tail_rows in (100, 0):
        monkeypatch.setattr("rxforge.models.binned_rows._MAX_TAIL_ROWS", max_tail_rows)
        with stage_sizes(spark) as task_counts:
            model = fit_model(
                df, 10, **FAST_TRAINING_PARAMS | options | {"maxIter": 2, "maxDepth": 3}
            )
        task_totals.append(sum(task_counts))
        predictions.append(model.predict(df).collect())
    assert task_totals[0] < task_totals[1]
    assert predictions[0] == predictions[1]


def test_train_test_split_computes_each_feature_row_once(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda name: call_count.add(1) or name)
    df = make_df(
        spark, datasets.DEMAND_FEATURES, [{"drug_name": f"D{n}"} for n in range(10)]
    )
    tables.demand_features = df.withColumn("drug_name", counting_udf("drug_name"))
    assert tables.demand_split.training_rows == 8
    assert call_count.value == 10


def test_histogram_aggregation_skips_shuffle_within_threshold(spark, monkeypatch):
    examples_df = spark.range(100).selectExpr(
        "double(id % 2) AS x", "id AS tag", "1D AS label"
    )
    stage_counts = []
    with binned_rows.BinnedRows(examples_df, [np.array([0.5])], 100) as rows:
        for max_histograms in (spark.sparkContext.defaultParallelism, 0):
            monkeypatch.setattr(
                binned_rows, "_MAX_UNSHUFFLED_HISTOGRAMS", max_histograms
            )
            with stage_sizes(spark) as task_counts:
                counts, residuals = rows.histograms([], {0: math.inf}, (1, 0, 1.0))[0]
            assert list(counts) == list(residuals * rows.residual_unit) == [50, 50]
            stage_counts.append(len(task_counts))
    assert stage_counts[0] == stage_counts[1] - 1


def test_computes_per_feature_histograms_in_shared_passes(monkeypatch):
    rng = np.random.default_rng(1)
    bin_counts = [3, 1, 12, 256, 40]
    num_rows = 70_000
    bins = np.array(
        [rng.integers(count, size=num_rows) for count in bin_counts], np.uint8
    )
    residuals = rng.integers(-9, 9, num_rows).astype(float)
    block = binned_rows.Block(
        bins=bins,
        tags=np.zeros(num_rows, np.uint32),
        residuals=residuals,
        weights=np.empty(0),
    )
    expected = [
        [
            np.hstack(
                [np.bincount(feature_bins, weights * mask) for feature_bins in bins]
            )
            for weights in (1, residuals)
        ]
        for mask in (bins[2] <= 4, bins[2] > 4)
    ]
    monkeypatch.setattr(np, "bincount", Mock(wraps=np.bincount))
    histograms = binned_rows._compute_histograms(
        [(0, 2, 4)], [1, 2], (1, 0, 1.0), bin_counts, (1, 1), block
    )
    assert np.array_equal([histogram for _, histogram in histograms], expected)
    assert np.bincount.call_count == 4


def test_forecast_origins_include_every_month_of_a_sales_gap(spark):
    sales = [
        ("Alvora", "T1", month, 7, 1, 1)
        for month in (date(2024, 1, 1), date(2025, 10, 1))
    ]
    origins_df = outlook.build_forecast_origins(
        make_df(spark, datasets.DEMAND_PANEL, sales), months=1
    )
    actuals = [row.actual for row in origins_df.orderBy("forecast_month").collect()]
    assert actuals == [0] * 20 + [7, None]


def test_outlook_checkpoints_sales_months_instead_of_forecast_origins(
    spark, monkeypatch
):
    def checkpoint_spy(rows, checkpoint=type(spark.range(0)).checkpoint):
        checkpointed_df = checkpoint(rows)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    row_counts = []
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", checkpoint_spy)
    monkeypatch.setattr(
        BoostedTrees,
        "fit",
        lambda _, features, *args, **kwargs: BoostedTrees(features, None),
    )
    sales = [
        ("Alvora", "T1", month, 7, 1, 1)
        for month in (date(2024, 1, 1), date(2025, 10, 1))
    ]
    panel_df = make_df(spark, datasets.DEMAND_PANEL, sales)
    assert (
        outlook.forecast_future_demand(
            panel_df, make_df(spark, datasets.TERRITORIES, [])
        ).count()
        == 3
    )
    assert max(row_counts) == len(sales)


def test_computes_error_metrics_on_holdout_rows(spark):
    pairs = [(1, 99.0)] * 8 + [(10, 12.5), (40, 20.0)]
    rows = [
        {"drug_name": f"D{number}", "units_sold": actual, "rolling_mean_3": prediction}
        for number, (actual, prediction) in enumerate(pairs)
    ]
    split = demand_model.split_by_position(
        make_df(spark, datasets.DEMAND_FEATURES, rows)
    )
    assert demand_model.compute_metrics(
        RollingMeanModelStub(), split
    ).first().asDict() == {
        "train_rows": 8,
        "test_rows": 2,
        "zero_actuals": 0,
        "mae": 11.25,
        "mape": 0.375,
        "mape_pct": 37.5,
        "mape_nonzero": 0.375,
        "r2": 0.0972,
        "forecast_accuracy_pct": 62.5,
    }


@pytest.fixture(scope="module")
def features(medium_dir):
    return sorted(run_report_sql("demand_features", medium_dir), key=panel_key)


def test_backtest_beats_naive_baseline_without_target_leakage(spark, medium_dir):
    panel = sorted(run_report_sql("monthly_demand_panel", medium_dir), key=panel_key)
    *_, first_test_month, _, last_month = sorted({row["year_month"] for row in panel})
    expected = [
        (*panel_key(row), row["units_sold"], prev_row["units_sold"])
        for prev_row, row in zip(panel, panel[1:])
        if panel_key(prev_row)[:2] == panel_key(row)[:2]
        and row["year_month"] >= first_test_month
    ]
    rows = demand.demand_time_backtest(spark, medium_dir).collect()
    assert_same_rows([row[:-1] for row in rows], expected)
    naive_error = median(abs(row.actual - row.naive) for row in rows)
    assert median(abs(row.actual - row.predicted) for row in rows) < naive_error

    multiplier = F.when(F.col("year_month") == last_month, 50).otherwise(1)
    perturbed_df = demand.monthly_demand_panel(spark, medium_dir).withColumns(
        {
            name: F.col(name) * multiplier
            for name in ("units_sold", "n_transactions", "avg_unit_price")
        }
    )
    assert_same_rows(
        outlook.backtest(perturbed_df).select(*PANEL_KEY, "predicted").collect(),
        [(*panel_key(row), row.predicted) for row in rows],
    )


def test_large_backtest_task_count_does_not_grow_with_row_count(spark):
    months = [date(2024, month, 1) for month in range(1, 13)]
    sales = [("Alvora", f"T{n}", month, 7, 1, 1) for n in range(40) for month in months]
    with settings(spark, {ROWS_PER_TASK_SETTING: "1"}), stage_sizes(
        spark
    ) as task_counts:
        rows = outlook.backtest(make_df(spark, datasets.DEMAND_PANEL, sales)).collect()
    assert [row.predicted for row in rows] == pytest.approx([7] * 120)
    assert max(task_counts) <= max(spark.sparkContext.defaultParallelism, 8)


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_outlook_covers_every_series_with_plausible_forecasts(
    spark, request, data, tmp_path
):
    data_dir = request.getfixturevalue(data)
    rows = demand.demand_three_month_forecast(spark, data_dir, str(tmp_path)).collect()
    panel = sorted(run_report_sql("monthly_demand_panel", data_dir), key=panel_key)
    regions = {
        row["territory_id"]: row["region"]
        for row in run_report_sql("clean_territories", data_dir)
    }
    priced_rows = [row for row in panel if row["avg_unit_price"] is not None]
    prices = {
        panel_key(row)[:2]: row["avg_unit_price"] for row in [*panel, *priced_rows]
    }
    expected = [
        (
            drug,
            territory,
            regions.get(territory),
            horizon,
            date(2026, 1 + horizon, 1),
            price,
        )
        for (drug, territory), price in prices.items()
        for horizon in (1, 2, 3)
    ]
    assert_same_rows([row[:6] for row in rows], expected)
    for *_, price, units, revenue in rows:
        assert 0 <= units < math.inf
        assert revenue == (None if price is None else pytest.approx(units * price))

    recent_units = sum(
        row["units_sold"] for row in panel if row["year_month"] >= date(2025, 11, 1)
    )
    forecast_units = sum(row.forecast_units for row in rows)
    assert data == "awkward_dir" or 0.8 < forecast_units / recent_units < 1.25
    region_rows = read_csv_records(tmp_path / "demand_outlook_by_region.csv")
    assert sum(float(units) for *_, units, _ in region_rows) == pytest.approx(
        forecast_units
    )
