"""Tests for random forest forecast invariants and accuracy on holdout months."""

from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from tests.builders import create_df, table, unpack_table
from tests.compare import assert_same_rows, collect_sorted_rows
from weftworks.operators.forest import ForestConfig
from weftworks.plans.forecast import backtests, evaluation, jobs, models, series
from weftworks.plans.forecast.outlook import forecast_next_month_demand
from weftworks.plans.forecast.series import CUTOFF, SERIES_KEY
from weftworks.plans.sales.features import (
    FEATURES,
    build_feature_panel,
    build_quantity_panel,
)

SMALL_FOREST_SETTINGS = models.ForecastSettings(trees=10)


@pytest.fixture(scope="module")
def panel(spark, medium_dir):
    return build_feature_panel(spark.read.parquet(f"{medium_dir}/carpet_sales.parquet"))


@pytest.fixture(scope="module")
def known(panel):
    """Return training target statistics and the latest quantity for each series."""
    panel_pdf = panel.rows.toPandas().sort_values(["month", "sku"])
    train_pdf = panel_pdf[panel_pdf.month < CUTOFF]
    target_stats = train_pdf.groupby(SERIES_KEY).net_qty.agg(
        ["min", "max", "mean", "count"]
    )
    sale_stats = (
        train_pdf[train_pdf.net_qty > 0]
        .groupby(SERIES_KEY)
        .net_qty.agg(["min", "max", "count"])
    )
    latest_qty = panel_pdf.groupby(SERIES_KEY).net_qty.last().to_frame("latest")
    return latest_qty.join(target_stats.add_suffix("_target")).join(
        sale_stats.add_suffix("_sale")
    )


def join_by_series(result_df, series_stats):
    joined_pdf = (
        result_df.drop("forest")
        .toPandas()
        .set_index(SERIES_KEY)
        .join(series_stats, validate="1:1")
    )
    assert len(joined_pdf) == len(series_stats) >= 100
    return joined_pdf


def assert_beats_mean_baseline(pdf):
    error = pdf.forecast - pdf.latest
    baseline_error = pdf.mean_target - pdf.latest
    assert error.abs().mean() < baseline_error.abs().mean()


def test_features_match_hand_computed_values(spark):
    item = {"sku": "s", "collection": "C", "design": "D", "size": "2X3"}
    sales = [("08", 4), ("08", 6), ("10", -2), ("11", 5), ("12", 7)]
    lines = [
        {**item, "period_raw": f"2024-{month}-05", "pieces": qty}
        for month, qty in sales
    ]
    features_df = build_feature_panel(table(spark, "carpet_sales", lines)).rows
    columns = (
        "month_no net_qty sku_lag1 design_lag3 collection_sales_mean design_sales_mean"
    )
    assert_same_rows(
        features_df.select(*columns.split()),
        [
            (8, 10.0, 0.0, 0.0, 0.0, 5 / 3),
            (9, 0.0, 10.0, 0.0, 10.0, 5 / 3),
            (10, -2.0, 0.0, 0.0, 5.0, 5 / 3),
            (11, 5.0, 0.0, 10.0, 10 / 3, 5 / 3),
            (12, 7.0, 5.0, 0.0, 5 / 3, 5 / 3),
        ],
    )


def test_ranks_and_shares_match_hand_computed_values(spark):
    rows = [("AB1", 5.0, 0.0, 10.0), ("AB2", 5.004, 3.0, 20.0), ("AB3", 8.0, 0.0, 10.0)]
    schema = "design string, forecast double, actual double, design_total double"
    designs_df = create_df(spark, schema, rows)
    ranked_df = evaluation.rank_forecasts(
        designs_df.withColumns(dict.fromkeys(["size", "family", "numbers"], F.lit("")))
    )
    assert collect_sorted_rows(ranked_df, "design", "rank_f", "rank_real") == [
        ("AB1", 3, 3),
        ("AB2", 2, 1),
        ("AB3", 1, 2),
    ]
    assert_same_rows(evaluation.rank_metrics(ranked_df), [(3, 2 / 3, 100 / 3, 2 / 3)])

    rows = [("A", 4.0, None), ("B", 2.0, 1.0), ("C", 2.0, -1.0), ("D", -3.0, None)]
    families_df = create_df(
        spark, "family string, forecast double, actual double", rows
    )
    shares_df = evaluation.family_shares(families_df)
    assert collect_sorted_rows(
        shares_df, "family", "forecast_pct", "forecast_rank", "actual_rank"
    ) == [
        ("A", 50.0, 1, None),
        ("B", 25.0, 2, None),
        ("C", 25.0, 2, None),
        ("D", 0.0, 4, None),
    ]


def test_forest_stays_in_target_range_and_beats_mean_baseline(panel, known):
    result_pdf = join_by_series(models.forest_forecasts(panel), known)
    assert result_pdf.forecast.isna().equals(result_pdf.count_target.isna())
    trained_pdf = result_pdf.dropna(subset="forecast")
    assert (trained_pdf.train_rows == trained_pdf.count_target).all()
    assert trained_pdf.forecast.between(
        trained_pdf.min_target, trained_pdf.max_target
    ).all()
    assert_beats_mean_baseline(trained_pdf)


def test_classifier_predicts_whether_series_sells(panel, known):
    trained_pdf = join_by_series(models.predict_sale_probabilities(panel), known).query(
        "train_rows > 0"
    )
    assert (trained_pdf.sale_rows == trained_pdf.count_sale.fillna(0)).all()
    assert (trained_pdf.query("sale_rows == 0").sale_probability == 0).all()
    assert (trained_pdf.query("sale_rows == train_rows").sale_probability == 1).all()
    assert (trained_pdf.will_sell == (trained_pdf.latest > 0)).mean() >= 0.8


def test_hurdle_model_forecasts_integer_piece_counts(panel, known):
    trained_pdf = join_by_series(models.hurdle_forecasts(panel), known).query(
        "train_rows > 0"
    )
    assert (trained_pdf.train_rows == trained_pdf.count_target).all()
    assert trained_pdf.will_sell.isna().equals(trained_pdf.unit_kind == "roll")
    assert (trained_pdf.query("will_sell == False").forecast == 0).all()
    selling_pdf = trained_pdf.query("will_sell == True")
    assert (selling_pdf.forecast % 1 == 0).all()
    assert selling_pdf.forecast.between(
        selling_pdf.min_sale.round(), selling_pdf.max_sale.round()
    ).all()
    assert_beats_mean_baseline(trained_pdf)


def test_forests_beat_mean_baseline_on_holdout(panel):
    metrics_pdf = backtests.evaluate_holdout(panel).toPandas()
    assert (metrics_pdf.mae <= metrics_pdf.rmse).all()
    assert metrics_pdf.query("test_rows == 1").r2.isna().all()
    assert metrics_pdf.mae.mean() < metrics_pdf.naive_mae.mean()


def test_rolling_backtest_has_no_target_leakage(spark, small_dir):
    sales_df = spark.read.parquet(f"{small_dir}/carpet_sales.parquet")
    extra_pieces = F.when(F.trim("period_raw") >= "2024-11", 50).otherwise(0)
    original, perturbed = (
        backtests.rolling_backtest(build_feature_panel(df), SMALL_FOREST_SETTINGS)
        .toPandas()
        .set_index(["month", "sku"])
        .sort_index()
        for df in (
            sales_df,
            sales_df.withColumn("pieces", F.col("pieces") + extra_pieces),
        )
    )
    november = date(2024, 11, 1)
    december = date(2024, 12, 1)
    assert list(original.index.unique("month")) == [
        date(2024, 10, 1),
        november,
        december,
    ]
    assert not original.actual[november].equals(perturbed.actual[november])
    assert original.forecast[:november].equals(perturbed.forecast[:november])
    assert not original.forecast[december].equals(perturbed.forecast[december])


def test_next_month_forecast_matches_later_backtest(spark):
    def quantity_sold(sku, month):
        return [5.0, 0.0, 2.0, -1.0][(month + len(sku)) % 4] * len(sku)

    lines = [
        {
            "sku": sku,
            "design": sku[:1],
            "size": "2X3",
            "period_raw": f"2024-{month:02d}-09",
        }
        | {
            "pieces": quantity_sold(sku, month),
            "collection": None if sku == "b" else "C",
        }
        for month in range(1, 13)
        for sku in ("a", "aa", "b", "")
    ]
    forecast_df = forecast_next_month_demand(
        table(spark, "carpet_sales", lines[:-4]), SMALL_FOREST_SETTINGS, CUTOFF
    )
    full_panel = build_feature_panel(table(spark, "carpet_sales", lines))
    backtest = backtests.rolling_backtest(
        full_panel, SMALL_FOREST_SETTINGS, months=1
    ).collect()
    assert_same_rows(
        forecast_df, [(*row[:5], round(max(row.forecast, 0.0), 2)) for row in backtest]
    )

    mae_by_model = dict(
        collect_sorted_rows(
            backtests.rolling_errors(full_panel, SMALL_FOREST_SETTINGS, months=1),
            "model",
            "mae",
        )
    )
    forecasts = {
        "forest": [max(row.forecast, 0) for row in backtest],
        "baseline": [
            sum(max(quantity_sold(row.sku, m), 0) for m in (9, 10, 11)) / 3
            for row in backtest
        ],
    }
    actual = np.array([row.actual for row in backtest])
    assert mae_by_model == pytest.approx(
        {m: abs(actual - f).mean() for m, f in forecasts.items()}
    )


@pytest.mark.parametrize(
    "last_day, as_of, month, train_rows",
    [(28, None, 3, 14), (9, None, 2, 13), (9, date(2025, 3, 4), 3, 14)],
)
def test_constant_demand_forecast_trains_on_all_complete_months(
    spark, last_day, as_of, month, train_rows
):
    periods = [
        *(f"2024-{month_no:02d}" for month_no in range(1, 13)),
        "2025-01",
        "2025-02",
    ]
    item = {"sku": "s", "design": "D", "size": "2X3", "pieces": 10.0}
    lines = [item | {"period_raw": f"{period}-{last_day:02d}"} for period in periods]
    forecast_df = forecast_next_month_demand(
        table(spark, "carpet_sales", lines), SMALL_FOREST_SETTINGS, as_of
    )
    assert collect_sorted_rows(forecast_df) == [
        ("s", date(2025, month, 1), "2X3", "D", train_rows, 10.0)
    ]


def test_feature_importance_ranks_predictive_feature_first(panel):
    synthetic_panel = replace(
        panel, rows=panel.rows.withColumn("net_qty", F.signum("sku_lag2") * 10)
    )
    scores = (
        backtests.feature_importance(synthetic_panel, SMALL_FOREST_SETTINGS)
        .orderBy("importance_rank")
        .collect()
    )
    assert sorted(score.feature for score in scores) == sorted(FEATURES)
    assert scores[0].feature == "sku_lag2"
    assert scores[0].mae_increase > 3 * scores[1].mae_increase


def test_grid_search_ranks_underfit_config_last_and_ignores_holdout_months(panel):
    flexible_config = ForestConfig(trees=5, min_leaf_rows=4)
    underfit_config = ForestConfig(trees=5, min_leaf_rows=10_000)
    # Inject a seasonal signal into the training months and extreme values into the holdout months.
    target = F.when(F.col("month") < CUTOFF, F.col("season_high") * 10.0).otherwise(1e9)
    synthetic_panel = replace(panel, rows=panel.rows.withColumn("net_qty", target))
    search_df = backtests.run_grid_search(
        synthetic_panel, grid=[underfit_config, flexible_config]
    )
    scores = search_df.orderBy("position").collect()
    assert [(s.min_leaf_rows, s.is_best, s.fold_count) for s in scores] == [
        (4, True, 3),
        (10_000, False, 3),
    ]
    assert scores[0].rmse < scores[1].rmse <= 10


FOREST_RESULTS = {
    "errors": backtests.rolling_errors,
    "backtest": backtests.rolling_backtest,
    "comparison": models.all_forecasts,
    "importance": backtests.feature_importance,
    "hurdle": models.hurdle_forecasts,
    "shares": lambda *args: evaluation.family_shares(models.forest_forecasts(*args)),
    "forest": models.forest_forecasts,
}


@pytest.fixture
def no_python_call_per_group(monkeypatch):
    monkeypatch.setattr(GroupedData, "applyInArrow", None)
    monkeypatch.setattr(GroupedData, "applyInPandas", None)


@pytest.mark.parametrize("name", FOREST_RESULTS)
def test_small_series_are_fitted_without_grouped_map_udfs(
    panel, no_python_call_per_group, name
):
    assert FOREST_RESULTS[name](panel, SMALL_FOREST_SETTINGS).collect()


def test_next_month_forecast_runs_without_grouped_map_udfs(
    spark, no_python_call_per_group
):
    item = {
        "sku": "s",
        "design": "D",
        "size": "2X3",
        "pieces": 3.0,
        "period_raw": "2024-11-09",
    }
    forecast_df = forecast_next_month_demand(
        table(spark, "carpet_sales", [item]), SMALL_FOREST_SETTINGS, CUTOFF
    )
    assert collect_sorted_rows(forecast_df, "month", "forecast") == [(CUTOFF, 3.0)]


def test_random_split_holds_out_20_percent_independently_of_other_rows(panel):
    split_pdf = series.random_split(panel).toPandas()
    for _, group in [(None, split_pdf), *split_pdf.groupby("month")]:
        assert abs(group.is_test.sum() - 0.2 * len(group)) <= 2 * len(group) ** 0.5
    subset_panel = replace(panel, rows=panel.rows.where("net_qty > 0").repartition(3))
    subset_split_pdf = series.random_split(subset_panel).toPandas()
    assert len(subset_split_pdf.merge(split_pdf)) == len(subset_split_pdf)


@pytest.mark.parametrize("run", [jobs.run_forest_forecast, jobs.run_hurdle_forecast])
def test_jobs_rank_forecasts_from_workbook_directory(spark, medium_dir, tmp_path, run):
    input_dir = unpack_table(medium_dir, "sales_workbooks", tmp_path / "in")
    ranked_pdf = run(spark, input_dir, f"{tmp_path}/out").toPandas()

    def compute_ranks(*sort_cols):
        sorted_pdf = ranked_pdf.round(6).sort_values(
            list(sort_cols), ascending=[False, False, True]
        )
        return (sorted_pdf.groupby(["size", "family"]).cumcount() + 1).sort_index()

    assert ranked_pdf.rank_f.equals(compute_ranks("forecast", "design_total", "design"))
    assert ranked_pdf.rank_real.equals(
        compute_ranks("actual", "design_total", "rank_f")
    )
    assert ranked_pdf.forecast.min() >= 0 and ranked_pdf.forecast.equals(
        ranked_pdf.forecast.round(2)
    )
    metrics_pdf = pd.read_parquet(tmp_path / "out/rank_metrics")
    assert metrics_pdf.rank_mae.item() == pytest.approx(ranked_pdf.rank_gap.mean())
    assert "bad_date" in set(pd.read_parquet(tmp_path / "out/quarantined_lines").reason)
