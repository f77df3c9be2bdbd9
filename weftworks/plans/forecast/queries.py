"""Forecast queries over the ``carpet_sales`` and ``sales_workbooks`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from weftworks.operators.statistics import correlation_matrix
from weftworks.plans.forecast import backtests, evaluation, jobs, models, series
from weftworks.plans.forecast.autocorrelation import (
    autocorrelations,
    partial_autocorrelations,
)
from weftworks.plans.forecast.outlook import forecast_next_month_demand
from weftworks.plans.forecast.series import SERIES_KEY
from weftworks.plans.sales.features import (
    FEATURES,
    TARGET,
    build_feature_panel,
    build_quantity_panel,
)
from weftworks.plans.sales.panel import Panel
from weftworks.runtime import create_scratch_dir
from weftworks.sources.sinks import write_table
from weftworks.sources.tables import read_sales, table_path


def _load_quantity_panel(spark: SparkSession, data_dir: str) -> Panel:
    return build_quantity_panel(read_sales(spark, data_dir))


def _load_feature_panel(spark: SparkSession, data_dir: str) -> Panel:
    return build_feature_panel(read_sales(spark, data_dir))


def forest_forecast_job(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Write and return the ranked forest forecast built from the export workbooks."""
    input_dir = table_path(data_dir, "sales_workbooks")
    return jobs.run_forest_forecast(
        spark, input_dir, output_dir or create_scratch_dir(spark)
    )


def hurdle_forecast_job(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Write and return the ranked hurdle forecast built from the export workbooks."""
    input_dir = table_path(data_dir, "sales_workbooks")
    return jobs.run_hurdle_forecast(
        spark, input_dir, output_dir or create_scratch_dir(spark)
    )


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each size and design with its family, unit kind, row counts and holdout quantity."""
    return series.build_catalog(_load_quantity_panel(spark, data_dir))


def series_scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features used to predict each series' next month."""
    scoring = series.build_scoring_rows(_load_feature_panel(spark, data_dir))
    return scoring.select(
        *SERIES_KEY, "source_sku", "source_month", "collection", *FEATURES
    )


def series_standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize features to z-scores using each series' training months."""
    return series.standardize_features(_load_feature_panel(spark, data_dir))


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the target."""
    return correlation_matrix(
        _load_feature_panel(spark, data_dir).rows, [TARGET, *FEATURES]
    )


def series_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each series' demand at lags of up to a year."""
    return autocorrelations(_load_quantity_panel(spark, data_dir))


def series_partial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial autocorrelation of each series' demand at each lag."""
    return partial_autocorrelations(_load_quantity_panel(spark, data_dir))


def random_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark a reproducible random sample of about 20% of SKU-months as test rows."""
    return series.random_split(_load_quantity_panel(spark, data_dir))


def baseline_forecast_report(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Write and return designs ranked by three-month moving average and by actual sales."""
    ranked = evaluation.rank_forecasts(
        models.predict_baseline(_load_quantity_panel(spark, data_dir))
    )
    return write_table(ranked, f"{output_dir or create_scratch_dir(spark)}/evaluation")


def baseline_family_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each family's share of the moving-average forecast with its share of actual sales."""
    forecasts = models.predict_baseline(_load_quantity_panel(spark, data_dir))
    return evaluation.family_shares(forecasts).drop("series_count")


def baseline_rank_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how accurately the moving average ranks designs."""
    forecasts = models.predict_baseline(_load_quantity_panel(spark, data_dir))
    return evaluation.rank_metrics(evaluation.rank_forecasts(forecasts))


def baseline_backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly error metrics for the moving-average forecast of SKU quantities."""
    return backtests.evaluate_baseline(_load_quantity_panel(spark, data_dir))


def forest_forecast_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month's quantity with one random forest per series."""
    forecasts = models.forest_forecasts(_load_feature_panel(spark, data_dir))
    return forecasts.select(
        *SERIES_KEY, "train_rows", "train_min", "train_max", "forecast", "actual"
    )


def sale_classifier_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each series will have a sale next month, with one classifier per series."""
    predictions = models.predict_sale_probabilities(
        _load_feature_panel(spark, data_dir)
    )
    return predictions.select(
        *SERIES_KEY, "train_rows", "sale_rows", "sale_probability", "will_sell"
    )


def hurdle_forecast_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month's quantity: whole pieces by hurdle model, rolls by plain regression."""
    forecasts = models.hurdle_forecasts(_load_feature_panel(spark, data_dir))
    return forecasts.select(
        *SERIES_KEY, "unit_kind", "train_rows", "will_sell", "forecast", "actual"
    )


def forest_family_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each family's share of the forest forecast with its share of actual sales."""
    return evaluation.family_shares(
        models.forest_forecasts(_load_feature_panel(spark, data_dir))
    )


def forest_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout error metrics for each series' forest."""
    return backtests.evaluate_holdout(_load_feature_panel(spark, data_dir))


def forest_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forests over the last three months using point-in-time features."""
    return backtests.rolling_backtest(_load_feature_panel(spark, data_dir))


def backtest_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forest and moving-average errors over the last three months, without lookahead."""
    return backtests.rolling_errors(_load_feature_panel(spark, data_dir))


def next_month_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each SKU's next-month quantity with forests trained on all complete months."""
    return forecast_next_month_demand(read_sales(spark, data_dir))


def stocking_outlook_job(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Forecast each SKU's quantity for the first month not fully covered by the workbooks."""
    input_dir = table_path(data_dir, "sales_workbooks")
    return jobs.run_outlook(spark, input_dir, output_dir or create_scratch_dir(spark))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by how much perturbing them increases the forests' holdout error."""
    return backtests.feature_importance(_load_feature_panel(spark, data_dir))


def forest_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank a grid of forest hyperparameters by time series cross-validation over all series."""
    return backtests.run_grid_search(_load_feature_panel(spark, data_dir))


def forecast_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ranking metrics of the moving average, the forest and the hurdle model."""
    forecasts = models.all_forecasts(_load_feature_panel(spark, data_dir))
    return evaluation.rank_metrics(
        evaluation.rank_forecasts(forecasts, ["model"]), ["model"]
    )
