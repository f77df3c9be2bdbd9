"""Backtests that predict held-out months and measure the errors in forecast quantities."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weftworks.functions.numbers import EPSILON_DIGITS, clip
from weftworks.operators.forest import ForestConfig, forests_column, predict_by_group
from weftworks.operators.statistics import regression_metrics
from weftworks.plans.forecast.models import (
    DEFAULTS,
    ROW_KEY,
    ForecastSettings,
    moving_average,
)
from weftworks.plans.forecast.series import SERIES_KEY
from weftworks.plans.sales.features import (
    FEATURES,
    POINT_IN_TIME_FEATURES,
    LOOKAHEAD_FEATURES,
    TARGET,
)
from weftworks.plans.sales.panel import LAGS, Panel
from weftworks.runtime import materialize

# Hyperparameter grid: features considered per split (None means all) and minimum rows per leaf.
SEARCH_GRID = tuple(product((4, None), (1, 4, 12)))


def evaluate_baseline(panel: Panel) -> DataFrame:
    """Compute moving-average errors across all SKUs for each month with three prior months."""
    return (
        panel.rows.where(F.col("month") >= F.add_months(panel.first_month, len(LAGS)))
        .groupBy("month")
        .agg(
            F.count("*").alias("row_count"),
            *regression_metrics(F.col(TARGET), moving_average()),
        )
    )


def evaluate_holdout(panel: Panel, settings: ForecastSettings = DEFAULTS) -> DataFrame:
    """Compute each forest's holdout errors and ``naive_mae``, the MAE of its training mean."""
    actual = F.col(TARGET)
    target = F.when(F.col("month") < settings.cutoff, actual).alias("target")
    examples = panel.rows.select("*", target, settings.regressor.column())
    return (
        predict_by_group(examples, SERIES_KEY, FEATURES)
        .where(F.col("train_rows") > 0)
        .groupBy(*SERIES_KEY, "train_rows")
        .agg(
            F.count("*").alias("test_rows"),
            *regression_metrics(actual, F.col("prediction")),
            F.avg(F.abs(actual - F.col("train_mean"))).alias("naive_mae"),
        )
    )


def feature_importance(
    panel: Panel, settings: ForecastSettings = DEFAULTS
) -> DataFrame:
    """Measure the increase in the forests' holdout MAE when each ``feature`` is perturbed.

    Each holdout row is scored once unchanged, and once per feature with that feature's value
    replaced by the value from a random training month of the same SKU.
    """
    is_train = F.col("month") < settings.cutoff
    feature = F.col("feature")
    training = panel.rows.where(is_train).withColumn("target", F.col(TARGET))
    hashed = training.withColumn("draw", F.xxhash64(F.lit(settings.seed), *ROW_KEY))
    # Scalar min_by calls allow hash aggregation; min_by on a struct would sort all rows.
    sampled_features = F.struct(
        *(F.min_by(name, "draw").alias(name) for name in FEATURES)
    )
    samples = hashed.groupBy("sku").agg(sampled_features.alias("donor"))
    replacements = {
        n: F.when(feature == n, F.col("donor")[n]).otherwise(F.col(n)) for n in FEATURES
    }
    perturbed = (
        materialize(panel.rows.where(~is_train).join(samples, "sku"))
        .withColumn("feature", F.explode(F.lit([None, *FEATURES])))
        .withColumns(replacements)
        .drop("donor")
    )
    examples = training.unionByName(perturbed, allowMissingColumns=True)
    abs_error = F.abs(F.col(TARGET) - F.col("prediction"))
    errors = (
        predict_by_group(
            examples.select("*", settings.regressor.column()), SERIES_KEY, FEATURES
        )
        .where(F.col("train_rows") > 0)
        .groupBy(feature)
        .agg(F.count("*").alias("row_count"), F.avg(abs_error).alias("mae"))
    )
    unperturbed_mae = F.max(F.when(feature.isNull(), F.col("mae"))).over(
        Window.partitionBy()
    )
    rank = F.rank().over(Window.orderBy(F.desc("mae_increase")))
    return (
        errors.withColumn(
            "mae_increase", F.round(F.col("mae") - unperturbed_mae, EPSILON_DIGITS)
        )
        .where(feature.isNotNull())
        .withColumn("importance_rank", rank.cast("bigint"))
    )


def rolling_backtest(
    panel: Panel, settings: ForecastSettings = DEFAULTS, months: int = 3
) -> DataFrame:
    """Forecast each of the last ``months`` months from prior data and point-in-time features."""
    predictions = _predict_folds(panel, panel.last_month, months, [settings.regressor])
    return predictions.select(
        *ROW_KEY,
        *SERIES_KEY,
        "train_rows",
        "train_min",
        "train_max",
        F.col("prediction").alias("forecast"),
        F.col(TARGET).alias("actual"),
    )


def rolling_errors(
    panel: Panel, settings: ForecastSettings = DEFAULTS, months: int = 3
) -> DataFrame:
    """Compare monthly :func:`rolling_backtest` and moving-average errors on the same rows."""
    rows = panel.rows.withColumn("baseline", moving_average())
    return (
        _predict_folds(
            replace(panel, rows=rows), panel.last_month, months, [settings.regressor]
        )
        .where(F.col("train_rows") > 0)
        .withColumn("forest", clip(F.col("prediction"), low=0.0))
        .unpivot(["month", TARGET], ["baseline", "forest"], "model", "forecast")
        .groupBy("month", "model")
        .agg(
            F.count("*").alias("row_count"),
            *regression_metrics(F.col(TARGET), F.col("forecast")),
        )
    )


def run_grid_search(
    panel: Panel,
    settings: ForecastSettings = DEFAULTS,
    grid: Sequence[ForestConfig] | None = None,
    num_folds: int = 3,
) -> DataFrame:
    """Score each candidate with time series cross-validation over all series in one job.

    Each fold predicts one of the last months before the cutoff from all earlier months, so the
    holdout does not affect model selection. The lowest MSE gets ``position`` 1. The default grid
    applies ``SEARCH_GRID`` to ``settings.regressor``, keeping its tree count and seed.
    """
    grid = grid or [
        replace(
            settings.regressor,
            split_features=split_features,
            min_leaf_rows=min_leaf_rows,
        )
        for split_features, min_leaf_rows in SEARCH_GRID
    ]
    last_training_month = F.add_months(F.lit(settings.cutoff), -1)
    scores = (
        _predict_folds(panel, last_training_month, num_folds, grid)
        .where(F.col("train_rows") > 0)
        .groupBy("forest")
        .agg(
            F.count_distinct("month").alias("fold_count"),
            F.count("*").alias("row_count"),
            *regression_metrics(F.col(TARGET), F.col("prediction")),
        )
    )
    position = F.row_number().over(
        Window.orderBy(F.round("mse", EPSILON_DIGITS), "forest")
    )
    return scores.select(
        "forest.*",
        "*",
        position.cast("bigint").alias("position"),
        (position == 1).alias("is_best"),
    ).drop("forest")


def _predict_folds(
    panel: Panel,
    last_fold_month: Column,
    num_folds: int,
    configs: Sequence[ForestConfig],
) -> DataFrame:
    """Predict the ``num_folds`` months ending at ``last_fold_month`` with each forest config."""
    month = F.col("month")
    rows = panel.rows.drop("collection", *LOOKAHEAD_FEATURES)
    training = rows.where(month < last_fold_month).withColumn("target", F.col(TARGET))
    scoring = rows.where(
        month.between(F.add_months(last_fold_month, 1 - num_folds), last_fold_month)
    )
    examples = training.unionByName(scoring, allowMissingColumns=True)
    examples = examples.select("*", forests_column(configs))
    return predict_by_group(
        examples, SERIES_KEY, POINT_IN_TIME_FEATURES, time=F.unix_date(month)
    )
