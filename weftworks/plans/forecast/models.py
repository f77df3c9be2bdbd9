"""Next-month forecasts per series: a moving average, a random forest and a hurdle model.

Each returns the columns of ``series.summarize_series`` and an unrounded ``forecast``.

Comparing these forecasts with ``actual`` is not a true backtest because of target leakage: the
scoring row's price and cost come from the last (holdout) month and reveal whether it had a sale.
``backtests.rolling_backtest`` uses only point-in-time features.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftworks.functions.numbers import round_half_even
from weftworks.operators.forest import ForestConfig, predict_by_group
from weftworks.plans.forecast.series import (
    CUTOFF,
    ROLL_THRESHOLD_CM,
    SERIES_KEY,
    build_scoring_rows,
    unit_kind,
)
from weftworks.plans.sales.features import FEATURES, TARGET
from weftworks.plans.sales.lines import EXCLUDED_MONTH
from weftworks.plans.sales.panel import SKU_LAGS, Panel
from weftworks.runtime import materialize

ROW_KEY = ["sku", "month"]
SUMMARY_COLUMNS = ["family", "numbers", "actual", "design_total"]

# Features the classifier considers per split: the square root of the 15 features, rounded down.
CLASSIFIER_FEATURES = 3


@dataclass(frozen=True)
class ForecastSettings:
    """Forecast run configuration. Tune the last three fields with ``backtests.run_grid_search``."""

    excluded_month: date = EXCLUDED_MONTH
    cutoff: date = CUTOFF
    roll_threshold_cm: float = ROLL_THRESHOLD_CM
    trees: int = 100
    seed: int = 42
    split_features: int | None = None
    max_depth: int | None = None
    min_leaf_rows: int = 1

    @property
    def regressor(self) -> ForestConfig:
        tree_params = (self.split_features, self.max_depth, self.min_leaf_rows)
        return ForestConfig(self.trees, self.seed, *tree_params)

    @property
    def classifier(self) -> ForestConfig:
        return replace(self.regressor, split_features=CLASSIFIER_FEATURES)


DEFAULTS = ForecastSettings()


def predict_baseline(panel: Panel, settings: ForecastSettings = DEFAULTS) -> DataFrame:
    """Forecast with the mean of the scoring row's three SKU lags. A quantity panel is enough."""
    scoring = build_scoring_rows(panel, settings.cutoff)
    return scoring.select(
        *SERIES_KEY, *SUMMARY_COLUMNS, moving_average().alias("forecast")
    )


def moving_average() -> Column:
    """Return the SKU's mean quantity sold over the three months before each panel row."""
    return sum(F.col(name) for name in SKU_LAGS) / len(SKU_LAGS)


def forest_forecasts(panel: Panel, settings: ForecastSettings = DEFAULTS) -> DataFrame:
    """Forecast with one random forest per series. Series without training rows get null."""
    predictions = _predict(panel, settings, {"quantity": F.lit(True)})
    return predictions.withColumnRenamed("prediction", "forecast")


def predict_sale_probabilities(
    panel: Panel, settings: ForecastSettings = DEFAULTS
) -> DataFrame:
    """Predict each series' next-month ``sale_probability``. ``will_sell`` is true above 0.5."""
    predictions = _predict(panel, settings, {"sale": F.lit(True)})
    sale_rows = F.coalesce(F.round(F.col("train_mean") * F.col("train_rows")), F.lit(0))
    return predictions.withColumns(
        {
            "sale_rows": sale_rows.cast("bigint"),
            "sale_probability": F.col("prediction"),
            "will_sell": _is_sale(F.col("prediction")),
        }
    )


def hurdle_forecasts(panel: Panel, settings: ForecastSettings = DEFAULTS) -> DataFrame:
    """Forecast piece goods with a hurdle model and roll goods with a single forest regressor.

    The hurdle model first predicts whether a sale occurs, then the quantity. Piece goods have
    intermittent demand, so a single regressor would predict fractional carpets for every series.
    """
    return _predict_hurdle(
        panel, settings, plain_forest_for=F.col("unit_kind") == "roll"
    )


def all_forecasts(panel: Panel, settings: ForecastSettings = DEFAULTS) -> DataFrame:
    """Return all three models' forecasts, labeled by ``model``, training each forest only once."""
    model_names = {
        "moving_average": "baseline",
        "quantity": "forest",
        "forecast": "hurdle",
    }
    wide = _predict_hurdle(
        panel, settings, plain_forest_for=F.lit(True)
    ).withColumnsRenamed(model_names)
    return wide.unpivot(
        [*SERIES_KEY, *SUMMARY_COLUMNS], list(model_names.values()), "model", "forecast"
    )


def _is_sale(probability: Column) -> Column:
    return probability > 0.5


def _predict_hurdle(
    panel: Panel, settings: ForecastSettings, plain_forest_for: Column
) -> DataFrame:
    is_piece = F.col("unit_kind") == "piece"
    task_filters = {
        "quantity": plain_forest_for,
        "sale": is_piece,
        "quantity_if_sold": is_piece,
    }
    prediction_cols = (
        F.max(F.when(F.col("question") == task, F.col("prediction"))).alias(task)
        for task in task_filters
    )
    will_sell = _is_sale(F.col("sale"))
    piece_forecast = F.when(
        will_sell, round_half_even(F.col("quantity_if_sold"), 0)
    ).when(~will_sell, 0.0)
    return (
        _predict(panel, settings, task_filters)
        .groupBy(*SERIES_KEY, *SUMMARY_COLUMNS, "unit_kind", "moving_average")
        .agg(F.max("train_rows").alias("train_rows"), *prediction_cols)
        .withColumn("will_sell", will_sell)
        .withColumn(
            "forecast", F.when(is_piece, piece_forecast).otherwise(F.col("quantity"))
        )
    )


def _predict(
    panel: Panel, settings: ForecastSettings, task_filters: Mapping[str, Column]
) -> DataFrame:
    """Train and apply one forest per series and prediction task (the ``question`` column).

    ``task_filters`` maps each task to a predicate that selects the series it applies to.
    """
    quantity = F.col(TARGET)
    has_sold = quantity > 0
    # Forest config, target and training row filter for each task.
    task_specs = {
        "quantity": (settings.regressor, quantity, F.lit(True)),
        "sale": (settings.classifier, has_sold.cast("double"), F.lit(True)),
        "quantity_if_sold": (settings.regressor, quantity, has_sold),
    }
    task_structs = []
    for task, series_filter in task_filters.items():
        config, target, train_filter = task_specs[task]
        is_used = series_filter & (quantity.isNull() | train_filter)
        task_fields = [
            F.lit(task).alias("question"),
            config.column(),
            target.alias("target"),
        ]
        task_structs.append(F.struct(*task_fields, is_used.alias("is_used")))

    training = panel.rows.where(F.col("month") < settings.cutoff).drop("collection")
    scoring = materialize(
        build_scoring_rows(panel, settings.cutoff).select(
            *SERIES_KEY, *SUMMARY_COLUMNS, *FEATURES
        )
    )
    examples = (
        training.unionByName(scoring, allowMissingColumns=True)
        .withColumn("unit_kind", unit_kind(F.col("size"), settings.roll_threshold_cm))
        .select(
            "*",
            moving_average().alias("moving_average"),
            F.inline(F.array(*task_structs)),
        )
        .where("is_used")
        .drop("is_used", TARGET)
    )
    return predict_by_group(examples, [*SERIES_KEY, "question"], FEATURES).drop(
        *ROW_KEY
    )
