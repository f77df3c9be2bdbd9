"""Autocorrelation (ACF and PACF) of each series' monthly demand, for selecting useful lags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftworks.functions.dates import month_range
from weftworks.functions.numbers import EPSILON, snap_to_zero
from weftworks.plans.forecast.series import SERIES_KEY
from weftworks.plans.sales.features import TARGET
from weftworks.plans.sales.panel import Panel

MAX_LAG = 12


def autocorrelations(panel: Panel, max_lag: int = MAX_LAG) -> DataFrame:
    """Compute each series' ACF at lags of 1 to ``max_lag`` months; null for a constant series."""
    return _explode_by_lag(
        _correlation_arrays(panel, max_lag), F.col("by_lag"), "autocorrelation"
    )


def partial_autocorrelations(panel: Panel, max_lag: int = MAX_LAG) -> DataFrame:
    """Compute each series' PACF: at lag k, the last coefficient of an AR(k) model.

    The Durbin-Levinson recursion derives each order's coefficients from the previous order's.
    """
    acf = F.col("by_lag")

    def add_lag(state: Column, correlation: Column) -> Column:
        coeffs = state["weights"]
        previous_acf = F.slice(acf, 1, F.size(state["weights"]))
        residual = correlation - _dot(coeffs, F.reverse(previous_acf))
        partial_corr = F.try_divide(residual, 1 - _dot(coeffs, previous_acf))
        updated_coeffs = F.zip_with(
            coeffs, F.reverse(coeffs), lambda a, b: a - partial_corr * b
        )
        return _fit_state(
            F.array_append(updated_coeffs, partial_corr),
            F.array_append(state["partials"], partial_corr),
        )

    empty_array = F.array().cast("array<double>")
    pacf = F.aggregate(acf, _fit_state(empty_array, empty_array), add_lag)["partials"]
    return _explode_by_lag(
        _correlation_arrays(panel, max_lag), pacf, "partial_autocorrelation"
    )


def _correlation_arrays(panel: Panel, max_lag: int) -> DataFrame:
    """Return each series' ACF as a ``by_lag`` array, limited to the lags that the panel spans."""
    demand = F.col("demand")
    centred = F.col("centred")
    n_months = F.size("centred")
    zero_filled_demand = F.transform(
        month_range(panel.first_month, panel.last_month),
        lambda month: F.coalesce(F.try_element_at("by_month", month), F.lit(0.0)),
    )
    has_variance = F.array_max(demand) - F.array_min(demand) > EPSILON

    def compute_autocorrelation(lag: Column) -> Column:
        lagged_product_sum = _dot(
            F.slice(centred, 1, n_months - lag),
            F.slice(centred, lag + 1, n_months - lag),
        )
        return lagged_product_sum / F.col("spread")

    lags = F.filter(F.lit(list(range(1, max_lag + 1))), lambda lag: lag < n_months)
    return (
        panel.rows.groupBy(*SERIES_KEY, "month")
        .agg(F.sum(TARGET).alias(TARGET))
        .groupBy(*SERIES_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", TARGET))).alias(
                "by_month"
            )
        )
        .withColumn("demand", zero_filled_demand)
        .withColumn(
            "means", F.array_repeat(_array_sum(demand) / F.size(demand), F.size(demand))
        )
        .withColumn(
            "centred", F.zip_with(demand, "means", lambda value, mean: value - mean)
        )
        .withColumn("spread", F.when(has_variance, _dot(centred, centred)))
        .select(*SERIES_KEY, F.transform(lags, compute_autocorrelation).alias("by_lag"))
    )


def _explode_by_lag(series_df: DataFrame, values: Column, output_col: str) -> DataFrame:
    lag = F.col("pos").cast("bigint") + 1
    return (
        series_df.select(*SERIES_KEY, F.posexplode_outer(values))
        .where(lag.isNotNull())
        .select(
            *SERIES_KEY,
            lag.alias("lag_months"),
            snap_to_zero(F.col("col")).alias(output_col)
        )
    )


def _fit_state(coeffs: Column, pacf: Column) -> Column:
    return F.struct(coeffs.alias("weights"), pacf.alias("partials"))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _dot(left: Column, right: Column) -> Column:
    return _array_sum(F.zip_with(left, right, lambda a, b: a * b))
