"""Next-month demand forecast for stocking decisions, using only data known at forecast time."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftworks.functions.dates import iso_time
from weftworks.plans.forecast.backtests import rolling_backtest
from weftworks.plans.forecast.evaluation import reported_forecast
from weftworks.plans.forecast.models import DEFAULTS, ROW_KEY, ForecastSettings
from weftworks.plans.forecast.series import SERIES_KEY
from weftworks.plans.sales.features import build_feature_panel


def first_open_month(sales: DataFrame, as_of: date | None = None) -> date:
    """Return the start of the month containing ``as_of`` (default: the day after the last sale)."""
    day_after_last_sale = F.date_add(
        F.max(iso_time(F.col("period_raw")).cast("date")), 1
    )
    # Fall back to date.max when no sales line has a date.
    return (
        as_of or sales.agg(F.least(day_after_last_sale, F.lit(date.max))).first()[0]
    ).replace(day=1)


def forecast_next_month_demand(
    sales: DataFrame, settings: ForecastSettings = DEFAULTS, as_of: date | None = None
) -> DataFrame:
    """Return each SKU's ``forecast`` for the :func:`first_open_month` of the raw sales lines.

    Train on all complete months and exclude the open month, whose partial sales would look like a
    drop in demand. Lag and seasonal features advance to the open month.
    ``backtests.rolling_errors`` reports the errors of this model.
    """
    month = first_open_month(sales, as_of)
    panel = build_feature_panel(sales, excluded_month=month, until=month)
    return rolling_backtest(panel, settings, months=1).select(
        *ROW_KEY, *SERIES_KEY, "train_rows", reported_forecast().alias("forecast")
    )
