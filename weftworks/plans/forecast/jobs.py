"""End-to-end jobs that build ranked forecasts from a directory of sales export workbooks.

The two ranking jobs write ``evaluation`` and ``rank_metrics``. All jobs write ``quarantined_files``
and ``quarantined_lines`` with rejection reasons. A rerun overwrites all previous outputs.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from weftworks.plans.forecast import models
from weftworks.plans.forecast.evaluation import (
    family_shares,
    rank_forecasts,
    rank_metrics,
)
from weftworks.plans.forecast.models import DEFAULTS, ForecastSettings
from weftworks.plans.forecast.outlook import (
    first_open_month,
    forecast_next_month_demand,
)
from weftworks.plans.sales.features import build_feature_panel
from weftworks.plans.sales.ingest import with_row_id, ingest_sales
from weftworks.plans.sales.lines import get_rejected_lines
from weftworks.plans.sales.panel import Panel
from weftworks.sources.files import read_files
from weftworks.sources.sinks import write_tables


def run_forest_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: ForecastSettings = DEFAULTS,
) -> DataFrame:
    """Forecast with one forest per series and return the ranking. Also write ``family_shares``."""
    panel, quarantine_tables = _prepare_inputs(spark, input_dir, settings)
    ranked = rank_forecasts(models.forest_forecasts(panel, settings))
    return _write_reports(
        ranked,
        {"family_shares": family_shares(ranked), **quarantine_tables},
        output_dir,
    )


def run_hurdle_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: ForecastSettings = DEFAULTS,
) -> DataFrame:
    """Forecast piece goods in two stages and roll goods in one, and return the ranking."""
    panel, quarantine_tables = _prepare_inputs(spark, input_dir, settings)
    ranked = rank_forecasts(
        models.hurdle_forecasts(panel, settings), carried=["unit_kind"]
    )
    return _write_reports(ranked, quarantine_tables, output_dir)


def run_outlook(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: date | None = None,
    settings: ForecastSettings = DEFAULTS,
) -> DataFrame:
    """Write and return ``outlook``, the demand forecast per SKU for the month of ``as_of``."""
    ingested = ingest_sales(read_files(spark, input_dir, ".xlsx"))
    month = first_open_month(ingested.rows, as_of)
    tables = {
        "outlook": forecast_next_month_demand(
            with_row_id(ingested.rows), settings, month
        ),
        "quarantined_files": ingested.quarantine,
        "quarantined_lines": get_rejected_lines(ingested.rows, month),
    }
    return write_tables(tables, output_dir)["outlook"]


def _prepare_inputs(
    spark: SparkSession, input_dir: str, settings: ForecastSettings
) -> tuple[Panel, dict[str, DataFrame]]:
    ingested = ingest_sales(read_files(spark, input_dir, ".xlsx"))
    quarantine_tables = {
        "quarantined_files": ingested.quarantine,
        "quarantined_lines": get_rejected_lines(ingested.rows, settings.excluded_month),
    }
    return (
        build_feature_panel(with_row_id(ingested.rows), settings.excluded_month),
        quarantine_tables,
    )


def _write_reports(
    ranked: DataFrame, extra_tables: dict[str, DataFrame], output_dir: str
) -> DataFrame:
    tables = {
        "evaluation": ranked,
        "rank_metrics": rank_metrics(ranked),
        **extra_tables,
    }
    return write_tables(tables, output_dir)["evaluation"]
