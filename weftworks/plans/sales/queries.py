"""Sales queries over the ``carpet_sales`` and ``sales_workbooks`` tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftworks.operators.flaws import find_spelling_variants
from weftworks.operators.profile import approximate_profile
from weftworks.plans.sales import features, jobs, lines, panel, reports
from weftworks.runtime import create_scratch_dir
from weftworks.sources.sinks import write_table
from weftworks.sources.tables import read_sales, read_table, table_path

# Dates that split the sales history into batches when backfilling the stored facts.
BACKFILL_CUTOFF_DATES = (date(2024, 7, 1), date(2024, 12, 1))


def _read_typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.parse_lines(read_sales(spark, data_dir))


def sales_workbook_ingest(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Ingest raw lines from all export workbooks, quarantining invalid files."""
    input_dir = table_path(data_dir, "sales_workbooks")
    return jobs.run_sales_ingest(
        spark, input_dir, output_dir or create_scratch_dir(spark)
    )


def sales_line_validation(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Validate each line for forecasting and return its status: ``ok`` or a rejection reason."""
    return jobs.run_sales_validation(
        read_sales(spark, data_dir), output_dir or create_scratch_dir(spark)
    )


def sales_typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid lines with numeric columns parsed and quantity derived."""
    return _read_typed_lines(spark, data_dir).select(*lines.TYPED_COLUMNS)


def sales_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid lines with imputed measures, a clipped and scaled price and a cost ratio."""
    return lines.clean_lines(_read_typed_lines(spark, data_dir)).select(
        *lines.CLEAN_COLUMNS
    )


def sales_monthly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the cleaned lines by SKU and month."""
    sku_lines = lines.clean_lines(_read_typed_lines(spark, data_dir)).where(
        F.isnotnull("sku")
    )
    return panel.aggregate_monthly_facts(sku_lines, panel.PRICE_MEASURES)


def sales_dense_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dense SKU-month panel, filling gaps with zero demand and carried attributes."""
    return (
        features.build_priced_runs(read_sales(spark, data_dir))
        .panel()
        .rows.drop(*panel.SKU_LAGS)
    )


def demand_features(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Write and return the training table: the target and 15 features per SKU and month."""
    features_df = features.build_feature_panel(read_sales(spark, data_dir)).rows
    return write_table(
        features_df, f"{output_dir or create_scratch_dir(spark)}/features"
    )


def recent_months_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales per design and per collection for the three months before the latest one."""
    return reports.compute_recent_demand(
        features.build_quantity_panel(read_sales(spark, data_dir))
    )


def sku_month_matrix(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Write and return sold quantities pivoted by month, with one row per SKU and year."""
    matrix = reports.build_month_matrix(
        features.build_quantity_panel(read_sales(spark, data_dir))
    )
    return write_table(
        matrix, f"{output_dir or create_scratch_dir(spark)}/month_matrix"
    )


def sku_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each SKU's sales by low, mid and high season."""
    return reports.compute_season_totals(
        features.build_quantity_panel(read_sales(spark, data_dir))
    )


def collection_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each collection's monthly sales with its trailing mean and the prior year."""
    return reports.compute_collection_trend(
        features.build_quantity_panel(read_sales(spark, data_dir))
    )


def sales_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that fragment the sales history of a SKU, design or size."""
    return find_spelling_variants(
        read_table(spark, data_dir, "carpet_sales"), ["sku", "design", "size"]
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts and approximate distinct counts for each raw sales column."""
    return approximate_profile(read_table(spark, data_dir, "carpet_sales"))
