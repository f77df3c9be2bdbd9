"""Order queries over the ``order_lines`` and ``order_files`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftworks.operators.flaws import find_spelling_variants
from weftworks.operators.profile import count_nulls, profile_columns
from weftworks.plans.orders import dashboard, enrich, jobs, quality
from weftworks.runtime import materialize, create_scratch_dir
from weftworks.sources.csv_files import infer_column_types
from weftworks.sources.files import read_text_files
from weftworks.sources.tables import read_table, table_path


def _load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.prepare_order_lines(read_table(spark, data_dir, "order_lines"))


def order_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Ingest all order files into one typed table, quarantining malformed records."""
    input_dir = table_path(data_dir, "order_files")
    return jobs.run_order_ingest(
        spark, input_dir, output_dir or create_scratch_dir(spark)
    )


def order_csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each order file to expose schema drift between exports."""
    return infer_column_types(
        read_text_files(spark, table_path(data_dir, "order_files"), ".csv")
    )


def order_enrichment_job(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Enrich the order files, write the dashboard's CSV input and read it back."""
    input_dir = table_path(data_dir, "order_files")
    return jobs.run_order_enrichment(
        spark, input_dir, output_dir or create_scratch_dir(spark)
    )


def dashboard_refresh_job(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Rebuild all dashboard tables and return the KPIs for every filter combination."""
    lines = read_table(spark, data_dir, "order_lines")
    return jobs.run_dashboard_refresh(lines, output_dir or create_scratch_dir(spark))


def order_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count populated, missing and distinct values per column.

    ``nulls_after_drop`` is the null count after dropping lines without a postal code.
    """
    lines = read_table(spark, data_dir, "order_lines")
    null_counts = count_nulls(lines.where(F.isnotnull("postal_code")))
    return profile_columns(lines).join(
        null_counts.withColumnRenamed("null_count", "nulls_after_drop"), "column_name"
    )


def order_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that the dashboard drops or cannot fully count, with one row per issue."""
    return quality.find_input_issues(read_table(spark, data_dir, "order_lines"))


def order_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a customer, location or category on the dashboard."""
    return find_spelling_variants(
        read_table(spark, data_dir, "order_lines"), quality.LABEL_COLUMNS
    )


def order_lines_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines that have a postal code, adding shipping days, calendar names and value tier."""
    return enrich.enrich_orders(read_table(spark, data_dir, "order_lines"))


def customer_value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's sales, order activity and value tier, with exact tier boundaries."""
    return enrich.build_customer_profiles(_load_order_lines(spark, data_dir))


def approx_customer_value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate value tiers in fewer passes; boundaries may be off by 0.1% of the lines."""
    customers = materialize(enrich.customer_totals(_load_order_lines(spark, data_dir)))
    return enrich.with_value_tier(customers, tolerance=0.001).select(
        *customers.columns, "low_edge", "high_edge", "value_tier"
    )


def order_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales with month-over-month and year-over-year changes."""
    return dashboard.sales_trend(_load_order_lines(spark, data_dir))


def order_seasonal_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal index of each calendar month and flag the top three months."""
    return dashboard.seasonal_peaks(_load_order_lines(spark, data_dir))


def order_geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, customers and sales by state, with region subtotals and a grand total."""
    return dashboard.geo_rollup(_load_order_lines(spark, data_dir))


def approx_customers_by_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order and customer counts by state, by region and overall."""
    return dashboard.approximate_geo_rollup(_load_order_lines(spark, data_dir))


def order_sales_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share and rank of each category, segment, shipping mode and value tier."""
    return dashboard.sales_mix(order_lines_enriched(spark, data_dir))


def shipping_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order line shipping times by year, region and shipping mode."""
    return dashboard.shipping_times(_load_order_lines(spark, data_dir))


def order_weekday_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each weekday's order count and share of sales by month."""
    return dashboard.weekday_pattern(_load_order_lines(spark, data_dir))


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per region and year."""
    return dashboard.top_products(_load_order_lines(spark, data_dir))


def order_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the year-over-year change in sales by region and category."""
    return dashboard.growth_contributions(_load_order_lines(spark, data_dir))
