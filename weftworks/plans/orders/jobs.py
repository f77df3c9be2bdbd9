"""Batch jobs for orders. A rerun overwrites all outputs of the previous run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftworks.operators.profile import count_nulls, preview, profile_columns
from weftworks.plans.orders import dashboard
from weftworks.plans.orders.enrich import enrich_orders
from weftworks.plans.orders.ingest import RECORD_KEY, ingest_orders
from weftworks.runtime import run_concurrently
from weftworks.sources.files import read_text_files
from weftworks.sources.sinks import write_csv, write_table, write_tables


def run_order_ingest(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Ingest a directory of order CSVs into ``lines`` and ``quarantine``, and return the lines."""
    ingest_result = ingest_orders(read_text_files(spark, input_dir, ".csv"))
    tables = {"lines": ingest_result.rows, "quarantine": ingest_result.quarantine}
    return write_tables(tables, output_dir)["lines"]


def run_order_enrichment(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Build the dashboard's CSV input from a directory of order CSVs; return the enriched lines.

    Writes ``enriched_csv``, ``quarantine`` and three input profiling reports: ``preview``,
    ``column_profile`` and ``nulls_after_drop``.
    """
    ingest_result = ingest_orders(read_text_files(spark, input_dir, ".csv"))
    source_df = ingest_result.rows.drop(*RECORD_KEY)
    reports = {
        "quarantine": ingest_result.quarantine,
        "preview": preview(ingest_result.rows, RECORD_KEY),
        "column_profile": profile_columns(source_df),
        "nulls_after_drop": count_nulls(source_df.where(F.isnotnull("postal_code"))),
    }
    enriched, _ = run_concurrently(
        spark,
        lambda: write_csv(
            enrich_orders(ingest_result.rows), f"{output_dir}/enriched_csv"
        ),
        lambda: write_tables(reports, output_dir),
    )
    return enriched


def run_dashboard_refresh(order_lines: DataFrame, output_dir: str) -> DataFrame:
    """Write enriched lines once, rebuild the dashboard tables from them and return ``headline``."""
    enriched = write_table(enrich_orders(order_lines), f"{output_dir}/enriched_lines")
    tables = {
        "headline": dashboard.headline_metrics(enriched),
        "sales_trend": dashboard.sales_trend(enriched),
        "seasonal_peaks": dashboard.seasonal_peaks(enriched),
        "geo_rollup": dashboard.geo_rollup(enriched),
        "sales_mix": dashboard.sales_mix(enriched),
    }
    return write_tables(tables, output_dir)["headline"]
