"""Run the streaming jobs on a data directory until all available input has been processed.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from weftworks.runtime import create_scratch_dir
from weftworks.sources.tables import stream_table
from weftworks.streaming import looms, orders, sales


def stream_sales_intake(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Stream sales lines and return accepted and quarantined counts by load day and status."""
    lines = stream_table(spark, data_dir, "carpet_sales")
    return sales.start_sales_ingest(
        lines, output_dir or create_scratch_dir(spark)
    ).finish()


def stream_design_month_totals(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Stream sales lines and return monthly quantities per size and design."""
    lines = stream_table(spark, data_dir, "carpet_sales")
    return sales.start_design_totals(
        lines, output_dir or create_scratch_dir(spark)
    ).finish()


def stream_workbook_planning(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Stream planning workbooks and return each site's latest production plan."""
    workbooks = stream_table(spark, data_dir, "plan_workbooks")
    return looms.start_workbook_planning(
        workbooks, output_dir or create_scratch_dir(spark)
    ).finish()


def stream_loom_queue_state(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Stream queue snapshots and return each loom's latest known queue end."""
    queue = stream_table(spark, data_dir, "loom_queue")
    return looms.start_queue_state(
        queue, output_dir or create_scratch_dir(spark)
    ).finish()


def stream_customer_totals(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Stream order lines and return customer totals and value tiers."""
    lines = stream_table(spark, data_dir, "order_lines")
    return orders.start_customer_totals(
        lines, output_dir or create_scratch_dir(spark)
    ).finish()


def stream_region_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Stream order lines and return daily sales and refunds per region."""
    lines = stream_table(spark, data_dir, "order_lines")
    return orders.start_daily_sales(
        lines, output_dir or create_scratch_dir(spark)
    ).finish()


def stream_order_line_dedup(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Stream and deduplicate order lines, regardless of how often or late duplicates arrive."""
    lines = stream_table(spark, data_dir, "order_lines")
    return orders.start_line_dedup(
        lines, output_dir or create_scratch_dir(spark)
    ).finish()
