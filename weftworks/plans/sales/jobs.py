"""Sales ingestion jobs. Each run overwrites all outputs of the previous run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftworks.plans.sales.ingest import ingest_sales
from weftworks.plans.sales.lines import (
    EXCLUDED_MONTH,
    get_accepted_lines,
    get_rejected_lines,
)
from weftworks.sources.files import OK, read_files
from weftworks.sources.sinks import write_tables


def run_sales_ingest(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Ingest export workbooks into ``lines`` and ``quarantine``, and return the lines."""
    result = ingest_sales(read_files(spark, input_dir, ".xlsx"))
    tables = {"lines": result.rows, "quarantine": result.quarantine}
    return write_tables(tables, output_dir)["lines"]


def run_sales_validation(
    sales: DataFrame, output_dir: str, excluded_month: date = EXCLUDED_MONTH
) -> DataFrame:
    """Write each raw line to ``accepted`` or ``quarantine``, and return its validation status."""
    tables = {
        "accepted": get_accepted_lines(sales, excluded_month),
        "quarantine": get_rejected_lines(sales, excluded_month),
    }
    outputs = write_tables(tables, output_dir)
    accepted = outputs["accepted"].select("row_id", "month", F.lit(OK).alias("status"))
    return accepted.union(outputs["quarantine"].select("row_id", "month", "reason"))
