"""Structured Streaming jobs that ingest and aggregate raw sales lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftworks.functions.dates import month_index
from weftworks.functions.numbers import sum_or_zero
from weftworks.plans.sales.lines import TYPED_COLUMNS, get_rejected_lines, parse_lines
from weftworks.sources.files import OK
from weftworks.streaming.runner import StreamingJob, append_rows, upsert_rows

# Lines loaded more than this many days after the end of their sales month count as late.
GRACE_DAYS = 7


def start_sales_ingest(
    sales: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingJob:
    """Start streams that append parsed lines to ``accepted`` and raw rejected lines to ``quarantine``.

    The job's result reports line counts across both tables by load date and status.
    """
    parsed_lines = parse_lines(sales).select(*TYPED_COLUMNS, "collection", "loaded_at")
    accepted_job = append_rows(parsed_lines, output_dir, "accepted", interval)
    quarantine_job = append_rows(
        get_rejected_lines(sales), output_dir, "quarantine", interval
    )

    def get_ingest_counts() -> DataFrame:
        accepted_lines = accepted_job.read().select(
            "row_id", "loaded_at", F.lit(OK).alias("status")
        )
        return (
            accepted_lines.union(
                quarantine_job.read().select("row_id", "loaded_at", "reason")
            )
            .groupBy(F.col("loaded_at").cast("date").alias("load_date"), "status")
            .agg(
                F.count("*").alias("line_count"),
                F.min("row_id").alias("first_row_id"),
                F.max("row_id").alias("last_row_id"),
            )
        )

    return StreamingJob(
        [*accepted_job.queries, *quarantine_job.queries], get_ingest_counts
    )


def start_design_totals(
    sales: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingJob:
    """Start upserting sold and returned quantities per size, design and month into ``design_totals``."""
    keys = ["size", "design", "month"]
    quantity = F.col("quantity")
    month = F.col("month")
    late_cutoff_date = F.date_add(F.add_months(month, 1), GRACE_DAYS)
    totals = (
        parse_lines(sales)
        .where(F.isnotnull("design"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("line_count"),
            sum_or_zero(F.greatest(quantity, F.lit(0.0))).alias("gross_qty"),
            sum_or_zero(F.greatest(F.lit(0.0), -quantity)).alias("returned_qty"),
            F.count_if(F.col("loaded_at").cast("date") >= late_cutoff_date).alias(
                "late_lines"
            ),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    return upsert_rows(
        totals, keys, month_index(month), output_dir, "design_totals", interval
    )
