"""Streaming jobs for order lines."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftworks.plans.orders.enrich import (
    customer_totals,
    prepare_order_lines,
    line_aggregates,
    with_value_tier,
)
from weftworks.streaming.runner import StreamingJob, append_rows, upsert_rows

_SALT_BUCKETS = 1024


def start_customer_totals(
    lines: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingJob:
    """Maintain ``customer_totals`` with each customer's line count, sales and last order date.

    Any line can shift the tier thresholds for all customers, so tiers are computed at read time.
    """
    totals = customer_totals(
        prepare_order_lines(lines), F.max("order_date").alias("last_order")
    )
    job = upsert_rows(
        totals, ["customer_id"], None, output_dir, "customer_totals", interval
    )
    return replace(
        job, read=lambda: with_value_tier(job.read()).drop("low_edge", "high_edge")
    )


def start_daily_sales(
    lines: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingJob:
    """Maintain ``daily_sales`` with line counts, refund counts and sales per day and region."""
    keys = ["order_day", "region"]
    line_count, total_sales = line_aggregates()
    totals = (
        prepare_order_lines(lines)
        .withColumn("order_day", F.col("order_date").cast("date"))
        .where(F.isnotnull("order_day"))
        .groupBy(*keys)
        .agg(
            line_count,
            F.count_if(F.col("sales") < 0).alias("refund_lines"),
            total_sales,
        )
    )
    return upsert_rows(
        totals, keys, F.year("order_day"), output_dir, "daily_sales", interval
    )


def start_line_dedup(
    lines: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingJob:
    """Deduplicate order lines, appending the first occurrence of each to ``distinct_lines``.

    The state store holds SHA-256 digests of the distinct lines rather than the full rows.
    """
    payload = lines.drop("row_id")
    digest = F.unhex(F.sha2(F.to_json(F.struct(*payload.columns)), 256))
    # Streaming dropDuplicates shuffles all duplicates of a line to one task. Deduplicate on a
    # salted key first to limit skew by bounding the number of duplicates that reach that task.
    salted = lines.withColumns(
        {"digest": digest, "salt": F.pmod(F.xxhash64("row_id"), _SALT_BUCKETS)}
    )
    deduplicated = salted.dropDuplicates(["digest", "salt"]).dropDuplicates(["digest"])
    return append_rows(
        deduplicated.select(payload.columns), output_dir, "distinct_lines", interval
    )
