"""Test that restarted streaming jobs match a single batch run over the same input."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows
from weftworks.plans.looms import queries as looms
from weftworks.sources.tables import stream_table
from weftworks.streaming import orders, queries


def deliver_in_batches(data_dir, table_name, input_dir):
    """Write a table to the input directory in two random halves, yielding after each."""
    source_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    shuffled_indices = random.Random(4).sample(
        range(len(source_table)), len(source_table)
    )
    folder = input_dir / f"{table_name}.parquet"
    folder.mkdir(parents=True)
    for half in (0, 1):
        pq.write_table(
            source_table.take(shuffled_indices[half::2]), folder / f"half{half}.parquet"
        )
        yield str(input_dir)


@pytest.mark.parametrize(
    "job, source, statement",
    [
        (queries.stream_sales_intake, "carpet_sales", "sales_intake_counts"),
        (queries.stream_design_month_totals, "carpet_sales", "design_month_totals"),
        (queries.stream_loom_queue_state, "loom_queue", "loom_queue_state"),
        (queries.stream_customer_totals, "order_lines", "customer_totals"),
        (queries.stream_region_daily_sales, "order_lines", "region_daily_sales"),
        (queries.stream_order_line_dedup, "order_lines", "distinct_order_lines"),
    ],
)
def test_restart_does_not_drop_or_duplicate_rows(
    spark, awkward_dir, tmp_path, job, source, statement
):
    for input_dir in deliver_in_batches(awkward_dir, source, tmp_path / "in"):
        result_df = job(spark, input_dir, f"{tmp_path}/out")
    assert_matches_sql(result_df, awkward_dir, statement)


def test_keeps_plan_from_latest_workbook_per_site(spark, medium_dir, tmp_path):
    for input_dir in deliver_in_batches(medium_dir, "plan_workbooks", tmp_path / "in"):
        result_df = queries.stream_workbook_planning(
            spark, input_dir, f"{tmp_path}/out"
        )

    files_df = looms.plan_workbook_check(spark, medium_dir)
    latest_df = (
        files_df.where("status = 'ok'")
        .groupBy("site")
        .agg(F.max("file_path").alias("file_path"))
    )
    expected_df = looms.production_plan_job(spark, medium_dir).join(
        latest_df, "file_path"
    )
    assert_same_rows(result_df, expected_df.select(*result_df.columns))
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert collect_sorted_rows(quarantine_df, "file_path") == collect_sorted_rows(
        files_df.where("status != 'ok'"), "file_path"
    )


def test_running_job_processes_new_files(spark, awkward_dir, tmp_path):
    batches = deliver_in_batches(awkward_dir, "order_lines", tmp_path / "in")
    lines_df = stream_table(spark, next(batches), "order_lines")
    job = orders.start_daily_sales(lines_df, f"{tmp_path}/out", interval="1 second")
    try:
        job.queries[0].processAllAvailable()
        next(batches)
        job.queries[0].processAllAvailable()
        assert_matches_sql(job.read(), awkward_dir, "region_daily_sales")
    finally:
        job.stop()
