"""Streaming jobs for planning snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftworks.functions.dates import hours_between
from weftworks.plans.looms.allocation import DEFAULT_RULES, PlanRules, parse_queue
from weftworks.plans.looms.ingest import PlanWorkbooks
from weftworks.plans.looms.plan import ProductionPlan, build_plan_report
from weftworks.plans.looms.snapshots import site
from weftworks.sources.keyed_table import KeyedTable
from weftworks.sources.sinks import write_table
from weftworks.streaming.runner import StreamingJob, start, upsert_rows

_PLAN_SCHEMA = """
    site string, machine string, file_path string, snapshot_date date, free_hours double,
    allocated_hours double, program_count bigint, programs string, covered boolean,
    program_area double, cloth_area double, cloth_pct double"""


def start_workbook_planning(
    workbooks: DataFrame,
    output_dir: str,
    interval: str | None = None,
    rules: PlanRules = DEFAULT_RULES,
) -> StreamingJob:
    """Build plans from incoming workbooks and upsert each site's latest plan into ``site_plans``.

    Older or invalid files leave the plan unchanged. Invalid files are recorded in ``quarantine``.
    """
    spark = workbooks.sparkSession
    table = KeyedTable(
        spark, f"{output_dir}/site_plans", _PLAN_SCHEMA, ["site"], "file_path"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        plan_workbooks = PlanWorkbooks(batch_df, rules.file_prefix)
        write_table(
            plan_workbooks.quarantine(), f"{output_dir}/quarantine/batch_id={batch_id}"
        )
        plan = ProductionPlan.of_workbooks(plan_workbooks, rules)
        # A file with no free looms is stored as one row with a null machine, so that it still
        # supersedes older plans.
        report = build_plan_report(plan.summary(), plan.kpis())
        table.put(plan_workbooks.usable_files().join(report, "file_path", "left"))

    writer = workbooks.writeStream.foreachBatch(process_batch)
    query = start(spark, writer, output_dir, "site_plans", interval)
    return StreamingJob([query], lambda: table.read().where(F.isnotnull("machine")))


def start_queue_state(
    queue: DataFrame,
    output_dir: str,
    interval: str | None = None,
    rules: PlanRules = DEFAULT_RULES,
) -> StreamingJob:
    """Maintain ``queue_state`` with each loom's latest parseable queue end and report count."""
    keys = ["site", "machine"]
    earliest_row_first = F.bitwise_not("row_id").alias("precedence")
    report = F.struct("file_path", earliest_row_first, "queue_end")
    loom_stats = (
        parse_queue(queue)
        .where(rules.is_on_roster() & rules.snapshot_date().isNotNull())
        .withColumn("site", site())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("report_count"),
            F.count_if(F.isnull("queue_end")).alias("unreadable_count"),
            F.max(F.when(F.isnotnull("queue_end"), report)).alias("latest"),
        )
    )
    deadline = rules.deadline(rules.snapshot_date("latest.file_path"))
    state = loom_stats.select(
        "*",
        "latest.file_path",
        "latest.queue_end",
        hours_between(F.col("latest.queue_end"), deadline).alias("hours_to_deadline"),
    ).drop("latest")
    return upsert_rows(state, keys, None, output_dir, "queue_state", interval)
