"""Planning queries over a directory's ``loom_programs``, ``loom_queue`` and ``plan_workbooks``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from weftworks.plans.looms import allocation, areas, jobs, reports
from weftworks.plans.looms.allocation import LOOM_KEY, TIER_KEY
from weftworks.plans.looms.history import KpiHistory
from weftworks.plans.looms.ingest import PROGRAMS_SHEET, QUEUE_SHEET, PlanWorkbooks
from weftworks.plans.looms.plan import ProductionPlan
from weftworks.plans.looms.snapshots import snapshot_date
from weftworks.runtime import materialize, create_scratch_dir
from weftworks.sources.sinks import write_csv, write_table
from weftworks.sources.tables import read_table, table_path

# Default dates for the wide KPI report: one working week.
REPORT_DATES = tuple(date(2025, 5, day) for day in range(19, 24))


def _read_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocation.parse_queue(read_table(spark, data_dir, "loom_queue"))


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "loom_programs"), _read_queue(spark, data_dir)


def production_plan_job(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Plan each available loom up to the deadline from the workbooks, including its area KPIs."""
    input_dir = table_path(data_dir, "plan_workbooks")
    return jobs.run_production_plan(
        spark, input_dir, output_dir or create_scratch_dir(spark)
    )


def workbook_comparison_job(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Return the program rows and cells that differ between each site's consecutive workbooks."""
    input_dir = table_path(data_dir, "plan_workbooks")
    return jobs.run_workbook_comparison(
        spark, input_dir, output_dir or create_scratch_dir(spark)
    )


def plan_workbook_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each planning workbook."""
    return (
        PlanWorkbooks(read_table(spark, data_dir, "plan_workbooks"))
        .check()
        .drop("error")
    )


def plan_workbook_programs_ingest(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Ingest the candidate programs of all valid workbooks into one typed table."""
    input_dir = table_path(data_dir, "plan_workbooks")
    return jobs.run_sheet_ingest(
        spark, input_dir, output_dir or create_scratch_dir(spark), PROGRAMS_SHEET.tab
    )


def plan_workbook_queue_ingest(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Ingest the queue end times of all valid workbooks into one typed table."""
    input_dir = table_path(data_dir, "plan_workbooks")
    return jobs.run_sheet_ingest(
        spark, input_dir, output_dir or create_scratch_dir(spark), QUEUE_SHEET.tab
    )


def plan_kpi_history_upsert(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Upsert and return the daily KPI history. Revised files replace earlier versions."""
    history = KpiHistory(
        spark, f"{output_dir or create_scratch_dir(spark)}/kpi_history"
    )
    history.backfill(*_read_inputs(spark, data_dir))
    return history.read()


def loom_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per program row and data quality issue for planners to fix."""
    return reports.find_input_issues(*_read_inputs(spark, data_dir))


def loom_free_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loom's free hours between the end of its queue and the deadline."""
    capacity = allocation.compute_free_capacity(_read_queue(spark, data_dir))
    return capacity.select(
        *LOOM_KEY, "snapshot_date", "queue_end", "deadline", "free_hours"
    )


def loom_tier_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each available loom's backlog by cloth width tier, and whether the full tier fits."""
    return ProductionPlan(*_read_inputs(spark, data_dir)).tiers.select(
        *TIER_KEY, "program_count", "tier_hours", "hours_before", "free_hours", "status"
    )


def loom_boundary_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best set of at most six programs from each boundary tier to fill its loom."""
    plan = ProductionPlan(*_read_inputs(spark, data_dir))
    return allocation.summarize_boundary_covers(plan.usable, plan.tiers)


def loom_chosen_programs(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Write and return loom work lists, ranked shortest first and partitioned by snapshot date."""
    work_lists = ProductionPlan(*_read_inputs(spark, data_dir)).work_lists()
    path = f"{output_dir or create_scratch_dir(spark)}/work_lists"
    written_df = write_table(
        work_lists.withColumn("snapshot_date", snapshot_date()), path, "snapshot_date"
    )
    return written_df.drop("snapshot_date")


def loom_allocation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each available loom's free hours, allocated hours and ordered program names."""
    return ProductionPlan(*_read_inputs(spark, data_dir)).summary()


def program_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lanes, woven area and cloth area of every program."""
    programs = areas.with_areas(read_table(spark, data_dir, "loom_programs"))
    return programs.select("row_id", "lanes", "program_area", "cloth_area")


def loom_area_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loom's planned woven area, cloth area and their ratio."""
    return ProductionPlan(*_read_inputs(spark, data_dir)).kpis()


def loom_kpis_by_date_wide(
    spark: SparkSession,
    data_dir: str,
    output_dir: str = "",
    dates: Sequence[date] = REPORT_DATES,
) -> DataFrame:
    """Return the KPIs pivoted by date, and write them as CSV with the planners' headers."""
    plan = reports.build_current_plan(*_read_inputs(spark, data_dir), dates=dates)
    pivoted_kpis = materialize(reports.pivot_kpis_by_date(plan, dates))
    path = f"{output_dir or create_scratch_dir(spark)}/kpi_report"
    write_csv(pivoted_kpis.toDF(*reports.planner_headers(dates)), path)
    return pivoted_kpis


def loom_idle_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return allocated, idle and overshoot loom hours by site and day, with daily totals."""
    return reports.summarize_idle_time(
        reports.build_current_plan(*_read_inputs(spark, data_dir))
    )


def plan_changes_between_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the programs added, dropped or kept on each work list between consecutive files."""
    return reports.diff_work_lists(*_read_inputs(spark, data_dir))


def backlog_multi_day_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day of the coming week on which each backlog program would be scheduled."""
    plan = ProductionPlan(*_read_inputs(spark, data_dir))
    return allocation.schedule_backlog(plan.usable, plan.capacity)
