"""Batch jobs that process a directory of planning workbooks.

Each job records invalid workbooks in ``quarantine`` with the rejection reason. A rerun overwrites
all outputs of the previous run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from weftworks.operators import diff
from weftworks.plans.looms.allocation import DEFAULT_RULES, PlanRules
from weftworks.plans.looms.ingest import PROGRAMS_SHEET, SHEETS, PlanWorkbooks
from weftworks.plans.looms.plan import ProductionPlan, build_plan_report
from weftworks.plans.looms.reports import FILE_COLUMN_MAPPING
from weftworks.plans.looms.snapshots import FILE_PREFIX
from weftworks.runtime import materialize
from weftworks.sources.files import read_files
from weftworks.sources.sinks import write_table, write_tables

PROGRAM_KEY = ("machine", "program")


def run_sheet_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    sheet_name: str = PROGRAMS_SHEET.tab,
    file_prefix: str = FILE_PREFIX,
) -> DataFrame:
    """Write one sheet's typed ``rows``, partitioned by snapshot date, and return them."""
    workbooks = PlanWorkbooks(read_files(spark, input_dir, ".xlsx"), file_prefix)
    tables = {
        "rows": workbooks.rows(SHEETS[sheet_name]),
        "quarantine": workbooks.quarantine(),
    }
    return write_tables(tables, output_dir, partition_by="snapshot_date")["rows"]


def run_production_plan(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rules: PlanRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the plan for all valid workbooks and return each available loom's summary and KPIs.

    Writes ``work_lists``, ``loom_summary`` and ``area_kpis``, partitioned by snapshot date.
    """
    workbooks = PlanWorkbooks(read_files(spark, input_dir, ".xlsx"), rules.file_prefix)
    plan = ProductionPlan.of_workbooks(workbooks, rules)
    tables = {
        "work_lists": plan.work_lists().withColumn(
            "snapshot_date", rules.snapshot_date()
        ),
        "loom_summary": plan.summary(),
        "area_kpis": plan.kpis(),
        "quarantine": workbooks.quarantine(),
    }
    written_tables = write_tables(tables, output_dir, partition_by="snapshot_date")
    return build_plan_report(
        written_tables["loom_summary"], written_tables["area_kpis"]
    )


def run_workbook_comparison(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    sheet_name: str = PROGRAMS_SHEET.tab,
    keys: Sequence[str] = PROGRAM_KEY,
    file_prefix: str = FILE_PREFIX,
) -> DataFrame:
    """Compare a sheet across each site's consecutive valid workbooks and return the diff.

    Writes ``differences``, and ``change_counts`` for every pair of files.
    """
    workbooks = PlanWorkbooks(read_files(spark, input_dir, ".xlsx"), file_prefix)
    sheet = SHEETS[sheet_name]
    rows = materialize(
        diff.deduplicate_snapshots(
            workbooks.rows(sheet), "file_path", keys, "sheet_row"
        )
    )
    pairs = diff.pair_consecutive_snapshots(
        workbooks.usable_files(), "file_path", ["site"]
    )
    value_columns = [name for name in sheet.columns if name not in keys]
    changes = diff.compute_diff(
        diff.align_snapshots(rows, pairs, "file_path", keys, value_columns)
    )

    written_diff = write_table(
        changes.withColumnsRenamed(FILE_COLUMN_MAPPING), f"{output_dir}/differences"
    )
    counts = diff.count_changes(
        written_diff, pairs.withColumnsRenamed(FILE_COLUMN_MAPPING), keys
    )
    write_tables(
        {"change_counts": counts, "quarantine": workbooks.quarantine()}, output_dir
    )
    return written_diff
