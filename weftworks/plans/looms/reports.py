"""Reports across planning files: by day, by site and between consecutive snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftworks.functions.numbers import finite, percent
from weftworks.operators.diff import align_snapshots, pair_consecutive_snapshots
from weftworks.operators.flaws import explode_issues
from weftworks.plans.looms.allocation import (
    LOOM_KEY,
    DEFAULT_RULES,
    PlanRules,
    hours_left,
    to_hours,
)
from weftworks.plans.looms.areas import has_measures, with_areas
from weftworks.plans.looms.plan import ProductionPlan
from weftworks.plans.looms.snapshots import get_latest_files, get_planning_files, site
from weftworks.runtime import measured

FILE_COLUMN_MAPPING = {"old_snapshot": "old_file", "new_snapshot": "new_file"}

# Maps each KPI to its column prefix in the wide table and its unit label in the planners' report.
_WIDE_KPIS = {
    "cloth_pct": ("pct", "%"),
    "program_area": ("area", "KVM"),
    "cloth_area": ("cloth", "Polotno"),
}


def build_current_plan(
    programs: DataFrame,
    queue: DataFrame,
    rules: PlanRules = DEFAULT_RULES,
    dates: Sequence[date] | None = None,
) -> ProductionPlan:
    """Build the plan from the latest file per site and day, optionally filtered to ``dates``."""
    if dates is not None:
        date_filter = rules.snapshot_date().isin(*dates)
        programs = programs.where(date_filter)
        queue = queue.where(date_filter)
    latest_queue = queue.join(
        get_latest_files(queue, rules.file_prefix), "file_path", "left_semi"
    )
    return ProductionPlan(programs, latest_queue, rules)


def pivot_kpis_by_date(plan: ProductionPlan, dates: Sequence[date]) -> DataFrame:
    """Pivot :func:`build_current_plan` KPIs to one row per site and loom, three columns per date."""
    date_col = F.col("snapshot_date")
    pivot_columns = (
        F.max(F.when(date_col == day, F.col(kpi))).alias(f"{prefix}_{day:%Y%m%d}")
        for day in dates
        for kpi, (prefix, _) in _WIDE_KPIS.items()
    )
    return (
        plan.kpis()
        .where(date_col.isin(*dates))
        .groupBy(site().alias("site"), "machine")
        .agg(*pivot_columns)
    )


def planner_headers(dates: Sequence[date]) -> list[str]:
    """Return the planners' headers for :func:`pivot_kpis_by_date`, such as ``23.05.2025 (%)``."""
    units = [unit for _, unit in _WIDE_KPIS.values()]
    return [
        "site",
        "machine",
        *(f"{day:%d.%m.%Y} ({unit})" for day in dates for unit in units),
    ]


def summarize_idle_time(plan: ProductionPlan) -> DataFrame:
    """Aggregate the allocated, idle and overshoot hours of a :func:`build_current_plan` result.

    Returns one row per day and site, plus a daily total with a null site.
    """
    remaining_hours = hours_left(F.col("ticks")) - F.col("extra_hours")
    zero = F.lit(0.0)
    free_hours = F.sum("free_hours")
    idle_hours = F.sum(F.greatest(remaining_hours, zero))
    date_col = F.col("snapshot_date")
    site_col = F.col("site")
    return (
        plan.loads()
        .withColumn("site", site())
        .groupingSets([[date_col, site_col], [date_col]], date_col, site_col)
        .agg(
            F.count("*").alias("loom_count"),
            F.count_if(remaining_hours > 0).alias("uncovered_looms"),
            F.count_if(F.col("program_count") == 0).alias("empty_looms"),
            free_hours.alias("free_hours"),
            to_hours(F.sum("ticks"), F.sum("extra_hours")).alias("allocated_hours"),
            idle_hours.alias("idle_hours"),
            F.sum(F.greatest(zero, -remaining_hours)).alias("overshoot_hours"),
            percent(free_hours - idle_hours, free_hours).alias("occupancy_pct"),
        )
    )


def diff_work_lists(
    programs: DataFrame, queue: DataFrame, rules: PlanRules = DEFAULT_RULES
) -> DataFrame:
    """Label programs as ``added``, ``dropped`` or ``kept`` between a site's consecutive files."""
    keys = ["machine", "program"]
    program_hours = (
        ProductionPlan(programs, queue, rules)
        .chosen.groupBy("file_path", *keys)
        .agg(F.sum("hours").alias("hours"))
    )
    pairs = pair_consecutive_snapshots(
        get_planning_files(queue, rules.file_prefix), "file_path", ["site"]
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "dropped")
        .otherwise("kept")
    )
    return (
        align_snapshots(program_hours, pairs, "file_path", keys, ["hours"])
        .withColumnsRenamed(FILE_COLUMN_MAPPING)
        .withColumns(
            {
                "change": change_type,
                "old_hours": F.col("old.hours"),
                "new_hours": F.col("new.hours"),
            }
        )
        .drop("old", "new")
    )


def find_input_issues(
    programs: DataFrame, queue: DataFrame, rules: PlanRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per program row and issue that excludes it from the plan or distorts KPIs."""
    program_key = [*LOOM_KEY, "program"]
    duplicates = (
        programs.groupBy(*program_key)
        .agg(F.min("row_id").alias("first_row_id"), F.count("*").alias("rows"))
        .where(F.col("rows") > 1)
    )
    queued_looms = queue.select(*LOOM_KEY, F.lit(True).alias("is_queued")).distinct()
    on_roster = F.coalesce(rules.is_on_roster(), F.lit(False))
    has_measurements = has_measures()
    issues = {
        "off_roster": ~on_roster,
        "no_queue_row": on_roster & F.isnull("is_queued"),
        "no_name": F.isnull("program"),
        "bad_hours": F.coalesce(finite(F.col("hours")) < 0, F.lit(True)),
        "repeated_name": F.col("row_id") > F.col("first_row_id"),
        "missing_measure": ~has_measurements,
        "no_cloth_area": has_measurements & F.isnull("cloth_area"),
    }
    enriched_programs = (
        with_areas(programs)
        .join(measured(queued_looms), LOOM_KEY, "left")
        .join(measured(duplicates), program_key, "left")
    )
    return explode_issues(enriched_programs, issues).select(
        "row_id", "issue", *LOOM_KEY
    )
