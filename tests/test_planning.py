"""Tests for loom planning: hand-computed cases, a day-by-day simulation and the workbook jobs."""

import math
from collections import defaultdict
from datetime import date
from fractions import Fraction

import pytest

from tests import brute_force
from tests.builders import read_rows, table, build_workbook, write_folder
from tests.compare import assert_same_rows, collect_sorted_rows, fetch_sql_rows
from weftworks.plans.looms import jobs, queries, reports
from weftworks.plans.looms.allocation import (
    PlanRules,
    summarize_boundary_covers,
    parse_queue,
)
from weftworks.plans.looms.areas import KPI_COLUMNS, compute_area_kpis
from weftworks.plans.looms.ingest import PROGRAMS_SHEET, QUEUE_SHEET
from weftworks.plans.looms.plan import ProductionPlan

FILE = "site/LoomAllocation202505230900_.xlsx"

# Maps each loom to its queue end time and its programs as (name, hours, cloth width).
LOOMS = {
    "T01": (
        "23.05.2025 23:00",
        [
            ("A", 3, None),
            ("B", 2, 0),
            ("C", 4, 10),
            ("D", 3, 10),
            ("E", 2.5, 10),
            ("F", 9, 20),
        ],
    ),
    "T02": ("24.05.2025 02:00", [(name, 1, 0) for name in "stuvwxyz"]),
    "T03": ("24.05.2025 05:00", [("G", 1, 0), ("H", 3, 0), ("I", 4, 0), ("J", 4, 0)]),
    "T04": ("24.05.2025 00:00", [("K", 2, 0), ("L", 1, 5)]),
    "T05": ("24.05.2025 08:00", []),
    "T06": ("24.05.2025 09:00", [("M", 1, 0)]),
    "T07": (None, [("N", 1, 0)]),
    # In floating point, 0.1 + 0.7 is less than 0.8, which would wrongly allocate Q as well.
    "T08": ("24.05.2025 08:12", [("O", 0.1, 0), ("P", 0.7, 0), ("Q", 5, 1)]),
}


def build_production_plan(spark, looms, rules=PlanRules()):
    common_fields = {"file_path": FILE, "length_cm": 2000.0, "loom_width_cm": 400.0}
    program_rows = [
        {
            **common_fields,
            "machine": machine,
            "program": name,
            "hours": hours,
            "cloth_cm": cloth_cm,
        }
        for machine, (_, backlog) in looms.items()
        for name, hours, cloth_cm in backlog
    ]
    queue_rows = [
        {"file_path": FILE, "machine": machine, "queue_end_raw": queue_end}
        for machine, (queue_end, _) in looms.items()
    ]
    return ProductionPlan(
        table(spark, "loom_programs", program_rows),
        parse_queue(table(spark, "loom_queue", queue_rows)),
        rules,
    )


def build_plan_workbook(program_rows, queue_rows=()):
    sheets = {PROGRAMS_SHEET: program_rows, QUEUE_SHEET: queue_rows}
    return build_workbook(
        {s.tab: [[f.header for f in s.fields], *rows] for s, rows in sheets.items()}
    )


def test_plan_matches_hand_computed_values(spark):
    plan = build_production_plan(spark, LOOMS)
    columns = ["machine", "free_hours", "allocated_hours", "programs", "covered"]
    summary_df = plan.summary().select(*columns)
    assert collect_sorted_rows(summary_df) == [
        ("T01", 10.0, 10.5, "B|E|A|D", True),
        ("T02", 7.0, 0.0, "", False),
        ("T03", 4.0, 4.0, "I", True),
        ("T04", 9.0, 3.0, "L|K", False),
        ("T05", 1.0, 0.0, "", False),
        # O and P exactly fill the free time, provided the sum avoids floating-point error.
        ("T08", 0.8, 0.8, "O|P", True),
    ]
    assert collect_sorted_rows(plan.kpis(), "machine", *KPI_COLUMNS)[0] == (
        "T01",
        240.0,
        4.0,
        1.67,
    )


def test_roster_deadline_and_cover_size_are_configurable(spark):
    looms = {
        **LOOMS,
        "X": ("24.05.2025 09:00", [("long", 1e300, 0), ("longer", 1e301, 0)]),
    }
    rules = PlanRules(roster=("T02", "X"), deadline_hour=10, cover_size=8)
    summary_df = build_production_plan(spark, looms, rules).summary()
    assert collect_sorted_rows(summary_df, "machine", "programs") == [
        ("T02", "s|t|u|v|w|x|y|z"),
        ("X", "long"),
    ]


def test_weekly_schedule_matches_day_by_day_simulation(spark, awkward_dir):
    backlogs = defaultdict(list)
    for row in sorted(
        fetch_sql_rows(awkward_dir, "usable_programs"), key=lambda row: row["row_id"]
    ):
        backlogs[row["file_path"], row["machine"]].append(row)

    expected = {}
    for loom in fetch_sql_rows(awkward_dir, "free_looms"):
        backlog = backlogs[loom["file_path"], loom["machine"]]
        expected |= dict.fromkeys(row["row_id"] for row in backlog)
        free_hours = Fraction(loom["free_seconds"], 3600)
        for day in range(1, 8):
            for width in (
                sorted({row["tier_cm"] for row in backlog}) if free_hours > 0 else []
            ):
                tier = [
                    r
                    for r in backlog
                    if r["tier_cm"] == width and not expected[r["row_id"]]
                ]
                hours = [Fraction(row["exact_hours"]) for row in tier]
                tier_fits = sum(hours) < free_hours
                ticks = [int(duration * 10**6) for duration in hours]
                selected_indices = (
                    range(len(tier))
                    if tier_fits
                    else brute_force.cover(ticks, free_hours * 10**6, 6)
                )
                expected |= {tier[i]["row_id"]: day for i in selected_indices}
                free_hours -= sum(hours[i] for i in selected_indices)
                if not tier_fits:
                    break
            free_hours += 24

    schedule_df = queries.backlog_multi_day_schedule(spark, awkward_dir)
    assert_same_rows(schedule_df.select("row_id", "day_no"), expected.items())
    assert {None, 1, 2, 3} <= set(expected.values())


def test_plan_from_workbooks_matches_plan_from_source_tables(
    spark, awkward_dir, tmp_path
):
    def read_rows_by_file(table_name, columns):
        rows_by_file = defaultdict(list)
        for row in sorted(
            read_rows(awkward_dir, table_name), key=lambda row: row["row_id"]
        ):
            values = (row[column] for column in columns)
            rows_by_file[row["file_path"]].append(
                [
                    None if isinstance(v, float) and not math.isfinite(v) else v
                    for v in values
                ]
            )
        return rows_by_file

    programs = read_rows_by_file("loom_programs", PROGRAMS_SHEET.columns)
    for row in (row for rows in programs.values() for row in rows if row[1] == ""):
        # A workbook cannot store an empty name, so use a placeholder for the round trip.
        row[1] = "~"
    queues = read_rows_by_file("loom_queue", ["machine", "queue_end_raw"])
    files = {
        path: build_plan_workbook(programs[path], queue)
        for path, queue in queues.items()
    }
    input_dir = write_folder(tmp_path / "in", {**files, "broken.xlsx": b"PK"})
    write_folder(
        tmp_path / "out",
        {"loom_summary/snapshot_date=2025-05-23/stale.parquet": b"cut"},
    )

    report_df = jobs.run_production_plan(spark, input_dir, f"{tmp_path}/out")

    kpis = {
        (r["file_path"], r["machine"]): r
        for r in fetch_sql_rows(awkward_dir, "loom_area_kpis")
    }
    expected = [
        (
            *row.values(),
            *map(kpis.get((row["file_path"], row["machine"]), {}).get, KPI_COLUMNS),
        )
        for row in fetch_sql_rows(awkward_dir, "loom_allocation_summary")
        if row["file_path"].endswith(".xlsx")
    ]
    actual = (
        {**r.asDict(), "programs": r.programs.replace("~", "")}
        for r in report_df.collect()
    )
    assert_same_rows((row.values() for row in actual), expected)
    assert spark.read.parquet(f"{tmp_path}/out/work_lists").count() == sum(
        r[5] for r in expected
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert ("broken.xlsx", "unreadable") in collect_sorted_rows(
        quarantine_df, "file_path", "reason"
    )


@pytest.fixture
def issues(tmp_path):
    """Write four versions of a site's workbook; the second is corrupt and the last is unchanged."""
    old_rows = [
        ["T01", "A", 1, 10],
        ["T01", "A", 9],
        ["T01", "gone"],
        [None, "keyless"],
    ]
    new_rows = [["T01", "A", 2, 10, None, None, "4x4"], ["T02", "A"]]
    latest = build_plan_workbook(new_rows, [["T01", 45800.5]])
    contents = [
        build_plan_workbook(old_rows, [["T01", "23.5.2025"]]),
        b"",
        latest,
        latest,
    ]
    paths = [f"s/LoomAllocation2025052{day}0900_.xlsx" for day in range(4)]
    write_folder(tmp_path / "in", dict(zip(paths, contents)) | {FILE: latest})
    return paths


def test_successive_workbooks_are_compared_cell_by_cell(spark, issues, tmp_path):
    first, _, third, fourth = issues
    changes_df = jobs.run_workbook_comparison(
        spark, f"{tmp_path}/in", f"{tmp_path}/out"
    )
    assert collect_sorted_rows(changes_df) == [
        (first, third, "T01", "A", "changed", "hours", 1.0, 2.0, None, None),
        (first, third, "T01", "A", "changed", "lane_path", None, None, None, "4x4"),
        (first, third, "T01", "gone", "removed", *[None] * 5),
        (first, third, "T02", "A", "added", *[None] * 5),
    ]
    counts_df = spark.read.parquet(f"{tmp_path}/out/change_counts")
    assert collect_sorted_rows(counts_df) == [
        (first, third, 1, 1, 1),
        (third, fourth, 0, 0, 0),
    ]


def test_workbook_comparison_supports_queue_sheet(spark, issues, tmp_path):
    changes_df = jobs.run_workbook_comparison(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", QUEUE_SHEET.tab, ["machine"]
    )
    assert collect_sorted_rows(changes_df, "new_file", "old_text", "new_text") == [
        (issues[2], "2025-05-23 00:00:00", "2025-05-23 12:00:00")
    ]


def test_very_large_durations_are_ordered_and_reported_without_overflow(spark):
    backlog = [("long", 3e18, 0), ("short", 2e18, 0), ("wide", 1.0, 5)]
    plan = build_production_plan(spark, {"T01": ("24.05.2025 08:00", backlog)})
    assert collect_sorted_rows(plan.summary(), "programs", "allocated_hours") == [
        ("short", 2e18)
    ]
    assert collect_sorted_rows(plan.tiers, "tier_hours", "hours_before") == [
        (1.0, 5e18),
        (5e18, 0.0),
    ]
    covers_df = summarize_boundary_covers(plan.usable, plan.tiers)
    assert collect_sorted_rows(covers_df, "row_ids", "cover_hours") == [("1", 2e18)]


def test_area_totals_include_very_large_lengths(spark):
    program = {
        "file_path": FILE,
        "machine": "T01",
        "program": "P",
        "loom_width_cm": 400.0,
    }
    rows = [
        program | {"length_cm": length, "cloth_cm": 100.0} for length in (1000.0, 1e12)
    ]
    programs_df = table(spark, "loom_programs", rows)
    assert collect_sorted_rows(
        compute_area_kpis(programs_df, programs_df), *KPI_COLUMNS
    ) == [(4e10 + 40, 1e10 + 10, 25.0)]


def test_date_filter_is_applied_before_planning(spark):
    paths = [FILE, FILE.replace("0523", "0522")]
    rows = [
        {"file_path": path, "machine": "T01", "queue_end_raw": "1.1.2025"}
        for path in paths
    ]
    queue_df = parse_queue(table(spark, "loom_queue", rows))
    programs_df = table(spark, "loom_programs", rows)
    plan = reports.build_current_plan(programs_df, queue_df, dates=[date(2025, 5, 23)])
    assert (
        collect_sorted_rows(plan.programs, "file_path")
        == collect_sorted_rows(plan.capacity, "file_path")
        == [(FILE,)]
    )


def test_file_prefix_is_configurable(spark, tmp_path):
    program = ["T01", "P", 2, 10, 1000, 400, None, None, None, None]
    workbook = build_plan_workbook([program], [["T01", "24.05.2025 08:00"]])
    input_dir = write_folder(
        tmp_path / "in", {"a/Plan_20250523.xlsx": workbook, FILE: workbook}
    )
    rules = PlanRules(file_prefix="Plan_")
    report_df = jobs.run_production_plan(spark, input_dir, f"{tmp_path}/out", rules)
    assert collect_sorted_rows(
        report_df, "file_path", "snapshot_date", "programs", "program_area"
    ) == [("a/Plan_20250523.xlsx", date(2025, 5, 23), "P", 40.0)]
