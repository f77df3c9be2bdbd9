"""Tests for persisted tables under restarts, replays and out-of-order loads."""

from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import create_df, table
from tests.compare import collect_sorted_rows
from weftworks.plans.audit.master import PriceMaster
from weftworks.plans.looms.allocation import parse_queue
from weftworks.plans.looms.history import KpiHistory
from weftworks.sources.keyed_table import KeyedTable

SCHEMA = "day int, amount int"


def test_revision_without_kpis_supersedes_late_arriving_original(spark, tmp_path):
    def make_path(site, time):
        return f"{site}/LoomAllocation20250523{time}_.xlsx"

    def create_queue_df(ends):
        rows = [
            {"file_path": p, "machine": "T01", "queue_end_raw": end}
            for p, end in ends.items()
        ]
        return parse_queue(table(spark, "loom_queue", rows))

    program = {"machine": "T01", "program": "P", "hours": 1.0, "cloth_cm": 10.0}
    size = {"length_cm": 1000.0, "loom_width_cm": 400.0}
    original_paths = [make_path("a", "0900"), make_path("b", "0900")]
    rows = [{"file_path": path, **program, **size} for path in original_paths]
    programs_df = table(spark, "loom_programs", rows)

    history = KpiHistory(spark, str(tmp_path))
    history.apply(programs_df, create_queue_df({make_path("a", "1500"): None}))
    history.apply(
        programs_df, create_queue_df(dict.fromkeys(original_paths, "24.5.2025"))
    )
    assert collect_sorted_rows(history.read(), "site", "program_area", "cloth_pct") == [
        ("b", 40.0, 2.5)
    ]


def test_price_master_resumes_from_first_unapplied_version(spark, tmp_path):
    listings = [
        (2, 1, "a"),
        (2, 1, "repeat"),
        (2, 2, "b"),
        (3, None, "keyless"),
        (5, 1, None),
    ]
    rows = [
        dict(zip(["version_no", "item_id", "item_name"], listing))
        for listing in listings
    ]
    price_lists_df = table(spark, "price_lists", rows)
    columns = ["item_id", "item_name", "last_version", "active", "update_count"]

    PriceMaster(spark, str(tmp_path)).catch_up(price_lists_df.where("version_no <= 3"))
    master = PriceMaster(spark, str(tmp_path))
    assert collect_sorted_rows(master.read(), *columns) == [
        (1, "a", 2, False, 0),
        (2, "b", 2, False, 0),
    ]

    master.catch_up(price_lists_df)
    master.catch_up(price_lists_df)
    assert collect_sorted_rows(master.read(), *columns) == [
        (1, None, 5, True, 1),
        (2, "b", 2, False, 0),
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert collect_sorted_rows(quarantine_df, "version_no", "reason") == [
        (2, "repeated_key"),
        (3, "null_key"),
    ]

    with pytest.raises(ValueError, match="older"):
        master.catch_up(price_lists_df.withColumn("version_no", F.lit(4)))


def test_small_upserts_preserve_base_files_and_expire_old_deltas(spark, tmp_path):
    target = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["day"], max_deltas=2, retained_versions=1
    )
    expected = {day: day * 7919 % 10_007 for day in range(5000)}
    target.put(create_df(spark, SCHEMA, expected.items()))
    base_files = set(target.read().inputFiles())
    for amount, day in enumerate([3, None, 3, 4, None]):
        target.put(create_df(spark, SCHEMA, [(day, amount)]))
        expected[day] = amount

    assert dict(target.read().collect()) == expected and target.read().count() == len(
        expected
    )
    assert base_files < set(target.read().inputFiles())
    assert len(list((tmp_path / "data").iterdir())) <= 3


def test_keyed_table_keeps_highest_version_after_replays_and_compaction(
    spark, tmp_path
):
    schema = "site string, issue int, loom int"
    batches = [
        [("a", 2, 1), ("a", 2, 2), ("a", 1, 9)],
        [("a", 1, 3), ("b", 1, 4)],
        [("a", 2, 5)],
    ]
    for batch in batches:
        target = KeyedTable(
            spark, str(tmp_path), schema, ["site"], "issue", max_deltas=1
        )
        target.put(create_df(spark, schema, batch).coalesce(1))
    assert collect_sorted_rows(target.read()) == [("a", 2, 1), ("a", 2, 2), ("b", 1, 4)]
    assert len(target.read().inputFiles()) == 1
