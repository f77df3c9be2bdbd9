"""Tests for the table audit job's summary and side outputs."""

import pandas as pd

from tests.builders import table
from tests.compare import collect_sorted_rows
from weftworks.plans.audit import any_table
from weftworks.sources.tables import read_table

RULES = [
    (1, "price_raw", "number"),
    (2, "unit", "one_of", None, ["kg"]),
    (3, "note", "max", 1.0),
]
COLUMNS = ["version_no", "item_id", "item_name", "unit", "price_raw"]

# Synthetic test data with intentional misspellings.
LISTINGS = [
    (1, 1, "Wool yarn", "kg", "5"),
    (1, 2, " wool  YARN", "kg", "6"),
    (1, 3, "wool yran", "kg", "7"),
    (1, 4, "Jute", "KG", "1,5"),
    (2, 1, "Wool yarn", "kg", "5.5"),
    (2, 9, "Silk", "kg", None),
]


def price_lists(spark):
    return table(
        spark, "price_lists", [dict(zip(COLUMNS, listing)) for listing in LISTINGS]
    )


def test_audits_table_without_rules(spark, tmp_path):
    input_df = price_lists(spark).select("version_no", "item_name", "unit")
    summary_df = any_table.run_table_audit(input_df, str(tmp_path), names=["item_name"])
    assert collect_sorted_rows(
        summary_df, "column_name", "distinct_count", "variant_rows", "misspelt_rows"
    ) == [
        ("item_name", 5, 1, 1),
        ("unit", 2, 1, 0),
        ("version_no", 2, 0, 0),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/duplicates")) == [
        (1, "wool yarn", "kg", 2)
    ]
