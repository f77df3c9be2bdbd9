"""Edge-case rows for the input tables. All values, including malformed ones, are synthetic."""

import random
import shutil
from datetime import datetime, timedelta
from decimal import Decimal
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NUMBER_STRINGS = [
    "2",
    "0",
    "-3",
    "7.5",
    " 4 ",
    "1e1",
    ".5",
    "1,5",
    "nan",
    "1e999",
    "-",
    "",
    None,
]
AMOUNT_STRINGS = ["500 000,50", "1 200 000", "-90 000", "0", "1.200,5", "нет", "", None]
DAY_FIRST_DATES = [
    *(
        "3/1/2020",
        "03.01.2020 7:05",
        "1/4/2020 23:59:59",
        " 28.2.2019\t",
        "6/9/2020 0:30",
    ),
    *("31/12/2026", "29/2/2023", "1/2.2020", "2020-01-03", "1/1/2020 24:00", "", None),
]
PLAN_FILES = [
    "a/LoomAllocation202505220900_.xlsx",
    "a/LoomAllocation202505221400_.xlsx",
    "a/LoomAllocation202505230900_.xlsx",
    "b/LoomAllocation20250101/LoomAllocation20250523.xlsx",
    "b/LoomAllocation20250523/LoomAllocation_draft.xlsx",
    "LoomAllocation20250522",
    "c/LoomAllocation202502300900_.xlsx",
]
MACHINES = ["T01", "T02", "T03", "T35", "T01", "T02", "T36", "t01", None]
NAMES = [
    *(
        "wool yarn",
        "Wool  Yarn",
        " wool yarn\t",
        "wool yarm",
        "wol yarm",
        "wl yrm",
        "owol yarn",
    ),
    *("пряжа 🧶", "Пряжа🧶", "пряжа 🧵", "café", "cafe", "a", "b", "xy", "", " ", None),
]

# Maps each table to the number of rows to add and the values to sample for each column.
VALUE_POOLS = {
    "carpet_sales": (
        500,
        {
            "period_raw": [
                *(f"2024-{month:02d}-15" for month in (5, 6, 8, 9, 10, 11, 12)),
                *(
                    "2021-10-01 00:00:00",
                    " 2024-09-08 00:30:00\n",
                    "2024-12-31 23:59:59",
                ),
                *(
                    "2025-01-01",
                    "2024-02-30",
                    "2024-1-5",
                    "2024-01-05T10:00:00",
                    "Итого",
                    None,
                ),
            ],
            "sku": ["a", "A", "a ", "", "ж", "🧶", "￮", *"bcdefghijklmnopq", None],
            "collection": [
                *("ORA", "ORA GREY_K", "ORA._M", "ORA_K.", "ORA_BLUE", "BLUE", "ЖBLUE"),
                *("A BEJ B", " ORA ", "ORA_K\n", None, None),
            ],
            "design": ["AB12-c034", "AB7", "ab7", "Ж7", "٣4", "", None, None, None],
            "size": [
                "200X300",
                "X300",
                "200X0",
                "100X1001",
                "9X 1e3",
                "2x3",
                "2X3X4",
                "2X",
                None,
            ],
            "metres_raw": ["6", "0,1", "0,2", "-0,3", "1 000", "-", None, None, None],
            "pieces": [1.0, 2.0, 5.0, -1.0, -2.0, 0.0, nan, inf, None],
            "area_raw": NUMBER_STRINGS,
            "amount_raw": AMOUNT_STRINGS,
            "cost_raw": NUMBER_STRINGS,
            "amount_usd_raw": NUMBER_STRINGS,
            "loaded_at": [
                timestamp - timedelta(seconds=offset)
                for timestamp in (
                    datetime(2024, 7, 1),
                    datetime(2024, 9, 8),
                    datetime(2024, 12, 1),
                )
                for offset in (0, 1)
            ],
        },
    ),
    "loom_programs": (
        900,
        {
            "file_path": PLAN_FILES,
            "machine": MACHINES,
            "program": [*"ABCDEFGHIJKLMNOP", "a", "A|B", "", None],
            "hours": [
                0.1,
                0.2,
                0.3,
                0.7,
                1.0,
                1.0,
                2.505,
                1 / 3,
                30.0,
                0.0,
                -1.0,
                nan,
                inf,
                None,
            ],
            "cloth_cm": [0.0, 10.0, 10.0, 12.5, 20.0, -5.0, nan, None],
            "length_cm": [1000.0, 1000.0, 1012.5, 2000.0, 0.0, inf, None],
            "loom_width_cm": [400.0, 400.0, 500.0, 100.0, 0.0, None],
            "lane_path": ["400"] * 8
            + ["2x2", "1x1x2", "1x1x1x1", "2X2", "2х2", "x", "", None],
            "lane1_cm": [900.0, 950.0, 2500.0],
            "lane2_cm": [900.0, 950.0, 990.0, nan],
            "lane3_cm": [800.0, 850.0, None],
        },
    ),
    "loom_queue": (
        70,
        {
            "file_path": [*PLAN_FILES, "a/LoomAllocation202505231500_.xlsx"],
            "machine": MACHINES,
            "queue_end_raw": [
                *(
                    "23.05.2025 8:00",
                    "23.5.2025 06:42",
                    "23/5/2025",
                    "22.05.2025 23:59:59",
                ),
                *(
                    "23.05.2025 4:00",
                    "23.05.2025 08:42",
                    "24.05.2025 05:00",
                    "1.5.2025",
                ),
                *("24.05.2025 9:00", "ремонт", None),
            ],
        },
    ),
    "order_lines": (
        300,
        {
            "order_id": [1, 2, 3, -4, None],
            "order_date_raw": DAY_FIRST_DATES,
            "ship_date_raw": DAY_FIRST_DATES,
            "ship_mode": ["Ground", "ground", None],
            "customer_id": ["hot"] * 6 + ["Hot", "hot ", "", None],
            "segment": ["Trade", "", None],
            "region": ["North", "north", None],
            "state": ["X", "", None],
            "postal_code": ["00100", "00100", "00100", "", None],
            "category": ["Mats", "Rugs", None],
            "product_name": [*"abcdefghijkl", "🧶", "￮", 'say "hi",\nbye', None],
            "sales": [
                Decimal("10.00"),
                Decimal("-10.00"),
                Decimal("0.00"),
                Decimal("0.01"),
                None,
            ],
        },
    ),
    "price_lists": (
        250,
        {
            "version_no": [1, 4, 7],
            "item_id": [*range(-70, 0), None, None, None],
            "item_name": NAMES,
            "brand": ["Acme", "Acme", "ACME ", "Acne", "", None],
            "unit": ["pc", "pc", "pc", "kg", "PC", None],
            "price_raw": ["5", "5", "5", "0.01", "100000.01", *NUMBER_STRINGS],
            "note": [None, None, None, "", " x", "🧶" * 500, "y" * 501],
        },
    ),
    "audit_rules": (
        6,
        {
            "column_name": ["note", "note", "item_id"],
            "rule_kind": ["one_of", "max_length", "unheard_of"],
            "limit_value": [nan, None],
            "allowed": [[" x", None], None],
        },
    ),
}


def extend_tables(source_dir: str, target_dir: Path) -> None:
    """Copy the input tables, appending rows sampled from the value pools and some duplicates."""
    shutil.copy(f"{source_dir}/plan_workbooks.parquet", target_dir)
    for name in ("sales_workbooks", "order_files"):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        first_row = table.slice(0, 1).to_pylist()[0]
        contents = [first_row["content"], first_row["content"][:0]] * 2
        new_rows = [
            first_row | {"file_path": f"{i}", "content": c}
            for i, c in enumerate(contents)
        ]
        _write_extended(table, new_rows, target_dir / f"{name}.parquet")

    for name, (count, pools) in VALUE_POOLS.items():
        rng = random.Random(name)
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = [
            {column: rng.choice(pool) for column, pool in pools.items()}
            for _ in range(count)
        ]
        rows += rng.sample(rows, count // 10 + 1)
        key_column = table.column_names[0]
        ids = rng.sample(range(1_000_000, 2_000_000), len(rows))
        new_rows = [{key_column: row_id, **row} for row_id, row in zip(ids, rows)]
        _write_extended(table, new_rows, target_dir / f"{name}.parquet")


def _write_extended(table: pa.Table, new_rows: list[dict], path: Path) -> None:
    pq.write_table(
        pa.concat_tables([table, pa.Table.from_pylist(new_rows, table.schema)]), path
    )
