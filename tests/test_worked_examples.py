"""Tests on small synthetic tables, with expected results calculated independently by hand."""

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.compare import assert_same_rows, collect_sorted_rows
from weftworks.plans.audit import queries as audit
from weftworks.plans.forecast import queries as forecast
from weftworks.plans.looms import queries as looms
from weftworks.plans.orders import queries as orders
from weftworks.plans.sales import queries as sales
from weftworks.sources.tables import SCHEMAS

ORDER_COLUMNS = (
    "order_id order_date_raw ship_date_raw customer_id region state category sales"
)
ORDER_LINES = [
    (1, "5/12/2022", "6/12/2022", "ann", "East", "A", "Rugs", "10"),
    (1, "5/12/2022", "8/12/2022", "ann", "East", "B", "Mats", "30"),
    (2, "9.2.2023", "7.2.2023", "bob", "West", None, "Rugs", "-5"),
    (3, "1/12/2023", "soon", "cy", "East", "A", "Rugs", "100"),
]
ITEM = {"sku": "s", "design": "D", "size": "200X400"}


def write_data_folder(folder, **tables):
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        rows_with_ids = [{"row_id": row_id, **row} for row_id, row in enumerate(rows)]
        pq.write_table(
            pa.Table.from_pylist(rows_with_ids, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def to_decimals(*amounts):
    return [None if amount is None else Decimal(f"{amount}.00") for amount in amounts]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    lines = [
        dict(
            zip(ORDER_COLUMNS.split(), line), postal_code="01", sales=Decimal(line[-1])
        )
        for line in ORDER_LINES
    ]
    without_postal_code = lines[0] | {"postal_code": None}
    return write_data_folder(
        tmp_path_factory.mktemp("shop"), order_lines=[*lines, without_postal_code]
    )


def test_sales_trend(spark, shop):
    trend = {
        row.month: tuple(row[1:])
        for row in orders.order_sales_trend(spark, shop).collect()
    }
    assert len(trend) == 13
    assert trend[date(2022, 12, 1)] == (2, *to_decimals(40, None, None), None, None)
    assert trend[date(2023, 1, 1)] == (0, *to_decimals(0, -40, None), -100.0, None)
    assert trend[date(2023, 3, 1)] == (0, *to_decimals(0, 5, None), -100.0, None)
    assert trend[date(2023, 12, 1)] == (1, *to_decimals(100, 100, 60), None, 150.0)


def test_seasonal_peaks(spark, shop):
    assert_same_rows(
        orders.order_seasonal_peaks(spark, shop).where("month_no IN (1, 2, 12)"),
        [
            (1, "January", 1, 0.0, 0.0, 2, True),
            (2, "February", 1, -5.0, -5 / (135 / 13), 12, False),
            (12, "December", 2, 70.0, 70 / (135 / 13), 1, True),
        ],
    )


def test_geo_rollup(spark, shop):
    assert_same_rows(
        orders.order_geo_rollup(spark, shop),
        [
            ("state", "East", "A", 2, 2, 2, *to_decimals(110)),
            ("state", "East", "B", 1, 1, 1, *to_decimals(30)),
            ("state", "West", None, 1, 1, 1, *to_decimals(-5)),
            ("region", "East", None, 3, 2, 2, *to_decimals(140)),
            ("region", "West", None, 1, 1, 1, *to_decimals(-5)),
            ("total", None, None, 4, 3, 3, *to_decimals(135)),
        ],
    )


def test_sales_mix(spark, shop):
    # The customer totals per line are -5, 40, 40 and 100, so both tier thresholds are 40.
    assert_same_rows(
        orders.order_sales_mix(spark, shop),
        [
            ("category", "Rugs", 3, *to_decimals(105), 10500 / 135, 1),
            ("category", "Mats", 1, *to_decimals(30), 3000 / 135, 2),
            ("segment", None, 4, *to_decimals(135), 100.0, 1),
            ("ship_mode", None, 4, *to_decimals(135), 100.0, 1),
            ("value_tier", "High", 1, *to_decimals(100), 10000 / 135, 1),
            ("value_tier", "Low", 3, *to_decimals(35), 3500 / 135, 2),
        ],
    )


def test_growth_drivers(spark, shop):
    assert_same_rows(
        orders.order_growth_drivers(spark, shop),
        [
            (2023, "East", "Rugs", *to_decimals(100, 10, 90), 9000 / 55, 1),
            (2023, "East", "Mats", *to_decimals(0, 30, -30), -3000 / 55, 2),
            (2023, "West", "Rugs", *to_decimals(-5, 0, -5), -500 / 55, 3),
        ],
    )


def test_shipping_times(spark, shop):
    assert_same_rows(
        orders.shipping_time_summary(spark, shop),
        [
            (2022, "East", None, 2, 0, 0, 2.0, 2.0, 2.8, 3),
            (2023, "East", None, 1, 1, 0, None, None, None, None),
            (2023, "West", None, 1, 0, 1, -2.0, -2.0, -2.0, -2),
        ],
    )


def test_dashboard_headline(spark, shop):
    headline_df = orders.dashboard_refresh_job(spark, shop)
    assert headline_df.select("grouped_by").distinct().count() == 16
    assert_same_rows(
        headline_df.where("grouped_by IN ('', 'region,value_tier')"),
        [
            ("", None, None, None, None, 4, 3, 3, *to_decimals(135), 2 / 3),
            (
                "region,value_tier",
                None,
                "East",
                None,
                "Low",
                2,
                1,
                1,
                *to_decimals(40),
                2.0,
            ),
            (
                "region,value_tier",
                None,
                "East",
                None,
                "High",
                1,
                1,
                1,
                *to_decimals(100),
                None,
            ),
            (
                "region,value_tier",
                None,
                "West",
                None,
                "Low",
                1,
                1,
                1,
                *to_decimals(-5),
                -2.0,
            ),
        ],
    )


def test_clean_sales_lines(spark, tmp_path):
    columns = "metres_raw pieces area_raw amount_raw cost_raw amount_usd_raw".split()
    measures = [
        ("6,0", 9.0, "2", "200 000", "3", "6"),
        (None, 2.0, None, "400000", None, "10"),
        (None, None, "0", "5", "7", "0"),
        (None, -1.0, "4", "4", "5", None),
    ]
    base_line = ITEM | {"period_raw": "2024-03-09", "collection": "ORA GREY_K"}
    lines = [base_line | dict(zip(columns, values)) for values in measures]
    cleaned_df = sales.sales_clean_lines(
        spark, write_data_folder(tmp_path, carpet_sales=lines)
    )
    assert_same_rows(
        cleaned_df.drop("month", "sku", "design", "size"),
        [
            (0, "ORA", 1.5, 2.0, 100_000.0, 6 / 66, 0.5),
            (1, "ORA", 2.0, 2.0, 200_000.0, 16 / 66, 0.5),
            (2, "ORA", None, 0.0, 700_000.0, 1.0, None),
            (3, "ORA", -1.0, 4.0, 40_000.0, 0.0, 5 / (16 / 3)),
        ],
    )


def test_standardized_features(spark, tmp_path):
    units = {10: 4.0, 11: 10.0, 12: 1.0}
    lines = [
        ITEM | {"period_raw": f"2024-{month}-01", "pieces": n}
        for month, n in units.items()
    ]
    scores_df = forecast.series_standardized_features(
        spark, write_data_folder(tmp_path, carpet_sales=lines)
    )
    assert_same_rows(
        scores_df.select(
            "is_train", "z_month_no", "z_sku_lag1", "z_year", "z_season_mid"
        ),
        [
            (True, -1.0, -1.0, 0.0, 0.0),
            (True, 1.0, 1.0, 0.0, 0.0),
            (False, 3.0, 4.0, 0.0, 1.0),
        ],
    )


def test_profile_counts_nan_and_infinity_as_missing(spark, tmp_path):
    lines = [
        {"pieces": value} for value in (1.0, None, *map(float, ("nan", "inf", "-inf")))
    ]
    profile_df = sales.approx_distinct_profile(
        spark, write_data_folder(tmp_path, carpet_sales=lines)
    )
    assert collect_sorted_rows(profile_df.where("column_name = 'pieces'")) == [
        ("pieces", 5, 4, 1)
    ]


def test_wide_kpis_use_latest_file_per_day_and_keep_empty_site_name(spark, tmp_path):
    lengths = {
        "2025051909": 500.0,
        "2025051914": 1000.0,
        "2025052109": 250.0,
        "20250101": 9.0,
    }
    queue, programs = [], []
    for timestamp, length in lengths.items():
        loom = {"file_path": f"/LoomAllocation{timestamp}_.xlsx", "machine": "T01"}
        queue.append(loom | {"queue_end_raw": "1.1.2025"})
        measures = {"cloth_cm": 50.0, "length_cm": length, "loom_width_cm": 400.0}
        programs.append(loom | measures | {"program": "P", "hours": 1.0})
    folder = write_data_folder(tmp_path, loom_queue=queue, loom_programs=programs)
    assert collect_sorted_rows(looms.loom_kpis_by_date_wide(spark, folder)) == [
        ("", "T01", 12.5, 40.0, 5.0, *[None] * 3, 12.5, 10.0, 1.25, *[None] * 6)
    ]


def test_rekeyed_items_and_price_jumps(spark, tmp_path):
    v1_rows = [(1, "Wool yarn", "1"), (2, "Jute", "1"), (3, "Silk", "1")]
    v1_rows += [(8, "a", "8"), (9, "b", "8")]
    v2_rows = [
        (5, "wool yarm", "1"),
        (4, "wool yarns", "1"),
        (6, " JUTE", "1"),
        (7, "Steel", "1"),
    ]
    v2_rows += [(8, "a", "10"), (9, "b", "5")]
    price_lists = [
        {
            "version_no": version,
            "item_id": item_id,
            "item_name": name,
            "price_raw": price,
        }
        for version, rows in ((1, v1_rows), (2, v2_rows))
        for item_id, name, price in rows
    ]
    folder = write_data_folder(tmp_path, price_lists=price_lists)
    assert collect_sorted_rows(audit.audit_rekeyed_items(spark, folder)) == [
        (1, 2, 1, 4, "wool yarn", "wool yarns", 1),
        (1, 2, 2, 6, "jute", "jute", 0),
    ]
    assert collect_sorted_rows(audit.audit_price_jumps(spark, folder)) == [
        (1, 2, 9, 8.0, 5.0, -37.5)
    ]


def test_detects_duplicate_exports(spark, tmp_path):
    contents = {"b": "ж", "a": "ж", "c": "x", "d": "", "e": ""}
    folder = write_data_folder(
        tmp_path,
        order_files=[
            {"file_path": path, "content": text} for path, text in contents.items()
        ],
        sales_workbooks=[{"file_path": path, "content": b"x"} for path in "zxy"],
    )
    assert collect_sorted_rows(audit.audit_copied_exports(spark, folder)) == [
        ("order_files", "b", "a", 2),
        ("sales_workbooks", "y", "x", 1),
        ("sales_workbooks", "z", "x", 1),
    ]
