"""Tests for order CSV ingestion, using synthetic files and Python's csv module as the reference."""

import csv
import io
import random
import re
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import create_df, read_rows, write_folder
from tests.compare import assert_same_rows, collect_sorted_rows
from weftworks.plans.orders.enrich import enrich_orders
from weftworks.plans.orders.ingest import HEADERS, REQUIRED_COLUMNS, ingest_orders
from weftworks.plans.orders.jobs import run_order_enrichment
from weftworks.sources import csv_records
from weftworks.sources.csv_files import infer_column_types
from weftworks.sources.files import read_text_files
from weftworks.sources.sinks import read_csv, write_csv

HEADER = "Sales,Postal Code,Customer ID,Ship Date,Order Date,Product Name,Sales"
TEXT_COLUMNS = [name for name in HEADERS if name not in ("order_id", "sales")]
EDGE_CASE_TEXTS = [
    *(
        "a,b",
        'say "hi"',
        '"',
        '""',
        "two\nlines",
        "two\r\nlines",
        "lone\rreturn",
        "\n\n",
    ),
    *(
        " padded ",
        " ",
        "#hash",
        "back\\slash\\",
        "ковёр 🧶",
        "NULL",
        "nul\0byte",
        "x" * 30_000,
    ),
    '"' * 5000,
]


def quote_field(text):
    return '"' + text.replace('"', '""') + '"'


FILES = {
    "hard.csv": "\r\n".join(
        [
            f"﻿{HEADER}",
            *(
                f"1.005,007,c,2/1/2024,1/1/2024,{quote_field(t)},x"
                for t in EDGE_CASE_TEXTS
            ),
        ]
    ),
    "ragged.csv": f'\n\n{HEADER}\n1,2\n\n"",1,"", ,,,\n1,2,3,4,5,6,7,8\n \n""\n2e1,,c,,,,\n',
    "header_only.csv": f"{HEADER},\n",
    "no_sales.csv": "Postal Code,Customer ID,Ship Date,Order Date\n1,c,,\n",
    "mark_only.csv": "﻿\r\n",
    "empty.csv": "",
}


@pytest.fixture(scope="module")
def contents(medium_dir):
    exports = {
        row["file_path"]: row["content"] for row in read_rows(medium_dir, "order_files")
    }
    return exports | FILES


@pytest.fixture(scope="module")
def folder(contents, tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("orders"), contents)


@pytest.fixture(scope="module")
def intake(spark, folder):
    return ingest_orders(read_text_files(spark, folder, ".csv"))


def parse(content):
    """Return the CSV header and a dict of well-formed records keyed by record number."""
    rows = [
        r for r in csv.reader(io.StringIO(content.removeprefix("﻿"), newline="")) if r
    ]
    header, *records = rows or [[]]
    return header, {
        record_no: r for record_no, r in enumerate(records, 1) if len(r) == len(header)
    }


def test_records_match_python_csv_module(contents, intake):
    expected = []
    for path, content in contents.items():
        header, records = parse(content)
        if {HEADERS[name] for name in REQUIRED_COLUMNS} <= set(header):
            for record_no, record in records.items():
                fields = dict(reversed(list(zip(header, record))))
                text_values = (
                    fields.get(HEADERS[name]) or None for name in TEXT_COLUMNS
                )
                expected.append((path, record_no, *text_values))
    assert_same_rows(
        intake.rows.select("file_path", "record_no", *TEXT_COLUMNS), expected
    )


def test_amounts_use_first_sales_column_and_round_to_cents(intake):
    amounts_df = intake.rows.where("file_path IN ('hard.csv', 'ragged.csv')").select(
        "sales"
    )
    assert set(collect_sorted_rows(amounts_df)) == {
        (Decimal("1.01"),),
        (Decimal("20.00"),),
        (None,),
    }


def test_quarantines_invalid_files_and_records(intake):
    assert [
        row for row in collect_sorted_rows(intake.quarantine) if row[0] in FILES
    ] == [
        ("empty.csv", 0, "empty_file", None),
        ("mark_only.csv", 0, "empty_file", None),
        (
            "no_sales.csv",
            0,
            "missing_column",
            "Postal Code,Customer ID,Ship Date,Order Date",
        ),
        ("ragged.csv", 1, "wrong_field_count", "1,2"),
        ("ragged.csv", 3, "wrong_field_count", "1,2,3,4,5,6,7,8"),
        ("ragged.csv", 4, "wrong_field_count", " "),
        ("ragged.csv", 5, "wrong_field_count", '""'),
    ]


def test_infers_column_types_from_all_records(spark, contents, folder):
    patterns = {
        "integer": r"[+-]?[0-9]+",
        "decimal": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    }
    expected = []
    for path, content in contents.items():
        header, records = parse(content)
        for i, name in enumerate(header):
            values = [record[i].strip() for record in records.values() if record[i]]
            matching_types = (
                t
                for t, p in patterns.items()
                if all(re.fullmatch(p, v) for v in values)
            )
            inferred_type = next(matching_types, "text") if values else "empty"
            expected.append(
                (path, i + 1, name, len(records), len(values), inferred_type)
            )
    assert_same_rows(
        infer_column_types(read_text_files(spark, folder, ".csv")), expected
    )


@pytest.mark.parametrize("is_packed", [False, True])
def test_block_reads_match_whole_file_reads(spark, settings, tmp_path, is_packed):
    rng = random.Random(8)
    fragments = ['"', '""', ",", ",,", "\n", "\n", "\r\n", "\r", "a"]
    fuzzed_files = {
        f"{n}.csv": f"{HEADER}\n" + "".join(rng.choices(fragments, k=300))
        for n in range(30)
    }
    leading_blank_files = {
        f"late +%20ж/{name}": "\n" * 5 + FILES[name] for name in list(FILES)[1:4]
    }
    file_contents = FILES | fuzzed_files | leading_blank_files | {"blank.csv": "\n" * 9}
    if is_packed:
        input_path = f"{tmp_path}/files.parquet"
        pq.write_table(
            pa.table(
                {"file_path": [*file_contents], "content": [*file_contents.values()]}
            ),
            input_path,
        )
    else:
        input_path = write_folder(tmp_path, file_contents)
        settings(
            {
                "spark.sql.files.maxPartitionBytes": 999,
                "spark.sql.files.openCostInBytes": 0,
            }
        )

    whole_file_result = ingest_orders(read_text_files(spark, input_path, ".csv"))
    block_result = ingest_orders(
        read_text_files(spark, input_path, ".csv", 3, block_lines=2)
    )
    assert_same_rows(block_result.rows, whole_file_result.rows)
    assert_same_rows(block_result.quarantine, whole_file_result.quarantine)


def test_unclosed_quote_does_not_buffer_whole_file_or_drop_records(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "QUOTED_FIELD_BYTES", 2000)
    valid_line = "1,007,c,,,rug,\n"
    malformed_line = '1,007,c,,,"rug,\n'
    file_contents = {
        "stray.csv": f"{HEADER}\n{malformed_line}{valid_line * 3000}",
        "late_quote.csv": f'{HEADER}\n{malformed_line}{valid_line * 2999}1,007,c,,,"rug",\n',
        "always_open.csv": f"{HEADER}\n" + '1,007,c,,,"two\nlines",\n' * 3000,
    }
    files = read_text_files(
        spark, write_folder(tmp_path, file_contents), ".csv", 3, block_lines=50
    )
    assert (
        max(
            len(batch.records)
            for batch in csv_records.parse_record_batches(files).collect()
        )
        <= 50
    )
    result = ingest_orders(files)
    assert dict(result.rows.groupBy("file_path").count().collect()) == dict.fromkeys(
        file_contents, 3000
    )
    assert (
        collect_sorted_rows(result.quarantine, "record_no", "reason")
        == [(1, "open_quote")] * 2
    )


def test_accepts_single_file_as_input_path(spark, folder):
    orders_df = ingest_orders(
        read_text_files(spark, f"{folder}/ragged.csv", ".csv")
    ).rows
    assert collect_sorted_rows(orders_df, "file_path", "record_no") == [
        ("ragged.csv", 2),
        ("ragged.csv", 6),
    ]


def test_enriched_orders_round_trip_through_csv(spark, folder, intake, tmp_path):
    assert_same_rows(
        run_order_enrichment(spark, folder, str(tmp_path)), enrich_orders(intake.rows)
    )

    def read_report(name, *columns):
        return collect_sorted_rows(spark.read.parquet(f"{tmp_path}/{name}"), *columns)

    assert read_report("preview", "file_path", "record_no") == [
        ("hard.csv", 1),
        ("hard.csv", 2),
    ]
    assert (
        dict(read_report("column_profile", "column_name", "data_type"))["sales"]
        == "decimal(18,2)"
    )
    assert dict(read_report("nulls_after_drop"))["postal_code"] == 0


def test_read_csv_infers_schema_for_uniform_files(spark, tmp_path):
    expected_df = create_df(
        spark, "id int, price double, name string", [(1, 2.5, 'a,"b"'), (2, None, None)]
    )
    write_csv(expected_df, f"{tmp_path}/t")
    actual_df = read_csv(spark, f"{tmp_path}/t")
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, expected_df)
