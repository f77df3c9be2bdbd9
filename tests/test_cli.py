import pandas as pd
import pytest

from tests.builders import unpack_table, build_workbook, write_folder
from tests.compare import collect_sorted_rows, fetch_sql_rows
from weftworks.cli import main, get_named_queries


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_named_queries())
    assert all(line.endswith(".") for line in lines)


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--data", "in", "--output", "out"])


@pytest.mark.usefixtures("spark")
def test_query_writes_csv_output(small_dir, tmp_path):
    path_args = ["--data", small_dir, "--output", str(tmp_path)]
    main(["query", "order_sales_trend", *path_args, "--format=csv"])
    output_pdf = pd.concat(map(pd.read_csv, (tmp_path / "result").glob("*.csv")))
    assert len(output_pdf) == len(fetch_sql_rows(small_dir, "order_sales_trend"))


@pytest.mark.usefixtures("spark")
def test_plan_uses_roster_option_and_overwrites_output_on_rerun(medium_dir, tmp_path):
    input_dir = unpack_table(medium_dir, "plan_workbooks", tmp_path / "in")
    for roster in (["T01", "T02"], ["T03"]):
        main(
            [
                "plan",
                "--input",
                input_dir,
                "--output",
                f"{tmp_path}/out",
                "--roster",
                *roster,
            ]
        )
        assert (
            sorted(set(pd.read_parquet(tmp_path / "out/loom_summary").machine))
            == roster
        )


def test_compare_tables_diffs_csv_files_on_shared_columns(spark, tmp_path):
    files = {
        "a.csv": "Item No.,Unit Price,Name\n1,2.5,Wool\n2,3.0,Jute\n,1.0,Keyless\n",
        "b.csv": "Name,Item No.,Unit Price,Note\nWool,1,2.75,x\nSilk,3,9.0,x\nSilk,3,9.0,y\n",
        "c.csv": "Item No.,Unit Price,Name\n1,2.75,\n3,9.0,Silk\n",
    }
    input_paths = [f"{write_folder(tmp_path, files)}/{name}" for name in files]
    options = ["--keys", "Item No.", "--format=csv", f"--output={tmp_path}/out"]
    main(["compare-tables", "--inputs", *input_paths, *options])
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/differences")) == [
        (1, 2, 1, "changed", "Unit Price", 2.5, 2.75, None, None),
        (1, 2, 2, "removed", *[None] * 5),
        (1, 2, 3, "added", *[None] * 5),
        (2, 3, 1, "changed", "Name", None, None, "Wool", None),
    ]


def test_audit_table_reports_file_and_row_across_workbook_layouts(spark, tmp_path):
    first_sheet = [
        ["Stock"],
        ["Name", "Qty"],
        ["Wool yarn", 1],
        ["Wool yarn", 2],
        ["Wool yarm", 3],
    ]
    second_sheet = [
        ["Stock"],
        ["Qty", "Name", "Note"],
        [1, "WOOL yarn"],
        [2, "Wool yarn", "damp"],
    ]
    files = {
        "a.xlsx": build_workbook({"S": first_sheet}),
        "b.xlsx": build_workbook({"S": second_sheet}),
        "c.xlsx": b"",
    }
    path_args = [
        "--input",
        write_folder(tmp_path / "in", files),
        "--output",
        f"{tmp_path}/out",
    ]
    main(
        [
            "audit-table",
            *path_args,
            "--format=xlsx",
            "--header-row=2",
            "--names",
            "Name",
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/findings")) == [
        ("a.xlsx", 5, "misspelt", "Name", "Wool yarm", "wool yarn"),
        ("b.xlsx", 3, "duplicate", None, None, "a.xlsx:3"),
        ("b.xlsx", 3, "variant", "Name", "WOOL yarn", "Wool yarn"),
    ]
    assert list(pd.read_parquet(tmp_path / "out/quarantine").file_path) == ["c.xlsx"]


def test_compare_tables_reports_source_rows_for_workbooks(spark, tmp_path):
    files = {
        "old.xlsx": build_workbook(
            {"Cover": [], "List": [["Item", "Price"], ["a", 2], ["b", 3]]}
        ),
        "new.xlsx": build_workbook({"List": [["Price", "Item"], [4, "b"]]}),
    }
    input_paths = [f"{write_folder(tmp_path, files)}/{name}" for name in files]
    options = [
        "--keys=Item",
        "--format=xlsx",
        "--sheet=List",
        f"--output={tmp_path}/out",
    ]
    main(["compare-tables", "--inputs", *input_paths, *options])
    columns = "Item change new_text old_file_path old_sheet_row new_sheet_row".split()
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/differences"), *columns
    ) == [
        ("a", "removed", None, "old.xlsx", 2, None),
        ("b", "changed", "4", "old.xlsx", 3, 2),
    ]


@pytest.mark.usefixtures("spark")
def test_outlook_forecasts_month_containing_as_of_date(medium_dir, tmp_path):
    input_dir = unpack_table(medium_dir, "sales_workbooks", tmp_path / "in")
    options = ["--as-of=2024-07-15", "--trees=5", f"--output={tmp_path}/out"]
    main(["outlook", "--input", input_dir, *options])
    outlook_pdf = pd.read_parquet(tmp_path / "out/outlook")
    assert (
        set(outlook_pdf.month.astype(str)) == {"2024-07-01"}
        and outlook_pdf.sku.is_unique
    )
    assert outlook_pdf.forecast.min() >= 0 and outlook_pdf.forecast.max() > 0
