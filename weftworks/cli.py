"""Command-line interface with one subcommand per job, plus ``query`` to run named queries."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

import weftworks
from weftworks.plans.audit import any_table
from weftworks.plans.audit import jobs as audit_jobs
from weftworks.plans.audit import queries as audit_queries
from weftworks.plans.forecast import jobs as forecast_jobs
from weftworks.plans.forecast import queries as forecast_queries
from weftworks.plans.forecast.models import DEFAULTS, ForecastSettings
from weftworks.plans.looms import jobs as loom_jobs
from weftworks.plans.looms import queries as loom_queries
from weftworks.plans.looms.allocation import DEFAULT_RULES, PlanRules
from weftworks.plans.looms.ingest import PROGRAMS_SHEET, SHEETS
from weftworks.plans.orders import jobs as order_jobs
from weftworks.plans.orders import queries as order_queries
from weftworks.plans.sales import jobs as sales_jobs
from weftworks.plans.sales import queries as sales_queries
from weftworks.runtime import build_session
from weftworks.sources.any_workbooks import (
    LINEAGE_COLUMNS,
    read_workbooks_with_merged_schema,
)
from weftworks.sources.files import read_files
from weftworks.sources.sinks import read_csv, write_csv, write_table
from weftworks.streaming import queries as stream_queries

Action = Callable[[SparkSession, argparse.Namespace], DataFrame]

QUERY_MODULES = (
    loom_queries,
    sales_queries,
    forecast_queries,
    order_queries,
    audit_queries,
    stream_queries,
)
_FORECASTS = {
    "forest": forecast_jobs.run_forest_forecast,
    "hurdle": forecast_jobs.run_hurdle_forecast,
}
_READERS = {"parquet": lambda spark, path: spark.read.parquet(path), "csv": read_csv}
_WRITERS = {"parquet": write_table, "csv": write_csv}


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions of the ``queries`` modules by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The cluster is chosen by ``spark-submit`` or Spark's own configuration."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return
    result_df = options.action(build_session(f"weftworks {options.command}"), options)
    print(
        f"{options.command}: {result_df.count()} result rows, outputs in {options.output}"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="weftworks", description=weftworks.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, action: Action, **inputs: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        for option, help_text in {
            **inputs,
            "output": "folder for the output tables",
        }.items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)
        subparser.set_defaults(action=action)
        return subparser

    planning_input_help = "folder of planning workbooks"
    plan = add_command("plan", _plan, input=planning_input_help)
    plan.add_argument(
        "--roster", nargs="+", default=DEFAULT_RULES.roster, help="looms to plan"
    )
    plan.add_argument("--deadline-days", type=int, default=DEFAULT_RULES.deadline_days)
    plan.add_argument("--deadline-hour", type=int, default=DEFAULT_RULES.deadline_hour)
    plan.add_argument("--cover-size", type=int, default=DEFAULT_RULES.cover_size)

    compare = add_command(
        "compare-workbooks", _compare_workbooks, input=planning_input_help
    )
    compare.add_argument("--keys", nargs="+", default=loom_jobs.PROGRAM_KEY)
    ingest = add_command("ingest-plans", _ingest_plans, input=planning_input_help)
    for subparser in (compare, ingest):
        subparser.add_argument("--sheet", choices=SHEETS, default=PROGRAMS_SHEET.tab)
    for subparser in (plan, compare, ingest):
        subparser.add_argument(
            "--file-prefix", default=DEFAULT_RULES.file_prefix, help="precedes the date"
        )

    add_command("ingest-sales", _ingest_sales, input="folder of sales export workbooks")
    forecast = add_command(
        "forecast", _forecast, input="folder of sales export workbooks"
    )
    forecast.add_argument("--model", choices=_FORECASTS, default="forest")
    month_kwargs = {"type": _month, "metavar": "YYYY-MM"}
    forecast.add_argument(
        "--excluded-month", default=DEFAULTS.excluded_month, **month_kwargs
    )
    forecast.add_argument(
        "--cutoff", default=DEFAULTS.cutoff, help="first held-out month", **month_kwargs
    )
    forecast.add_argument(
        "--roll-threshold-cm", type=float, default=DEFAULTS.roll_threshold_cm
    )
    outlook = add_command("outlook", _outlook, input="folder of sales export workbooks")
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    outlook.add_argument(
        "--as-of", help="today (default: the day after the last sale)", **date_kwargs
    )
    for subparser in (forecast, outlook):
        subparser.add_argument("--trees", type=int, default=DEFAULTS.trees)
        subparser.add_argument("--seed", type=int, default=DEFAULTS.seed)
        subparser.add_argument(
            "--split-features", type=int, help="tried per split (default: all)"
        )
        subparser.add_argument(
            "--max-depth", type=int, help="of the trees (default: unlimited)"
        )
        subparser.add_argument(
            "--min-leaf-rows", type=int, default=DEFAULTS.min_leaf_rows
        )

    add_command("ingest-orders", _ingest_orders, input="folder of order CSV files")
    add_command("enrich-orders", _enrich_orders, input="folder of order CSV files")
    add_command(
        "refresh-dashboard", _refresh_dashboard, input="Parquet table of order lines"
    )

    add_command(
        "audit",
        _audit,
        input="Parquet table of price lists",
        rules="Parquet table of rules",
    )
    database = add_command(
        "audit-database", _audit_database, url="JDBC URL", table="table to read"
    )
    database.add_argument(
        "--split-column", default="row_id", help="indexed whole-number column"
    )

    audit = add_command("audit-table", _audit_table, input="any table, or workbooks")
    audit.add_argument(
        "--names", nargs="+", default=(), help="columns to check for typing errors"
    )
    table_diff = add_command("compare-tables", _compare_tables)
    table_diff.add_argument(
        "--inputs", nargs="+", required=True, help="the tables, oldest first"
    )
    table_diff.add_argument(
        "--keys", nargs="+", required=True, help="columns that identify a row"
    )
    for subparser in (audit, table_diff):
        subparser.add_argument(
            "--format", choices=[*_READERS, "xlsx"], default="parquet"
        )
        subparser.add_argument(
            "--sheet", default=0, help="of the workbooks (default: the first)"
        )
        subparser.add_argument(
            "--header-row", type=int, default=1, help="of the workbooks"
        )
        subparser.add_argument(
            "--ignore", nargs="+", default=(), help="columns to leave out"
        )

    query = add_command("query", _query, data="folder that holds the input tables")
    query.add_argument("name", choices=get_named_queries(), metavar="NAME")
    query.add_argument("--format", choices=_WRITERS, default="parquet")
    return parser


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_settings(cls: type, options: argparse.Namespace):
    """Instantiate a dataclass from the CLI options that match its field names."""
    values = vars(options)
    return cls(
        **{
            field.name: values[field.name]
            for field in fields(cls)
            if field.name in values
        }
    )


def _read_input(
    spark: SparkSession, options: argparse.Namespace, path: str, quarantine_subdir: str
) -> DataFrame:
    if options.format in _READERS:
        return _READERS[options.format](spark, path).drop(*options.ignore)
    result = read_workbooks_with_merged_schema(
        read_files(spark, path, ".xlsx"), options.sheet, options.header_row
    )
    write_table(result.quarantine, f"{options.output}/{quarantine_subdir}")
    return result.rows.drop(*options.ignore)


def _get_lineage_columns(options: argparse.Namespace) -> Sequence[str]:
    return () if options.format in _READERS else LINEAGE_COLUMNS


def _plan(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fill each loom's free hours and report its area KPIs."""
    rules = replace(_build_settings(PlanRules, options), roster=tuple(options.roster))
    return loom_jobs.run_production_plan(spark, options.input, options.output, rules)


def _compare_workbooks(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Report what changed between each site's successive workbooks."""
    return loom_jobs.run_workbook_comparison(
        spark,
        options.input,
        options.output,
        options.sheet,
        options.keys,
        options.file_prefix,
    )


def _ingest_plans(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load one sheet of all planning workbooks into a table."""
    return loom_jobs.run_sheet_ingest(
        spark, options.input, options.output, options.sheet, options.file_prefix
    )


def _ingest_sales(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load sales export workbooks into a table."""
    return sales_jobs.run_sales_ingest(spark, options.input, options.output)


def _forecast(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Forecast and rank next month's demand per size and design."""
    settings = _build_settings(ForecastSettings, options)
    ranked_df = _FORECASTS[options.model](
        spark, options.input, options.output, settings
    )
    spark.read.parquet(f"{options.output}/rank_metrics").show()
    return ranked_df


def _outlook(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Forecast each SKU's demand in the current month, to stock by."""
    settings = _build_settings(ForecastSettings, options)
    return forecast_jobs.run_outlook(
        spark, options.input, options.output, options.as_of, settings
    )


def _ingest_orders(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load order CSV files into a table."""
    return order_jobs.run_order_ingest(spark, options.input, options.output)


def _enrich_orders(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Turn order CSV files into the dashboard's CSV input."""
    return order_jobs.run_order_enrichment(spark, options.input, options.output)


def _refresh_dashboard(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild the tables behind the sales dashboard."""
    return order_jobs.run_dashboard_refresh(
        spark.read.parquet(options.input), options.output
    )


def _audit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Check price lists against rules, and write them cleaned."""
    price_lists_df = spark.read.parquet(options.input)
    rules_df = spark.read.parquet(options.rules)
    return audit_jobs.run_audit_and_clean(price_lists_df, rules_df, options.output)


def _audit_database(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Report the key health of a price list table in a SQL database."""
    health_df = audit_jobs.audit_sql_table(
        spark, options.url, options.table, options.split_column
    )
    return write_table(health_df, f"{options.output}/key_health")


def _audit_table(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Find the duplicates and misspellings in any table."""
    df = _read_input(spark, options, options.input, "quarantine")
    return any_table.run_table_audit(
        df, options.output, options.names, _get_lineage_columns(options)
    )


def _compare_tables(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Report what changed between versions of any keyed table."""
    tables = [
        _read_input(spark, options, path, f"quarantine_{version}")
        for version, path in enumerate(options.inputs, start=1)
    ]
    return any_table.run_table_comparison(
        tables, options.keys, options.output, _get_lineage_columns(options)
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compute a named query and write it to the subfolder 'result'."""
    query = get_named_queries()[options.name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    result_df = query(
        spark, options.data, *([options.output] if accepts_output_dir else [])
    )
    return _WRITERS[options.format](result_df, f"{options.output}/result")
