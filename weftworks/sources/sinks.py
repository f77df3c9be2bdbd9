"""Write result tables. Each write overwrites the previous output, so jobs are safe to rerun."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weftworks.runtime import run_concurrently

# Escape quotes by doubling them, and preserve surrounding whitespace and embedded line endings.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a Parquet table and read it back."""
    if partition_by:
        # Rebalance to coalesce small partitions into few files and split large ones across tasks.
        writer = rows.hint("rebalance", partition_by).write.partitionBy(partition_by)
    else:
        writer = rows.write
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.select(*rows.columns) if partition_by else written_df


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str, partition_by: str | None = None
) -> dict[str, DataFrame]:
    """Write tables concurrently, each to a subdirectory named after it, and read them back.

    ``partition_by`` applies only to tables that contain that column.
    """
    write_tasks = [
        partial(
            write_table,
            rows,
            f"{output_dir}/{name}",
            partition_by if partition_by in rows.columns else None,
        )
        for name, rows in tables.items()
    ]
    spark = next(iter(tables.values())).sparkSession
    return dict(zip(tables, run_concurrently(spark, *write_tasks)))


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write CSV files with a header and read them back."""
    rows.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path, lineSep="\n")
    return read_csv(rows.sparkSession, path, rows.schema, line_end="\n")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV files with a common header, inferring the schema and line separator if omitted."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        multiLine=True,
        lineSep=line_end,
    )
