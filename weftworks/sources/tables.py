"""Fixed schemas and readers for the input tables.

Each table is stored in the data directory as ``<name>.parquet``, either a file or a directory.
``row_id`` is unique and reflects source order.
"""

from pyspark.sql import DataFrame, SparkSession

from weftworks.runtime import repartition_small_scan
from weftworks.sources.filesystem import HadoopPath

SCHEMAS = {
    "carpet_sales": """
        row_id bigint, period_raw string, sku string, collection string, design string,
        size string, metres_raw string, pieces double, area_raw string, amount_raw string,
        cost_raw string, amount_usd_raw string, loaded_at timestamp_ntz""",
    "loom_programs": """
        row_id bigint, file_path string, machine string, program string, hours double,
        cloth_cm double, length_cm double, loom_width_cm double, lane_path string,
        lane1_cm double, lane2_cm double, lane3_cm double""",
    "loom_queue": "row_id bigint, file_path string, machine string, queue_end_raw string",
    "order_lines": """
        row_id bigint, order_id bigint, order_date_raw string, ship_date_raw string,
        ship_mode string, customer_id string, segment string, region string, state string,
        postal_code string, category string, product_name string, sales decimal(18,2)""",
    "price_lists": """
        row_id bigint, version_no int, item_id bigint, item_name string, brand string,
        unit string, price_raw string, note string""",
    "audit_rules": """
        rule_id bigint, column_name string, rule_kind string, limit_value double,
        allowed array<string>""",
    "plan_workbooks": "file_path string, received_at timestamp_ntz, content binary",
    "sales_workbooks": "file_path string, received_at timestamp_ntz, content binary",
    "order_files": "file_path string, received_at timestamp_ntz, content string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales lines.

    Small inputs are repartitioned across all cores because parsing costs more than the shuffle.
    """
    return repartition_small_scan(read_table(spark, data_dir, "carpet_sales"), "row_id")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a stream that picks up new Parquet files."""
    path = table_path(data_dir, name)
    if HadoopPath(spark, path).is_file():
        # The file source rejects a single file path, but accepts a glob matching only that file.
        path = table_path(data_dir, "{" + name + "}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)
