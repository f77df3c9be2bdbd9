"""Parse order export files into typed order lines."""

from pyspark.sql import functions as F

from weftworks.functions.numbers import money, whole_number
from weftworks.runtime import materialize
from weftworks.sources.csv_files import scan_csv_files
from weftworks.sources.files import OK, IngestResult, TextFiles

# Maps each column name to its header in the shops' CSV exports.
HEADERS = {
    "order_id": "Order ID",
    "order_date_raw": "Order Date",
    "ship_date_raw": "Ship Date",
    "ship_mode": "Ship Mode",
    "customer_id": "Customer ID",
    "segment": "Segment",
    "region": "Region",
    "state": "State",
    "postal_code": "Postal Code",
    "category": "Category",
    "product_name": "Product Name",
    "sales": "Sales",
}
REQUIRED_COLUMNS = (
    "order_date_raw",
    "ship_date_raw",
    "customer_id",
    "postal_code",
    "sales",
)
RECORD_KEY = ["file_path", "record_no"]


def ingest_orders(files: TextFiles) -> IngestResult:
    """Split records into valid and quarantined rows. Invalid files are quarantined as record 0."""
    typed_columns = {
        "order_id": whole_number(F.col("order_id")),
        "sales": money(F.col("sales")),
    }
    records = materialize(
        scan_csv_files(files, HEADERS, REQUIRED_COLUMNS).withColumns(typed_columns)
    )
    status = F.col("status")
    return IngestResult(
        rows=records.where(status == OK).select(*RECORD_KEY, *HEADERS),
        quarantine=records.where(status != OK).select(
            *RECORD_KEY, status.alias("reason"), "record"
        ),
    )
