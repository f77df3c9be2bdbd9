"""Data quality checks for order line issues that would distort the dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftworks.operators.flaws import explode_issues
from weftworks.plans.orders.enrich import with_dates

# The dashboard groups by these columns, so each spelling variant of a value forms a separate group.
LABEL_COLUMNS = ("customer_id", "ship_mode", "segment", "region", "state", "category")


def find_input_issues(lines: DataFrame) -> DataFrame:
    """Return one row per order line and issue that excludes it from the dashboard or a metric."""
    issues = {
        "no_postal_code": F.isnull("postal_code"),
        "no_order_id": F.isnull("order_id"),
        "no_customer": F.isnull("customer_id"),
        "no_sales": F.isnull("sales"),
        "bad_order_date": F.isnull("order_date"),
        "bad_ship_date": F.isnull("ship_date"),
        "shipped_before_ordered": F.col("ship_days") < 0,
    }
    return explode_issues(with_dates(lines), issues).select(
        "row_id", "issue", "order_id"
    )
