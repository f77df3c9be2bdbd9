"""Demand reports from the dense panel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weftworks.functions.dates import month_index
from weftworks.functions.numbers import percent, sum_or_zero
from weftworks.plans.sales.features import monthly_totals, trailing_mean
from weftworks.plans.sales.panel import Panel


def compute_recent_demand(panel: Panel, months: int = 3) -> DataFrame:
    """Compute recent monthly sales and their mean per design and per collection.

    Covers the ``months`` months preceding the panel's last month.
    """
    month = F.col("month")
    sold_qty = F.col("sold_qty")
    lagged_totals = {
        f"qty_{lag}": sum_or_zero(
            F.when(month == F.add_months(panel.last_month, -lag), sold_qty)
        )
        for lag in range(1, months + 1)
    }
    return (
        panel.rows.unpivot([month, sold_qty], ["design", "collection"], "level", "name")
        .where(F.isnotnull("name"))
        .groupBy("level", "name")
        .agg(
            panel.last_month.alias("last_month"),
            panel.next_month.alias("next_month"),
            *(quantity.alias(name) for name, quantity in lagged_totals.items()),
            (sum(lagged_totals.values()) / months).alias("recent_mean"),
        )
    )


def build_month_matrix(panel: Panel) -> DataFrame:
    """Pivot sold quantities by month for each SKU and year. Months outside the panel are null."""
    monthly_sales = panel.rows.select(
        "sku",
        F.year("month").cast("bigint").alias("year"),
        F.month("month").alias("month_no"),
        F.coalesce("sold_qty", F.lit(0.0)).alias("sold"),
    )
    month_no = F.col("month_no")
    sold_qty = F.col("sold")
    return monthly_sales.groupBy("sku", "year").agg(
        *(
            F.sum(F.when(month_no == n, sold_qty)).alias(f"m{n:02d}")
            for n in range(1, 13)
        ),
        F.sum(sold_qty).alias("year_total"),
    )


def compute_season_totals(panel: Panel) -> DataFrame:
    """Compute sales per SKU and season, with each season's share of the SKU total."""
    sold_total = F.col("sold_total")
    season_totals = panel.rows.groupBy("sku", "season").agg(
        F.count("*").alias("month_count"),
        F.count("sold_qty").alias("selling_months"),
        sum_or_zero("sold_qty").alias("sold_total"),
    )
    sku_total = F.sum(sold_total).over(Window.partitionBy("sku"))
    return season_totals.withColumn("share_pct", percent(sold_total, sku_total))


def compute_collection_trend(panel: Panel) -> DataFrame:
    """Compare each collection's monthly sales with its trailing mean and the prior year."""
    # A collection has gaps when its SKUs move to another, so use a range frame, not a row frame.
    month_window = Window.partitionBy("collection").orderBy(month_index(F.col("month")))
    comparisons = {
        "trailing_mean": trailing_mean("collection"),
        "prior_year_total": F.sum("sold_total").over(
            month_window.rangeBetween(-12, -12)
        ),
    }
    return (
        monthly_totals(panel, "collection")
        .withColumns(comparisons)
        .withColumn("year_ratio", F.try_divide("sold_total", "prior_year_total"))
        .drop("month_index")
    )
