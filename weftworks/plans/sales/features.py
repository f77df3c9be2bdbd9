"""Builds the forecast training table: the target and 15 features per SKU and month."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weftworks.functions.dates import SEASONS, month_index
from weftworks.functions.numbers import sum_or_zero
from weftworks.operators.filters import where_parsed
from weftworks.operators.statistics import one_hot_encode
from weftworks.plans.sales.lines import EXCLUDED_MONTH, clean_lines, parse_lines
from weftworks.plans.sales.panel import (
    ATTRIBUTES,
    LAGS,
    PRICE_MEASURES,
    SKU_LAGS,
    Panel,
    SkuRuns,
    by_month,
    get_month_value,
)
from weftworks.runtime import run_concurrently, materialize, measured

TARGET = "net_qty"
DESIGN_LAGS = tuple(f"design_lag{lag}" for lag in LAGS)
FEATURES = (
    *PRICE_MEASURES,
    "year",
    "month_no",
    *(f"season_{season}" for season in sorted(SEASONS)),
    *SKU_LAGS,
    *DESIGN_LAGS,
    "design_sales_mean",
    "collection_sales_mean",
)

# These leak data from a row's own month or later, so they are unavailable at prediction time.
LOOKAHEAD_FEATURES = (*PRICE_MEASURES, "design_sales_mean")
POINT_IN_TIME_FEATURES = tuple(
    name for name in FEATURES if name not in LOOKAHEAD_FEATURES
)


def build_quantity_panel(
    sales: DataFrame, excluded_month: date = EXCLUDED_MONTH
) -> Panel:
    """Build the dense panel, without prices, in one scan of the raw sales lines."""
    return SkuRuns(parse_lines(sales, excluded_month)).panel()


def build_priced_runs(
    sales: DataFrame, excluded_month: date = EXCLUDED_MONTH, until: date | None = None
) -> SkuRuns:
    """Build SKU runs with ``price`` and ``cost_ratio`` in two scans of the raw sales lines."""
    lines = parse_lines(sales, excluded_month)
    if until:
        lines = where_parsed(lines, F.col("month") < until)
    return SkuRuns(clean_lines(lines), PRICE_MEASURES, until)


def build_feature_panel(
    sales: DataFrame, excluded_month: date = EXCLUDED_MONTH, until: date | None = None
) -> Panel:
    """Build the training table from raw sales lines.

    If ``until`` is given, the panel ends at that month and only earlier sales are included.

    Each design and collection history is joined to the runs as one array before they are exploded,
    so the monthly rows are never shuffled or materialized and are cheap to read repeatedly.
    """
    sku_runs = build_priced_runs(sales, excluded_month, until)
    base_panel = sku_runs.panel()
    # Months without sales can be dropped for totals, but must be kept for means.
    sold_panel = replace(
        base_panel, rows=base_panel.rows.where(F.isnotnull("sold_qty"))
    )
    designs, collections = run_concurrently(
        sales.sparkSession,
        lambda: _history(sold_panel, "design", F.col("sold_total")),
        lambda: _history(base_panel, "collection", trailing_mean("collection")),
    )

    def lookup_history(key: str, index: Column) -> Column:
        return F.coalesce(get_month_value(f"{key}_history", index), F.lit(0.0))

    index = F.col("month_index")
    recent_total = sum(
        lookup_history("design", sku_runs.last_index - lag) for lag in LAGS
    )
    runs = sku_runs.runs.join(designs, "design", "left").join(
        collections, "collection", "left"
    )
    panel = sku_runs.panel(
        materialize(runs.withColumn("design_sales_mean", recent_total / len(LAGS))),
        *(
            lookup_history("design", index - lag).alias(f"design_lag{lag}")
            for lag in LAGS
        ),
        F.col("design_sales_mean"),
        lookup_history("collection", index).alias("collection_sales_mean"),
    )
    date_cols = {
        "year": F.year("month").cast("bigint"),
        "month_no": F.month("month").cast("bigint"),
        **one_hot_encode(F.col("season"), SEASONS, prefix="season_"),
    }
    rows = panel.rows.withColumns(date_cols).select(
        "sku", "month", *ATTRIBUTES, TARGET, *FEATURES
    )
    return replace(panel, rows=rows)


def monthly_totals(panel: Panel, key: str) -> DataFrame:
    """Aggregate panel rows into ``sold_total`` and ``selling_skus`` per non-null key and month."""
    return (
        panel.rows.where(F.isnotnull(key))
        .groupBy(key, "month")
        .agg(
            sum_or_zero("sold_qty").alias("sold_total"),
            F.count("sold_qty").alias("selling_skus"),
        )
    )


def trailing_mean(key: str, months: int = 3) -> Column:
    """Average the key's preceding ``months`` rows of :func:`monthly_totals`, defaulting to 0."""
    trailing_window = Window.partitionBy(key).orderBy("month").rowsBetween(-months, -1)
    return F.coalesce(F.avg("sold_total").over(trailing_window), F.lit(0.0))


def _history(panel: Panel, key: str, metric: Column) -> DataFrame:
    """Collect a metric of the monthly totals into a month-indexed array per key, omitting zeros."""
    entries = F.collect_list(F.struct(month_index(F.col("month")), "figure"))
    histories = (
        monthly_totals(panel, key)
        .withColumn("figure", metric)
        .where(F.col("figure") != 0)
        .groupBy(key)
        .agg(entries.alias(f"{key}_history"))
    )
    return measured(by_month(histories, f"{key}_history"))
