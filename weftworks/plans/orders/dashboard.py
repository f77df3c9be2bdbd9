"""Aggregate tables for the sales dashboard.

Each function reduces prepared or enriched order lines in one aggregation. Window functions run
only on the aggregated result, whose size depends on the cardinality of the date, location and
category dimensions.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weftworks.functions.dates import month_name, month_range, month_start
from weftworks.functions.numbers import (
    MONEY_TOTAL_TYPE,
    sum_money,
    percent,
    sum_or_zero,
)
from weftworks.operators.profile import distinct_sketch
from weftworks.operators.subtotals import explode_grouping_sets, aggregate_grouping_sets
from weftworks.plans.orders.enrich import line_aggregates

FILTER_COLUMNS = ("order_year", "region", "segment", "value_tier")
MIX_DIMENSIONS = ("category", "segment", "ship_mode", "value_tier")
GEO_LEVELS = {"state": ("region", "state"), "region": ("region",), "total": ()}

_DISTINCT_COUNTS = {"order_count": "order_id", "customer_count": "customer_id"}


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Aggregate line count and sales by month, zero-filling gaps between the first and last."""
    active_month = F.col("busy_month")
    by_month = lines.groupBy(month_start(F.col("order_date")).alias("busy_month"))
    totals = (
        by_month.agg(*line_aggregates()).toDF("busy_month", "lines", "sales").dropna()
    )
    gap_end = F.add_months(F.lead(active_month).over(Window.orderBy(active_month)), -1)
    has_orders = F.col("month") == active_month
    return (
        totals.withColumn(
            "months", month_range(active_month, F.coalesce(gap_end, active_month))
        )
        .withColumn("month", F.explode("months"))
        .select(
            "month",
            F.when(has_orders, F.col("lines")).otherwise(0).alias("line_count"),
            F.when(has_orders, F.col("sales"))
            .otherwise(0)
            .cast(MONEY_TOTAL_TYPE)
            .alias("total_sales"),
        )
    )


def sales_trend(lines: DataFrame) -> DataFrame:
    """Return :func:`monthly_sales` with month-over-month and year-over-year changes."""
    changes, pct_changes = {}, {}
    for period, lag_months in (("month", 1), ("year", 12)):
        prior_sales = F.lag("total_sales", lag_months).over(Window.orderBy("month"))
        change = F.col("total_sales") - prior_sales
        changes[f"{period}_change"] = change.cast(MONEY_TOTAL_TYPE)
        pct_changes[f"{period}_change_pct"] = percent(change, prior_sales)
    return monthly_sales(lines).withColumns({**changes, **pct_changes})


def seasonal_peaks(lines: DataFrame, top_n: int = 3) -> DataFrame:
    """Compare each calendar month's mean sales to the overall mean; flag the top ranks as peaks."""
    by_month = (
        monthly_sales(lines)
        .groupBy(F.month("month").cast("bigint").alias("month_no"))
        .agg(F.count("*").alias("year_count"), F.sum("total_sales").alias("sales"))
    )
    global_window = Window.partitionBy()
    overall_mean = F.sum("sales").over(global_window).cast("double") / F.sum(
        "year_count"
    ).over(global_window)
    month_mean = F.col("sales").cast("double") / F.col("year_count")
    # Rank on decimals so that equal means tie regardless of their year count.
    rank = F.rank().over(Window.orderBy((F.col("sales") / F.col("year_count")).desc()))
    return by_month.select(
        "month_no",
        month_name(F.col("month_no")).alias("month_name"),
        "year_count",
        month_mean.alias("mean_sales"),
        F.try_divide(month_mean, overall_mean).alias("seasonal_index"),
        rank.cast("bigint").alias("peak_rank"),
        (rank <= top_n).alias("is_peak"),
    )


def geo_rollup(lines: DataFrame) -> DataFrame:
    """Roll up sales and line, order and customer counts by state, by region and in total."""
    aggs = {"line_count": F.count("*"), "total_sales": F.sum("sales")}
    return aggregate_grouping_sets(
        lines, "level", GEO_LEVELS, aggs, _DISTINCT_COUNTS
    ).select(
        "level",
        *GEO_LEVELS["state"],
        "line_count",
        *_DISTINCT_COUNTS,
        F.col("total_sales").cast(MONEY_TOTAL_TYPE),
    )


def approximate_geo_rollup(lines: DataFrame) -> DataFrame:
    """Estimate the distinct counts of :func:`geo_rollup`, shuffling HLL sketches instead of IDs."""
    approx_counts = {"order_estimate": "order_id", "customer_estimate": "customer_id"}
    state_sketches = lines.groupBy(*GEO_LEVELS["state"]).agg(
        F.count("*").alias("line_count"),
        *(
            distinct_sketch(column).alias(name)
            for name, column in approx_counts.items()
        ),
    )
    return (
        state_sketches.select(
            explode_grouping_sets("level", GEO_LEVELS), "line_count", *approx_counts
        )
        .groupBy("level", *GEO_LEVELS["state"])
        .agg(
            sum_or_zero("line_count").alias("line_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in approx_counts
            ),
        )
    )


def headline_metrics(
    enriched: DataFrame, filter_columns: Sequence[str] = FILTER_COLUMNS
) -> DataFrame:
    """Compute the dashboard's headline metrics for every combination of its filter columns."""
    subsets = (
        s
        for size in range(len(filter_columns) + 1)
        for s in combinations(filter_columns, size)
    )
    aggs = {
        "line_count": F.count("*"),
        "total_sales": F.sum("sales"),
        "ship_days": F.sum("ship_days"),
        "shipped_lines": F.count("ship_days"),
    }
    grouping_sets = {",".join(subset): subset for subset in subsets}
    return aggregate_grouping_sets(
        enriched, "grouped_by", grouping_sets, aggs, _DISTINCT_COUNTS
    ).select(
        "grouped_by",
        *filter_columns,
        "line_count",
        *_DISTINCT_COUNTS,
        F.col("total_sales").cast(MONEY_TOTAL_TYPE),
        F.try_divide("ship_days", "shipped_lines").alias("mean_ship_days"),
    )


def sales_mix(
    enriched: DataFrame, dimensions: Sequence[str] = MIX_DIMENSIONS
) -> DataFrame:
    """Compute the sales share and rank of each member within its dimension."""
    member_totals = (
        enriched.unpivot("sales", list(dimensions), "dimension", "member")
        .groupBy("dimension", "member")
        .agg(*line_aggregates())
    )
    sales = F.col("total_sales")
    dimension_window = Window.partitionBy("dimension")
    return member_totals.withColumns(
        {
            "share_pct": percent(sales, F.sum(sales).over(dimension_window)),
            "sales_rank": F.rank()
            .over(dimension_window.orderBy(sales.desc()))
            .cast("bigint"),
        }
    )


def shipping_times(lines: DataFrame) -> DataFrame:
    """Summarize shipping days by year, region and mode, with exact quantiles from a histogram."""
    keys = ["order_year", "region", "ship_mode"]
    days, count = F.col("ship_days"), F.col("count")
    histogram = lines.groupBy(*keys, days).count()
    return histogram.groupBy(*keys).agg(
        F.sum(count).alias("line_count"),
        sum_or_zero(F.when(days.isNull(), count)).alias("unknown_lines"),
        sum_or_zero(F.when(days < 0, count)).alias("negative_lines"),
        (F.sum(days * count) / F.sum(F.when(days.isNotNull(), count))).alias(
            "mean_days"
        ),
        F.percentile(days, 0.5, count).alias("median_days"),
        F.percentile(days, 0.9, count).alias("p90_days"),
        F.max(days).alias("max_days"),
    )


def weekday_pattern(lines: DataFrame) -> DataFrame:
    """Aggregate each month's orders and sales by weekday, with the share of monthly sales."""
    month_key = ["order_year", "order_month"]
    line_count, total_sales = line_aggregates()
    sales = F.col("total_sales")
    return (
        lines.where(F.isnotnull("order_date"))
        .groupBy(*month_key, "order_weekday")
        .agg(line_count, F.count_distinct("order_id").alias("order_count"), total_sales)
        .withColumn(
            "month_share_pct",
            percent(sales, F.sum(sales).over(Window.partitionBy(month_key))),
        )
    )


def top_products(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by sales for each region and year.

    Spark applies the limit within each task first, so no task sorts a whole region.
    """
    keys = ["region", "order_year"]
    rank_window = Window.partitionBy(keys).orderBy(
        F.desc("total_sales"), "product_name"
    )
    return (
        lines.dropna(subset=[*keys, "product_name"])
        .groupBy(*keys, "product_name")
        .agg(*line_aggregates())
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= top_n)
        .select(
            *keys,
            F.col("position").cast("bigint"),
            "product_name",
            "line_count",
            "total_sales",
        )
    )


def growth_contributions(lines: DataFrame) -> DataFrame:
    """Compute each region and category's contribution to the year-over-year change in sales."""
    keys = ["region", "category"]
    year = F.col("order_year")
    sales = F.col("total_sales")
    is_prior = F.col("is_prior")
    yoy_sales = (
        lines.groupBy(year, *keys)
        .agg(*line_aggregates())
        .withColumn("is_prior", F.explode(F.lit([False, True])))
        .groupBy((year + is_prior.cast("int")).alias("order_year"), *keys)
        .agg(
            sum_money(F.when(~is_prior, sales)).alias("total_sales"),
            sum_money(F.when(is_prior, sales)).alias("prior_sales"),
            F.bool_or(~is_prior).alias("in_year"),
            F.bool_or(is_prior).alias("in_prior_year"),
        )
    )
    year_window = Window.partitionBy(year)
    change = F.col("sales_change")
    has_both_years = F.max("in_year").over(year_window) & F.max("in_prior_year").over(
        year_window
    )
    rank = F.rank().over(year_window.orderBy(F.abs(change).desc()))
    return (
        yoy_sales.withColumn(
            "sales_change", (sales - F.col("prior_sales")).cast(MONEY_TOTAL_TYPE)
        )
        .withColumns(
            {
                "contribution_pct": percent(change, F.sum(change).over(year_window)),
                "driver_rank": rank.cast("bigint"),
                "is_comparable": has_both_years & year.isNotNull(),
            }
        )
        .where("is_comparable")
        .drop("in_year", "in_prior_year", "is_comparable")
    )
