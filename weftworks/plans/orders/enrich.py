"""Enrich order lines with shipping days, calendar columns and customer value tiers."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftworks.functions.dates import (
    day_first_time,
    days_between,
    month_name,
    weekday_name,
)
from weftworks.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from weftworks.operators.quantiles import weighted_quantiles
from weftworks.runtime import materialize, measured

TERTILES = (Fraction(1, 3), Fraction(2, 3))


def prepare_order_lines(lines: DataFrame) -> DataFrame:
    """Drop lines without a postal code and apply :func:`with_dates` for the dashboard."""
    return with_dates(lines.where(F.isnotnull("postal_code")))


def with_dates(lines: DataFrame) -> DataFrame:
    """Parse the dates of raw order lines and add shipping days and calendar columns."""
    order_date = F.col("order_date")
    ship_date = F.col("ship_date")
    return (
        lines.withColumnsRenamed(
            {"order_date_raw": "order_date", "ship_date_raw": "ship_date"}
        )
        .withColumns(
            {
                "order_date": day_first_time(order_date),
                "ship_date": day_first_time(ship_date),
            }
        )
        .withColumns(
            {
                "ship_days": days_between(order_date, ship_date),
                "order_year": F.year(order_date).cast("bigint"),
                "order_month": month_name(F.month(order_date)),
                "order_weekday": weekday_name(order_date),
            }
        )
    )


def enrich_orders(lines: DataFrame) -> DataFrame:
    """Apply :func:`prepare_order_lines` and add ``value_tier``; null without a customer ID."""
    prepared_lines = prepare_order_lines(lines)
    tiers = with_value_tier(measured(customer_totals(prepared_lines))).select(
        "customer_id", "value_tier"
    )
    return prepared_lines.join(tiers, "customer_id", "left").select(
        *prepared_lines.columns, "value_tier"
    )


def line_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``line_count`` and ``total_sales``."""
    return [F.count("*").alias("line_count"), sum_money("sales").alias("total_sales")]


def customer_totals(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute :func:`line_aggregates` and any ``extra_aggs`` for each non-null customer ID."""
    return (
        lines.where(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(*line_aggregates(), *extra_aggs)
    )


def with_value_tier(customers: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Add ``value_tier`` and its two bin edges to materialized :func:`customer_totals` output.

    The edges are the tertiles of customer totals weighted by *line count*, so each tier holds about
    a third of the lines and no customer spans tiers. By default they are exact and interpolated.
    With a ``tolerance`` they are actual customer totals, with a rank error of at most that fraction
    of the lines.
    """
    edges = weighted_quantiles(
        customers, "total_sales", "line_count", TERTILES, tolerance
    )
    # No total lies between an edge's lower and upper bounds, so the lower bound gives the same tier.
    low, high = [edge.lower for edge in edges] if edges else (None, None)
    total = F.col("total_sales")
    tier = F.when(total <= low, "Low").when(total <= high, "Mid").otherwise("High")

    if edges and not tolerance:
        low, high = (edge.interpolated for edge in edges)
    edge_type = MONEY_TOTAL_TYPE if tolerance else "double"
    return customers.withColumns(
        {
            "value_tier": tier,
            "low_edge": F.lit(low).cast(edge_type),
            "high_edge": F.lit(high).cast(edge_type),
        }
    )


def build_customer_profiles(prepared_lines: DataFrame) -> DataFrame:
    """Return each customer's totals, order activity and value tier."""
    customers = customer_totals(
        prepared_lines,
        F.count_distinct("order_id").alias("order_count"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    ).select(
        "customer_id",
        "line_count",
        "order_count",
        "total_sales",
        "first_order",
        "last_order",
    )
    return with_value_tier(materialize(customers))
