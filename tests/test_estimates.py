"""Tests that approximate results match exact results within their error bounds."""

from tests.builders import read_rows
from tests.compare import fetch_sql_rows
from weftworks.plans.orders import queries as orders
from weftworks.plans.sales import queries as sales


def is_close_count(estimate, exact):
    return abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def assert_is_quantile(estimate, values, probability, relative_error):
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (probability + relative_error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (probability - relative_error) * len(values) - 1
    )


def test_approx_distinct_counts_per_column_are_within_tolerance(spark, medium_dir):
    rows = read_rows(medium_dir, "carpet_sales")
    profile = sales.approx_distinct_profile(spark, medium_dir).collect()
    assert [column_stats.column_name for column_stats in profile] == list(rows[0])
    for column_name, row_count, null_count, estimate in profile:
        values = [row[column_name] for row in rows]
        assert (row_count, null_count) == (len(values), values.count(None))
        assert is_close_count(estimate, len(set(values) - {None}))


def test_approx_order_and_customer_counts_by_geo_are_within_tolerance(
    spark, awkward_dir
):
    exact_by_geo = {
        tuple(row.values())[:4]: row
        for row in fetch_sql_rows(awkward_dir, "order_geo_rollup")
    }
    estimates = orders.approx_customers_by_geo(spark, awkward_dir).collect()
    assert len(estimates) == len(exact_by_geo)
    for row in estimates:
        assert is_close_count(row.order_estimate, exact_by_geo[row[:4]]["order_count"])
        assert is_close_count(
            row.customer_estimate, exact_by_geo[row[:4]]["customer_count"]
        )


def test_value_tiers_use_approx_tertile_boundaries(spark, medium_dir):
    customers = orders.approx_customer_value_tiers(spark, medium_dir).collect()
    totals = [row.total_sales for row in customers for _ in range(row.line_count)]
    ((low_threshold, high_threshold),) = {
        (row.low_edge, row.high_edge) for row in customers
    }
    assert_is_quantile(low_threshold, totals, 1 / 3, 0.001)
    assert_is_quantile(high_threshold, totals, 2 / 3, 0.001)
    for row in customers:
        tier_index = (row.total_sales > low_threshold) + (
            row.total_sales > high_threshold
        )
        assert row.value_tier == ["Low", "Mid", "High"][tier_index]
