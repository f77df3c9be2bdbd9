"""Query plan checks that keep the jobs efficient on large inputs."""

import re

import pytest

from tests.builders import table
from weftworks.plans.forecast import backtests, outlook, series
from weftworks.plans.forecast import queries as forecast
from weftworks.plans.looms import queries as looms
from weftworks.plans.orders import queries as orders
from weftworks.plans.sales import features, lines, panel
from weftworks.plans.sales import queries as sales
from weftworks.runtime import materialize
from weftworks.sources.tables import read_table

# The JVM does not JIT-compile methods above this size, and interpreting is several times slower.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def explain(capsys):
    def get_plan_text(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan_text


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", scan))
        for scan in re.findall(r"ReadSchema: (.*)", plan)
    ]


def test_sales_lines_are_parsed_once_without_shuffles_or_python(
    spark, small_dir, explain
):
    parsed_df = lines.parse_lines(read_table(spark, small_dir, "carpet_sales"))
    plan = explain(parsed_df.select("month", "quantity"))
    assert get_scanned_columns(plan) == [{"period_raw", "size", "metres_raw", "pieces"}]
    assert plan.count("regexp_extract(period_raw") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_monthly_feature_rows_are_neither_shuffled_nor_joined(
    spark, small_dir, explain
):
    feature_panel = features.build_feature_panel(
        read_table(spark, small_dir, "carpet_sales")
    )
    assert not re.search("Exchange|Join|Window|Python", explain(feature_panel.rows))


def test_parameter_search_shuffles_each_series_once(spark, small_dir, explain):
    plan = explain(forecast.forest_parameter_search(spark, small_dir), "simple")
    forest_input_plan = plan.partition("GroupForests")[2]
    assert forest_input_plan.count("Exchange") == 1
    assert set(re.findall(r"Generate explode\((\w+)", forest_input_plan)) == {
        "sequence"
    }


def test_correlations_use_single_aggregation_without_python(spark, small_dir, explain):
    plan = explain(forecast.feature_correlation_matrix(spark, small_dir), "simple")
    assert plan.count("Exchange") == 1 and "partial_covar_pop" in plan
    assert not re.search("Python|Arrow|Window", plan)


def test_dashboard_query_prunes_columns_and_pushes_down_filters(
    spark, small_dir, explain
):
    plan = explain(orders.order_sales_trend(spark, small_dir))
    assert get_scanned_columns(plan) == [{"order_date_raw", "postal_code", "sales"}]
    assert re.search(r"PushedFilters: .*IsNotNull\(postal_code\)", plan)


def test_roster_filter_is_pushed_down_to_queue_scan(spark, small_dir, explain):
    plan = explain(looms.loom_free_hours(spark, small_dir))
    assert re.search(r"PushedFilters: .*In\(machine", plan)


@pytest.mark.parametrize(
    "query", [orders.top_products_by_region, looms.loom_boundary_cover]
)
def test_group_limits_apply_before_shuffle(spark, small_dir, explain, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", explain(query(spark, small_dir), "simple")
    )


@pytest.mark.parametrize(
    "query",
    [
        sales.sales_clean_lines,
        orders.order_lines_enriched,
        forecast.series_standardized_features,
    ],
)
def test_generated_methods_fit_jit_size_limit(
    spark, small_dir, settings, explain, query
):
    settings({"spark.sql.adaptive.enabled": False})
    sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain(query(spark, small_dir), "codegen")
    )
    assert 0 < max(map(int, sizes)) <= MAX_COMPILED_METHOD_BYTES


@pytest.fixture(scope="module")
def sparse_sales(spark, tmp_path_factory):
    """Return sales lines for one SKU with sales in three of twelve months."""
    item = {"sku": "s", "collection": "C", "design": "D", "size": "2X3", "pieces": 2.0}
    rows = [item | {"period_raw": f"2024-{month}-09"} for month in ("01", "06", "12")]
    path = str(tmp_path_factory.mktemp("sales") / "lines")
    table(spark, "carpet_sales", rows).write.parquet(path)
    return spark.read.parquet(path)


def test_design_history_is_looked_up_once_per_lag(sparse_sales, explain):
    plan = explain(features.build_feature_panel(sparse_sales).rows, "simple")
    assert plan.count("element_at(design_history") == len(features.DESIGN_LAGS)


def test_design_totals_aggregate_only_months_with_sales(sparse_sales, monkeypatch):
    row_counts = {}
    monthly_totals = features.monthly_totals

    def spy_monthly_totals(months, key):
        row_counts[key] = months.rows.count()
        return monthly_totals(months, key)

    monkeypatch.setattr(features, "monthly_totals", spy_monthly_totals)
    features.build_feature_panel(sparse_sales)
    assert row_counts == {"design": 3, "collection": 12}


def test_outlook_parses_each_date_once_per_scan(sparse_sales, explain, monkeypatch):
    captured_dfs = []

    def spy_clean_lines(parsed_df):
        captured_dfs.append(parsed_df)
        return lines.clean_lines(parsed_df)

    monkeypatch.setattr(features, "clean_lines", spy_clean_lines)
    outlook.forecast_next_month_demand(sparse_sales)
    months_df = captured_dfs[0].select("month")
    assert explain(months_df).count("regexp_extract(period_raw") == 1
    assert sorted(row.month.month for row in months_df.collect()) == [1, 6]


@pytest.fixture
def stored_plans(explain, monkeypatch):
    """Return a function that captures the plan of every DataFrame a module materializes."""

    def capture_plans(module):
        plans = []

        def spy_materialize(df):
            plans.append(explain(df, "simple"))
            return materialize(df)

        monkeypatch.setattr(module, "materialize", spy_materialize, raising=False)
        return plans

    return capture_plans


def test_donor_months_are_sampled_once_without_sorting(
    sparse_sales, explain, stored_plans
):
    plans = stored_plans(backtests)
    importance_df = backtests.feature_importance(
        features.build_feature_panel(sparse_sales)
    )
    final_plan = explain(importance_df, "simple")
    assert "Join" not in final_plan
    assert not any("SortAggregate" in plan for plan in [*plans, final_plan])


def test_forest_aggregation_collects_precomputed_columns(sparse_sales, explain):
    plan = explain(
        backtests.evaluate_holdout(features.build_feature_panel(sparse_sales)), "simple"
    )
    assert re.findall(r"partial_collect_list\((\w+)", plan) == ["training", "query"]


def test_sales_number_parsing_uses_non_regex_fast_path(sparse_sales, explain):
    plan = explain(lines.parse_lines(sparse_sales), "simple")
    for name in ("metres", "amount", "area", "cost", "amount_usd"):
        assert f"ShortNumber({name}_raw" in plan


def test_monthly_features_avoid_map_lookups(sparse_sales, explain):
    assert "keyArray()" not in explain(
        features.build_feature_panel(sparse_sales).rows, "codegen"
    )


def test_sales_lines_are_aggregated_before_single_sort(sparse_sales, stored_plans):
    plans = stored_plans(panel)
    features.build_priced_runs(sparse_sales)
    assert plans[0].count("Sort [") == 1
    assert "HashAggregate" in plans[0].partition("Sort [")[2]


def test_scoring_row_selection_does_not_sort_monthly_rows(sparse_sales, explain):
    plan = explain(
        series.build_scoring_rows(features.build_feature_panel(sparse_sales)), "simple"
    )
    assert "HashAggregate" in plan.rpartition("Sort [")[2]
