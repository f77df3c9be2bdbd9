"""Builds monthly facts per SKU and a dense panel with a row for every SKU and month.

The panel is highly redundant, so it is stored and shuffled in run-length encoded form. A *run* is
a range of months over which a SKU's attributes are unchanged, along with the SKU's monthly sales.
Most SKUs have a single run. Runs are exploded into monthly rows on read.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weftworks.functions.dates import month_from_index, month_index, season_of
from weftworks.functions.numbers import finite, snap_to_zero
from weftworks.functions.text import clean_label
from weftworks.operators.keys import last_non_null
from weftworks.runtime import materialize

ATTRIBUTES = ("collection", "design", "size")
PRICE_MEASURES = ("price", "cost_ratio")
LAGS = (1, 2, 3)
SKU_LAGS = tuple(f"sku_lag{lag}" for lag in LAGS)


@dataclass(frozen=True)
class Panel:
    """A dense panel with one row per SKU and month, plus its first and last month as literals."""

    rows: DataFrame
    first_month: Column
    last_month: Column

    @property
    def next_month(self) -> Column:
        return F.add_months(self.last_month, 1)


def aggregate_monthly_facts(
    lines: DataFrame, measures: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute net quantity, summed ``measures`` and last non-null attributes per SKU and month.

    Lines with a null SKU form one group per month. ``extra_aggs`` are additional aggregates.
    """
    return lines.groupBy("sku", "month").agg(
        F.count("*").alias("line_count"),
        snap_to_zero(finite(F.sum("quantity"))).alias("net_qty"),
        *(finite(F.sum(name)).alias(name) for name in measures),
        # Clean the label once per group instead of once per line.
        clean_label(last_non_null("label", "row_id")).alias("collection"),
        last_non_null("design", "row_id").alias("design"),
        last_non_null("size", "row_id").alias("size"),
        *extra_aggs,
    )


def by_month(rows: DataFrame, name: str) -> DataFrame:
    """Convert a column of (month index, value) pairs to an array for constant-time lookups.

    A month's position is its index minus ``<name>_offset``. Position 1 is a null sentinel for all
    months before the first entry.
    """
    first = F.array_min(F.map_keys(name))
    last = F.array_max(F.map_keys(name))
    values = F.transform(
        F.sequence(first - 1, last), lambda index: F.try_element_at(name, index)
    )
    map_df = rows.withColumn(name, F.map_from_entries(name))
    return map_df.withColumns({f"{name}_offset": first - 2, name: values})


def get_month_value(name: str, index: Column) -> Column:
    """Look up a month index in a column built by :func:`by_month`, returning null if absent."""
    return F.try_element_at(name, F.greatest(index - F.col(f"{name}_offset"), F.lit(1)))


class SkuRuns:
    """Materialized ``runs`` over the input's month range, for all SKUs with a design in any month.

    Missing attributes are forward-filled, and back-filled before their first non-null value.
    ``until`` extends the range to a later month that has no sales yet.
    """

    def __init__(
        self, lines: DataFrame, measures: Sequence[str] = (), until: date | None = None
    ):
        self._measures = measures
        runs = materialize(
            _runs(
                aggregate_monthly_facts(_preaggregate_lines(lines, measures), measures),
                measures,
            )
        )
        last_sale = F.max(F.col("sales_offset") + F.size("sales"))
        bounds = runs.agg(
            F.min("start"), month_index(F.lit(until)) if until else last_sale
        ).first()
        self.first_index, self.last_index = (
            F.lit(index).cast("int") for index in bounds
        )
        self.runs = runs.dropna(subset=["sku", "design"])

    def panel(self, runs: DataFrame | None = None, *extra_cols: Column) -> Panel:
        """Explode the runs into monthly rows. Pass ``runs`` to use runs joined with other columns.

        ``net_qty`` is 0 in months without sales. ``sold_qty`` is null, and the measures are 0,
        unless the net quantity is positive. ``sku_lag1`` to ``sku_lag3`` are the quantities sold
        in the preceding months. ``extra_cols`` may reference run columns and ``month_index``.
        """
        start = F.when(F.col("is_first"), self.first_index).otherwise(F.col("start"))
        indexes = F.sequence(start, F.coalesce("end", self.last_index))
        index = F.col("month_index")
        month = F.col("month")
        zero = F.lit(0.0)

        def get_sold_value(name: str, lag: int = 0) -> Column:
            # The facts are already finite; finite() only makes codegen emit a separate small
            # method for each lookup.
            return finite(get_month_value("sales", index - lag)["if_sold"][name])

        rows = (
            (self.runs if runs is None else runs)
            .withColumn("month_index", F.explode(indexes))
            .withColumn("month", month_from_index(index))
            .select(
                "sku",
                month,
                *ATTRIBUTES,
                season_of(month).alias("season"),
                F.coalesce(get_month_value("sales", index)["net_qty"], zero).alias(
                    "net_qty"
                ),
                get_sold_value("net_qty").alias("sold_qty"),
                *(
                    F.coalesce(get_sold_value(name), zero).alias(name)
                    for name in self._measures
                ),
                *(
                    F.coalesce(get_sold_value("net_qty", n), zero).alias(f"sku_lag{n}")
                    for n in LAGS
                ),
                *extra_cols,
            )
        )
        return Panel(
            rows, month_from_index(self.first_index), month_from_index(self.last_index)
        )


def _preaggregate_lines(lines: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Pre-aggregate lines by SKU, month and attributes, then repartition by SKU.

    Spark uses sort aggregation to pick the last string, but hash aggregation for numeric sums.
    Summing first means only the aggregated lines are sorted, once for both the facts and the runs.
    """
    # Lines with a null SKU only contribute to the month range.
    attrs = (
        F.when(F.isnotnull("sku"), F.col(c)).alias(c)
        for c in ("label", "design", "size")
    )
    sums = (F.sum(name).alias(name) for name in ("quantity", *measures))
    aggregated = lines.groupBy("sku", "month", *attrs).agg(
        F.max("row_id").alias("row_id"), *sums
    )
    return aggregated.repartition("sku")


def _runs(facts: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return one row per run of unchanged SKU attributes. A SKU's last run has a null ``end``."""
    sku_window = Window.partitionBy("sku").orderBy("month")
    cumulative = sku_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded = sku_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    sold_values = F.when(F.col("net_qty") > 0, F.struct("net_qty", *measures)).alias(
        "if_sold"
    )
    sales = F.collect_list(F.struct("start", F.struct("net_qty", sold_values))).over(
        unbounded
    )
    filled_attrs = (
        F.coalesce(
            F.last(c, True).over(cumulative), F.first(c, True).over(unbounded)
        ).alias(c)
        for c in ATTRIBUTES
    )
    attrs = F.struct(*ATTRIBUTES)
    previous_attrs = F.col("previous")
    runs = (
        facts.withColumn("start", month_index(F.col("month")))
        .select("sku", "month", "start", "net_qty", *measures, *filled_attrs)
        .withColumns({"previous": F.lag(attrs).over(sku_window), "sales": sales})
        .where(~attrs.eqNullSafe(previous_attrs))
        .select(
            "sku",
            *ATTRIBUTES,
            "start",
            (F.lead("start").over(sku_window) - 1).alias("end"),
            previous_attrs.isNull().alias("is_first"),
            "sales",
        )
    )
    return by_month(runs, "sales")
