"""Forecast series. A series is the panel rows of one size and design; it may hold several SKUs."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weftworks.functions.text import code_letters, code_numbers
from weftworks.operators.statistics import one_hot_encode, standardize_by_group
from weftworks.plans.sales.features import FEATURES, TARGET
from weftworks.plans.sales.lines import size_length
from weftworks.plans.sales.panel import Panel

SERIES_KEY = ["size", "design"]

# Months before this one are for training; it and later ones are held out.
CUTOFF = date(2024, 12, 1)

# Anything longer is sold from the roll, by the metre.
ROLL_THRESHOLD_CM = 1000.0

MIN_HISTORY_ROWS = 7


def unit_kind(size: Column, roll_threshold_cm: float = ROLL_THRESHOLD_CM) -> Column:
    """Whether a size is sold as a ``piece`` or from a ``roll``."""
    return F.when(size_length(size) > roll_threshold_cm, "roll").otherwise("piece")


def summarize_series(rows: DataFrame, cutoff: date, *more: Column) -> DataFrame:
    """One row per series with what every report needs, and any further aggregates.

    ``family`` and ``numbers`` are the letters and digits of the design code. ``design_total`` is
    the design's net quantity over all sizes and months. ``actual`` is the net quantity of the
    first held-out row by month and SKU: one SKU's, like the forecast that it is compared with.
    """
    own = {
        "total": F.col(TARGET),
        "actual": F.col(TARGET),
        "held_out": _holdout_month(cutoff),
    }
    return _merge_partial_aggregates(rows.withColumns(own), *more)


def _holdout_month(cutoff: date) -> Column:
    return F.when(F.col("month") >= cutoff, F.col("month"))


def _merge_partial_aggregates(parts: DataFrame, *more: Column) -> DataFrame:
    """A part sums up rows of one SKU: ``total``, first ``held_out`` month and its ``actual``."""
    held_out = F.when(F.isnotnull("held_out"), F.struct("held_out", "sku"))
    series = parts.groupBy(*SERIES_KEY).agg(
        *more,
        F.sum("total").alias("design_total"),
        F.min_by("actual", held_out).alias("actual"),
    )
    design = F.col("design")
    return series.withColumns(
        {
            "design_total": F.sum("design_total").over(Window.partitionBy(design)),
            "family": code_letters(design),
            "numbers": code_numbers(design),
        }
    )


def build_catalog(panel: Panel, cutoff: date = CUTOFF) -> DataFrame:
    """Every series with its kind and the size of its history."""
    is_train = F.col("month") < cutoff
    sizes = {
        "sku_count": F.count_distinct("sku"),
        "train_rows": F.count_if(is_train),
        "test_rows": F.count_if(~is_train),
        "enough_history": F.count("*") >= MIN_HISTORY_ROWS,
    }
    kind = unit_kind(F.col("size"))
    kinds = {
        "unit_kind": kind,
        **one_hot_encode(kind, ["piece", "roll"], "is_", drop_first=True),
    }
    return (
        summarize_series(
            panel.rows, cutoff, *(size.alias(name) for name, size in sizes.items())
        )
        .withColumns(kinds)
        .select(
            *SERIES_KEY, "family", "numbers", *kinds, *sizes, "design_total", "actual"
        )
    )


def build_scoring_rows(panel: Panel, cutoff: date = CUTOFF) -> DataFrame:
    """:func:`summarize_series` with the features from which the next month is predicted.

    They are those of the series' last row (``source_sku``, ``source_month``). Only ``year`` and
    ``month_no`` move on to the month after the panel; lags and season stay as they were.
    """
    copied = [name for name in ("collection", *FEATURES) if name in panel.rows.columns]
    numbers = [name for name in copied if name in FEATURES]
    # With texts only as keys, the monthly rows are reduced in a hash table and not sorted.
    parts = panel.rows.groupBy(
        *SERIES_KEY, "sku", *(n for n in copied if n not in numbers)
    ).agg(
        F.sum(TARGET).alias("total"),
        F.min(_holdout_month(cutoff)).alias("held_out"),
        F.min_by(TARGET, _holdout_month(cutoff)).alias("actual"),
        F.max("month").alias("source_month"),
        *(F.max_by(name, "month").alias(name) for name in numbers),
    )
    last = F.max(F.struct("source_month", F.col("sku").alias("source_sku"), *copied))
    calendar = {"year": F.year(panel.next_month), "month_no": F.month(panel.next_month)}
    return (
        _merge_partial_aggregates(parts, last.alias("last"))
        .select("*", "last.*")
        .drop("last")
        .withColumns({name: part.cast("bigint") for name, part in calendar.items()})
    )


def standardize_features(panel: Panel, cutoff: date = CUTOFF) -> DataFrame:
    """The features as z-scores within their series. Forests don't need this; other models do."""
    rows = panel.rows.withColumn("is_train", F.col("month") < cutoff)
    return standardize_by_group(rows, SERIES_KEY, FEATURES, F.col("is_train")).select(
        "sku", "month", *SERIES_KEY, "is_train", *(f"z_{name}" for name in FEATURES)
    )


def random_split(panel: Panel, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Mark a random share of rows as ``is_test``, by nothing but the seed, SKU and month."""
    uniform = F.xxhash64(F.lit(seed), "sku", "month") / 2.0**64 + 0.5
    return panel.rows.select(
        "sku", "month", TARGET, (uniform < test_share).alias("is_test")
    )
