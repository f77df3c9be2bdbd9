"""Evaluate forecasts by how well they rank designs, since stocking decisions depend on rank."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftworks.functions.numbers import (
    clip,
    percent,
    round_half_even,
    snap_to_zero,
    sum_or_zero,
)
from weftworks.operators.ranking import rank_within
from weftworks.plans.forecast.series import SERIES_KEY
from weftworks.runtime import materialize

# Compare quantities at this many decimals so that floating-point noise does not affect ranks.
_COMPARED_DIGITS = 6


def reported_forecast() -> Column:
    """Return ``forecast`` clipped to a minimum of 0 and rounded to two decimals for reporting."""
    return round_half_even(clip(F.col("forecast"), low=0.0), 2)


def rank_forecasts(
    forecasts: DataFrame, group_cols: Sequence[str] = (), carried: Sequence[str] = ()
) -> DataFrame:
    """Rank the designs of each size and family by forecast (``rank_f``) and by actual sales.

    Forecasts are first clipped to a minimum of 0 and rounded to two decimals. Ties go to the design
    with higher total sales, and nulls sort last. ``group_cols`` lists additional columns to
    partition the ranking by, and ``carried`` lists passthrough columns.
    """

    def rounded_desc(name: str) -> Column:
        return F.round(name, _COMPARED_DIGITS).desc_nulls_last()

    by_forecast = [
        rounded_desc("forecast"),
        rounded_desc("design_total"),
        F.col("design"),
    ]
    by_actual = [
        *map(rounded_desc, ("actual", "design_total", "forecast")),
        F.col("design"),
    ]
    forecast = reported_forecast().alias("forecast")
    rows = forecasts.select(
        *group_cols,
        *SERIES_KEY,
        "family",
        "numbers",
        *carried,
        forecast,
        "actual",
        "design_total",
    )
    rank_orderings = {"rank_f": by_forecast, "rank_real": by_actual}
    return rank_within(
        materialize(rows), [*group_cols, "size", "family"], rank_orderings
    ).withColumn("rank_gap", F.abs(F.col("rank_f") - F.col("rank_real")))


def rank_metrics(ranked: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the rank MAE, the exact-match rate and a score that is 1 for a perfect ranking."""
    count = F.count("*")
    return ranked.groupBy(*group_cols).agg(
        count.alias("series_count"),
        F.avg("rank_gap").alias("rank_mae"),
        percent(F.count_if(F.col("rank_gap") == 0), count).alias("hit_rate_pct"),
        (1 - F.sum("rank_gap") / F.sum("rank_real")).alias("rank_score"),
    )


def family_shares(forecasts: DataFrame) -> DataFrame:
    """Compute each design family's share of forecast and actual sales, and its rank by each."""
    measures = {"forecast": reported_forecast(), "actual": F.col("actual")}
    family_totals = materialize(
        forecasts.groupBy("family").agg(
            F.count("*").alias("series_count"),
            *(sum_or_zero(value).alias(f"{m}_total") for m, value in measures.items()),
        )
    )

    def percent_of_total(name: str) -> Column:
        grand_total = family_totals.agg(snap_to_zero(F.sum(name))).scalar()
        return round_half_even(percent(F.col(name), grand_total), 2)

    shares = family_totals.withColumns(
        {f"{m}_pct": percent_of_total(f"{m}_total") for m in measures}
    )
    ranked = rank_within(
        shares, [], {f"{m}_rank": [F.desc(f"{m}_pct")] for m in measures}
    )
    return ranked.withColumns(
        {
            f"{m}_rank": F.when(F.isnotnull(f"{m}_pct"), F.col(f"{m}_rank"))
            for m in measures
        }
    )
