"""Exact weighted quantiles without sorting the data or collecting its values in a single task."""

import math
from bisect import bisect_right
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftworks.functions.numbers import log_bin

# Bins are logarithmic, so a histogram of 38-digit decimals has fewer than 100,000 bins.
_BINS_PER_E_FOLD = 512
_FINEST_SCALE = 0.01


class Quantile(NamedTuple):
    """The two adjacent data values that bracket a quantile, and the interpolation fraction."""

    lower: Decimal
    upper: Decimal
    offset: Fraction

    @property
    def interpolated(self) -> float:
        return float(
            Fraction(self.lower) * (1 - self.offset)
            + Fraction(self.upper) * self.offset
        )


class _Bin(NamedTuple):
    low: Decimal
    high: Decimal
    weight: int


def weighted_quantiles(
    df: DataFrame,
    value_column: str,
    weight_column: str,
    probabilities: Sequence[Fraction],
    relative_error: float = 0.0,
) -> list[Quantile] | None:
    """Return frequency-weighted quantiles of a decimal column, or None if it has no values.

    The first pass builds a histogram. Each later pass subdivides only the bins containing a target
    rank, by a factor of about 500, until they hold a single value. Two passes are usually enough.
    A bin holding at most ``relative_error`` of the total weight is not refined further, and its
    maximum is returned. ``df`` is scanned once per pass and should be materialized.
    """
    value = F.col(value_column)
    bins = _build_histogram(df, value, weight_column, F.when(value.isNotNull(), 0))
    if not bins:
        return None

    total_weight = sum(b.weight for b in bins)
    positions = [probability * (total_weight - 1) for probability in probabilities]
    ranks = {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }
    while True:
        bins.sort()
        cumulative_weights = list(accumulate(b.weight for b in bins))
        bin_by_rank = {
            rank: bins[bisect_right(cumulative_weights, rank)] for rank in ranks
        }
        bins_to_split = {
            b
            for b in bin_by_rank.values()
            if b.low < b.high and b.weight > relative_error * total_weight
        }
        if not bins_to_split:
            return [
                Quantile(
                    bin_by_rank[math.floor(pos)].high,
                    bin_by_rank[math.ceil(pos)].high,
                    pos % 1,
                )
                for pos in positions
            ]
        origin = F.coalesce(
            *(F.when(value.between(b.low, b.high), b.low) for b in bins_to_split)
        )
        bins = [b for b in bins if b not in bins_to_split] + _build_histogram(
            df, value, weight_column, origin
        )


def _build_histogram(
    df: DataFrame, value: Column, weight_column: str, origin: Column
) -> list[_Bin]:
    """Bin values logarithmically by distance from ``origin``, skipping rows with a null origin."""
    bin_index = log_bin(
        (value - origin).cast("double") / _FINEST_SCALE, _BINS_PER_E_FOLD
    )
    histogram_df = (
        df.where(origin.isNotNull())
        .groupBy(origin.alias("origin"), bin_index.alias("place"))
        .agg(F.min(value), F.max(value), F.sum(weight_column))
    )
    return [_Bin(*row) for row in histogram_df.drop("origin", "place").collect()]
