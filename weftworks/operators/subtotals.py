"""Subtotals with exact distinct counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftworks.functions.numbers import sum_or_zero


def aggregate_grouping_sets(
    df: DataFrame,
    label_col: str,
    grouping_sets: Mapping[str, Sequence[str]],
    sums: Mapping[str, Column],
    distinct_counts: Mapping[str, str],
) -> DataFrame:
    """Aggregate by several grouping sets at once, like ``cube`` or ``rollup``.

    ``grouping_sets`` maps each value of ``label_col`` to its grouping columns; the other dimensions
    are null in its rows. ``sums`` maps output names to additive aggregates, and ``distinct_counts``
    maps output names to the columns whose distinct non-null values are counted.

    The built-in cube replicates every row once per grouping set and distinct count and shuffles
    the copies: 48 of them for four dimensions and two counts. Here values are shuffled before they
    are replicated, and only the counts are shuffled afterwards.
    """
    dimensions = list(
        dict.fromkeys(name for names in grouping_sets.values() for name in names)
    )
    group_keys = [label_col, *dimensions]
    explode_expr = explode_grouping_sets(label_col, grouping_sets)

    finest_grain_df = df.groupBy(*dimensions).agg(
        *(expr.alias(name) for name, expr in sums.items())
    )
    partials_df = finest_grain_df.select(explode_expr, *sums)
    for name, column in distinct_counts.items():
        # The first `distinct` leaves at most one row per value and group, which avoids skew. After
        # repartitioning by value, the second `distinct` needs no shuffle.
        distinct_df = df.select(*dimensions, column).dropna(subset=column).distinct()
        exploded_df = (
            distinct_df.repartition(column).select(explode_expr, column).distinct()
        )
        counts_df = exploded_df.groupBy(*group_keys).agg(F.count("*").alias(name))
        partials_df = partials_df.unionByName(counts_df, allowMissingColumns=True)

    for name in (name for name, columns in grouping_sets.items() if not columns):
        grand_total_df = df.sparkSession.range(0, 1, 1, 1).select(
            F.lit(name).alias(label_col)
        )
        partials_df = partials_df.unionByName(grand_total_df, allowMissingColumns=True)
    return partials_df.groupBy(*group_keys).agg(
        *(sum_or_zero(name).alias(name) for name in [*sums, *distinct_counts])
    )


def explode_grouping_sets(
    label_col: str, grouping_sets: Mapping[str, Sequence[str]]
) -> Column:
    """Return a generator column: one labelled row per grouping set, with unused dimensions null."""
    dimensions = {
        name: F.col(name) for names in grouping_sets.values() for name in names
    }
    typed_nulls = {
        name: F.when(F.lit(False), column).alias(name)
        for name, column in dimensions.items()
    }
    structs = (
        F.struct(
            F.lit(label).alias(label_col),
            *(dimensions[n] if n in names else typed_nulls[n] for n in dimensions)
        )
        for label, names in grouping_sets.items()
    )
    return F.inline(F.array(*structs))
