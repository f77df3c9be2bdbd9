"""Encoding, scaling, correlation and regression metrics for feature tables."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftworks.functions.numbers import EPSILON, finite, snap_to_bounds, snap_to_zero
from weftworks.runtime import measured


def one_hot_encode(
    column: Column, categories: Iterable[str], prefix: str, drop_first: bool = False
) -> dict[str, Column]:
    """Return a 0/1 column per category, in sorted order. ``drop_first`` omits the redundant one."""
    encoded = sorted(categories)[1 if drop_first else 0 :]
    return {
        f"{prefix}{category}": (column == category).cast("bigint")
        for category in encoded
    }


def standardize_by_group(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], is_train: Column
) -> DataFrame:
    """Add z-scores as ``z_<column>``, using each group's training mean and standard deviation.

    A constant column is only centred, and a group without training rows gets nulls.
    ``df`` is read twice and should be cheap to recompute.
    """
    agg_exprs = []
    for name in columns:
        stddev = F.stddev_pop(name)
        # Floating-point error in the mean of a large constant can exceed the noise threshold.
        mean = F.when(stddev == 0, F.min(name)).otherwise(F.avg(name))
        scale = F.when(stddev < EPSILON, 1.0).otherwise(1 / stddev)
        agg_exprs += [mean.alias(f"_less_{name}"), scale.alias(f"_times_{name}")]
    stats_df = measured(df.where(is_train).groupBy(*keys).agg(*agg_exprs))

    z_scores = {
        f"z_{name}": snap_to_zero(
            (F.col(name) - F.col(f"_less_{name}")) * F.col(f"_times_{name}")
        )
        for name in columns
    }
    joined_df = df.join(stats_df, list(keys), "left")
    return joined_df.withColumns(z_scores).select(*df.columns, *z_scores)


def regression_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return aggregates ``mae``, ``mse``, ``rmse`` and ``r2`` (null if ``actual`` is constant)."""
    error = actual - predicted
    mae = F.avg(F.abs(error))
    mse = F.avg(error * error)
    has_variance = F.max(actual) - F.min(actual) > EPSILON
    return [
        mae.alias("mae"),
        mse.alias("mse"),
        # When all errors have the same magnitude, rounding can put the RMSE just below the MAE.
        snap_to_bounds(F.sqrt(mse), mae, F.max(F.abs(error))).alias("rmse"),
        F.when(has_variance, 1 - F.try_divide(mse, F.var_pop(actual))).alias("r2"),
    ]


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair, using pairwise-complete rows.

    The correlation is null if either column is constant on those rows. A single aggregation
    computes the upper triangle, so each task shuffles one row of partial aggregates per pair.
    """
    values = F.array(*(finite(F.col(name).cast("double")) for name in columns))
    # An all-null row ensures that every pair appears in the output, even for an empty input.
    null_row_df = df.sparkSession.range(0, 1, 1, 1).select(
        F.array_repeat(F.lit(None), len(columns))
    )
    a, b = (F.when(F.isnotnull(other), F.col(name)) for name, other in ("ab", "ba"))
    both_vary = (F.max(a) > F.min(a)) & (F.max(b) > F.min(b))
    pearson = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    correlation = snap_to_zero(snap_to_bounds(pearson, F.lit(-1.0), F.lit(1.0)))
    upper_triangle_df = (
        df.select(values.alias("values"))
        .union(null_row_df)
        .select("values", F.posexplode_outer("values").alias("one", "a"))
        .select("one", "a", F.posexplode_outer("values").alias("other", "b"))
        .where(F.col("one") <= F.col("other"))
        .groupBy("one", "other")
        .agg(
            F.count(a).alias("pair_count"),
            F.when(both_vary, correlation).alias("correlation"),
        )
    )

    name_a, name_b = (F.get(F.lit(list(columns)), index) for index in ("one", "other"))
    name_pairs = F.explode(
        F.array_distinct(F.array(F.array(name_a, name_b), F.array(name_b, name_a)))
    )
    diagonal_value = F.when(name_a == name_b, F.signum("correlation"))
    return upper_triangle_df.withColumn("names", name_pairs).select(
        F.col("names")[0].alias("variable_a"),
        F.col("names")[1].alias("variable_b"),
        "pair_count",
        F.coalesce(diagonal_value, "correlation").alias("correlation"),
    )
