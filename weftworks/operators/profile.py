"""Column profiling for tables with atomic column types. NaN and infinity are treated as null."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftworks.functions.numbers import finite

# 2 ** 14 registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str], Mapping[str, Column]],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and ``column_name``, with the metrics from ``build_aggregates``."""
    summary_structs = (
        F.struct(
            F.lit(column).alias("column_name"),
            *(expr.alias(name) for name, expr in build_aggregates(column).items()),
        )
        for column in columns
    )
    summary_df = df.groupBy(*keys).agg(F.array(*summary_structs).alias("summaries"))
    return summary_df.select(*keys, F.inline("summaries"))


def count_nulls(df: DataFrame) -> DataFrame:
    """Return the ``null_count`` of each column."""
    df = _nullify_non_finite(df)
    return aggregate_per_column(
        df, df.columns, lambda name: {"null_count": F.count_if(F.isnull(name))}
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type and exact row, non-null, null and distinct counts."""
    df, dtypes, row_count = _nullify_non_finite(df), dict(df.dtypes), F.count("*")
    counts_df = aggregate_per_column(
        df,
        df.columns,
        lambda name: {
            "data_type": F.lit(dtypes[name]),
            "row_count": row_count,
            "non_null": F.count(name),
        },
    )
    unpivoted_df = df.select(
        F.posexplode(F.array(*(F.col(name).cast("string") for name in dtypes)))
    )
    distinct_counts_df = (
        unpivoted_df.dropna()
        .distinct()
        .groupBy(F.get(F.lit(df.columns), "pos").alias("column_name"))
        .agg(F.count("*").alias("distinct_count"))
    )
    return (
        counts_df.withColumn("null_count", F.col("row_count") - F.col("non_null"))
        .join(distinct_counts_df, "column_name", "left")
        .fillna(0, "distinct_count")
    )


def distinct_sketch(column: str) -> Column:
    """Aggregate non-null values of any type into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _SKETCH_BITS
    )


def approximate_profile(df: DataFrame) -> DataFrame:
    """Compute exact row and null counts and an estimated distinct count per column in one scan."""
    row_count = F.count("*")
    return aggregate_per_column(
        _nullify_non_finite(df),
        df.columns,
        lambda name: {
            "row_count": row_count,
            "null_count": F.count_if(F.isnull(name)),
            "distinct_estimate": F.hll_sketch_estimate(distinct_sketch(name)),
        },
    )


def preview(df: DataFrame, order_by: Sequence[str], num_rows: int = 2) -> DataFrame:
    """Return the first ``num_rows`` rows sorted by ``order_by``."""
    return df.orderBy(*order_by).limit(num_rows)


def _nullify_non_finite(df: DataFrame) -> DataFrame:
    float_columns = (name for name, dtype in df.dtypes if dtype in ("double", "float"))
    return df.withColumns({name: finite(F.col(name)) for name in float_columns})
