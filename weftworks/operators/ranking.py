"""Skew-tolerant rank and lag within groups of any size.

A window sorts each group in a single task, so it is only used after checking that no group exceeds
``window_rows`` rows. Otherwise, groups are range-partitioned and the partitions are ranked in
parallel. The input is scanned more than once and should be materialized.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weftworks.runtime import materialize, measured, get_task_count

WINDOW_ROWS = 500_000


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    orderings: Mapping[str, Sequence[Column | str]],
    window_rows: int = WINDOW_ROWS,
) -> DataFrame:
    """Add a rank column for each named ordering. Ties share a rank and leave a gap: 1, 2, 2, 4."""
    df = df.withColumn("_group", F.struct(F.lit(0), *keys))
    has_large_group = _has_group_over(window_rows, df, keys)
    for rank_column, order_by in orderings.items():
        if has_large_group:
            df = _rank_in_slices(df, rank_column, order_by)
        else:
            window = Window.partitionBy("_group").orderBy(*order_by)
            df = df.withColumn(rank_column, F.rank().over(window).cast("bigint"))
    return df.drop("_group")


def lag_within(
    df: DataFrame, keys: Sequence[str], column: str, window_rows: int = WINDOW_ROWS
) -> DataFrame:
    """Add ``previous``, the next lower value of ``column``. Values must be unique per group."""
    if not _has_group_over(window_rows, df, keys):
        window = Window.partitionBy(*keys).orderBy(column)
        return df.withColumn("previous", F.lag(column).over(window))

    ranked_df = rank_within(df, keys, {"_rank": [column]}, window_rows)
    rank = F.col("_rank")
    previous_df = ranked_df.select(
        F.struct(*keys, (rank + 1).alias("_rank")).alias("_next"),
        F.col(column).alias("previous"),
    )
    join_condition = F.struct(*keys, rank) == F.col("_next")
    return ranked_df.join(previous_df, join_condition, "left").drop("_rank", "_next")


def _has_group_over(max_rows: int, df: DataFrame, keys: Sequence[str]) -> bool:
    return not df.groupBy(*keys).count().where(F.col("count") > max_rows).isEmpty()


def _rank_in_slices(
    df: DataFrame, rank_column: str, order_by: Sequence[Column | str]
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both consumers the same partition IDs.
    repartitioned_df = df.repartitionByRange(
        get_task_count(df.sparkSession), "_group", *order_by
    )
    sliced_df = materialize(
        repartitioned_df.withColumn("_slice", F.spark_partition_id())
    )

    slice_keys = ["_group", "_slice"]
    cumulative_count = F.sum("count").over(
        Window.partitionBy("_group").orderBy("_slice")
    )
    slice_sizes_df = sliced_df.groupBy(*slice_keys).count()
    offsets_df = slice_sizes_df.select(
        *slice_keys, (cumulative_count - F.col("count")).alias("_offset")
    )
    local_rank = F.rank().over(Window.partitionBy(*slice_keys).orderBy(*order_by))
    return (
        sliced_df.join(measured(offsets_df), slice_keys)
        .withColumn(rank_column, F.col("_offset") + local_rank)
        .drop("_slice", "_offset")
    )
