"""Select a size-limited subset of each group whose weights reach a target with minimum excess."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weftworks.operators.cover_search import find_min_cover
from weftworks.runtime import get_task_count


def find_min_covers(
    items: DataFrame,
    keys: Sequence[str],
    order_col: str,
    weight_col: str,
    targets_col: str,
    max_items: int,
    max_targets: int = 1,
    overflow_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the items that cover their group's targets, each with its 1-based ``target_no``.

    ``targets_col`` holds an ascending array of at most ``max_targets`` integers, identical on all
    rows of a group, and ``weight_col`` holds an integer. Targets are covered in order, each by
    adding at most ``max_items`` unused items to those already selected. The smallest total is
    preferred, then the fewest items, then the earliest by ``order_col``. An infeasible target adds
    no items. ``overflow_cols`` break ties between weights that were capped for far exceeding
    all targets.

    Spark first prunes items that cannot be in an optimal cover. Only the first few items of each
    weight can be used, and only the lightest of those that reach the last target on their own. The
    group size within a task is therefore bounded by the target, regardless of the input row count.
    """
    last_target = F.array_max(targets_col)
    weight_window = Window.partitionBy(*keys, F.least(weight_col, last_target))
    candidates = (
        items.where((F.col(weight_col) > 0) & (last_target > 0))
        .withColumn(
            "copy",
            F.row_number().over(
                weight_window.orderBy(weight_col, *overflow_cols, order_col)
            ),
        )
        .where(F.col("copy") <= max_items * max_targets)
        .where((F.col("copy") == 1) | (F.col(weight_col) < last_target))
    )

    # Cap weights so that they fit in 64 bits. This does not affect the result, because a minimal
    # cover of items lighter than the target totals less than twice the target.
    capped_weight = F.least(weight_col, last_target * 2).cast("bigint").alias("units")
    passthrough_cols = [
        name for name in items.columns if name not in (*keys, order_col, targets_col)
    ]
    groups = (
        candidates.repartition(get_task_count(items.sparkSession), *keys)
        .groupBy(*keys, targets_col)
        .agg(
            F.sort_array(
                F.collect_list(F.struct(order_col, capped_weight, *passthrough_cols))
            ).alias("item")
        )
    )

    @F.arrow_udf("array<int>")
    def assign_targets(weights: pa.Array, targets: pa.Array) -> pa.Array:
        assignments = [
            _assign_items_to_targets(w.as_py(), t.as_py(), max_items)
            for w, t in zip(weights, targets)
        ]
        return pa.array(assignments, pa.list_(pa.int32()))

    return (
        groups.withColumn("target_no", assign_targets("item.units", targets_col))
        .select(*keys, targets_col, F.inline(F.arrays_zip("item", "target_no")))
        .dropna(subset="target_no")
        .select(*keys, targets_col, "item.*", "target_no")
        .drop("units")
    )


def _assign_items_to_targets(
    weights: list[int], targets: list[int], max_items: int
) -> list[int | None]:
    assignments = [None] * len(weights)
    running_total = 0
    for target_no, target in enumerate(targets, start=1):
        unassigned = [
            i for i, assignment in enumerate(assignments) if assignment is None
        ]
        if unassigned and target > running_total:
            for selected_index in find_min_cover(
                [weights[i] for i in unassigned], target - running_total, max_items
            ):
                assignments[unassigned[selected_index]] = target_no
                running_total += weights[unassigned[selected_index]]
    return assignments
