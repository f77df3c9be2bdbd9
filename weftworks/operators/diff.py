"""Change detection between consecutive snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftworks.operators.keys import first_per_key
from weftworks.operators.ranking import lag_within
from weftworks.runtime import measured

SNAPSHOT_PAIR_COLUMNS = ["old_snapshot", "new_snapshot"]


def pair_consecutive_snapshots(
    df: DataFrame, snapshot_col: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Pair each snapshot (``new_snapshot``) with the previous one (``old_snapshot``)."""
    snapshots = measured(df.select(*partition_cols, snapshot_col).distinct())
    pairs = lag_within(snapshots, partition_cols, snapshot_col).select(
        "previous", snapshot_col
    )
    return pairs.toDF(*SNAPSHOT_PAIR_COLUMNS).dropna()


def deduplicate_snapshots(
    df: DataFrame, snapshot_col: str, keys: Sequence[str], order_col: Column | str
) -> DataFrame:
    """Drop rows with a null in any key column and keep the first row per snapshot and key."""
    return first_per_key(df.dropna(subset=list(keys)), [snapshot_col, *keys], order_col)


def align_snapshots(
    df: DataFrame,
    pairs: DataFrame,
    snapshot_col: str,
    keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return one row per snapshot pair and key, with ``value_cols`` in ``old`` and ``new`` structs.

    A struct is null if the key is missing from its snapshot. Keys must be unique within a snapshot.
    """

    def build_join_side(side: str) -> DataFrame:
        values = df.select(
            F.col(snapshot_col).alias(f"{side}_snapshot"),
            *keys,
            F.struct(*value_cols).alias(side),
        )
        return values.join(pairs, f"{side}_snapshot")

    return build_join_side("old").join(
        build_join_side("new"), [*SNAPSHOT_PAIR_COLUMNS, *keys], "full_outer"
    )


def compute_diff(aligned_df: DataFrame) -> DataFrame:
    """Return one row per ``added`` or ``removed`` key, and one per ``changed`` column value.

    Changed values are identified by ``column_name``. They are stored in ``old_number`` and
    ``new_number`` for double columns, and in ``old_text`` and ``new_text`` otherwise.
    """
    old, new = F.col("old"), F.col("new")
    null_text = F.lit(None).cast("string")
    null_number = F.lit(None).cast("double")
    field_names = [
        "change",
        "column_name",
        "old_number",
        "new_number",
        "old_text",
        "new_text",
    ]
    name_literals = [F.lit(name) for name in field_names]

    def build_change(
        change_type,
        column=null_text,
        numbers=(null_number,) * 2,
        texts=(null_text,) * 2,
    ):
        values = [F.lit(change_type), column, *numbers, *texts]
        return F.named_struct(
            *(arg for field in zip(name_literals, values) for arg in field)
        )

    column_changes = []
    for name, dtype in aligned_df.select("old.*").dtypes:
        old_value, new_value = old[name], new[name]
        if dtype == "double":
            change = build_change(
                "changed", F.lit(name), numbers=(old_value, new_value)
            )
        else:
            texts = (old_value.cast("string"), new_value.cast("string"))
            change = build_change("changed", F.lit(name), texts=texts)
        column_changes.append(F.when(~old_value.eqNullSafe(new_value), change))

    changes = (
        F.when(old.isNull(), F.array(build_change("added")))
        .when(new.isNull(), F.array(build_change("removed")))
        .otherwise(F.array_compact(F.array(*column_changes)))
    )
    return (
        aligned_df.where(~old.eqNullSafe(new))
        .select("*", F.inline(changes))
        .drop("old", "new")
    )


def count_changes(
    changes: DataFrame, pairs: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the ``added``, ``removed`` and ``changed`` keys for every row of ``pairs``."""
    change_types = ["added", "removed", "changed"]
    counts = (
        changes.select(*pairs.columns, *keys, "change")
        .distinct()
        .groupBy(*pairs.columns)
        .agg(
            *(
                F.count_if(F.col("change") == change_type).alias(change_type)
                for change_type in change_types
            )
        )
    )
    return pairs.join(counts, pairs.columns, "left").fillna(0, change_types)
