"""Change detection between consecutive price list versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftworks.functions.numbers import percent, plain_number
from weftworks.functions.text import fold
from weftworks.operators import diff
from weftworks.operators.keys import first_per_key
from weftworks.operators.similarity import (
    Tolerance,
    symmetrize_pairs,
    find_similar_pairs,
)
from weftworks.plans.audit.checks import TEXT_COLUMNS
from weftworks.plans.audit.spelling import TYPO_TOLERANCE
from weftworks.runtime import materialize

VERSION_COLUMN_MAPPING = {"old_snapshot": "old_version", "new_snapshot": "new_version"}
_VERSION_COLUMNS = list(VERSION_COLUMN_MAPPING.values())


def pair_consecutive_versions(price_lists_df: DataFrame) -> DataFrame:
    """Pair each version present in the data with the previous one."""
    return diff.pair_consecutive_snapshots(price_lists_df, "version_no")


def diff_versions(price_lists_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Return the added items, removed items and changed cells for each pair of versions.

    ``pairs_df`` is the output of :func:`pair_consecutive_versions`.
    """
    return (
        diff.compute_diff(_align_versions(price_lists_df, pairs_df, TEXT_COLUMNS))
        .drop("old_number", "new_number")
        .withColumnsRenamed({"old_text": "old_value", "new_text": "new_value"})
    )


def find_price_jumps(
    price_lists_df: DataFrame, threshold_pct: float = 25.0
) -> DataFrame:
    """Find items whose price changes by over ``threshold_pct`` between consecutive versions."""
    old_price = F.col("old.price")
    new_price = F.col("new.price")
    parsed_df = price_lists_df.withColumn("price", plain_number(F.col("price_raw")))
    return (
        _align_versions(parsed_df, pair_consecutive_versions(price_lists_df), ["price"])
        .where(100 * F.abs(new_price - old_price) > threshold_pct * F.abs(old_price))
        .select(
            *_VERSION_COLUMNS,
            "item_id",
            old_price.alias("old_price"),
            new_price.alias("new_price"),
            percent(new_price - old_price, F.abs(old_price)).alias("change_pct"),
        )
    )


def find_rekeyed_items(
    price_lists_df: DataFrame, tolerance: Tolerance = TYPO_TOLERANCE
) -> DataFrame:
    """Match each removed item to the added item with the closest name to find its likely new key.

    Matching runs on distinct names rather than items, so a name shared by many items costs no more.
    """
    is_added = F.isnull("old")
    added_or_removed_df = materialize(
        _align_versions(
            price_lists_df, pair_consecutive_versions(price_lists_df), ["item_name"]
        )
        .where(is_added | F.isnull("new"))
        .select(
            *_VERSION_COLUMNS,
            fold(F.coalesce("old.item_name", "new.item_name")).alias("name"),
            F.when(~is_added, F.col("item_id")).alias("old_item_id"),
            F.when(is_added, F.col("item_id")).alias("new_item_id"),
        )
    ).where(F.isnotnull("name"))
    names_df = materialize(
        added_or_removed_df.groupBy(
            "name", *_VERSION_COLUMNS, F.isnotnull("new_item_id").alias("is_added")
        ).agg(F.min("new_item_id").alias("new_item_id"))
    )

    name_struct = F.struct(*names_df.columns)
    pairs_df = find_similar_pairs(
        names_df, "name", tolerance, within=_VERSION_COLUMNS, across="is_added"
    )
    matches_df = symmetrize_pairs(pairs_df).union(
        names_df.select(name_struct, name_struct, F.lit(0))
    )
    candidates_df = matches_df.where("b.is_added").select(
        *(f"a.{name}" for name in (*_VERSION_COLUMNS, "name")),
        "b.new_item_id",
        F.col("b.name").alias("new_name"),
        "edits",
    )
    best_matches_df = first_per_key(
        candidates_df, [*_VERSION_COLUMNS, "name"], F.struct("edits", "new_item_id")
    )
    removed_df = added_or_removed_df.where(F.isnotnull("old_item_id")).drop(
        "new_item_id"
    )
    return (
        removed_df.join(materialize(best_matches_df), [*_VERSION_COLUMNS, "name"])
        .withColumnRenamed("name", "old_name")
        .select(
            *_VERSION_COLUMNS,
            "old_item_id",
            "new_item_id",
            "old_name",
            "new_name",
            "edits",
        )
    )


def _align_versions(
    price_lists_df: DataFrame, pairs_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    selected_df = price_lists_df.select("row_id", "version_no", "item_id", *columns)
    deduped_df = diff.deduplicate_snapshots(
        selected_df, "version_no", ["item_id"], "row_id"
    )
    aligned_df = diff.align_snapshots(
        deduped_df, pairs_df, "version_no", ["item_id"], columns
    )
    return aligned_df.withColumnsRenamed(VERSION_COLUMN_MAPPING)
