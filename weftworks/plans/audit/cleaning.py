"""Normalization, spelling correction and deduplication of price list rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftworks.functions.text import fold
from weftworks.plans.audit.spelling import CORRECTED_COLUMNS
from weftworks.runtime import measured

# Deduplication key: rows in one version are the same item if they match on these columns.
IDENTITY_COLUMNS = ("item_name", "brand", "unit")


def normalize_identity_columns(price_lists_df: DataFrame) -> DataFrame:
    """Lowercase the identity columns and normalize their whitespace."""
    return price_lists_df.withColumns(
        {name: fold(F.col(name)) for name in IDENTITY_COLUMNS}
    )


def apply_corrections(df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Replace each spelling in already normalized rows with its correction, if it has one.

    The replaced spellings are kept in ``replaced_item_name`` and ``replaced_brand``.
    """
    for name in CORRECTED_COLUMNS:
        lookup_df = corrections_df.where(F.col("column_name") == name)
        updates = {
            name: F.coalesce("correction", name),
            f"replaced_{name}": F.when(F.isnotnull("correction"), F.col(name)),
        }
        df = (
            df.join(
                lookup_df.select(F.col("spelling").alias(name), "correction"),
                name,
                "left",
            )
            .withColumns(updates)
            .drop("correction")
        )
    return df


def summarize_applied_corrections(
    corrected_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    """Return the corrections made by :func:`apply_corrections`, with their ``rows_changed``."""
    join_keys = ["column_name", "spelling"]
    counts_df = (
        corrected_df.select(
            *(F.col(f"replaced_{name}").alias(name) for name in CORRECTED_COLUMNS)
        )
        .unpivot([], list(CORRECTED_COLUMNS), *join_keys)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("rows_changed"))
    )
    return corrections_df.join(counts_df, join_keys)


def mark_rows_to_keep(df: DataFrame) -> DataFrame:
    """Add each row's ``group_size``, the ``keeper_row_id`` of its group, and ``is_keeper``.

    Rows are grouped by version and identity columns, and the lowest ``row_id`` is the one to keep.
    Matching is null-safe, except that a row with a null name forms its own group.
    """
    row_id = F.col("row_id")
    keyed_df = df.withColumn("item", F.struct("version_no", *IDENTITY_COLUMNS))
    duplicate_groups_df = (
        keyed_df.where(F.isnotnull("item_name"))
        .groupBy("item")
        .agg(F.count("*").alias("group_size"), F.min(row_id).alias("keeper_row_id"))
        .where(F.col("group_size") > 1)
    )
    return (
        keyed_df.join(measured(duplicate_groups_df), "item", "left")
        .drop("item")
        .fillna(1, "group_size")
        .withColumn("keeper_row_id", F.coalesce("keeper_row_id", row_id))
        .withColumn("is_keeper", row_id == F.col("keeper_row_id"))
    )


def find_duplicate_rows(price_lists_df: DataFrame) -> DataFrame:
    """Return all rows whose item is duplicated within a version, ignoring case and whitespace."""
    duplicates_df = mark_rows_to_keep(normalize_identity_columns(price_lists_df)).where(
        F.col("group_size") > 1
    )
    return duplicates_df.withColumnRenamed("item_name", "folded_name").select(
        "row_id",
        "version_no",
        "folded_name",
        "group_size",
        "keeper_row_id",
        "is_keeper",
    )
