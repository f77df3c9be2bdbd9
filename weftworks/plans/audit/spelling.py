"""Typo detection by fuzzy matching. Values are normalized with ``text.fold`` before comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftworks.functions.text import fold
from weftworks.operators.components import connected_components
from weftworks.operators.keys import first_per_key
from weftworks.operators.similarity import (
    Tolerance,
    symmetrize_pairs,
    find_similar_pairs,
    similarity_score,
)
from weftworks.runtime import materialize

TYPO_TOLERANCE = Tolerance(edits=2)
SIMILARITY_TOLERANCE = Tolerance(percent=15)
CORRECTED_COLUMNS = ("item_name", "brand")


def count_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` of each normalized value (``spelling``) per ``column_name``."""
    counts_df = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", fold(F.col("value")).alias("spelling"))
        .agg(F.count("*").alias("row_count"))
    )
    return materialize(counts_df).where(F.isnotnull("spelling"))


def find_similar_name_pairs(
    price_lists_df: DataFrame, tolerance: Tolerance = TYPO_TOLERANCE
) -> DataFrame:
    """Find all pairs of distinct item names within the tolerance, with a 0-100 similarity score."""
    return find_similar_pairs(_names(price_lists_df), "spelling", tolerance).select(
        F.col("a.spelling").alias("name_a"),
        F.col("b.spelling").alias("name_b"),
        "edits",
        similarity_score("a.spelling", "b.spelling", "edits").alias("score"),
        F.col("a.row_count").alias("count_a"),
        F.col("b.row_count").alias("count_b"),
    )


def cluster_names(
    price_lists_df: DataFrame, tolerance: Tolerance = TYPO_TOLERANCE
) -> DataFrame:
    """Map each item name to the most frequent name in its connected component of fuzzy matches."""
    # Graph nodes sort by descending frequency, so each component's root is its canonical name.
    names_df = _names(price_lists_df).select(
        "spelling", (-F.col("row_count")).alias("rarity")
    )
    pairs_df = find_similar_pairs(names_df, "spelling", tolerance)
    endpoints = (
        F.struct(f"{side}.rarity", f"{side}.spelling").alias(side) for side in "ab"
    )
    components_df = connected_components(pairs_df.select(*endpoints))

    cluster_stats_df = components_df.groupBy("root").agg(
        F.count("*").alias("other_names"), (-F.sum("node.rarity")).alias("other_rows")
    )
    return (
        names_df.select(F.struct("rarity", "spelling").alias("node"))
        .join(components_df, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
        .join(materialize(cluster_stats_df), "root", "left")
        .fillna(0)
        .select(
            F.col("node.spelling").alias("name"),
            (-F.col("node.rarity")).alias("row_count"),
            F.col("root.spelling").alias("canonical_name"),
            (F.col("other_names") + 1).alias("cluster_names"),
            (F.col("other_rows") - F.col("root.rarity")).alias("cluster_rows"),
        )
    )


def suggest_corrections(
    df: DataFrame,
    columns: Sequence[str] = CORRECTED_COLUMNS,
    tolerance: Tolerance = TYPO_TOLERANCE,
) -> DataFrame:
    """Suggest each spelling's most frequent fuzzy match as its ``correction``.

    The match must be more frequent than the spelling itself. Ties are broken by edit distance and
    then alphabetically. Corrections are not chained.
    """
    pairs_df = find_similar_pairs(
        count_spellings(df, columns), "spelling", tolerance, within=["column_name"]
    )
    candidates_df = symmetrize_pairs(pairs_df).select(
        "a.column_name",
        "a.spelling",
        F.col("b.spelling").alias("correction"),
        "edits",
        F.col("a.row_count").alias("spelling_count"),
        F.col("b.row_count").alias("correction_count"),
    )
    correction_count = F.col("correction_count")
    return first_per_key(
        candidates_df.where(correction_count > F.col("spelling_count")),
        ["column_name", "spelling"],
        order=F.struct(-correction_count, "edits", "correction"),
    )


def _names(price_lists_df: DataFrame) -> DataFrame:
    return count_spellings(price_lists_df, ["item_name"]).drop("column_name")
