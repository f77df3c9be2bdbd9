"""Generic data quality checks that apply to any table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftworks.functions.text import fold
from weftworks.runtime import materialize, measured


def explode_issues(df: DataFrame, issue_conditions: Mapping[str, Column]) -> DataFrame:
    """Return one copy of each row per ``issue`` whose condition it matches."""
    matched_issues = F.array(
        *(F.when(condition, issue) for issue, condition in issue_conditions.items())
    )
    return df.withColumn("issue", F.explode(matched_issues)).where(F.isnotnull("issue"))


def find_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values that differ from their canonical spelling only in case and whitespace.

    The canonical spelling, returned as ``usual``, is the most frequent variant in the column.
    Ties go to the variant that sorts first.
    """
    row_count = F.col("row_count")
    group_keys = ["column_name", "folded"]
    variant_counts_df = materialize(
        df.unpivot([], list(columns), "column_name", "variant")
        .groupBy("column_name", "variant")
        .agg(F.count("*").alias("row_count"))
        .withColumn("folded", fold(F.col("variant")))
    )
    canonical_df = variant_counts_df.groupBy(*group_keys).agg(
        F.count("*").alias("spellings"),
        F.min_by("variant", F.struct(-row_count, "variant")).alias("usual"),
        F.max(row_count).alias("usual_count"),
    )
    return (
        variant_counts_df.join(
            measured(canonical_df.where(F.col("spellings") > 1)), group_keys
        )
        .where(F.col("variant") != F.col("usual"))
        .select("column_name", "variant", "row_count", "usual", "usual_count")
    )


def find_duplicate_files(files_df: DataFrame) -> DataFrame:
    """Find non-empty duplicate files by content hash. The lowest path is the ``original``."""
    digests_df = materialize(
        files_df.where(F.col("length") > 0).select(
            "file_path",
            F.col("length").cast("bigint"),
            F.sha2("content", 256).alias("digest"),
        )
    )
    originals_df = (
        digests_df.groupBy("digest")
        .agg(F.min("file_path").alias("original"), F.count("*").alias("files"))
        .where(F.col("files") > 1)
    )
    return (
        digests_df.join(measured(originals_df), "digest")
        .where(F.col("file_path") != F.col("original"))
        .select("file_path", "original", "length")
    )
