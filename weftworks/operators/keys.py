"""Key-based deduplication and upserts. Key comparisons are null-safe."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order``.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    payload = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated_df = df.groupBy(*keys).agg(F.min_by(payload, order).alias("first"))
    return deduplicated_df.select(*keys, "first.*")


def last_non_null(value_column: str, order: str) -> Column:
    """Return an aggregate expression for the last non-null value according to ``order``."""
    return F.max_by(value_column, F.when(F.isnotnull(value_column), F.col(order)))


def upsert(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all incoming rows, plus stored rows with no matching incoming key."""
    incoming_keys_df = incoming.select(F.struct(*keys).alias("replaced"))
    unmatched_df = stored.join(
        incoming_keys_df, F.struct(*keys) == F.col("replaced"), "left_anti"
    )
    return unmatched_df.unionByName(incoming)


def replace_older_groups(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], version: str
) -> DataFrame:
    """Return all rows of the latest version for each key, preferring stored rows on ties."""
    combined_df = stored.withColumn("is_stored", F.lit(True)).unionByName(
        incoming.withColumn("is_stored", F.lit(False))
    )
    version_key = F.struct(*keys, version, "is_stored")
    latest_df = (
        combined_df.groupBy(*keys)
        .agg(F.max(version_key).alias("winner"))
        .select("winner")
    )
    return combined_df.join(
        latest_df, version_key == F.col("winner"), "left_semi"
    ).drop("is_stored")
