"""The persisted master table of every item that has appeared in any price list."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftworks.operators.diff import deduplicate_snapshots
from weftworks.plans.audit.checks import TEXT_COLUMNS
from weftworks.sources.sinks import write_table
from weftworks.sources.stored_table import StoredTable

_SCHEMA = (
    "item_id bigint, "
    + "".join(f"{name} string, " for name in TEXT_COLUMNS)
    + "first_version int, last_version int, active boolean, update_count bigint"
)


class PriceMaster:
    """Maintains ``master`` and a per-version ``quarantine`` of rows with null or duplicate keys."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._output_dir = output_dir
        self._table = StoredTable(spark, f"{output_dir}/master", _SCHEMA)

    def catch_up(self, price_lists_df: DataFrame) -> None:
        """Upsert each version that has not been applied yet, in ascending order."""
        applied = {int(version) for version in self._table.applied_loads()}
        available = {
            version
            for (version,) in price_lists_df.select("version_no").distinct().collect()
        }
        pending = sorted(available - applied)
        if pending and applied and pending[0] < max(applied):
            raise ValueError(
                f"Version {pending[0]} is older than version {max(applied)}"
            )
        for version in pending:
            self._apply(version, price_lists_df.where(F.col("version_no") == version))

    def read(self) -> DataFrame:
        """Return the latest record for each item. ``active`` marks items in the latest version."""
        return self._table.read()

    def _apply(self, version: int, version_df: DataFrame) -> None:
        items = deduplicate_snapshots(version_df, "version_no", ["item_id"], "row_id")
        reason = F.when(F.isnull("item_id"), "null_key").otherwise("repeated_key")
        rejected_df = version_df.join(items, "row_id", "left_anti").withColumn(
            "reason", reason
        )
        # Write the quarantine first: if the merge fails, a retry simply overwrites this directory.
        quarantine_path = f"{self._output_dir}/quarantine/version_no={version}"
        write_table(rejected_df.drop("version_no"), quarantine_path)
        self._table.merge(
            items, partial(_upsert_price_list, version=version), load_name=str(version)
        )


def _upsert_price_list(master: DataFrame, items: DataFrame, version: int) -> DataFrame:
    values = F.struct(*TEXT_COLUMNS)
    existing = F.col("known")
    incoming = F.col("listed")
    is_active = incoming.isNotNull()
    update_count = F.col("update_count") + F.when(incoming != existing, 1).otherwise(0)
    return (
        master.withColumn("known", values)
        .join(items.select("item_id", values.alias("listed")), "item_id", "full_outer")
        .withColumn("latest", F.coalesce(incoming, existing))
        .select(
            "item_id",
            "latest.*",
            F.coalesce("first_version", F.lit(version)).alias("first_version"),
            F.when(is_active, version)
            .otherwise(F.col("last_version"))
            .alias("last_version"),
            is_active.alias("active"),
            F.coalesce(update_count, F.lit(0)).alias("update_count"),
        )
    )
