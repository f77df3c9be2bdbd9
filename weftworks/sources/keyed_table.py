"""A merge-on-read Parquet table that supports frequent small upserts without full rewrites."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weftworks.sources.table_log import RETAINED_VERSIONS, TableLog

MAX_DELTAS = 8

_LOAD_COLUMN = "stored_load"


class KeyedTable:
    """A table that keeps each key's rows from the latest load containing that key.

    With a ``version`` column, each key's highest version is kept instead, with ties resolved in
    favor of the earliest load.

    Loads are appended as deltas and merged on read. When there are more than ``max_deltas``, they
    are compacted into one. Compaction includes the base directory once the deltas reach its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        version: str | None = None,
        max_deltas: int = MAX_DELTAS,
        retained_versions: int = RETAINED_VERSIONS,
    ):
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._schema = StructType(list(fields)).add(_LOAD_COLUMN, "long")
        self._keys = keys
        self._version = version
        self._max_deltas = max_deltas
        self._log = TableLog(spark, path, retained_versions)

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._winners(list(self._log.current()["parts"].values())).drop(
            _LOAD_COLUMN
        )

    def put(self, df: DataFrame) -> None:
        """Upsert rows as a single load. The operation is atomic and idempotent."""
        data_dirs = list(self._log.current()["parts"].values())
        data_dirs.append(
            self._write(
                df.withColumn(_LOAD_COLUMN, F.lit(self._log.version).cast("long"))
            )
        )
        if len(data_dirs) > self._max_deltas + 1:
            base_size, *delta_sizes = (
                self._log.location(data_dir).size() for data_dir in data_dirs
            )
            compact_from = 1 if sum(delta_sizes) < base_size else 0
            data_dirs[compact_from:] = [
                self._write(self._winners(data_dirs[compact_from:]).hint("rebalance"))
            ]
        self._log.publish([], dict(enumerate(data_dirs)))

    def _write(self, df: DataFrame) -> str:
        data_dir = self._log.new_folder()
        df.write.parquet(self._log.path(data_dir))
        return data_dir

    def _winners(self, data_dirs: list[str]) -> DataFrame:
        df = self._log.read(data_dirs, self._schema)
        if len(data_dirs) <= 1 and not self._version:
            return df
        order_cols = (
            [self._version, (-F.col(_LOAD_COLUMN)).alias(_LOAD_COLUMN)]
            if self._version
            else [_LOAD_COLUMN]
        )
        versioned_key = F.struct(*self._keys, *order_cols)
        latest_keys = (
            df.groupBy(*self._keys)
            .agg(F.max(versioned_key).alias("winner"))
            .select("winner")
        )
        return df.join(latest_keys, versioned_key == F.col("winner"), "left_semi")
