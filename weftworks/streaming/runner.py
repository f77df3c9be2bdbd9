"""Helpers for starting, awaiting and stopping streaming queries."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from weftworks.runtime import SHUFFLE_PARTITIONS, get_task_count
from weftworks.sources.keyed_table import KeyedTable
from weftworks.sources.stored_table import StoredTable

_STATE_SETTINGS = {
    # State is never evicted and would outgrow the heap, so store it in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the row count would cost an extra lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamingJob:
    """A started job's streaming queries and a function that reads its current output."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the job's output."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def append_rows(
    df: DataFrame, output_dir: str, name: str, interval: str | None
) -> StreamingJob:
    """Append a stream to the Parquet table ``name`` with exactly-once semantics."""
    spark = df.sparkSession
    path = f"{output_dir}/{name}"
    writer = df.writeStream.format("parquet").option("path", path)
    query = start(spark, writer, output_dir, name, interval)
    return StreamingJob([query], lambda: spark.read.schema(df.schema).parquet(path))


def upsert_rows(
    aggregates: DataFrame,
    keys: Sequence[str],
    partition_expr: Column | None,
    output_dir: str,
    name: str,
    interval: str | None,
) -> StreamingJob:
    """Upsert a streaming aggregation by ``keys`` into the table ``name``.

    Each micro-batch contains the full new values of its updated keys, so replays are idempotent.
    A batch rewrites the affected partitions, or is appended as a delta if ``partition_expr`` is
    None.
    """
    spark = aggregates.sparkSession
    path = f"{output_dir}/{name}"
    if partition_expr is None:
        table = KeyedTable(spark, path, aggregates.schema, keys)
        upsert = table.put
    else:
        table = StoredTable(spark, path, aggregates.schema, partition_expr)
        upsert = partial(table.upsert, keys=keys)
    writer = aggregates.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: upsert(batch_df)
    )
    return StreamingJob([start(spark, writer, output_dir, name, interval)], table.read)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or processes available data and stops."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _temporary_session_defaults(
        spark, {**_STATE_SETTINGS, SHUFFLE_PARTITIONS: str(get_task_count(spark))}
    ):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{output_dir}/progress/{name}"
        )


@contextmanager
def _temporary_session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    A query copies the session config when it starts, so they can be unset afterwards.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
