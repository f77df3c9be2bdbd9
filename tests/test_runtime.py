"""Tests for runtime helpers. Intermediate results use shared storage to survive executor loss."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from weftworks.runtime import (
    CHECKPOINT_DIR,
    run_concurrently,
    materialize,
    measured,
    create_scratch_dir,
    repartition_small_scan,
)


@pytest.mark.parametrize("store", [materialize, measured])
def test_materialized_rows_do_not_depend_on_source_or_executor_memory(
    spark, tmp_path, store
):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    source_path = f"{tmp_path}/source"
    spark.range(100).write.parquet(source_path)
    files_before = set(checkpoint_dir.rglob("part-*"))

    materialized_df = store(spark.read.parquet(source_path).distinct())
    spark.range(1).write.mode("overwrite").parquet(source_path)

    assert set(checkpoint_dir.rglob("part-*")) - files_before
    assert not materialized_df.storageLevel.useMemory
    assert materialized_df.count() == 100


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        create_scratch_dir(spark)


def test_single_row_group_spanning_many_splits_is_repartitioned(
    spark, settings, tmp_path
):
    pq.write_table(pa.table({"id": range(50_000)}), tmp_path / "rows.parquet")
    settings({"spark.sql.files.openCostInBytes": 0})
    df = repartition_small_scan(spark.read.parquet(str(tmp_path)))
    nonempty_partition_count = df.select(F.spark_partition_id()).distinct().count()
    assert nonempty_partition_count == spark.sparkContext.defaultParallelism


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
