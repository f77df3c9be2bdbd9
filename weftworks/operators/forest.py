"""Train one random forest per group, for any number of groups of any size.

MLlib trains one model per call, which does not scale to many small series. Here a group's size
determines the execution strategy, but never affects the predictions:

* Small groups are shuffled once to a task that fits all their forests (``GroupForests.java``).
* Larger groups are deduplicated and replicated to tasks that each fit a subset of the trees.
* For the largest groups, Spark splits each tree's nodes until they fit in a single task
  (:mod:`weftworks.operators.large_trees`).
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftworks.functions.numbers import EPSILON_DIGITS, finite, snap_to_bounds
from weftworks.java_functions import get_java_udf
from weftworks.operators.forest_tasks import grow_in_tasks, grow_slice
from weftworks.operators.large_trees import grow_large_models
from weftworks.runtime import measured, get_task_count

TRAIN_STATS_COLUMNS = ["train_rows", "train_min", "train_max", "train_mean"]
_PREDICTIONS_SCHEMA = """array<struct<
    train_rows bigint, train_min double, train_max double, train_mean double, totals array<double>
>>"""

SLICE_ROWS = 20_000
TASK_ROWS = 250_000

# With at least this many rows, fewer than one in 10 ** 17 trees has an empty bootstrap sample.
_MIN_TASK_ROWS = 40

# GroupForests.java stores the bootstrap sample size in 19 bits. Larger groups use other strategies.
_MAX_JAVA_ROWS = 2**18


@dataclass(frozen=True)
class ForestConfig:
    """Forest hyperparameters. By default, trees grow fully and try all features at each split."""

    trees: int = 100
    seed: int = 42
    split_features: int | None = None
    max_depth: int | None = None
    min_leaf_rows: int = 1

    def __post_init__(self):
        counts = (self.trees, self.split_features, self.max_depth, self.min_leaf_rows)
        if any(count is not None and count < 1 for count in counts):
            raise ValueError(f"Counts must be at least 1: {self}")

    def column(self) -> Column:
        """Return this config as the ``forests`` column for :func:`predict_by_group`."""
        return forests_column([self])


def forests_column(configs: Sequence[ForestConfig]) -> Column:
    """Build the ``forests`` column so that each group fits one forest per config."""
    config_structs = (
        F.struct(
            *(
                F.lit(value).cast("int").alias(name)
                for name, value in asdict(config).items()
            )
        )
        for config in configs
    )
    return F.array(*config_structs).alias("forests")


def predict_by_group(
    examples_df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    time: Column | None = None,
    slice_rows: int = SLICE_ROWS,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Train on each group's labeled rows and predict its rows with a null ``target``.

    Rows are grouped by ``keys``, and ``forests`` must be constant within a group. If the integer
    column ``time`` is given, each row is predicted from strictly earlier rows only. Features must
    not be null. For a 0/1 target, the prediction is the trees' mean vote. Predictions are
    independent of row order, partitioning, ``slice_rows`` and ``task_rows``.

    Returns each predicted row once per ``forest``, dropping the features and target and adding
    ``prediction``, ``train_rows``, ``train_min``, ``train_max`` and ``train_mean``. The prediction
    is null if there are no training rows. Computing group sizes takes an extra scan of the keys
    in ``examples_df``.
    """
    if task_rows < _MIN_TASK_ROWS:
        raise ValueError(f"A task must hold at least {_MIN_TASK_ROWS} rows.")
    target = F.col("target").cast("double")
    is_query = F.isnull("target")
    passthrough_columns = [
        name
        for name in examples_df.columns
        if name not in (*features, "target", "forests")
    ]
    # Reduce precision so that floating-point summation order cannot change how ties are broken.
    x = F.array(
        *(F.nanvl(F.col(name), F.lit(float("inf"))).cast("float") for name in features)
    )
    y = F.coalesce(
        finite(F.rint(target * 10.0**EPSILON_DIGITS) / 10.0**EPSILON_DIGITS), target
    )
    prepared_df = examples_df.select(
        F.struct(*keys).alias("group"),
        F.when(is_query, F.struct(*passthrough_columns)).alias("row"),
        F.when(is_query, F.col("forests")).alias("forests"),
        (is_query if time is None else time).cast("bigint").alias("time"),
        x.alias("x"),
        y.alias("y"),
        target.alias("target"),
    )

    group_sizes_df = prepared_df.groupBy("group").count()
    large_groups_df = group_sizes_df.where(
        F.col("count") > min(slice_rows, task_rows, _MAX_JAVA_ROWS)
    ).select("group")
    if large_groups_df.isEmpty():
        totals_df = _predict_small_groups(prepared_df)
    else:
        large_groups_df = measured(large_groups_df)
        totals_df = _predict_small_groups(
            prepared_df.join(large_groups_df, "group", "left_anti")
        ).unionByName(
            _predict_large_groups(
                prepared_df.join(large_groups_df, "group", "left_semi"),
                slice_rows,
                task_rows,
            )
        )
    mean = F.col("total") / F.col("forest.trees")
    prediction = snap_to_bounds(mean, F.col("train_min"), F.col("train_max"))
    return totals_df.select(
        "row.*", "forest", *TRAIN_STATS_COLUMNS, prediction.alias("prediction")
    )


def _predict_small_groups(df: DataFrame) -> DataFrame:
    spark, is_query = df.sparkSession, F.isnull("y")
    # Build the structs before the shuffle to use codegen; inside aggregates they are interpreted.
    training_struct = F.when(~is_query, F.struct("time", "x", "y", "target")).alias(
        "training"
    )
    query_struct = F.when(is_query, F.struct("time", "x", "row")).alias("query")
    groups_df = (
        df.where(F.isnotnull("time"))
        # Sorting by hash first avoids most full key comparisons.
        .select(
            F.xxhash64("group").alias("hash"),
            "group",
            training_struct,
            query_struct,
            "forests",
        )
        .repartition(get_task_count(spark), "hash")
        .groupBy("hash", "group")
        .agg(
            F.collect_list("training").alias("training"),
            F.collect_list("query").alias("queries"),
            F.first("forests", ignorenulls=True).alias("forests"),
        )
        .where(F.isnotnull("forests"))
        .withColumn("queries", F.array_sort("queries", _compare_by_time))
    )
    predict_udf = get_java_udf(
        spark, "weftworks.operators.GroupForests", _PREDICTIONS_SCHEMA
    )
    query_inputs = F.arrays_zip("queries.time", "queries.x")
    query_results = F.arrays_zip(
        "queries", predict_udf("training", query_inputs, "forests")
    )
    predictions_df = groups_df.select(
        "forests", F.inline(query_results).alias("query", "answer")
    )
    forest_totals = F.inline(F.arrays_zip("forests", "answer.totals")).alias(
        "forest", "total"
    )
    return predictions_df.select(
        "query.row", *(f"answer.{name}" for name in TRAIN_STATS_COLUMNS), forest_totals
    )


def _compare_by_time(one: Column, other: Column) -> Column:
    return (one["time"] > other["time"]).cast("int") - (
        one["time"] < other["time"]
    ).cast("int")


def _predict_large_groups(df: DataFrame, slice_rows: int, task_rows: int) -> DataFrame:
    """Predict large groups, fitting a separate ``model`` per group, query time and forest."""
    model_keys = ["group", "until", "forest"]
    unique_id = F.monotonically_increasing_id()
    exploded_df = df.select(
        "*", F.col("time").alias("until"), F.explode("forests").alias("forest")
    )
    models_df = measured(
        exploded_df.select(model_keys).distinct().withColumn("model", unique_id)
    )
    queries_df = exploded_df.join(models_df, model_keys).select(
        "model", "forest", "row", "x"
    )
    queries_df = measured(queries_df.withColumn("query", unique_id))

    training_df = (
        df.where(F.isnotnull("y")).join(models_df, "group").where("time < until")
    )
    stats_exprs = [F.count("*"), F.min("target"), F.max("target"), F.avg("target")]
    train_stats_df = (
        training_df.groupBy("model")
        .agg(*stats_exprs)
        .toDF("model", *TRAIN_STATS_COLUMNS)
    )
    deduplicated_df = training_df.groupBy("model", "forest", "x", "y").agg(
        F.count("*").alias("copies")
    )
    inputs_df = measured(
        deduplicated_df.unionByName(queries_df.drop("row"), allowMissingColumns=True)
    )

    count_exprs = F.count("y").alias("samples"), F.count("query").alias("queries")
    model_sizes_df = measured(
        inputs_df.groupBy("model").agg(*count_exprs).where(F.col("samples") > 0)
    )
    fits_in_task = F.col("samples") <= task_rows
    num_slices = F.least(F.ceil(F.col("samples") / slice_rows), "forest.trees")
    sliced_df = (
        inputs_df.join(model_sizes_df.where(fits_in_task), "model")
        .withColumn("slices", num_slices)
        .withColumn("slice", F.explode(F.sequence(F.lit(0), num_slices - 1)))
    )
    num_shards = F.ceil(F.col("queries") / task_rows)
    partial_sums_df = grow_in_tasks(
        sliced_df, ["model", "slice"], num_shards, grow_slice
    )
    if not model_sizes_df.where(~fits_in_task).isEmpty():
        oversized_df = inputs_df.join(
            model_sizes_df.where(~fits_in_task), "model", "left_semi"
        )
        partial_sums_df = partial_sums_df.union(
            grow_large_models(oversized_df, task_rows)
        )

    return (
        queries_df.join(
            partial_sums_df.groupBy("query").agg(F.sum("total").alias("total")),
            "query",
            "left",
        )
        .join(measured(train_stats_df), "model", "left")
        .fillna(0, "train_rows")
        .select("row", "forest", *TRAIN_STATS_COLUMNS, "total")
    )
